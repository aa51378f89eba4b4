"""Score documents with a Katz (1987) backoff n-gram language model.

The probability of a seen n-gram is its Good-Turing discounted count divided by its history count.
An unseen n-gram backs off to the probability of its suffix, scaled by a backoff weight that
normalizes the distribution for its history. Leftover unigram mass goes to the unknown word.

A model is a directory containing the sharded table ``ngrams``, partitioned by order. Each n-gram is
stored once, with its count and, below the highest order, its backoff weight. Every token in the
corpus is counted and scored; only a few aggregates are collected to the driver.

Most high-order n-grams are singletons, so the model is larger than the compressed corpus. Blocks
therefore get their counts from the aggregation shuffle instead of reading the table. The highest
order is written from that same shuffle, and the others are shuffled one part at a time. Blocks,
their counts and the weights are bucketed, so only lookup requests and responses are shuffled.
"""

import json
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import asdict, dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    count_if,
    get,
    inline,
    lit,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tickfold.files import Location
from tickfold.llm import sharded
from tickfold.llm.arrays import unique_with_inverse, lengths_to_offsets
from tickfold.llm.ngrams import BLOCK_BYTES, TokenBlock, build_token_blocks
from tickfold.llm.sharded import (
    Responses,
    Columns,
    Route,
    cells,
    pack_keys,
    pack_values,
    unpacked_keys,
    unpacked_values,
)
from tickfold.llm.steps import stage_bucketed, staged, stage_in_scope, write_bucketed
from tickfold.session import shuffle_partitions

MAX_DISCOUNTED_COUNT = 6
"""Exclusive upper bound for Good-Turing discounting. Counts at or above it are deemed reliable."""
_TOKEN_DISCOUNT = 0.01
"""Small discount on reliable counts, so unseen words have nonzero probability after any history."""
_FALLBACK_DISCOUNT = 0.5
_TASK_TOKENS = 1_500_000
_PARTS_PER_HOP = 2
_SUMMARY_FILE = "model.json"
_NGRAMS_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "keys": pa.binary(),
        "counts": pa.binary(),
        "weights": pa.binary(),
    }
)
_SCORES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "learnt": pa.bool_(),
        "n_tokens": pa.int64(),
        "n_known": pa.int64(),
        "base_score": pa.float64(),
        "score": pa.float64(),
    }
)
_PARTIAL_SCORES_SCHEMA = pa.schema(
    {"block": pa.int64()}
    | {field.name: pa.list_(field.type) for field in _SCORES_SCHEMA}
    | dict.fromkeys(["histories", "places", "owed"], pa.list_(pa.binary()))
)


@dataclass(frozen=True)
class ModelSummary:
    """Model metadata. ``discounts[order - 1][count]`` is the amount subtracted from that count."""

    shards: int
    documents: int
    tokens: int
    vocabulary: int
    unknown: float
    discounts: list[list[float]]
    least_counts: list[int]


class KatzModel:
    """A Katz backoff model loaded from storage."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self.summary = ModelSummary(
            **json.loads((Location(spark, path) / _SUMMARY_FILE).read_text())
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Score new documents. See ``train_and_score`` for the output columns."""
        summary = self.summary
        tables = {
            order: self._table(order) for order in range(1, len(summary.discounts) + 1)
        }
        with ExitStack() as scope:
            blocks = build_token_blocks(documents, lit(False), scope=scope)
            route = Route.to(summary.shards, _corpus_stats(blocks)["tasks"])
            counts = _lookup_counts(scope, blocks, route, tables)
            partial_scores = _map_with_estimates(
                blocks, counts, summary, _compute_partial_scores, _PARTIAL_SCORES_SCHEMA
            )
            return _finalize_scores(
                stage_bucketed(partial_scores, "block", scope), route, tables, summary
            )

    def _table(self, order: int) -> DataFrame:
        reader = self._spark.read.schema(from_arrow_schema(_NGRAMS_SCHEMA))
        return reader.parquet(_folder(self._path, order))


def train_and_score(
    documents: DataFrame,
    path: str,
    learns: Column,
    order: int = 3,
    singleton_orders: int | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the documents matching ``learns``, save the model to ``path`` and score all rows.

    No n-grams are pruned by default. If ``singleton_orders`` is set, singletons of any higher order
    are pruned and their probability mass is redistributed to the lower orders.

    Returns one row per input row: ``doc_id``, ``learnt``, ``n_tokens``, ``n_known`` (in-vocabulary
    tokens), ``train_tokens``, ``score`` (the log10 probability of the text) and ``base_score`` (the
    same under an add-one smoothed unigram model). Null or empty text is scored as just the end
    token, and long text is not truncated. Duplicate rows are each counted and scored. A null in
    ``learns`` is treated as false, and other columns are ignored. If the training set is empty,
    all scores are 0.
    """
    singleton_orders = order if singleton_orders is None else singleton_orders
    if order < 1 or singleton_orders < 1:
        raise ValueError("order and singleton_orders must be at least 1")
    spark = documents.sparkSession
    min_counts = [1 if n <= singleton_orders else 2 for n in range(1, order + 1)]
    with ExitStack() as scoring_scope:
        with ExitStack() as counting_scope:
            blocks = build_token_blocks(documents, learns, block_bytes, counting_scope)
            summary, route, counts = _count(counting_scope, blocks, path, min_counts)
            tables = {
                n: _store_ngrams(blocks, route, counts, path, summary, n)
                for n in range(order - 1, 0, -1)
            }
            partial_scores = _map_with_estimates(
                blocks, counts, summary, _compute_partial_scores, _PARTIAL_SCORES_SCHEMA
            )
            partial_scores = stage_bucketed(partial_scores, "block", scoring_scope)
        scores = _finalize_scores(partial_scores, route, tables, summary)
    (Location(spark, path) / _SUMMARY_FILE).create(json.dumps(asdict(summary)))
    return scores


def good_turing_discounts(spectrum: list[int]) -> list[float]:
    """Compute the discount for each count up to ``MAX_DISCOUNTED_COUNT`` from counts of counts.

    Falls back to a fixed discount when sparse or heavily duplicated data makes an estimate invalid.
    """

    def compute_discount(count: int) -> float:
        cutoff_mass = MAX_DISCOUNTED_COUNT * spectrum[MAX_DISCOUNTED_COUNT]
        if not spectrum[count] or spectrum[1] <= cutoff_mass:
            return _FALLBACK_DISCOUNT
        adjusted_count = (count + 1) * spectrum[count + 1] / spectrum[count]
        discount = (count - adjusted_count) / (1 - cutoff_mass / spectrum[1])
        return discount if 0 < discount < count else _FALLBACK_DISCOUNT

    return [
        0.0,
        *map(compute_discount, range(1, MAX_DISCOUNTED_COUNT)),
        _TOKEN_DISCOUNT,
    ]


def _corpus_stats(blocks: DataFrame) -> Row:
    """Return the training document and token counts, and a task count sized for all tokens."""
    documents = blocks.select(inline(arrays_zip("learns", "sizes")))
    return documents.agg(
        count_if("learns").alias("documents"),
        zeroifnull(F.sum(when(col("learns"), col("sizes")))).alias("tokens"),
        ceil(zeroifnull(F.sum("sizes")) / _TASK_TOKENS).alias("tasks"),
    ).first()


def _count(
    scope: ExitStack, blocks: DataFrame, path: str, min_counts: list[int]
) -> tuple[ModelSummary, Route, list[DataFrame]]:
    """Compute global counts of each block's distinct n-grams per order, and estimate discounts.

    The highest order has no backoff weights, so its table is written as soon as it is counted.
    """
    num_partitions = shuffle_partitions(blocks.sparkSession)
    max_order = len(min_counts)
    num_docs, num_tokens, num_tasks = _corpus_stats(blocks)
    shards = max(num_partitions, num_tasks)
    route = Route.to(shards, num_tasks)
    counts = []
    spectra = []
    build_row = partial(_ngram_row, min_counts[-1])
    max_order_table = sharded.SumTable(
        f"{_folder(path, max_order)}/part=0", build_row, _NGRAMS_SCHEMA
    )
    # Run the largest shuffle first, while disk usage is lowest.
    for order in range(max_order, 0, -1):
        block_counts = sharded.map_blocks(
            blocks, {}, partial(_training_counts, route, order)
        )
        with ExitStack() as sum_scope:
            table = max_order_table if order == max_order else None
            responses = sharded.sum_and_respond(
                sum_scope, block_counts, route, _counts_of_counts, table
            )
            responses = stage_bucketed(
                responses.repartition(num_partitions, "block"), "block", scope
            )
        totals = (
            zeroifnull(F.sum(get("tally", n))) for n in range(MAX_DISCOUNTED_COUNT + 2)
        )
        counts.insert(0, responses)
        spectra.insert(0, list(responses.agg(*totals).first()))

    discounts = list(map(good_turing_discounts, spectra))
    vocab_size = sum(spectra[0])
    rare_counts = spectra[0][:MAX_DISCOUNTED_COUNT]
    leftover_mass = float(
        np.dot([*rare_counts, vocab_size - sum(rare_counts)], discounts[0])
    )
    unknown_prob = leftover_mass / num_tokens if num_tokens else 1.0
    summary = ModelSummary(
        shards, num_docs, num_tokens, vocab_size, unknown_prob, discounts, min_counts
    )
    return summary, route, [responses.drop("tally") for responses in counts]


def _training_counts(route: Route, order: int, row: pa.Table, _: Responses) -> Columns:
    block = TokenBlock(row)
    return cells(block.number, route, *block.training_counts(order))


def _counts_of_counts(counts: np.ndarray) -> np.ndarray:
    """Return a histogram of nonzero counts up to ``MAX_DISCOUNTED_COUNT``, plus an overflow bin."""
    clipped = np.minimum(counts[counts > 0], MAX_DISCOUNTED_COUNT + 1)
    return np.bincount(clipped, minlength=MAX_DISCOUNTED_COUNT + 2)


def _folder(path: str, order: int) -> str:
    return f"{path}/ngrams/order={order}"


def _stored(table: DataFrame, value_col: str) -> DataFrame:
    """Select the counts or weights of one order as a key-value lookup table."""
    return table.select("shard", "keys", col(value_col).alias("values"))


def _lookup_counts(
    scope: ExitStack, blocks: DataFrame, route: Route, tables: dict[int, DataFrame]
) -> list[DataFrame]:
    """Look up the stored counts of each block's distinct n-grams, for every order."""

    def build_requests(row: pa.Table, _: Responses, order: int) -> Columns:
        block = TokenBlock(row)
        return cells(block.number, route, block.distinct_ngrams(order))

    responses = []
    for order in sorted(tables):
        table = _stored(tables[order], "counts")
        requests = sharded.map_blocks(blocks, {}, partial(build_requests, order=order))
        responses.append(
            stage_in_scope(
                scope, sharded.lookup_values(requests, route, table, default=0)
            )
        )
    return responses


class _Estimates:
    """Per-token n-gram counts and probability estimates for one block."""

    def __init__(self, row: pa.Table, answers: Responses, summary: ModelSummary):
        self.block = TokenBlock(row)
        self.answers = answers
        self.summary = summary
        self._counts: dict[int, np.ndarray] = {}

    def count(self, order: int) -> np.ndarray:
        """Return the count of the n-gram ending at each token, or 0 if it was pruned."""
        if order not in self._counts:
            counts = self.answers[f"count {order}"]
            min_count = self.summary.least_counts[order - 1]
            self._counts[order] = self.block.per_token(
                order, counts * (counts >= min_count)
            )
        return self._counts[order]

    def history_count(self, order: int, tokens: np.ndarray | slice) -> np.ndarray | int:
        """Return the training count of the history preceding each of ``tokens``."""
        if order == 1:
            return self.summary.tokens
        return self.block.previous(self.count(order - 1), self.summary.documents)[
            tokens
        ]

    def discount(self, order: int, count: np.ndarray) -> np.ndarray:
        """Return the discount for each n-gram count."""
        return np.take(
            self.summary.discounts[order - 1], count.astype(np.intp), mode="clip"
        )

    def discounted(self, order: int, tokens: np.ndarray | slice) -> np.ndarray:
        """Return the discounted probability of each of ``tokens``, or 0 for unseen n-grams."""
        count = self.count(order)[tokens]
        discounted_count = count - self.discount(order, count)
        return discounted_count / np.maximum(self.history_count(order, tokens), 1)

    def unseen(self, order: int) -> np.ndarray:
        """Return indices of tokens whose n-gram is unseen at this, and so every higher, order."""
        return np.flatnonzero(self.count(order) == 0)

    def backs_off(self, order: int) -> np.ndarray:
        """Return the ``unseen`` tokens whose history may have a backoff weight other than 1."""
        tokens = self.unseen(order)
        min_count = self.summary.least_counts[order - 1]
        return tokens[self.history_count(order, tokens) >= min_count]

    def unweighted(self) -> np.ndarray:
        """Return each token's probability from its longest seen n-gram, without backoff weights."""
        max_order = len(self.summary.discounts)
        probs = self.discounted(max_order, slice(None))
        for order in range(max_order - 1, 0, -1):
            tokens = self.unseen(order + 1)
            probs[tokens] = self.discounted(order, tokens)
        probs[self.unseen(1)] = self.summary.unknown
        return probs


def _map_with_estimates(
    blocks: DataFrame,
    counts: list[DataFrame],
    summary: ModelSummary,
    map_fn: Callable[[_Estimates], Columns],
    schema: pa.Schema = sharded.CELL_SCHEMA,
) -> DataFrame:
    response_dfs = {f"count {order}": df for order, df in enumerate(counts, 1)}
    return sharded.map_blocks(
        blocks,
        response_dfs,
        lambda row, responses: map_fn(_Estimates(row, responses, summary)),
        schema,
    )


def _store_ngrams(
    blocks: DataFrame,
    route: Route,
    counts: list[DataFrame],
    path: str,
    summary: ModelSummary,
    order: int,
) -> DataFrame:
    """Write and return the n-gram table for one order, including its backoff weights.

    Each part's shuffle files are cleaned up before the next part is shuffled.
    """
    parts = 1 if order == 1 else _PARTS_PER_HOP * len(route.ranges)
    build_row = partial(_ngram_row, summary.least_counts[order - 1])
    part_dfs = []
    for part in range(parts):
        key_selector = partial(_key_indices_in_part, summary.shards, part, parts)
        compute_stats = partial(_continuation_stats, route, order, key_selector)
        block_stats = _map_with_estimates(
            blocks, counts[: order + 1], summary, compute_stats
        )
        table = sharded.sum_by_key(block_stats, route, build_row, _NGRAMS_SCHEMA)
        part_dfs.append(
            write_bucketed(table, f"{_folder(path, order)}/part={part}", "shard")
        )
    return reduce(DataFrame.union, part_dfs)


def _key_indices_in_part(
    shards: int, part: int, parts: int, keys: np.ndarray
) -> np.ndarray:
    """Return the indices of the keys whose shard belongs to the given table part."""
    in_part = np.arange(shards) % parts == part
    return np.flatnonzero(in_part[sharded.assign_shards(keys, shards)])


def _continuation_stats(
    route: Route, order: int, chosen: Callable, estimates: _Estimates
) -> Columns:
    """Compute each n-gram's count and its continuations' discount and probability at ``order``.

    Each occurrence of a continuation is weighted by 1 / count, so it contributes exactly once when
    summed over all blocks. An occurrence with no continuation in the model is fully discounted.
    """
    block = estimates.block
    histories = block.histories(order + 1)
    final_ngrams = block.training_ends(order)
    tokens = chosen(histories)
    tokens = tokens[block.is_training[tokens]]
    ngrams, inverse = unique_with_inverse(
        np.concatenate([histories[tokens], final_ngrams[chosen(final_ngrams)]])
    )

    seen = np.flatnonzero(estimates.count(order + 1)[tokens])
    tokens = tokens[seen]
    count = estimates.count(order + 1)[tokens]
    discount_mass = np.ones(len(inverse))
    lower_order_mass = np.zeros(len(inverse))
    discount_mass[seen] = estimates.discount(order + 1, count) / count
    lower_order_mass[seen] = estimates.discounted(order, tokens) / count
    sums = (
        np.bincount(inverse, weights)
        for weights in (None, discount_mass, lower_order_mass)
    )
    return cells(block.number, route, ngrams, *sums)


def _ngram_row(
    least: int, keys: np.ndarray, counts: np.ndarray, *masses: np.ndarray
) -> Columns:
    keep_mask = counts >= least
    row = {"keys": pack_keys(keys[keep_mask]), "counts": pack_values(counts[keep_mask])}
    if masses:
        discount_mass, lower_order_mass = masses
        weights = (
            discount_mass
            / counts
            / np.maximum(1 - lower_order_mass, np.finfo(float).eps)
        )
        row["weights"] = pack_values(weights[keep_mask])
    return row


def _compute_partial_scores(estimates: _Estimates) -> Columns:
    """Return one row with a block's unweighted scores and the backoff weight lookups they need.

    For each order, ``histories`` holds the distinct histories that tokens back off from, ``places``
    holds each such token's index into them, and ``owed`` holds the number of weights per document.
    """
    block = estimates.block
    summary = estimates.summary
    count = estimates.count(1)
    add_one_probs = (count + 1.0) / (summary.tokens + summary.vocabulary + 1)
    row = {
        "block": block.number,
        "doc_id": block.doc_ids.to_pylist(),
        "learnt": block.learns.to_pylist(),
        "n_tokens": block.sizes.astype(np.int64),
        "n_known": block.per_document((count > 0).astype(np.int64)),
        "base_score": block.per_document(np.log10(add_one_probs)),
        "score": block.per_document(np.log10(estimates.unweighted())),
        "histories": [],
        "places": [],
        "owed": [],
    }
    for order in range(2, len(summary.discounts) + 1):
        tokens = estimates.backs_off(order)
        histories, inverse = unique_with_inverse(block.histories(order)[tokens])
        row["histories"].append(pack_keys(histories))
        row["places"].append(pack_values(inverse))
        row["owed"].append(
            pack_values(np.diff(tokens.searchsorted(lengths_to_offsets(block.sizes))))
        )
    return {name: [value] for name, value in row.items()}


def _finalize_scores(
    partial_scores: DataFrame,
    route: Route,
    tables: dict[int, DataFrame],
    summary: ModelSummary,
) -> DataFrame:
    """Look up the backoff weights and apply them to the partial scores."""

    def build_requests(draft: pa.Table, _: Responses, order: int) -> Columns:
        histories = unpacked_keys(draft["histories"][0][order - 1])
        return cells(draft["block"][0].as_py(), route, histories)

    with ExitStack() as scope:
        weights = {}
        for order in range(len(summary.discounts) - 1, 0, -1):
            table = _stored(tables[order], "weights")
            requests = sharded.map_blocks(
                partial_scores, {}, partial(build_requests, order=order)
            )
            responses = sharded.lookup_values(requests, route, table, default=1.0)
            weights[f"weight {order}"] = stage_in_scope(scope, responses)
        scores = staged(
            sharded.map_blocks(
                partial_scores, weights, _apply_backoff_weights, _SCORES_SCHEMA
            )
        )
    return scores.withColumn("train_tokens", lit(summary.tokens).cast("long"))


def _apply_backoff_weights(draft: pa.Table, answers: Responses) -> Columns:
    columns = {name: draft[name][0].values for name in _SCORES_SCHEMA.names}
    score = columns["score"].to_numpy()
    for order, (inverse, backoff_counts) in enumerate(
        zip(draft["places"][0], draft["owed"][0]), 1
    ):
        weights = answers[f"weight {order}"][unpacked_values(inverse)]
        doc_indices = np.arange(len(score)).repeat(unpacked_values(backoff_counts))
        score = score + np.bincount(doc_indices, np.log10(weights), len(score))
    return columns | {"score": score}
