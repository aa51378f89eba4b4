"""Tests for the Katz backoff model against a dict-based reference and probability invariants."""

import math
from collections import Counter, defaultdict
from contextlib import ExitStack
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tests.compare import assert_rows_equal, collect_tuples
from tests.llm.corpus import documents, edge_case_rows, generate_text, tokenize
from tickfold.files import Location
from tickfold.llm import katz, queries, sharded
from tickfold.llm.arrays import unique_with_inverse, spread
from tickfold.llm.katz import KatzModel, good_turing_discounts, train_and_score
from tickfold.llm.steps import stage_bucketed

START, END = "<start of text>", "<end of text>"


def ngrams(text: str | None, order: int) -> list[tuple]:
    tokens = [START] * (order - 1) + tokenize(text) + [END]
    return list(zip(*(tokens[shift:] for shift in range(order))))


class ReferenceKatzModel:
    def __init__(self, texts, order, singleton_orders=2):
        self.order, self.seen = order, defaultdict(dict)
        self.words = Counter(word for text in texts for (word,) in ngrams(text, 1))
        self.weight = cache(self._weight)
        for n in range(1, order + 1):
            counts = Counter(gram for text in texts for gram in ngrams(text, n))
            history_counts = Counter(gram[:-1] for gram in counts.elements())
            counts_of_counts = Counter(counts.values())
            discounts = good_turing_discounts(
                [counts_of_counts[count] for count in range(7)]
            )
            for gram, count in counts.items():
                if count > 1 or n <= singleton_orders:
                    discounted_count = count - discounts[min(count, 6)]
                    self.seen[gram[:-1]][gram[-1]] = (
                        discounted_count / history_counts[gram[:-1]]
                    )

    def _weight(self, history):
        leftover_mass = 1 - math.fsum(self.seen[history].values())
        lower_order_probs = (
            self.probability(history[1:], word) for word in self.seen[history]
        )
        return (
            leftover_mass / (1 - math.fsum(lower_order_probs))
            if history
            else leftover_mass
        )

    def probability(self, history, word):
        if word in self.seen[history]:
            return self.seen[history][word]
        return self.weight(history) * (
            self.probability(history[1:], word) if history else 1
        )

    def row(self, doc_id, is_train, text):
        grams = ngrams(text, self.order)
        total = self.words.total()
        counts = [self.words[gram[-1]] for gram in grams]
        baseline = sum(
            math.log10((count + 1) / (total + len(self.words) + 1)) for count in counts
        )
        score = sum(math.log10(self.probability(gram[:-1], gram[-1])) for gram in grams)
        return (
            doc_id,
            is_train,
            len(grams),
            sum(map(bool, counts)),
            baseline,
            score,
            total,
        )


@pytest.mark.parametrize(
    "size, bits", [(0, 64), (1, 64), (5000, 64), (5000, 16), (5000, 3)]
)
def test_unique_with_inverse_matches_numpy_even_if_only_low_bits_differ(size, bits):
    hashes = np.random.default_rng(0).integers(0, 2**bits, size, np.uint64)
    for actual, expected in zip(
        unique_with_inverse(hashes), np.unique(hashes, return_inverse=True)
    ):
        assert np.array_equal(actual, expected)


@pytest.mark.parametrize(
    "size, bits", [(0, 64), (1, 64), (5000, 64), (5000, 30), (5000, 3)]
)
def test_spread_maps_values_back_to_duplicate_hashes(size, bits):
    hashes = np.tile(np.random.default_rng(0).integers(0, 2**bits, size, np.uint64), 2)
    assert np.array_equal(spread(np.unique(hashes), hashes), hashes)


def test_computes_good_turing_discounts():
    discounts = good_turing_discounts([0, 1200, 300, 150, 90, 60, 40])
    assert discounts == pytest.approx([0, 0.625, 0.625, 0.75, 5 / 6, 1.25, 0.01])
    assert good_turing_discounts([0] * 7) == [0, 0.5, 0.5, 0.5, 0.5, 0.5, 0.01]


def test_conditional_probabilities_sum_to_one():
    model = ReferenceKatzModel(
        [generate_text(n, 80, vocabulary=60) for n in range(50)] + ["x y"] * 9, order=3
    )
    for history in [
        (START, START),
        ("w1", "w1"),
        ("w59", "w2"),
        (START, "x"),
        ("new", "new"),
    ]:
        probabilities = (
            model.probability(history, word) for word in [*model.words, "unknown"]
        )
        assert math.fsum(probabilities) == pytest.approx(1, abs=1e-12)


@pytest.mark.parametrize("order, singleton_orders", [(1, 1), (3, 2), (4, 4)])
def test_scores_match_reference_model(spark, tmp_path, order, singleton_orders):
    rows = edge_case_rows() + [
        (n, generate_text(n % 70, 150).upper()) for n in range(10, 110)
    ]
    rows += [(n, "always the same") for n in range(110, 125)]
    train_mask = [row[0] is not None and row[0] % 5 != 0 for row in rows]
    texts = [row[1] for row, is_train in zip(rows, train_mask) if is_train]
    reference = ReferenceKatzModel(texts, order, singleton_orders)
    input_df = documents(spark, rows)
    is_train = col("doc_id") % 5 != 0
    scores_df = train_and_score(
        input_df, str(tmp_path), is_train, order, singleton_orders, 8000
    )
    expected = [
        reference.row(row[0], is_train, row[1])
        for row, is_train in zip(rows, train_mask)
    ]
    assert_rows_equal(scores_df, expected)


def test_report_does_not_prune_singleton_trigrams(spark, tmp_path):
    rows = [(n, generate_text(n, 40)) for n in range(30)]
    documents(spark, rows).select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    report = queries.language_model_scores(spark, str(tmp_path)).collect()
    texts = dict(rows)
    train_texts = [texts[row.doc_id] for row in report if not row.held_out]
    reference = ReferenceKatzModel(train_texts, order=3, singleton_orders=3)
    expected = {doc_id: reference.row(doc_id, True, text)[5] for doc_id, text in rows}
    assert {row.doc_id: row.score for row in report} == pytest.approx(expected)


def test_training_stores_each_ngram_once(spark, tmp_path):
    texts = [generate_text(n, 200) for n in range(40)]
    train_and_score(
        documents(spark, list(enumerate(texts))), str(tmp_path), col("doc_id") < 30
    )
    shards = (
        keys
        for file in tmp_path.rglob("*.parquet")
        for keys in pq.read_table(file)["keys"]
    )
    distinct_ngrams = {
        gram for text in texts[:30] for n in (1, 2, 3) for gram in ngrams(text, n)
    }
    start_ngrams = {(START,), (START, START)}
    assert sum(len(sharded.unpacked_keys(keys)) for keys in shards) == len(
        distinct_ngrams | start_ngrams
    )


@pytest.mark.parametrize(
    "values", [[], [0, 255], [256], [1, 2**16], [2**40], [1 / 3, 1e-300]]
)
def test_packed_counts_and_doubles_round_trip(values):
    array = np.array(values, type(sum(values)))
    assert (
        sharded.unpacked_values(pa.scalar(sharded.pack_values(array))).tolist()
        == values
    )


def test_counts_at_uint8_max_do_not_overflow(spark, tmp_path):
    texts = ["a b"] * 255 + [f"w{n}" for n in range(45)]
    rows = list(enumerate(texts))
    reference = ReferenceKatzModel(texts, order=3, singleton_orders=3)
    scores_df = train_and_score(documents(spark, rows), str(tmp_path), lit(True))
    assert_rows_equal(
        scores_df, [reference.row(doc_id, True, text) for doc_id, text in rows]
    )
    eval_rows = [(1, "a b a w1"), (2, "w2 b"), (3, None)]
    scores_df = KatzModel(spark, str(tmp_path)).score(documents(spark, eval_rows))
    assert_rows_equal(
        scores_df, [reference.row(doc_id, False, text) for doc_id, text in eval_rows]
    )


def test_scores_match_reference_when_shard_count_exceeds_fan_out(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(katz, "_TASK_TOKENS", 100)
    monkeypatch.setattr(sharded, "FAN_OUT", 3)
    rows = [(n, generate_text(n, 50)) for n in range(60)]
    reference = ReferenceKatzModel([text for _, text in rows[:20]], order=2)
    is_train = col("doc_id") < 20
    scores_df = train_and_score(
        documents(spark, rows), str(tmp_path), is_train, 2, block_bytes=1000
    )
    assert_rows_equal(
        scores_df, [reference.row(doc_id, doc_id < 20, text) for doc_id, text in rows]
    )


def test_training_avoids_redundant_shuffles(spark, tmp_path):
    input_df = documents(spark, [(n, generate_text(n, 40)) for n in range(30)])
    next_shuffle_id = spark.sparkContext._jsc.sc().newShuffleId
    input_df.write.parquet(f"{tmp_path}/documents")
    first_shuffle_id = next_shuffle_id()
    is_train = col("doc_id") < 20
    train_and_score(
        spark.read.parquet(f"{tmp_path}/documents"), f"{tmp_path}/model", is_train
    )
    # Shuffle budget: 1 to size the corpus, 3 per order to scatter, gather and aggregate the counts,
    # then 3 to sum the backoff weights, 2 to look them up (two orders) and 1 to gather the results.
    assert next_shuffle_id() - first_shuffle_id - 1 <= 1 + 3 * 3 + 3 + 2 + 1


def test_bucketed_tables_aggregate_without_shuffle_and_are_cleaned_up(spark, capsys):
    tables_before = spark.catalog.listTables()
    with ExitStack() as stack:
        left_df, right_df = (
            stage_bucketed(spark.range(n), "id", stack) for n in (2, 3)
        )
        counts_df = left_df.union(right_df).groupBy("id").count()
        assert_rows_equal(counts_df, [(0, 2), (1, 2), (2, 1)])
        counts_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert spark.catalog.listTables() == tables_before
    assert not any(Location(spark, file).exists() for file in counts_df.inputFiles())


@pytest.mark.parametrize("fan_out", [3, sharded.FAN_OUT])
def test_model_trained_on_edge_cases_scores_larger_corpus(
    spark, tmp_path, monkeypatch, fan_out
):
    monkeypatch.setattr(sharded, "FAN_OUT", fan_out)
    train_rows = [
        (1, None),
        (2, ""),
        (None, "a b"),
        (3, generate_text(3, 50)),
        (3, generate_text(3, 50)),
    ]
    reference = ReferenceKatzModel([text for _, text in train_rows], order=2)
    input_df = documents(spark, [*train_rows, (4, generate_text(4, 50))])
    path = f"{tmp_path}/a model"
    train_and_score(input_df, path, ~col("doc_id").eqNullSafe(4), order=2)

    monkeypatch.setattr(katz, "_TASK_TOKENS", 50)
    eval_rows = train_rows + [(n, generate_text(n, 50)) for n in range(20)]
    scores_df = KatzModel(spark, path).score(documents(spark, eval_rows))
    assert_rows_equal(
        scores_df, [reference.row(doc_id, False, text) for doc_id, text in eval_rows]
    )


def test_saved_model_scores_new_documents_and_ranks_seen_word_order_higher(
    spark, tmp_path
):
    texts = [f"the cat sat on the mat {generate_text(n, 5)}" for n in range(40)]
    train_and_score(
        documents(spark, list(enumerate(texts))), str(tmp_path), lit(True), order=2
    )
    eval_rows = [
        (1, "the cat sat on the mat"),
        (2, "mat the on sat cat the"),
        (3, "quite unheard of"),
    ]
    scores_df = KatzModel(spark, str(tmp_path)).score(documents(spark, eval_rows))
    reference = ReferenceKatzModel(texts, order=2)
    assert_rows_equal(
        scores_df, [reference.row(doc_id, False, text) for doc_id, text in eval_rows]
    )
    scores_by_id = dict(collect_tuples(scores_df.select("doc_id", "score")))
    assert scores_by_id[1] > scores_by_id[2] + 10


@pytest.mark.parametrize(
    "rows, expected", [([], []), ([(1, "a b")], [(1, False, 3, 0, 0.0, 0.0, 0)])]
)
def test_empty_training_set_gives_zero_log_probability(spark, tmp_path, rows, expected):
    scores_df = train_and_score(
        documents(spark, rows), str(tmp_path), lit(False), order=2
    )
    assert_rows_equal(scores_df, expected)
