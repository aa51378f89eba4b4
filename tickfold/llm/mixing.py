"""Mix sources to target weights using weighted sampling without replacement.

Each source's target is first filled with full epochs. To sample the remainder, each document gets
an exponential random key divided by its quality (Efraimidis and Spirakis, 2006), and documents are
selected in key order until their cumulative size reaches it. Uses only built-in Spark functions.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    explode,
    floor,
    get,
    isnull,
    least,
    lit,
    log,
    log1p,
    monotonically_increasing_id,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tickfold.functions.values import is_finite_positive
from tickfold.llm.steps import staged
from tickfold.llm.text import text_key, sanitize_text, words
from tickfold.operators.joins import lookup_join
from tickfold.operators.running import RunningAggregate, row_number, running
from tickfold.operators.slices import balanced_slices

WeightFunction = Callable[[DataFrame], DataFrame]
"""Adds a ``weight`` column to a DataFrame with one row per ``source``."""

_DOCUMENT_KEY = ("source", "doc_id", "text_key")


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> WeightFunction:
    """Assign weights by source name. The key ``None`` matches documents with a null source."""
    cases = (
        when(col("source").eqNullSafe(name), float(w)) for name, w in weights.items()
    )
    weight = coalesce(*cases, lit(float(default_weight)))
    return lambda sources: sources.withColumn("weight", weight)


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        sources = sources.withColumns({"all": lit(True), "unnamed": isnull("source")})
        order_by = ["unnamed", "source"]
        slices = balanced_slices(sources, "all", *order_by)
        ranked = running(sources, ["all"], order_by, slices, {"rank": row_number()})
        weight_index = ((col("rank") - 1) % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", get(lit([float(w) for w in weights]), weight_index)
        )

    return assign_weights


def plan_mixture(
    documents: DataFrame,
    weight_fn: WeightFunction,
    share: float = 1.0,
    max_epochs: int = 3,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's copy count for a mixture of ``share`` times the corpus word count.

    The word budget is allocated to sources by weight. Each source is capped at ``max_epochs`` times
    its size, and the excess is redistributed to the others by weight. Documents are never split, so
    each source ends up within half a document of its target.

    ``quality`` is an expression over ``documents``. It defaults to lexical diversity,
    log(1 + distinct words) / log(1 + words). Documents with null or non-positive quality are
    sampled last. Random draws depend only on ``seed``, ID and text, so reruns are deterministic.

    Returns one row per input row: ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target``, ``copies`` and ``taken`` (copies times size). A null source is treated as its own
    source, and null text has size 0. Duplicate rows share a draw but are selected individually.
    Other columns are ignored, and empty input gives an empty result.
    """
    plan = _build_plan(documents, weight_fn, share, max_epochs, quality, seed)
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan.select(
        "doc_id", "source", "size", "source_size", "target", "copies", sampled_words
    )


def mix_documents(
    documents: DataFrame,
    weight_fn: WeightFunction,
    share: float = 1.0,
    max_epochs: int = 3,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Replicate each document according to ``plan_mixture``, preserving all columns.

    Rows with the same source, ID and text share a join key, so each is replicated by the rounded
    average of their planned copy counts.
    """
    plan = _build_plan(documents, weight_fn, share, max_epochs, quality, seed)
    copies = F.round(avg("copies")).cast("long").alias("copies")
    copy_counts = plan.groupBy(struct(*_DOCUMENT_KEY).alias("document")).agg(copies)
    keyed = documents.select(
        struct(*_document_key_columns()).alias("document"), struct("*").alias("row")
    )
    return (
        lookup_join(keyed, copy_counts.filter(col("copies") > 0), ["document"])
        .select("row", explode(sequence(lit(1), "copies")))
        .select("row.*")
    )


def _document_key_columns() -> list[Column]:
    source = col("source").cast("string")
    doc_id = col("doc_id").cast("long")
    return [
        column.alias(name)
        for column, name in zip((source, doc_id, text_key()), _DOCUMENT_KEY)
    ]


def _build_plan(
    documents: DataFrame,
    weight_fn: WeightFunction,
    share: float,
    max_epochs: int,
    quality: Column | None,
    seed: int,
) -> DataFrame:
    """Return each row's document key, size and ``copies``, with its source's size and target."""
    draws = staged(_add_random_draws(documents, quality, seed))
    sources = staged(draws.groupBy("source").agg(F.sum("size").alias("source_size")))
    targets = _allocate_targets(staged(weight_fn(sources)), share, max_epochs)

    order_by = ["draw", "lot", "serial"]
    slices = balanced_slices(draws, "source", *order_by)
    cumulative = running(
        draws,
        ["source"],
        order_by,
        slices,
        {"through": RunningAggregate(F.sum, col("size"))},
    )
    # Wrap the key in a struct for a null-safe join: unlike null keys, structs holding a null match.
    join_key = struct("source")
    joined = lookup_join(
        cumulative.withColumn("boxed", join_key),
        targets.select(join_key.alias("boxed"), "source_size", "target"),
        ["boxed"],
    )
    full_epochs = floor(zeroifnull(try_divide("target", "source_size")))
    remainder = col("target") - full_epochs * col("source_size")
    is_sampled = (remainder > 0) & (col("through") - col("size") / 2 <= remainder)
    return joined.withColumn("copies", full_epochs + is_sampled.cast("long"))


def _add_random_draws(
    documents: DataFrame, quality: Column | None, seed: int
) -> DataFrame:
    """Compute each row's ``size`` and ``draw``. ``serial`` only breaks ties between duplicates."""
    quality_col = lit(quality).cast("double").alias("quality")
    tokenized = documents.select(
        *_document_key_columns(), quality_col, words(sanitize_text()).alias("words")
    )
    size = F.size("words").cast("long")
    if quality is None:
        lexical_diversity = try_divide(
            log1p(F.size(array_distinct("words"))), log1p(size)
        )
        tokenized = tokenized.withColumn("quality", lexical_diversity)
    seeded_hash = xxhash64(lit(seed), "doc_id", "text_key")
    uniform = (shiftrightunsigned(seeded_hash, 12) + 0.5) / 2**52
    draw = when(is_finite_positive("quality"), -log(uniform) / col("quality"))
    return tokenized.select(
        *_DOCUMENT_KEY,
        size.alias("size"),
        coalesce(draw, lit(float("inf"))).alias("draw"),
        seeded_hash.alias("lot"),
        monotonically_increasing_id().alias("serial"),
    )


def _allocate_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Allocate the word budget by weighted water-filling, capping each source at ``max_epochs``."""
    weight = when(is_finite_positive("weight"), col("weight")).otherwise(0.0)
    cap = col("source_size") * max_epochs
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight.cast("decimal(38,18)"))),
        ).first()
        next_estimate = (
            (share * total_words - capped_words) / float(uncapped_weight)
            if uncapped_weight
            else words_per_weight
        )
        if next_estimate <= words_per_weight:
            return sources.withColumn("target", least(weight * words_per_weight, cap))
        words_per_weight = next_estimate
