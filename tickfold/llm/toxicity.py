"""Toxicity scoring by fuzzy matching against a lexicon learned from labels.

The lexicon contains the words that are significantly overrepresented in toxic documents, and the
stems whose inflected forms are overrepresented in aggregate. A text's evidence is the weight of
its matched terms, adjusted for spelling and context. A logistic regression on the amount and
density of that evidence gives the probability that the text is toxic.
"""

import math
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    explode,
    greatest,
    left,
    lit,
    log,
    octet_length,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from tickfold.llm.abuse import (
    LONGEST_ENDING,
    SHORTEST_STEM,
    AbuseDetector,
    AbuseStats,
    Lexicon,
    tokenize_with_symbols,
)
from tickfold.llm.arrays import chunks
from tickfold.llm.steps import broadcast_if_small, staged
from tickfold.llm.text import sanitize_text

_PRIOR_COEFFICIENTS = (-4.0, 2.5, 6.0)
"""Prior logistic regression coefficients: intercept, evidence amount and evidence density."""
_PRIOR_PRECISION = 0.1
_ROW_BYTES = 24
_MAX_TERM_LENGTH = 64
_MIN_SUPPORTING_DOCS = 3
_WORD_COUNTS_SCHEMA = "word string, toxic long, clean long, witness long"
_COUNTING_BYTES = 12 * 1024**2


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and the logistic regression coefficients that calibrate its scores."""

    lexicon: Lexicon
    curve: tuple[float, ...] = _PRIOR_COEFFICIENTS


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    seed_terms: Iterable[str] = (),
    max_terms: int | None = None,
    calibration_rows: int = 50_000,
) -> ToxicityModel:
    """Train a model on the documents labeled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Words are counted over all distinct texts. The model contains the lowercase ``seed_terms`` and
    every qualifying term, stem and benign near match. If ``max_terms`` is set, exceeding it in any
    one category raises ``ValueError``. The logistic regression is fitted on a sample of at most
    ``calibration_rows``. Null labels and ids are ignored, and an id with conflicting labels counts
    as toxic. No terms are learned unless both classes are present.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("toxic")
    )
    doc_labels = staged(doc_labels.dropna())
    label_count = doc_labels.count()
    texts = documents.select("doc_id", sanitize_text().alias("text"))
    labeled_docs = texts.join(
        broadcast_if_small(doc_labels, label_count * _ROW_BYTES), "doc_id"
    )

    word_counts = _count_docs_by_word(labeled_docs)
    terms, stems = _select_toxic_terms(word_counts, labeled_docs, max_terms)
    lexicon = Lexicon(terms | dict.fromkeys(seed_terms, 1.0), stems=stems)
    model = ToxicityModel(
        replace(
            lexicon, ordinary=_find_benign_near_matches(word_counts, lexicon, max_terms)
        )
    )

    hash_bucket = pmod(xxhash64("doc_id"), lit(max(label_count, 1)))
    sample = (
        labeled_docs.filter(hash_bucket < calibration_rows)
        .select(
            hash_bucket.alias("lot"), "toxic", _assess_toxicity(model).alias("found")
        )
        .select("lot", "toxic", "found.evidence", "found.words")
    )
    rows = sample.orderBy(sample.columns).limit(calibration_rows).toArrow()
    features = _build_features(rows["evidence"].to_numpy(), rows["words"].to_numpy())
    return ToxicityModel(
        model.lexicon, _fit_logistic_regression(features, rows["toxic"].to_numpy())
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, the ``AbuseStats`` fields and a ``score`` in [0, 1] for each input row.

    The score depends only on the full text, so duplicate rows get the same score. Null or empty
    text scores the same as any text with no matched terms. Other columns are ignored.
    """
    scored_docs = documents.select("doc_id", _assess_toxicity(model).alias("found"))
    return scored_docs.select("doc_id", "found.*")


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving duplicates and all columns."""
    return documents.filter(_assess_toxicity(model)["score"] < threshold)


def _assess_toxicity(model: ToxicityModel) -> Column:
    @arrow_udf("words long, hits long, quoted_hits long, evidence double, score double")
    def assess(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        detector = AbuseDetector(model.lexicon)
        for texts in batches:
            stats = np.array([detector.read(text.as_py()) for text in texts])
            *counts, evidence = stats.reshape(-1, len(AbuseStats._fields)).T
            score = _logistic(_build_features(evidence, counts[0]) @ model.curve)
            columns = [*(count.astype(np.int64) for count in counts), evidence, score]
            yield pa.StructArray.from_arrays(columns, [*AbuseStats._fields, "score"])

    return assess(sanitize_text())


def _build_features(evidence: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    density = evidence / np.maximum(word_counts, 1)
    return np.column_stack(
        [np.ones(len(evidence)), np.log1p(evidence), np.sqrt(density)]
    )


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, ...]:
    """Fit a logistic regression with bounded Newton steps, regularized towards the prior."""
    coefs = np.array(_PRIOR_COEFFICIENTS)
    for _ in range(200):
        probs = _logistic(features @ coefs)
        gradient = features.T @ (labels - probs) - _PRIOR_PRECISION * (
            coefs - _PRIOR_COEFFICIENTS
        )
        hessian = (features.T * probs * (1 - probs)) @ features
        step = np.linalg.solve(
            hessian + _PRIOR_PRECISION * np.eye(len(coefs)), gradient
        )
        coefs += step / max(1.0, np.abs(step).max())
    return tuple(coefs.tolist())


def _count_docs_by_word(labeled_docs: DataFrame) -> DataFrame:
    """Count the distinct ``toxic`` and ``clean`` texts that contain each word.

    Texts are deduplicated first, because copies of one toxic text would make all its rare words
    look abusive. ``witness`` is the minimum checksum of the toxic texts that contain the word.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text", _COUNTING_BYTES):
            toxic_counts, clean_counts, min_crcs = Counter(), Counter(), {}
            for text, is_toxic in zip(batch["text"], batch["toxic"].to_pylist()):
                words = set(tokenize_with_symbols(text.as_py()))
                (toxic_counts if is_toxic else clean_counts).update(words)
                if is_toxic:
                    crc = zlib.crc32(text.as_buffer())
                    min_crcs |= {
                        word: min(crc, min_crcs.get(word, crc)) for word in words
                    }
            words = list(toxic_counts.keys() | clean_counts.keys())
            columns = {
                "word": pa.array(words, pa.string()),
                "toxic": pa.array(
                    [toxic_counts.get(word, 0) for word in words], pa.int64()
                ),
                "clean": pa.array(
                    [clean_counts.get(word, 0) for word in words], pa.int64()
                ),
                "witness": pa.array([*map(min_crcs.get, words)], pa.int64()),
            }
            yield pa.record_batch(columns)

    partial_counts = (
        labeled_docs.select("text", "toxic")
        .distinct()
        .mapInArrow(count_words, _WORD_COUNTS_SCHEMA)
    )
    word_counts = partial_counts.groupBy("word").agg(
        F.sum("toxic").alias("toxic"),
        F.sum("clean").alias("clean"),
        F.min("witness").alias("witness"),
    )
    return staged(word_counts.filter(F.length("word") <= _MAX_TERM_LENGTH))


def _count_docs_by_stem(word_counts: DataFrame, min_support: float) -> DataFrame:
    """Aggregate document counts by stem, keeping stems supported by enough toxic documents.

    A single long text can contain many forms of a stem, so the counts are scaled down until the
    toxic count equals the stem's support. A ``witness`` document shared by ``n`` mostly toxic forms
    contributes only ``1 + ln n`` to that support.
    """
    length = F.length("word")
    toxic = col("toxic")
    clean = col("clean")
    stem_lengths = sequence(
        greatest(length - LONGEST_ENDING, lit(SHORTEST_STEM)), length
    )
    stem = explode(transform(stem_lengths, lambda n: left("word", n)))
    forms = word_counts.filter(length >= SHORTEST_STEM).withColumn("word", stem)
    forms_per_doc = forms.filter(toxic > clean).groupBy("word", "witness").count()
    # Decimal sums are order-independent, which keeps reruns deterministic.
    support = F.sum((1 + log("count")).cast("decimal(9,6)")).cast("double")
    candidates = staged(
        forms_per_doc.groupBy("word")
        .agg(when(F.count("*") >= _MIN_SUPPORTING_DOCS, support).alias("support"))
        .filter(col("support") >= min_support)
    )
    size_bytes = (
        candidates.agg(F.sum(octet_length("word") + _ROW_BYTES)).first()[0] or 0
    )
    by_stem = forms.join(broadcast_if_small(candidates, size_bytes), "word").groupBy(
        "word", "support"
    )
    scaled_counts = by_stem.agg(F.sum(clean) * col("support") / F.sum(toxic))
    return scaled_counts.toDF("word", "toxic", "clean")


def _select_toxic_terms(
    word_counts: DataFrame, labeled_docs: DataFrame, limit: int | None
) -> tuple[dict[str, float], dict[str, float]]:
    """Return weights for significantly toxic words and stems, correcting for multiple testing."""
    base_rate = labeled_docs.agg(avg(col("toxic").cast("int"))).first()[0]
    if base_rate in (None, 0, 1):
        return {}, {}
    toxic, clean = col("toxic"), col("clean")
    repeated_words = word_counts.filter(toxic + clean > 1)
    min_log_ratio = math.log(1 + repeated_words.count())
    toxic_share = toxic / (toxic + clean)
    log_likelihood_ratio = sum(
        when(count > 0, count * log(count / (toxic + clean) / expected)).otherwise(0)
        for count, expected in ((toxic, base_rate), (clean, 1 - base_rate))
    )

    def compute_weights(counts: DataFrame) -> dict[str, float]:
        significant = counts.filter(
            (toxic_share >= (1 + base_rate) / 2)
            & (log_likelihood_ratio >= min_log_ratio)
        )
        return dict(
            _collect_words(
                significant.select("word", toxic / (toxic + clean + 1)), limit
            )
        )

    # Below this support, even a stem absent from all clean documents would not be significant.
    return compute_weights(repeated_words), compute_weights(
        _count_docs_by_stem(word_counts, min_log_ratio / -math.log(base_rate))
    )


def _find_benign_near_matches(
    word_counts: DataFrame, lexicon: Lexicon, limit: int | None
) -> frozenset[str]:
    """Find fuzzy lexicon matches that occur in multiple clean documents and fewer toxic ones."""

    def filter_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        detector = AbuseDetector(lexicon)
        for batch in batches:
            yield batch.filter(
                [detector.weigh(word) > 0 for word in batch["word"].to_pylist()]
            )

    benign_words = word_counts.filter(col("clean") > greatest("toxic", lit(1))).select(
        "word"
    )
    near_matches = benign_words.mapInArrow(filter_matches, benign_words.schema)
    return frozenset(row.word for row in _collect_words(near_matches, limit))


def _collect_words(words: DataFrame, limit: int | None) -> list[Row]:
    """Collect and sort all rows. Raise above ``limit``, since truncating would change scores."""
    rows = words.collect() if limit is None else words.take(limit + 1)
    if limit is not None and len(rows) > limit:
        raise ValueError(
            f"more than max_terms={limit} terms, stems or neighbours qualify"
        )
    return sorted(rows)
