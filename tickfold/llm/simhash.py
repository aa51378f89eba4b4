"""Near-duplicate detection using SimHash fingerprints and Golay-code fuzzy hashing.

Each fingerprint is split into three segments. If two fingerprints are within Hamming distance
``d``, then by the pigeonhole principle some segment differs in at most ``d // 3`` bits and the next
in at most ``2 * d // 3``. Each adjacent pair of segments yields bucket keys, using the raw bits of
a segment that must match exactly and the nearby codeword indices of one that may differ.
Fingerprints that share a bucket are candidates for comparison.
"""

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    coalesce,
    col,
    count,
    explode,
    lit,
)
from xxhash import xxh64_intdigest

from tickfold.llm.golay import NearbyCodewords
from tickfold.llm.steps import staged
from tickfold.llm.survivors import deduplicate_by_group
from tickfold.llm.text import split_lowercase_words, text_key, sanitize_text
from tickfold.operators.components import connected_components
from tickfold.operators.joins import lookup_join

MAX_DISTANCE = 5
BUCKET_LIMIT = 64
"""Maximum bucket size for pairwise fingerprint comparison."""
_HASH_SEED = 42
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
"""Bit offset and width of each segment."""


def fingerprint(text: bytes, shingle_size: int) -> int:
    """Compute a signed 64-bit SimHash from the bits set in over half of the word shingle hashes."""
    words = split_lowercase_words(text)
    width = min(shingle_size, len(words))
    shingles = map(b" ".join, zip(*(words[start:] for start in range(width))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
    )


def simhash_groups(
    documents: DataFrame, shingle_size: int = 3, max_distance: int = 2
) -> DataFrame:
    """Cluster documents transitively by fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row with ``doc_id``, ``fingerprint`` and ``component_id``, the minimum
    ID in the group (null if all its IDs are null). No match is missed, regardless of group size.

    A text with fewer than ``shingle_size`` words forms a single shingle. Null or blank text has
    fingerprint 0, which is matched like any other. Texts are never truncated. Duplicate rows and
    rows that share an ID are grouped by their text. Extra columns are ignored, and empty input
    produces an empty result.
    """
    members = _assign_components(documents, shingle_size, max_distance)
    return members.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame, shingle_size: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the lowest ID in each ``simhash_groups`` group, preserving all columns."""
    members = staged(_assign_components(documents, shingle_size, max_distance))
    return deduplicate_by_group(documents, members, "component")


def _assign_components(
    documents: DataFrame, shingle_size: int, max_distance: int
) -> DataFrame:
    @arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_size) for text in texts], pa.int64()
        )

    fingerprint_col = fingerprint_udf(sanitize_text().cast("binary")).alias(
        "fingerprint"
    )
    hashed = staged(
        documents.select("doc_id", text_key().alias("text_key"), fingerprint_col)
    )
    distinct = staged(
        hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    edges = fingerprint_links(distinct.select("fingerprint"), max_distance)
    components = connected_components(edges).toDF("fingerprint", "component")
    labelled = distinct.join(components, "fingerprint", "left").withColumn(
        "component", coalesce("component", "fingerprint")
    )
    min_ids = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return lookup_join(
        hashed, lookup_join(labelled, min_ids, ["component"]), ["fingerprint"]
    )


def fingerprint_links(
    fingerprints: DataFrame, max_distance: int, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Return edges that transitively connect all distinct fingerprints within ``max_distance``."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    probes = fingerprints.mapInArrow(
        lambda batches: _generate_probe_keys(batches, max_distance),
        "key long, fingerprint long, is_home boolean",
    )
    buckets = probes.groupBy("key").agg(
        count("*").alias("size"), F.max("is_home").alias("used")
    )
    candidate_buckets = buckets.filter(col("used") & (col("size") > 1))
    candidates = staged(lookup_join(probes, candidate_buckets, ["key"]))

    small_buckets = candidates.filter(col("size") <= bucket_limit)
    home_entries = small_buckets.filter("is_home").select(
        "key", col("fingerprint").alias("other")
    )
    distance = bit_count(col("fingerprint").bitwiseXOR(col("other")))
    verified = small_buckets.join(home_entries, "key").filter(
        distance.between(1, max_distance)
    )
    skewed = (
        candidates.filter(col("size") > bucket_limit).select("fingerprint").distinct()
    )
    return verified.select("fingerprint", "other").union(
        _links_by_midpoint(skewed, max_distance)
    )


def _generate_probe_keys(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield each fingerprint's home bucket keys, plus the larger keys to probe for neighbours."""
    tight_lookup, loose_lookup = (
        NearbyCodewords(radius).indices if radius else lambda bits: bits[:, None]
        for radius in (max_distance // 3, 2 * max_distance // 3)
    )
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        segments = [
            (fingerprints >> offset) & ((1 << width) - 1) for offset, width in _SEGMENTS
        ]
        for pair_index, segment in enumerate(segments):
            first = tight_lookup(segments[pair_index - 1])
            second = loose_lookup(segment)
            keys = pair_index << 48 | first[:, :, None] << 24 | second[:, None, :]
            keys = keys.reshape(len(fingerprints), -1)
            emit_mask = keys > keys[:, :1]
            emit_mask[:, 0] = True
            row, column = np.nonzero(emit_mask)
            yield pa.record_batch(
                {
                    "key": keys[row, column],
                    "fingerprint": fingerprints[row],
                    "is_home": column == 0,
                }
            )


def _links_by_midpoint(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Connect fingerprints from oversized buckets exactly, at a cost linear in their count.

    Any two matching fingerprints have a midpoint within half of ``max_distance`` of each, rounded
    down for one and up for the other. Every fingerprint within the outer radius of a midpoint is
    linked to the minimum fingerprint within its inner radius.
    """
    bits = [1 << position for position in range(63)] + [-(1 << 63)]
    inner_radius = max_distance // 2
    outer_radius = (max_distance + 1) // 2
    masks = np.array(
        [sum(combo) for n in range(outer_radius + 1) for combo in combinations(bits, n)]
    )
    midpoints = fingerprints.withColumn("flip", explode(lit(masks))).withColumn(
        "midpoint", col("fingerprint").bitwiseXOR(col("flip"))
    )
    inner_midpoints = midpoints.filter(bit_count("flip") <= inner_radius)
    representatives = inner_midpoints.groupBy("midpoint").agg(
        F.min("fingerprint").alias("other")
    )
    edges = midpoints.join(representatives, "midpoint").select("fingerprint", "other")
    return edges.filter(col("fingerprint") != col("other"))
