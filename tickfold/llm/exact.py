"""Exact deduplication of batches against immutable snapshots, prefiltered by binary fuse filters.

Each batch is written as a snapshot: its distinct texts in hash buckets, a filter of each bucket's
digests, and the canonical id for each row. Duplicates within the batch are grouped by their bytes.
Its digests are then tested against the filters of the earlier snapshots, and only the positives
are looked up in their buckets and compared byte for byte, so neither a filter false positive nor
a digest collision can merge different texts.

Texts are equal if they are identical after collapsing each run of ASCII whitespace to one space.
"""

import json
import math
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    isnotnull,
    lit,
    min_by,
    percentile_approx,
    pmod,
    struct,
    when,
    xxhash64,
)

from tickfold.files import Location
from tickfold.functions.hashes import digest as sha256
from tickfold.llm.fuse_filter import FuseFilter
from tickfold.llm.steps import broadcast_if_small, staged, write_parquet
from tickfold.llm.survivors import deduplicate_by_group
from tickfold.llm.text import normalize_whitespace, text_key, sanitize_text
from tickfold.operators.joins import lookup_join
from tickfold.scratch import scratch_folder
from tickfold.session import shuffle_partitions

_MANIFEST_FILE = "manifest.json"
_SCHEMAS = {
    "texts": "digest binary, first_id long, text string, bucket int",
    "filters": "bucket int, filter binary",
    "members": "doc_id long, text_key long, digest binary, keep_id long",
}
_DIGEST_ROW_BYTES = 64
_DIGESTS_PER_BUCKET = 1_000_000


@dataclass(frozen=True, order=True)
class Snapshot:
    """Metadata for a committed batch."""

    number: int
    name: str
    folder: str
    buckets: int


class SnapshotStore:
    """A directory of snapshots. Supports only one writer at a time.

    The first snapshot fixes the number of ``buckets``, by default the session's shuffle partitions.
    Choose it so that the largest batch has about a million texts per bucket at most.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        buckets: int | None = None,
        digest: Callable[[Column], Column] = sha256,
    ):
        self._spark = spark
        self._root = Location(spark, path)
        self._digest = digest
        manifests = (
            self._root / name / _MANIFEST_FILE
            for name in self._root.folders_with(_MANIFEST_FILE)
        )
        self.snapshots = sorted(
            Snapshot(**json.loads(file.read_text())) for file in manifests
        )
        requested_buckets = buckets or shuffle_partitions(spark)
        self._buckets = (
            self.snapshots[0].buckets if self.snapshots else requested_buckets
        )

    def add(self, name: str, documents: DataFrame) -> DataFrame:
        """Store a batch, and return the ``doc_id``, ``digest`` and ``keep_id`` of each of its rows.

        ``keep_id`` is the minimum id for that text in the earliest snapshot containing it. Adding
        an existing name returns the stored result, and a failed attempt commits no snapshot.
        """
        snapshot = next(
            (existing for existing in self.snapshots if existing.name == name), None
        )
        if snapshot is None:
            number = len(self.snapshots)
            snapshot = Snapshot(
                number, name, f"{number:06d}-{uuid.uuid4().hex}", self._buckets
            )
            self._write(snapshot, documents)
            (self._root / snapshot.folder / _MANIFEST_FILE).create(
                json.dumps(asdict(snapshot))
            )
            self.snapshots.append(snapshot)
        return self._read(snapshot, "members").select("doc_id", "digest", "keep_id")

    def members(self) -> DataFrame:
        """Return the ``keep_id`` assignments of all snapshots. Requires at least one snapshot."""
        return reduce(
            DataFrame.union, (self._read(s, "members") for s in self.snapshots)
        )

    def _path(self, snapshot: Snapshot, table: str) -> str:
        return f"{self._root.path}/{snapshot.folder}/{table}"

    def _read(self, snapshot: Snapshot, table: str) -> DataFrame:
        df = self._spark.read.schema(_SCHEMAS[table]).parquet(
            self._path(snapshot, table)
        )
        return df.withColumn("snapshot", lit(snapshot.number))

    def _write(self, snapshot: Snapshot, documents: DataFrame) -> None:
        normalized = documents.select(
            col("doc_id").cast("long"),
            text_key().alias("text_key"),
            normalize_whitespace(sanitize_text()).alias("text"),
        )
        # Make the digest non-nullable, or the join's null check would compute it a second time.
        digest = coalesce(self._digest(col("text")), lit(b""))
        # Spark partitions the shuffle by the same hash, so each groupBy task writes whole buckets.
        bucket = pmod(F.hash("text"), lit(snapshot.buckets))
        distinct = normalized.groupBy("text").agg(F.min("doc_id").alias("first_id"))
        distinct = distinct.withColumns({"digest": digest, "bucket": bucket})
        write_parquet(distinct, self._path(snapshot, "texts"), "bucket")

        texts = self._read(snapshot, "texts").drop("snapshot")
        keys = texts.select("bucket", "digest", xxhash64("digest").alias("key"))
        by_bucket = keys.drop("digest").groupBy("bucket")
        filters = by_bucket.applyInArrow(_build_filter, _SCHEMAS["filters"])
        write_parquet(filters, self._path(snapshot, "filters"))
        members = _verdicts(
            normalized.withColumn("digest", digest), texts, self._stored(texts, keys)
        )
        write_parquet(members, self._path(snapshot, "members"))

    def _stored(self, texts: DataFrame, keys: DataFrame) -> DataFrame:
        """Return the ``texts`` found in an earlier snapshot, with their existing canonical ids."""
        empty = texts.select(
            "digest", "text", col("first_id").alias("stored_id")
        ).limit(0)
        if not self.snapshots:
            return empty
        filters = reduce(
            DataFrame.union, (self._read(s, "filters") for s in self.snapshots)
        )
        cogrouped = keys.groupBy("bucket").cogroup(filters.groupBy("bucket"))
        positives = staged(
            cogrouped.applyInArrow(
                _probe_filters, "bucket int, digest binary, snapshot int"
            )
        )
        hits = (
            positives.groupBy("snapshot")
            .agg(collect_set("bucket"), F.count("*"))
            .collect()
        )
        if not hits:
            return empty
        estimated_bytes = sum(count for _, _, count in hits) * _DIGEST_ROW_BYTES
        candidate_digests = broadcast_if_small(
            positives.select("digest"), estimated_bytes
        )
        buckets = (
            self._read(self.snapshots[number], "texts").filter(
                col("bucket").isin(bucket_ids)
            )
            for number, bucket_ids, _ in hits
        )
        stored = reduce(DataFrame.union, buckets).join(
            candidate_digests, "digest", "left_semi"
        )
        candidates = texts.join(candidate_digests, "digest", "left_semi").select(
            "digest", "text"
        )
        matches = candidates.join(stored, ["digest", "text"]).groupBy("digest", "text")
        snapshot_with_id = when(isnotnull("first_id"), col("snapshot"))
        return matches.agg(min_by("first_id", snapshot_with_id).alias("stored_id"))


def _build_filter(keys: pa.Table) -> pa.Table:
    fuse_filter = FuseFilter.build(keys["key"].to_numpy())
    return pa.table({"bucket": keys["bucket"][:1], "filter": [fuse_filter.to_bytes()]})


def _probe_filters(keys: pa.Table, filters: pa.Table) -> pa.Table:
    """Return one bucket's digests that pass a snapshot's filter, with the snapshot number."""
    probe_keys = keys["key"].to_numpy()
    fuse_filters = (FuseFilter.from_bytes(data.as_py()) for data in filters["filter"])
    hits = [
        np.flatnonzero(fuse_filter.may_contain(probe_keys))
        for fuse_filter in fuse_filters
    ]
    rows = keys.select(["bucket", "digest"]).take(
        np.concatenate([np.empty(0, int), *hits])
    )
    snapshots = (
        filters["snapshot"].to_numpy().repeat([len(indices) for indices in hits])
    )
    return rows.append_column("snapshot", pa.array(snapshots))


def _verdicts(rows: DataFrame, texts: DataFrame, stored: DataFrame) -> DataFrame:
    """Assign each row a ``keep_id`` by joining on digest, and also on text if digests collide."""

    def assign_keep_ids(df: DataFrame, *join_keys: str) -> DataFrame:
        ids = texts.join(
            stored.select(*join_keys, "stored_id"), list(join_keys), "left"
        ).select(*join_keys, coalesce("stored_id", "first_id").alias("keep_id"))
        return lookup_join(df, ids, join_keys).select(
            "doc_id", "text_key", "digest", "keep_id"
        )

    collisions = texts.groupBy("digest").count().filter(col("count") > 1)
    if collisions.isEmpty():
        return assign_keep_ids(rows, "digest")
    non_colliding, colliding = (
        rows.join(collisions, "digest", how) for how in ("left_anti", "left_semi")
    )
    return assign_keep_ids(non_colliding, "digest").union(
        assign_keep_ids(colliding, "digest", "text")
    )


def exact_duplicate_groups(documents: DataFrame, batches: int = 2) -> DataFrame:
    """Group exact duplicates by loading documents into a scratch store in ``batches`` id ranges.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the minimum id for that text, or null if
    all its ids are null), ``group_size`` and ``digest`` (SHA-256). Null text is treated as empty,
    and long texts are compared in full. Duplicate rows each count toward the size, and rows that
    share an id are grouped by text. Other columns are ignored, and empty input returns no rows.
    """
    members = _ingest_in_batches(documents, batches).withColumn(
        "group", struct("digest", "keep_id")
    )
    sizes = members.groupBy("group").agg(F.count("*").alias("group_size"))
    with_sizes = lookup_join(members, sizes, ["group"])
    return with_sizes.select("doc_id", "keep_id", "group_size", "digest")


def drop_exact_duplicates(documents: DataFrame, batches: int = 2) -> DataFrame:
    """Keep one row per ``exact_duplicate_groups`` group: the minimum id, with all its columns."""
    members = _ingest_in_batches(documents, batches).withColumn(
        "group", struct("digest", "keep_id")
    )
    return deduplicate_by_group(documents, members, "group")


def _ingest_in_batches(documents: DataFrame, batches: int) -> DataFrame:
    spark = documents.sparkSession
    doc_id = col("doc_id").cast("long")
    percentiles = [i / batches for i in range(batches)]
    row_count, lower_bounds = documents.agg(
        F.count("*"), percentile_approx(doc_id, percentiles)
    ).first()
    partitions = shuffle_partitions(spark)
    buckets = partitions * math.ceil(
        row_count / batches / partitions / _DIGESTS_PER_BUCKET
    )
    store = SnapshotStore(spark, scratch_folder(spark, "snapshots"), buckets)
    for boundary in sorted(set(lower_bounds[1:])) if lower_bounds else ():
        store.add(f"below {boundary}", documents.filter(doc_id < boundary))
        documents = documents.filter((doc_id >= boundary) | doc_id.isNull())
    store.add("the rest", documents)
    return store.members()
