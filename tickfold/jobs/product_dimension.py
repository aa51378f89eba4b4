"""A Type 2 slowly changing dimension (SCD2) of each product's status and order limits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct
from pyspark.sql.streaming import StreamingQuery

from tickfold.functions.hashes import hash_bucket
from tickfold.functions.times import HOUR, bucket_index
from tickfold.functions.values import all_not_null
from tickfold.operators.joins import lookup_join
from tickfold.operators.ranking import max_row_per_key
from tickfold.operators.running import (
    RunningAggregate,
    Span,
    previous,
    row_number,
    running,
)
from tickfold.operators.slices import fixed_slices
from tickfold.plans.feed.silver import PRODUCTS
from tickfold.scratch import materialized
from tickfold.sinks.warehouse import Warehouse
from tickfold.sources.dataset import read_table
from tickfold.sources.records import stream_bronze

TRACKED_COLUMNS = ("status", "post_only", "base_min_size", "quote_min_size")

_SNAPSHOT_KEY = ("ingested_at", "product_id")
_HISTORY_BATCH_ID = -1


def select_tracked_settings(snapshots: DataFrame) -> DataFrame:
    """Select the key and tracked columns, dropping snapshots with a null product or timestamp."""
    return snapshots.filter(all_not_null(*_SNAPSHOT_KEY)).select(
        *_SNAPSHOT_KEY, *TRACKED_COLUMNS
    )


def detect_setting_changes(settings: DataFrame) -> DataFrame:
    """Return each product's first snapshot and every snapshot that differs from its predecessor."""
    with_previous = running(
        max_row_per_key(settings, _SNAPSHOT_KEY, TRACKED_COLUMNS),
        ["product_id"],
        ["ingested_at"],
        fixed_slices(bucket_index("ingested_at", HOUR)),
        {"before": previous("ingested_at", struct(*TRACKED_COLUMNS).alias("settings"))},
    )
    return with_previous.filter(
        ~col("before.settings").eqNullSafe(struct(*TRACKED_COLUMNS))
    ).drop("before")


def build_scd2_versions(changes: DataFrame) -> DataFrame:
    """Convert changes to SCD2 versions, numbered from 1 and each valid until the next begins."""
    versions = running(
        changes.withColumnRenamed("ingested_at", "valid_from"),
        ["product_id"],
        ["valid_from"],
        fixed_slices(bucket_index("valid_from", HOUR)),
        {
            "valid_to": RunningAggregate(F.min, col("valid_from"), Span.BEFORE),
            "from_last": row_number(),
            "versions": RunningAggregate(F.sum, lit(1), Span.WHOLE),
        },
        descending=True,
    )
    return versions.select(
        "product_id",
        (col("versions") - col("from_last") + 1).cast("int").alias("version"),
        *TRACKED_COLUMNS,
        "valid_from",
        "valid_to",
        isnull("valid_to").alias("is_current"),
    )


class ProductDimension:
    """The SCD2 table, plus a narrow log of all snapshots for handling late-arriving data.

    A late snapshot can split a version, and only the log records when the old values were next
    seen. A merge rereads each product's log from its earliest new snapshot onward and uses the
    existing versions for anything earlier. The result is equivalent to a full rebuild.
    """

    NAME = "product_versions"

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.buckets = warehouse.product_buckets(self.NAME)
        self.log = warehouse.append_table("product_settings", PRODUCTS.day_column)
        self.table = warehouse.merge_table(self.NAME, "bucket")

    def merge(self, batch_id: int, snapshots: DataFrame) -> None:
        """Append a batch of snapshots to the log and recompute the affected products' versions."""
        if not self.table.needs(batch_id):
            return
        self.log.append(batch_id, PRODUCTS.with_day(select_tracked_settings(snapshots)))
        with materialized(
            detect_setting_changes(self._settings_around(batch_id))
        ) as changes:
            bucket = hash_bucket("product_id", self.buckets)
            versions = build_scd2_versions(changes).withColumn("bucket", bucket)
            self.table.merge(batch_id, versions, ["product_id"])

    def _settings_around(self, batch_id: int) -> DataFrame:
        batch_df = self.log.read_batch(batch_id)
        batch_days = self.log.partitions_of(batch_id)
        if self.table.is_new():
            return batch_df
        cutoffs = batch_df.groupBy("product_id").agg(
            F.min("ingested_at").alias("since")
        )
        is_recent = col("ingested_at") >= col("since")
        snapshots = self.log.read_partitions(self.log.partitions_from(batch_days))
        versions = self.table.read().withColumnRenamed("valid_from", "ingested_at")
        recent_snapshots = lookup_join(snapshots, cutoffs, ["product_id"]).filter(
            is_recent
        )
        prior_versions = lookup_join(versions, cutoffs, ["product_id"]).filter(
            ~is_recent
        )
        return select_tracked_settings(recent_snapshots).unionByName(
            select_tracked_settings(prior_versions)
        )

    def start(self, history: DataFrame, snapshots: DataFrame) -> StreamingQuery:
        """Load the history if it isn't already loaded, then start merging a stream of snapshots."""
        self.merge(_HISTORY_BATCH_ID, history)
        return self.warehouse.for_each_batch(
            self.NAME, select_tracked_settings(snapshots), self.merge
        )

    def read(self) -> DataFrame:
        """Return all stored product versions."""
        return self.table.read().drop("bucket")


def product_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the SCD2 product dimension from historical and topic snapshots."""
    dimension = ProductDimension(Warehouse.of(spark))
    history = read_table(spark, data_dir, "product_history")
    dimension.start(
        history, PRODUCTS.typed(stream_bronze(spark, data_dir))
    ).awaitTermination()
    return dimension.read()
