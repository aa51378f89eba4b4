"""Storage for a deployment's tables and streaming checkpoints."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickfold.files import Location
from tickfold.scratch import scratch_folder
from tickfold.sinks.checkpoints import require_pending_files
from tickfold.sinks.reports import ReportTable
from tickfold.sinks.tables import AppendTable, MergeTable, DerivedTable
from tickfold.sources.dataset import file_stream_options

WAREHOUSE_SETTING = "spark.tickfold.warehouse"
BUCKETS_SETTING = "spark.tickfold.productBuckets"


@dataclass(frozen=True)
class Warehouse:
    """Named tables under ``tables_root`` and one checkpoint per stream under ``checkpoints_root``.

    Streams default to the ``availableNow`` trigger, which suits scheduled runs. With a
    ``trigger_interval`` such as "30 seconds" they keep running instead.
    """

    spark: SparkSession
    tables_root: str
    checkpoints_root: str
    trigger_interval: str | None = None

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> "Warehouse":
        """Return a warehouse with its tables and checkpoints under ``root``."""
        return cls(spark, f"{root}/tables", f"{root}/checkpoints")

    @classmethod
    def of(cls, spark: SparkSession) -> "Warehouse":
        """Return the session's configured warehouse, or create a temporary one."""
        root = spark.conf.get(WAREHOUSE_SETTING, None) or scratch_folder(
            spark, "warehouse"
        )
        return cls.at(spark, root)

    def path(self, name: str) -> str:
        """Return the path of the table ``name``."""
        return f"{self.tables_root}/{name}"

    def table(self, name: str, *partition_by: str) -> DerivedTable:
        """Return a table that supports reads and full or partition overwrites."""
        return DerivedTable(self.spark, self.path(name), *partition_by)

    def append_table(self, name: str, *partition_by: str) -> AppendTable:
        """Return an append-only table that is written in numbered batches."""
        return AppendTable(self.spark, self.path(name), *partition_by)

    def merge_table(self, name: str, partition_by: str) -> MergeTable:
        """Return a table that supports upserts."""
        return MergeTable(self.spark, self.path(name), partition_by)

    def product_buckets(self, name: str) -> int:
        """Return the product bucket count of the table ``name``, which is fixed on first use."""
        file = Location(self.spark, f"{self.path(name)}/buckets")
        if not file.exists():
            file.create(self.spark.conf.get(BUCKETS_SETTING, "8"))
        return int(file.read_text())

    def report(self, name: str) -> ReportTable:
        """Return a table that gives readers a consistent snapshot, even during a refresh."""
        return ReportTable(self.spark, self.path(name))

    def has(self, name: str) -> bool:
        """Return whether the table ``name`` exists."""
        return self.report(name).exists() or self.table(name).schema() is not None

    def read(self, name: str) -> DataFrame:
        """Read the table ``name``."""
        report = self.report(name)
        return report.read() if report.exists() else self.table(name).read()

    def read_stream(self, name: str, bounded: bool = True) -> DataFrame:
        """Stream a table written by ``append_stream``, limiting micro-batch size if ``bounded``."""
        return self.table(name).read_stream(**file_stream_options(self.spark, bounded))

    def checkpoint(self, name: str) -> Location:
        """Return the checkpoint location of the stream ``name``."""
        return Location(self.spark, f"{self.checkpoints_root}/{name}")

    def refresh(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the report ``name`` with ``df`` and return the new snapshot."""
        report = self.report(name)
        report.replace(df)
        return report.read()

    def append_stream(
        self, name: str, df: DataFrame, *partition_by: str
    ) -> StreamingQuery:
        """Append a stream to the table ``name`` with atomic, exactly-once batch commits."""
        table = self.table(name)
        existing_schema = table.schema()
        if (
            existing_schema
            and existing_schema.simpleString() != df.schema.simpleString()
        ):
            raise ValueError(
                f"{table.folder.path} was written with other columns, by another job"
            )
        table.declare(df.schema)
        writer = df.writeStream.format("parquet").option("path", table.data.path)
        return self._start(name, writer.partitionBy(*partition_by))

    def for_each_batch(
        self, name: str, df: DataFrame, handler: Callable[[int, DataFrame], object]
    ) -> StreamingQuery:
        """Call ``handler`` with each micro-batch's id and rows. Interrupted batches are replayed."""
        writer = df.writeStream.foreachBatch(
            lambda batch, batch_id: handler(batch_id, batch)
        )
        return self._start(name, writer.outputMode("update"))

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        checkpoint = self.checkpoint(name)
        require_pending_files(checkpoint)
        if self.trigger_interval:
            writer = writer.trigger(processingTime=self.trigger_interval)
        else:
            writer = writer.trigger(availableNow=True)
        return writer.option("checkpointLocation", checkpoint.path).start()
