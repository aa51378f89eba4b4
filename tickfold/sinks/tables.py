"""Parquet tables with idempotent overwrite, append and merge.

Data is stored as plain partitioned Parquet under ``<path>/data``, so any tool can read it.
Stored alongside are the schema, which keeps an empty table readable, and a commit marker for every
applied batch. Each table supports one writer at a time.
"""

import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tickfold.files import Location
from tickfold.scratch import materialized

ROWS_PER_FILE = 5_000_000
BATCH = "batch"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def partition_values(df: DataFrame, column: str) -> list[str | None]:
    """Collect distinct partition values as strings. Their count doesn't grow with data volume."""
    return [
        row[0] for row in df.select(col(column).cast("string")).distinct().collect()
    ]


class DerivedTable:
    """A table derived from other tables, refreshed by a full or partition overwrite."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *partition_by: str,
        rows_per_file: int = ROWS_PER_FILE,
    ):
        self.spark = spark
        self.folder = Location(spark, path)
        self.data = self.folder / "data"
        self.partition_columns = list(partition_by)
        self.rows_per_file = rows_per_file
        self._schemas = self.folder / "schema"

    def _schema_version(self) -> int:
        return sum(name.isdigit() for name in self._schemas.names())

    def schema(self) -> StructType | None:
        """Return the latest declared schema, or None before the first write."""
        version = self._schema_version()
        if not version:
            return None
        return StructType.fromJson(json.loads((self._schemas / version).read_text()))

    def declare(self, schema: StructType) -> None:
        """Record the table's schema. Columns missing from older files are read as null."""
        current_schema = self.schema()
        schema = schema.toNullable()
        if current_schema is None and not self.data.is_empty():
            raise ValueError(
                f"{self.data.path} holds files that don't belong to a table"
            )
        if schema != current_schema:
            (self._schemas / (self._schema_version() + 1)).create(schema.json())

    def read(self) -> DataFrame:
        """Read the whole table."""
        return self._load(self.spark.read, self.data.path)

    def read_stream(self, **options: str) -> DataFrame:
        """Stream committed rows from a table that another stream appends to."""
        return self._load(self.spark.readStream.options(**options), self.data.path)

    def partitions_from(self, days: Sequence[str]) -> list[str]:
        """List the day partitions on or after ``min(days)``, or none if ``days`` is empty."""
        stored_days = (name.partition("=")[2] for name in self.data.names())
        return [day for day in stored_days if days and day >= min(days)]

    def read_partitions(self, values: Iterable[str | None]) -> DataFrame:
        """Read the given values of the first partition column, without listing other partitions."""
        return self._read_folders(
            sorted(self._folder_names(values) & set(self.data.names()))
        )

    def _read_folders(self, folders: Sequence[str]) -> DataFrame:
        reader = (
            self.spark.read.option("basePath", self.data.path)
            if folders
            else self.spark.read
        )
        return self._load(reader, *(f"{self.data.path}/{name}" for name in folders))

    def _folder_names(self, values: Iterable[str | None]) -> set[str]:
        return {
            f"{self.partition_columns[0]}={value or _NULL_PARTITION}"
            for value in values
        }

    def _load(
        self, reader: DataFrameReader | DataStreamReader, *paths: str
    ) -> DataFrame:
        schema = self.schema()
        if schema is None:
            raise FileNotFoundError(f"no table has been written at {self.folder.path}")
        return reader.schema(schema).parquet(*paths).select(*schema.names)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table."""
        self.declare(df.schema)
        self._write(self._clustered(df), self.data, "static")

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df`` and leave the others unchanged."""
        self.declare(df.schema)
        self._write(self._clustered(df), self.data, "dynamic")

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance so that small partitions get one task each and large ones are split."""
        return (
            df.hint("rebalance", *self.partition_columns)
            if self.partition_columns
            else df
        )

    def _write(
        self,
        df: DataFrame,
        target: Location,
        overwrite_mode: str,
        *subpartition_by: str,
    ) -> None:
        (
            df.write.mode("overwrite")
            .options(
                partitionOverwriteMode=overwrite_mode,
                maxRecordsPerFile=self.rows_per_file,
            )
            .partitionBy(*self.partition_columns, *subpartition_by)
            .parquet(target.path)
        )


class BatchedTable(DerivedTable):
    """An incrementally updated table that tracks which batches have been applied."""

    def is_new(self) -> bool:
        """Return True if no batch has been applied yet."""
        return (self.folder / "applied").is_empty()

    def has_applied(self, batch_id: int | str) -> bool:
        """Return whether the batch has been committed."""
        return (self.folder / f"applied/{batch_id}").exists()

    def batch_count(self) -> int:
        """Return the number of committed batches."""
        return len((self.folder / "applied").names())

    def numbered_batches(self) -> list[int]:
        """Return the sorted ids of committed batches, ignoring non-numeric ids."""
        return sorted(
            int(name) for name in (self.folder / "applied").names() if name.isdigit()
        )

    def _mark_applied(self, batch_id: int | str) -> None:
        (self.folder / f"applied/{batch_id}").touch()


class AppendTable(BatchedTable):
    """An append-only table. Each batch has its own partition folders, which a retry overwrites."""

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Append ``df`` with its batch id in the ``batch`` column, unless already applied."""
        if self.has_applied(batch_id):
            return
        df = df.withColumn(BATCH, lit(batch_id).cast("bigint"))
        self.declare(df.schema)
        self._write(self._clustered(df), self.data, "dynamic", BATCH)
        self._mark_applied(batch_id)

    def partitions_of(self, batch_id: int) -> list[str | None]:
        """Return the partition values that a batch wrote to, as strings."""
        values = (
            name.partition("=")[2]
            for name in self.data.folders_with(f"{BATCH}={batch_id}")
        )
        return [None if value == _NULL_PARTITION else value for value in values]

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read one batch of a partitioned table, without listing other batches' folders."""
        name = f"{BATCH}={batch_id}"
        return self._read_folders(
            [f"{folder}/{name}" for folder in self.data.folders_with(name)]
        )

    def read_batches(self, batch_ids: Iterable[int]) -> DataFrame:
        """Read the given batches of an unpartitioned table."""
        names = (f"{BATCH}={batch_id}" for batch_id in batch_ids)
        return self._read_folders(
            [name for name in names if (self.data / name).exists()]
        )

    def read_before(self, batch_id: int) -> DataFrame:
        """Read earlier batches, excluding any rows from an interrupted attempt at ``batch_id``."""
        return self.read().filter(col(BATCH) < batch_id)


class MergeTable(BatchedTable):
    """A partitioned table that is updated by merging changes into its existing rows.

    Partition overwrites aren't atomic, and these partitions can't be recomputed from upstream.
    New data is therefore fully staged first, and republished from staging after an interruption.
    """

    def recover(self) -> None:
        """Finish publishing any interrupted batch that was fully staged."""
        staging = self.folder / "staged"
        for name in staging.names():
            if (staging / f"{name}/ready").exists():
                self._publish(staging / name)

    def needs(self, batch_id: int | str) -> bool:
        """Run ``recover``, then return whether ``batch_id`` still needs to be applied."""
        self.recover()
        return not self.has_applied(batch_id)

    def merge(
        self,
        batch_id: int | str,
        changes: DataFrame,
        keys: Sequence[str],
        reduce: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Idempotently upsert ``changes`` on non-null ``keys``, rewriting only affected partitions.

        Matching rows are replaced by default. If ``reduce`` is given, it receives the union of the
        matching rows and the changes, and must aggregate them into rows with the same schema.
        """
        if not self.needs(batch_id):
            return
        if self.is_new():
            self.commit(batch_id, changes)
            return
        with materialized(changes) as updates:
            existing = self.read_partitions(
                partition_values(updates, self.partition_columns[0])
            )
            unchanged = existing.join(updates, list(keys), "left_anti")
            if reduce is not None:
                updates = reduce(
                    existing.join(updates, list(keys), "left_semi").unionByName(updates)
                )
            self.commit(batch_id, unchanged.unionByName(updates))

    def commit(
        self, batch_id: int | str, df: DataFrame, replaces: Iterable[str] = ()
    ) -> None:
        """Overwrite the partitions present in ``df``. Callers must check ``needs`` first.

        Partitions listed in ``replaces`` are truncated if ``df`` has no rows for them.
        """
        if self.is_new():
            self.overwrite(df)
            self._mark_applied(batch_id)
            return
        staged = (self.folder / "staged").new_temporary_folder("batch")
        self._write(self._clustered(df), staged / "data", "static")
        folders = sorted(self._folder_names(replaces))
        (staged / "ready").create(
            json.dumps({"batch_id": batch_id, "replaces": folders})
        )
        self._publish(staged)
        staged.remove()

    def _publish(self, staged: Location) -> None:
        manifest = json.loads((staged / "ready").read_text())
        if self.has_applied(manifest["batch_id"]):
            return
        staged_data = staged / "data"
        df = self.spark.read.schema(self.schema()).parquet(staged_data.path)
        self._write(df, self.data, "dynamic")
        empty_df = df.drop(*self.partition_columns).limit(0)
        for stale_partition in set(manifest["replaces"]) - set(staged_data.names()):
            empty_df.write.mode("overwrite").parquet((self.data / stale_partition).path)
        self._mark_applied(manifest["batch_id"])
