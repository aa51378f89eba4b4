"""Versioned report tables with snapshot isolation for readers.

A refresh writes a new data folder, then publishes a versioned manifest listing the active folders.
Readers see either the complete old snapshot or the complete new one, and a failed refresh leaves
the table unchanged. Superseded folders are retained for readers that still use them.
"""

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickfold.files import Location
from tickfold.sinks.tables import ROWS_PER_FILE

_DAY_COLUMN = "report_day"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class ReportTable:
    """A single-writer versioned table. Each refresh may record a progress marker, ``mark``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.data = Location(spark, f"{path}/data")
        self._versions = Location(spark, f"{path}/versions")

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return self._version() > 0

    def mark(self) -> object:
        """Return the progress marker of the last refresh."""
        return self._current()["mark"]

    def read(self) -> DataFrame:
        """Read the current snapshot. Later refreshes don't affect the returned DataFrame."""
        manifest = self._current()
        paths = (
            f"{self.data.path}/{folder}" for folder in manifest["folders"].values()
        )
        return self.spark.read.schema(StructType.fromJson(manifest["schema"])).parquet(
            *paths
        )

    def read_days(self, days: Iterable[str | None]) -> DataFrame:
        """Read the given days from the current snapshot of a report written by ``replace_days``."""
        manifest = self._current()
        partitions = {f"{_DAY_COLUMN}={day or _NULL_PARTITION}" for day in days}
        folders = (
            folder for name, folder in manifest["folders"].items() if name in partitions
        )
        paths = (f"{self.data.path}/{folder}" for folder in folders)
        return self.spark.read.schema(StructType.fromJson(manifest["schema"])).parquet(
            *paths
        )

    def declare(self, schema: StructType) -> None:
        """Create an empty report if it doesn't exist."""
        if not self.exists():
            self._publish(schema, {}, None)

    def replace(self, df: DataFrame, mark: object = None) -> None:
        """Replace all rows with ``df``."""
        folder = self._write(df)
        self._publish(df.schema, {folder: folder}, mark)

    def append(self, df: DataFrame, mark: object = None) -> None:
        """Append ``df`` to the report."""
        folder = self._write(df)
        self._publish(df.schema, self._current()["folders"] | {folder: folder}, mark)

    def replace_days(self, df: DataFrame, day: Column, mark: object = None) -> None:
        """Overwrite the day partitions in ``df``. Don't mix with ``replace`` or ``append``."""
        folder = self._write(
            df.withColumn(_DAY_COLUMN, day).hint("rebalance", _DAY_COLUMN), _DAY_COLUMN
        )
        partitions = (
            name
            for name in (self.data / folder).names()
            if name.startswith(_DAY_COLUMN)
        )
        day_folders = {name: f"{folder}/{name}" for name in partitions}
        self._publish(df.schema, self._current()["folders"] | day_folders, mark)

    def _version(self) -> int:
        return max(
            (int(name) for name in self._versions.names() if name.isdigit()), default=0
        )

    def _current(self) -> dict:
        if version := self._version():
            return json.loads((self._versions / version).read_text())
        return {"folders": {}, "mark": None}

    def _write(self, df: DataFrame, *partition_by: str) -> str:
        folder = self.data.new_temporary_folder("refresh")
        writer = df.write.mode("append").option("maxRecordsPerFile", ROWS_PER_FILE)
        try:
            writer.partitionBy(*partition_by).parquet(folder.path)
        except Exception:
            folder.remove()
            raise
        return folder.path.rpartition("/")[2]

    def _publish(
        self, schema: StructType, folders: dict[str, str], mark: object
    ) -> None:
        manifest = {"schema": schema.jsonValue(), "folders": folders, "mark": mark}
        (self._versions / (self._version() + 1)).create(json.dumps(manifest))
