"""Helpers for materializing the steps of a long job while limiting intermediate disk usage."""

import uuid
from contextlib import ExitStack
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tickfold.files import Location
from tickfold.scratch import materialized, scratch_folder
from tickfold.session import overridden, shuffle_partitions

BROADCAST_BYTES = 32 * 1024**2
_MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# These features would keep extra copies of large, already compressed values in memory for no gain.
_PLAIN_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
}


def write_parquet(
    df: DataFrame, path: str, *partition_by: str, **options: object
) -> None:
    """Write a new Parquet table with shuffle file cleanup enabled."""
    with overridden(df.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
        df.write.options(**options).partitionBy(*partition_by).parquet(path)


def staged(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in shared scratch storage and read it back."""
    path = f"{scratch_folder(df.sparkSession, 'step')}/data"
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_in_scope(scope: ExitStack, df: DataFrame) -> DataFrame:
    """Materialize ``df`` like ``staged``, releasing the storage when ``scope`` exits."""
    with overridden(df.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
        return scope.enter_context(materialized(df))


def write_bucketed(df: DataFrame, path: str, key: str) -> DataFrame:
    """Write Parquet bucketed by ``key``, one bucket per shuffle partition, and return the table.

    The write does not shuffle: each task writes one file per bucket it has rows for. The input
    should therefore have a few large rows or already be partitioned by ``key``. Values are written
    without compression or dictionary encoding. Shuffle files are cleaned up as in ``write_parquet``.
    """
    spark = df.sparkSession
    table_name = f"tickfold_{uuid.uuid4().hex}"
    writer = df.write.options(**_PLAIN_PARQUET_OPTIONS).bucketBy(
        shuffle_partitions(spark), key
    )
    # A few concurrent file writers let a task skip sorting its rows by bucket.
    with overridden(spark, _SHUFFLE_CLEANUP_SETTING, "true"), overridden(
        spark, _MAX_WRITERS_SETTING, 8
    ):
        writer.saveAsTable(
            table_name, "parquet", path=unquote(Location(spark, path).uri())
        )
    try:
        # Spark preserves bucketing through a union only if the columns have no table qualifier.
        return spark.table(table_name).toDF(*df.columns)
    finally:
        # Bucketing requires a catalog table. The files and DataFrame stay valid after it is dropped.
        spark.sql(f"DROP TABLE {table_name}")


def stage_bucketed(
    df: DataFrame, key: str, scope: ExitStack | None = None
) -> DataFrame:
    """Stage ``df`` bucketed by ``key`` so that later grouping by that key avoids a shuffle.

    If ``scope`` is given, the staged files are deleted when it exits.
    """
    spark = df.sparkSession
    folder = Location(spark, scratch_folder(spark, "buckets")).new_temporary_folder(
        "rows"
    )
    if scope is not None:
        scope.callback(folder.remove)
    return write_bucketed(df, f"{folder.path}/data", key)


def broadcast_if_small(df: DataFrame, size_in_bytes: int) -> DataFrame:
    """Add a broadcast hint to ``df`` if its measured size is at most ``BROADCAST_BYTES``."""
    return broadcast(df) if size_in_bytes <= BROADCAST_BYTES else df
