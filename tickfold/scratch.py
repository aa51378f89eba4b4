"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tickfold.files import Location, TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tickfold-"))
    return context.getCheckpointDir()


def _create_temp_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    return Location(spark, _get_checkpoint_dir(spark)).new_temporary_folder(label)


def _write_and_reload(folder: str, rows: DataFrame) -> DataFrame:
    rows.write.parquet(f"{folder}/data")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/data")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder under ``spark.checkpoint.dir`` that is removed on application exit."""
    folder = _create_temp_folder(spark, label)
    folder.remove_at_exit()
    return folder.path


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back to truncate lineage and get size statistics."""
    return _write_and_reload(scratch_folder(rows.sparkSession, "rows"), rows)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` within a ``with`` block, so that micro-batches don't leak files."""
    folder = _create_temp_folder(rows.sparkSession, "rows")
    try:
        yield _write_and_reload(folder.path, rows)
    finally:
        folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
