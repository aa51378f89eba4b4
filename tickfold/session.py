"""SparkSession setup with recommended settings for this package. They don't affect results."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Applied only where the deployment hasn't already set a value.
SUGGESTED_SETTINGS = {
    # Unlike the default INT96, this type has statistics that let readers skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Rows are nearly time-ordered, so a task can keep a few per-day writers open and skip sorting.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_STREAM_START_LOCK = threading.Lock()


def build_session(app_name: str = "tickfold") -> SparkSession:
    """Return the session configured by ``spark-submit``, or create a local one."""
    spark = SparkSession.builder.appName(app_name).getOrCreate()
    for key, value in SUGGESTED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING))


@contextmanager
def overridden(spark: SparkSession, setting: str, value: object) -> Iterator[None]:
    """Override a session setting within a ``with`` block."""
    previous_value = spark.conf.get(setting, None)
    spark.conf.set(setting, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, previous_value)


@contextmanager
def state_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Use ``count`` state store partitions for streams first started in this block.

    By default a stream has one state store per shuffle partition and commits each in every
    micro-batch. With small state on a large cluster, that overhead dominates the run time.
    """
    with _STREAM_START_LOCK, overridden(spark, _SHUFFLE_PARTITIONS_SETTING, count):
        yield
