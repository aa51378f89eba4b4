"""Decode Kafka records into bronze rows and text previews."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8

from tickfold.schemas import MESSAGE_COLUMN, POSITION_COLUMNS
from tickfold.sources.dataset import read_table, stream_table


def to_bronze(records: DataFrame) -> DataFrame:
    """Convert Kafka records to bronze rows losslessly, adding the value as unparsed text."""
    return records.select(
        "record_key",
        "record_value",
        "topic",
        *POSITION_COLUMNS,
        "record_timestamp",
        "timestamp_type",
        _decode_utf8("record_value").alias(MESSAGE_COLUMN),
    )


def preview_records(records: DataFrame) -> DataFrame:
    """Return each record's key and value as text, with its topic, partition and offset."""
    return records.select(
        _decode_utf8("record_key").alias("key_text"),
        _decode_utf8("record_value").alias("value_text"),
        "topic",
        *POSITION_COLUMNS,
    )


def _decode_utf8(column_name: str) -> Column:
    return make_valid_utf8(col(column_name).cast("string"))


def ensure_message_column(records: DataFrame) -> DataFrame:
    """Derive the bronze message column from ``record_value`` if it is missing."""
    if MESSAGE_COLUMN in records.columns:
        return records
    # Skip UTF-8 validation: the text is only parsed, and each pushed-down filter would revalidate.
    return records.withColumn(MESSAGE_COLUMN, col("record_value").cast("string"))


def read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a dataset's topic records as bronze rows, without writing the bronze table."""
    return ensure_message_column(read_table(spark, data_dir, "topic_records"))


def stream_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a dataset's topic records as bronze rows, without writing the bronze table."""
    return ensure_message_column(stream_table(spark, data_dir, "topic_records"))
