"""Hourly OHLC and volume report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, unix_micros

from tickfold.functions.times import HOUR, bucket_start
from tickfold.sinks.warehouse import Warehouse
from tickfold.sources.dataset import read_table


def hourly_ohlc(candles: DataFrame, close_from: str = "open") -> DataFrame:
    """Aggregate candles into hourly bars per product, including duplicates and revisions.

    By default the closing price is the *open* of the hour's last candle, matching the existing
    report. Pass ``close_from="close"`` for the true close. If several rows share the first or
    last start time, the most recently ingested one is used.
    """
    start_micros = unix_micros("start")

    def get_price_at_max(sort_key: Column, price_column: str) -> Column:
        return F.max(struct(sort_key, "ingested_at", price_column))[price_column]

    return candles.groupBy(
        bucket_start("start", HOUR).alias("time_hour"), "product_id"
    ).agg(
        get_price_at_max(-start_micros, "open").alias("open_price"),
        F.max("high").alias("high_price"),
        F.min("low").alias("low_price"),
        get_price_at_max(start_micros, close_from).alias("close_price"),
        F.sum("volume").alias("hourly_volume"),
    )


def gold_ohlc_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the existing hourly OHLC report, which uses the last candle's open as the close."""
    report = hourly_ohlc(read_table(spark, data_dir, "candle_history"))
    return Warehouse.of(spark).refresh("gold_ohlc_hourly", report)


def ohlc_hourly_true_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly OHLC bars using the last candle's close as the closing price."""
    return hourly_ohlc(
        read_table(spark, data_dir, "candle_history"), close_from="close"
    )
