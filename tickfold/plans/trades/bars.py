"""OHLCV time bars and volume bars aggregated from trades."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, min_by, struct, zeroifnull

from tickfold.functions.times import MINUTE, bucket_start
from tickfold.functions.trades import signed_amount, trade_sort_keys
from tickfold.functions.values import floor_div
from tickfold.operators.running import RunningAggregate, Span, running
from tickfold.operators.slices import balanced_slices
from tickfold.plans.trades.unique import get_timestamped_trades
from tickfold.sources.dataset import read_table


def _ohlcv_aggregates(order: Column) -> list[Column]:
    return [
        min_by("price", order).alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        max_by("price", order).alias("close_price"),
        F.sum("size").alias("volume"),
    ]


def time_bars(trade_records: DataFrame, bucket_width: int = MINUTE) -> DataFrame:
    """Build one OHLCV bar per product and time bucket. ``net_volume`` is buy minus sell volume."""
    zero_size = lit(0).cast(trade_records.schema["size"].dataType)
    return (
        get_timestamped_trades(trade_records)
        .groupBy(
            bucket_start("trade_timestamp", bucket_width).alias("bar_start"),
            "product_id",
        )
        .agg(
            *_ohlcv_aggregates(struct(*trade_sort_keys())),
            F.sum(signed_amount(col("size")).otherwise(zero_size)).alias("net_volume"),
            count("*").alias("trade_count"),
        )
        .selectExpr("product_id", "* EXCEPT (product_id)")
    )


def equal_volume_bars(trade_records: DataFrame, bar_volume: int = 100) -> DataFrame:
    """Build volume bars of ``bar_volume`` units over each product's full history.

    Trades aren't split across bars: each is assigned by the cumulative volume preceding it.
    """
    slices = balanced_slices(trade_records, "product_id", *trade_sort_keys())
    aggregates = {"earlier_volume": RunningAggregate(F.sum, col("size"), Span.BEFORE)}
    trades = running(
        get_timestamped_trades(trade_records),
        ["product_id"],
        trade_sort_keys(),
        slices,
        aggregates,
    )
    preceding_volume = zeroifnull("earlier_volume")
    bar_number = floor_div(preceding_volume, bar_volume).alias("bar_number")
    return trades.groupBy("product_id", bar_number).agg(
        F.min("trade_timestamp").alias("opened_at"),
        F.max("trade_timestamp").alias("closed_at"),
        *_ohlcv_aggregates(preceding_volume),
        count("*").alias("trade_count"),
    )


def trade_bars_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-minute OHLCV bars with net order flow."""
    return time_bars(read_table(spark, data_dir, "trade_history"))


def volume_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each product's trades into volume bars of 100 units."""
    return equal_volume_bars(read_table(spark, data_dir, "trade_history"))
