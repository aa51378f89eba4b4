"""OHLCV bars, forward-filled series and top-mover rankings for price charts."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    timestamp_micros,
    when,
    zeroifnull,
)

from tickfold.functions.times import HOUR, MINUTE, bucket_index, bucket_start, utc_date
from tickfold.functions.values import is_finite_positive
from tickfold.operators.ranking import top_per_key
from tickfold.plans.candles.series import (
    PRICE_COLUMNS,
    get_valid_closes,
    get_latest_candles,
)
from tickfold.sources.dataset import read_table


def roll_up(
    candles: DataFrame, *bucket_cols: Column | str, **aggregates: Column
) -> DataFrame:
    """Aggregate deduplicated candles by product and bucket, adding a ``candle_count``.

    The result keeps the candle columns, so it can be rolled up again.
    """
    candle_count = (
        F.sum("candle_count") if "candle_count" in candles.columns else count("*")
    )
    return candles.groupBy("product_id", *bucket_cols).agg(
        F.min("start").alias("start"),
        min_by("open", "start").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", "start").alias("close"),
        F.sum("volume").alias("volume"),
        candle_count.alias("candle_count"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )


def bar_prices() -> list[Column]:
    """Return the OHLC columns aliased with the ``_price`` suffix used in reports."""
    return [col(name).alias(f"{name}_price") for name in PRICE_COLUMNS]


def chart_bars(
    candle_history: DataFrame, interval_minutes: Sequence[int] = (5, 15, 60, 1440)
) -> DataFrame:
    """Resample candles to each interval, pre-aggregating at their greatest common divisor."""
    base_bars = roll_up(
        get_latest_candles(candle_history),
        bucket_index("start", math.gcd(*interval_minutes) * MINUTE).alias("bar"),
    )
    interval_micros = col("interval_minutes").cast("bigint") * MINUTE
    bars = roll_up(
        base_bars.withColumn("interval_minutes", explode(lit(list(interval_minutes)))),
        "interval_minutes",
        bucket_start("start", interval_micros).alias("bar_start"),
    )
    return bars.select(
        "product_id",
        "interval_minutes",
        "bar_start",
        *bar_prices(),
        "volume",
        "candle_count",
    )


def forward_fill_hourly_closes(
    candle_history: DataFrame, max_stale_hours: int = 168
) -> DataFrame:
    """Return each product's hourly closes from its first to its last observed hour.

    Hours without candles are forward-filled from the last close, for up to ``max_stale_hours``.
    """
    hourly_closes = (
        get_valid_closes(candle_history)
        .groupBy("product_id", bucket_index("start", HOUR).alias("hour"))
        .agg(max_by("close", "start").alias("close_price"), count("*").alias("candles"))
    )
    # Partitioning by product alone is safe: aggregation leaves at most 24 rows per product per day.
    next_hour = lead("hour").over(Window.partitionBy("product_id").orderBy("hour"))
    hours_to_fill = least(zeroifnull(next_hour - col("hour") - 1), lit(max_stale_hours))
    stale_hours = col("stale_hours")
    return (
        hourly_closes.withColumn("carried", hours_to_fill.cast("int"))
        .withColumn("stale_hours", explode(sequence(lit(0), "carried")))
        .select(
            "product_id",
            timestamp_micros((col("hour") + stale_hours) * HOUR).alias("time_hour"),
            "close_price",
            when(stale_hours == 0, col("candles")).otherwise(0).alias("candle_count"),
            stale_hours,
        )
    )


def top_movers(candle_history: DataFrame, k: int = 5) -> DataFrame:
    """Return each day's top ``k`` gainers and losers, measured from first open to last close."""
    candles = get_latest_candles(candle_history).filter(
        is_finite_positive("open", "close")
    )
    price_ratio = col("price_ratio")
    daily_changes = (
        roll_up(candles, utc_date("start").alias("trade_day"))
        .withColumn("price_ratio", col("close") / col("open"))
        .filter(price_ratio != 1)
        .withColumn("direction", when(price_ratio > 1, "gain").otherwise("loss"))
    )
    rank_order = [
        when(price_ratio > 1, -price_ratio).otherwise(price_ratio),
        col("product_id"),
    ]
    return top_per_key(daily_changes, ["trade_day", "direction"], rank_order, k).select(
        "trade_day",
        "direction",
        "place",
        "product_id",
        col("open").alias("open_price"),
        col("close").alias("close_price"),
        price_ratio,
    )


def ohlc_chart_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 5-minute, 15-minute, hourly and daily bars, each using its last candle's close."""
    return chart_bars(read_table(spark, data_dir, "candle_history"))


def hourly_close_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a forward-filled hourly price series for each product."""
    return forward_fill_hourly_closes(read_table(spark, data_dir, "candle_history"))


def top_movers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's top five gainers and losers."""
    return top_movers(read_table(spark, data_dir, "candle_history"))
