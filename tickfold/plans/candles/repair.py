"""Validate candles and rebuild invalid or missing ones from captured trades."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exists,
    forall,
    isnull,
    struct,
    when,
)

from tickfold.functions.times import MINUTE, bucket_start, elapsed_microseconds
from tickfold.functions.values import is_finite, all_not_null
from tickfold.operators.ranking import max_row_per_key
from tickfold.plans.candles.series import (
    CANDLE_KEY,
    PRICE_COLUMNS,
    OHLCV_COLUMNS,
    get_latest_candles,
)
from tickfold.plans.trades.bars import time_bars
from tickfold.sources.dataset import read_table


def fault_conditions() -> dict[str, Column]:
    """Return validation failure conditions by name. Each is null if it can't be evaluated."""
    high, low = col("high"), col("low")
    has_invalid_price = exists(
        array(*PRICE_COLUMNS),
        lambda price: (price > high) | (price < low) | (price <= 0),
    )
    return {
        "unfinished": elapsed_microseconds("start", "ingested_at") < MINUTE,
        "incomplete": exists(array(*OHLCV_COLUMNS), isnull),
        "impossible": has_invalid_price | (col("volume") < 0),
    }


def _deduplicate_by_minute(candles: DataFrame) -> DataFrame:
    """Keep one candle per product and minute with its ``fault``. Prefer valid, then earliest."""
    conditions = fault_conditions()
    conditions["impossible"] |= ~forall(array(*OHLCV_COLUMNS), is_finite)
    fault = coalesce(*(when(condition, name) for name, condition in conditions.items()))
    minute_start = bucket_start("start", MINUTE)
    flagged_candles = get_latest_candles(candles).select(
        "product_id",
        minute_start.alias("start"),
        fault.isNull().alias("is_sound"),
        elapsed_microseconds("start", minute_start).alias("earliness"),
        struct(*OHLCV_COLUMNS).alias("reported"),
        fault.alias("fault"),
    )
    return max_row_per_key(
        flagged_candles, CANDLE_KEY, ["is_sound", "earliness", "reported", "fault"]
    )


def repair_candles(candles: DataFrame, trades: DataFrame) -> DataFrame:
    """Return one candle per product and UTC minute, rebuilt from trades if invalid or missing.

    ``fault`` holds the failure reason. ``origin`` is 'exchange' for a valid candle, which is
    preferred because it includes trades the poller missed, and 'trades' for a rebuilt one. If a
    rebuild isn't possible because the minute has no trades or a trade price was rounded to zero,
    ``origin`` is 'unrepaired' and any exchange values are kept.
    """
    bar_cols = [*(col(f"{name}_price") for name in PRICE_COLUMNS), col("volume")]
    candle_struct = struct(
        *(
            value.cast("double").alias(name)
            for name, value in zip(OHLCV_COLUMNS, bar_cols)
        )
    )
    rebuilt_candles = time_bars(trades).select(
        "product_id",
        col("bar_start").alias("start"),
        when(col("low_price") > 0, candle_struct).alias("rebuilt"),
    )
    is_repaired = all_not_null("fault", "rebuilt")
    origin = (
        when(isnull("fault"), "exchange")
        .when(is_repaired, "trades")
        .otherwise("unrepaired")
    )
    return (
        _deduplicate_by_minute(candles)
        .join(rebuilt_candles, list(CANDLE_KEY), "full")
        .withColumn(
            "fault", when(isnull("reported"), "missing").otherwise(col("fault"))
        )
        .withColumn(
            "chosen", when(is_repaired, col("rebuilt")).otherwise(col("reported"))
        )
        .select("product_id", "start", "chosen.*", origin.alias("origin"), "fault")
    )


def repaired_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-minute candles, with missing and invalid ones rebuilt from trades."""
    candles = read_table(spark, data_dir, "candle_history")
    return repair_candles(candles, read_table(spark, data_dir, "trade_history"))
