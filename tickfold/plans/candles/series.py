"""Deduplicated candle series. A candle can arrive in partial, final and corrected versions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    date_from_unix_date,
    explode,
    isnotnull,
    log,
    sequence,
    sort_array,
    struct,
    unix_micros,
)

from tickfold.functions.times import DAY, MINUTE, bucket_index, add_microseconds
from tickfold.functions.values import is_finite_positive, all_not_null
from tickfold.operators.ranking import max_row_per_key
from tickfold.operators.running import RunningAggregate, running
from tickfold.operators.slices import fixed_slices

PRICE_COLUMNS = ("open", "high", "low", "close")
OHLCV_COLUMNS = (*PRICE_COLUMNS, "volume")
# Put start first because it sorts much faster than the low-cardinality product ID strings.
CANDLE_KEY = ("start", "product_id")
# Prefer the latest ingestion time, then the highest volume; break ties on the prices.
VERSION_ORDER = ("ingested_at", "volume", "close", "open", "high", "low")
# Returns with a standard deviation at or below this threshold are treated as constant.
NEGLIGIBLE_SPREAD = 1e-9


def get_latest_candles(
    candle_history: DataFrame, up_to: str = "low", **aggregates: Column
) -> DataFrame:
    """Return the latest version of each candle, with ``VERSION_ORDER`` columns through ``up_to``.

    Later columns only break ties and can't affect the returned values, so they can be pruned.
    """
    order_cols = VERSION_ORDER[: VERSION_ORDER.index(up_to) + 1]
    keyed_candles = candle_history.filter(all_not_null(*CANDLE_KEY))
    return max_row_per_key(keyed_candles, CANDLE_KEY, order_cols, **aggregates)


def get_valid_closes(candle_history: DataFrame) -> DataFrame:
    """Return the latest close of each candle, keeping only finite, positive values."""
    candles = get_latest_candles(candle_history, up_to="close").filter(
        is_finite_positive("close")
    )
    return candles.select("product_id", "start", "close")


def with_running_measures(
    candles: DataFrame, measures: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Add running aggregates over each product's full series, computed in daily slices."""
    day_slices = fixed_slices(bucket_index("start", DAY))
    return running(candles, ["product_id"], ["start"], day_slices, measures)


def minute_returns(candle_history: DataFrame) -> DataFrame:
    """Compute each close's one-minute ``log_return``, along with its ``trade_day``.

    Returns require a close exactly one minute earlier, so they never span a gap. The window is
    partitioned by product and day, with each day's last minute copied into the next partition.
    """
    candle_day = bucket_index("start", DAY)
    next_minute_day = bucket_index(add_microseconds("start", MINUTE), DAY)
    prev_minute_window = (
        Window.partitionBy("product_id", "trade_day")
        .orderBy(unix_micros("start"))
        .rangeBetween(-MINUTE, -MINUTE)
    )
    return (
        get_valid_closes(candle_history)
        .withColumn("day", explode(sequence(candle_day, next_minute_day)))
        .withColumn("trade_day", date_from_unix_date(col("day").cast("int")))
        .withColumn("earlier_close", F.max("close").over(prev_minute_window))
        .filter((col("day") == candle_day) & isnotnull("earlier_close"))
        .select(
            "product_id",
            "trade_day",
            "start",
            log(col("close") / col("earlier_close")).alias("log_return"),
        )
    )


def daily_return_arrays(candle_history: DataFrame) -> DataFrame:
    """Collect time-ordered ``starts`` and ``returns`` arrays for each product and day."""
    return_struct = struct(
        unix_micros("start").alias("starts"), col("log_return").alias("returns")
    )
    return (
        minute_returns(candle_history)
        .groupBy("product_id", "trade_day")
        .agg(sort_array(collect_list(return_struct)).alias("points"))
        .select("product_id", "trade_day", "points.starts", "points.returns")
    )
