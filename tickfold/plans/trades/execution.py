"""Execution quality metrics: running VWAP, time-weighted quotes and post-trade markouts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    length,
    lit,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tickfold.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    bucket_index,
    add_microseconds,
)
from tickfold.functions.trades import (
    BUY,
    SELL,
    VOLUME_TYPE,
    signed_amount,
    traded_value,
)
from tickfold.functions.values import is_finite_positive, all_not_null, safe_divide
from tickfold.operators.asof import MATCH, asof_join
from tickfold.operators.joins import lookup_join
from tickfold.operators.ranking import max_row_per_key
from tickfold.operators.running import RunningAggregate, Span, running
from tickfold.operators.slices import balanced_slices, balanced_slices_with_tiebreak
from tickfold.plans.trades.unique import get_timestamped_trades
from tickfold.sources.dataset import read_table


def cumulative_vwap(deliveries: DataFrame) -> DataFrame:
    """Compute running volume and VWAP per product and UTC day, through each trade's timestamp.

    Any number of trades may share a timestamp. A hot key too large for one slice is split by trade
    id, and its first trade carries the key's totals so that every slice includes the full sum.
    """
    trades = get_timestamped_trades(deliveries).filter(all_not_null("product_id"))
    key_columns = ["product_id", "trade_timestamp"]
    amounts = {"volume": col("size"), "value": traded_value()}
    slices, is_hot_key = balanced_slices_with_tiebreak(
        deliveries, *key_columns, "trade_id"
    )
    totals = (F.sum(amount).alias(name) for name, amount in amounts.items())
    trade = struct("trade_id")
    first_trade = col("first_trade")
    hot_key_totals = (
        trades.filter(is_hot_key)
        .groupBy(key_columns)
        .agg(F.min(trade).alias("first_trade"), *totals)
    )

    def get_increment(name: str) -> Column:
        return when(first_trade.isNull(), amounts[name]).when(
            first_trade == trade, col(name)
        )

    # Safe to broadcast: there are no more hot keys than slices, and the slice count is bounded.
    return running(
        lookup_join(trades, broadcast(hot_key_totals), key_columns, "left"),
        ["product_id", "trade_day"],
        ["trade_timestamp"],
        slices,
        {name: RunningAggregate(F.sum, get_increment(name)) for name in amounts},
    ).select(
        "product_id",
        "trade_id",
        "trade_timestamp",
        "price",
        col("volume").cast(VOLUME_TYPE).alias("running_volume"),
        safe_divide("value", "volume").alias("running_vwap"),
    )


def _shift_by_horizons(trades: DataFrame, horizons_seconds: Sequence[int]) -> DataFrame:
    """Explode trades by horizon and shift their timestamps; ``traded_at`` keeps the original."""
    horizon = col("horizon_seconds").cast("bigint") * SECOND
    return (
        trades.withColumnRenamed("trade_timestamp", "traded_at")
        .withColumn("horizon_seconds", explode(lit(list(horizons_seconds))))
        .withColumn("trade_timestamp", add_microseconds("traded_at", horizon))
    )


def markouts(
    deliveries: DataFrame, horizons_seconds: Sequence[int] = (60, 300)
) -> DataFrame:
    """Aggregate the markouts of buys and sells per product, side and horizon.

    A trade is marked at the price of its product's last trade within the horizon after it, and
    is unmarked if there is none.
    """
    trades = get_timestamped_trades(deliveries)
    marks = max_row_per_key(
        trades.withColumn("digits", length("trade_id")),
        ["trade_timestamp", "product_id"],
        ["digits", "trade_id", "price"],
    )
    positions = _shift_by_horizons(
        trades.filter(col("side").isin(BUY, SELL)), horizons_seconds
    )
    marks_and_positions = _shift_by_horizons(deliveries, [0, *horizons_seconds])
    slices = balanced_slices(
        marks_and_positions, "product_id", "trade_timestamp", "trade_id"
    )
    marked = asof_join(positions, marks, "product_id", "trade_timestamp", slices)

    mark = col(MATCH)
    is_marked = mark["trade_timestamp"] > col("traded_at")
    unit_pnl = when(is_marked, signed_amount(mark["price"] - col("price")))
    return marked.groupBy("product_id", "side", "horizon_seconds").agg(
        count("*").alias("trade_count"),
        count_if(is_marked).alias("marked_trades"),
        count_if(unit_pnl > 0).alias("gaining_trades"),
        F.sum(when(is_marked, col("size"))).alias("marked_volume"),
        F.sum(unit_pnl * col("size")).alias("markout_value"),
    )


def filter_valid_quotes(deliveries: DataFrame) -> DataFrame:
    """Keep deliveries with an ingestion time and a finite, positive, uncrossed quote."""
    return deliveries.filter(all_not_null("ingested_at")).filter(
        is_finite_positive("best_bid", "best_ask")
        & (col("best_ask") >= col("best_bid"))
    )


def time_weighted_quotes(
    deliveries: DataFrame, max_quote_age: int = 5 * MINUTE
) -> DataFrame:
    """Compute the time-weighted mean mid price and spread per product and hour.

    A quote is valid until the product's next quote, for at most ``max_quote_age`` microseconds.
    """
    valid_quotes = filter_valid_quotes(deliveries)
    quotes = running(
        max_row_per_key(
            valid_quotes, ["ingested_at", "product_id"], ["best_bid", "best_ask"]
        ),
        ["product_id"],
        ["ingested_at"],
        balanced_slices(deliveries, "product_id", "ingested_at"),
        {"next_at": RunningAggregate(F.min, col("ingested_at"), Span.BEFORE)},
        descending=True,
    ).withColumn(
        "held_until", least("next_at", add_microseconds("ingested_at", max_quote_age))
    )

    hours = sequence(
        bucket_index("ingested_at", HOUR),
        bucket_index(add_microseconds("held_until", -1), HOUR),
    )
    hour_start = col("hour") * HOUR
    duration = least(unix_micros("held_until"), hour_start + HOUR) - greatest(
        unix_micros("ingested_at"), hour_start
    )

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * duration) / F.sum(duration)

    mid = (col("best_bid") + col("best_ask")) / 2
    spread = col("best_ask") - col("best_bid")
    return (
        quotes.withColumn("hour", explode(hours))
        .groupBy("product_id", timestamp_micros(hour_start).alias("time_hour"))
        .agg(
            (F.sum(duration) / SECOND).alias("covered_seconds"),
            weighted_mean(mid).alias("twap_mid"),
            weighted_mean(spread).alias("mean_spread"),
            weighted_mean(10_000 * spread / mid).alias("mean_spread_bps"),
        )
    )


def running_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trade with its running daily volume and VWAP."""
    return cumulative_vwap(read_table(spark, data_dir, "trade_history"))


def trade_markouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one- and five-minute markouts for buys and sells."""
    return markouts(read_table(spark, data_dir, "trade_history"))


def quote_spread_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time-weighted mid price and spread per product and hour."""
    return time_weighted_quotes(read_table(spark, data_dir, "trade_history"))
