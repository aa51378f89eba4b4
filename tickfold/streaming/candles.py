"""Streaming candle views: hourly OHLC bars that reflect corrections, and a trade-candle join."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnull, sequence
from pyspark.sql.streaming import StreamingQuery

from tickfold.functions.times import (
    HOUR,
    MINUTE,
    bucket_index,
    bucket_start,
    elapsed_microseconds,
    add_microseconds,
    utc_date,
)
from tickfold.functions.values import all_not_null
from tickfold.plans.candles.charts import bar_prices, roll_up
from tickfold.plans.candles.series import CANDLE_KEY, VERSION_ORDER, get_latest_candles
from tickfold.sinks.tables import BATCH
from tickfold.sinks.warehouse import Warehouse
from tickfold.sources.dataset import stream_table
from tickfold.streaming.event_log import EventLog
from tickfold.streaming.trades import is_on_time

HOURLY_BARS = "gold_live_ohlc_hourly"
MATCHES = "trade_candle_matches"

# Trade prices are rounded to cents and candle prices aren't.
PRICE_TOLERANCE = 0.01

_TRADE_COLUMNS = ("product_id", "trade_id", "trade_timestamp", "price")
_CANDLE_COLUMNS = ("product_id", "start", "low", "high")


def start_hourly_bars(warehouse: Warehouse, candles: DataFrame) -> StreamingQuery:
    """Maintain hourly OHLC bars from the latest version of each one-minute candle.

    A correction can lower a high, so bars can't be updated incrementally. Instead, all versions
    are logged and each batch recomputes the affected bars from the event log.
    """
    event_log = EventLog(warehouse, f"{HOURLY_BARS}_candles", "start")
    bars_table = warehouse.merge_table(HOURLY_BARS, "day")
    merge_keys = ["time_hour", "product_id"]
    hour = bucket_start("start", HOUR)

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        new_df = event_log.add(batch_id, batch_df)
        latest_df = get_latest_candles(
            event_log.around(new_df, "start"), last_batch=F.max(BATCH)
        )
        bars = roll_up(
            latest_df, hour.alias("time_hour"), last_batch=F.max("last_batch")
        )
        updated_bars = bars.filter(col("last_batch") == batch_id).select(
            *merge_keys,
            *bar_prices(),
            col("volume").alias("hourly_volume"),
            "candle_count",
            utc_date("time_hour").alias("day"),
        )
        bars_table.merge(batch_id, updated_bars, merge_keys)

    valid_candles = candles.filter(all_not_null(*CANDLE_KEY)).select(
        *CANDLE_KEY, *VERSION_ORDER
    )
    return warehouse.for_each_batch(HOURLY_BARS, valid_candles, process_batch)


def match_trades_to_candles(trades: DataFrame, candles: DataFrame) -> DataFrame:
    """Join each trade to every candle covering its timestamp, and flag out-of-range prices.

    A candle that isn't minute-aligned is exploded into both minute buckets that it overlaps, which
    keeps this an equi-join.
    """
    minute_buckets = sequence(
        bucket_index("start", MINUTE),
        bucket_index(add_microseconds("start", MINUTE - 1), MINUTE),
    )
    price = col("price").cast("double")
    in_range = price.between(
        col("low") - PRICE_TOLERANCE, col("high") + PRICE_TOLERANCE
    )
    return (
        trades.withColumn("minute", bucket_index("trade_timestamp", MINUTE))
        .join(
            candles.withColumn("minute", explode(minute_buckets)),
            ["minute", "product_id"],
        )
        .filter(elapsed_microseconds("start", "trade_timestamp").between(0, MINUTE - 1))
        .select(*_TRADE_COLUMNS, col("start").alias("candle_start"), "low", "high")
        .withColumn("out_of_range", ~in_range)
    )


def start_trade_matching(
    warehouse: Warehouse,
    trades: DataFrame,
    candles: DataFrame,
    allowed_delay: int = HOUR,
) -> StreamingQuery:
    """Join on-time trades to closed candles regardless of arrival order, and append the matches.

    Both sides are deduplicated and logged. Each batch joins its new trades to all logged candles,
    and its new candles to trades from earlier batches, so every pair is emitted exactly once.
    """
    trade_log = EventLog(warehouse, f"{MATCHES}_trades", "trade_timestamp")
    candle_log = EventLog(warehouse, f"{MATCHES}_candles", "start")
    table = warehouse.append_table(MATCHES)
    is_trade = isnull("start")

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        new_trades = trade_log.add_unseen(
            batch_id, batch_df.filter(is_trade).select(*_TRADE_COLUMNS)
        )
        new_candles = candle_log.add_unseen(
            batch_id, batch_df.filter(~is_trade).select(*_CANDLE_COLUMNS)
        )
        logged_candles = candle_log.around(
            new_trades, "trade_timestamp", margin=-MINUTE
        )
        logged_trades = trade_log.around(new_candles, "start", margin=MINUTE)
        deferred_matches = match_trades_to_candles(
            logged_trades.filter(col(BATCH) < batch_id), new_candles
        )
        table.append(
            batch_id,
            match_trades_to_candles(new_trades, logged_candles).unionByName(
                deferred_matches
            ),
        )

    on_time_trades = trades.filter(is_on_time(allowed_delay)).select(*_TRADE_COLUMNS)
    closed_candles = candles.filter(
        elapsed_microseconds("start", "ingested_at").between(MINUTE, allowed_delay)
    )
    combined_df = on_time_trades.unionByName(
        closed_candles.select(*_CANDLE_COLUMNS).filter(all_not_null("low", "high")),
        allowMissingColumns=True,
    )
    return warehouse.for_each_batch(MATCHES, combined_df, process_batch)


def stream_ohlc_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the candle history and return the hourly OHLC bars."""
    warehouse = Warehouse.of(spark)
    start_hourly_bars(
        warehouse, stream_table(spark, data_dir, "candle_history")
    ).awaitTermination()
    return warehouse.read(HOURLY_BARS).drop("day")


def stream_trade_candle_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the trade and candle histories and return trades joined to their closed candles."""
    warehouse = Warehouse.of(spark)
    trades = stream_table(spark, data_dir, "trade_history")
    candles = stream_table(spark, data_dir, "candle_history")
    start_trade_matching(warehouse, trades, candles).awaitTermination()
    return warehouse.read(MATCHES).drop(BATCH)
