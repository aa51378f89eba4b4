"""Streaming trade views, deduplicated so that redelivered trades are counted once."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    sequence,
)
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
from tickfold.functions.trades import total_volume, traded_value
from tickfold.functions.values import all_not_null, safe_divide
from tickfold.plans.feed.silver import TRADES
from tickfold.scratch import cached
from tickfold.sinks.tables import MergeTable, partition_values
from tickfold.sinks.warehouse import Warehouse
from tickfold.sources.dataset import stream_table
from tickfold.sources.records import stream_bronze
from tickfold.streaming.event_log import EventLog

DISTINCT_TRADES = "distinct_trades"
SLIDING_VWAP = "sliding_vwap"
LATE_TRADES = "late_trades"
SESSIONS = "trade_sessions"

# Rows that match on these columns are duplicates of the same trade.
_DEDUP_COLUMNS = ("product_id", "trade_id", "trade_timestamp", "price", "size")


def is_on_time(allowed_delay: int = HOUR) -> Column:
    """Check whether a trade was ingested within ``allowed_delay``. False if either time is null."""
    return coalesce(
        elapsed_microseconds("trade_timestamp", "ingested_at") <= allowed_delay,
        lit(False),
    )


def start_deduplication(warehouse: Warehouse, trades: DataFrame) -> StreamingQuery:
    """Append the first occurrence of each trade. An amended trade is appended as a new row."""
    event_log = EventLog(warehouse, DISTINCT_TRADES, "trade_timestamp")
    input_df = trades.select(
        "product_id", "trade_id", "trade_timestamp", "side", "price", "size"
    )
    return warehouse.for_each_batch(DISTINCT_TRADES, input_df, event_log.add_unseen)


def _aggregate_windows(parts: DataFrame) -> DataFrame:
    return parts.groupBy("product_id", "window_start", "window_end").agg(
        F.sum("trade_count").alias("trade_count"),
        total_volume("volume").alias("volume"),
        safe_divide(F.sum("value"), F.sum("volume")).alias("vwap"),
        F.sum("value").alias("value"),
        utc_date("window_start").alias("day"),
    )


def compute_sliding_vwap(
    trades: DataFrame, slide: int, slides_per_window: int
) -> DataFrame:
    """Compute totals and VWAP per product and sliding window.

    Trades are pre-aggregated per slide interval before being exploded into overlapping windows.
    """
    slide_start = bucket_start("trade_timestamp", slide).alias("slide")
    slide_totals = trades.groupBy("product_id", slide_start).agg(
        count("*").alias("trade_count"),
        F.sum("size").alias("volume"),
        F.sum(traded_value()).alias("value"),
    )
    return _aggregate_windows(
        slide_totals.withColumn("age", explode(lit(list(range(slides_per_window)))))
        .withColumn(
            "window_start",
            add_microseconds("slide", -col("age").cast("bigint") * slide),
        )
        .withColumn(
            "window_end", add_microseconds("window_start", slide * slides_per_window)
        )
    )


def start_sliding_vwap(
    warehouse: Warehouse,
    trades: DataFrame,
    slide: int = 5 * MINUTE,
    slides_per_window: int = 3,
    allowed_delay: int = HOUR,
) -> StreamingQuery:
    """Maintain a sliding VWAP of on-time trades and route other rows to the late trades table.

    Lateness is based on each row's timestamps, so it doesn't depend on batch boundaries.
    """
    event_log = EventLog(warehouse, f"{SLIDING_VWAP}_trades", "trade_timestamp")
    late_trades_table = warehouse.append_table(LATE_TRADES)
    vwap_table = warehouse.merge_table(SLIDING_VWAP, "day")
    on_time = is_on_time(allowed_delay)

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        late_trades_table.append(batch_id, batch_df.filter(~on_time))
        new_trades = event_log.add_unseen(
            batch_id, batch_df.filter(on_time).select(*_DEDUP_COLUMNS)
        )
        increments = compute_sliding_vwap(new_trades, slide, slides_per_window)
        vwap_table.merge(
            batch_id, increments, ["product_id", "window_start"], _aggregate_windows
        )

    return warehouse.for_each_batch(SLIDING_VWAP, trades, process_batch)


def _build_partial_sessions(trades: DataFrame, gap: int) -> DataFrame:
    """Pre-aggregate trades into partial sessions.

    Trades in the same time bucket of width ``gap`` always belong to the same session.
    """
    return (
        trades.groupBy(
            "product_id", bucket_index("trade_timestamp", gap).alias("bucket")
        )
        .agg(
            F.min("trade_timestamp").alias("session_start"),
            F.max("trade_timestamp").alias("session_end"),
            count("*").alias("trade_count"),
            total_volume("size").alias("volume"),
            F.min("price").alias("low_price"),
            F.max("price").alias("high_price"),
        )
        .drop("bucket")
    )


def _merge_sessions(partial_sessions: DataFrame, gap: int) -> DataFrame:
    """Merge partial sessions that are at most ``gap`` apart.

    Each product has few partial sessions per day, regardless of its trade count.
    """
    window = Window.partitionBy("product_id").orderBy("session_start", "session_end")
    prev_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions.withColumn(
            "after_pause", elapsed_microseconds(prev_end, "session_start") > gap
        )
        .withColumn("session", count_if("after_pause").over(window))
        .groupBy("product_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("trade_count").alias("trade_count"),
            total_volume("volume").alias("volume"),
            F.min("low_price").alias("low_price"),
            F.max("high_price").alias("high_price"),
        )
        .drop("session")
    )


def _add_date_columns(sessions: DataFrame) -> DataFrame:
    """Add the partition column, and date range columns whose statistics enable data skipping."""
    first_day = utc_date("session_start")
    last_day = utc_date("session_end")
    return sessions.withColumns(
        {"first_day": first_day, "last_day": last_day, "end_day": last_day}
    )


def _find_adjacent_sessions(
    partial_sessions: DataFrame, table: MergeTable, gap: int
) -> DataFrame:
    """Return stored sessions within ``gap`` of a new partial session for the same product."""
    search_ranges = partial_sessions.select(
        col("product_id").alias("product"),
        add_microseconds("session_start", -gap).alias("since"),
        add_microseconds("session_end", gap).alias("until"),
    )
    day_col = explode(sequence(utc_date("since"), utc_date("until"))).alias("day")
    days = partition_values(search_ranges.select(day_col), "day")
    day_filters = (
        f"first_day <= DATE '{day}' AND last_day >= DATE '{day}'" for day in days
    )
    candidates = table.read_partitions(table.partitions_from(days))
    join_condition = (
        "product_id = product AND session_end >= since AND session_start <= until"
    )
    return candidates.filter(" OR ".join(["false", *day_filters])).join(
        search_ranges, expr(join_condition), "left_semi"
    )


def start_sessions(
    warehouse: Warehouse, trades: DataFrame, gap: int = 5 * MINUTE
) -> StreamingQuery:
    """Sessionize trades per product, starting a new session after inactivity longer than ``gap``.

    A late trade may extend a session or merge two. Sessions are partitioned by end date, and each
    batch rewrites only the affected partitions.
    """
    event_log = EventLog(warehouse, f"{SESSIONS}_trades", "trade_timestamp")
    table = warehouse.merge_table(SESSIONS, "end_day")

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        if not table.needs(batch_id):
            return
        partial_sessions = _build_partial_sessions(
            event_log.add_unseen(batch_id, batch_df), gap
        )
        if table.is_new():
            table.commit(
                batch_id, _add_date_columns(_merge_sessions(partial_sessions, gap))
            )
            return
        with cached(_add_date_columns(partial_sessions)) as new_df, cached(
            _find_adjacent_sessions(new_df, table, gap)
        ) as adjacent_df:
            sessions_to_merge = new_df.unionByName(adjacent_df)
            affected_days = partition_values(sessions_to_merge, "end_day")
            existing_df = table.read_partitions(affected_days)
            unchanged_df = existing_df.join(
                adjacent_df, ["product_id", "session_start"], "left_anti"
            )
            merged_df = _add_date_columns(_merge_sessions(sessions_to_merge, gap))
            table.commit(
                batch_id, unchanged_df.unionByName(merged_df), replaces=affected_days
            )

    valid_trades = trades.filter(all_not_null("trade_timestamp")).select(
        *_DEDUP_COLUMNS
    )
    return warehouse.for_each_batch(SESSIONS, valid_trades, process_batch)


def stream_trade_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and return its trades, deduplicated across polls."""
    warehouse = Warehouse.of(spark)
    trades = TRADES.accepted(stream_bronze(spark, data_dir))
    start_deduplication(warehouse, trades).awaitTermination()
    return EventLog(warehouse, DISTINCT_TRADES, "trade_timestamp").read()


def stream_sliding_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the trade history and return VWAP over 15-minute windows with a 5-minute slide."""
    warehouse = Warehouse.of(spark)
    start_sliding_vwap(
        warehouse, stream_table(spark, data_dir, "trade_history")
    ).awaitTermination()
    return warehouse.read(SLIDING_VWAP).drop("value", "day")


def stream_trade_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the trade history and return each product's trade sessions."""
    warehouse = Warehouse.of(spark)
    start_sessions(
        warehouse, stream_table(spark, data_dir, "trade_history")
    ).awaitTermination()
    return warehouse.read(SESSIONS).drop("first_day", "last_day", "end_day")
