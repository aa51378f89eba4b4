"""Small monitoring tables streamed directly from the multiplexed topic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lit,
    min_by,
    octet_length,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from tickfold.functions.hashes import hash_bucket
from tickfold.functions.times import HOUR, MINUTE, bucket_start, utc_date
from tickfold.functions.values import is_finite_positive, all_not_null
from tickfold.functions.wire import read_double, read_epoch_seconds
from tickfold.plans.feed.routing import events, route
from tickfold.plans.feed.silver import typed_candles
from tickfold.schemas import (
    CANDLE,
    KINDS,
    POSITION_COLUMNS,
    PRODUCT,
    TICKER,
    string_struct_type,
)
from tickfold.session import state_partitions
from tickfold.sinks.warehouse import Warehouse
from tickfold.sources.dataset import read_table
from tickfold.sources.records import stream_bronze

ROUTE_COUNTS = "route_counts"
MARKET_BOARD = "market_board"
PRICE_ALERTS = "price_alerts"
# These aggregates have one row per product or four per window, so a few state partitions suffice.
STATE_PARTITIONS_SETTING = "spark.tickfold.statePartitions"


def _start_upsert_query(
    warehouse: Warehouse,
    name: str,
    agg_df: DataFrame,
    merge_keys: Sequence[str],
    partition_by: str,
) -> StreamingQuery:
    """Start a query that upserts the updated rows of a streaming aggregation in each batch."""
    table = warehouse.merge_table(name, partition_by)

    def upsert_batch(batch_id: int, batch_df: DataFrame) -> None:
        if table.needs(batch_id):
            table.merge(batch_id, batch_df, merge_keys)
        else:
            # An already committed batch must still be evaluated for Spark's state store to update.
            batch_df.write.format("noop").mode("append").save()

    num_partitions = int(warehouse.spark.conf.get(STATE_PARTITIONS_SETTING, "8"))
    with state_partitions(warehouse.spark, num_partitions):
        return warehouse.for_each_batch(name, agg_df, upsert_batch)


def start_route_counts(
    warehouse: Warehouse, bronze: DataFrame, width: int = 5 * MINUTE
) -> StreamingQuery:
    """Maintain message and byte counts per route and window, including unroutable messages."""
    size_bytes = zeroifnull(octet_length("record_value")).cast("bigint")
    counts = bronze.groupBy(
        route().alias("route"),
        bucket_start("record_timestamp", width).alias("window_start"),
    ).agg(
        count("*").alias("messages"),
        F.sum(size_bytes).alias("total_bytes"),
        F.max(size_bytes).alias("max_bytes"),
    )
    output_df = counts.withColumn("day", utc_date("window_start"))
    return _start_upsert_query(
        warehouse, ROUTE_COUNTS, output_df, ["route", "window_start"], "day"
    )


def market_board(bronze: DataFrame) -> DataFrame:
    """Return each product's latest quote, snapshot price and candle close.

    Quotes and snapshots are ordered by ingestion time; candles by start, then ingestion time.
    """
    price_fields = ("best_bid", "best_ask", "price", "close")
    payload = col("payload")
    messages = (
        events(
            bronze,
            KINDS,
            string_struct_type([*price_fields, "start"]),
            POSITION_COLUMNS,
        )
        .filter(all_not_null("product_id", "ingested_at"))
        .withColumns({name: read_double(payload[name]) for name in price_fields})
        .withColumn("start", read_epoch_seconds(payload["start"]))
    )

    def get_latest(event_type: str, is_valid: Column, *columns: str) -> Column:
        return F.max(
            when((col("event_type") == event_type) & is_valid, struct(*columns))
        )

    ingestion_order = ("ingested_at", *POSITION_COLUMNS)
    has_quotes = all_not_null("best_bid", "best_ask")
    quote = get_latest(TICKER, has_quotes, *ingestion_order, "best_bid", "best_ask")
    snapshot = get_latest(PRODUCT, col("price") > 0, *ingestion_order, "price")
    candle = get_latest(
        CANDLE, all_not_null("start", "close"), "start", *ingestion_order, "close"
    )
    return messages.groupBy("product_id").agg(
        quote["ingested_at"].alias("quoted_at"),
        quote["best_bid"].alias("best_bid"),
        quote["best_ask"].alias("best_ask"),
        snapshot["ingested_at"].alias("snapshot_at"),
        snapshot["price"].alias("snapshot_price"),
        candle["start"].alias("candle_start"),
        candle["close"].alias("candle_close"),
    )


def start_market_board(warehouse: Warehouse, bronze: DataFrame) -> StreamingQuery:
    """Maintain the market board table by upserting the products updated in each batch."""
    num_buckets = warehouse.product_buckets(MARKET_BOARD)
    board = market_board(bronze).withColumn(
        "bucket", hash_bucket("product_id", num_buckets)
    )
    return _start_upsert_query(warehouse, MARKET_BOARD, board, ["product_id"], "bucket")


def close_ranges(history: DataFrame) -> DataFrame:
    """Return each product's minimum and maximum close, using only finite, positive prices."""
    return (
        history.filter(is_finite_positive("close"))
        .groupBy("product_id")
        .agg(F.min("close").alias("least"), F.max("close").alias("greatest"))
    )


def find_price_breaches(candles: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return an alert row for each candle that closes outside its product's price range."""
    is_up = col("close") > col("greatest")
    is_down = col("close") < col("least")
    return (
        candles.filter(isnotnull("start") & is_finite_positive("close"))
        .join(ranges, "product_id")
        .filter(is_up | is_down)
        .select(
            "product_id",
            when(is_up, "up").otherwise("down").alias("direction"),
            bucket_start("start", HOUR).alias("alert_hour"),
            col("start").alias("first_start"),
            when(is_up, col("greatest")).otherwise(col("least")).alias("threshold"),
            col("close").alias("extreme_close"),
        )
    )


def start_price_alerts(
    warehouse: Warehouse, candles: DataFrame, history: DataFrame
) -> StreamingQuery:
    """Maintain one alert per product, direction and hour for closes outside the historical range.

    Later breaches update an alert but keep its ``raised_in_batch``, so it is raised only once.
    """
    merge_keys = ["product_id", "direction", "alert_hour"]
    table = warehouse.merge_table(PRICE_ALERTS, "day")
    ranges = warehouse.refresh("close_ranges", close_ranges(history))

    def aggregate_alerts(alerts: DataFrame) -> DataFrame:
        is_up = col("direction") == "up"
        extreme_close = when(is_up, F.max("extreme_close")).otherwise(
            F.min("extreme_close")
        )
        return alerts.groupBy(*merge_keys).agg(
            F.min("first_start").alias("first_start"),
            min_by("threshold", "raised_in_batch").alias("threshold"),
            extreme_close.alias("extreme_close"),
            F.min("raised_in_batch").alias("raised_in_batch"),
            utc_date("alert_hour").alias("day"),
        )

    def upsert_alerts(batch_id: int, breaches: DataFrame) -> None:
        alerts = aggregate_alerts(
            breaches.withColumn("raised_in_batch", lit(batch_id).cast("bigint"))
        )
        table.merge(batch_id, alerts, merge_keys, aggregate_alerts)

    return warehouse.for_each_batch(
        PRICE_ALERTS, find_price_breaches(candles, ranges), upsert_alerts
    )


def stream_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full topic and return message and byte counts per route and 5-minute window."""
    warehouse = Warehouse.of(spark)
    start_route_counts(warehouse, stream_bronze(spark, data_dir)).awaitTermination()
    return warehouse.read(ROUTE_COUNTS).drop("day")


def stream_market_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full topic and return each product's latest quote, price and close."""
    warehouse = Warehouse.of(spark)
    start_market_board(warehouse, stream_bronze(spark, data_dir)).awaitTermination()
    return warehouse.read(MARKET_BOARD).drop("bucket")


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic's candles and return alerts for closes outside the historical range."""
    warehouse = Warehouse.of(spark)
    candles = typed_candles(stream_bronze(spark, data_dir))
    history = read_table(spark, data_dir, "candle_history")
    start_price_alerts(warehouse, candles, history).awaitTermination()
    return warehouse.read(PRICE_ALERTS).drop("raised_in_batch", "day")
