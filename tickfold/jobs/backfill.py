"""Backfills for what live ingestion missed: archived responses, messages and decimal precision."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, first, struct, when, zeroifnull

from tickfold.functions.hashes import digest
from tickfold.functions.json import parse_exact
from tickfold.functions.values import all_not_null
from tickfold.functions.wire import parse_decimal
from tickfold.jobs.fan_out import load_silver
from tickfold.plans.feed.envelopes import build_envelopes
from tickfold.plans.feed.routing import events
from tickfold.plans.feed.silver import raw_trades, trades_table
from tickfold.plans.gold.trading import daily_summary
from tickfold.schemas import (
    KINDS,
    MESSAGE_COLUMN,
    NARROW_TRADE_TYPES,
    WIDE_TRADE_TYPES,
    TradeTypes,
)
from tickfold.sinks.warehouse import Warehouse
from tickfold.sources.capture import split_lines
from tickfold.sources.dataset import read_table, stream_table
from tickfold.sources.records import read_bronze, stream_bronze

RESPONSES_BRONZE = "bronze_responses"
RECOVERED_BRONZE = "bronze_recovered"
BACKFILLED_SUMMARY = "gold_trade_summary_backfilled"
BACKFILLED_TRADES = trades_table(subject="trades_backfilled")
WIDE_TRADES = trades_table(WIDE_TRADE_TYPES, "trades_wide")


def backfill_responses(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Backfill bronze, silver and the daily report from a stream of archived responses.

    The live job loads silver from the stored envelopes. A rerun processes only new responses.
    """
    messages = build_envelopes(responses).select(
        "response_id", col("message").alias(MESSAGE_COLUMN)
    )
    warehouse.append_stream(RESPONSES_BRONZE, messages).awaitTermination()
    load_silver(warehouse, BACKFILLED_TRADES, warehouse.read_stream(RESPONSES_BRONZE))
    report = daily_summary(
        warehouse.read(BACKFILLED_TRADES.name),
        count("*").alias("deliveries"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    return warehouse.refresh(BACKFILLED_SUMMARY, report)


def find_missing_messages(files: DataFrame, known_digests: DataFrame) -> DataFrame:
    """Return the distinct routable lines of ``files`` whose digest is not in ``known_digests``.

    The join key is ``content``, so only 32 bytes are shuffled per known message. Only the missing
    lines are parsed.
    """
    lines_by_digest = split_lines(files).groupBy(
        digest(MESSAGE_COLUMN).alias("content")
    )
    deduplicated = lines_by_digest.agg(
        first(MESSAGE_COLUMN).alias(MESSAGE_COLUMN),
        F.min("file_path").alias("source_path"),
        count("*").alias("copies"),
    )
    columns = [MESSAGE_COLUMN, "content", "source_path", "copies"]
    missing = deduplicated.join(known_digests.distinct(), "content", "left_anti")
    return events(missing, KINDS, keep=columns, parse=parse_exact).select(
        *columns, "event_type"
    )


def recover_missing_messages(
    warehouse: Warehouse, files: DataFrame, records: DataFrame
) -> DataFrame:
    """Append captured messages to bronze unless they are in the topic or already recovered."""
    recovered_table = warehouse.append_table(RECOVERED_BRONZE)
    batch_id = recovered_table.batch_count()
    known_digests = records.select(digest("record_value").alias("content"))
    if batch_id:
        known_digests = known_digests.unionByName(
            recovered_table.read_before(batch_id).select("content")
        )
    recovered_table.append(batch_id, find_missing_messages(files, known_digests))
    return recovered_table.read()


def measure_precision_loss(bronze: DataFrame) -> DataFrame:
    """Report, per product, what the narrow trade types drop or round relative to the wide types."""

    def parse_trade(types: TradeTypes) -> Column:
        price = parse_decimal(col("price"), types.price)
        size = parse_decimal(col("size"), types.size)
        is_valid = price.isNotNull() & (size > 0)
        return when(is_valid, struct(price.alias("price"), size.alias("size")))

    def sum_volume(name: str) -> Column:
        return zeroifnull(F.sum(col(f"{name}.size").cast(WIDE_TRADE_TYPES.size))).alias(
            f"{name}_volume"
        )

    def sum_value(name: str) -> Column:
        exact_value = col(f"{name}.price") * col(f"{name}.size")
        return zeroifnull(F.sum(exact_value.cast("double"))).alias(f"{name}_value")

    narrow, wide = col("narrow"), col("wide")
    return (
        raw_trades(bronze)
        .filter(all_not_null("product_id"))
        .withColumns(
            {
                "narrow": parse_trade(NARROW_TRADE_TYPES),
                "wide": parse_trade(WIDE_TRADE_TYPES),
            }
        )
        .groupBy("product_id")
        .agg(
            count(narrow).alias("narrow_rows"),
            count(wide).alias("wide_rows"),
            count_if(narrow.isNull() & wide.isNotNull()).alias("recovered_rows"),
            count_if(narrow["price"] != wide["price"]).alias("rounded_rows"),
            *map(sum_volume, ("narrow", "wide")),
            *map(sum_value, ("narrow", "wide")),
        )
        .filter(col("narrow_rows") + col("wide_rows") > 0)
    )


def responses_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily buy and sell report from archived responses, without a broker."""
    responses = stream_table(spark, data_dir, "api_responses")
    return backfill_responses(Warehouse.of(spark), responses).select(
        "product_id",
        "trade_day",
        "deliveries",
        "total_volume",
        "buy_trade_value",
        "sell_trade_value",
        "last_ingested_at",
    )


def capture_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill bronze with captured messages missing from the topic, and return them."""
    recovered = recover_missing_messages(
        Warehouse.of(spark),
        read_table(spark, data_dir, "capture_files"),
        read_table(spark, data_dir, "topic_records"),
    )
    return recovered.select(
        col(MESSAGE_COLUMN).alias("message"), "event_type", "source_path", "copies"
    )


def trades_wide_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic into a wide-decimal silver table and report the precision recovered."""
    load_silver(Warehouse.of(spark), WIDE_TRADES, stream_bronze(spark, data_dir))
    return measure_precision_loss(read_bronze(spark, data_dir))
