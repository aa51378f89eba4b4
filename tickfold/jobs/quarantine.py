"""Load trades, quarantining invalid rows for later repair instead of failing the stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when
from pyspark.sql.streaming import StreamingQuery

from tickfold.operators.expectations import (
    Action,
    violated_rule_names,
    filter_rules_by_action,
)
from tickfold.plans.feed.silver import TRADES, raw_trades, cast_trades
from tickfold.schemas import POSITION_COLUMNS, TRADE_FIELDS
from tickfold.scratch import cached
from tickfold.sinks.warehouse import Warehouse
from tickfold.sources.records import stream_bronze

ACCEPTED = "silver_trades_accepted"
QUARANTINE = "trade_quarantine"


def validate_trades(bronze: DataFrame) -> DataFrame:
    """Return all typed trades with their partition, offset and ``failed_rules``.

    Trades that violate a rule also keep their original string values in ``raw``.
    """
    failed_rules = violated_rule_names(
        filter_rules_by_action(TRADES.rules, Action.FAIL, Action.DROP)
    )
    raw_df = raw_trades(bronze, POSITION_COLUMNS).withColumn(
        "raw", struct(*TRADE_FIELDS)
    )
    return (
        cast_trades(raw_df)
        .withColumn("failed_rules", failed_rules)
        .withColumn("raw", when(col("failed_rules") != "", col("raw")))
    )


def start_quarantine(warehouse: Warehouse, bronze: DataFrame) -> StreamingQuery:
    """Start a stream that parses each trade once and appends it to silver or to quarantine."""
    accepted_table = warehouse.append_table(ACCEPTED, TRADES.day_column)
    quarantine_table = warehouse.append_table(QUARANTINE)
    is_valid = col("failed_rules") == ""

    def route_batch(batch_id: int, trades: DataFrame) -> None:
        with cached(trades):
            quarantine_table.append(batch_id, trades.filter(~is_valid))
            valid_df = trades.filter(is_valid).drop("raw", "failed_rules")
            accepted_table.append(batch_id, TRADES.with_day(valid_df))

    return warehouse.for_each_batch(QUARANTINE, validate_trades(bronze), route_batch)


def trade_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trades that violate a DROP or FAIL rule, with partition, offset and rule names."""
    warehouse = Warehouse.of(spark)
    start_quarantine(warehouse, stream_bronze(spark, data_dir)).awaitTermination()
    return warehouse.read(QUARANTINE).select(
        *POSITION_COLUMNS,
        "trade_index",
        "trade_id",
        "product_id",
        "price",
        "size",
        "failed_rules"
    )
