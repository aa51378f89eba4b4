"""Bronze-to-silver streams that enforce data quality rules and count violations."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickfold.jobs.concurrency import await_all
from tickfold.jobs.rule_log import RuleLog
from tickfold.operators.expectations import enforce
from tickfold.plans.feed.silver import CANDLES, PRODUCTS, TRADES, SilverTable
from tickfold.sinks.warehouse import Warehouse
from tickfold.sources.records import stream_bronze


def start_silver(
    warehouse: Warehouse,
    table: SilverTable,
    bronze: DataFrame,
    passthrough_columns: Sequence[str] = (),
    subpartition_columns: Sequence[str] = (),
    history: DataFrame | None = None,
) -> StreamingQuery:
    """Start appending valid rows to ``table``. Violating a fail rule aborts the entire batch.

    Violations are counted in the same pass, for the table's ``RuleLog``. ``history`` is a stream
    of existing silver rows, appended without validation. Pass it either on every start or never.
    """
    rule_log = RuleLog(warehouse, table)
    rule_log.recount()
    silver = enforce(
        rule_log.observed(table.typed(bronze, passthrough_columns)), table.rules
    )
    if history is not None:
        silver = silver.unionByName(history, allowMissingColumns=True)
    partition_columns = table.day_column, *subpartition_columns
    return warehouse.append_stream(
        table.name, table.with_day(silver), *partition_columns
    )


def await_rule_counts(rule_log: RuleLog, query: StreamingQuery) -> dict[str, int]:
    """Record a silver stream's rule counts until it terminates, and return the totals."""
    totals = Counter()
    await_all([query], lambda stream: totals.update(rule_log.follow(stream)))
    return dict(totals)


def load_silver(
    warehouse: Warehouse, table: SilverTable, bronze: DataFrame
) -> dict[str, int]:
    """Run a silver stream to completion and return the violation count for each rule."""
    return await_rule_counts(
        RuleLog(warehouse, table), start_silver(warehouse, table, bronze)
    )


def _load(table: SilverTable, spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse = Warehouse.of(spark)
    load_silver(warehouse, table, stream_bronze(spark, data_dir))
    return warehouse.read(table.name).drop(table.day_column)


def silver_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the topic's tickers into a validated table with one row per delivered trade."""
    return _load(TRADES, spark, data_dir)


def silver_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the topic's candles into a typed table."""
    return _load(CANDLES, spark, data_dir)


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the topic's product snapshots into a typed table."""
    return _load(PRODUCTS, spark, data_dir)
