"""End-to-end medallion pipeline: topic to bronze, then three silver and four gold tables.

Designed to run on a schedule. Each run processes only new data, in bounded batches, and stops. Rows
are tagged with the number of the run that ingested them. An interrupted run resumes under the same
number, so the run log counts every row exactly once.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    greatest,
    inline,
    isnotnull,
    lit,
    struct,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from tickfold.jobs.concurrency import await_all, run_concurrently
from tickfold.jobs.fan_out import await_rule_counts, start_silver
from tickfold.jobs.gold import GOLD_TABLES, GoldTable, refresh_gold
from tickfold.jobs.landing import BRONZE, ROUTE, RUN_NUMBER, start_landing
from tickfold.jobs.named_tables import register_views
from tickfold.jobs.rule_log import RuleLog
from tickfold.plans.feed.silver import (
    CANDLES,
    PRODUCTS,
    SILVER_TABLES,
    TRADES,
    SilverTable,
)
from tickfold.schemas import POSITION_COLUMNS
from tickfold.sinks.tables import BATCH
from tickfold.sinks.warehouse import Warehouse
from tickfold.sources.dataset import stream_table

RUN_LOG = "run_log"
# Run number assigned to the historical rows that seed silver. They are loaded by run 1.
_INITIAL_RUN_NUMBER = 0

# The expression summed for each table's control total, used to reconcile two loads.
CONTROL_TOTAL_EXPRESSIONS = {
    BRONZE: "octet_length(record_value)",
    TRADES.name: "size",
    CANDLES.name: "volume",
    PRODUCTS.name: "price",
    "gold_trade_summary": "buy_trade_value",
    "gold_ohlc_hourly": "close_price",
    "gold_market_summary": "max_ask",
    "gold_dim_time": "minute",
}


@dataclass
class RunReport:
    """The outcome of one run: for each silver table, either its rule counts or its failure."""

    run_number: int
    rule_counts: dict[str, dict[str, int]] = field(default_factory=dict)
    failures: dict[str, StreamingQueryException] = field(default_factory=dict)


class SilverLoadError(RuntimeError):
    """Raised when any silver table fails to load. ``report`` holds the outcome for each table."""

    def __init__(self, report: RunReport):
        super().__init__(
            f"run {report.run_number} failed to load {', '.join(report.failures)}"
        )
        self.report = report


def _current_run_number(warehouse: Warehouse) -> int:
    return warehouse.append_table(RUN_LOG).batch_count() + 1


def _start_silver_from_bronze(
    warehouse: Warehouse,
    table: SilverTable,
    history: Mapping[SilverTable, DataFrame] | None,
) -> StreamingQuery:
    bronze = warehouse.read_stream(BRONZE).filter(col(ROUTE) == table.kind)
    seed_df = (
        history[table].withColumn(RUN_NUMBER, lit(_INITIAL_RUN_NUMBER))
        if history
        else None
    )
    return start_silver(
        warehouse, table, bronze, [RUN_NUMBER, *POSITION_COLUMNS], [RUN_NUMBER], seed_df
    )


def _committed_partition_stats(warehouse: Warehouse, run_number: int) -> DataFrame:
    """Return a run's committed row counts and offset range per topic partition."""
    offsets = reduce(
        DataFrame.unionByName,
        (
            warehouse.read(name).select(
                RUN_NUMBER, *POSITION_COLUMNS, lit(name).alias("table")
            )
            for name in (BRONZE, *(table.name for table in SILVER_TABLES))
        ),
    )
    return (
        offsets.filter(col(RUN_NUMBER) == run_number)
        .groupBy(RUN_NUMBER, "record_partition")
        .agg(
            count_if(col("table") == BRONZE).alias("records"),
            F.min("record_offset").alias("first_offset"),
            F.max("record_offset").alias("last_offset"),
            *(
                count_if(col("table") == table.name).alias(table.row_label)
                for table in SILVER_TABLES
            ),
        )
    )


def run(
    warehouse: Warehouse,
    records: DataFrame,
    gold: bool = True,
    history: Mapping[SilverTable, DataFrame] | None = None,
) -> RunReport:
    """Process all new broker records, refresh the gold tables if ``gold`` is set, and log the run.

    The silver tables load independently. If one fails, the others and the gold tables that don't
    depend on it are still updated before ``SilverLoadError`` is raised. The tables are registered
    as temp views in either case.

    ``history`` maps each silver table to a stream of historical rows to seed it with. Pass it
    either to every run against a warehouse or to none.
    """
    warehouse = replace(warehouse, trigger_interval=None)
    report = RunReport(_current_run_number(warehouse))
    start_landing(warehouse, records, run_number=report.run_number).awaitTermination()

    def load_table(table: SilverTable) -> None:
        query = _start_silver_from_bronze(warehouse, table, history)
        try:
            report.rule_counts[table.name] = await_rule_counts(
                RuleLog(warehouse, table), query
            )
        except StreamingQueryException as exc:
            report.failures[table.name] = exc

    run_concurrently(warehouse.spark, load_table, SILVER_TABLES)
    if gold:
        refresh_gold(warehouse, unavailable=report.failures)
    else:
        register_views(warehouse)
    if report.failures:
        raise SilverLoadError(report) from next(iter(report.failures.values()))
    partition_stats = _committed_partition_stats(warehouse, report.run_number)
    warehouse.append_table(RUN_LOG).append(report.run_number, partition_stats)
    return report


def start_live(
    warehouse: Warehouse,
    records: DataFrame,
    history: Mapping[SilverTable, DataFrame] | None = None,
) -> list[StreamingQuery]:
    """Stream into bronze and silver between runs. The rows are logged under the next ``run``."""
    if warehouse.trigger_interval is None:
        raise ValueError("live streams need a warehouse with a trigger interval")
    bronze_query = start_landing(
        warehouse, records, run_number=_current_run_number(warehouse)
    )
    return [
        bronze_query,
        *(
            _start_silver_from_bronze(warehouse, table, history)
            for table in SILVER_TABLES
        ),
    ]


def await_live(warehouse: Warehouse, queries: list[StreamingQuery]) -> None:
    """Record rule counts for the queries from ``start_live`` until they terminate."""
    logs = {
        query.id: RuleLog(warehouse, table)
        for query, table in zip(queries[1:], SILVER_TABLES)
    }
    await_all(
        queries,
        lambda query: logs[query.id].follow(query) if query.id in logs else None,
    )


def run_log(warehouse: Warehouse) -> DataFrame:
    """Return each completed run's offsets and bronze and silver row counts per topic partition."""
    return warehouse.read(RUN_LOG).drop(BATCH)


def control_totals(warehouse: Warehouse) -> DataFrame:
    """Return each stored table's row count and control total, per product where applicable."""

    def compute_totals(name: str) -> DataFrame:
        df = warehouse.read(name)
        if "product_id" not in df.columns:
            df = df.withColumn("product_id", lit(None).cast("string"))
        return df.groupBy(lit(name).alias("table_name"), "product_id").agg(
            count("*").alias("row_count"),
            F.sum(expr(CONTROL_TOTAL_EXPRESSIONS[name]))
            .cast("double")
            .alias("control_total"),
        )

    return reduce(DataFrame.unionByName, map(compute_totals, CONTROL_TOTAL_EXPRESSIONS))


def gold_daily_totals(warehouse: Warehouse, run_number: int) -> DataFrame:
    """Return totals per gold table and day, with the number of silver rows the run added."""

    def compute_daily_totals(table: GoldTable) -> DataFrame:
        by_day = warehouse.read(table.name).groupBy(
            table.report_day().alias("report_day")
        )
        return by_day.agg(
            count("*").alias("row_count"),
            F.sum(expr(CONTROL_TOTAL_EXPRESSIONS[table.name]))
            .cast("double")
            .alias("control_total"),
        ).withColumn("table_name", lit(table.name))

    def count_new_rows(source: SilverTable) -> DataFrame:
        """Count the run's rows per day once and reuse the counts for each downstream gold table."""
        df = warehouse.read(source.name).filter(
            greatest(RUN_NUMBER, lit(1)) == run_number
        )
        targets = (
            struct(
                lit(table.name).alias("table_name"),
                table.day_fed_by(source).alias("report_day"),
            )
            for table in GOLD_TABLES
            if source in table.sources
        )
        return (
            df.groupBy(source.day_column)
            .count()
            .select(inline(array(*targets)), "count")
        )

    totals = reduce(DataFrame.union, map(compute_daily_totals, GOLD_TABLES))
    new_row_counts = reduce(DataFrame.union, map(count_new_rows, SILVER_TABLES))
    return (
        totals.unionByName(new_row_counts, allowMissingColumns=True)
        .groupBy("table_name", "report_day")
        .agg(
            zeroifnull(F.sum("count")).alias("new_rows"),
            *(F.max(name).alias(name) for name in ("row_count", "control_total")),
        )
        .filter(isnotnull("row_count"))
        .select(lit(run_number).alias(RUN_NUMBER), "*")
    )


def medallion_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline over the whole topic and return the control totals of all eight tables."""
    warehouse = Warehouse.of(spark)
    run(warehouse, stream_table(spark, data_dir, "topic_records"))
    return control_totals(warehouse)
