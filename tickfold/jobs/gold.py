"""Incrementally refresh the four gold tables, so that cost scales with the new silver rows.

Gold streams from each silver table with a dedicated checkpoint. A refresh therefore processes
exactly the rows added since the last successful one, regardless of skipped or failed refreshes in
between, and writes nothing if there are no new rows.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tickfold.functions.times import utc_date
from tickfold.jobs.concurrency import run_concurrently
from tickfold.jobs.named_tables import register_views
from tickfold.plans.feed.silver import (
    CANDLES,
    PRODUCTS,
    SILVER_TABLES,
    TRADES,
    SilverTable,
)
from tickfold.plans.gold.market import highest_quotes, newest_snapshots
from tickfold.plans.gold.ohlc import hourly_ohlc
from tickfold.plans.gold.time_dimensions import trade_times
from tickfold.plans.gold.trading import merge_summaries, daily_summary
from tickfold.scratch import materialized
from tickfold.sinks.reports import ReportTable
from tickfold.sinks.tables import partition_values
from tickfold.sinks.warehouse import Warehouse


@dataclass(frozen=True)
class GoldTable:
    """A gold table's name, its silver sources and an optional report date expression."""

    name: str
    sources: Sequence[SilverTable]
    day: Callable[[], Column] | None = None

    def report_day(self) -> Column:
        """Return the report date expression, or a null date if the table has none."""
        return self.day() if self.day else lit(None).cast("date")

    def day_fed_by(self, source: SilverTable) -> Column:
        """Return the report date that a stored row of ``source`` contributes to."""
        return col(source.day_column) if self.day else self.report_day()


TRADE_SUMMARY = GoldTable("gold_trade_summary", [TRADES], lambda: col("trade_day"))
OHLC_HOURLY = GoldTable("gold_ohlc_hourly", [CANDLES], lambda: utc_date("time_hour"))
MARKET_SUMMARY = GoldTable("gold_market_summary", [PRODUCTS, TRADES])
DIM_TIME = GoldTable("gold_dim_time", [TRADES], lambda: col("date"))
GOLD_TABLES = (TRADE_SUMMARY, OHLC_HOURLY, MARKET_SUMMARY, DIM_TIME)
# Inputs to the market summary join. They retain products that have no match on the other side yet.
_SNAPSHOTS = "market_snapshots"
_QUOTES = "market_quotes"


@dataclass(frozen=True)
class _SilverBatch:
    """A micro-batch's ``new`` rows, their pre-aggregate (``condensed``) and ``all`` table rows."""

    id: int
    new: DataFrame
    condensed: DataFrame
    all: DataFrame


@dataclass(frozen=True)
class _IncrementalReport(ABC):
    """An incrementally maintained report, equivalent to ``build`` over the full silver table."""

    name: str
    source: SilverTable
    build: Callable[[DataFrame], DataFrame]

    @abstractmethod
    def advance(self, report: ReportTable, batch: _SilverBatch) -> None:
        """Apply a batch to the report and record the batch id as its commit marker."""


class _AppendOnlyReport(_IncrementalReport):
    """A report built by a row-level transformation, so new rows can be appended."""

    def advance(self, report: ReportTable, batch: _SilverBatch) -> None:
        report.append(self.build(batch.new), batch.id)


@dataclass(frozen=True)
class _PartitionOverwriteReport(_IncrementalReport):
    """A report whose affected date partitions are recomputed from silver and overwritten."""

    day: Callable[[], Column]

    def advance(self, report: ReportTable, batch: _SilverBatch) -> None:
        day = col(self.source.day_column)
        batch_days = partition_values(batch.new, self.source.day_column)
        is_affected = day.cast("string").isin(batch_days) | (
            day.isNull() & lit(None in batch_days)
        )
        report.replace_days(
            self.build(batch.all.filter(is_affected)), self.day(), batch.id
        )


class _AdditiveReport(_IncrementalReport):
    """The daily trade summary, updated by adding each batch's sums to the affected days."""

    def advance(self, report: ReportTable, batch: _SilverBatch) -> None:
        existing = report.read_days(partition_values(batch.condensed, "trade_day"))
        partial_sums = batch.condensed.select(existing.columns).union(existing)
        report.replace_days(
            merge_summaries(partial_sums), TRADE_SUMMARY.report_day(), batch.id
        )


@dataclass(frozen=True)
class _ReaggregatedReport(_IncrementalReport):
    """A report that re-aggregates its existing rows with each batch instead of rescanning silver.

    ``silver_names`` maps report columns back to their silver column names.
    """

    silver_names: dict[str, str]

    def advance(self, report: ReportTable, batch: _SilverBatch) -> None:
        existing = report.read().withColumnsRenamed(self.silver_names)
        report.replace(
            self.build(batch.condensed.select(existing.columns).union(existing)),
            batch.id,
        )


_INCREMENTAL_REPORTS = (
    _AdditiveReport(TRADE_SUMMARY.name, TRADES, daily_summary),
    _PartitionOverwriteReport(
        OHLC_HOURLY.name, CANDLES, hourly_ohlc, OHLC_HOURLY.report_day
    ),
    _AppendOnlyReport(DIM_TIME.name, TRADES, trade_times),
    _ReaggregatedReport(
        _QUOTES, TRADES, highest_quotes, {"max_bid": "best_bid", "max_ask": "best_ask"}
    ),
    _ReaggregatedReport(
        _SNAPSHOTS, PRODUCTS, newest_snapshots, {"updated_at": "ingested_at"}
    ),
)


def refresh_gold(warehouse: Warehouse, unavailable: Collection[str] = ()) -> None:
    """Refresh the gold tables from stored silver and register the session's temp views.

    Tables that depend on an ``unavailable`` silver table are left unchanged.
    """
    warehouse = replace(warehouse, trigger_interval=None)
    available = [table for table in SILVER_TABLES if table.name not in unavailable]
    run_concurrently(
        warehouse.spark, lambda table: _refresh_from_silver(warehouse, table), available
    )

    snapshots, quotes, summary = map(
        warehouse.report, (_SNAPSHOTS, _QUOTES, MARKET_SUMMARY.name)
    )
    markers = [snapshots.mark(), quotes.mark()]
    if (
        all(source in available for source in MARKET_SUMMARY.sources)
        and summary.mark() != markers
    ):
        summary.replace(snapshots.read().join(quotes.read(), "product_id"), markers)
    register_views(warehouse)


def _pre_aggregate(
    source: SilverTable, batch_df: DataFrame
) -> AbstractContextManager[DataFrame]:
    """Compute trade sums and maximum quotes per product and day in a single pass.

    Batches from other sources pass through unchanged.
    """
    if source != TRADES:
        return nullcontext(batch_df)
    max_quotes = (F.max(name).alias(name) for name in ("best_bid", "best_ask"))
    return materialized(daily_summary(batch_df, *max_quotes))


def _refresh_from_silver(warehouse: Warehouse, source: SilverTable) -> None:
    silver = warehouse.read(source.name)
    report_specs = [spec for spec in _INCREMENTAL_REPORTS if spec.source == source]
    reports = {spec.name: warehouse.report(spec.name) for spec in report_specs}
    for spec in report_specs:
        reports[spec.name].declare(spec.build(silver).schema)

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        if batch_df.isEmpty():
            return
        pending = [
            spec for spec in report_specs if reports[spec.name].mark() != batch_id
        ]
        with _pre_aggregate(source, batch_df) as pre_aggregated:
            batch = _SilverBatch(
                batch_id, batch_df, pre_aggregated, warehouse.read(source.name)
            )
            run_concurrently(
                warehouse.spark,
                lambda spec: spec.advance(reports[spec.name], batch),
                pending,
            )

    silver_stream = warehouse.read_stream(source.name, bounded=False)
    warehouse.for_each_batch(
        f"gold_from_{source.subject}", silver_stream, process_batch
    ).awaitTermination()
