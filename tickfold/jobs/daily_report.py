"""Incremental updates to the daily trade report, merging new trades into the affected days."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tickfold.plans.feed.silver import TRADES
from tickfold.plans.gold.trading import merge_summaries, daily_summary
from tickfold.sinks.warehouse import Warehouse
from tickfold.sources.dataset import read_table
from tickfold.sources.records import stream_bronze

REPORT_TABLE = "trade_summary_by_day"
NEW_TRADES_TABLE = "silver_trades_since_history"


class DailyReport:
    """An incremental daily summary of a static trade ``history`` plus all trades added since.

    The history is read once. Each subsequent batch's aggregates are merged exactly once into the
    stored aggregates for the affected days, which are then marked ``refreshed``.
    """

    def __init__(self, warehouse: Warehouse, history: DataFrame):
        self.warehouse = warehouse
        self.history = history
        self.added = warehouse.append_table(NEW_TRADES_TABLE, "trade_day")
        self.table = warehouse.merge_table(REPORT_TABLE, "trade_day")

    def load_history(self) -> None:
        """Write the summary of the historical trades, unless it is already committed."""
        if self.table.needs("history"):
            report = daily_summary(self.history).withColumn("refreshed", lit(False))
            self.table.commit("history", report)

    def add(self, batch_id: int, trades: DataFrame) -> None:
        """Append a batch of trades to silver and overwrite the affected report partitions."""
        if not self.table.needs(batch_id):
            return
        self.added.append(batch_id, TRADES.with_day(trades))
        existing = self.table.read_partitions(self.added.partitions_of(batch_id)).drop(
            "refreshed"
        )
        summaries = existing.unionByName(daily_summary(self.added.read_batch(batch_id)))
        self.table.commit(
            batch_id, merge_summaries(summaries).withColumn("refreshed", lit(True))
        )

    def start(self, trades: DataFrame) -> StreamingQuery:
        """Load the history, then start updating the report from a stream of silver trades."""
        self.load_history()
        return self.warehouse.for_each_batch(REPORT_TABLE, trades, self.add)


def trade_summary_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily report from the trade history and merge in the topic's trades."""
    report = DailyReport(
        Warehouse.of(spark), read_table(spark, data_dir, "trade_history")
    )
    report.start(TRADES.accepted(stream_bronze(spark, data_dir))).awaitTermination()
    return report.table.read()
