"""Compaction of arrival-ordered trades into daily partitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from tickfold.plans.feed.silver import TRADES
from tickfold.plans.trades.unique import TRADE_KEY
from tickfold.sinks.tables import ROWS_PER_FILE, DerivedTable
from tickfold.sinks.warehouse import Warehouse
from tickfold.sources.dataset import read_table

ARCHIVE_TABLE = "trade_archive"


def archive_trades(
    warehouse: Warehouse, trades: DataFrame, rows_per_file: int = ROWS_PER_FILE
) -> DerivedTable:
    """Overwrite the daily partitions covered by ``trades``, which must contain complete days.

    A low-volume day produces one file; a high-volume day is written by multiple tasks, in files
    of bounded size.
    """
    path = warehouse.path(ARCHIVE_TABLE)
    table = DerivedTable(
        warehouse.spark, path, TRADES.day_column, rows_per_file=rows_per_file
    )
    table.replace_partitions(TRADES.with_day(trades))
    return table


def manifest(table: DerivedTable) -> DataFrame:
    """Compute daily totals from the archived files for reconciliation with the source."""
    archived = table.read()
    file_stats = archived.groupBy("trade_day", col("_metadata.file_name")).agg(
        count("*").alias("rows"),
        F.sum(col("size").cast("decimal(18,10)")).alias("volume"),
        F.min("trade_timestamp").alias("first"),
        F.max("trade_timestamp").alias("last"),
    )
    trade_counts = archived.groupBy("trade_day").agg(
        count_distinct(*TRADE_KEY).alias("trades")
    )
    return (
        file_stats.unionByName(trade_counts, allowMissingColumns=True)
        .groupBy("trade_day")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("trades").alias("trade_count"),
            F.sum("volume").cast("decimal(28,10)").alias("total_volume"),
            F.min("first").alias("first_trade_at"),
            F.max("last").alias("last_trade_at"),
            count("file_name").alias("file_count"),
        )
    )


def trades_archive_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the trade history by day and return the archive manifest."""
    return manifest(
        archive_trades(
            Warehouse.of(spark), read_table(spark, data_dir, "trade_history")
        )
    )
