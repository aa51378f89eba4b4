"""Market summary: the latest snapshot and highest bid and ask per product."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfold.functions.values import all_not_null
from tickfold.operators.ranking import max_row_per_key
from tickfold.schemas import PRODUCT_TYPES
from tickfold.sinks.warehouse import Warehouse
from tickfold.sources.dataset import read_table

_SNAPSHOT_ORDER = ["ingested_at", "price"]


def newest_snapshots(products: DataFrame) -> DataFrame:
    """Return each product's latest snapshot by ``ingested_at``, which is renamed ``updated_at``.

    Ties are broken by highest price, then by the remaining columns, for a deterministic result.
    """
    schema_columns = ["event_type", "ingested_at", *PRODUCT_TYPES]
    columns = [
        name
        for name in schema_columns
        if name in products.columns and name != "product_id"
    ]
    order_by = _SNAPSHOT_ORDER + [
        name for name in columns if name not in _SNAPSHOT_ORDER
    ]
    latest = max_row_per_key(
        products.filter(all_not_null("product_id")), ["product_id"], order_by
    )
    return latest.select("product_id", *columns).withColumnRenamed(
        "ingested_at", "updated_at"
    )


def highest_quotes(trades: DataFrame) -> DataFrame:
    """Return each product's all-time highest bid and ask, possibly from different messages."""
    return trades.groupBy("product_id").agg(
        F.max("best_bid").alias("max_bid"), F.max("best_ask").alias("max_ask")
    )


def market_summary(products: DataFrame, trades: DataFrame) -> DataFrame:
    """Return the latest snapshot and highest quotes for each product that has both.

    Both sides are aggregated to one row per product before the join.
    """
    return newest_snapshots(products).join(highest_quotes(trades), "product_id")


def gold_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the table of each traded product's latest snapshot and highest bid and ask."""
    report = market_summary(
        read_table(spark, data_dir, "product_history"),
        read_table(spark, data_dir, "trade_history"),
    )
    return Warehouse.of(spark).refresh("gold_market_summary", report)


def latest_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot of each product, including products with no trades."""
    return newest_snapshots(read_table(spark, data_dir, "product_history"))


def quote_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest bid and ask of each traded product, with or without a snapshot."""
    return highest_quotes(read_table(spark, data_dir, "trade_history"))
