"""Enrich trades with status, currencies and exchange rates from product snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    substring_index,
    when,
)

from tickfold.functions.times import DAY, elapsed_microseconds
from tickfold.functions.trades import is_usd_quoted, traded_value, usd_pair
from tickfold.functions.values import all_not_null
from tickfold.operators.asof import MATCH, asof_join
from tickfold.operators.levels import aggregate_levels
from tickfold.operators.ranking import max_row_per_key
from tickfold.operators.slices import balanced_slices
from tickfold.plans.trades.unique import get_timestamped_trades, deduplicate_trades
from tickfold.sources.dataset import read_table

_TURNOVER_LEVELS = {
    "base_day": ["quote_currency_id", "base_currency_id", "trade_day"],
    "base": ["quote_currency_id", "base_currency_id"],
    "day": ["quote_currency_id", "trade_day"],
    "quote": ["quote_currency_id"],
}


def _asof_join_trades(
    trades: DataFrame, proxy_trades: DataFrame, snapshots: DataFrame, join_key: str
) -> DataFrame:
    """As-of join trades to snapshots on ``join_key``.

    Slice boundaries are computed from ``snapshots`` and ``proxy_trades``, an approximation of
    ``trades`` that is cheaper to evaluate.
    """
    combined_keys = proxy_trades.select(
        join_key, "trade_timestamp", "trade_id"
    ).unionByName(
        snapshots.select(join_key, "trade_timestamp"), allowMissingColumns=True
    )
    slices = balanced_slices(combined_keys, *combined_keys.columns)
    return asof_join(trades, snapshots, join_key, "trade_timestamp", slices)


def with_asof_snapshot(trade_records: DataFrame, products: DataFrame) -> DataFrame:
    """Join each trade to its product's latest snapshot at or before the trade time, if any."""
    snapshots = products.select(
        "product_id", col("ingested_at").alias("trade_timestamp"), "price", "status"
    )
    snapshot = col(MATCH)
    return _asof_join_trades(
        deduplicate_trades(trade_records), trade_records, snapshots, "product_id"
    ).select(
        "product_id",
        "trade_id",
        "trade_timestamp",
        "price",
        snapshot["trade_timestamp"].alias("snapshot_at"),
        snapshot["price"].alias("snapshot_price"),
        snapshot["status"].alias("status"),
        (snapshot["status"] != "online").alias("while_not_online"),
    )


def usd_turnover(
    trade_records: DataFrame, products: DataFrame, max_rate_age: int = DAY
) -> DataFrame:
    """Compute daily USD turnover per product, using the exchange rate as of each trade.

    A trade is unpriced if its quote currency's USD rate is missing or older than ``max_rate_age``.
    USD-quoted trades, usually the majority, need no conversion and bypass the as-of join.
    """
    product_id = col("product_id")
    rate_pair = when(
        product_id.contains("-"), usd_pair(substring_index(product_id, "-", -1))
    )
    non_usd_records = trade_records.filter(~is_usd_quoted())
    rates = products.filter(is_usd_quoted()).select(
        product_id.alias("rate_pair"),
        col("ingested_at").alias("trade_timestamp"),
        "price",
    )
    matched_rate = col(MATCH)
    is_rate_fresh = (
        elapsed_microseconds(matched_rate["trade_timestamp"], "trade_timestamp")
        <= max_rate_age
    )
    non_usd_trades = _asof_join_trades(
        get_timestamped_trades(non_usd_records).withColumn("rate_pair", rate_pair),
        non_usd_records.withColumn("rate_pair", rate_pair),
        rates,
        "rate_pair",
    ).withColumn("rate", when(is_rate_fresh, matched_rate["price"]))
    usd_trades = get_timestamped_trades(
        trade_records.filter(is_usd_quoted())
    ).withColumn("rate", lit(1.0))
    return (
        usd_trades.unionByName(non_usd_trades.drop("rate_pair", MATCH))
        .groupBy("product_id", "trade_day")
        .agg(
            count("*").alias("trade_count"),
            count_if(isnull("rate")).alias("unpriced_trades"),
            F.sum(traded_value()).alias("quote_value"),
            F.sum(traded_value() * col("rate")).alias("usd_value"),
        )
    )


def turnover_by_currency(trade_records: DataFrame, products: DataFrame) -> DataFrame:
    """Sum traded value per quote currency, with subtotals by base currency, by day and by both.

    A product's base and quote currencies come from its latest snapshot where both are non-null.
    """
    product_currencies = max_row_per_key(
        products.filter(all_not_null("base_currency_id", "quote_currency_id")),
        ["product_id"],
        ["ingested_at", "price", "base_currency_id", "quote_currency_id"],
    )
    daily_totals = (
        get_timestamped_trades(trade_records)
        .groupBy("product_id", "trade_day")
        .agg(
            count("*").alias("trade_count"), F.sum(traded_value()).alias("trade_value")
        )
    )
    return aggregate_levels(
        daily_totals.join(product_currencies, "product_id"),
        _TURNOVER_LEVELS,
        trade_count=F.sum("trade_count"),
        product_count=count_distinct("product_id"),
        trade_value=F.sum("trade_value"),
    )


def _read_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("trade_history", "product_history")
    ]


def trades_asof_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trade with its as-of product snapshot, flagged if the product wasn't online."""
    return with_asof_snapshot(*_read_tables(spark, data_dir))


def usd_turnover_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's daily USD turnover at point-in-time exchange rates."""
    return usd_turnover(*_read_tables(spark, data_dir))


def turnover_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traded value per quote currency, with subtotals by base currency and by day."""
    return turnover_by_currency(*_read_tables(spark, data_dir))
