"""Convert USD amounts to the reporting currencies."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tickfold.functions.times import utc_date
from tickfold.functions.trades import USD, is_usd_quoted, traded_value, usd_pair
from tickfold.functions.values import safe_divide
from tickfold.operators.joins import cross_join_options
from tickfold.operators.ranking import max_row_per_key
from tickfold.sinks.warehouse import Warehouse
from tickfold.sources.dataset import read_table


def latest_usd_rates(currencies: DataFrame, products: DataFrame) -> DataFrame:
    """Return each currency's latest USD pair price as ``usd_per_unit``, or null if it has none."""
    latest_prices = max_row_per_key(
        products.filter(is_usd_quoted()), ["product_id"], ["ingested_at", "price"]
    )
    rate = when(col("currency_id") == USD, 1.0).otherwise(col("price"))
    return (
        currencies.withColumn("product_id", usd_pair("currency_id"))
        .join(latest_prices, "product_id", "left")
        .select("currency_id", rate.alias("usd_per_unit"))
    )


def convert_usd_amounts(
    amounts: DataFrame,
    currencies: DataFrame,
    products: DataFrame,
    column_map: Mapping[str, str],
) -> DataFrame:
    """Convert USD amounts at the latest rates, returning one row per input row and currency.

    ``column_map`` maps each USD column name to the name of its converted column.
    """
    rates = latest_usd_rates(currencies, products)
    amounts_with_rates = cross_join_options(
        amounts, rates, "currency_id", at_most=currencies.count()
    )
    return amounts_with_rates.withColumns(
        {
            target: safe_divide(source, "usd_per_unit")
            for source, target in column_map.items()
        }
    )


def converted_daily_values(
    trades: DataFrame, products: DataFrame, currencies: DataFrame
) -> DataFrame:
    """Convert USD-quoted products' daily traded value to each currency at the latest rates."""
    daily_values = (
        trades.filter(is_usd_quoted())
        .groupBy("product_id", utc_date("trade_timestamp").alias("trade_day"))
        .agg(F.sum(traded_value()).alias("value_usd"))
    )
    return convert_usd_amounts(
        daily_values, currencies, products, {"value_usd": "converted_value"}
    ).select(
        "product_id",
        "trade_day",
        "currency_id",
        "value_usd",
        "usd_per_unit",
        "converted_value",
    )


def currency_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the table of USD-quoted products' daily traded value in each reporting currency."""
    report = converted_daily_values(
        read_table(spark, data_dir, "trade_history"),
        read_table(spark, data_dir, "product_history"),
        read_table(spark, data_dir, "report_currencies"),
    )
    return Warehouse.of(spark).refresh("currency_conversion", report)
