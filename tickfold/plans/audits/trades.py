"""Data quality audits for stored trades: duplicates, missing IDs and price outliers."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, when

from tickfold.functions.times import HOUR, bucket_index, utc_date
from tickfold.functions.trades import total_volume
from tickfold.functions.values import all_not_null, safe_divide
from tickfold.operators.gaps import find_integer_gaps
from tickfold.operators.ranking import has_multiple_values
from tickfold.operators.slices import balanced_slices
from tickfold.plans.trades.unique import get_timestamped_trades, deduplicate_trades
from tickfold.sources.dataset import read_table


def measure_duplicate_inflation(trade_history: DataFrame) -> DataFrame:
    """Compare deduplicated and raw trade counts and volume per product and day.

    A trade is counted as conflicting if its duplicates differ in timestamp, price, size or side.
    """
    trades = deduplicate_trades(
        trade_history,
        deliveries=count("*"),
        delivered=F.sum("size"),
        conflicting=has_multiple_values("trade_timestamp", "price", "size", "side"),
    )
    return (
        trades.groupBy("product_id", utc_date("trade_timestamp").alias("trade_day"))
        .agg(
            count("*").alias("trade_count"),
            F.sum("deliveries").alias("deliveries"),
            count_if("conflicting").alias("conflicting_trades"),
            F.sum("size").alias("true_volume"),
            total_volume("delivered").alias("delivered_volume"),
        )
        .withColumn("inflation", safe_divide("delivered_volume", "true_volume"))
    )


def find_missing_trade_ids(trade_history: DataFrame) -> DataFrame:
    """Find gaps in each product's numeric trade IDs and the time range to backfill for each."""
    numeric_id = when(
        col("trade_id").rlike(r"\A\d{1,18}\z"), col("trade_id").try_cast("bigint")
    )
    parsed_trades = trade_history.withColumn("number", numeric_id)
    trade_ids = (
        parsed_trades.filter(all_not_null("number"))
        .groupBy("product_id", "number")
        .agg(
            F.min("trade_timestamp").alias("earliest"),
            F.max("trade_timestamp").alias("latest"),
        )
    )
    slices = balanced_slices(parsed_trades, "product_id", "number")
    return find_integer_gaps(trade_ids, ["product_id"], "number", slices).select(
        "product_id",
        col("first_missing").alias("first_missing_id"),
        col("last_missing").alias("last_missing_id"),
        "missing_count",
        col("below.latest").alias("after_trade_at"),
        col("earliest").alias("before_trade_at"),
    )


def off_market_trades(
    trade_history: DataFrame,
    min_trades: int = 5,
    mad_multiplier: int = 6,
    min_relative_deviation: Decimal = Decimal("0.02"),
    min_absolute_deviation: Decimal = Decimal("0.01"),
) -> DataFrame:
    """Return trades whose price is an outlier relative to the product's hourly median.

    Only hours with at least ``min_trades`` trades are checked. The deviation must exceed
    ``mad_multiplier`` times the median absolute deviation (MAD), ``min_relative_deviation`` times
    the median, and ``min_absolute_deviation``. Both medians are exact. They are computed from
    counts per distinct price, so their cost scales with price levels rather than trades.
    """
    trades = get_timestamped_trades(trade_history).withColumn(
        "hour", bucket_index("trade_timestamp", HOUR)
    )
    price_level_key = ["product_id", "hour", "price"]
    hour_window = Window.partitionBy("hour", "product_id")

    def get_median_candidate(col_name: str) -> Column:
        cumulative_count = F.sum("count").over(hour_window.orderBy(col_name))
        return when(2 * cumulative_count >= col("trades"), col(col_name))

    threshold = greatest(
        mad_multiplier * col("median_deviation"),
        lit(min_relative_deviation) * F.abs("median_price"),
        lit(min_absolute_deviation),
    )
    outlier_levels = (
        trades.groupBy(*price_level_key)
        .count()
        .withColumn("trades", F.sum("count").over(hour_window))
        .filter(col("trades") >= min_trades)
        .withColumn(
            "median_price", F.min(get_median_candidate("price")).over(hour_window)
        )
        .withColumn("distance", F.abs(col("price") - col("median_price")))
        .withColumn(
            "median_deviation",
            F.min(get_median_candidate("distance")).over(hour_window),
        )
        .filter(col("distance") > threshold)
    )
    return trades.join(outlier_levels, price_level_key).select(
        "product_id",
        "trade_id",
        "trade_timestamp",
        "price",
        "median_price",
        col("median_deviation").cast(trade_history.schema["price"].dataType),
    )


def duplicate_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much overlapping polls inflate each product's daily trade count and volume."""
    return measure_duplicate_inflation(read_table(spark, data_dir, "trade_history"))


def trade_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the trade ID ranges missing from the silver layer."""
    return find_missing_trade_ids(read_table(spark, data_dir, "trade_history"))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trades with outlier prices for their product and hour."""
    return off_market_trades(read_table(spark, data_dir, "trade_history"))
