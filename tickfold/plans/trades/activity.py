"""Trading activity per product by time, price and trade size."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    dayofweek,
    desc,
    least,
    lit,
    row_number,
    when,
)

from tickfold.functions.times import utc_hour
from tickfold.functions.trades import total_volume
from tickfold.functions.values import floor_div, safe_divide
from tickfold.operators.joins import lookup_join
from tickfold.operators.ranking import top_per_key
from tickfold.plans.trades.unique import get_timestamped_trades
from tickfold.sources.dataset import read_table

_PRODUCT_DAY_KEY = ["product_id", "trade_day"]


def weekly_profile(trade_records: DataFrame) -> DataFrame:
    """Aggregate trade count and volume per product, weekday (1 is Sunday) and UTC hour."""
    hourly_totals = (
        get_timestamped_trades(trade_records)
        .groupBy(*_PRODUCT_DAY_KEY, utc_hour("trade_timestamp").alias("hour"))
        .agg(count("*").alias("trade_count"), F.sum("size").alias("volume"))
    )
    profile = hourly_totals.groupBy(
        "product_id", dayofweek("trade_day").alias("weekday"), "hour"
    ).agg(
        F.sum("trade_count").alias("trade_count"),
        count("*").alias("active_days"),
        total_volume("volume").alias("volume"),
    )
    product_window = Window.partitionBy("product_id")
    volume_share = safe_divide("volume", F.sum("volume").over(product_window))
    return profile.withColumn("volume_share", volume_share)


def largest_trades(trade_records: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` largest trades per product and day, with their share of daily volume."""
    trades = get_timestamped_trades(trade_records)
    order_by = [desc("size"), asc("trade_timestamp"), asc("trade_id")]
    daily_volumes = trades.groupBy(*_PRODUCT_DAY_KEY).agg(
        F.sum("size").alias("day_volume")
    )
    return (
        top_per_key(trades, _PRODUCT_DAY_KEY, order_by, k)
        .join(daily_volumes, _PRODUCT_DAY_KEY)
        .select(
            *_PRODUCT_DAY_KEY,
            "place",
            "trade_id",
            "trade_timestamp",
            "side",
            "price",
            "size",
            safe_divide("size", "day_volume").alias("volume_share"),
        )
    )


def price_bands(trade_records: DataFrame, num_bands: int = 20) -> DataFrame:
    """Aggregate volume into ``num_bands`` equal-width bands of each product's daily price range.

    ``is_peak`` marks the band with the highest volume. Ties go to the lowest band.
    """
    price_levels = (
        get_timestamped_trades(trade_records)
        .groupBy(*_PRODUCT_DAY_KEY, "price")
        .agg(count("*").alias("trade_count"), F.sum("size").alias("volume"))
    )
    daily_ranges = price_levels.groupBy(*_PRODUCT_DAY_KEY).agg(
        F.min("price").alias("day_low"), F.max("price").alias("day_high")
    )
    price_offset = col("price") - col("day_low")
    price_range = col("day_high") - col("day_low")
    band = when(
        price_range > 0,
        least(floor_div(price_offset * num_bands, price_range), lit(num_bands - 1)),
    ).otherwise(0)
    profile = (
        lookup_join(price_levels, daily_ranges, _PRODUCT_DAY_KEY)
        .groupBy(
            *_PRODUCT_DAY_KEY,
            band.cast("int").alias("price_band"),
            "day_low",
            "day_high",
        )
        .agg(
            F.sum("trade_count").alias("trade_count"),
            total_volume("volume").alias("volume"),
        )
    )
    volume_rank_window = Window.partitionBy(*_PRODUCT_DAY_KEY).orderBy(
        desc("volume"), "price_band"
    )
    return profile.withColumn("is_peak", row_number().over(volume_rank_window) == 1)


def activity_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's trading activity by weekday and hour."""
    return weekly_profile(read_table(spark, data_dir, "trade_history"))


def largest_trades_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest trades per product and day."""
    return largest_trades(read_table(spark, data_dir, "trade_history"))


def volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's daily volume by price band."""
    return price_bands(read_table(spark, data_dir, "trade_history"))
