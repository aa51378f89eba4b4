"""Approximate aggregations using bounded-size sketches that merge across tasks and days."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    xxhash64,
)

from tickfold.functions.times import utc_date
from tickfold.functions.values import all_not_null
from tickfold.operators.levels import aggregate_levels
from tickfold.plans.trades.unique import TRADE_KEY, deduplicate_trades
from tickfold.sinks.warehouse import Warehouse
from tickfold.sources.dataset import read_table

# 2**13 registers: at most 8 kB per sketch, with a standard error of about 1.1 percent.
SKETCH_BITS = 13

_LEVELS = {
    "product_day": ["product_id", "trade_day"],
    "product": ["product_id"],
    "day": ["trade_day"],
    "all": [],
}


def daily_trade_sketches(deliveries: DataFrame) -> DataFrame:
    """Count deliveries and build a HyperLogLog sketch of trade keys per product and day."""
    return (
        deliveries.filter(all_not_null("trade_timestamp"))
        .groupBy("product_id", utc_date("trade_timestamp").alias("trade_day"))
        .agg(
            count("*").alias("deliveries"),
            hll_sketch_agg(xxhash64(*TRADE_KEY), SKETCH_BITS).alias("sketch"),
        )
    )


def distinct_trade_estimates(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct trades per product-day, product, day and overall."""
    return aggregate_levels(
        sketches,
        _LEVELS,
        deliveries=F.sum("deliveries"),
        distinct_trades=hll_sketch_estimate(hll_union_agg("sketch")),
    )


def size_quantiles(
    deliveries: DataFrame,
    percentiles: Sequence[int] = (25, 50, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate trade size percentiles per product, to within a relative ``rank_error``."""
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx("size", fractions, math.ceil(1 / rank_error))
    return (
        deduplicate_trades(deliveries)
        .groupBy("product_id")
        .agg(count("*").alias("trade_count"), estimates.alias("size_estimate"))
        .withColumn("percentile", lit(list(percentiles)))
        .select(
            "product_id",
            "trade_count",
            inline(arrays_zip("percentile", "size_estimate")),
        )
        .select("product_id", "percentile", "trade_count", "size_estimate")
    )


def hot_products(
    deliveries: DataFrame, min_share: float = 0.015, error: float = 0.002
) -> DataFrame:
    """Find products estimated to account for at least ``min_share`` of a day's deliveries.

    A frequent-items sketch bounds each estimate's error by ``error`` times the day's row count.
    """
    max_items_tracked = math.ceil(4 / error)
    top_products = call_function(
        "approx_top_k",
        col("product_id"),
        lit(math.ceil(2 / min_share)),
        lit(max_items_tracked),
    )
    estimates = inline("frequent").alias("product_id", "estimated_rows")
    return (
        deliveries.groupBy(utc_date("ingested_at").alias("ingest_day"))
        .agg(top_products.alias("frequent"), count("*").alias("day_rows"))
        .select("ingest_day", estimates, "day_rows")
        .filter(col("estimated_rows") >= min_share * col("day_rows"))
    )


def approx_distinct_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored daily sketches and estimate distinct trades at four grouping levels."""
    sketches = daily_trade_sketches(read_table(spark, data_dir, "trade_history"))
    return distinct_trade_estimates(
        Warehouse.of(spark).refresh("trade_sketches", sketches)
    )


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate trade size percentiles for each product."""
    return size_quantiles(read_table(spark, data_dir, "trade_history"))


def approx_hot_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's heavy-hitter products by estimated delivery count."""
    return hot_products(read_table(spark, data_dir, "trade_history"))
