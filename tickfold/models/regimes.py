"""Market regimes: product-hours clustered by range, direction and activity."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit, log, stddev_pop, struct

from tickfold.functions.times import HOUR, bucket_start
from tickfold.functions.values import is_finite_positive
from tickfold.models.training import with_feature_vector
from tickfold.plans.candles.charts import roll_up
from tickfold.plans.candles.series import PRICE_COLUMNS, get_latest_candles
from tickfold.scratch import materialize
from tickfold.sources.dataset import read_table

FEATURES = ("log_range", "log_return", "log_activity")


def hourly_regime_features(raw_candles: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` and ``volume`` per product-hour from candles with valid prices."""
    candles = get_latest_candles(raw_candles).filter(is_finite_positive(*PRICE_COLUMNS))
    return roll_up(candles, bucket_start("start", HOUR).alias("time_hour")).select(
        "product_id",
        "time_hour",
        log(col("high") / col("low")).alias("log_range"),
        log(col("close") / col("open")).alias("log_return"),
        log("candle_count").alias("log_activity"),
        "volume",
    )


def cluster_hours(
    raw_candles: DataFrame, num_regimes: int = 4, seed: int = 7
) -> DataFrame:
    """Assign each product-hour a regime by running k-means on the standardized ``FEATURES``."""
    hours = materialize(hourly_regime_features(raw_candles).drop("volume"))
    # K-means fails if k exceeds the number of distinct points.
    num_regimes = hours.select(*FEATURES).distinct().limit(num_regimes).count()
    if num_regimes < 2:
        return hours.withColumn("regime", lit(0))
    moments = hours.agg(
        *(struct(avg(name), stddev_pop(name)).alias(name) for name in FEATURES)
    ).first()

    def standardize(name: str) -> Column:
        mean, stddev = moments[name]
        return (col(name) - mean) / stddev if stddev else lit(0.0)

    points = with_feature_vector(hours, [standardize(name) for name in FEATURES])
    kmeans = KMeans(
        k=num_regimes, seed=seed, maxIter=100, tol=1e-3, predictionCol="regime"
    )
    return kmeans.fit(points).transform(points).drop("features")


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each product-hour with one of four market regimes."""
    return cluster_hours(read_table(spark, data_dir, "candle_history"))
