"""Rank each product's hours by a multivariate anomaly score.

A product's baseline is the median and scale of each hourly feature, estimated to be robust to
outliers. The score is the Mahalanobis distance from that baseline, using correlations pooled over
all products' hours. A wide range on high volume, which is common, therefore scores lower than the
same range on no volume.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    greatest,
    least,
    lit,
    log,
    percentile,
    row_number,
    sqrt,
    stddev_pop,
    struct,
    when,
    zeroifnull,
)

from tickfold.functions.times import HOUR, bucket_start
from tickfold.functions.trades import signed_amount
from tickfold.functions.values import is_finite, is_finite_positive, safe_divide
from tickfold.models.regimes import hourly_regime_features
from tickfold.plans.trades.unique import get_timestamped_trades
from tickfold.scratch import materialize
from tickfold.sources.dataset import read_table

FEATURES = ("log_return", "log_range", "log_volume", "spread_bps", "order_flow")

# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_SIGMA = 1.349
# Z-scores are clipped to this magnitude when estimating correlations.
_CLIP = 3.0
# Shrink correlations towards zero by this fraction to keep the matrix invertible.
_SHRINKAGE = 0.1


def hourly_features(trades: DataFrame, candles: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` for each product-hour with trades or candles; unknown values are null.

    ``order_flow`` is buy size minus sell size, divided by its standard deviation under random sides.
    """
    bid = col("best_bid")
    ask = col("best_ask")
    size = col("size").cast("double")
    spread = when(
        is_finite_positive(bid, ask) & (ask >= bid), 20_000 * (ask - bid) / (ask + bid)
    )
    trade_features = (
        get_timestamped_trades(trades, also=["best_bid", "best_ask"])
        .groupBy("product_id", bucket_start("trade_timestamp", HOUR).alias("time_hour"))
        .agg(
            avg(spread).alias("spread_bps"),
            safe_divide(F.sum(signed_amount(size)), sqrt(F.sum(size * size))).alias(
                "order_flow"
            ),
        )
    )
    candle_features = hourly_regime_features(candles).withColumn(
        "log_volume", log("volume")
    )
    finite_features = (
        when(is_finite(name), col(name)).alias(name) for name in FEATURES
    )
    join_keys = ["product_id", "time_hour"]
    return candle_features.join(trade_features, join_keys, "full").select(
        *join_keys, *finite_features
    )


def _robust_z_score(name: str) -> Column:
    """Return a feature's robust z-score within its product, or 0 if it is null or constant."""
    product_window = Window.partitionBy("product_id")
    quartiles = percentile(name, [0.25, 0.5, 0.75]).over(product_window)
    iqr_sigma = (quartiles[2] - quartiles[0]) / _IQR_PER_SIGMA
    # Floor sigma: when most hours are similar, a near-zero IQR would inflate every score.
    sigma = greatest(iqr_sigma, stddev_pop(name).over(product_window) / 4)
    return zeroifnull(safe_divide(col(name) - quartiles[1], sigma))


def _compute_whitening_matrix(hours: DataFrame, z_cols: list[str]) -> np.ndarray:
    """Compute the matrix that decorrelates the z-score columns."""
    clipped = [greatest(least(name, lit(_CLIP)), lit(-_CLIP)) for name in z_cols]
    moments_row = hours.agg(
        *(zeroifnull(avg(a * b)) for a in clipped for b in clipped)
    ).first()
    moments = np.reshape(moments_row, (len(z_cols), len(z_cols)))
    scale = np.sqrt(np.maximum(np.diag(moments), np.finfo(float).eps))
    correlation = (1 - _SHRINKAGE) * moments / np.outer(scale, scale)
    np.fill_diagonal(correlation, 1)
    return np.linalg.inv(np.linalg.cholesky(correlation))


def score_hours(features: DataFrame) -> DataFrame:
    """Add each hour's z-scores, ``anomaly_score``, ``main_cause`` and per-product rank (``place``).

    Each window partition holds at most 24 rows per day, regardless of the product's trade volume.
    """
    z_cols = [f"{name}_z" for name in FEATURES]
    hours = materialize(
        features.withColumns(dict(zip(z_cols, map(_robust_z_score, FEATURES))))
    )
    whitened = (
        sum(col(name) * weight for name, weight in zip(z_cols, weights))
        for weights in _compute_whitening_matrix(hours, z_cols).tolist()
    )
    causes = (struct(F.abs(f"{name}_z"), lit(name).alias("name")) for name in FEATURES)
    rank_window = Window.partitionBy("product_id").orderBy(
        desc("anomaly_score"), "time_hour"
    )
    return (
        hours.withColumn(
            "anomaly_score", sqrt(sum(F.pow(component, 2) for component in whitened))
        )
        .withColumn(
            "main_cause", when(col("anomaly_score") > 0, greatest(*causes)["name"])
        )
        .withColumn("place", row_number().over(rank_window))
    )


def market_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each product's hours by anomalies in price, volume, spread and order flow."""
    trades = read_table(spark, data_dir, "trade_history")
    return score_hours(
        hourly_features(trades, read_table(spark, data_dir, "candle_history"))
    )
