"""Trade side classification. Buyers pay the ask, so buys price above the mid and nearby trades."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    rint,
    stddev_pop,
    when,
    zeroifnull,
)

from tickfold.functions.times import MINUTE, bucket_index
from tickfold.functions.trades import BUY, SELL
from tickfold.functions.values import is_finite_positive, safe_divide
from tickfold.models.training import DEFAULT_CUTOFF, LinearScore
from tickfold.operators.joins import lookup_join
from tickfold.plans.trades.unique import get_timestamped_trades
from tickfold.scratch import cached, materialize
from tickfold.sources.dataset import read_table

logger = logging.getLogger(__name__)

FEATURES = ("above_mid", "above_neighbours")
# Prices are rounded to cents, so distance from the mid is unreliable for sub-cent spreads.
_PRICE_STEP = 0.01


@dataclass(frozen=True)
class SideInference:
    """Predictions for all trades outside the training set, and accuracy on the labeled ones."""

    model: LinearScore
    predictions: DataFrame
    accuracy: float | None


def _clip_and_round(value: Column, limit: float) -> Column:
    """Clip to ``[-limit, limit]`` and round to one decimal place, treating null as 0."""
    return rint(10 * greatest(least(zeroifnull(value), lit(limit)), lit(-limit))) / 10


def side_features(raw_trades: DataFrame) -> DataFrame:
    """Compute each trade's price relative to the quote midpoint and its product's minute mean."""
    price = col("price").cast("double")
    bid = col("best_bid")
    ask = col("best_ask")
    join_keys = ["minute", "product_id"]
    trades = get_timestamped_trades(
        raw_trades, also=["best_bid", "best_ask"]
    ).withColumn("minute", bucket_index("trade_timestamp", MINUTE))
    minute_stats = trades.groupBy(*join_keys).agg(
        avg(price).alias("mean"), stddev_pop(price).alias("spread")
    )
    above_mid = when(
        is_finite_positive(bid, ask) & (ask >= bid),
        (price - (bid + ask) / 2) / ((ask - bid) / 2 + _PRICE_STEP),
    )
    return lookup_join(trades, minute_stats, join_keys).select(
        "product_id",
        "trade_id",
        "trade_timestamp",
        "side",
        _clip_and_round(above_mid, 1.0).alias("above_mid"),
        _clip_and_round(safe_divide(price - col("mean"), "spread"), 2.0).alias(
            "above_neighbours"
        ),
    )


def fit_sides(train_df: DataFrame) -> LinearScore:
    """Fit a logistic regression of side on ``FEATURES``; predict 0.5 if either class is missing.

    The features are discretized, so any number of trades aggregates to under 2,000 weighted rows
    and the optimizer's iterations don't rescan the trades.
    """
    label = (col("side") == BUY).cast("double").alias("label")
    with cached(
        train_df.groupBy(*FEATURES, label).count().repartition(1)
    ) as weighted_df:
        if weighted_df.select("label").distinct().count() < 2:
            return LinearScore(0.0, {})
        estimator = LogisticRegression(weightCol="count", regParam=1e-4, tol=1e-4)
        return LinearScore.fit(estimator, weighted_df, FEATURES)


def infer_sides(
    raw_trades: DataFrame, cutoff: datetime = DEFAULT_CUTOFF
) -> SideInference:
    """Train on the labeled trades before ``cutoff`` and predict the side of all other trades."""
    trades = materialize(side_features(raw_trades))
    has_side = coalesce(col("side").isin(BUY, SELL), lit(False))
    is_training = has_side & (col("trade_timestamp") < cutoff)
    model = fit_sides(trades.filter(is_training))

    probability = 1 / (1 + exp(-model.column()))
    predictions = trades.filter(~is_training).select(
        "product_id",
        "trade_id",
        when(has_side, "test").otherwise("unknown").alias("subset"),
        "side",
        probability.alias("buy_probability"),
        when(probability >= 0.5, BUY).otherwise(SELL).alias("predicted_side"),
    )
    is_correct = (col("predicted_side") == col("side")).cast("double")
    (accuracy,) = predictions.filter(has_side).agg(avg(is_correct)).first()
    logger.info("held-out accuracy of inferred sides: %s", accuracy)
    return SideInference(model, predictions, accuracy)


def side_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the side of unlabeled trades and of labeled trades in the holdout set."""
    return infer_sides(read_table(spark, data_dir, "trade_history")).predictions
