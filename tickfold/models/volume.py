"""Forecast the volume of a product's next candle from its preceding candles.

The model is a heterogeneous autoregression (Corsi, 2009) of log volume on its own moving averages
over several horizons, shared by all products. It predicts the deviation from the product's long-run
average, so the same coefficients apply to products of any size, including new ones.
"""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lag, log, log1p

from tickfold.functions.times import MINUTE, elapsed_microseconds
from tickfold.functions.values import is_finite_positive, safe_divide
from tickfold.models.training import DEFAULT_CUTOFF, LinearScore
from tickfold.operators.running import RunningAggregate, Span, row_number
from tickfold.operators.trailing import over_trailing_rows
from tickfold.plans.candles.series import with_running_measures, get_latest_candles
from tickfold.scratch import materialize
from tickfold.sources.dataset import read_table

logger = logging.getLogger(__name__)

HORIZONS = (1, 3, 10)
FEATURES = (*(f"excess_{horizon}" for horizon in HORIZONS), "log_pause")


@dataclass(frozen=True)
class VolumeForecast:
    """Holdout predictions, with the mean absolute error of the model and the naive baseline."""

    model: LinearScore
    predictions: DataFrame
    error: float | None
    naive_error: float | None


def volume_features(raw_candles: DataFrame) -> DataFrame:
    """Build features for each candle from earlier candles only, dropping each product's first."""
    candles = get_latest_candles(raw_candles, up_to="volume").filter(
        is_finite_positive("volume")
    )
    numbered = with_running_measures(
        candles.select("product_id", "start", log("volume").alias("log_volume")),
        {
            "number": row_number(),
            "earlier_sum": RunningAggregate(F.sum, col("log_volume"), Span.BEFORE),
        },
    ).withColumn("long_run", safe_divide("earlier_sum", col("number") - 1))

    def build_lag_features(window: WindowSpec) -> dict[str, Column]:
        def excess_log_volume(horizon: int) -> Column:
            return avg("log_volume").over(window.rowsBetween(-horizon, -1)) - col(
                "long_run"
            )

        return {
            "naive_log_volume": lag("log_volume").over(window),
            "log_pause": log1p(
                elapsed_microseconds(lag("start").over(window), "start") / MINUTE
            ),
            **{f"excess_{horizon}": excess_log_volume(horizon) for horizon in HORIZONS},
        }

    features = over_trailing_rows(
        numbered, ["product_id"], "number", max(HORIZONS), build_lag_features
    )
    return features.filter(col("number") > 1).drop("number", "earlier_sum")


def forecast_volume(
    raw_candles: DataFrame, cutoff: datetime = DEFAULT_CUTOFF
) -> VolumeForecast:
    """Train on candles before ``cutoff`` and make one-step-ahead predictions for the rest.

    If the training set is empty, predictions fall back to the product's long-run average.
    """
    candles = materialize(volume_features(raw_candles))
    actual = col("log_volume")
    excess = actual - col("long_run")
    train_df = candles.filter(col("start") < cutoff).withColumn("label", excess)
    model = LinearScore(0.0, {})
    if not train_df.isEmpty():
        estimator = LinearRegression(solver="normal", regParam=1e-3)
        model = LinearScore.fit(estimator, train_df, FEATURES)

    predictions = candles.filter(col("start") >= cutoff).select(
        "product_id",
        "start",
        actual,
        "naive_log_volume",
        (col("long_run") + model.column()).alias("predicted_log_volume"),
    )
    mae, naive_mae = predictions.agg(
        avg(F.abs(col("predicted_log_volume") - actual)),
        avg(F.abs(col("naive_log_volume") - actual)),
    ).first()
    logger.info("held-out error of log volume: model %s, naive %s", mae, naive_mae)
    return VolumeForecast(model, predictions, mae, naive_mae)


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the volume of each holdout candle using a model trained on the preceding days."""
    return forecast_volume(read_table(spark, data_dir, "candle_history")).predictions
