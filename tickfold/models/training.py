"""Shared helpers for supervised models: the train/test cutoff and scoring as column expressions."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit

# The last two days of the history are held out.
DEFAULT_CUTOFF = datetime(2026, 1, 3, tzinfo=timezone.utc)


def with_feature_vector(df: DataFrame, features: Sequence[Column | str]) -> DataFrame:
    """Add the ``features`` vector column that MLlib estimators expect."""
    return df.withColumn("features", array_to_vector(array(*features)))


@dataclass(frozen=True)
class LinearScore:
    """A fitted linear model. It uses only column arithmetic, so it supports streaming DataFrames."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls, estimator: Estimator, df: DataFrame, features: Sequence[str]
    ) -> "LinearScore":
        """Fit a linear MLlib estimator to ``df``."""
        model = estimator.fit(with_feature_vector(df, features))
        return cls(
            model.intercept, dict(zip(features, model.coefficients.toArray().tolist()))
        )

    def column(self) -> Column:
        """Return the linear score as a column expression."""
        terms = (col(name) * weight for name, weight in self.weights.items())
        return sum(terms, lit(self.intercept))
