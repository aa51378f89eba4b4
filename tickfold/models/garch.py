"""GARCH(1,1) per product (Bollerslev, 1986), with long-run variance fixed at the sample variance.

With long-run variance V, the variance of a return is ``V + alpha / (1 - beta) * (m - V)``, where
``m`` is an exponentially weighted moving average (EWMA) of earlier squared returns with decay beta
and initial value V. The EWMA is linear, so each day's contribution is computed independently and
carried forward. Days are then scored in parallel over the full parameter grid. The grid search is
coarse-to-fine: the first grid covers the parameter space, and later grids refine its best point.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    arrays_zip,
    col,
    collect_list,
    element_at,
    get,
    inline,
    lit,
    pandas_udf,
    posexplode,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from tickfold.operators.ranking import max_row_per_key
from tickfold.operators.shipping import pickle_module_by_value
from tickfold.plans.candles.series import daily_return_arrays
from tickfold.scratch import materialize
from tickfold.session import shuffle_partitions
from tickfold.sources.dataset import read_table

pickle_module_by_value(__name__)

MAX_PERSISTENCE = 0.999

_PRODUCT_COLUMNS = ("product_id", "observations", "long_run_variance")


def _compute_lagged_ewma(
    squares: np.ndarray, initial_ewma: np.ndarray, betas: np.ndarray
) -> np.ndarray:
    """Compute the EWMA before each return, one column per beta, using a doubling prefix scan."""
    averages = np.vstack([initial_ewma, np.outer(squares[:-1], 1 - betas)])
    stride = 1
    while stride < len(averages):
        averages[stride:] += averages[:-stride] * betas**stride
        stride *= 2
    return averages


def _daily_log_likelihoods(
    squares: np.ndarray,
    initial_ewma: np.ndarray,
    long_run_variance: float,
    alphas: np.ndarray,
    betas: np.ndarray,
) -> np.ndarray:
    """Return a day's log-likelihood for each (alpha, beta) pair, flattened in alpha-major order.

    Pairs whose sum exceeds ``MAX_PERSISTENCE`` are NaN.
    """
    alpha_idx, beta_idx = np.nonzero(alphas[:, None] + betas <= MAX_PERSISTENCE)
    ewma_weights = alphas[alpha_idx] / (1 - betas[beta_idx])
    averages = _compute_lagged_ewma(squares, initial_ewma, betas)[:, beta_idx]
    variances = (1 - ewma_weights) * long_run_variance + ewma_weights * averages
    terms = np.log(2 * np.pi * variances) + squares[:, None] / variances
    grid = np.full((len(alphas), len(betas)), np.nan)
    grid[alpha_idx, beta_idx] = -0.5 * terms.sum(axis=0)
    return grid.ravel()


def _compute_opening_averages(days: DataFrame, grids: DataFrame) -> DataFrame:
    """Return each product-day's grid and ``opening`` EWMAs, plus the final ``closing`` EWMAs."""

    def compute_contribution(beta: Column) -> Column:
        return (1 - beta) * aggregate(
            "squares", lit(0.0), lambda acc, x: acc * beta + x
        )

    def append_next_ewma(history: Column, day: Column) -> Column:
        decayed = zip_with(
            element_at(history, -1), "betas", lambda m, b: m * F.pow(b, day["n"])
        )
        return array_append(
            history, zip_with(decayed, day["added"], lambda m, x: m + x)
        )

    day_summary = struct(
        "trade_day",
        size("squares").alias("n"),
        transform("betas", compute_contribution).alias("added"),
    )
    initial_history = array(array_repeat("long_run_variance", size("betas")))
    return (
        days.join(grids, "product_id")
        .groupBy(*grids.columns)
        .agg(sort_array(collect_list(day_summary)).alias("days"))
        .withColumn("averages", aggregate("days", initial_history, append_next_ewma))
        .withColumn("closing", element_at("averages", -1))
        .select(
            *grids.columns,
            "closing",
            inline(arrays_zip("days.trade_day", "averages")).alias(
                "trade_day", "opening"
            ),
        )
    )


def _grid_search(
    days: DataFrame, products: DataFrame, alphas: Column, betas: Column
) -> DataFrame:
    """Return each product's maximum-likelihood (alpha, beta) pair and final EWMA (``average``)."""

    @pandas_udf("array<double>")
    def compute_log_likelihoods(inputs: pd.DataFrame) -> pd.Series:
        return pd.Series(
            [_daily_log_likelihoods(*day) for day in inputs.itertuples(index=False)]
        )

    grids = products.select(
        *_PRODUCT_COLUMNS, alphas.alias("alphas"), betas.alias("betas")
    )
    scores = compute_log_likelihoods(
        struct("squares", "opening", "long_run_variance", "alphas", "betas")
    )
    alpha_idx = (col("point") / size("betas")).cast("int")
    beta_idx = col("point") % size("betas")
    points = (
        days.join(_compute_opening_averages(days, grids), ["product_id", "trade_day"])
        # These rows are small but CPU-intensive, so parallelism must not depend on data size.
        .repartition(shuffle_partitions(days.sparkSession), "product_id", "trade_day")
        .select("*", posexplode(scores).alias("point", "part"))
        .withColumns(
            {"alpha": get("alphas", alpha_idx), "beta": get("betas", beta_idx)}
        )
        .filter(col("alpha") + col("beta") <= MAX_PERSISTENCE)
        .groupBy(*_PRODUCT_COLUMNS, "alpha", "beta")
        .agg(
            F.sum("part").alias("log_likelihood"),
            F.max(get("closing", beta_idx)).alias("average"),
        )
    )
    return max_row_per_key(
        points, _PRODUCT_COLUMNS, ["log_likelihood", "alpha", "beta", "average"]
    )


def _grid_values(step: float, center: Column, radius: float) -> Column:
    """Return values spaced ``step`` apart within ``radius`` of ``center``, restricted to [0, 1)."""
    max_offset = round(radius / step) - 1
    offsets = sequence(lit(-max_offset), lit(max_offset))
    values = transform(offsets, lambda offset: F.round(center + offset * step, 9))
    return F.filter(values, lambda value: (value >= 0) & (value < 1))


def fit_garch(
    raw_candles: DataFrame,
    steps: Sequence[float] = (0.05, 0.01),
    min_observations: int = 10,
) -> DataFrame:
    """Fit maximum-likelihood alpha and beta per product, with one pass over returns per step."""
    squares = transform("returns", lambda x: x * x).alias("squares")
    days = materialize(
        daily_return_arrays(raw_candles).select("product_id", "trade_day", squares)
    )
    count = size("squares")
    total = aggregate("squares", lit(0.0), lambda acc, x: acc + x)
    fits = (
        days.groupBy("product_id")
        .agg(F.sum(count), F.sum(total) / F.sum(count))
        .toDF(*_PRODUCT_COLUMNS)
        .filter(
            (col("observations") >= min_observations) & (col("long_run_variance") > 0)
        )
        .withColumns({"alpha": lit(0.0), "beta": lit(0.0)})
    )
    alpha, beta = col("alpha"), col("beta")
    for radius, step in pairwise([1.0, *steps]):
        grid = _grid_values(step, alpha, radius), _grid_values(step, beta, radius)
        # Materialize first: the variance is a floating-point grouping key that a retry could change.
        fits = _grid_search(days, materialize(fits), *grid)

    ewma_weight = alpha / (1 - beta)
    next_variance = (1 - ewma_weight) * col("long_run_variance") + ewma_weight * col(
        "average"
    )
    # When alpha is 0 the variance is constant and beta is not identifiable.
    return fits.select(
        *_PRODUCT_COLUMNS,
        alpha,
        when(alpha > 0, beta).otherwise(0.0).alias("beta"),
        "log_likelihood",
        sqrt(next_variance).alias("next_volatility"),
    )


def volatility_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's GARCH(1,1) parameters and next-minute volatility forecast."""
    return fit_garch(read_table(spark, data_dir, "candle_history"))
