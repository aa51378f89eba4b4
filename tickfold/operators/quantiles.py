"""Exact quantiles of groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, isnotnull, log1p, signum, when

from tickfold.operators.running import RunningAggregate, Span, running
from tickfold.operators.slices import Slices, fixed_slices

_SLICES_PER_E_FOLD = 32


def _slice_by_magnitude(value_col: str) -> Slices:
    """Build log-scale slices, within each of which ``value_col`` varies by about 3 percent."""
    return fixed_slices(
        floor(signum(value_col) * log1p(F.abs(value_col)) * _SLICES_PER_E_FOLD)
    )


def rank_histogram(
    histogram: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add cumulative and total counts for ``exact_percentile``, given one row per key and value."""
    non_null_count = when(isnotnull(value_col), col(count_col))
    counts = {
        "_reached": RunningAggregate(F.sum, non_null_count),
        "_all": RunningAggregate(F.sum, non_null_count, Span.WHOLE),
    }
    return running(histogram, keys, [value_col], _slice_by_magnitude(value_col), counts)


def exact_percentile(value_col: str, percent: int) -> Column:
    """Aggregate ``n`` non-null values to the one at rank ``ceil(percent * n / 100)``."""
    return F.min(when(col("_reached") * 100 >= col("_all") * percent, col(value_col)))
