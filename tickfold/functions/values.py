"""Validation predicates, and arithmetic that returns null on invalid input instead of raising."""

import operator
import sys
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, isnotnull, lit, pmod, try_divide


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def all_not_null(*columns: str) -> Column:
    """Return whether all columns are non-null. Unlike ``dropna``, this pushes down to Parquet."""
    return reduce(operator.and_, map(isnotnull, columns))


def is_finite(value: Column | str) -> Column:
    """Return whether ``value`` is finite. False for NaN, which Spark orders above infinity."""
    return _to_column(value).between(-sys.float_info.max, sys.float_info.max)


def is_finite_positive(*values: Column | str) -> Column:
    """Return whether all ``values`` are finite and positive, as prices and amounts must be."""
    conditions = (
        (value > 0) & (value <= sys.float_info.max) for value in map(_to_column, values)
    )
    return reduce(operator.and_, conditions)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, since decimal division loses precision. Null for a zero denominator."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def floor_div(dividend: Column | str, divisor: Column | int) -> Column:
    """Compute exact floor division of integers or decimals by a positive divisor."""
    dividend = _to_column(dividend)
    divisor = lit(divisor)
    return call_function("div", dividend - pmod(dividend, divisor), divisor)
