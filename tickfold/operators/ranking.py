"""Top rows per group, with map-side reduction before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the ``order`` columns of each key's maximum row by that order. Nulls sort lowest.

    Every returned column is part of the comparison, so the result is deterministic under ties.
    ``aggregates`` are computed over all the key's rows in the same pass.
    """
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    grouped = df.groupBy(*keys).agg(
        F.max(struct(*order)).alias("_greatest"), *agg_exprs
    )
    return grouped.select(*keys, "_greatest.*", *aggregates)


def top_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows per key by ``order``, with a 1-based rank in ``place``."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", rank).filter(col("place") <= k)


def has_multiple_values(*columns: str) -> Column:
    """Build a null-safe aggregate that checks whether a group's rows differ in ``columns``."""
    return F.min(struct(*columns)) != F.max(struct(*columns))
