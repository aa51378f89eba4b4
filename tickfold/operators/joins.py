"""Skew-tolerant joins that only broadcast inputs known to be small."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, explode, lit, sequence, xxhash64

from tickfold.functions.hashes import hash_bucket

BROADCAST_ROWS = 1000


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may have hot keys, to an aggregate with one row per key.

    Adaptive query execution broadcasts the aggregate if it is small and otherwise splits skewed
    partitions, unless adjacent operators share the join's partitioning. Adding a hash of the keys
    as an extra join key prevents them from sharing it.
    """
    left, right = (side.withColumn("_hash", xxhash64(*keys)) for side in (df, lookup))
    return left.join(right, ["_hash", *keys], how).drop("_hash")


def cross_join_options(
    df: DataFrame, options: DataFrame, key: str, at_most: int
) -> DataFrame:
    """Cross join ``df`` with ``options``, which has a unique ``key`` and up to ``at_most`` rows.

    A small ``options`` table is broadcast to avoid a shuffle. A large one is hashed into buckets
    of a few rows, and ``df`` is replicated once per bucket for a shuffle join.
    """
    can_broadcast = at_most <= BROADCAST_ROWS
    num_buckets = 1 if can_broadcast else math.ceil(at_most / 4)
    bucketed = options.withColumn("_page", hash_bucket(key, num_buckets))
    replicated = df.withColumn("_page", explode(sequence(lit(0), lit(num_buckets - 1))))
    return replicated.join(
        broadcast(bucketed) if can_broadcast else bucketed, "_page"
    ).drop("_page")
