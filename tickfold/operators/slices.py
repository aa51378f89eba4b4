"""Strategies for range-partitioning a key's rows into slices that can be processed in parallel."""

import json
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    from_json,
    get,
    isnull,
    lit,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tickfold.scratch import cached
from tickfold.session import shuffle_partitions

SLICE = "_slice"
SLICES_PER_PARTITION = 8
MAX_SLICES = 16_384
SAMPLES_PER_SLICE = 20


@dataclass(frozen=True)
class Slices:
    """Which keys to split and how to assign ``SLICE``, which is non-decreasing in a key's order."""

    is_cut: Column
    number: Callable[[DataFrame], DataFrame]


def fixed_slices(slice_id: Column) -> Slices:
    """Split every key by a fixed expression. Use when the rows per slice are inherently bounded."""
    return Slices(lit(True), lambda df: df.withColumn(SLICE, slice_id))


def balanced_slices(population: DataFrame, key: str, *order: Column | str) -> Slices:
    """Split hot values of ``key`` into similarly sized slices, whatever their row distribution.

    Boundaries come from a bounded sample and only affect how work is distributed. They are
    literals in the plan, so unlike ``repartitionByRange`` boundaries they are identical across
    plan branches and retries. ``population`` can be any cheap DataFrame with the same
    distribution as the rows to be sliced, such as a table before deduplication.
    """
    order_cols = (
        col(column) if isinstance(column, str) else column for column in order
    )
    sort_key = struct(
        key, *(column.alias(f"_{index}") for index, column in enumerate(order_cols))
    )
    sort_keys = population.select(sort_key.alias("position"))
    samples = _select_slice_boundaries(sort_keys)
    boundaries_type = ArrayType(sort_keys.schema[0].dataType)
    hot_keys = {
        value
        for value, count in Counter(sample.get(key) for sample in samples).items()
        if count > 1
    }
    boundaries = [sample for sample in samples if sample.get(key) in hot_keys]

    def assign_slice_ids(df: DataFrame) -> DataFrame:
        # Binary search: each step finds one bit of the number of boundaries at or before the row.
        df = df.withColumns({"_position": sort_key, SLICE: lit(0)})
        for bit in reversed(range(len(boundaries).bit_length())):
            midpoints = from_json(
                lit(json.dumps(boundaries[2**bit - 1 :: 2 ** (bit + 1)])),
                boundaries_type,
            )
            next_bit = when(get(midpoints, SLICE) <= col("_position"), 1).otherwise(0)
            df = df.withColumn(SLICE, 2 * col(SLICE) + next_bit)
        return df.drop("_position")

    is_hot_key = coalesce(col(key).isin(sorted(hot_keys - {None})), lit(False))
    return Slices(is_hot_key | (isnull(key) & lit(None in hot_keys)), assign_slice_ids)


def balanced_slices_with_tiebreak(
    population: DataFrame, key: str, order: str, tiebreak: str
) -> tuple[Slices, Column]:
    """Build ``balanced_slices``, splitting ties in ``order`` by ``tiebreak`` if they fill a slice.

    The returned column flags rows in these large tie groups. There are at most about ``MAX_SLICES``
    such groups, regardless of population size. Every other tie group stays within one slice.
    """
    target_slices = min(
        SLICES_PER_PARTITION * shuffle_partitions(population.sparkSession), MAX_SLICES
    )
    fraction = min(1.0, target_slices * SAMPLES_PER_SLICE / max(population.count(), 1))
    tie_hash = xxhash64(key, order)
    with cached(
        population.select(key, order, tiebreak).sample(fraction, seed=0)
    ) as sample:
        large_ties = (
            sample.groupBy(tie_hash).count().filter(col("count") > SAMPLES_PER_SLICE)
        )
        is_large_tie = tie_hash.isin([row[0] for row in large_ties.collect()])
        slices = balanced_slices(sample, key, order, when(is_large_tie, col(tiebreak)))
    return slices, slices.is_cut & is_large_tie


def _select_slice_boundaries(sort_keys: DataFrame) -> list[dict]:
    """Sample ascending sort keys about one slice apart and return them as parsed JSON values."""
    num_partitions = shuffle_partitions(sort_keys.sparkSession)
    sample_size = (
        min(SLICES_PER_PARTITION * num_partitions, MAX_SLICES) * SAMPLES_PER_SLICE
    )
    sample = sort_keys.sample(min(1.0, sample_size / max(sort_keys.count(), 1)), seed=0)
    boundaries = F.filter(
        sort_array(collect_list("position")),
        lambda _, rank: rank % SAMPLES_PER_SLICE == 0,
    )
    json_options = {
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timeZone": "UTC",
    }
    return json.loads(sample.agg(to_json(boundaries, json_options)).first()[0])
