"""The exponential moving average recurrence, computed with window sums instead of a loop.

``y[n] = decay * y[n-1] + x[n]`` unrolls to ``decay**n`` times the running sum of
``x[k] / decay**k``. Within a short block those powers fit in a double. Each block is then seeded
with the decayed totals of preceding blocks, looking back until their weights underflow.
"""

import math
import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_first,
    collect_list,
    isnotnull,
    lit,
    pmod,
)

from tickfold.functions.values import floor_div
from tickfold.operators.trailing import BLOCK_ROWS

# Minimum weight within a block. This leaves nearly the full range of a double for the values.
_MIN_BLOCK_WEIGHT = 1e-15


@dataclass(frozen=True)
class DecayedSeries:
    """The series ``y[n] = decay * y[n-1] + value[n]``, starting from 0."""

    value: Column
    decay: float

    def __post_init__(self):
        if not 0 < self.decay < 1:
            raise ValueError(
                f"a decay must lie strictly between 0 and 1, not {self.decay}"
            )

    def steps_until(self, weight: float) -> int:
        """Return the number of rows it takes for a value's weight to decay to ``weight``."""
        return math.ceil(math.log(weight, self.decay))


def decayed_sums(
    df: DataFrame,
    keys: Sequence[str],
    seq_col: str,
    series: Mapping[str, DecayedSeries],
) -> DataFrame:
    """Add one column per series. ``seq_col`` must number each key's rows without gaps."""
    block_size = min(
        BLOCK_ROWS, *(spec.steps_until(_MIN_BLOCK_WEIGHT) for spec in series.values())
    )
    lookback_blocks = (
        max(spec.steps_until(sys.float_info.min) for spec in series.values())
        // block_size
        + 1
    )

    # Decay each value to the end of its block.
    rows_left = block_size - 1 - pmod(seq_col, lit(block_size))
    weights = {name: F.pow(lit(spec.decay), rows_left) for name, spec in series.items()}
    weighted = df.withColumns(
        {name: spec.value * weights[name] for name, spec in series.items()}
    ).withColumn("_block", floor_div(seq_col, block_size))

    preceding_blocks = (
        Window.partitionBy(*keys).orderBy("_block").rowsBetween(-lookback_blocks, -1)
    )

    def build_seed(name: str) -> Column:
        totals = collect_list(name).over(preceding_blocks)
        block_decay = series[name].decay ** block_size
        return aggregate(
            totals, lit(0.0), lambda acc, total: (acc + total) * block_decay
        )

    seeds = (
        weighted.groupBy(*keys, "_block")
        .agg(*(F.sum(name).alias(name) for name in series))
        .withColumns({name: build_seed(name) for name in series})
    )
    cumulative_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(asc_nulls_first(seq_col))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        weighted.unionByName(seeds, allowMissingColumns=True)
        .withColumns(
            {
                name: F.sum(name).over(cumulative_window) / weights[name]
                for name in series
            }
        )
        .filter(isnotnull(seq_col))
        .drop("_block")
    )
