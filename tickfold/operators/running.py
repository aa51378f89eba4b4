"""Per-key running aggregates that avoid sending all of a hot key's rows to one task.

If one product has a third of all rows, a window partitioned by product sorts them in a single task.
Instead, hot keys are split into consecutive slices. Partial aggregates are computed per slice and
accumulated, and each slice then starts from a seed row holding the aggregate of all earlier slices.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc, first, lit, struct, when

from tickfold.operators.slices import SLICE, Slices

_IS_ROW = "_is_row"


class Span(Enum):
    """The window frame of a running aggregate, relative to the current row."""

    THROUGH = auto()
    """The preceding rows, the current row and any rows tied with it."""
    BEFORE = auto()
    """Only the preceding rows. The ordering must have no ties."""
    WHOLE = auto()
    """All of the key's rows."""


@dataclass(frozen=True)
class RunningAggregate:
    """``F.sum``, ``F.min`` or ``F.max`` of ``value`` over a window frame.

    To forward-fill a value, take the maximum of a struct whose first field is the order column.
    """

    aggregate: Callable[[Column | str], Column]
    value: Column
    span: Span = Span.THROUGH


def previous(*columns: Column | str) -> RunningAggregate:
    """Return the previous row's ``columns`` as a struct. The order columns must come first."""
    return RunningAggregate(F.max, struct(*columns), Span.BEFORE)


def row_number() -> RunningAggregate:
    """Return the 1-based row number within each key. The ordering must have no ties."""
    return RunningAggregate(F.sum, lit(1))


def running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    slices: Slices,
    measures: Mapping[str, RunningAggregate],
    descending: bool = False,
) -> DataFrame:
    """Add one column per measure, like a window partitioned by ``keys`` and sorted by ``order``."""
    direction = desc if descending else asc
    across_slices = Window.partitionBy(*keys).orderBy(direction(SLICE))
    within_slice = Window.partitionBy(*keys, SLICE).orderBy(
        _IS_ROW, *map(direction, order)
    )

    def aggregate_up_to(end: int, window: WindowSpec, name: str) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, end)
        return measures[name].aggregate(name).over(frame)

    def build_seed(name: str) -> Column:
        end = Window.unboundedFollowing if measures[name].span is Span.WHOLE else -1
        return aggregate_up_to(end, across_slices, name)

    def build_result(name: str) -> Column:
        if measures[name].span is Span.THROUGH:
            return measures[name].aggregate(name).over(within_slice)
        if measures[name].span is Span.BEFORE:
            return aggregate_up_to(-1, within_slice, name)
        unsliced_total = aggregate_up_to(Window.unboundedFollowing, within_slice, name)
        return when(slices.is_cut, first(name).over(within_slice)).otherwise(
            unsliced_total
        )

    values = {name: measure.value for name, measure in measures.items()}
    df = df.withColumns({**values, _IS_ROW: lit(True)})
    sliced = slices.number(df.filter(slices.is_cut))
    seeds = (
        sliced.groupBy(SLICE, *keys)
        .agg(
            *(measure.aggregate(name).alias(name) for name, measure in measures.items())
        )
        .withColumns(
            {**{name: build_seed(name) for name in measures}, _IS_ROW: lit(False)}
        )
    )
    return (
        sliced.unionByName(df.filter(~slices.is_cut), allowMissingColumns=True)
        .unionByName(seeds, allowMissingColumns=True)
        .withColumns({name: build_result(name) for name in measures})
        .filter(_IS_ROW)
        .drop(SLICE, _IS_ROW)
    )
