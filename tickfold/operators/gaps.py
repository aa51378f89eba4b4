"""Gap detection for integer sequences, such as offsets, trade IDs or minutes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickfold.operators.running import previous, running
from tickfold.operators.slices import Slices


def find_integer_gaps(
    df: DataFrame, keys: Sequence[str], seq_col: str, slices: Slices
) -> DataFrame:
    """Return one row per gap between a key's consecutive distinct ``seq_col`` values.

    Each result is the row after the gap, plus ``first_missing``, ``last_missing``,
    ``missing_count`` and a ``below`` struct holding the row before the gap.
    """
    value_cols = [name for name in df.columns if name not in (*keys, seq_col)]
    with_previous = running(
        df, keys, [seq_col], slices, {"below": previous(seq_col, *value_cols)}
    )
    lower = col("below")[seq_col]
    upper = col(seq_col)
    return with_previous.filter(upper - lower > 1).withColumns(
        {
            "first_missing": lower + 1,
            "last_missing": upper - 1,
            "missing_count": upper - lower - 1,
        }
    )
