"""Single-pass subtotals over named grouping sets."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, lit, when


def aggregate_levels(
    df: DataFrame, levels: Mapping[str, Sequence[str]], **aggregates: Column
) -> DataFrame:
    """Aggregate by each grouping set, labelled in ``level``. Columns outside the set are null."""
    group_cols = list(
        dict.fromkeys(name for grouping in levels.values() for name in grouping)
    )
    grouping_flags = array(*(F.grouping(name) == 1 for name in group_cols))
    level = coalesce(
        *(
            when(
                grouping_flags == lit([name not in grouping for name in group_cols]),
                label,
            )
            for label, grouping in levels.items()
        )
    )
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return (
        df.groupingSets(list(levels.values()), *group_cols)
        .agg(level.alias("level"), *agg_exprs)
        .select("level", *group_cols, *aggregates)
    )
