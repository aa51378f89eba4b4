"""As-of join: match each row to the latest version at or before its timestamp."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from tickfold.functions.values import all_not_null
from tickfold.operators.running import RunningAggregate, running
from tickfold.operators.slices import Slices

MATCH = "match"


def asof_join(
    df: DataFrame, versions: DataFrame, key: str, time: str, slices: Slices
) -> DataFrame:
    """Add a ``match`` struct with the latest version of each row's ``key`` as of its ``time``.

    Both inputs must have the ``key`` and ``time`` columns. A version is valid from its own time,
    with no maximum age. Ties on time go to the greatest version by the remaining columns. Rows with
    no matching version, a null key or a null time are kept with a null match.

    The inputs are unioned and ordered rather than joined, which avoids join fan-out.
    ``slices`` splits the union by time. It may further split a hot timestamp by a column
    of ``df``, which is null for versions, so they sort first.
    """
    value_cols = [name for name in versions.columns if name not in (key, time)]
    version = when(all_not_null(key, time), struct(time, *value_cols))
    version_rows = versions.select(key, time, version.alias(MATCH))
    combined = df.withColumn("_asks", lit(True)).unionByName(
        version_rows, allowMissingColumns=True
    )
    latest = {MATCH: RunningAggregate(F.max, col(MATCH))}
    return (
        running(combined, [key], [time], slices, latest).filter("_asks").drop("_asks")
    )
