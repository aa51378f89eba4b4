"""Per-key trailing row windows, computed in blocks of bounded size."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, explode, sequence

from tickfold.functions.values import floor_div

BLOCK_ROWS = 4096


def over_trailing_rows(
    df: DataFrame,
    keys: Sequence[str],
    seq_col: str,
    look_back: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add ``build_columns(window)``, which may reference up to ``look_back`` preceding rows.

    ``seq_col`` must number each key's rows without gaps. The last rows of each block are replicated
    into the next block, so the result matches a window over the whole key.
    """
    if look_back > block_rows:
        raise ValueError(
            f"a look-back of {look_back} rows doesn't fit blocks of {block_rows}"
        )
    primary_block = floor_div(seq_col, block_rows)
    blocks = sequence(primary_block, floor_div(col(seq_col) + look_back, block_rows))
    window = Window.partitionBy(*keys, "_block").orderBy(seq_col)
    return (
        df.withColumn("_block", explode(blocks))
        .withColumns(dict(build_columns(window)))
        .filter(col("_block") == primary_block)
        .drop("_block")
    )
