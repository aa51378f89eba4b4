"""Deduplicate documents using precomputed duplicate groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, min_by, struct, to_json

from tickfold.llm.steps import broadcast_if_small, staged
from tickfold.llm.text import text_key
from tickfold.operators.joins import lookup_join

_KEY_BYTES = 32


def deduplicate_by_group(
    documents: DataFrame, members: DataFrame, *group_cols: str
) -> DataFrame:
    """Keep exactly one row of ``documents`` per group in ``members``, preserving all columns.

    ``members`` must have ``doc_id``, ``text_key`` and ``group_cols`` for every row of
    ``documents``. The row with the lowest ID is kept. Ties, including identical rows, are reduced
    to one row independently of input order.
    """
    sort_key = struct(isnull("doc_id").alias("is_unknown"), "doc_id", "text_key")
    groups = members.groupBy(*group_cols).agg(
        F.min(sort_key).alias("first"), count("*").alias("size")
    )
    duplicate_keys = staged(
        lookup_join(members, groups.filter(col("size") > 1), group_cols)
        .groupBy("doc_id", "text_key", (sort_key == col("first")).alias("stays"))
        .count()
        .filter(~col("stays") | (col("count") > 1))
    )
    num_duplicate_keys, num_tied_keys = duplicate_keys.agg(
        count("*"), count_if("stays")
    ).first()

    def filter_by_keys(keys: DataFrame, num_keys: int, how: str) -> DataFrame:
        keys = keys.select("doc_id", "text_key")
        same_id = documents["doc_id"].eqNullSafe(keys["doc_id"])
        join_condition = same_id & (text_key(documents["text"]) == keys["text_key"])
        return documents.join(
            broadcast_if_small(keys, num_keys * _KEY_BYTES), join_condition, how
        )

    unique = filter_by_keys(duplicate_keys, num_duplicate_keys, "left_anti")
    if not num_tied_keys:
        return unique
    row = struct("*")
    deduplicated_ties = (
        filter_by_keys(duplicate_keys.filter("stays"), num_tied_keys, "left_semi")
        .groupBy("doc_id", text_key())
        .agg(min_by(row, to_json(row)).alias("row"))
    )
    return unique.union(deduplicated_ties.select("row.*"))
