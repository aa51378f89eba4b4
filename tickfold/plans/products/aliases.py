"""Group product IDs that are aliases of the same market."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, concat, count, explode

from tickfold.operators.components import connected_components
from tickfold.operators.joins import lookup_join
from tickfold.plans.feed.routing import events
from tickfold.schemas import PRODUCT
from tickfold.sources.records import read_bronze


def alias_links(bronze: DataFrame) -> DataFrame:
    """Extract (``product_id``, ``name``) alias edges from snapshots, including self-loops."""
    payloads = events(
        bronze,
        [PRODUCT],
        "struct<product_id string, alias string, alias_to array<string>>",
    ).select("payload.*")
    names = concat(array("product_id", "alias"), coalesce("alias_to", array()))
    return payloads.select("product_id", explode(names).alias("name")).filter(
        (col("product_id") != "") & (col("name") != "")
    )


def market_groups(edges: DataFrame) -> DataFrame:
    """Label each product ID with the minimum ID and the size of its connected component."""
    components = connected_components(edges).toDF("product_id", "group_id")
    group_sizes = components.groupBy("group_id").agg(count("*").alias("group_size"))
    return lookup_join(components, group_sizes, ["group_id"]).select(
        "product_id", "group_id", "group_size"
    )


def alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group product IDs by market so that reports can avoid double-counting aliases."""
    return market_groups(alias_links(read_bronze(spark, data_dir)))
