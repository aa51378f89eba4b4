"""USD exchange rates, including cross rates for currencies with no direct USD pair."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, stack, struct, when

from tickfold.functions.trades import USD
from tickfold.functions.values import is_finite_positive, all_not_null
from tickfold.operators.ranking import max_row_per_key
from tickfold.scratch import materialize, scratch_folder
from tickfold.sources.dataset import read_table

_ROUTE_SCHEMA = "currency_id string, hops int, via_currency string, usd_per_unit double"


def currency_links(products: DataFrame) -> DataFrame:
    """Build (``currency_id``, ``via_currency``) edges in both directions, with the latest price.

    If a pair is listed in both directions, each currency uses the listing in which it is the
    base currency (``is_base``).
    """
    base = col("base_currency_id")
    quote = col("quote_currency_id")
    is_valid_pair = (base != quote) & is_finite_positive("price")
    pairs = products.filter(all_not_null("product_id")).filter(is_valid_pair)
    both_directions = stack(lit(2), base, quote, lit(True), quote, base, lit(False))
    edges = pairs.select(
        both_directions.alias("currency_id", "via_currency", "is_base"),
        "ingested_at",
        "price",
    )
    return max_row_per_key(
        edges, ["currency_id", "via_currency"], ["is_base", "ingested_at", "price"]
    ).drop("ingested_at")


def _expand_frontier(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    frontier_rates = frontier.select(
        col("currency_id").alias("via_currency"), "hops", "usd_per_unit"
    )
    via_rate = col("usd_per_unit")
    price = col("price")
    route = struct(
        (col("hops") + 1).alias("hops"),
        "via_currency",
        when(col("is_base"), via_rate * price)
        .otherwise(via_rate / price)
        .alias("usd_per_unit"),
    )
    routes = (
        edges.join(frontier_rates, "via_currency")
        .groupBy("currency_id")
        .agg(F.min(route).alias("route"))
    )
    return routes.select("currency_id", "route.*")


def shortest_routes(products: DataFrame) -> DataFrame:
    """Compute each currency's rate along its shortest path to USD, or null if there is no path.

    Runs a breadth-first search, writing each level to shared storage. Edges are bidirectional, so
    a step can only revisit the current or previous level and reads just those two.
    Ties between equally short paths are broken by the smallest ``via_currency``.
    """
    spark = products.sparkSession
    edges = materialize(currency_links(products))
    usd_route = spark.range(1, numPartitions=1).select(
        lit(USD).alias("currency_id"),
        lit(0).alias("hops"),
        lit(None).cast("string").alias("via_currency"),
        lit(1.0).alias("usd_per_unit"),
    )
    scratch_dir = scratch_folder(spark, "routes")
    level_paths = []

    def materialize_level(routes: DataFrame) -> DataFrame:
        level_paths.append(f"{scratch_dir}/{len(level_paths)}")
        routes.write.parquet(level_paths[-1])
        return spark.read.schema(_ROUTE_SCHEMA).parquet(level_paths[-1])

    previous_frontier = frontier = materialize_level(usd_route)
    while not frontier.isEmpty():
        visited = frontier.unionByName(previous_frontier)
        next_frontier = _expand_frontier(frontier, edges).join(
            visited, "currency_id", "left_anti"
        )
        previous_frontier = frontier
        frontier = materialize_level(next_frontier)

    routes = spark.read.schema(_ROUTE_SCHEMA).parquet(*level_paths)
    return edges.select("currency_id").distinct().join(routes, "currency_id", "full")


def usd_rate_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each currency's USD rate, using the shortest path through traded pairs."""
    return shortest_routes(read_table(spark, data_dir, "product_history"))
