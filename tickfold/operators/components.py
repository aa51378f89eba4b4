"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the length of the longest path.
"""

from collections.abc import Hashable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
    when,
)

from tickfold.operators.joins import lookup_join
from tickfold.operators.shipping import pickle_module_by_value
from tickfold.scratch import materialize

pickle_module_by_value(__name__)


def _contract_locally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Contract each batch of edges into stars with union-find to reduce the iteration count."""
    for edges in batches:
        parents: dict = {}
        for node, parent in zip(edges["node"], edges["parent"]):
            min_root, max_root = sorted((_root(parents, node), _root(parents, parent)))
            if min_root != max_root:
                parents[max_root] = min_root
        star_edges = [(node, _root(parents, node)) for node in parents]
        yield pd.DataFrame(star_edges, columns=["node", "parent"])


def _root(parents: dict, node: Hashable) -> Hashable:
    while node in parents:
        parents[node] = parents.get(parents[node], parents[node])
        node = parents[node]
    return node


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    min_parents = edges.groupBy("node").agg(F.min("parent")).toDF("parent", "least")
    joined = lookup_join(edges, min_parents, ["parent"], "left")
    return joined.select("node", coalesce("least", "parent").alias("parent")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("least"))
    new_edges = lookup_join(edges, min_parents, ["node"]).select(
        when(col("parent") == col("least"), col("node")).otherwise(col("parent")),
        "least",
    )
    return new_edges.toDF("node", "parent").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), count("*").alias("n")
    )
    return degrees.filter((col("is_child") == 1) & (col("n") > 1)).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with a ``component`` ID, the smallest node it is connected to.

    ``edges`` must have two non-null columns. A self-loop only declares that the node exists.
    """
    src, dst = edges.columns
    oriented_edges = edges.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("parent")
    )
    distinct_edges = current_edges = materialize(oriented_edges.distinct())
    while True:
        current_edges = materialize(
            current_edges.mapInPandas(_contract_locally, distinct_edges.schema)
        )
        if _is_star_forest(current_edges):
            break
        current_edges = _small_star(_large_star(current_edges))
    nodes = distinct_edges.select(
        explode(array("node", "parent")).alias("node")
    ).distinct()
    return nodes.join(current_edges, "node", "left").select(
        "node", coalesce("parent", "node").alias("component")
    )
