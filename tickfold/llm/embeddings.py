"""Group near-duplicate vectors using LSH collision counting and connected components.

Identical vectors are deduplicated before the search. To distribute the work, each label's vectors
are hashed into *cells* (LSH buckets) by a few additional projections. This is repeated for several
independent *layouts* (hash tables), so that a similar pair shares a cell in at least one. A skewed
cell, such as a large cluster of near-duplicates, is split into chunks, and each pair of chunks is
compared in a *tile*. A tile emits link counts and one edge per vector instead of all matched pairs.

Each layout reshuffles the vectors, and larger tables need more layouts. Layouts are processed in
small batches, so peak shuffle storage doesn't grow with their number.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from tickfold.functions.values import is_finite
from tickfold.llm.collisions import LshSearch
from tickfold.llm.steps import staged
from tickfold.operators.components import connected_components
from tickfold.operators.joins import lookup_join

_CELL_KEY = ("scope", "layout", "cell")
_LINKS_SCHEMA = "node long, links long, root long"
_LAYOUTS_PER_BATCH = 2


def embedding_groups(
    vectors_df: DataFrame, search: LshSearch = LshSearch(), chunk_size: int = 1024
) -> DataFrame:
    """Link rows with the same ``label`` whose ``embedding`` cosine similarity meets the threshold.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of directly linked rows) and
    ``component_id`` (the minimum ID in the connected component, or null if all its IDs are null).
    Every link is verified in double precision, and there is no limit on links per vector.

    A row has no links if its label is null, or if its vector is null, empty, zero or has a null or
    non-finite element. Vectors of different lengths are never linked. Duplicate rows are linked to
    each other. Other columns are ignored, and empty input produces empty output.
    """
    input_df = vectors_df.select(col("vec_id").cast("long"), "label", "embedding")
    valid_df = input_df.filter(_is_valid_vector())
    distinct_df = staged(
        valid_df.groupBy("label", "embedding")
        .agg(count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        .withColumn("node", monotonically_increasing_id())
    )
    links_df = reduce(
        DataFrame.union, _find_links_in_batches(distinct_df, search, chunk_size)
    )

    components_df = connected_components(links_df.select("node", "root"))
    degrees_df = links_df.groupBy("node").agg(F.sum("links").alias("links"))
    members_df = components_df.join(degrees_df, "node").join(
        distinct_df.select("node", "first_id"), "node"
    )
    min_ids_df = members_df.groupBy("component").agg(
        F.min("first_id").alias("least_id")
    )
    linked_nodes_df = lookup_join(members_df, min_ids_df, ["component"]).select(
        "node", "links", "least_id"
    )

    # Join the results back on a 128-bit content hash to avoid shuffling the vectors again.
    content_hash = array(
        *(xxhash64(lit(seed), "label", "embedding") for seed in range(2))
    )
    hashed_df = distinct_df.withColumn("content", content_hash)
    results_df = hashed_df.join(linked_nodes_df, "node", "left").select(
        "content",
        (zeroifnull("links") + col("copies") - 1).alias("n_links"),
        coalesce("least_id", "first_id").alias("component_id"),
    )
    return (
        lookup_join(
            valid_df.withColumn("content", content_hash), results_df, ["content"]
        )
        .select("vec_id", "n_links", "component_id")
        .union(input_df.filter(~_is_valid_vector()).select("vec_id", lit(0), "vec_id"))
    )


def _is_valid_vector() -> Column:
    is_finite_nonzero = forall("embedding", is_finite) & exists(
        "embedding", lambda value: value != 0
    )
    return isnotnull("label") & coalesce(is_finite_nonzero, lit(False))


def _find_links_in_batches(
    distinct_df: DataFrame, search: LshSearch, chunk_size: int
) -> Iterator[DataFrame]:
    """Yield one materialized table of per-tile links for each batch of layouts."""
    bucketed_df = _assign_cells(distinct_df, search, chunk_size)
    num_layouts = bucketed_df.agg(F.max(size("cells"))).first()[0] or 1
    members_df = bucketed_df.select("*", posexplode("cells").alias("layout", "cell"))
    for first_layout in range(0, num_layouts, _LAYOUTS_PER_BATCH):
        batch_df = members_df.filter(
            col("layout").between(first_layout, first_layout + _LAYOUTS_PER_BATCH - 1)
        )
        tiles = _assign_tiles(batch_df, chunk_size).groupBy(*_CELL_KEY, "low", "high")
        yield staged(
            tiles.applyInArrow(lambda tile: _link_tile(tile, search), _LINKS_SCHEMA)
        )


def _assign_cells(
    distinct_df: DataFrame, search: LshSearch, chunk_size: int
) -> DataFrame:
    """Add a ``cells`` column with each vector's LSH bucket in every layout."""
    with_length_df = distinct_df.withColumn("length", size("embedding"))
    num_hyperplanes = greatest(ceil(log2(2 * count("*") / chunk_size)), lit(0))
    scopes_df = with_length_df.groupBy("label", "length").agg(
        F.min("node").alias("scope"), num_hyperplanes.alias("cuts")
    )
    scoped_df = lookup_join(with_length_df, scopes_df, ["label", "length"]).drop(
        "label", "first_id"
    )

    def append_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shapes = np.column_stack([batch["length"], batch["cuts"]])
            for shape in np.unique(shapes, axis=0):
                shape_batch = batch.filter((shapes == shape).all(axis=1))
                cells = search.cells(
                    _to_scaled_matrix(shape_batch["embedding"]), cuts=int(shape[1])
                )
                yield shape_batch.append_column("cells", pa.array(list(cells)))

    return staged(
        scoped_df.mapInArrow(
            append_cells, f"{scoped_df.schema.toDDL()}, cells array<long>"
        )
    )


def _assign_tiles(members_df: DataFrame, chunk_size: int) -> DataFrame:
    """Split each cell into chunks and replicate each row to every tile that includes its chunk."""
    chunk_counts_df = members_df.groupBy(*_CELL_KEY).agg(
        ceil(count("*") / chunk_size).alias("chunks")
    )
    return (
        lookup_join(members_df, chunk_counts_df, _CELL_KEY)
        .withColumn("chunk", pmod(xxhash64("embedding"), "chunks"))
        .withColumn("other", explode(sequence(lit(0), col("chunks") - 1)))
        .withColumns(
            {"low": least("chunk", "other"), "high": greatest("chunk", "other")}
        )
        .withColumn("cells", F.slice("cells", 1, "layout"))
        .drop("length", "cuts", "chunks", "other")
    )


def _to_scaled_matrix(embeddings: pa.ListArray) -> np.ndarray:
    """Stack equal-length vectors as rows, scaled by powers of two so squaring cannot overflow."""
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)


def _link_tile(tile: pa.Table, search: LshSearch) -> pa.Table:
    """Return the link count and local component root for each linked vector in a tile."""
    layout, low, high = (tile[name][0].as_py() for name in ("layout", "low", "high"))
    vectors = _to_scaled_matrix(tile["embedding"].combine_chunks())
    chunk_ids = tile["chunk"].to_numpy()
    query_idx = np.flatnonzero(chunk_ids == low)
    target_idx = np.flatnonzero(chunk_ids == high)
    is_candidate = (
        search.collisions(vectors[query_idx], vectors[target_idx])
        >= search.least_collisions
    )
    src, dst = np.nonzero(np.triu(is_candidate, 1) if low == high else is_candidate)
    src, dst = query_idx[src], target_idx[dst]

    # Deduplicate pairs across layouts: count each only in the first layout where it shares a cell.
    cells = (
        tile["cells"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(vectors), layout)
    )
    for previous_cells in cells.T:
        is_new_pair = previous_cells[src] != previous_cells[dst]
        src, dst = src[is_new_pair], dst[is_new_pair]
    is_match = search.verify(vectors, src, dst)
    src, dst = np.append(src[is_match], dst[is_match]), np.append(
        dst[is_match], src[is_match]
    )

    link_counts = np.bincount(src, tile["copies"].to_numpy()[dst], len(vectors)).astype(
        np.int64
    )
    roots = tile["node"].take(_connected_components(len(vectors), src, dst))
    return pa.table({"node": tile["node"], "links": link_counts, "root": roots}).filter(
        link_counts > 0
    )


def _connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with its component's minimum index, given edges in both directions."""
    labels = np.arange(num_nodes)
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, src, labels[dst])
        labels = labels[labels]
    return labels
