"""Pack documents into fixed-capacity training sequences using hierarchical best-fit bin packing.

Pieces are hash-partitioned into groups of bounded size, each packed with best-fit decreasing.
Nearly full bins are final. The others become the items of the next round, which merges several
groups into one, as in a tree reduction. Only keys and lengths are shuffled between rounds.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    raise_error,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tickfold.functions.hashes import hash_bucket
from tickfold.llm.arrays import chunks, lengths_to_offsets, ranges
from tickfold.llm.steps import staged
from tickfold.llm.text import sanitize_text
from tickfold.llm.tokenizer import CHUNK_BYTES, Encoder, Vocabulary

_TOKEN_ID_DTYPE = np.dtype("<u4")
_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLACEMENTS_SCHEMA = "item long, bin long, offset long, fill long, group int"


def tokenize_and_split(
    documents: DataFrame, vocabulary: Vocabulary, capacity: int
) -> DataFrame:
    """Tokenize each document, append the end token, and split it if it exceeds ``capacity`` tokens.

    Only a document's first piece can be shorter than ``capacity``. Each output row has ``doc_id``,
    ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian uint32). Null or empty text gives one piece containing only the end token. Rows
    are split independently, so duplicate documents give duplicate pieces. Other columns are
    ignored.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in chunks(batches, "text", CHUNK_BYTES):
            yield _split_into_pieces(
                batch["doc_id"], encoder.encode(batch["text"]), capacity
            )

    texts = documents.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    return texts.mapInArrow(tokenize_batches, _PIECES_SCHEMA)


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: pa.ListArray, capacity: int
) -> pa.RecordBatch:
    sizes = token_ids.value_lengths().to_numpy().astype(np.int64)
    piece_counts = -(-sizes // capacity)
    doc_indices = np.repeat(np.arange(len(sizes)), piece_counts)
    piece_indices = ranges(np.zeros_like(piece_counts), piece_counts)
    end = (
        sizes[doc_indices] - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    start = np.maximum(end - capacity, 0)
    byte_offsets = lengths_to_offsets(end - start) * _TOKEN_ID_DTYPE.itemsize
    data = token_ids.values.to_numpy().astype(_TOKEN_ID_DTYPE)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": pa.Array.from_buffers(
                pa.large_binary(), len(piece_indices), buffers
            ).cast(pa.binary()),
        }
    )


def pack(
    pieces: DataFrame,
    capacity: int,
    min_fill_ratio: float = 0.99,
    group_size: int = 50_000,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset``, packing sequences contiguously from 0.

    Each row's ``length`` must be between 1 and ``capacity``; anything else raises an error. Rows
    are placed individually, including duplicates. Other columns are preserved, but any existing
    ``sequence_id`` or ``offset`` is replaced. Each task packs about ``group_size`` items at a time.
    Bins filled to at least ``min_fill_ratio`` of capacity are excluded from later rounds. Empty
    input gives an empty result.
    """
    pieces = pieces.drop("sequence_id", "offset")
    length = when(
        col("length").between(1, capacity), col("length").cast("long")
    ).otherwise(raise_error(f"the length of a piece must be from 1 to {capacity}"))
    key = monotonically_increasing_id().alias("key")
    keyed = staged(pieces.select(key, length.alias("size"), struct("*").alias("row")))
    items = keyed.filter(col("size") < capacity).select(
        col("key").alias("item"), "size"
    )

    # Resolve each piece's final bin and offset across rounds. A full piece is its own sequence.
    *earlier_rounds, placements = _run_packing_rounds(
        items, capacity, min_fill_ratio * capacity, group_size
    )
    for inner in reversed(earlier_rounds):
        outer = placements.select("item", "bin", "offset").toDF(
            "bin", "outer_bin", "outer_offset"
        )
        placements = inner.join(outer, "bin", "left").select(
            "item",
            coalesce("outer_bin", "bin").alias("bin"),
            (col("offset") + zeroifnull("outer_offset")).alias("offset"),
        )
    return keyed.join(placements, col("key") == col("item"), "left").select(
        "row.*",
        coalesce("bin", "key").alias("sequence_id"),
        zeroifnull("offset").alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces' ``ids`` by sequence, listing each piece's document and offset."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts.alias("parts")
    )
    return sequences.select(
        "sequence_id",
        "length",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
    )


def _run_packing_rounds(
    items: DataFrame, capacity: int, min_fill: float, group_size: int
) -> Iterator[DataFrame]:
    """Yield each round's item-to-bin placements until the number of groups stops decreasing."""

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("size", "descending"), ("item", "ascending")])
        sizes = group["size"].to_numpy()
        bins, offsets = best_fit(sizes.tolist(), capacity)
        return pa.table(
            {
                "item": group["item"],
                "bin": group["item"].take(bins),
                "offset": pa.array(offsets, pa.int64()),
                "fill": np.bincount(bins, sizes).astype(np.int64)[bins],
                "group": group["group"],
            }
        )

    num_groups = max(1, math.ceil(items.count() / group_size))
    items = items.withColumn("group", hash_bucket("item", num_groups))
    while True:
        placements = staged(
            items.groupBy("group").applyInArrow(pack_group, _PLACEMENTS_SCHEMA)
        )
        yield placements
        underfull = placements.filter((col("offset") == 0) & (col("fill") < min_fill))
        next_num_groups = math.ceil(underfull.count() / group_size)
        if not 0 < next_num_groups < num_groups:
            return
        num_groups = next_num_groups
        items = underfull.select("bin", "fill", col("group") % num_groups).toDF(
            *items.columns
        )


def best_fit(sizes: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item to the fullest bin it fits in, and return the bin IDs and offsets.

    A bin's ID is the index of its first item.
    """
    free_capacities: list[int] = []
    bins_by_free_capacity: dict[int, list[int]] = defaultdict(list)
    bins, offsets = [], []
    for item_index, size in enumerate(sizes):
        bin_id, free_capacity = item_index, capacity
        if (best_index := bisect_left(free_capacities, size)) < len(free_capacities):
            free_capacity = free_capacities[best_index]
            bin_id = bins_by_free_capacity[free_capacity].pop()
            if not bins_by_free_capacity[free_capacity]:
                del free_capacities[best_index]
        bins.append(bin_id)
        offsets.append(capacity - free_capacity)
        if remaining := free_capacity - size:
            if not bins_by_free_capacity[remaining]:
                insort(free_capacities, remaining)
            bins_by_free_capacity[remaining].append(bin_id)
    return bins, offsets
