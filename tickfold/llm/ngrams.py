"""Encode documents as blocks of hashed tokens, from which tasks derive n-grams of any order.

Tokens are ASCII-lowercased words, followed by an end-of-document token. Each n-gram is identified
by a 64-bit hash. N-grams are truncated at the start of a document and never span two documents.
"""

from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    monotonically_increasing_id,
)
from xxhash import xxh64_intdigest

from tickfold.llm.arrays import (
    chunks,
    unique_with_inverse,
    lengths_to_offsets,
    splitmix64,
    spread,
)
from tickfold.llm.sharded import pack_array, unpack_array
from tickfold.llm.steps import stage_bucketed
from tickfold.llm.text import sanitize_text

BLOCK_BYTES = 10 * 1024**2
_START_TOKEN_HASH = np.uint64(xxh64_intdigest(b" "))
_BLOCKS_SCHEMA = "doc_ids array<long>, learns array<boolean>, sizes array<int>, words binary, ranks binary"


def build_token_blocks(
    documents: DataFrame,
    is_training: Column,
    block_bytes: int = BLOCK_BYTES,
    scope: ExitStack | None = None,
) -> DataFrame:
    """Tokenize whole documents into numbered blocks. ``is_training`` flags the training set."""

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_dictionary_encode, chunks(batches, "text", block_bytes))

    texts = documents.select(
        col("doc_id").cast("long"),
        coalesce(is_training, lit(False)).alias("learns"),
        concat(sanitize_text(), lit(" ")).alias("text"),
    )
    blocks = texts.mapInArrow(encode_blocks, _BLOCKS_SCHEMA)
    return stage_bucketed(
        blocks.withColumn("block", monotonically_increasing_id()), "block", scope
    )


def _dictionary_encode(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Encode a batch as a dictionary of word hashes and a word frequency rank for each token."""
    # The trailing space on each text produces a final empty word, which serves as the end token.
    tokens = pc.ascii_split_whitespace(
        pc.ascii_ltrim_whitespace(pc.ascii_lower(batch["text"]))
    )
    encoded = tokens.flatten().dictionary_encode()
    words = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    codes = encoded.indices.to_numpy()
    by_frequency = np.argsort(-np.bincount(codes), kind="stable")
    return pa.record_batch(
        {
            "doc_ids": _to_list_array(batch["doc_id"]),
            "learns": _to_list_array(batch["learns"]),
            "sizes": _to_list_array(tokens.value_lengths()),
            "words": [
                pack_array(
                    np.fromiter(map(xxh64_intdigest, words), np.uint64)[by_frequency]
                )
            ],
            "ranks": [pack_array(np.argsort(by_frequency).astype(np.uint32)[codes])],
        }
    )


def _to_list_array(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)


class TokenBlock:
    """One row of ``build_token_blocks`` output, decoded into per-token arrays within a task."""

    def __init__(self, row: pa.Table):
        self.number = row["block"][0].as_py()
        self.doc_ids = row["doc_ids"][0].values
        self.learns = row["learns"][0].values
        self.sizes = row["sizes"][0].values.to_numpy()
        self.is_training = self.learns.to_numpy(zero_copy_only=False).repeat(self.sizes)
        self._starts = lengths_to_offsets(self.sizes)[:-1]
        self._words = unpack_array(row["words"][0], np.uint64)
        self._ranks = unpack_array(row["ranks"][0], np.uint32).astype(np.intp)
        self._ngrams = {1: self._words[self._ranks]}

    def ngrams(self, order: int) -> np.ndarray:
        """Return the hash of the n-gram of length ``order`` ending at each token."""
        if order not in self._ngrams:
            self._ngrams[order] = splitmix64(self.histories(order)) + self._ngrams[1]
        return self._ngrams[order]

    def histories(self, order: int) -> np.ndarray:
        """Return the hash of the ``order - 1`` tokens preceding each token."""
        return self.previous(self.ngrams(order - 1), _START_TOKEN_HASH)

    def distinct_ngrams(self, order: int) -> np.ndarray:
        """Return the block's distinct n-gram hashes in ascending order."""
        return np.unique(
            self._words if order == 1 else self.ngrams(order), return_counts=True
        )[0]

    def training_counts(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``distinct_ngrams`` and their counts in the block's training documents."""
        if order == 1:
            counts = np.bincount(
                self._ranks[self.is_training], minlength=len(self._words)
            )
            distinct, inverse = unique_with_inverse(self._words)
            return distinct, np.bincount(inverse, counts).astype(int)
        ngrams = self.ngrams(order)
        distinct, counts = np.unique(ngrams, return_counts=True)
        held_out, held_out_counts = np.unique(
            ngrams[~self.is_training], return_counts=True
        )
        counts[np.searchsorted(distinct, held_out)] -= held_out_counts
        return distinct, counts

    def training_ends(self, order: int) -> np.ndarray:
        """Return the last n-gram of each training document."""
        ends = self._starts + self.sizes - 1
        return self.ngrams(order)[ends[self.is_training[ends]]]

    def per_token(self, order: int, values: np.ndarray) -> np.ndarray:
        """Map values aligned with ``distinct_ngrams`` to the tokens where those n-grams end."""
        if order == 1:
            return spread(values, self._words)[self._ranks]
        return spread(values, self.ngrams(order))

    def previous(self, values: np.ndarray, fill_value: float) -> np.ndarray:
        """Lag ``values`` by one token, using ``fill_value`` at the start of each document."""
        shifted = np.empty(
            len(values), np.result_type(values, np.min_scalar_type(fill_value))
        )
        shifted[1:] = values[:-1]
        shifted[self._starts] = fill_value
        return shifted

    def per_document(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values by document."""
        return np.add.reduceat(values, self._starts)
