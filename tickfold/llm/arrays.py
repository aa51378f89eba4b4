"""NumPy and Arrow helpers for the work inside a task."""

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def chunks(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in even batches with about ``max_bytes`` of ``column`` at most."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.binary_length(batch[column]).to_numpy(), dtype=np.int64)
        limits = np.linspace(0, ends[-1], math.ceil(ends[-1] / max_bytes) + 1)[1:-1]
        cuts = np.unique([0, *np.searchsorted(ends, limits), batch.num_rows])
        for start, end in pairwise(cuts):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where each of several consecutive runs starts, and last where they all end."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for each pair, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def unique_with_inverse(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes in ascending order, and the place of each given one among them.

    Sorting values is several times faster than sorting indices, so each hash carries its index in
    its low bits. The few that only those bits tell apart are put right afterwards.
    """
    _, order = _sort_by_high_bits(hashes)
    ordered = hashes[order]
    if (ordered[1:] < ordered[:-1]).any():
        exact = np.argsort(ordered, kind="stable")
        order, ordered = order[exact], ordered[exact]
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = ordered[1:] != ordered[:-1]
    places = np.empty(len(hashes), np.int32)
    places[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return ordered[is_first], places


def spread(values: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The value of each hash, given one for each distinct hash in ascending order."""
    high, order = _sort_by_high_bits(hashes)
    places = np.zeros(len(hashes), np.intp)
    np.cumsum(high[1:] != high[:-1], out=places[1:])
    if not len(hashes) or places[-1] + 1 < len(values):
        return values[unique_with_inverse(hashes)[1]]
    result = np.empty(len(hashes), values.dtype)
    result[order] = values[places]
    return result


def _sort_by_high_bits(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    low = np.uint64((1 << len(hashes).bit_length()) - 1)
    tagged = hashes & ~low
    order = np.arange(len(hashes), dtype=np.uint64)
    tagged |= order
    tagged.sort()
    np.bitwise_and(tagged, low, out=order)
    tagged &= ~low
    return tagged, order.view(np.int64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a one-to-one mixing of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
