"""A static binary fuse filter (Graf and Lemire, 2022) over 64-bit keys.

Each key maps to three slots in consecutive segments of a byte array, which is filled so that they
XOR to the key's 8-bit fingerprint. The filter uses at least 9 bits per key, has no false negatives
and has a false positive rate of 1 in 256.
"""

import math
import struct
from dataclasses import dataclass
from itertools import count

import numpy as np

from tickfold.llm.arrays import splitmix64

_HEADER_FORMAT = "<II"
_MAX_SEGMENT_BITS = 18


@dataclass(frozen=True)
class FuseFilter:
    """An immutable approximate membership filter that may return false positives."""

    seed: int
    segment_bits: int
    cells: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "FuseFilter":
        """Build a filter from ``keys``, which may contain duplicates."""
        keys = np.unique(keys)
        # Sizing parameters that the paper recommends for a 3-wise filter.
        log_size = math.log(max(len(keys), 2))
        segment_bits = min(int(log_size / math.log(3.33) + 2.25), _MAX_SEGMENT_BITS)
        size_factor = max(1.125, 0.875 + 0.25 * math.log(1e6) / log_size)
        num_segments = max(3, math.ceil(len(keys) * size_factor / 2**segment_bits))
        num_slots = num_segments << segment_bits
        attempts = (
            cls(seed, segment_bits, np.zeros(num_slots, np.uint8)) for seed in count()
        )
        return next(attempt for attempt in attempts if attempt._fill(keys))

    @classmethod
    def from_bytes(cls, data: bytes) -> "FuseFilter":
        """Deserialize a filter from the output of ``to_bytes``."""
        cells = np.frombuffer(data, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
        return cls(*struct.unpack_from(_HEADER_FORMAT, data), cells)

    def to_bytes(self) -> bytes:
        """Serialize the filter for storage."""
        return (
            struct.pack(_HEADER_FORMAT, self.seed, self.segment_bits)
            + self.cells.tobytes()
        )

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean per key, false only if the key is definitely absent."""
        slots, fingerprints = self._place(keys)
        return np.bitwise_xor.reduce(self.cells[slots], axis=1) == fingerprints

    def _place(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's three slots and the fingerprint that they should XOR to."""
        hashes = splitmix64(splitmix64(keys.view(np.uint64)) + self.seed)
        first_segment = (hashes >> 8) % ((len(self.cells) >> self.segment_bits) - 2)
        steps = np.arange(3, dtype=np.uint64)
        offsets = (
            splitmix64(hashes)[:, None] >> steps * _MAX_SEGMENT_BITS
        ) % 2**self.segment_bits
        slots = (first_segment[:, None] + steps) << self.segment_bits | offsets
        return slots.astype(np.int64), hashes.astype(np.uint8)

    def _fill(self, keys: np.ndarray) -> bool:
        """Peel keys from singleton slots, then assign those slots in reverse order.

        Returns whether every key was peeled.
        """
        slots, fingerprints = self._place(keys)
        key_counts = np.bincount(slots.ravel(), minlength=len(self.cells))
        key_index_sums = np.zeros(len(self.cells), np.int64)
        np.add.at(key_index_sums, slots.ravel(), np.arange(len(keys)).repeat(3))
        layers = []
        singletons = np.flatnonzero(key_counts == 1)
        while len(singletons):
            peeled, first_indices = np.unique(
                key_index_sums[singletons], return_index=True
            )
            layers.append((peeled, singletons[first_indices]))
            affected_slots = slots[peeled].ravel()
            np.subtract.at(key_counts, affected_slots, 1)
            np.subtract.at(key_index_sums, affected_slots, peeled.repeat(3))
            singletons = affected_slots[key_counts[affected_slots] == 1]
        for peeled, assigned_slots in reversed(layers):
            current_xor = np.bitwise_xor.reduce(self.cells[slots[peeled]], axis=1)
            self.cells[assigned_slots] = fingerprints[peeled] ^ current_xor
        return not key_counts.any()
