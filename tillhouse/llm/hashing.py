"""64-bit hashing for NumPy arrays, and a sorted index for hash lookups."""

from __future__ import annotations

import numpy as np

# The constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to uniformly distributed unsigned 64-bit hashes."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def hash_rows(rows: np.ndarray) -> np.ndarray:
    """Return one hash per row of an unsigned integer matrix."""
    total = np.zeros(len(rows), np.uint64)
    for column, multiplier in zip(rows.T, mix64(np.arange(rows.shape[1])) | 1):
        total += column * multiplier
    return mix64(total)


class SortedHashIndex:
    """Lookup index over distinct hashes sorted in ascending order.

    Hashes are uniformly distributed, so a directory keyed on their leading bits resolves a lookup
    in about one probe, whereas a binary search would incur around twenty cache misses.
    """

    def __init__(self, ascending: np.ndarray):
        prefix_bits = max(len(ascending), 1).bit_length() + 1
        self._shift = 64 - prefix_bits
        self._size = len(ascending)
        self._keys = np.append(ascending, np.uint64(2**64 - 1))
        lower_bounds = np.arange(1 << prefix_bits, dtype=np.uint64) << self._shift
        self._directory = np.searchsorted(ascending, lower_bounds).astype(np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the position of each hash, or -1 if it is not found."""
        positions = self._directory.take((hashes >> self._shift).view(np.int64)).astype(
            np.int64
        )
        pending = np.flatnonzero(self._keys.take(positions) < hashes)
        while len(pending):
            positions[pending] += 1
            pending = pending[self._keys.take(positions[pending]) < hashes[pending]]
        positions[
            (self._keys.take(positions) != hashes) | (positions == self._size)
        ] = -1
        return positions
