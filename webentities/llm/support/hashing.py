"""Vectorised 64-bit hashes that are deterministic across processes."""

import numpy as np
import pyarrow as pa

from webentities.llm.support.arrays import flatten_bytes, ragged_indices

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + np.uint64(0x9E3779B97F4A7C15 * (seed + 1) % 2**64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte ranges of any length in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    chunks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = mix64(
        chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)

    long_ranges = np.flatnonzero(lengths > 8)
    row_indices, chunk_indices = ragged_indices((lengths[long_ranges] - 1) // 8)
    range_ids = long_ranges[row_indices]
    byte_offsets = 8 * (chunk_indices + 1)
    tail = (
        chunks[starts[range_ids] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[range_ids] - byte_offsets, 8)]
    )
    np.add.at(hashes, range_ids, mix64(mix64(tail) + byte_offsets.view(np.uint64)))
    return mix64(hashes)


def hash_values(values: pa.Array) -> np.ndarray:
    """Hash each value of a string or binary array."""
    data, byte_offsets = flatten_bytes(values)
    return hash_ranges(data, byte_offsets[:-1], byte_offsets[1:])


class PerfectHash:
    """A minimal perfect hash that maps n distinct keys to slots 0 to n - 1, and unknown keys to arbitrary slots.

    Each level hashes its keys into twice as many cells. Keys without collisions are placed, and the rest
    move to the next level (Limasset et al., "Fast and Scalable Minimal Perfect Hashing for Massive Key
    Sets", 2017). A key's slot is the number of occupied cells before its own.
    """

    def __init__(self, keys: np.ndarray):
        if len(np.unique(keys)) < len(keys):
            raise ValueError("A perfect hash needs distinct keys.")
        self._levels: list[np.ndarray] = []
        n_placed = 0
        while len(keys):
            cells = self._cells(keys, len(self._levels), 2 * len(keys))
            occupied = np.bincount(cells, minlength=2 * len(keys)) == 1
            self._levels.append(
                np.where(occupied, n_placed + np.cumsum(occupied) - 1, -1).astype(
                    np.int32
                )
            )
            keys = keys[~occupied[cells]]
            n_placed = n_placed + occupied.sum()

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. To test membership, callers must check the value stored in that slot."""
        slots = np.zeros(len(keys), np.int32)
        unresolved = np.arange(len(keys))
        for depth, level in enumerate(self._levels):
            level_slots = level[self._cells(keys[unresolved], depth, len(level))]
            slots[unresolved] = level_slots
            unresolved = unresolved[level_slots < 0]
        slots[unresolved] = 0
        return slots

    @staticmethod
    def _cells(keys: np.ndarray, depth: int, n_cells: int) -> np.ndarray:
        return ((mix64(keys, depth) >> 32) * n_cells >> 32).view(np.int64)
