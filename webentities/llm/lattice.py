"""Multi-probe locality-sensitive hashing (LSH) of unit vectors on the E8 lattice.

Each hash table randomly projects a unit vector into blocks of eight coordinates and decodes each block to
the nearest point of E8, the densest packing in eight dimensions. These points identify the vector's cell
(Jégou et al., "Query Adaptative Locality Sensitive Hashing", 2008). The nearest neighbouring cells are also probed.
"""

import math
from dataclasses import dataclass, replace
from itertools import product

import numpy as np

# Blocks are scaled so that the per-block collision probability of unrelated vectors is at least 1 / this value.
_MAX_POINTS_PER_BLOCK = 40

# Vectors in a cell are compared in one matrix product, so a few hundred per cell is cheaper than adding tables.
_VECTORS_PER_CELL = 256

_TRIALS = 8000
_BISECTIONS = 10


def _shortest_vectors() -> np.ndarray:
    """Return the 240 root vectors of E8: the offsets from a lattice point to its nearest neighbours."""
    integer_roots = [
        root for root in product((-1, 0, 1), repeat=8) if np.count_nonzero(root) == 2
    ]
    half_integer_roots = [
        root for root in product((-0.5, 0.5), repeat=8) if sum(root) % 2 == 0
    ]
    return np.array(integer_roots + half_integer_roots)


ROOTS = _shortest_vectors()


def nearest_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 lattice point along the last axis (Conway and Sloane, 1982).

    E8 consists of the vectors whose coordinates are all integers or all half-integers and have an even sum.
    """
    integer = _nearest_with_even_sum(points)
    half_integer = _nearest_with_even_sum(points - 0.5) + 0.5
    integer_error, half_integer_error = (
        np.square(points - candidate).sum(axis=-1, keepdims=True)
        for candidate in (integer, half_integer)
    )
    return np.where(integer_error <= half_integer_error, integer, half_integer)


def _nearest_with_even_sum(points: np.ndarray) -> np.ndarray:
    """Round to integers; if the sum is odd, round the coordinate with the largest error the other way."""
    rounded = np.rint(points)
    errors = points - rounded
    is_max_error = np.arange(8) == np.abs(errors).argmax(axis=-1, keepdims=True)
    return rounded + is_max_error * (
        rounded.sum(axis=-1, keepdims=True) % 2
    ) * np.where(errors < 0, -1, 1)


@dataclass(frozen=True)
class LatticeTables:
    """``n_tables`` LSH tables, each with ``n_blocks`` blocks and ``n_probes`` extra cells probed per vector.

    ``scale`` is the standard deviation of a projected coordinate. Larger values give finer cells.
    """

    n_tables: int
    n_blocks: int
    n_probes: int
    scale: float
    seed: int = 0

    @classmethod
    def for_corpus(
        cls, n_vectors: int, cosine: float, recall: float, seed: int = 0
    ) -> "LatticeTables":
        """Choose parameters that keep cells small and achieve ``recall`` for pairs at the ``cosine`` threshold.

        More similar pairs have higher recall. A pair's collision probability in one table depends only on
        its angle, so it is estimated by Monte Carlo simulation without reading any data.
        """
        rng = np.random.default_rng(seed)
        n_cells = max(n_vectors / _VECTORS_PER_CELL, _MAX_POINTS_PER_BLOCK)
        n_blocks = math.ceil(math.log(n_cells, _MAX_POINTS_PER_BLOCK))
        table = cls(
            1, n_blocks, n_blocks + 1, _scale_for(n_cells ** (1 / n_blocks), rng), seed
        )

        base, orthogonal = rng.normal(0, table.scale, (2, _TRIALS, n_blocks, 8))
        shifts = rng.uniform(0, 2, base.shape)
        rotated = cosine * base + math.sqrt(1 - cosine**2) * orthogonal
        base_cells, rotated_cells = (
            table._cells(points + shifts, 0) for points in (base, rotated)
        )
        n_collisions = (
            (base_cells[:, :, None] == rotated_cells[:, None, :]).any(axis=(1, 2)).sum()
        )
        collision_prob = (n_collisions + 1) / (_TRIALS + 2)
        return replace(
            table, n_tables=max(2, math.ceil(math.log(1 - recall, 1 - collision_prob)))
        )

    def finer(self, n_extra_blocks: int) -> "LatticeTables":
        """Return a single table with no extra probes and finer cells, so unrelated vectors rarely collide."""
        scale = _scale_for(_MAX_POINTS_PER_BLOCK, np.random.default_rng(self.seed))
        return LatticeTables(1, self.n_blocks + n_extra_blocks, 0, scale, self.seed)

    def cells(self, unit_vectors: np.ndarray, table_index: int) -> np.ndarray:
        """Return the 64-bit ids of the cells each unit vector probes in one table, starting with its own cell."""
        rng = np.random.default_rng(
            [self.seed, table_index, self.n_blocks, unit_vectors.shape[1]]
        )
        projection = _quantize(
            rng.normal(0, self.scale, (unit_vectors.shape[1], 8 * self.n_blocks))
        )
        points = _quantize(unit_vectors) @ projection + _quantize(
            rng.uniform(0, 2, 8 * self.n_blocks)
        )
        return self._cells(
            points.reshape(len(unit_vectors), self.n_blocks, 8), rng.integers(2**63)
        )

    def _cells(self, points: np.ndarray, salt: int) -> np.ndarray:
        """Hash points to cell ids. The hash is linear in lattice coordinates, so neighbours differ by a root's hash."""
        coefficients = np.random.default_rng(salt).integers(
            2**63, size=(self.n_blocks, 8)
        )
        lattice_points = nearest_points(points)
        cell_ids = ((2 * lattice_points).astype(np.int64) * coefficients).sum(
            axis=(1, 2)
        ) + salt
        root_hashes = (coefficients @ (2 * ROOTS.T).astype(np.int64)).ravel()
        probe_scores = ((points - lattice_points).reshape(-1, 8) @ ROOTS.T).reshape(
            len(points), len(root_hashes)
        )
        probe_indices = np.argpartition(-probe_scores, self.n_probes, axis=1)[
            :, : self.n_probes
        ]
        return np.column_stack(
            [cell_ids, cell_ids[:, None] + root_hashes[probe_indices]]
        )


def _scale_for(n_points: float, rng: np.random.Generator) -> float:
    """Binary search for the scale at which unrelated vectors collide in a block with probability ``1 / n_points``."""
    pairs = rng.normal(size=(2, _TRIALS, 8))
    shifts = rng.uniform(0, 2, (_TRIALS, 8))
    low, high = 0.0, 1.0
    for _ in range(_BISECTIONS):
        scale = (low + high) / 2
        left, right = nearest_points(scale * pairs + shifts)
        low, high = (
            (scale, high)
            if (left == right).all(axis=1).mean() * n_points > 1
            else (low, scale)
        )
    return high


def _quantize(values: np.ndarray) -> np.ndarray:
    """Round to fixed precision so that dot products are exact and cell assignment is deterministic across tasks."""
    return np.rint(values * 2**18) / 2**18
