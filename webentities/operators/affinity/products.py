"""Top-k dot product search between one block of queries and one block of items, within a single task."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from webentities.functions.vectors import to_matrix

# The number of scores computed per batch, small enough to fit in the CPU cache.
_SCORE_BATCH_SIZE = 1 << 17

# Sizes of the shortlists of highest-norm items to search before falling back to a full scan.
_SHORTLIST_SIZES = (128, 1024, 8192)

# Safety factor that widens a bound enough to absorb floating-point error.
BOUND_SLACK = 1 + 1e-9


@dataclass(frozen=True)
class TileSearch:
    """Finds the top ``k`` items per query. If ``decimals`` is set, scores are compared at that precision."""

    k: int
    rank: int
    decimals: int | None

    def best(self, queries: pa.Table, items: pa.Table) -> pa.Table:
        """Return each query's top matches as rows of ``query``, ``item``, ``score`` and ``place``.

        Both inputs have the columns ``key`` and ``features``. An optional ``skip`` column in ``queries``
        lists the ``item_no`` values to exclude.
        """
        items = items.sort_by(
            [(pc.field("key", name), "ascending") for name in items["key"].type.names]
        )
        query_matrix, item_matrix = (
            to_matrix(table["features"], self.rank) for table in (queries, items)
        )
        top_k = self._longest_first(
            query_matrix, item_matrix, *_excluded_indices(queries, items)
        )
        query_indices, positions = np.nonzero(top_k >= 0)
        item_indices = top_k[query_indices, positions]
        # Recompute with a fixed summation order, so that scores don't depend on the tile shape.
        scores = (query_matrix[query_indices] * item_matrix[item_indices]).cumsum(
            axis=1
        )[:, -1]
        return pa.table(
            {
                "query": queries["key"].take(query_indices),
                "item": items["key"].take(item_indices),
                "score": scores + 0.0,
                "place": pa.array(positions + 1, pa.int32()),
            }
        )

    def _longest_first(
        self,
        queries: np.ndarray,
        items: np.ndarray,
        skip_rows: np.ndarray,
        skip_columns: np.ndarray,
    ) -> np.ndarray:
        """Run :meth:`_best_columns` on growing shortlists of the highest-norm items.

        A query terminates early once no item outside the shortlist can enter its top ``k``.
        """
        top_k, is_active = np.full(
            (len(queries), min(self.k, len(items))), -1
        ), np.ones(len(queries), bool)
        query_bounds = np.hypot.reduce(np.abs(queries), axis=1) * BOUND_SLACK
        norms = np.hypot.reduce(np.abs(items), axis=1)
        order = np.argsort(-norms)
        tolerance = 0 if self.decimals is None else 10.0**-self.decimals

        def search_shortlist(n_items: int) -> None:
            in_shortlist = np.zeros(len(items), bool)
            in_shortlist[order[:n_items]] = True
            mask = is_active[skip_rows] & in_shortlist[skip_columns]
            exclusions = (
                np.cumsum(is_active)[skip_rows[mask]] - 1,
                np.cumsum(in_shortlist)[skip_columns[mask]] - 1,
            )
            matches = self._best_columns(
                queries[is_active], items[in_shortlist], *exclusions
            )
            top_k[is_active] = np.append(np.flatnonzero(in_shortlist), -1)[matches]

        for size in _SHORTLIST_SIZES:
            if (
                0 < self.k <= size < len(items)
                and norms[order[size]] * BOUND_SLACK < norms[order[self.k - 1]]
            ):
                search_shortlist(size)
                kth_scores = (queries * items[top_k[:, -1]]).sum(axis=1)
                is_active &= ~(
                    (top_k[:, -1] >= 0)
                    & (kth_scores > query_bounds * norms[order[size]] + tolerance)
                )
                if not is_active.any():
                    return top_k
        search_shortlist(len(items))
        return top_k

    def _best_columns(
        self,
        queries: np.ndarray,
        items: np.ndarray,
        skip_rows: np.ndarray,
        skip_columns: np.ndarray,
    ) -> np.ndarray:
        """Return each query's top item indices by descending dot product, padded with -1 if too few remain."""
        top_k = np.full((len(queries), min(self.k, len(items))), -1)
        _, first_indices, inverse = np.unique(
            items, axis=0, return_index=True, return_inverse=True
        )
        duplicates = np.flatnonzero(first_indices[inverse] != np.arange(len(items)))
        batch_size = max(8, _SCORE_BATCH_SIZE // max(1, len(items)))
        for start in range(0, len(queries), batch_size):
            scores = queries[start : start + batch_size] @ items.T
            # Duplicate vectors must get identical scores, regardless of their position in the matrix product.
            scores[:, duplicates] = scores[:, first_indices[inverse[duplicates]]]
            if self.decimals is not None:
                scores = scores.round(self.decimals)
            skip_slice = slice(*np.searchsorted(skip_rows, [start, start + batch_size]))
            scores[skip_rows[skip_slice] - start, skip_columns[skip_slice]] = -np.inf
            rows = np.arange(len(scores))
            for position in range(top_k.shape[1]):
                columns = scores.argmax(axis=1)
                top_k[start + rows, position] = np.where(
                    scores[rows, columns] > -np.inf, columns, -1
                )
                scores[rows, columns] = -np.inf
        return top_k


def _excluded_indices(
    queries: pa.Table, items: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of a tile's excluded query-item pairs, sorted by row."""
    if "skip" not in queries.column_names:
        return np.empty(0, int), np.empty(0, int)
    exclusions = queries["skip"].combine_chunks()
    columns = pc.index_in(pc.list_flatten(exclusions), items["item_no"])
    rows = pc.list_parent_indices(exclusions).filter(columns.is_valid())
    return rows.to_numpy(), columns.drop_null().to_numpy()
