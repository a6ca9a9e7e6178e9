"""Near-duplicate detection for embeddings, using lattice LSH and exact cosine similarity.

Vectors that hash to the same lattice cell are compared with one matrix multiplication, and large cells
are split into tiles of bounded size. A pair is counted only in the first cell where it collides, and a
tile emits one row per linked vector rather than one per pair.

Exact duplicates and very similar vectors are first clustered around a leader (the ``bundle`` column),
and only leaders are hashed into the LSH tables. The triangle inequality then resolves links within and
between clusters in bulk, so a group containing a third of the dataset takes linear work. Only clusters
that straddle the threshold are expanded, and their members are also compared in tiles. Leaders may be
farther apart than their linked members, so the LSH tables are sized for the threshold angle plus twice
the maximum cluster radius.
"""

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from webentities.llm.lattice import LatticeTables
from webentities.llm.support.arrays import run_starts
from webentities.llm.support.frames import components, map_slices, deduplicate_by_key
from webentities.operators.balance import join_lookup, repartition_by_keys
from webentities.sources.workspace import materialise, materialise_steps

TILE_SIDE = 1024

# Maximum cluster radius as a fraction of the threshold angle, and extra hash blocks for finer clustering cells.
_CLUSTER_RADIUS = 0.25
_CLUSTER_EXTRA_BLOCKS = 2

# Numerical tolerance for angles, in radians.
_ANGLE_TOLERANCE = 1e-6

_TILE_KEYS = ("cell", "low", "high")
_TILE_RESULT_SCHEMA = "bundle bigint, other bigint, n_links bigint, is_sure boolean"
_MEMBER_LINKS_SCHEMA = "kind bigint, other bigint, n_links bigint"


def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.99,
    seed: int = 0,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (minimum id in the component) and ``kept`` for each vector.

    Two vectors are linked if their double-precision cosine similarity is at least ``threshold``. There are no
    false positives, and at any table size a pair exactly at the threshold is found with probability ``recall``.

    An ``embedding`` that is null, empty or zero, or contains a null or non-finite value, has no links, and
    vectors of different lengths are never linked. Rows with a null id are dropped, and duplicate ids keep the
    row whose embedding sorts first. Other columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("The threshold must lie in (0, 1] and the recall in (0, 1).")
    vectors = deduplicate_by_key(
        embeddings.select(col("vec_id").cast("bigint"), "embedding"),
        "vec_id",
        "embedding",
    )

    def build_result() -> DataFrame:
        n_vectors = vectors.count()
        tables = LatticeTables.for_corpus(n_vectors, threshold, recall, seed)
        members = materialise(
            _assign_clusters(
                vectors.filter(_is_valid_embedding(col("embedding"))), tables, threshold
            ),
            "members",
        )
        sizes = members.groupBy("bundle").agg(
            count("*").alias("size"), F.max("angle").alias("radius")
        )
        leaders = members.filter(col("vec_id") == col("bundle")).select(
            "bundle", "embedding"
        )
        leader_tables = LatticeTables.for_corpus(
            n_vectors, _min_leader_cosine(members, threshold), recall, seed
        )
        tile_results = materialise(
            _compared(leaders, sizes, leader_tables, threshold, tile_side), "findings"
        )
        confirmed = tile_results.filter("is_sure")
        uncertain_pairs = tile_results.filter(~col("is_sure")).select("bundle", "other")
        resolved = materialise(
            _resolve_uncertain_pairs(uncertain_pairs, members, threshold, tile_side),
            "opened",
        )

        intra_cluster_links = sizes.select("bundle", (col("size") - 1).alias("n_links"))
        cluster_links = (
            intra_cluster_links.union(confirmed.select("bundle", "n_links"))
            .groupBy("bundle")
            .agg(F.sum("n_links").alias("n"))
        )
        component_ids = components(
            confirmed.select("bundle", "other").union(
                resolved.select("bundle", "other")
            ),
            "bundle",
        )
        cluster_stats = join_lookup(
            members.select("vec_id", "bundle"),
            cluster_links.join(component_ids, "bundle", "left"),
            ["bundle"],
        )
        member_links = resolved.groupBy("vec_id").agg(F.sum("n_links").alias("n_own"))

        component = coalesce("component_id", "bundle", "vec_id")
        return (
            vectors.select("vec_id")
            .join(cluster_stats, "vec_id", "left")
            .join(member_links, "vec_id", "left")
            .select(
                "vec_id",
                (zeroifnull("n") + zeroifnull("n_own")).alias("n_links"),
                component.alias("component_id"),
                (component == col("vec_id")).alias("kept"),
            )
        )

    return materialise_steps(embeddings.sparkSession, build_result, "near-vectors")


def _is_valid_embedding(embedding: Column) -> Column:
    return forall(embedding, lambda value: F.abs(value) < math.inf) & exists(
        embedding, lambda value: value != 0
    )


def _assign_clusters(
    vectors: DataFrame, tables: LatticeTables, threshold: float
) -> DataFrame:
    """Return each vector with its cluster leader's id (``bundle``) and its ``angle`` to that leader."""
    hashed = vectors.withColumn(
        "cell", _probe_cells(col("embedding"), tables.finer(_CLUSTER_EXTRA_BLOCKS))[0]
    )
    leaders = hashed.groupBy("cell").agg(
        F.min("vec_id").alias("leader_id"),
        min_by("embedding", "vec_id").alias("leader"),
    )
    angle = acos(least(_cosine("embedding", "leader"), lit(1.0))) + _ANGLE_TOLERANCE
    with_angles = join_lookup(hashed, leaders, ["cell"]).withColumn(
        "angle", when(col("embedding") == col("leader"), 0.0).otherwise(angle)
    )
    is_close = col("angle") <= _CLUSTER_RADIUS * math.acos(threshold)
    return with_angles.select(
        "vec_id",
        "embedding",
        when(is_close, col("leader_id")).otherwise(col("vec_id")).alias("bundle"),
        when(is_close, col("angle")).otherwise(0.0).alias("angle"),
    )


def _min_leader_cosine(members: DataFrame, threshold: float) -> float:
    """Return the minimum possible cosine similarity between the leaders of two linked vectors."""
    radius = members.agg(F.max("angle")).first()[0]
    return math.cos(math.acos(threshold) + 2 * radius) if radius else threshold


def _compared(
    leaders: DataFrame,
    sizes: DataFrame,
    tables: LatticeTables,
    threshold: float,
    side: int,
) -> DataFrame:
    """Compare leaders tile by tile in each cell that has at least two. Embeddings are joined only after tiling."""
    probes = leaders.select(
        "bundle", _probe_cells(col("embedding"), tables).alias("cells")
    )
    probes = materialise(
        probes.select("bundle", explode("cells").alias("cell")), "visits"
    )
    cell_counts = probes.groupBy("cell").count().filter(col("count") > 1)
    n_parts = ceil(col("count") / side)
    tiles = join_lookup(probes, cell_counts, ["cell"]).select(
        "bundle",
        "cell",
        pmod(xxhash64("bundle"), n_parts).alias("part"),
        explode(sequence(lit(0), n_parts - 1)).alias("facing"),
    )
    tiles = tiles.withColumns(
        {"low": least("part", "facing"), "high": greatest("part", "facing")}
    ).drop("facing")
    tiled_vectors = join_lookup(tiles, leaders.join(sizes, "bundle"), ["bundle"])
    return _map_tiles(
        tiled_vectors,
        lambda tile: _compare_tile(tile, tables, threshold),
        _TILE_RESULT_SCHEMA,
    )


def _map_tiles(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], pa.RecordBatch | None],
    schema: str,
) -> DataFrame:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return filter(None, map(function, _iter_tiles(batches)))

    return (
        repartition_by_keys(rows, *_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS)
        .mapInArrow(process_partition, schema)
    )


def _iter_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield tiles from sorted batches. Most are tiny, so the overhead of one Spark call per tile would dominate."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        starts = np.flatnonzero(
            run_starts(*(batch[name].to_numpy() for name in _TILE_KEYS))
        )
        yield from (batch[start:end] for start, end in pairwise(starts))
        pending = [batch[starts[-1] :]]
    yield from pending


def _compare_tile(
    tile: pa.RecordBatch, tables: LatticeTables, threshold: float
) -> pa.RecordBatch | None:
    """Return each cluster's confirmed link count and component root in this tile, then the uncertain pairs.

    Each uncertain pair lists the larger cluster first.
    """
    ids, sizes, radii, parts = (
        tile[name].to_numpy() for name in ("bundle", "size", "radius", "part")
    )
    cell, low, high = (tile[name][0].as_py() for name in _TILE_KEYS)
    vectors = _matrix(tile["embedding"])
    max_angle = math.acos(threshold)
    unit_vectors = _normalize_vectors(vectors)
    left = np.flatnonzero(parts == low)
    right = np.flatnonzero(parts == high)

    is_candidate = unit_vectors[left] @ unit_vectors[right].T >= math.cos(
        max_angle + 2 * radii.max() + _ANGLE_TOLERANCE
    )
    rows, columns = np.nonzero(is_candidate)
    pairs = np.stack([left[rows], right[columns]])[:, (rows < columns) | (low != high)]
    if not pairs.size:
        return None
    pairs = pairs[:, _first_shared_cells(unit_vectors, pairs, tables) == cell]

    cosines = _pair_cosines(vectors, pairs)
    margin = radii[pairs].sum(axis=0)
    angles = np.arccos(np.minimum(cosines, 1))
    is_confirmed = np.where(
        margin == 0, cosines >= threshold, angles + margin <= max_angle
    )
    confirmed = pairs[:, is_confirmed]
    uncertain = pairs[:, ~is_confirmed & (margin > 0) & (angles - margin <= max_angle)]
    uncertain = np.where(
        sizes[uncertain[0]] >= sizes[uncertain[1]], uncertain, uncertain[::-1]
    )

    n_links = np.bincount(
        confirmed.ravel(), sizes[confirmed[::-1].ravel()], len(ids)
    ).astype(np.int64)
    linked_indices = np.flatnonzero(n_links)
    return pa.record_batch(
        {
            "bundle": ids[np.append(linked_indices, uncertain[0])],
            "other": ids[
                np.append(
                    _component_roots(confirmed, len(ids))[linked_indices], uncertain[1]
                )
            ],
            "n_links": np.append(n_links[linked_indices], np.zeros_like(uncertain[0])),
            "is_sure": np.arange(len(linked_indices) + uncertain.shape[1])
            < len(linked_indices),
        }
    )


def _first_shared_cells(
    unit_vectors: np.ndarray, pairs: np.ndarray, tables: LatticeTables
) -> np.ndarray:
    """Return each pair's lowest shared cell in the first hash table where the pair collides."""
    sentinel = np.iinfo(np.int64).max
    first_cells = np.full(pairs.shape[1], sentinel)
    for table in range(tables.n_tables):
        pending = np.flatnonzero(first_cells == sentinel)
        if not len(pending):
            break
        vector_indices, inverse = np.unique(pairs[:, pending], return_inverse=True)
        left_cells, right_cells = tables.cells(unit_vectors[vector_indices], table)[
            inverse
        ]
        is_shared = (left_cells[:, :, None] == right_cells[:, None, :]).any(axis=2)
        first_cells[pending] = np.where(is_shared, left_cells, sentinel).min(axis=1)
    return first_cells


def _component_roots(pairs: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the lowest node index in each node's connected component."""
    roots = np.arange(n_nodes)
    while ((edge_roots := roots[pairs])[0] != edge_roots[1]).any():
        np.minimum.at(roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _resolve_uncertain_pairs(
    uncertain_pairs: DataFrame, members: DataFrame, threshold: float, side: int
) -> DataFrame:
    """Return the cross-cluster ``n_links`` and a connected ``other`` cluster for members of uncertain cluster pairs.

    The larger cluster in a pair is the anchor, and the members of all clusters paired with it are its candidates.
    Each tile compares one anchor chunk with one candidate chunk. Identical vectors are deduplicated under one
    ``kind`` id and compared once.
    """
    cluster_ids = uncertain_pairs.select(
        explode(array("bundle", "other")).alias("bundle")
    ).distinct()
    members = join_lookup(members, cluster_ids, ["bundle"], "left_semi")
    unique_vectors = members.groupBy("bundle", "embedding").agg(
        F.min("vec_id").alias("kind"), count("*").alias("size")
    )
    unique_vectors = materialise(unique_vectors, "kinds")

    assignments = uncertain_pairs.toDF("cell", "bundle").union(
        uncertain_pairs.select("bundle", col("bundle").alias("own")).distinct()
    )
    assigned_vectors = join_lookup(unique_vectors, assignments, ["bundle"])
    is_anchor = col("bundle") == col("cell")
    part_counts = assigned_vectors.groupBy("cell").agg(
        ceil(count_if(is_anchor) / side).alias("n_low"),
        ceil(count_if(~is_anchor) / side).alias("n_high"),
    )
    tiles = join_lookup(assigned_vectors, part_counts, ["cell"])
    for name, is_own_side in (("low", is_anchor), ("high", ~is_anchor)):
        n_parts = col(f"n_{name}")
        hashed_part = array(pmod(xxhash64("kind"), n_parts))
        all_parts = sequence(lit(0), n_parts - 1)
        tiles = tiles.withColumn(
            name, explode(when(is_own_side, hashed_part).otherwise(all_parts))
        )

    links = _map_tiles(
        tiles, lambda tile: _compare_members(tile, threshold), _MEMBER_LINKS_SCHEMA
    )
    links = links.groupBy("kind", "other").agg(F.sum("n_links").alias("n_links"))
    totals = (
        links.groupBy("kind")
        .agg(F.sum("n_links").alias("n_links"))
        .join(unique_vectors, "kind")
    )
    member_links = join_lookup(members, totals, ["bundle", "embedding"]).withColumn(
        "other", col("bundle")
    )
    cluster_edges = links.join(unique_vectors, "kind").select(
        "kind", "bundle", "other", lit(0)
    )
    return member_links.select("vec_id", "bundle", "other", "n_links").union(
        cluster_edges
    )


def _compare_members(tile: pa.RecordBatch, threshold: float) -> pa.RecordBatch:
    """Count anchor-candidate links for each distinct vector in the tile, omitting vectors with none."""
    vector_ids, cluster_ids, cells, sizes = (
        tile[name].to_numpy() for name in ("kind", "bundle", "cell", "size")
    )
    anchors = np.flatnonzero(cluster_ids == cells)
    candidates = np.flatnonzero(cluster_ids != cells)
    vectors = _matrix(tile["embedding"])
    cosines = (
        _normalize_vectors(vectors[anchors]) @ _normalize_vectors(vectors[candidates]).T
    )

    # Matrix multiplication rounds differently, so recompute near-threshold cosines pairwise for consistency.
    rows, columns = np.nonzero(np.abs(cosines - threshold) <= _ANGLE_TOLERANCE)
    cosines[rows, columns] = _pair_cosines(
        vectors, np.stack([anchors[rows], candidates[columns]])
    )

    is_linked = cosines >= threshold
    n_links = np.zeros(len(vector_ids), np.int64)
    n_links[anchors], n_links[candidates] = (
        is_linked @ sizes[candidates],
        sizes[anchors] @ is_linked,
    )
    return pa.record_batch(
        {"kind": vector_ids, "other": cells, "n_links": n_links}
    ).filter(n_links > 0)


def _probe_cells(embedding: Column, tables: LatticeTables) -> Column:
    def hash_batch(embeddings: pa.Array) -> pa.Array:
        cells = np.empty(
            (len(embeddings), tables.n_tables * (1 + tables.n_probes)), np.int64
        )
        for rows in _rows_by_length(embeddings):
            unit_vectors = _normalize_vectors(_matrix(embeddings.take(rows)))
            cells[rows] = np.hstack(
                [tables.cells(unit_vectors, table) for table in range(tables.n_tables)]
            )
        return pa.ListArray.from_arrays(
            np.arange(len(cells) + 1) * cells.shape[1], cells.ravel()
        )

    return map_slices(embedding, lambda: hash_batch, "array<bigint>")


def _cosine(column: str, other: str) -> Column:
    @arrow_udf("double")
    def cosine(left: pa.Array, right: pa.Array) -> pa.Array:
        result = np.empty(len(left))
        for rows in _rows_by_length(left):
            result[rows] = _cosines(_matrix(left.take(rows)), _matrix(right.take(rows)))
        return pa.array(result)

    return cosine.asNondeterministic()(column, other)


def _rows_by_length(embeddings: pa.Array) -> Iterator[np.ndarray]:
    lengths = embeddings.value_lengths().to_numpy()
    return (np.flatnonzero(lengths == length) for length in np.unique(lengths))


def _matrix(embeddings: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix, scaling each by a power of two so squaring cannot overflow."""
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt(np.square(vectors).sum(axis=1, keepdims=True))


def _pair_cosines(vectors: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            _cosines(*vectors[chunk])
            for chunk in np.array_split(pairs, 1 + pairs.size // 8192, 1)
        ]
    )


def _cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * right).sum(axis=1) / np.sqrt(
        np.square(left).sum(axis=1) * np.square(right).sum(axis=1)
    )
