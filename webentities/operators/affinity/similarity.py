"""Nearest-neighbour search and clustering over a model's entity and site vectors."""

import math
from collections.abc import Callable
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from webentities.functions.evaluation import bind
from webentities.functions.vectors import norm, squared_distance, to_matrix
from webentities.operators.affinity.matching import TopKSearch, to_keyed_vectors
from webentities.operators.affinity.model import RANK
from webentities.operators.counts import ENTITY_KEYS, SITE_KEYS
from webentities.operators.ranking import top_k_per_group
from webentities.sources.workspace import materialise

# Pivots are broadcast, so their number is capped. Past the cap, cells get larger instead.
_MAX_PIVOTS = 1 << 15
_ROW_BATCH_SIZE = 256

# Lowers the cosine threshold by more than its rounding error, so the search includes ties.
_COSINE_TOLERANCE = 1e-8

# Allows for the quantization error in assigning vectors to cells.
_PLANE_TOLERANCE = 1e-5


def nearest_entities(
    entities: DataFrame, k: int, rank: int = RANK, cell_size: int = 2048
) -> DataFrame:
    """Return each entity's exact ``k`` nearest neighbours with the same label, by cosine similarity.

    Entities are assigned to their nearest pivot, about ``cell_size`` per cell. Searching an entity's own cell
    gives an upper bound on the angle, and a second pass searches only cells whose boundary is within it.
    """
    unit_vectors = to_keyed_vectors(_normalise_vectors(entities, rank), ENTITY_KEYS)
    search = TopKSearch(k, rank, decimals=9)
    candidates = _limit_duplicate_vectors(unit_vectors, ["key.label"], k)
    pivots = _Pivots(candidates, math.ceil(candidates.count() / cell_size), rank)

    def assign_cells(df: DataFrame, pivot: Column) -> DataFrame:
        cell = struct("key.label", "pivot").alias("cell")
        return materialise(
            df.withColumn("pivot", pivot).select("key", "features", cell), "cells"
        )

    items = assign_cells(candidates, pivots.nearest(1))
    nearest = materialise(
        _nearest_neighbours(
            assign_cells(unit_vectors, pivots.nearest(1)), items, search
        ),
        "first-matches",
    )
    thresholds = nearest.filter(col("place") == k).select(
        col("query").alias("key"), "score"
    )
    probes = assign_cells(
        unit_vectors.join(thresholds, "key", "left"), pivots.within_reach(col("score"))
    )
    nearest = search.merged(
        nearest.unionByName(_nearest_neighbours(probes, items, search))
    )
    return nearest.select(
        "query.*", "place", col("item.token").alias("other_token"), "similarity"
    )


def nearest_sites(
    sites: DataFrame, k: int, n_probes: int = 12, rank: int = RANK
) -> DataFrame:
    """Return each site's approximate ``k`` nearest neighbours by cosine similarity.

    Uses an inverted-file (IVF) index with about sqrt(n) of the n sites as pivots. Each site is
    assigned to its nearest pivot and searches the ``n_probes`` nearest cells. Twelve probes give
    95% recall even on ten-dimensional vectors with no cluster structure.
    """
    unit_vectors = to_keyed_vectors(_normalise_vectors(sites, rank), SITE_KEYS)
    candidates = _limit_duplicate_vectors(unit_vectors, [], k)
    pivots = _Pivots(candidates, math.isqrt(candidates.count()), rank)
    queries = materialise(
        unit_vectors.withColumn("cell", pivots.nearest(n_probes)), "probes"
    )
    items = materialise(
        candidates.drop("place").withColumn("cell", pivots.nearest(1)), "cells"
    )
    nearest = _nearest_neighbours(queries, items, TopKSearch(k, rank))
    return nearest.select(
        "query.*", "place", col("item.host").alias("other_host"), "similarity"
    )


def cluster_sites(
    sites: DataFrame, k: int, seed: int = 42, rank: int = RANK
) -> DataFrame:
    """Return each site's k-means ``cluster_no`` and its ``squared_distance`` from the centroid."""
    points = sites.withColumn("point", array_to_vector(col("features")))
    if sites.isEmpty():
        assigned = sites.withColumn("cluster_no", lit(0))
    else:
        kmeans = KMeans(featuresCol="point", predictionCol="cluster_no", k=k, seed=seed)
        assigned = kmeans.fit(points).transform(points)
    centroid = array(*(avg(col("features")[i]) for i in range(rank)))
    centroids = assigned.groupBy("cluster_no").agg(centroid.alias("mean"))
    distance = squared_distance(col("features"), col("mean"), rank).alias(
        "squared_distance"
    )
    # Safe to broadcast: there are only k centroids, regardless of the number of sites.
    return assigned.join(broadcast(centroids), "cluster_no").select(
        "host", "cluster_no", distance
    )


class _Pivots:
    """A bounded, broadcast sample of unit vectors. Its methods emit one row per selected pivot index."""

    def __init__(self, candidates: DataFrame, n_pivots: int, rank: int):
        sample = (
            candidates.filter(col("place") == 1)
            .orderBy(xxhash64("key"))
            .limit(min(n_pivots, _MAX_PIVOTS))
        )
        matrix = to_matrix(sample.select("features").toArrow()["features"], rank)
        self._matrix = candidates.sparkSession.sparkContext.broadcast(matrix)
        self._rank = rank

    def nearest(self, n_pivots: int) -> Column:
        """Select the ``n_pivots`` pivots nearest to a row's ``features``."""

        def build_mask(
            cosines: np.ndarray, _: np.ndarray, pivots: np.ndarray
        ) -> np.ndarray:
            if n_pivots == 1:
                return np.arange(len(pivots)) == _nearest_pivots(cosines)
            return (
                cosines
                >= -np.partition(-cosines, kth := min(n_pivots, len(pivots)) - 1)[
                    :, [kth]
                ]
            )

        return self._chosen(build_mask, lit(0.0))

    def within_reach(self, min_cosine: Column) -> Column:
        """Select the other pivots whose cells may contain a vector with similarity of at least ``min_cosine``.

        Any such vector lies beyond the hyperplane halfway between that pivot and the row's own.
        A null ``min_cosine`` selects all other pivots.
        """

        def build_mask(
            cosines: np.ndarray, thresholds: np.ndarray, pivots: np.ndarray
        ) -> np.ndarray:
            assigned = _nearest_pivots(cosines)
            sine = np.sqrt(1 - np.clip(thresholds - _COSINE_TOLERANCE, 0, 1) ** 2)
            distances = np.sqrt(
                np.maximum(2 - 2 * pivots[assigned[:, 0]] @ pivots.T, 0)
            )
            is_near = (
                np.take_along_axis(cosines, assigned, 1) - cosines
                <= sine[:, None] * distances + _PLANE_TOLERANCE
            )
            return is_near & (np.arange(len(pivots)) != assigned)

        return self._chosen(build_mask, zeroifnull(min_cosine))

    def _chosen(
        self, build_mask: Callable[..., np.ndarray], threshold: Column
    ) -> Column:
        pivots, rank = self._matrix, self._rank

        def select_pivots(features: pa.Array, thresholds: pa.Array) -> pa.Array:
            vectors = _quantize(to_matrix(features, rank))
            indices = []
            for start in range(0, len(vectors), _ROW_BATCH_SIZE):
                batch = slice(start, start + _ROW_BATCH_SIZE)
                cosines = vectors[batch] @ _quantize(pivots.value).T
                indices.extend(
                    map(
                        np.flatnonzero,
                        build_mask(cosines, thresholds[batch].to_numpy(), pivots.value),
                    )
                )
            return pa.array(indices, pa.list_(pa.int64()))

        return explode(arrow_udf(select_pivots, "array<bigint>")("features", threshold))


def _nearest_pivots(cosines: np.ndarray) -> np.ndarray:
    return cosines.argmax(axis=1, keepdims=True)


def _quantize(vectors: np.ndarray) -> np.ndarray:
    """Round vectors so that dot products are exact and every task assigns a vector to the same pivot."""
    return np.rint(vectors * 2**24) / 2**24


def _limit_duplicate_vectors(
    unit_vectors: DataFrame, group_cols: list[str], k: int
) -> DataFrame:
    """Keep the first ``k`` + 1 duplicates of each vector; any more cannot change a search result."""
    return materialise(
        top_k_per_group(unit_vectors, [*group_cols, "features"], ["key"], k + 1),
        "directions",
    )


def _normalise_vectors(vectors: DataFrame, rank: int) -> DataFrame:
    """Scale vectors to unit length, dropping zero vectors."""
    features = col("features")
    unit_vector = bind(
        norm(features, rank), lambda length: transform(features, lambda x: x / length)
    )
    return vectors.filter(norm(features, rank) > 0).withColumn("features", unit_vector)


def _nearest_neighbours(
    queries: DataFrame, items: DataFrame, search: TopKSearch
) -> DataFrame:
    candidates = replace(search, k=search.k + 1).within_cells(queries, items)
    nearest = search.merged(candidates.filter(col("query") != col("item")))
    return nearest.withColumn(
        "similarity", greatest(lit(-1.0), least("score", lit(1.0)))
    )
