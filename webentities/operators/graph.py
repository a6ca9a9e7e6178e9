"""Compute the k-core and connected components of the bipartite graph of sites and entities.

Both algorithms repeat aggregations and joins until convergence. Each iteration is materialised in the
shared workspace, so query plans stay short and a lost executor costs at most one iteration.
"""

from collections.abc import Sequence
from copy import copy

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from webentities.operators.balance import join_lookup
from webentities.operators.counts import ENTITY_KEYS, SITE_KEYS, SITE_ENTITY_KEYS
from webentities.sources.workspace import materialise

_MAX_BROADCAST_NODES = 100_000


def k_core(ratings: DataFrame, min_ratings: int) -> DataFrame:
    """Return the largest subset of ratings in which every site and entity has at least ``min_ratings``.

    Sites and entities are pruned alternately. Degrees are updated incrementally by subtracting only the
    ratings of the nodes just removed. Whenever half of the checkpointed ratings have been pruned, the rest
    are materialised again, so an iteration never reads more than twice the remaining ratings.
    """
    edges = materialise(ratings, "ratings")
    current_side, other_side = (
        _Degrees(edges.groupBy(*keys).count(), keys, min_ratings)
        for keys in (ENTITY_KEYS, SITE_KEYS)
    )
    n_edges = current_side.n_ratings
    while current_side.n_sparse or other_side.n_sparse:
        current_side, other_side = (
            other_side.without(edges, current_side),
            current_side.dense_part(),
        )
        if 2 * current_side.n_ratings <= n_edges:
            edges, n_edges = (
                materialise(current_side.own(other_side.own(edges)), "ratings"),
                current_side.n_ratings,
            )
    return current_side.own(other_side.own(edges)).select(*ratings.columns)


class _Degrees:
    """The remaining nodes on one side of the graph, each with its degree in ``count``.

    A node is sparse if its degree is below ``min_ratings``.
    """

    def __init__(self, counts: DataFrame, keys: Sequence[str], min_ratings: int):
        self._keys = list(keys)
        self._min_ratings = min_ratings
        observation = Observation()
        self._is_sparse = col("count") < min_ratings
        metrics = count_if(self._is_sparse).alias("n_sparse"), zeroifnull(
            F.sum("count")
        ).alias("n_ratings")
        self._counts = materialise(counts.observe(observation, *metrics), "degrees")
        self.n_sparse = observation.get["n_sparse"]
        self.n_ratings = observation.get["n_ratings"]

    def own(self, ratings: DataFrame) -> DataFrame:
        """Filter ``ratings`` to those that belong to these nodes."""
        return join_lookup(
            ratings, self._counts.select(*self._keys), self._keys, "left_semi"
        )

    def without(self, ratings: DataFrame, other_side: "_Degrees") -> "_Degrees":
        """Return the updated degrees after removing the sparse nodes of ``other_side``."""
        sparse = other_side._counts.filter(other_side._is_sparse).select(
            *other_side._keys
        )
        # Broadcast explicitly: Spark would estimate the size of the few sparse nodes from the unfiltered table.
        sparse = (
            broadcast(sparse) if other_side.n_sparse <= _MAX_BROADCAST_NODES else sparse
        )
        deltas = join_lookup(ratings, sparse, other_side._keys, "left_semi").select(
            *self._keys, lit(-1).alias("count")
        )
        # A previously removed node has only negative deltas, so its degree is null.
        degree = when(F.max("count") >= 0, F.sum("count")).alias("count")
        counts = self._counts.unionByName(deltas).groupBy(*self._keys).agg(degree)
        return _Degrees(counts.dropna(subset="count"), self._keys, self._min_ratings)

    def dense_part(self) -> "_Degrees":
        """Return a copy with the sparse nodes removed."""
        dense = copy(self)
        dense._counts, dense.n_sparse = self._counts.filter(~self._is_sparse), 0
        return dense


def site_components(mentions: DataFrame) -> DataFrame:
    """Assign each site to a connected ``component`` of sites linked by shared entities.

    A component is identified by its minimum host and returned with its ``n_sites`` and ``n_entities``.
    Each entity links its sites only to its minimum host, which connects them without enumerating all pairs.
    """
    pairs = materialise(mentions.select(*SITE_ENTITY_KEYS).distinct(), "site-entities")
    min_hosts = pairs.groupBy(*ENTITY_KEYS).agg(F.min("host").alias("low"))
    edges = (
        join_lookup(pairs, min_hosts, ENTITY_KEYS)
        .groupBy(col("host").alias("high"), "low")
        .count()
    )
    edges = materialise(edges, "site-links")

    is_self_loop = col("high") == col("low")
    roots = component_roots(edges.filter(~is_self_loop).select("high", "low"))
    # Each entity is counted exactly once, on the self-loop of its minimum host.
    sites = edges.groupBy("high").agg(
        F.sum(when(is_self_loop, col("count")).otherwise(0)).alias("n_own")
    )
    members = sites.join(roots, "high", "left").select(
        col("high").alias("host"), coalesce("low", "high").alias("component"), "n_own"
    )
    sizes = members.groupBy("component").agg(
        count("*").alias("n_sites"), F.sum("n_own").alias("n_entities")
    )
    return join_lookup(members, sizes, ["component"]).select(
        "host", "component", "n_sites", "n_entities"
    )


def component_roots(edges: DataFrame) -> DataFrame:
    """Rewire distinct edges from ``high`` to ``low`` until each points to the minimum node of its component.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (SoCC 2014). A chain of any length converges in a logarithmic number of iterations.
    """
    while not _is_star_forest(edges):
        edges = materialise(_small_star(_large_star(edges)), "stars")
    return edges


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_col)).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    joined = join_lookup(edges, _min_neighbours(edges, "low"), ["low"], "left")
    return joined.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    joined = join_lookup(edges, _min_neighbours(edges, "high"), ["high"])
    high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(high.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a lower node has degree 1."""
    endpoints = edges.select(
        posexplode(array("low", "high")).alias("downwards", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("downwards").alias("downwards"), count("*").alias("n")
    )
    return degrees.filter((col("downwards") == 1) & (col("n") > 1)).isEmpty()
