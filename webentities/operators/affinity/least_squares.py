"""Alternating least squares with warm starts and salting of hot keys.

Spark ML's ALS always starts from random vectors and collects each site's ratings in one task. This module
partitions the ratings into blocks once per side, salting a large site or entity across several blocks. Each
step then shuffles only the vectors that each block needs, followed by the partial sums of the salted keys.
"""

import math
from collections.abc import Callable, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    dense_rank,
    expr,
    pmod,
    xxhash64,
)

from webentities.functions.vectors import to_matrix, to_vectors
from webentities.operators.affinity.model import AffinityModel, AlsSettings
from webentities.operators.balance import join_lookup
from webentities.operators.counts import ENTITY_KEYS, SITE_KEYS
from webentities.session import run_concurrently
from webentities.sources.workspace import materialise

# Hot keys are split so that this many parts fill one block, which keeps block sizes balanced.
_PARTS_PER_BLOCK = 4

# Smaller blocks only add task overhead.
_MIN_BLOCK_RATINGS = 50_000

_SOLUTION_SCHEMA = "features array<double>, n_ratings bigint"


@dataclass(frozen=True)
class NormalEquations:
    """Builds and solves the regularised normal equations for each key.

    A key's sums are, in order: the upper triangle of the Gram matrix, the products of each feature with ``n``,
    and the rating count.
    """

    rank: int
    regularisation: float

    @property
    def n_sums(self) -> int:
        """The number of sums per key."""
        return self.rank * (self.rank + 3) // 2 + 1

    def sums(
        self, vectors: np.ndarray, values: np.ndarray, key_ids: np.ndarray
    ) -> np.ndarray:
        """Aggregate the sums per key, given each rating's fixed vector, value and key ID."""
        columns = np.ascontiguousarray(vectors.T)
        operands = [
            (columns[row], columns[column])
            for row, column in zip(*np.triu_indices(self.rank))
        ]
        operands += [(column, values) for column in columns]
        return np.column_stack(
            [*(np.bincount(key_ids, x * y) for x, y in operands), np.bincount(key_ids)]
        )

    def solve(self, sums: np.ndarray) -> pa.Array:
        """Return the regularised least-squares solution for each key."""
        upper_triangle, rhs, n_ratings = np.hsplit(sums, [-self.rank - 1, -1])
        gram, (rows, columns) = np.empty(
            (len(sums), self.rank, self.rank)
        ), np.triu_indices(self.rank)
        gram[:, rows, columns] = gram[:, columns, rows] = upper_triangle
        gram += self.regularisation * n_ratings[:, :, None] * np.eye(self.rank)
        return to_vectors(np.linalg.solve(gram, rhs[:, :, None])[:, :, 0])


class FactorSolver:
    """Solves for the vectors of the ``own`` keys while holding the vectors of the ``other`` keys fixed.

    Rating blocks are cached until :meth:`close`. Lost blocks are recomputed from ``ratings``, which should be
    a materialised table.
    """

    def __init__(
        self,
        ratings: DataFrame,
        own: Sequence[str],
        other: Sequence[str],
        settings: AlsSettings,
    ):
        self._own, self._other = list(own), list(other)
        self._equations = NormalEquations(settings.rank, settings.regularisation)
        n_ratings = ratings.count()
        n_cores = ratings.sparkSession.sparkContext.defaultParallelism
        self._n_blocks = max(
            1,
            min(n_cores, n_ratings // _MIN_BLOCK_RATINGS),
            math.ceil(n_ratings / settings.block_ratings),
        )

        n_parts = ceil(count("*") * _PARTS_PER_BLOCK / settings.block_ratings)
        hot_keys = (
            ratings.groupBy(*own)
            .agg(n_parts.alias("n_parts"))
            .filter(col("n_parts") > 1)
        )
        if hot_keys.isEmpty():
            self._whole = self._laid_out(ratings, 1)
            self._split = ()
        else:
            self._whole = self._laid_out(
                join_lookup(ratings, hot_keys, own, "left_anti"), 1
            )
            self._split = self._laid_out(
                join_lookup(ratings, hot_keys, own), col("n_parts")
            )

    def solved(self, vectors: DataFrame) -> DataFrame:
        """Return ``features`` and ``n_ratings`` per ``own`` key, using zeros for keys missing from ``vectors``."""
        equations, key_cols = self._equations, self._own

        def solve_sums(sums: np.ndarray) -> dict[str, pa.Array]:
            return {
                "features": equations.solve(sums),
                "n_ratings": sums[:, -1].astype(np.int64),
            }

        def solve_merged_sums(sums: pa.Array) -> pa.Array:
            return pa.record_batch(
                solve_sums(to_matrix(sums, equations.n_sums))
            ).to_struct_array()

        solutions = self._per_key(*self._whole, vectors, solve_sums, _SOLUTION_SCHEMA)
        if not self._split:
            return solutions
        partial_sums = self._per_key(
            *self._split,
            vectors,
            lambda sums: {"sums": to_vectors(sums)},
            "sums array<double>",
        )
        totals = expr(
            f"array({', '.join(f'sum(sums[{i}])' for i in range(equations.n_sums))})"
        )
        hot_solutions = partial_sums.groupBy(*key_cols).agg(
            arrow_udf(solve_merged_sums, _SOLUTION_SCHEMA)(totals).alias("solution")
        )
        return solutions.unionByName(hot_solutions.select(*key_cols, "solution.*"))

    def close(self) -> None:
        """Unpersist the cached blocks and routing tables."""
        for df in (*self._whole, *self._split):
            df.unpersist()

    def _laid_out(
        self, ratings: DataFrame, n_parts: Column | int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the ratings partitioned by ``block`` and a routing table of each vector's ``slot`` per block."""
        salt = pmod(xxhash64(*self._other), n_parts)
        bucketed = ratings.withColumn(
            "block",
            (pmod(xxhash64(*self._own), self._n_blocks) + salt) % self._n_blocks,
        )
        block_window = Window.partitionBy("block")
        key_id, slot = (
            dense_rank().over(block_window.orderBy(*keys)) - 1
            for keys in (self._own, self._other)
        )
        bucketed = self._by_block(
            bucketed.withColumn("block", col("block").cast("int"))
        )
        blocks = bucketed.select(
            "block",
            *self._own,
            *self._other,
            "n",
            key_id.alias("key_no"),
            slot.alias("slot"),
        )
        return (
            blocks.persist(),
            blocks.select(*self._other, "block", "slot").distinct().persist(),
        )

    def _by_block(self, df: DataFrame) -> DataFrame:
        """Repartition to one block per task. Hash partitioning would cause skew that worsens as the ratings grow."""
        return df.repartitionById(self._n_blocks, "block")

    def _per_key(
        self,
        blocks: DataFrame,
        routes: DataFrame,
        vectors: DataFrame,
        transform: Callable[[np.ndarray], dict],
        schema: str,
    ) -> DataFrame:
        """Aggregate the sums per block and key, then apply ``transform`` to produce the output columns."""
        equations, key_cols = self._equations, self._own

        def aggregate_block(ratings: pa.Table, routed: pa.Table) -> pa.Table:
            key_ids, slots, values = (
                ratings[name].to_numpy() for name in ("key_no", "slot", "n")
            )
            fixed = np.zeros((slots.max() + 1, equations.rank))
            fixed[routed["slot"].to_numpy()] = to_matrix(
                routed["features"], equations.rank
            )
            keys = ratings.select(key_cols).take(
                np.unique(key_ids, return_index=True)[1]
            )
            return pa.table(
                dict(zip(key_cols, keys.columns))
                | transform(equations.sums(fixed[slots], values, key_ids))
            )

        # Re-alias the columns to avoid ambiguous references, as both sides derive from the same DataFrame.
        routed = (
            routes.join(vectors, self._other)
            .select("block", "slot", "features")
            .toDF("block", "slot", "features")
        )
        cogrouped = (
            blocks.drop(*self._other)
            .groupBy("block")
            .cogroup(self._by_block(routed).groupBy("block"))
        )
        return cogrouped.applyInArrow(
            aggregate_block,
            f"{blocks.select(*key_cols).schema.toNullable().toDDL()}, {schema}",
        )


def fold_in_sites(
    ratings: DataFrame,
    model: AffinityModel,
    regularisation: float = AlsSettings.regularisation,
) -> DataFrame:
    """Compute vectors for sites missing from ``model``, using their ratings of known entities."""
    new_ratings = join_lookup(
        ratings, model.sites.select(*SITE_KEYS), SITE_KEYS, "left_anti"
    )
    settings = AlsSettings(rank=model.rank, regularisation=regularisation)
    matched = materialise(
        join_lookup(
            new_ratings, model.entities.select(*ENTITY_KEYS), ENTITY_KEYS, "left_semi"
        ),
        "ratings",
    )
    with closing(
        FactorSolver(matched, SITE_KEYS, ENTITY_KEYS, settings)
    ) as site_solver:
        return materialise(site_solver.solved(model.entities), "vectors")


def warm_start_model(
    ratings: DataFrame, entity_vectors: DataFrame, settings: AlsSettings
) -> AffinityModel:
    """Train a model on new ratings, warm-starting from existing entity vectors."""
    return AffinityModel(
        *run_als(ratings, SITE_KEYS, ENTITY_KEYS, entity_vectors, settings),
        settings.rank,
    )


def run_als(
    ratings: DataFrame,
    site_cols: Sequence[str],
    entity_cols: Sequence[str],
    initial_vectors: DataFrame,
    settings: AlsSettings,
) -> tuple[DataFrame, DataFrame]:
    """Alternately solve for the site and entity vectors, and return both.

    ``site_cols`` and ``entity_cols`` are the key columns. Entities missing from ``initial_vectors`` start at zero.
    Each side is materialised once solved, so losing an executor recomputes at most one step.
    """
    if settings.iterations < 1:
        raise ValueError("It takes at least one iteration to give the sites vectors.")
    site_solver, entity_solver = run_concurrently(
        ratings.sparkSession,
        *(
            partial(FactorSolver, ratings, *keys, settings)
            for keys in ((site_cols, entity_cols), (entity_cols, site_cols))
        ),
    )
    entities = initial_vectors
    with closing(site_solver), closing(entity_solver):
        for _ in range(settings.iterations):
            sites = materialise(
                site_solver.solved(entities).drop("n_ratings"), "vectors"
            )
            entities = materialise(
                entity_solver.solved(sites).drop("n_ratings"), "vectors"
            )
    return sites, entities
