"""Train the site-entity ALS model and evaluate its hyperparameters on held-out ratings.

Ratings have the columns ``host``, ``token``, ``label`` and ``n``. They are scanned several times, so
they should come from a materialised table.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import product

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    inline,
    lit,
    md5,
    posexplode,
    struct,
    substring,
    when,
    xxhash64,
)

from webentities.operators.affinity import least_squares
from webentities.operators.affinity.model import AffinityModel, AlsSettings
from webentities.operators.affinity.residuals import (
    ID_COLUMNS,
    Factors,
    mean_squared_errors,
)
from webentities.operators.counts import SITE_ENTITY_KEYS
from webentities.operators.index import RatingIndex
from webentities.session import MAX_CONCURRENT_STEPS, run_concurrently
from webentities.sources.workspace import materialise, shared_folder

# ALS gains nothing from splitting a block smaller than this.
_MIN_BLOCK_RATINGS = 50_000

# ALS packs a rating into 8 bytes, so this many fit in the memory of one row. Blocks should be no smaller
# than necessary, since each iteration shuffles every factor vector to all blocks with a rating for it.
_PACKING = 8

# Each ALS task keeps a buffer for every pair of blocks, which exhausts memory above this block count.
_MAX_BLOCKS = 1000

# Every task carries the lineage since the last checkpoint, and twenty iterations cause a stack overflow.
_CHECKPOINT_ITERATIONS = 5


@dataclass(frozen=True)
class RatingMatrix:
    """Ratings encoded with collision-free integer ids, reusable across fits."""

    index: RatingIndex
    cells: DataFrame
    size: int

    @classmethod
    def of(cls, ratings: DataFrame) -> "RatingMatrix":
        """Assign integer ids to sites and entities, and encode ``ratings`` with them."""
        index, size = run_concurrently(
            ratings.sparkSession, lambda: RatingIndex.of(ratings), ratings.count
        )
        return cls(index, index.encode(ratings), size)

    def fit(self, settings: AlsSettings = AlsSettings()) -> AffinityModel:
        """Factorise the matrix and map the factor ids back to site and entity keys."""
        sites, entities, rank = self.factorise(settings)

        def decode_ids(factors: DataFrame, index: DataFrame, id_col: str) -> DataFrame:
            vectors = factors.toDF(id_col, "features").withColumn(
                "features", col("features").cast("array<double>")
            )
            return index.join(vectors, id_col).drop(id_col)

        return AffinityModel(
            decode_ids(sites, self.index.sites, "host_id"),
            decode_ids(entities, self.index.entities, "entity_id"),
            rank,
        )

    def factorise(self, settings: AlsSettings, n_concurrent: int = 1) -> Factors:
        """Compute factors keyed by id with the configured solver. ``n_concurrent`` fits share the cores."""
        if not self.size:
            sites = entities = self.cells.sparkSession.createDataFrame(
                [], "id int, features array<double>"
            )
        elif settings.solver == "split":
            sites, entities = self._fit_with_split_keys(settings)
        else:
            if not self._fits_into_blocks(settings.block_ratings):
                logging.getLogger("webentities").warning(
                    "The solver 'split' would suit ratings of this size better."
                )
            sites, entities = self._fit_in_blocks(settings, n_concurrent)
        return Factors(sites, entities, settings.rank)

    def _fits_into_blocks(self, block_ratings: int) -> bool:
        """Return whether the matrix is within the block limit and each site or entity fits in one block."""
        if self.size <= block_ratings:
            return True
        if self.size > block_ratings * _PACKING * _MAX_BLOCKS:
            return False
        ids = self.cells.select(posexplode(array(*ID_COLUMNS)).alias("side", "id"))
        return (
            ids.groupBy("side", "id")
            .count()
            .filter(col("count") > block_ratings)
            .isEmpty()
        )

    def _fit_in_blocks(
        self, settings: AlsSettings, n_concurrent: int
    ) -> tuple[DataFrame, DataFrame]:
        spark = self.cells.sparkSession
        shared_folder(spark)
        parallelism = (
            min(spark.sparkContext.defaultParallelism, self.size / _MIN_BLOCK_RATINGS)
            / n_concurrent
        )
        n_blocks = math.ceil(
            max(parallelism, self.size / (settings.block_ratings * _PACKING))
        )
        model = ALS(
            userCol="host_id",
            itemCol="entity_id",
            ratingCol="n",
            rank=settings.rank,
            maxIter=settings.iterations,
            regParam=settings.regularisation,
            implicitPrefs=settings.implicit,
            seed=settings.seed,
            numUserBlocks=n_blocks,
            numItemBlocks=n_blocks,
            checkpointInterval=_CHECKPOINT_ITERATIONS,
        ).fit(self.cells)
        return model.userFactors, model.itemFactors

    def _fit_with_split_keys(
        self, settings: AlsSettings
    ) -> tuple[DataFrame, DataFrame]:
        random_values = (
            xxhash64("entity_id", lit(settings.seed), lit(dim)) / 2.0**63
            for dim in range(settings.rank)
        )
        initial_factors = self.index.entities.select(
            "entity_id", array(*random_values).alias("features")
        )
        return least_squares.run_als(
            materialise(self.cells, "cells"),
            ["host_id"],
            ["entity_id"],
            initial_factors,
            settings,
        )


def fit(ratings: DataFrame, settings: AlsSettings = AlsSettings()) -> AffinityModel:
    """Train a model on ``ratings``. Empty input produces a model with no factors."""
    return RatingMatrix.of(ratings).fit(settings)


def is_held_out() -> Column:
    """Return a predicate that deterministically selects 3/16 of site-entity pairs for the holdout set."""
    return substring(md5(concat_ws("\t", *SITE_ENTITY_KEYS)), 1, 1).isin("0", "1", "2")


def score_holdout(
    ratings: DataFrame, settings: AlsSettings = AlsSettings()
) -> DataFrame:
    """Score held-out ratings with a model trained on the rest. ``is_cold`` flags unscored cold-start rows."""
    scored = fit(ratings.filter(~is_held_out()), settings).score(
        ratings.filter(is_held_out()), "left"
    )
    return scored.select(
        *ratings.columns, col("prediction").isNull().alias("is_cold"), "prediction"
    )


def grid_search(
    ratings: DataFrame, ranks: Sequence[int], regularisations: Sequence[float]
) -> DataFrame:
    """Fit every hyperparameter combination and report its training and holdout MSE.

    ``is_best`` marks the lowest holdout MSE, with ties broken in favour of the simpler model.
    """
    split = materialise(ratings.withColumn("held_out", is_held_out()), "split")
    held_out = col("held_out")
    matrix = RatingMatrix.of(split.filter(~held_out))
    # Encode once for all fits. This drops cold-start holdout ratings, which no model can score.
    encoded = materialise(matrix.index.encode(split), "cells")
    matrix, grid = replace(matrix, cells=encoded.filter(~held_out)), list(
        product(ranks, map(float, regularisations))
    )

    n_concurrent = min(len(grid), MAX_CONCURRENT_STEPS)
    fit_tasks = (
        partial(matrix.factorise, AlsSettings(rank, regularisation=reg), n_concurrent)
        for rank, reg in grid
    )
    errors = mean_squared_errors(
        encoded, run_concurrently(split.sparkSession, *fit_tasks), "held_out"
    )
    indexed_grid = array(
        *(
            struct(*map(lit, (model_no, *params)))
            for model_no, params in enumerate(grid)
        )
    )
    grid_df = (
        split.sparkSession.range(1)
        .select(inline(indexed_grid))
        .toDF("model_no", "model_rank", "regularisation")
    )
    trials = (
        grid_df.join(errors, "model_no", "left")
        .groupBy(*grid_df.columns)
        .agg(
            F.sum(when(~held_out, col("n_ratings")).otherwise(0)).alias("n_train"),
            F.sum(when(held_out, col("n_ratings")).otherwise(0)).alias("n_test"),
            F.max(when(~held_out, col("mse"))).alias("train_mse"),
            F.max(when(held_out, col("mse"))).alias("test_mse"),
        )
    )
    trials = materialise(trials.drop("model_no"), "trials")
    test_mse = coalesce("test_mse", lit(math.inf))
    sort_key = array(test_mse, col("model_rank"), -col("regularisation"))
    return trials.withColumn(
        "is_best", sort_key == trials.select(F.min(sort_key)).scalar()
    )
