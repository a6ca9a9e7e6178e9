"""Compute the errors of several models on the same ratings without shuffling a vector per rating.

The rating matrix is partitioned into a grid of tiles, which also spreads a skewed site or entity across
many tasks. Each tile receives its ratings and one copy of each factor vector they reference.
"""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, lit, posexplode

from webentities.functions.vectors import to_matrix
from webentities.operators.balance import join_lookup

ID_COLUMNS = ("host_id", "entity_id")

_TILE_RATINGS = 500_000


class Factors(NamedTuple):
    """Site and entity factor tables, each with an id and a ``features`` vector of length ``rank``."""

    sites: DataFrame
    entities: DataFrame
    rank: int


def mean_squared_errors(
    ratings: DataFrame,
    models: Sequence[Factors],
    group_col: str,
    tile_ratings: int = _TILE_RATINGS,
) -> DataFrame:
    """Return ``n_ratings`` and ``mse`` for each ``model_no`` and value of ``group_col``.

    ``ratings`` is a materialised table of ``host_id``, ``entity_id`` and ``n``. Every model must have a
    vector for each id.
    """
    offsets = list(accumulate((model.rank for model in models), initial=0))
    grid_size = max(1, math.ceil(math.sqrt(ratings.count() / tile_ratings)))

    def sum_tile_errors(batch: pa.Table, vectors: pa.Table) -> pa.Table:
        features = np.ascontiguousarray(
            to_matrix(vectors["features"], offsets[-1]).T, np.float64
        )
        indices = []
        for side, id_col in enumerate(ID_COLUMNS):
            side_ids = pc.if_else(pc.equal(vectors["side"], side), vectors["id"], None)
            indices.append(
                pc.index_in(batch[id_col], side_ids).to_numpy().astype(np.int64)
            )
        results = []
        for model_no, (start, end) in enumerate(pairwise(offsets)):
            predictions = sum(
                feature[indices[0]] * feature[indices[1]]
                for feature in features[start:end]
            )
            errors = pa.table(
                {
                    group_col: batch[group_col],
                    "error": (batch["n"].to_numpy() - predictions) ** 2,
                }
            )
            totals = errors.group_by(group_col, use_threads=False).aggregate(
                [("error", "count"), ("error", "sum")]
            )
            results.append(
                totals.append_column("model_no", pa.repeat(model_no, len(totals)))
            )
        return pa.concat_tables(results)

    tile = (
        (col("host_id") % grid_size * grid_size + col("entity_id") % grid_size)
        .cast("int")
        .alias("tile")
    )
    ids_by_tile = ratings.select(
        tile, posexplode(array(*ID_COLUMNS)).alias("side", "id")
    ).distinct()
    tile_vectors = join_lookup(
        ids_by_tile, _concat_model_vectors(models), ["side", "id"]
    )
    # Re-alias the columns to avoid ambiguous references, as both sides derive from the same table.
    grouped_ratings, grouped_vectors = (
        df.toDF(*df.columns).repartitionById(grid_size**2, "tile").groupBy("tile")
        for df in (ratings.select(tile, *ID_COLUMNS, "n", group_col), tile_vectors)
    )
    schema = f"{ratings.select(group_col).schema.toNullable().toDDL()}, error_count bigint, error_sum double, model_no bigint"
    return (
        grouped_ratings.cogroup(grouped_vectors)
        .applyInArrow(sum_tile_errors, schema)
        .groupBy("model_no", group_col)
        .agg(
            F.sum("error_count").alias("n_ratings"),
            (F.sum("error_sum") / F.sum("error_count")).alias("mse"),
        )
    )


def _concat_model_vectors(models: Sequence[Factors]) -> DataFrame:
    """Concatenate the ``features`` of all models for each ``side`` and ``id``."""

    def union_factors(model: Factors, feature_col: str) -> DataFrame:
        sites, entities = (
            df.toDF("id", feature_col).withColumn("side", lit(side))
            for side, df in enumerate(model[:2])
        )
        return sites.unionByName(entities)

    feature_cols = [f"features_{model_no}" for model_no in range(len(models))]
    joined = reduce(
        lambda left, right: left.join(right, ["side", "id"]),
        map(union_factors, models, feature_cols),
    )
    return joined.select("side", "id", concat(*feature_cols).alias("features"))
