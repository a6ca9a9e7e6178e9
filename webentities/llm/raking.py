"""Iterative proportional fitting, or raking (Deming and Stephan, 1940), for contingency tables of any size.

Each cell has a level on each axis and a token count. Its factor is scaled, axis by axis, until every
level meets its token target. Sweeps are cheap in NumPy and expensive in Spark, so most of them run
on a pooled table of bounded size, in which each axis's small levels are merged. Sweeps over the full
table then fit those levels individually. The two steps alternate until they converge to the same
solution as standard raking.
"""

import logging
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    ifnull,
    least,
    lit,
    posexplode,
    try_divide,
    when,
    zeroifnull,
)

from webentities.operators.balance import join_lookup
from webentities.operators.ranking import top_k_per_group
from webentities.sources.workspace import materialise

MAX_POOLED_CELLS = 1_000_000

# Up to this limit, Spark selects the top-k levels before the shuffle.
_MAX_DEDICATED_POOLS = 1000

# On each axis, fully sampled levels share the first pool, and the remaining small levels share the second.
_WHOLE_POOL, _SHARED_POOL = 0, 1

_MAX_SWEEPS, _TOLERANCE = 2000, 1e-9
_MAX_PASSES, _PASS_TOLERANCE = 100, 1e-5

# Factors in a fully sampled level rise to _MAX_FACTOR, and no other axis scales them below _WHOLE_FACTOR.
_MAX_FACTOR, _WHOLE_FACTOR = 1e30, 1e15

_log = logging.getLogger(__name__)


def calibrate_sampling_rates(
    cells: DataFrame,
    weight_fns: Sequence[Callable[[Column, Column], Column]],
    budget: float,
    pooled_cells: int = MAX_POOLED_CELLS,
) -> DataFrame:
    """Return each cell's ``levels`` and sampling ``rate`` (at most 1), given ``levels`` (one per axis) and ``tokens``.

    On each axis, ``budget`` tokens are allocated by that axis's weight function of a level and its token count.
    ``pooled_cells`` bounds the table collected to the driver. It affects convergence speed, not the resulting rates.
    """
    n_axes = len(weight_fns)
    n_pools = max(min(int(pooled_cells ** (1 / n_axes)), _MAX_DEDICATED_POOLS), 2)
    levels = materialise(
        _with_pools(_compute_level_targets(cells, weight_fns, budget), n_pools),
        "level-goals",
    )

    targets = np.zeros((n_axes, n_pools))
    total_tokens = 0.0
    first_pooled_axis = n_axes
    for pool in (
        levels.groupBy("axis", "pool")
        .agg(F.sum("goal"), F.sum("supply"), count("*"))
        .collect()
    ):
        axis, pool_id, target, tokens, n_levels = pool
        targets[axis, pool_id] = target
        total_tokens += tokens if axis == 0 else 0
        if pool_id == _SHARED_POOL and n_levels > 1:
            first_pooled_axis = min(first_pooled_axis, axis)

    cells = cells.withColumns(
        {"factor": lit(budget / max(total_tokens, 1)), "pools": lit(0).cast("bigint")}
    )
    for axis in range(n_axes):
        axis_levels = levels.filter(col("axis") == axis).select(
            "level", "pool", col("goal").alias(f"goal_{axis}")
        )
        cells = (
            _join_on_level(cells, axis, axis_levels)
            .withColumn("pools", col("pools") * n_pools + col("pool"))
            .drop("pool")
        )

    rate = least("factor", lit(1.0))
    for _ in range(_MAX_PASSES):
        cells = _rake_pools(cells.withColumn("last_rate", rate), targets)
        if first_pooled_axis == n_axes:
            break
        for axis in range(first_pooled_axis, n_axes):
            cells = materialise(_rake_axis(cells, axis), "raked-cells")
        if (
            cells.agg(F.sum(col("tokens") * F.abs(rate - col("last_rate")))).first()[0]
            <= _PASS_TOLERANCE * budget
        ):
            break
    else:
        _log.warning(
            "The rates still moved after %d passes; the targets hardly fit together.",
            _MAX_PASSES,
        )
    return cells.select("levels", rate.alias("rate"))


def rake(
    tokens: np.ndarray,
    levels: Sequence[np.ndarray],
    targets: np.ndarray,
    factors: np.ndarray,
) -> np.ndarray:
    """Return the cells' ``factors`` after raking. Each cell contributes ``tokens * min(factor, 1)``.

    For each axis in turn, a level's factors are scaled by the ratio of its target to its current marginal total.
    """
    for _ in range(_MAX_SWEEPS):
        prev_factors = np.minimum(factors, _WHOLE_FACTOR)
        for axis, target in zip(levels, targets):
            totals = np.bincount(axis, tokens * np.minimum(factors, 1), len(target))
            factors = np.minimum(
                factors
                * np.divide(target, totals, np.ones(len(target)), where=totals > 0)[
                    axis
                ],
                _MAX_FACTOR,
            )
        if np.allclose(
            np.minimum(factors, _WHOLE_FACTOR), prev_factors, rtol=_TOLERANCE, atol=0
        ):
            break
    return factors


def _compute_level_targets(
    cells: DataFrame,
    weight_fns: Sequence[Callable[[Column, Column], Column]],
    budget: float,
) -> DataFrame:
    """Return each axis's levels with their available tokens (``supply``) and token target (``goal``).

    A level with too few tokens for its allocation is flagged ``is_whole`` and gets a target high enough to be
    fully sampled. The remaining budget is redistributed among the other levels.
    """
    axis, supply = col("axis"), col("supply")
    exploded = cells.select(posexplode("levels").alias("axis", "level"), "tokens")
    levels = materialise(
        exploded.groupBy("axis", "level").agg(F.sum("tokens").alias("supply")),
        "level-supply",
    )
    weight = when(lit(False), 0.0)
    for axis_idx, weight_fn in enumerate(weight_fns):
        weight = weight.when(axis == axis_idx, weight_fn(col("level"), supply))

    tokens_per_weight = [0.0] * len(weight_fns)
    changed = True
    while changed:
        allocation = weight * lit(tokens_per_weight)[axis]
        is_saturated = allocation >= supply * (1 - _TOLERANCE)
        changed = False
        remaining_per_weight = try_divide(
            budget - zeroifnull(F.sum(when(is_saturated, supply))),
            F.sum(when(~is_saturated, weight)),
        )
        for axis_idx, tokens in (
            levels.groupBy(axis).agg(remaining_per_weight).collect()
        ):
            if tokens is not None and tokens > tokens_per_weight[axis_idx] * (
                1 + _TOLERANCE
            ):
                tokens_per_weight[axis_idx], changed = tokens, True
    return levels.withColumns(
        {
            "is_whole": is_saturated,
            "goal": when(is_saturated, supply * _MAX_FACTOR).otherwise(allocation),
        }
    )


def _with_pools(levels: DataFrame, n_pools: int) -> DataFrame:
    """Assign each level to a ``pool``. The largest levels on each axis get a dedicated one."""
    largest = top_k_per_group(
        levels.filter(~col("is_whole")),
        ["axis"],
        [desc("supply"), "level"],
        n_pools - 2,
    )
    pool = when(col("is_whole"), _WHOLE_POOL).otherwise(
        _SHARED_POOL + zeroifnull("place")
    )
    ranks = broadcast(largest.select("axis", "level", "place"))
    return levels.join(ranks, ["axis", "level"], "left").withColumn("pool", pool)


def _rake_pools(cells: DataFrame, targets: np.ndarray) -> DataFrame:
    """Scale the factors so that every pool meets its target. Saturated cells (factor >= 1) are pooled separately."""
    tokens, factor = col("tokens"), col("factor")
    cells = cells.withColumn("key", 2 * col("pools") + (factor >= 1).cast("int"))
    mean = try_divide(F.sum(when(factor < 1, tokens * factor)), F.sum(tokens))
    pooled = (
        cells.groupBy("key")
        .agg(F.sum(tokens), coalesce(mean, F.min(factor)))
        .toArrow()
        .sort_by("key")
    )
    keys, supply, factors = (column.to_numpy() for column in pooled.columns)

    raked = rake(
        supply,
        np.unravel_index(keys // 2, [len(axis) for axis in targets]),
        targets,
        factors,
    )
    scales = np.maximum(
        np.divide(raked, factors, np.ones(len(keys)), where=factors > 0),
        1 / _MAX_FACTOR,
    )
    scales = cells.sparkSession.createDataFrame(
        pa.table({"key": keys, "scale": scales})
    )
    return _apply_scale(cells.join(broadcast(scales), "key").drop("key"))


def _rake_axis(cells: DataFrame, axis: int) -> DataFrame:
    """Scale the factors so that every level of an axis meets its target, with unsaturated cells closing the gap.

    If the saturated cells alone exceed the target, the factors are reduced until the first of them is unsaturated.
    """
    tokens = col("tokens")
    factor = col("factor")
    target = F.max(f"goal_{axis}")
    saturated = zeroifnull(F.sum(when(factor >= 1, tokens)))
    unsaturated = F.sum(when(factor < 1, tokens * factor))
    excess = ifnull(
        F.min(when(factor.between(1, _WHOLE_FACTOR) & (tokens > 0), factor)), lit(1.0)
    )
    scale = when(
        target > saturated, try_divide(target - saturated, unsaturated)
    ).otherwise(try_divide(target, saturated * excess))
    scales = cells.groupBy(col("levels")[axis].alias("level")).agg(
        ifnull(scale, lit(1.0)).alias("scale")
    )
    return _apply_scale(_join_on_level(cells, axis, scales))


def _join_on_level(cells: DataFrame, axis: int, lookup: DataFrame) -> DataFrame:
    return join_lookup(
        cells.withColumn("level", col("levels")[axis]), lookup, ["level"]
    ).drop("level")


def _apply_scale(cells: DataFrame) -> DataFrame:
    return cells.withColumn(
        "factor", least(col("factor") * col("scale"), lit(_MAX_FACTOR))
    ).drop("scale")
