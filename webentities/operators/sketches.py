"""Approximate aggregations using mergeable, bounded-size sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    col,
    concat_ws,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    split,
    unhex,
    when,
    xxhash64,
)

from webentities.functions.times import utc_week
from webentities.operators.counts import ENTITY_KEYS

# The maximum error of a frequent-items sketch tracking k items is this factor times N / k.
_FREQUENT_ITEMS_ERROR = 3.5
_MERGE_TASKS = 256


def weekly_reach_summaries(mentions: DataFrame, precision: int = 13) -> DataFrame:
    """Count mentions and build site and capture sketches per entity and load ``week``.

    The HyperLogLog sketches have at most ``2 ** precision`` buckets; 13 gives about 1% error.
    """
    # Hash the host first because the sketch ignores empty strings.
    host_hash = when(col("host").isNotNull(), xxhash64("host"))
    return mentions.groupBy(*ENTITY_KEYS, utc_week("loaded_at").alias("week")).agg(
        count("*").alias("n_mentions"),
        hll_sketch_agg(host_hash, precision).alias("sites"),
        hll_sketch_agg("capture_id", precision).alias("captures"),
    )


def entity_reach(summaries: DataFrame) -> DataFrame:
    """Merge weekly summaries into total mentions and approximate distinct site and capture counts per entity."""
    return summaries.groupBy(*ENTITY_KEYS).agg(
        F.sum("n_mentions").alias("n_mentions"),
        hll_sketch_estimate(hll_union_agg("sites")).alias("approx_sites"),
        hll_sketch_estimate(hll_union_agg("captures")).alias("approx_captures"),
    )


def frequent_entities(mentions: DataFrame, min_share: float) -> DataFrame:
    """Return all entities with at least ``min_share`` of the mentions, and none below half that threshold.

    The error in ``approx_n`` is at most ``min_share * n_total / 5``. Each task builds one
    sketch; only the sketches are shuffled, and they are merged in two stages.
    """
    max_items_tracked = math.ceil(_FREQUENT_ITEMS_ERROR / (min_share / 5))
    # Put the hex-encoded label first so the first colon is always the delimiter.
    key = concat_ws(":", F.hex("label"), "token")
    sketch_size = lit(max_items_tracked)
    partial_sketches = (
        mentions.select(
            key.alias("key"), (spark_partition_id() % _MERGE_TASKS).alias("merge_task")
        )
        .groupBy("merge_task")
        .agg(
            call_function("approx_top_k_accumulate", "key", sketch_size).alias(
                "sketch"
            ),
            count("*").alias("n"),
        )
    )
    # Group by a constant so empty input produces no groups: Spark fails when combining zero sketches.
    merged = partial_sketches.groupBy(lit(True)).agg(
        call_function("approx_top_k_combine", "sketch", sketch_size).alias("sketch"),
        F.sum("n").alias("n_total"),
    )
    top_k = call_function(
        "approx_top_k_estimate", "sketch", lit(math.ceil(2 / min_share))
    )
    items = merged.select(inline(top_k), "n_total")
    label, token = (split("item", ":", 2)[part] for part in (0, 1))
    return items.filter(col("count") >= 0.75 * min_share * col("n_total")).select(
        token.alias("token"),
        unhex(label).cast("string").alias("label"),
        col("count").alias("approx_n"),
        "n_total",
    )


def rating_quantiles(
    ratings: DataFrame, permilles: Sequence[int], accuracy: int = 20_000
) -> DataFrame:
    """Estimate the rating quantile ``approx_n`` per label and permille, with a rank error of about 1 / ``accuracy``."""
    quantiles = percentile_approx(
        "n", [permille / 1000 for permille in permilles], accuracy
    )
    label_stats = ratings.groupBy("label").agg(
        count("*").alias("n_ratings"),
        F.max("n").alias("max_n"),
        quantiles.alias("approx_n"),
    )
    quantile_pairs = arrays_zip(lit(list(permilles)).alias("permille"), "approx_n")
    exploded = label_stats.select("label", "n_ratings", "max_n", inline(quantile_pairs))
    return exploded.select("label", "permille", "n_ratings", "max_n", "approx_n")
