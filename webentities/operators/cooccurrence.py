"""Find entities that co-occur in several captures, using an exact set-overlap join.

Enumerating every pair in every capture would be quadratic in the size of the longest capture.
Four optimisations reduce the work without losing any pairs:

* An entity in fewer than ``min_shared`` captures can't be in any pair, so it is filtered out first.
* Short captures with the same entities, such as copies of one page, are deduplicated and weighted
  by their number of copies.
* Each entity is withheld from its ``min_shared - 1`` longest long captures. Two entities that
  share ``min_shared`` captures are still paired in the shortest of them; this is the prefix filter
  of Chaudhuri, Ganti and Kaushik (ICDE 2006). The withheld captures are then only probed for
  candidate pairs found elsewhere, so the very longest ones never generate pairs themselves.
* The rest of each long capture is split into tiles, which are distributed across tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_union,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from webentities.operators.balance import join_lookup, repartition_by_keys
from webentities.operators.counts import ENTITY_KEYS
from webentities.operators.ranking import top_k_per_group
from webentities.sources.workspace import materialise


def cooccurring_entities(
    mentions: DataFrame, min_shared: int, tile_size: int = 500
) -> DataFrame:
    """Return the entity pairs that co-occur in at least ``min_shared`` captures.

    Columns: ``token_a`` and ``label_a`` (the entity that sorts first), ``token_b``, ``label_b``,
    ``n_captures`` and ``jaccard``. A capture is long if it has more than ``tile_size`` entities.
    """
    capture_entities = materialise(
        mentions.select("capture_id", *ENTITY_KEYS).distinct(), "capture-entities"
    )
    frequent = (
        capture_entities.groupBy(*ENTITY_KEYS)
        .count()
        .filter(col("count") >= min_shared)
    )
    # Ids increase in key order, so the lower id of a pair is the entity that sorts first.
    numbered = frequent.orderBy(*ENTITY_KEYS).withColumn(
        "id", monotonically_increasing_id()
    )
    entities = materialise(numbered, "frequent-entities")
    members = join_lookup(capture_entities, entities, ENTITY_KEYS).select(
        "capture_id", "id"
    )

    pairs = _count_shared_captures(members, min_shared, tile_size).filter(
        col("n") >= min_shared
    )
    for side in "ab":
        entity_lookup = entities.select(
            *(col(name).alias(f"{name}_{side}") for name in (*ENTITY_KEYS, "count")),
            col("id").alias(side),
        )
        pairs = join_lookup(pairs, entity_lookup, [side])
    jaccard = col("n") / (col("count_a") + col("count_b") - col("n"))
    return pairs.select(
        "token_a",
        "label_a",
        "token_b",
        "label_b",
        col("n").alias("n_captures"),
        jaccard.alias("jaccard"),
    )


def _count_shared_captures(
    members: DataFrame, min_shared: int, tile_size: int
) -> DataFrame:
    """Count shared captures as ``n`` for candidate pairs ``a < b``, including all that reach ``min_shared``."""
    sizes = members.groupBy("capture_id").agg(count("*").alias("size"))
    long_captures = materialise(sizes.filter(col("size") > tile_size), "long-captures")
    if long_captures.isEmpty():
        return _count_pairs(_short_capture_tiles(members))

    short_members = join_lookup(members, long_captures, ["capture_id"], "left_anti")
    long_members = materialise(
        join_lookup(members, long_captures, ["capture_id"]), "long-members"
    )
    longest = top_k_per_group(
        long_members, ["id"], [desc("size"), "capture_id"], min_shared - 1
    )
    withheld = materialise(longest.select("id", "capture_id"), "withheld")
    remaining = long_members.join(withheld, ["id", "capture_id"], "left_anti")
    tiles = _short_capture_tiles(short_members).unionByName(
        _long_capture_tiles(remaining, tile_size)
    )
    candidates = materialise(_count_pairs(tiles), "meetings")
    partial_counts = candidates.unionByName(
        _uncounted_cooccurrences(candidates, withheld, long_members, min_shared)
    )
    return partial_counts.groupBy("a", "b").agg(F.sum("n").alias("n"))


def _short_capture_tiles(members: DataFrame) -> DataFrame:
    """Build one tile for all ``copies`` of a short capture, crossing its entity set with itself."""
    captures = members.groupBy("capture_id").agg(
        sort_array(collect_list("id")).alias("rows")
    )
    deduplicated = (
        captures.filter(size("rows") > 1)
        .groupBy("rows")
        .agg(count("*").alias("copies"))
    )
    return deduplicated.withColumn("columns", col("rows"))


def _long_capture_tiles(members: DataFrame, tile_size: int) -> DataFrame:
    """Split each long capture into a grid of tiles with about ``tile_size`` entities per side."""
    buckets = (
        members.withColumn("n_parts", ceil(col("size") / tile_size))
        .groupBy("capture_id", "n_parts", pmod(xxhash64("id"), "n_parts").alias("part"))
        .agg(collect_list("id").alias("ids"))
    )

    def replicate_buckets(ids_col: str, axis: str, other_axis: str) -> DataFrame:
        other_index = explode(sequence(lit(0), col("n_parts") - 1)).alias(other_axis)
        return buckets.select(
            "capture_id",
            col("part").alias(axis),
            other_index,
            col("ids").alias(ids_col),
        )

    tile_keys = ["capture_id", "row", "column"]
    grid = replicate_buckets("rows", "row", "column").join(
        replicate_buckets("columns", "column", "row"), tile_keys
    )
    return repartition_by_keys(grid, *tile_keys).select(
        "rows", "columns", lit(1).alias("copies")
    )


def _count_pairs(tiles: DataFrame) -> DataFrame:
    pairs = tiles.withColumn("a", explode("rows")).withColumn("b", explode("columns"))
    return (
        pairs.filter(col("a") < col("b"))
        .groupBy("a", "b")
        .agg(F.sum("copies").alias("n"))
    )


def _uncounted_cooccurrences(
    candidates: DataFrame, withheld: DataFrame, long_members: DataFrame, min_shared: int
) -> DataFrame:
    """Return a row with ``n`` = 1 for each capture that a pair shares but the prefix filter skipped."""
    withheld_by_entity = withheld.groupBy("id").agg(
        collect_list("capture_id").alias("captures")
    )
    for side in "ab":
        candidates = join_lookup(
            candidates, withheld_by_entity.toDF(side, f"withheld_{side}"), [side]
        )
    captures = array_union("withheld_a", "withheld_b")

    def build_probe_key(capture_id: Column) -> Column:
        other_id = when(array_contains("withheld_a", capture_id), col("b")).otherwise(
            col("a")
        )
        return struct(capture_id.alias("capture_id"), other_id.alias("id"))

    viable_pairs = candidates.filter(col("n") + size(captures) >= min_shared)
    probes = viable_pairs.select("a", "b", inline(transform(captures, build_probe_key)))
    shared = join_lookup(
        probes,
        long_members.select("capture_id", "id"),
        ["capture_id", "id"],
        "left_semi",
    )
    return shared.select("a", "b", lit(1).alias("n"))
