"""Exact top-k search by dot product, without a cross join.

Both inputs have the columns ``key`` (a struct of key columns) and ``features``. Each task multiplies a
block of queries by a block of items and keeps only the top matches, so at most ``k`` rows per query
and block are shuffled. Results have the columns ``query``, ``item``, ``score`` and
``place``. Ties are broken by ascending item key.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_set,
    count,
    desc,
    explode,
    floor,
    forall,
    least,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from webentities.functions.evaluation import once
from webentities.functions.vectors import norm
from webentities.operators.affinity.products import BOUND_SLACK, TileSearch
from webentities.operators.balance import join_lookup, repartition_by_keys
from webentities.operators.ranking import number_rows, top_k_per_group
from webentities.sources.workspace import materialise


def to_keyed_vectors(vectors: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Convert ``vectors`` to this module's input schema: a ``key`` struct and ``features``."""
    return vectors.select(struct(*key_cols).alias("key"), "features")


@dataclass(frozen=True)
class TopKSearch:
    """Finds the top ``k`` items per query among vectors of dimension ``rank``.

    If ``decimals`` is set, scores are compared after rounding to that many places. A task holds
    at most about ``block_size`` vectors from each side.
    """

    k: int
    rank: int
    decimals: int | None = None
    block_size: int = 1 << 15

    def best_unseen(
        self, queries: DataFrame, items: DataFrame, seen: DataFrame
    ) -> DataFrame:
        """Return the top ``k`` items per query, excluding the (``query``, ``item``) pairs in ``seen``.

        Items are split into blocks by descending norm. The first block is broadcast and gives each
        query a score threshold. A dot product is bounded by the product of the norms, so a query then
        probes only the remaining blocks that could exceed its threshold, usually none (Teflioudi, Gemulla
        and Mykytiuk, "LEMP", SIGMOD 2015). A zero-vector query scores all items equally and probes none.
        """
        with_norms = items.withColumn("length", norm(col("features"), self.rank))
        numbered = number_rows(with_norms, [desc("length"), "key"], "item_no")
        blocks = numbered.rows.withColumn(
            "cell", floor(col("item_no") / self.block_size)
        )
        first_block = blocks.filter(col("cell") == 0)
        if numbered.size > self.block_size:
            # Materialising gives the planner size statistics, so the join may avoid shuffling all seen pairs.
            first_block = materialise(first_block, "first-block")
        matches = self._against_broadcast(
            queries.join(_build_exclusions(seen, first_block), "key", "left"),
            first_block,
        )
        if numbered.size <= self.block_size:
            return matches
        is_zero = forall("features", lambda feature: feature == 0)
        matches = materialise(matches, "first-matches")
        zero_queries = queries.filter(is_zero)
        probes = materialise(
            self._later_visits(queries.filter(~is_zero), matches, blocks), "visits"
        )
        extra_candidates = (
            []
            if zero_queries.isEmpty()
            else [self._first_unseen(zero_queries, items, seen)]
        )
        if not probes.isEmpty():
            probe_keys = probes.select(col("key").alias("query"))
            exclusions = _build_exclusions(
                join_lookup(seen, probe_keys, ["query"], "left_semi"),
                blocks.filter(col("cell") > 0),
            )
            extra_candidates.append(
                self.within_cells(
                    materialise(
                        probes.join(exclusions, ["key", "cell"], "left"), "visits"
                    ),
                    blocks,
                )
            )
        matches = matches.join(
            zero_queries.select(col("key").alias("query")), "query", "left_anti"
        )
        return (
            self.merged(reduce(DataFrame.unionByName, extra_candidates, matches))
            if extra_candidates
            else matches
        )

    def within_cells(self, queries: DataFrame, items: DataFrame) -> DataFrame:
        """Return candidates that include each query's top ``k`` items within the same ``cell``.

        Large cells are split into a grid of tiles to spread the work across tasks.
        """

        def count_parts(df: DataFrame, output_col: str) -> DataFrame:
            return df.groupBy("cell").agg(
                ceil(count("*") / self.block_size).alias(output_col)
            )

        grids = materialise(
            count_parts(queries, "n_rows").join(
                count_parts(items, "n_columns"), "cell"
            ),
            "grids",
        )

        def group_by_tile(
            df: DataFrame, salt_axis: str, replica_axis: str
        ) -> GroupedData:
            salted = join_lookup(df, grids, ["cell"]).withColumn(
                salt_axis, pmod(xxhash64("key"), f"n_{salt_axis}s")
            )
            replicated = salted.withColumn(
                replica_axis, explode(sequence(lit(0), col(f"n_{replica_axis}s") - 1))
            )
            # Re-alias the columns to avoid ambiguous references, as both sides may derive from the same DataFrame.
            aliased = replicated.toDF(*replicated.columns)
            return repartition_by_keys(aliased, "cell", "row", "column").groupBy(
                "cell", "row", "column"
            )

        tiles = group_by_tile(queries, "row", "column").cogroup(
            group_by_tile(items, "column", "row")
        )
        search = self._tile_search
        return tiles.applyInArrow(
            lambda left, right: search.best(left, right), _result_schema(queries, items)
        )

    def merged(self, candidates: DataFrame) -> DataFrame:
        """Return the top ``k`` candidates per query, with their ranking in ``place``."""
        score = (
            col("score") if self.decimals is None else F.round("score", self.decimals)
        )
        return top_k_per_group(candidates, ["query"], [score.desc(), "item"], self.k)

    def _against_broadcast(
        self, queries: DataFrame, item_block: DataFrame
    ) -> DataFrame:
        """Broadcast one block of at most ``block_size`` items and return each query's top matches in it."""
        sc = queries.sparkSession.sparkContext
        search = self._tile_search
        broadcast_block = sc.broadcast(
            item_block.select("key", "features", "item_no").toArrow()
        )

        def search_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from search.best(
                    pa.table(batch), broadcast_block.value
                ).to_batches()

        # Repartition by a hash of the key: after a join on the key, Spark would optimise away a shuffle on it.
        return repartition_by_keys(queries, xxhash64("key")).mapInArrow(
            search_batches, _result_schema(queries, item_block)
        )

    def _first_unseen(
        self, queries: DataFrame, items: DataFrame, seen: DataFrame
    ) -> DataFrame:
        """Return candidates for queries that score 0 against every item.

        Takes the first ``k`` items by key, plus one more per seen pair, then removes the seen pairs.
        """
        numbered_items = number_rows(
            items.select(col("key").alias("item")), ["item"], "item_no"
        ).rows
        query_keys = queries.select(col("key").alias("query"))
        seen = materialise(
            join_lookup(seen, query_keys, ["query"], "left_semi").distinct(), "seen"
        )
        last_index = self.k - 1 + zeroifnull("count")
        # Explode in two steps, so that array sizes don't grow with the number of items a query has seen.
        chunks = query_keys.join(seen.groupBy("query").count(), "query", "left").select(
            "query",
            last_index.alias("last_no"),
            explode(sequence(lit(0), last_index, lit(self.block_size))),
        )
        indices = sequence("col", least(col("col") + self.block_size - 1, "last_no"))
        candidates = join_lookup(
            chunks.select("query", explode(indices).alias("item_no")),
            numbered_items,
            ["item_no"],
        )
        unseen = candidates.join(seen, ["query", "item"], "left_anti")
        return unseen.select(
            "query", "item", lit(0.0).alias("score"), lit(0).alias("place")
        )

    def _later_visits(
        self, queries: DataFrame, matches: DataFrame, blocks: DataFrame
    ) -> DataFrame:
        """Return a row for each query and each block after the first that may contain a higher-scoring item."""
        max_norms = (
            blocks.filter(col("cell") > 0)
            .groupBy("cell")
            .agg(F.max("length").alias("length"))
        )
        sorted_norms = np.sort(max_norms.toArrow()["length"])

        def count_blocks(min_norms: pa.Array) -> pa.Array:
            return pa.array(
                len(sorted_norms) - np.searchsorted(sorted_norms, min_norms)
            )

        thresholds = matches.filter(col("place") == self.k).select(
            col("query").alias("key"), "score"
        )
        min_norm = zeroifnull(
            try_divide("score", norm(col("features"), self.rank) * BOUND_SLACK)
        )
        n_blocks = arrow_udf(count_blocks, "bigint")(min_norm)
        with_block_counts = queries.join(thresholds, "key", "left").withColumn(
            "n_blocks", once(n_blocks)
        )
        cells = when(col("n_blocks") > 0, sequence(lit(1), "n_blocks"))
        return with_block_counts.select("key", "features", explode(cells).alias("cell"))

    @property
    def _tile_search(self) -> TileSearch:
        return TileSearch(self.k, self.rank, self.decimals)


def _build_exclusions(seen: DataFrame, blocks: DataFrame) -> DataFrame:
    """Collect the ``item_no`` of seen items into a ``skip`` array per query ``key`` and ``cell``."""
    # Grouping by block as well bounds the array size, however many items a query has seen.
    # Spark sorts the rows for this aggregation, and a leading numeric hash sorts faster than a struct.
    return (
        join_lookup(
            seen, blocks.select(col("key").alias("item"), "item_no", "cell"), ["item"]
        )
        .groupBy(xxhash64("query"), col("query").alias("key"), "cell")
        .agg(collect_set("item_no").alias("skip"))
        .select("key", "cell", "skip")
    )


def _result_schema(queries: DataFrame, items: DataFrame) -> StructType:
    return StructType(
        [
            StructField("query", queries.schema["key"].dataType),
            StructField("item", items.schema["key"].dataType),
            StructField("score", DoubleType()),
            StructField("place", IntegerType()),
        ]
    )
