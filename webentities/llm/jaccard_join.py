"""Cluster near-duplicate documents with an exact Jaccard similarity join on word n-grams (shingles).

Uses the filters from PPJoin+ (Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection", WWW 2008). Each set is sorted by ascending corpus frequency, and two sets can only match
if their prefixes overlap. Length and positional filters prune candidate pairs in the join on prefix
shingles, the suffix filter prunes further, and each remaining pair is verified once.

A large cluster of near duplicates has too many pairs to enumerate, and most are redundant for finding
its connected component. Each document is therefore first compared only with the leaders (representative
documents) of its prefix shingles. The join then only pairs documents that are still in different
components, which preserves connectivity.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
)

from webentities.llm.support.arrays import (
    to_list_array,
    offsets,
    ragged_indices,
    run_starts,
)
from webentities.llm.support.blocks import (
    BLOCK_BYTES,
    DocumentBlocks,
    estimate_key_counts,
    originals,
)
from webentities.llm.support.frames import components, deduplicate_by_key
from webentities.llm.support.words import RollingHasher, WordBatch
from webentities.operators.balance import join_lookup
from webentities.sources.workspace import materialise, materialise_steps

# Each shingle is packed into one integer, log-scaled frequency followed by hash, so rare shingles sort first.
_HASH_BITS = 53
_STEPS_PER_DOUBLING = 32

_SUFFIX_FILTER_DEPTH = 2
_PARITY_WORDS = 16
_LARGE_GROUP = 32
_PART_POSTINGS = 1024
_MAX_BROADCAST_IDS = 2_000_000

_SETS_SCHEMA = "doc_id bigint, size bigint, shared array<bigint>, parity array<bigint>"
_PAIR_KEYS = ["doc_id", "other_id"]
_BUCKET_KEYS = ["shingle", "is_large", "shelf"]
_OTHER_SIDE_ALIASES = {
    "doc_id": "other_id",
    "size": "other_size",
    "reach": "other_reach",
}


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle length in words (``shingle_words``) and minimum Jaccard similarity for a match (``percent``)."""

    shingle_words: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the similarity must be 1 to 100 percent."
            )

    def least_shared(self, size: int, other_size: int) -> int:
        """Return the minimum overlap required for sets of these sizes to match."""
        return -(-self.percent * (size + other_size) // (100 + self.percent))


def near_duplicate_groups(
    documents: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (its connected component's smallest id).

    ASCII letters are lowercased, and shingles are compared by hash. A text shorter than the shingle
    length yields one shingle. A null or blank text yields none and never matches. Texts are never
    truncated, and the threshold is inclusive. Rows with a null id are dropped, and duplicate ids are
    resolved by keeping the row whose text sorts first. Other columns are ignored.
    """

    def build_groups() -> DataFrame:
        blocks = _build_blocks(documents, block_bytes)
        sets = _frequency_ordered_sets(blocks, likeness)
        groups = _PrefixJoin(sets, likeness).components()
        distinct_docs = sets.join(groups, "doc_id", "left").select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("component_id", "doc_id").alias("component_id"),
        )
        duplicates = join_lookup(
            blocks.copies,
            distinct_docs.withColumnRenamed("doc_id", "original_id"),
            ["original_id"],
        )
        component_id = when(col("n_shingles") > 0, col("component_id")).otherwise(
            col("doc_id")
        )
        return distinct_docs.unionByName(
            duplicates.select(
                "doc_id", "n_shingles", component_id.alias("component_id")
            )
        )

    return materialise_steps(documents.sparkSession, build_groups, "near-duplicates")


def drop_near_duplicates(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each of the :func:`near_duplicate_groups`, with all its columns.

    The ids to drop are broadcast if their count is within the limit; otherwise the documents are shuffled.
    """
    documents = deduplicate_by_key(documents, "doc_id", "text")
    duplicates = near_duplicate_groups(documents, likeness).filter(
        col("doc_id") != col("component_id")
    )
    if duplicates.count() <= _MAX_BROADCAST_IDS:
        duplicates = broadcast(duplicates)
    return documents.join(
        duplicates, documents["doc_id"] == duplicates["doc_id"], "left_anti"
    )


def similar_pairs(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the edges behind :func:`near_duplicate_groups` for inspection: ``doc_id`` and a smaller ``other_id``.

    Exact duplicates are represented by the first document with that text, and each gets one row flagged
    ``is_copy``. All matches between distinct texts are listed, so a large cluster produces many rows.
    """

    def build_pairs() -> DataFrame:
        blocks = _build_blocks(documents, BLOCK_BYTES)
        edges = _PrefixJoin(_frequency_ordered_sets(blocks, likeness), likeness).links()
        return edges.withColumn("is_copy", lit(False)).union(
            blocks.copies.withColumn("is_copy", lit(True))
        )

    return materialise_steps(documents.sparkSession, build_pairs, "similar-pairs")


def _build_blocks(documents: DataFrame, block_bytes: int) -> DocumentBlocks:
    return DocumentBlocks(
        deduplicate_by_key(
            documents.select(col("doc_id").cast("bigint"), "text"), "doc_id", "text"
        ),
        block_bytes,
    )


def _frequency_ordered_sets(
    blocks: DocumentBlocks, likeness: SimilarityConfig
) -> DataFrame:
    """Return each distinct text's set ``size`` and the shingles ``shared`` with other texts, rarest first.

    Shingles unique to one text sort first and cannot overlap with another set, so only their count
    matters. A text whose prefix contains only unique shingles cannot match, so none of its shingles are stored.
    Each bit of ``parity`` is set if an odd number of the shared shingles hash to it.
    """

    def build_sets(block: pa.RecordBatch, repeated_keys: pa.RecordBatch) -> pa.Table:
        block = originals(block)
        rows, hashes = _hash_shingles(block["text"], likeness.shingle_words)
        counts = estimate_key_counts(repeated_keys, hashes)
        sizes, n_shared = (
            np.bincount(indices, minlength=len(block))
            for indices in (rows, rows[counts > 1])
        )
        keep_mask = (counts > 1) & (100 * n_shared >= likeness.percent * sizes)[rows]
        log_frequency = (_STEPS_PER_DOUBLING * np.log2(counts[keep_mask]) + 0.5).astype(
            np.uint64
        )
        rows, shared = _sorted_sets(
            rows[keep_mask],
            log_frequency << _HASH_BITS | hashes[keep_mask] >> (64 - _HASH_BITS),
        )
        shared = shared.view(np.int64)
        parity = np.zeros((len(block), _PARITY_WORDS), np.int64)
        np.bitwise_xor.at(
            parity, (rows, shared // 64 % _PARITY_WORDS), 1 << shared % 64
        )
        shared = to_list_array(shared, rows, len(block))
        parity = pa.ListArray.from_arrays(
            np.arange(len(block) + 1) * _PARITY_WORDS, parity.ravel()
        )
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "size": sizes,
                "shared": shared,
                "parity": parity,
            }
        )

    repeated_shingles = blocks.repeated_keys(
        lambda texts: _hash_shingles(texts, likeness.shingle_words)[1]
    )
    return materialise(
        blocks.apply(build_sets, _SETS_SCHEMA, repeated_shingles), "shingle-sets"
    )


def _hash_shingles(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of each distinct shingle in each text."""
    words = WordBatch(pc.ascii_lower(texts))
    lengths = np.clip(words.counts, 1, length)
    rows, positions = ragged_indices(words.counts - lengths + 1)
    return _sorted_sets(
        rows,
        RollingHasher(words.hashes()).hash(
            words.firsts[rows] + positions, lengths[rows]
        ),
    )


def _sorted_sets(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    for start, end in pairwise(offsets(np.bincount(rows)).tolist()):
        values[start:end].sort()
    distinct = run_starts(rows, values)
    return rows[distinct], values[distinct]


class _PrefixJoin:
    """Self-join of frequency-ordered shingle sets on their prefix shingles.

    A posting is one prefix shingle of one set. Its ``reach`` is the maximum size of a matching set if
    this is their first common shingle; its ``depth`` is the fraction of the set that precedes it.
    """

    def __init__(self, sets: DataFrame, likeness: SimilarityConfig):
        sets = sets.filter(F.size("shared") > 0)
        self.sets, self.likeness = sets, likeness
        percent, size = likeness.percent, col("size")
        prefix_length = F.size("shared") - ceil(size * percent / 100) + 1
        prefix = posexplode(F.slice("shared", 1, prefix_length.cast("int"))).alias(
            "place", "shingle"
        )
        n_remaining = col("n_shared") - col("place")
        n_shared = F.size("shared").cast("bigint").alias("n_shared")
        self.parities = sets.select("doc_id", n_shared, "parity")
        self.postings = sets.select("doc_id", "size", n_shared, prefix).select(
            "shingle",
            "doc_id",
            "size",
            (floor(n_remaining * (100 + percent) / percent) - size).alias("reach"),
            (1 - n_remaining / size).cast("float").alias("depth"),
        )

    def components(self) -> DataFrame:
        """Return ``doc_id`` and ``component_id`` for every set connected to a smaller id, directly or transitively."""
        leader_pairs = materialise(
            self._verified(self._pairs_with_leaders()), "leader-pairs"
        )
        initial_groups = components(
            leader_pairs.filter("linked").select(*_PAIR_KEYS), "doc_id"
        )

        checked_pairs = leader_pairs.select(
            greatest(*_PAIR_KEYS).alias("doc_id"), least(*_PAIR_KEYS).alias("other_id")
        )
        cross_edges = self._verified(
            self._pairs_across(initial_groups).join(
                checked_pairs, _PAIR_KEYS, "left_anti"
            )
        ).filter("linked")
        return components(
            initial_groups.union(cross_edges.select(*_PAIR_KEYS)), "doc_id"
        )

    def links(self) -> DataFrame:
        """Return all pairs of sets that meet the similarity threshold."""
        empty_groups = self.sets.select(
            "doc_id", col("doc_id").alias("component_id")
        ).limit(0)
        return (
            self._verified(self._pairs_across(empty_groups))
            .filter("linked")
            .select(*_PAIR_KEYS)
        )

    def _pairs_with_leaders(self) -> DataFrame:
        """Pair each set with up to two leaders: those of its rarest and most frequent shingles that pass the filters.

        A shingle's leader is the set with the lowest ``depth``, which best represents its group's common content.
        """
        leader_struct = struct(
            "depth",
            *(col(name).alias(alias) for name, alias in _OTHER_SIDE_ALIASES.items()),
        )
        leaders = (
            self.postings.groupBy("shingle")
            .agg(F.min(leader_struct).alias("leader"))
            .select("shingle", "leader.*")
        )
        candidates = join_lookup(
            self.postings.drop("depth"), leaders.drop("depth"), ["shingle"]
        )
        candidates = candidates.filter(
            (col("doc_id") != col("other_id")) & self._may_link()
        )
        candidates = candidates.groupBy(*_PAIR_KEYS, "size", "other_size").agg(
            F.max("shingle").alias("shingle")
        )
        candidates = self._with_other_parity(self._with_parity(candidates)).filter(
            self._parities_agree()
        )
        leader_ids = array(
            min_by("other_id", "shingle"), max_by("other_id", "shingle")
        ).alias("ends")
        pairs = (
            candidates.groupBy("doc_id")
            .agg(leader_ids)
            .select("doc_id", explode("ends").alias("other_id"))
        )
        # Deduplicate symmetric pairs. Otherwise keep the leader in other_id, where a hot key can be split.
        grouped_pairs = pairs.groupBy(least(*_PAIR_KEYS), greatest(*_PAIR_KEYS))
        return grouped_pairs.agg(
            F.max("doc_id").alias("doc_id"), F.min("other_id").alias("other_id")
        ).select(*_PAIR_KEYS)

    def _pairs_across(self, groups: DataFrame) -> DataFrame:
        """Return candidate pairs from different ``groups`` that pass the prefix, length, positional and bitmap filters.

        The smaller set of a pair needs ``reach >= size``, so a shorter prefix can be indexed.
        For each shingle, every large group gets its own bucket (``shelf``) and all small groups share one.
        A posting probes a bucket only if it passes the filters against the bucket's loosest bounds, and
        skips its own group's dedicated bucket. Large buckets are salted to spread them across tasks.
        """
        postings = materialise(self._open_postings(groups), "open-postings")
        indexed = postings.filter(col("reach") >= col("size"))
        bucket_stats = indexed.groupBy(*_BUCKET_KEYS).agg(
            F.min("size").alias("least_size"),
            F.max("reach").alias("most_reach"),
            ceil(count("*") / _PART_POSTINGS).alias("n_parts"),
        )
        candidate_buckets = join_lookup(
            postings.drop("is_large", "shelf"), bucket_stats, ["shingle"]
        ).filter(
            ~(col("is_large") & (col("shelf") == col("component_id")))
            & (col("least_size") <= least("size", "reach"))
            & (col("size") <= col("most_reach"))
        )
        columns = [*_BUCKET_KEYS, *_OTHER_SIDE_ALIASES, "component_id"]
        probes = candidate_buckets.select(
            *columns, explode(sequence(lit(0), col("n_parts") - 1)).alias("part")
        )
        salted_index = join_lookup(indexed, bucket_stats, _BUCKET_KEYS).select(
            *columns, pmod(F.hash("doc_id"), "n_parts").alias("part")
        )
        salted_index = salted_index.withColumnsRenamed(
            _OTHER_SIDE_ALIASES | {"component_id": "other_component"}
        )

        candidates = join_lookup(
            self._with_parity(probes),
            self._with_other_parity(salted_index),
            [*_BUCKET_KEYS, "part"],
        )
        is_new_pair = (col("component_id") != col("other_component")) & (
            col("other_size") <= col("size")
        )
        candidates = candidates.filter(
            is_new_pair & self._may_link() & self._parities_agree()
        )
        return candidates.select(
            greatest(*_PAIR_KEYS).alias("doc_id"), least(*_PAIR_KEYS).alias("other_id")
        ).distinct()

    def _open_postings(self, groups: DataFrame) -> DataFrame:
        """Return postings, with their bucket keys, for shingles that could still connect different groups."""
        large_groups = (
            groups.groupBy("component_id").count().filter(col("count") >= _LARGE_GROUP)
        )
        members = self.sets.select("doc_id").join(groups, "doc_id", "left")
        members = members.withColumn("component_id", coalesce("component_id", "doc_id"))
        is_large = col("count").isNotNull()
        bucket_columns = {
            "is_large": is_large,
            "shelf": when(is_large, col("component_id")).otherwise(0),
        }
        members = (
            join_lookup(members, large_groups, ["component_id"], "left")
            .withColumns(bucket_columns)
            .drop("count")
        )

        postings = join_lookup(self.postings.drop("depth"), members, ["doc_id"])
        is_candidate = (F.min("component_id") != F.max("component_id")) & bool_or(
            col("reach") >= col("size")
        )
        candidate_shingles = (
            postings.groupBy("shingle")
            .agg(is_candidate.alias("is_open"))
            .filter("is_open")
            .select("shingle")
        )
        return join_lookup(postings, candidate_shingles, ["shingle"], "left_semi")

    def _with_parity(self, df: DataFrame) -> DataFrame:
        return join_lookup(df, self.parities, ["doc_id"])

    def _with_other_parity(self, df: DataFrame) -> DataFrame:
        return join_lookup(
            df,
            self.parities.toDF("other_id", "other_n_shared", "other_parity"),
            ["other_id"],
        )

    def _parities_agree(self) -> Column:
        """Build the bitmap filter predicate (Sandes et al., "Bitmap Filter", 2020).

        Each differing parity bit implies a shingle missing from one of the sets. This avoids verifying a
        text against every member of a large group when its similarity is just below the threshold.
        """
        xor_words = (
            col("parity")[i].bitwiseXOR(col("other_parity")[i])
            for i in range(_PARITY_WORDS)
        )
        twice_max_overlap = (
            col("n_shared") + col("other_n_shared") - sum(map(bit_count, xor_words))
        )
        percent = self.likeness.percent
        return (100 + percent) * twice_max_overlap >= 2 * percent * (
            col("size") + col("other_size")
        )

    def _may_link(self) -> Column:
        """Build the length and positional filter predicate for two postings of the same shingle."""
        size_columns = ("size", "other_size")
        length_filter = 100 * least(*size_columns) >= self.likeness.percent * greatest(
            *size_columns
        )
        return (
            length_filter
            & (col("other_size") <= col("reach"))
            & (col("size") <= col("other_reach"))
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Verify distinct candidate pairs, flagging those that meet the similarity threshold as ``linked``."""
        config = self.likeness

        @arrow_udf("boolean")
        def meets_threshold(
            sizes: pa.Array, other_sizes: pa.Array, sets: pa.Array, other_sets: pa.Array
        ) -> pa.Array:
            min_overlaps = map(
                config.least_shared, sizes.to_pylist(), other_sizes.to_pylist()
            )
            left_sets, right_sets = (
                (row.values.to_numpy() for row in column)
                for column in (sets, other_sets)
            )
            return pa.array(
                map(shares_at_least, left_sets, right_sets, min_overlaps), pa.bool_()
            )

        sets = self.sets.select("doc_id", "size", "shared")
        other_side = sets.toDF("other_id", "other_size", "other_shared")
        pairs_with_sets = join_lookup(
            join_lookup(pairs, sets, ["doc_id"]), other_side, ["other_id"]
        )
        is_match = meets_threshold.asNondeterministic()(
            "size", "other_size", "shared", "other_shared"
        )
        return pairs_with_sets.select(*_PAIR_KEYS, is_match.alias("linked"))


def shares_at_least(one: np.ndarray, other: np.ndarray, needed: int) -> bool:
    """Return whether two sorted sets have at least ``needed`` elements in common.

    The prefixes are intersected first; the suffixes are intersected only if they pass the suffix filter.
    """
    if min(len(one), len(other)) < needed:
        return False
    pivot = min(one[-needed], other[-needed])
    split = one.searchsorted(pivot, "right")
    other_split = other.searchsorted(pivot, "right")
    needed -= _intersection_size(one[:split], other[:other_split])
    suffixes = one[split:], other[other_split:]
    return (
        _overlap_upper_bound(*suffixes, _SUFFIX_FILTER_DEPTH) >= needed
        and _intersection_size(*suffixes) >= needed
    )


def _overlap_upper_bound(one: np.ndarray, other: np.ndarray, depth: int) -> int:
    """Compute the suffix filter bound: on each side of a pivot, the overlap is at most the smaller part's size."""
    if not depth or not len(one):
        return min(len(one), len(other))
    split = len(one) // 2
    other_split = other.searchsorted(one[split])
    return _overlap_upper_bound(
        one[:split], other[:other_split], depth - 1
    ) + _overlap_upper_bound(one[split:], other[other_split:], depth - 1)


def _intersection_size(one: np.ndarray, other: np.ndarray) -> int:
    return len(np.intersect1d(one, other, assume_unique=True))
