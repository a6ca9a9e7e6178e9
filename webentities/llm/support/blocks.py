"""Partition a corpus into blocks of a few megabytes, for operators that make several passes over every word.

Between passes, these operators need to know which of a block's n-grams occur elsewhere. One row per
n-gram would be many times larger than the texts, so blocks exchange n-grams as packed arrays. All
passes in a query reuse the same shuffle of the texts.
"""

import math
from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from webentities.llm.support.arrays import run_starts
from webentities.llm.support.frames import use_small_batches
from webentities.operators.balance import (
    join_lookup,
    get_shuffle_partitions,
    repartition_by_keys,
)
from webentities.sources.workspace import materialise

BLOCK_BYTES = 3 << 20

# Each block sends a message directly to each bucket as long as a message covers this much text (up to about 150 GB
# in total). Larger corpora use relays, which maintain that message size up to petabytes. The counts are identical.
_TEXT_BYTES_PER_MESSAGE = 64

_MESSAGE_SCHEMA = "block int, bucket int, cells array<int>, counts array<int>"

# A message for a range of buckets also carries ``steps``: the offset of each cell's bucket from the first one.
_WIDE_MESSAGE_SCHEMA = f"{_MESSAGE_SCHEMA}, steps array<int>"
_RELAY_KEYS = ("team", "stretch")
_MAX_COUNT = 2**31 - 1


class DocumentBlocks:
    """Documents hash-partitioned into blocks by unique ``doc_id``. The block count scales with total text size.

    ``copies`` maps each exact duplicate to its ``original_id``, the smallest id with the same text.
    """

    def __init__(self, documents: DataFrame, block_bytes: int = BLOCK_BYTES):
        use_small_batches(documents.sparkSession)
        digest = unhex(sha2("text", 256)).alias("digest")
        size = octet_length("text").alias("size")
        digests = materialise(documents.select("doc_id", digest, size), "digests")
        groups = digests.groupBy("digest").agg(
            F.min("doc_id").alias("original_id"), count("*").alias("n")
        )
        members = join_lookup(digests, groups.filter(col("n") > 1), ["digest"])
        duplicates = members.filter(col("doc_id") != col("original_id")).select(
            "doc_id", "original_id"
        )
        self.copies = materialise(duplicates, "copies")

        # Add a fixed per-row overhead, since even a document without text uses memory.
        n_bytes = (
            digests.agg(F.sum(coalesce("size", lit(0)).cast("bigint") + 64)).first()[0]
            or 0
        )
        self.count = max(get_shuffle_partitions(documents), -(-n_bytes // block_bytes))
        self.relay_span = (
            1
            if block_bytes >= _TEXT_BYTES_PER_MESSAGE * self.count
            else math.isqrt(self.count)
        )
        self._documents = repartition_by_keys(self.addressed(documents), "block")

    def addressed(self, df: DataFrame) -> DataFrame:
        """Add a ``block`` column derived from the hash of ``doc_id``."""
        return df.withColumn(
            "block", pmod(xxhash64("doc_id"), lit(self.count)).cast("int")
        )

    def apply(
        self, func: Callable[..., pa.Table], schema: str, *side_inputs: DataFrame
    ) -> DataFrame:
        """Call ``func`` with each block and the rows of each side input that have the same ``block``.

        The block is passed as a record batch sorted by ``doc_id``, with an extra ``is_copy`` column.
        """
        tagged_dfs = [
            side_input.select(
                "block",
                struct(*side_input.drop("block").columns).alias(f"note_{index}"),
            )
            for index, side_input in enumerate(
                [self.addressed(self.copies.select("doc_id")), *side_inputs]
            )
        ]
        side_df = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
        )
        # Aggregate to one row per block: Spark's Arrow writer takes quadratic time on consecutive rows with null lists.
        agg_exprs = (
            collect_list(name).alias(name) for name in side_df.drop("block").columns
        )
        side_df = repartition_by_keys(side_df, "block").groupBy("block").agg(*agg_exprs)

        def process_block(documents: pa.Table, side_table: pa.Table) -> pa.Table:
            columns = (
                column.combine_chunks().flatten()
                for column in side_table.drop_columns("block").columns
            )
            duplicates, *side_batches = map(pa.RecordBatch.from_struct_array, columns)
            documents = documents.append_column(
                "is_copy", pc.is_in(documents["doc_id"], duplicates["doc_id"])
            )
            (block,) = documents.sort_by("doc_id").combine_chunks().to_batches()
            return func(block, *side_batches)

        return (
            self._documents.groupBy("block")
            .cogroup(side_df.groupBy("block"))
            .applyInArrow(process_block, schema)
        )

    def repeated_keys(self, key_fn: Callable[[pa.Array], np.ndarray]) -> DataFrame:
        """Count 64-bit keys across all texts, excluding exact duplicates, and return each block's repeated keys.

        The result is a side input for :meth:`apply`; read it with :func:`estimate_key_counts`. Each key is
        counted in one of a bucket's 2^32 cells. There are as many buckets as blocks, so at any scale a
        bucket is as small as a block, and about one key in 10,000 is overcounted due to a hash collision.
        Counts are pre-aggregated, so a block sends each cell only once, even for hot keys.
        """
        n_buckets, span = self.count, self.relay_span

        def count_in_block(block: pa.RecordBatch) -> pa.Table:
            cells, counts = np.unique(
                _cells(key_fn(originals(block)["text"]), n_buckets), return_counts=True
            )
            return _pack_messages(
                np.full(len(cells), block["block"][0].as_py()), cells, counts, span
            )

        if span == 1:
            repeated_counts = _aggregate_messages(
                self.apply(count_in_block, _MESSAGE_SCHEMA)
            )
        else:
            repeated_counts = _aggregate_messages_via_relays(
                self.apply(count_in_block, _WIDE_MESSAGE_SCHEMA), span
            )
        return repeated_counts.withColumn("n_buckets", lit(n_buckets))


def originals(block: pa.RecordBatch) -> pa.RecordBatch:
    """Filter out the documents in a block that are flagged as exact duplicates."""
    return block.filter(pc.invert(block["is_copy"]))


def estimate_key_counts(
    repeated_counts: pa.RecordBatch, keys: np.ndarray
) -> np.ndarray:
    """Estimate corpus-wide counts for a block's ``keys``. Estimates never undercount and agree across blocks."""
    if not repeated_counts.num_rows:
        return np.ones(len(keys), np.int32)
    return _lookup_cell_counts(
        repeated_counts, _cells(keys, repeated_counts["n_buckets"][0].as_py())
    )


def _cells(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Encode each key's bucket in the upper 32 bits and its cell within the bucket in the lower 32."""
    return (keys >> 32) * n_buckets >> 32 << 32 | keys & 0xFFFFFFFF


def _aggregate_messages(messages: DataFrame) -> DataFrame:
    """Sum counts per cell and return each sender's repeated cells with their totals."""

    def sum_in_bucket(received: pa.Table) -> pa.Table:
        block_ids, (cells, counts) = _repeat_per_cell(
            received, "block"
        ), _unpack_messages(received)
        cell_indices = pc.dictionary_encode(cells).indices.to_numpy()
        totals = np.bincount(cell_indices, counts)[cell_indices]
        return _pack_messages(
            *(column[totals > 1] for column in (block_ids, cells, totals))
        )

    return (
        repartition_by_keys(messages, "bucket")
        .groupBy("bucket")
        .applyInArrow(sum_in_bucket, _MESSAGE_SCHEMA)
    )


def _aggregate_messages_via_relays(messages: DataFrame, span: int) -> DataFrame:
    """Run :func:`_aggregate_messages` in two stages, for messages that each cover a range of ``span`` buckets.

    Each relay handles one bucket range for a group of ``span`` blocks, so it is also as small as a block. It
    pre-aggregates the group's counts, sends them to the buckets, and forwards the totals back to the blocks.
    """

    def pre_aggregate(received: pa.Table) -> pa.Table:
        cells, counts = _unpack_messages(received)
        unique, inverse = np.unique(cells, return_inverse=True)
        return _pack_messages(
            np.full(len(unique), received["team"][0].as_py()),
            unique,
            np.bincount(inverse, counts),
        )

    def forward_totals(received: pa.Table, cell_totals: pa.Table) -> pa.Table:
        block_ids, (cells, _) = _repeat_per_cell(received, "block"), _unpack_messages(
            received
        )
        totals = _lookup_cell_counts(cell_totals, cells)
        return _pack_messages(
            *(column[totals > 1] for column in (block_ids, cells, totals)), span
        )

    def group_by_relay(df: DataFrame, block_group: Column) -> GroupedData:
        relay_keys = {
            "team": block_group.cast("int"),
            "stretch": (col("bucket") / span).cast("int"),
        }
        return repartition_by_keys(df.withColumns(relay_keys), *_RELAY_KEYS).groupBy(
            *_RELAY_KEYS
        )

    relays = group_by_relay(messages, col("block") / span)
    responses = group_by_relay(
        _aggregate_messages(relays.applyInArrow(pre_aggregate, _MESSAGE_SCHEMA)),
        col("block"),
    )
    return relays.cogroup(responses).applyInArrow(forward_totals, _WIDE_MESSAGE_SCHEMA)


def _lookup_cell_counts(
    messages: pa.Table | pa.RecordBatch, cells: np.ndarray
) -> np.ndarray:
    """Look up each cell's count in ``messages``, defaulting to 1."""
    known_cells, counts = _unpack_messages(messages)
    return (
        pc.take(counts, pc.index_in(cells, pa.array(known_cells)))
        .fill_null(1)
        .to_numpy()
    )


def _pack_messages(
    block_ids: np.ndarray, cells: np.ndarray, counts: np.ndarray, span: int = 1
) -> pa.Table:
    """Pack consecutive cells with the same block and range of ``span`` buckets into one row."""
    buckets = (cells >> 32).astype(np.int32)
    base_buckets = buckets // span * span
    starts = np.flatnonzero(run_starts(block_ids, base_buckets))
    offsets = np.append(starts, len(cells))
    payload = {"cells": cells, "counts": np.minimum(counts, _MAX_COUNT)}
    if span > 1:
        payload["steps"] = buckets - base_buckets
    packed = {
        name: pa.ListArray.from_arrays(offsets, values.astype(np.int32))
        for name, values in payload.items()
    }
    return pa.table(
        {
            "block": block_ids[starts].astype(np.int32),
            "bucket": base_buckets[starts],
            **packed,
        }
    )


def _unpack_messages(
    messages: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten messages into cells, with the bucket in the upper 32 bits, and their counts."""
    cells, counts = (
        pc.list_flatten(messages[name]).to_numpy() for name in ("cells", "counts")
    )
    buckets = _repeat_per_cell(messages, "bucket")
    if "steps" in messages.column_names:
        buckets += pc.list_flatten(messages["steps"]).to_numpy()
    return buckets.astype(np.uint64) << 32 | cells.view(np.uint32), counts


def _repeat_per_cell(messages: pa.Table | pa.RecordBatch, column: str) -> np.ndarray:
    return np.repeat(
        messages[column].to_numpy(), pc.list_value_length(messages["cells"]).to_numpy()
    )
