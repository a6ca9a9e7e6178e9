"""Substring deduplication using difference-cover anchors.

A difference cover modulo v is a set of residues whose pairwise differences produce every residue. For
any two positions, there is therefore a common shift smaller than v that moves both into the cover.
If two windows of w words are equal, so are the anchors of w - v + 1 words at the shifted positions.
Only anchors at cover positions are hashed and counted: 4 of every 13 positions by default.

Duplicate anchors are expanded to their enclosing windows, and an aggregation finds the first
occurrence of each window. Occurrences are never compared pairwise, so a passage that appears in a
third of all documents costs no more than any other text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by

from webentities.llm.support.arrays import (
    to_binary_array,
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
from webentities.llm.support.frames import (
    deduplicate_by_key,
    unique_column_name,
    with_struct_fields,
)
from webentities.llm.support.words import RollingHasher, WordBatch

_WINDOWS_SCHEMA = "high bigint, low int, doc_id bigint, start int"
_DEDUP_RESULT_SCHEMA = "struct<text: string, n_words: bigint, n_removed: bigint, removed: array<struct<start: bigint, end: bigint>>>"


@dataclass(frozen=True)
class AnchorScheme:
    """The ``window`` length in words, and the difference ``cover`` modulo ``period`` that selects anchor positions."""

    window: int = 20
    period: int = 13
    cover: tuple[int, ...] = (0, 1, 3, 9)

    def __post_init__(self):
        if not 1 <= self.period <= self.window:
            raise ValueError("The period must lie between 1 and the window's length.")
        if (
            len({(a - b) % self.period for a in self.cover for b in self.cover})
            < self.period
        ):
            raise ValueError(
                f"{self.cover} is no difference cover modulo {self.period}."
            )

    @property
    def anchor(self) -> int:
        """The anchor length in words."""
        return self.window - self.period + 1


def remove_repeats(
    documents: DataFrame,
    anchoring: AnchorScheme = AnchorScheme(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove from each ``text`` all words covered by a window that duplicates an earlier window.

    Windows are ordered by ``doc_id``, then by start position. They are evaluated on the input text and
    compared by 96-bit fingerprints. Each word is removed with its trailing whitespace; all other bytes
    are preserved. Adds ``n_words`` (the count before removal), ``n_removed`` and ``removed`` (the
    half-open ranges of removed word indices).

    Null texts and texts shorter than a window are unchanged. Long texts are never truncated. Rows with
    a null id are dropped, and for duplicate ids the row whose text sorts first is kept. Other columns
    pass through unless their names collide with the new ones.
    """
    documents = deduplicate_by_key(documents, "doc_id", "text").withColumn(
        "doc_id", col("doc_id").cast("bigint")
    )
    names = documents.columns
    aliased_df = documents.toDF(
        *(
            name if name in ("doc_id", "text") else f"other_{n}"
            for n, name in enumerate(names)
        )
    )
    blocks = DocumentBlocks(aliased_df, block_bytes)
    aliases = aliased_df.columns

    def find_candidate_windows(
        block: pa.RecordBatch, anchor_counts: pa.RecordBatch
    ) -> pa.Table:
        block = originals(block)
        return _AnchoredTexts(block["text"], anchoring).earliest_windows(
            anchor_counts, block["doc_id"].to_numpy()
        )

    def dedup_block(
        block: pa.RecordBatch,
        anchor_counts: pa.RecordBatch,
        first_windows: pa.RecordBatch,
    ) -> pa.Table:
        texts = _AnchoredTexts(block["text"], anchoring)
        in_duplicate_doc = np.repeat(
            block["is_copy"].to_numpy(zero_copy_only=False), texts.words.counts
        )
        is_duplicate = texts.extended(anchor_counts) | (
            in_duplicate_doc & (texts.room >= anchoring.window)
        )
        row_indices = np.searchsorted(
            block["doc_id"].to_numpy(), first_windows["doc_id"].to_numpy()
        )
        is_duplicate[
            texts.words.firsts[row_indices] + first_windows["start"].to_numpy()
        ] = False
        result = texts.without(
            _dilate_mask(is_duplicate, anchoring.window), block["text"].is_null()
        )
        columns = {name: block[name] for name in aliases} | {
            "text": pa.nulls(len(block), pa.string()),
            "cut": result,
        }
        return pa.table(columns)

    shared_anchors = blocks.repeated_keys(
        lambda texts: _AnchoredTexts(texts, anchoring).anchor_hashes
    )
    first_occurrences = (
        blocks.apply(find_candidate_windows, _WINDOWS_SCHEMA, shared_anchors)
        .groupBy("high", "low")
        .agg(F.min("doc_id").alias("doc_id"), min_by("start", "doc_id").alias("start"))
        .select("doc_id", "start")
    )
    schema = f"{aliased_df.schema.toNullable().toDDL()}, cut {_DEDUP_RESULT_SCHEMA}"
    result_col = unique_column_name(documents, "cut")
    df = blocks.apply(
        dedup_block, schema, shared_anchors, blocks.addressed(first_occurrences)
    ).toDF(*names, result_col)
    return with_struct_fields(df, col(result_col)).drop(result_col)


class _AnchoredTexts:
    """A block's tokenised texts, with their anchor positions and hashes."""

    def __init__(self, texts: pa.Array, anchoring: AnchorScheme):
        self.anchoring = anchoring
        self.words = WordBatch(texts)
        self.rows, self.places = ragged_indices(self.words.counts)
        self.room = self.words.counts[self.rows] - self.places
        in_cover = np.isin(
            np.arange(anchoring.period), np.mod(anchoring.cover, anchoring.period)
        )
        self.anchors = np.flatnonzero(
            in_cover[self.places % anchoring.period] & (self.room >= anchoring.anchor)
        )
        self.word_hashes = self.words.hashes()
        self.hasher = RollingHasher(self.word_hashes)
        self.anchor_hashes = self.hasher.hash(self.anchors, anchoring.anchor)

    def extended(self, anchor_counts: pa.RecordBatch) -> np.ndarray:
        """Return a mask of the words that start a candidate window, i.e. one containing a duplicate anchor."""
        at_anchor = np.zeros(len(self.words), bool)
        at_anchor[self.anchors] = (
            estimate_key_counts(anchor_counts, self.anchor_hashes) > 1
        )
        return _dilate_mask(at_anchor[::-1], self.anchoring.period)[::-1] & (
            self.room >= self.anchoring.window
        )

    def earliest_windows(
        self, anchor_counts: pa.RecordBatch, doc_ids: np.ndarray
    ) -> pa.Table:
        """Return each candidate window's fingerprint and its first occurrence in these texts."""
        starts = np.flatnonzero(self.extended(anchor_counts))
        length = self.anchoring.window
        high = self.hasher.hash(starts, length).view(np.int64)
        low = (
            RollingHasher(self.word_hashes, seed=1)
            .hash(starts, length)
            .astype(np.int32)
        )
        order = np.lexsort((low, high))
        first_indices = np.sort(order[run_starts(high[order], low[order])])
        starts = starts[first_indices]
        return pa.table(
            {
                "high": high[first_indices],
                "low": low[first_indices],
                "doc_id": doc_ids[self.rows[starts]],
                "start": self.places[starts].astype(np.int32),
            }
        )

    def without(self, is_removed: np.ndarray, is_null: pa.Array) -> pa.StructArray:
        """Remove the masked words and return each text with its word counts and removed ranges."""
        words, n_texts = self.words, len(is_null)
        runs = np.flatnonzero(run_starts(self.rows, is_removed))
        starts = runs[is_removed[runs]]
        ends = np.append(runs, len(words))[1:][is_removed[runs]]
        row_indices = self.rows[starts]

        from_bytes = words.starts[starts]
        to_bytes = np.minimum(
            np.append(words.starts, len(words.data))[ends],
            words.borders[row_indices + 1],
        )
        bounds = np.column_stack([from_bytes, to_bytes]).ravel()
        keep_mask = np.repeat(
            np.arange(len(bounds) + 1) % 2 == 0,
            np.diff(bounds, prepend=0, append=len(words.data)),
        )
        new_offsets = words.borders - offsets(
            np.bincount(row_indices, to_bytes - from_bytes, n_texts).astype(np.int64)
        )
        deduped_texts = to_binary_array(words.data[keep_mask], new_offsets).cast(
            pa.string()
        )

        ranges = [self.places[starts], self.places[starts] + ends - starts]
        fields = {
            "text": pc.if_else(is_null, None, deduped_texts),
            "n_words": words.counts,
            "n_removed": np.bincount(self.rows[is_removed], minlength=n_texts),
            "removed": to_list_array(
                pa.StructArray.from_arrays(ranges, ["start", "end"]),
                row_indices,
                n_texts,
            ),
        }
        return pa.StructArray.from_arrays(fields.values(), fields.keys())


def _dilate_mask(mask: np.ndarray, length: int) -> np.ndarray:
    """Extend each true value forward to cover ``length`` positions, including its own."""
    prefix_sums = np.cumsum(mask)
    return (
        prefix_sums
        > np.concatenate([np.zeros(length, np.int64), prefix_sums])[: len(prefix_sums)]
    )
