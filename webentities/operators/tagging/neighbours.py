"""Lead and lag columns for DataFrames with one row per token, ordered by ``tok_no``."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, floor, lead

from webentities.operators.balance import repartition_by_keys

SENTENCE_KEYS = ("doc_id", "sent_no")

Shifts = Mapping[str, tuple[str, int]]
"""Maps each output column to its source column and token offset (positive for lead, negative for lag)."""


def with_neighbours(
    words: DataFrame, shifts: Shifts, block_size: int = 1 << 16
) -> DataFrame:
    """Add the shifted columns, which are null beyond sentence boundaries.

    Sentences longer than ``block_size`` tokens are split into blocks across tasks. Only tokens
    near block boundaries are shuffled again to get their neighbours from adjacent blocks.
    """
    if words.filter(~col("tok_no").between(0, block_size - 1)).isEmpty():
        return shift_within_groups(
            repartition_by_keys(words, *SENTENCE_KEYS), shifts, SENTENCE_KEYS
        )

    max_offset = max(abs(offset) for _, offset in shifts.values())
    block_keys = (*SENTENCE_KEYS, "block")

    def near_boundary(distance: int) -> Column:
        return (
            _shifted("tok_no", -distance, block_keys).isNull()
            | _shifted("tok_no", distance, block_keys).isNull()
        )

    blocks = shift_within_groups(
        words.withColumn("block", floor(col("tok_no") / block_size)), shifts, block_keys
    )
    flagged = blocks.withColumns(
        {
            "is_cut_off": near_boundary(max_offset),
            "is_needed": near_boundary(2 * max_offset),
        }
    )
    boundary_rows = shift_within_groups(
        flagged.filter("is_needed"), shifts, SENTENCE_KEYS
    ).filter("is_cut_off")
    return (
        flagged.filter("NOT is_cut_off")
        .unionByName(boundary_rows)
        .select(*words.columns, *shifts)
    )


def shift_within_groups(
    words: DataFrame, shifts: Shifts, group_by: Sequence[str]
) -> DataFrame:
    """Add the shifted columns using a single window. Each group must fit in one task."""
    return words.withColumns(
        {
            name: _shifted(source, offset, group_by)
            for name, (source, offset) in shifts.items()
        }
    )


def _shifted(source: str, offset: int, group_by: Sequence[str]) -> Column:
    return (
        lead(source, offset).over(Window.partitionBy(*group_by).orderBy("tok_no"))
        if offset
        else col(source)
    )
