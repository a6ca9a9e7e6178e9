"""Global and per-group ranking without a single-partition window."""

import json
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
)

from webentities.sources.workspace import materialise

# monotonically_increasing_id stores the row number in this many low bits and the partition ID above them.
_ROW_BITS = 33


class NumberedRows(NamedTuple):
    """A consecutively numbered DataFrame and its row count."""

    rows: DataFrame
    size: int


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], id_col: str, start: int = 0
) -> NumberedRows:
    """Add consecutive bigint row numbers as ``id_col``, ordered by ``order_by`` and starting at ``start``.

    Rows are range-partitioned and numbered within each partition. Only the partition sizes are
    collected, to compute offsets. The partitions are materialised first so that the numbering
    is stable across consumers and after executor loss.
    """
    sorted_df = df.orderBy(*order_by).withColumn(id_col, monotonically_increasing_id())
    stored = materialise(sorted_df, id_col)
    partition_id = shiftright(id_col, _ROW_BITS).cast("int")
    offset, n_rows = _range_offsets(stored, partition_id, count("*"))
    return NumberedRows(
        stored.withColumn(
            id_col, start + offset + col(id_col).bitwiseAND(2**_ROW_BITS - 1)
        ),
        n_rows,
    )


def running_offsets(
    df: DataFrame, order_by: Sequence[str], size_col: str, offset_col: str
) -> DataFrame:
    """Add ``offset_col``, the cumulative sum of ``size_col`` ordered by ``order_by``, excluding the current row.

    As in :func:`number_rows`, sums are computed per materialised partition and only partition totals are collected.
    """
    stored = materialise(
        df.orderBy(*order_by).withColumn(offset_col, spark_partition_id()), offset_col
    )
    offset, _ = _range_offsets(stored, col(offset_col), F.sum(size_col))
    window = (
        Window.partitionBy(offset_col)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return stored.withColumn(
        offset_col, offset + F.sum(size_col).over(window) - col(size_col)
    )


def top_k_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based rank in ``place``.

    Spark pushes the filter down as a group limit before the shuffle, so each task shuffles at
    most ``k`` rows per group, regardless of group size.
    """
    rank = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= k)


def _range_offsets(
    df: DataFrame, partition_id: Column, agg_expr: Column
) -> tuple[Column, int]:
    """Return a column summing ``agg_expr`` over all preceding partitions, and the grand total."""
    totals = dict(df.groupBy(partition_id).agg(agg_expr).collect())
    offsets = list(
        accumulate(
            (totals.get(i, 0) for i in range(max(totals, default=0) + 1)), initial=0
        )
    )
    return (
        get(from_json(lit(json.dumps(offsets)), "array<bigint>"), partition_id),
        offsets[-1],
    )
