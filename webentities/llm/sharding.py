"""Range-partition a table into shards of roughly equal byte size, using sampled splitters.

Keys are sampled in proportion to record size, and the sample quantiles split the key space into many
more ranges than shards. Exact range sizes are then computed, and oversized ranges are resampled and
split again. Each shard consists of consecutive whole ranges. Row numbers are assigned per range, so no
task has to hold an entire shard or all records of a hot key.
"""

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    greatest,
    lit,
    row_number,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from webentities.llm.support.arrays import offsets, run_starts
from webentities.llm.support.frames import unique_column_name
from webentities.sources.workspace import materialise, temporary_tables

_RANGES_PER_SHARD = 128
_RANGE_BYTES = 128 << 20

# Together these limit the sample size (about a million keys) and the number of splitters sent to tasks.
_MAX_RANGES = 1 << 16
_SAMPLES_PER_RANGE = 16

_INT64_MIN = np.iinfo(np.int64).min


def assign_shards(
    df: DataFrame, n_shards: int, key: Column, tiebreak: Column, size: Column
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its contiguous zero-based index in the shard, ordered by ``key``.

    ``key``, ``tiebreak`` and ``size`` are integers; nulls become 0 and sizes are clamped to at least 1.
    Shard sizes deviate from the mean by at most the largest row plus two ranges, which are at most 1/128
    of a shard for up to 512 shards. Rows with the same key stay together unless their total size exceeds
    both a range and the largest row, in which case they are split by ``tiebreak``. Rows that tie on both
    get adjacent slots in arbitrary order. Small inputs may leave some shards empty. Other columns pass
    through unless their names collide with the new ones.
    """
    if not 1 <= n_shards <= _MAX_RANGES:
        raise ValueError(f"The number of shards must be 1 to {_MAX_RANGES}.")
    key, tiebreak = (
        coalesce(column.cast("bigint"), lit(0)) for column in (key, tiebreak)
    )
    size = greatest(size.cast("bigint"), lit(1))
    key_stats = df.groupBy(key.alias("key"), tiebreak.alias("tiebreak")).agg(
        F.sum(size).alias("size"),
        F.max(size).alias("largest"),
        F.count("*").alias("n_rows"),
    )
    with temporary_tables(df.sparkSession):
        ranges = _fit_ranges(materialise(key_stats, "shard-keys"), n_shards)

    range_col = unique_column_name(df, "range")
    df = df.withColumn(range_col, ranges.locate(key, tiebreak, n_shards))
    range_window = Window.partitionBy(col(range_col).range).orderBy(key, tiebreak)
    slot = col(range_col).first_slot + row_number().over(range_window) - 1
    return df.withColumns({"shard": col(range_col).shard, "slot": slot}).drop(range_col)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write each shard to a Parquet partition directory ``shard=<n>``, sorted by slot."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.parquet(path, partitionBy="shard")


@dataclass(frozen=True)
class _Ranges:
    """The n + 1 key ranges defined by n sorted splitters, with their exact sizes and row counts."""

    splitters: np.ndarray
    sizes: np.ndarray
    n_rows: np.ndarray

    def locate(self, key: Column, tiebreak: Column, n_shards: int) -> Column:
        """Return a row's ``range``, the ``shard`` containing the range's midpoint, and the range's ``first_slot``."""
        midpoints = offsets(self.sizes)[:-1] + self.sizes / 2
        shards = np.minimum(
            midpoints * n_shards // max(self.sizes.sum(), 1), n_shards - 1
        ).astype(np.int32)
        row_offsets = offsets(self.n_rows)[:-1]
        first_slots = row_offsets - row_offsets[np.searchsorted(shards, shards)]
        return _lookup_range(
            self.splitters, key, tiebreak, shard=shards, first_slot=first_slots
        )


def _fit_ranges(places: DataFrame, n_shards: int) -> _Ranges:
    """Start with a single range and split oversized ranges until none remain."""
    total_size, max_row_size = (
        value or 0 for value in places.agg(F.sum("size"), F.max("largest")).first()
    )
    target_size = max(
        total_size
        / min(
            max(n_shards * _RANGES_PER_SHARD, total_size // _RANGE_BYTES), _MAX_RANGES
        ),
        1,
    )
    split_threshold = max(target_size, max_row_size)

    splitters = _encode_sort_keys(*np.empty((2, 0), np.int64))
    for attempt in count():
        assigned_df = places.withColumn(
            "range", _lookup_range(splitters, col("key"), col("tiebreak")).range
        )
        range_stats = (
            assigned_df.groupBy("range")
            .agg(F.sum("size"), F.sum("n_rows"), F.count("*"))
            .toArrow()
        )
        sizes, n_rows, n_sort_keys = totals = np.zeros(
            (3, len(splitters) + 1), np.int64
        )
        totals[:, range_stats["range"].to_numpy()] = [
            column.to_numpy() for column in range_stats.columns[1:]
        ]

        oversized = (sizes > split_threshold + target_size) & (n_sort_keys > 1)
        if not oversized.any():
            return _Ranges(splitters, sizes, n_rows)
        to_split = places.where(
            _lookup_range(
                splitters, col("key"), col("tiebreak"), overfull=oversized
            ).overfull
        )
        splitters = np.union1d(
            splitters,
            _sample_splitters(to_split, target_size, split_threshold, attempt),
        )


def _sample_splitters(
    places: DataFrame, target_size: float, split_threshold: float, seed: int
) -> np.ndarray:
    """Return size-weighted sample quantiles ``target_size`` apart, splitting only keys above ``split_threshold``."""
    stride = target_size / _SAMPLES_PER_RANGE
    uniform = shiftrightunsigned(xxhash64(lit(seed), "key", "tiebreak"), 11) / 2.0**53
    sample = (
        places.where(uniform * stride < col("size"))
        .select("key", "tiebreak", "size")
        .toArrow()
    )
    sample = sample.sort_by([("key", "ascending"), ("tiebreak", "ascending")])
    keys, tiebreaks, sizes = (column.to_numpy() for column in sample.columns)

    weights = np.maximum(sizes, stride)
    key_indices = np.cumsum(run_starts(keys)) - 1
    is_hot_key = (np.bincount(key_indices, weights) > split_threshold)[key_indices]
    at_quantile = run_starts(np.cumsum(weights) // target_size)
    quantiles = _encode_sort_keys(keys, np.where(is_hot_key, tiebreaks, _INT64_MIN))[
        at_quantile
    ]

    # Rows with the same key and tiebreak can't be split, so an oversized group gets its own range.
    oversized = sizes > split_threshold
    successors = tiebreaks[oversized] + 1
    return np.concatenate(
        [
            quantiles,
            _encode_sort_keys(keys[oversized] + (successors == _INT64_MIN), successors),
        ]
    )


def _encode_sort_keys(keys: np.ndarray, tiebreaks: np.ndarray) -> np.ndarray:
    """Encode pairs of signed integers as order-preserving byte strings."""
    return (
        (np.column_stack([keys, tiebreaks]) ^ _INT64_MIN)
        .astype(">i8")
        .view("S16")
        .ravel()
    )


def _lookup_range(
    splitters: np.ndarray, key: Column, tiebreak: Column, **range_fields: np.ndarray
) -> Column:
    """Return a struct of each row's ``range`` and the matching ``range_fields``, which hold one value per range."""
    table = pa.record_batch(
        {"range": np.arange(len(splitters) + 1), **range_fields}
    ).to_struct_array()

    @arrow_udf(from_arrow_type(table.type))
    def lookup(keys: pa.Array, tiebreaks: pa.Array) -> pa.Array:
        return table.take(
            np.searchsorted(
                splitters,
                _encode_sort_keys(keys.to_numpy(), tiebreaks.to_numpy()),
                "right",
            )
        )

    return lookup(key, tiebreak)
