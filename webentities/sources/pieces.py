"""Input splits ("pieces") of archive files: the units of work that tasks read.

A split is a row of ``file_path``, ``start``, ``size_bytes`` and ``first_record_no``. Most cover a
whole file. A large file is split at candidate record boundaries, and all its splits are validated in
parallel. A split that parses cleanly to its end proves that the next starts at a real boundary. The
first invalid split is extended to the end of the file, so the records and their numbers exactly
match those of a sequential read.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from webentities.sources.task_folder import OpenFolder, TaskFolder
from webentities.sources.warc import Cursor, CorruptArchiveError, next_record_start
from webentities.sources.workspace import materialise

_BATCH_BYTES = 16 << 20
_BATCH_ROWS = 10_000

_CANDIDATE_SPLITS_SCHEMA = pa.schema(
    [
        ("file_path", pa.string()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("n_records", pa.int64()),
        ("is_sound", pa.bool_()),
    ]
)


class Pieces(NamedTuple):
    """Input splits of the files in a folder, and the number of tasks to distribute them across."""

    folder: TaskFolder
    rows: DataFrame
    n_tasks: int

    @classmethod
    def whole(cls, folder: TaskFolder, files: DataFrame, n_tasks: int) -> "Pieces":
        """Create one split per file in a listing."""
        splits = files.selectExpr(
            "file_path", "0L AS start", "size_bytes", "0L AS first_record_no"
        )
        return cls(folder, splits, n_tasks)

    def cut(self, split_bytes: int) -> "Pieces":
        """Divide whole files into splits of about ``split_bytes``, with one task per split.

        A file compressed as a single gzip member is not splittable and stays whole.
        """
        starts = explode(sequence(lit(0), col("size_bytes") - 1, lit(split_bytes)))
        ranges = self.rows.select(
            "file_path", starts.alias("start"), lit(split_bytes).alias("size_bytes")
        )
        (total_bytes,) = self.rows.agg(F.sum("size_bytes")).first()
        n_tasks = math.ceil(total_bytes / split_bytes)
        candidates = Pieces(self.folder, ranges, n_tasks).flat_map(
            _probe_byte_range, _CANDIDATE_SPLITS_SCHEMA
        )

        preceding = (
            Window.partitionBy("file_path")
            .orderBy("start")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        splits = candidates.select(
            "file_path",
            "start",
            (col("end") - col("start")).alias("size_bytes"),
            coalesce(F.sum("n_records").over(preceding), lit(0)).alias(
                "first_record_no"
            ),
            coalesce(bool_and("is_sound").over(preceding), lit(True)).alias(
                "is_reached"
            ),
        )
        return Pieces(
            self.folder,
            materialise(splits.where("is_reached").drop("is_reached"), "pieces"),
            n_tasks,
        )

    def flat_map(
        self,
        read_split: Callable[[OpenFolder, dict], Iterable[dict]],
        schema: pa.Schema,
    ) -> DataFrame:
        """Apply ``read_split(folder, piece)`` to each split, streaming the resulting rows in small batches."""
        folder = self.folder

        def read_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            open_folder = folder.connect()
            splits = (split for batch in batches for split in batch.to_pylist())
            return to_arrow_batches(
                (row for split in splits for row in read_split(open_folder, split)),
                schema,
            )

        # Range partitioning gives each task the same number of splits, and the hash mixes large and small ones.
        partitioned = self.rows.repartitionByRange(
            max(1, self.n_tasks), xxhash64("file_path", "start")
        )
        return partitioned.mapInArrow(read_partition, from_arrow_schema(schema))


@contextmanager
def open_piece(folder: OpenFolder, piece: dict) -> Iterator[Cursor]:
    """Open a cursor at the start of a split. For use inside a task."""
    with folder.open(piece["file_path"]) as file:
        yield Cursor(file, piece["start"], piece["start"] + piece["size_bytes"])


def to_arrow_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow batches, flushing when the row count or total body size reaches its limit."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row.get("body") or b"")
        if buffered_bytes >= _BATCH_BYTES or len(buffer) >= _BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def _probe_byte_range(folder: OpenFolder, byte_range: dict) -> Iterator[dict]:
    """Yield the candidate split that starts within a byte range, if any, and whether it parses cleanly."""
    range_start = byte_range["start"]
    range_end = byte_range["start"] + byte_range["size_bytes"]
    with folder.open(byte_range["file_path"]) as file:
        file_end = file.size()
        start = next_record_start(file, range_start, range_end) if range_start else 0
        if start is None:
            return
        end = next_record_start(file, range_end, file_end) or file_end
        n_records = (
            _count_records_if_valid(file, start, end) if end < file_end else None
        )
    is_valid = n_records is not None
    bounds = {"start": start, "end": end if is_valid else file_end}
    yield {
        "file_path": byte_range["file_path"],
        **bounds,
        "n_records": n_records,
        "is_sound": is_valid,
    }


def _count_records_if_valid(file: pa.NativeFile, start: int, end: int) -> int | None:
    try:
        return sum(1 for _ in Cursor(file, start, end).records())
    except CorruptArchiveError:
        return None
