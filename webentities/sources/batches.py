"""Crash-safe Parquet tables that are written incrementally in batches.

Each batch is written to a new folder and becomes visible only once its commit marker exists. Nothing is
renamed or overwritten, so the commit protocol also works on object stores. Concurrent writers are not supported.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession

from webentities.sources.filesystem import (
    list_child_names,
    exists,
    hadoop_location,
    join,
    stored_bytes,
    write_text,
)

_COMMIT_MARKER = "_COMMITTED"
_SNAPSHOT = "snapshot"
_CHANGES = "changes"

# More deltas than this make a table slow to open, regardless of their size.
_MAX_CHANGES = 200


@dataclass(frozen=True)
class BatchLog:
    """A folder of named batches, each containing one or more Parquet datasets (parts) that commit atomically."""

    spark: SparkSession
    folder: str

    def __contains__(self, name: str) -> bool:
        return any(
            self._is_committed(path)
            for batch_name, path in self._attempts()
            if batch_name == name
        )

    def committed(self) -> list[str]:
        """Return the paths of all committed batches, oldest first."""
        return [
            join(self.folder, name)
            for name in list_child_names(
                self.spark, self.folder, holding=_COMMIT_MARKER
            )
        ]

    @contextmanager
    def append(self, name: str) -> Iterator[str]:
        """Yield an output folder for the batch's parts, and commit it if the block exits without an exception."""
        path = join(
            self.folder, f"{len(self._attempts()):09d}.{uuid.uuid4().hex}.{name}"
        )
        yield path
        write_text(self.spark, join(path, _COMMIT_MARKER))

    def read(self, part: str, schema: str) -> DataFrame:
        """Read the given part from all committed batches."""
        return self._read([join(path, part) for path in self.committed()], schema)

    def _read(self, paths: Sequence[str], schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths)

    def _attempts(self) -> list[tuple[str, str]]:
        names = list_child_names(self.spark, self.folder)
        return [(name.split(".", 2)[-1], join(self.folder, name)) for name in names]

    def _is_committed(self, path: str) -> bool:
        return exists(self.spark, join(path, _COMMIT_MARKER))


@dataclass(frozen=True)
class UpsertTable(BatchLog):
    """A merge-on-read table with one row per key, updated by batch upserts.

    ``merge`` holds one aggregate expression per non-key column, which combines existing and new values.
    Rewriting a large table for every small batch would be too expensive, so batches are stored
    as deltas and merged on read. Once their total size reaches that of the latest snapshot, the
    next upsert compacts them into a new snapshot. This keeps write amplification low.
    """

    schema: str
    keys: Sequence[str]
    merge: Sequence[Column]
    _written: list[str] = field(default_factory=list, init=False, compare=False)

    def upsert(self, name: str, df: DataFrame, **side_outputs: DataFrame) -> None:
        """Upsert ``df`` and write any side outputs in one commit. No-op if batch ``name`` is already committed."""
        if name in self:
            return
        current_paths = self._current_parts()
        sizes = [stored_bytes(self.spark, path) for path in current_paths]
        with self.append(name) as folder:
            if 0 < len(current_paths) <= _MAX_CHANGES and sum(sizes[1:]) < sizes[0]:
                path = join(folder, _CHANGES)
            else:
                path, df = join(folder, _SNAPSHOT), self._read(
                    current_paths, self.schema
                ).unionByName(df)
            self._merged(df).write.parquet(path)
            for part, side_df in side_outputs.items():
                side_df.write.parquet(join(folder, part))
        self._written.append(path)

    def rows(self) -> DataFrame:
        """Read the table as of its latest committed batch."""
        current_paths = self._current_parts()
        df = self._read(current_paths, self.schema)
        return self._merged(df) if len(current_paths) > 1 else df

    def unmerged_rows(self) -> DataFrame:
        """Read the table without the merge in :meth:`rows`. This avoids a shuffle but may return duplicate keys."""
        return self._read(self._current_parts(), self.schema)

    def remove_superseded(self) -> None:
        """Delete the snapshots and deltas that this instance wrote before its second most recent snapshot.

        That snapshot is retained for in-flight readers. Side outputs and data from earlier runs are also retained.
        """
        snapshot_indices = [
            i for i, path in enumerate(self._written) if path.endswith(_SNAPSHOT)
        ]
        for _ in range(snapshot_indices[-2] if len(snapshot_indices) > 1 else 0):
            filesystem, hadoop_path = hadoop_location(self.spark, self._written.pop(0))
            filesystem.delete(hadoop_path, True)

    def _merged(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.keys).agg(*self.merge)

    def _current_parts(self) -> list[str]:
        """Return the path of the latest snapshot, followed by the paths of the deltas committed since."""
        delta_paths = []
        for _, path in reversed(self._attempts()):
            if not self._is_committed(path):
                continue
            if exists(self.spark, join(path, _SNAPSHOT)):
                return [join(path, _SNAPSHOT), *delta_paths]
            delta_paths.append(join(path, _CHANGES))
        return delta_paths
