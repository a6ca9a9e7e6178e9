"""Read a crawl folder into DataFrames of file metadata, WARC records and integrity check results.

Each file is a row, so inputs can be selected with ordinary DataFrame operations: a filename filter, an
anti-join against processed files, or a streaming micro-batch. Tasks then stream the selected files.
"""

import hashlib
import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, sha2, substring_index, when

from webentities.sources.filesystem import exists
from webentities.sources.pieces import Pieces, open_piece
from webentities.sources.task_folder import OpenFolder, TaskFolder
from webentities.sources.warc import CorruptArchiveError, Record

INPUT_PREFIX = "CC"
FILES_SCHEMA = "file_path string, size_bytes bigint, modified_at timestamp"

# Suffix that Hadoop appends to a file while it is being uploaded.
UPLOAD_SUFFIX = "._COPYING_"

# Small files are packed into tasks of TASK_BYTES. Large files are divided into splits within the bounds below.
TASK_BYTES = 128 << 20
_MIN_SPLIT_BYTES = 1 << 20
_MAX_SPLIT_BYTES = 1 << 30

_HEADERS_TYPE = pa.list_(pa.struct([("name", pa.string()), ("value", pa.string())]))
RECORDS_SCHEMA = pa.schema(
    [
        ("file_path", pa.string()),
        ("record_no", pa.int64()),
        ("record_type", pa.string()),
        ("target_uri", pa.string()),
        ("warc_date", pa.string()),
        ("headers", _HEADERS_TYPE),
        ("body", pa.binary()),
        ("body_bytes", pa.int64()),
        ("outsize_sha256", pa.string()),
    ]
)
_AUDIT_SCHEMA = pa.schema(
    [
        ("file_path", pa.string()),
        ("n_records", pa.int64()),
        ("n_responses", pa.int64()),
        ("n_outsize", pa.int64()),
        ("damage", pa.string()),
    ]
)


def list_files(spark: SparkSession, folder: str, recursive: bool = False) -> DataFrame:
    """List the files in a folder with their relative ``file_path``, ``size_bytes`` and ``modified_at``.

    Spark's file sources skip empty files and certain filenames, which an audit must include. As with
    those sources, the listing is a snapshot, so late-arriving files don't affect a running job.
    """
    return spark.createDataFrame(
        TaskFolder.of(spark, folder).connect().listing(recursive)
    )


def with_arrival_times(files: DataFrame, folder: str) -> DataFrame:
    """Return the listing with the original ``modified_at`` restored for files written by :func:`unpack_files`.

    Storage only records the write time, so the original timestamps are kept in a manifest next to the folder.
    """
    spark = files.sparkSession
    if not exists(spark, _manifest_path(folder)):
        return files
    manifest = spark.read.schema("file_path string, shipped_at timestamp").parquet(
        _manifest_path(folder)
    )
    joined = files.join(
        manifest.groupBy("file_path").agg(F.max("shipped_at").alias("shipped")),
        "file_path",
        "left",
    )
    return joined.withColumn("modified_at", coalesce("shipped", "modified_at")).drop(
        "shipped"
    )


def is_input(prefix: str = INPUT_PREFIX, recursive: bool = False) -> Column:
    """Return a predicate that matches input files by name prefix, excluding subfolders unless ``recursive``.

    In-progress uploads are excluded, as their records would be counted again after the final rename.
    """
    name = substring_index("file_path", "/", -1)
    name_matches = name.startswith(prefix) & ~name.endswith(UPLOAD_SUFFIX)
    return name_matches if recursive else name_matches & ~col("file_path").contains("/")


@dataclass(frozen=True)
class Archives:
    """A set of files from one crawl folder, with the size statistics needed to distribute them across tasks.

    ``digest`` is a hash of the file paths that identifies the set.
    """

    folder: TaskFolder
    files: DataFrame
    n_files: int
    total_bytes: int
    largest_bytes: int
    digest: int

    @classmethod
    def of(cls, folder: str, files: DataFrame) -> "Archives":
        """Create an instance from rows of a folder's file listing."""
        stats = files.selectExpr(
            "count(*)",
            "sum(size_bytes)",
            "max(size_bytes)",
            "bit_xor(xxhash64(file_path))",
        )
        return cls(
            TaskFolder.of(files.sparkSession, folder),
            files,
            *(stat or 0 for stat in stats.first()),
        )

    @classmethod
    def find(
        cls,
        spark: SparkSession,
        folder: str,
        prefix: str = INPUT_PREFIX,
        recursive: bool = False,
    ) -> "Archives":
        """Discover all input files in a folder."""
        listing = list_files(spark, folder, recursive)
        return cls.of(folder, listing.filter(is_input(prefix, recursive)))

    def first(self, n_files: int) -> "Archives":
        """Return the first ``n_files`` files, ordered by path."""
        if self.n_files <= n_files:
            return self
        return Archives.of(
            self.folder.url, self.files.orderBy("file_path").limit(n_files)
        )

    def records(
        self, record_type: str | None = None, with_headers: bool = True
    ) -> DataFrame:
        """Return one row per WARC record, stopping at the first corrupt record in each file.

        Columns: ``file_path``, ``record_no``, ``record_type``, ``target_uri``, ``warc_date``,
        ``headers``, ``body`` and ``body_bytes``. A body of about 2 GiB or more exceeds the column size limit,
        so it is null and ``outsize_sha256`` holds its digest. Filtering on ``record_type`` and pruning of
        ``headers`` are pushed down to the reader.

        Records are not shuffled unless an oversized file is unsplittable. In that case they are
        repartitioned, so that downstream processing of the file doesn't run in a single task.
        """
        schema = (
            RECORDS_SCHEMA
            if with_headers
            else RECORDS_SCHEMA.remove(RECORDS_SCHEMA.get_field_index("headers"))
        )
        read_split = partial(record_rows, record_type=record_type)
        regular, *oversized = self._pieces()
        records = regular.flat_map(read_split, schema)
        for splits in oversized:
            split_records = splits.flat_map(read_split, schema)
            if not splits.rows.filter(self._is_outsize()).isEmpty():
                n_partitions = max(
                    self._cores, math.ceil(self.largest_bytes / TASK_BYTES)
                )
                split_records = split_records.repartition(
                    n_partitions, "file_path", "record_no"
                )
            # Put the largest splits first in the union so that their tasks are scheduled first.
            records = split_records.unionByName(records)
        return records

    def flat_map(
        self,
        read_split: Callable[[OpenFolder, dict], Iterable[dict]],
        schema: pa.Schema,
    ) -> DataFrame:
        """Apply ``read_split`` to every file split and union the results; see :meth:`Pieces.flat_map`."""
        return reduce(
            DataFrame.unionByName,
            (splits.flat_map(read_split, schema) for splits in self._pieces()),
        )

    def outsize_pieces(self) -> list[dict]:
        """Collect the splits of files too large for one task: about one split per core, or per gigabyte."""
        return [
            split.asDict()
            for splits in self._pieces()[1:]
            for split in splits.rows.collect()
        ]

    def findings(self) -> DataFrame:
        """Return per-file ``n_records``, ``n_responses``, ``n_outsize`` (bodies) and ``damage`` (null if valid)."""
        split_stats = self.flat_map(_audit_split, _AUDIT_SCHEMA)
        sums = (
            F.sum(name).alias(name)
            for name in ("n_records", "n_responses", "n_outsize")
        )
        return split_stats.groupBy("file_path").agg(
            *sums, F.max("damage").alias("damage")
        )

    @property
    def _cores(self) -> int:
        return self.files.sparkSession.sparkContext.defaultParallelism

    @property
    def _fair_bytes(self) -> int:
        """Target maximum bytes per task, sized to balance the load across cores and avoid stragglers."""
        return min(_MAX_SPLIT_BYTES, math.ceil(self.total_bytes / self._cores))

    def _is_outsize(self) -> Column:
        return col("size_bytes") > 2 * self._fair_bytes

    def _pieces(self) -> list[Pieces]:
        """Return whole-file splits for regular files, followed by the splits of any oversized files."""
        n_tasks = min(
            self.n_files, max(self._cores, math.ceil(self.total_bytes / TASK_BYTES))
        )
        if self.largest_bytes <= 2 * self._fair_bytes:
            return [Pieces.whole(self.folder, self.files, n_tasks)]
        regular, oversized = (
            Pieces.whole(self.folder, self.files.filter(predicate), n_tasks)
            for predicate in (~self._is_outsize(), self._is_outsize())
        )
        if self.largest_bytes <= 2 * _MIN_SPLIT_BYTES:
            return [regular, oversized]
        return [regular, oversized.cut(max(_MIN_SPLIT_BYTES, self._fair_bytes))]


def audit_folder(
    spark: SparkSession, folder: str, prefix: str = INPUT_PREFIX
) -> DataFrame:
    """Return integrity check results and a ``status`` for every file under a folder.

    The status is ``ignored`` for non-input files, otherwise ``empty``, ``damaged`` or ``ok``.
    """
    files = list_files(spark, folder, recursive=True)
    file_stats = Archives.of(folder, files.filter(is_input(prefix))).findings()
    status = (
        when(~is_input(prefix), "ignored")
        .when(col("size_bytes") == 0, "empty")
        .when(col("damage").isNotNull(), "damaged")
        .otherwise("ok")
    )
    audit = (
        files.join(file_stats, "file_path", "left")
        .withColumn("status", status)
        .fillna(0)
    )
    return audit.select(
        "file_path", "status", "n_records", "n_responses", "n_outsize", "damage"
    )


def unpack_files(packed_files: DataFrame, folder: str) -> str:
    """Extract crawl files from a table of ``file_path``, ``modified_at`` and ``content``.

    Returns the folder. The original timestamps are written to a manifest; see :func:`with_arrival_times`.
    """
    target = TaskFolder.of(packed_files.sparkSession, folder)

    def write_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_folder = target.connect()
        for batch in batches:
            for file_path, content in zip(
                batch["file_path"].to_pylist(), batch["content"]
            ):
                if ".." in file_path.split("/"):
                    raise ValueError(f"{file_path} points outside the crawl folder")
                with open_folder.create(file_path) as stream:
                    stream.write(content.as_buffer())
            yield batch.drop_columns("content")

    target.connect().prepare()
    files = packed_files.select(
        "file_path", col("modified_at").alias("shipped_at"), "content"
    )
    files.mapInArrow(write_files, files.drop("content").schema).write.parquet(
        _manifest_path(folder), mode="append"
    )
    return folder


def record_rows(
    folder: OpenFolder, piece: dict, record_type: str | None = None
) -> Iterator[dict]:
    """Yield a split's records as ``RECORDS_SCHEMA`` rows, optionally filtered by ``record_type``.

    Runs on executors and stops silently at the first corrupt record.
    """
    with suppress(CorruptArchiveError), open_piece(folder, piece) as cursor:
        for record_no, record in enumerate(cursor.records(), piece["first_record_no"]):
            headers = dict(record.headers)
            if record_type in (None, headers.get("WARC-Type")):
                yield {
                    "file_path": piece["file_path"],
                    "record_no": record_no,
                    "record_type": headers.get("WARC-Type"),
                    "target_uri": headers.get("WARC-Target-URI"),
                    "warc_date": headers.get("WARC-Date"),
                    **record_content(record),
                }


def record_content(record: Record) -> dict:
    """Return a record's values for the header and body columns of ``RECORDS_SCHEMA``."""
    digest = sha256_of(record.body_chunks()) if record.outsize else None
    return {
        "headers": record.headers,
        "body": record.body,
        "body_bytes": record.body_bytes,
        "outsize_sha256": digest,
    }


def body_sha256() -> Column:
    """Return the SHA-256 hex digest of a record's body, using the precomputed digest for oversized bodies."""
    return coalesce("outsize_sha256", sha2("body", 256))


def sha256_of(chunks: Iterable[bytes]) -> str:
    """Compute the SHA-256 hex digest of a stream of byte chunks."""
    digest = hashlib.sha256()
    for chunk in chunks:
        digest.update(chunk)
    return digest.hexdigest()


def _audit_split(folder: OpenFolder, piece: dict) -> Iterator[dict]:
    stats = {
        "file_path": piece["file_path"],
        "n_records": 0,
        "n_responses": 0,
        "n_outsize": 0,
        "damage": None,
    }
    try:
        with open_piece(folder, piece) as cursor:
            for record in cursor.records():
                stats["n_records"] += 1
                stats["n_responses"] += (
                    dict(record.headers).get("WARC-Type") == "response"
                )
                stats["n_outsize"] += record.body is None
    except CorruptArchiveError as error:
        stats["damage"] = str(error)
    yield stats


def _manifest_path(folder: str) -> str:
    return f"{folder.rstrip('/')}.manifest"
