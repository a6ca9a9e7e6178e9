"""Index the location of each record in its archive file, and fetch or repack records using that index.

A location is a byte range of the stored file (``start_byte`` and ``n_bytes``) plus ``skip_bytes``, the
record's offset within the decompressed range. In an uncompressed file the range is the record itself. In a
gzip file it is the shortest run of whole members that contains it. Only locations are shuffled, never bodies.
"""

import gzip
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from itertools import count, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, format_string
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from webentities.operators.balance import get_shuffle_partitions
from webentities.operators.ranking import running_offsets
from webentities.sources.archives import (
    INPUT_PREFIX,
    RECORDS_SCHEMA,
    Archives,
    record_content,
    sha256_of,
)
from webentities.sources.filesystem import exists
from webentities.sources.pieces import to_arrow_batches, open_piece
from webentities.sources.task_folder import OpenFolder, TaskFolder
from webentities.sources.warc import Cursor, CorruptArchiveError, Record

RECORD_KEY = ["file_path", "record_no"]

_KEY_FIELDS = {"file_path": pa.string(), "record_no": pa.int64()}
_BYTE_RANGE_FIELDS = dict.fromkeys(
    ["start_byte", "n_bytes", "skip_bytes", "record_bytes"], pa.int64()
)
_INDEX_SCHEMA = pa.schema(
    _KEY_FIELDS | {"target_uri": pa.string()} | _BYTE_RANGE_FIELDS
)
_DIGESTS_SCHEMA = pa.schema(
    _KEY_FIELDS | {"record_bytes": pa.int64(), "record_sha256": pa.string()}
)
_REPACK_MAPPING_SCHEMA = pa.schema(
    _KEY_FIELDS | {"new_file": pa.string(), "new_record_no": pa.int64()}
)

FetchedRecords = Iterator[tuple[dict, Record]]


def index_records(archives: Archives) -> DataFrame:
    """Return each record's key, ``target_uri``, location and uncompressed size (``record_bytes``)."""
    return archives.flat_map(_index_split, _INDEX_SCHEMA)


def record_digests(archives: Archives) -> DataFrame:
    """Compute ``record_bytes`` and ``record_sha256`` over each record, from its first line to its trailing CRLFs."""
    return archives.flat_map(_hash_split_records, _DIGESTS_SCHEMA)


def fetch_records(index_df: DataFrame, folder: str) -> DataFrame:
    """Add the headers and body, as returned by :meth:`Archives.records`, to any rows of an index.

    Only the indexed byte ranges are read, and a task reads each range once for all the records it needs from it.
    """
    content_fields = (
        RECORDS_SCHEMA.field(name)
        for name in ("headers", "body", "body_bytes", "outsize_sha256")
    )
    schema = pa.schema([*to_arrow_schema(index_df.schema), *content_fields])
    return _map_indexed_records(
        index_df,
        folder,
        RECORD_KEY,
        lambda fetched: (row | record_content(record) for row, record in fetched),
        schema,
    )


def repack(
    index_df: DataFrame, folder: str, output_folder: str, target_bytes: int
) -> DataFrame:
    """Copy the indexed records byte for byte into evenly sized files in a new folder, one gzip member per record.

    Records are bucketed into files by their cumulative start offset, in intervals of ``target_bytes``.
    Files are written as a side effect of evaluating the result, so materialise it immediately.
    Returns each record's ``new_file`` and ``new_record_no``.
    """
    if exists(index_df.sparkSession, output_folder):
        raise FileExistsError(f"{output_folder} already exists.")
    target = TaskFolder.of(index_df.sparkSession, output_folder)

    def write_records(fetched: FetchedRecords) -> Iterator[dict]:
        open_folder = target.connect()
        for new_file, members in groupby(fetched, lambda member: member[0]["new_file"]):
            with open_folder.create(new_file) as stream:
                for new_record_no, (row, record) in enumerate(members):
                    with gzip.GzipFile(
                        "", "wb", compresslevel=6, fileobj=stream, mtime=0
                    ) as member:
                        member.writelines(record.chunks())
                    yield row | {"new_record_no": new_record_no}

    target.connect().prepare()
    offsets_df = running_offsets(
        index_df.drop("target_uri"), RECORD_KEY, "record_bytes", "offset"
    )
    new_file = format_string(
        f"{INPUT_PREFIX}-%09d.warc.gz", expr(f"offset div {target_bytes:d}")
    )
    return _map_indexed_records(
        offsets_df.withColumn("new_file", new_file),
        folder,
        ["new_file"],
        write_records,
        _REPACK_MAPPING_SCHEMA,
    )


def _map_indexed_records(
    index_df: DataFrame,
    folder: str,
    partition_cols: list[str],
    func: Callable[[FetchedRecords], Iterable[dict]],
    schema: pa.Schema,
) -> DataFrame:
    """Range-partition by ``partition_cols`` and apply ``func`` to each partition's records in file order."""
    source = TaskFolder.of(index_df.sparkSession, folder)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        return to_arrow_batches(
            func(_read_indexed_records(source.connect(), rows)), schema
        )

    partitioned = index_df.repartitionByRange(
        get_shuffle_partitions(index_df), *partition_cols
    ).sortWithinPartitions(*RECORD_KEY)
    return partitioned.mapInArrow(process_partition, from_arrow_schema(schema))


def _read_indexed_records(folder: OpenFolder, rows: Iterable[dict]) -> FetchedRecords:
    for file_path, file_rows in groupby(rows, itemgetter("file_path")):
        with folder.open(file_path) as file:
            for (start, size), range_rows in groupby(
                file_rows, itemgetter("start_byte", "n_bytes")
            ):
                cursor, bytes_consumed = Cursor(file, start, start + size), 0
                for skip_bytes, matching_rows in groupby(
                    range_rows, itemgetter("skip_bytes")
                ):
                    cursor.skip(skip_bytes - bytes_consumed)
                    record = cursor.next_record()
                    bytes_consumed = skip_bytes + record.n_bytes
                    yield from ((row, record) for row in matching_rows)


def _index_split(folder: OpenFolder, piece: dict) -> Iterator[dict]:
    record_numbers = count(piece["first_record_no"])
    with suppress(CorruptArchiveError), open_piece(folder, piece) as cursor:
        while cursor.has_more():
            (start, skip_bytes), record = cursor.entry_point(), cursor.next_record()
            yield {
                "file_path": piece["file_path"],
                "record_no": next(record_numbers),
                "target_uri": dict(record.headers).get("WARC-Target-URI"),
                "start_byte": start,
                "n_bytes": cursor.exit_point() - start,
                "skip_bytes": skip_bytes,
                "record_bytes": record.n_bytes,
            }


def _hash_split_records(folder: OpenFolder, piece: dict) -> Iterator[dict]:
    with suppress(CorruptArchiveError), open_piece(folder, piece) as cursor:
        for record_no, record in enumerate(cursor.records(), piece["first_record_no"]):
            digest_fields = {
                "record_bytes": record.n_bytes,
                "record_sha256": sha256_of(record.chunks()),
            }
            yield {
                "file_path": piece["file_path"],
                "record_no": record_no,
                **digest_fields,
            }
