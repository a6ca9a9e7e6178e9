"""Tests for listing, scanning and auditing archive files."""

import gzip
import hashlib
import io
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict
from contextlib import suppress
from itertools import accumulate

import pytest

from tests import brute_force
from tests.odd_tables import SUNDAY_NIGHT, write_table
from tests.support import (
    assert_same_rows,
    final_plan,
    gzip_members,
    collect_rows,
    table_rows,
    warc_record,
)
from webentities.plans import archives
from webentities.sources import warc
from webentities.sources.archives import (
    Archives,
    audit_folder,
    list_files,
    unpack_files,
    with_arrival_times,
)
from webentities.sources.pieces import Pieces, open_piece
from webentities.sources.record_index import fetch_records, index_records
from webentities.sources.tables import load
from webentities.sources.task_folder import TaskFolder
from webentities.sources.warc import Cursor, CorruptArchiveError
from webentities.sources.warc_source import WarcDataSource, read_warc


def read_all(content):
    records = []
    try:
        records.extend(
            (dict(record.headers), record.body)
            for record in Cursor(io.BytesIO(content)).records()
        )
    except CorruptArchiveError:
        return records, True
    return records, False


def input_files(data_dir):
    return [
        row
        for row in table_rows(data_dir, "archive_files")
        if brute_force.is_input_file(row["file_path"])
    ]


def test_listing(spark, data_dir):
    expected = [
        (file["file_path"], len(file["content"])) for file in input_files(data_dir)
    ]
    assert_same_rows(archives.archive_file_listing(spark, data_dir), expected)


def test_scan_writes_all_headers_and_bodies(spark, data_dir, tmp_path):
    records = [
        (file["file_path"], record_no, headers, body)
        for file in input_files(data_dir)
        for record_no, (headers, body) in enumerate(
            brute_force.archive_records(file["content"])[0]
        )
    ]
    header_names = ("WARC-Type", "WARC-Target-URI", "WARC-Date")
    expected = [
        (
            path,
            record_no,
            *map(headers.get, header_names),
            len(body),
            hashlib.sha256(body).hexdigest(),
        )
        for path, record_no, headers, body in records
    ]
    assert_same_rows(archives.archive_scan(spark, data_dir, str(tmp_path)), expected)
    saved_rows = spark.read.parquet(str(tmp_path / "records")).collect()
    assert_same_rows(
        [
            (r.file_path, r.record_no, dict(r.headers), bytes(r.body))
            for r in saved_rows
        ],
        records,
    )


def test_audit_writes_corrupt_file_report(spark, data_dir, tmp_path):
    expected = []
    for file in table_rows(data_dir, "archive_files"):
        records, is_corrupt = brute_force.archive_records(file["content"])
        status = "damaged" if is_corrupt else "ok" if file["content"] else "empty"
        if not brute_force.is_input_file(file["file_path"]):
            records, status = [], "ignored"
        n_responses = sum(
            headers.get("WARC-Type") == "response" for headers, _ in records
        )
        expected.append((file["file_path"], status, len(records), n_responses))
    assert_same_rows(
        archives.archive_file_audit(spark, data_dir, str(tmp_path)), expected
    )
    saved_df = (
        spark.read.parquet(str(tmp_path / "damaged-files"))
        .dropna()
        .drop("n_outsize", "damage")
    )
    assert_same_rows(saved_df, [row for row in expected if row[1] == "damaged"])


def test_truncation_or_bit_flip_at_any_offset_preserves_earlier_records():
    # Synthetic records, deliberately corrupted.
    records = [
        warc_record("response", f"//{i}", b"\r\n\r\nWARC/1.0" * i) for i in range(3)
    ]
    for content in (
        b"".join(records),
        gzip_members(*records),
        gzip_members(b"".join(records)),
    ):
        for offset in range(len(content)):
            flipped = (
                content[:offset]
                + bytes([content[offset] ^ 0x10])
                + content[offset + 1 :]
            )
            for corrupted in (content[:offset], flipped):
                assert read_all(corrupted) == brute_force.archive_records(corrupted)


def test_records_can_span_multiple_reads():
    bodies = [
        random.Random(size).randbytes(size) for size in (0, 300_000, 1, 32_768, 70_000)
    ]
    records, is_corrupt = read_all(
        gzip_members(*(warc_record("response", "//a", body) for body in bodies))
    )
    assert ([body for _, body in records], is_corrupt) == (bodies, False)


def test_io_error_is_not_treated_as_corruption():
    class FailingStream(io.BytesIO):
        def read(self, size):
            raise OSError("connection reset")

    with pytest.raises(OSError):
        list(Cursor(FailingStream(b"WARC/")).records())


def test_prefix_recursion_and_record_type_are_configurable(spark, tmp_path):
    content = warc_record("request", "//a", b"") + warc_record("response", "//a", b"")
    (tmp_path / "deep").mkdir()
    for name in ("CC-1", "own-1", "deep/own-2"):
        (tmp_path / name).write_bytes(content)
    input_archives = Archives.find(
        spark, tmp_path.as_uri() + "/", prefix="own", recursive=True
    )
    assert_same_rows(
        input_archives.records("response").select("file_path", "record_no"),
        [("own-1", 1), ("deep/own-2", 1)],
    )


def test_warc_data_source_matches_archive_reader(spark, odd_dir, tmp_path):
    folder = unpack_files(
        load(spark, odd_dir, "archive_files"), str(tmp_path / "crawl")
    )
    spark.dataSource.register(WarcDataSource)
    assert_same_rows(
        spark.read.format("warc").load(folder),
        collect_rows(Archives.find(spark, folder).records()),
    )

    reader = spark.read.format("warc").schema("record_no bigint, file_path string")
    nested_df = reader.load(
        f"file://{folder}",
        pathGlobFilter="CC-in*",
        recursiveFileLookup=True,
        recordType="response",
    )
    expected = collect_rows(
        Archives.find(spark, folder, "CC-in", recursive=True)
        .records("response")
        .select(nested_df.columns)
    )
    assert expected
    assert_same_rows(nested_df, expected)
    assert read_warc(spark, folder, pathGlobFilter="absent*").isEmpty()
    unfiltered_df = spark.read.format("warc").load(folder)
    assert (
        unfiltered_df.filter("file_path = 'CC-sound.warc.gz'").count()
        == 4
        < unfiltered_df.count()
    )


def test_content_profile(spark, data_dir):
    stats_by_type = defaultdict(list)
    for file in input_files(data_dir):
        for headers, body in brute_force.archive_records(file["content"])[0]:
            record_type = headers.get("WARC-Type")
            media_type = None
            if record_type == "response" and (
                response := brute_force.parse_response(body)
            ):
                media_type = re.split(
                    "[; \t]",
                    brute_force.first_header(response[1], "content-type") or "",
                )[0]
                media_type = media_type.lower() or None
            html = brute_force.page_html(
                record_type, headers.get("WARC-Target-URI"), body
            )
            stats_by_type[record_type, media_type].append(
                (1, len(body), html is not None)
            )
    expected = [(*key, *map(sum, zip(*stats))) for key, stats in stats_by_type.items()]
    assert_same_rows(archives.archive_content_profile(spark, data_dir), expected)


def test_records_are_balanced_across_partitions_despite_file_size_skew(spark, tmp_path):
    (tmp_path / "CC-large").write_bytes(warc_record("response", "//a", b"x") * 2000)
    for i in range(20):
        (tmp_path / f"CC-{i}").write_bytes(warc_record("response", "//a", b"x"))
    partition_ids = (
        Archives.find(spark, str(tmp_path))
        .records()
        .selectExpr("spark_partition_id() AS task")
    )
    partition_sizes = [
        size for _, size in collect_rows(partition_ids.groupBy("task").count())
    ]
    assert sum(partition_sizes) == 2020
    assert max(partition_sizes) <= 2 * 2020 / spark.sparkContext.defaultParallelism


def test_large_file_is_read_in_parallel_without_shuffling_records(spark, tmp_path):
    bodies = [random.Random(seed).randbytes(4000) for seed in range(3000)]
    (tmp_path / "CC-large").write_bytes(
        gzip_members(*(warc_record("response", "//a", body) for body in bodies))
    )
    input_archives = Archives.find(spark, str(tmp_path))
    records = input_archives.records().selectExpr(
        "record_no", "body", "spark_partition_id() AS task"
    )
    assert "record_no" not in "".join(
        line for line in final_plan(records).splitlines() if "Exchange" in line
    )
    rows = sorted(collect_rows(records))
    assert [row[:2] for row in rows] == list(enumerate(bodies))
    assert max(Counter(row[2] for row in rows).values()) <= 3000 / min(
        4, spark.sparkContext.defaultParallelism / 2
    )
    assert collect_rows(input_archives.findings()) == [
        ("CC-large", 3000, 3000, 0, None)
    ]

    data_source_df = read_warc(spark, str(tmp_path), "record_no bigint, body binary")
    rows = sorted(collect_rows(data_source_df.selectExpr("*", "spark_partition_id()")))
    assert [row[:2] for row in rows] == list(enumerate(bodies))
    assert max(Counter(row[2] for row in rows).values()) <= 3000 / min(
        4, spark.sparkContext.defaultParallelism / 2
    )


@pytest.mark.parametrize("piece_bytes", [700, 5000])
def test_reading_splits_matches_reading_whole_file(
    spark, odd_dir, tmp_path, piece_bytes
):
    # Synthetic archives. Some are corrupt, and some embed an archive in a body, creating false record boundaries.
    plain = [warc_record("response", f"//{i}", b"x" * i) for i in range(60)]
    nested = [
        warc_record("resource", "//in", inner)
        for inner in (gzip_members(*plain), b"".join(plain))
    ]
    gzipped = b"".join(
        gzip.compress(record, compresslevel=0) for record in [*plain, *nested, *plain]
    )
    contents = {
        file["file_path"]: file["content"]
        for file in input_files(odd_dir)
        if file["content"]
    }
    contents["CC-nested.warc"] = b"".join([*plain, *nested, *plain])
    contents["CC-nested.warc.gz"] = gzipped
    contents["CC-corrupt-middle.warc.gz"] = (
        gzipped[:3000] + b"\xff" * 9 + gzipped[3000:]
    )
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)

    folder = TaskFolder.of(spark, str(tmp_path))
    splits = (
        Pieces.whole(folder, list_files(spark, str(tmp_path)), 1)
        .cut(piece_bytes)
        .rows.collect()
    )
    assert len(splits) > len(contents)
    actual = {name: [] for name in contents}
    for split in sorted(splits):
        assert split.first_record_no == len(actual[split.file_path])
        with suppress(CorruptArchiveError), open_piece(
            folder.connect(), split.asDict()
        ) as cursor:
            for record in cursor.records():
                actual[split.file_path].append((dict(record.headers), record.body))
    assert actual == {
        name: brute_force.archive_records(content)[0]
        for name, content in contents.items()
    }


def test_viewfs_mount_preserves_records_and_modification_times(
    spark, odd_dir, tmp_path
):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.store.link./mounted", tmp_path.as_uri()
    )
    folder = unpack_files(
        load(spark, odd_dir, "archive_files"), "viewfs://store/mounted/crawl"
    )
    mounted_df, direct_df = (
        Archives.find(spark, path).records() for path in (folder, f"{tmp_path}/crawl")
    )
    assert_same_rows(mounted_df, collect_rows(direct_df))
    listing_df = with_arrival_times(
        list_files(spark, folder, recursive=True), folder
    ).select("file_path", "modified_at")
    assert_same_rows(
        listing_df,
        [tuple(file.values())[:2] for file in table_rows(odd_dir, "archive_files")],
    )


def test_invalid_content_length_is_detected_with_bounded_memory():
    # Synthetic archive whose second record has an incorrect Content-Length.
    malformed_record = warc_record(
        "response", "//a", b"", "Content-Length: 900000000\r\n"
    )
    content = (
        gzip_members(warc_record("response", "//a", b"first"), malformed_record)
        + gzip_members(bytes(10 << 20)) * 30
    )
    tracemalloc.start()
    records, is_corrupt = read_all(content)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert ([body for _, body in records], is_corrupt) == (
        [b"first"],
        True,
    ) and peak_bytes < 60 << 20


def test_oversized_record_and_subsequent_records_are_retained(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(warc, "_TRUSTED_BYTES", 1000)
    monkeypatch.setattr(warc, "MAX_VALUE_BYTES", 100_000)
    bodies = [
        random.Random(size).randbytes(size) for size in (10, 100_001, 100_000, 20)
    ]
    records = [warc_record("response", "//a", body) for body in bodies]
    write_table(
        tmp_path, "archive_files", [("CC-1", SUNDAY_NIGHT, gzip_members(*records))]
    )
    data_dir = str(tmp_path)
    digests = [hashlib.sha256(body).hexdigest() for body in bodies]

    scan_df = archives.archive_scan(spark, data_dir, f"{tmp_path}/scan").select(
        "record_no", "body_bytes", "body_sha256"
    )
    assert_same_rows(scan_df, zip(range(4), map(len, bodies), digests))
    saved_df = spark.read.parquet(f"{tmp_path}/scan/records").select(
        "record_no", "body"
    )
    assert_same_rows(saved_df, enumerate([bodies[0], None, *bodies[2:]]))
    assert_same_rows(
        archives.archive_record_index(spark, data_dir).select("body_sha256"),
        zip(digests),
    )
    archives.archive_repack(spark, data_dir, f"{tmp_path}/new")
    assert [
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("new/archives/*")
    ] == [b"".join(records)]
    assert collect_rows(
        audit_folder(spark, f"{tmp_path}/new/archives").select("status", "n_outsize")
    ) == [("ok", 1)]


def split_gzip_members(content):
    """Yield each gzip member's compressed byte range and decompressed bytes. A corrupt member extends to EOF."""
    start = 0
    while start < len(content):
        decompressor = zlib.decompressobj(31)
        uncompressed = bytearray()
        end = start
        with suppress(zlib.error):
            while end < len(content) and not decompressor.eof:
                uncompressed += decompressor.decompress(content[end : end + 1])
                end += 1
        end = end if decompressor.eof else len(content)
        yield start, end, bytes(uncompressed)
        start = end


def raw_records(content):
    uncompressed = (
        b"".join(member[2] for member in split_gzip_members(content))
        if content[:2] == b"\x1f\x8b"
        else content
    )
    start = 0
    for _, body in brute_force.archive_records(content)[0]:
        end = uncompressed.index(b"\r\n\r\n", start) + len(body) + 8
        yield start, uncompressed[start:end]
        start = end


def test_index_returns_minimal_byte_range_per_record(spark, data_dir, tmp_path):
    # Synthetic archive whose gzip members start and end mid-record, interleaved with empty members.
    uncompressed = b"".join(
        warc_record("response", f"//{i}", b"x" * 31) for i in range(9)
    )
    misaligned = gzip_members(
        *(
            uncompressed[offset : offset + size]
            for offset in range(0, len(uncompressed), 71)
            for size in (0, 71)
        )
    )
    files = {file["file_path"]: file["content"] for file in input_files(data_dir)} | {
        "CC-chopped": misaligned
    }
    write_table(
        tmp_path,
        "archive_files",
        [(path, SUNDAY_NIGHT, content) for path, content in files.items()],
    )

    expected = []
    for path, content in files.items():
        members = (
            list(split_gzip_members(content)) if content[:2] == b"\x1f\x8b" else []
        )
        member_offsets = list(
            accumulate((len(member[2]) for member in members), initial=0)
        )
        records = zip(raw_records(content), brute_force.archive_records(content)[0])
        for record_no, ((offset, raw), (headers, body)) in enumerate(records):
            overlapping = [
                i
                for i in range(len(members))
                if max(member_offsets[i], offset)
                < min(member_offsets[i + 1], offset + len(raw))
            ]
            start, end = (
                (members[overlapping[0]][0], members[overlapping[-1]][1])
                if members
                else (offset, offset + len(raw))
            )
            location = (
                start,
                end - start,
                offset - member_offsets[overlapping[0]] if members else 0,
            )
            expected.append(
                (
                    path,
                    record_no,
                    headers.get("WARC-Target-URI"),
                    *location,
                    hashlib.sha256(body).hexdigest(),
                )
            )
    assert_same_rows(archives.archive_record_index(spark, str(tmp_path)), expected)


def test_fetch_reads_only_indexed_byte_range(spark, tmp_path):
    members = [
        gzip_members(warc_record("response", "//a", body))
        for body in (b"one", b"two", b"three")
    ]
    (tmp_path / "CC-1").write_bytes(b"".join(members))
    index_df = index_records(Archives.find(spark, str(tmp_path))).filter(
        "record_no = 1"
    )
    locations = spark.createDataFrame(index_df.collect() * 2, index_df.schema)
    (tmp_path / "CC-1").write_bytes(bytes(len(members[0])) + members[1])
    assert (
        collect_rows(fetch_records(locations, str(tmp_path)).select("body"))
        == [(b"two",)] * 2
    )


def test_repack_preserves_all_records_in_valid_evenly_sized_files(
    unmerged, data_dir, tmp_path
):
    target_bytes = 20_000
    records_by_file = defaultdict(list)
    source_records = {
        (file["file_path"], record_no): record
        for file in input_files(data_dir)
        for record_no, (_, record) in enumerate(raw_records(file["content"]))
    }
    result = archives.archive_repack(unmerged, data_dir, str(tmp_path), target_bytes)
    expected = [
        (*key, len(record), hashlib.sha256(record).hexdigest())
        for key, record in source_records.items()
    ]
    assert_same_rows(result.drop("new_file", "new_record_no"), expected)
    for row in result.orderBy("new_record_no").collect():
        assert row.new_record_no == len(records_by_file[row.new_file])
        records_by_file[row.new_file].append(source_records[row[:2]])
    written = {
        path.name: [member[2] for member in split_gzip_members(path.read_bytes())]
        for path in tmp_path.glob("archives/CC*")
    }
    assert (
        written == records_by_file
        and len(records_by_file)
        <= 1 + sum(map(len, source_records.values())) / target_bytes
    )
    assert all(
        sum(sorted(map(len, records))[:-1]) <= target_bytes
        for records in records_by_file.values()
    )
    with pytest.raises(FileExistsError):
        archives.archive_repack(unmerged, data_dir, str(tmp_path), target_bytes)


def test_unpack_rejects_path_traversal(spark, tmp_path):
    files_df = spark.sql(
        "SELECT '../CC-out' AS file_path, now() AS modified_at, X'00' AS content"
    )
    with pytest.raises(Exception, match="outside the crawl folder"):
        unpack_files(files_df, str(tmp_path / "crawl"))
    assert not (tmp_path / "CC-out").exists()
