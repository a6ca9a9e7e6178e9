"""Helpers to build test data, read results and compare rows."""

import gzip
import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from webentities.sources.tables import SCHEMAS


def table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(
    result: DataFrame | list, expected, tolerance: float = 1e-9
) -> None:
    """Assert that rows match in any order, including duplicates, with floats compared within a tolerance."""
    actual = collect_rows(result) if isinstance(result, DataFrame) else result
    actual, expected = (sorted(map(_split_floats, rows)) for rows in (actual, expected))
    actual_keys, expected_keys = (
        Counter(key for key, _ in rows) for rows in (actual, expected)
    )
    assert (
        list(actual_keys - expected_keys)[:5],
        list(expected_keys - actual_keys)[:5],
    ) == ([], [])
    for (key, floats), (_, expected_floats) in zip(actual, expected):
        is_close = (
            math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
            for a, b in zip(floats, expected_floats)
        )
        assert all(is_close), (key, floats, expected_floats)


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            if name in sql:
                conn.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        expected = pa.table(conn.sql(sql))
    assert result.columns == expected.column_names
    assert_same_rows(result, collect_rows(expected))


def read_saved_lines(folder: Path, prefix: str) -> list[str]:
    """Read all lines from the single output directory matching the prefix, in part-file name order."""
    (output_dir,) = folder.glob(f"{prefix}*")
    part_files = sorted(output_dir.glob("part-*"))
    return [
        line
        for part_file in part_files
        for line in part_file.read_bytes().decode().split("\n")[:-1]
    ]


def final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def shuffled_columns(df: DataFrame) -> list[list[str]]:
    """Execute the DataFrame and return the column names of each shuffle, excluding shuffles in cached tables."""

    def iter_shuffle_columns(node):
        if node.nodeName() == "Exchange":
            yield list(node.schema().fieldNames())
        if node.nodeName().endswith("QueryStage"):
            yield from iter_shuffle_columns(node.plan())
        for i in range(node.children().size()):
            yield from iter_shuffle_columns(node.children().apply(i))

    df.collect()
    return list(
        iter_shuffle_columns(df._jdf.queryExecution().executedPlan().executedPlan())
    )


def warc_record(
    record_type: str | None, uri: str | None, body: bytes, extra: str = ""
) -> bytes:
    fields = {
        "WARC-Type": record_type,
        "WARC-Target-URI": uri,
        "Content-Length": len(body),
    }
    headers = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.0\r\n{headers}{extra}\r\n".encode() + body + b"\r\n\r\n"


def gzip_members(*records: bytes) -> bytes:
    return b"".join(gzip.compress(record, mtime=0) for record in records)


def html_response(
    html: str | bytes, content_type: str = "text/html", extra: str = ""
) -> bytes:
    payload = html.encode() if isinstance(html, str) else html
    return (
        f"HTTP/1.1 200 OK\r\nContent-Type: {content_type}\r\n{extra}\r\n".encode()
        + payload
    )


def _split_floats(row: tuple) -> tuple[str, list[float]]:
    def to_comparison_key(value):
        if isinstance(value, float):
            return float
        return value.timestamp() if hasattr(value, "timestamp") else value

    return repr([to_comparison_key(value) for value in row]), [
        value for value in row if isinstance(value, float)
    ]
