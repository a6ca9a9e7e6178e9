"""Tests for HTTP parsing, page decoding, rejected records and host extraction."""

import gzip
import hashlib

import pyarrow as pa
from pyspark.sql import functions as F

from tests import brute_force
from tests.odd_tables import write_table
from tests.support import assert_same_rows, html_response, collect_rows, table_rows
from webentities.functions.urls import url_host
from webentities.operators.pages import responses

RECORD_SCHEMA = "record_type string, target_uri string, body binary"


def messages(data_dir, record_type, parse):
    rows = [
        row
        for row in table_rows(data_dir, "archive_records")
        if row["record_type"] == record_type
    ]
    return [
        (row["record_id"], *parse(row["body"])) for row in rows if parse(row["body"])
    ]


def load_classified_records(data_dir):
    rows = [
        row
        for row in table_rows(data_dir, "archive_records")
        if row["record_type"] in (None, "response")
    ]
    return [
        (
            row,
            *brute_force.classify_record(
                row["record_type"], row["target_uri"], row["body"]
            ),
        )
        for row in rows
    ]


def size(payload):
    return None if payload is None else len(payload)


def test_url_host_preserves_case_and_brackets_and_strips_user_and_port(spark):
    expected_hosts = {
        "http://u@Ex.com:8080/x": "Ex.com",
        "http://[::1]/x": "[::1]",
        "http://ex.com/a b": None,
        None: None,
    }
    urls = spark.createDataFrame([(url,) for url in expected_hosts], "url string")
    assert (
        dict(collect_rows(urls.withColumn("host", url_host("url")))) == expected_hosts
    )


def test_parses_thousands_of_headers_and_chunks(spark):
    headers = (
        "X-Many: 1\r\n" * 5000 + " folded\r\n" * 5000 + "Transfer-Encoding: chunked\r\n"
    )
    body = html_response("2\r\nab\r\n" * 5000 + "0\r\n\r\n", extra=headers)
    page = responses.html_pages(
        spark.createDataFrame([("response", "//a", body)], RECORD_SCHEMA)
    )
    assert collect_rows(page.select(F.size("http_headers"), "html")) == [
        (5002, "ab" * 5000)
    ]


def test_payload_with_many_chunks_is_fully_decoded(spark):
    def make_chunked_record(n_chunks, terminator):
        content = "1\r\nx\r\n" * n_chunks + terminator
        return (
            "response",
            "//a",
            html_response(content, extra="Transfer-Encoding: chunked\r\n"),
        )

    chunk_counts = (255, 256, 257, 200_000)
    rows = [make_chunked_record(n_chunks, "0\r\n") for n_chunks in chunk_counts] + [
        make_chunked_record(256, "0"),
        make_chunked_record(256, ""),
    ]
    pages = responses.html_pages(spark.createDataFrame(rows, RECORD_SCHEMA))
    assert_same_rows(
        pages.select("html"), [("x" * n_chunks,) for n_chunks in chunk_counts]
    )
