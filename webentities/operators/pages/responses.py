"""Parse archive records into HTTP messages and HTML pages without shuffling record bodies.

Input records require ``record_type``, ``target_uri`` and ``body``; other columns are passed through.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_substr,
    when,
    zeroifnull,
)

from webentities.functions import charsets, http
from webentities.functions.evaluation import once, reused
from webentities.functions.urls import url_host

RESPONSE = "response"
REQUEST = "request"
HTML_TYPE = "text/html"
METHODS_WITH_PAYLOAD = ("POST", "PUT")


def parse_responses(records: DataFrame) -> DataFrame:
    """Parse HTTP responses, dropping malformed ones.

    Adds ``head``, ``http_version``, ``status``, ``reason``, ``http_headers`` and ``content_type``.
    """
    responses = _with_response_head(records.filter(col("record_type") == RESPONSE))
    return responses.filter(col("head").isNotNull())


def parse_requests(records: DataFrame) -> DataFrame:
    """Parse HTTP requests, dropping malformed ones.

    Adds ``head``, ``method``, ``target``, ``http_version``, ``http_headers`` and ``payload``.
    The payload is null if it is malformed or the method does not take one.
    """
    requests = _with_head(
        records.filter(col("record_type") == REQUEST), http.REQUEST_LINE
    )
    fields = _parse_first_line(http.REQUEST_LINE, "method", "target", "http_version")
    parsed = requests.filter(col("head").isNotNull()).withColumns(fields)
    return parsed.withColumn(
        "payload", once(when(col("method").isin(*METHODS_WITH_PAYLOAD), _payload()))
    )


def with_payload(messages: DataFrame) -> DataFrame:
    """Add ``framing`` and ``payload`` to parsed messages. Malformed payloads are null."""
    return messages.withColumns(
        {"framing": http.framing(col("http_headers")), "payload": once(_payload())}
    )


def classify_records(records: DataFrame) -> DataFrame:
    """Parse responses and untyped records, setting ``reject_reason`` on those that are not valid pages.

    Payloads are extracted only for HTML responses.
    """
    record_type = col("record_type")
    return _with_reject_reason(
        records.filter(record_type.isNull() | (record_type == RESPONSE))
    )


def rejects(records: DataFrame, declared_encodings: bool = False) -> DataFrame:
    """Return the records rejected during page extraction, with their original columns and a ``reason``.

    With ``declared_encodings``, also include pages that fail to decompress or expand beyond the column size limit.
    """
    classified = (
        _with_inflated_payload(classify_records(records))
        if declared_encodings
        else classify_records(records)
    )
    rejected = classified.filter(col("reject_reason").isNotNull())
    return rejected.select(*records.columns, col("reject_reason").alias("reason"))


def page_records(records: DataFrame) -> DataFrame:
    """Return the records classified as HTML pages, regardless of HTTP status."""
    responses = records.filter(
        (col("record_type") == RESPONSE) & col("target_uri").isNotNull()
    )
    return classify_records(responses).filter(col("reject_reason").isNull())


def with_html(triaged: DataFrame) -> DataFrame:
    """Decode the payload into ``html`` as ISO-8859-1 if the header declares it, else UTF-8. Null if rejected."""
    return triaged.withColumn("html", _html())


def with_declared_html(triaged: DataFrame) -> DataFrame:
    """Like :func:`with_html`, but decompress and decode using each page's declared encodings.

    Also adds ``charset``. If decompression fails, ``charset`` and ``html`` are null and ``reject_reason`` is set.
    """
    payload = col("payload")
    charset = when(
        payload.isNotNull(), charsets.declared_charset(payload, col("content_type"))
    )
    html = charsets.decode_as(charsets.without_byte_order_mark(payload), col("charset"))
    return (
        _with_inflated_payload(triaged)
        .withColumn("charset", charset)
        .withColumn("html", html)
    )


def html_pages(records: DataFrame) -> DataFrame:
    """Return the HTML responses with ``url`` and ``html`` columns added."""
    return with_html(page_records(records)).withColumn("url", col("target_uri"))


def fetch_profile(records: DataFrame) -> DataFrame:
    """Count responses per host, in total and by outcome."""
    responses = classify_records(records.filter(col("record_type") == RESPONSE))
    is_page = col("reject_reason").isNull()
    is_error = col("status") >= 400
    return responses.groupBy(url_host("target_uri").alias("host")).agg(
        count("*").alias("n_responses"),
        count_if(col("head").isNull()).alias("n_malformed"),
        count_if(col("status").between(300, 399)).alias("n_redirects"),
        count_if(is_error).alias("n_errors"),
        count_if(is_page).alias("n_pages"),
        count_if(is_page & is_error).alias("n_error_pages"),
    )


def content_profile(records: DataFrame) -> DataFrame:
    """Count records, bytes and pages by ``record_type`` and, for responses, ``media_type``."""
    is_response = col("record_type").eqNullSafe(RESPONSE)
    media_type = lower(regexp_substr("content_type", lit(r"\A[^; \t]+")))
    grouped = _with_reject_reason(records).groupBy(
        "record_type", when(is_response, media_type).alias("media_type")
    )
    return grouped.agg(
        count("*").alias("n_records"),
        F.sum(zeroifnull(length("body"))).alias("n_bytes"),
        count_if(is_response & col("reject_reason").isNull()).alias("n_pages"),
    )


def _with_reject_reason(records: DataFrame) -> DataFrame:
    parsed = _with_response_head(records).withColumn(
        "payload", once(when(_is_html(), _payload()))
    )
    return parsed.withColumn("reject_reason", _reject_reason())


def _with_inflated_payload(triaged: DataFrame) -> DataFrame:
    raw = _null_if_rejected(col("payload"))
    inflated = col("inflated")
    encoding = http.first_header(col("http_headers"), "Content-Encoding")
    updates = {
        "payload": when(inflated.isNull(), raw).otherwise(inflated["data"]),
        "reject_reason": coalesce("reject_reason", inflated["problem"]),
    }
    return (
        triaged.withColumn("inflated", once(charsets.inflated(raw, encoding)))
        .withColumns(updates)
        .drop("inflated")
    )


def _null_if_rejected(value: Column) -> Column:
    return when(col("reject_reason").isNull(), value)


def _with_head(records: DataFrame, first_line: str) -> DataFrame:
    return records.withColumn("head", _head(first_line)).withColumn(
        "http_headers", _headers()
    )


def _with_response_head(records: DataFrame) -> DataFrame:
    return _with_head(records, http.STATUS_LINE).withColumns(_response_fields())


@reused
def _head(first_line: str) -> Column:
    return once(http.message_head(col("body"), first_line))


@reused
def _headers() -> Column:
    return once(http.parse_headers(col("head")))


@reused
def _response_fields() -> dict[str, Column]:
    fields = _parse_first_line(http.STATUS_LINE, "http_version", "status", "reason")
    content_type = http.first_header(col("http_headers"), "Content-Type")
    return fields | {
        "status": fields["status"].cast("int"),
        "content_type": content_type,
    }


@reused
def _payload() -> Column:
    return http.payload(http.after_head(col("body"), col("head")), col("http_headers"))


@reused
def _html() -> Column:
    return _null_if_rejected(
        charsets.decode_as(col("payload"), charsets.header_charset(col("content_type")))
    )


@reused
def _is_html() -> Column:
    return coalesce(col("content_type").startswith(HTML_TYPE), lit(False))


@reused
def _reject_reason() -> Column:
    return (
        when(col("record_type").isNull(), "no_type")
        .when(col("target_uri").isNull(), "no_uri")
        .when(col("head").isNull(), "bad_head")
        .when(~_is_html(), "not_html")
        .when(col("payload").isNull(), "bad_payload")
    )


def _parse_first_line(pattern: str, *names: str) -> dict[str, Column]:
    return {
        name: regexp_extract("head", pattern, group_index)
        for group_index, name in enumerate(names, start=1)
    }
