"""Parse HTTP/1.x messages stored in a binary column.

The message head (start line and headers) is decoded as ISO-8859-1, which maps each byte to one
character. String lengths are therefore byte offsets into the message, and decoding never fails.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    btrim,
    concat,
    conv,
    decode,
    encode,
    get,
    instr,
    least,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    sequence,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    when,
)

from webentities.functions.evaluation import bind

_LATIN_1 = "ISO-8859-1"
_CRLF = "\r\n"
_EMPTY_LINE = "\n\r\n"

STATUS_LINE = r"\A(HTTP/[0-9]\.[0-9]) ([0-9]{3})(?: ([^\n]*?))?\r?\n"
REQUEST_LINE = r"\A([A-Z]++) ([^ \n]++) (HTTP/[0-9]\.[0-9])\r?\n"

# Header lines (containing a colon) or continuation lines, followed by an empty line.
_HEADER_BLOCK = r"(?![ \t])(?:(?:[ \t]|[^:\n]*+:)[^\n]*+\n)*+\r?\n"
_HEADER_FIELD = r"(?<=\n)[^:\n]*+:[^\n]*+\n(?:[ \t][^\n]*+\n)*+"
_LINE = r"([^\n]*?)\r?\n"
_ENDS_IN_CHUNKED = r"(?i)(?:\A|,)[ \t]*chunked[ \t]*\z"
_CHUNK_SIZE = r"(?s)\A0*([0-9A-Fa-f]{1,8})(?:;.*)?\z"
_LINES_PER_SEGMENT = 512


def message_head(message: Column, start_line_regex: str) -> Column:
    """Return the text up to and including the first empty line, or null if the head is malformed."""
    # The head never extends past an empty line, so skip decoding the payload after it.
    before_empty_line = substring_index(message.cast("string"), _EMPTY_LINE, 1)
    prefix = substr(message, lit(1), octet_length(before_empty_line) + len(_EMPTY_LINE))
    return get(
        regexp_extract_all(
            decode(prefix, _LATIN_1), lit(start_line_regex + _HEADER_BLOCK), 0
        ),
        0,
    )


def after_head(message: Column, head: Column) -> Column:
    """Return the raw message body: the bytes after the head."""
    return substr(message, length(head) + 1)


def parse_headers(head: Column) -> Column:
    """Parse and unfold headers into ``array<struct<name, value>>``, preserving order and duplicates."""

    def parse_field(field: Column) -> Column:
        lines = regexp_extract_all(substr(field, instr(field, ":") + 1), lit(_LINE), 1)
        return struct(
            _trim(substring_index(field, ":", 1)).alias("name"),
            array_join(transform(lines, _trim), " ").alias("value"),
        )

    return transform(regexp_extract_all(head, lit(_HEADER_FIELD), 0), parse_field)


def header_values(headers: Column, name: str) -> Column:
    """Return all values of a header, matching its name case-insensitively."""
    return F.filter(
        headers, lambda header: header["name"].rlike(rf"(?i)\A\Q{name}\E\z")
    )["value"]


def first_header(headers: Column, name: str) -> Column:
    """Return the first value of a header, or null if it is missing."""
    return get(header_values(headers, name), 0)


def framing(headers: Column) -> Column:
    """Return how the payload is delimited: ``chunked``, ``length`` or ``to_end``."""
    transfer_encoding = first_header(headers, "Transfer-Encoding")
    return (
        when(transfer_encoding.rlike(_ENDS_IN_CHUNKED), "chunked")
        .when(
            transfer_encoding.isNull() & _declared_length(headers).isNotNull(), "length"
        )
        .otherwise("to_end")
    )


def payload(body: Column, headers: Column) -> Column:
    """Extract the payload from a raw message body, or return null if its chunking or length is invalid."""

    def take_bytes(size: Column) -> Column:
        return when(size <= length(body), substr(body, lit(1), size))

    def decode_body(framing_type: Column) -> Column:
        return (
            when(framing_type == "chunked", _decode_chunked(body))
            .when(
                framing_type == "length",
                bind(_declared_length(headers).try_cast("int"), take_bytes),
            )
            .otherwise(body)
        )

    return bind(framing(headers), decode_body)


def _trim(text: Column) -> Column:
    return btrim(text, lit(" \t"))


def _declared_length(headers: Column) -> Column:
    lengths = header_values(headers, "Content-Length")
    return try_element_at(
        F.filter(lengths, lambda value: value.rlike(r"\A[0-9]+\z")), lit(-1)
    )


def _decode_chunked(body: Column) -> Column:
    """Decode chunked transfer encoding.

    Size lines and chunks both end in CRLF, so each chunk consists of the CRLF-separated lines
    between its size line and the next.
    """

    def join_chunks(lines: Column, size_line_nos: Column) -> Column:
        def extract_chunk(start: Column, chunk_index: Column) -> Column:
            n_lines = get(size_line_nos, chunk_index + 1) - start - 1
            return array_join(F.slice(lines, start + 1, n_lines), _CRLF)

        return encode(array_join(transform(size_line_nos, extract_chunk), ""), _LATIN_1)

    return bind(
        split(decode(body, _LATIN_1), _CRLF),
        lambda lines: bind(
            _find_chunk_size_lines(lines),
            lambda size_line_nos: join_chunks(lines, size_line_nos),
        ),
    )


def _find_chunk_size_lines(lines: Column) -> Column:
    """Return the 1-based positions of the size lines through the terminating 0, or null if it is never reached.

    The ``due`` field counts the bytes remaining in the current chunk, including its CRLF. It is 0
    when a size line is expected, and stays negative or null once the framing is invalid.
    """

    def make_state(
        line_no: Column,
        bytes_remaining: Column,
        size_line_nos: Column,
        is_closed: Column,
    ) -> Column:
        fields = {
            "line_no": line_no,
            "due": bytes_remaining,
            "found": size_line_nos,
            "closed": is_closed,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def scan_line(acc: Column, line: Column) -> Column:
        line_no = acc["line_no"] + 1
        size_line_state = bind(
            conv(regexp_extract(line, _CHUNK_SIZE, 1), 16, 10).cast("long"),
            lambda size: make_state(
                line_no, size + 2, array_append(acc["found"], line_no), size == 0
            ),
        )
        data_line_state = make_state(
            line_no, acc["due"] - length(line) - 2, acc["found"], lit(False)
        )
        return (
            when(acc["closed"], acc)
            .when(acc["due"] == 0, size_line_state)
            .otherwise(data_line_state)
        )

    # Appending copies the array, so each segment of lines accumulates into its own short array.
    def scan_segment(acc: Column, first_line_no: Column) -> Column:
        n_terminated_lines = least(
            lit(_LINES_PER_SEGMENT), F.size(lines) - first_line_no
        )
        return aggregate(
            F.slice(lines, first_line_no, n_terminated_lines),
            make_state(acc["line_no"], acc["due"], empty_array, acc["closed"]),
            scan_line,
            lambda segment_acc: segment_acc.withField(
                "found", concat(acc["found"], segment_acc["found"])
            ),
        )

    empty_array = array().cast("array<int>")
    initial_state = make_state(lit(0), lit(0).cast("long"), empty_array, lit(False))
    segment_starts = sequence(lit(1), F.size(lines), lit(_LINES_PER_SEGMENT))
    return aggregate(
        segment_starts,
        initial_state,
        scan_segment,
        lambda acc: when(acc["closed"], acc["found"]),
    )
