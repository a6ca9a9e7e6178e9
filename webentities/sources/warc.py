"""Streaming parser for a WARC file (ISO 28500). A task holds one record in memory at a time."""

import copy
import io
import re
import zlib
from collections.abc import Iterator
from contextlib import suppress
from typing import BinaryIO, NamedTuple

import pyarrow as pa

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 1 << 14
_BUFFER_BYTES = 4 << 20
_SEARCH_BYTES = 1 << 20
_RECORD_START = b"WARC/"
_SEPARATOR = b"\r\n\r\n"
_CONTENT_LENGTH_PATTERN = re.compile("0*([0-9]{1,18})")

# Start markers for a deflate-compressed gzip member and for a record in an uncompressed file.
_MEMBER_START_PATTERN = re.compile(_GZIP_MAGIC + b"\x08")
_PLAIN_START_PATTERN = re.compile(_RECORD_START + rb"[0-9]\.[0-9]\r\n")
_MAX_START_MARKER_BYTES = len(b"WARC/1.0\r\n")

# Maximum size of a Spark or Arrow binary value, minus headroom for the rest of the row and batch.
MAX_VALUE_BYTES = 2**31 - 2**26

# Larger bodies are only loaded into memory after a lookahead has verified their declared length.
_TRUSTED_BYTES = 8 << 20

Headers = list[tuple[str, str]]


class CorruptArchiveError(Exception):
    """Raised when the next bytes in the file do not form a complete record."""


class Record(NamedTuple):
    """A WARC record: its raw header block (``head``) through the blank line, its parsed headers and its body.

    ``body`` is None if it is too large for a binary column; ``outsize`` is then a cursor at its start.
    """

    head: bytes
    headers: Headers
    body: bytes | None
    body_bytes: int
    outsize: "Cursor | None"

    @property
    def n_bytes(self) -> int:
        """The record length in bytes, including the two trailing CRLFs."""
        return len(self.head) + self.body_bytes + len(_SEPARATOR)

    def body_chunks(self) -> Iterator[bytes]:
        """Iterate over the body in chunks, even if it is oversized. The file must still be open."""
        return (
            self.outsize.fork().chunks(self.body_bytes)
            if self.outsize
            else iter([self.body])
        )

    def chunks(self) -> Iterator[bytes]:
        """Yield the bytes of the entire record in chunks."""
        yield self.head
        yield from self.body_chunks()
        yield _SEPARATOR


class Cursor:
    """A read position in the uncompressed data of a plain or gzip-compressed archive, or a byte range of one.

    Methods raise :class:`CorruptArchiveError` on truncated or corrupt data. Storage errors
    propagate so that Spark retries the task.
    """

    def __init__(self, file: BinaryIO, start: int = 0, end: int | None = None):
        self._file = file
        self._offset = start
        self._end = file.seek(0, io.SEEK_END) if end is None else end
        self._stored = memoryview(b"")
        self._is_gzip = self._next_stored()[: len(_GZIP_MAGIC)] == _GZIP_MAGIC
        self._member = None
        self._member_start = start
        self._member_end = None
        self._damage = None
        # The uncompressed buffer (always from one member), the position in it, and its offset within the member.
        self._plain, self._at, self._n_before = b"", 0, 0

    def records(self) -> Iterator[Record]:
        """Yield all remaining records. Raises if any other data follows the last valid record."""
        while self.has_more():
            yield self.next_record()

    def next_record(self) -> Record:
        """Read the record at the current position."""
        if self._take(len(_RECORD_START)) != _RECORD_START:
            raise CorruptArchiveError("no record starts here")
        header_block = _RECORD_START + self._take(self._head_length())
        headers = _parse_headers(header_block)
        length_match = _CONTENT_LENGTH_PATTERN.fullmatch(
            dict(headers).get("Content-Length", "")
        )
        if length_match is None:
            raise CorruptArchiveError("record has no usable Content-Length")

        length = int(length_match[1])
        if length <= _TRUSTED_BYTES:
            body_cursor, body = None, self._take(length)
        else:
            body_cursor, body = self.fork(), None
            self.skip(length)
        if self._take(len(_SEPARATOR)) != _SEPARATOR:
            raise CorruptArchiveError("record doesn't end where its length says")
        if body_cursor and length <= MAX_VALUE_BYTES:
            body_cursor, body = None, body_cursor._take(length)
        return Record(header_block, headers, body, length, body_cursor)

    def has_more(self) -> bool:
        """Return whether any uncompressed bytes remain."""
        while self._at == len(self._plain):
            if self._damage:
                raise CorruptArchiveError(self._damage)
            if not self._next_stored():
                return False
            self._advance()
        return True

    def entry_point(self) -> tuple[int, int]:
        """Return the nearest file offset from which the next byte can be read, and the uncompressed bytes to skip."""
        self.has_more()
        bytes_consumed = self._n_before + self._at
        return (
            (self._member_start, bytes_consumed)
            if self._is_gzip
            else (self._member_start + bytes_consumed, 0)
        )

    def exit_point(self) -> int:
        """Return the file offset after the last byte read, or after its gzip member (the range end if corrupt)."""
        if not self._is_gzip:
            return self._member_start + self._n_before + self._at
        if self._member_end is None:
            lookahead = self if self._member.eof else self.fork()
            while not (lookahead._member.eof or lookahead._damage):
                lookahead._advance()
            self._member_end = self._end if lookahead._damage else lookahead._offset
        return self._member_end

    def fork(self) -> "Cursor":
        """Return an independent cursor at the same position."""
        clone = copy.copy(self)
        if self._member and not self._member.eof:
            clone._member = self._member.copy()
        return clone

    def chunks(self, size: int) -> Iterator[bytes]:
        """Yield the next ``size`` bytes in chunks of bounded length."""
        while size:
            if not self.has_more():
                raise CorruptArchiveError("file ends inside a record")
            chunk = self._plain[self._at : self._at + size]
            self._at, size = self._at + len(chunk), size - len(chunk)
            yield chunk

    def skip(self, size: int) -> None:
        """Read and discard the next ``size`` bytes."""
        for _ in self.chunks(size):
            pass

    def _take(self, size: int) -> bytes:
        return b"".join(self.chunks(size))

    def _head_length(self) -> int:
        """Return the number of bytes up to and including the next blank line."""
        separator_pos = self._plain.find(_SEPARATOR, self._at)
        if separator_pos >= 0:
            return separator_pos + len(_SEPARATOR) - self._at
        bytes_scanned, tail = 0, b""
        for chunk in self.fork().chunks(MAX_VALUE_BYTES):
            buffer = tail + chunk
            if (separator_pos := buffer.find(_SEPARATOR)) >= 0:
                return bytes_scanned - len(tail) + separator_pos + len(_SEPARATOR)
            bytes_scanned = bytes_scanned + len(chunk)
            tail = buffer[1 - len(_SEPARATOR) :]
        raise CorruptArchiveError("record header doesn't end")

    def _next_stored(self) -> memoryview:
        if not self._stored and self._offset < self._end:
            self._file.seek(self._offset)
            self._stored = memoryview(
                self._file.read(min(_BUFFER_BYTES, self._end - self._offset))
            )
        return self._stored[:_READ_BYTES]

    def _advance(self) -> None:
        """Refill the uncompressed buffer from the next chunk of the file."""
        stored = self._next_stored()
        self._n_before, self._at = self._n_before + len(self._plain), 0
        self._plain = self._inflate(stored) if self._is_gzip else bytes(stored)
        bytes_consumed = len(stored) - (
            len(self._member.unused_data) if self._is_gzip else 0
        )
        self._stored, self._offset = (
            self._stored[bytes_consumed:],
            self._offset + bytes_consumed,
        )
        if self._is_gzip and not (
            self._damage or self._member.eof or self._next_stored()
        ):
            self._damage = "gzip data is cut off"

    def _inflate(self, stored: memoryview) -> bytes:
        if self._member is None or self._member.eof:
            self._member, self._n_before = zlib.decompressobj(_GZIP_WBITS), 0
            self._member_start, self._member_end = self._offset, None
        snapshot = self._member.copy()
        with suppress(zlib.error):
            return self._member.decompress(stored)
        # zlib discards all output from a failed call, so replay the corrupt chunk byte by byte.
        self._member, self._damage, recovered = (
            snapshot.copy(),
            "corrupt gzip data",
            bytearray(),
        )
        with suppress(zlib.error):
            for i in range(len(stored)):
                recovered += snapshot.decompress(stored[i : i + 1])
        return bytes(recovered)


def next_record_start(file: pa.NativeFile, first: int, limit: int) -> int | None:
    """Return the offset of the first candidate record boundary in ``[first, limit)``, if any.

    The match may be a false positive, because a record's body can itself contain an archive.
    """
    is_gzip = file.read_at(len(_GZIP_MAGIC), 0) == _GZIP_MAGIC
    pattern = _MEMBER_START_PATTERN if is_gzip else _PLAIN_START_PATTERN
    limit = min(limit, file.size())
    for offset in range(first, limit, _SEARCH_BYTES):
        size = min(_SEARCH_BYTES, limit - offset)
        for match in pattern.finditer(
            file.read_at(size + _MAX_START_MARKER_BYTES, offset)
        ):
            start = offset + match.start()
            if match.start() < size and (
                not is_gzip or _inflates_to_record(file.read_at(_READ_BYTES, start))
            ):
                return start
    return None


def _inflates_to_record(data: bytes) -> bool:
    try:
        return (
            zlib.decompressobj(_GZIP_WBITS).decompress(data, len(_RECORD_START))
            == _RECORD_START
        )
    except zlib.error:
        return False


def _parse_headers(header_block: bytes) -> Headers:
    try:
        lines = [
            line.decode().split(":", 1) for line in header_block.split(b"\r\n")[1:-2]
        ]
        return [(name.strip(" \t"), value.strip(" \t")) for name, value in lines]
    except ValueError as error:
        raise CorruptArchiveError("malformed record header") from error
