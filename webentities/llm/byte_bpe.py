"""Byte-level BPE encoding and decoding using the ranks in a ``.tiktoken`` file.

Most pre-tokens are already in the vocabulary and are looked up in batches with a minimal perfect hash.
The rest are merged using a linked list of their bytes and a min-heap of pair ranks, so even a
multi-megabyte pre-token takes O(n log n) time.
"""

import base64
import os
import re
from array import array
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from webentities.llm.support.arrays import to_binary_array, flatten_bytes, offsets
from webentities.llm.support.frames import map_slices, with_struct_fields
from webentities.llm.support.hashing import PerfectHash, hash_values
from webentities.sources.filesystem import is_url, join, read_text, stored_bytes

# Pre-tokenization pattern expected by the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+|[\s]+(?![^\s])|[\s]+"""

# Unicode White_Space characters, which define the pattern's whitespace class.
_WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# Every task holds the vocabulary in memory; this limit allows about a million tokens.
MAX_FILE_BYTES = 32 << 20

# Each task caches the ids of out-of-vocabulary pre-tokens and clears the cache when it exceeds this size.
_CACHE_MAX_BYTES = 64 << 20
_CACHE_ENTRY_OVERHEAD = 130

# Bytes that can start a whitespace character in UTF-8.
_MAY_BE_WHITESPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from each token to its rank, which is also its id. All 256 bytes must be tokens."""

    ranks: dict[bytes, int]

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        if len(set(self.ranks.values())) < len(self.ranks):
            raise ValueError("Two tokens have the same rank.")

    @classmethod
    def load(
        cls, spark: SparkSession, name: str, folder: str | None = None
    ) -> "Vocabulary":
        """Read ``<name>.tiktoken`` from a local folder or a URL, defaulting to ``$TOKENIZER_DIR``."""
        folder = folder or os.environ["TOKENIZER_DIR"]
        path = join(
            folder if is_url(folder) else f"file://{os.path.abspath(folder)}",
            f"{name}.tiktoken",
        )
        if stored_bytes(spark, path) > MAX_FILE_BYTES:
            raise ValueError(f"{path} is too large to send to every task.")
        lines = map(str.split, read_text(spark, path).splitlines())
        return cls({base64.b64decode(line[0]): int(line[1]) for line in lines if line})

    def token_ids(self, text: Column) -> Column:
        """Encode text as token ids, without special tokens. Null text yields an empty array."""
        return map_slices(text, lambda: _Encoder(self.ranks).encode, "array<int>")

    def token_count(self, text: Column) -> Column:
        """Count the :meth:`token_ids` of a text without transferring the ids out of the task."""

        def make_counter():
            encoder = _Encoder(self.ranks)
            return lambda texts: encoder.encode(texts).value_lengths().cast(pa.int64())

        return map_slices(text, make_counter, "bigint")

    def decoded(self, ids: Column) -> Column:
        """Decode token ids to bytes, or return null if the array is null or contains a null or unknown id."""
        return map_slices(
            ids.cast("array<int>"), lambda: _Decoder(self.ranks).decode, "binary"
        )


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``token_ids`` column that encodes each row's full ``text``.

    Null and empty texts yield an empty array. Pairs of equal rank are merged leftmost first. Rows are
    encoded independently, including duplicates, with no shuffle. Other columns pass through, but an
    existing ``token_ids`` column is overwritten.
    """
    return documents.withColumn("token_ids", vocabulary.token_ids(col("text")))


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``decoded`` column with the bytes of each row's ``token_ids``; the exact inverse of :func:`encode`."""
    return encoded.withColumn("decoded", vocabulary.decoded(col("token_ids")))


def round_trip(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Run :func:`encode` and :func:`decode` in one Python worker, so the exported ids can be verified.

    Adds ``n_tokens``, ``decoded`` and ``packed_ids``. The ids are packed as little-endian unsigned
    32-bit integers, the on-disk format that trainers read.
    """

    def make_batch_fn():
        encoder = _Encoder(vocabulary.ranks)
        decoder = _Decoder(vocabulary.ranks)

        def encode_and_decode(texts: pa.Array) -> pa.StructArray:
            ids = encoder.encode(texts)
            packed = to_binary_array(
                ids.flatten().to_numpy().astype("<u4").view(np.uint8),
                4 * _list_offsets(ids),
            )
            columns = [
                ids.value_lengths().cast(pa.int64()),
                packed.cast(pa.binary()),
                decoder.decode(ids),
            ]
            return pa.StructArray.from_arrays(
                columns, ["n_tokens", "packed_ids", "decoded"]
            )

        return encode_and_decode

    schema = "n_tokens bigint, packed_ids binary, decoded binary"
    return with_struct_fields(documents, map_slices(col("text"), make_batch_fn, schema))


class _Encoder:
    """Encodes each distinct pre-token in a batch once, by vocabulary lookup with a fallback to cached BPE merges."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._byte_ids = [ranks[bytes([byte])] for byte in range(256)]
        self._byte_pair_ranks = [
            [ranks.get(bytes([left, right])) for right in range(256)]
            for left in range(256)
        ]
        self._split = re.compile(_expand_unicode_classes(SPLIT_PATTERN)).findall
        self._memo: dict[bytes, bytes] = {}
        self._memo_bytes = 0
        tokens = pa.array(ranks.keys(), pa.binary())
        self._index = PerfectHash(hash_values(tokens))
        slot_order = np.argsort(self._index.slots(hash_values(tokens)))
        self._tokens = tokens.take(slot_order)
        self._ids = np.fromiter(ranks.values(), np.int32)[slot_order]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text.

        A space before a non-whitespace character always starts a pre-token. Texts are first split into
        chunks at these positions, so the split pattern only runs on distinct chunks.
        """
        data, text_offsets = flatten_bytes(texts)
        is_chunk_start = np.zeros(len(data) + 1, bool)
        is_chunk_start[: max(len(data) - 1, 0)] = (
            data[:-1] == 0x20
        ) & ~_MAY_BE_WHITESPACE[data[1:]]
        is_chunk_start[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_chunk_start)
        chunks = to_binary_array(data, chunk_offsets).dictionary_encode()

        split = pa.array(
            map(self._split, chunks.dictionary.cast(pa.string()).to_numpy(False)),
            pa.list_(pa.string()),
        )
        pieces = split.values.cast(pa.binary()).dictionary_encode()
        chunk_ids = _concat_lists(
            self._piece_ids(pieces.dictionary).take(pieces.indices),
            split.offsets.to_numpy(),
        )
        return _concat_lists(
            chunk_ids.take(chunks.indices), np.searchsorted(chunk_offsets, text_offsets)
        )

    def _piece_ids(self, pieces: pa.Array) -> pa.ListArray:
        slots = self._index.slots(hash_values(pieces))
        in_vocabulary = pc.equal(self._tokens.take(slots), pieces).to_numpy(False)
        hits = np.flatnonzero(in_vocabulary)
        misses = np.flatnonzero(~in_vocabulary)
        hit_ids = pa.ListArray.from_arrays(
            np.arange(len(hits) + 1), self._ids[slots[hits]]
        )
        packed = [
            self._memo.get(piece) or self._learn(piece)
            for piece in pieces.take(misses).to_numpy(False)
        ]
        data, byte_offsets = flatten_bytes(pa.array(packed, pa.binary()))
        merged_ids = pa.ListArray.from_arrays(byte_offsets // 4, data.view(np.int32))
        return pa.concat_arrays([hit_ids, merged_ids]).take(
            np.argsort(np.concatenate([hits, misses]))
        )

    def _learn(self, piece: bytes) -> bytes:
        if self._memo_bytes > _CACHE_MAX_BYTES:
            self._memo, self._memo_bytes = {}, 0
        packed = self._memo[piece] = array("i", self._merge(piece)).tobytes()
        self._memo_bytes += len(piece) + len(packed) + _CACHE_ENTRY_OVERHEAD
        return packed

    def _merge(self, piece: bytes) -> list[int]:
        """Apply BPE merges to an out-of-vocabulary pre-token and return its token ids.

        Linked list nodes are identified by their start offset. Each heap entry packs the rank of an adjacent
        pair and the offset of its left node into one integer. Stale entries are skipped when popped.
        """
        get_rank, size = self._ranks.get, len(piece)
        ids = [self._byte_ids[byte] for byte in piece]
        next_starts = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        pair_ranks = [
            self._byte_pair_ranks[left][right] for left, right in pairwise(piece)
        ] + [None]
        heap = [
            rank * size + start
            for start, rank in enumerate(pair_ranks)
            if rank is not None
        ]
        heapify(heap)
        while heap:
            rank, start = divmod(heappop(heap), size)
            if pair_ranks[start] != rank:
                continue
            middle = next_starts[start]
            prev_start = prev_starts[start]
            end = next_starts[start] = next_starts[middle]
            ids[start], prev_starts[end] = rank, start
            ids[middle] = pair_ranks[middle] = pair_ranks[start] = None
            if start:
                pair_ranks[prev_start] = rank = get_rank(piece[prev_start:end])
                if rank is not None:
                    heappush(heap, rank * size + prev_start)
            if end < size:
                pair_ranks[start] = rank = get_rank(piece[start : next_starts[end]])
                if rank is not None:
                    heappush(heap, rank * size + start)
        return [token_id for token_id in ids if token_id is not None]


class _Decoder:
    """Maps token ids back to their bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self._tokens = pa.array(ranks.keys(), pa.large_binary())
        self._ids = pa.array(ranks.values(), pa.int32())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        tokens = self._tokens.take(pc.index_in(ids.flatten(), self._ids))
        grouped = pa.ListArray.from_arrays(
            _list_offsets(ids), tokens, mask=ids.is_null()
        )
        return pc.binary_join(grouped, pa.scalar(b"", pa.large_binary())).cast(
            pa.binary()
        )


def _expand_unicode_classes(pattern: str) -> str:
    """Replace the Unicode classes in a pattern with explicit character ranges.

    The ranges come from Arrow, whose Unicode version matches tiktoken's; Python's is older, the regex module's newer.
    """
    codes = np.r_[:0xD800, 0xE000:0x110000].astype("<u4")
    data = np.frombuffer(codes.tobytes().decode("utf-32-le").encode(), np.uint8)
    characters = to_binary_array(
        data, np.append(np.flatnonzero(data >> 6 != 2), len(data))
    ).cast(pa.string())
    for name, is_member in (
        (r"\p{L}", pc.utf8_is_alpha),
        (r"\p{N}", pc.utf8_is_numeric),
    ):
        ranges = np.flatnonzero(
            np.diff(is_member(characters).to_numpy(False), prepend=False)
        ).reshape(-1, 2)
        pattern = pattern.replace(
            name,
            "".join(
                f"{chr(codes[start])}-{chr(codes[end - 1])}" for start, end in ranges
            ),
        )
    return pattern.replace(r"\s", _WHITE_SPACE)


def _list_offsets(batch: pa.ListArray) -> np.ndarray:
    return offsets(batch.value_lengths().fill_null(0).to_numpy())


def _concat_lists(lists: pa.ListArray, group_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between consecutive ``group_offsets``."""
    return pa.ListArray.from_arrays(lists.offsets.take(group_offsets), lists.values)
