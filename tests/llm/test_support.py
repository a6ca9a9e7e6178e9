"""Tests for the word tokenization, hashing and corpus-wide counting utilities used by the operators."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import make_documents, random_words, words
from tests.support import assert_same_rows, final_plan
from webentities.llm.support.arrays import iter_slices
from webentities.llm.support.blocks import (
    DocumentBlocks,
    estimate_key_counts,
    originals,
)
from webentities.llm.support.hashing import PerfectHash, hash_values
from webentities.llm.support.words import RollingHasher, WordBatch

TEXTS = st.lists(st.none() | st.text("ab\0é \n\x0b\x1c", max_size=40), max_size=8)


@given(TEXTS)
def test_sliced_batch_tokenization_matches_regex(texts):
    batch = WordBatch(pa.array(["before", *texts, "after"])[1:-1])
    expected = [word.encode() for text in texts for word in words(text)]
    assert [
        batch.data[start:end].tobytes() for start, end in zip(batch.starts, batch.ends)
    ] == expected
    assert batch.counts.tolist() == [len(words(text)) for text in texts]
    assert (
        len(set(zip(batch.hashes(), expected)))
        == len(set(batch.hashes()))
        == len(set(expected))
    )


@given(st.lists(st.sampled_from("ab"), min_size=1, max_size=24))
def test_rolling_hashes_match_only_for_equal_ngrams(tokens):
    spans = [
        (start, length)
        for start in range(len(tokens))
        for length in range(1, len(tokens) - start + 1)
    ]
    hashes = RollingHasher(hash_values(pa.array(tokens))).hash(*np.array(spans).T)
    ngrams = [tuple(tokens[start : start + length]) for start, length in spans]
    assert len(set(zip(hashes, ngrams))) == len(set(hashes)) == len(set(ngrams))


@given(TEXTS, st.integers(1, 50))
def test_slices_cover_batch_and_exceed_target_size_by_at_most_one_row(
    texts, target_bytes
):
    chunks = [
        chunk.to_pylist()
        for chunk in iter_slices(pa.array(texts, pa.string()), target_bytes)
    ]
    assert sum(chunks, []) == texts
    assert all(
        len("".join(filter(None, chunk[:-1])).encode()) < target_bytes
        for chunk in chunks
    )


@pytest.mark.parametrize("n_keys", [1, 2, 50_000])
def test_perfect_hash_is_minimal(n_keys):
    keys = np.arange(2 * n_keys, dtype=np.uint64)
    slots = PerfectHash(keys[:n_keys]).slots(keys)
    assert sorted(slots[:n_keys]) == list(range(n_keys)) and set(slots) == set(
        range(n_keys)
    )


@pytest.mark.parametrize(
    ("block_bytes", "is_relayed"), [(4000, False), (1000, True), (200, True)]
)
def test_each_block_receives_corpus_wide_key_counts(spark, block_bytes, is_relayed):
    def lookup_key_counts(block, repeated_keys):
        batch = WordBatch(originals(block)["text"])
        return pa.table(
            {
                "key": batch.hashes().view(np.int64),
                "n": estimate_key_counts(repeated_keys, batch.hashes()),
            }
        )

    texts = [" ".join(["hot", *random_words(seed, 30, 2000)]) for seed in range(100)]
    blocks = DocumentBlocks(make_documents(spark, texts + texts[:3]), block_bytes)
    assert (blocks.relay_span > 1) == is_relayed
    expected_counts = Counter(
        WordBatch(pa.array(texts)).hashes().view(np.int64).tolist()
    )
    result = blocks.apply(
        lookup_key_counts,
        "key bigint, n int",
        blocks.repeated_keys(lambda texts: WordBatch(texts).hashes()),
    )
    assert_same_rows(result.distinct(), expected_counts.items())
    assert_same_rows(blocks.copies, [(100, 0), (101, 1), (102, 2)])


def test_relays_limit_shuffle_records_and_hash_each_block_once(spark):
    blocks = DocumentBlocks(
        make_documents(
            spark, [" ".join(random_words(seed, 100, 2000)) for seed in range(200)]
        ),
        block_bytes=1000,
    )
    repeated_keys_df = blocks.repeated_keys(lambda texts: WordBatch(texts).hashes())
    assert blocks.count > 100
    assert len(repeated_keys_df.collect()) < 1.5 * blocks.count**1.5
    assert final_plan(repeated_keys_df).count("unpack(") == 1
