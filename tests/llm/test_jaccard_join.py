"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_matches_sql,
    make_documents,
    random_words,
    with_conflicting_columns,
    words,
)
from tests.llm.graphs import min_reachable_nodes
from tests.support import assert_same_rows
from webentities.llm import jaccard_join, jobs, jobs_sql
from webentities.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
    shares_at_least,
    similar_pairs,
)


def shingle_sets_and_edges(texts, config):
    def build_shingles(tokens):
        starts = range(max(len(tokens) - config.shingle_words + 1, bool(tokens)))
        return {tuple(tokens[start : start + config.shingle_words]) for start in starts}

    sets = [build_shingles(words(ascii_lower(text))) for text in texts]
    edges = [
        (left, right)
        for left, right in combinations(range(len(sets)), 2)
        if sets[left]
        and 100 * len(sets[left] & sets[right])
        >= config.percent * len(sets[left] | sets[right])
    ]
    return sets, edges


def all_pairs_groups(texts, config):
    sets, edges = shingle_sets_and_edges(texts, config)
    return list(
        zip(range(len(sets)), map(len, sets), min_reachable_nodes(len(sets), edges))
    )


def apply_random_edits(tokens, n_edits, seed):
    tokens, rng = list(tokens), random.Random(seed)
    for _ in range(n_edits):
        pos = rng.randrange(len(tokens))
        tokens[pos : pos + rng.randrange(3)] = random_words(
            rng.randrange(50), rng.randrange(3)
        )
    return tokens


def test_job_matches_sql(spark, corpus_dir):
    assert_matches_sql(
        jobs.jaccard_join(spark, corpus_dir), jobs_sql.SHINGLE_COMPONENTS, corpus_dir
    )


@pytest.mark.parametrize(
    "likeness", [SimilarityConfig(), SimilarityConfig(2, 90), SimilarityConfig(3, 100)]
)
def test_incrementally_edited_texts_near_threshold_match_all_pairs(spark, likeness):
    rng, texts = random.Random(0), [
        random_words(seed, 20 + 4 * seed) for seed in range(25)
    ]
    for seed in range(400):
        texts.append(apply_random_edits(rng.choice(texts), rng.randrange(4), seed))
    texts = [" ".join(tokens) for tokens in texts] + EDGE_CASE_TEXTS
    rng.shuffle(texts)
    result = near_duplicate_groups(
        make_documents(spark, texts), likeness, block_bytes=10_000
    )
    assert_same_rows(result, all_pairs_groups(texts, likeness))


def test_frequent_shingles_with_split_posting_lists_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_LARGE_GROUP", 2)
    monkeypatch.setattr(jaccard_join, "_PART_POSTINGS", 5)
    texts = [" ".join(random_words(seed, 6 + seed % 9, 30)) for seed in range(400)]
    config = SimilarityConfig(1, 60)
    expected = all_pairs_groups(texts, config)
    assert 50 < len({row[2] for row in expected}) < 390
    assert_same_rows(
        near_duplicate_groups(make_documents(spark, texts), config), expected
    )


def test_similar_pairs_returns_all_edges_between_distinct_texts(spark):
    texts = list(
        dict.fromkeys(
            " ".join(apply_random_edits(random_words(seed % 5, 90), seed % 4, seed))
            for seed in range(200)
        )
    )
    expected = [
        (right, left, False)
        for left, right in shingle_sets_and_edges(texts, SimilarityConfig())[1]
    ]
    assert_same_rows(
        similar_pairs(make_documents(spark, [*texts, texts[3]])),
        [*expected, (len(texts), 3, True)],
    )


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        random_words(0, 104),
        random_words(0, 79),
        random_words(1, 104),
        random_words(1, 78),
    ]
    result = near_duplicate_groups(make_documents(spark, map(" ".join, texts)))
    assert_same_rows(result, [(0, 100, 0), (1, 75, 0), (2, 100, 2), (3, 74, 3)])


def test_large_group_yields_few_candidates_per_document_each_verified_once(
    spark, monkeypatch
):
    candidate_pairs = []
    original_verified = jaccard_join._PrefixJoin._verified

    def record_candidates(join, pairs):
        candidate_pairs.extend(map(frozenset, pairs.collect()))
        return original_verified(join, pairs)

    monkeypatch.setattr(jaccard_join._PrefixJoin, "_verified", record_candidates)
    texts = [
        " ".join(apply_random_edits(random_words(0, 150), 3, seed))
        for seed in range(600)
    ]
    assert_same_rows(
        near_duplicate_groups(make_documents(spark, texts)),
        all_pairs_groups(texts, SimilarityConfig()),
    )
    assert len(set(candidate_pairs)) == len(candidate_pairs) < 3 * len(texts)


def test_drop_near_duplicates_keeps_first_per_group_and_preserves_columns(spark):
    text = " ".join(random_words(0, 60))
    df = make_documents(
        spark,
        [text, text, text + " more", "other", text, None, None],
        [4, 4, 2, 9, None, 5, 6],
    )
    df = with_conflicting_columns(df, "component_id", "n_shingles", "block")
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "component_id"),
        [(doc_id, "mine") for doc_id in (2, 5, 6, 9)],
    )


@given(st.sets(st.integers(0, 40)), st.sets(st.integers(0, 40)), st.integers(1, 20))
def test_suffix_filter_matches_exact_overlap_check(left, right, min_overlap):
    arrays = (np.array(sorted(members), np.int64) for members in (left, right))
    assert shares_at_least(*arrays, min_overlap) == (len(left & right) >= min_overlap)
