"""Tests for substring deduplication against a brute-force sliding-window reference."""

import random

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    make_documents,
    random_words,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, final_plan, collect_rows
from webentities.llm import jobs, jobs_sql
from webentities.llm.substring_dedup import AnchorScheme, remove_repeats


def expected_deduplicated_words(texts, window_size):
    seen = set()
    for tokens in map(words, texts):
        removed_positions = set()
        for start in range(len(tokens) - window_size + 1):
            ngram = tuple(tokens[start : start + window_size])
            if ngram in seen:
                removed_positions.update(range(start, start + window_size))
            seen.add(ngram)
        yield [
            word
            for position, word in enumerate(tokens)
            if position not in removed_positions
        ]


def test_job_matches_sql(spark, corpus_dir):
    assert_matches_sql(
        jobs.substring_dedup(spark, corpus_dir), jobs_sql.DEDUPLICATED_WORDS, corpus_dir
    )


def test_removes_full_window_matches_at_any_offset_and_keeps_shorter_ones(spark):
    texts = []
    for case in range(2 * 13 * 13):
        passage = random_words(case, 20 - case // 169)
        texts += [
            [f"a{case}"] * (case % 13) + passage,
            [f"b{case}"] * (case // 13 % 13) + passage + ["end"],
        ]
    result = remove_repeats(make_documents(spark, map(" ".join, texts))).orderBy(
        "doc_id"
    )
    assert [row.n_removed for row in result.collect()] == [0, 20] * 169 + [0, 0] * 169


@pytest.mark.parametrize(
    "anchoring",
    [AnchorScheme(), AnchorScheme(9, 7, (1, 2, 4)), AnchorScheme(3, 3, (0, 1))],
)
def test_matches_reference_with_small_vocabulary_and_many_blocks(spark, anchoring):
    texts = [
        " ".join(random_words(seed, random.Random(seed).randrange(150), 2))
        for seed in range(120)
    ] + EDGE_CASE_TEXTS
    texts += texts[:20]
    result = (
        remove_repeats(make_documents(spark, texts), anchoring, block_bytes=2000)
        .orderBy("doc_id")
        .collect()
    )
    assert [words(row.text) for row in result] == list(
        expected_deduplicated_words(texts, anchoring.window)
    )
    assert all(
        row.n_removed == sum(span.end - span.start for span in row.removed)
        for row in result
    )


def test_preserves_whitespace_and_extra_columns(spark):
    passage = " ".join(random_words(0, 25))
    df = make_documents(
        spark, [passage, f"Head\tline\n{passage}\n\nLast  words ", None], [-5, 2**40, 3]
    )
    result = remove_repeats(
        with_conflicting_columns(df, "block", "is_copy", "cut", "N_WORDS")
    ).orderBy("doc_id")
    assert collect_rows(
        result.select("text", "n_words", "removed", "block", "cut", "`dotted.name`")
    ) == [
        (passage, 25, [], "mine", "mine", "mine"),
        (None, 0, [], "mine", "mine", "mine"),
        (
            "Head\tline\nLast  words ",
            29,
            [{"start": 2, "end": 27}],
            "mine",
            "mine",
            "mine",
        ),
    ]


def test_deduplicates_by_doc_id_and_drops_null_ids(spark):
    text = " ".join(random_words(0, 30))
    result = remove_repeats(
        make_documents(spark, [text, text, "z", text, text], [1, 1, 1, None, 2])
    )
    assert_same_rows(result.select("doc_id", "n_removed"), [(1, 0), (2, 30)])


def test_texts_are_shuffled_once_for_all_passes(spark, corpus_dir):
    plan = final_plan(
        remove_repeats(spark.read.parquet(f"{corpus_dir}/documents.parquet"))
    )
    assert plan.count("documents.parquet") == 1


@pytest.mark.parametrize("settings", [(20, 13, (0, 1, 2, 3)), (5, 7, (0, 1, 3))])
def test_rejects_anchor_schemes_that_could_miss_a_window(settings):
    with pytest.raises(ValueError):
        AnchorScheme(*settings)
