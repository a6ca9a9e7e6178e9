"""Tests for incrementally maintained token totals against a full recount of the final corpus."""

import random
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows
from webentities.llm import byte_bpe
from webentities.llm.token_counts import (
    TokenTotals,
    count_tokens,
    delete_deltas,
    insert_deltas,
    update_deltas,
    word_count,
)

COUNTS_SCHEMA = "source string, lang string, tokenizer string, n_tokens bigint"


@pytest.fixture
def totals(spark, tmp_path):
    return TokenTotals(spark, str(tmp_path / "totals"))


def test_every_row_is_counted_by_every_tokenizer(spark, vocabulary):
    df = with_conflicting_columns(
        make_documents(spark, EDGE_CASE_TEXTS, [None, 1, 1, *range(2, 99)]),
        "tokenizer",
        "n_tokens",
        "counts",
    )
    encoded = byte_bpe.encode(df, vocabulary).collect()
    expected = [(row.doc_id, "words", len(words(row.text))) for row in encoded]
    expected += [(row.doc_id, "bpe", len(row.token_ids)) for row in encoded]
    counts_df = count_tokens(df, {"words": word_count, "bpe": vocabulary.token_count})
    assert_same_rows(counts_df.drop("source", "lang"), expected)


def test_incremental_totals_match_full_recount_after_random_changes(spark, totals):
    rng, snapshot, key_values = (
        random.Random(0),
        [],
        (["a", "b", None], ["en", None], ["v1", "v2"]),
    )
    for batch in range(6):
        rng.shuffle(snapshot)
        deleted, updated, snapshot = (
            snapshot[:15],
            [(*row[:3], rng.randrange(99), row[3]) for row in snapshot[15:25]],
            snapshot[25:],
        )
        inserted = [
            (*map(rng.choice, key_values), rng.randrange(99)) for _ in range(30)
        ]
        snapshot += inserted + [row[:4] for row in updated]
        totals.commit(
            f"2024/03/{batch} 12:00",
            insert_deltas(spark.createDataFrame(inserted, COUNTS_SCHEMA)),
            delete_deltas(spark.createDataFrame(deleted, COUNTS_SCHEMA)),
            update_deltas(
                spark.createDataFrame(
                    updated, f"{COUNTS_SCHEMA}, previous_tokens bigint"
                )
            ),
        )
    group_counts = Counter(row[:3] for row in snapshot)
    expected = [
        (*key, n, sum(row[3] for row in snapshot if row[:3] == key))
        for key, n in group_counts.items()
    ]
    assert_same_rows(totals.totals(), expected)


def test_commit_is_idempotent_and_atomic(spark, totals, tmp_path):
    deltas_df = insert_deltas(
        spark.createDataFrame(
            [("a", "en", "v1", 5), ("a", "en", "v1", None)], COUNTS_SCHEMA
        )
    )
    with pytest.raises(PySparkException):
        totals.commit(
            "first",
            deltas_df.withColumn("n_tokens", raise_error("source").cast("bigint")),
        )
    assert totals.totals().isEmpty()
    assert totals.commit("first", deltas_df)
    assert not TokenTotals(spark, str(tmp_path / "totals")).commit("first", deltas_df)
    assert totals.commit("empty", deltas_df.limit(0))
    assert_same_rows(totals.totals(), [("a", "en", "v1", 2, 5)])


def test_handles_out_of_order_delete_and_insert(spark, totals):
    counts_df = spark.createDataFrame([("a", "en", "v1", 5)], COUNTS_SCHEMA)
    totals.commit("delete", delete_deltas(counts_df))
    assert_same_rows(totals.totals(), [("a", "en", "v1", -1, -5)])
    totals.commit("insert", insert_deltas(counts_df))
    assert totals.totals().isEmpty()


def test_rollup_distinguishes_null_keys_from_subtotals(spark, totals):
    totals.commit(
        "only",
        insert_deltas(
            spark.createDataFrame(
                [("a", "en", "v1", 5), (None, "en", "v1", 2)], COUNTS_SCHEMA
            )
        ),
    )
    by_source = [("a", False, 5), (None, False, 2), (None, True, 7)]
    expected = [(all_langs, *row) for row in by_source for all_langs in (False, True)]
    assert_same_rows(
        totals.rollup().select("all_langs", "source", "all_sources", "n_tokens"),
        expected,
    )
