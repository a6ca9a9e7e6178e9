"""Tests for saved count lines, count history, co-occurrence and sketches."""

import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import array, col, explode, expr, floor, lit

from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    read_saved_lines,
    table_rows,
)
from webentities.operators import sketches
from webentities.operators.cooccurrence import cooccurring_entities
from webentities.operators.counts import label_totals
from webentities.operators.saved_counts import (
    invalid_count_lines,
    latest_changes,
    parse_count_lines,
)
from webentities.plans import counts, counts_sql, history, history_sql
from webentities.sources.tables import load


def assert_sorted_descending(lines):
    values = [int(line[:-1].rpartition(",")[2]) for line in lines]
    assert values == sorted(values, reverse=True)


@pytest.mark.parametrize(
    "job, folder",
    [
        (counts.mentions_to_site_counts, "count-per-site"),
        (counts.global_entity_counts, "count-global"),
    ],
)
def test_lines_are_sorted_across_files(unmerged, sample_dir, tmp_path, job, folder):
    returned_lines = [
        row.line_text for row in job(unmerged, sample_dir, str(tmp_path)).collect()
    ]
    assert len(list(tmp_path.glob(f"{folder}*/part-*"))) == 8
    assert sorted(read_saved_lines(tmp_path, folder)) == sorted(returned_lines)
    assert_sorted_descending(read_saved_lines(tmp_path, folder))


def test_runs_in_same_second_use_separate_folders_and_round_trip(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("time.time", lambda: 1700000000.5)
    runs = [
        counts.mentions_to_site_counts(spark, odd_dir, str(tmp_path)).drop("line_text")
        for _ in range(2)
    ]
    (tmp_path / "count-per-site5").mkdir()
    (tmp_path / "count-per-site5" / "part-0").write_text(
        "((unfinished.test,(x,DATE)),1)\n"
    )
    written_rows = [
        (1700000000 + i, *row)
        for i, run in enumerate(runs)
        for row in collect_rows(run)
    ]
    # The line format requires a non-empty host and a label containing only uppercase letters.
    invalid_rows = [row for row in written_rows if row[1] == "" or not row[3].isalpha()]
    lines = history.read_count_lines(spark, str(tmp_path))
    assert_same_rows(
        parse_count_lines(lines),
        [row for row in written_rows if row not in invalid_rows],
    )
    expected_invalid = [
        (f"count-per-site{run_epoch}", "(({},({},{})),{})".format(*fields))
        for run_epoch, *fields in invalid_rows
    ]
    assert_same_rows(invalid_count_lines(lines), expected_invalid)


def test_json_export_includes_every_field(spark, odd_dir, tmp_path):
    result = counts.site_counts_json(spark, odd_dir, str(tmp_path))
    records = [
        json.loads(line) for line in read_saved_lines(tmp_path, "site-counts-json")
    ]
    assert_same_rows(
        result,
        [
            (record["host"], record["token"], record["label"], record["n"])
            for record in records
        ],
    )


def test_valid_and_quarantined_counts_sum_to_input_count(spark, data_dir, tmp_path):
    valid_rows = history.saved_counts_load(spark, data_dir, str(tmp_path)).collect()
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert quarantined_df.columns == ["folder", "line_text"]
    assert len(valid_rows) + quarantined_df.count() == len(
        table_rows(data_dir, "count_lines")
    )
    assert {path.name for path in tmp_path.glob("counts/run*")} == {
        f"run_epoch={row.run_epoch}" for row in valid_rows
    }


def test_history_is_independent_of_merge_order(spark, odd_dir, tmp_path):
    table = history.history_table(spark, str(tmp_path))
    for run_epoch in (1700000000, 9, 1700000000, 10, 9):
        history.merge_run(
            table, parse_count_lines(load(spark, odd_dir, "count_lines")), run_epoch
        )
    assert_matches_sql(table.rows(), history_sql.COUNT_HISTORY, odd_dir)


def test_single_run_marks_all_counts_as_new(spark):
    lines = spark.createDataFrame(
        [("count-per-site1", "((null,(,,DATE)),2)")], "folder string, line_text string"
    )
    assert collect_rows(latest_changes(parse_count_lines(lines))) == [
        (None, ",", "DATE", 0, 2, "new")
    ]


@pytest.mark.parametrize("tile_size", [2, 8])
def test_cooccurrence_is_exact_when_captures_exceed_tile_size(
    spark, odd_dir, tile_size
):
    name_mentions = load(spark, odd_dir, "entity_mentions").filter(
        col("label").isin(*counts.NAME_LABELS)
    )
    assert_matches_sql(
        cooccurring_entities(name_mentions, 3, tile_size),
        counts_sql.COOCCURRING_ENTITIES,
        odd_dir,
    )


def test_cooccurrence_avoids_pair_explosion_for_large_captures(spark):
    """Two captures mention all 60,000 entities, so a naive self-join would produce 3.6 billion pairs."""
    capture_id_col = explode(array(lit(-1), lit(-2), floor(col("id") / 2))).alias(
        "capture_id"
    )
    mentions = spark.range(60_000).select(
        capture_id_col, expr("string(id) AS token"), lit("X").alias("label")
    )
    assert collect_rows(
        cooccurring_entities(mentions, 3).groupBy("n_captures", "jaccard").count()
    ) == [(3, 1.0, 30_000)]


def test_reach_estimates(spark, data_dir):
    by_entity = defaultdict(list)
    for row in table_rows(data_dir, "entity_mentions"):
        by_entity[row["token"], row["label"]].append(row)
    result = collect_rows(counts.approx_entity_reach(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in result],
        [(*entity, len(rows)) for entity, rows in by_entity.items()],
    )
    for token, label, _, approx_sites, approx_captures in result:
        for estimate, column in (
            (approx_sites, "host"),
            (approx_captures, "capture_id"),
        ):
            exact_count = len({row[column] for row in by_entity[token, label]} - {None})
            assert estimate == pytest.approx(exact_count, rel=0.05)


def test_reach_estimates_at_high_cardinality(spark):
    mentions = spark.range(300_000).selectExpr(
        "'$' AS token",
        "'MONEY' AS label",
        "string(id % 50000) AS host",
        "id AS capture_id",
        "timestamp_seconds(id * 10) AS loaded_at",
    )
    (reach,) = sketches.entity_reach(
        sketches.weekly_reach_summaries(mentions)
    ).collect()
    assert (reach.approx_sites, reach.approx_captures) == pytest.approx(
        (50_000, 300_000), rel=0.05
    )


def test_label_totals_with_nulls_duplicates_and_multi_site_captures(spark):
    rows = [
        (1, "a", "a", "X"),
        (1, "a", "a", "X"),
        (1, "b", "a", "X"),
        (1, None, "a", "Y"),
    ]
    rows += [(2, None, None, "X"), (2, "", "", "X"), (None, "b", None, "Y")]
    mentions = spark.createDataFrame(
        rows, "capture_id bigint, host string, token string, label string"
    )
    expected = [
        ("site_label", "a", "X", 2, 1, 1),
        ("site_label", "b", "X", 1, 1, 1),
        ("site_label", "b", "Y", 1, 1, 0),
        ("site_label", "", "X", 1, 1, 1),
        ("site_label", None, "X", 1, 1, 1),
        ("site_label", None, "Y", 1, 1, 1),
        ("site", "a", None, 2, 1, 1),
        ("site", "b", None, 2, 2, 1),
        ("site", "", None, 1, 1, 1),
        ("site", None, None, 2, 2, 2),
        ("label", None, "X", 5, 3, 2),
        ("label", None, "Y", 2, 2, 1),
        ("total", None, None, 7, 5, 2),
    ]
    assert_same_rows(label_totals(mentions), expected)
    assert label_totals(mentions.filter("capture_id = 3")).isEmpty()


def assert_frequent(result, exact_counts):
    total = sum(exact_counts.values())
    estimates = {
        (token, label): estimate
        for token, label, estimate, n_total in result
        if n_total == total
    }
    assert len(estimates) == len(result)
    assert {
        entity for entity, n in exact_counts.items() if n >= total / 1000
    } <= estimates.keys()
    assert all(
        exact_counts[entity] >= total / 2000 >= abs(estimate - exact_counts[entity])
        for entity, estimate in estimates.items()
    )


def test_frequent_entities(spark, data_dir):
    exact_counts = Counter(
        (row["token"], row["label"]) for row in table_rows(data_dir, "entity_mentions")
    )
    assert_frequent(
        collect_rows(counts.approx_frequent_entities(spark, data_dir)), exact_counts
    )


def test_frequent_entities_when_long_tail_exceeds_sketch_capacity(spark):
    token_expr = (
        "string(if(id % 2 = 0, id, -int(pow(900, pmod(hash(id), 100000) / 100000))))"
    )
    mentions = spark.range(0, 600_000, numPartitions=3).selectExpr(
        f"{token_expr} AS token", "'X' AS label"
    )
    assert_frequent(
        collect_rows(sketches.frequent_entities(mentions, 0.001)),
        Counter(collect_rows(mentions)),
    )


def test_rating_quantiles(spark, data_dir):
    by_label = defaultdict(list)
    for (_, (_, label)), n in brute_force.ratings(
        table_rows(data_dir, "entity_mentions")
    ).items():
        by_label[label].append(n)
    result = collect_rows(counts.approx_rating_quantiles(spark, data_dir))
    expected = [
        (label, p, len(ratings), max(ratings))
        for label, ratings in by_label.items()
        for p in (500, 900, 990, 999)
    ]
    assert_same_rows([row[:4] for row in result], expected)
    for label, permille, n_ratings, _, value in result:
        ranks = [
            rank
            for rank, n in enumerate(sorted(by_label[label]), start=1)
            if n == value
        ]
        assert (
            min(abs(rank - n_ratings * permille / 1000) for rank in ranks)
            <= n_ratings / 2000 + 1
        )
