"""Tests for the physical plan properties that jobs need to scale to a large crawl."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from tests.support import assert_same_rows, final_plan, collect_rows, shuffled_columns
from webentities.operators.balance import join_lookup
from webentities.operators.pages import content, responses
from webentities.operators.tagging import spans
from webentities.operators.tagging.sequence import SequenceTagger
from webentities.operators.tagging.tokens import find_mentions
from webentities.plans import counts, ratings, saved_model, tagging, training
from webentities.plans.crawl import CrawlSettings, tag_pages
from webentities.sources.archives import Archives
from webentities.sources.models import load_model
from webentities.sources.sinks import write_sorted_lines
from webentities.sources.tables import load


@pytest.fixture(scope="module")
def large(spark):
    """Return a session that simulates large tables by disabling auto-broadcast and lowering skew thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 2)
    return session


def test_mention_extraction_avoids_shuffle_and_runs_each_parser_once(spark, sample_dir):
    pages = responses.html_pages(load(spark, sample_dir, "archive_records")).select(
        "url", "html"
    )
    tagger = SequenceTagger(load(spark, sample_dir, "tagger_weights"))
    plan = final_plan(find_mentions(content.main_text(pages), tagger))
    assert "Exchange" not in plan
    assert [
        plan.count(step)
        for step in ("ArrowEvalPython", "(?<hidden>", "(?:[ \\t]|[^:\\n]*+:)")
    ] == [1, 1, 1]
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(record_type,response\)", plan)
    assert (
        "ReadSchema: struct<record_type:string,target_uri:string,body:binary>" in plan
    )


def test_ranking_prunes_columns_and_reduces_before_each_shuffle(spark, sample_dir):
    plan = final_plan(counts.top_entities_per_site(spark, sample_dir))
    assert "ReadSchema: struct<host:string,token:string,label:string>" in plan
    assert "partial_count" in plan and re.search("WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    "job", [tagging.entity_spans, training.token_features], ids=lambda job: job.__name__
)
def test_adjacent_token_jobs_shuffle_once(spark, sample_dir, job):
    assert final_plan(job(spark, sample_dir)).count("Exchange") == 1


def test_spans_are_aggregated_only_after_shuffle(spark, sample_dir):
    post_shuffle, pre_shuffle = final_plan(
        tagging.entity_spans(spark, sample_dir)
    ).split("Exchange")
    assert "Aggregate" in post_shuffle and not re.search("Aggregate|Sort", pre_shuffle)


@pytest.mark.parametrize("n_mentions", [20_000, 60_000])
def test_span_partition_size_stays_bounded_as_mentions_grow_on_one_page(
    spark, monkeypatch, n_mentions
):
    monkeypatch.setattr(spans, "_MENTIONS_PER_TASK", 2000)
    rows = [(1, "a.test", sent_no, 0, "Ada", "PERSON") for sent_no in range(n_mentions)]
    mentions = spark.createDataFrame(
        rows, ["capture_id", "host", "sent_no", "tok_no", "token", "label"]
    )
    partition_sizes = Counter(
        collect_rows(spans.merge_spans(mentions).select(spark_partition_id()))
    )
    assert (
        partition_sizes.total() == n_mentions and max(partition_sizes.values()) <= 3000
    )


def test_site_label_totals_scan_mentions_twice(spark, sample_dir):
    assert (
        final_plan(counts.site_label_totals(spark, sample_dir)).count("FileScan") == 2
    )


def test_site_label_totals_read_shuffled_site_counts_once(spark, sample_dir):
    plan = final_plan(counts.site_label_totals(spark, sample_dir))
    assert len(re.findall(r"Exchange hashpartitioning\(host#\d+, token#", plan)) == 1


def test_page_scores_aggregate_mentions_before_joining(large, odd_dir):
    scores = load_model(large, odd_dir).capture_scores(
        load(large, odd_dir, "entity_mentions")
    )
    assert all(
        "count" in columns
        for columns in shuffled_columns(scores)
        if {"capture_id", "token"} <= set(columns)
    )


def test_skewed_join_key_is_split_across_tasks(large):
    skewed_df = large.range(0, 90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS load"
    )
    joined = join_lookup(
        skewed_df, skewed_df.groupBy("key").count(), ["key"]
    ).withColumn("task", spark_partition_id())
    assert "skew=true" in final_plan(joined)
    rows_per_task = Counter(row.task for row in joined.collect() if row.key == 0)
    assert rows_per_task.total() == 30_000 and max(rows_per_task.values()) <= 15_000


def test_tagging_parallelism_scales_with_archive_size(spark, odd_dir):
    pages = spark.range(6000).selectExpr(
        "concat('CC-', least(id % 6, 2)) AS file_path",
        "if(id % 6 < 2, 3 * id, 1000 * id) AS record_no",
        "'a.test' AS host",
        "'Ada' AS text",
    )
    archives = Archives(
        "archives",
        pages,
        n_files=3,
        total_bytes=5 << 30,
        largest_bytes=3 << 30,
        digest=0,
    )
    tagger = SequenceTagger(load(spark, odd_dir, "tagger_weights"))
    tokens = tag_pages(pages, archives, tagger, CrawlSettings(repartition_factor=4))
    tasks_per_file = dict(
        collect_rows(
            tokens.select("file_path", spark_partition_id())
            .distinct()
            .groupBy("file_path")
            .count()
        )
    )
    assert (tasks_per_file["CC-0"], tasks_per_file["CC-1"]) == (
        4,
        4,
    ) and tasks_per_file["CC-2"] > 16


def test_sorted_write_spreads_tied_counts_across_files(unmerged, tmp_path):
    tied_counts = unmerged.range(8000).withColumn(
        "n", lit(1) + (col("id") < 10).cast("int")
    )
    write_sorted_lines(
        tied_counts, col("id").cast("string"), desc("n"), str(tmp_path / "lines")
    )
    assert (
        max(len(part.read_text().split()) for part in tmp_path.glob("lines/part-*"))
        < 2000
    )


@pytest.mark.parametrize(
    "job",
    [
        counts.entity_key_counts,
        counts.distinctive_site_entities,
        counts.entity_cooccurrence,
        counts.top_sites_per_entity,
        ratings.rating_dense_core,
        ratings.rating_components,
        saved_model.saved_model_errors,
        saved_model.saved_model_recommendations,
        saved_model.similar_entities,
        tagging.gazetteer_mentions,
        training.token_cluster_features,
    ],
    ids=lambda job: job.__name__,
)
def test_job_runs_without_broadcast_cross_join_or_unpartitioned_window(
    spark, large, odd_dir, job
):
    result = job(large, odd_dir)
    plan = final_plan(result)
    assert not re.search(
        r"Broadcast|CartesianProduct|Window \[[^\n]*windowspecdefinition\(\w+#\d+L? (ASC|DESC)",
        plan,
    )
    assert_same_rows(result, collect_rows(job(spark, odd_dir)))
