"""End-to-end tests for the crawl job, including checkpoint recovery and incremental runs."""

import gzip
import json
import logging
import os
from collections import Counter, defaultdict
from dataclasses import replace
from functools import cache
from pathlib import Path

import pytest

from tests import brute_force
from tests.odd_tables import SUNDAY_NIGHT, write_table
from tests.support import (
    assert_same_rows,
    html_response,
    collect_rows,
    read_saved_lines,
    table_rows,
    warc_record,
)
from tests.test_crfsuite import stored_model_mentions
from webentities.operators.reading import NEWS_OPTIONS
from webentities.plans import archives, crawl, profiles
from webentities.plans.crawl import CrawlSettings, MentionCheckpoint
from webentities.plans.tagging import publish_tagger


@cache
def crawl_tokens(data_dir):
    return brute_force.crawl_tokens(
        table_rows(data_dir, "archive_files"), table_rows(data_dir, "tagger_weights")
    )


@cache
def crawl_counts(data_dir):
    return brute_force.crawl_counts(
        table_rows(data_dir, "archive_files"), table_rows(data_dir, "tagger_weights")
    )


def crawl_mentions(data_dir):
    return [row for row in crawl_tokens(data_dir) if row[6] != "O"]


def assert_saved_counts(output_dir, counts):
    lines = read_saved_lines(output_dir, "count-per-site")
    assert sorted(lines) == sorted(
        f"(({host or 'null'},({token},{label})),{n})"
        for host, token, label, n in counts
    )
    saved_counts = [int(line[:-1].rpartition(",")[2]) for line in lines]
    assert saved_counts == sorted(saved_counts, reverse=True)


def test_mentions_match_reference(spark, data_dir):
    assert_same_rows(
        archives.crawl_to_mentions(spark, data_dir), crawl_mentions(data_dir)
    )


def test_counts_are_saved_in_descending_order(spark, data_dir, tmp_path):
    assert_same_rows(
        archives.crawl_to_site_counts(spark, data_dir, tmp_path.as_uri()),
        crawl_counts(data_dir),
    )
    assert_saved_counts(tmp_path, crawl_counts(data_dir))


def test_pipeline_saves_counts_model_and_predictions_with_same_epoch(
    spark, data_dir, tmp_path
):
    rows = collect_rows(archives.crawl_to_predictions(spark, data_dir, str(tmp_path)))
    assert_same_rows(
        [row[:4] for row in rows],
        [row for row in crawl_counts(data_dir) if row[0] is not None],
    )
    ratings = {(host, (token, label)): n for host, token, label, n, *_ in rows}
    (mse,) = {row[5] for row in rows}
    assert mse == pytest.approx(sum((row[3] - row[4]) ** 2 for row in rows) / len(rows))
    assert mse == pytest.approx(
        brute_force.mean_squared_error(ratings, *brute_force.fit(ratings)), rel=0.05
    )

    assert_saved_counts(tmp_path, crawl_counts(data_dir))
    saved = [
        line[:-1].rpartition(",") for line in read_saved_lines(tmp_path, "predictions")
    ]
    assert [float(value) for _, _, value in saved] == sorted(row[4] for row in rows)
    assert {key: float(value) for key, _, value in saved} == {
        f"(({r[1]},{r[2]}),{r[0]}": r[4] for r in rows
    }
    (epoch,) = (
        path.name.removeprefix("predictions") for path in tmp_path.glob("predictions*")
    )
    assert (tmp_path / f"count-per-site{epoch}").exists() and (
        tmp_path / f"model{epoch}"
    ).exists()


def test_stage_metrics_report_counts_and_log_each_phase(spark, data_dir, caplog):
    files = table_rows(data_dir, "archive_files")
    input_files = [
        file for file in files if brute_force.is_input_file(file["file_path"])
    ]
    records = [
        record
        for file in input_files
        for record in brute_force.archive_records(file["content"])[0]
    ]
    html_pages = [
        brute_force.page_html(h.get("WARC-Type"), h.get("WARC-Target-URI"), body)
        for h, body in records
    ]
    ratings = [row for row in crawl_counts(data_dir) if row[0] is not None]
    expected = {
        "files": len(files),
        "input_files": len(input_files),
        "records": len(records),
        "responses": sum(
            headers.get("WARC-Type") == "response" for headers, _ in records
        ),
        "pages": sum(html is not None for html in html_pages),
        "tokens": len(crawl_tokens(data_dir)),
        "mentions": len(crawl_mentions(data_dir)),
        "counts": len(crawl_counts(data_dir)),
        "ratings": len(ratings),
        "sites": len({row[0] for row in ratings}),
        "entities": len({row[1:3] for row in ratings}),
    }
    with caplog.at_level(logging.INFO, "webentities"):
        assert_same_rows(
            archives.crawl_stage_metrics(spark, data_dir), expected.items()
        )
    assert [message.split()[1] for message in caplog.messages] == [
        "listing",
        "extracting",
        "tagging",
        "counting",
    ]


def test_news_options_decompress_pages_drop_comments_and_split_contractions(
    spark, tmp_path
):
    # Synthetic compressed page in a legacy charset, with a user comment below the article.
    filler = "and so on " * 25
    page = f"<meta charset=windows-1252><p>Zoé’s dog {filler}<h2>3 comments</h2><p>Ada {filler}".encode(
        "cp1252"
    )
    bodies = [
        html_response(gzip.compress(page), extra="Content-Encoding: gzip\r\n"),
        html_response(page),
    ]
    content = b"".join(
        warc_record("response", "http://a.test/", body) for body in bodies
    )
    write_table(tmp_path, "archive_files", [("CC-1", SUNDAY_NIGHT, content)])
    write_table(
        tmp_path,
        "tagger_weights",
        [("bias", "O", 1), ("word=Zoé", "PERSON", 5), ("word=Ada", "PERSON", 5)],
    )
    assert collect_rows(archives.crawl_to_article_counts(spark, str(tmp_path))) == [
        ("a.test", "Zoé", "PERSON", 2)
    ]

    # The same crawl has a separate checkpoint for each set of read options.
    settings = archives.restore_crawl(spark, str(tmp_path))
    assert collect_rows(
        MentionCheckpoint(spark, settings).mentions().select("token")
    ) == [("Ada",)]
    assert (
        MentionCheckpoint(
            spark, replace(settings, reading=NEWS_OPTIONS)
        ).log.committed()
        == []
    )


def test_article_counts_match_tagging_extracted_articles(spark, data_dir, tmp_path):
    texts = []
    for file in table_rows(data_dir, "archive_files"):
        records = (
            brute_force.archive_records(file["content"])[0]
            if brute_force.is_input_file(file["file_path"])
            else []
        )
        for headers, body in records:
            uri = headers.get("WARC-Target-URI")
            if headers.get("WARC-Type") == "response" and (
                page := brute_force.classify_record("response", uri, body)[1]
            ):
                _, html = brute_force.decode_with_declared_charset(*page[1:])
                texts.append(
                    (len(texts), uri, None, brute_force.extract_article(html or "")[1])
                )
    write_table(tmp_path, "page_texts", texts)
    write_table(
        tmp_path,
        "tagger_weights",
        [tuple(row.values()) for row in table_rows(data_dir, "tagger_weights")],
    )
    counts = Counter(
        mention[3:] for mention in stored_model_mentions(spark, str(tmp_path))
    )
    expected = [(*key, n) for key, n in counts.items()]
    assert expected
    assert_same_rows(archives.crawl_to_article_counts(spark, data_dir), expected)


def test_pipeline_runs_on_viewfs_mount(spark, odd_dir, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.cluster.link./crawls", tmp_path.as_uri()
    )
    settings = archives.restore_crawl(spark, odd_dir, "viewfs://cluster/crawls/march")
    files = table_rows(odd_dir, "archive_files")
    counts = brute_force.crawl_counts(files, table_rows(odd_dir, "tagger_weights"))
    assert_same_rows(crawl.count_crawl(spark, settings), counts)
    assert len(read_saved_lines(tmp_path / "march", "count-per-site")) == len(counts)
    merged = collect_rows(crawl.merge_new_files(spark, settings))
    assert_same_rows([row[:4] for row in merged], counts)
    assert {row[-1] for row in merged} <= {file["modified_at"] for file in files}


def test_phase_costs_count_each_task_once_when_stage_is_retried(spark, tmp_path):
    def stage_event(stage_id, **properties):
        return {
            "Event": "SparkListenerStageSubmitted",
            "Stage Info": {"Stage ID": stage_id},
            "Properties": properties,
        }

    def task_event(stage_id, start, end, failed=False):
        metrics = {
            "Disk Bytes Spilled": 1,
            "Shuffle Write Metrics": {"Shuffle Bytes Written": 10},
        }
        info = {"Launch Time": start, "Finish Time": end, "Failed": failed}
        end_event = {
            "Event": "SparkListenerTaskEnd",
            "Stage ID": stage_id,
            "Task Info": info,
        }
        return end_event if failed else end_event | {"Task Metrics": metrics}

    # Synthetic event log with a truncated last line.
    tagging_stage = stage_event(1, **{"spark.job.description": "tagging"})
    events = [
        stage_event(0),
        task_event(0, 0, 500),
        tagging_stage,
        task_event(1, 1000, 2000, True),
        tagging_stage,
        task_event(1, 1500, 4500),
    ]
    (tmp_path / "events").write_text(
        "".join(json.dumps(event) + "\n" for event in events) + '{"Event": "Spa'
    )
    assert collect_rows(
        profiles.phase_costs(spark, str(tmp_path)).drop("started_at")
    ) == [
        (None, 0.5, 0.5, 0.5, 1, 0, 10, 1),
        ("tagging", 3.5, 4.0, 3.0, 2, 1, 10, 1),
    ]


def test_restart_skips_processed_files_and_uncommitted_batches(
    spark, odd_dir, tmp_path
):
    base_settings = archives.restore_crawl(spark, odd_dir, str(tmp_path))
    settings = replace(
        base_settings, checkpoint="checkpoint", files_per_batch=9, repartition_factor=3
    )
    checkpoint = MentionCheckpoint(spark, settings)
    assert next(checkpoint.tag_batches()) > 0
    (committed_dir,) = checkpoint.log.committed()
    with pytest.raises(KeyboardInterrupt), checkpoint.log.append("files") as batch_dir:
        spark.read.parquet(f"{committed_dir}/mentions").write.parquet(
            f"{batch_dir}/mentions"
        )
        raise KeyboardInterrupt
    # Truncate the processed files so that reprocessing them would lose their mentions.
    for row in spark.read.parquet(f"{committed_dir}/files").collect():
        Path(settings.archive_folder, row.file_path).write_bytes(b"")

    assert_same_rows(crawl.count_crawl(spark, settings), crawl_counts(odd_dir))
    assert_same_rows(crawl.count_crawl(spark, settings), crawl_counts(odd_dir))
    assert len(checkpoint.log.committed()) == 2
    assert_saved_counts(tmp_path, crawl_counts(odd_dir))


def test_counts_are_saved_again_after_interrupted_write_or_input_change(
    spark, odd_dir, tmp_path
):
    settings = archives.restore_crawl(spark, odd_dir, str(tmp_path))
    Path(
        MentionCheckpoint(spark, settings).output().path("count-per-site"), "_temporary"
    ).mkdir(parents=True)
    crawl.count_crawl(spark, settings)
    assert len(list(tmp_path.glob("count-per-site*/_SUCCESS"))) == 1
    Path(settings.archive_folder, "CC-late").write_bytes(b"")
    crawl.count_crawl(spark, settings)
    assert len(list(tmp_path.glob("count-per-site*/_SUCCESS"))) == 2


def test_checkpoint_excludes_files_removed_from_input(spark, odd_dir, tmp_path):
    settings = archives.restore_crawl(spark, odd_dir, str(tmp_path))
    MentionCheckpoint(spark, settings).mentions()
    Path(settings.archive_folder, "CC-large.warc.gz").rename(
        Path(settings.archive_folder, "held-back.warc.gz")
    )
    expected = [row for row in crawl_mentions(odd_dir) if row[0] != "CC-large.warc.gz"]
    assert_same_rows(MentionCheckpoint(spark, settings).mentions(), expected)


def test_incremental_merge_counts_each_file_once(spark, odd_dir, tmp_path):
    settings = CrawlSettings(prefix=str(tmp_path))
    publish_tagger(spark, odd_dir, settings.tagger_folder)
    files = {file["file_path"]: file for file in table_rows(odd_dir, "archive_files")}
    for batch in (list(files)[0::3], list(files)[1::3], [], list(files)[2::3]):
        for name in batch:
            path = Path(settings.archive_folder, name)
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(files[name]["content"])
            os.utime(path, (files[name]["modified_at"].timestamp(),) * 2)
        merged = crawl.merge_new_files(spark, settings)

    source_files = defaultdict(list)
    for mention in crawl_mentions(odd_dir):
        source_files[mention[4:]].append(mention[0])
    expected = [
        (
            *key,
            len(names),
            len(set(names)),
            max(files[name]["modified_at"] for name in names),
        )
        for key, names in source_files.items()
    ]
    assert_same_rows(merged, expected)


def test_missing_tagger_fails_fast(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no tagger"):
        crawl.count_crawl(spark, CrawlSettings(prefix=str(tmp_path)))
