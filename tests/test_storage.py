"""Tests for path resolution, shared storage and incremental upsert tables."""

import atexit
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pyarrow.fs
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from webentities.session import run_concurrently
from webentities.sources.batches import UpsertTable
from webentities.sources.filesystem import list_child_names, exists, resolve
from webentities.sources.sinks import write_table
from webentities.sources.task_folder import TaskFolder
from webentities.sources.workspace import (
    materialise,
    materialise_steps,
    shared_folder,
    temporary_tables,
)


def fake_cluster_session(settings, checkpoint_calls):
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_calls.append,
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def totals(spark, folder):
    return UpsertTable(
        spark, str(folder), "key bigint, n bigint", ["key"], [F.sum("n").alias("n")]
    )


def make_unit_counts(spark, n_keys):
    return spark.range(0, n_keys, numPartitions=1).selectExpr("id AS key", "1L AS n")


@pytest.mark.parametrize(
    "prefix, path, resolved",
    [
        ("hdfs://name-node:9000/", "user/crawl/", "hdfs://name-node:9000/user/crawl"),
        ("file:///media", "crawl", "file:///media/crawl"),
        ("/media", "s3a://bucket/crawl", "s3a://bucket/crawl"),
        ("/media", "/elsewhere", "/elsewhere"),
    ],
)
def test_resolve_prefixes_only_relative_paths(prefix, path, resolved):
    assert resolve(prefix, path) == resolved


def test_shared_folder_uses_configured_checkpoint_dir_on_cluster():
    calls = []
    assert (
        shared_folder(
            fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"}, calls)
        )
        == "hdfs:///shared"
    )
    assert calls == ["hdfs:///shared"]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(fake_cluster_session({}, []))


def test_local_exit_removes_temp_folder_but_keeps_configured_folder(
    monkeypatch, tmp_path
):
    exit_hooks, folders = [], []
    monkeypatch.setattr(
        atexit,
        "register",
        lambda *args, **kwargs: exit_hooks.append(partial(*args, **kwargs)),
    )
    for settings in ({}, {"spark.checkpoint.dir": str(tmp_path)}):
        session = fake_cluster_session(settings, folders)
        session.sparkContext.master = "local[2]"
        shared_folder(session)
    assert [Path(folder).exists() for folder in folders] == [True, True]
    for hook in exit_hooks:
        hook()
    assert [Path(folder).exists() for folder in folders] == [False, True]


def test_temporary_tables_removes_only_intermediate_tables_in_scope(spark, tmp_path):
    before_df = materialise(make_unit_counts(spark, 1), "earlier")
    with temporary_tables(spark):
        inner_df = materialise(before_df, "inner")
        (thread_df,) = run_concurrently(
            spark, lambda: materialise(inner_df, "in-thread")
        )
        result_df = write_table(thread_df, str(tmp_path / "result"))
    after_df = materialise(result_df, "later")
    files_exist = [
        exists(spark, df.inputFiles()[0])
        for df in (before_df, inner_df, thread_df, result_df, after_df)
    ]
    assert files_exist == [True, False, False, True, True]


def test_materialise_steps_keeps_only_final_result(spark):
    intermediates = []
    original_conf = spark.conf.get(
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    )

    def build_counts():
        intermediates.append(materialise(make_unit_counts(spark, 3).distinct(), "step"))
        return intermediates[0].groupBy("n").count()

    assert_same_rows(materialise_steps(spark, build_counts, "result"), [(1, 3)])
    assert not exists(spark, intermediates[0].inputFiles()[0])
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == original_conf
    )


def test_task_folder_connects_to_s3_with_session_config(spark, monkeypatch):
    # These are dummy credentials.
    session, calls = spark.newSession(), []
    session.conf.set("fs.s3a.access.key", "general-key")
    session.conf.set("fs.s3a.bucket.crawl.access.key", "bucket-key")
    session.conf.set("fs.s3a.secret.key", "made-up-secret")
    session.conf.set("fs.s3a.endpoint", "store.test")
    monkeypatch.setattr(
        pyarrow.fs, "S3FileSystem", lambda **options: calls.append(options)
    )
    folder = TaskFolder.at_url(session, "s3a://crawl/2024")
    assert folder.connect().root == "crawl/2024" and "secret" not in repr(folder)
    expected = {
        "access_key": "bucket-key",
        "secret_key": "made-up-secret",
        "endpoint_override": "store.test",
    }
    assert expected.items() <= calls[0].items()


def test_task_folder_connects_to_hdfs_with_session_config(spark, monkeypatch):
    session, calls = spark.newSession(), []
    session.conf.set("dfs.nameservices", "pair")
    monkeypatch.setattr(
        pyarrow.fs, "HadoopFileSystem", lambda **options: calls.append(options)
    )
    assert TaskFolder.at_url(session, "hdfs://pair/crawl").connect().root == "/crawl"
    assert (calls[0]["host"], calls[0]["extra_conf"]["dfs.nameservices"]) == (
        "pair",
        "pair",
    )


def test_upsert_table_removes_only_its_own_superseded_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("webentities.sources.batches._MAX_CHANGES", 0)
    totals(spark, tmp_path).upsert("earlier-run", make_unit_counts(spark, 1))
    table = totals(spark, tmp_path)
    for batch_no in range(3):
        table.upsert(
            f"batch-{batch_no}", make_unit_counts(spark, 1), ledger=spark.range(1)
        )
        table.remove_superseded()
    assert [Path(batch, "snapshot").exists() for batch in table.committed()] == [
        True,
        False,
        True,
        True,
    ]
    assert Path(table.committed()[1], "ledger").exists()
    assert_same_rows(table.rows(), [(0, 4)])


def test_write_table_does_not_overwrite_existing_path(spark, tmp_path):
    (tmp_path / "kept").write_text("earlier")
    with pytest.raises(AnalysisException, match="already exists"):
        write_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "kept").read_text() == "earlier"


def test_upsert_applies_replayed_or_retried_batch_exactly_once(spark, tmp_path):
    table = totals(spark, tmp_path)
    table.upsert("first", make_unit_counts(spark, 3))
    table.upsert("first", make_unit_counts(spark, 3))
    failing_ledger = spark.range(1).selectExpr("int(raise_error('stopped')) AS file_no")
    with pytest.raises(Exception, match="stopped"):
        table.upsert("second", make_unit_counts(spark, 2), ledger=failing_ledger)
    assert_same_rows(table.rows(), [(0, 1), (1, 1), (2, 1)])
    table.upsert("second", make_unit_counts(spark, 2))
    assert_same_rows(table.rows(), [(0, 2), (1, 2), (2, 1)])


def test_small_batches_do_not_rewrite_a_large_table(spark, tmp_path):
    table = totals(spark, tmp_path)
    for batch_no, n_keys in enumerate([5000, 1, 1, 9000, 1]):
        table.upsert(f"batch-{batch_no}", make_unit_counts(spark, n_keys))
    assert [Path(batch, "snapshot").exists() for batch in table.committed()] == [
        True,
        False,
        False,
        False,
        True,
    ]
    assert_same_rows(table.rows().groupBy("n").count(), [(5, 1), (2, 4999), (1, 4000)])


def test_many_small_batches_trigger_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("webentities.sources.batches._MAX_CHANGES", 2)
    table = totals(spark, tmp_path)
    for batch_no, n_keys in enumerate([5000, 1, 1, 1]):
        table.upsert(f"batch-{batch_no}", make_unit_counts(spark, n_keys))
    assert [Path(batch, "snapshot").exists() for batch in table.committed()] == [
        True,
        False,
        False,
        True,
    ]


def test_list_child_names_preserves_special_characters(spark, tmp_path):
    assert (
        list_child_names(spark, str(tmp_path))
        == list_child_names(spark, str(tmp_path / "absent"))
        == []
    )
    names = ["_first", "a, b [1]", "é 100%"]
    for name in names:
        (tmp_path / name).mkdir()
    assert list_child_names(spark, str(tmp_path)) == names
    (tmp_path / names[1] / names[2] / "_MARK").mkdir(parents=True)
    (tmp_path / names[1] / "unmarked").mkdir()
    assert list_child_names(spark, str(tmp_path / names[1]), holding="_MARK") == [
        names[2]
    ]
