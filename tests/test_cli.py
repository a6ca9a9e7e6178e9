"""End-to-end CLI tests, from saving a tagger to building the count history."""

import os
import subprocess
import sys
from pathlib import Path

import pytest

from tests import brute_force
from tests.support import assert_same_rows, read_saved_lines, table_rows
from webentities import cli
from webentities.plans.catalog import table_jobs
from webentities.sources.archives import unpack_files
from webentities.sources.tables import load


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


@pytest.fixture
def crawl_folder(spark, odd_dir, tmp_path):
    unpack_files(load(spark, odd_dir, "archive_files"), str(tmp_path / "crawl"))
    cli.main(["tagger", odd_dir, str(tmp_path / "models")])
    return tmp_path


def test_retraining_saves_new_model_without_duplicating_counts(
    spark, odd_dir, crawl_folder
):
    expected_counts = brute_force.crawl_counts(
        table_rows(odd_dir, "archive_files"), table_rows(odd_dir, "tagger_weights")
    )
    args = [crawl_folder.as_uri(), "3", "crawl/", "models", "kept"]
    cli.main(["predict", *args, "--iterations", "2"])
    cli.main(["predict", *args, "--iterations", "2", "--rank", "3"])
    assert len(read_saved_lines(crawl_folder, "count-per-site")) == len(expected_counts)
    assert len(list(crawl_folder.glob("predictions*/_SUCCESS"))) == 2
    assert len(list(crawl_folder.glob("kept/crawl-*/batches/*"))) == 1

    cli.main(["history", *args, "--save", str(crawl_folder / "saved")])
    history_df = spark.read.parquet(str(crawl_folder / "saved"))
    assert_same_rows(
        history_df.select("host", "token", "label", "n_total"), expected_counts
    )


def test_watch_and_merge_produce_same_counts(spark, crawl_folder):
    args = [str(crawl_folder), "2", "crawl", "models"]
    cli.main(["watch", *args, "--once", "--save", str(crawl_folder / "watched")])
    cli.main(["merge", *args, "--save", str(crawl_folder / "merged")])
    watch_df, merge_df = (
        spark.read.parquet(str(crawl_folder / name)) for name in ("watched", "merged")
    )
    assert not watch_df.isEmpty()
    assert_same_rows(
        watch_df, [tuple(row) for row in merge_df.select(*watch_df.columns).collect()]
    )


def test_table_job_writes_to_output_path(odd_dir, tmp_path, capsys):
    cli.main(["run", "global_entity_counts", odd_dir, "--output", str(tmp_path)])
    assert read_saved_lines(tmp_path, "count-global")
    assert "line_text" in capsys.readouterr().out


def test_table_job_accepts_parameters_and_output_format(spark, odd_dir, tmp_path):
    cli.main(
        [
            "run",
            "top_sites_per_entity",
            odd_dir,
            "--set",
            "k=2",
            "--save",
            f"{tmp_path}/top",
            "--format",
            "json",
        ]
    )
    assert_same_rows(
        spark.read.json(f"{tmp_path}/top").select("place").distinct(), [(1,), (2,)]
    )


def test_streaming_job_processes_available_files(spark, odd_dir, tmp_path):
    mentions = load(spark, odd_dir, "entity_mentions")
    mentions.write.parquet(f"{tmp_path}/inbox/first")
    args = [f"{tmp_path}/inbox", f"{tmp_path}/job", "--model", odd_dir]
    cli.main(
        ["stream", "page_affinity", *args, "--once", "--save", f"{tmp_path}/scores"]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/scores").groupBy().sum("n_mentions"),
        [(mentions.count(),)],
    )


def test_readme_lists_every_job():
    readme = (Path(cli.__file__).parent.parent / "README.md").read_text()
    assert [name for name in table_jobs() if f"* `{name}`: " not in readme] == []


def test_failure_exits_with_nonzero_status(tmp_path):
    command = [sys.executable, "-m", "webentities", "count", str(tmp_path)]
    repo_root = str(Path(cli.__file__).parent.parent)
    result = subprocess.run(
        command,
        env=os.environ | {"PYTHONPATH": repo_root},
        cwd=tmp_path,
        capture_output=True,
        text=True,
    )
    assert result.returncode == 1
    assert f"no tagger in {tmp_path}/tagger" in result.stderr
