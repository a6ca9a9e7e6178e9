"""Tests for the corpus jobs CLI."""

from webentities.llm import __main__ as command


def test_job_writes_one_row_per_document(
    spark, corpus, corpus_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(command, "build_session", lambda: spark)
    command.main(["document_shards", corpus_dir, str(tmp_path / "shards")])
    assert spark.read.parquet(str(tmp_path / "shards")).count() == len(corpus)
