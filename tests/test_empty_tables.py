"""Tests that jobs return an empty result or a zero-count report on empty input instead of failing."""

import pytest

from tests.support import assert_same_rows
from webentities.plans.catalog import table_jobs

STAGES = "files input_files records responses pages tokens mentions counts ratings sites entities".split()
EXPECTED_REPORTS = {
    "crawl_stage_metrics": [(stage, 0) for stage in STAGES],
    "saved_counts_retrain": [(0, 0, 0, None, None)],
    "saved_model_errors": [(None, 0, 0, 0, 0, None)],
    "affinity_suggestion_quality": [
        (name, 0, 0, 0, None, None) for name in ("affinity", "implicit", "popularity")
    ],
    "affinity_parameter_search": [
        (rank, reg_param, 0, 0, None, None, (rank, reg_param) == (5, 1.0))
        for rank in (5, 10)
        for reg_param in (0.1, 1.0)
    ],
}
TRAINING_JOBS = ["tagger_training", "train_and_tag_texts"]


@pytest.mark.parametrize(
    "name", sorted(table_jobs().keys() - {*TRAINING_JOBS, "pretrained_model_mentions"})
)
def test_job_handles_empty_tables(spark, empty_dir, name):
    assert_same_rows(
        table_jobs()[name](spark, empty_dir), EXPECTED_REPORTS.get(name, [])
    )


def test_pretrained_model_returns_no_mentions_on_empty_input(
    spark, empty_dir, tmp_path
):
    (tmp_path / "model.txt").write_text("  (0) w[0]=Ada --> B-PER: 1.0")
    assert table_jobs()["pretrained_model_mentions"](
        spark, empty_dir, str(tmp_path / "model.txt")
    ).isEmpty()


@pytest.mark.parametrize("name", TRAINING_JOBS)
def test_tagger_training_raises_on_empty_input(spark, empty_dir, name):
    with pytest.raises(ValueError, match="Training needs tokens"):
        table_jobs()[name](spark, empty_dir)
