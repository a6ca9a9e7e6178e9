"""Tests for raking to target marginals and sampling with the resulting probabilities."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import with_conflicting_columns, words
from tests.support import assert_same_rows, final_plan, collect_rows
from webentities.llm import jobs, mixing
from webentities.llm.mixing import Target, TemperatureTarget, mix
from webentities.llm.raking import rake

COLUMNS = "doc_id bigint, source string, lang string, topic int, n_tokens bigint"


@pytest.fixture(scope="module")
def skewed(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(20_000):
        source = rng.choices(["web", "news", "books", None], [6, 2, 1, 1])[0]
        lang = rng.choices(["en", "de"], [4, 1] if source == "web" else [1, 1])[0]
        rows.append(
            (
                doc_id,
                source,
                lang,
                rng.randrange(2 + (lang == "en")),
                rng.randrange(200),
            )
        )
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="module")
def long_tailed(spark):
    """Build a corpus with a third of its documents in one source and the rest in thousands of language-skewed ones."""
    rng, rows = random.Random(1), []
    for doc_id in range(30_000):
        site = int(4000 ** rng.random()) if doc_id % 3 else 0
        lang = rng.choices(["en", "de", "fr"], [[6, 1, 1], [2, 3, 1]][site % 2])[0]
        rows.append(
            (
                doc_id,
                f"site{site}",
                lang,
                rng.randrange(3 + (lang == "en")),
                rng.randrange(1, 200),
            )
        )
    return spark.createDataFrame(rows, COLUMNS)


def weighted_shares(rows, column, weight_column="probability"):
    totals = Counter()
    for row in rows:
        totals[row[column]] += row.n_tokens * (
            row[weight_column] if weight_column else 1
        )
    return {value: total / totals.total() for value, total in totals.items()}


def test_all_marginals_match_targets(skewed):
    targets = [
        Target("source", {"web": 4, "news": 3, "books": 2}, rest=1),
        Target("lang", {"en": 1, "de": 1}),
        Target("topic", {0: 2, 1: 2, 2: 1}),
    ]
    expected_shares = {
        "source": {"web": 0.4, "news": 0.3, "books": 0.2, None: 0.1},
        "lang": {"en": 0.5, "de": 0.5},
        "topic": {0: 0.4, 1: 0.4, 2: 0.2},
    }
    rows = mix(skewed, targets, budget=0.4).collect()
    assert weighted_shares(rows, "selected", None)[True] == pytest.approx(
        0.4, abs=0.015
    )
    for column, expected in expected_shares.items():
        assert weighted_shares(rows, column) == pytest.approx(expected, abs=1e-6)
        assert weighted_shares(rows, column, "selected") == pytest.approx(
            expected, abs=0.02
        )


def test_raking_preserves_cell_odds_ratios():
    tokens = np.array([40.0, 10, 20, 30])
    levels = [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])]
    rates = rake(tokens, levels, np.full((2, 2), 10.0), np.full(4, 0.2))
    assert rates[0] * rates[3] == pytest.approx(rates[1] * rates[2])
    assert np.allclose([np.bincount(axis, tokens * rates) for axis in levels], 10)


def test_fully_samples_undersized_source_and_excludes_unlisted_sources(skewed):
    rows = mix(
        skewed,
        [Target("source", {"web": 1, "books": 1}), Target("lang", {"en": 2, "de": 1})],
        0.4,
    ).collect()
    assert {row.probability for row in rows if row.source == "books"} == {1.0}
    assert {row.probability for row in rows if row.source in ("news", None)} == {0.0}
    assert sum(row.n_tokens * row.probability for row in rows) == pytest.approx(
        0.4 * sum(row.n_tokens for row in rows)
    )
    assert weighted_shares(rows, "lang")["en"] == pytest.approx(2 / 3)


def test_meets_per_source_targets_at_high_cardinality(long_tailed):
    targets = [Target("lang", {"en": 2, "de": 1, "fr": 1}), TemperatureTarget("source")]
    rows = mix(long_tailed, targets, 0.2).collect()
    available, allocated = Counter(), Counter()
    for row in rows:
        available[row.source] += row.n_tokens
        allocated[row.source] += row.n_tokens * row.probability
    scale = allocated["site0"] / available["site0"] ** 0.7
    expected = {
        source: min(n_tokens, scale * n_tokens**0.7)
        for source, n_tokens in available.items()
    }
    assert (
        1200
        < sum(expected[source] < available[source] for source in available)
        < len(available) - 100
    )
    assert allocated == pytest.approx(expected, rel=1e-3)
    assert allocated.total() == pytest.approx(0.2 * available.total(), rel=1e-5)
    assert weighted_shares(rows, "lang") == pytest.approx(
        {"en": 0.5, "de": 0.25, "fr": 0.25}, abs=1e-4
    )


def test_pooling_and_broadcasting_do_not_change_probabilities(skewed, monkeypatch):
    def get_probabilities(**kwargs):
        return dict(
            collect_rows(
                mix(skewed, jobs.MIXTURE, 0.6, **kwargs).select("doc_id", "probability")
            )
        )

    unpooled = get_probabilities()
    monkeypatch.setattr(mixing, "_MAX_BROADCAST_CELLS", 0)
    assert get_probabilities(pooled_cells=30) == pytest.approx(unpooled, abs=1e-4)


@pytest.mark.parametrize("budget", [0.0, 1.0])
def test_zero_or_full_budget_selects_no_rows_or_all_rows(skewed, budget):
    mixed_df = mix(skewed, jobs.MIXTURE, budget)
    assert_same_rows(
        mixed_df.select("probability", "selected").distinct(), [(budget, bool(budget))]
    )


def test_sample_depends_on_seed_not_partitioning(skewed):
    def sample_ids(df, seed):
        return set(
            collect_rows(
                mix(df, [TemperatureTarget("source")], 0.5, seed)
                .filter("selected")
                .select("doc_id")
            )
        )

    assert (
        sample_ids(skewed, 0)
        == sample_ids(skewed.repartition(3), 0)
        != sample_ids(skewed, 1)
    )
    assert "ShuffleQueryStage" not in final_plan(
        mix(skewed, [TemperatureTarget("source")], 0.5)
    )


def test_handles_nulls_duplicates_and_extra_columns(spark):
    rows = [(1, "a", None, None, 10)] * 2 + [
        (None, None, None, None, 20),
        (2, "a", None, None, None),
    ]
    mixed_df = mix(
        with_conflicting_columns(
            spark.createDataFrame(rows, COLUMNS), "probability", "cell", "value"
        ),
        jobs.MIXTURE,
        0.5,
    )
    assert_same_rows(
        mixed_df.select("doc_id", "probability", "cell"),
        [(row[0], 0.5, "mine") for row in rows],
    )
    assert mixed_df.filter("doc_id = 1").select("selected").distinct().count() == 1


def test_job_applies_temperature_to_source_language_and_topic(spark, larger_dir):
    rows = jobs.source_mixing(spark, larger_dir).collect()
    for target in jobs.MIXTURE:
        weights = {
            value: share**target.exponent
            for value, share in weighted_shares(rows, target.column, None).items()
        }
        expected = {
            value: weight / sum(weights.values()) for value, weight in weights.items()
        }
        assert weighted_shares(rows, target.column) == pytest.approx(expected, abs=1e-3)


def test_job_counts_tokens_over_full_text(spark, corpus, corpus_dir):
    result = jobs.source_mixing(spark, corpus_dir).filter("probability BETWEEN 0 AND 1")
    assert_same_rows(
        result.select("doc_id", "n_tokens"),
        enumerate(len(words(text)) for text in corpus),
    )
