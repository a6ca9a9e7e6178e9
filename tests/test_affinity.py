"""Tests for site-entity ALS training, checked against a NumPy reference implementation."""

import hashlib
from collections import Counter, defaultdict
from contextlib import closing

import numpy as np
import pyarrow as pa
import pytest

from tests import brute_force
from tests.support import (
    assert_same_rows,
    final_plan,
    collect_rows,
    read_saved_lines,
    shuffled_columns,
    table_rows,
)
from webentities.operators.affinity import als, least_squares, residuals
from webentities.operators.affinity.als import fit
from webentities.operators.affinity.model import AlsSettings
from webentities.operators.counts import ENTITY_KEYS, SITE_KEYS
from webentities.plans import affinity, history
from webentities.sources.models import load_model


def expected_ratings(data_dir):
    return brute_force.ratings(table_rows(data_dir, "entity_mentions"))


def split(ratings):
    def is_held_out(host, entity):
        return hashlib.md5("\t".join([host, *entity]).encode()).hexdigest()[0] in "012"

    return [
        {pair: n for pair, n in ratings.items() if is_held_out(*pair) == held_out}
        for held_out in (False, True)
    ]


def load_saved_vectors(spark, output_dir):
    (path,) = output_dir.glob("model*")
    model = load_model(spark, str(path))
    sites = {row.host: np.array(row.features) for row in model.sites.collect()}
    return sites, {
        (row.token, row.label): np.array(row.features)
        for row in model.entities.collect()
    }


def test_predictions_match_saved_model(spark, odd_dir, tmp_path):
    result = affinity.mentions_to_predictions(spark, odd_dir, str(tmp_path))
    ratings = expected_ratings(odd_dir)
    sites, entities = load_saved_vectors(spark, tmp_path)
    mse = brute_force.mean_squared_error(ratings, sites, entities)
    assert_same_rows(
        result,
        [(h, *e, n, sites[h] @ entities[e], mse) for (h, e), n in ratings.items()],
    )
    assert mse == pytest.approx(
        brute_force.mean_squared_error(ratings, *brute_force.fit(ratings)), rel=0.05
    )
    saved_predictions = [
        float(line[:-1].rpartition(",")[2])
        for line in read_saved_lines(tmp_path, "predictions")
    ]
    assert saved_predictions == sorted(row.prediction for row in result.collect())


def test_fitted_factors_are_near_optimal(spark, data_dir):
    rows = affinity.affinity_model_fit(spark, data_dir).collect()
    ratings = expected_ratings(data_dir)
    rating_counts = Counter(
        key
        for host, entity in ratings
        for key in (("site", host, None), ("entity", *entity))
    )
    assert_same_rows(
        [tuple(row[:4]) for row in rows],
        [(*key, n) for key, n in rating_counts.items()],
    )
    sites = {row.name: np.array(row.features) for row in rows if row.side == "site"}
    entities = {
        (row.name, row.label): np.array(row.features)
        for row in rows
        if row.side == "entity"
    }
    loss = brute_force.loss(ratings, sites, entities)
    assert loss == pytest.approx(
        brute_force.loss(ratings, *brute_force.fit(ratings)), rel=0.05
    )
    assert (
        brute_force.loss(ratings, *brute_force.run_als(ratings, entities, 1))
        > 0.99 * loss
    )


def make_ratings_df(spark, ratings):
    rows = [(host, *entity, n) for (host, entity), n in ratings.items()]
    return spark.createDataFrame(
        rows, "host string, token string, label string, n bigint"
    )


def test_skewed_site_logs_hint_without_switching_solver(spark, odd_dir, caplog):
    model = fit(
        make_ratings_df(spark, expected_ratings(odd_dir)),
        AlsSettings(iterations=1, rank=2, block_ratings=90),
    )
    assert "userFactors" in final_plan(model.sites)
    assert "'split' would suit" in caplog.text


def test_hot_key_splitting_preserves_factors_and_solve_step_does_not_shuffle_ratings(
    spark, odd_dir
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    ratings = expected_ratings(odd_dir)
    entities = load_model(session, odd_dir).entities
    fixed_factors = defaultdict(
        lambda: np.zeros(10),
        {(row.token, row.label): row.features for row in entities.collect()},
    )
    solver = least_squares.FactorSolver(
        make_ratings_df(session, ratings),
        SITE_KEYS,
        ENTITY_KEYS,
        AlsSettings(block_ratings=100),
    )
    with closing(solver):
        site_factors = solver.solved(entities)
        actual = [(row.host, *row.features) for row in site_factors.collect()]
        assert_same_rows(
            actual,
            [
                (host, *vector)
                for host, vector in brute_force.solve_factors(
                    ratings, 0, fixed_factors
                ).items()
            ],
        )
        shuffles = shuffled_columns(site_factors)
        assert any("sums" in columns or "sum" in columns for columns in shuffles)
        assert not any("n" in columns for columns in shuffles)


def test_block_size_limits_ratings_per_task_with_few_shuffle_partitions(spark):
    ratings = spark.range(24_000).selectExpr(
        "id div 5 AS site", "id % 101 AS entity", "1 AS n"
    )
    entity_factors = spark.range(101).selectExpr(
        "id AS entity", "array(1d, double(id)) AS features"
    )
    with closing(
        least_squares.FactorSolver(
            ratings, ["site"], ["entity"], AlsSettings(rank=2, block_ratings=1500)
        )
    ) as solver:
        site_factors = solver.solved(entity_factors).selectExpr(
            "spark_partition_id() AS task", "n_ratings"
        )
        partition_sizes = [
            size for _, size in site_factors.groupBy("task").sum("n_ratings").collect()
        ]
    assert sum(partition_sizes) == 24_000 and max(partition_sizes) < 1.25 * 1500


def test_split_solver_fits_site_exceeding_block_size(spark, odd_dir):
    ratings = expected_ratings(odd_dir)
    max_site_ratings = max(Counter(host for host, _ in ratings).values())
    model = fit(
        make_ratings_df(spark, ratings),
        AlsSettings(iterations=8, solver="split", block_ratings=max_site_ratings - 1),
    )
    sites = {row.host: np.array(row.features) for row in model.sites.collect()}
    entities = {
        (row.token, row.label): np.array(row.features)
        for row in model.entities.collect()
    }
    reference_loss = brute_force.loss(ratings, *brute_force.fit(ratings))
    assert brute_force.loss(ratings, sites, entities) == pytest.approx(
        reference_loss, rel=0.05
    )


def test_retraining_from_saved_counts(spark, data_dir):
    ratings = Counter()
    for _, host, token, label, n in collect_rows(
        history.saved_counts_load(spark, data_dir).dropna()
    ):
        ratings[host, (token, label)] += n
    (report,) = affinity.saved_counts_retrain(spark, data_dir).collect()
    assert report[:3] == (len(ratings), *(len(set(keys)) for keys in zip(*ratings)))
    assert report.mean_square == pytest.approx(
        np.mean(np.square(list(ratings.values())))
    )
    assert report.mse == pytest.approx(
        brute_force.mean_squared_error(ratings, *brute_force.fit(ratings)), rel=0.05
    )


def test_holdout_predictions_beat_zero_baseline(spark, data_dir):
    rows, (train, test) = affinity.affinity_holdout_scores(
        spark, data_dir
    ).collect(), split(expected_ratings(data_dir))
    train_keys = {key for pair in train for key in pair}
    assert_same_rows(
        [tuple(row[:5]) for row in rows],
        [(h, *e, n, not {h, e} <= train_keys) for (h, e), n in test.items()],
    )
    assert all(row.is_cold == (row.prediction is None) for row in rows)
    scored_rows = [row for row in rows if not row.is_cold]
    assert sum((row.n - row.prediction) ** 2 for row in scored_rows) < sum(
        row.n**2 for row in scored_rows
    )


def test_parameter_search(spark, sample_dir):
    trials, (train, test) = affinity.affinity_parameter_search(
        spark, sample_dir
    ).collect(), split(expected_ratings(sample_dir))
    train_keys = {key for pair in train for key in pair}
    assert sorted(trial[:2] for trial in trials) == [
        (5, 0.1),
        (5, 1.0),
        (10, 0.1),
        (10, 1.0),
    ]
    assert [trial for trial in trials if trial.is_best] == [
        min(trials, key=lambda trial: trial.test_mse)
    ]
    train_errors = {trial[:2]: trial.train_mse for trial in trials}
    assert all(train_errors[rank, 0.1] < train_errors[rank, 1.0] for rank in (5, 10))
    for trial in trials:
        assert (trial.n_train, trial.n_test) == (
            len(train),
            sum(set(pair) <= train_keys for pair in test),
        )
        reference_factors = brute_force.fit(
            train, trial.model_rank, trial.regularisation
        )
        assert trial.train_mse == pytest.approx(
            brute_force.mean_squared_error(train, *reference_factors), rel=0.25
        )


def test_grid_search_divides_parallelism_across_fits(spark, monkeypatch):
    n_blocks, original_als = [], als.ALS

    def als_spy(**kwargs):
        n_blocks.append(kwargs["numUserBlocks"])
        return original_als(**kwargs | {"maxIter": 1})

    monkeypatch.setattr(als, "ALS", als_spy)
    monkeypatch.setattr(als, "_MIN_BLOCK_RATINGS", 1)
    ratings = spark.range(600).selectExpr(
        "string(id % 30) AS host", "string(id % 41) AS token", "'X' label", "1L AS n"
    )
    assert als.grid_search(ratings, (1, 2), (0.1, 1)).count() == 4
    assert n_blocks == [-(-spark.sparkContext.defaultParallelism // 4)] * 4


def test_multi_model_mse_is_exact_without_shuffling_ratings_with_factors(spark):
    rng = np.random.default_rng(0)
    hosts, entities, n = rng.integers(20, size=(3, 300))
    ratings = spark.createDataFrame(
        pa.table({"host_id": hosts, "entity_id": entities, "n": n, "odd": n % 2})
    )
    models, expected = [], []
    for model_no, rank in enumerate((2, 3)):
        factors = rng.normal(size=(2, 20, rank))
        factor_dfs = (
            spark.createDataFrame(
                pa.table({"id": range(20), "features": matrix.tolist()})
            )
            for matrix in factors
        )
        models.append(residuals.Factors(*factor_dfs, rank))
        squared_errors = (
            n - (factors[0][hosts] * factors[1][entities]).sum(axis=1)
        ) ** 2
        expected += [
            (model_no, odd, int(sum(n % 2 == odd)), squared_errors[n % 2 == odd].mean())
            for odd in (0, 1)
        ]
    result = residuals.mean_squared_errors(ratings, models, "odd", tile_ratings=40)
    assert_same_rows(result, expected)
    assert not any(
        {"n", "features"} <= set(columns) for columns in shuffled_columns(result)
    )


def test_recommendations_are_top_scoring_unseen_entities(spark, data_dir, tmp_path):
    recommendations = defaultdict(list)
    ratings = expected_ratings(data_dir)
    for row in sorted(
        affinity.affinity_recommendations(spark, data_dir, str(tmp_path)).collect()
    ):
        assert (row.host, (row.token, row.label)) not in ratings
        recommendations[row.host].append(row)
    sites, entities = load_saved_vectors(spark, tmp_path)
    for host, vector in sites.items():
        scores = {
            entity: vector @ entities[entity]
            for entity in entities
            if (host, entity) not in ratings
        }
        top_scores = pytest.approx(sorted(scores.values(), reverse=True)[:10])
        assert [row.place for row in recommendations[host]] == list(range(1, 11))
        assert [row.prediction for row in recommendations[host]] == top_scores
        assert [
            scores.pop((row.token, row.label)) for row in recommendations[host]
        ] == top_scores


def test_recommended_entities_are_rated_above_average(spark, larger_dir):
    ratings = expected_ratings(larger_dir)
    by_entity = defaultdict(list)
    for (_, entity), n in ratings.items():
        by_entity[entity].append(n)
    recommendations = affinity.affinity_recommendations(spark, larger_dir).collect()
    assert np.mean(
        [np.mean(by_entity[row.token, row.label]) for row in recommendations]
    ) > np.mean(list(ratings.values()))


def test_implicit_feedback_model_outperforms_explicit_model(spark, larger_dir):
    hits = {
        row.model: row.n_hits
        for row in affinity.affinity_suggestion_quality(spark, larger_dir).collect()
    }
    assert hits["implicit"] > max(10 * hits["affinity"], 0.8 * hits["popularity"]), hits


def test_recommendation_precision_and_recall(spark, data_dir, tmp_path):
    result = affinity.affinity_suggestion_quality(spark, data_dir, str(tmp_path))
    train, test = split(expected_ratings(data_dir))
    sites, entities = load_saved_vectors(spark, tmp_path)
    popularity = Counter(entity for _, entity in train)

    def evaluate(model_name, score_fn):
        recommendations = []
        for host in sites:
            unseen = sorted(
                entity for entity in entities if (host, entity) not in train
            )
            recommendations += [
                (host, entity)
                for entity in sorted(
                    unseen, key=lambda entity: -score_fn(host, entity)
                )[:10]
            ]
        hits = sum(pair in test for pair in recommendations)
        return (
            model_name,
            len(recommendations),
            hits,
            len(test),
            hits / len(recommendations),
            hits / len(test),
        )

    model_metrics = evaluate(
        "affinity", lambda host, entity: sites[host] @ entities[entity]
    )
    baseline_metrics = evaluate("popularity", lambda _, entity: popularity[entity])
    assert_same_rows(
        result.filter("model != 'implicit'"), [model_metrics, baseline_metrics]
    )


def test_warm_start_matches_reference(spark, data_dir, tmp_path):
    ratings = expected_ratings(data_dir)
    initial_factors = {entity: np.zeros(10) for _, entity in ratings}
    initial_factors |= {
        (row["token"], row["label"]): row["features"]
        for row in table_rows(data_dir, "entity_factors")
    }
    sites, entities = brute_force.run_als(ratings, initial_factors, 5)
    scores = {
        (host, entity): sites[host] @ entities[entity] for host, entity in ratings
    }
    expected = [
        (h, *e, ratings[h, e], score if abs(score) >= 1e-6 else 0.0)
        for (h, e), score in scores.items()
    ]
    assert_same_rows(
        affinity.affinity_warm_start(spark, data_dir, str(tmp_path)), expected
    )
    assert [factors.keys() for factors in load_saved_vectors(spark, tmp_path)] == [
        sites.keys(),
        entities.keys(),
    ]
