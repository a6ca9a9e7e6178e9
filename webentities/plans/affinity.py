"""Jobs that train the site-entity affinity model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, when

from webentities.operators.affinity import als, least_squares
from webentities.operators.affinity.model import (
    AffinityModel,
    AlsSettings,
    squared_error,
)
from webentities.operators.affinity.suggestions import (
    recommend_entities,
    popularity_baseline,
    evaluate_recommendations,
)
from webentities.operators.counts import (
    ENTITY_KEYS,
    SITE_KEYS,
    SITE_ENTITY_KEYS,
    build_ratings,
    filter_known_sites,
)
from webentities.operators.saved_counts import parse_count_lines
from webentities.plans.outputs import RunOutput
from webentities.session import run_concurrently
from webentities.sources.models import ENTITY_TABLE
from webentities.sources.tables import load, load_repartitioned
from webentities.sources.workspace import materialise

# Implicit ratings are 0 or 1, so they use weaker regularisation than counts.
IMPLICIT = AlsSettings(implicit=True, regularisation=0.1)


def mentions_to_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train on the stored mentions, report the training error and save the predictions."""
    return RunOutput.start(spark, output).train_and_predict(_ratings(spark, data_dir))


def affinity_model_fit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save the model, and return each reloaded factor vector with its ``n_ratings``."""
    ratings = _ratings(spark, data_dir)
    model = RunOutput.start(spark, output).save_model(als.fit(ratings))

    def annotate_factors(
        side: str, factors: DataFrame, join_keys: tuple[str, ...]
    ) -> DataFrame:
        rating_counts = ratings.groupBy(*join_keys).agg(count("*").alias("n_ratings"))
        return factors.join(rating_counts, list(join_keys)).withColumns(
            {"side": lit(side), "name": col(join_keys[0])}
        )

    sites = annotate_factors("site", model.sites, SITE_KEYS)
    entities = annotate_factors("entity", model.entities, ENTITY_KEYS)
    all_factors = entities.unionByName(sites, allowMissingColumns=True)
    return all_factors.select("side", "name", "label", "n_ratings", "features")


def saved_counts_retrain(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save the model using only the count lines from earlier runs, and report its size and error."""
    counts = filter_known_sites(
        parse_count_lines(load_repartitioned(spark, data_dir, "count_lines"))
    )
    ratings = materialise(
        counts.groupBy(*SITE_ENTITY_KEYS).agg(F.sum("n").alias("n")), "ratings"
    )
    model = RunOutput.start(spark, output).save_model(als.fit(ratings))
    metrics = model.score(ratings).agg(
        count("*").alias("n_ratings"),
        avg(col("n") ** 2).alias("mean_square"),
        avg(squared_error()).alias("mse"),
    )
    return metrics.select(
        "n_ratings",
        model.sites.select(count("*")).scalar().alias("n_sites"),
        model.entities.select(count("*")).scalar().alias("n_entities"),
        "mean_square",
        "mse",
    )


def affinity_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score held-out ratings, since the training error underestimates the error on unseen data."""
    return als.score_holdout(_ratings(spark, data_dir))


def affinity_parameter_search(
    spark: SparkSession,
    data_dir: str,
    ranks: tuple[int, ...] = (5, 10),
    regularisations: tuple[float, ...] = (0.1, 1.0),
) -> DataFrame:
    """Run a grid search over rank and regularisation, comparing the error on held-out ratings."""
    ratings = build_ratings(load(spark, data_dir, "entity_mentions"))
    return als.grid_search(ratings, ranks, regularisations)


def affinity_recommendations(
    spark: SparkSession, data_dir: str, output: str | None = None, k: int = 10
) -> DataFrame:
    """Train and save the model, and recommend the top ``k`` entities that each site does not mention yet."""
    ratings = _ratings(spark, data_dir)
    model = RunOutput.start(spark, output).save_model(als.fit(ratings))
    return recommend_entities(model, ratings, k)


def affinity_suggestion_quality(
    spark: SparkSession, data_dir: str, output: str | None = None, k: int = 10
) -> DataFrame:
    """Evaluate recommendations on held-out ratings against an implicit-feedback model and a popularity baseline."""
    ratings = _ratings(spark, data_dir)
    train, holdout = run_concurrently(
        spark,
        lambda: materialise(ratings.filter(~als.is_held_out()), "known"),
        lambda: materialise(ratings.filter(als.is_held_out()), "hidden"),
    )
    matrix = als.RatingMatrix.of(train)
    run_output = RunOutput.start(spark, output)
    explicit, implicit, popularity = run_concurrently(
        spark,
        lambda: run_output.save_model(matrix.fit()),
        lambda: _stored(matrix.fit(IMPLICIT)),
        lambda: _stored(popularity_baseline(train)),
    )
    return evaluate_recommendations(
        {"affinity": explicit, "implicit": implicit, "popularity": popularity},
        train,
        holdout,
        k,
    )


def affinity_warm_start(
    spark: SparkSession, data_dir: str, output: str | None = None, iterations: int = 5
) -> DataFrame:
    """Warm-start from the saved model, train for a few iterations on a new crawl, and score its ratings.

    The result is saved as a new model; the original is not modified.
    """
    ratings = _ratings(spark, data_dir)
    initial_factors = load(spark, data_dir, ENTITY_TABLE)
    updated_model = least_squares.warm_start_model(
        ratings, initial_factors, AlsSettings(iterations=iterations)
    )
    scored = RunOutput.start(spark, output).save_model(updated_model).score(ratings)
    # Zero out the floating-point noise from vectors that regularisation shrinks towards zero.
    prediction = when(F.abs("prediction") < 1e-6, 0.0).otherwise(col("prediction"))
    return scored.withColumn("prediction", prediction)


def _stored(model: AffinityModel) -> AffinityModel:
    """Materialise the model's factor vectors, since the recommendation search reads them several times."""
    return AffinityModel(
        materialise(model.sites, "vectors"),
        materialise(model.entities, "vectors"),
        model.rank,
    )


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialise(
        build_ratings(load(spark, data_dir, "entity_mentions")), "ratings"
    )
