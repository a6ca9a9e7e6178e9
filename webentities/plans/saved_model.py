"""Jobs that apply a saved model, stored in the ``site_factors`` and ``entity_factors`` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from webentities.operators.affinity import similarity, suggestions
from webentities.operators.affinity.least_squares import fold_in_sites
from webentities.operators.counts import build_ratings
from webentities.plans.outputs import RunOutput
from webentities.sources.models import ENTITY_TABLE, SITE_TABLE, load_model
from webentities.sources.tables import load, table_path
from webentities.sources.workspace import new_folder


def saved_model_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score a new crawl's ratings, and write the predictions as text in ascending order."""
    scored_ratings = load_model(spark, data_dir).score(
        build_ratings(_load_mentions(spark, data_dir))
    )
    predictions = RunOutput.start(spark, output).save_predictions(scored_ratings)
    return predictions.withColumn("residual", col("n") - col("prediction"))


def saved_model_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate model coverage and error on a new crawl, to help decide whether to retrain."""
    return load_model(spark, data_dir).coverage(
        build_ratings(_load_mentions(spark, data_dir))
    )


def saved_model_recommendations(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Recommend the top ``k`` entities per site, excluding those it already mentions."""
    return suggestions.recommend_entities(
        load_model(spark, data_dir), _load_mentions(spark, data_dir), k
    )


def saved_model_likely_sites(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the ``k`` sites most likely to start mentioning each entity."""
    return suggestions.recommend_sites(
        load_model(spark, data_dir), _load_mentions(spark, data_dir), k
    )


def fold_in_new_sites(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute factor vectors for unseen sites without retraining the model.

    Writes the site table with the new vectors added, and returns the new vectors, one row per feature.
    """
    model = load_model(spark, data_dir)
    new_sites = fold_in_sites(build_ratings(_load_mentions(spark, data_dir)), model)
    all_sites = model.sites.unionByName(new_sites.drop("n_ratings"))
    all_sites.write.parquet(
        table_path(output or new_folder(spark, "model"), SITE_TABLE)
    )
    features = posexplode("features").alias("feature_no", "feature_value")
    return new_sites.select("host", features, "n_ratings")


def similar_entities(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return each entity's ``k`` nearest neighbours among entities with the same label."""
    return similarity.nearest_entities(load(spark, data_dir, ENTITY_TABLE), k)


def similar_sites_approx(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return each site's ``k`` approximate nearest neighbours, avoiding an all-pairs comparison."""
    return similarity.nearest_sites(load(spark, data_dir, SITE_TABLE), k)


def site_clusters(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Cluster sites into topics by their factor vectors."""
    return similarity.cluster_sites(load(spark, data_dir, SITE_TABLE), k)


def _load_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "entity_mentions")
