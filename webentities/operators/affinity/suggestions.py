"""Generate and evaluate recommendations of entities for sites, and of sites for entities."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, lit, struct, try_divide

from webentities.operators.affinity.matching import TopKSearch, to_keyed_vectors
from webentities.operators.affinity.model import AffinityModel
from webentities.operators.counts import (
    ENTITY_KEYS,
    SITE_KEYS,
    SITE_ENTITY_KEYS,
    filter_known_sites,
)
from webentities.session import run_concurrently


def recommend_entities(model: AffinityModel, mentions: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` entities for each site in the model, excluding those it already mentions."""
    return _recommend(
        model.sites,
        SITE_KEYS,
        model.entities,
        ENTITY_KEYS,
        mentions,
        TopKSearch(k, model.rank),
    )


def recommend_sites(model: AffinityModel, mentions: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` sites for each entity in the model, excluding those that already mention it."""
    return _recommend(
        model.entities,
        ENTITY_KEYS,
        model.sites,
        SITE_KEYS,
        mentions,
        TopKSearch(k, model.rank),
    )


def popularity_baseline(ratings: DataFrame) -> AffinityModel:
    """Build a baseline model that scores an entity, for every site, by the number of sites mentioning it."""
    sites = (
        ratings.select(*SITE_KEYS).distinct().withColumn("features", array(lit(1.0)))
    )
    entities = ratings.groupBy(*ENTITY_KEYS).agg(
        array(count("*").cast("double")).alias("features")
    )
    return AffinityModel(sites, entities, rank=1)


def evaluate_recommendations(
    models: Mapping[str, AffinityModel], train: DataFrame, holdout: DataFrame, k: int
) -> DataFrame:
    """Compute hits, precision and recall for each ``model`` against the ``holdout`` site-entity pairs.

    Each site gets ``k`` recommendations, excluding the ``train`` pairs that the models were fitted on.
    """
    holdout_pairs = holdout.select(*SITE_ENTITY_KEYS, lit(True).alias("is_hit"))

    def count_hits(name: str, model: AffinityModel) -> DataFrame:
        return (
            recommend_entities(model, train, k)
            .join(holdout_pairs, list(SITE_ENTITY_KEYS), "left")
            .agg(
                lit(name).alias("model"),
                count("*").alias("n_suggested"),
                count("is_hit").alias("n_hits"),
            )
        )

    results = run_concurrently(
        train.sparkSession, *(partial(count_hits, *item) for item in models.items())
    )
    counts = reduce(DataFrame.unionByName, results).withColumn(
        "n_hidden", holdout_pairs.select(count("*")).scalar()
    )
    return counts.withColumns(
        {
            "precision_score": try_divide("n_hits", "n_suggested"),
            "recall_score": try_divide("n_hits", "n_hidden"),
        }
    )


def _recommend(
    queries: DataFrame,
    query_keys: Sequence[str],
    items: DataFrame,
    item_keys: Sequence[str],
    mentions: DataFrame,
    search: TopKSearch,
) -> DataFrame:
    seen = filter_known_sites(mentions).select(
        struct(*query_keys).alias("query"), struct(*item_keys).alias("item")
    )
    top_k = search.best_unseen(
        to_keyed_vectors(queries, query_keys), to_keyed_vectors(items, item_keys), seen
    )
    return top_k.select("query.*", "place", "item.*", col("score").alias("prediction"))
