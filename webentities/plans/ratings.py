"""Jobs that prepare the rating matrix: indexing, hash collision audits and graph analysis."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from webentities.functions.times import utc_week
from webentities.operators import graph, index
from webentities.operators.affinity.model import RANK
from webentities.operators.counts import (
    ENTITY_KEYS,
    SITE_KEYS,
    site_counts,
    filter_known_sites,
)
from webentities.sources.batches import BatchLog
from webentities.sources.filesystem import join
from webentities.sources.tables import load
from webentities.sources.workspace import materialise, new_folder


class StoredEntityIndex(BatchLog):
    """An append-only entity index that keeps the IDs in saved models valid."""

    def rows(self) -> DataFrame:
        """Return each entity with its ID and the week of the batch that added it."""
        return self.read(
            "entities", "token string, label string, entity_id int, first_week date"
        )

    def extend(self, batch: DataFrame, week: datetime.date) -> None:
        """Append the entities in ``batch`` that are not yet indexed."""
        new_entries = index.new_index_entries(
            self.rows(), batch, ENTITY_KEYS, "entity_id"
        )
        with self.append(week.isoformat()) as folder:
            new_entries.withColumn("first_week", lit(week)).write.parquet(
                join(folder, "entities")
            )


def site_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign unique, contiguous IDs to sites."""
    return index.build_index(_load_mentions(spark, data_dir), SITE_KEYS, "host_id")


def entity_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign unique, contiguous IDs to entities."""
    return index.build_index(_load_mentions(spark, data_dir), ENTITY_KEYS, "entity_id")


def encoded_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the counts as an integer-keyed rating matrix, and validate that the encoding round-trips."""
    ratings = materialise(site_counts(_load_mentions(spark, data_dir)), "ratings")
    rating_index = index.RatingIndex.of(ratings)
    encoded = materialise(rating_index.encode(ratings), "encoded")
    rating_index.check_encoding(ratings, encoded)
    return encoded.select(
        "host_id", "entity_id", col("n").cast("double").alias("rating")
    )


def entity_index_extension(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extend the entity index in ``output`` with one batch per ``loaded_at`` week, in chronological order."""
    stored_index = StoredEntityIndex(
        spark, join(output or new_folder(spark, "index"), "entity-index")
    )
    weekly_mentions = _load_mentions(spark, data_dir).select(
        *ENTITY_KEYS, utc_week("loaded_at").alias("week")
    )
    weekly_entities = materialise(
        weekly_mentions.distinct(), "deliveries", partition_by="week"
    )
    for week in sorted(
        row.week for row in weekly_entities.select("week").distinct().collect()
    ):
        stored_index.extend(weekly_entities.filter(col("week") == week), week)
    return stored_index.rows()


def hash_collision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 32-bit hash collisions that would silently merge distinct sites or distinct entities."""
    return index.hash_collisions(_load_mentions(spark, data_dir))


def shared_hash_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hash keys shared by a site and an entity."""
    return index.site_entity_hash_collisions(_load_mentions(spark, data_dir))


def rating_dense_core(
    spark: SparkSession, data_dir: str, min_ratings: int = RANK
) -> DataFrame:
    """Filter ratings to the k-core: sites and entities with enough ratings to fit a factor vector."""
    return graph.k_core(site_counts(_load_mentions(spark, data_dir)), min_ratings)


def rating_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of sites linked by shared entities; a model can't relate separate components."""
    return graph.site_components(_load_mentions(spark, data_dir))


def _load_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_known_sites(load(spark, data_dir, "entity_mentions"))
