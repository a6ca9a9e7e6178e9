"""Integer surrogate keys for sites and entities, and reports of the collisions 32-bit hash keys would cause."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from webentities.functions.evaluation import once
from webentities.functions.hashes import pair_hash, string_hash
from webentities.operators.balance import join_lookup
from webentities.operators.counts import ENTITY_KEYS, SITE_KEYS, SITE_ENTITY_KEYS
from webentities.operators.ranking import number_rows
from webentities.session import run_concurrently

# Spark's ALS takes 32-bit ids.
_ID_LIMIT = 2**31


def build_index(
    df: DataFrame, keys: Sequence[str], id_col: str, start: int = 0
) -> DataFrame:
    """Assign consecutive integer ids to the distinct ``keys`` of ``df``, in sorted order."""
    numbered = number_rows(df.select(*keys).distinct(), keys, id_col, start)
    if start + numbered.size > _ID_LIMIT:
        raise OverflowError(
            f"{start + numbered.size} keys don't fit into a 32-bit {id_col}."
        )
    return numbered.rows.withColumn(id_col, col(id_col).cast("int"))


def new_index_entries(
    index: DataFrame, df: DataFrame, keys: Sequence[str], id_col: str
) -> DataFrame:
    """Return the keys of ``df`` that are missing from ``index``, with the next available ids."""
    new_keys = df.select(*keys).distinct().join(index, list(keys), "left_anti")
    return build_index(new_keys, keys, id_col, start=index.count())


@dataclass(frozen=True)
class RatingIndex:
    """Id lookup tables for the sites and entities in a set of ratings."""

    sites: DataFrame
    entities: DataFrame

    @classmethod
    def of(cls, ratings: DataFrame) -> "RatingIndex":
        """Build the site and entity indexes from ``ratings``."""
        sites, entities = run_concurrently(
            ratings.sparkSession,
            lambda: build_index(ratings, SITE_KEYS, "host_id"),
            lambda: build_index(ratings, ENTITY_KEYS, "entity_id"),
        )
        return cls(sites, entities)

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace natural keys with ``host_id`` and ``entity_id``, dropping rows with unknown keys."""
        return join_lookup(
            join_lookup(df, self.sites, SITE_KEYS), self.entities, ENTITY_KEYS
        ).drop(*SITE_ENTITY_KEYS)

    def decode(self, df: DataFrame) -> DataFrame:
        """Replace ids with ``host``, ``token`` and ``label``, dropping rows with unknown ids."""
        decoded = join_lookup(
            join_lookup(df, self.sites, ["host_id"]), self.entities, ["entity_id"]
        )
        return decoded.drop("host_id", "entity_id")

    def check_encoding(self, ratings: DataFrame, encoded: DataFrame) -> None:
        """Raise ``ValueError`` unless ``encoded`` decodes to exactly the rows of ``ratings``."""
        expected = ratings.withColumn("balance", lit(1))
        decoded = self.decode(encoded).withColumn("balance", lit(-1))
        count_diffs = (
            expected.unionByName(decoded).groupBy(*ratings.columns).sum("balance")
        )
        if mismatch := count_diffs.filter(col("sum(balance)") != 0).first():
            raise ValueError(f"Encoding lost, changed or doubled a rating: {mismatch}")


def hash_collisions(mentions: DataFrame) -> DataFrame:
    """Return the hash key collisions among sites and, separately, among entities."""
    sites = _hashed_sites(mentions).select(
        lit("site").alias("side"), col("host").alias("name"), "hash_key"
    )
    entities = _hashed_entities(mentions).select(
        lit("entity").alias("side"), col("token").alias("name"), "label", "hash_key"
    )
    hashed = entities.unionByName(sites, allowMissingColumns=True)
    hash_counts = hashed.groupBy("side", "hash_key").agg(count("*").alias("n_sharing"))
    collisions = join_lookup(
        hashed, hash_counts.filter(col("n_sharing") > 1), ["side", "hash_key"]
    )
    return collisions.select(*hashed.columns, "n_sharing")


def site_entity_hash_collisions(mentions: DataFrame) -> DataFrame:
    """Return the site-entity pairs in which the site and the entity have the same hash key."""
    collisions = _hashed_sites(mentions).join(_hashed_entities(mentions), "hash_key")
    return collisions.select(*SITE_ENTITY_KEYS, "hash_key")


def _hashed_sites(mentions: DataFrame) -> DataFrame:
    return (
        mentions.select("host")
        .distinct()
        .withColumn("hash_key", once(string_hash(col("host"))))
    )


def _hashed_entities(mentions: DataFrame) -> DataFrame:
    hash_key = pair_hash(col("token"), col("label"))
    return (
        mentions.select(*ENTITY_KEYS).distinct().withColumn("hash_key", once(hash_key))
    )
