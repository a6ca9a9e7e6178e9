"""Mention counts and the reports that rank them.

A mention has a ``host``, a ``token`` and a ``label``; an entity is a token with a label. Every
count uses map-side partial aggregation before the shuffle, so a site or entity with a third of
all mentions costs no more than any other.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    explode_outer,
    lit,
    log,
    posexplode,
    struct,
    when,
)

from webentities.operators.balance import join_lookup
from webentities.operators.ranking import number_rows, top_k_per_group

SITE_KEYS = ("host",)
ENTITY_KEYS = ("token", "label")
SITE_ENTITY_KEYS = (*SITE_KEYS, *ENTITY_KEYS)


def site_counts(mentions: DataFrame) -> DataFrame:
    """Count mentions per site and entity as ``n``. A null host is treated as a separate site."""
    return mentions.groupBy(*SITE_ENTITY_KEYS).agg(count("*").alias("n"))


def filter_known_sites(df: DataFrame) -> DataFrame:
    """Keep the mentions or counts that have a non-null host."""
    return df.filter(col("host").isNotNull())


def build_ratings(mentions: DataFrame) -> DataFrame:
    """Build ratings for model training: the site counts with a non-null host."""
    return site_counts(filter_known_sites(mentions))


def global_counts(mentions: DataFrame) -> DataFrame:
    """Count mentions per entity across all sites as ``n``."""
    return mentions.groupBy(*ENTITY_KEYS).agg(count("*").alias("n"))


def key_counts(mentions: DataFrame) -> DataFrame:
    """Count mentions per ``token:label`` key as ``n``, numbered by ascending count in ``sort_no``."""
    key = concat_ws(":", *ENTITY_KEYS).alias("entity_key")
    counts = mentions.groupBy(key).agg(count("*").alias("n"))
    return number_rows(counts, ["n", "entity_key"], "sort_no", start=1).rows


def counts_by_source(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Count mentions per site and entity, as ``n_<source>`` for each source and ``n`` in total."""
    tagged = (
        df.select(*SITE_ENTITY_KEYS, lit(name).alias("source"))
        for name, df in sources.items()
    )
    source_counts = (
        count_if(col("source") == name).alias(f"n_{name}") for name in sources
    )
    mentions = reduce(DataFrame.unionByName, tagged)
    return mentions.groupBy(*SITE_ENTITY_KEYS).agg(
        *source_counts, count("*").alias("n")
    )


def first_mentions(mentions: DataFrame) -> DataFrame:
    """Return each entity's earliest loaded mention as ``first``, a struct that sorts in load order.

    Ties are broken by ``capture_id``, ``sent_no`` and ``tok_no``.
    """
    first = F.min(struct("loaded_at", "capture_id", "sent_no", "tok_no", "host"))
    return mentions.groupBy(*ENTITY_KEYS).agg(first.alias("first"))


def top_entities(ratings: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` most mentioned entities for each site."""
    top_k = top_k_per_group(ratings, SITE_KEYS, [desc("n"), *ENTITY_KEYS], k)
    return top_k.select("host", "place", *ENTITY_KEYS, "n")


def top_sites(ratings: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` sites that mention each entity most, with their share of its total mentions."""
    top_k = top_k_per_group(ratings, ENTITY_KEYS, [desc("n"), "host"], k)
    totals = ratings.groupBy(*ENTITY_KEYS).agg(F.sum("n").alias("total"))
    share = (col("n") / col("total")).alias("mention_share")
    return top_k.join(totals, list(ENTITY_KEYS)).select(
        *ENTITY_KEYS, "place", "host", "n", share
    )


def distinctive_entities(ratings: DataFrame, k: int) -> DataFrame:
    """Return each site's top ``k`` entities by TF-IDF ``score``, treating sites as documents."""
    total_sites = ratings.select(count_distinct("host")).scalar()
    doc_frequencies = ratings.groupBy(*ENTITY_KEYS).agg(count("*").alias("n_sites"))
    score = col("n") * log(total_sites / col("n_sites"))
    scored = join_lookup(ratings, doc_frequencies, ENTITY_KEYS).withColumn(
        "score", score
    )
    top_k = top_k_per_group(
        scored, SITE_KEYS, [F.round("score", 6).desc(), *ENTITY_KEYS], k
    )
    return top_k.select("host", "place", *ENTITY_KEYS, "n", "n_sites", "score")


def label_totals(mentions: DataFrame) -> DataFrame:
    """Count mentions, entities and captures by site and label, with subtotals identified by ``grain``.

    A rollup with two distinct counts would expand every mention to six rows. Instead, mentions are aggregated
    once by site and entity and once by site and capture, and the overall grains are derived from those rows.
    """
    site_captures = mentions.groupBy(*SITE_KEYS, "capture_id").agg(
        collect_set("label").alias("labels")
    )
    capture_labels = site_captures.select(
        "capture_id", explode_outer("labels").alias("label")
    )
    all_captures = capture_labels.groupBy("capture_id").agg(
        collect_set("label").alias("labels")
    )
    captures = site_captures.withColumn("per_site", lit(True)).unionByName(
        all_captures.withColumn("per_site", lit(False)), allowMissingColumns=True
    )
    totals = _totals(_entity_sums(site_counts(mentions)), captures)
    return totals.select(
        "grain", "host", "label", "n_mentions", "n_entities", "n_captures"
    )


def _entity_sums(site_entities: DataFrame) -> DataFrame:
    """Compute ``n_mentions`` and ``n_entities`` per site and label (``per_site``) and per entity.

    The site counts are by far the largest shuffle. A single aggregation avoids fetching and merging it twice.
    """
    keyed = site_entities.select(
        posexplode(array("host", "token")).alias("key_no", "key"), "label", "n"
    )
    sums = keyed.groupBy("key_no", "key", "label").agg(
        F.sum("n").alias("n_mentions"), count("*").alias("n_rows")
    )
    per_site = col("key_no") == 0
    return sums.select(
        per_site.alias("per_site"),
        when(per_site, col("key")).alias("host"),
        "label",
        "n_mentions",
        when(per_site, col("n_rows")).otherwise(1).alias("n_entities"),
    )


def _totals(entities: DataFrame, captures: DataFrame) -> DataFrame:
    """Aggregate the three counts by label, per site and overall. A null label marks the total across labels."""
    combined = entities.withColumn("labels", array("label")).unionByName(
        captures, allowMissingColumns=True
    )
    labelled = combined.withColumn("label", explode(array_append("labels", None)))
    per_site = col("per_site")
    per_label = col("label").isNotNull()
    grain = (
        when(per_site & per_label, "site_label")
        .when(per_site, "site")
        .when(per_label, "label")
    )
    return labelled.groupBy("per_site", *SITE_KEYS, "label").agg(
        grain.otherwise("total").alias("grain"),
        F.sum("n_mentions").alias("n_mentions"),
        F.sum("n_entities").alias("n_entities"),
        count("capture_id").alias("n_captures"),
    )
