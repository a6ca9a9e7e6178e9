"""Jobs that aggregate and rank the ``entity_mentions`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from webentities.functions import lines
from webentities.functions.urls import url_host
from webentities.operators import counts, sketches
from webentities.operators.cooccurrence import cooccurring_entities
from webentities.operators.counts import build_ratings
from webentities.operators.pages.content import main_text
from webentities.operators.tagging.sequence import SequenceTagger
from webentities.operators.tagging.tokens import find_mentions
from webentities.plans.outputs import RunOutput
from webentities.sources.filesystem import join
from webentities.sources.sinks import write_json_lines, write_sorted_lines, write_table
from webentities.sources.tables import load, load_repartitioned
from webentities.sources.workspace import materialise, new_folder

NAME_LABELS = ("PERSON", "ORGANIZATION", "LOCATION")


def mentions_to_site_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count mentions per site and entity, and write them as text sorted by descending count."""
    saved_counts = RunOutput.start(spark, output).save_counts(
        counts.site_counts(_mentions(spark, data_dir))
    )
    return saved_counts.withColumn("line_text", lines.site_count_line())


def global_entity_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count mentions per entity across all sites, and write them as text sorted by descending count."""
    totals = materialise(
        counts.global_counts(_mentions(spark, data_dir)), "global-counts"
    )
    path = join(output or new_folder(spark, "run"), lines.GLOBAL_COUNTS_FOLDER)
    write_sorted_lines(totals, lines.global_count_line(), desc("n"), path)
    return totals.withColumn("line_text", lines.global_count_line())


def entity_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions per ``token:label`` key, and rank the keys by ascending count."""
    return counts.key_counts(_mentions(spark, data_dir))


def site_counts_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export per-site counts as JSON Lines for downstream tools, and read the export back."""
    path = join(output or new_folder(spark, "export"), "site-counts-json")
    return write_json_lines(counts.site_counts(_mentions(spark, data_dir)), path)


def mixed_source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions per site and entity across crawls stored as HTML, text or extracted mentions."""
    tagger = SequenceTagger(load(spark, data_dir, "tagger_weights"))

    def load_with_host(table: str, column: str) -> DataFrame:
        return load_repartitioned(spark, data_dir, table).select(
            url_host("url").alias("host"), column
        )

    html_pages = load_with_host("html_pages", "html").unionByName(
        load_with_host("pages", "html")
    )
    return counts.counts_by_source(
        {
            "html": find_mentions(main_text(html_pages), tagger),
            "text": find_mentions(load_with_host("page_texts", "text"), tagger),
            "stored": _mentions(spark, data_dir),
        }
    )


def top_entities_per_site(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` entities per site by mention count."""
    return counts.top_entities(build_ratings(_mentions(spark, data_dir)), k)


def top_sites_per_entity(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top ``k`` sites per entity by mention count, with each site's share of the mentions."""
    return counts.top_sites(build_ratings(_mentions(spark, data_dir)), k)


def site_label_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate mentions by site and label, with subtotals and a grand total."""
    return counts.label_totals(_mentions(spark, data_dir))


def distinctive_site_entities(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the top ``k`` entities per site by TF-IDF score."""
    ratings = materialise(build_ratings(_mentions(spark, data_dir)), "ratings")
    return counts.distinctive_entities(ratings, k)


def entity_cooccurrence(
    spark: SparkSession, data_dir: str, min_shared: int = 3
) -> DataFrame:
    """Find pairs of people, organisations and locations that co-occur on at least ``min_shared`` pages."""
    name_mentions = _mentions(spark, data_dir).filter(col("label").isin(*NAME_LABELS))
    return cooccurring_entities(name_mentions, min_shared)


def approx_entity_reach(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write weekly sketches per entity, and use them to estimate distinct site and capture counts."""
    summaries = sketches.weekly_reach_summaries(_mentions(spark, data_dir))
    path = join(output or new_folder(spark, "reach"), "weekly-summaries")
    return sketches.entity_reach(write_table(summaries, path, partition_by="week"))


def approx_frequent_entities(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find the most frequent entities in bounded memory, without counting the long tail."""
    return sketches.frequent_entities(_mentions(spark, data_dir), share)


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of ratings per label, for inspection before training."""
    return sketches.rating_quantiles(
        build_ratings(_mentions(spark, data_dir)), (500, 900, 990, 999)
    )


def _mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "entity_mentions")
