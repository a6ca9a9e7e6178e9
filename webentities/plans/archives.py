"""Jobs that process a crawl stored in a data folder's ``archive_files`` table.

Each job first unpacks the files to the filesystem, then runs the same logic as for a live
crawl folder; see :mod:`webentities.plans.crawl`.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from webentities.operators.pages.responses import content_profile
from webentities.operators.reading import NEWS_OPTIONS
from webentities.plans import crawl
from webentities.plans.crawl import CrawlSettings, MentionCheckpoint
from webentities.plans.profiles import stage_row_counts
from webentities.plans.tagging import publish_tagger
from webentities.session import run_concurrently
from webentities.sources.archives import (
    Archives,
    audit_folder,
    body_sha256,
    is_input,
    list_files,
    unpack_files,
)
from webentities.sources.filesystem import join
from webentities.sources.record_index import (
    RECORD_KEY,
    fetch_records,
    index_records,
    record_digests,
    repack,
)
from webentities.sources.sinks import write_table
from webentities.sources.tables import load
from webentities.sources.warc_source import read_warc
from webentities.sources.workspace import materialise, new_folder


def restore_crawl(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> CrawlSettings:
    """Unpack a data folder's archives, publish its tagger, and return the settings for the crawl job."""
    settings = CrawlSettings(prefix=output or new_folder(spark, "crawl"))
    run_concurrently(
        spark,
        lambda: unpack_files(
            load(spark, data_dir, "archive_files"), settings.archive_folder
        ),
        lambda: publish_tagger(spark, data_dir, settings.tagger_folder),
    )
    return settings


def crawl_to_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full pipeline on the archives: save counts, train a model, report its error and save predictions."""
    return crawl.model_crawl(spark, restore_crawl(spark, data_dir, output))


def crawl_to_site_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count entities per site in the archives and save the counts as sorted lines."""
    return crawl.count_crawl(spark, restore_crawl(spark, data_dir, output))


def crawl_to_article_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count entities per site with the news options: main article extraction and Treebank tokenisation."""
    return crawl.count_crawl(
        spark, replace(restore_crawl(spark, data_dir, output), reading=NEWS_OPTIONS)
    )


def crawl_to_mentions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run only the expensive first stage: extract and checkpoint mentions with their provenance."""
    return MentionCheckpoint(spark, restore_crawl(spark, data_dir, output)).mentions()


def crawl_stage_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the output rows of each pipeline stage to show where content is dropped."""
    return stage_row_counts(spark, restore_crawl(spark, data_dir, output))


def archive_file_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files that a run would read, with their sizes."""
    listing = list_files(spark, _restore_archives(spark, data_dir))
    return listing.filter(is_input()).select("file_path", "size_bytes")


def archive_scan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all archive records to a table, and return each with the SHA-256 digest of its body."""
    records = Archives.find(spark, _restore_archives(spark, data_dir)).records()
    saved_records = write_table(
        records, join(output or new_folder(spark, "scan"), "records")
    )
    return saved_records.withColumn("body_sha256", body_sha256()).drop(
        "headers", "body", "outsize_sha256"
    )


def archive_record_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an index of record locations, then use it to fetch each record and compute its body digest."""
    folder = _restore_archives(spark, data_dir)
    index_path = join(output or new_folder(spark, "index"), "record-index")
    record_index = write_table(
        index_records(Archives.find(spark, folder)), index_path
    ).drop("record_bytes")
    return fetch_records(record_index, folder).select(
        *record_index.columns, body_sha256().alias("body_sha256")
    )


def archive_repack(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    target_bytes: int = 1 << 20,
) -> DataFrame:
    """Repack small, oversized, uncompressed and corrupt archives into valid, evenly sized files; return record locations."""
    return repack_folder(
        spark,
        _restore_archives(spark, data_dir),
        output or new_folder(spark, "repack"),
        target_bytes,
    )


def repack_folder(
    spark: SparkSession, folder: str, output: str, target_bytes: int
) -> DataFrame:
    """Write a crawl folder's records to ``archives`` in ``output``, and their old and new locations to ``moves``.

    The source folder is not modified. Returns the location mapping, with each record's size and digest as read back.
    """
    repacked_folder = join(output, "archives")
    record_index = materialise(index_records(Archives.find(spark, folder)), "places")
    location_mapping = write_table(
        repack(record_index, folder, repacked_folder, target_bytes),
        join(output, "moves"),
    )
    if (
        invalid_file := audit_folder(spark, repacked_folder)
        .filter(col("status") != "ok")
        .first()
    ):
        raise OSError(
            f"The repacked file {invalid_file.file_path} is {invalid_file.status}."
        )
    join_keys = ["new_file", "new_record_no"]
    digests = record_digests(Archives.find(spark, repacked_folder)).withColumnsRenamed(
        dict(zip(RECORD_KEY, join_keys))
    )
    return location_mapping.join(digests, join_keys).select(
        *location_mapping.columns, "record_bytes", "record_sha256"
    )


def archive_file_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate each archive file, and write a report of the damaged files and their errors."""
    audit = materialise(
        audit_folder(spark, _restore_archives(spark, data_dir)), "audit"
    )
    damaged_files = audit.filter(col("status") == "damaged")
    damaged_files.write.parquet(
        join(output or new_folder(spark, "audit"), "damaged-files")
    )
    return audit.drop("n_outsize", "damage")


def archive_content_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile archive content by record type and media type, including how much of it yields pages."""
    folder = _restore_archives(spark, data_dir)
    return content_profile(
        read_warc(spark, folder, "record_type string, target_uri string, body binary")
    )


def _restore_archives(spark: SparkSession, data_dir: str) -> str:
    return unpack_files(
        load(spark, data_dir, "archive_files"), new_folder(spark, "archives")
    )
