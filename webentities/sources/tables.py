"""Schemas and loaders for the Parquet tables in a data folder, each stored as ``<name>.parquet``."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from webentities.sources.filesystem import join, stored_bytes

_BYTES_PER_CORE = 32 << 20

SCHEMAS = {
    "archive_files": "file_path string, modified_at timestamp, content binary",
    "archive_records": (
        "record_id bigint, file_name string, record_no bigint, fetched_at timestamp, "
        "record_type string, target_uri string, "
        "headers array<struct<name: string, value: string>>, body binary"
    ),
    "html_pages": "page_id bigint, url string, fetched_at timestamp, html string",
    "pages": "page_id bigint, url string, html string",
    "page_texts": "text_id bigint, url string, fetched_at timestamp, text string",
    "news_pages": "page_id bigint, url string, fetched_at timestamp, html string",
    "news_texts": "text_id bigint, url string, fetched_at timestamp, text string",
    "text_rules": "kind string, entry string, replacement string",
    "documents": "doc_id bigint, text string, source string",
    "labeled_tokens": (
        "doc_id bigint, subset string, sent_no int, tok_no int, word string, answer string"
    ),
    "entity_mentions": (
        "capture_id bigint, host string, fetched_at timestamp, loaded_at timestamp, "
        "sent_no int, tok_no int, token string, label string"
    ),
    "count_lines": "folder string, line_text string",
    "site_factors": "host string, features array<double>",
    "entity_factors": "token string, label string, features array<double>",
    "tagger_weights": "feature string, label string, weight int",
    "gazetteer": "token string, label string, priority int",
    "word_clusters": "word string, cluster_no int",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in a data folder."""
    return join(data_dir, f"{name}.parquet")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def load_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table whose rows are expensive to process, repartitioning it if needed to use every core."""
    return repartition_if_small(load(spark, data_dir, name))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a file-backed table that is too small to use every core; return a large one unchanged."""
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    files = df.inputFiles()
    if (
        len(files) < cores
        and sum(stored_bytes(spark, unquote(file)) for file in files)
        < cores * _BYTES_PER_CORE
    ):
        return df.repartition(cores)
    return df
