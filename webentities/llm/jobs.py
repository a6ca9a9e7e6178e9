"""Jobs that run the corpus operators on a data directory's ``documents`` and ``embeddings`` with production settings.

Each job returns one row per document or vector. When an operator outputs text or a list of ids, the
job reports its digest, which is enough to compare two runs or two releases of a corpus.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    ifnull,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    trim,
    xxhash64,
)

from webentities.llm import byte_bpe, masked_lm, quality_rules
from webentities.llm.embedding_dedup import near_duplicate_vectors
from webentities.llm.jaccard_join import near_duplicate_groups
from webentities.llm.license_scan import scan_licenses
from webentities.llm.mixing import TemperatureTarget, mix
from webentities.llm.sharding import assign_shards
from webentities.llm.substring_dedup import remove_repeats
from webentities.llm.support.frames import with_struct_fields
from webentities.llm.topics import word_profile
from webentities.sources.tables import repartition_if_small, table_path

VOCABULARY = "byte_bpe_multi_50k"

# Phrases that a licence report always counts, mapped to their labels.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# The training mixture samples 60% of all tokens, downweighting large sources, languages and topics.
MIXTURE = (
    TemperatureTarget("topic"),
    TemperatureTarget("lang"),
    TemperatureTarget("source"),
)
MIXTURE_BUDGET = 0.6


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``documents`` table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return repartition_if_small(spark.read.parquet(table_path(data_dir, "documents")))


def training_mixture(documents: DataFrame) -> DataFrame:
    """Add ``n_tokens`` (word count), ``topic``, sampling ``probability`` and a ``selected`` flag to each document."""
    return mix(
        with_struct_fields(documents, word_profile(col("text"))),
        MIXTURE,
        MIXTURE_BUDGET,
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word spans that duplicate earlier text, and hash each document's remaining words."""
    deduplicated = remove_repeats(
        load_documents(spark, data_dir).select("doc_id", "text")
    )
    normalised_text = trim(
        regexp_replace(ifnull("text", lit("")), r"\s{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licences it declares, and report where the base phrases occur."""
    scanned = scan_licenses(load_documents(spark, data_dir), phrases=BASE_PHRASES)
    return scanned.withColumns(
        {name: array_join(name, ",") for name in ("base_labels", "labels")}
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingle sets have a Jaccard similarity of at least 0.75."""
    return near_duplicate_groups(load_documents(spark, data_dir))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each text, then hash the token ids and the decoded bytes."""
    vocabulary = byte_bpe.Vocabulary.load(spark, VOCABULARY, tokenizer_dir)
    return byte_bpe.round_trip(load_documents(spark, data_dir), vocabulary).select(
        "doc_id",
        "n_tokens",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's calibrated sampling probability in the training mixture, and draw the sample."""
    mixture = training_mixture(load_documents(spark, data_dir))
    return mixture.select(
        "doc_id", "source", "lang", "topic", "n_tokens", "probability", "selected"
    )


def document_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 16
) -> DataFrame:
    """Assign documents to shards of similar byte size, keyed by text hash to co-locate duplicates."""
    text = ifnull("text", lit(""))
    doc_metadata = load_documents(spark, data_dir).select(
        "doc_id",
        (octet_length(text).cast("bigint") + 1).alias("size"),
        crc32(text.cast("binary")).alias("text_crc32"),
        xxhash64(text).alias("key"),
    )
    sharded = assign_shards(
        doc_metadata, n_shards, col("key"), col("doc_id"), col("size")
    )
    # Byte-balanced sharding does not guarantee where rows are assigned when a shard is added.
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, whether it fails either base rule, and whether it passes all rules."""
    evaluated = quality_rules.evaluate_quality(
        load_documents(spark, data_dir), report=BASE_METRICS
    )
    base_failed = quality_rules.TOO_SHORT.rejects(
        evaluated
    ) | quality_rules.REPETITIVE.rejects(evaluated)
    return evaluated.select(
        "doc_id", *BASE_METRICS, base_failed.alias("base_failed"), "kept"
    )


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a masked language model on all documents, and score each by its pseudo-likelihood."""
    documents = load_documents(spark, data_dir)
    scored = masked_lm.score(documents, masked_lm.fit(documents))
    return scored.select("doc_id", "n_tokens", "log_likelihood", "log_perplexity")


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with a cosine similarity of at least 0.9, and keep the first of each cluster."""
    return near_duplicate_vectors(
        spark.read.parquet(table_path(data_dir, "embeddings"))
    )
