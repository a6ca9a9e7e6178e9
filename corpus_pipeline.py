"""Convert raw documents to token ids: filter, deduplicate documents and substrings, mix sources, tokenise.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the
last preserve the input columns. The first stage drops null, blank and very short texts; the second drops rows
with a null id and duplicate rows. Source mixing treats a null source or language as a separate value.
Texts are not truncated, extra columns pass through, and empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, ifnull, length, lit

from webentities.llm import byte_bpe, jobs
from webentities.llm.jaccard_join import drop_near_duplicates
from webentities.llm.quality_rules import drop_low_quality
from webentities.llm.substring_dedup import remove_repeats
from webentities.llm.support.frames import with_passthrough_columns
from webentities.sources.workspace import materialise_steps


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule."""
    return drop_low_quality(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the first of each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that duplicate earlier text, and drop documents that lose all their words."""

    def deduplicate_substrings(df: DataFrame) -> DataFrame:
        return remove_repeats(df).filter(
            (col("n_removed") == 0) | (col("n_removed") < col("n_words"))
        )

    deduplicated_df = with_passthrough_columns(
        docs, ("doc_id", "text"), deduplicate_substrings
    )
    return deduplicated_df.withColumn("n_chars", length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents sampled for the training mixture."""

    def sample_mixture(df: DataFrame) -> DataFrame:
        return jobs.training_mixture(df).filter("selected")

    return with_passthrough_columns(
        docs, ("doc_id", "text", "source", "lang"), sample_mixture
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``packed_ids`` and ``n_tokens``; ``round_trips`` is true if decoding restores the text."""
    encoded_df = byte_bpe.round_trip(
        docs, byte_bpe.Vocabulary.load(spark, jobs.VOCABULARY)
    )
    round_trips = col("decoded") == ifnull("text", lit("")).cast("binary")
    return encoded_df.withColumn("round_trips", round_trips).drop("text", "decoded")


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the ``documents`` table in ``sf_dir``, materialising each result before the next stage."""
    docs = jobs.load_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialise_steps(spark, partial(stage, spark, docs, sf_dir), name)
    return docs
