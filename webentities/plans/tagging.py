"""Tokenisation and named entity recognition (NER) jobs."""

import unicodedata
from collections.abc import Callable, Mapping
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from webentities.functions.urls import url_host
from webentities.operators.counts import ENTITY_KEYS
from webentities.operators.reading import ReadOptions
from webentities.operators.tagging.features import FeatureTemplate
from webentities.operators.tagging.rules import (
    SentenceLabeller,
    function_tagger,
    gazetteer_tagger,
    pattern_tagger,
)
from webentities.operators.tagging.sequence import SequenceTagger
from webentities.operators.tagging.spans import merge_spans, name_counts
from webentities.operators.tagging.tokens import (
    OUTSIDE,
    find_mentions,
    filter_mentions,
    split_sentences,
    explode_tokens,
)
from webentities.operators.tagging.treebank import TextRules, split_treebank_sentences
from webentities.sources.crfsuite import import_crfsuite_dump
from webentities.sources.tables import load, load_repartitioned
from webentities.sources.taggers import load_tagger, save_tagger
from webentities.sources.workspace import new_folder


def publish_tagger(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> str:
    """Save the ``tagger_weights`` table as a tagger that jobs can load, and return its folder."""
    tagger = SequenceTagger(load(spark, data_dir, "tagger_weights"))
    return save_tagger(tagger, folder or new_folder(spark, "tagger"))


def text_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each page text into numbered sentences and tokens."""
    return explode_tokens(split_sentences(_load_page_texts(spark, data_dir)))


def treebank_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split page and news texts into Treebank tokens using ``text_rules``, keeping each raw token in ``original``."""
    sentences = split_treebank_sentences(
        load_all_texts(spark, data_dir),
        TextRules.of(load(spark, data_dir, "text_rules")),
    )
    return explode_tokens(sentences, original=col("originals")).drop("originals")


def model_token_labels(
    spark: SparkSession, data_dir: str, tagger: str | None = None
) -> DataFrame:
    """Label every token with the sequence model saved at ``tagger``, defaulting to the one in ``data_dir``."""
    model = load_tagger(spark, tagger or publish_tagger(spark, data_dir))
    return model(split_sentences(_load_page_texts(spark, data_dir)))


def model_label_confidence(
    spark: SparkSession, data_dir: str, tagger: str | None = None
) -> DataFrame:
    """Return mentions with their predicted label's probability, so low-confidence ones can be filtered out."""
    model = load_tagger(spark, tagger or publish_tagger(spark, data_dir))
    return filter_mentions(
        model.with_confidence(split_sentences(_load_page_texts(spark, data_dir)))
    )


def pretrained_model_mentions(
    spark: SparkSession,
    data_dir: str,
    model_file: str,
    families: Mapping[str, FeatureTemplate] | None = None,
    classes: Mapping[str, str] | None = None,
) -> DataFrame:
    """Extract mentions with a model pretrained on newswire text.

    ``model_file`` is a CRFsuite dump; see :func:`~webentities.sources.crfsuite.import_crfsuite_dump`. The
    input is Treebank-tokenised to match the training data. Mentions keep each token's original text.
    """
    model = import_crfsuite_dump(spark, model_file, families, classes)
    texts = load_repartitioned(spark, data_dir, "page_texts").select(
        "text_id", url_host("url").alias("host"), "text"
    )
    mentions = filter_mentions(ReadOptions().labelled_tokens(texts, model))
    return mentions.select("text_id", "sent_no", "tok_no", "host", *ENTITY_KEYS)


def pattern_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract monetary amounts, percentages, dates and times with rule-based patterns."""
    return find_mentions(_load_page_texts(spark, data_dir), pattern_tagger)


def gazetteer_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract mentions by looking up tokens in the manually curated ``gazetteer`` table."""
    tagger = gazetteer_tagger(load(spark, data_dir, "gazetteer"))
    return find_mentions(_load_page_texts(spark, data_dir), tagger)


def capitalised_names() -> SentenceLabeller:
    """Return an example custom model that labels capitalised, non-sentence-initial tokens as ``NAME``."""

    @lru_cache(maxsize=None)
    def get_label(first_char: str) -> str:
        return "NAME" if unicodedata.category(first_char) == "Lu" else OUTSIDE

    return lambda tokens: [OUTSIDE] + [get_label(token[0]) for token in tokens[1:]]


def custom_tagger_mentions(
    spark: SparkSession,
    data_dir: str,
    load_model: Callable[[], SentenceLabeller] = capitalised_names,
) -> DataFrame:
    """Tag the ``documents`` table with a user-supplied model and count mentions per source and entity."""
    texts = load_repartitioned(spark, data_dir, "documents").select("source", "text")
    mentions = find_mentions(texts, function_tagger(load_model))
    return mentions.groupBy("source", *ENTITY_KEYS).agg(count("*").alias("n"))


def entity_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent tokens in ``entity_mentions`` into spans, such as full names, dates and amounts."""
    spans = merge_spans(load(spark, data_dir, "entity_mentions"))
    return spans.select(
        "capture_id",
        "sent_no",
        "first_tok_no",
        "host",
        "label",
        "n_tokens",
        "span_text",
    )


def site_name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entity spans per site, so that a first name and surname count as one person."""
    return name_counts(load(spark, data_dir, "entity_mentions"))


def load_all_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the union of ``page_texts`` and ``news_texts``, with the table name in ``source``."""
    pages, news = (
        load_repartitioned(spark, folder, table).select(
            lit(table).alias("source"), "text_id", "text"
        )
        for table in ("page_texts", "news_texts")
    )
    return pages.unionByName(news)


def _load_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_repartitioned(spark, data_dir, "page_texts").select("text_id", "text")
