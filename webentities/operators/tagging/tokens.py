"""Conversions between text, sentence rows and token rows, and the ``Tagger`` interface."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    posexplode,
    posexplode_outer,
    sort_array,
    struct,
)

from webentities.functions import tokens as token_functions

OUTSIDE = "O"
ENTITY_LABELS = (
    "PERSON",
    "ORGANIZATION",
    "LOCATION",
    "DATE",
    "TIME",
    "MONEY",
    "PERCENT",
)

Tagger = Callable[[DataFrame], DataFrame]
"""Transforms sentence rows with ``tokens`` into token rows with ``tok_no``, ``token`` and ``label``.

Other columns are passed through. Tokens that are not part of an entity are labelled ``OUTSIDE``.
"""


def split_sentences(texts: DataFrame) -> DataFrame:
    """Split ``text`` into one row per sentence, replacing it with ``sent_no`` and ``tokens``."""
    sentences = posexplode(token_functions.sentences(col("text"))).alias(
        "sent_no", "sentence"
    )
    tokenised = texts.select("*", sentences).withColumn(
        "tokens", token_functions.tokens(col("sentence"))
    )
    return tokenised.drop("text", "sentence")


def explode_tokens(sentences: DataFrame, **aligned_arrays: Column) -> DataFrame:
    """Explode ``tokens`` into one row per token, replacing it with ``tok_no`` and ``token``.

    Each array in ``aligned_arrays`` holds one value per token and becomes a column named after its keyword.
    """
    passthrough_cols = [name for name in sentences.columns if name != "tokens"]
    if not aligned_arrays:
        tokens = sentences.select(
            *passthrough_cols, posexplode_outer("tokens").alias("tok_no", "token")
        )
    else:
        arrays = {"token": col("tokens"), **aligned_arrays}
        zipped = arrays_zip(*(array.alias(name) for name, array in arrays.items()))
        exploded = sentences.select(
            *passthrough_cols, posexplode_outer(zipped).alias("tok_no", "values")
        )
        tokens = exploded.select(*passthrough_cols, "tok_no", "values.*")
    # With a non-outer explode, Spark first checks that the array is non-empty, which runs tokenisation twice.
    return tokens.filter(col("tok_no").isNotNull())


def collect_sentences(
    words: DataFrame, sentence_keys: Sequence[str], **source_cols: str
) -> DataFrame:
    """Collect each source column into an array per sentence, ordered by ``tok_no``. Inverse of :func:`explode_tokens`."""
    sorted_words = sort_array(
        collect_list(struct(*dict.fromkeys(["tok_no", *source_cols.values()])))
    )
    sentences = words.groupBy(*sentence_keys).agg(sorted_words.alias("words"))
    array_cols = (
        col("words")[source].alias(name) for name, source in source_cols.items()
    )
    return sentences.select(*sentence_keys, *array_cols)


def filter_mentions(labelled: DataFrame) -> DataFrame:
    """Return the token rows that have an entity ``label``."""
    return labelled.filter(col("label") != OUTSIDE)


def find_mentions(texts: DataFrame, tagger: Tagger) -> DataFrame:
    """Tokenise and tag ``text``, returning one row per token labelled as part of an entity."""
    return filter_mentions(tagger(split_sentences(texts)))
