"""Boilerplate removal: separate a page's main content from menus, adverts and footers.

Uses the word-count decision tree from Kohlschütter, Fankhauser and Nejdl, "Boilerplate
Detection using Shallow Text Features" (WSDM 2010). Each page's blocks are kept in one array
column, so adjacent blocks can be accessed without shuffling HTML or blocks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    posexplode,
    transform,
    try_divide,
    when,
)

from webentities.functions.evaluation import bind, once, reused
from webentities.functions.html import text_blocks
from webentities.functions.urls import url_host


def with_blocks(pages: DataFrame) -> DataFrame:
    """Add a ``blocks`` array with the text blocks of each page's ``html``, in document order.

    Each block has the fields ``text``, ``n_words``, ``n_linked`` and ``is_content``.
    """
    return pages.withColumn("blocks", once(_classified_blocks()))


def explode_blocks(pages: DataFrame) -> DataFrame:
    """Return one row per block with ``block_no``, the block's fields and ``link_density``."""
    exploded = with_blocks(pages).select(
        "*", posexplode("blocks").alias("block_no", "block")
    )
    density = _link_density(col("block")).alias("link_density")
    return exploded.select("*", "block.*", density).drop("html", "blocks", "block")


def main_text(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with ``text``, containing one content block per line. Nulls are preserved."""
    return pages.withColumn("text", _main_text()).drop("html")


def boilerplate_share(pages: DataFrame) -> DataFrame:
    """Compute page counts, word counts and the fraction of boilerplate words per host."""
    page_counts = with_blocks(pages.filter(col("html").isNotNull())).select(
        url_host("url").alias("host"),
        count_words(col("blocks")).alias("n_words"),
        count_words(_content_blocks(col("blocks"))).alias("n_content_words"),
    )
    host_counts = page_counts.groupBy("host").agg(
        count("*").alias("n_pages"),
        count_if(col("n_content_words") == 0).alias("n_empty"),
        F.sum("n_words").alias("n_words"),
        F.sum("n_content_words").alias("n_content_words"),
    )
    n_boilerplate_words = col("n_words") - col("n_content_words")
    return host_counts.withColumn(
        "boilerplate_share", try_divide(n_boilerplate_words, "n_words")
    )


def count_words(blocks: Column) -> Column:
    """Return the total word count of an array of blocks."""
    return aggregate(blocks["n_words"], lit(0), lambda total, n_words: total + n_words)


def _content_blocks(blocks: Column) -> Column:
    return F.filter(blocks, lambda block: block["is_content"])


@reused
def _main_text() -> Column:
    return array_join(_content_blocks(_classified_blocks())["text"], "\n")


@reused
def _classified_blocks() -> Column:
    return bind(text_blocks(col("html")), _classify_blocks)


def _classify_blocks(blocks: Column) -> Column:
    def classify_block(block: Column, index: Column) -> Column:
        is_content = _is_content(get(blocks, index - 1), block, get(blocks, index + 1))
        return block.withField("is_content", is_content)

    return transform(blocks, classify_block)


def _is_content(prev_block: Column, block: Column, next_block: Column) -> Column:
    """Apply the paper's decision tree and thresholds. A missing neighbour counts as zero words and links."""
    after_text_rule = (
        (_word_count(block) > 16)
        | (_word_count(next_block) > 15)
        | (_word_count(prev_block) > 4)
    )
    after_links_rule = (_word_count(block) > 40) | (_word_count(next_block) > 17)
    has_enough_words = when(
        _link_density(prev_block) > 0.555556, after_links_rule
    ).otherwise(after_text_rule)
    return (_link_density(block) <= 0.333333) & has_enough_words


def _word_count(block: Column) -> Column:
    return coalesce(block["n_words"], lit(0))


def _link_density(block: Column) -> Column:
    return block["n_linked"] / block["n_words"]
