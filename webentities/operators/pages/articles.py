"""Stricter text extraction for news pages: keep only the main article, from the headline up to the comments.

Block classification alone keeps any longer text on a page, including teasers and reader comments.
Four more rules narrow that down, all evaluated within the page's own row:

1. The article ends at the first end marker, such as "12 comments", that follows enough content.
2. Content blocks separated by at most one other block are merged into a run.
3. The run with the most words is the article.
4. If a block before it matches the page title, the article starts at that headline.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_join,
    array_max,
    array_min,
    array_remove,
    coalesce,
    col,
    get,
    length,
    lit,
    lower,
    regexp_replace,
    split,
    struct,
    transform,
    trim,
    when,
    zip_with,
)

from webentities.functions.evaluation import bind, once
from webentities.functions.html import page_title
from webentities.operators.pages.content import with_blocks, count_words

# Prefix patterns for the short blocks that introduce a comment section or a footer.
END_MARKERS = (
    r"(?:[0-9]+ |reader |user )?comments\b",
    r"(?:post|add|leave) (?:a |your )?(?:comment|reply)\b",
    "have your say",
    "what you think",
    "please rate this",
    "thanks for your comments",
    "©",
)
_MARKER_MAX_WORDS = 14
_TITLE_SEPARATOR = " [|»«·–—-] |: "


def article_text(
    pages: DataFrame,
    min_words: int = 60,
    max_gap: int = 1,
    end_markers: Sequence[str] = END_MARKERS,
) -> DataFrame:
    """Replace ``html`` with the page's ``title``, its ``headline`` block, if any, and the article ``text``.

    ``min_words`` is the number of content words that must precede an end marker. ``max_gap`` is the number
    of consecutive non-content blocks, such as captions or adverts, that may interrupt a run; they are dropped.
    ``end_markers`` are case-insensitive patterns matched at the start of a block.
    """
    blocks = col("blocks")
    content_nos = col("content_nos")
    run = col("run")
    annotated = (
        with_blocks(pages)
        .withColumn("title", page_title(col("html")))
        .withColumn(
            "content_nos", once(_content_before_end(blocks, min_words, end_markers))
        )
        .withColumn("run", once(_largest_run(blocks, content_nos, max_gap)))
        .withColumn(
            "headline_no", once(_headline_no(blocks, col("title"), run["first_no"]))
        )
    )
    headline_no = col("headline_no")
    first_no = coalesce(headline_no, run["first_no"])

    def is_in_article(block: Column, block_no: Column) -> Column:
        return (block_no == headline_no) | (
            block["is_content"] & block_no.between(first_no, run["last_no"])
        )

    return annotated.select(
        *(name for name in pages.columns if name != "html"),
        "title",
        get(blocks, headline_no)["text"].alias("headline"),
        array_join(F.filter(blocks, is_in_article)["text"], "\n").alias("text"),
    )


def _content_before_end(
    blocks: Column, min_words: int, end_markers: Sequence[str]
) -> Column:
    """Return the indices of the content blocks before the article's end marker."""
    marker_pattern = f"(?i)\\A(?:{'|'.join(end_markers) or '(?!)'})"

    def build_state(n_blocks: Column, n_words: Column, ended: Column) -> Column:
        return struct(
            n_blocks.alias("n_blocks"), n_words.alias("n_words"), ended.alias("ended")
        )

    def update_state(acc: Column, block: Column) -> Column:
        is_marker = (block["n_words"] <= _MARKER_MAX_WORDS) & block["text"].rlike(
            marker_pattern
        )
        has_ended = acc["ended"] | ((acc["n_words"] >= min_words) & is_marker)
        n_words = acc["n_words"] + when(
            block["is_content"], block["n_words"]
        ).otherwise(0)
        next_state = build_state(acc["n_blocks"] + 1, n_words, lit(False))
        return when(has_ended, acc.withField("ended", lit(True))).otherwise(next_state)

    def get_content_nos(acc: Column) -> Column:
        article = F.slice(blocks, 1, acc["n_blocks"])
        return array_compact(
            transform(
                article, lambda block, block_no: when(block["is_content"], block_no)
            )
        )

    return aggregate(
        blocks, build_state(lit(0), lit(0), lit(False)), update_state, get_content_nos
    )


def _largest_run(blocks: Column, content_nos: Column, max_gap: int) -> Column:
    """Return ``first_no`` and ``last_no`` of the run with the most words (earliest on ties), or null if none."""

    def find_boundaries(offset: int) -> Column:
        def is_boundary(block_no: Column, i: Column) -> Column:
            return coalesce(
                F.abs(get(content_nos, i + offset) - block_no) > max_gap + 1, lit(True)
            )

        return F.filter(content_nos, is_boundary)

    def build_run(first_no: Column, last_no: Column) -> Column:
        run_blocks = F.slice(blocks, first_no + 1, last_no - first_no + 1)
        n_words = count_words(F.filter(run_blocks, lambda block: block["is_content"]))
        return struct(
            (-n_words).alias("rank"),
            first_no.alias("first_no"),
            last_no.alias("last_no"),
        )

    return array_min(zip_with(find_boundaries(-1), find_boundaries(+1), build_run))


def _headline_no(blocks: Column, title: Column, max_block_no: Column) -> Column:
    """Return the index of the last block up to ``max_block_no`` that matches the title or its longest part.

    Titles often append the site name after a separator, which the headline omits.
    """
    parts = transform(
        split(title, _TITLE_SEPARATOR), lambda part: _length_sort_key(trim(part))
    )
    titles = array(_normalise_text(title), _normalise_text(array_max(parts)["part"]))

    def find_last_match(candidates: Column) -> Column:
        def get_matching_no(text: Column, block_no: Column) -> Column:
            return when(array_contains(candidates, _normalise_text(text)), block_no)

        return array_max(
            transform(F.slice(blocks["text"], 1, max_block_no + 1), get_matching_no)
        )

    return bind(array_remove(titles, ""), find_last_match)


def _length_sort_key(part: Column) -> Column:
    return struct(length(part).alias("length"), part.alias("part"))


def _normalise_text(text: Column) -> Column:
    return regexp_replace(lower(text), r"[^\p{L}\p{N}]+", "")
