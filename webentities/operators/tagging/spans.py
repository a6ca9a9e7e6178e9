"""Merge token-level mentions into entity spans such as names, dates and amounts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    count_if,
    floor,
    get,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
)

from webentities.sources.workspace import materialise

# Sentences contain few mentions, so several sentences are aggregated in one group.
_SENTENCES_PER_GROUP = 16
# Each task sorts its mentions for aggregation, using about 300 bytes per mention.
_MENTIONS_PER_TASK = 300_000


def merge_spans(
    mentions: DataFrame,
    page: Sequence[str] = ("capture_id", "host"),
    block_size: int = 4096,
) -> DataFrame:
    """Return one row per maximal span of adjacent tokens with the same label, ignoring duplicate mentions.

    Columns: the ``page`` key columns, then ``sent_no``, ``first_tok_no``, ``label``,
    ``n_tokens`` and ``span_text``.

    Mentions are shuffled once, with a partition count that scales with the row count, and aggregated in
    groups of bounded size. A sentence longer than ``block_size`` tokens is split across groups.
    Only in that case are the spans materialised, so a second pass can merge those at block boundaries.
    """
    token_spans = mentions.withColumns(
        {"first_tok_no": col("tok_no"), "n_tokens": lit(1), "span_text": col("token")}
    )
    start = col("first_tok_no")
    end = col("first_tok_no") + col("n_tokens")
    n_mentions, n_outside_first_block = token_spans.select(
        count("*"), count_if(~start.between(0, block_size - 1))
    ).first()
    n_partitions = max(
        mentions.sparkSession.sparkContext.defaultParallelism,
        -(-n_mentions // _MENTIONS_PER_TASK),
    )
    group_keys = floor(col("sent_no") / _SENTENCES_PER_GROUP), floor(start / block_size)
    spans = _merge_adjacent_spans(token_spans, n_partitions, page, *group_keys)
    if not n_outside_first_block:
        return spans
    spans = materialise(spans, "block-spans")
    at_boundary = (start % block_size == 0) | (end % block_size == 0)
    return spans.filter(~at_boundary).unionByName(
        _merge_adjacent_spans(
            spans.filter(at_boundary), n_partitions, page, col("sent_no")
        )
    )


def name_counts(mentions: DataFrame) -> DataFrame:
    """Count occurrences of each full entity ``name`` by site and label, ignoring duplicate mentions."""
    grouped = merge_spans(mentions).groupBy(
        "host", col("span_text").alias("name"), "label", "n_tokens"
    )
    return grouped.agg(count("*").alias("n"))


def _merge_adjacent_spans(
    pieces: DataFrame, n_partitions: int, page: Sequence[str], *group_keys: Column
) -> DataFrame:
    """Merge adjacent spans with the same label within each group defined by ``page`` and ``group_keys``.

    Repartition first: a map-side partial aggregation would sort each entire input split, regardless of its size.
    """
    span_struct = struct("sent_no", "first_tok_no", "label", "n_tokens", "span_text")
    repartitioned = pieces.repartition(n_partitions, *page, *group_keys)
    groups = repartitioned.groupBy(*page, *group_keys).agg(
        sort_array(collect_set(span_struct)).alias("pieces")
    )
    sorted_spans = col("pieces")

    def is_boundary(index: Column) -> Column:
        previous = get(sorted_spans, index - 1)
        current = get(sorted_spans, index)
        is_continuation = (
            (previous["sent_no"] == current["sent_no"])
            & (
                previous["first_tok_no"] + previous["n_tokens"]
                == current["first_tok_no"]
            )
            & (previous["label"] == current["label"])
        )
        return ~is_continuation.eqNullSafe(True)

    with_boundaries = groups.withColumn(
        "borders", F.filter(sequence(lit(0), size(sorted_spans)), is_boundary)
    )
    runs = with_boundaries.select(
        "*", posexplode(F.slice("borders", 2, size("borders"))).alias("run_no", "end")
    )
    start = col("borders")[col("run_no")]
    end = col("end")
    first = sorted_spans[start]
    last = sorted_spans[end - 1]
    return runs.select(
        *page,
        *(first[name].alias(name) for name in ("sent_no", "first_tok_no", "label")),
        (last["first_tok_no"] + last["n_tokens"] - first["first_tok_no"]).alias(
            "n_tokens"
        ),
        array_join(
            F.slice(sorted_spans, start + 1, end - start)["span_text"], " "
        ).alias("span_text"),
    )
