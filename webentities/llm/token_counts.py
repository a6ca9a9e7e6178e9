"""Incrementally maintained token totals by source, language and tokenizer version.

Totals are additive, so any corpus change is a set of signed deltas: positive for inserts and negative for
deletes. Each batch is aggregated and upserted into the stored totals without rereading or retokenising other
documents. Addition is commutative, so batches may arrive in any order. Commits are idempotent by batch name.
"""

from collections.abc import Callable, Mapping
from functools import reduce
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode_outer,
    grouping,
    lit,
    map_from_arrays,
    regexp_count,
)

from webentities.llm.support.words import WORD
from webentities.sources.batches import UpsertTable

KEYS = ("source", "lang", "tokenizer")

_SCHEMA = "source string, lang string, tokenizer string, n_docs bigint, n_tokens bigint"


def word_count(text: Column) -> Column:
    """Count whitespace-delimited words, as a baseline tokenizer."""
    return regexp_count(text, lit(WORD))


def count_tokens(
    documents: DataFrame, tokenizers: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``lang``, ``tokenizer`` and ``n_tokens`` for each row and tokenizer version.

    Texts are never truncated, and a null or empty text counts as a document with zero tokens. Duplicate
    rows are counted separately. Other columns are ignored.
    """
    counts = (
        coalesce(count_fn(col("text")).cast("bigint"), lit(0))
        for count_fn in tokenizers.values()
    )
    counts_by_version = map_from_arrays(lit(list(tokenizers)), array(*counts)).alias(
        "counts"
    )
    counts_df = documents.select("doc_id", "source", "lang", counts_by_version)
    return counts_df.select(
        "doc_id",
        "source",
        "lang",
        explode_outer("counts").alias("tokenizer", "n_tokens"),
    )


def insert_deltas(counts: DataFrame) -> DataFrame:
    """Return the deltas for inserted documents."""
    return _deltas(counts, 1, _tokens("n_tokens"))


def delete_deltas(counts: DataFrame) -> DataFrame:
    """Return the deltas for deleted documents, given their previously recorded counts."""
    return _deltas(counts, -1, -_tokens("n_tokens"))


def update_deltas(counts: DataFrame) -> DataFrame:
    """Return the deltas for existing documents whose count changes from ``previous_tokens`` to ``n_tokens``."""
    return _deltas(counts, 0, _tokens("n_tokens") - _tokens("previous_tokens"))


class TokenTotals:
    """Token totals persisted in a folder. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = UpsertTable(spark, folder, _SCHEMA, KEYS, _sums())

    def commit(self, batch_name: str, *deltas: DataFrame) -> bool:
        """Apply deltas atomically. If ``batch_name`` is already committed, do nothing and return False."""
        encoded_name = quote(batch_name, safe="").replace("%", "+")
        if encoded_name in self._table:
            return False
        self._table.upsert(encoded_name, reduce(DataFrame.unionByName, deltas))
        return True

    def totals(self) -> DataFrame:
        """Return ``n_docs`` and ``n_tokens`` per source, language and tokenizer. Nulls form their own groups.

        Groups that net to zero are omitted. A delete that arrives before its insert shows as negative.
        """
        return self._table.rows().filter((col("n_docs") != 0) | (col("n_tokens") != 0))

    def rollup(self) -> DataFrame:
        """Return totals with subtotals flagged by ``all_sources`` and ``all_langs``. Never sums across tokenizers."""
        grouping_sets = [
            KEYS,
            ("source", "tokenizer"),
            ("lang", "tokenizer"),
            ("tokenizer",),
        ]
        subtotal_flags = (
            (grouping(key) == 1).alias(f"all_{key}s") for key in ("source", "lang")
        )
        return (
            self.totals()
            .groupingSets(grouping_sets, *KEYS)
            .agg(*_sums(), *subtotal_flags)
        )


def _deltas(counts: DataFrame, n_docs: int, n_tokens: Column) -> DataFrame:
    keys = (col(key).cast("string").alias(key) for key in KEYS)
    return counts.select(
        *keys, lit(n_docs).cast("bigint").alias("n_docs"), n_tokens.alias("n_tokens")
    )


def _tokens(column: str) -> Column:
    return coalesce(col(column).cast("bigint"), lit(0))


def _sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("n_docs", "n_tokens")]
