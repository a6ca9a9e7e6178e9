"""Small synthetic corpora, including the edge cases that every operator must handle."""

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import assert_same_rows, collect_rows

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "one two",
    "  One\ttwo\n",
    "nul\x00inside a word",
    "no break and\x1cother\x85spaces stay inside words",
    "Ünïcödé 𝔘 😀 漢字 ÜNÏCÖDÉ K İ",
    "again " * 70,
    "tick tock " * 45,
    "x" * 30_000,
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def random_words(seed: int, n_words: int, vocab_size: int = 5000) -> list[str]:
    """Sample words with replacement from a synthetic vocabulary of ``vocab_size`` words."""
    word_ids = random.Random(seed).choices(range(vocab_size), k=n_words)
    return [
        "wo" + str(word_id).translate(str.maketrans("0123456789", "aeiloumnrs"))
        for word_id in word_ids
    ]


def table(
    texts: Iterable[str | None], ids: Iterable[int | None] | None = None
) -> pa.Table:
    texts = list(texts)
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": ("en", "de", None)[i % 3],
            "source": ("a", None)[i % 2],
            "n_chars": 0,
        }
        for i, (doc_id, text) in enumerate(
            zip(range(len(texts)) if ids is None else ids, texts)
        )
    ]
    return pa.Table.from_pylist(rows, SCHEMA)


def make_documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    return spark.createDataFrame(table(texts, ids))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns and some with collision-prone or dotted names, all set to "mine"."""
    return df.withColumns(
        {name: lit("mine") for name in (*names, "count", "n", "col", "dotted.name")}
    )


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        connection.register("documents", pq.read_table(f"{data_dir}/documents.parquet"))
        expected = pa.table(connection.sql(sql))
    assert result.columns == expected.column_names
    assert_same_rows(result, collect_rows(expected))
