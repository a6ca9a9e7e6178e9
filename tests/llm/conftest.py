"""Data fixtures for the corpus job tests."""

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, random_words, table
from tests.support import table_rows
from webentities.llm.byte_bpe import Vocabulary
from webentities.llm.jobs import VOCABULARY


@pytest.fixture(scope="session")
def corpus(sample_dir) -> list[str | None]:
    """Return the generated texts, then the edge cases and one very long text. Each text's index is its id."""
    long_text = " ".join(random_words(1, 30_000) + random_words(1, 500))
    return (
        [row["text"] for row in table_rows(sample_dir, "documents")]
        + EDGE_CASE_TEXTS
        + [long_text]
    )


@pytest.fixture(scope="session")
def corpus_dir(corpus, tmp_path_factory) -> str:
    """Create a data directory with ``corpus`` as its documents table."""
    directory = tmp_path_factory.mktemp("corpus")
    pq.write_table(table(corpus), directory / "documents.parquet")
    return str(directory)


@pytest.fixture(scope="session")
def no_corpus_dir(tmp_path_factory) -> str:
    """Create a data directory with an empty documents table."""
    directory = tmp_path_factory.mktemp("no-corpus")
    pq.write_table(table([]), directory / "documents.parquet")
    return str(directory)


@pytest.fixture(scope="session")
def vocabulary(spark) -> Vocabulary:
    return Vocabulary.load(spark, VOCABULARY)
