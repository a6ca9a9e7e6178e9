"""Decoding, text extraction and tokenisation options for converting archived pages to labelled tokens."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from webentities.functions.urls import url_host
from webentities.operators.pages.articles import article_text
from webentities.operators.pages.content import main_text
from webentities.operators.pages.responses import with_declared_html, with_html
from webentities.operators.tagging.sequence import SequenceTagger
from webentities.operators.tagging.tokens import split_sentences, explode_tokens
from webentities.operators.tagging.treebank import TextRules, split_treebank_sentences


@dataclass(frozen=True)
class ReadOptions:
    """Page processing options. The defaults are fastest; enable all three for news pages and a newswire tagger.

    Attributes:
        declared_encodings: Decompress and decode using each page's declared encodings, not just its Content-Type.
        article_only: Extract only the main article, excluding teasers and comments.
        treebank_tokens: Use Penn Treebank tokenisation even if the tagger does not request it.
            The output keeps the original token text.
    """

    declared_encodings: bool = False
    article_only: bool = False
    treebank_tokens: bool = False

    def with_text(self, classified: DataFrame) -> DataFrame:
        """Add ``host`` and ``text`` to classified records. The text is null unless the record is a readable page."""
        decode = with_declared_html if self.declared_encodings else with_html
        extract = article_text if self.article_only else main_text
        return extract(decode(classified)).withColumn("host", url_host("target_uri"))

    def labelled_tokens(self, texts: DataFrame, tagger: SequenceTagger) -> DataFrame:
        """Explode ``text`` into one row per token, with ``sent_no``, ``tok_no``, ``token`` and ``label``."""
        if not (self.treebank_tokens or tagger.treebank):
            return tagger(split_sentences(texts))
        sentences = split_treebank_sentences(texts, tagger.treebank or TextRules())
        labelled = tagger.with_labels(sentences).withColumn("tokens", col("originals"))
        return explode_tokens(labelled, label=col("labels")).drop("labels", "originals")


NEWS_OPTIONS = ReadOptions(
    declared_encodings=True, article_only=True, treebank_tokens=True
)
