"""A linear-chain conditional random field (CRF) that predicts the most likely label sequence per sentence.

A model within the size limit is broadcast, so tagging needs no shuffle. A larger model stays a DataFrame
and is joined to the vocabulary, which is then joined to the tokens. Both strategies produce the same labels.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from webentities.operators.balance import join_lookup
from webentities.operators.tagging import features
from webentities.operators.tagging.decoding import (
    Decoder,
    WeightTable,
    broadcast_scorer,
    joined_scorer,
    template_offsets,
)
from webentities.operators.tagging.features import (
    BASIC_TEMPLATES,
    BIAS,
    TRANSITION_PREFIX,
    FeatureTemplate,
)
from webentities.operators.tagging.tokens import (
    ENTITY_LABELS,
    OUTSIDE,
    collect_sentences,
    explode_tokens,
)
from webentities.operators.tagging.treebank import TextRules
from webentities.sources.workspace import materialise

# Decoding is quadratic in the number of labels. Exceeding this limit suggests the wrong column was used.
MAX_LABELS = 100


@dataclass(frozen=True)
class SequenceTagger:
    """A :data:`~webentities.operators.tagging.tokens.Tagger` defined by a table of weights.

    Attributes:
        weights: ``feature``, ``label`` and ``weight``, an integer in thousandths.
        labels: The candidate labels. Ties are broken alphabetically by output label.
        templates: The feature templates that the weights correspond to.
        clusters: The lexicon of ``word`` and ``cluster_no``, if the templates use one.
        classes: An optional mapping from model labels to output labels, e.g. ``B-PER`` to ``PERSON``.
        treebank: The Treebank tokeniser rules, if the tagger expects Treebank tokens.
        max_broadcast_rows: The broadcast threshold in rows, applied separately to the weights and the lexicon.
    """

    weights: DataFrame
    labels: Sequence[str] = (OUTSIDE, *ENTITY_LABELS)
    templates: Sequence[FeatureTemplate] = BASIC_TEMPLATES
    clusters: DataFrame | None = None
    classes: Mapping[str, str] | None = None
    treebank: TextRules | None = None
    max_broadcast_rows: int = 1_000_000

    def __call__(self, sentences: DataFrame) -> DataFrame:
        return explode_tokens(self.with_labels(sentences), label=col("labels")).drop(
            "labels"
        )

    def with_confidence(self, sentences: DataFrame) -> DataFrame:
        """Return labelled token rows with the probability of each predicted label as ``confidence``."""
        labelled = self.with_labels(sentences, confidences=True)
        tokens = explode_tokens(
            labelled, label=col("labels"), confidence=col("confidences")
        )
        return tokens.drop("labels", "confidences")

    def with_labels(self, sentences: DataFrame, confidences: bool = False) -> DataFrame:
        """Add a ``labels`` array, and optionally a ``confidences`` array, aligned with ``tokens``."""
        if self._broadcast is None:
            decoder_input = self._with_word_scores(sentences)
            input_col = "word_scores"
        else:
            decoder_input, input_col = sentences, "tokens"
        decoded = decoder_input.withColumn(
            "decoded", self._decoder.column(input_col, confidences)
        )
        return decoded.select(*sentences.columns, "decoded.*")

    @property
    def _label_order(self) -> list[str]:
        return sorted(self.labels, key=lambda label: (self._reported(label), label))

    def _reported(self, label: str) -> str:
        return (self.classes or {}).get(label, label)

    @property
    def _usable_weights(self) -> DataFrame:
        return self.weights.filter(col("label").isin(*self.labels)).select(
            "feature", "label", "weight"
        )

    @cached_property
    def _broadcast(self) -> Broadcast | None:
        """The broadcast weights and lexicon, or ``None`` if either exceeds ``max_broadcast_rows``."""
        tables = [self._usable_weights]
        if self.clusters is not None:
            tables.append(features.deduplicate_lexicon(self.clusters))
        weights, *lexicon = arrow_tables = [
            table.limit(self.max_broadcast_rows + 1).toArrow() for table in tables
        ]
        if max(map(len, arrow_tables)) > self.max_broadcast_rows:
            return None
        model = (
            *WeightTable.of(weights, self._label_order),
            lexicon[0] if lexicon else None,
        )
        return self.weights.sparkSession.sparkContext.broadcast(model)

    @cached_property
    def _decoder(self) -> Decoder:
        labels = self._label_order
        offsets = template_offsets(self.templates)
        transitions = [TRANSITION_PREFIX + label for label in labels]
        if self._broadcast is None:
            shared_weights = self._usable_weights.filter(
                col("feature").isin(BIAS, *transitions)
            )
            table = WeightTable.of(shared_weights.toArrow(), labels)
            scorer = joined_scorer(len(offsets), len(labels))
        else:
            feature_names, matrix, _ = self._broadcast.value
            table = WeightTable(feature_names, matrix)
            scorer = broadcast_scorer(self._broadcast, self.templates)
        bias = table.rows_for(pa.array([BIAS]))
        output_labels = list(map(self._reported, labels))
        return Decoder(
            output_labels, offsets, scorer, bias, table.rows_for(pa.array(transitions))
        )

    def _with_word_scores(self, sentences: DataFrame) -> DataFrame:
        """Join to the weights to add ``word_scores``, which holds each token's scores by offset and label."""
        weights = self._usable_weights
        labels = self._label_order
        sentences_with_id = sentences.withColumn(
            "sentence_id", monotonically_increasing_id()
        )
        materialised = materialise(sentences_with_id, "sentences")
        words = explode_tokens(
            materialised.select("sentence_id", "tokens")
        ).withColumnRenamed("token", "word")

        vocabulary = features.with_clusters(
            words.select("word").distinct(), self.clusters
        )
        feature_structs = [
            struct(
                lit(template.offset).alias("offset"),
                features.feature_column(template, template.source).alias("feature"),
            )
            for template in self.templates
        ]
        word_weights = join_lookup(
            vocabulary.select("word", inline(array(*feature_structs))),
            weights,
            ["feature"],
            "left",
        )
        weight_sums = [
            F.sum(
                when(
                    (col("offset") == offset) & (col("label") == label), col("weight")
                ).otherwise(0)
            )
            for offset in template_offsets(self.templates)
            for label in labels
        ]
        word_scores = word_weights.groupBy("word").agg(
            array(*weight_sums).alias("scores")
        )

        scored_words = join_lookup(words, word_scores, ["word"])
        sentence_scores = collect_sentences(
            scored_words, ["sentence_id"], word_scores="scores"
        )
        return materialised.join(sentence_scores, "sentence_id", "left")
