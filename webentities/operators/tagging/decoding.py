"""Labelling one Arrow batch of sentences, inside a task.

Every feature depends on one word alone, so weights are summed per distinct word rather than per
token. A word gets one row of scores for each offset at which the templates look at it.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from webentities.operators.tagging.chains import ChainBatch
from webentities.operators.tagging.features import (
    UNKNOWN_CLUSTER,
    FeatureTemplate,
    lexicon_forms,
)

WEIGHT_SCALE = 1000

Scorer = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
"""From the flat values of a batch to scores by offset, word and label, and each token's word number."""


class WeightTable(NamedTuple):
    """Weights as a matrix with a row per feature, and a last row of zeros for unknown ones."""

    names: pa.Array
    matrix: np.ndarray

    @classmethod
    def of(cls, weights: pa.Table, labels: Sequence[str]) -> "WeightTable":
        """Arrange rows of ``feature``, ``label`` and ``weight``, with a column for each of ``labels``."""
        names = weights["feature"].combine_chunks().dictionary_encode()
        label_nos = pc.index_in(weights["label"], pa.array(labels)).to_numpy()
        matrix = np.zeros((len(names.dictionary) + 1, len(labels)))
        matrix[names.indices.to_numpy(), label_nos] = weights["weight"].to_numpy()
        return cls(names.dictionary, matrix)

    def rows_for(self, features: pa.Array) -> np.ndarray:
        """The weights of each of the given features."""
        return self.matrix[pc.index_in(features, self.names).fill_null(-1).to_numpy()]


@dataclass(frozen=True)
class Decoder:
    """What a task needs to label its sentences."""

    labels: Sequence[str]
    offsets: Sequence[int]
    score: Scorer
    bias: np.ndarray
    transitions: np.ndarray

    def column(self, source: str, confidences: bool) -> Column:
        """A struct of ``labels``, and on request ``confidences``, for the array column that the scorer reads."""

        def decode(batch: pa.Array) -> pa.Array:
            return self._decode(batch, confidences)

        schema = "labels array<string>" + (
            ", confidences array<double>" if confidences else ""
        )
        return arrow_udf(decode, schema)(source)

    def _decode(self, batch: pa.Array, confidences: bool) -> pa.Array:
        lengths = batch.value_lengths().fill_null(0).to_numpy()
        chains = ChainBatch(lengths)
        scores = (
            _token_scores(chains, self.offsets, *self.score(batch.flatten()))
            + self.bias
        )
        best = chains.best_labels(scores, self.transitions)
        fields = {"labels": pa.array(self.labels).take(best)}
        if confidences:
            marginals = chains.marginals(
                scores / WEIGHT_SCALE, self.transitions / WEIGHT_SCALE
            )
            reported_alike = np.equal.outer(self.labels, self.labels)[best]
            fields["confidences"] = pa.array((marginals * reported_alike).sum(axis=1))
        offsets = pa.array(np.append(0, np.cumsum(lengths)), pa.int32())
        lists = [
            pa.ListArray.from_arrays(offsets, values) for values in fields.values()
        ]
        return pa.StructArray.from_arrays(lists, list(fields))


def template_offsets(templates: Sequence[FeatureTemplate]) -> list[int]:
    """The offsets that templates look at, in order."""
    return sorted({template.offset for template in templates})


def broadcast_scorer(model: Broadcast, templates: Sequence[FeatureTemplate]) -> Scorer:
    """Score tokens by a broadcast of the two parts of a :class:`WeightTable` and the lexicon, if any."""

    def score(tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        names, matrix, lexicon = model.value
        words = tokens.dictionary_encode()
        offsets = template_offsets(templates)
        sources = {"word": words.dictionary}
        if any(template.view == "cluster" for template in templates):
            sources["cluster_no"] = _cluster_nos(words.dictionary, lexicon)
        totals = np.zeros((len(offsets), len(words.dictionary), matrix.shape[1]))
        named = [template.features(sources[template.source]) for template in templates]
        weights = WeightTable(names, matrix).rows_for(pa.concat_arrays(named))
        for template, share in zip(templates, np.split(weights, len(templates))):
            totals[offsets.index(template.offset)] += share
        return totals, words.indices.to_numpy()

    return score


def joined_scorer(n_offsets: int, n_labels: int) -> Scorer:
    """Read the scores that a join has put beside each token."""

    def score(word_scores: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        by_token = word_scores.flatten().to_numpy().reshape(-1, n_offsets, n_labels)
        return by_token.swapaxes(0, 1).astype(float), np.arange(len(by_token))

    return score


def _cluster_nos(words: pa.Array, lexicon: pa.Table | None) -> pa.Array:
    if lexicon is None:
        return pa.repeat(UNKNOWN_CLUSTER, len(words))
    entry_nos = pc.index_in(lexicon_forms(words), lexicon["word"])
    return (
        lexicon["cluster_no"]
        .combine_chunks()
        .take(entry_nos)
        .fill_null(UNKNOWN_CLUSTER)
    )


def _token_scores(
    chains: ChainBatch,
    offsets: Sequence[int],
    word_scores: np.ndarray,
    word_nos: np.ndarray,
) -> np.ndarray:
    """Each token's own scores plus what the words near it in the sentence give it."""
    totals = 0
    for offset, scores in zip(offsets, np.pad(word_scores, ((0, 0), (0, 1), (0, 0)))):
        is_inside = (-chains.n_before <= offset) & (offset <= chains.n_after)
        totals += scores.take(np.where(is_inside, np.roll(word_nos, -offset), -1), 0)
    return totals
