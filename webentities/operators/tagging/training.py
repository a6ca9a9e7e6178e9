"""Training a conditional random field on hand-labelled tokens, by parameter mixing.

The sentences are dealt into shards of bounded size, and each shard fits weights of its own. An
aggregate then averages every feature's weights over the shards that saw it (Mann et al., "Efficient
Large-Scale Distributed Training of Conditional Maximum Entropy Models", NIPS 2009). The text and
the model stay tables, so neither has to fit into any one machine. Tokens learn their neighbours and
the answer before them first, so a sentence that is shared among shards loses no feature at the cuts.

Labelled text has one row per token: ``doc_id``, ``sent_no``, ``tok_no``, ``word`` and ``answer``.
"""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode_outer,
    floor,
    lit,
    map_from_arrays,
    pmod,
    rint,
    try_divide,
    xxhash64,
)

from webentities.functions.vectors import to_vectors
from webentities.operators.balance import get_shuffle_partitions
from webentities.operators.tagging.chains import ChainBatch
from webentities.operators.tagging.decoding import WEIGHT_SCALE
from webentities.operators.tagging.features import (
    BIAS,
    RICH_TEMPLATES,
    TRANSITION_PREFIX,
    FeatureTemplate,
    training_examples,
    with_clusters,
)
from webentities.operators.tagging.neighbours import SENTENCE_KEYS
from webentities.operators.tagging.sequence import MAX_LABELS, SequenceTagger
from webentities.operators.tagging.treebank import TextRules
from webentities.sources.workspace import materialise


@dataclass(frozen=True)
class TrainingSettings:
    """How a tagger is trained. Every labelled token is used, whatever the settings.

    Attributes:
        templates: The features that describe a token.
        treebank: Rules by which the words are respelled, as the tagger's text then will be.
        shard_tokens: About how many tokens a task fits together.
        epochs: How often a shard goes through its tokens.
        steps_per_epoch: In how many steps of gradient ascent it does so.
        learning_rate: The most that a step can change a weight.
        min_weight: Smaller weights can hardly change a decision, and are left out of the tagger.
    """

    templates: Sequence[FeatureTemplate] = RICH_TEMPLATES
    treebank: TextRules | None = None
    shard_tokens: int = 16_000
    epochs: int = 5
    steps_per_epoch: int = 16
    learning_rate: float = 0.5
    min_weight: float = 0.05


def train_tagger(
    words: DataFrame,
    clusters: DataFrame | None,
    settings: TrainingSettings = TrainingSettings(),
) -> SequenceTagger:
    """Fit a tagger to the tokens that have an answer. The result doesn't depend on the cluster's size."""
    label_counts = dict(
        words.dropna(subset="answer").groupBy("answer").count().take(MAX_LABELS + 1)
    )
    if not 0 < len(label_counts) <= MAX_LABELS:
        raise ValueError(
            f"Training needs tokens with 1 to {MAX_LABELS} different answers."
        )
    labels = sorted(label_counts)
    n_shards = math.ceil(sum(label_counts.values()) / settings.shard_tokens)
    templates = [
        one
        for one in settings.templates
        if clusters is not None or one.view != "cluster"
    ]

    if settings.treebank:
        words = words.withColumn("word", settings.treebank.respelled(col("word")))
    examples = training_examples(with_clusters(words, clusters), templates)

    # Only a sentence that would overfill a shard has several parts.
    parts = examples.withColumn("part", floor(col("tok_no") / settings.shard_tokens))
    shard = pmod(xxhash64(*SENTENCE_KEYS, "part"), n_shards).cast("int")
    dealt = parts.withColumn("shard", shard).repartitionById(
        min(n_shards, get_shuffle_partitions(words)), "shard"
    )
    fitted = dealt.groupBy("shard").applyInArrow(
        lambda rows: _fit_shard(rows, labels, templates, settings),
        "feature string, n bigint, weights array<float>",
    )
    weights = materialise(
        _average_shard_weights(fitted, labels, settings.min_weight), "tagger-weights"
    )
    return SequenceTagger(
        weights, labels, templates, clusters, treebank=settings.treebank
    )


def _average_shard_weights(
    fitted: DataFrame, labels: Sequence[str], min_weight: float
) -> DataFrame:
    """The mean of the shards' weights, in which each counts as often as it saw the feature."""
    n = col("n")
    means = (
        try_divide(F.sum(n * col("weights")[no]), F.sum(n)) for no in range(len(labels))
    )
    features = fitted.groupBy("feature").agg(
        map_from_arrays(lit(labels), array(*means)).alias("means")
    )
    weights = features.select("feature", explode_outer("means").alias("label", "mean"))
    scaled = rint(col("mean") * WEIGHT_SCALE).cast("int")
    return weights.filter(F.abs("mean") >= min_weight).select(
        "feature", "label", scaled.alias("weight")
    )


def _fit_shard(
    examples: pa.Table,
    labels: Sequence[str],
    templates: Sequence[FeatureTemplate],
    settings: TrainingSettings,
) -> pa.Table:
    """Raise the likelihood of a shard's answers with AdaGrad (Duchi, Hazan and Singer, JMLR 2011).

    The weights have a row for each transition, then one of zeros for absent features, then one
    for each feature that the shard has.
    """
    examples = examples.sort_by(
        [(name, "ascending") for name in (*SENTENCE_KEYS, "tok_no")]
    )
    features = _features(examples, templates)
    names = pa.concat_arrays(
        [
            pa.array([*(TRANSITION_PREFIX + label for label in labels), None]),
            features.dictionary,
        ]
    )
    absent = len(labels)
    answers, previous = (
        pc.index_in(examples[name], pa.array(labels)).fill_null(absent).to_numpy()
        for name in ("answer", "previous_answer")
    )

    # A missing answer ends a chain of labels just as the end of a sentence does. Where a part begins,
    # the answer before it is known, and its transition counts as one more feature of the first token.
    parts = np.column_stack([examples[name] for name in (*SENTENCE_KEYS, "part")])
    opens_chain = (previous == absent) | np.append(
        True, (parts[1:] != parts[:-1]).any(axis=1)
    )
    own_rows = (
        absent
        + 1
        + features.indices.fill_null(-1).to_numpy().reshape(-1, len(examples))
    )
    rows = np.column_stack([*own_rows, np.where(opens_chain, previous, absent)])
    chain_nos = opens_chain.cumsum()
    batch_nos = chain_nos % settings.steps_per_epoch
    members = (batch_nos == no for no in np.unique(batch_nos))
    batches = [
        LabelledBatch(rows[at], answers[at], chain_nos[at], len(labels))
        for at in members
    ]

    weights = np.zeros((len(names), len(labels)))
    squares = np.ones((len(names), len(labels)))
    rates = settings.learning_rate / _count_sharing_templates(names, templates)[:, None]
    for batch in batches * settings.epochs:
        gradient = batch.gradient(weights)
        squares[batch.rows] += gradient**2
        weights[batch.rows] += (
            rates[batch.rows] * gradient / np.sqrt(squares[batch.rows])
        )
        weights[absent] = 0
    n = np.bincount(np.append(answers, rows), minlength=len(names))
    return pa.table(
        {"feature": names, "n": n, "weights": to_vectors(weights.astype(np.float32))}
    ).drop_null()


def _features(
    examples: pa.Table, templates: Sequence[FeatureTemplate]
) -> pa.DictionaryArray:
    """The bias of all examples, and then their features template by template."""
    sources = (
        examples[template.shifted_source].combine_chunks().dictionary_encode()
        for template in templates
    )
    viewed = (
        template.features(source.dictionary).take(source.indices)
        for template, source in zip(templates, sources)
    )
    return pa.concat_arrays(
        [pa.repeat(BIAS, len(examples)), *viewed]
    ).dictionary_encode()


def _count_sharing_templates(
    features: pa.Array, templates: Sequence[FeatureTemplate]
) -> np.ndarray:
    """How many templates share each feature's name. They share its steps too, so that a bag of words counts once."""
    sizes = Counter(template.name for template in templates)
    return np.array(
        [sizes[str(feature).partition("=")[0]] or 1 for feature in features.to_pylist()]
    )


class LabelledBatch:
    """Chains of tokens with known labels. ``rows`` are the rows of the weights that they depend on.

    ``token_rows`` names the rows of each token's features. The first ``n_labels`` rows hold the transitions.
    """

    def __init__(
        self,
        token_rows: np.ndarray,
        answers: np.ndarray,
        chain_nos: np.ndarray,
        n_labels: int,
    ):
        self._chains = ChainBatch(np.unique_counts(chain_nos).counts)
        self._token_rows = token_rows
        self.rows = np.union1d(np.arange(n_labels), token_rows)
        self._places = np.searchsorted(self.rows, token_rows)
        self._labels = np.eye(n_labels)[answers]
        self._moves = (
            self._labels[~self._chains.is_last].T @ self._labels[~self._chains.is_first]
        )

    def gradient(self, weights: np.ndarray) -> np.ndarray:
        """The slope of the log-likelihood in ``weights[rows]``: what is observed less what is expected."""
        labels, moves = self._chains.expectations(
            weights[self._token_rows].sum(axis=1), weights[: len(self._moves)]
        )
        errors = np.repeat((self._labels - labels).T, self._places.shape[1], axis=1)
        slope = np.stack(
            [
                np.bincount(self._places.ravel(), of_label, len(self.rows))
                for of_label in errors
            ],
            axis=1,
        )
        slope[: len(moves)] += self._moves - moves
        return slope
