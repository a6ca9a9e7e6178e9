"""Feature extraction, tagger training and evaluation jobs on the hand-labelled ``labeled_tokens`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from webentities.operators.tagging import features
from webentities.operators.tagging.scores import label_scores, label_words, span_scores
from webentities.operators.tagging.sequence import SequenceTagger
from webentities.operators.tagging.training import TrainingSettings, train_tagger
from webentities.operators.tagging.treebank import TextRules, split_treebank_sentences
from webentities.plans.tagging import load_all_texts
from webentities.sources.filesystem import join
from webentities.sources.sinks import write_table
from webentities.sources.tables import load
from webentities.sources.taggers import load_tagger, save_tagger
from webentities.sources.workspace import new_folder


def token_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract adjacent-word, context-window, prefix, suffix and word-shape features for each token."""
    return features.context_features(_load_words(spark, data_dir))


def token_cluster_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the word cluster of each token and of its adjacent tokens."""
    return features.cluster_features(
        _load_words(spark, data_dir), load(spark, data_dir, "word_clusters")
    )


def tagger_feature_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the training set's feature index, with feature IDs and per-label counts."""
    path = join(output or new_folder(spark, "training"), "feature-index")
    return write_table(
        features.feature_index(_load_words(spark, data_dir, "train")), path
    )


def train_and_save_tagger(
    spark: SparkSession, data_dir: str, folder: str, for_news: bool = False
) -> str:
    """Train a tagger on the ``train`` subset, save it to a new folder and return the path.

    With ``for_news``, use five words of context on each side and Treebank tokenisation based on ``text_rules``.
    """
    settings = TrainingSettings()
    if for_news:
        settings = TrainingSettings(
            features.CONTEXT_TEMPLATES,
            TextRules.of(load(spark, data_dir, "text_rules")),
        )
    tagger = train_tagger(
        _load_words(spark, data_dir, "train"),
        load(spark, data_dir, "word_clusters"),
        settings,
    )
    return save_tagger(tagger, folder)


def train_and_tag_texts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a tagger with five-word context, then tokenise and label raw text using only the saved model."""
    folder = join(output or new_folder(spark, "training"), "tagger")
    tagger = load_tagger(
        spark, train_and_save_tagger(spark, data_dir, folder, for_news=True)
    )
    return tagger(
        split_treebank_sentences(load_all_texts(spark, data_dir), tagger.treebank).drop(
            "originals"
        )
    )


def tagger_training(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a tagger, then reload it and label the held-out set."""
    folder = train_and_save_tagger(
        spark, data_dir, join(output or new_folder(spark, "training"), "tagger")
    )
    return label_words(
        _load_words(spark, data_dir, "devtest"), load_tagger(spark, folder)
    )


def tagger_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-label precision and recall for the ``tagger_weights`` model."""
    return label_scores(_label_with_stored_tagger(spark, data_dir))


def tagger_span_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the ``tagger_weights`` model at span level, counting partial matches as errors."""
    return span_scores(_label_with_stored_tagger(spark, data_dir))


def _label_with_stored_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_words(
        _load_words(spark, data_dir),
        SequenceTagger(load(spark, data_dir, "tagger_weights")),
    )


def _load_words(
    spark: SparkSession, data_dir: str, subset: str | None = None
) -> DataFrame:
    words = load(spark, data_dir, "labeled_tokens")
    return words.filter(col("subset") == subset) if subset else words
