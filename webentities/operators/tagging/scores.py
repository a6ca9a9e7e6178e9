"""Evaluation metrics for a tagger on hand-labelled text.

Labelled text has one row per token: ``doc_id``, ``sent_no``, ``tok_no``, ``word`` and ``answer`` (the gold label).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bool_or,
    col,
    count_if,
    explode,
    inline,
    try_divide,
    when,
)

from webentities.operators.tagging.neighbours import SENTENCE_KEYS
from webentities.operators.tagging.sequence import SequenceTagger
from webentities.operators.tagging.spans import merge_spans
from webentities.operators.tagging.tokens import OUTSIDE, collect_sentences
from webentities.sources.workspace import materialise


def label_words(words: DataFrame, tagger: SequenceTagger) -> DataFrame:
    """Add the predicted ``label`` to labelled text. The tagger does not read the ``answer`` column."""
    sentences = collect_sentences(
        words, SENTENCE_KEYS, tokens="word", tok_no="tok_no", answer="answer"
    )
    labelled = tagger.with_labels(sentences).withColumnsRenamed(
        {"tokens": "word", "labels": "label"}
    )
    return labelled.select(
        *SENTENCE_KEYS, inline(arrays_zip("tok_no", "word", "answer", "label"))
    )


def label_scores(labelled: DataFrame) -> DataFrame:
    """Compute token-level precision, recall and F1 per entity label, ignoring tokens without a gold label."""
    confusion_matrix = (
        labelled.filter(col("answer").isNotNull()).groupBy("answer", "label").count()
    )
    gold = col("answer")
    predicted = col("predicted")
    counts_by_label = confusion_matrix.withColumnRenamed(
        "label", "predicted"
    ).withColumn("label", explode(array_distinct(array(gold, predicted))))

    def count_tokens_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    totals = (
        counts_by_label.filter(col("label") != OUTSIDE)
        .groupBy("label")
        .agg(
            count_tokens_where(gold == col("label")).alias("n_answers"),
            count_tokens_where(predicted == col("label")).alias("n_predicted"),
            count_tokens_where(gold == predicted).alias("n_correct"),
        )
    )
    return _with_metrics(totals)


def span_scores(labelled: DataFrame) -> DataFrame:
    """Compute the metrics of :func:`label_scores` at span level. Both boundaries must match exactly."""
    annotated = labelled.filter(col("answer").isNotNull()).withColumnsRenamed(
        {"word": "token", "label": "prediction"}
    )
    unpivoted = annotated.unpivot(
        [*SENTENCE_KEYS, "tok_no", "token"], ["answer", "prediction"], "side", "label"
    )
    mentions = materialise(
        unpivoted.filter(col("label") != OUTSIDE), "labelled-mentions"
    )
    spans = merge_spans(mentions, page=("doc_id", "side"))
    is_gold = col("side") == "answer"
    span_matches = spans.groupBy(
        *SENTENCE_KEYS, "first_tok_no", "n_tokens", "label"
    ).agg(bool_or(is_gold).alias("is_answer"), bool_or(~is_gold).alias("is_predicted"))
    totals = span_matches.groupBy("label").agg(
        count_if("is_answer").alias("n_answers"),
        count_if("is_predicted").alias("n_predicted"),
        count_if(col("is_answer") & col("is_predicted")).alias("n_correct"),
    )
    return _with_metrics(totals)


def _with_metrics(totals: DataFrame) -> DataFrame:
    return totals.withColumns(
        {
            "precision_score": try_divide("n_correct", "n_predicted"),
            "recall_score": try_divide("n_correct", "n_answers"),
            "f1": try_divide(
                2 * col("n_correct"), col("n_answers") + col("n_predicted")
            ),
        }
    )
