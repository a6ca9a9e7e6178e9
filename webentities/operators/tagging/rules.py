"""Taggers that require no training, based on fixed patterns, a gazetteer or a user-supplied function."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    lower,
    nullif,
    size,
    struct,
    when,
)

from webentities.operators.balance import join_lookup
from webentities.operators.tagging.tokens import OUTSIDE, Tagger, explode_tokens

CURRENCY_SIGNS = ("$", "€", "£")
PERCENT_SIGNS = ("%", "percent")
MONTHS = (
    "January February March April May June July August September October November December"
).split()
WEEKDAYS = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()

_AMOUNT = "[0-9]++(?:[.,][0-9]++)*+"
_ISO_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_CLOCK_TIME = "[0-9]{1,2}(?::[0-9]{2}){1,2}"

SentenceLabeller = Callable[[list[str]], Sequence[str]]


def pattern_tagger(sentences: DataFrame) -> DataFrame:
    """Tag monetary amounts, percentages, dates and times by matching patterns on each token and its neighbours."""
    tokens = col("tokens")
    null_padding = array(lit(None).cast("string"))
    token_df = explode_tokens(
        sentences,
        before=F.slice(concat(null_padding, tokens), 1, size(tokens)),
        after=F.slice(tokens, 2, size(tokens)),
    )
    prev_token = col("before")
    token = col("token")
    next_token = col("after")

    def is_money(first: Column, second: Column) -> Column:
        return first.isin(*CURRENCY_SIGNS) & _is_number(second, _AMOUNT)

    def is_percentage(first: Column, second: Column) -> Column:
        return second.isin(*PERCENT_SIGNS) & _is_number(first, _AMOUNT)

    label = (
        when(is_money(token, next_token) | is_money(prev_token, token), "MONEY")
        .when(
            is_percentage(token, next_token) | is_percentage(prev_token, token),
            "PERCENT",
        )
        .when(_is_number(token, _ISO_DATE) | token.isin(*MONTHS, *WEEKDAYS), "DATE")
        .when(_is_number(token, _CLOCK_TIME), "TIME")
        .otherwise(OUTSIDE)
    )
    return token_df.withColumn("label", label).drop("before", "after")


def gazetteer_tagger(gazetteer: DataFrame, base_tagger: Tagger | None = None) -> Tagger:
    """Build a tagger from a gazetteer with ``token``, ``label`` and ``priority`` columns.

    Tokens are matched exactly, falling back to their lowercase form. Duplicate entries are resolved
    by lowest priority value, then label order; an entry labelled ``OUTSIDE`` suppresses tagging of
    that word. If ``base_tagger`` is given, the gazetteer applies only to tokens it labels ``OUTSIDE``.
    """
    precedence = struct(col("priority").isNull().alias("unranked"), "priority", "label")
    label_lookup = (
        gazetteer.dropna(subset=["token", "label"])
        .groupBy(col("token").alias("entry"))
        .agg(F.min(precedence)["label"].alias("listed"))
    )

    def fill_missing_labels(df: DataFrame, join_key: Column) -> DataFrame:
        keyed = df.withColumn("entry", join_key)
        joined = join_lookup(keyed, label_lookup, ["entry"], "left")
        return joined.withColumn("label", coalesce("label", "listed")).select(
            *df.columns
        )

    def tag(sentences: DataFrame) -> DataFrame:
        df = (
            base_tagger(sentences)
            if base_tagger
            else explode_tokens(sentences).withColumn("label", lit(OUTSIDE))
        )
        partially_labelled = df.withColumn("label", nullif("label", lit(OUTSIDE)))
        labelled = fill_missing_labels(
            fill_missing_labels(partially_labelled, col("token")), lower("token")
        )
        return labelled.fillna({"label": OUTSIDE})

    return tag


def function_tagger(load_model: Callable[[], SentenceLabeller]) -> Tagger:
    """Build a tagger from an arbitrary Python model.

    ``load_model`` is called once per task. It must return a callable that takes one sentence's
    tokens and returns one label per token.
    """

    def label_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        labeller = load_model()
        for batch in batches:
            words = batch.values.to_pandas().tolist()
            sentences = [
                words[start:end] for start, end in pairwise(batch.offsets.to_pylist())
            ]
            labels = pa.array(
                [labeller(sentence) for sentence in sentences], pa.list_(pa.string())
            )
            if not labels.value_lengths().equals(batch.value_lengths()):
                raise ValueError(
                    "A tagger must return exactly one label for each token."
                )
            yield labels

    def tag(sentences: DataFrame) -> DataFrame:
        return explode_tokens(
            sentences, label=arrow_udf(label_batches, "array<string>")("tokens")
        )

    return tag


def _is_number(token: Column, pattern: str) -> Column:
    """Check whether the whole token matches ``pattern``. The range check skips the regex for non-numeric tokens."""
    return token.between("0", ":") & token.rlike(rf"\A{pattern}\z")
