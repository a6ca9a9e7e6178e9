"""Token feature extraction for the sequence tagger.

A feature is a string such as ``word=Paris`` or ``next=said``. Each is generated by a template, which
applies a view (a transformation) to the token or a context word. Two features have no template:
``bias``, present on every token, and ``from=``, the previous token's label.

Views are defined once, on Arrow arrays, and shared by training and both inference paths. This keeps
character handling consistent regardless of the JVM's Unicode version.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    count,
    explode_outer,
    lit,
)

from webentities.functions.tokens import (
    SHAPE_CLASSES,
    lexicon_form,
    prefixes,
    suffixes,
    word_shape,
)
from webentities.operators.balance import join_lookup
from webentities.operators.ranking import number_rows
from webentities.operators.tagging.neighbours import SENTENCE_KEYS, with_neighbours
from webentities.sources.workspace import materialise

BIAS = "bias"
TRANSITION_PREFIX = "from="

MAX_AFFIX_LENGTH = 6
CONTEXT_WORDS = 5
UNKNOWN_CLUSTER = 0

_REPEATED_CHARS = re.compile(r"(.)\1+", re.DOTALL)


def lexicon_forms(words: pa.Array) -> pa.Array:
    """Normalise words for cluster lexicon lookup: lowercase them and replace every digit with 9."""
    return pc.replace_substring_regex(
        _map_distinct_words(words, str.lower), "[0-8]", "9"
    )


def _map_distinct_words(words: pa.Array, func: Callable[[str], object]) -> pa.Array:
    encoded = words.dictionary_encode()
    return pa.array(
        [str(func(word)) for word in encoded.dictionary.to_pylist()], pa.string()
    ).take(encoded.indices)


def _shapes(words: pa.Array) -> pa.Array:
    for pattern, symbol in SHAPE_CLASSES.items():
        words = pc.replace_substring_regex(words, pattern, symbol)
    return _map_distinct_words(words, lambda shape: _REPEATED_CHARS.sub(r"\1", shape))


# Each view takes an array of words (cluster IDs for ``cluster``) and the template's size.
VIEWS: dict[str, Callable[[pa.Array, int], pa.Array]] = {
    "word": lambda words, _: words,
    "cluster": lambda cluster_ids, _: cluster_ids.cast(pa.string()),
    "shape": lambda words, _: _shapes(words),
    "prefix": lambda words, size: pc.utf8_slice_codeunits(words, 0, size),
    "suffix": lambda words, size: pc.utf8_slice_codeunits(words, -size),
    "lower": lambda words, _: _map_distinct_words(words, str.lower),
    "is_title": lambda words, _: _map_distinct_words(words, str.istitle),
    "is_upper": lambda words, _: _map_distinct_words(words, str.isupper),
    "is_digit": lambda words, _: _map_distinct_words(words, str.isdigit),
}


@dataclass(frozen=True)
class FeatureTemplate:
    """Template that builds ``name=value`` features by applying one of the :data:`VIEWS` to the word at ``offset``.

    Templates with the same name share weights, making the feature position-independent across their offsets.
    """

    name: str
    offset: int
    view: str
    size: int = 0

    def __post_init__(self) -> None:
        if self.view not in VIEWS or abs(self.offset) > CONTEXT_WORDS:
            raise ValueError(
                f"{self} needs a view out of {sorted(VIEWS)} and an offset within {CONTEXT_WORDS} words."
            )

    @property
    def source(self) -> str:
        """The name of the view's input column."""
        return "cluster_no" if self.view == "cluster" else "word"

    @property
    def shifted_source(self) -> str:
        """The name of the :func:`training_examples` column that holds the source value at this offset."""
        return f"{self.source}{self.offset:+}"

    def features(self, values: pa.Array) -> pa.Array:
        """Return the feature for each value of the :attr:`source` column, preserving nulls."""
        return pc.binary_join_element_wise(
            self.name, VIEWS[self.view](values, self.size), "="
        )


BASIC_TEMPLATES = (
    FeatureTemplate("word", 0, "word"),
    FeatureTemplate("end", 0, "suffix", 3),
    FeatureTemplate("shape", 0, "shape"),
    FeatureTemplate("prev", -1, "word"),
    FeatureTemplate("next", +1, "word"),
)
RICH_TEMPLATES = (
    FeatureTemplate("word", 0, "word"),
    FeatureTemplate("prev", -1, "word"),
    FeatureTemplate("next", +1, "word"),
    FeatureTemplate("shape", 0, "shape"),
    FeatureTemplate("prev_shape", -1, "shape"),
    FeatureTemplate("next_shape", +1, "shape"),
    FeatureTemplate("cluster", 0, "cluster"),
    FeatureTemplate("prev_cluster", -1, "cluster"),
    FeatureTemplate("next_cluster", +1, "cluster"),
    *(
        FeatureTemplate(f"prefix{size}", 0, "prefix", size)
        for size in range(1, MAX_AFFIX_LENGTH + 1)
    ),
    *(
        FeatureTemplate(f"suffix{size}", 0, "suffix", size)
        for size in range(1, MAX_AFFIX_LENGTH + 1)
    ),
)
CONTEXT_TEMPLATES = (
    *RICH_TEMPLATES,
    *(
        FeatureTemplate("left", -distance, "word")
        for distance in range(1, CONTEXT_WORDS + 1)
    ),
    *(
        FeatureTemplate("right", distance, "word")
        for distance in range(1, CONTEXT_WORDS + 1)
    ),
)


def deduplicate_lexicon(clusters: DataFrame) -> DataFrame:
    """Deduplicate a cluster lexicon, keeping the lowest ``cluster_no`` per ``word``."""
    return clusters.groupBy("word").agg(F.min("cluster_no").alias("cluster_no"))


def with_clusters(words: DataFrame, clusters: DataFrame | None) -> DataFrame:
    """Add the ``cluster_no`` the tagger uses for each ``word``. Without a lexicon, all are ``UNKNOWN_CLUSTER``."""
    if clusters is None:
        return words.withColumn("cluster_no", lit(UNKNOWN_CLUSTER))
    return _lookup_clusters(words, arrow_udf(lexicon_forms, "string")("word"), clusters)


def _lookup_clusters(
    words: DataFrame, join_key: Column, clusters: DataFrame
) -> DataFrame:
    lexicon = deduplicate_lexicon(clusters).withColumnRenamed("word", "entry")
    joined = join_lookup(
        words.withColumn("entry", join_key), lexicon, ["entry"], "left"
    )
    return joined.fillna({"cluster_no": UNKNOWN_CLUSTER}).drop("entry")


def feature_column(template: FeatureTemplate, source_col: str) -> Column:
    """Build a feature column by applying ``template`` to ``source_col``."""

    def features(values: pa.Array) -> pa.Array:
        encoded = values.dictionary_encode()
        return template.features(encoded.dictionary).take(encoded.indices)

    return arrow_udf(features, "string")(source_col)


def context_features(words: DataFrame) -> DataFrame:
    """Extract context words, affixes and word shape for each token of a labelled text."""
    word = col("word")
    distances = range(1, CONTEXT_WORDS + 1)
    left = {f"left{distance}": ("word", -distance) for distance in reversed(distances)}
    right = {f"right{distance}": ("word", distance) for distance in distances}
    n_left, n_right = (
        sum(col(name).isNotNull().cast("int") for name in side)
        for side in (left, right)
    )
    # Features are much larger than the word itself, so compute them after the window shuffle.
    return with_neighbours(words, left | right).select(
        *SENTENCE_KEYS,
        "tok_no",
        col("left1").alias("prev_word"),
        col("right1").alias("next_word"),
        F.slice(array(*left), CONTEXT_WORDS + 1 - n_left, n_left).alias("left_words"),
        F.slice(array(*right), 1, n_right).alias("right_words"),
        prefixes(word, MAX_AFFIX_LENGTH).alias("prefixes"),
        suffixes(word, MAX_AFFIX_LENGTH).alias("suffixes"),
        word_shape(word).alias("shape"),
    )


def cluster_features(words: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the word cluster IDs of each token and its neighbours in a labelled text."""
    shifts = {
        "prev_cluster_no": ("cluster_no", -1),
        "next_cluster_no": ("cluster_no", +1),
    }
    word_clusters = _lookup_clusters(words, lexicon_form(col("word")), clusters)
    return with_neighbours(
        word_clusters.select(*SENTENCE_KEYS, "tok_no", "cluster_no"), shifts
    )


def training_examples(
    words: DataFrame, templates: Sequence[FeatureTemplate]
) -> DataFrame:
    """Return tokens that have a gold label (``answer``), with ``previous_answer`` and each template's shifted source.

    Shifted columns are null beyond sentence boundaries. Unlabelled tokens are still used as context.
    """
    shifts = {
        template.shifted_source: (template.source, template.offset)
        for template in templates
    }
    shifts["previous_answer"] = ("answer", -1)
    labelled = with_neighbours(words, shifts).filter(col("answer").isNotNull())
    return labelled.select(*SENTENCE_KEYS, "tok_no", "answer", *shifts)


def feature_index(
    words: DataFrame, templates: Sequence[FeatureTemplate] = BASIC_TEMPLATES
) -> DataFrame:
    """Count each (``feature``, ``label``) pair and assign a ``feature_no`` in feature name order."""
    examples = training_examples(words, templates)
    template_features = (
        feature_column(template, template.shifted_source) for template in templates
    )
    features = array(
        lit(BIAS), *template_features, concat(lit(TRANSITION_PREFIX), "previous_answer")
    )
    pairs = examples.select(
        explode_outer(features).alias("feature"), col("answer").alias("label")
    ).dropna()
    counts = materialise(
        pairs.groupBy("feature", "label").agg(count("*").alias("n")), "features"
    )
    feature_ids = number_rows(
        counts.select("feature").distinct(), ["feature"], "feature_no"
    )
    return join_lookup(counts, feature_ids.rows, ["feature"])
