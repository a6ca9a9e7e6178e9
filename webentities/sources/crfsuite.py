"""Import a pretrained CRFsuite tagger from the output of ``crfsuite dump``.

CRFsuite identifies attributes only by the names assigned in the training script. The naming conventions of its
example scripts (``w[-1]=the``) and of the common Python recipe (``-1:word.lower():the``) are supported,
and others can be declared. An unrecognised attribute or label raises an error, because skipping it would
silently change the model.
"""

import re
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    regexp_extract,
    rint,
    when,
)

from webentities.operators.tagging.decoding import WEIGHT_SCALE
from webentities.operators.tagging.features import (
    BASIC_TEMPLATES,
    BIAS,
    TRANSITION_PREFIX,
    FeatureTemplate,
)
from webentities.operators.tagging.sequence import MAX_LABELS, SequenceTagger
from webentities.operators.tagging.tokens import ENTITY_LABELS, OUTSIDE
from webentities.operators.tagging.treebank import TextRules
from webentities.sources.filesystem import exists
from webentities.sources.workspace import materialise

# Maps the abbreviated class names of the CoNLL and OntoNotes corpora to entity labels.
CLASS_NAMES = {
    "PER": "PERSON",
    "ORG": "ORGANIZATION",
    "LOC": "LOCATION",
    "GPE": "LOCATION",
}

# Maps common attribute names, without their offsets, to a feature template's (view, size).
ATTRIBUTE_VIEWS = {
    **dict.fromkeys(["w", "word"], ("word", 0)),
    **dict.fromkeys(["wl", "word.lower", "word.lower()"], ("lower", 0)),
    **{
        f"word.is{kind}{call}": (f"is_{kind}", 0)
        for kind in ("title", "upper", "digit")
        for call in ("", "()")
    },
    **{
        name: ("prefix", size)
        for size in range(1, 10)
        for name in (f"p{size}", f"word[:{size}]")
    },
    **{
        name: ("suffix", size)
        for size in range(1, 10)
        for name in (f"s{size}", f"word[-{size}:]")
    },
}

# Maps sentence boundary attributes to the offset of the missing adjacent token.
_BOUNDARY_OFFSETS = {"BOS": -1, "__BOS__": -1, "EOS": +1, "__EOS__": +1}

# Matches a weight line, capturing the feature type, attribute or previous label, label and weight.
_WEIGHT_PATTERN = r"(?s)\A *\(([01])\) (.+) --> (\S+): (-?[0-9]+\.[0-9]+)\z"
_TRANSITION_KIND = "1"

# Captures an attribute's family and value. Boolean flags have no value.
_ATTRIBUTE_PATTERN = r"(?s)\A((?:[+-][0-9]+:)?(?:\[[^\]]*\]|[^=:])*+)(?:[=:](.*))?\z"
_FAMILY_PATTERN = re.compile(
    r"(?:(?P<before>[+-][0-9]+):)?(?P<name>.*?)(?:\[(?P<after>[+-]?[0-9]+)\])?"
)

_MAX_FAMILIES = 1000


def import_crfsuite_dump(
    spark: SparkSession,
    path: str,
    families: Mapping[str, FeatureTemplate] | None = None,
    classes: Mapping[str, str] | None = None,
    treebank: TextRules | None = TextRules(),
) -> SequenceTagger:
    """Load a tagger from a plain or compressed dump. Raises :class:`ValueError` if the model can't be reproduced.

    Args:
        families: Feature templates for additional attribute families, keyed by their names in the dump.
        classes: Output labels for additional classes, such as ``{"MISC": "O"}``. Prefixes like ``B-`` and
            ``I-`` are preserved during decoding and stripped only in the output.
        treebank: The tokenisation rules that the model was trained with, or None for the plain tokeniser.
    """
    if not exists(spark, path):
        raise FileNotFoundError(f"There is no tagger at {path}.")
    entries = materialise(_parse_entries(spark.read.text(path)), "crfsuite")
    labels = _collect_distinct(entries, "label", MAX_LABELS)
    names = [
        name
        for name in _collect_distinct(
            entries.filter("NOT is_transition"), "family", _MAX_FAMILIES
        )
        if name != BIAS
    ]
    if not (0 < len(labels) <= MAX_LABELS and 0 < len(names) < _MAX_FAMILIES):
        raise ValueError(
            f"{path} is no CRFsuite dump with named attributes and 1 to {MAX_LABELS} labels."
        )

    declared = {template.name: template for template in BASIC_TEMPLATES} | dict(
        families or {}
    )
    templates = [
        (
            replace(declared[name], name=name)
            if name in declared
            else _parse_template(name)
        )
        for name in names
    ]
    known_classes = (
        {name: name for name in (OUTSIDE, *ENTITY_LABELS)}
        | CLASS_NAMES
        | dict(classes or {})
    )
    label_to_class = {
        label: known_classes.get(re.sub(r"\A[BIELSU]-", "", label)) for label in labels
    }
    if unknown := [label for label, name in label_to_class.items() if name is None]:
        raise ValueError(
            f"The labels {unknown} belong to no known class. Say in 'classes' what they are."
        )
    return SequenceTagger(
        _build_weights(entries),
        labels,
        templates,
        classes=label_to_class,
        treebank=treebank,
    )


def _parse_entries(lines: DataFrame) -> DataFrame:
    """Parse a dump into one row per weight, with its ``family`` and its ``feature`` in feature template format."""
    kind, source, label, weight = (
        regexp_extract("value", _WEIGHT_PATTERN, group) for group in range(1, 5)
    )
    family, value = (
        regexp_extract(source, _ATTRIBUTE_PATTERN, group) for group in (1, 2)
    )
    feature = (
        when(kind == _TRANSITION_KIND, concat(lit(TRANSITION_PREFIX), source))
        .when(family == BIAS, BIAS)
        .otherwise(
            concat_ws("=", family, when(source == family, "True").otherwise(value))
        )
    )
    return lines.filter(col("value").rlike(_WEIGHT_PATTERN)).select(
        (kind == _TRANSITION_KIND).alias("is_transition"),
        family.alias("family"),
        feature.alias("feature"),
        label.alias("label"),
        rint(weight.cast("double") * WEIGHT_SCALE).cast("int").alias("weight"),
    )


def _build_weights(entries: DataFrame) -> DataFrame:
    """Build the weight table, with one row per feature and label.

    BOS/EOS weights are added to the bias, then subtracted for tokens that have a neighbour on that side,
    so they only take effect at sentence boundaries.
    """
    is_boundary = col("family").isin(*_BOUNDARY_OFFSETS) & ~col("is_transition")
    weights = entries.select(
        when(is_boundary, BIAS).otherwise(col("feature")).alias("feature"),
        "label",
        "weight",
    )
    corrections = entries.filter(is_boundary).select(
        concat("family", lit("=")), "label", -col("weight")
    )
    return (
        weights.union(corrections)
        .groupBy("feature", "label")
        .agg(F.sum("weight").cast("int").alias("weight"))
    )


def _parse_template(family: str) -> FeatureTemplate:
    if family in _BOUNDARY_OFFSETS:
        return FeatureTemplate(family, _BOUNDARY_OFFSETS[family], "prefix", 0)
    match = _FAMILY_PATTERN.fullmatch(family)
    if match["name"] not in ATTRIBUTE_VIEWS:
        raise ValueError(
            f"The attribute family {family!r} is unknown. Say in 'families' what it means."
        )
    return FeatureTemplate(
        family,
        int(match["before"] or match["after"] or 0),
        *ATTRIBUTE_VIEWS[match["name"]],
    )


def _collect_distinct(df: DataFrame, column: str, limit: int) -> list[str]:
    return sorted(value for (value,) in df.select(column).distinct().take(limit + 1))
