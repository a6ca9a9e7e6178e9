"""Detect license declarations in documents using prioritized signature rules.

A keyword prefilter selects the candidate signatures for each document. Each match is a span of words.
Matches contained in another match are suppressed (e.g. "General Public License" within "GNU Lesser General
Public License"), as are those that overlap a remaining higher-priority match. The scan uses only Spark SQL
expressions: no Python runs on executors, and only matches are shuffled, never document text.
"""

import json
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    flatten,
    from_json,
    lit,
    lower,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from webentities.functions.evaluation import bind
from webentities.llm.license_rules import SIGNATURES, Signature
from webentities.llm.support.frames import deduplicate_by_key, with_struct_fields

# A word consists of digits, lowercase letters and non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_SEPARATOR = r"[\P{Alnum}&&\p{ASCII}]"
# Any run of separators other than a single space.
_IRREGULAR_SEPARATOR = f"{_SEPARATOR}(?:{_SEPARATOR}+|(?<! ))"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_PHRASE_CONFIDENCE = 0.5


def find_license_matches(
    documents: DataFrame,
    signatures: Sequence[Signature] = SIGNATURES,
    phrases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return the matches :func:`scan_licenses` aggregates: one row per unsuppressed match, with its word span."""
    matches = _resolve_overlaps(documents, signatures, phrases or {}).filter(
        col("label").isNotNull()
    )
    return matches.select("doc_id", "label", "start", "end", "confidence", "is_base")


def scan_licenses(
    documents: DataFrame,
    signatures: Sequence[Signature] = SIGNATURES,
    phrases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_words``, sorted ``labels`` and ``score`` (max confidence).

    ``phrases`` maps literal base phrases to labels. Their matches are exempt from overlap suppression.
    ``n_base`` counts these matches, ``first_word`` and ``last_word`` are their minimum and maximum start
    offsets, and ``base_labels`` lists their labels.

    Null or empty text yields no words, no labels and a score of 0. Text is never truncated.
    For matches with identical spans, the earlier signature takes precedence. Rows with a null ``doc_id`` are
    dropped, and the rest are deduplicated by ``doc_id``, keeping the text that sorts first. Columns other
    than ``doc_id`` and ``text`` are ignored.
    """
    is_base = col("is_base")
    return (
        _resolve_overlaps(documents, signatures, phrases or {})
        .groupBy("doc_id")
        .agg(
            F.max("n_words").alias("n_words"),
            count_if(is_base).alias("n_base"),
            F.min(when(is_base, col("start"))).alias("first_word"),
            F.max(when(is_base, col("start"))).alias("last_word"),
            sort_array(collect_set(when(is_base, col("label")))).alias("base_labels"),
            sort_array(collect_set("label")).alias("labels"),
            F.max(
                when(col("label").isNotNull(), col("confidence")).otherwise(0.0)
            ).alias("score"),
        )
    )


def _resolve_overlaps(
    documents: DataFrame, signatures: Sequence[Signature], phrases: Mapping[str, str]
) -> DataFrame:
    """Return all matches, setting ``label`` to null for suppressed ones.

    A document without matches yields one row with null match columns.
    """
    start = col("start")
    end = col("end")
    priority = col("priority")
    window = Window.partitionBy("doc_id", "is_base").rowsBetween(
        Window.unboundedPreceding, -1
    )
    asc_window = window.orderBy(start, end.desc(), priority, "rule")
    desc_window = window.orderBy(start.desc())

    matches = _find_matches(documents, signatures, phrases)
    matches = matches.withColumn(
        "contained", coalesce(F.max(end).over(asc_window) >= end, lit(False))
    )

    def has_overlap_at(level: int) -> Column:
        eligible = (priority == level) & ~col("contained")
        return (F.max(when(eligible, end)).over(asc_window) > start) | (
            F.min(when(eligible, start)).over(desc_window) < end
        )

    levels = sorted({signature.priority for signature in signatures})[:-1]
    suppressed = reduce(
        or_,
        ((priority > level) & has_overlap_at(level) for level in levels),
        col("contained"),
    )
    return matches.withColumn(
        "label", when(suppressed & ~col("is_base"), None).otherwise(col("label"))
    )


def _find_matches(
    documents: DataFrame, signatures: Sequence[Signature], phrases: Mapping[str, str]
) -> DataFrame:
    """Return one row per rule match, with its word span ``[start, end)`` and the rule's metadata."""
    rules = _RuleTable(signatures, phrases)
    texts = deduplicate_by_key(documents.select("doc_id", "text"), "doc_id", "text")
    padded = concat(lit(" "), coalesce("text", lit("")), lit(" "))

    def scan_text(normalized_text: Column) -> Column:
        def build_result(words: Column) -> Column:
            # Exclude the two empty tokens produced by the leading and trailing padding.
            n_words = size(words).cast("bigint") - 2
            return struct(
                n_words.alias("n_words"),
                rules.hits(normalized_text, words).alias("hits"),
            )

        return bind(split(lower(normalized_text), " "), build_result)

    scanned = with_struct_fields(
        texts, bind(regexp_replace(padded, _IRREGULAR_SEPARATOR, " "), scan_text)
    )
    hits = scanned.select("doc_id", "n_words", posexplode_outer("hits")).select(
        "doc_id", "n_words", "pos", "col.*"
    )
    cumulative_window = (
        Window.partitionBy("doc_id", "rule")
        .orderBy("pos")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    start = F.sum(col("skipped") + col("taken")).over(cumulative_window) - col("taken")
    matches = hits.repartition("doc_id").withColumns(
        {"start": start, "fields": rules.fields[col("rule")]}
    )
    end = col("start") + coalesce("fields.length", "taken")
    return matches.select(
        "doc_id", "n_words", "rule", "start", end.alias("end"), "fields.*"
    )


class _RuleTable:
    """Lookup table of signatures and base phrases, indexed by rule ID and embedded in the query plan as literals."""

    def __init__(self, signatures: Sequence[Signature], phrases: Mapping[str, str]):
        rules = [
            vars(rule) | {"pattern": f" (?:{rule.pattern})(?= )", "is_base": False}
            for rule in signatures
        ]
        rules += [_phrase_rule(phrase, label) for phrase, label in phrases.items()]
        rule_ids_by_keyword = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            for keyword in rule["keywords"]:
                rule_ids_by_keyword[keyword.lower()].append(rule_id)

        fields = "label: string, priority: int, confidence: double, is_base: boolean, length: int"
        self.fields = _typed_literal(rules, f"array<struct<{fields}>>")
        # Unlike lower(), the (?i) flag only folds the case of ASCII letters.
        self._patterns = _typed_literal(
            ["(?i)" + rule["pattern"] for rule in rules], "array<string>"
        )
        self._keywords = list(rule_ids_by_keyword)
        self._gated = _typed_literal(rule_ids_by_keyword, "map<string, array<int>>")

    def hits(self, text: Column, words: Column) -> Column:
        """Return an array of the matches in ``text``, grouped by rule.

        ``skipped`` counts the words since the rule's previous match, and ``taken`` counts the words consumed.
        ``text`` must have a single space around each word. Its lowercased ``words`` are only used to select
        candidate rules.
        """
        keywords = array_distinct(
            F.filter(words, lambda word: word.isin(self._keywords))
        )
        candidate_ids = array_distinct(
            flatten(transform(keywords, lambda keyword: self._gated[keyword]))
        )
        matched_ids = F.filter(
            candidate_ids, lambda rule_id: regexp_like(text, self._patterns[rule_id])
        )
        return flatten(
            transform(matched_ids, lambda rule_id: self._hits_of(rule_id, text))
        )

    def _hits_of(self, rule_id: Column, text: Column) -> Column:
        """Return the matches for a single rule.

        Spark's regex extraction does not return offsets, so they are derived from the gaps between matches.
        """

        def build_hit(gap: Column, match: Column) -> Column:
            return struct(
                rule_id.alias("rule"),
                _count_spaces(gap).alias("skipped"),
                _count_spaces(match).alias("taken"),
            )

        pattern = self._patterns[rule_id]
        hits = zip_with(
            split(text, pattern), regexp_extract_all(text, pattern, 0), build_hit
        )
        return F.filter(hits, lambda hit: hit.taken.isNotNull())


def _phrase_rule(phrase: str, label: str) -> dict:
    """Build a rule that consumes only the phrase's first word, so that overlapping occurrences all match."""
    first, *rest = words = re.findall(
        WORD, phrase.translate(str.maketrans(_UPPER, _LOWER))
    )
    return {
        "label": label,
        "keywords": [max(words, key=len)],
        "pattern": f" {first}(?={''.join(f' {word}' for word in rest)} )",
        "confidence": _PHRASE_CONFIDENCE,
        "is_base": True,
        "length": len(words),
    }


def _typed_literal(value: list | dict, data_type: str) -> Column:
    return from_json(lit(json.dumps(value)), data_type)


def _count_spaces(text: Column) -> Column:
    return octet_length(text) - octet_length(replace(text, lit(" ")))
