"""Filter low-quality documents with a rule cascade that short-circuits on the first failure.

A rule's cost and rejection rate depend on the corpus, so both are measured on a sample, and the rules
are ordered by rejections per unit cost. The order affects the run time and which rule is reported,
but never whether a document is kept. Everything here is Spark SQL: no Python runs in tasks.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    get,
    java_method,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from webentities.functions.evaluation import bind
from webentities.llm.support.frames import with_struct_fields
from webentities.llm.support.words import WORD, split_words

DEFAULT_SAMPLE_ROWS = 1000
REPEAT_WINDOW = 5

# Non-whitespace control characters. Java matches listed characters in one lookup, but tests ranges sequentially.
_CONTROL_CHARS = (
    "[" + "".join(rf"\x{code:02X}" for code in [*range(0x09), *range(0x0E, 0x20)]) + "]"
)


@dataclass(frozen=True)
class DocumentContext:
    """The input to a rule: a document's non-null ``text``, its ``words``, and its metrics, accessed by name.

    A metric is computed lazily when a rule references it, unless it is precomputed in ``known``.
    """

    text: Column
    words: Column
    known: Mapping[str, Column]

    def __getitem__(self, metric: str) -> Column:
        return (
            self.known[metric]
            if metric in self.known
            else METRICS[metric](self).cast("bigint")
        )

    def count(self, pattern: str, *substrings: str) -> Column:
        """Count the regex matches in the text.

        Optional ``substrings`` act as a cheap prefilter to skip the regex. Every match must contain one of them.
        """
        matches = regexp_count(self.text, lit(pattern))
        return (
            when(reduce(or_, map(self.text.contains, substrings)), matches).otherwise(0)
            if substrings
            else matches
        )

    def lines(self) -> Column:
        """Return the lines that contain at least one word."""
        return F.filter(split(self.text, "\n"), lambda line: line.rlike(WORD))


@dataclass(frozen=True)
class Rule:
    """A named predicate for rejecting documents. A null result counts as a pass."""

    name: str
    rejects: Callable[[DocumentContext], Column]


@dataclass(frozen=True)
class CascadeStep:
    """A rule in a cascade, with its time per document and its rejection rate among the documents that reach it."""

    rule: Rule
    nanoseconds: float
    rejection: float


def _repeated_words(doc: DocumentContext) -> Column:
    """Count the words covered by n-grams that occur more than once in the text.

    Most texts have no duplicate n-gram hashes. For the rest, candidates are found by sorting integers that pack
    the hash in the high bits and the start index in the low bits, then compared by their words to rule out collisions.
    """

    def ngram_at(start: Column) -> list[Column]:
        return [get(doc.words, start + offset) for offset in range(REPEAT_WINDOW)]

    def build_ngram_entry(start: Column) -> Column:
        return struct(
            array_join(array(*ngram_at(start)), " ").alias("words"),
            start.alias("start"),
        )

    def count_covered_words(starts: Column) -> Column:
        new_words = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(new_words, lit(0), lambda total, n: total + n)

    def count_repeated_words(hashes: Column) -> Column:
        packed_keys = transform(
            hashes, lambda ngram_hash, start: shiftleft(ngram_hash, 32) + start
        )
        candidates = _entries_with_duplicate_keys(
            packed_keys, lambda packed: shiftright(packed, 32)
        )
        ngrams = transform(
            candidates,
            lambda packed: build_ngram_entry(packed.bitwiseAND(2**31 - 1).cast("int")),
        )
        starts = sort_array(
            _entries_with_duplicate_keys(ngrams, lambda entry: entry.words).start
        )
        return when(
            size(array_distinct(hashes)) < size(hashes),
            bind(starts, count_covered_words),
        ).otherwise(0)

    last_start = size(doc.words) - REPEAT_WINDOW
    ngram_hashes = transform(
        sequence(lit(0), last_start), lambda start: xxhash64(*ngram_at(start))
    )
    return when(last_start > 0, bind(ngram_hashes, count_repeated_words)).otherwise(0)


def _entries_with_duplicate_keys(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries whose key occurs more than once. Entries must sort by that key first."""

    def find_adjacent_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda x, i: key(x).isin(
                key(get(ordered, i - 1)), key(get(ordered, i + 1))
            ),
        )

    return bind(sort_array(entries), find_adjacent_duplicates)


def _has_abnormal_word_length(doc: DocumentContext) -> Column:
    return bind(
        try_divide(doc["word_chars"], doc["n_words"]), lambda mean: ~mean.between(2, 15)
    )


def _is_mostly_bullets(doc: DocumentContext) -> Column:
    bullets = doc.count(r"(?m)^ *[-*•] ", "- ", "* ", "• ")
    return bind(
        10 * bullets,
        lambda scaled_count: (scaled_count > 9 * 5)
        & (scaled_count > 9 * doc["n_lines"]),
    )


def _has_excess_ellipses(doc: DocumentContext) -> Column:
    ellipses = doc.count(r"(?m)(?:\.\.\.|…)$", "...", "…")
    return bind(
        3 * ellipses,
        lambda scaled_count: (scaled_count > 6) & (scaled_count > doc["n_lines"]),
    )


METRICS: dict[str, Callable[[DocumentContext], Column]] = {
    "n_words": lambda doc: size(doc.words),
    "word_chars": lambda doc: length(array_join(doc.words, "")),
    "n_symbols": lambda doc: doc.count("[#*$%&|<>]"),
    "n_lines": lambda doc: size(doc.lines()),
    "n_dup_lines": lambda doc: bind(
        doc.lines(), lambda lines: size(lines) - size(array_distinct(lines))
    ),
    "n_repeat_words": _repeated_words,
}

TOO_SHORT = Rule("too_short", lambda doc: doc["n_words"] < 10)
REPETITIVE = Rule(
    "repetitive", lambda doc: 100 * doc["n_repeat_words"] > 20 * doc["n_words"]
)

# Thresholds are similar to those published for the C4 and MassiveText corpora, excluding English-specific rules.
RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule("odd_word_length", _has_abnormal_word_length),
    Rule("symbols", lambda doc: 4 * doc["n_symbols"] > doc["n_words"]),
    Rule("duplicate_lines", lambda doc: 2 * doc["n_dup_lines"] > doc["n_lines"]),
    Rule("shouting", lambda doc: 2 * doc.count(r"\p{Lu}{3,}") > doc["n_words"]),
    Rule("exclamations", lambda doc: 4 * doc.count("[!?]{2,}") > doc["n_words"]),
    Rule("numbers", lambda doc: 2 * doc.count(r"[0-9]\S*") > doc["n_words"]),
    Rule("bullet_lines", _is_mostly_bullets),
    Rule("cut_off_lines", _has_excess_ellipses),
    Rule(
        "broken_encoding",
        lambda doc: 10 * (doc.count(_CONTROL_CHARS) + doc.count("�", "�"))
        > doc["n_words"],
    ),
    Rule("placeholder", lambda doc: doc.text.rlike("(?i)lorem ipsum dolor")),
)


def plan_cascade(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = DEFAULT_SAMPLE_ROWS,
) -> list[CascadeStep]:
    """Order rules by profiling each on a random sample of about ``sample_rows`` documents.

    Greedily picks the rule with the most rejections per nanosecond among the sampled documents that
    passed the earlier rules, so redundant rules run later. Ties go to the cheaper rule. Metrics in
    ``report`` are computed for every document anyway, so they are excluded from a rule's cost.
    """
    fraction = min(1.0, sample_rows / max(documents.count(), 1))
    clock = java_method(lit("java.lang.System"), lit("nanoTime")).cast("bigint")

    def profile_rules(doc: DocumentContext) -> Column:
        """Return an array of the start time followed by each rule's result and end time."""
        return array(
            clock,
            *chain.from_iterable(
                (_fails_rule(rule, doc).cast("bigint"), clock) for rule in rules
            ),
        )

    profiles = with_struct_fields(
        documents.select("text").sample(fraction, seed=0),
        struct(_with_document_context(report, profile_rules).alias("log")),
    )
    log = col("log")
    rule_indices = range(len(rules))
    outcomes = profiles.groupBy(
        array(*(log[2 * i + 1] for i in rule_indices)).alias("failed")
    ).agg(
        F.count("*").alias("n"),
        array(*(F.sum(log[2 * i + 2] - log[2 * i]) for i in rule_indices)).alias(
            "times"
        ),
    )
    remaining = outcomes.collect()

    n_sampled = sum(outcome.n for outcome in remaining)
    costs = {
        i: max(sum(outcome.times[i] for outcome in remaining) / max(n_sampled, 1), 1.0)
        for i in rule_indices
    }
    cascade = []
    while costs:
        n_remaining = max(sum(outcome.n for outcome in remaining), 1)
        rejection_rates = {
            i: sum(outcome.n * outcome.failed[i] for outcome in remaining) / n_remaining
            for i in costs
        }
        best = max(costs, key=lambda i: (rejection_rates[i] / costs[i], -costs[i]))
        cascade.append(CascadeStep(rules[best], costs.pop(best), rejection_rates[best]))
        remaining = [outcome for outcome in remaining if not outcome.failed[best]]
    return cascade


def apply_cascade(
    documents: DataFrame, rules: Sequence[Rule], report: Sequence[str] = ()
) -> DataFrame:
    """Apply rules in the given order, adding ``kept``, ``rejected_by`` and the :data:`METRICS` named in ``report``.

    ``rejected_by`` is the first rule that a document fails; later rules are not evaluated.
    """

    def evaluate_rules(doc: DocumentContext) -> Column:
        empty_case = when(lit(False), lit(None).cast("string"))
        first_failure = reduce(
            lambda cases, rule: cases.when(rule.rejects(doc), rule.name),
            rules,
            empty_case,
        )
        return struct(
            *(doc[name].alias(name) for name in report),
            first_failure.alias("rejected_by"),
        )

    return with_struct_fields(
        documents, _with_document_context(report, evaluate_rules)
    ).withColumn("kept", col("rejected_by").isNull())


def evaluate_quality(
    documents: DataFrame, rules: Sequence[Rule] = RULES, report: Sequence[str] = ()
) -> DataFrame:
    """Run :func:`apply_cascade` with the rule order chosen by :func:`plan_cascade` for these documents.

    A null text is treated as empty, and therefore too short. Rows, including duplicates, are evaluated independently,
    with no truncation or shuffle. The order depends on timings, so ``rejected_by`` may vary between runs when a
    document fails several rules. Existing columns are preserved unless an output column has the same name.
    """
    return apply_cascade(
        documents,
        [step.rule for step in plan_cascade(documents, rules, report)],
        report,
    )


def drop_low_quality(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the documents that :func:`evaluate_quality` would keep, without adding columns."""
    cascade = plan_cascade(documents, rules)

    def passes_all_rules(doc: DocumentContext) -> Column:
        return reduce(
            lambda acc, step: acc & ~_fails_rule(step.rule, doc), cascade, lit(True)
        )

    return documents.filter(_with_document_context((), passes_all_rules))


def _fails_rule(rule: Rule, doc: DocumentContext) -> Column:
    return coalesce(rule.rejects(doc), lit(False))


def _with_document_context(
    report: Sequence[str], func: Callable[[DocumentContext], Column]
) -> Column:
    """Apply ``func`` to each row's document context, computing the words and reported metrics only once."""
    text = coalesce(col("text"), lit(""))
    names = list(dict.fromkeys(["n_words", *report]))

    def with_words(words: Column) -> Column:
        metrics = struct(
            *(DocumentContext(text, words, {})[name].alias(name) for name in names)
        )
        return bind(
            metrics,
            lambda values: func(
                DocumentContext(text, words, {name: values[name] for name in names})
            ),
        )

    return bind(split_words(text), with_words)
