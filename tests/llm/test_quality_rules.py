"""Tests for quality metrics against a plain Python reference, and for rule cascade ordering and filtering."""

from collections import Counter

import pytest
from pyspark.sql.functions import length, raise_error, repeat, sha2

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_words,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, final_plan, collect_rows, table_rows
from webentities.llm import jobs
from webentities.llm.quality_rules import (
    REPETITIVE,
    RULES,
    TOO_SHORT,
    Rule,
    apply_cascade,
    drop_low_quality,
    evaluate_quality,
    plan_cascade,
)

CLEAN = random_words(0, 60)

# Synthetic low-quality texts, keyed by the rule that should reject each one.
LOW_QUALITY_TEXTS = {
    "too_short": " ".join(CLEAN[:9]),
    "repetitive": " ".join(CLEAN + CLEAN[:7]),
    "odd_word_length": " ".join("".join(CLEAN)),
    "symbols": " | ".join(CLEAN),
    "duplicate_lines": " ".join(CLEAN) + "\nhome" * 4,
    "shouting": " ".join(CLEAN).upper(),
    "exclamations": "!! ".join(CLEAN),
    "numbers": " ".join(map(str, range(100, 160))),
    "bullet_lines": "".join(f"- {word}\n" for word in CLEAN),
    "cut_off_lines": "...\n".join(CLEAN),
    "broken_encoding": "� ".join(CLEAN),
    "placeholder": " ".join(CLEAN) + " Lorem ipsum dolor sit amet",
}


def expected_metrics(text):
    tokens, text = words(text), text or ""
    lines = [line for line in text.split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(5)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    failed = len(tokens) < 10 or 100 * len(repeated_positions) > 20 * len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_job_computes_full_text_metrics_without_python_udfs(spark, corpus, corpus_dir):
    result = jobs.quality_verdicts(spark, corpus_dir)
    assert_same_rows(
        result.drop("kept"),
        [(doc_id, *expected_metrics(text)) for doc_id, text in enumerate(corpus)],
    )
    assert result.filter("base_failed AND kept").isEmpty()
    assert "Python" not in final_plan(result)


def test_verdicts_agree_with_quality_labels(spark, larger_dir):
    verdicts = {
        row.doc_id: row for row in jobs.quality_verdicts(spark, larger_dir).collect()
    }
    labelled = [
        (row["quality"], verdicts[row["doc_id"]])
        for row in table_rows(larger_dir, "labels")
    ]
    confusion_matrix = Counter(
        (quality, row.kept) for quality, row in labelled if not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.005 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]


@pytest.mark.parametrize("rule", RULES, ids=lambda rule: rule.name)
def test_each_rule_rejects_low_quality_text_and_keeps_clean_text(spark, rule):
    result = apply_cascade(
        make_documents(spark, [LOW_QUALITY_TEXTS[rule.name], " ".join(CLEAN)]), [rule]
    )
    assert_same_rows(
        result.select("doc_id", "kept", "rejected_by"),
        [(0, False, rule.name), (1, True, None)],
    )


def test_cascade_short_circuits_after_first_failure(spark):
    raising_rule = Rule("trap", lambda doc: raise_error(doc.text).isNull())
    result = apply_cascade(
        make_documents(spark, ["short", None]), [TOO_SHORT, raising_rule]
    )
    assert collect_rows(result.select("rejected_by")) == [("too_short",)] * 2


def test_rules_are_ordered_by_marginal_rejections_per_cost(spark):
    def make_slow_predicate(word):
        return lambda doc: (
            length(sha2(repeat(doc.text, 2000), 512)) > 0
        ) & doc.text.contains(word)

    rules = [
        Rule("slow_twin", make_slow_predicate("common")),
        Rule("slow_rare", make_slow_predicate("rare")),
        Rule("slow_frequent", make_slow_predicate("frequent")),
        Rule("cheap", lambda doc: doc.text.contains("common")),
    ]
    texts = [
        f"{word} {' '.join(CLEAN)}"
        for word in ["common"] * 60 + ["frequent"] * 40 + ["rare"] * 2 + [""] * 18
    ]
    cascade = plan_cascade(make_documents(spark, texts), rules)
    assert [step.rule.name for step in cascade] == [
        "cheap",
        "slow_frequent",
        "slow_rare",
        "slow_twin",
    ]
    assert [step.rejection for step in cascade] == pytest.approx(
        [1 / 2, 2 / 3, 1 / 10, 0]
    )


def test_keeps_text_exactly_at_thresholds(spark):
    texts = [CLEAN[:10], CLEAN[:45] + CLEAN[:5], CLEAN[:44] + CLEAN[:5]]
    result = apply_cascade(
        make_documents(spark, map(" ".join, texts)), [TOO_SHORT, REPETITIVE]
    )
    assert_same_rows(
        result.select("doc_id", "kept"), [(0, True), (1, True), (2, False)]
    )


def test_filter_and_verdicts_agree_on_edge_cases_and_duplicates(spark):
    texts = [*EDGE_CASE_TEXTS, *LOW_QUALITY_TEXTS.values()] + [" ".join(CLEAN)] * 3
    df = with_conflicting_columns(
        make_documents(spark, texts, [None] * len(texts)),
        "kept",
        "rejected_by",
        "n_words",
        "log",
    )
    assert (
        collect_rows(evaluate_quality(df).filter("kept").select("text", "n_words"))
        == [(" ".join(CLEAN), "mine")] * 3
    )
    assert (
        collect_rows(drop_low_quality(df).select("text", "kept"))
        == [(" ".join(CLEAN), "mine")] * 3
    )
