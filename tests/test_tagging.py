"""Tests for the tokenisers and for sequence tagger inference, training and evaluation."""

import json
import math
import random
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import groupby, pairwise, product
from operator import itemgetter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests import brute_force
from tests.brute_force import LABELS, ChainModel
from tests.odd_tables import WORDS
from tests.support import assert_matches_sql, assert_same_rows, collect_rows, table_rows
from webentities.operators.reading import ReadOptions
from webentities.operators.tagging.features import (
    CONTEXT_TEMPLATES,
    RICH_TEMPLATES,
    FeatureTemplate,
)
from webentities.operators.tagging.neighbours import with_neighbours
from webentities.operators.tagging.rules import function_tagger, pattern_tagger
from webentities.operators.tagging.scores import label_words
from webentities.operators.tagging.sequence import SequenceTagger
from webentities.operators.tagging.spans import merge_spans
from webentities.operators.tagging.tokens import find_mentions, split_sentences
from webentities.operators.tagging.training import (
    LabelledBatch,
    TrainingSettings,
    train_tagger,
)
from webentities.operators.tagging.treebank import split_treebank_sentences
from webentities.plans import counts, tagging, tagging_sql, training
from webentities.sources.tables import load
from webentities.sources.taggers import load_tagger


def make_texts_df(spark, *texts):
    return spark.createDataFrame([(text,) for text in texts], "text string")


def labelled_texts(data_dir):
    model = ChainModel(table_rows(data_dir, "tagger_weights"))
    texts = table_rows(data_dir, "page_texts")
    return [
        (text["text_id"], *token)
        for text in texts
        for token in model.label_text(text["text"])
    ]


def f1_score(pairs):
    labelled_pairs = [(gold, pred) for gold, pred in pairs if gold is not None]
    true_positives = sum(gold == pred != "O" for gold, pred in labelled_pairs)
    return (
        2
        * true_positives
        / sum((gold != "O") + (pred != "O") for gold, pred in labelled_pairs)
    )


def test_tokens_match_a_character_by_character_scan(spark, data_dir):
    assert_same_rows(
        tagging.text_tokens(spark, data_dir),
        [row[:4] for row in labelled_texts(data_dir)],
    )


def test_pattern_examples(spark):
    text = "Paid $ 1,200.50% on Friday 2024-13-45 at 9:30, up 3 percent. $ 1/2 may 123:45 $\n5"
    assert collect_rows(
        find_mentions(make_texts_df(spark, text), pattern_tagger).select(
            "token", "label"
        )
    ) == [
        *(("$", "MONEY"), ("1,200.50", "MONEY"), ("%", "PERCENT"), ("Friday", "DATE")),
        *(
            ("2024-13-45", "DATE"),
            ("9:30", "TIME"),
            ("3", "PERCENT"),
            ("percent", "PERCENT"),
        ),
    ]


def test_model_labels(spark, data_dir):
    assert_same_rows(
        tagging.model_token_labels(spark, data_dir), labelled_texts(data_dir)
    )


def test_model_above_broadcast_threshold_gives_same_labels(spark, odd_dir):
    tagger = SequenceTagger(
        load(spark, odd_dir, "tagger_weights"), max_broadcast_rows=10
    )
    sentences = split_sentences(
        load(spark, odd_dir, "page_texts").select("text_id", "text")
    )
    assert_same_rows(tagger(sentences), labelled_texts(odd_dir))


@pytest.mark.parametrize("max_broadcast_rows", [1, 100])
def test_join_and_broadcast_tagging_handle_recent_unicode_and_distant_context(
    spark, max_broadcast_rows
):
    weights = [("bias", "O", 1), ("shape=X", "PERSON", 5), ("far=on", "DATE", 5)]
    tagger = SequenceTagger(
        spark.createDataFrame(weights, "feature string, label string, weight int"),
        templates=[
            FeatureTemplate("shape", 0, "shape"),
            FeatureTemplate("far", -2, "word"),
        ],
        max_broadcast_rows=max_broadcast_rows,
    )
    sentences = spark.createDataFrame(
        [(["\ua7c0", "on", "a", "day", "on"],), (["b", "c"],)], "tokens array<string>"
    )
    assert_same_rows(
        tagger(sentences).filter("label != 'O'"),
        [(0, "\ua7c0", "PERSON"), (3, "day", "DATE")],
    )


@pytest.mark.parametrize("fields", [("far", -6, "word"), ("odd", 0, "unknown")])
def test_invalid_feature_template_is_rejected(fields):
    with pytest.raises(ValueError):
        FeatureTemplate(*fields)


def test_confidence(spark, data_dir):
    model = ChainModel(table_rows(data_dir, "tagger_weights"))
    expected = []
    for text in table_rows(data_dir, "page_texts"):
        for sent_no, tokens in enumerate(brute_force.sentences(text["text"])):
            marginals = model.marginals(tokens).tolist()
            for i, label in enumerate(model.best_labels(tokens)):
                expected.append(
                    (
                        text["text_id"],
                        sent_no,
                        i,
                        tokens[i],
                        label,
                        marginals[i][LABELS.index(label)],
                    )
                )
    result = collect_rows(tagging.model_label_confidence(spark, data_dir))
    assert_same_rows(result, [row for row in expected if row[4] != "O"], tolerance=1e-8)
    assert all(0 < row[5] <= 1 for row in result)


def test_labels_and_confidence_match_exhaustive_search(spark, odd_dir):
    model = ChainModel(table_rows(odd_dir, "tagger_weights"))
    rng = random.Random(3)
    sentences = [(sent_no, rng.choices(WORDS, k=sent_no % 5)) for sent_no in range(40)]
    expected = []
    for sent_no, tokens in sentences:
        emissions = model.own_scores(tokens)
        path_scores = {
            labels: model.total(emissions, labels)
            for labels in product(LABELS, repeat=len(tokens))
        }
        path_weights = {
            labels: math.exp(score / 1000) for labels, score in path_scores.items()
        }
        for i, label in enumerate(max(path_scores, key=path_scores.get)):
            label_weight = sum(
                weight for labels, weight in path_weights.items() if labels[i] == label
            )
            expected.append(
                (
                    sent_no,
                    i,
                    tokens[i],
                    label,
                    label_weight / sum(path_weights.values()),
                )
            )
    tagger = SequenceTagger(load(spark, odd_dir, "tagger_weights"))
    assert_same_rows(
        tagger.with_confidence(
            spark.createDataFrame(sentences, "no int, tokens array<string>")
        ),
        expected,
    )


def test_training_gradient_matches_finite_differences():
    rng = np.random.default_rng(5)
    chain_ids = np.repeat(range(4), [3, 1, 4, 2])
    feature_rows = rng.integers(3, 9, size=(10, 2))
    gold = rng.integers(3, size=10)

    def log_likelihood(weights):
        def score(mask, labels):
            return sum(
                weights[rows, label].sum()
                for rows, label in zip(feature_rows[mask], labels)
            ) + sum(weights[transition] for transition in pairwise(labels))

        return sum(
            score(mask, gold[mask])
            - np.logaddexp.reduce(
                [score(mask, y) for y in product(range(3), repeat=mask.sum())]
            )
            for mask in (chain_ids == chain_id for chain_id in range(4))
        )

    params = rng.normal(size=(9, 3))
    batch = LabelledBatch(feature_rows, gold, chain_ids, 3)
    steps = 1e-6 * np.eye(params.size).reshape(-1, *params.shape)
    numerical_grad = (
        np.array(
            [
                log_likelihood(params + step) - log_likelihood(params - step)
                for step in steps
            ]
        )
        / 2e-6
    )
    assert batch.gradient(params) == pytest.approx(
        numerical_grad.reshape(params.shape)[batch.rows], abs=1e-6
    )


def test_missing_tagger_error_includes_path(spark, odd_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match=str(tmp_path)):
        tagging.model_token_labels(spark, odd_dir, tagger=str(tmp_path))


def gold_tokens_with_predictions(data_dir):
    """Return the tokens that have a gold label, in order, with the stored model's prediction as ``label``."""
    model = ChainModel(table_rows(data_dir, "tagger_weights"))
    sentences = defaultdict(list)
    for row in sorted(
        table_rows(data_dir, "labeled_tokens"), key=lambda row: row["tok_no"]
    ):
        sentences[row["doc_id"], row["sent_no"]].append(row)
    return [
        row | {"label": label}
        for rows in sentences.values()
        for row, label in zip(rows, model.best_labels([row["word"] for row in rows]))
        if row["answer"] is not None
    ]


def expected_scores(gold, predictions):
    """Compute per-label counts, precision, recall and F1 from two sets of tuples that start with a label."""
    n_gold, n_pred, n_correct = (
        Counter(item[0] for item in items)
        for items in (gold, predictions, gold & predictions)
    )
    expected = []
    for label in (n_gold | n_pred).keys() - {"O"}:
        divisors = (n_pred[label], n_gold[label], (n_pred[label] + n_gold[label]) / 2)
        metrics = [
            n_correct[label] / divisor if divisor else None for divisor in divisors
        ]
        expected.append(
            (label, n_gold[label], n_pred[label], n_correct[label], *metrics)
        )
    return expected


def test_token_level_evaluation(spark, data_dir):
    tokens = gold_tokens_with_predictions(data_dir)
    label_sets = (
        {(row[column], i) for i, row in enumerate(tokens)}
        for column in ("answer", "label")
    )
    assert_same_rows(
        training.tagger_evaluation(spark, data_dir), expected_scores(*label_sets)
    )


def test_span_level_evaluation(spark, data_dir):
    tokens = gold_tokens_with_predictions(data_dir)

    def spans(column):
        def span_key(i):
            return (
                tokens[i][column],
                tokens[i]["doc_id"],
                tokens[i]["sent_no"],
                tokens[i]["tok_no"] - i,
            )

        return {
            (key[0], *indices) for key, indices in groupby(range(len(tokens)), span_key)
        }

    assert_same_rows(
        training.tagger_span_evaluation(spark, data_dir),
        expected_scores(spans("answer"), spans("label")),
    )


@pytest.mark.parametrize("block_size", [1, 3])
def test_spans_are_merged_across_block_boundaries(spark, data_dir, block_size):
    spans = merge_spans(load(spark, data_dir, "entity_mentions"), block_size=block_size)
    result = spans.select(
        "capture_id",
        "sent_no",
        "first_tok_no",
        "host",
        "label",
        "n_tokens",
        "span_text",
    )
    assert_matches_sql(result, tagging_sql.ENTITY_SPANS, data_dir)


def test_merge_spans_handles_duplicates_and_nulls(spark):
    rows = [
        (1, None, 0, 0, "Ada", "X"),
        (1, None, 0, 1, "King", "X"),
        (1, "a", 0, 2, "", "X"),
    ]
    rows += [
        (None, "a", 0, 0, None, "X"),
        (None, "a", 0, 1, "y", "X"),
        (2, "a", 0, None, "x", "X"),
    ]
    rows += [
        (3, "a", 0, 0, "x", None),
        (3, "a", 0, 1, "y", None),
        (4, "a", None, 0, "x", "X"),
    ]
    schema = "capture_id bigint, host string, sent_no int, tok_no int, token string, label string"
    expected = [
        (1, None, 0, 0, "X", 2, "Ada King"),
        (1, "a", 0, 2, "X", 1, ""),
        (None, "a", 0, 0, "X", 2, "y"),
        (2, "a", 0, None, "X", None, "x"),
        (3, "a", 0, 0, None, 1, "x"),
        (3, "a", 0, 1, None, 1, "y"),
        (4, "a", None, 0, "X", 1, "x"),
    ]
    assert_same_rows(merge_spans(spark.createDataFrame(rows * 3, schema)), expected)
    assert merge_spans(spark.createDataFrame([], schema)).isEmpty()


@pytest.mark.parametrize("block_size", [1, 7, 40])
def test_neighbours_are_found_across_block_boundaries(spark, block_size):
    rng = random.Random(8)
    sentences = [
        sorted(rng.sample(range(-20, 200), size)) for size in (1, 3, 12, 150, 220)
    ]
    rows = [
        (1, sent_no, tok_no)
        for sent_no, tok_nos in enumerate(sentences)
        for tok_no in tok_nos
    ]
    words = spark.createDataFrame(rows, "doc_id bigint, sent_no int, tok_no int")
    result = with_neighbours(
        words, {"before": ("tok_no", -3), "after": ("tok_no", 2)}, block_size
    )
    expected = [
        (1, sent_no, *positions)
        for sent_no, tok_nos in enumerate(sentences)
        for positions in zip(tok_nos, [None] * 3 + tok_nos, tok_nos[2:] + [None] * 2)
    ]
    assert_same_rows(result, expected)


def test_trained_tagger_beats_most_frequent_label_baseline_on_held_out_text(
    spark, larger_dir, tmp_path
):
    rows = collect_rows(training.tagger_training(spark, larger_dir, str(tmp_path)))
    tokens = table_rows(larger_dir, "labeled_tokens")
    label_freqs = defaultdict(Counter)
    for token in tokens:
        if token["subset"] == "train" and token["answer"]:
            label_freqs[token["word"]][token["answer"]] += 1
    columns = ("doc_id", "sent_no", "tok_no", "word", "answer")
    held_out = [
        tuple(map(token.get, columns))
        for token in tokens
        if token["subset"] == "devtest"
    ]
    assert_same_rows([row[:5] for row in rows], held_out)
    baseline_f1 = f1_score(
        (row[4], max(label_freqs[row[3]], key=label_freqs[row[3]].get, default="O"))
        for row in rows
    )
    assert f1_score(row[4:] for row in rows) > max(0.8, baseline_f1)

    # The saved tagger predicts the same labels with join-based tagging and the gold labels masked.
    join_tagger = replace(
        load_tagger(spark, str(tmp_path / "tagger")), max_broadcast_rows=10
    )
    masked_df = (
        load(spark, larger_dir, "labeled_tokens")
        .filter("subset = 'devtest'")
        .withColumn("answer", lit("O"))
    )
    assert_same_rows(
        label_words(masked_df, join_tagger).drop("answer"),
        [(*row[:4], row[5]) for row in rows],
    )


def test_sharded_training_is_accurate_and_independent_of_partitioning(
    spark, larger_dir
):
    words = load(spark, larger_dir, "labeled_tokens")
    settings = TrainingSettings(shard_tokens=3000)
    train = words.filter("subset = 'train'")
    held_out = words.filter("subset = 'devtest'")
    tagger = train_tagger(train, None, settings)
    assert (
        f1_score(collect_rows(label_words(held_out, tagger).select("answer", "label")))
        > 0.8
    )
    assert_same_rows(
        train_tagger(train.repartition(5, "word"), None, settings).weights,
        collect_rows(tagger.weights),
    )


def test_training_does_not_truncate_sentence_longer_than_shard(spark):
    words = spark.range(4000).selectExpr(
        "0L AS doc_id",
        "0 AS sent_no",
        "int(id) AS tok_no",
        "concat('w', id div 40) AS word",
        "if(id div 40 % 3 = 0, 'DATE', 'O') AS answer",
    )
    tagger = train_tagger(words, None, TrainingSettings(shard_tokens=500, min_weight=0))
    assert tagger.weights.filter("feature LIKE 'word=%'").count() == 2 * 100


def test_context_and_transition_features_cross_shard_boundaries(spark):
    words = spark.range(104).selectExpr(
        "0L AS doc_id",
        "0 AS sent_no",
        "int(id) AS tok_no",
        "concat('w', id) word",
        "if(id < 100, 'O', 'DATE') answer",
    )
    tagger = train_tagger(
        words.filter("tok_no IN (99, 100)"),
        None,
        TrainingSettings(shard_tokens=100, min_weight=0),
    )
    weights = {
        (feature, label): weight for feature, label, weight in tagger.weights.collect()
    }
    assert (
        min(
            weights["prev=w99", "DATE"],
            weights["next=w100", "O"],
            weights["from=O", "DATE"],
        )
        > 0
    )


def test_five_word_context_does_not_lower_held_out_f1(spark, larger_dir):
    words, clusters = (
        load(spark, larger_dir, name) for name in ("labeled_tokens", "word_clusters")
    )

    def score(templates):
        tagger = train_tagger(
            words.filter("subset = 'train'"), clusters, TrainingSettings(templates)
        )
        return f1_score(
            collect_rows(
                label_words(words.filter("subset = 'devtest'"), tagger).select(
                    "answer", "label"
                )
            )
        )

    assert score(CONTEXT_TEMPLATES) >= score(RICH_TEMPLATES)


def test_training_learns_context_feature_five_words_away(spark):
    rows = [
        (doc_id, 0, tok_no, word, label if tok_no == 5 else "O")
        for doc_id, (cue, label) in enumerate(
            [("visit", "LOCATION"), ("greet", "PERSON")] * 40
        )
        for tok_no, word in enumerate([cue, *"abcd", "Jordan"])
    ]
    words = spark.createDataFrame(
        rows, "doc_id bigint, sent_no int, tok_no int, word string, answer string"
    )
    tagger = train_tagger(words, None, TrainingSettings(CONTEXT_TEMPLATES))
    assert label_words(words, tagger).filter("label != answer").isEmpty()


def test_trained_tagger_approximates_stored_model_on_raw_text(spark, larger_dir):
    rows = collect_rows(training.train_and_tag_texts(spark, larger_dir))
    model = ChainModel(table_rows(larger_dir, "tagger_weights"))
    assert_same_rows(
        tagging.treebank_tokens(spark, larger_dir).drop("original"),
        [row[:5] for row in rows],
    )
    replacements = {
        rule["entry"]: rule["replacement"]
        for rule in table_rows(larger_dir, "text_rules")
    }
    train_words = [
        row["word"]
        for row in table_rows(larger_dir, "labeled_tokens")
        if row["subset"] == "train"
    ]
    vocabulary = {replacements.get(word) or word for word in train_words}
    pairs = defaultdict(list)
    for (source, *_), sentence in groupby(sorted(rows), lambda row: row[:3]):
        tokens, labels = zip(*(row[4:] for row in sentence))
        for token, *pair in zip(tokens, model.best_labels(tokens), labels):
            pairs[source].append(pair)
            pairs[source, token in vocabulary].append(pair)
    assert (
        f1_score(pairs["page_texts"]) >= 0.8 and f1_score(pairs["news_texts"]) >= 0.65
    )
    assert f1_score(pairs["page_texts", False]) >= 0.6


def test_saved_tagger_retains_tokeniser_and_spelling_rules(spark, odd_dir, tmp_path):
    rows = training.train_and_tag_texts(spark, odd_dir, str(tmp_path)).filter(
        "source = 'news_texts' AND text_id < 3"
    )
    british, american, dotted = (
        [row[2:] for row in rows]
        for _, rows in groupby(sorted(collect_rows(rows)), itemgetter(1))
    )
    assert british == american
    assert [row[2] for row in british] == "`` Lovel said gray , '' in May .".split()
    assert [row[::2] for row in dotted] == [
        *((0, token) for token in ("St.", "The", "a.m.")),
        *((1, token) for token in ("The", "...", "said", "[x].", "O'Neil")),
    ]
    tagger = load_tagger(spark, str(tmp_path / "tagger"))
    assert (
        json.loads((tmp_path / "tagger/tagger.json").read_text())["tokeniser"]
        == "treebank"
    )
    assert {
        row.feature
        for row in tagger.weights.filter("feature LIKE 'word=O%Neil'").collect()
    } == {"word=ONeil"}
    assert (
        ReadOptions().labelled_tokens(make_texts_df(spark, "St. The"), tagger).count()
        == 2
    )


def test_training_handles_edge_case_rows(spark, odd_dir):
    labels = [row.label for row in training.tagger_training(spark, odd_dir).collect()]
    assert len(labels) == sum(
        row["subset"] == "devtest" for row in table_rows(odd_dir, "labeled_tokens")
    )
    assert set(labels) <= set(LABELS)


def test_training_accepts_single_label_and_rejects_unlabelled_data(spark, odd_dir):
    words = load(spark, odd_dir, "labeled_tokens")
    tagger = train_tagger(
        words.filter("answer = 'DATE'"), load(spark, odd_dir, "word_clusters")
    )
    assert collect_rows(label_words(words, tagger).select("label").distinct()) == [
        ("DATE",)
    ]
    with pytest.raises(ValueError, match="answers"):
        train_tagger(
            words.filter("answer IS NULL"), load(spark, odd_dir, "word_clusters")
        )


def test_mixed_source_counts_match_reference(spark, data_dir):
    model = ChainModel(table_rows(data_dir, "tagger_weights"))
    source_counts = defaultdict(lambda: [0, 0, 0])
    pages = table_rows(data_dir, "html_pages") + table_rows(data_dir, "pages")
    texts = [
        (0, page["url"], brute_force.main_text(page["html"] or "")) for page in pages
    ]
    texts += [
        (1, text["url"], text["text"]) for text in table_rows(data_dir, "page_texts")
    ]
    for source, url, text in texts:
        for *_, token, label in model.label_text(text):
            source_counts[brute_force.url_host(url), token, label][source] += 1
    for row in table_rows(data_dir, "entity_mentions"):
        source_counts[row["host"], row["token"], row["label"]][2] += 1
    expected = [
        (*key, *subtotals, sum(subtotals))
        for key, subtotals in source_counts.items()
        if key[2] != "O"
    ]
    assert_same_rows(counts.mixed_source_counts(spark, data_dir), expected)


def test_custom_model_is_loaded_once_per_task(spark):
    load_count = spark.sparkContext.accumulator(0)

    def load_model():
        load_count.add(1)
        return lambda tokens: ["WORD"] * len(tokens)

    texts = spark.range(0, 30_000, numPartitions=2).select(
        lit("One two. Three").alias("text")
    )
    assert find_mentions(texts, function_tagger(load_model)).count() == 120_000
    assert load_count.value == 2


def test_custom_model_must_label_every_token(spark):
    with pytest.raises(Exception, match="one label for each token"):
        find_mentions(
            make_texts_df(spark, "one two"),
            function_tagger(lambda: lambda tokens: ["X"]),
        ).collect()


@pytest.mark.parametrize(
    "text, sentences",
    [
        (
            "Dr. J. Ode left the U.S. on Jan. 5. She's back.",
            ["Dr. J. Ode left the U.S. on Jan. 5 .", "She 's back ."],
        ),
        (
            '"I can\'t," he said (twice). We cannot.',
            ["`` I ca n't , '' he said -LRB- twice -RRB- .", "We can not ."],
        ),
        (
            "“Go!” They’ll see O'Neil's 'dog'…",
            ["`` Go ! ''", "They 'll see O'Neil 's ` dog ' ..."],
        ),
        (
            "Labour organised four colourful centres",
            ["Labor organized four colorful centers"],
        ),
        ("AT&T paid $1,200.50 -- a 3rd", ["AT&T paid $ 1,200.50 -- a 3rd"]),
        (
            "See http://a.example/x?y=1, or ask jo@b.example.",
            ["See http://a.example/x?y=1 , or ask jo@b.example ."],
        ),
        (
            "He joined Acme Inc. The firm grew.",
            ["He joined Acme Inc.", "The firm grew ."],
        ),
        (
            'Ask "Acme Inc." "It is J. A. Ode."',
            ["Ask `` Acme Inc. ''", "`` It is J. A. Ode . ''"],
        ),
        (
            "It is No. 5. No. Mr. The said so.",
            ["It is No. 5 .", "No .", "Mr. The said so ."],
        ),
        ("Wait... what?! No\n\n next", ["Wait ... what ?!", "No", "next"]),
    ],
)
def test_treebank_examples(spark, text, sentences):
    assert [
        " ".join(row.tokens)
        for row in split_treebank_sentences(make_texts_df(spark, text)).collect()
    ] == sentences


def test_treebank_original_tokens_reconstruct_text_without_whitespace(spark, data_dir):
    reconstructed = defaultdict(str)
    for source, text_id, _, _, token, original in sorted(
        collect_rows(tagging.treebank_tokens(spark, data_dir))
    ):
        assert token
        reconstructed[source, text_id] += original
    for source in ("page_texts", "news_texts"):
        for text in table_rows(data_dir, source):
            expected = "".join(
                c for c in text["text"] or "" if c not in brute_force.SPACES
            )
            assert reconstructed[source, text["text_id"]] == expected
