"""Tests for the window network's numerics and for masked language model scoring of held-out text."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, collect_rows
from webentities.llm import jobs, masked_lm, window_network
from webentities.llm.masked_lm import MaskedModel, Training
from webentities.llm.window_network import WindowNetwork


def chained(seed):
    """Generate text from a Markov chain in which each word has two possible successors."""
    rng, word_ids = random.Random(seed), [seed % 200]
    while len(word_ids) < 200:
        word_ids.append((word_ids[-1] * 7 + rng.choice([1, 30])) % 200)
    return " ".join(f"w{word_id}" for word_id in word_ids)


def perplexities(spark, model, texts):
    scored_df = masked_lm.score(make_documents(spark, texts), model).orderBy("doc_id")
    return [math.exp(row.log_perplexity) for row in scored_df.collect()]


@pytest.fixture(scope="module")
def model(spark):
    return masked_lm.fit(
        make_documents(spark, map(chained, range(3000))).repartition(3)
    )


@pytest.fixture
def network():
    network = WindowNetwork(np.arange(300, 0, -1), radius=2)
    weights = network.initial_weights(0)
    return network, weights + np.random.default_rng(0).normal(0, 0.3, len(weights))


def test_token_probabilities_sum_to_one(network):
    network, weights = network
    scores = network.log_probabilities(
        weights, np.tile([300, 5, 7, 299], (300, 1)), np.arange(300)[::-1]
    )
    assert np.exp(scores).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences(network):
    (network, weights), rng = network, np.random.default_rng(1)
    examples = rng.integers(301, size=(50, 4)), rng.integers(300, size=50)
    for step in rng.normal(0, 1e-6, (5, len(weights))):
        f_plus, f_minus = (
            network.log_probabilities(weights + sign * step, *examples).sum()
            for sign in (1, -1)
        )
        assert network.gradient(weights, *examples) @ step == pytest.approx(
            (f_minus - f_plus) / 2, rel=1e-4
        )


def test_large_batch_gradient_equals_sum_of_minibatch_gradients(network):
    (network, weights), rng = network, np.random.default_rng(2)
    windows = rng.integers(301, size=(1500, 4))
    tokens = rng.integers(300, size=1500)
    gradients = [
        network.gradient(weights, *batch)
        for batch in zip(np.split(windows, 30), np.split(tokens, 30))
    ]
    assert network.gradient(
        weights.astype(np.float32), windows, tokens
    ) == pytest.approx(sum(gradients), abs=1e-3)


@pytest.mark.parametrize(
    "bias, shifts", [(0, {False}), (150, {False, True}), (-150, {False, True})]
)
def test_logits_are_shifted_only_to_avoid_overflow_or_underflow(
    network, monkeypatch, bias, shifts
):
    (network, weights), rng = network, np.random.default_rng(3)
    examples = rng.integers(301, size=(2000, 4)), np.append(
        rng.integers(300, size=800), [299] * 1200
    )
    scores = network.log_probabilities(weights, *examples)
    gradient = network.gradient(weights, *examples)
    calls = []
    original_logits = window_network._logits
    biased_weights = weights.astype(np.float32)
    monkeypatch.setattr(
        window_network,
        "_logits",
        lambda *args: calls.append(args) or original_logits(*args),
    )
    network._layers(biased_weights)[2][:, -1] += bias
    assert network.log_probabilities(biased_weights, *examples) == pytest.approx(
        scores, abs=1e-3
    )
    assert network.gradient(biased_weights, *examples) == pytest.approx(
        gradient, rel=1e-3, abs=1e-2
    )
    assert {shifted for _, _, shifted in calls} == shifts
    assert (
        max(len(hidden) for _, hidden, _ in calls) <= window_network._WINDOW_BATCH_SIZE
    )


def test_gradient_accumulates_for_class_spanning_multiple_batches(network):
    (network, weights), rng = network, np.random.default_rng(4)
    windows = rng.integers(301, size=(3000, 4))
    tokens = rng.choice([0, 280, 298, 299], 3000)
    gradients = [
        network.gradient(weights, *batch)
        for batch in zip(np.split(windows, 30), np.split(tokens, 30))
    ]
    assert network.gradient(weights, windows, tokens) == pytest.approx(
        sum(gradients), abs=1e-8
    )


def test_head_lookup_distinguishes_hashes_with_same_low_bits():
    head = np.array([5, 5 + 2**40, -3, 5 - 2**50, 9])
    hashes = np.array([*head[::-1], 5 + 2**41, 9 + 2**41, 0, 7])
    assert masked_lm._lookup_head_indices(head, hashes).tolist() == [
        4,
        3,
        2,
        1,
        0,
        -1,
        -1,
        -1,
        -1,
    ]
    assert masked_lm._lookup_head_indices(head[:0], hashes).tolist() == [-1] * 9


def test_held_out_text_has_lower_perplexity_than_shuffled_text(spark, model):
    texts = [chained(seed) for seed in range(5000, 5030)]
    shuffled = [" ".join(random.Random(0).sample(text.split(), 200)) for text in texts]
    assert max(perplexities(spark, model, texts)) < 20
    assert min(perplexities(spark, model, shuffled)) > 200


@pytest.mark.parametrize(
    "training", [Training(), Training(epochs=1), Training(epochs=3)]
)
def test_every_word_is_a_training_target_regardless_of_batching(model, training):
    texts = [*map(chained, range(20)), "w1", "w1 w8 w57", "", None]
    examples = []
    for epoch in range(training.epochs):
        batches = pa.table(
            {"text": random.Random(epoch).sample(texts, len(texts))}
        ).to_batches(5 + epoch)
        for windows, ids in masked_lm._masked_batches(
            model.tokens, batches, training, epoch
        ):
            examples += np.column_stack([windows, ids]).tolist()
    tokens = masked_lm._Tokens(pa.array(texts), model.tokens)
    assert len(examples) == 20 * 200 + 4
    assert sorted(examples) == sorted(
        np.column_stack([tokens.windows(slice(None)), tokens.ids]).tolist()
    )


def test_scores_use_left_and_right_context(spark, model):
    correct, wrong_left, wrong_right = perplexities(
        spark, model, ["w1 w8 w57", "w2 w8 w57", "w1 w8 w58"]
    )
    assert correct < min(wrong_left, wrong_right)


def test_rare_words_are_scored_by_spelling(spark, model):
    likely, longer, unseen_chars = perplexities(
        spark, model, ["w1111", "w111111", "#$%&?"]
    )
    assert likely < longer < unseen_chars


def test_tail_words_are_scored_by_frequency(spark):
    common = " ".join(f"w{word_id}" for word_id in range(Training().n_words))
    model = masked_lm.fit(
        make_documents(
            spark, [common] * 7 + ["stream"] * 6 + ["tseram"] * 2 + ["retsam"]
        )
    )
    frequent, seen_twice, seen_once, unseen = perplexities(
        spark, model, ["stream", "tseram", "retsam", "aertsm"]
    )
    assert seen_twice / frequent == pytest.approx(3, rel=1e-4)
    assert seen_twice < seen_once == pytest.approx(unseen, rel=1e-4)


def test_untrained_model_assigns_unigram_probabilities_to_repeated_words(spark):
    counts = {f"w{word_id}": 2 + word_id % 7 for word_id in range(300)}
    corpus = make_documents(spark, [" ".join([word] * n) for word, n in counts.items()])
    model = masked_lm.fit(corpus, Training(n_words=10, epochs=0))
    texts = [chained(seed) for seed in range(20)]
    total = model.tokens.counts.sum()
    expected = [
        math.exp(np.mean([math.log(total / counts[word]) for word in text.split()]))
        for text in texts
    ]
    assert (
        model.vocabulary.count() == 300
        and total == sum(counts.values()) + len(model.tokens.classes) + 1
    )
    assert perplexities(spark, model, texts) == pytest.approx(expected, rel=1e-4)


def test_tail_words_provide_context_after_save_and_load(spark, tmp_path):
    fitted = masked_lm.fit(
        make_documents(spark, map(chained, range(1000))).repartition(2),
        Training(n_words=0),
    )
    fitted.save(spark, str(tmp_path / "model"))
    texts = [
        chained(5000),
        " ".join(random.Random(0).sample(chained(5000).split(), 200)),
    ]
    ordered, shuffled = perplexities(
        spark, MaskedModel.load(spark, str(tmp_path / "model")), texts
    )
    assert ordered < 100 and 200 < shuffled


def test_scores_are_unchanged_by_partitioning_and_model_reload(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    texts = [*EDGE_CASE_TEXTS, chained(1), chained(1)]
    df = with_conflicting_columns(
        make_documents(spark, texts, [None] * len(texts)), "n_tokens", "log_likelihood"
    )
    result = masked_lm.score(
        df.repartition(8), MaskedModel.load(spark, str(tmp_path / "model"))
    )
    assert_same_rows(
        result, collect_rows(masked_lm.score(df.coalesce(1), model)), tolerance=1e-4
    )


def test_job_scores_every_word(spark, corpus, corpus_dir):
    rows = jobs.lm_scores(spark, corpus_dir).orderBy("doc_id").collect()
    assert [row.n_tokens for row in rows] == [len(words(text)) for text in corpus]
    for row in rows:
        if row.n_tokens:
            assert (
                -math.inf < row.log_likelihood < 0 and 0 < row.log_perplexity < math.inf
            )
        else:
            assert (row.log_likelihood, row.log_perplexity) == (0, None)
