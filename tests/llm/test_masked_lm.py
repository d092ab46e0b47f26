"""Numerical checks for the window network and scoring tests on held-out text."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh3_64_intdigest

from saleyard.llm import queries
from saleyard.llm.masked_lm import TrainingConfig, train_masked_model
from saleyard.llm.vocabulary import RARE, UNSEEN_COUNT
from saleyard.llm.window_network import PAD_ID, Network
from tests.conditions import simulate_executor_loss
from tests.llm.corpus import WORDS, to_multiset, edge_case_rows, generate_text, table

SMALL_NETWORK = Network(reach=2, embedding=3, hidden=6, n_classes=3, class_size=4)


@pytest.fixture(scope="module")
def weights():
    n_weights = len(
        SMALL_NETWORK.initial_weights(np.ones(SMALL_NETWORK.n_symbols), seed=0)
    )
    return np.random.default_rng(0).normal(0, 0.7, n_weights)


def test_probabilities_sum_to_one_and_use_bidirectional_context(weights):
    def predict_distribution(left, right):
        windows = (
            np.array([*left, symbol, *right])
            for symbol in range(SMALL_NETWORK.n_symbols)
        )
        return np.exp(
            [SMALL_NETWORK.log_probabilities(weights, window)[0] for window in windows]
        )

    baseline = predict_distribution([1, 2], [3, 4])
    assert baseline.sum() == pytest.approx(1)
    assert not np.allclose(baseline, predict_distribution([5, 2], [3, 4]))
    assert not np.allclose(baseline, predict_distribution([1, 2], [3, 5]))


def test_gradient_matches_finite_differences(weights):
    symbols = np.random.default_rng(1).integers(0, 12, 60)
    gradient = np.empty_like(weights)
    SMALL_NETWORK.log_probabilities(weights, symbols, gradient)

    def loss(params):
        return -SMALL_NETWORK.log_probabilities(params, symbols)[
            symbols[2:-2] != PAD_ID
        ].sum()

    perturbations = 1e-6 * np.eye(len(weights))
    numerical_gradient = [
        (loss(weights + delta) - loss(weights - delta)) / 2e-6
        for delta in perturbations
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-5)


def generate_markov_text(seed, n_words=300):
    """Generate words from a 20-state Markov chain with two possible successors per word."""
    steps = random.Random(seed).choices([1, 2], k=n_words)
    return [WORDS[index % 20] for index in np.cumsum(steps)]


def test_held_out_text_scores_better_than_shuffled_text(spark):
    rows = [(i, " ".join(generate_markov_text(i))) for i in range(200)]
    model = train_masked_model(
        table(spark, rows), TrainingConfig(batch_tokens=128, round_sizes=(1, 3))
    )
    words = generate_markov_text(999, 10_000)
    texts = [words, random.Random(0).sample(words, len(words)), words + ["unheard"]]
    docs_df = table(spark, [*enumerate(map(" ".join, texts)), *edge_case_rows()])
    scores = model.score(docs_df).collect()
    assert to_multiset((row.doc_id,) for row in scores) == to_multiset(
        docs_df.select("doc_id").collect()
    )

    by_id = {row.doc_id: row for row in scores}
    assert by_id[0].n_tokens == 10_000
    assert by_id[0].pseudo_perplexity < 1.9 and by_id[1].pseudo_perplexity > 20
    assert by_id[2].log_likelihood < by_id[0].log_likelihood - 10
    assert by_id[9001][1:] == by_id[9002][1:] == by_id[9003][1:] == (0, 0.0, None)
    assert by_id[9006][1:] == pytest.approx(by_id[9007][1:])
    assert all(math.isfinite(row.log_likelihood) for row in scores)


def test_training_handles_empty_input_and_edge_cases(spark):
    for rows in ([], edge_case_rows()):
        model = train_masked_model(table(spark, rows), TrainingConfig(round_sizes=(1,)))
        assert np.isfinite(model.predictor.weights).all()
        assert model.score(table(spark, [])).collect() == []
        shortlist = model.predictor.shortlist
        share_totals = np.bincount(
            shortlist.symbols[:-1], np.exp(shortlist.log_shares[:-1])
        )
        assert share_totals[share_totals > 0] == pytest.approx(1, abs=1e-4)


def hash_tokens(text):
    tokens = re.findall(
        rb"[0-9a-z\x80-\xff]+|[^0-9a-z\x80-\xff\s]+", (text or "").encode().lower()
    )
    return (
        np.array([xxh3_64_intdigest(token) for token in tokens], np.uint64)
        .view(np.int64)
        .tolist()
    )


def test_tokens_outside_shortlist_are_scored_by_exact_counts(spark):
    rows = [(i % 20, generate_text(3 * i, i)) for i in range(25)] + [
        (None, None),
        (None, "once only"),
    ]
    model = train_masked_model(
        table(spark, rows),
        TrainingConfig(SMALL_NETWORK, shortlist=150, round_sizes=(1,)),
    )
    token_counts = Counter(token for _, text in rows for token in hash_tokens(text))
    assert dict(model.vocabulary.collect()) == token_counts

    shortlist = model.predictor.shortlist
    symbol_by_token = dict(zip(shortlist.tokens.tolist(), shortlist.symbols.tolist()))
    assert SMALL_NETWORK.n_symbols < len(symbol_by_token) <= 150 < len(token_counts)
    symbol_counts = Counter({RARE: 1 + list(token_counts.values()).count(1)})
    for token, count in token_counts.items():
        symbol_counts[symbol_by_token.get(token, RARE)] += count

    def reference_log_likelihood(text):
        tokens = hash_tokens(text)
        padded_symbols = np.array(
            [
                PAD_ID,
                PAD_ID,
                *(symbol_by_token.get(token, RARE) for token in tokens),
                PAD_ID,
                PAD_ID,
            ]
        )
        return sum(
            float(
                SMALL_NETWORK.log_probabilities(
                    model.predictor.weights, padded_symbols[pos : pos + 5]
                )[0]
            )
            + math.log(
                token_counts.get(token, UNSEEN_COUNT)
                / symbol_counts[padded_symbols[pos + 2]]
            )
            for pos, token in enumerate(tokens)
        )

    rows.append((99, "unheard, unheard"))
    scores_df = model.score(table(spark, rows))
    simulate_executor_loss(spark)
    actual = sorted(row.log_likelihood for row in scores_df.collect())
    assert actual == pytest.approx(
        sorted(reference_log_likelihood(text) for _, text in rows), rel=1e-5
    )


def test_pseudo_likelihoods_job_scores_every_document(spark, sample_dir):
    scores_pdf = queries.pseudo_likelihoods(spark, sample_dir).toPandas()
    assert (
        scores_pdf.doc_id.nunique() == queries.corpus_table(spark, sample_dir).count()
    )
    assert list(np.log(scores_pdf.pseudo_perplexity)) == pytest.approx(
        list(-scores_pdf.log_likelihood / scores_pdf.n_tokens)
    )


def test_equally_frequent_words_get_distinct_symbols(spark):
    docs_df = table(spark, [(1, " ".join(f"w{i}" for i in range(2000)))])
    shortlist = train_masked_model(
        docs_df, TrainingConfig(round_sizes=(1,))
    ).predictor.shortlist
    assert len(set(shortlist.symbols[:-1])) == 2000
