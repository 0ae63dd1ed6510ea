import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from strayflow.llm import queries
from strayflow.llm.arrays import lengths_to_bounds
from strayflow.llm.gru import END_SYMBOL, Network, log_likelihoods
from strayflow.llm.language_model import (
    ModelSettings,
    score_corpus,
    score_documents,
    train_model,
)
from tests.llm.support import EDGE_CASE_ROWS, make_corpus, ascii_lower, split_words
from tests.support.compare import assert_same_rows

NETWORK = Network(3, np.array([0, 1, 2, 5, 9]))
PARAMETERS = np.random.default_rng(13).normal(
    size=len(NETWORK.initial(np.full(9, 1 / 9), 0))
)


def _reference_log_prob(symbols: list[int]) -> float:
    """Compute a document's log probability directly from the GRU equations."""
    weights = NETWORK.named(PARAMETERS)
    state = np.zeros(3)
    prev_symbol = END_SYMBOL
    log_prob = 0.0
    for symbol in symbols:
        input_proj = (
            weights["from_input"] @ weights["embedding"][prev_symbol]
            + weights["gate_bias"][:, 0]
        )
        state_proj = weights["from_state"] @ state
        update, reset = np.split(1 / (1 + np.exp(-input_proj[:6] - state_proj[:6])), 2)
        state = update * state + (1 - update) * np.tanh(
            input_proj[6:] + reset * state_proj[6:]
        )
        class_id = np.searchsorted(NETWORK.class_bounds, symbol, side="right") - 1
        class_scores = np.exp(
            weights["class_weights"] @ state + weights["class_bias"][:, 0]
        )
        symbol_scores = np.exp(
            weights["symbol_weights"] @ state + weights["symbol_bias"][:, 0]
        )
        start, end = NETWORK.class_bounds[class_id : class_id + 2]
        log_prob += math.log(
            class_scores[class_id]
            / class_scores.sum()
            * symbol_scores[symbol]
            / symbol_scores[start:end].sum()
        )
        prev_symbol = symbol
    return log_prob


def _unigram_rows(rows):
    """Yield each row's ``doc_id``, ``held_out``, token counts (document, in-vocabulary, training) and unigram score."""
    held_out = [
        doc_id is None or zlib.crc32(str(doc_id).encode()) % 10 == 0
        for doc_id, _ in rows
    ]
    tokenized = [[*split_words(ascii_lower(text)), None] for _, text in rows]
    counts = Counter(
        token
        for tokens, is_held_out in zip(tokenized, held_out)
        if not is_held_out
        for token in tokens
    )
    total = counts.total()
    for (doc_id, _), is_held_out, tokens in zip(rows, held_out, tokenized):
        base_score = sum(
            math.log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for token in tokens
        )
        yield doc_id, is_held_out, len(tokens), sum(
            token in counts for token in tokens
        ), total, base_score


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(14)
    window = (
        rng.normal(size=(3, 4)),
        rng.integers(0, 9, (6, 4)),
        rng.integers(-1, 9, (6, 4)),
    )
    gradient = np.zeros_like(PARAMETERS)
    NETWORK.predict(NETWORK.named(PARAMETERS), *window, NETWORK.named(gradient))

    def loss(parameters):
        return -NETWORK.predict(NETWORK.named(parameters), *window)[0].sum()

    numerical_gradient = [
        (loss(PARAMETERS + step) - loss(PARAMETERS - step)) / 2e-6
        for step in 1e-6 * np.eye(len(PARAMETERS))
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)


@pytest.mark.parametrize("window_cells", [1, 20, 10_000])
def test_hidden_state_resets_only_at_document_boundaries(window_cells):
    rng = random.Random(15)
    documents = [
        [*rng.choices(range(1, 9), k=length), END_SYMBOL]
        for length in (5, 0, 90, 1, 40, 40, 0, 17)
    ]
    symbols = np.concatenate(documents)
    bounds = lengths_to_bounds(list(map(len, documents)))
    actual = log_likelihoods(NETWORK, PARAMETERS, symbols, bounds, window_cells)
    assert actual == pytest.approx(list(map(_reference_log_prob, documents)))


def test_untrained_network_matches_unigram_baseline(spark):
    rng = random.Random(16)
    rows = [
        (n, " ".join(f"W{int(rng.paretovariate(0.5))}" for _ in range(n)))
        for n in range(80)
    ] + EDGE_CASE_ROWS
    actual = score_corpus(
        make_corpus(spark, rows),
        settings=ModelSettings(shortlist=10, common_words=30, epochs=0),
    ).collect()
    assert_same_rows([row[:6] for row in actual], _unigram_rows(rows))
    assert [row.score for row in actual] == pytest.approx(
        [row.base_score for row in actual], rel=1e-5
    )


def test_model_learns_word_order(spark):
    def make_cyclic_text(start: int, step: int) -> str:
        return " ".join(f"w{(start + step * n) % 12}" for n in range(200))

    model = train_model(
        make_corpus(spark, [(n, make_cyclic_text(n, 1)) for n in range(300)])
    )
    eval_docs = make_corpus(
        spark, [(0, make_cyclic_text(5, 1)), (1, make_cyclic_text(5, -1))]
    )
    forward, backward = sorted(score_documents(eval_docs, model).collect())
    assert (
        backward.score < backward.base_score and forward.score > forward.base_score / 10
    )


def test_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, sample_dir, sample_texts
):
    actual = queries.language_model_scores(spark, sample_dir).collect()
    assert_same_rows(
        [row[:6] for row in actual], _unigram_rows(list(sample_texts.items()))
    )
    assert (
        np.mean([row.base_score < row.score < 0 for row in actual if row.held_out])
        > 0.9
    )


def test_handles_empty_training_set(spark):
    assert score_corpus(make_corpus(spark, [])).collect() == []
    (row,) = score_corpus(make_corpus(spark, [(None, "two words")])).collect()
    assert (
        row[:5] == (None, True, 3, 0, 0)
        and row.base_score == pytest.approx(0)
        and -10 < row.score <= 0
    )
