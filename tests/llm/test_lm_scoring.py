import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from docloom.llm import gru, queries
from docloom.llm.batches import lengths_to_offsets
from docloom.llm.definitions import UNIGRAM_SCORES_SQL
from docloom.llm.gru import Gru
from docloom.llm.lm_scoring import score_documents
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    data_dir,
    documents,
    generate_text,
    run_duckdb_query,
    split_words,
)
from tests.support import assert_rows

N_SYMBOLS, HIDDEN, END = 30, 4, 3


@pytest.fixture
def model() -> Gru:
    """Return a GRU with random double-precision weights."""
    untrained = Gru.untrained(np.arange(N_SYMBOLS, 0, -1) ** 3, END, HIDDEN)
    return untrained.with_vector(
        np.random.default_rng(1).normal(0, 0.7, len(untrained.vector()))
    )


def stepwise_log_likelihood(model: Gru, symbols: list[int]) -> float:
    w, state, total = model.weights, np.zeros(HIDDEN), 0.0
    for previous, symbol in zip([END, *symbols], symbols):
        input_proj = np.split(
            w["input"] @ w["embedding"][previous] + w["gate_bias"][:, 0], 3
        )
        state_proj = np.split(w["state"] @ state, 3)
        update, reset = (
            1 / (1 + np.exp(-input_proj[gate] - state_proj[gate])) for gate in (0, 1)
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * state_proj[2]
        )
        class_id = np.searchsorted(model.class_bounds, symbol, "right") - 1
        class_scores, symbol_scores = (
            np.exp(w[name] @ state + w[f"{name}_bias"][:, 0])
            for name in ("class", "symbol")
        )
        in_class_scores = symbol_scores[
            model.class_bounds[class_id] : model.class_bounds[class_id + 1]
        ]
        total += math.log(
            class_scores[class_id]
            / class_scores.sum()
            * symbol_scores[symbol]
            / in_class_scores.sum()
        )
    return total


def test_gradient_matches_finite_differences(model):
    rng = np.random.default_rng(2)
    window = (*rng.integers(N_SYMBOLS, size=(2, 6, 5)), rng.normal(size=(HIDDEN, 5)))
    window[0][3, :2] = END
    perturbed_vectors = (
        model.vector() + step * np.eye(len(model.vector())) for step in (1e-6, -1e-6)
    )
    loss_plus, loss_minus = (
        [model.with_vector(vector).backpropagate(*window)[0] for vector in vectors]
        for vectors in perturbed_vectors
    )
    np.testing.assert_allclose(
        model.backpropagate(*window)[1],
        (np.array(loss_plus) - loss_minus) / 2e-6,
        atol=1e-5,
    )


def test_batched_windowed_scoring_matches_full_document_likelihood(model, monkeypatch):
    monkeypatch.setattr(gru, "SCORED_AT_ONCE", 40)
    rng = np.random.default_rng(3)
    docs = [
        [*rng.integers(END + 1, N_SYMBOLS, size=n), END]
        for n in (0, 90, 1, 17, 60, 0, 33, 80, 5)
    ]
    actual = model.log_likelihoods(
        np.concatenate(docs), lengths_to_offsets(list(map(len, docs)))
    )
    np.testing.assert_allclose(
        actual, [stepwise_log_likelihood(model, doc) for doc in docs]
    )


@pytest.mark.parametrize("shift", [-900, 900])
def test_likelihood_is_invariant_to_large_logit_shifts(model, shift):
    symbols = np.array([*range(END + 1, N_SYMBOLS), END])
    expected = stepwise_log_likelihood(model, symbols)
    for name in ("class_bias", "symbol_bias"):
        model.weights[name] += shift
    np.testing.assert_allclose(
        model.log_likelihoods(symbols, lengths_to_offsets([len(symbols)])), [expected]
    )


def test_training_learns_dependency_through_hidden_state():
    """Each document ends by repeating its first symbol, three positions later."""
    docs = [
        [first, 0, 0, first, END]
        for first in np.random.default_rng(4).integers(1, 3, size=8000)
    ]
    trained = Gru.untrained(np.array([2, 1, 1, 1]), END, 8).trained(
        np.concatenate(docs), (0.05, 0.02)
    )
    assert trained.log_likelihoods(
        np.concatenate(docs[:20]), np.arange(21) * 5
    ).mean() > 1.3 * math.log(0.5)


def test_baseline_matches_reference_sql_and_model_beats_it_on_held_out_documents(spark):
    scores = queries.language_model_scores(spark, data_dir())
    assert_rows(scores.drop("score"), run_duckdb_query(UNIGRAM_SCORES_SQL, data_dir()))
    gain = (
        scores.filter("held_out")
        .agg(F.sum(col("score") - col("base_score")) / F.sum("n_tokens"))
        .first()[0]
    )
    assert 10**-gain < 0.85


@pytest.mark.parametrize(
    ("held_out", "head_words"), [("doc_id % 2 = 0", 4), ("true", 1000)]
)
def test_scores_edge_case_rows_with_small_head_vocabulary_or_no_training_data(
    spark, as_if_huge, held_out, head_words
):
    rows = [
        *EDGE_CASE_ROWS[:-2],
        (1, generate_text(1, 9000)),
        (2, generate_text(2, 300, "new")),
    ]
    held_out_flags = [
        held_out == "true" or (doc_id is not None and doc_id % 2 == 0)
        for doc_id, _ in rows
    ]
    tokenized_docs = [[*split_words(text), None] for _, text in rows]
    counts = Counter(
        token
        for tokens, is_held_out in zip(tokenized_docs, held_out_flags)
        if not is_held_out
        for token in tokens
    )

    def build_expected_row(row: tuple, is_held_out: bool, tokens: list) -> tuple:
        base_score = sum(
            math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in tokens
        )
        return (
            row[0],
            is_held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            base_score,
            True,
        )

    scores = score_documents(
        documents(spark, rows), expr(held_out), head_words=head_words
    )
    is_score_in_range = (col("score") < 0) & (col("score") > -10 * col("n_tokens"))
    assert_rows(
        scores.withColumn("score", is_score_in_range),
        map(build_expected_row, rows, held_out_flags, tokenized_docs),
    )


def test_empty_input_returns_no_scores(spark):
    assert score_documents(documents(spark, []), lit(False)).isEmpty()
