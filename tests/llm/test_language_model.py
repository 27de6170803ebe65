import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    documents,
    get_fold,
    landed,
    make_edge_case_rows,
    generate_text,
    run_sql,
)
from tests.support import assert_rows_equal
from verdigrid.llm.gru import END, Gru
from verdigrid.llm.language_model import (
    TrainingSettings,
    score_documents,
    train_language_model,
)
from verdigrid.llm.learning import named_views, sigmoid, zero_weights
from verdigrid.llm.queries import language_model_scores
from verdigrid.llm.sql_twins import UNIGRAM_SCORES_SQL

TINY_GRU = Gru(classes=4, class_size=4, embedding=3, hidden=5)


def random_weights():
    return np.random.default_rng(0).normal(0, 0.7, len(zero_weights(TINY_GRU.shapes)))


def reference_log_likelihood(flat_weights, symbols):
    """Compute one document's log-likelihood symbol by symbol, directly from the GRU equations."""
    weights = named_views(flat_weights, TINY_GRU.shapes)
    state = np.zeros(TINY_GRU.hidden)
    total = 0.0
    for previous, symbol in zip([END, *symbols], symbols):
        input_proj = (
            weights["input"] @ weights["embedding"][previous] + weights["bias"][:, 0]
        )
        input_proj = np.split(input_proj, 3)
        hidden_proj = np.split(weights["recurrent"] @ state, 3)
        update = sigmoid(input_proj[0] + hidden_proj[0])
        reset = sigmoid(input_proj[1] + hidden_proj[1])
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id, index_in_class = divmod(symbol, TINY_GRU.class_size)
        output_layers = weights["class_output"], weights["symbol_output"][class_id]
        for layer, target in zip(output_layers, (class_id, index_in_class)):
            logits = layer @ np.append(state, 1)
            total += logits[target] - np.log(np.exp(logits).sum())
    return total


def test_hidden_state_carries_across_windows_and_resets_between_documents():
    rng = np.random.default_rng(1)
    flat_weights = random_weights()
    sequences = [
        [*rng.integers(1, 16, length), END] for length in (0, 2500, 3, 40, 2400, 900, 0)
    ]
    lengths = np.array([len(seq) for seq in sequences])
    actual = TINY_GRU.log_likelihoods(flat_weights, np.concatenate(sequences), lengths)
    np.testing.assert_allclose(
        actual,
        [reference_log_likelihood(flat_weights, seq) for seq in sequences],
        rtol=1e-6,
    )


def test_gradient_matches_finite_differences():
    flat_weights = random_weights()
    streams = [[[3, 9, END], [15, 4, 4]], [[7, 7, 12, 1, 2, END]]]
    targets = np.array([sum(stream, []) for stream in streams]).T
    inputs = np.vstack([[END, END], targets[:-1]])
    gradient, _ = TINY_GRU.gradient(
        flat_weights, inputs, targets, np.zeros((TINY_GRU.hidden, 2))
    )

    def compute_loss(weights):
        return -sum(
            reference_log_likelihood(weights, seq)
            for stream in streams
            for seq in stream
        )

    perturbations = 1e-6 * np.eye(len(flat_weights))
    numerical_gradient = [
        (compute_loss(flat_weights + delta) - compute_loss(flat_weights - delta)) / 2e-6
        for delta in perturbations
    ]
    np.testing.assert_allclose(gradient, numerical_gradient, atol=1e-6)


def test_scores_combine_network_likelihood_and_full_word_counts(spark, as_if_huge):
    train_rows = [(n, generate_text(n, 40).title()) for n in range(60)] + [
        (None, None),
        (7, generate_text(7, 40)),
    ]
    settings = TrainingSettings(
        TINY_GRU, periods=1, shard_tokens=75, updates=3, listed_words=10
    )
    model = train_language_model(documents(spark, train_rows), settings)
    rows = [
        (1, generate_text(1, 3000)),
        (2, "never seen"),
        *make_edge_case_rows(generate_text(3)),
    ]
    actual = score_documents(documents(spark, rows), model).collect()

    train_words = [
        word for _, text in train_rows for word in (text or "").lower().split()
    ]
    smoothed_counts = {word: train_words.count(word) + 0.1 for word in set(train_words)}
    assert (model.tokens, model.distinct_tokens) == (
        len(train_words) + 62,
        len(smoothed_counts) + 1,
    )
    assert model.masses.sum() == pytest.approx(
        62.1 + sum(smoothed_counts.values()) + 8 * 0.1
    )
    for doc_id, text in rows:
        words = [word.decode() for word in (text or "").encode().lower().split()]
        _, symbols = model.vocabulary.look_up(pa.array(words, pa.string()))
        emission_log_prob = np.log10(
            [smoothed_counts.get(word, 0.1) for word in words] / model.masses[symbols]
        ).sum()
        score = (
            reference_log_likelihood(model.weights, [*symbols, END]) / math.log(10)
            + emission_log_prob
        )
        id_and_counts = (
            doc_id,
            len(words) + 1,
            1 + sum(word in smoothed_counts for word in words),
        )
        assert pytest.approx(score, 1e-5) in [
            row.score for row in actual if row[:3] == id_and_counts
        ]
    assert len(actual) == len(rows)

    repartitioned_df = documents(spark, train_rows[::-1]).repartition(3)
    retrained_model = train_language_model(
        repartitioned_df, replace(settings, listed_words=1000)
    )
    np.testing.assert_allclose(retrained_model.weights, model.weights, atol=1e-5)


def test_query_matches_reference_sql_and_beats_unigram_baseline_on_held_out_texts(
    spark, small_data
):
    docs = landed(small_data, "documents")
    held_out = [get_fold(doc_id, 10) == 0 for doc_id in docs["doc_id"].to_pylist()]
    folds = pa.table({"doc_id": docs["doc_id"], "held_out": held_out})
    actual = language_model_scores(spark, small_data).collect()
    expected = run_sql(UNIGRAM_SCORES_SQL, documents=docs, folds=folds)
    assert_rows_equal([row[:-1] for row in actual], expected)
    gains = [
        (row.score - row.base_score, row.n_tokens) for row in actual if row.held_out
    ]
    total_gain, total_tokens = np.sum(gains, axis=0)
    assert total_gain / total_tokens > 0.1
