"""Tests for attention model numerics, unigram counts against a brute-force reference, and held-out scoring."""

import math
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lodgelens.llm import queries
from lodgelens.llm.attention import AttentionConfig, AttentionModel, compute_gradients
from lodgelens.llm.language_model import Subwords, score_texts
from lodgelens.llm.settings import load_byte_ranks
from lodgelens.llm.words import Words
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, edge_case_rows, words
from tests.support.frames import assert_same_rows

SMALL_ARCHITECTURE = AttentionConfig(
    width=4, context=6, overlap=2, classes=4, embeddings=8
)
END_TOKEN_ID = 9
BASE_COLUMNS = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score"]


@pytest.fixture(scope="module")
def model():
    untrained = AttentionModel.untrained(np.arange(10.0), SMALL_ARCHITECTURE, seed=1)
    return replace(
        untrained,
        weights=np.random.default_rng(2).normal(0, 0.5, len(untrained.weights)),
    )


def scores_of(model, *sequences):
    return model.log_probabilities(
        np.concatenate(sequences), np.cumsum([0, *map(len, sequences)])
    )


def subword_ids(texts):
    tokenized = Words.of(pa.array(texts, pa.string()), lower=True)
    return Subwords.of(load_byte_ranks()).encode(tokenized, tokenized.hashes())


def expected_base_scores(rows, is_training):
    tokenized = [(doc_id, [*words(text, lower=True), None]) for doc_id, text in rows]
    counts = Counter(
        token for doc_id, tokens in tokenized if is_training(doc_id) for token in tokens
    )
    total = counts.total()
    for doc_id, tokens in tokenized:
        score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        yield doc_id, len(tokens), sum(
            token in counts for token in tokens
        ), total, score


def test_next_token_probabilities_are_normalized_and_causal(model):
    prefix = [3, 1, 4, 1, 5, 2, 6, 5]
    for length in range(len(prefix)):
        log_probs = np.array(
            [
                scores_of(model, [*prefix[:length], next_token, END_TOKEN_ID])
                for next_token in range(10)
            ]
        )
        assert np.exp(log_probs[:, length]).sum() == pytest.approx(1)
        np.testing.assert_allclose(log_probs[:, :length], log_probs[[0] * 10, :length])


def test_each_token_is_scored_once_within_its_context_window(model):
    tokens = [*np.random.default_rng(1).integers(END_TOKEN_ID, size=2000), END_TOKEN_ID]
    baseline = scores_of(model, tokens)
    np.testing.assert_allclose(
        scores_of(
            model, [END_TOKEN_ID], [1, 2, END_TOKEN_ID], tokens, [5, END_TOKEN_ID]
        )[4:-2],
        baseline,
    )
    perturbed = scores_of(
        model, [*tokens[:4], (tokens[4] + 1) % END_TOKEN_ID, *tokens[5:]]
    )
    # The changed token is an input to the first window and, through the overlap, to the second, which ends at token 9.
    assert np.flatnonzero(~np.isclose(perturbed, baseline, rtol=1e-12)).tolist() == [
        4,
        5,
        6,
        7,
        8,
        9,
    ]


def test_float32_distribution_is_close_to_float64(model):
    float32_model = replace(model, weights=model.weights.astype(np.float32))
    prefix = [3, 1, 4, 1, 5, 2, 6]
    log_probs = [
        scores_of(float32_model, [*prefix, token, END_TOKEN_ID])[len(prefix)]
        for token in range(10)
    ]
    assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-5)
    tokens = [*np.random.default_rng(1).integers(END_TOKEN_ID, size=2000), END_TOKEN_ID]
    errors = scores_of(float32_model, tokens) - scores_of(model, tokens)
    assert np.abs(errors).max() < 0.15 and abs(errors.mean()) < 0.01


def test_gradients_match_finite_differences(model):
    tokens = np.array([3, 1, 4, 1, END_TOKEN_ID])
    gradient = np.zeros_like(model.weights)
    rows = model.row[np.array([[END_TOKEN_ID, *tokens]])]
    classes = model.class_of[np.array([[*tokens, 0]])]
    compute_gradients(
        model.matrices(gradient),
        model.matrices(model.weights),
        rows,
        classes,
        np.arange(6)[None] < 5,
    )
    losses = [
        [
            -scores_of(
                replace(model, weights=model.weights + sign * delta), tokens
            ).sum()
            / 6
            for sign in (1, -1)
        ]
        for delta in 1e-6 * np.eye(len(gradient))
    ]
    np.testing.assert_allclose(
        gradient, np.subtract(*np.transpose(losses)) / 2e-6, atol=1e-7
    )


def test_attention_learns_dependencies_beyond_previous_token():
    rng = np.random.default_rng(1)

    def make_sequences(count):
        first_tokens = rng.integers(8, size=count)
        return (
            np.column_stack(
                [first_tokens, [8] * count, first_tokens, [END_TOKEN_ID] * count]
            ).ravel(),
            np.arange(count + 1) * 4,
        )

    untrained = AttentionModel.untrained(
        np.bincount(make_sequences(1000)[0]), AttentionConfig(embeddings=32), seed=1
    )
    trained = replace(
        untrained, weights=untrained.trained([make_sequences(40_000)], rate=0.02)[0]
    )
    assert np.exp(trained.log_probabilities(*make_sequences(100))[2::4]).mean() > 0.9


def test_subword_ids_decode_to_normalized_text():
    ids, offsets = subword_ids(EDGE_CASE_TEXTS)
    token_bytes = [*sorted(load_byte_ranks()), b"<end>"]
    for text, token_ids in zip(
        EDGE_CASE_TEXTS, np.split(ids, offsets[1:-1]), strict=True
    ):
        decoded = b"".join(token_bytes[token_id] for token_id in token_ids).decode()
        assert (
            decoded == "".join(f" {word}" for word in words(text, lower=True)) + "<end>"
        )


@pytest.mark.parametrize("least_trained", [9005, None])
def test_scores_edge_case_rows_when_most_words_are_not_broadcast(spark, least_trained):
    training_filter = F.col("doc_id") >= F.lit(least_trained)
    scored = score_texts(
        documents(spark, edge_case_rows()),
        load_byte_ranks(),
        training_filter,
        max_common_words=3000,
    ).collect()

    def is_training(doc_id):
        return None not in (doc_id, least_trained) and doc_id >= least_trained

    expected = expected_base_scores([row[:2] for row in edge_case_rows()], is_training)
    assert_same_rows([[row[name] for name in BASE_COLUMNS] for row in scored], expected)
    assert all(-math.inf < row.score < 0 for row in scored)


def test_empty_input_returns_no_rows(spark):
    assert (
        score_texts(documents(spark, []), load_byte_ranks(), F.lit(True)).collect()
        == []
    )


def test_stored_documents_match_base_scores_and_beat_unigram_baseline(
    spark, data_dir, stored_texts
):
    def is_training(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 7 != 2

    scored = queries.language_model_scores(spark, data_dir).collect()
    assert_same_rows(
        [[row[name] for name in BASE_COLUMNS] for row in scored],
        expected_base_scores(stored_texts.items(), is_training),
    )
    assert all(row.held_out != is_training(row.doc_id) for row in scored)

    train_tokens, held_out_tokens = (
        subword_ids(
            [
                text
                for doc_id, text in stored_texts.items()
                if is_training(doc_id) == is_train_split
            ]
        )[0]
        for is_train_split in (True, False)
    )
    counts = np.bincount(train_tokens) + 0.1
    unigram_score = np.log10(counts[held_out_tokens] / counts.sum()).sum()
    assert sum(row.score for row in scored if row.held_out) > 0.9 * unigram_score
