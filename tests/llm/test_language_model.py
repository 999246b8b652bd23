"""Tests for the language model: exact counts, normalized probabilities and held-out likelihood."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    make_documents_df,
    lower_ascii,
    edge_case_rows,
    random_text,
    split_on_whitespace,
)
from tickloom.llm import language_model, queries
from tickloom.llm.language_model import LanguageModel
from tickloom.llm.maxent import (
    ClassTree,
    Weights,
    run_gradient_descent,
    log_probabilities,
)

TRAINING_ROWS = [
    (doc_id, random_text(doc_id, 80, vocabulary=200)) for doc_id in range(40)
] + edge_case_rows()
UNSEEN_ROWS = [
    (100, "Unseen W1 w2 " + "long" * 40),
    (101, random_text(101, 300, vocabulary=9000)),
]


def tokenize(text):
    return [*split_on_whitespace(lower_ascii(text)), None]


def unigram_scores(training_rows, rows):
    counts = Counter(token for _, text in training_rows for token in tokenize(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        score = sum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        yield doc_id or 0, len(token_counts), sum(map(bool, token_counts)), score


def table(scores_df, score_col="base_score"):
    rows = (
        scores_df.fillna(0).select("doc_id", "n_tokens", "n_known", score_col).collect()
    )
    return np.array(sorted(rows))


@settings(deadline=None)
@given(st.lists(st.integers(1, 10**9), min_size=1, max_size=700))
def test_untrained_model_matches_unigram_model(counts):
    frequencies = np.array(counts, float)
    symbols = np.arange(len(counts))
    tree = ClassTree.build(frequencies, symbols[::-1])
    log_probs = log_probabilities(
        tree, Weights.zeros(8), symbols, np.array([0, len(counts)])
    )
    np.testing.assert_allclose(
        log_probs, np.log10(frequencies / frequencies.sum()), atol=1e-5
    )


def test_trained_model_is_normalized_and_learns_skip_features():
    vocab_size = 300
    random_symbols = np.random.default_rng(0).integers(300, size=(60_000, 4))
    random_symbols[:, 3] = (random_symbols[:, 0] + 1) % vocab_size
    tree = ClassTree.build(np.ones(vocab_size), np.arange(vocab_size))
    weights = Weights.zeros(14)
    run_gradient_descent(
        tree, weights, random_symbols.ravel(), np.arange(0, random_symbols.size + 1, 4)
    )

    sequences = np.array(
        [[7, 20, 33, last_symbol] for last_symbol in range(vocab_size)]
    )
    log_probs = log_probabilities(
        tree, weights, sequences.ravel(), np.arange(0, sequences.size + 1, 4)
    )
    assert (10 ** log_probs[3::4]).sum() == pytest.approx(1, abs=1e-5)
    assert 10 ** log_probs[3::4][8] > 0.3
    assert np.ptp(log_probs[::4]) == 0


@pytest.mark.parametrize("broadcast_words", [language_model.BROADCAST_WORDS, 50])
def test_counts_are_exact_regardless_of_broadcast_limit(
    spark, monkeypatch, broadcast_words
):
    monkeypatch.setattr(language_model, "BROADCAST_WORDS", broadcast_words)
    training_rows = [*TRAINING_ROWS, UNSEEN_ROWS[0]]
    model = LanguageModel.fit(
        make_documents_df(spark, training_rows), symbols=30, steps=0
    )
    scores_df = model.score(make_documents_df(spark, TRAINING_ROWS + UNSEEN_ROWS))
    expected = sorted(unigram_scores(training_rows, TRAINING_ROWS + UNSEEN_ROWS))
    np.testing.assert_allclose(table(scores_df), expected, rtol=1e-10)
    np.testing.assert_allclose(table(scores_df, "score"), expected, rtol=1e-5)


def test_learns_word_order_across_partitions(spark):
    def make_sequential_words(seed):
        start = random.Random(seed).randrange(50)
        return [f"n{number % 50}" for number in range(start, start + 100)]

    training_rows = [
        (seed, " ".join(make_sequential_words(seed))) for seed in range(3000)
    ]
    model = LanguageModel.fit(
        make_documents_df(spark, training_rows + edge_case_rows()), bits=12
    )
    eval_rows = [
        (1, " ".join(make_sequential_words(-1))),
        (2, " ".join(reversed(make_sequential_words(-1)))),
    ]
    forward, backward = (
        model.score(make_documents_df(spark, eval_rows)).sort("doc_id").collect()
    )
    assert (
        backward.score
        < backward.base_score
        < forward.base_score / 3
        < forward.score
        < 0
    )


def test_empty_tables(spark):
    model = LanguageModel.fit(make_documents_df(spark, []), steps=1)
    assert table(
        model.score(make_documents_df(spark, UNSEEN_ROWS[:1])), "score"
    ).tolist() == [[100, 5, 0, 0]]
    assert model.score(make_documents_df(spark, [])).count() == 0


def test_model_outperforms_exact_unigram_baseline_on_sample_corpus(spark, data_dir):
    rows = (
        queries.read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    training_rows = [
        row for row in rows if zlib.crc32(str(row.doc_id).encode()) % 5 != 1
    ]
    scores_df = queries.language_model_scores(spark, data_dir)
    np.testing.assert_allclose(
        table(scores_df), sorted(unigram_scores(training_rows, rows)), rtol=1e-10
    )

    held_out = scores_df.where("held_out").toPandas()
    assert len(held_out) == len(rows) - len(training_rows)
    assert set(held_out.train_tokens) == {
        sum(len(tokenize(row.text)) for row in training_rows)
    }
    assert (held_out.score - held_out.base_score).sum() > 0.15 * held_out.n_tokens.sum()
