"""Test the classifier chain's held-out accuracy. The toxic words used here are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    row_multiset,
    make_documents_df,
    edge_case_rows,
    random_text,
)
from tickloom.llm import queries
from tickloom.llm.toxicity import (
    ClassifierChain,
    predict_category_probabilities,
    drop_toxic,
)
from tickloom.sources.datasets import create_local_df

CATEGORIES = ["insult", "threat", "severe"]
LABELS_SCHEMA = "doc_id BIGINT, insult INT, threat INT, severe INT"


def make_labelled_documents(doc_ids):
    """Generate documents and labels. A document is severe if it has both insults and threats."""
    rows, labels = [], []
    for doc_id in doc_ids:
        rng = random.Random(doc_id)
        words = random_text(doc_id, rng.randrange(20, 300), vocabulary=300).split()
        has_insult = rng.random() < 0.3
        has_threat = rng.random() < 0.3
        for stem in ["grubb"] * has_insult + ["smite"] * has_threat:
            words += [stem + rng.choice("abcdef") for _ in range(2 + len(words) // 50)]
        rows.append((doc_id, " ".join(rng.sample(words, len(words)))))
        labels.append(
            (doc_id, int(has_insult), int(has_threat), int(has_insult and has_threat))
        )
    return rows, labels


def fit_chain(spark, rows, labels, categories=CATEGORIES, **bounds):
    labels = create_local_df(spark, labels, LABELS_SCHEMA)
    return ClassifierChain.fit(
        make_documents_df(spark, rows), labels, categories, **bounds
    )


@pytest.fixture(scope="module")
def chain(spark):
    rows, labels = make_labelled_documents(range(400))
    edge_case_labels = [
        (None, 1, 1, 1),
        (9001, 0, None, 0),
        (9006, 0, 0, 0),
        (9006, 0, 0, None),
    ]
    return fit_chain(
        spark, rows + edge_case_rows(), [*labels, *edge_case_labels, (77_777, 1, 1, 1)]
    )


def test_predicts_every_category_on_held_out_documents(spark, chain):
    rows, labels = make_labelled_documents(range(1000, 1400))
    predictions = np.array(
        predict_category_probabilities(make_documents_df(spark, rows), chain)
        .sort("doc_id")
        .collect()
    )
    accuracy = ((predictions[:, 1:] > 0.5) == np.array(labels)[:, 1:]).mean(axis=0)
    assert accuracy.min() > 0.95 and min(chain.accuracy) > 0.95


def test_later_models_use_earlier_predictions_as_features(chain):
    assert [len(model.dense) for model in chain.models] == [1, 2, 3]
    assert chain.models[2].dense[1:].min() > 0


def test_overfit_upstream_model_gets_no_positive_weight(spark):
    # Every word is unique, so a row's two identical labels are only predictable by training on it.
    rows = [
        (doc_id, " ".join(f"{doc_id:03}{i:02}" for i in range(60)))
        for doc_id in range(300)
    ]
    targets = [int(doc_id % 20 == 0) for doc_id in range(300)]
    labels = [(doc_id, target, target, 0) for doc_id, target in enumerate(targets)]
    chain = fit_chain(spark, rows, labels, CATEGORIES[:2])
    assert (
        chain.predict(pa.array([text for _, text in rows]))[:, 0] > 0.5
    ).tolist() == targets
    assert chain.accuracy[0] == 0.95
    assert chain.models[1].dense[1] < 0


def test_drops_toxic_rows_and_keeps_edge_case_rows(spark, chain):
    rows, labels = make_labelled_documents(range(1000, 1050))
    docs = make_documents_df(spark, rows + edge_case_rows())
    filtered_df = drop_toxic(docs, chain, ["insult", "threat"])
    non_toxic_rows = [row for row, label in zip(rows, labels) if not any(label[1:])]
    assert filtered_df.columns == docs.columns
    assert row_multiset(filtered_df, "doc_id", "text") == row_multiset(
        non_toxic_rows + edge_case_rows()
    )
    assert row_multiset(
        predict_category_probabilities(docs, chain), "doc_id"
    ) == row_multiset(docs, "doc_id")


@pytest.mark.parametrize(
    ("n_rows", "bounds"),
    [(0, {}), (30, {"sample_rows": 0}), (30, {"sample_features": 10})],
)
def test_empty_training_sample_drops_no_rows(spark, n_rows, bounds):
    rows, labels = make_labelled_documents(range(n_rows))
    chain = fit_chain(spark, rows, labels, **bounds)
    assert chain.predict(pa.array([None, "", "grubba"])).tolist() == [[0.5] * 3] * 3
    assert (
        drop_toxic(make_documents_df(spark, rows), chain, CATEGORIES).count() == n_rows
    )


def test_detects_sparse_insults_in_long_text(chain):
    long_text = random_text(5000, 1500, vocabulary=300)
    insult_score, clean_score = chain.predict(
        pa.array([f"{long_text} {'grubba grubbc ' * 4}", long_text])
    )[:, 0]
    assert clean_score < 0.5 < insult_score


def test_large_documents_do_not_exhaust_the_feature_budget(spark):
    rows, labels = make_labelled_documents(range(60))
    large_docs = [
        (doc_id, random_text(0, 12_000, vocabulary=10**6)) for doc_id in range(100, 200)
    ]
    labels += [(doc_id, 0, 0, 0) for doc_id, _ in large_docs]
    chain = fit_chain(
        spark, rows + large_docs, labels, CATEGORIES[:1], sample_features=18_000
    )
    rows, labels = make_labelled_documents(range(1000, 1100))
    predictions = chain.predict(pa.array([text for _, text in rows]))[:, 0] > 0.5
    assert (predictions == np.array(labels)[:, 1]).mean() > 0.9


def test_held_out_recall_and_specificity_on_sample_corpus(spark, data_root):
    corpus_dir = str(data_root / "sf0.1")
    docs, labels = (
        queries.read_corpus_table(spark, corpus_dir, name)
        for name in ("documents", "labels")
    )
    chain = queries.fit_classifier_chain(
        docs.filter("pmod(hash(text), 4) > 0"), corpus_dir
    )
    predictions = predict_category_probabilities(
        docs.filter("pmod(hash(text), 4) = 0"), chain
    )
    confusion_matrix = row_multiset(
        predictions.join(labels, "doc_id").selectExpr(
            "toxic", "p_toxic > 0.5 AS rejected"
        )
    )
    assert confusion_matrix[1, True] > 9 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 199 * confusion_matrix[0, True]
