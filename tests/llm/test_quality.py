"""Tests for quality rules against plain Python, and likelihood ratios against unhashed n-grams."""

import math
import re
from collections import Counter

import pytest

from tests.llm.support import (
    row_multiset,
    make_documents_df,
    edge_case_rows,
    physical_plan,
    random_text,
    split_on_whitespace,
)
from tickloom.llm import quality, queries
from tickloom.llm.quality import LikelihoodRatio, assess_quality, filter_by_quality

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)
NEUTRAL_RATIO = LikelihoodRatio((0.0,))
ROWS = [
    (1, random_text(1, 19)),
    (2, random_text(1, 20)),
    (3, f"{random_text(3, 9)} {random_text(4, 42)} {random_text(3, 9)}"),
    (4, f"{random_text(3, 9)} {random_text(4, 41)} {random_text(3, 9)}"),
    (5, f"{random_text(3, 7)} x {random_text(3, 7)} {random_text(4, 9)}"),
    (6, "a " * 8),
    (7, "a " * 9),
    (8, "line\n \n \nline\nline \nLine\n\n\n#*$%&|<>@\r\nline"),
    *((doc_id, random_text(doc_id, 150, vocabulary=2)) for doc_id in range(10, 16)),
    (16, f"{random_text(5, 20_000)} {random_text(5, 15_000)}"),
    *edge_case_rows(),
]


def expected_quality_metrics(doc_id, text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[pos : pos + 8]) for pos in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        pos + offset
        for pos, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        failed,
    )


def test_quality_rules_match_reference_implementation(spark):
    result = assess_quality(make_documents_df(spark, ROWS), NEUTRAL_RATIO)
    assert row_multiset(result, *BASE_COLUMNS, "kept") == row_multiset(
        (*expected_quality_metrics(*r), not expected_quality_metrics(*r)[-1])
        for r in ROWS
    )


def test_score_is_mean_ngram_log_likelihood_ratio(spark):
    trusted_rows = [
        (doc_id, random_text(doc_id, 60, vocabulary=5)) for doc_id in range(20)
    ]
    low_quality_rows = [
        (20 + doc_id, text.replace(" ", "!! ")) for doc_id, text in trusted_rows[:8]
    ]

    def extract_ngrams(text):
        tokens = re.findall(r"\w+|!+", text)
        return [*tokens, *zip(tokens, [*tokens[1:], None])]

    trusted_counts = Counter(
        ngram for _, text in trusted_rows for ngram in extract_ngrams(text)
    )
    raw_counts = trusted_counts + Counter(
        ngram for _, text in low_quality_rows for ngram in extract_ngrams(text)
    )
    scale = trusted_counts.total() / raw_counts.total()
    raw_df = make_documents_df(spark, trusted_rows + low_quality_rows)
    model = LikelihoodRatio.fit(
        make_documents_df(spark, trusted_rows), raw_df, quality.MAX_BUCKETS
    )
    scores = dict(assess_quality(raw_df, model).select("doc_id", "score").collect())
    for doc_id, text in trusted_rows + low_quality_rows:
        log_ratios = [
            math.log((trusted_counts[ngram] + 5) / (raw_counts[ngram] * scale + 5))
            for ngram in extract_ngrams(text)
        ]
        assert scores[doc_id] == pytest.approx(
            sum(log_ratios) / len(log_ratios), abs=1e-4
        )

    filtered_df = filter_by_quality(raw_df, model)
    assert filtered_df.columns == raw_df.columns
    assert row_multiset(filtered_df, "doc_id", "text") == row_multiset(trusted_rows)


def test_score_threshold_is_inclusive(spark):
    docs = make_documents_df(spark, ROWS[1:2])
    assert [
        filter_by_quality(docs, NEUTRAL_RATIO, min_score).count()
        for min_score in (0, 1e-9)
    ] == [1, 0]


def test_empty_tables(spark):
    empty_df = make_documents_df(spark, [])
    docs = make_documents_df(spark, edge_case_rows())
    assert set(LikelihoodRatio.fit(empty_df, docs).weights) == {0.0}
    assert assess_quality(empty_df, LikelihoodRatio.fit(docs, empty_df)).count() == 0


def test_scores_sample_corpus_without_python_udfs_or_shuffle(spark, data_dir):
    result = queries.quality_verdicts(spark, data_dir)
    rows = (
        queries.read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert row_multiset(result, *BASE_COLUMNS) == row_multiset(
        expected_quality_metrics(*row) for row in rows
    )
    assert not re.search("Python|Pandas|Arrow|Exchange|RDD", physical_plan(result))


def test_predictions_agree_with_held_out_labels(spark, data_dir):
    docs, labels = (
        queries.read_corpus_table(spark, data_dir, name)
        for name in ("documents", "labels")
    )
    trusted_df = docs.join(
        labels.where("quality = 1 AND doc_id % 2 = 0"), "doc_id", "left_semi"
    )
    predictions_df = assess_quality(docs, LikelihoodRatio.fit(trusted_df, docs))
    confusion_matrix = row_multiset(
        predictions_df.join(labels.where("doc_id % 2 = 1"), "doc_id"), "quality", "kept"
    )
    assert confusion_matrix[1, True] > 19 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 9 * confusion_matrix[0, True]
