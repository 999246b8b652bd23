"""Tests for suffix-array decontamination against a brute-force n-gram search."""

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    row_multiset,
    make_documents_df,
    lower_ascii,
    edge_case_rows,
    random_text,
)
from tickloom.llm import decontamination, queries
from tickloom.llm.decontamination import (
    detect_contamination,
    decontaminate,
    find_longest_matches,
)
from tickloom.llm.suffix_array import CodedTexts, SuffixArray, sort_suffixes
from tickloom.llm.texts import split_words
from tickloom.sources.datasets import create_local_df

LONG_ITEM = random_text(1, 40)
OTHER_ITEM = random_text(2, 20)
WINDOW = " ".join(LONG_ITEM.split()[5:18])
ITEMS = [
    (10, LONG_ITEM),
    (9, f"{WINDOW} and more"),
    (2, OTHER_ITEM),
    (2, OTHER_ITEM),
    (3, "Short, short ITEM"),
    (4, None),
    (5, "?!"),
    (None, "nameless item"),
]
ROWS = [
    (
        1,
        f"{random_text(3, 30)} {LONG_ITEM.upper().replace(' ', ', ')} {random_text(4, 30)}",
    ),
    (2, f"{WINDOW} {random_text(5, 247)}"),
    (3, f"{WINDOW} {random_text(5, 248)}"),
    (4, WINDOW.rpartition(" ")[0]),
    (5, WINDOW.rpartition(" ")[2]),
    (6, "short short short_item short"),
    (7, f"{OTHER_ITEM} {OTHER_ITEM} a nameless item"),
    *edge_case_rows(),
]


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def expected_contamination(rows, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(len(words) - 12, 1) if words else 0):
            item_ids_by_ngram[tuple(words[start : start + 13])].add(item_id)
    ngram_lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words = words_of(text)
        hit_positions = set()
        matched_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        joined_ids = ",".join(sorted(map(str, matched_ids - {None})))
        yield doc_id, len(words), len(hit_positions), joined_ids, bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


def actual_contamination(docs, benchmark_df):
    result = detect_contamination(docs, benchmark_df).selectExpr(
        "*", "array_join(item_ids, ',') AS items"
    )
    return row_multiset(result, "doc_id", "n_words", "n_hit", "items", "contaminated")


def make_benchmark_df(spark, items=ITEMS):
    return create_local_df(spark, items, "item_id BIGINT, text STRING")


@given(st.lists(st.integers(0, 2), min_size=3, max_size=60))
def test_suffixes_are_sorted(symbols):
    symbols = [*symbols, 3]
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert sort_suffixes(np.array(symbols)).tolist() == expected


LETTER_TEXTS = st.lists(
    st.text("ab", max_size=24) | st.text("ac", max_size=6), max_size=4
)


@settings(deadline=None, max_examples=300)
@given(LETTER_TEXTS, LETTER_TEXTS, st.none() | st.integers(1, 13))
def test_search_finds_longest_matches_and_first_occurrences(
    texts, other_texts, max_length
):
    def encode_texts(strings):
        words = split_words(
            pa.array([" ".join(string) for string in strings], pa.string())
        )
        return CodedTexts(*words.encoded(), words.bounds)

    def list_suffixes(strings):
        return [string[start:] for string in strings for start in range(len(string))]

    query_texts = [*other_texts, "".join(texts)]
    expected = []
    for query_pos, suffix in enumerate(list_suffixes(query_texts)):
        prefix = suffix[:max_length]
        while prefix and not any(prefix in text for text in texts):
            prefix = prefix[:-1]
        if prefix:
            positions = [
                pos
                for pos, candidate in enumerate(list_suffixes(texts))
                if candidate.startswith(prefix)
            ]
            expected.append([query_pos, len(prefix), len(positions), positions[0]])

    index = SuffixArray(encode_texts(texts))
    matches = []
    for batch in index.search(encode_texts(query_texts), max_length):
        columns = (
            batch.query,
            batch.length,
            batch.high - batch.low,
            index.first_starts(batch),
        )
        matches += np.column_stack(columns).tolist()
    assert matches == expected


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 300])
def test_contamination_matches_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    assert actual_contamination(
        make_documents_df(spark, ROWS), make_benchmark_df(spark)
    ) == row_multiset(expected_contamination(set(ROWS), ITEMS))


def test_sample_corpus_contamination_matches_brute_force(spark, data_dir):
    docs = queries.read_corpus_table(spark, data_dir, "documents")
    benchmark_df = queries.read_corpus_table(spark, data_dir, "benchmark")
    expected = list(
        expected_contamination(
            docs.select("doc_id", "text").collect(), benchmark_df.collect()
        )
    )
    assert actual_contamination(docs, benchmark_df) == row_multiset(expected)
    report = queries.benchmark_contamination(spark, data_dir).filter("contaminated")
    assert (
        row_multiset(report, "doc_id")
        == row_multiset(row[:1] for row in expected if row[-1])
        != row_multiset([])
    )


def test_reports_longest_match_position(spark):
    match = (
        detect_contamination(
            make_documents_df(spark, ROWS[:1]), make_benchmark_df(spark)
        )
        .first()
        .longest_match
    )
    assert match.asDict() == {
        "length": 40,
        "item_id": "10",
        "item_word": 0,
        "doc_word": 30,
    }


def test_reports_longest_match_per_document_for_very_long_item(spark):
    words = random_text(6, 150_000).split()
    rows = [(1, " ".join(words)), (2, " ".join(["so", "it", *words[700:777], "ends"]))]
    docs = make_documents_df(spark, rows, partitions=1)
    benchmark_df = make_benchmark_df(spark, [(8, " ".join(words))])
    assert row_multiset(
        detect_contamination(docs, benchmark_df), "doc_id", "n_hit", "longest_match.*"
    ) == row_multiset([(1, 150_000, 150_000, "8", 0, 0), (2, 77, 77, "8", 700, 2)])


def test_finds_longest_match_for_each_suffix(spark):
    rows = [(seed, random_text(seed, 40, vocabulary=3)) for seed in range(12)]
    items = [(seed, random_text(100 + seed, 15, vocabulary=4)) for seed in range(3)]
    expected = []
    for item_id, item_text in items:
        for start in range(15):
            candidates = [
                (-length, doc_id, pos)
                for doc_id, text in rows
                for pos in range(40)
                for length in range(1, 16 - start)
                if text.split()[pos : pos + length]
                == item_text.split()[start : start + length]
            ]
            if candidates:
                negated_length, doc_id, pos = min(candidates)
                expected.append((str(item_id), start, -negated_length, doc_id, pos))
    assert row_multiset(
        find_longest_matches(
            make_documents_df(spark, rows), make_benchmark_df(spark, items)
        )
    ) == row_multiset(expected)


def test_only_contaminated_rows_are_removed(spark):
    docs = make_documents_df(spark, [*ROWS, (None, LONG_ITEM), (9007, LONG_ITEM)])
    decontaminated_df = decontaminate(docs, make_benchmark_df(spark))
    assert decontaminated_df.columns == docs.columns
    assert row_multiset(decontaminated_df, "doc_id", "text") == row_multiset(
        row for row in ROWS if row[0] not in (1, 2, 6, 7)
    )


def test_empty_tables(spark):
    assert actual_contamination(
        make_documents_df(spark, []), make_benchmark_df(spark)
    ) == row_multiset([])
    assert actual_contamination(
        make_documents_df(spark, ROWS[:2]), make_benchmark_df(spark, [])
    ) == row_multiset(expected_contamination(ROWS[:2], []))
