"""Test suffix-array deduplication against a brute-force count of all sliding windows."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    row_multiset,
    make_documents_df,
    edge_case_rows,
    random_text,
    small_batches,
)
from tickloom.llm import queries
from tickloom.llm.phrases import WindowSizes, find_anchors
from tickloom.llm.repeats import remove_repeats, find_repeated_spans

PASSAGE = random_text(1, 400)
ROWS = [
    (1, f"{random_text(2, 90)}<{PASSAGE[:400]}>{random_text(3, 90)}"),
    (2, f"({PASSAGE[:400]})"),
    (3, f"<{PASSAGE[500:899]}>"),
    (4, f"({PASSAGE[500:899]})"),
    (5, f"{PASSAGE[1000:1500]}|{random_text(4, 20)}#{PASSAGE[1000:1500]}"),
    (6, "a" * 400),
    (7, "b" * 401),
    (8, "xyz" * 700),
    (9, PASSAGE[1600:1900]),
    (10, PASSAGE[1900:2200]),
    (11, PASSAGE[1600:2200]),
    (12, f"é{random_text(5, 100)}è"),
    (13, f"ö©{random_text(5, 100)}àü"),
    *edge_case_rows(),
]


def expected_byte_spans(rows, length=400):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]

    def hash_windows(text):
        return (
            hash(text[offset : offset + length])
            for offset in range(len(text) - length + 1)
        )

    window_counts = Counter(
        window for _, text in texts for window in hash_windows(text)
    )
    for doc_id, text in texts:
        repeat_mask = np.zeros(len(text), bool)
        for offset, window in enumerate(hash_windows(text)):
            if window_counts[window] > 1:
                repeat_mask[offset : offset + length] = True
        boundaries = np.flatnonzero(
            np.diff(repeat_mask, prepend=False, append=False)
        ).tolist()
        deduped = np.frombuffer(text, np.uint8)[~repeat_mask].tobytes()
        yield doc_id, len(text), tuple(zip(boundaries[::2], boundaries[1::2])), deduped


def expected_word_spans(rows, n_words=51):
    """Yield the byte spans of repeated word sequences in each document.

    Each distinct word is encoded as eight unique characters; tokens over 32 bytes are kept as is.
    """
    length = 8 * n_words
    vocabulary = {}
    encoded_texts = []
    spans_by_doc = []
    for _, text in rows:
        parts, spans = [], []
        for token in re.finditer(rb"\S+", (text or "").encode().lower()):
            if len(token[0]) > 32:
                parts.append(token[0].decode("latin-1"))
                spans += [(offset, offset + 1) for offset in range(*token.span())]
            else:
                base_codepoint = 256 + 8 * vocabulary.setdefault(
                    token[0], len(vocabulary)
                )
                parts += map(chr, range(base_codepoint, base_codepoint + 8))
                spans += [token.span()] * 8
        encoded_texts.append("".join(parts))
        spans_by_doc.append(spans)

    windows = [
        [
            hash(text[offset : offset + length])
            for offset in range(len(text) - length + 1)
        ]
        for text in encoded_texts
    ]
    window_counts = Counter(window for doc_windows in windows for window in doc_windows)
    for doc_windows, spans in zip(windows, spans_by_doc):
        repeat_mask = np.zeros(len(spans), bool)
        for offset, window in enumerate(doc_windows):
            if window_counts[window] > 1:
                repeat_mask[offset : offset + length] = True
        boundaries = np.flatnonzero(
            np.diff(repeat_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        yield tuple((spans[start][0], spans[end - 1][1]) for start, end in boundaries)


def actual_spans(docs, length=400):
    rows = find_repeated_spans(docs, length).collect()
    return row_multiset(
        (doc_id, size, tuple(map(tuple, spans)), bytes(deduped))
        for doc_id, size, spans, deduped in rows
    )


def test_spans_match_brute_force(spark):
    assert actual_spans(make_documents_df(spark, ROWS)) == row_multiset(
        expected_byte_spans(ROWS)
    )


@pytest.mark.parametrize("length", [12, 50, 400])
def test_spliced_texts_and_frequent_passage_across_batches(spark, length):
    rng = random.Random(length)
    source = "".join(rng.choices("ab c", k=40 * length))

    def sample_excerpt():
        start = rng.randrange(len(source))
        return source[start : start + rng.randrange(length - 3, 2 * length)]

    rows = [
        (doc_id, "".join(sample_excerpt() for _ in range(3))) for doc_id in range(12)
    ]
    rows += [
        (doc_id, f"{doc_id}{source[: length + doc_id % 5]}!")
        for doc_id in range(100, 190)
    ]
    with small_batches(spark, 23):
        assert actual_spans(make_documents_df(spark, rows), length) == row_multiset(
            expected_byte_spans(rows, length)
        )


def test_many_duplicate_rows_avoid_pairwise_comparison(spark):
    rows = [(1, PASSAGE)] * 5000 + [(2, f"<{PASSAGE[100:600]}>")]
    assert actual_spans(make_documents_df(spark, rows)) == {
        (1, len(PASSAGE), ((0, len(PASSAGE)),), b""): 5000,
        (2, 502, ((1, 501),), b"<>"): 1,
    }


def test_sample_corpus_matches_brute_force(spark, data_dir):
    rows = (
        queries.read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        + (len(passages), sum(stop - start for start, stop in passages))
        for (doc_id, size, spans, deduped), passages in zip(
            expected_byte_spans(rows), expected_word_spans(rows)
        )
    ]
    assert row_multiset(queries.repeated_passages(spark, data_dir)) == row_multiset(
        expected
    )


def test_repeats_over_fifty_words_are_reported_below_removal_threshold(spark, tmp_path):
    passage = random_text(6, 51)
    short_passage = random_text(7, 50)
    assert len(passage) < 400
    texts = [
        f"a {passage} b",
        f"c {passage} d",
        f"e {short_passage} f",
        f"g {short_passage} h",
        random_text(8, 200),
    ]
    make_documents_df(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [
        (
            doc_id,
            len(text),
            0,
            0,
            hashlib.sha256(text.encode()).hexdigest(),
            n,
            n * len(passage),
        )
        for doc_id, (text, n) in enumerate(zip(texts, [1, 1, 0, 0, 0]))
    ]
    assert row_multiset(
        queries.repeated_passages(spark, str(tmp_path))
    ) == row_multiset(expected)


def test_passages_match_brute_force_without_changing_byte_spans(spark):
    text_a = random_text(6, 51)
    text_b = random_text(7, 55)
    rows = [
        *ROWS,
        (14, f"é {text_a} è {text_b}"),
        (15, text_a.upper().replace(" ", "\r\n")),
        (16, text_b),
    ]
    result = find_repeated_spans(make_documents_df(spark, rows), min_words=51).collect()
    assert row_multiset(
        (
            doc_id,
            size,
            tuple(map(tuple, spans)),
            bytes(deduped),
            tuple(map(tuple, passages)),
        )
        for doc_id, size, spans, deduped, passages in result
    ) == row_multiset(
        (*row, passages)
        for row, passages in zip(expected_byte_spans(rows), expected_word_spans(rows))
    )


@pytest.mark.parametrize("length", [6, 8, 12, 28, 31, 34, 50, 400, 408])
def test_every_window_has_an_anchor_spanning_at_least_two_phrases(length):
    data = np.random.default_rng(length).integers(0, 256, 2_000_000, np.uint8)
    anchors = find_anchors(data, np.array([0, len(data)]), WindowSizes(length))
    assert anchors.n_windows.sum() == len(data) - length + 1
    assert anchors.reach[anchors.n_windows > 0].min() >= 2


def test_repeats_are_removed_at_character_boundaries(spark):
    docs = make_documents_df(spark, ROWS)
    deduped_df = remove_repeats(docs)
    expected = []
    for (doc_id, text), (_, _, spans, _) in zip(ROWS, expected_byte_spans(ROWS)):
        byte_offsets = np.cumsum(
            [0, *(len(character.encode()) for character in text or "")]
        )
        remaining_text = spans and "".join(
            character
            for character, char_start, char_end in zip(
                text, byte_offsets, byte_offsets[1:]
            )
            if not any(char_start < stop and start < char_end for start, stop in spans)
        )
        if remaining_text or not spans:
            expected.append((doc_id, remaining_text or text))
    assert deduped_df.columns == docs.columns
    assert row_multiset(deduped_df, "doc_id", "text") == row_multiset(expected)


@pytest.mark.parametrize("rows", [[], [(1, "short"), (2, None)], [(1, PASSAGE)]])
def test_tables_without_repeats(spark, rows):
    assert actual_spans(make_documents_df(spark, rows)) == row_multiset(
        expected_byte_spans(rows)
    )
