"""Tests for word-level passage deduplication against brute-force n-gram counts."""

import random
import re
from collections import Counter
from itertools import groupby

import numpy as np

from tests.llm.support import (
    row_multiset,
    make_documents_df,
    edge_case_rows,
    random_text,
    small_batches,
)
from tickloom.llm.queries import read_corpus_table
from tickloom.llm.repeats import remove_repeats
from tickloom.llm.units import WORDS


def expected_deduplicated_rows(rows, ngram_size):
    def extract_ngrams(text):
        words = (text or "").encode().lower().split()
        return [
            b" ".join(words[pos : pos + ngram_size])
            for pos in range(len(words) - ngram_size + 1)
        ]

    ngram_counts = Counter(ngram for _, text in rows for ngram in extract_ngrams(text))
    for doc_id, text in rows:
        duplicate_starts = [
            pos
            for pos, ngram in enumerate(extract_ngrams(text))
            if ngram_counts[ngram] > 1
        ]
        if not duplicate_starts:
            yield doc_id, text
            continue
        remaining_bytes, words = bytearray(text.encode()), list(
            re.finditer(rb"\S+", text.encode())
        )
        duplicate_positions = {
            pos + offset for pos in duplicate_starts for offset in range(ngram_size)
        }
        for is_duplicate, span in groupby(
            reversed(range(len(words))), duplicate_positions.__contains__
        ):
            if is_duplicate:
                span = list(span)
                del remaining_bytes[words[span[-1]].start() : words[span[0]].end()]
        if remaining_bytes:
            yield doc_id, remaining_bytes.decode()


def test_removes_exactly_the_words_in_duplicate_ngrams(spark, data_root):
    sample_df = read_corpus_table(
        spark, str(data_root / "sf0.001"), "documents"
    ).select("doc_id", "text")
    rows = [
        tuple(row)
        for row in sample_df.collect()
        if not re.search(rb"\S{33}", row.text.encode())
    ]
    passage = random_text(1, 51, vocabulary=9)
    short_passage = random_text(2, 50)
    rows += [
        (8001, f"{random_text(3, 9)} {passage} {random_text(4, 9)} {short_passage}"),
        (8002, f"é {short_passage} è\n" + passage.upper().replace(" ", " \r\n")),
        (8003, "a " * 52 + "b"),
        (8004, "c " * 51 + "b"),
        *edge_case_rows(),
    ]
    # Embed the same 150 CJK characters, with no spaces between them, in two different texts.
    cjk_text = "".join(
        chr(code_point)
        for code_point in random.Random(0).sample(range(0x4E00, 0x9000), 150)
    )
    cjk_rows = [(8005, f"a{cjk_text}b"), (8006, f"so ccc{cjk_text}d too")]
    expected = [
        *expected_deduplicated_rows(rows, 51),
        (8005, "ab"),
        (8006, "so cccd too"),
    ]
    assert {
        (8002, f"é {short_passage} è\n"),
        (8003, " b"),
        (8004, "c " * 51 + "b"),
    } <= set(expected)
    deduplicated_df = remove_repeats(
        make_documents_df(spark, rows + cjk_rows), 51, WORDS
    )
    assert row_multiset(deduplicated_df, "doc_id", "text") == row_multiset(expected)


def test_keeps_texts_below_word_threshold_regardless_of_byte_length(spark):
    rows = [
        (1, " " * 500),
        (2, " " * 500),
        (3, random_text(3, 50)),
        (4, random_text(3, 50)),
    ]
    with small_batches(spark, rows=1):
        assert row_multiset(
            remove_repeats(make_documents_df(spark, rows), 51, WORDS), "doc_id", "text"
        ) == row_multiset(rows)


def test_keeps_words_with_partial_hash_match():
    text = b"one two  three four"
    starts, stops = WORDS.locate(text, np.array([7, 8, 0]), np.array([25, 24, 32]))
    assert [text[start:stop] for start, stop in zip(starts, stops)] == [
        b"two  three"
    ] * 2 + [text]
