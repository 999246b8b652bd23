"""Tests that sequence packing round-trips the tokenizer's output exactly."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    make_documents_df,
    edge_case_rows,
    physical_plan,
    random_text,
    small_batches,
)
from tickloom.llm import queries
from tickloom.llm.packing import pack_documents, assemble_sequences
from tickloom.llm.tokenizing import Encoder, tokenizer_path

TOKENIZER_PATH = tokenizer_path(queries.TOKENIZER_FILE)
TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
ROWS = [
    (doc_id, random_text(doc_id, doc_id * 7)) for doc_id in range(30)
] + edge_case_rows()


def expected_token_ids(text):
    return (*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 1)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_piece_encoding_matches_full_text_encoding(spark, name):
    path = tokenizer_path(name)
    encoder = Encoder.load(spark, path)
    reference_tokenizer = Tokenizer.from_file(path)
    assert encoder.by_piece
    fragments = st.sampled_from(
        [*"aS's 1.,\x01\n\t\r  ́Σé東\x1c\x85", "  ", "<|endoftext|>"]
    )

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(st.lists(fragments, max_size=12).map("".join), min_size=1, max_size=4)
    )
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == expected

    assert_matches_reference()


@pytest.mark.parametrize("length", [64, 2048])
def test_pieces_are_contiguous_and_reconstruct_every_document(spark, length):
    with small_batches(spark):
        pieces = pack_documents(
            make_documents_df(spark, ROWS), TOKENIZER_PATH, length
        ).collect()
    position, reconstructed = 0, []
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert divmod(position, length) == (piece.sequence_id, piece.offset)
        assert 0 < piece.length <= length - piece.offset
        if piece.start == 0:
            reconstructed.append((piece.doc_id, piece.doc_tokens, []))
        assert (piece.doc_id, piece.start) == (
            reconstructed[-1][0],
            len(reconstructed[-1][2]),
        )
        reconstructed[-1][2].extend(np.frombuffer(piece.ids, "<u4").tolist())
        position += piece.length
    assert Counter(
        (doc_id, n_tokens, tuple(ids)) for doc_id, n_tokens, ids in reconstructed
    ) == Counter(
        (doc_id, len(expected_token_ids(text)), expected_token_ids(text))
        for doc_id, text in ROWS
    )


@pytest.mark.parametrize(
    ("n_texts", "stored"), [(11, [8, 8]), (12, [8, 4]), (16, [8, 8])]
)
def test_pads_last_sequence_unless_length_is_power_of_two(spark, n_texts, stored):
    pieces = pack_documents(
        make_documents_df(spark, [(doc_id, None) for doc_id in range(n_texts)]),
        TOKENIZER_PATH,
        8,
    )
    rows = assemble_sequences(pieces, 8).orderBy("sequence_id").collect()
    assert [len(row.ids) // 4 for row in rows] == stored
    ids = np.frombuffer(b"".join(row.ids for row in rows), "<u4").tolist()
    assert ids == [1] * n_texts + [0] * (sum(stored) - n_texts)
    assert [boundary.offset for boundary in rows[0].boundaries] == list(range(8))


def test_sample_corpus_checksums_match_expected_token_ids(spark, data_dir):
    docs = queries.read_corpus_table(spark, data_dir, "documents").collect()
    token_ids_by_doc = {
        doc.doc_id: np.array(expected_token_ids(doc.text), "<u4") for doc in docs
    }
    pieces = queries.packed_pieces(spark, data_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(
        map(len, token_ids_by_doc.values())
    )
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            token_ids_by_doc[piece.doc_id][piece.start :][: piece.length]
        )


def test_empty_input_produces_no_pieces_and_plan_has_no_shuffle(spark):
    pieces = pack_documents(make_documents_df(spark, []), TOKENIZER_PATH)
    assert pieces.count() == 0
    assert "Exchange" not in physical_plan(pieces)
