"""Tokenization from a public tokenizer file, encoding each distinct word once per worker.

Language model tokenizers never merge across the start of a word, so a text's token ids are the
concatenated ids of its pieces. This is checked on load, and a tokenizer that fails the check falls
back to encoding whole texts.
"""

import hashlib
import os
import secrets
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tickloom.llm.arrays import as_buffer, to_binary_array

ID_TYPE = np.dtype("<u4")
MAX_FILE_BYTES = 64 << 20

_MAX_CACHED_PIECES = 600_000
_MAX_CACHED_PIECE_BYTES = 48
_PIECES_PER_CALL = 256
_PROBE_TEXT = (
    "It's  a probe:\n\n\tTwo 12 ÉTÉS, x,y  z... e.g.,\n (done) ;\r\nthe end. Yes, so."
)


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


@dataclass(frozen=True)
class Encoder:
    """A tokenizer broadcast to executors, versioned by its file name and content hash."""

    version: str
    vocabulary_size: int
    by_piece: bool
    shared: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Encoder":
        """Load a ``tokenizers`` JSON file. Only the driver needs access to it."""
        content = Path(path).read_bytes()
        if len(content) > MAX_FILE_BYTES:
            raise ValueError(f"{path} is too large to broadcast")
        tokenizer = Tokenizer.from_buffer(content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary_size = tokenizer.get_vocab_size()
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        # Text between special tokens is encoded independently. This one is random so that it
        # cannot collide with the input.
        separator = f"\x01{secrets.token_urlsafe(9)}"
        tokenizer.add_special_tokens([separator])
        probe_texts = pa.array(
            [_PROBE_TEXT, *(f"a {token.content} b" for token in added_tokens)]
        )
        whole_ids, piecewise_ids = (
            _encode(probe_texts, tokenizer, separator, {}, by_piece)[0]
            for by_piece in (False, True)
        )
        return cls(
            f"{Path(path).stem}@{hashlib.sha256(content).hexdigest()[:12]}",
            vocabulary_size,
            np.array_equal(whole_ids, piecewise_ids),
            # The empty dict is a cache: each worker fills its own copy and reuses it across tasks.
            spark.sparkContext.broadcast((tokenizer, separator, {})),
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offsets. Adds no special tokens."""
        return _encode(texts, *self.shared.value, self.by_piece)


def _encode(
    texts: pa.Array,
    tokenizer: Tokenizer,
    separator: str,
    cache: dict[bytes, bytes],
    by_piece: bool,
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = as_buffer(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    if by_piece:
        is_boundary[1:-2] = _is_piece_boundary(data[:-2], data[1:-1], data[2:])
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    pieces = to_binary_array(data, boundaries).dictionary_encode()
    distinct_pieces = pieces.dictionary.to_numpy(zero_copy_only=False)
    encoded = pa.array(list(map(cache.get, distinct_pieces)), pa.large_binary())

    misses = distinct_pieces[encoded.is_null().to_numpy(zero_copy_only=False)]
    encoded_misses = _encode_pieces(misses, tokenizer, separator)
    # Frequent pieces appear early, so a full cache needs no eviction.
    if len(cache) < _MAX_CACHED_PIECES:
        is_cacheable = (
            np.fromiter(map(len, misses), int, len(misses)) <= _MAX_CACHED_PIECE_BYTES
        )
        cache.update(
            zip(
                misses[is_cacheable],
                encoded_misses.filter(is_cacheable).to_numpy(zero_copy_only=False),
            )
        )
    encoded = pc.replace_with_mask(encoded, encoded.is_null(), encoded_misses)
    ids, piece_offsets = as_buffer(encoded.take(pieces.indices))
    return (
        ids.view(ID_TYPE),
        piece_offsets[np.searchsorted(boundaries, offsets)] // ID_TYPE.itemsize,
    )


def _encode_pieces(
    pieces: np.ndarray, tokenizer: Tokenizer, separator: str
) -> pa.Array:
    """Return the token ids of each piece as bytes.

    Pieces are batched because the overhead of a tokenizer call is as high as encoding a word.
    """
    ids = []
    for start in range(0, len(pieces), _PIECES_PER_CALL):
        joined = separator.encode().join(
            [*pieces[start : start + _PIECES_PER_CALL], b""]
        )
        texts = [joined.decode(errors="replace")]
        ids += tokenizer.encode_batch_fast(texts, add_special_tokens=False)[0].ids
    ids = np.array(ids, ID_TYPE)
    separator_indices = np.flatnonzero(ids == tokenizer.token_to_id(separator))
    offsets = np.append(0, separator_indices - np.arange(len(pieces)))
    return to_binary_array(
        np.delete(ids, separator_indices), offsets * ID_TYPE.itemsize
    )


def _is_piece_boundary(
    prev_byte: np.ndarray, byte: np.ndarray, next_byte: np.ndarray
) -> np.ndarray:
    """Flag whitespace next to a visible character, and periods or commas that follow a letter."""
    prev_is_visible = (prev_byte > 0x20) & (prev_byte < 0x7F)
    # In UTF-8, non-ASCII whitespace has the lead byte C2 or E1 to E3.
    next_is_visible = (
        (next_byte > 0x20)
        & (next_byte != 0xC2)
        & ((next_byte < 0xE1) | (next_byte > 0xE3))
    )
    is_whitespace_boundary = (byte == 0x20) & (prev_is_visible | next_is_visible) | (
        byte == 0x0A
    ) & prev_is_visible
    prev_is_letter = (prev_byte >= ord("a")) & (prev_byte <= ord("z"))
    return is_whitespace_boundary | prev_is_letter & (
        (byte == ord(".")) | (byte == ord(","))
    )
