"""Units for measuring duplicate spans: bytes or words.

The duplicate search operates only on byte strings. To measure in words, it runs on an encoding of
the text in which every word has a fixed width, and matches are mapped back to the original text.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickloom.llm.arrays import (
    as_buffer,
    to_binary_array,
    lengths_to_offsets,
    hash_spans,
)
from tickloom.llm.texts import WHITE_SPACE, split_words

_HASH_BYTES = 8
# Longer non-whitespace runs are not words, but data or text in a script without spaces.
_MAX_WORD_BYTES = 32
_NON_WHITESPACE_MASK = bytes(byte not in WHITE_SPACE for byte in range(256))


class TextUnit(NamedTuple):
    """A text encoding in which each unit takes ``width`` bytes."""

    width: int
    # Encodes texts and returns the byte buffer and offsets.
    spell: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    # Maps span starts and stops in the encoded text back to the original text.
    locate: Callable[[bytes, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def _encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts)
    codes, vocabulary = words.encoded()
    data, offsets = as_buffer(vocabulary)
    hashes = hash_spans(data, offsets[:-1], offsets[1:])
    hashed_words = to_binary_array(hashes, np.arange(len(offsets)) * _HASH_BYTES)
    data, offsets = as_buffer(
        pc.if_else(np.diff(offsets) > _MAX_WORD_BYTES, vocabulary, hashed_words).take(
            codes
        )
    )
    return data, offsets[words.bounds]


def _locate_words(
    text: bytes, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    in_run = np.frombuffer((b" " + text + b" ").translate(_NON_WHITESPACE_MASK), bool)
    run_starts, run_stops = np.flatnonzero(in_run[1:] != in_run[:-1]).reshape(-1, 2).T
    is_word = run_stops - run_starts <= _MAX_WORD_BYTES
    offsets = lengths_to_offsets(np.where(is_word, _HASH_BYTES, run_stops - run_starts))
    first = np.searchsorted(offsets, starts, "right") - 1
    last = np.searchsorted(offsets, stops) - 1
    # Exclude partially matched word hashes, since those matches are coincidental.
    first += is_word[first] & (starts > offsets[first])
    last -= is_word[last] & (stops < offsets[last + 1])
    return (
        run_starts[first] + np.maximum(starts - offsets[first], 0),
        run_stops[last] - np.maximum(offsets[last + 1] - stops, 0),
    )


BYTES = TextUnit(1, as_buffer, lambda _, starts, stops: (starts, stops))
WORDS = TextUnit(_HASH_BYTES, _encode_words, _locate_words)
