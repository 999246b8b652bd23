"""Word-level suffix array and binary search for a single corpus shard.

Suffixes that share a prefix form a contiguous range of the array, sorted by what follows the
prefix. A binary search in that range can therefore extend the prefix by any string whose range is
known. Match lengths double at each step, so long matches take only a few more steps than short
ones.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickloom.llm.arrays import lengths_to_offsets, chunk_ranges, run_start_mask

_QUERY_BATCH_WORDS = 1 << 16


class CodedTexts(NamedTuple):
    """Dictionary-encoded texts: word codes, their vocabulary and the offsets of each text."""

    codes: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def place_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the zero-based position of each word within its text."""
        return word_indices - self.bounds[self.text_of(word_indices)]

    def excerpts(self, word_indices: np.ndarray) -> "CodedTexts":
        """Extract one text per contiguous run of ``word_indices``, which must be ascending."""
        run_starts = np.flatnonzero(
            run_start_mask(
                word_indices - np.arange(len(word_indices)), self.text_of(word_indices)
            )
        )
        used_codes, codes = np.unique(self.codes[word_indices], return_inverse=True)
        return CodedTexts(
            codes,
            self.vocabulary.take(used_codes),
            np.append(run_starts, len(word_indices)),
        )


class Matches(NamedTuple):
    """The start index, match length in words and suffix array range of each query suffix."""

    query: np.ndarray
    length: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def only(self, indices: np.ndarray) -> "Matches":
        """Return the matches at the given indices."""
        return Matches(*(column[indices] for column in self))

    def improve(self, longer: "Matches") -> None:
        """Overwrite matches in place with longer matches for the same query suffixes."""
        indices = np.searchsorted(self.query, longer.query)
        for column, new_values in zip(self, longer):
            column[indices] = new_values


class SuffixArray:
    """Generalised suffix array. Each text ends in a unique sentinel, so no match spans texts."""

    def __init__(self, texts: CodedTexts) -> None:
        self._vocabulary = texts.vocabulary
        sentinels = len(texts.vocabulary) + np.arange(len(texts.bounds) - 1)
        symbols = np.insert(texts.codes, texts.bounds[1:], sentinels)
        self._order = sort_suffixes(symbols).astype(np.int32)
        self._rank = np.empty_like(self._order)
        self._rank[self._order] = np.arange(len(symbols))
        self._word_ranges = lengths_to_offsets(np.bincount(texts.codes))
        # Map each position to its word index, excluding sentinels.
        self._word = np.cumsum(symbols < len(texts.vocabulary)) - 1

    def starts(self, ranks: np.ndarray) -> np.ndarray:
        """Return the starting word index of the suffix at each rank."""
        return self._word[self._order[ranks]]

    def first_starts(self, matches: Matches) -> np.ndarray:
        """Return each match's earliest word index, using range minima over doubling windows."""
        earliest = np.zeros(len(matches.low), np.int64)
        sizes = matches.high - matches.low
        window_min, width = self._order, 1
        while len(active := np.flatnonzero(sizes >= width)):
            earliest[active] = np.minimum(
                window_min[matches.low[active]],
                window_min[matches.high[active] - width],
            )
            window_min = np.minimum(window_min[:-width], window_min[width:])
            width = 2 * width
        return self._word[earliest]

    def search(
        self, queries: CodedTexts, max_words: int | None = None
    ) -> Iterator[Matches]:
        """Yield each query suffix's longest match, if any, in chunks and capped at ``max_words``."""
        corpus_codes = (
            pc.index_in(queries.vocabulary, self._vocabulary).fill_null(-1).to_numpy()
        )
        for start, stop in chunk_ranges(queries.bounds, _QUERY_BATCH_WORDS):
            offsets = queries.bounds[start : stop + 1]
            suffix_lengths = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
                offsets[0], offsets[-1]
            )
            matches = self._longest(
                corpus_codes[queries.codes[offsets[0] : offsets[-1]]],
                suffix_lengths.clip(0, max_words),
            )
            yield matches._replace(query=matches.query + offsets[0])

    def _longest(self, symbols: np.ndarray, max_lengths: np.ndarray) -> Matches:
        """Find the longest matches by doubling their length, then appending shorter matches."""
        query = np.flatnonzero(symbols >= 0)
        low, high = (self._word_ranges[symbols[query] + side] for side in (0, 1))
        best = Matches(query, np.ones_like(query), low, high)
        levels = []
        while len(best.query):
            levels.append(best)
            best = self._extended(best, best, max_lengths)
        for level in reversed(levels):
            best.improve(self._extended(best, level, max_lengths))
            level.improve(best)
            best = level
        return best

    def _extended(
        self, matches: Matches, extensions: Matches, max_lengths: np.ndarray
    ) -> Matches:
        """Append the extension that follows each match in its query, keeping results that match."""
        match_ends = matches.query + matches.length
        indices = np.minimum(
            np.searchsorted(extensions.query, match_ends), len(extensions.query) - 1
        )
        within_limit = (
            matches.length + extensions.length[indices] <= max_lengths[matches.query]
        )
        extendable = np.flatnonzero(
            (extensions.query[indices] == match_ends) & within_limit
        )
        matches = matches.only(extendable)
        extensions = extensions.only(indices[extendable])
        low = self._first_from(
            extensions.low, matches.length, matches.low, matches.high
        )
        high = np.minimum(matches.high, low + extensions.high - extensions.low)
        high = self._first_from(extensions.high, matches.length, low, high)
        extended = Matches(matches.query, matches.length + extensions.length, low, high)
        return extended.only(np.flatnonzero(low < high))

    def _first_from(
        self, rank: np.ndarray, depth: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Find the lower bound of ``rank`` in each range, skipping ``depth`` words per suffix."""
        lower_bounds = low.copy()
        pending = np.arange(len(low))
        while len(active := np.flatnonzero(low < high)):
            pending = pending[active]
            low = low[active]
            high = high[active]
            middle = (low + high) >> 1
            is_below = self._rank[self._order[middle] + depth[pending]] < rank[pending]
            low = np.where(is_below, middle + 1, low)
            high = np.where(is_below, high, middle)
            lower_bounds[pending] = low
        return lower_bounds


def sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, sorting only the tied suffixes in each pass.

    Every symbol must be less than ``len(symbols)``, and the last symbol must be unique.
    """
    size = len(symbols)
    order = np.arange(size)
    tied = np.arange(size)
    rank = symbols.astype(np.int64)
    offset = 1
    while len(tied):
        suffixes = order[tied]
        keys = rank[suffixes] * size + rank[np.minimum(suffixes + offset, size - 1)]
        key_order = np.argsort(keys)
        order[tied] = suffixes = suffixes[key_order]
        is_run_start = run_start_mask(keys[key_order])
        rank[suffixes] = np.maximum.accumulate(np.where(is_run_start, tied, 0))
        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
        offset *= 2
    return order
