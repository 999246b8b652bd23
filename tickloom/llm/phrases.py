"""Split texts into phrases using content-defined chunking.

In every run of ``spacing`` consecutive positions, the one with the lowest n-gram hash is an
*anchor* (winnowing; Schleimer, Wilkerson and Aiken, 2003). A phrase spans from one anchor to the
next, so identical substrings are split the same way wherever they occur, except near their ends.

Each *window* of ``length`` bytes is assigned to the anchor of its first ``spacing`` positions. All
of an anchor's windows contain its *core*, the ``length - spacing + 1`` bytes starting at the
anchor. Two windows are therefore equal if and only if they have the same core, the same anchor
offset, and the same bytes before and after the core.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tickloom.llm.arrays import owners, concat_ranges, run_start_mask


@dataclass(frozen=True)
class WindowSizes:
    """Winnowing parameters derived from the minimum length of a duplicate substring."""

    length: int

    def __post_init__(self) -> None:
        if self.length < 6:
            raise ValueError("a repeat must be at least 6 bytes long")

    @property
    def spacing(self) -> int:
        """Maximum phrase length. The average phrase is half as long.

        No duplicate is missed as long as a core determines the next two anchors, which requires a
        window of at least ``3 * spacing + gram - 1`` bytes.
        """
        return max(self.length // 4, (self.length - 7) // 3)

    @property
    def gram(self) -> int:
        """Size in bytes of the n-grams hashed to select anchors."""
        return min(8, self.spacing)

    @property
    def core(self) -> int:
        """Number of bytes, starting at an anchor, that are shared by all of its windows."""
        return self.length - self.spacing + 1


class Anchors(NamedTuple):
    """Ordered anchors for a batch of texts. Positions are offsets into the whole buffer."""

    position: np.ndarray
    # Number of complete phrases from the anchor that must split the same way in an equal window.
    reach: np.ndarray
    first_window: np.ndarray
    n_windows: np.ndarray
    bounds: np.ndarray


def find_anchors(data: np.ndarray, bounds: np.ndarray, sizes: WindowSizes) -> Anchors:
    """Find the anchors of each text in a buffer. Texts shorter than one window have none."""
    minimizers = _find_minimizers(data, sizes)
    lookahead = sizes.spacing + sizes.gram - 1
    starts, ends = bounds[:-1], bounds[1:]
    valid_ends = np.where(ends - starts >= sizes.length, ends - lookahead + 1, starts)
    is_new_anchor = run_start_mask(minimizers)
    is_new_anchor[starts[starts < ends]] = True
    is_new_anchor[concat_ranges(valid_ends, ends - valid_ends)] = False

    first_window = np.flatnonzero(is_new_anchor)
    position = minimizers[first_window].astype(np.int64)
    anchor_bounds = np.searchsorted(first_window, bounds)
    text_end = ends[owners(anchor_bounds)]
    windows_end = np.minimum(
        np.append(first_window[1:], len(data)), text_end - sizes.length + 1
    )
    last_stable_anchor = minimizers[
        np.minimum(position + sizes.core, text_end) - lookahead
    ]
    reach = np.searchsorted(position, last_stable_anchor) - np.arange(len(position))
    n_windows = np.maximum(windows_end - first_window, 0)
    return Anchors(position, reach, first_window, n_windows, anchor_bounds)


def _find_minimizers(
    data: np.ndarray, sizes: WindowSizes, chunk_size: int = 1 << 15
) -> np.ndarray:
    """Return the position of the leftmost minimum n-gram hash in each run of ``spacing`` positions."""
    padded = np.concatenate([data, np.zeros(sizes.spacing + 8, np.uint8)])
    ngrams = np.ndarray(len(data) + sizes.spacing, "<u8", padded, strides=(1,))
    # Shift an odd multiplier so that bytes beyond the n-gram overflow and do not affect the hash.
    multiplier = np.uint64((0x9E3779B97F4A7C15 << 64 - 8 * sizes.gram) % 2**64)
    minimizers = np.empty(len(data), np.uint32)
    for start in range(0, len(data), chunk_size):
        end = min(start + chunk_size, len(data))
        min_keys = ngrams[start : end + sizes.spacing - 1] * multiplier
        min_keys &= np.uint64(0xFFFFFFFF00000000)
        min_keys |= np.arange(start, start + len(min_keys), dtype=np.uint64)
        span = 1
        while span < sizes.spacing:
            shift = min(span, sizes.spacing - span)
            min_keys = np.minimum(min_keys[:-shift], min_keys[shift:])
            span += shift
        minimizers[start:end] = min_keys
    return minimizers
