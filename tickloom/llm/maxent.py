"""Batched training and scoring routines for a hashed maximum-entropy language model.

The model uses a class-based hierarchical softmax (Goodman, 2001). Each symbol is reached by a short
path of ``FAN_OUT``-way choices, and frequent symbols have shorter paths. At each choice, every
context feature is hashed with the current class to select a weight row (Mikolov et al., 2011).
These rows are added to the class log priors, so a model with zero weights is the unigram model.
"""

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tickloom.llm.arrays import lengths_to_offsets, owners, concat_ranges

FAN_OUT = 16
# Lookback offsets for each feature type: bigram, trigram and two skip-bigrams.
CONTEXT_OFFSETS = ((1,), (1, 2), (2,), (3,))

_BATCH_TOKENS = 2048
_LEARNING_RATE = 0.5
_PRIOR_VISITS = 10
# Caps the update to a row that is used heavily in a batch at this multiple of its mean gradient.
_MAX_STEP_SIZE = 1.0
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LOGIT_RANGE = (-60.0, 20.0)


class ClassTree(NamedTuple):
    """Softmax tree. ``choices`` stores each symbol's path as ``class * FAN_OUT + branch`` values."""

    choices: np.ndarray
    bounds: np.ndarray
    # Log prior probability of each branch within its class, indexed by class and branch.
    priors: np.ndarray

    @classmethod
    def build(cls, masses: np.ndarray, order: np.ndarray) -> "ClassTree":
        """Build a tree of minimum expected depth, grouping the leaves at each depth by ``order``."""
        depths = _huffman_depths(masses)
        bounds = lengths_to_offsets(depths)
        choices = np.zeros(bounds[-1], np.uint32)
        positions = np.zeros(len(masses), np.int64)
        n_classes = n_child_classes = 0
        for depth in range(depths.max(), 0, -1):
            leaves = order[depths[order] == depth]
            is_active = depths >= depth
            positions[leaves] = n_child_classes + np.arange(len(leaves))
            choices[bounds[:-1][is_active] + depth - 1] = (
                n_classes * FAN_OUT + positions[is_active]
            )
            n_child_classes = -(-(n_child_classes + len(leaves)) // FAN_OUT)
            n_classes += n_child_classes
            positions //= FAN_OUT
        branch_mass = np.bincount(choices, masses[owners(bounds)], n_classes * FAN_OUT)
        branch_mass = branch_mass.reshape(n_classes, FAN_OUT)
        with np.errstate(divide="ignore"):
            priors = np.log(branch_mass / branch_mass.sum(axis=1, keepdims=True))
        return cls(choices, bounds, priors.astype(np.float32))


class Weights(NamedTuple):
    """Hashed weight rows for all features, with each row's visit count from training."""

    rows: np.ndarray
    visits: np.ndarray

    @classmethod
    def zeros(cls, bits: int) -> "Weights":
        """Create zero-initialized weights with ``2 ** bits`` rows per feature type."""
        n_rows = len(CONTEXT_OFFSETS) << bits
        return cls(np.zeros((n_rows, FAN_OUT), np.float32), np.zeros(n_rows, np.int64))

    def working_copy(self) -> "Weights":
        """Return a copy with cache-line-aligned rows. NumPy is much slower on unpickled arrays."""
        buffer = np.empty(self.rows.size + FAN_OUT, np.float32)
        offset = -buffer.ctypes.data // buffer.itemsize % FAN_OUT
        rows = buffer[offset : offset + self.rows.size].reshape(self.rows.shape)
        rows[:] = self.rows
        return Weights(rows, self.visits.view(np.int64).copy())


class _Batch(NamedTuple):
    """Forward pass results for the tree paths of a batch of tokens."""

    # Offset of each token's first choice.
    firsts: np.ndarray
    # Weight row index for each feature type and choice.
    feature_rows: np.ndarray
    # Unnormalized probability for each choice and branch; divide by ``totals`` to normalize.
    odds: np.ndarray
    totals: np.ndarray
    # Index of each target branch in the flattened ``odds``.
    taken: np.ndarray


def log_probabilities(
    tree: ClassTree, weights: Weights, symbols: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return the log10 probability of each symbol given the preceding symbols in its text."""
    scores = [np.zeros(0)]
    for batch in _forward(tree, weights, symbols, bounds):
        branch_probs = batch.odds.take(batch.taken) / batch.totals
        scores.append(
            np.add.reduceat(np.log10(branch_probs), batch.firsts, dtype=np.float64)
        )
    return np.concatenate(scores)


def run_gradient_descent(
    tree: ClassTree, weights: Weights, symbols: np.ndarray, bounds: np.ndarray
) -> None:
    """Run mini-batch gradient descent in place, decaying each row's learning rate by visit count."""
    # Viewing pairs of floats as complex numbers halves the cost of the scatter-add.
    lanes = weights.rows.view(np.complex64).T
    for batch in _forward(tree, weights, symbols, bounds):
        batch.odds.ravel()[batch.taken] -= batch.totals
        gradients = np.ascontiguousarray(batch.odds.view(np.complex64).T)
        for rows in batch.feature_rows:
            visits_before = weights.visits.take(rows)
            np.add.at(weights.visits, rows, 1)
            visits_after = weights.visits.take(rows)
            rate = _LEARNING_RATE / np.sqrt(
                visits_after.astype(np.float32) + _PRIOR_VISITS
            )
            rate = np.minimum(
                rate, _MAX_STEP_SIZE / (visits_after - visits_before).astype(np.float32)
            )
            scale = (-rate / batch.totals).astype(np.complex64)
            for lane, lane_gradient in zip(lanes, gradients):
                np.add.at(lane, rows, lane_gradient * scale)


def _forward(
    tree: ClassTree, weights: Weights, symbols: np.ndarray, bounds: np.ndarray
) -> Iterator[_Batch]:
    bits = (len(weights.rows) // len(CONTEXT_OFFSETS)).bit_length() - 1
    contexts = _context_hashes(symbols, bounds)
    depths = np.diff(tree.bounds)
    row_offsets = (np.arange(len(CONTEXT_OFFSETS)) << bits)[:, None]
    for start in range(0, len(symbols), _BATCH_TOKENS):
        batch_slice = slice(start, start + _BATCH_TOKENS)
        path_lengths = depths.take(symbols[batch_slice])
        choices = tree.choices.take(
            concat_ranges(tree.bounds.take(symbols[batch_slice]), path_lengths)
        )
        class_ids = choices // FAN_OUT
        keys = np.repeat(contexts[:, batch_slice], path_lengths, axis=1) + class_ids
        feature_rows = (keys * _HASH_MULTIPLIER >> 32 - bits) + row_offsets
        logits = tree.priors.take(class_ids, axis=0)
        for rows in feature_rows:
            # Prefetch one value from each row so that the cache misses overlap.
            weights.rows.take(rows * FAN_OUT)
            logits += weights.rows.take(rows, axis=0)
        odds = np.exp(logits.clip(*_LOGIT_RANGE, out=logits), out=logits)
        targets = np.arange(0, odds.size, FAN_OUT) + (choices - class_ids * FAN_OUT)
        yield _Batch(
            lengths_to_offsets(path_lengths)[:-1],
            feature_rows,
            odds,
            np.einsum("ij->i", odds),
            targets,
        )


def _context_hashes(symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Hash the context symbols for each feature type and token."""
    positions = np.arange(len(symbols)) - np.repeat(bounds[:-1], np.diff(bounds))
    symbol_codes = symbols.astype(np.uint32) + 1
    hashes = np.zeros((len(CONTEXT_OFFSETS), len(symbols)), np.uint32)
    for feature_hashes, offsets in zip(hashes, CONTEXT_OFFSETS):
        for offset in offsets:
            feature_hashes += np.roll(symbol_codes, offset) * (positions >= offset)
            feature_hashes *= _HASH_MULTIPLIER
            feature_hashes ^= feature_hashes >> 15
    return hashes


def _huffman_depths(masses: np.ndarray) -> np.ndarray:
    heap = sorted(zip(masses.tolist(), range(len(masses))))
    parents = [0] * len(masses)
    # Only the first class may have fewer than FAN_OUT children, so that all later ones are full.
    n_children = min((len(masses) - 2) % (FAN_OUT - 1) + 2, len(masses))
    while len(heap) >= n_children:
        children = [heapq.heappop(heap) for _ in range(n_children)]
        for _, child in children:
            parents[child] = len(parents)
        heapq.heappush(heap, (sum(mass for mass, _ in children), len(parents)))
        parents.append(0)
        n_children = FAN_OUT
    depths = [0] * len(parents)
    for node in reversed(range(len(parents) - 1)):
        depths[node] = depths[parents[node]] + 1
    return np.array(depths[: len(masses)])
