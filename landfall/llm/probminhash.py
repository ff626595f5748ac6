"""Weighted shingles, their probability Jaccard similarity, and ProbMinHash signatures that estimate it.

See Moulton and Jiang, "Maximally consistent sampling and the Jaccard index of probability distributions" (2018), and
Ertl, "ProbMinHash" (2020). When no shingle repeats within a text, the similarity reduces to the standard Jaccard index.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from landfall.llm.batches import (
    GOLDEN,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    mix64,
)
from landfall.llm.words import PhraseHasher, Words

# When few shingles remain active, each samples several Poisson arrivals per iteration, up to this total.
_ARRIVALS_PER_STEP = 2**13
# Shingles per matrix product when many texts are compared at once.
_PRODUCT_COLUMNS = 1024


class ShingleBags(NamedTuple):
    """Distinct shingle hashes (``names``) and their weights for a batch of texts, sorted by hash within each text."""

    names: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> ShingleBags:
        """Extract word shingles, weighted by 1 + ln(count) so that a repeated phrase cannot dominate a text.

        A text shorter than ``shingle_size`` yields one shingle of all its words; a text with no words yields none.
        """
        words = Words.of(texts)
        word_counts = np.diff(words.text_words)
        shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
        sizes = np.repeat(np.minimum(word_counts, shingle_size), shingle_counts)
        hashes = PhraseHasher(words.names()).names(
            concat_ranges(words.text_words[:-1], shingle_counts), sizes
        )
        offsets = lengths_to_offsets(shingle_counts)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_boundary = np.ones(len(hashes) + 1, bool)
        is_boundary[1:-1] = hashes[1:] != hashes[:-1]
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        return cls(
            hashes[bounds[:-1]],
            1 + np.log(np.diff(bounds)),
            np.searchsorted(bounds, offsets),
        )

    def bag(self, text: int) -> tuple[np.ndarray, np.ndarray]:
        text_slice = slice(self.offsets[text], self.offsets[text + 1])
        return self.names[text_slice], self.weights[text_slice]


def compute_signatures(bags: ShingleBags, n_registers: int, seed: int) -> np.ndarray:
    """Return one signature per text. Two signatures match in a register with probability equal to the text similarity.

    Each shingle generates arrivals from a Poisson process whose rate is its weight. Each arrival goes to a random
    register, which keeps the shingle that arrives first. A shingle is pruned once its arrival time exceeds those of all
    its text's registers, so n shingles and m registers need about n + m ln m arrivals instead of n * m.
    """
    n_texts = len(bags.offsets) - 1
    min_times = np.full(n_texts * n_registers, np.inf)
    signatures = np.zeros(n_texts * n_registers, np.uint64)
    hashes = bags.names
    weights = bags.weights
    rows = parent_indices(bags.offsets)
    elapsed = np.zeros(len(hashes))
    counter = (seed % 2**31) << 32
    while len(hashes):
        n_draws = max(1, min(_ARRIVALS_PER_STEP // len(hashes), n_registers))
        bits = mix64(
            np.arange(counter + 1, counter + n_draws + 1, dtype=np.uint64)[:, None]
            * GOLDEN
            + hashes
        )
        unit_times = -np.log(((bits >> 24).view(np.int64) + 0.5) * 2.0**-40)
        for draw_times in unit_times:
            draw_times += elapsed
            elapsed = draw_times
        times = unit_times / weights
        slots = (
            rows * n_registers + ((bits.view(np.int64) & 0xFFFFFF) * n_registers >> 24)
        ).ravel()
        np.minimum.at(min_times, slots, times.ravel())
        min_indices = np.flatnonzero(min_times[slots] == times.ravel())
        signatures[slots[min_indices]] = hashes[min_indices % len(hashes)]

        active = np.flatnonzero(
            times[-1] < min_times.reshape(n_texts, n_registers).max(axis=1)[rows]
        )
        hashes = hashes[active]
        weights = weights[active]
        rows = rows[active]
        elapsed = elapsed[active]
        counter += n_draws
    return signatures.reshape(n_texts, n_registers)


def similarity(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> float:
    """Return the exact probability Jaccard similarity: the sum over shared i of 1 / sum_j max(x_j / x_i, y_j / y_i)."""
    (left_hashes, left_weights), (right_hashes, right_weights) = left, right
    _, left_indices, right_indices = np.intersect1d(
        left_hashes, right_hashes, assume_unique=True, return_indices=True
    )
    # After sorting by x / y, the maximum is the y term for j <= i and the x term for j > i.
    order = np.argsort(left_weights[left_indices] / right_weights[right_indices])
    x = left_weights[left_indices[order]]
    y = right_weights[right_indices[order]]
    x_suffix_sum = left_weights.sum() - np.cumsum(x)
    y_prefix_sum = right_weights.sum() - y.sum() + np.cumsum(y)
    return float(np.sum(1 / (x_suffix_sum / x + y_prefix_sum / y)))


def similarity_upper_bounds(left: ShingleBags, right: ShingleBags) -> np.ndarray:
    """Compute an upper bound on the similarity of every (left, right) pair of texts using matrix products.

    If shared shingles account for fractions a and b of the two texts' total weights, the similarity is at most
    ab / (a + b - ab), with equality when the shared weights are proportional.
    """
    shared_hashes = np.intersect1d(left.names, right.names)
    a, b = np.zeros((2, len(left.offsets) - 1, len(right.offsets) - 1))
    for start in range(0, len(shared_hashes), _PRODUCT_COLUMNS):
        x, y = (
            _weight_matrix(bags, shared_hashes[start : start + _PRODUCT_COLUMNS])
            for bags in (left, right)
        )
        a += x @ np.sign(y).T
        b += np.sign(x) @ y.T
    a /= _total_weights(left)[:, None]
    b /= _total_weights(right)
    return a * b / np.maximum(a + b - a * b, np.finfo(float).tiny)


def _weight_matrix(bags: ShingleBags, names: np.ndarray) -> np.ndarray:
    in_range = np.flatnonzero((bags.names >= names[0]) & (bags.names <= names[-1]))
    columns = np.searchsorted(names, bags.names[in_range])
    match = names[columns] == bags.names[in_range]
    matrix = np.zeros((len(bags.offsets) - 1, len(names)))
    matrix[
        np.searchsorted(bags.offsets, in_range[match], "right") - 1, columns[match]
    ] = bags.weights[in_range[match]]
    return matrix


def _total_weights(bags: ShingleBags) -> np.ndarray:
    return np.maximum(
        np.bincount(parent_indices(bags.offsets), bags.weights, len(bags.offsets) - 1),
        1,
    )
