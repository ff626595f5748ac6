"""Recompression (Jez, "Recompression: a simple and powerful technique for word equations", 2016) of word sequences.

Each level compresses every maximal run of one symbol, then partitions the alphabet into left and right symbols and
compresses every left-right pair. A new symbol is a hash of what it replaces, and one bit of the hash selects its side,
so all tasks agree on both without sharing a dictionary.

Identical passages parse identically except near their boundaries. To make that precise, each symbol tracks its
*context*: the words read to form it. Wherever those words recur, they produce the same symbol with the same context.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from landfall.llm.batches import GOLDEN, concat_ranges, mix64

NO_ANCHOR = np.uint64(2**64 - 1)
# Windows parsed per block. An anchor depends only on its window's words, so block boundaries do not affect the result.
BLOCK_WINDOWS = 2**15


class Symbols(NamedTuple):
    """One level of the parse. Symbol i covers words ``bounds[i]`` to ``bounds[i + 1]``; ends are exclusive."""

    names: np.ndarray
    bounds: np.ndarray
    context_starts: np.ndarray
    context_ends: np.ndarray


def compress_runs(symbols: Symbols, word_hashes: np.ndarray) -> Symbols:
    """Replace each maximal run of a repeated symbol with a hash of the symbol and the run length."""
    hashes, bounds, context_starts, context_ends = symbols
    # One adjacent word is usually enough to distinguish a neighbouring symbol. Otherwise its full context is needed.
    first_words = word_hashes[bounds[:-1]]
    last_words = word_hashes[bounds[1:] - 1]
    starts = np.minimum(context_starts, bounds[:-1] - 1)
    ends = np.maximum(context_ends, bounds[1:] + 1)
    ambiguous = np.flatnonzero(last_words[1:] == last_words[:-1])
    starts[ambiguous + 1] = context_starts[ambiguous]
    ambiguous = np.flatnonzero(first_words[1:] == first_words[:-1])
    ends[ambiguous] = context_ends[ambiguous + 1]

    offsets = np.flatnonzero(
        np.concatenate([[True], hashes[1:] != hashes[:-1], [True]])
    )
    hashes = hashes[offsets[:-1]]
    run_lengths = np.diff(offsets).view(np.uint64)
    runs = np.flatnonzero(run_lengths > 1)
    hashes[runs] = mix64(hashes[runs] + run_lengths[runs] * GOLDEN)
    return Symbols(hashes, bounds[offsets], starts[offsets[:-1]], ends[offsets[1:] - 1])


def compress_pairs(symbols: Symbols, level: int) -> Symbols:
    """Replace each adjacent left-right symbol pair with a hash of the pair."""
    hashes, bounds, context_starts, context_ends = symbols
    is_left = (hashes & (1 << level)) != 0
    offsets = np.flatnonzero(
        np.concatenate([[True], ~is_left[:-1] | is_left[1:], [True]])
    )
    group_starts = offsets[:-1]
    merged = hashes[group_starts]
    pairs = np.flatnonzero(np.diff(offsets) == 2)
    merged[pairs] = mix64(merged[pairs] * GOLDEN + hashes[group_starts[pairs] + 1])
    # Even when unpaired, a left symbol depends on the next symbol and a right symbol on the previous one.
    context_indices = group_starts + is_left[group_starts]
    starts = np.concatenate([[-1], context_starts])[context_indices]
    ends = np.concatenate([context_ends, [bounds[-1] + 1]])[context_indices]
    return Symbols(merged, bounds[offsets], starts, ends)


def window_anchors(word_hashes: np.ndarray, window: int) -> np.ndarray:
    """Return each ``window``-word window's anchor, a high-level symbol shared by identical windows, or ``NO_ANCHOR``.

    Candidates cover at least a seventh of the window and have their context inside it. The anchor is the candidate with
    the shortest context, with ties broken by smallest hash, so adjacent windows tend to share an anchor.
    """
    starts = range(0, len(word_hashes) - window + 1, BLOCK_WINDOWS)
    blocks = [
        _block_anchors(word_hashes[start : start + BLOCK_WINDOWS + window - 1], window)
        for start in starts
    ]
    return np.concatenate([np.empty(0, np.uint64), *blocks])


def _block_anchors(word_hashes: np.ndarray, window: int) -> np.ndarray:
    anchors = np.full(len(word_hashes) - window + 1, NO_ANCHOR)
    positions = np.arange(len(word_hashes) + 1)
    symbols = Symbols(word_hashes, positions, positions[:-1], positions[1:])
    width_bits = (window + 1).bit_length()
    # Each level shortens the sequence by about a quarter; beyond this depth, almost no context fits in a window.
    for level in range(max(1, round(np.log(window / 4) / np.log(4 / 3)))):
        symbols = compress_pairs(compress_runs(symbols, word_hashes), level)
        widths = symbols.context_ends - symbols.context_starts
        candidates = np.flatnonzero(
            (np.diff(symbols.bounds) >= window // 7) & (widths <= window)
        )
        ranks = (widths[candidates].view(np.uint64) << (64 - width_bits)) | (
            symbols.names[candidates] >> width_bits
        )
        first_windows = np.maximum(symbols.context_ends[candidates] - window, 0)
        window_counts = np.maximum(
            np.minimum(symbols.context_starts[candidates] + 1, len(anchors))
            - first_windows,
            0,
        )
        np.minimum.at(
            anchors,
            concat_ranges(first_windows, window_counts),
            np.repeat(ranks, window_counts),
        )
    return anchors
