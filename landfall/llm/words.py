"""Whitespace tokenization and 64-bit content hashes for words and phrases."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.llm.batches import GOLDEN, lengths_to_offsets, to_byte_buffer, mix64

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Count whitespace-separated words, returning 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN)).cast("long")


def normalise_whitespace(text: Column) -> Column:
    """Collapse whitespace runs to a single space and trim. Null becomes an empty string."""
    return F.trim(
        F.regexp_replace(F.coalesce(text, F.lit("")), r"\s(?:\s+|(?<! ))", " ")
    )


class Words(NamedTuple):
    """The words in a batch of texts, stored as byte ranges of ``data``."""

    data: np.ndarray
    text_bytes: np.ndarray
    text_words: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        data, offsets = to_byte_buffer(texts)
        in_word = (data != 32) & (data - 9 > 4)
        mid_word = np.zeros(len(data) + 1, bool)
        mid_word[1:-1] = in_word[1:] & in_word[:-1]
        mid_word[offsets] = False
        starts = np.flatnonzero(in_word & ~mid_word[:-1])
        ends = np.flatnonzero(in_word & ~mid_word[1:]) + 1
        return cls(data, offsets, np.searchsorted(starts, offsets), starts, ends)

    def names(self) -> np.ndarray:
        return hash_byte_ranges(self.data, self.starts, self.ends)


def hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash each byte range by summing the hashes of its 8-byte blocks, each salted with its distance from the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    block_counts = (ends - starts + 7) >> 3
    offsets = lengths_to_offsets(block_counts)
    block_starts = np.arange(0, 8 * offsets[-1], 8) + np.repeat(
        starts - 8 * offsets[:-1], block_counts
    )
    remaining_bytes = (np.repeat(ends, block_counts) - block_starts).view(np.uint64)
    blocks = windows[block_starts] << (64 - 8 * np.minimum(remaining_bytes, 8))
    prefix_sums = np.zeros(len(blocks) + 1, np.uint64)
    np.cumsum(mix64(blocks + remaining_bytes * GOLDEN), out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


class PhraseHasher:
    """Hashes any span of a sequence of word hashes in constant time, using a polynomial rolling hash."""

    def __init__(self, word_hashes: np.ndarray) -> None:
        self._sums = np.zeros(len(word_hashes) + 1, np.uint64)
        np.cumsum(
            word_hashes * np.cumprod(np.full(len(word_hashes), GOLDEN, np.uint64)),
            out=self._sums[1:],
        )
        self._to_origin = np.cumprod(
            np.full(len(word_hashes), pow(GOLDEN, -1, 2**64), np.uint64)
        )

    def names(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return mix64(
            (self._sums[starts + lengths] - self._sums[starts])
            * self._to_origin[starts]
        )
