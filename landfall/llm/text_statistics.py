"""Document-level statistics that distinguish prose from menus, spam and noise in any whitespace-delimited language."""

from __future__ import annotations

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from landfall.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    sliced_udf,
)
from landfall.llm.frames import valid_text
from landfall.llm.words import PhraseHasher, Words

# Byte groups measured as a fraction of each text. Non-ASCII bytes count as letters, which are not measured.
_BYTE_GROUPS = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "line_breaks": "\n",
    "stops_and_commas": ".,",
    "exclamations": "!?",
    "other_punctuation": ":;'\"()-",
    "separators": "|/\\_=~\t",
    "markup": "<>[]{}`",
    "symbols": "#$%&*+@^",
}
STATISTICS = (
    *_BYTE_GROUPS,
    "words_without_letters",
    "doubled_words",
    "repeated_phrases",
    "words_in_repeated_lines",
    "log_words",
    "log_word_bytes",
)
_GROUP_OF_BYTE = np.zeros(256, np.uint8)
for _group, _characters in enumerate(_BYTE_GROUPS.values(), 1):
    _GROUP_OF_BYTE[list(_characters.encode())] = _group
_PHRASE_WORDS = 4


def text_statistics() -> Column:
    """Return the ``STATISTICS`` of ``text`` as an array. Fractions are square-rooted; text with no words gets zeros."""
    return sliced_udf(lambda: _compute_statistics, "array<double>", valid_text())


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words, n_texts = Words.of(texts), len(texts)
    n_bytes = np.diff(words.text_bytes)
    n_words = np.diff(words.text_words)
    word_to_text = parent_indices(words.text_words)
    group_ids = _GROUP_OF_BYTE.take(words.data)
    positions = np.flatnonzero(group_ids)
    bins = (
        parent_indices(np.searchsorted(positions, words.text_bytes)) * len(_BYTE_GROUPS)
        + group_ids[positions]
        - 1
    )
    byte_counts = np.bincount(bins, minlength=n_texts * len(_BYTE_GROUPS)).reshape(
        n_texts, -1
    )

    word_hashes = words.names()
    hasher = PhraseHasher(word_hashes)
    repeats_previous = (word_hashes[1:] == word_hashes[:-1]) & (
        word_to_text[1:] == word_to_text[:-1]
    )
    has_non_alpha_ends = (group_ids[words.starts] > 1) & (group_ids[words.ends - 1] > 1)
    n_phrases = np.maximum(n_words - _PHRASE_WORDS + 1, 0)
    phrase_hashes = hasher.names(
        concat_ranges(words.text_words[:-1], n_phrases), _PHRASE_WORDS
    )
    n_repeated_phrases = [
        np.count_nonzero(np.diff(np.sort(phrase_hashes[start:end])) == 0)
        for start, end in pairwise(lengths_to_offsets(n_phrases))
    ]

    line_bounds = np.union1d(
        np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n"))),
        words.text_words,
    )
    line_lengths = np.diff(line_bounds)
    line_to_text = word_to_text[line_bounds[:-1]]
    _, unique_lines = np.unique(
        hasher.names(line_bounds[:-1], line_lengths) + line_to_text.view(np.uint64),
        return_index=True,
    )
    word_counts = np.column_stack(
        [
            np.bincount(word_to_text[has_non_alpha_ends], minlength=n_texts),
            np.bincount(word_to_text[1:][repeats_previous], minlength=n_texts),
            n_repeated_phrases,
            n_words
            - np.bincount(
                line_to_text[unique_lines], line_lengths[unique_lines], n_texts
            ),
        ]
    )
    fractions = np.hstack(
        [
            byte_counts / np.maximum(n_bytes, 1)[:, None],
            word_counts / np.maximum(n_words, 1)[:, None],
        ]
    )
    mean_word_bytes = np.bincount(
        word_to_text, words.ends - words.starts, n_texts
    ) / np.maximum(n_words, 1)
    stats = (
        np.column_stack(
            [np.sqrt(fractions), np.log1p(n_words), np.log1p(mean_word_bytes)]
        )
        * (n_words > 0)[:, None]
    )
    return to_list_array(stats.ravel(), np.arange(n_texts + 1) * len(STATISTICS))
