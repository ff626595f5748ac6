"""SentencePiece text normalisation that tracks the source offset of every output byte."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from landfall.llm.batches import lengths_to_offsets, concat_ranges

SPACE = ord(" ")
# Represents a space within pieces. If it occurs in the input text, it is encoded as a space.
SPACE_MARK = "▁"


class AlignedTexts(NamedTuple):
    """Concatenated texts, with the source offset of each byte in ``origins`` and of each text's end in ``ends``."""

    data: np.ndarray
    offsets: np.ndarray
    origins: np.ndarray
    ends: np.ndarray

    def without(self, indices: np.ndarray) -> AlignedTexts:
        """Return the texts with the bytes at ``indices`` removed. The indices must be sorted."""
        if len(indices) == 0:
            return self
        offsets = self.offsets - np.searchsorted(indices, self.offsets)
        return AlignedTexts(
            np.delete(self.data, indices),
            offsets,
            np.delete(self.origins, indices),
            self.ends,
        )


class CharacterMap:
    """A model's precompiled normalisation rules.

    The format is a four-byte trie size, a double-array trie of 32-bit units over the rules' UTF-8 keys, and the
    null-terminated replacements. A unit stores its label in bits 0 to 7, an end-of-key flag in bit 8, and the offset
    to its children in bits 10 to 31, scaled by 256 if bit 9 is set. Units with bit 31 set hold a value.
    """

    def __init__(self, charsmap: bytes) -> None:
        trie_size = int.from_bytes(charsmap[:4], "little")
        self._units = np.frombuffer(charsmap, "<u4", trie_size // 4, 4).astype(np.int64)
        self._jumps = (self._units >> 10) << ((self._units & 0x200) >> 6)
        self._replacements = np.frombuffer(charsmap, np.uint8, offset=4 + trie_size)
        self._stops = np.flatnonzero(self._replacements == 0)

    def rewrite(self, texts: AlignedTexts) -> tuple[AlignedTexts, np.ndarray]:
        """Apply the rules by leftmost-longest match, aligning each replacement to the first byte of its match.

        Also returns the offsets of the matches whose replacement is empty.
        """
        starts, ends, values = self._matches(texts.data, texts.offsets)
        read_offsets = np.arange(len(texts.data))
        lengths = np.ones(len(texts.data), np.int64)
        lengths[concat_ranges(starts, ends - starts)] = 0
        lengths[starts] = self._stops[np.searchsorted(self._stops, values)] - values
        read_offsets[starts] = len(texts.data) + values
        data = np.concatenate([texts.data, self._replacements])[
            concat_ranges(read_offsets, lengths)
        ]
        rewritten = AlignedTexts(
            data,
            lengths_to_offsets(lengths)[texts.offsets],
            np.repeat(texts.origins, lengths),
            texts.ends,
        )
        return rewritten, starts[lengths[starts] == 0]

    def _matches(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Traverse the trie from all byte offsets at once, then drop matches that start inside an earlier match."""
        match_ends, values = np.zeros((2, len(data)), np.int64)
        starts = np.arange(len(data))
        text_ends = np.repeat(offsets[1:], np.diff(offsets))
        nodes = np.full(len(data), self._jumps[0])
        depth = 0
        while len(starts):
            labels = data[starts + depth]
            nodes ^= labels
            has_transition = (self._units[nodes] & 0x800000FF == labels) & (labels != 0)
            starts = starts[has_transition]
            nodes = nodes[has_transition]
            depth = depth + 1
            has_rule = self._units[nodes] & 0x100 != 0
            nodes ^= self._jumps[nodes]
            match_ends[starts[has_rule]] = starts[has_rule] + depth
            values[starts[has_rule]] = self._units[nodes[has_rule]] & 0x7FFFFFFF
            in_bounds = starts + depth < text_ends[starts]
            starts = starts[in_bounds]
            nodes = nodes[in_bounds]

        starts = np.flatnonzero(match_ends)
        ends = match_ends[starts]
        keep_mask = np.ones(len(starts), bool)
        for match in np.flatnonzero(ends[:-1] > starts[1:]):
            if keep_mask[match]:
                keep_mask[match + 1 : np.searchsorted(starts, ends[match])] = False
        return starts[keep_mask], ends[keep_mask], values[starts[keep_mask]]


@dataclass(frozen=True)
class Normaliser:
    rules: CharacterMap | None
    adds_leading_space: bool
    trims_spaces: bool

    def normalise(self, data: np.ndarray, offsets: np.ndarray) -> AlignedTexts:
        """Normalise valid UTF-8 texts as the model does, but emit plain spaces instead of ``SPACE_MARK``."""
        character_starts = np.maximum.accumulate(
            np.arange(len(data), dtype=np.int32) * (data & 0xC0 != 0x80)
        )
        texts = AlignedTexts(data, offsets, character_starts, offsets[1:])
        texts, deleted = (
            self.rules.rewrite(texts) if self.rules else (texts, offsets[:0])
        )
        if self.trims_spaces:
            texts = _strip_trailing_spaces(
                _replace_space_marks(_remove_leading_and_repeated_spaces(texts))
            )
        else:
            texts = _replace_space_marks(texts)
        if not self.adds_leading_space:
            return texts
        non_empty = np.diff(texts.offsets if self.trims_spaces else offsets) > 0
        starts = texts.offsets[:-1][non_empty]
        source_starts = offsets[:-1][non_empty]
        if self.trims_spaces:
            # A text starts at the first character after its leading whitespace, even if a rule deletes that character.
            source_starts = np.minimum(
                texts.origins[starts],
                np.append(deleted, len(data))[np.searchsorted(deleted, source_starts)],
            )
        origins = np.insert(texts.origins, starts, source_starts)
        return AlignedTexts(
            np.insert(texts.data, starts, SPACE),
            texts.offsets + lengths_to_offsets(non_empty),
            origins,
            texts.ends,
        )


def _replace_space_marks(texts: AlignedTexts) -> AlignedTexts:
    first_byte, second_byte, third_byte = SPACE_MARK.encode()
    starts = np.flatnonzero(texts.data == first_byte)
    starts = starts[
        (texts.data[starts + 1] == second_byte) & (texts.data[starts + 2] == third_byte)
    ]
    data = texts.data.copy()
    data[starts] = SPACE
    return texts._replace(data=data).without(
        concat_ranges(starts + 1, np.full(len(starts), 2))
    )


def _remove_leading_and_repeated_spaces(texts: AlignedTexts) -> AlignedTexts:
    after_space = np.concatenate([[True], texts.data == SPACE])
    after_space[texts.offsets] = True
    return texts.without(np.flatnonzero((texts.data == SPACE) & after_space[:-1]))


def _strip_trailing_spaces(texts: AlignedTexts) -> AlignedTexts:
    non_space_ends = np.maximum.accumulate(
        np.arange(len(texts.data) + 1) * np.concatenate([[True], texts.data != SPACE])
    )
    trim_starts = np.maximum(non_space_ends[texts.offsets[1:]], texts.offsets[:-1])
    counts = texts.offsets[1:] - trim_starts
    ends = texts.ends.copy()
    ends[counts > 0] = texts.origins[trim_starts[counts > 0]]
    return texts._replace(ends=ends).without(concat_ranges(trim_starts, counts))
