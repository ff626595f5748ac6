"""A byte-level BPE tokenizer compiled into two deterministic transducers that count tokens without materialising them.

The *splitter* implements the pre-tokenization regex and emits pre-token boundaries. The *merger* implements the merge
list, restarts at each boundary, and labels each transition with the number of tokens that the input byte finalises.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from enum import IntEnum
from itertools import product

import numpy as np

# Transition cache limit. Above it, a merger clears its cache and recompiles transitions on demand.
MOST_TRANSITIONS = 400_000

# Character classes that the regex distinguishes. The letters in 's 't 'm 'd 're 've 'll have their own classes. STOP is
# the end of a text or the start of a special token, and INSIDE is a continuation byte of a character or special token.
Kind = IntEnum(
    "Kind", "LETTER STMD RV E L DIGIT OTHER QUOTE SPACE BLANK STOP INSIDE", start=0
)
# Content of the current pre-token so far. SPACES and BLANKS are longer whitespace runs, named by their last character.
State = IntEnum(
    "State",
    "START LETTERS DIGITS OTHERS QUOTE QUOTE_RV QUOTE_L SPACE BLANK SPACES BLANKS",
    start=0,
)
CUT_HERE, CUT_BEFORE_LAST = 1, 2


def prefix_scan(
    items: np.ndarray, compose: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Compute an inclusive prefix scan in about 2n compositions and 2 log n vectorised steps."""
    if len(items) < 2:
        return items
    scanned = items.copy()
    scanned[1::2] = pairs = prefix_scan(compose(items[:-1:2], items[1::2]), compose)
    scanned[2::2] = compose(pairs[: (len(items) - 1) // 2], items[2::2])
    return scanned


def _split_step(state: State, kind: Kind) -> tuple[State, int]:
    r"""Compute one transition for ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.

    Where the regex needs lookahead, the boundary is emitted one character late.
    """
    if kind == Kind.INSIDE:
        return state, 0
    if state in (State.QUOTE_RV, State.QUOTE_L):
        if kind == (Kind.E if state == State.QUOTE_RV else Kind.L):
            return State.START, 0
        next_state, cut_flags = _split_step(State.LETTERS, kind)
        return next_state, cut_flags | CUT_BEFORE_LAST
    if state == State.QUOTE:
        contraction = {
            Kind.STMD: State.START,
            Kind.RV: State.QUOTE_RV,
            Kind.L: State.QUOTE_L,
        }
        return (
            (contraction[kind], 0)
            if kind in contraction
            else _split_step(State.OTHERS, kind)
        )
    if kind == Kind.STOP:
        return State.START, CUT_HERE
    if kind in (Kind.SPACE, Kind.BLANK):
        if state >= State.SPACE:
            return (State.SPACES if kind == Kind.SPACE else State.BLANKS), 0
        return (State.SPACE if kind == Kind.SPACE else State.BLANK), CUT_HERE

    run_state = (
        State.LETTERS
        if kind <= Kind.L
        else State.DIGITS if kind == Kind.DIGIT else State.OTHERS
    )
    deferred_cut = CUT_BEFORE_LAST if state >= State.SPACES else 0
    if state in (run_state, State.SPACE, State.SPACES):
        return run_state, deferred_cut
    return (State.QUOTE if kind == Kind.QUOTE else run_state), CUT_HERE | deferred_cut


class Splitter:
    """Vectorised pre-tokenizer. Each input span maps entry states to exit states. There are few such maps, so each
    has a small integer ID and composition is a table lookup. One prefix scan yields the states for a whole batch.
    """

    def __init__(self) -> None:
        transitions = np.array(
            [[_split_step(state, kind) for state in State] for kind in Kind], np.uint8
        )
        self._cuts = transitions[..., 1].ravel()
        kind_maps = [tuple(row) for row in transitions[..., 0].tolist()]

        def compose(first: tuple[int, ...], second: tuple[int, ...]) -> tuple[int, ...]:
            return tuple(second[state] for state in first)

        # After `memory` characters the map is constant: the exit state no longer depends on the entry state.
        char_maps = set(kind_maps[: Kind.INSIDE])
        maps, frontier, self.memory = set(kind_maps), char_maps, 1
        while any(len(set(state_map)) > 1 for state_map in frontier):
            frontier, self.memory = {
                compose(*pair) for pair in product(frontier, char_maps)
            }, self.memory + 1
            maps |= frontier
        map_ids = {state_map: map_id for map_id, state_map in enumerate(sorted(maps))}
        self._map_of_kind = np.array(
            [map_ids[state_map] for state_map in kind_maps], np.uint16
        )
        self._composed = np.array(
            [map_ids[compose(*pair)] for pair in product(map_ids, map_ids)], np.uint16
        )
        self._exit_from_start = np.array(
            [state_map[State.START] for state_map in map_ids], np.uint8
        )

    def run(self, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the state before each input symbol and a mask of the symbols that start a pre-token."""
        num_maps = len(self._exit_from_start)
        map_ids = prefix_scan(
            self._map_of_kind.take(kinds),
            lambda a, b: self._composed.take(a * num_maps + b),
        )
        states = np.concatenate(
            [np.array([State.START], np.uint8), self._exit_from_start.take(map_ids)]
        )[:-1]
        cut_flags = self._cuts.take(kinds * np.uint8(len(State)) + states)
        is_boundary = (cut_flags & CUT_HERE).view(bool)
        deferred_positions = np.flatnonzero(cut_flags >= CUT_BEFORE_LAST) - 1
        while (is_continuation := kinds[deferred_positions] == Kind.INSIDE).any():
            deferred_positions -= is_continuation
        is_boundary[deferred_positions] = True
        return states, is_boundary


class _MergerState(dict):
    """Maps a byte to the next state and the number of tokens emitted."""

    __slots__ = ("pending", "released_at_end")


class Merger:
    """BPE merge transducer. A state holds the pending bytes whose tokens could still change with more input. There are
    too many reachable states to enumerate, so transitions are compiled on first use, as in a lazy DFA regex engine.
    """

    def __init__(self, merges: Sequence[tuple[bytes, bytes]]) -> None:
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        self._unranked = len(merges)
        self._token_starts = {
            (left + right)[:end]
            for left, right in merges
            for end in range(len(left + right))
        }
        self._reset()

    def count(self, pre_token: bytes) -> int:
        """Count the tokens in ``pre_token``, including those flushed at the end of the input."""
        state, total = self._start, 0
        for byte in pre_token:
            state, emitted = state.get(byte) or self._compile(state, byte)
            total += emitted
        return total + state.released_at_end

    def _reset(self) -> None:
        self._states: dict[bytes, _MergerState] = {}
        self._token_ends, self._compiled = {b"": 0}, 0
        self._start = self._state(b"")

    def _state(self, pending: bytes) -> _MergerState:
        if pending not in self._states:
            self._states[pending] = state = _MergerState()
            state.pending, state.released_at_end = (
                pending,
                self._ends(pending).bit_count(),
            )
        return self._states[pending]

    def _compile(self, state: _MergerState, byte: int) -> tuple[_MergerState, int]:
        """Compile and cache the transition from ``state`` on ``byte``.

        If a token extends past this byte, the prefix before that token is tokenized as it would be in isolation,
        regardless of later input. Token boundaries shared by all such candidate prefixes are therefore final.
        """
        self._compiled += 1
        if self._compiled > MOST_TRANSITIONS:
            self._reset()
        buffer = state.pending + byte.to_bytes()
        final_ends = self._ends(buffer)
        for start in range(len(buffer)):
            if final_ends and buffer[start:] in self._token_starts:
                final_ends &= self._ends(buffer[:start])
        state[byte] = transition = (
            self._state(buffer[final_ends.bit_length() :]),
            final_ends.bit_count(),
        )
        return transition

    def _ends(self, text: bytes) -> int:
        """Tokenize ``text`` in isolation and return a bitmask marking the last byte of each token.

        The pair with the lowest rank is merged first, with ties going to the leftmost.
        """
        ends = self._token_ends.get(text)
        if ends is None:
            get_rank = self._ranks.get
            unranked = self._unranked
            parts = [text[i : i + 1] for i in range(len(text) + 1)]
            ranks = [get_rank(pair, unranked) for pair in zip(parts, parts[1:])]
            while (min_rank := min(ranks)) < unranked:
                i = ranks.index(min_rank)
                parts[i] += parts.pop(i + 1)
                del ranks[i]
                ranks[i] = get_rank((parts[i], parts[i + 1]), unranked)
                if i:
                    ranks[i - 1] = get_rank((parts[i - 1], parts[i]), unranked)
            ends = 0
            for part in parts[-2::-1]:
                ends = (ends << 1 | 1) << len(part) - 1
            self._token_ends[text] = ends
        return ends
