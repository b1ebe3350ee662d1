"""Byte-pair encoding (BPE) as a finite-state transducer from bytes to token ids.

A token sequence is the encoding of its bytes if and only if the same holds for every adjacent pair.
This defines a nondeterministic transducer over candidate token boundaries. Each state of the
determinised transducer represents all active candidates, and a transition emits their common token
prefix. A candidate is pruned as soon as its bytes are not a prefix of any token, so output lags
input by a few tokens. Transitions are computed lazily.
"""

import sys
from array import array
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

from formsift.llm.arrays import mix64, lengths_to_offsets, concat_ranges
from formsift.llm.texts import Texts

_END_SYMBOL = 256
_N_SYMBOLS = 257
_NO_MERGE = sys.maxsize
_CACHE_BITS = 20
# Below this many pieces, a scalar loop is faster than the vectorised path.
_MIN_LANES = 24


class _State(NamedTuple):
    """The bytes not yet emitted and their candidate tokenisations."""

    pending: bytes
    # For each position, the length of the last token if the input ended there.
    last_lengths: tuple[int, ...]
    # Candidate start positions of a token that is still incomplete.
    open_starts: tuple[int, ...]


class Transducer:
    """Encodes pieces of text using BPE ranks. The vocabulary must contain every single byte.

    A transition is packed into one integer: the next state in the high 32 bits and the output index
    in the low 32. Cached transitions are cleared between calls once they exceed `max_transitions`.
    """

    def __init__(self, ranks: Mapping[bytes, int], max_transitions: int = 700_000):
        self._ranks = ranks
        self._beginnings = {
            token[:end] for token in ranks for end in range(1, len(token))
        }
        self._max_transitions = max_transitions
        self._forget()

    def _forget(self) -> None:
        self._states = [_State(b"", (0,), (0,))]
        self._state_numbers = {b"": 0}
        self._transitions: dict[int, int] = {}
        self._neighbours: dict[int, bool] = {}
        self._output_ids = array("i")
        self._output_offsets = array("q", [0, 0])
        self._cached_keys = np.full(1 << _CACHE_BITS, -1)
        self._cached = np.zeros(1 << _CACHE_BITS, np.int64)

    @property
    def longest_lookahead(self) -> int:
        """The maximum number of pending bytes in any state built so far."""
        return max(len(state.pending) for state in self._states)

    def encode(self, pieces: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-piece offsets, processing all pieces in lockstep by byte."""
        if len(self._transitions) > self._max_transitions:
            self._forget()
        symbols = np.insert(
            pieces.data.astype(np.int16), pieces.offsets[1:], _END_SYMBOL
        )
        boundaries = pieces.offsets + np.arange(len(pieces) + 1)
        outputs = np.zeros(len(symbols), np.int32)
        cursors = boundaries[:-1]
        ends = boundaries[1:]
        states = np.zeros(len(pieces), np.int64)
        while len(cursors) >= _MIN_LANES:
            transitions = self._follow_all(states * _N_SYMBOLS + symbols[cursors])
            outputs[cursors] = transitions & 0xFFFFFFFF
            active = cursors + 1 < ends
            cursors = cursors[active] + 1
            ends = ends[active]
            states = transitions[active] >> 32
        for start, end, state in zip(cursors.tolist(), ends.tolist(), states.tolist()):
            for position, symbol in enumerate(symbols[start:end].tolist(), start):
                state, outputs[position] = divmod(
                    self._follow(state * _N_SYMBOLS + symbol), 2**32
                )

        emit_positions = np.flatnonzero(outputs)
        output_offsets = np.array(self._output_offsets)
        starts = output_offsets[outputs[emit_positions]]
        lengths = output_offsets[outputs[emit_positions] + 1] - starts
        ids = np.array(self._output_ids)[concat_ranges(starts, lengths)]
        return (
            ids,
            lengths_to_offsets(lengths)[np.searchsorted(emit_positions, boundaries)],
        )

    def _follow_all(self, keys: np.ndarray) -> np.ndarray:
        slots = (mix64(keys.view(np.uint64)) >> (64 - _CACHE_BITS)).view(np.int64)
        transitions = self._cached[slots]
        misses = np.flatnonzero(self._cached_keys[slots] != keys)
        missing_keys, inverse = np.unique(keys[misses], return_inverse=True)
        transitions[misses] = np.fromiter(
            map(self._follow, missing_keys.tolist()), np.int64
        )[inverse]
        self._cached_keys[slots[misses]] = keys[misses]
        inserted = misses[self._cached_keys[slots[misses]] == keys[misses]]
        self._cached[slots[inserted]] = transitions[inserted]
        return transitions

    def _follow(self, key: int) -> int:
        transition = self._transitions.get(key)
        if transition is None:
            state_id, symbol = divmod(key, _N_SYMBOLS)
            transition = self._transitions[key] = self._determinise(
                self._states[state_id], symbol
            )
        return transition

    def _determinise(self, state: _State, symbol: int) -> int:
        text, lengths, starts = state
        if symbol == _END_SYMBOL:
            return self._output(text, lengths, len(text))
        text += bytes((symbol,))
        for start in starts:
            if self._may_follow(text[start - lengths[start] : start], text[start:]):
                lengths += (len(text) - start,)
                break
        starts = [start for start in starts if text[start:] in self._beginnings] + [
            len(text)
        ]

        boundaries = set(starts)
        while len(boundaries) > 1:
            boundaries.remove(rightmost := max(boundaries))
            boundaries.add(rightmost - lengths[rightmost])
        prefix_end = boundaries.pop()

        pending = text[prefix_end:]
        state_id = self._state_numbers.setdefault(pending, len(self._states))
        if state_id == len(self._states):
            shifted_starts = tuple(start - prefix_end for start in starts)
            self._states.append(
                _State(pending, (0, *lengths[prefix_end + 1 :]), shifted_starts)
            )
        return state_id << 32 | self._output(text, lengths, prefix_end)

    def _output(self, text: bytes, last_lengths: tuple[int, ...], end: int) -> int:
        """Store the token ids of `text[:end]` and return their output index, or 0 if empty."""
        if not end:
            return 0
        ids = []
        while end:
            ids.append(self._ranks[text[end - last_lengths[end] : end]])
            end -= last_lengths[end]
        self._output_ids.extend(reversed(ids))
        self._output_offsets.append(len(self._output_ids))
        return len(self._output_offsets) - 2

    def _may_follow(self, previous: bytes, token: bytes) -> bool:
        """Check that two tokens' bytes encode back to the same pair. `previous` may be empty."""
        if token not in self._ranks:
            return False
        key = self._ranks.get(previous, -1) << 24 | self._ranks[token]
        allowed = self._neighbours.get(key)
        if allowed is None:
            allowed = self._neighbours[key] = (
                self._merged(previous + token)[-1] == token
            )
        return allowed

    def _merged(self, text: bytes) -> list[bytes]:
        get_rank = self._ranks.get
        parts = [text[i : i + 1] for i in range(len(text))]
        pair_ranks = [
            get_rank(text[i : i + 2], _NO_MERGE) for i in range(len(text) - 1)
        ]
        while pair_ranks and (min_rank := min(pair_ranks)) != _NO_MERGE:
            i = pair_ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del pair_ranks[i]
            if i:
                pair_ranks[i - 1] = get_rank(parts[i - 1] + parts[i], _NO_MERGE)
            if i < len(pair_ranks):
                pair_ranks[i] = get_rank(parts[i] + parts[i + 1], _NO_MERGE)
        return parts
