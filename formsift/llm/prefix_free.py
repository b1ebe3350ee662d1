"""Prefix-free parsing, and suffix sorting using the resulting dictionary and parse.

A *trigger* is a byte window whose minimum 4-byte rolling hash is at its first or last position.
This depends only on the window's content, so identical passages are split the same way wherever
they occur. Unlike testing the hash modulo p, it also bounds the gap between triggers. A *phrase*
runs from the start of one trigger to the end of the next. Phrase suffixes longer than a trigger
form a prefix-free set, so corpus suffixes can be sorted by their phrase suffixes in the dictionary,
with ties broken by the parse suffixes that follow.
"""

from dataclasses import dataclass

import numpy as np

from formsift.llm.arrays import distinct, mix64
from formsift.llm.texts import Texts

_NGRAM_SIZE = 4


@dataclass(frozen=True)
class Parser:
    """Prefix-free parser whose triggers are at most `gap` bytes apart."""

    gap: int

    @classmethod
    def for_matches_of(cls, length: int) -> "Parser":
        """Return the parser with the largest gap that keeps phrases within `length` bytes."""
        if length < _NGRAM_SIZE + 2:
            raise ValueError(f"Matches must have {_NGRAM_SIZE + 2} bytes at least")
        return cls((length - _NGRAM_SIZE) // 2)

    @property
    def width(self) -> int:
        """Trigger length in bytes."""
        return self.gap + _NGRAM_SIZE

    def triggers(self, texts: Texts) -> np.ndarray:
        """Return the start offsets of triggers that don't cross a text boundary."""
        if len(texts.data) < self.width:
            return np.zeros(0, np.int64)
        hashes = texts.integers(_NGRAM_SIZE)[:-_NGRAM_SIZE] * np.uint32(0x9E3779B1)
        minima, window_size = hashes, 1
        while window_size <= self.gap:
            step = min(window_size, self.gap + 1 - window_size)
            minima = np.minimum(minima[:-step], minima[step:])
            window_size = window_size + step
        starts = np.flatnonzero(
            (minima == hashes[: -self.gap]) | (minima == hashes[self.gap :])
        )
        return starts[starts + self.width <= texts.offsets[texts.holders(starts) + 1]]

    def trigger_hashes(self, texts: Texts, triggers: np.ndarray) -> np.ndarray:
        """Return an unsigned 64-bit hash of each trigger's content."""
        step = 8 if self.width >= 8 else _NGRAM_SIZE
        integers = texts.integers(step)
        hashes = np.zeros(len(triggers), np.uint64)
        for offset in [*range(0, self.width - step, step), self.width - step]:
            hashes = mix64(hashes + integers[triggers + offset])
        return hashes

    def suffix_order(self, texts: Texts, positions: np.ndarray) -> np.ndarray:
        """Return indices that sort the suffixes at `positions`, each ending at its text's end."""
        starts = distinct(
            np.r_[self.triggers(texts), texts.offsets[:-1][texts.lengths > 0]]
        )
        text_ends = texts.offsets[texts.holders(starts) + 1]
        next_starts = np.r_[starts[1:], len(texts.data)]
        is_last = next_starts == text_ends
        ends = np.where(is_last, text_ends, next_starts + self.width)

        parse = self._ranks(texts, starts, ends)
        # Append an end-of-text sentinel to the parse. It sorts before every phrase.
        sentinel = len(starts)
        successors = np.r_[
            np.where(is_last, sentinel, np.arange(1, sentinel + 1)), sentinel
        ]
        parse_ranks = _suffix_ranks(np.r_[parse + 1, 0], successors)

        phrase_indices = np.searchsorted(starts, positions, side="right") - 1
        dictionary_offsets = (
            parse[phrase_indices] * (self.gap + self.width)
            + positions
            - starts[phrase_indices]
        )
        _, first_indices, inverse = np.unique(
            dictionary_offsets, return_index=True, return_inverse=True
        )
        dictionary_ranks = self._ranks(
            texts, positions[first_indices], ends[phrase_indices[first_indices]]
        )
        tie_breakers = parse_ranks[successors[phrase_indices]]
        return np.argsort(dictionary_ranks[inverse] * len(parse_ranks) + tie_breakers)

    def _ranks(self, texts: Texts, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the dense lexicographic rank of each phrase or phrase suffix."""
        max_length = self.gap + self.width
        # Byte 255 never occurs in UTF-8, so adding one safely reserves zero for padding.
        rows = texts.windows(starts, max_length) + 1
        rows *= (
            np.arange(max_length, dtype=np.int32)
            < (ends - starts).astype(np.int32)[:, None]
        )
        return np.unique(rows.view(f"S{max_length}").ravel(), return_inverse=True)[1]


def _suffix_ranks(symbols: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Compute the inverse suffix array of linked symbol sequences by prefix doubling."""
    ranks = symbols
    while (successors != len(symbols) - 1).any():
        _, ranks = np.unique(
            ranks * len(symbols) + ranks[successors], return_inverse=True
        )
        successors = successors[successors]
    return ranks
