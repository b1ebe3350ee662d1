"""Set similarity join within a cell, using prefix filtering under three global orderings."""

import bisect
import functools
import operator
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np


class CellMember(NamedTuple):
    """A shingle set in a cell, with its `shingles` sorted.

    In rarest-first order, the set starts with `n_unique` shingles found in no other document,
    followed by `prefix`.
    """

    size: int
    node: int
    oddness: int
    n_unique: int
    prefix: np.ndarray
    shingles: np.ndarray


@dataclass(frozen=True)
class JaccardThreshold:
    """A minimum Jaccard similarity and the filter bounds derived from it."""

    value: Fraction

    def least_overlap(self, size: int) -> int:
        """Return the minimum overlap between a set of this size and any similar set."""
        return -(-size * self.value.numerator // self.value.denominator)

    def prefix_length(self, size: int) -> int:
        """Return the prefix length that guarantees a shared element with any similar set."""
        return size - self.least_overlap(size) + 1

    def reach(self, size, position):
        """Return the maximum size of a similar set whose first shared shingle is at `position`."""
        numerator, denominator = self.value.as_integer_ratio()
        return (size - position) * (numerator + denominator) / numerator - size

    def holds(self, left: CellMember, right: CellMember) -> bool:
        """Return whether the Jaccard similarity of two sets meets the threshold."""
        nearest = left.shingles.take(
            left.shingles.searchsorted(right.shingles), mode="clip"
        )
        overlap = int(np.count_nonzero(nearest == right.shingles))
        return overlap >= self.least_overlap(left.size + right.size - overlap)


class _PrefixIndexes:
    """One inverted index per ordering: rarest first, ascending hash and descending hash.

    Members are sorted by size. Subsets of members are represented as integer bitmasks.
    """

    def __init__(self, members: list[CellMember], threshold: JaccardThreshold):
        self._members = members
        self._threshold = threshold
        self._sizes = [member.size for member in members]
        self._by_rarity = {}
        self._ascending = {}
        self._descending = {}

    def add(self, idx: int, owned_shingles: set[int] | None = None) -> int:
        """Index a member and return a bitmask of previously indexed members that pass all filters.

        If given, `owned_shingles` must also contain the rarest shingle the two prefixes share.
        """
        size, _, _, n_unique, prefix, shingles = self._members[idx]
        prefix_length = self._threshold.prefix_length(size)
        member_bit = 1 << idx
        max_sizes = self._threshold.reach(size, np.arange(n_unique, prefix_length))
        candidates = seen = 0
        for shingle, max_size in zip(prefix.tolist(), max_sizes.tolist()):
            postings = self._by_rarity.get(shingle, 0)
            self._by_rarity[shingle] = postings | member_bit
            if (unseen := postings & ~seen) and (
                owned_shingles is None or shingle in owned_shingles
            ):
                candidates |= unseen & (
                    (1 << bisect.bisect_right(self._sizes, max_size)) - 1
                )
            seen |= postings
        candidates &= -1 << bisect.bisect_left(
            self._sizes, self._threshold.least_overlap(size)
        )
        candidates &= _probe_and_insert(
            self._ascending, shingles[:prefix_length], member_bit
        )
        return candidates & _probe_and_insert(
            self._descending, shingles[-prefix_length:], member_bit
        )


def find_spanning_edges(
    members: list[CellMember], threshold: JaccardThreshold
) -> Iterator[tuple[int, int]]:
    """Yield the edges of a spanning forest of the similarity graph.

    `members` must be sorted by size. Candidates already in the same connected component skip
    verification. The member with the lowest `oddness` is indexed first and checked first, since
    most near-duplicates match it.
    """
    prefix_indexes = _PrefixIndexes(members, threshold)
    order = sorted(range(len(members)), key=lambda idx: members[idx].oddness)
    parents = list(range(len(members)))
    components = {}
    for idx in order:
        candidates, components[idx] = prefix_indexes.add(idx), 1 << idx
        while candidates:
            other_idx = (
                order[0] if candidates >> order[0] & 1 else candidates.bit_length() - 1
            )
            candidates ^= 1 << other_idx
            if threshold.holds(members[idx], members[other_idx]):
                yield idx, other_idx
                while parents[other_idx] != other_idx:
                    parents[other_idx], other_idx = idx, parents[other_idx]
                parents[other_idx] = idx
                components[idx] |= components.pop(other_idx)
                candidates &= ~components[idx]


def find_owned_edges(
    members: list[CellMember], owned_shingles: set[int], threshold: JaccardThreshold
) -> Iterator[tuple[int, int]]:
    """Yield every similar pair whose rarest shared shingle is in `owned_shingles`."""
    prefix_indexes = _PrefixIndexes(members, threshold)
    for idx, member in enumerate(members):
        candidates = prefix_indexes.add(idx, owned_shingles)
        while candidates:
            other_idx = candidates.bit_length() - 1
            candidates ^= 1 << other_idx
            if threshold.holds(member, members[other_idx]):
                yield idx, other_idx


def _probe_and_insert(
    index: dict[int, int], prefix: np.ndarray, member_bit: int
) -> int:
    shingles = prefix.tolist()
    postings = [index.get(shingle, 0) for shingle in shingles]
    index.update(zip(shingles, [mask | member_bit for mask in postings]))
    return functools.reduce(operator.or_, postings)
