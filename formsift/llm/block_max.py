"""Exact top-k search over sparse non-negative vectors using a block-max inverted index."""

from collections.abc import Sequence

import numpy as np

from formsift.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
)

# Term ids in ascending order, and their weights.
SparseVector = tuple[np.ndarray, np.ndarray]

# Upper bounds and scores are summed in different orders, so allow for rounding error.
_SCORE_TOLERANCE = 1e-9


class BlockMaxIndex:
    """Inverted index that stores each term's maximum weight per block of consecutive vectors.

    The maxima give an upper bound on every score in a block. Blocks with the highest bounds are
    scored first, and those whose bound is below the resulting k-th best score are pruned.
    """

    def __init__(
        self, vectors: Sequence[SparseVector], n_terms: int, block_size: int = 32
    ):
        self._block_size = block_size
        self._n_vectors = len(vectors)
        self._n_blocks = -(-len(vectors) // block_size)
        terms, weights = map(np.concatenate, zip(*vectors))
        ids = offsets_to_segment_ids(
            lengths_to_offsets([len(term_ids) for term_ids, _ in vectors])
        )
        order = np.argsort(terms, kind="stable")
        terms = terms[order]
        self._holders = ids[order]
        self._weights = weights[order]

        blocks = self._holders // block_size
        self._runs = run_offsets(terms * self._n_blocks + blocks)
        starts = self._runs[:-1]
        self._run_blocks = blocks[starts]
        self._run_maxima = np.maximum.reduceat(self._weights, starts)
        self._first_runs = np.searchsorted(terms[starts], np.arange(n_terms + 1))

    def search(self, query: SparseVector, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top k vectors by dot product, breaking ties by id."""
        terms, weights = query
        n_runs = self._first_runs[terms + 1] - self._first_runs[terms]
        runs = concat_ranges(self._first_runs[terms], n_runs)
        query_weights = np.repeat(weights, n_runs)
        blocks = self._run_blocks[runs]
        upper_bounds = np.bincount(
            blocks, query_weights * self._run_maxima[runs], self._n_blocks
        )

        top_block_mask = np.zeros(self._n_blocks, bool)
        top_block_mask[np.argsort(-upper_bounds)[: k // self._block_size + 2]] = True
        ids, scores = self._scores(top_block_mask, runs, query_weights)
        threshold = np.sort(scores)[-k] if len(scores) >= k else 0
        remaining_mask = (
            upper_bounds >= threshold - _SCORE_TOLERANCE
        ) & ~top_block_mask
        if remaining_mask.any():
            remaining_results = self._scores(remaining_mask, runs, query_weights)
            ids, scores = map(np.concatenate, zip((ids, scores), remaining_results))
            ids = ids[scores >= threshold]
            scores = scores[scores >= threshold]
        top_k = np.lexsort((ids, -scores))[:k]
        return ids[top_k], scores[top_k]

    def _scores(
        self, block_mask: np.ndarray, runs: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and dot-product scores of all vectors in the selected blocks."""
        run_mask = block_mask[self._run_blocks[runs]]
        starts = self._runs[runs[run_mask]]
        lengths = self._runs[runs[run_mask] + 1] - starts
        postings = concat_ranges(starts, lengths)
        products = np.repeat(query_weights[run_mask], lengths) * self._weights[postings]
        scores = np.bincount(self._holders[postings], products, self._n_vectors)
        ids = np.flatnonzero(np.repeat(block_mask, self._block_size)[: self._n_vectors])
        return ids, scores[ids]
