"""Exact top-k dot product search over a block-max inverted index.

Indexed rows are split into blocks, and each term's posting list stores its maximum weight per block. These maxima
give an upper bound on a query's score in each block. Blocks are scored in descending order of bound until no
remaining block can reach the k-th best score (Ding and Suel 2011; Mallia, Suel and Tonellotto 2024).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tallyloom.llm.arrays import SparseRows, slice_by_budget, concat_ranges, run_offsets

_BLOCK_ROWS = 32
_CELLS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class BlockMaxIndex:
    """Inverted index with postings sorted by term and row. A run holds the postings for one term in one block."""

    n_blocks: int
    rows: np.ndarray
    weights: np.ndarray
    run_starts: np.ndarray
    run_maxima: np.ndarray
    first_runs: np.ndarray

    @classmethod
    def of(cls, vectors: SparseRows, n_terms: int) -> BlockMaxIndex:
        """Build an index from vectors with positive weights. Bounds are tightest when similar rows are adjacent."""
        n_blocks = len(vectors.counts) // _BLOCK_ROWS + 1
        order = np.argsort(vectors.columns, kind="stable")
        terms = vectors.columns[order].astype(np.int64)
        rows = vectors.owners[order]
        weights = vectors.values[order]
        run_starts = run_offsets(terms * n_blocks + rows // _BLOCK_ROWS)
        first_runs = np.searchsorted(terms[run_starts[:-1]], np.arange(n_terms + 1))
        return cls(
            n_blocks,
            rows,
            weights,
            run_starts,
            np.maximum.reduceat(weights, run_starts[:-1]),
            first_runs,
        )

    def nearest(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top-k rows and dot products, ordered by descending score, then row. Pads with row -1."""
        rows = np.full((len(queries.counts), k), -1)
        scores = np.zeros((len(queries.counts), k))
        nonempty_ids = np.flatnonzero(queries.counts)
        n_postings = queries.sums(
            np.diff(self.run_starts[self.first_runs])[queries.columns]
        ).astype(np.int64)
        for batch in slice_by_budget(
            n_postings[nonempty_ids] + self.n_blocks * _BLOCK_ROWS, _CELLS_PER_BATCH
        ):
            rows[nonempty_ids[batch]], scores[nonempty_ids[batch]] = self._search(
                queries.take(nonempty_ids[batch]), k
            )
        return rows, scores

    def _search(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        n_queries = len(queries.counts)
        n_runs = np.diff(self.first_runs)[queries.columns]
        runs = concat_ranges(self.first_runs[queries.columns], n_runs)
        query_weights = np.repeat(queries.values, n_runs)
        flat_indices = (
            np.repeat(queries.owners, n_runs) * self.n_blocks
            + self.rows[self.run_starts[runs]] // _BLOCK_ROWS
        )
        upper_bounds = np.bincount(
            flat_indices,
            query_weights * self.run_maxima[runs],
            n_queries * self.n_blocks,
        ).reshape(n_queries, -1)
        block_order = np.argsort(-upper_bounds, axis=1)

        top_rows = np.full((n_queries, k), -1)
        top_scores = np.zeros((n_queries, k))
        for step in range(self.n_blocks.bit_length()):
            blocks = block_order[:, 2**step - 1 : 2 ** (step + 1) - 1]
            block_bounds = np.take_along_axis(upper_bounds, blocks, axis=1)
            query_ids, block_positions = np.nonzero(
                (block_bounds > 0) & (block_bounds >= top_scores[:, -1:])
            )
            if not len(query_ids):
                break
            blocks = blocks[query_ids, block_positions]
            pair_ids = np.full(upper_bounds.size, -1)
            pair_ids[query_ids * self.n_blocks + blocks] = np.arange(len(query_ids))
            selected = np.flatnonzero(pair_ids[flat_indices] >= 0)
            scores = self._products(
                runs[selected],
                query_weights[selected],
                pair_ids[flat_indices[selected]],
                len(query_ids),
            )
            hit_pairs, row_offsets = np.nonzero(
                (scores > 0) & (scores >= top_scores[query_ids, -1:])
            )
            candidates = (
                query_ids[hit_pairs],
                blocks[hit_pairs] * _BLOCK_ROWS + row_offsets,
                scores[hit_pairs, row_offsets],
            )
            top_rows, top_scores = _merge_top_k(top_rows, top_scores, *candidates)
        return top_rows, top_scores

    def _products(
        self,
        runs: np.ndarray,
        query_weights: np.ndarray,
        pair_ids: np.ndarray,
        n_pairs: int,
    ) -> np.ndarray:
        """Compute the query's exact dot product with every row in the block, for each (query, block) pair."""
        run_lengths = self.run_starts[runs + 1] - self.run_starts[runs]
        postings = concat_ranges(self.run_starts[runs], run_lengths)
        flat_indices = (
            np.repeat(pair_ids, run_lengths) * _BLOCK_ROWS
            + self.rows[postings] % _BLOCK_ROWS
        )
        term_scores = np.repeat(query_weights, run_lengths) * self.weights[postings]
        return np.bincount(flat_indices, term_scores, n_pairs * _BLOCK_ROWS).reshape(
            n_pairs, _BLOCK_ROWS
        )


def _merge_top_k(
    top_rows: np.ndarray,
    top_scores: np.ndarray,
    query_ids: np.ndarray,
    rows: np.ndarray,
    scores: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    n_queries, k = top_scores.shape
    query_ids = np.concatenate([np.repeat(np.arange(n_queries), k), query_ids])
    rows = np.concatenate([top_rows.ravel(), rows])
    scores = np.concatenate([top_scores.ravel(), scores])
    order = np.lexsort((rows, -scores, query_ids))
    top_indices = order[
        np.searchsorted(query_ids[order], np.arange(n_queries))[:, None] + np.arange(k)
    ]
    return rows[top_indices], scores[top_indices]
