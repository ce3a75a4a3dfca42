"""Exact top-k dot product search over a block-max inverted index."""

from dataclasses import dataclass

import numpy as np

from matchframe.llm.batches import offsets_to_segment_ids, concat_ranges

BLOCK_SIZE = 64
FIRST_WAVE_BLOCKS = 8

# Prevents floating-point error from pruning a block that ties with the k-th score.
_SCORE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class BlockMaxIndex:
    """Posting lists of positively weighted vectors, split into one run per block of vector IDs."""

    n_blocks: int
    term_runs: np.ndarray
    """Offset of each term's first run."""
    run_blocks: np.ndarray
    run_maxima: np.ndarray
    run_postings: np.ndarray
    """Offset of each run's first posting."""
    slots: np.ndarray
    """Vector ID of each posting, relative to the start of its block."""
    weights: np.ndarray

    @classmethod
    def build(
        cls, offsets: np.ndarray, terms: np.ndarray, weights: np.ndarray, n_terms: int
    ) -> "BlockMaxIndex":
        """Index sparse vectors. Pruning works best when similar vectors are adjacent."""
        term_order = np.argsort(terms, kind="stable")
        blocks, slots = np.divmod(
            offsets_to_segment_ids(offsets)[term_order], BLOCK_SIZE
        )
        terms = terms[term_order]
        weights = weights[term_order]
        run_starts = np.flatnonzero(
            np.diff(terms, prepend=-1) | np.diff(blocks, prepend=-1)
        )
        return cls(
            n_blocks=(len(offsets) - 1) // BLOCK_SIZE + 1,
            term_runs=np.searchsorted(terms[run_starts], np.arange(n_terms + 1)),
            run_blocks=blocks[run_starts],
            run_maxima=np.maximum.reduceat(weights, run_starts),
            run_postings=np.append(run_starts, len(terms)),
            slots=slots.astype(np.uint8),
            weights=weights,
        )

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return the IDs and scores of the top ``k`` positive-scoring vectors, breaking ties by ID.

        Block maxima give an upper bound on each block's scores. Blocks are scored by descending
        bound, in batches that double in size, until no remaining block can reach the k-th score.
        """
        n_runs = self.term_runs[terms + 1] - self.term_runs[terms]
        runs = concat_ranges(self.term_runs[terms], n_runs)
        query_weights = np.repeat(weights, n_runs)
        upper_bounds = np.bincount(
            self.run_blocks[runs], query_weights * self.run_maxima[runs], self.n_blocks
        )
        pending = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        ids = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = FIRST_WAVE_BLOCKS
        while len(pending):
            batch_ids, batch_scores = self._score_blocks(
                pending[:batch_size], runs, query_weights
            )
            ids = np.append(ids, batch_ids)
            scores = np.append(scores, batch_scores)
            top_k = np.lexsort((ids, -scores))[:k]
            ids = ids[top_k]
            scores = scores[top_k]
            pending = pending[batch_size:]
            batch_size = 2 * batch_size
            if len(ids) == k:
                pending = pending[
                    upper_bounds[pending] + _SCORE_TOLERANCE >= scores[-1]
                ]
        return ids, scores

    def _score_blocks(
        self, blocks: np.ndarray, runs: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        positions = np.full(self.n_blocks, -1)
        positions[blocks] = np.arange(len(blocks))
        positions = positions[self.run_blocks[runs]]
        mask = positions >= 0
        starts = self.run_postings[runs[mask]]
        lengths = self.run_postings[runs[mask] + 1] - starts
        postings = concat_ranges(starts, lengths)
        flat_indices = (
            np.repeat(positions[mask] * BLOCK_SIZE, lengths) + self.slots[postings]
        )
        scores = np.bincount(
            flat_indices,
            np.repeat(query_weights[mask], lengths) * self.weights[postings],
        )
        hits = np.flatnonzero(scores)
        return blocks[hits // BLOCK_SIZE] * BLOCK_SIZE + hits % BLOCK_SIZE, scores[hits]
