"""Exact top-k cosine similarity search with a block-max inverted index (Ding and Suel, 2011).

The indexed vectors are split into blocks, and each term's posting list stores its maximum weight per
block. This gives an upper bound on each block's score for a query. Blocks are visited in descending
order of that bound, and the search stops once no remaining block can reach the k-th best score.
"""

from dataclasses import dataclass

import numpy as np

from orderloom.llm.ragged import Ragged, lengths_to_offsets, spans

BLOCK_SIZE = 64

# Weights are quantized to this step, so their products sum exactly in any order and ties are exact.
_WEIGHT_STEP = 2.0**-24
_QUERY_TERMS_PER_BATCH = 4096
_MAX_BLOCKS_PER_BATCH = 8


@dataclass(frozen=True)
class Vectors:
    """Sparse vectors, each unit-length or empty, stored as per-row ``terms`` and their positive ``weights``."""

    terms: Ragged
    weights: np.ndarray

    @classmethod
    def normalized(cls, terms: Ragged, weights: np.ndarray) -> "Vectors":
        """L2-normalize each row."""
        norms = np.sqrt(np.bincount(terms.owners, weights**2, len(terms)))
        return cls(
            terms, np.rint(weights / norms[terms.owners] / _WEIGHT_STEP) * _WEIGHT_STEP
        )

    def __len__(self) -> int:
        return len(self.terms)

    def take(self, indices: np.ndarray) -> "Vectors":
        """Return the rows at ``indices``, in that order."""
        return Vectors(
            self.terms.take(indices),
            Ragged(self.weights, self.terms.offsets).take(indices).values,
        )


class BlockMaxIndex:
    """An index of ``vectors`` with term IDs below ``term_count``. Pruning works best if adjacent rows are similar."""

    def __init__(self, vectors: Vectors, term_count: int):
        self._blocks = len(vectors) // BLOCK_SIZE + 1
        blocks, positions = np.divmod(vectors.terms.owners, BLOCK_SIZE)
        cells = vectors.terms.values * self._blocks + blocks
        order = np.argsort(cells, kind="stable")
        self._places = positions[order].astype(np.uint8)
        self._weights = vectors.weights[order].astype(np.float32)
        self._starts = lengths_to_offsets(
            np.bincount(cells, minlength=term_count * self._blocks)
        ).astype(np.int32)
        self._maxima = np.zeros((term_count, self._blocks), np.float32)
        np.maximum.at(self._maxima.ravel(), cells[order], self._weights)

    def nearest(self, queries: Vectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and cosine similarities of each query's ``k`` nearest vectors, best first.

        Ties go to the lower index. If fewer than ``k`` vectors share a term with a query, its results
        are padded with row -1 and similarity 0.
        """
        rows = np.full((len(queries), k), -1)
        scores = np.zeros((len(queries), k))
        nonempty_queries = np.flatnonzero(queries.terms.lengths)
        batch_ids = queries.terms.offsets[nonempty_queries] // _QUERY_TERMS_PER_BATCH
        for batch_id in np.unique(batch_ids):
            query_ids = nonempty_queries[batch_ids == batch_id]
            rows[query_ids], scores[query_ids] = self._search(
                queries.take(query_ids), k
            )
        return rows, scores

    def _search(self, queries: Vectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        term_bounds = self._maxima[queries.terms.values] * queries.weights[:, None]
        block_bounds = np.add.reduceat(term_bounds, queries.terms.offsets[:-1])
        block_order = np.argsort(-block_bounds, axis=1, kind="stable")
        rows = np.full((len(queries), k), -1)
        scores = np.zeros((len(queries), k))
        active, visited = np.arange(len(queries)), 0
        while visited < self._blocks:
            block = block_order[active, visited]
            bound = block_bounds[active, block]
            threshold = scores[active, -1]
            active = active[
                (bound > threshold)
                | (bound == threshold) & (block * BLOCK_SIZE < rows[active, -1])
            ]
            if not len(active):
                break
            blocks = block_order[
                active, visited : visited + min(visited + 1, _MAX_BLOCKS_PER_BATCH)
            ]
            new_rows = (
                blocks[:, :, None] * BLOCK_SIZE + np.arange(BLOCK_SIZE)
            ).reshape(len(active), -1)
            new_scores = self._score(queries.take(active), blocks)
            rows[active], scores[active] = _merge_top_k(
                rows[active], scores[active], new_rows, new_scores
            )
            visited += blocks.shape[1]
        return rows, scores

    def _score(self, queries: Vectors, blocks: np.ndarray) -> np.ndarray:
        """Compute the cosine similarity of each query ``i`` to every vector in ``blocks[i]``."""
        query_ids = queries.terms.owners
        width = blocks.shape[1]
        cells = (
            queries.terms.values[:, None] * self._blocks + blocks[query_ids]
        ).ravel()
        lengths = self._starts[cells + 1] - self._starts[cells]
        postings = spans(self._starts[cells], lengths)
        score_offsets = np.repeat(
            (query_ids[:, None] * width + np.arange(width)).ravel() * BLOCK_SIZE,
            lengths,
        )
        products = (
            np.repeat(np.repeat(queries.weights, width), lengths)
            * self._weights[postings]
        )
        scores = np.bincount(
            score_offsets + self._places[postings], products, blocks.size * BLOCK_SIZE
        )
        return scores.reshape(len(blocks), -1)


def _merge_top_k(
    rows: np.ndarray, scores: np.ndarray, new_rows: np.ndarray, new_scores: np.ndarray
) -> tuple:
    """Merge new results into each query's current top k."""
    query_count, k = rows.shape
    is_candidate = (new_scores >= scores[:, -1:]) & (new_scores > 0)
    query_ids = np.append(
        np.repeat(np.arange(query_count), k), np.nonzero(is_candidate)[0]
    )
    rows = np.append(rows, new_rows[is_candidate])
    scores = np.append(scores, new_scores[is_candidate])
    starts = lengths_to_offsets(k + is_candidate.sum(axis=1))[:-1]
    top_indices = np.lexsort((rows, -scores, query_ids))[starts[:, None] + np.arange(k)]
    return rows[top_indices], scores[top_indices]
