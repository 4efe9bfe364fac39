"""Block-max WAND search over a single shard of an inverted index.

Implements Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011). Blocks
cover the same document ranges in all posting lists, so the three pruning checks are vectorized
instead of advancing cursors one posting at a time. Using the current k-th best score as the
threshold:

1. A shard is skipped if the query terms' maximum scores sum to less than the threshold.
2. A block is skipped without being read if the terms' block maxima sum to less than the threshold.
3. A document becomes a *pivot*, and is fully scored, only if its score from the sparse lists plus
   the block maxima of the dense lists reaches the threshold. Dense lists are read only at pivots.

Blocks are visited in descending order of upper bound to raise the threshold early. Every check uses
an upper bound and keeps ties, so the results match exhaustive scoring.
"""

from typing import NamedTuple

import numpy as np

from reportlake.llm.arrays import lengths_to_offsets, concat_ranges, find_run_starts

SCORE_DECIMALS = 6

# Dense lists have many postings per block, so they store a maximum for each sub-block.
_BLOCK_DOCS, _PART_DOCS = 256, 8
_DENSE_THRESHOLD = 1 / 8
_INITIAL_BATCH_BLOCKS = 1
_BATCH_GROWTH_FACTOR = 8
_SCORE_TOLERANCE = 10.0**-SCORE_DECIMALS


class Postings(NamedTuple):
    """An inverted index with one posting list for each of the sorted ``terms``.

    The posting lists are concatenated in ``docs`` and ``frequencies``. ``docs`` holds indices into
    ``doc_ids`` and ``doc_lengths``, in ascending order within each list.
    """

    doc_ids: np.ndarray
    doc_lengths: np.ndarray
    terms: np.ndarray
    list_lengths: np.ndarray
    docs: np.ndarray
    frequencies: np.ndarray


class Bm25(NamedTuple):
    """BM25 parameters and the mean document length across all shards."""

    k1: float
    b: float
    mean_length: float

    def impacts(self, postings: Postings) -> np.ndarray:
        """Compute each posting's score contribution before IDF weighting."""
        length_norm = self.k1 * (
            1 - self.b + self.b * postings.doc_lengths / self.mean_length
        )
        frequencies = postings.frequencies
        return frequencies * (self.k1 + 1) / (frequencies + length_norm[postings.docs])


class TopHits:
    """The running top ``k`` documents by rounded score, with ties broken by lowest ID."""

    def __init__(self, k: int):
        self._k = k
        self.scores = np.zeros(0)
        self.doc_ids = np.zeros(0, np.int64)

    @property
    def threshold(self) -> float:
        """The score a document must exceed to be a top-k candidate."""
        return (
            max(0.0, self.scores[-1] - _SCORE_TOLERANCE)
            if len(self.scores) == self._k
            else 0.0
        )

    def offer(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        """Merge the scored documents into the current hits and keep the top ``k``."""
        is_candidate = scores > self.threshold
        scores = np.append(self.scores, scores[is_candidate].round(SCORE_DECIMALS))
        doc_ids = np.append(self.doc_ids, doc_ids[is_candidate])
        top_indices = np.lexsort((doc_ids, -scores))[: self._k]
        self.scores, self.doc_ids = scores[top_indices], doc_ids[top_indices]


class BlockMaxShard:
    """An index shard with impact scores and their maxima precomputed from global statistics."""

    def __init__(self, postings: Postings, model: Bm25):
        self._postings = postings
        self._impacts = model.impacts(postings)
        n_docs = len(postings.doc_ids)
        n_terms = len(postings.terms)
        self._n_blocks = -(-n_docs // _BLOCK_DOCS)

        # A cell is the segment of one posting list that falls within one block.
        term_idx = np.repeat(np.arange(n_terms, dtype=np.int32), postings.list_lengths)
        cell_starts = find_run_starts(term_idx, postings.docs // _BLOCK_DOCS)
        self._cell_offsets = np.append(cell_starts, len(term_idx))
        self._cell_block = postings.docs[cell_starts] // _BLOCK_DOCS
        self._cell_max = np.maximum.reduceat(self._impacts, cell_starts)
        self._first_cells = lengths_to_offsets(
            np.bincount(term_idx[cell_starts], minlength=n_terms)
        )
        self._list_max = np.maximum.reduceat(self._cell_max, self._first_cells[:-1])

        # Also store dense lists in a document-term matrix for direct lookup of a pivot's impacts.
        is_dense = postings.list_lengths > _DENSE_THRESHOLD * n_docs
        self._dense_column = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
        self._dense = np.zeros((self._n_blocks * _BLOCK_DOCS, is_dense.sum()))
        idx = np.flatnonzero(is_dense[term_idx])
        self._dense[postings.docs[idx], self._dense_column[term_idx[idx]]] = (
            self._impacts[idx]
        )
        sub_block_starts = np.arange(0, len(self._dense), _PART_DOCS)
        self._dense_max = np.maximum.reduceat(self._dense, sub_block_starts)

    def search(self, terms: np.ndarray, weights: np.ndarray, hits: TopHits) -> int:
        """Update ``hits`` for a query of distinct, weighted terms and return the pivot count."""
        term_idx = np.searchsorted(self._postings.terms, terms) % len(
            self._postings.terms
        )
        is_present = self._postings.terms[term_idx] == terms
        term_idx = term_idx[is_present]
        weights = weights[is_present]
        if self._list_max[term_idx] @ weights <= hits.threshold:
            return 0

        columns = self._dense_column[term_idx]
        dense_weights = np.zeros(self._dense.shape[1])
        dense_weights[columns[columns >= 0]] = weights[columns >= 0]
        dense_bound = (self._dense_max @ dense_weights).reshape(self._n_blocks, -1)

        sparse_term_idx = term_idx[columns < 0]
        n_cells = (
            self._first_cells[sparse_term_idx + 1] - self._first_cells[sparse_term_idx]
        )
        cells = concat_ranges(self._first_cells[sparse_term_idx], n_cells)
        cell_weights = np.repeat(weights[columns < 0], n_cells)
        cell_block = self._cell_block[cells]
        sparse_bound = np.bincount(
            cell_block, cell_weights * self._cell_max[cells], self._n_blocks
        )
        block_bound = dense_bound.max(axis=1) + sparse_bound

        queue = np.argsort(-block_bound)
        n_take = _INITIAL_BATCH_BLOCKS
        n_pivots = 0
        while len(queue := queue[block_bound[queue] > hits.threshold]):
            blocks = queue[:n_take]
            queue = queue[n_take:]
            n_take = n_take * _BATCH_GROWTH_FACTOR
            is_active = np.zeros(self._n_blocks, bool)
            is_active[blocks] = True
            active_idx = np.flatnonzero(is_active[cell_block])
            sparse_scores = self._accumulate(
                cells[active_idx], cell_weights[active_idx]
            )
            doc_bound = np.repeat(dense_bound[blocks], _PART_DOCS, axis=1)
            doc_bound += sparse_scores.reshape(-1, _BLOCK_DOCS)[blocks]
            block_idx, doc_offsets = np.nonzero(doc_bound > hits.threshold)
            pivots = blocks[block_idx] * _BLOCK_DOCS + doc_offsets
            pivots = pivots[pivots < len(self._postings.doc_ids)]
            scores = sparse_scores[pivots] + self._dense[pivots] @ dense_weights
            hits.offer(scores, self._postings.doc_ids[pivots])
            n_pivots += len(pivots)
        return n_pivots

    def _accumulate(self, cells: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Sum the weighted impacts of the postings in ``cells`` by document."""
        starts = self._cell_offsets[cells]
        lengths = self._cell_offsets[cells + 1] - starts
        posting_idx = concat_ranges(starts, lengths)
        weighted_impacts = np.repeat(weights, lengths) * self._impacts[posting_idx]
        return np.bincount(
            self._postings.docs[posting_idx], weighted_impacts, len(self._dense)
        )
