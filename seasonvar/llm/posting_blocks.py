"""Exact top-k inner product search in one shard, over posting lists clustered into blocks.

The index layout follows Bruch et al., "Efficient Inverted Indexes for Approximate Retrieval over
Learned Sparse Representations" (SIGIR 2024), without the approximations: posting lists are not
truncated, summaries are not pruned, and a block is skipped only if its upper bound proves that it
holds no top-k result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from seasonvar.llm.texts import sizes_to_offsets, concat_ranges

VALUE_BITS = 20
_SKETCH_WIDTH = 64


class SparseVectors(NamedTuple):
    """Non-empty CSR rows of non-negative integers. Row ``i`` starts at ``offsets[i]``."""

    offsets: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    @property
    def count(self) -> int:
        return len(self.offsets) - 1

    @property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(self.count), np.diff(self.offsets))

    def take(self, rows: np.ndarray) -> SparseVectors:
        sizes = self.offsets[rows + 1] - self.offsets[rows]
        indices = concat_ranges(self.offsets[rows], sizes)
        return SparseVectors(
            sizes_to_offsets(sizes), self.terms.take(indices), self.values.take(indices)
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            weights.take(self.terms) * self.values, self.offsets[:-1]
        )

    def lists(self, num_terms: int) -> list[np.ndarray]:
        """Return each term's posting list: the indices of the rows that contain it."""
        rows_by_term = self.owners[np.argsort(self.terms, kind="stable")]
        return np.split(
            rows_by_term, np.cumsum(np.bincount(self.terms, minlength=num_terms))[:-1]
        )


class BlockedPostingList(NamedTuple):
    """A posting list's ``documents``, the ``block`` id of each, and one summary per block."""

    documents: np.ndarray
    block: np.ndarray
    summaries: SparseVectors


class BlockedInvertedIndex:
    """An inverted index over ``num_terms`` terms. Values must fit in ``VALUE_BITS`` bits."""

    def __init__(
        self, documents: SparseVectors, num_terms: int, block_size: int
    ) -> None:
        self._documents = documents
        self._width = num_terms
        self._block_size = block_size
        self._lists = documents.lists(num_terms)
        self._lengths = np.bincount(documents.terms, minlength=num_terms)
        self._ceilings = np.zeros(num_terms, np.int64)
        np.maximum.at(self._ceilings, documents.terms, documents.values)
        self._directions = self._sketches()

    def _sketches(self) -> np.ndarray:
        """Return normalized, IDF-weighted count sketches that approximate cosine similarity."""
        documents = self._documents
        rng = np.random.default_rng(0)
        signed_idf = rng.choice([-1, 1], self._width) * np.log1p(
            documents.count / (self._lengths + 1)
        )
        buckets = rng.integers(_SKETCH_WIDTH, size=self._width)
        sketches = np.bincount(
            documents.owners * _SKETCH_WIDTH + buckets[documents.terms],
            documents.values * signed_idf[documents.terms],
            documents.count * _SKETCH_WIDTH,
        ).reshape(-1, _SKETCH_WIDTH)
        return (
            sketches / (np.linalg.norm(sketches, axis=1, keepdims=True) + 1)
        ).astype(np.float32)

    def blocks(self, term: int) -> BlockedPostingList:
        """Cluster a term's posting list into blocks, each summarized by its per-term maxima.

        Every ``block_size``-th document is used as a centroid.
        """
        doc_ids = self._lists[term]
        sketches = self._directions[doc_ids]
        nearest_centroids = (sketches @ sketches[:: self._block_size].T).argmax(axis=1)
        block_ids = np.unique(nearest_centroids, return_inverse=True)[1]
        vectors = self._documents.take(doc_ids)
        term_bits = self._width.bit_length()
        keys = (
            np.repeat(block_ids << term_bits, np.diff(vectors.offsets)) | vectors.terms
        )
        # After sorting by block, term and value, the last entry per (block, term) is its maximum.
        packed = np.sort(keys << VALUE_BITS | vectors.values)
        keys = packed >> VALUE_BITS
        last_indices = np.flatnonzero(np.append(keys[1:] != keys[:-1], True))
        keys = keys.take(last_indices)
        maxima = packed.take(last_indices) & 2**VALUE_BITS - 1
        offsets = np.searchsorted(keys, np.arange(block_ids.max() + 2) << term_bits)
        return BlockedPostingList(
            doc_ids, block_ids, SparseVectors(offsets, keys & 2**term_bits - 1, maxima)
        )

    def search(
        self, queries: SparseVectors, top_scores: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (query index, document indices, scores) for documents that could not be pruned.

        ``top_scores`` holds each query's top ``k`` scores so far in ascending order, and is updated
        in place. Every document that reaches the lowest of them is yielded exactly once.

        Posting lists are processed one at a time, shortest first, and a document is scored or pruned
        in the first of the query's lists that contains it. Unvisited documents therefore contain
        none of the earlier terms, so the upper bounds exclude those terms. A list is skipped
        entirely if even the shard-wide upper bound is too low.
        """
        visited = np.zeros((queries.count, self._documents.count), bool)
        queries_by_term = queries.lists(self._width)
        remaining_values = queries.values.copy()
        weights = np.zeros(self._width, np.int64)
        for term in np.argsort(self._lengths, kind="stable")[
            np.sum(self._lengths == 0) :
        ]:
            blocks = None
            for query in queries_by_term[term]:
                query_slice = slice(*queries.offsets[query : query + 2])
                terms = queries.terms[query_slice]
                min_score = max(top_scores[query, 0], 1)
                if remaining_values[query_slice] @ self._ceilings[terms] < min_score:
                    continue
                blocks = blocks or self.blocks(term)
                weights[terms] = remaining_values[query_slice]
                is_candidate = (blocks.summaries.dot(weights) >= min_score)[
                    blocks.block
                ]
                candidates = blocks.documents[
                    is_candidate & ~visited[query, blocks.documents]
                ]
                if len(candidates):
                    scores = self._documents.take(candidates).dot(weights)
                    top_scores[query] = np.sort(
                        np.concatenate([top_scores[query], scores])
                    )[len(scores) :]
                    yield query, candidates, scores
                visited[query, blocks.documents] = True
                weights[terms] = 0
                remaining_values[query_slice][terms == term] = 0
