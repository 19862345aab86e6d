"""Scan the vectors in an index cell one block of dimensions at a time, pruning unlikely candidates early.

After a random rotation, the squared distance over the first ``d`` of ``D`` dimensions, times ``D / d``, estimates
the full squared distance with a relative error that shrinks like ``1 / sqrt(d)`` (Gao and Long, 2023). The rotated
vectors use a dimension-major layout (Kuffo et al., 2025), so a pruned candidate's later blocks are never read.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BLOCK_DIMENSIONS = 16
# While more than this fraction of pairs is active, a dense matrix product is cheaper than gathering them.
DENSE_FRACTION = 0.1
# Well above float32 rounding error, so that rounding never prunes a candidate.
TOLERANCE = 1e-4


def normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalized vectors and their norms. A zero vector stays zero, with the smallest positive norm."""
    max_abs = np.abs(vectors).max(
        axis=1, keepdims=True, initial=np.finfo(vectors.dtype).smallest_subnormal
    )
    scaled_norms = np.maximum(
        np.linalg.norm(vectors / max_abs, axis=1, keepdims=True), 1
    )
    return vectors / max_abs / scaled_norms, (max_abs * scaled_norms).ravel()


def inner_products(
    left: np.ndarray, right: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute ``left[i] . right[j]`` for each index pair, summing in a fixed order so equal vectors tie exactly."""
    scores = np.zeros(len(left_idx))
    for left_values, right_values in zip(left.T, right.T):
        scores += left_values[left_idx] * right_values[right_idx]
    return scores


def prune_candidates(
    queries: np.ndarray,
    candidates: np.ndarray,
    min_cosines: np.ndarray,
    significance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, candidate) index pairs that pass every hypothesis test for their minimum cosine similarity.

    Both inputs hold rotated unit vectors: one per row in ``queries`` and one per column in ``candidates``.
    """
    n_dimensions = len(candidates)
    radii = (2 - 2 * np.clip(min_cosines, -2.0 * n_dimensions, 2.0) + TOLERANCE).astype(
        np.float32
    )
    distances = np.zeros_like(radii)
    is_active = radii >= 0
    pairs = None
    for start in range(0, n_dimensions, BLOCK_DIMENSIONS):
        end = min(start + BLOCK_DIMENSIONS, n_dimensions)
        threshold_scale = min(
            1.0, end / n_dimensions * (1 + significance / end**0.5) ** 2
        )
        query_block = queries[:, start:end]
        candidate_block = candidates[start:end]
        if (
            pairs is None
            and np.count_nonzero(is_active) <= DENSE_FRACTION * is_active.size
        ):
            pairs = np.array(np.nonzero(is_active))
            distances = distances[is_active]
            radii = radii[is_active]
        if pairs is None:
            distances += (
                (query_block**2).sum(axis=1)[:, None]
                + (candidate_block**2).sum(axis=0)
                - 2 * query_block @ candidate_block
            )
            is_active &= distances <= threshold_scale * radii
        else:
            distances += (
                (query_block[pairs[0]] - candidate_block.T[pairs[1]]) ** 2
            ).sum(axis=1)
            passed = distances <= threshold_scale * radii
            pairs = pairs[:, passed]
            distances = distances[passed]
            radii = radii[passed]
    return np.nonzero(is_active) if pairs is None else (pairs[0], pairs[1])


@dataclass(frozen=True)
class TopKCandidates:
    """Running top ``k`` candidates per query, sorted by descending score with ties broken by the smaller id."""

    scores: np.ndarray
    ids: np.ndarray

    @classmethod
    def empty(cls, n_queries: int, k: int) -> TopKCandidates:
        return cls(np.full((n_queries, k), -np.inf), np.zeros((n_queries, k), np.int64))

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        is_eligible = scores >= self.scores[query_idx, -1]
        affected_queries = np.unique(query_idx[is_eligible])
        k = self.ids.shape[1]
        query_idx = np.append(np.repeat(affected_queries, k), query_idx[is_eligible])
        ids = np.append(self.ids[affected_queries], ids[is_eligible])
        scores = np.append(self.scores[affected_queries], scores[is_eligible])
        order = np.lexsort((ids, -scores, query_idx))
        top_k_idx = order[
            np.searchsorted(query_idx[order], affected_queries)[:, None] + np.arange(k)
        ]
        self.ids[affected_queries], self.scores[affected_queries] = (
            ids[top_k_idx],
            scores[top_k_idx],
        )

    def found(self, query_ids: np.ndarray) -> dict[str, np.ndarray]:
        is_filled = self.scores > -np.inf
        query_idx = np.nonzero(is_filled)[0]
        return {
            "query_id": query_ids[query_idx],
            "vec_id": self.ids[is_filled],
            "score": self.scores[is_filled],
        }
