"""Exact inner product search over a block of vectors stored in columnar layout.

Implements BOND (de Vries, Mamoulis, Nes and Kersten, "Efficient k-NN Search on Vertically
Decomposed Data", 2002), extended from a global top-k to a top-k within each given score range.
"""

from collections.abc import Iterator

import numpy as np

# Pruning costs about as much as reading this many dimensions.
DIMENSIONS_PER_STEP = 8
# Below this fraction of candidates, gathering them by index is faster than a full column scan.
_SPARSE_THRESHOLD = 0.2


class ColumnBlock:
    """Integer vectors stored as one column per dimension, with min/max statistics per column."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids = ids
        self.columns = np.ascontiguousarray(vectors.T)
        self.extremes = np.stack([vectors.min(axis=0), vectors.max(axis=0)])
        self.values_read = 0

    def search(
        self,
        query: np.ndarray,
        eligible: np.ndarray,
        score_ranges: np.ndarray,
        limit: int,
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(range_index, id, score)`` for the top ``limit`` eligible rows in each range.

        ``score_ranges`` holds inclusive ``(min, max)`` pairs. Ties are broken by the smaller id.
        """
        scan_order = np.argsort(-np.abs(query), kind="stable")[
            : np.count_nonzero(query)
        ]
        contribution_bounds = np.sort(self.extremes * query, axis=0)
        remaining_bounds = contribution_bounds.sum(axis=1)
        scores = np.zeros(len(self.ids), np.int64)
        is_candidate = eligible.copy()
        for start in range(0, len(scan_order), DIMENSIONS_PER_STEP):
            dimensions = scan_order[start : start + DIMENSIONS_PER_STEP]
            active_rows = is_candidate.nonzero()[0]
            if not len(active_rows):
                return
            self._add(scores, query, dimensions, active_rows)
            remaining_bounds -= contribution_bounds[:, dimensions].sum(axis=1)
            is_candidate[active_rows] = _can_reach_top_k(
                scores[active_rows], *remaining_bounds, score_ranges, limit
            )
        ids = self.ids[is_candidate]
        scores = scores[is_candidate]
        rank_order = np.lexsort((ids, -scores))
        ids, scores = ids[rank_order], scores[rank_order]
        for range_index, (min_score, max_score) in enumerate(score_ranges):
            for row in np.flatnonzero((min_score <= scores) & (scores <= max_score))[
                :limit
            ]:
                yield range_index, int(ids[row]), int(scores[row])

    def _add(
        self,
        scores: np.ndarray,
        query: np.ndarray,
        dimensions: np.ndarray,
        active_rows: np.ndarray,
    ) -> None:
        if len(active_rows) < _SPARSE_THRESHOLD * len(scores):
            rows = active_rows
            values = self.columns[np.ix_(dimensions, active_rows)]
        else:
            rows = slice(None)
            values = self.columns[dimensions]
        scores[rows] += np.einsum("d,dr->r", query[dimensions], values)
        self.values_read += values.size


def _can_reach_top_k(
    partial_scores: np.ndarray,
    min_gain: int,
    max_gain: int,
    score_ranges: np.ndarray,
    limit: int,
) -> np.ndarray:
    """Flag rows that can still reach a range's top-k, given bounds on their remaining score."""
    lower_bounds, upper_bounds = score_ranges.T
    if np.ptp(partial_scores) > max_gain - min_gain:
        # If at least k rows cannot exceed a range's upper bound, the minimum final score of the
        # k-th best of them tightens its lower bound.
        sorted_scores = np.sort(partial_scores)
        kth_index = (
            np.searchsorted(sorted_scores, upper_bounds - max_gain, side="right")
            - limit
        )
        kth_min_score = sorted_scores[np.maximum(kth_index, 0)] + min_gain
        lower_bounds = np.where(
            kth_index >= 0, np.maximum(lower_bounds, kth_min_score), lower_bounds
        )
    can_reach_lower = partial_scores >= (lower_bounds - max_gain)[:, None]
    return (
        can_reach_lower & (partial_scores <= (upper_bounds - min_gain)[:, None])
    ).any(axis=0)
