"""An R-tree of integer vectors, with sort-tile-recursive packing (Leutenegger et al. 1997) and best-first search.

A bounding box bounds every coordinate of its vectors, and hence their inner products with any query. Search is exact.
Vectors are partitioned by group first, so a box also bounds the groups, which allows pruning at any dimensionality.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable

import numpy as np

LEAF_CAPACITY = 128
FAN_OUT = 8
LOWEST, HIGHEST = -(2**62), 2**62

Predicate = Callable[[np.ndarray, np.ndarray], np.ndarray]
GroupPredicate = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def _select_exact_dtype(queries: np.ndarray, max_component: int) -> type:
    """Return the fastest dtype that keeps inner products exact for vector components up to ``max_component``."""
    max_partial_sum = int(np.abs(queries).sum(axis=1).max(initial=1)) * max(
        max_component, 1
    )
    return (
        np.float32
        if max_partial_sum < 2**24
        else np.float64 if max_partial_sum < 2**53 else object
    )


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products of rows in the dtype of ``left``, clipped to ``[LOWEST, HIGHEST]``."""
    products = left @ right.astype(left.dtype).T
    return (
        np.clip(products, LOWEST, HIGHEST) if left.dtype == object else products
    ).astype(np.int64)


def _find_slab_starts(sorted_groups: np.ndarray, capacity: int) -> np.ndarray:
    """Return the start index of each point's slab. A slab is the full pages of one group, or one mixed-group page."""
    page_starts = np.arange(0, len(sorted_groups), capacity)
    first_groups = sorted_groups[page_starts]
    last_groups = np.maximum.reduceat(sorted_groups, page_starts)
    continues_slab = np.append(False, first_groups[:-1] == last_groups[1:])
    return np.maximum.accumulate(np.where(continues_slab, 0, page_starts)).repeat(
        capacity
    )[: len(sorted_groups)]


def _partition_into_pages(
    points: np.ndarray, groups: np.ndarray, capacity: int
) -> list[np.ndarray]:
    """Pack nearby points into full pages, partitioning by group and then by each axis, highest variance first."""
    order = np.argsort(groups, kind="stable")
    positions = np.arange(len(points))
    slab_start = _find_slab_starts(groups[order], capacity)
    slab_pages = np.ceil(np.bincount(slab_start)[slab_start] / capacity)
    for axes_used, axis in enumerate(np.argsort(-points.var(axis=0))):
        if slab_pages.max() == 1:
            break
        order = order[np.lexsort((points[order, axis], slab_start))]
        slab_pages = np.ceil(
            slab_pages / np.ceil(slab_pages ** (1 / (points.shape[1] - axes_used)))
        ).astype(np.int64)
        slab_start += (
            (positions - slab_start)
            // (slab_pages * capacity)
            * (slab_pages * capacity)
        )
    return np.split(order, range(capacity, len(points), capacity))


class _TopK:
    """Tracks the top ``k`` vectors for each score window. ``floor`` is the minimum score that can still qualify."""

    def __init__(self, min_scores: np.ndarray, k: int):
        self.floor = min_scores.copy()
        self.scores = np.full((len(min_scores), k), LOWEST - 1)
        self.vectors = np.full((len(min_scores), k), -1)

    def offer(
        self, window_idx: np.ndarray, vector_idx: np.ndarray, scores: np.ndarray
    ) -> None:
        qualifies = (scores > self.scores[window_idx, -1]) | (
            vector_idx < self.vectors[window_idx, -1]
        )
        updated_windows = np.unique(window_idx[qualifies])
        k = self.scores.shape[1]
        window_idx = np.append(window_idx[qualifies], updated_windows.repeat(k))
        vector_idx = np.append(vector_idx[qualifies], self.vectors[updated_windows])
        scores = np.append(scores[qualifies], self.scores[updated_windows])
        order = np.lexsort((vector_idx, -scores, window_idx))
        top_idx = order[
            np.searchsorted(window_idx[order], updated_windows)[:, None] + np.arange(k)
        ]
        self.vectors[updated_windows], self.scores[updated_windows] = (
            vector_idx[top_idx],
            scores[top_idx],
        )
        self.floor[updated_windows] = np.maximum(
            self.floor[updated_windows], self.scores[updated_windows, -1]
        )


class PackedRTree:
    """A bulk-loaded R-tree. Each level stores its nodes' members and the low and high corners of their bounding boxes.

    Level 0 holds the leaves. The first coordinate of a corner is the group.
    """

    def __init__(
        self,
        vectors: np.ndarray,
        groups: np.ndarray | None = None,
        leaf_capacity: int = LEAF_CAPACITY,
        fan_out: int = FAN_OUT,
    ):
        self._vectors = vectors
        self._members = []
        self._corners = []
        lows = highs = np.column_stack(
            [np.zeros(len(vectors), np.int64) if groups is None else groups, vectors]
        )
        while not self._members or len(lows) > 1:
            centres = lows + highs
            pages = _partition_into_pages(
                centres[:, 1:],
                centres[:, 0],
                fan_out if self._members else leaf_capacity,
            )
            lows = np.array([lows[page].min(axis=0) for page in pages])
            highs = np.array([highs[page].max(axis=0) for page in pages])
            self._members.append(pages)
            self._corners.append((lows, highs))
        self._largest = int(np.abs([lows[0, 1:], highs[0, 1:]]).max(initial=0))

    def search(
        self,
        queries: np.ndarray,
        min_scores: np.ndarray,
        max_scores: np.ndarray,
        k: int,
        pair_filter: Predicate,
        group_filter: GroupPredicate | None = None,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the window index, vector index and score of the top ``k`` inner products in each score window.

        Windows range from ``min_scores`` to ``max_scores``. A query has one window or a row of windows that share its
        inner products; windows are numbered in row-major order. ``pair_filter`` selects the eligible (query, vector)
        pairs, and ``group_filter`` reports whether a range of groups may contain any. Ties go to the lower vector
        index. All queries share one priority queue, ordered by highest upper bound; each entry holds a node and the
        queries still active for it.
        """
        top_k = _TopK(min_scores.ravel(), k)
        window_max = max_scores.reshape(len(queries), -1)
        window_min = top_k.floor.reshape(window_max.shape)
        window_min[window_min > window_max] = HIGHEST + 1
        query_min = window_min.min(axis=1)
        query_max = window_max.max(axis=1)
        queries = queries.astype(_select_exact_dtype(queries, self._largest))
        queries_by_sign = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])

        def scan_leaf(active: np.ndarray, members: np.ndarray) -> None:
            products = inner_products(queries[active], self._vectors[members])
            in_range = np.flatnonzero(
                (products >= query_min[active, None])
                & (products <= query_max[active, None])
            )
            query_idx = active[in_range // len(members)]
            scores = products.ravel()[in_range, None]
            hit_idx, window_offset = np.nonzero(
                (scores >= window_min[query_idx]) & (scores <= window_max[query_idx])
            )
            query_idx = query_idx[hit_idx]
            vector_idx = members[in_range[hit_idx] % len(members)]
            if (eligible := np.flatnonzero(pair_filter(query_idx, vector_idx))).size:
                query_idx = query_idx[eligible]
                top_k.offer(
                    query_idx * window_max.shape[1] + window_offset[eligible],
                    vector_idx[eligible],
                    scores[hit_idx[eligible], 0],
                )
                query_min[query_idx] = window_min[query_idx].min(axis=1)

        queue = [(0, len(self._members) - 1, 0, np.arange(len(queries)), query_max)]
        while queue:
            _, level, node, active, node_bounds = heapq.heappop(queue)
            active, members = (
                active[node_bounds >= query_min[active]],
                self._members[level][node],
            )
            if not active.size:
                continue
            if level == 0:
                scan_leaf(active, members)
                continue
            lows, highs = (corners[members] for corners in self._corners[level - 1])
            corners = np.block(
                [[highs[:, 1:], lows[:, 1:]], [lows[:, 1:], highs[:, 1:]]]
            )
            upper, lower = np.hsplit(
                inner_products(queries_by_sign[active], corners), 2
            )
            may_match = (upper >= query_min[active, None]) & (
                lower <= query_max[active, None]
            )
            if group_filter:
                may_match &= group_filter(active[:, None], lows[:, 0], highs[:, 0])
            for child, child_bounds, query_mask in zip(
                members.tolist(), upper.T, may_match.T
            ):
                if query_mask.any():
                    heapq.heappush(
                        queue,
                        (
                            -child_bounds[query_mask].max(),
                            level - 1,
                            child,
                            active[query_mask],
                            child_bounds[query_mask],
                        ),
                    )
        found = top_k.vectors >= 0
        return np.nonzero(found)[0], top_k.vectors[found], top_k.scores[found]
