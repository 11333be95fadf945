"""An array-backed vantage-point tree (Yianilos, 1993) with batched nearest-neighbour search.

A node is an index range: the vantage point first, then the nearer half of the remaining points, then
the farther half. The vantage point's `radius` separates the two halves. Small ranges are leaves.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

LEAF_SIZE = 64
# Relative tolerance for widening bounds, so that rounding errors never prune a tie.
ROUNDING_TOLERANCE = 1e-9


class VantagePointTree(NamedTuple):
    """Point ids, coordinates and radii, stored in tree order."""

    ids: np.ndarray
    points: np.ndarray
    radii: np.ndarray


def build_tree_layout(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the tree order of `points` and the radii. Each vantage point is the farthest from its node's centroid."""
    order = np.arange(len(points))
    radii = np.zeros(len(points))
    stack = [(0, len(points))]
    while stack:
        low, high = stack.pop()
        if high - low > LEAF_SIZE:
            node_points = points[order[low:high]]
            middle = _midpoint(low, high)
            vantage_idx = np.argmax(distances(node_points, node_points.mean(axis=0)))
            vantage_dist = distances(node_points, node_points[vantage_idx])
            nearest_first = np.argsort(vantage_dist, kind="stable")
            order[low:high] = order[low:high][nearest_first]
            radii[low] = vantage_dist[nearest_first[middle - low]]
            stack += [(low + 1, middle), (middle, high)]
    return order, radii


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise Euclidean distances."""
    return np.sqrt(np.square(left - right).sum(axis=-1))


class KnnSearch:
    """Find the `k` nearest neighbours of each query in a tree, excluding points with the query's id.

    By the triangle inequality, the query's distance to a node's boundary is a lower bound on its
    distance to any point on the other side. That subtree is pruned if the bound times `relaxation`
    exceeds the current k-th nearest distance. At 1 the search is exact. Above 1, each returned distance
    is at most `relaxation` times the true distance at the same rank.
    """

    def __init__(
        self,
        tree: VantagePointTree,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        relaxation: float,
    ):
        self._tree = tree
        self._query_ids = query_ids
        self._queries = queries
        self._relaxation = relaxation
        self._squared_norms = np.square(queries).sum(axis=1)
        self._home = np.zeros(len(queries), np.intp)
        self.distances = np.full((len(queries), k), np.inf)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.compared = 0
        for visit in (self._visit_home, self._visit_others):
            visit(0, len(tree.ids), np.arange(len(queries)))

    def _visit_home(self, low: int, high: int, query_idx: np.ndarray) -> None:
        """Scan the leaf containing each query to get a tight initial bound for pruning."""
        if not len(query_idx):
            return
        if high - low <= LEAF_SIZE:
            self._home[query_idx] = low
            self._scan(low, high, query_idx)
            return
        is_inside = (
            distances(self._queries[query_idx], self._tree.points[low])
            < self._tree.radii[low]
        )
        self._visit_home(low + 1, _midpoint(low, high), query_idx[is_inside])
        self._visit_home(_midpoint(low, high), high, query_idx[~is_inside])

    def _visit_others(self, low: int, high: int, query_idx: np.ndarray) -> None:
        if not len(query_idx):
            return
        if high - low <= LEAF_SIZE:
            self._scan(low, high, query_idx[self._home[query_idx] != low])
            return
        self._scan(low, low + 1, query_idx)
        radius = self._tree.radii[low]
        middle = _midpoint(low, high)
        vantage_dist = distances(self._queries[query_idx], self._tree.points[low])
        tolerance = ROUNDING_TOLERANCE * (vantage_dist + radius)
        for child, bound in (
            ((low + 1, middle), vantage_dist - radius),
            ((middle, high), radius - vantage_dist),
        ):
            self._visit_others(
                *child,
                query_idx[
                    (bound - tolerance) * self._relaxation
                    <= self.distances[query_idx, -1]
                ],
            )

    def _scan(self, low: int, high: int, query_idx: np.ndarray) -> None:
        """Prefilter top-k candidates with a matrix product, then compute their exact distances."""
        points = self._tree.points[low:high]
        ids = self._tree.ids[low:high]
        self.compared += len(query_idx) * len(points)
        squared_norm_sums = self._squared_norms[query_idx, None] + np.square(
            points
        ).sum(axis=1)
        squared_lower_bound = (
            squared_norm_sums * (1 - ROUNDING_TOLERANCE)
            - 2 * self._queries[query_idx] @ points.T
        )
        is_candidate = squared_lower_bound <= self.distances[query_idx, -1:] ** 2
        rows, cols = np.nonzero(
            is_candidate & (self._query_ids[query_idx, None] != ids)
        )
        if len(rows):
            self._merge(
                query_idx[rows],
                ids[cols],
                distances(self._queries[query_idx[rows]], points[cols]),
            )

    def _merge(
        self, query_idx: np.ndarray, ids: np.ndarray, candidate_dist: np.ndarray
    ) -> None:
        affected_idx = np.unique(query_idx)
        k = self.ids.shape[1]
        query_idx = np.concatenate((np.repeat(affected_idx, k), query_idx))
        ids = np.concatenate((self.ids[affected_idx].ravel(), ids))
        candidate_dist = np.concatenate(
            (self.distances[affected_idx].ravel(), candidate_dist)
        )
        order = np.lexsort((ids, candidate_dist, query_idx))
        top_k = order[
            np.searchsorted(query_idx[order], affected_idx)[:, None] + np.arange(k)
        ]
        self.ids[affected_idx], self.distances[affected_idx] = (
            ids[top_k],
            candidate_dist[top_k],
        )


def _midpoint(low: int, high: int) -> int:
    return (low + 1 + high) // 2
