"""A hierarchical index of 64-bit fingerprints in Gray code order (based on Tang et al., EDBT 2015).

Adjacent fingerprints in Gray code order differ in few bits, so a contiguous range shares many. Each node
covers a range and stores the bits common to all its members, excluding those stored by its ancestors. A
search accumulates the Hamming distance as it descends, and prunes a subtree once it exceeds the threshold.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

FAN_OUT = 4
VISIT_BATCH_SIZE = 1 << 16


class Level(NamedTuple):
    """One tree level. For each node, `mask` selects the bits it stores and `pattern` holds their values."""

    mask: np.ndarray
    pattern: np.ndarray


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each code in the reflected Gray code sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> shift)
    return codes


class GrayIndex:
    """An index of distinct unsigned fingerprints, sorted by their `key_mask` bits and then by Gray code rank."""

    def __init__(self, fingerprints: np.ndarray, key_mask: int = 0):
        self.key_mask = np.uint64(key_mask)
        self.fingerprints = fingerprints[
            np.lexsort((gray_rank(fingerprints), fingerprints & self.key_mask))
        ]
        self.levels: list[Level] = []
        and_bits = or_bits = self.fingerprints
        while len(and_bits) > 1:
            parent_and = _reduce_by_parent(np.bitwise_and, and_bits)
            parent_or = _reduce_by_parent(np.bitwise_or, or_bits)
            parent_diff_bits = np.repeat(parent_and ^ parent_or, FAN_OUT)[
                : len(and_bits)
            ]
            self.levels.append(
                Level(~(and_bits ^ or_bits) & parent_diff_bits, and_bits)
            )
            and_bits, or_bits = parent_and, parent_or
        self.levels.append(Level(~(and_bits ^ or_bits), and_bits))

    def components(self, max_distance: int) -> np.ndarray:
        """Label each fingerprint with the first fingerprint in its connected component.

        Two fingerprints share an edge if their key bits match and their Hamming distance is at most
        `max_distance`. The search also prunes subtrees already in the query's component, which avoids
        pairwise comparisons within dense clusters.
        """
        count = len(self.fingerprints)
        roots = np.arange(count)
        common_roots = self._common_roots(roots)
        stack = [
            (
                len(self.levels) - 1,
                np.arange(count),
                np.zeros(count, np.intp),
                np.zeros(count, np.uint8),
            )
        ]
        while stack:
            height, query, node, distance = stack.pop()
            if (num_batches := -(-len(query) // VISIT_BATCH_SIZE)) > 1:
                # Spread each query's visits across batches, so that edges found early prune the later batches.
                stack += [
                    (
                        height,
                        query[n::num_batches],
                        node[n::num_batches],
                        distance[n::num_batches],
                    )
                    for n in range(num_batches)
                ]
                continue

            level = self.levels[height]
            diff_bits = (self.fingerprints[query] ^ level.pattern[node]) & level.mask[
                node
            ]
            distance = distance + np.bitwise_count(diff_bits)
            is_candidate = (distance <= max_distance) & (diff_bits & self.key_mask == 0)
            is_candidate &= common_roots[height][node] != roots[query]
            query, node, distance = (
                query[is_candidate],
                node[is_candidate],
                distance[is_candidate],
            )
            if height > 0:
                children = node[:, None] * FAN_OUT + np.arange(FAN_OUT)
                # Each edge is found from its later endpoint, so skip subtrees that start at or after the query.
                parent, child = np.nonzero(
                    children * FAN_OUT ** (height - 1) < query[:, None]
                )
                stack.append(
                    (
                        height - 1,
                        query[parent],
                        children[parent, child],
                        distance[parent],
                    )
                )
            elif len(query):
                roots = _union_roots(roots, query, node)
                common_roots = self._common_roots(roots)
        return self.fingerprints[roots]

    def _common_roots(self, roots: np.ndarray) -> list[np.ndarray]:
        """Return, per level and node, the component root shared by all its members, or -1 if they differ."""
        min_roots = max_roots = roots
        common = [roots]
        for _ in self.levels[1:]:
            min_roots = _reduce_by_parent(np.minimum, min_roots)
            max_roots = _reduce_by_parent(np.maximum, max_roots)
            common.append(np.where(min_roots == max_roots, min_roots, -1))
        return common


def _reduce_by_parent(combine: np.ufunc, values: np.ndarray) -> np.ndarray:
    return combine.reduceat(values, np.arange(0, len(values), FAN_OUT))


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the union-find roots after merging each (`left`, `right`) pair."""
    roots = roots.copy()
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
