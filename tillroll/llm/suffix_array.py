"""Suffix array construction by Lyndon grouping (Baier, "Linear-time Suffix Sorting", CPM 2016).

The first phase groups suffixes by their longest Lyndon prefix, processing groups in descending
order. Each member points to the previous suffix in a smaller group. This extends that suffix's
Lyndon prefix and moves it to a new group directly above its old one. The second phase follows the
same pointers in ascending order to emit the members of each group. The algorithm needs no
alphabet renaming or recursion.

Each step depends on the previous one, so NumPy cannot vectorise within a single string. Instead,
each step is vectorised across thousands of short strings.
"""

from __future__ import annotations

import numpy as np

from tillroll.llm.workers import concat_ranges, runs

PLACED = -1


def build_suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of the strings `data[offsets[i]:offsets[i + 1]]`, as indices in `data`."""
    # Prefix each string with a sentinel smaller than any byte. Its slot represents the empty suffix.
    symbols = np.insert(data.astype(np.int16), offsets[:-1], -1)
    bounds = offsets + np.arange(len(offsets))
    sentinels = bounds[:-1]
    last_positions = bounds[1:] - 1
    string_ids = np.repeat(
        np.arange(len(sentinels), dtype=np.min_scalar_type(len(bounds))),
        np.diff(bounds),
    )

    groups = _SuffixGroups(symbols, string_ids)
    previous_smaller = _group_by_lyndon_prefix(groups, sentinels, last_positions)
    order = _emit_groups(groups.of, previous_smaller, sentinels, last_positions)
    return np.delete(order - string_ids - 1, sentinels)


class _SuffixGroups:
    """An ordered partition of the suffixes. A group's id is its lowest slot in the suffix array.

    Each group's members occupy a contiguous range of a shared append-only log. A suffix that changes
    group is appended again, and its stale entry is skipped when the old group is processed.
    """

    def __init__(self, symbols: np.ndarray, string_ids: np.ndarray):
        size = len(symbols)
        self.of, self.size, self._at_top_slot, self._log_start, self._log_length = (
            np.zeros((5, size), np.int32)
        )
        self._log = np.empty(2 * size, np.int32)
        self._logged = 0
        order = np.argsort(symbols, kind="stable")
        order = order[np.argsort(string_ids[order], kind="stable")]
        starts, ends = runs(string_ids.astype(np.int64) * 512 + symbols[order])
        self._open(order, starts, starts, ends - starts)

    def ending_at(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids of the groups whose highest slots are `slots`, and their members in position order."""
        group_ids = self._at_top_slot[slots].astype(np.intp)
        lengths = self._log_length[group_ids]
        entries = self._log[concat_ranges(self._log_start[group_ids], lengths)].astype(
            np.intp
        )
        return group_ids, entries[self.of[entries] == np.repeat(group_ids, lengths)]

    def promote(self, suffixes: np.ndarray, repeat_counts: np.ndarray) -> None:
        """Move `suffixes` to new groups at the top of their old ones, in ascending order of `repeat_counts`."""
        old_ids = self.of[suffixes].astype(np.intp)
        non_singletons = np.flatnonzero(self.size[old_ids] > 1)
        keys = old_ids[non_singletons] << 32 | repeat_counts[non_singletons]
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        starts, ends = runs(keys)
        old_ids = keys[starts] >> 32
        old_starts, old_ends = runs(old_ids)
        split_ids = old_ids[old_starts]
        self.size[split_ids] -= ends[old_ends - 1] - starts[old_starts]
        split_ids = split_ids[self.size[split_ids] > 0]
        self._at_top_slot[split_ids + self.size[split_ids] - 1] = split_ids
        new_ids = (
            old_ids
            + self.size[old_ids]
            + starts
            - np.repeat(starts[old_starts], old_ends - old_starts)
        )
        self._open(suffixes[non_singletons[order]], new_ids, starts, ends - starts)

    def _open(
        self,
        members: np.ndarray,
        group_ids: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> None:
        self.of[members] = np.repeat(group_ids, sizes)
        self.size[group_ids] = self._log_length[group_ids] = sizes
        self._at_top_slot[group_ids + sizes - 1] = group_ids
        self._log_start[group_ids] = self._logged + starts
        self._log[self._logged : self._logged + len(members)] = members
        self._logged += len(members)


def _group_by_lyndon_prefix(
    groups: _SuffixGroups, sentinels: np.ndarray, top_slots: np.ndarray
) -> np.ndarray:
    """Refine `groups` in descending order and return, for each suffix, the previous suffix in a smaller group."""
    size = len(groups.of)
    # Unprocessed suffixes form a doubly linked list, in which the previous smaller suffix is an adjacent node.
    prev_links = np.arange(-1, size, dtype=np.int32)
    next_links = np.arange(1, size + 1, dtype=np.int32)
    while (active := top_slots > sentinels).any():
        sentinels = sentinels[active]
        group_ids, members = groups.ending_at(top_slots[active])
        top_slots = group_ids - 1

        # Consecutive members are repeats of one Lyndon word, so all point to the first member's predecessor.
        predecessors = prev_links[members].astype(np.intp)
        run_bounds = np.flatnonzero(
            np.concatenate(([True], predecessors[1:] != members[:-1], [True]))
        )
        previous_smaller = predecessors[run_bounds[:-1]]
        repeat_counts = run_bounds[1:] - run_bounds[:-1]
        successors = next_links[members[run_bounds[1:] - 1]]
        next_links[previous_smaller], prev_links[successors] = (
            successors,
            previous_smaller,
        )
        prev_links[members] = np.repeat(previous_smaller, repeat_counts)
        groups.promote(previous_smaller, repeat_counts)
    return prev_links


def _emit_groups(
    suffix_to_group: np.ndarray,
    previous_smaller: np.ndarray,
    cursors: np.ndarray,
    last_positions: np.ndarray,
) -> np.ndarray:
    """Scan slots in ascending order. For each suffix, emit the suffixes whose Lyndon prefix ends just before it."""
    order = np.zeros(len(suffix_to_group) + 1, np.int32)
    next_free = np.arange(len(suffix_to_group), dtype=np.int32)
    suffix_to_group[cursors] = PLACED
    cursors = cursors.copy()
    suffixes = last_positions.copy()
    while len(cursors):
        pending = np.flatnonzero(suffix_to_group[suffixes] != PLACED)
        to_emit = suffixes[pending]
        group_ids = suffix_to_group[to_emit].astype(np.intp)
        slots = next_free[group_ids]
        order[slots], next_free[group_ids], suffix_to_group[to_emit] = (
            to_emit,
            slots + 1,
            PLACED,
        )
        suffixes[pending] = previous_smaller[to_emit]

        done = np.flatnonzero(suffix_to_group[suffixes] == PLACED)
        cursors[done] += 1
        suffixes[done] = order[cursors[done]] - 1
        if not (active := cursors <= last_positions).all():
            cursors = cursors[active]
            suffixes = suffixes[active]
            last_positions = last_positions[active]
    return order[:-1]
