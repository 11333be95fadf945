"""Split texts into fragments that co-locate identical byte windows, and find each window's first occurrence.

A window's anchor is its minimizer (Roberts et al., 2004): the substring with the lowest hash among its
first `num_candidates` substrings of `window - num_candidates + 1` bytes. It depends only on the window's
bytes. Adjacent windows usually share an anchor, and each such run forms a fragment. Hashes therefore
determine only which fragments are sorted together, never whether two windows are equal.

Passages and fragments are Arrow tables with the document's `id` and `key`, a `start` offset and `bytes`.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from tillroll.llm.suffix_array import build_suffix_arrays
from tillroll.llm.workers import to_binary_array, concat_ranges, flatten_bytes, runs

BLOCK_SIZE = 1 << 15
MAX_WINDOW_BYTES = 1 << 12
# Fragments that share an anchor and exceed this total size are split again with longer anchors.
STRING_BYTES = 2048
SORT_BATCH_BYTES = 1024**2
POSITION_SORT_KEYS = [("id", "ascending"), ("key", "ascending"), ("start", "ascending")]

_HASH_BASE = 0x9E3779B97F4A7C15
_POWERS = np.cumprod(np.full(BLOCK_SIZE, _HASH_BASE, np.uint64)) * np.uint64(_HASH_BASE)
_INVERSE_POWERS = np.cumprod(np.full(BLOCK_SIZE, pow(_HASH_BASE, -1, 2**64), np.uint64))
_PLACES = np.arange(BLOCK_SIZE, dtype=np.uint64)
_PLACE_MASK = np.uint64(BLOCK_SIZE - 1)


def reduce_reach(num_candidates: int) -> int:
    """Return the reach (the number of anchor candidates per window) for the next round of splitting.

    At 1, each fragment is a single window and is its own anchor.
    """
    return max(1, num_candidates // 8)


def locate_fragments(passages: pa.Table, window: int, num_candidates: int) -> pa.Table:
    """Return the location of each fragment of `passages`: id, key, start, the number of `windows`, and `anchor`."""
    data, offsets = flatten_bytes(passages["bytes"].combine_chunks())
    starts, counts, anchors = _find_minimizer_runs(
        data, offsets, window, num_candidates
    )
    return _to_document_positions(
        passages, offsets, starts, windows=counts, anchor=anchors
    )


def cut(passages: pa.Table, window: int, num_candidates: int) -> pa.Table:
    """Split `passages` into distinct fragments with their `anchor`, keeping the first occurrence of each."""
    passages = passages.sort_by(POSITION_SORT_KEYS)
    data, offsets = flatten_bytes(passages["bytes"].combine_chunks())
    starts, counts, anchors = _find_minimizer_runs(
        data, offsets, window, num_candidates
    )
    max_length = window + num_candidates - 1
    rows = sliding_window_view(
        np.append(data, np.zeros(max_length, np.uint8)), max_length
    )

    def extract_batch(batch: slice) -> pa.Table:
        lengths = counts[batch] + window - 1
        byte_mask = (
            np.arange(max_length, dtype=np.int16) < lengths.astype(np.int16)[:, None]
        )
        content = to_binary_array(
            rows[starts[batch]][byte_mask], np.append(0, np.cumsum(lengths))
        )
        return _deduplicate_fragments(
            _to_document_positions(
                passages, offsets, starts[batch], bytes=content, anchor=anchors[batch]
            )
        )

    # A run of one repeated byte yields a fragment at every offset, so deduplicate each batch as it is built.
    return _deduplicate_fragments(
        pa.concat_tables(
            extract_batch(slice(i, i + BLOCK_SIZE))
            for i in range(0, len(starts) + 1, BLOCK_SIZE)
        )
    )


def find_first_occurrences(
    fragments: pa.Table, window: int, num_candidates: int
) -> pa.Table:
    """Return the runs of windows that are first occurrences: id, key, start, windows.

    `fragments` must include every fragment of each anchor it contains.
    """
    results, to_sort, group_stats = [], [], []
    fragments = _deduplicate_fragments(fragments.sort_by(POSITION_SORT_KEYS))
    while len(fragments):
        fragments = fragments.select(["id", "key", "start", "bytes", "anchor"]).sort_by(
            "anchor"
        )
        lengths = pc.binary_length(fragments["bytes"]).to_numpy().astype(np.int64)
        starts, ends = runs(fragments["anchor"].to_numpy())
        group_counts = ends - starts
        group_bytes = np.add.reduceat(lengths, starts)
        is_singleton = group_counts == 1
        is_sortable = ~is_singleton & (
            (group_bytes <= STRING_BYTES) | (num_candidates == 1)
        )

        singleton_mask = np.repeat(is_singleton, group_counts)
        positions = fragments.select(["id", "key", "start"]).filter(singleton_mask)
        results.append(
            positions.append_column(
                "windows", pa.array(lengths[singleton_mask] - window + 1)
            )
        )
        to_sort.append(fragments.filter(np.repeat(is_sortable, group_counts)))
        group_stats.append(np.stack((group_counts, group_bytes))[:, is_sortable])
        num_candidates = reduce_reach(num_candidates)
        fragments = cut(
            fragments.filter(np.repeat(~is_singleton & ~is_sortable, group_counts)),
            window,
            num_candidates,
        )

    to_sort, (group_counts, group_bytes) = pa.concat_tables(
        to_sort, promote_options="default"
    ), np.hstack(group_stats)
    row_offsets = np.append(0, np.cumsum(group_counts))
    for low, high in zip(*runs(np.cumsum(group_bytes) // SORT_BATCH_BYTES)):
        results.append(
            _find_first_by_suffix_array(
                to_sort[row_offsets[low] : row_offsets[high]],
                group_bytes[low:high],
                window,
            )
        )
    return pa.concat_tables(results, promote_options="default")


def _find_first_by_suffix_array(
    fragments: pa.Table, group_bytes: np.ndarray, window: int
) -> pa.Table:
    """Find each window's first occurrence using one suffix array per anchor, in which equal windows are adjacent.

    Each anchor's fragments must be sorted by document position.
    """
    data, offsets = flatten_bytes(fragments["bytes"].combine_chunks())
    suffixes = build_suffix_arrays(data, np.append(0, np.cumsum(group_bytes)))
    suffixes = suffixes[_window_start_mask(offsets, window)[suffixes]]
    contents = np.ndarray(len(data) - window + 1, f"S{window}", data, strides=(1,))[
        suffixes
    ]
    first_positions = np.sort(np.minimum.reduceat(suffixes, runs(contents)[0]))
    starts, ends = runs(first_positions - np.arange(len(first_positions)))
    return _to_document_positions(
        fragments, offsets, first_positions[starts], windows=ends - starts
    )


def _find_minimizer_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, num_candidates: int
) -> np.ndarray:
    """Return a three-row array of each fragment's start offset in `data`, window count and anchor hash."""
    is_window_start = _window_start_mask(offsets, window)
    anchor_bytes = window - num_candidates + 1
    results = [np.empty((3, 0), np.int64)]
    for block_start in range(0, len(data) - window + 1, BLOCK_SIZE - window + 1):
        block = data[block_start : block_start + BLOCK_SIZE]
        prefix_sums = np.cumulative_sum(
            block * _POWERS[: len(block)], include_initial=True
        )
        hashes = prefix_sums[anchor_bytes:] - prefix_sums[:-anchor_bytes]
        hashes *= _INVERSE_POWERS[: len(hashes)]
        minimizers = hashes & ~_PLACE_MASK | _PLACES[: len(hashes)]
        span = 1
        while span < num_candidates:
            step = min(span, num_candidates - span)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            span = span + step
        is_valid = is_window_start[block_start : block_start + len(minimizers)]
        starts, ends = runs(np.where(is_valid, minimizers, ~np.uint64(0)))
        starts, ends = starts[is_valid[starts]], ends[is_valid[starts]]
        results.append(
            np.stack(
                (
                    starts + block_start,
                    ends - starts,
                    hashes[minimizers[starts] & _PLACE_MASK].view(np.int64),
                )
            )
        )
    return np.hstack(results)


def _window_start_mask(offsets: np.ndarray, window: int) -> np.ndarray:
    """Return a mask of the byte positions where a full window can start without crossing a text boundary."""
    mask = np.ones(offsets[-1], bool)
    tail_lengths = np.minimum(np.diff(offsets), window - 1)
    mask[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = False
    return mask


def _to_document_positions(
    table: pa.Table, offsets: np.ndarray, positions: np.ndarray, **extra_columns
) -> pa.Table:
    """Convert positions in the flattened bytes of `table` to document positions (id, key, start)."""
    row = np.searchsorted(offsets, positions, side="right") - 1
    start = table["start"].to_numpy()[row] + positions - offsets[row]
    return pa.table(
        {
            "id": table["id"].take(row),
            "key": table["key"].take(row),
            "start": start,
            **extra_columns,
        }
    )


def _deduplicate_fragments(fragments: pa.Table) -> pa.Table:
    """Keep the first row for each distinct `bytes` value."""
    codes = fragments["bytes"].combine_chunks().dictionary_encode().indices.to_numpy()
    return fragments.take(runs(np.maximum.accumulate(codes))[0])
