"""Tests for SimHash clustering, checked against a brute-force pairwise comparison."""

import random
import re

import numpy as np
import pytest
import xxhash

from tests.comparison import assert_rows_equal
from tests.llm.corpora import documents, generate_text
from tests.samples import table
from tillroll.llm import queries
from tillroll.llm.gray_index import GrayIndex, gray_rank
from tillroll.llm.simhash import (
    fingerprint,
    choose_key_masks,
    cluster_fingerprints,
    find_near_duplicates,
)


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[n : n + 4]) for n in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_components(
    fingerprints: list[int], labels: list[int], max_distance: int
) -> list[int]:
    codes = np.array([code % 2**64 for code in fingerprints], np.uint64)
    min_labels = np.array(labels)
    adjacency = np.bitwise_count(codes[:, None] ^ codes) <= max_distance
    while (
        (propagated := np.where(adjacency, min_labels, min_labels.max()).min(axis=1))
        != min_labels
    ).any():
        min_labels = propagated
    return min_labels.tolist()


def generate_clustered_fingerprints(count: int, seed: int) -> list[int]:
    """Generate distinct signed fingerprints in chains and clusters, with Hamming distances above and below four."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 2, 4, 4, 5, 32]))
        )
        fingerprints.append(rng.choice(fingerprints[-5:]) ^ flip_mask)
    return np.unique(np.array(fingerprints, np.uint64)).view(np.int64).tolist()


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \t",
        "One",
        "a b\x0bc",
        "A b c d E",
        "É x\xa0y\x1cz " * 9,
        generate_text(1, 70_000),
    ],
    ids=len,
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert fingerprint(text.encode()) == plain_fingerprint(text)


def test_adjacent_gray_codes_differ_by_one_bit():
    codes = np.argsort(gray_rank(np.arange(256, dtype=np.uint64)))
    assert set(np.bitwise_count(codes[1:] ^ codes[:-1])) == {1}


@pytest.mark.parametrize("distance", [0, 4, 9])
def test_index_stores_each_bit_once_and_matches_brute_force(distance):
    index = GrayIndex(
        np.array(generate_clustered_fingerprints(700, distance)).view(np.uint64)
    )
    positions = np.arange(len(index.fingerprints))
    masks = [
        level.mask[positions // 4**height] for height, level in enumerate(index.levels)
    ]
    assert set(np.bitwise_count(masks).sum(axis=0)) == {64} and set(
        np.bitwise_or.reduce(masks)
    ) == {2**64 - 1}
    expected = brute_force_components(index.fingerprints.tolist(), positions, distance)
    assert index.components(distance).tolist() == index.fingerprints[expected].tolist()


def test_dense_cluster_avoids_pairwise_comparison():
    assert set(GrayIndex(np.arange(2**17, dtype=np.uint64)).components(12)) == {0}


@pytest.mark.parametrize("count", [0, 10**8, 10**11])
def test_at_least_one_key_is_unchanged_by_four_bit_flips(count):
    rng = random.Random(count)
    masks = choose_key_masks(count, 4)
    flips = (sum(1 << bit for bit in rng.sample(range(64), 4)) for _ in range(2000))
    assert all(any(not mask & flip for mask in masks) for flip in flips)
    assert count >> min(mask.bit_count() for mask in masks) <= 2048


def test_oversized_shards_preserve_connected_components(spark):
    hashes = generate_clustered_fingerprints(400, 1)
    actual = cluster_fingerprints(
        table(spark, zip(hashes * 2), "fingerprint long"), 4, shard_rows=12
    ).collect()
    assert_rows_equal(
        actual,
        [
            pair
            for pair in zip(hashes, brute_force_components(hashes, hashes, 4))
            if pair[0] != pair[1]
        ],
    )


def test_grouping_handles_null_blank_and_duplicate_rows(spark, join_strategy):
    text = generate_text(5, 3000)
    rows = [
        (7, text),
        (7, text),
        (None, text.replace("k", "K")),
        (9, f"{text} more"),
        (3, None),
        (2, " "),
        (None, "b"),
    ]
    actual = (
        find_near_duplicates(documents(spark, rows))
        .select("doc_id", "component_id", "group_size", "kept")
        .collect()
    )
    duplicates = [
        (7, 7, 4, True),
        (7, 7, 4, True),
        (None, 7, 4, False),
        (9, 7, 4, False),
    ]
    assert_rows_equal(
        actual, [*duplicates, (3, 2, 2, False), (2, 2, 2, True), (None, None, 1, True)]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, data_root):
    ids, texts = zip(
        *queries.read_table(spark, data_root / "sf0.01", "documents")
        .select("doc_id", "text")
        .collect()
    )
    fingerprints = list(map(plain_fingerprint, texts))
    expected = zip(
        ids,
        (f"{code:016x}" for code in fingerprints),
        brute_force_components(fingerprints, ids, 4),
    )
    assert_rows_equal(
        [
            row[:3]
            for row in queries.near_duplicates(
                spark, str(data_root / "sf0.01")
            ).collect()
        ],
        expected,
    )
