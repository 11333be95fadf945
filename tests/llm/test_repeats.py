"""Tests for suffix arrays and substring deduplication against brute-force references."""

import hashlib
import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_rows_equal
from tests.llm.corpora import documents, generate_text
from tillroll.llm import queries
from tillroll.llm.repeats import remove_repeats
from tillroll.llm.suffix_array import build_suffix_arrays


def brute_force_remove_repeats(rows, window: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        kept_bytes = b"".join(
            data[slice(*run.span())] for run in re.finditer(b"\0+", duplicate_mask)
        )
        results.append(
            (
                doc_id,
                len(data),
                [run.span() for run in re.finditer(b"\1+", duplicate_mask)],
                kept_bytes,
            )
        )
    return results


def removed(spark, rows, *options) -> list[tuple]:
    results = remove_repeats(documents(spark, rows), *options).collect()
    return [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept_bytes))
        for row in results
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([b"a", b"b", b"ab", b"aab", b"\0", b"\xff"])).map(
            b"".join
        ),
        min_size=1,
    )
)
def test_suffix_arrays_match_naive_sort(strings):
    offsets = np.cumsum([0, *map(len, strings)])
    expected = [
        offset + n
        for offset, text in zip(offsets, strings)
        for n in sorted(range(len(text)), key=lambda n: text[n:])
    ]
    assert (
        build_suffix_arrays(
            np.frombuffer(b"".join(strings), np.uint8), offsets
        ).tolist()
        == expected
    )


def test_keeps_only_first_occurrence_of_duplicate_passage(spark):
    passage = generate_text(1, 60)
    long_text = generate_text(2, 30_000)
    rows = [
        (n, f"{generate_text(n, 20)} {passage} {generate_text(-n, 9)}")
        for n in range(10, 50)
    ]
    rows += [
        (-5, passage[40:]),
        (None, passage),
        (1, None),
        (2, ""),
        (3, "x" * 100),
        (4, "x" * 99),
        (5, "y" * 70_000),
    ]
    rows += [
        (6, "ñö" * 300),
        (7, long_text),
        (8, long_text[:90_000] + "!" + long_text[90_000:]),
        (9, generate_text(9, 30) * 3),
    ]
    rows += [
        (50, generate_text(99, 25)[:70]),
        (51, generate_text(99, 25)[70:]),
        (52, generate_text(99, 25)),
    ]
    assert_rows_equal(removed(spark, rows), brute_force_remove_repeats(rows, 100))


def test_splitting_skewed_anchors_preserves_results(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng = random.Random(4)
    rows = [
        (n, "".join(rng.choices(["a" * 9, "ab" * 5, "b", "c"], k=rng.randrange(25))))
        for n in range(150)
    ]
    assert_rows_equal(removed(spark, rows, 30, 5), brute_force_remove_repeats(rows, 30))


def test_documents_are_identified_by_id_and_text(spark):
    text = generate_text(1, 40)
    shared_text = "".join(f"{n:03}" for n in range(40))
    actual = removed(
        spark, [(1, text), (1, text), (2, f"<{shared_text}"), (2, f">{shared_text}")]
    )
    assert sorted((doc_id, spans) for doc_id, _, spans, _ in actual) == [
        (1, []),
        (1, []),
        (2, []),
        (2, [(1, 121)]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert removed(spark, []) == []


def test_query_hashes_deduplicated_text(spark, data_root):
    rows = (
        queries.read_table(spark, data_root / "sf0.001", "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (
            doc_id,
            num_bytes,
            num_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, num_bytes, spans, kept_bytes in brute_force_remove_repeats(
            rows, 100
        )
    ]
    assert_rows_equal(
        queries.repeated_passages(spark, str(data_root / "sf0.001")).collect(), expected
    )
