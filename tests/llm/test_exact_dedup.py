"""Tests for exact deduplication and its extendible hash index."""

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal
from tests.llm.corpora import assert_matches_corpus_sql, documents, generate_text
from tests.samples import table
from tillroll.llm import queries, queries_sql
from tillroll.llm.exact_dedup import build_index, find_exact_duplicates
from tillroll.llm.hash_directory import Bucket, Directory


def brute_force_duplicates(rows) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        groups[
            hashlib.sha256(
                re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()
            ).hexdigest()
        ].append(doc_id)
    return [
        (doc_id, ids[0], len(ids), n == 0, digest)
        for digest, ids in groups.items()
        for n, doc_id in enumerate(ids)
    ]


@pytest.mark.parametrize(
    ("page_bytes", "key_bits"), [(10**8, 63), (20_000, 63), (20_000, 2)]
)
def test_groups_match_brute_force_regardless_of_page_size_and_collisions(
    spark, page_bytes, key_bits
):
    rows = [
        (n, generate_text(n % 70, 30) if n % 3 else generate_text(-1, 200))
        for n in range(300)
    ]
    rows += [
        (400, None),
        (401, ""),
        (402, " "),
        (403, "\n\t"),
        (404, "a b"),
        (405, "a\x0b\x0c\r b"),
        (406, "a\xa0b"),
    ]
    rows += [
        (407, "A b"),
        (None, "a b"),
        (None, "unnamed"),
        (None, "unnamed"),
        *[(0, generate_text(-1, 200))] * 40,
    ]
    rows += [
        (408, generate_text(1, 30_000)),
        (409, generate_text(1, 30_000) + "!"),
        (-409, generate_text(1, 30_000)),
        (404, "same id"),
    ]
    result_df = find_exact_duplicates(
        documents(spark, rows), page_bytes, key_bits
    ).drop("row_key")
    assert_rows_equal(result_df.collect(), brute_force_duplicates(rows))


def test_directory_doubles_only_when_splitting_bucket_at_global_depth():
    directory = Directory(key_bits=8)
    low, high = directory.split(Bucket(0, 0))
    directory.split(low)
    assert directory.slots == [(0, 2), (1, 2), high, high]
    directory.split(high)
    assert (directory.depth, directory.slots) == (
        2,
        [(prefix, 2) for prefix in range(4)],
    )


def test_splits_only_overflowing_buckets_to_required_depth(spark):
    directory = Directory(key_bits=12)
    directory.grow(
        table(spark, [(0, 6), (1, 6), (4000, 6)], "key long, load long"),
        total=18,
        capacity=10,
    )
    assert directory.buckets == [(0, 12), *((1, depth) for depth in range(12, 0, -1))]


def test_hot_key_is_distributed_across_pages(spark):
    docs = spark.range(9000).select(
        F.col("id").alias("doc_id"), F.expr("string(IF(id % 3 = 0, 0, id)) AS text")
    )
    assert (
        max(
            row["count"]
            for row in build_index(docs, 40_000).groupBy("page").count().collect()
        )
        < 700
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, data_root):
    result_df = queries.exact_duplicates(spark, str(data_root / "sf0.01"))
    assert_matches_corpus_sql(
        result_df, queries_sql.EXACT_DUPLICATES_SQL, data_root / "sf0.01"
    )
