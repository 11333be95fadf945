"""Test the distributed primitives against brute-force results on inputs with many ties and skewed keys."""

import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import accumulate, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal
from tests.samples import table
from tillroll.scale.components import connected_components
from tillroll.scale.cooccurrence import top_cooccurring_items
from tillroll.scale.distributions import Distribution, fixed_histogram, tally
from tillroll.scale.expansion import fill_missing_months, replicate_rows
from tillroll.scale.joins import fits_broadcast, lookup_join
from tillroll.scale.ordering import SortedRanges
from tillroll.scale.parallel import map_concurrently


def max_partition_share(df) -> float:
    sizes = [
        row[1]
        for row in df.withColumn("Task", F.spark_partition_id())
        .groupBy("Task")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def make_distribution(spark, values) -> Distribution:
    return Distribution(
        tally(
            table(spark, [(value,) for value in values], "x decimal(20,3)"), {"x": "x"}
        )
    )


@pytest.mark.parametrize("ranges", ["1", "17"])
def test_ranks_and_running_totals_continue_across_partitions(spark, configure, ranges):
    configure("spark.sql.shuffle.partitions", ranges)
    rng = random.Random(3)
    rows = [
        (rng.choice("aaaab"), rng.choice([1, 1, 1, 2, 9]), key, rng.randrange(1, 9))
        for key in range(400)
    ]
    sorted_ranges = SortedRanges(
        table(spark, rows, "g string, v int, k int, w long"),
        ["v", "k"],
        by=["g"],
        weight="w",
    )

    expected = []
    for group in "ab":
        group_rows = sorted(row for row in rows if row[0] == group)
        totals = list(accumulate(row[3] for row in group_rows))
        expected += [
            (row[2], i + 1, totals[i], len(group_rows), totals[-1])
            for i, row in enumerate(group_rows)
        ]
    assert_rows_equal(
        sorted_ranges.ranked()
        .select("k", "Rank", "RunningTotal", "RowCount", "Total")
        .collect(),
        expected,
    )

    median_keys = {
        next(row[0] for row in expected if row[4] == total and row[2] >= total / 2)
        for *_, total in expected
    }
    actual = (
        sorted_ranges.reaching({"half": "Total / 2", "never": "Total + 1"})
        .select("k", "Mark")
        .collect()
    )
    assert_rows_equal(actual, [(key, "half") for key in median_keys])


def test_quantiles_interpolate(spark):
    quartiles = make_distribution(spark, map(Decimal, [4, 1, 3, 2])).quantiles(
        {"a": 25, "b": 50, "c": 75, "d": 100}
    )
    assert quartiles.collect() == [("x", 1.75, 2.5, 3.25, 4)]


def test_summary_is_numerically_stable_for_large_close_values(spark):
    offsets = np.random.default_rng(5).geometric(0.05, 2000)
    values = [Decimal(10**12 + int(offset)) for offset in offsets] + [None]
    summary, empty_summary = (
        make_distribution(spark, values)
        .summary(expected=[("x",), ("y",)])
        .orderBy("Measure")
        .collect()
    )
    assert summary.ValueCount == 2000
    assert summary.StdDev == pytest.approx(offsets.std(ddof=1), rel=1e-12)
    assert [
        summary[name] - 10**12 for name in ("Minimum", "Q1", "Median", "Q3", "Maximum")
    ] == list(np.percentile(offsets, [0, 25, 50, 75, 100]))
    assert empty_summary == ("y", 0, *[None] * 7)


def test_mean_and_stddev_round_half_to_even(spark):
    summary = make_distribution(spark, map(Decimal, ["1", "1.015", "1.030"])).summary(
        [("x",)], places={"x": 2}
    )
    assert summary.select("Mean", "StdDev").collect() == [(1.02, 0.02)]


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    box = make_distribution(
        spark, map(Decimal, ["-2.001", 4, 4, 5, 6, 7, 8, 8, 14])
    ).box()
    assert box.select(
        "LowerWhisker", "UpperWhisker", "LowOutliers", "HighOutliers"
    ).collect() == [(4, 14, 1, 0)]


def test_whiskers_are_clamped_to_quartiles(spark):
    box = make_distribution(spark, map(Decimal, [1, 1, 1, 101])).box()
    assert box.select("Q3", "UpperWhisker", "HighOutliers").collect() == [(26, 26, 1)]


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        (
            ["0.1", "0.2", "0.3", "0.4"],
            [(1, 0.1, 0.2, 1), (2, 0.2, 0.3, 1), (3, 0.3, 0.4, 2)],
        ),
        (
            ["7", "7"],
            [
                (1, 6.5, 6.5 + 1 / 3, 0),
                (2, 6.5 + 1 / 3, 6.5 + 2 / 3, 2),
                (3, 6.5 + 2 / 3, 7.5, 0),
            ],
        ),
        ([], []),
    ],
)
def test_histogram_edges_are_exact(spark, values, expected):
    assert_rows_equal(
        make_distribution(spark, map(Decimal, values))
        .histogram(3)
        .drop("Measure")
        .collect(),
        expected,
    )


def test_fixed_histogram_counts_overflow_in_last_bin(spark):
    counts = fixed_histogram(
        table(spark, [(19,), (20,), (500,), (None,)], "x long"),
        "x",
        low=0,
        high=20,
        bins=20,
    )
    assert [row.Count for row in counts.orderBy("Bin").collect()] == [0] * 19 + [3]


@pytest.mark.parametrize("key_type", ["long", "string"])
def test_lookup_join_matches_left_join(spark, join_strategy, key_type):
    keys = [1] * 50 + [None] * 20 + [99] * 30 + list(range(12))
    facts = table(spark, enumerate(keys), "n long, k long").withColumn(
        "k", F.col("k").cast(key_type)
    )
    dimension = spark.range(10).select(
        F.col("id").cast(key_type).alias("k"), F.nullif("id", F.lit(2)).alias("v")
    )
    assert_rows_equal(
        lookup_join(facts, dimension, "k", hot_keys=2).collect(),
        facts.join(dimension, "k", "left").collect(),
    )


def test_lookup_join_avoids_skew_from_hot_and_null_keys(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.shuffle.partitions", "16")
    facts = spark.range(30_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS k", "id"
    )
    assert (
        max_partition_share(
            lookup_join(
                facts, spark.range(30_000).selectExpr("id AS k", "-id AS v"), "k"
            )
        )
        < 0.1
    )


@pytest.mark.parametrize(
    ("limit", "fits"), [("1k", False), ("2KB", True), ("1300b", True), ("-1", False)]
)
def test_broadcast_size_estimate_includes_string_length(spark, configure, limit, fits):
    configure("spark.sql.autoBroadcastJoinThreshold", limit)
    assert fits_broadcast(table(spark, [("x" * 1200,), (None,)], "text string")) is fits


def test_replicate_rows_distributes_copies_across_partitions(spark):
    copies = replicate_rows(
        table(spark, [("hot", 1001), ("cold", 1)], "k string, n long"),
        "n",
        "Copy",
        chunk=10,
    )
    assert_rows_equal(
        copies.select("k", "Copy").collect(),
        [("cold", 1)] + [("hot", n + 1) for n in range(1001)],
    )
    assert max_partition_share(copies) < 0.5


def test_missing_months_are_zero_filled_or_forward_filled(spark):
    series = table(
        spark, [(1, 5, "a"), (4, 6, "b")], "Month int, Amount long, Label string"
    )
    filled = fill_missing_months(series, zeros=["Amount"], until=F.lit(5)).collect()
    assert_rows_equal(
        filled, [(1, 5, "a"), (2, 0, "a"), (3, 0, "a"), (4, 6, "b"), (5, 0, "b")]
    )


def test_connected_components_handles_long_chains_hubs_and_cycles(spark, join_strategy):
    rng = random.Random(8)
    shuffled = rng.sample(range(200, 300), 100)
    edges = (
        [(n, n + 1) for n in range(130)]
        + list(zip(shuffled, shuffled[1:]))
        + [(399, n) for n in range(300, 399)]
    )
    edges += [(500, 501), (501, 502), (502, 500), (501, 500), (600, 600), (700, None)]
    expected_roots = {n: 0 for n in range(131)} | {
        n: n // 100 * 100 for n in [*range(200, 400), 501, 502]
    }
    actual = connected_components(table(spark, edges, "a long, b long")).collect()
    assert_rows_equal(
        actual, [(node, root) for node, root in expected_roots.items() if node != root]
    )


def brute_force_cooccurrences(baskets: list[set[str]], n: int) -> list[tuple]:
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = defaultdict(Counter)
    for basket in baskets:
        for item, other in permutations(basket, 2):
            pair_counts[item][other] += 1
    ranked = {
        item: sorted(counts.items(), key=lambda pair: (-pair[1], pair[0]))
        for item, counts in pair_counts.items()
    }
    return [
        (item, rank, other, pair_count, item_counts[item], item_counts[other])
        for item, cooccurrences in ranked.items()
        for rank, (other, pair_count) in enumerate(cooccurrences[:n], start=1)
    ]


@pytest.mark.parametrize(
    ("large_baskets", "large_basket", "stripe_work"),
    [(0, 2000, 10**6), (1, 10, 10**6), (3, 10, 7), (70, 10, 4000)],
    ids=["plain", "one giant", "giants and split items", "two words of giants"],
)
def test_companions_equal_counting_all_pairs(
    spark, join_strategy, large_baskets, large_basket, stripe_work
):
    rng = random.Random(large_baskets)
    items = [f"{n}" for n in range(80)] + [
        "",
        "\N{WRAPPED PRESENT}",
        "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
    ]
    baskets = [
        {*rng.sample(items[30:], rng.randrange(1, 6)), *["hot"][: n % 2]}
        for n in range(70)
    ] + [{"alone"}]
    baskets += [
        set(rng.sample(items, rng.randrange(12, 70))) for _ in range(large_baskets)
    ]
    basket_items = [(n, item) for n, basket in enumerate(baskets) for item in basket]
    result = top_cooccurring_items(
        table(spark, basket_items, "Basket long, Item string"),
        4,
        large_basket,
        stripe_work,
    )
    columns = [
        "Item",
        "Place",
        "Companion",
        "Shared",
        "ItemBaskets",
        "CompanionBaskets",
    ]
    assert_rows_equal(
        result.select(columns).collect(), brute_force_cooccurrences(baskets, 4)
    )


def test_basket_containing_all_items_avoids_pair_explosion(spark):
    # Enumerating this basket's 2.5 billion pairs would be too slow for a test.
    result = top_cooccurring_items(
        spark.range(50_000).selectExpr("0L AS Basket", "id AS Item"), 2
    )
    assert_rows_equal(
        result.groupBy("Companion").count().collect(),
        [(0, 49_999), (1, 49_999), (2, 2)],
    )


def test_cooccurrence_handles_large_baskets_spanning_multiple_tiles(spark, monkeypatch):
    monkeypatch.setattr("tillroll.scale.cooccurrence.TILE_ITEMS", 9)
    test_companions_equal_counting_all_pairs(
        spark, None, large_baskets=12, large_basket=10, stripe_work=40
    )


def test_many_large_baskets_avoid_pair_explosion(spark):
    # Twenty baskets of 12,000 items, each overlapping the next by half, have 2.9 billion pairs.
    basket_items = spark.range(240_000).selectExpr(
        "id div 12000 AS Basket", "id div 12000 * 6000 + id % 12000 AS Item"
    )
    assert_rows_equal(
        top_cooccurring_items(basket_items, 1).groupBy("Shared").count().collect(),
        [(1, 12_000), (2, 114_000)],
    )


def test_map_concurrently_completes_remaining_jobs_before_raising(spark):
    completed = []

    def job(number: int) -> None:
        completed.append(1 // number)

    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, job, range(20))
    assert len(completed) == 19


def test_basket_replication_across_stripes_does_not_grow_with_batch_count(
    spark, monkeypatch
):
    captured = []
    monkeypatch.setattr(
        "tillroll.scale.cooccurrence.spread",
        lambda stripes, *_: captured.append(stripes) or stripes,
    )
    basket_items = spark.range(8_000).selectExpr(
        "id div 200 AS Basket", "id % 200 AS Item"
    )
    result = top_cooccurring_items(basket_items, 1, stripe_work=7_000)
    assert_rows_equal(
        result.groupBy("Companion", "Shared").count().collect(),
        [(0, 40, 199), (1, 40, 1)],
    )
    assert captured[0].count() <= 40 * max(8, 4 * spark.sparkContext.defaultParallelism)
