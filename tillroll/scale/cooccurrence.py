"""Exact top-N item co-occurrence for baskets of any size, without materializing all pairs.

The counts are the item-by-basket matrix times its transpose, computed in stripes. Items are partitioned
into ranges of equal cost; each stripe's task receives the baskets containing its items as arrays, counts
in memory and returns only the top co-occurring items. A basket is shuffled once per stripe it overlaps,
so stripes are few and wide, and are processed in batches. Two sources of skew need special handling:

* An item that appears in a large share of the baskets. Its baskets are distributed across several tasks,
  and the partial counts are then summed.
* A basket that contains a large share of the items, whose cost is quadratic in its size. These oversized
  baskets (indexed by the Giant column) are not expanded into pairs. Each item has a bitset with one bit per
  oversized basket, stored in as many words as needed. The number of oversized baskets that two items
  share is the popcount of the bitwise AND of their bitsets.

The UDFs are closures, which are serialized by value, so executors do not need this package installed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions.exact import total, integer_divide
from tillroll.scale.joins import lookup_join
from tillroll.scale.ordering import SortedRanges, top_n, top_n_per_group
from tillroll.scale.parallel import spread
from tillroll.sources.scratch import checkpoint, materialize_to_parquet

WORD_BITS = 64
# Cost per bitset word: the overhead on a pair counted in a stripe, and one comparison in an oversized basket.
WORD_COST_IN_STRIPES = 1 / 8
WORD_COST_IN_GIANTS = 1 / 64
TILE_ITEMS, TILE_ROWS_AT_ONCE = 16_384, 16
# Batches per stripe when item codes have no bitsets. Stripes hold fewer batches as bitsets grow.
BATCHES_PER_STRIPE = 32
# Fixed size overhead of a stripe row, measured in item codes, regardless of basket size.
ROW_WORK = 8

_PAIR_COUNTS_SCHEMA = schemas.schema(
    Code=schemas.LONG, Other=schemas.LONG, Counted=schemas.LONG, InGiants=schemas.LONG
)


def top_cooccurring_items(
    basket_items: DataFrame,
    n: int,
    size_threshold: int = 2_000,
    stripe_work: int = 2_000_000,
) -> DataFrame:
    """Return the `n` items that share the most baskets with each item, breaking ties by ascending item.

    `basket_items` must contain distinct (Basket, Item) rows and is scanned several times. The result has Item,
    Place, Companion and four basket counts: Shared, ItemBaskets, CompanionBaskets and AllBaskets.
    `size_threshold` and `stripe_work` bound the size of arrays, batches and tasks; they never change the result.
    """
    sizes = checkpoint(basket_items.groupBy("Basket").agg(F.count("*").alias("Size")))
    num_oversized = _count_bitset_baskets(sizes, size_threshold)
    num_words = math.ceil(num_oversized / WORD_BITS)
    oversized = top_n(sizes, [F.desc("Size"), "Basket"], num_oversized).select(
        "Basket", (F.col("Place") - 1).alias("Giant")
    )
    with_sizes = materialize_to_parquet(
        lookup_join(
            lookup_join(basket_items, sizes, "Basket"), checkpoint(oversized), "Basket"
        )
    )
    items = _encode_items(
        with_sizes,
        num_words,
        stripe_work * max(1, BATCHES_PER_STRIPE // (1 + 3 * num_words)),
    )

    regular_rows = with_sizes.filter(F.col("Giant").isNull() & (F.col("Size") > 1))
    code_type = "int" if items.count() < 2**31 else "long"
    stripes = _build_stripes(
        lookup_join(regular_rows, items.drop("Baskets"), "Item"),
        num_words,
        size_threshold,
        code_type,
    )
    # Keep n + 1 candidates because self-pairs are not filtered out until the final aggregation.
    counter = _make_stripe_counter(num_words, n + 1, stripe_work)
    counts = (
        spread(stripes, "Stripe")
        .groupBy("Stripe", "IsPartial")
        .applyInArrow(counter, _PAIR_COUNTS_SCHEMA)
    )
    if num_oversized:
        counts = counts.unionByName(
            _bitset_candidates(items, with_sizes, num_words, n + 1)
        )

    shared_count = (F.sum("Counted") + F.max("InGiants")).alias("Shared")
    totals = counts.filter("Code != Other").groupBy("Code", "Other").agg(shared_count)
    item_lookup = items.select("Code", "Item", "Baskets")
    top_pairs = top_n_per_group(totals, ["Code"], [F.desc("Shared"), "Other"], n)
    with_items = checkpoint(
        top_pairs.join(item_lookup.toDF("Code", "Item", "ItemBaskets"), "Code")
    )
    decoded_pairs = lookup_join(
        with_items, item_lookup.toDF("Other", "Companion", "CompanionBaskets"), "Other"
    )
    return decoded_pairs.drop("Code", "Other").withColumn(
        "AllBaskets", F.lit(sizes.count())
    )


def _count_bitset_baskets(sizes: DataFrame, size_threshold: int) -> int:
    """Return how many of the largest baskets are cheaper to process as bitsets.

    The size histogram is safe to collect: n lines yield at most sqrt(2n) distinct basket sizes.
    """
    histogram = sorted(sizes.groupBy("Size").count().collect(), reverse=True)
    total_pairs = sum(size**2 * num_baskets for size, num_baskets in histogram)
    costs = {0: total_pairs}
    num_oversized = 0
    oversized_pairs = 0
    for size, num_baskets in (row for row in histogram if row.Size > size_threshold):
        num_oversized = num_oversized + num_baskets
        oversized_pairs = oversized_pairs + size**2 * num_baskets
        word_cost = (
            total_pairs - oversized_pairs
        ) * WORD_COST_IN_STRIPES + oversized_pairs * WORD_COST_IN_GIANTS
        costs[num_oversized] = (
            total_pairs
            - oversized_pairs
            + math.ceil(num_oversized / WORD_BITS) * word_cost
        )
    return min(costs, key=costs.get)


def _encode_items(
    basket_items: DataFrame, num_words: int, stripe_work: int
) -> DataFrame:
    """Return each Item with its basket count, its rank as Code, its bitset and its assigned stripes."""
    words = (
        F.expr(f"bit_or(IF(Giant div {WORD_BITS} = {i}, 1L << Giant % {WORD_BITS}, 0))")
        for i in range(num_words)
    )
    items = basket_items.groupBy("Item").agg(
        F.count("*").alias("Baskets"),
        F.array(*words).cast("array<long>").alias("Bits"),
        total(F.col("Size") + ROW_WORK, F.col("Giant").isNull()).alias("Work"),
    )
    parallelism = basket_items.sparkSession.sparkContext.defaultParallelism
    budget = F.least(
        F.lit(stripe_work), integer_divide(F.col("Total"), 4 * parallelism) + 1
    )
    return checkpoint(
        SortedRanges(items, ["Item"], weight="Work")
        .ranked()
        .select(
            "Item",
            "Baskets",
            "Bits",
            F.col("Rank").alias("Code"),
            integer_divide(F.col("RunningTotal") - F.col("Work"), budget).alias(
                "FirstStripe"
            ),
            F.greatest(integer_divide(F.col("Work"), budget), F.lit(1)).alias(
                "Stripes"
            ),
        )
    )


def _build_stripes(
    basket_items: DataFrame, num_words: int, chunk_size: int, code_type: str
) -> DataFrame:
    """Build one row per stripe and basket chunk.

    Items lists the stripe's items in the basket, and Others lists the chunk's items.
    Both arrays encode each item as its code followed by its bitset words.
    """

    def collect_items(condition: Column) -> Column:
        if not num_words:
            return F.collect_list(F.when(condition, F.col("Code").cast(code_type)))
        return F.flatten(
            F.collect_list(F.when(condition, F.array_prepend("Bits", F.col("Code"))))
        )

    num_chunks = integer_divide(F.col("Size") - 1, chunk_size) + 1
    chunk_keys = ["Basket", "Piece"]
    per_stripe = (
        basket_items.withColumn(
            "Piece", F.explode(F.sequence(F.lit(0), num_chunks - 1))
        )
        .select(
            *chunk_keys,
            "Code",
            "Bits",
            (F.pmod(F.hash("Code"), num_chunks) == F.col("Piece")).alias("IsInPiece"),
            (F.col("FirstStripe") + F.pmod(F.xxhash64(*chunk_keys), "Stripes")).alias(
                "Stripe"
            ),
            (F.col("Stripes") > 1).alias("IsPartial"),
        )
        .repartition(*chunk_keys)
        .groupBy(*chunk_keys, "Stripe", "IsPartial")
        .agg(
            collect_items(F.lit(True)).alias("Items"),
            collect_items(F.col("IsInPiece")).alias("InPiece"),
        )
    )
    chunk_items = F.flatten(
        F.collect_list("InPiece").over(Window.partitionBy(chunk_keys))
    )
    return per_stripe.select(
        "Stripe", "IsPartial", "Items", chunk_items.alias("Others")
    )


def _make_stripe_counter(
    num_words: int, top_k: int, batch_size: int
) -> Callable[[tuple, pa.Table], pa.Table]:
    def unpack_items(lists: pa.ChunkedArray) -> tuple[np.ndarray, ...]:
        """Return the item count of each list, the flattened item codes, and the bitsets indexed by [word, code]."""
        lists = lists.combine_chunks()
        entries = lists.flatten().to_numpy().reshape(-1, 1 + num_words)
        codes = entries[:, 0]
        bitsets = np.zeros((int(codes.max(initial=0)) + 1, num_words), np.int64)
        if num_words:
            bitsets[codes] = entries[:, 1:]
        return (
            lists.value_lengths().to_numpy().astype(np.int64) // (1 + num_words),
            codes,
            bitsets.T,
        )

    def iter_pair_counts(
        items: np.ndarray,
        ends: np.ndarray,
        lengths: np.ndarray,
        others: np.ndarray,
        stride: int,
    ) -> Iterator:
        """Yield batches of pair IDs (item * `stride` + other) and counts, with all of an item's pairs in one batch.

        Entry i of the sorted `items` is paired with `others[ends[i] - lengths[i]:ends[i]]`.
        """
        bounds = [
            0,
            *(np.flatnonzero(np.diff(lengths.cumsum() // batch_size)) + 1),
            len(items),
        ]
        pending_ids = pending_counts = np.empty(0, np.int64)
        for start, stop in pairwise(bounds):
            batch_lengths = lengths[start:stop]
            other_idx = np.repeat(
                ends[start:stop] - batch_lengths.cumsum(), batch_lengths
            ) + np.arange(batch_lengths.sum())
            pairs = (
                np.repeat(items[start:stop] * stride, batch_lengths) + others[other_idx]
            )
            pair_ids, counts = np.unique(
                np.concatenate([pending_ids, pairs]), return_counts=True
            )
            counts[np.searchsorted(pair_ids, pending_ids)] += pending_counts - 1
            num_complete = (
                np.searchsorted(pair_ids, items[stop] * stride)
                if stop < len(items)
                else len(pair_ids)
            )
            pending_ids = pair_ids[num_complete:]
            pending_counts = counts[num_complete:]
            yield pair_ids[:num_complete], counts[:num_complete]

    def count_stripe(key: tuple, stripe: pa.Table) -> pa.Table:
        item_lengths, items, item_bitsets = unpack_items(stripe["Items"])
        other_lengths, others, other_bitsets = unpack_items(stripe["Others"])
        item_order = np.argsort(items, kind="stable")
        stride = other_bitsets.shape[1]
        items = items[item_order].astype(np.int64)
        row_idx = np.repeat(np.arange(len(other_lengths)), item_lengths)[item_order]

        batches, (_, is_partial) = [], key
        for pair_ids, counts in iter_pair_counts(
            items,
            other_lengths.cumsum()[row_idx],
            other_lengths[row_idx],
            others,
            stride,
        ):
            item, other = np.divmod(pair_ids, stride)
            bitset_counts = np.zeros_like(counts)
            for item_word, other_word in zip(item_bitsets, other_bitsets):
                bitset_counts += np.bitwise_count(
                    (item_word[item] & other_word[other]).view(np.uint64)
                )

            # An item split across several stripes can only be ranked after its partial counts are summed.
            batch = pa.table(
                [item, other, counts, bitset_counts], _PAIR_COUNTS_SCHEMA.names
            )
            if not is_partial.as_py():
                rank_order = np.lexsort((-(counts + bitset_counts), item))
                batch = batch.take(
                    rank_order[
                        np.arange(len(item)) - np.searchsorted(item, item) < top_k
                    ]
                )
            batches.append(batch)
        return pa.concat_tables(batches).combine_chunks()

    return count_stripe


def _bitset_candidates(
    items: DataFrame, basket_items: DataFrame, num_words: int, top_k: int
) -> DataFrame:
    """Return pairs that could rank in the `top_k` on oversized baskets alone, which the stripes may miss.

    Items with identical bitsets are interchangeable here, so one query item represents each bitset, and only
    the `top_k` lowest codes per bitset can win a tie. Comparisons run within each oversized basket.
    """
    bitset_items = items.filter(F.exists("Bits", lambda word: word != 0)).select(
        "Item", "Code", "Bits"
    )
    lowest_codes = materialize_to_parquet(
        top_n_per_group(bitset_items, ["Bits"], ["Code"], top_k)
    )
    oversized_rows = basket_items.filter(F.col("Giant").isNotNull())
    memberships = materialize_to_parquet(
        lowest_codes.join(oversized_rows, "Item").select(
            "Giant", "Code", "Bits", "Place"
        )
    )
    chunk_counts = checkpoint(
        memberships.groupBy("Giant").agg(
            F.ceil(F.count("*") / TILE_ITEMS).alias("Pieces")
        )
    )

    chunk_id = F.pmod(F.xxhash64("Code"), "Pieces")
    all_chunk_ids = F.explode(F.sequence(F.lit(0), F.col("Pieces") - 1))
    tile_keys = ["Giant", "Row", "Column"]
    chunked = lookup_join(memberships, chunk_counts, "Giant")
    queries = chunked.filter("Place = 1").select(
        "Giant", chunk_id.alias("Row"), all_chunk_ids.alias("Column"), "Code", "Bits"
    )
    candidates = chunked.select(
        "Giant", all_chunk_ids.alias("Row"), chunk_id.alias("Column"), "Code", "Bits"
    )
    tiles = queries.withColumn("Asks", F.lit(True)).unionByName(
        candidates.withColumn("Asks", F.lit(False))
    )
    tile_matches = (
        spread(tiles, *tile_keys)
        .groupBy(tile_keys)
        .applyInArrow(
            _make_tile_matcher(num_words, top_k), "Code long, Best array<long>"
        )
    )

    # Each match is [negated shared basket count, candidate code], so an ascending sort puts the best first.
    matches = F.transform(
        F.sequence(F.lit(1), F.size("Best"), F.lit(2)),
        lambda pos: F.slice("Best", pos, 2),
    )
    top_matches = F.slice(
        F.sort_array(F.array_distinct(F.flatten(F.collect_list(matches)))), 1, top_k
    )
    bitset_key = F.col("Bits").cast("string").alias("Kind")
    matches_by_bitset = materialize_to_parquet(
        tile_matches.groupBy("Code")
        .agg(top_matches.alias("Best"))
        .join(lowest_codes, "Code")
        .select(bitset_key, "Best")
    )
    match = F.col("Match")
    return (
        lookup_join(bitset_items.select("Code", bitset_key), matches_by_bitset, "Kind")
        .select("Code", F.explode("Best").alias("Match"))
        .select(
            "Code",
            match[1].alias("Other"),
            F.lit(0).alias("Counted"),
            (-match[0]).alias("InGiants"),
        )
    )


def _make_tile_matcher(num_words: int, top_k: int) -> Callable[[pa.Table], pa.Table]:
    def match_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("Code")
        is_query = tile["Asks"].to_numpy()
        codes = tile["Code"].to_numpy()
        bitsets = (
            tile["Bits"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .view(np.uint64)
            .reshape(-1, num_words)
            .T
        )
        candidates = codes[~is_query]
        candidate_bitsets = np.ascontiguousarray(bitsets[:, ~is_query])
        query_idx = np.flatnonzero(is_query & (len(candidates) > 0))
        top_matches = np.empty(
            (len(query_idx), min(top_k, len(candidates)), 2), np.int64
        )
        for start in range(0, len(query_idx), TILE_ROWS_AT_ONCE):
            batch = slice(start, start + TILE_ROWS_AT_ONCE)
            counts = np.zeros(
                (len(query_idx[batch]), len(candidates)),
                np.min_scalar_type(num_words * WORD_BITS),
            )
            for query_word, candidate_word in zip(
                bitsets[:, query_idx[batch]], candidate_bitsets
            ):
                counts += np.bitwise_count(query_word[:, None] & candidate_word)
            row_idx = np.arange(len(counts))
            for rank in range(top_matches.shape[1]):
                best_idx = counts.argmax(axis=1)
                top_matches[batch, rank, 0], top_matches[batch, rank, 1] = (
                    -counts[row_idx, best_idx].astype(int),
                    candidates[best_idx],
                )
                counts[row_idx, best_idx] = 0
        offsets = (
            np.arange(len(query_idx) + 1, dtype=np.int32) * 2 * top_matches.shape[1]
        )
        return pa.table(
            {
                "Code": codes[query_idx],
                "Best": pa.ListArray.from_arrays(offsets, top_matches.ravel()),
            }
        )

    return match_tile
