"""Exact deduplication with an extendible hash index in shared storage, using only built-in functions.

One pass measures the total bytes per hash key, and the directory grows until every bucket fits in a
page. Each page is processed by one task, which sorts its key range, resolves hash collisions by
chaining with a bytewise comparison, and writes the page as a file. Texts are shuffled once and are not
stored in regular pages.

Splitting a bucket cannot separate duplicates of the same text. A hot key that fills much of a page gets
dedicated overflow pages, and only one text per chain link and overflow page is compared again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.errors import InputError
from tillroll.llm.corpus import doc_id_sort_key, row_key, text_or_empty
from tillroll.llm.hash_directory import MAX_DEPTH, Directory
from tillroll.scale.joins import lookup_join
from tillroll.scale.parallel import shuffle_partitions
from tillroll.sources.scratch import materialize_to_parquet

PAGE_BYTES = 128 * 1024**2
ENTRY_BYTES = 64


def normalise_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to one space. The pattern skips single spaces, the most common case."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def find_exact_duplicates(
    docs: DataFrame, page_bytes: int = PAGE_BYTES, key_bits: int = 63
) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept, text_sha256 and row_key for every row of `docs`.

    Texts are duplicates if they match after `normalise_whitespace`. Null is treated as empty, and texts
    of any length are compared in full. Exactly one row per group is marked `kept`: the one with the
    smallest doc_id, even if that row is itself duplicated. Null ids sort last. Neither `page_bytes` (the
    amount of text sorted per task) nor `key_bits` affects the result, because hash matches are always
    verified byte for byte.
    """
    index = build_index(docs, page_bytes, key_bits)
    overflow_heads = index.filter(F.col("overflow_text").isNotNull())
    # A text has at most one link per overflow page, so the directory size limit bounds the collected list.
    overflow_groups = overflow_heads.groupBy("key", "overflow_text").agg(
        F.collect_list("overflow_chain").alias("links"),
        F.min("first").alias("merged_first"),
        F.sum("size").alias("merged_size"),
    )
    merged = overflow_groups.select(
        F.explode("links").alias("overflow_chain"), "merged_first", "merged_size"
    )
    canonical = F.coalesce("merged_first", "first")
    return lookup_join(
        index.drop("overflow_text"), materialize_to_parquet(merged), "overflow_chain"
    ).select(
        "doc_id",
        canonical["doc_id"].alias("keep_id"),
        F.coalesce("merged_size", "size").alias("group_size"),
        (F.col("is_head") & (canonical["page"] == F.col("page"))).alias("kept"),
        "text_sha256",
        "row_key",
    )


def build_index(
    docs: DataFrame, page_bytes: int = PAGE_BYTES, key_bits: int = 63
) -> DataFrame:
    """Write the index, one file per page, and return its entries: one per input row, in key order.

    Each entry has its `page`, its hash `key`, its text's position (`link`) in that key's collision chain,
    and the `first` row and `size` of its duplicate group within the page.
    """
    if not 1 <= key_bits <= 63 or page_bytes < 1:
        raise InputError("key_bits must be from 1 to 63, and page_bytes positive")
    texts = docs.select(
        "doc_id",
        row_key().alias("row_key"),
        normalise_whitespace(text_or_empty()).cast("binary").alias("bytes"),
    )
    keyed = texts.withColumn(
        "key", F.shiftrightunsigned(F.xxhash64("bytes"), 64 - key_bits)
    )
    paged, num_pages = _assign_pages(keyed, page_bytes, key_bits)

    key_window = Window.partitionBy("page", "key").orderBy("bytes", "order")
    group_window = Window.partitionBy("page", "key", "bytes").orderBy("order")
    full_group_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    partitioned = paged.repartitionById(num_pages, F.col("page")).withColumn(
        "order", doc_id_sort_key("row_key", "page")
    )
    ranked = partitioned.withColumns(
        {
            "is_head": F.row_number().over(group_window) == 1,
            "first": F.first("order").over(full_group_window),
            "size": F.count("*").over(full_group_window),
        }
    ).withColumn("link", F.count_if("is_head").over(key_window))
    entries = ranked.select(
        *("page", "key", "link", "doc_id", "row_key", "is_head", "first", "size"),
        F.sha2("bytes", 256).alias("text_sha256"),
        F.when(F.col("overflows"), F.shiftleft("link", 32) + F.col("page")).alias(
            "overflow_chain"
        ),
        F.when(F.col("overflows") & F.col("is_head"), F.col("bytes")).alias(
            "overflow_text"
        ),
    )
    return materialize_to_parquet(entries)


def _assign_pages(
    keyed: DataFrame, page_bytes: int, key_bits: int
) -> tuple[DataFrame, int]:
    """Return the rows with `page` and `overflows` columns added, along with the total number of pages."""
    spark = keyed.sparkSession
    loads = materialize_to_parquet(
        keyed.groupBy("key").agg(F.sum(F.length("bytes") + ENTRY_BYTES).alias("load"))
    )
    total = loads.agg(F.sum("load")).first()[0] or 0
    capacity = (
        max(min(page_bytes, 2 * total // shuffle_partitions(spark)), total >> MAX_DEPTH)
        + ENTRY_BYTES
    )

    is_hot_key = F.col("load") > capacity // 2
    directory = Directory(key_bits)
    directory.grow(loads.filter(~is_hot_key), total, capacity)
    num_buckets = len(directory.buckets)

    # Page capacity grows once the directory hits its size limit, so there are at most two hot keys per possible slot.
    hot_keys = loads.filter(is_hot_key).select(
        "key", F.ceil(F.col("load") / capacity).alias("pages")
    )
    overflow = materialize_to_parquet(
        hot_keys.withColumn(
            "last_page", F.sum("pages").over(Window.orderBy("key")) + (num_buckets - 1)
        )
    )
    num_pages = num_buckets + (overflow.agg(F.sum("pages")).first()[0] or 0)

    # Salt with the partition id, which spreads identical rows and is stable across task retries.
    overflow_page = F.col("last_page") - F.pmod(
        F.xxhash64("row_key", F.spark_partition_id()), "pages"
    )
    joined = (
        keyed.withColumn("slot", directory.slot_of(F.col("key")))
        .join(F.broadcast(directory.table(spark)), "slot", "left")
        .join(F.broadcast(overflow), "key", "left")
    )
    page = F.coalesce(overflow_page, "bucket").cast("int")
    return (
        joined.select(
            *keyed.columns,
            page.alias("page"),
            F.col("pages").isNotNull().alias("overflows"),
        ),
        num_pages,
    )
