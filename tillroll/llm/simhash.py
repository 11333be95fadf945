"""Near-duplicate detection using SimHash (Charikar, 2002) and Gray-order indexes.

When split into blocks, fingerprints within Hamming distance d differ in at most d blocks. Each
combination of matching blocks is a blocking key (Manku, Jain and Das Sarma, 2007). Distinct fingerprints
are sharded by every key, so each matching pair shares at least one shard. A task indexes and searches
a shard and returns a spanning forest instead of all pairs. Connected components merges the forests.
"""

from __future__ import annotations

import math
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.errors import InputError
from tillroll.llm.corpus import doc_id_sort_key, row_key, text_or_empty
from tillroll.llm.gray_index import GrayIndex
from tillroll.llm.workers import map_chunks, ship_library
from tillroll.scale.components import connected_components
from tillroll.scale.joins import lookup_join
from tillroll.scale.parallel import shuffle_partitions
from tillroll.sources.scratch import materialize_to_parquet

SHARD_ROWS = 500_000
SHINGLE_BATCH_SIZE = 2**16 - 1
# Keys are lengthened, which also adds more keys, until at most about this many unrelated fingerprints share one.
FINGERPRINTS_PER_KEY = 1024
MAX_KEYS = 128


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, seed: int = 42
) -> DataFrame:
    """Return doc_id, fingerprint, component_id, group_size, kept and row_key for each row of `docs`.

    Documents match if their fingerprints differ in at most `max_distance` bits, and no match is missed.
    component_id is the smallest doc_id in the connected component, and that document is marked `kept`.

    Text that is null or has no words gets fingerprint 0 and is matched like any other. Texts are never
    truncated. Null ids sort last, and `row_key` breaks ties between equal ids. Rows with the same id
    and text are treated as one document and get the same result.
    """
    if shingle_words < 1 or not 0 <= max_distance < 64:
        raise InputError(
            "shingle_words must be positive, and max_distance from 0 to 63"
        )

    def compute_fingerprints(chunk: pa.RecordBatch) -> list:
        hashes = [
            fingerprint(text, shingle_words, seed) for text in chunk["text"].to_pylist()
        ]
        return [
            chunk["doc_id"],
            chunk["row_key"],
            np.array(hashes, np.uint64).view(np.int64),
        ]

    texts = docs.select(
        F.col("doc_id").cast("long"),
        row_key().alias("row_key"),
        text_or_empty().cast("binary").alias("text"),
    )
    fingerprints = materialize_to_parquet(
        map_chunks(
            texts, compute_fingerprints, "doc_id long, row_key long, fingerprint long"
        )
    )
    roots = cluster_fingerprints(fingerprints, max_distance)
    clustered = materialize_to_parquet(
        lookup_join(fingerprints, roots, "fingerprint").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
    )
    groups = clustered.groupBy("root").agg(
        F.min(doc_id_sort_key("row_key")).alias("first"), F.count("*").alias("size")
    )
    canonical_key = F.coalesce("first", doc_id_sort_key("row_key"))
    return lookup_join(
        clustered, materialize_to_parquet(groups.filter("size > 1")), "root"
    ).select(
        "doc_id",
        "fingerprint",
        canonical_key["doc_id"].alias("component_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        (canonical_key == doc_id_sort_key("row_key")).alias("kept"),
        "row_key",
    )


def fingerprint(text: bytes, shingle_words: int = 4, seed: int = 42) -> int:
    """Compute the SimHash: the bits set in the XXH64 of more than half of the shingles, counting duplicates.

    Words are split on ASCII whitespace, with A-Z lowercased. A shingle is `shingle_words` consecutive
    words joined by spaces, or all words if the text has fewer.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(seed))
    num_shingles = len(words) - width + 1
    bit_counts = np.zeros(64, np.int64)
    for _ in range(0, num_shingles, SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(
            np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), np.uint64).view(np.uint8)
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > num_shingles).view(np.uint64)[0])


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Map each `fingerprint` to its `root`, the smallest in its connected component. Roots themselves are omitted.

    Each task indexes about `shard_rows` fingerprints, or twice that when a skewed key exceeds the limit
    and its shard is compared in tiles. `shard_rows` does not affect the result.
    """
    spark = fingerprints.sparkSession
    ship_library(spark)
    distinct = materialize_to_parquet(fingerprints.select("fingerprint").distinct())
    num_fingerprints = distinct.count()
    num_partitions = shuffle_partitions(spark)
    masks = choose_key_masks(num_fingerprints, max_distance)
    shards_per_mask = max(
        math.ceil(2 * num_fingerprints / shard_rows),
        math.ceil(num_partitions / len(masks)),
    )

    signed_masks = F.array(
        *(
            F.lit(int(mask)).cast("long")
            for mask in np.array(masks, np.uint64).view(np.int64)
        )
    )
    keyed = distinct.select(
        "fingerprint", F.posexplode(signed_masks).alias("table", "mask")
    )
    shard = F.pmod(
        F.xxhash64(F.col("fingerprint").bitwiseAND(F.col("mask"))), shards_per_mask
    ) * len(masks) + F.col("table")
    sharded = keyed.select("fingerprint", shard.alias("shard"))

    def search_tile(key: tuple, tile: pa.Table) -> pa.Table:
        index = GrayIndex(
            tile["fingerprint"].to_numpy().view(np.uint64),
            masks[key[1].as_py() % len(masks)],
        )
        roots = index.components(max_distance)
        is_non_root = roots != index.fingerprints
        return pa.table(
            {
                "one": index.fingerprints[is_non_root].view(np.int64),
                "other": roots[is_non_root].view(np.int64),
            }
        )

    tiles = _assign_tiles(sharded, shard_rows).withColumn(
        "task", F.pmod(F.col("shard") + F.col("tile"), num_partitions).cast("int")
    )
    by_tile = tiles.repartitionById(num_partitions, F.col("task")).groupBy(
        "task", "shard", "tile"
    )
    return connected_components(
        by_tile.applyInArrow(search_tile, "one long, other long")
    ).toDF("fingerprint", "root")


def choose_key_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Choose bit masks, sized for `num_fingerprints`, so any pair within `max_distance` matches under at least one."""
    num_blocks = max_distance + 1
    while (
        num_fingerprints >> (64 * (num_blocks - max_distance) // num_blocks)
        > FINGERPRINTS_PER_KEY
    ):
        if math.comb(num_blocks + 1, max_distance) > MAX_KEYS:
            break
        num_blocks += 1
    block_masks = [
        (1 << (64 * (n + 1) // num_blocks)) - (1 << (64 * n // num_blocks))
        for n in range(num_blocks)
    ]
    return [
        sum(key_blocks)
        for key_blocks in combinations(block_masks, num_blocks - max_distance)
    ]


def _assign_tiles(sharded: DataFrame, shard_rows: int) -> DataFrame:
    """Split oversized shards into hash buckets and replicate rows so that each pair of buckets shares one `tile`."""
    bucket_counts = sharded.groupBy("shard").agg(
        F.ceil(F.count("*") / shard_rows).alias("pages")
    )
    num_buckets = F.coalesce("pages", F.lit(1))
    bucket = F.pmod(F.hash("fingerprint"), num_buckets)
    other_bucket = F.pmod(bucket + F.col("step"), num_buckets)
    with_counts = lookup_join(
        sharded, materialize_to_parquet(bucket_counts.filter("pages > 1")), "shard"
    )
    replicated = with_counts.withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.greatest(num_buckets - 1, F.lit(1))))
    )
    tile = F.least(bucket, other_bucket) * num_buckets + F.greatest(
        bucket, other_bucket
    )
    return replicated.select("fingerprint", "shard", tile.alias("tile"))
