"""Exact substring deduplication using suffix arrays over shards of the corpus.

Follows Lee et al. (2022), but avoids building a single suffix array over the whole corpus:

1. Split texts into anchored fragments (see `fragments`) and shuffle only the anchors. A fragment
   with a unique anchor cannot be a duplicate.
2. Shuffle the remaining passages as fragments, partitioned by anchor. Each shard deduplicates
   identical fragments and suffix-sorts the rest to find the first occurrence of each window.
3. Handle skewed anchors, which have too many fragments for one shard, by re-splitting with longer
   anchors that separate distinct fragments. Identical fragments are deduplicated before the shuffle.
4. Remove everything that is not a first occurrence.

A window or byte range is packed into one long: start in the high 32 bits, end in the low 32 bits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.errors import InputError
from tillroll.llm import fragments
from tillroll.llm.arrays import let
from tillroll.llm.corpus import row_key, materialise_stage, text_or_empty
from tillroll.llm.workers import map_chunks
from tillroll.scale.joins import lookup_join
from tillroll.scale.parallel import shuffle_partitions, spread

SHARD_FRAGMENTS = 65_536
MERGE_BATCH_SIZE = 4 * 1024**2
DOCUMENT_KEY_COLUMNS = ["id", "key"]
MAX_TEXT_OFFSET = 2**31 - 1


def remove_repeats(
    docs: DataFrame, window: int = 100, shard_fragments: int = SHARD_FRAGMENTS
) -> DataFrame:
    """Remove repeated substrings, returning doc_id, n_bytes, `removed` UTF-8 byte spans and `kept_bytes` per row.

    A byte is removed if it is part of a `window`-byte substring that also starts earlier, either in a
    document with a smaller doc_id or in the same document. Substrings are matched against the original
    input, may overlap, and never cross documents. Spans are maximal and end-exclusive, and may split a
    multi-byte character. `shard_fragments` bounds task memory and does not affect the result.

    Null text is treated as empty, and texts are never truncated. Null ids sort last. Rows with the same
    id and text are treated as one document and get the same result; other ties on id are broken by
    `row_key`.
    """
    if not 2 <= window <= fragments.MAX_WINDOW_BYTES:
        raise InputError(f"window must be from 2 to {fragments.MAX_WINDOW_BYTES} bytes")
    reach = window * 2 // 3
    texts = docs.select(
        "doc_id",
        F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("id"),
        row_key().alias("key"),
        text_or_empty().cast("binary").alias("bytes"),
    )

    candidates = materialise_stage(
        _complement_windows(_find_unique_anchor_windows(texts, window, reach))
    )
    passages = materialise_stage(
        _extract_passages(texts.join(candidates, DOCUMENT_KEY_COLUMNS, "left"), window)
    )
    unique_windows = candidates.select(
        *DOCUMENT_KEY_COLUMNS, F.explode(_gaps(F.col("others"))).alias("range")
    )
    first_windows = reduce(
        DataFrame.unionByName,
        _find_first_windows(passages, window, reach, shard_fragments),
        unique_windows,
    )

    with_repeats = texts.join(
        materialise_stage(_complement_windows(first_windows)),
        DOCUMENT_KEY_COLUMNS,
        "left",
    )
    kept_slices = F.transform("kept", lambda span: _slice_bytes(span).cast("string"))
    return with_repeats.withColumn("kept", _gaps(_covered_bytes(window))).select(
        "doc_id",
        F.length("bytes").cast("long").alias("n_bytes"),
        F.transform(
            _gaps(F.col("kept")), lambda span: F.struct(_start(span), _end(span))
        ).alias("removed"),
        F.array_join(kept_slices, "").cast("binary").alias("kept_bytes"),
    )


def _find_unique_anchor_windows(texts: DataFrame, window: int, reach: int) -> DataFrame:
    """Return the window ranges whose anchor occurs exactly once in the corpus."""

    def find_anchors(chunk: pa.RecordBatch) -> list[pa.Array]:
        locations = fragments.locate_fragments(pa.table(chunk), window, reach)
        return [column.combine_chunks() for column in locations.columns]

    full_texts = texts.select(*DOCUMENT_KEY_COLUMNS, F.lit(0).alias("start"), "bytes")
    anchored = map_chunks(
        full_texts,
        find_anchors,
        "id long, key long, start long, windows long, anchor long",
        "bytes",
    )
    anchor_counts = anchored.groupBy("anchor").agg(
        F.count("*").alias("uses"),
        *(F.min(name).alias(name) for name in DOCUMENT_KEY_COLUMNS),
        F.min(_window_range()).alias("range"),
    )
    return anchor_counts.filter("uses = 1").select(*DOCUMENT_KEY_COLUMNS, "range")


def _extract_passages(texts: DataFrame, window: int) -> DataFrame:
    span = F.col("span")
    exploded = texts.select(
        *DOCUMENT_KEY_COLUMNS, "bytes", F.explode(_covered_bytes(window)).alias("span")
    )
    return exploded.select(
        *DOCUMENT_KEY_COLUMNS, _start(span), _slice_bytes(span).alias("bytes")
    )


def _find_first_windows(
    passages: DataFrame, window: int, reach: int, shard_fragments: int
) -> Iterator[DataFrame]:
    """Yield DataFrames whose union holds the ranges of all first-occurrence windows in `passages`."""

    def split_into_fragments(chunk: pa.RecordBatch) -> list[pa.Array]:
        return [
            column.combine_chunks()
            for column in fragments.cut(pa.table(chunk), window, reach).columns
        ]

    def search_shard(shard: pa.Table) -> pa.Table:
        return fragments.find_first_occurrences(shard, window, reach)

    schema = "id long, key long, start long, bytes binary, anchor long"
    fragments_df = map_chunks(
        passages, split_into_fragments, schema, "bytes", MERGE_BATCH_SIZE
    )
    if reach == 1:
        fragments_df = materialise_stage(_keep_earliest_fragments(fragments_df))
    anchor_counts = materialise_stage(
        fragments_df.groupBy("anchor").agg(F.count("*").alias("load"))
    )
    num_fragments = anchor_counts.agg(F.sum("load")).first()[0] or 0
    num_partitions = shuffle_partitions(passages.sparkSession)
    skew_threshold = min(
        shard_fragments, max(num_fragments // num_partitions, shard_fragments // 64)
    )
    skewed_anchors = materialise_stage(
        anchor_counts.filter((F.col("load") > skew_threshold) & F.lit(reach > 1))
    )

    flagged = lookup_join(fragments_df, skewed_anchors, "anchor")
    num_shards = num_partitions * max(
        1, math.ceil(num_fragments / shard_fragments / num_partitions)
    )
    sharded = flagged.filter("load IS NULL").select(
        *fragments_df.columns, F.pmod(F.hash("anchor"), num_shards).alias("shard")
    )
    by_shard = sharded.repartitionById(num_partitions, F.col("shard")).groupBy("shard")
    first_windows = by_shard.applyInArrow(
        search_shard, "id long, key long, start long, windows long"
    )
    yield materialise_stage(
        first_windows.select(*DOCUMENT_KEY_COLUMNS, _window_range().alias("range"))
    )
    if not skewed_anchors.isEmpty():
        remaining = materialise_stage(
            _keep_earliest_fragments(flagged.filter("load IS NOT NULL"))
        )
        yield from _find_first_windows(
            remaining, window, fragments.reduce_reach(reach), shard_fragments
        )


def _keep_earliest_fragments(fragments_df: DataFrame) -> DataFrame:
    deduplicated = fragments_df.groupBy("anchor", "bytes").agg(
        F.min(F.struct(*DOCUMENT_KEY_COLUMNS, "start")).alias("place")
    )
    return deduplicated.select("place.*", "bytes", "anchor")


def _complement_windows(ranges: DataFrame) -> DataFrame:
    """Return the complement of each document's disjoint `ranges` as `others`. Documents with no ranges are omitted."""
    ranges_by_doc = (
        spread(ranges, *DOCUMENT_KEY_COLUMNS)
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(F.sort_array(F.collect_list("range")).alias("ranges"))
    )
    return ranges_by_doc.select(
        *DOCUMENT_KEY_COLUMNS, _gaps(F.col("ranges")).alias("others")
    )


def _covered_bytes(window: int) -> Column:
    """Return the byte ranges covered by the windows in `others`. A null `others` means all windows of the text."""
    window_ranges = F.coalesce(
        "others", F.array(_range(F.lit(0), F.lit(MAX_TEXT_OFFSET)))
    )
    byte_ranges = F.transform(
        window_ranges,
        lambda span: _range(
            _start(span), F.least(_end(span) + (window - 1), F.length("bytes"))
        ),
    )
    return F.filter(byte_ranges, lambda span: _end(span) - _start(span) >= window)


def _gaps(ranges: Column) -> Column:
    """Return the gaps before, between and after `ranges`, whose starts and ends must both be ascending."""

    def find_gaps(sorted_ranges: Column) -> Column:
        starts = F.array_prepend(F.transform(sorted_ranges, _end), 0)
        ends = F.concat(
            F.transform(sorted_ranges, _start), F.array(F.lit(MAX_TEXT_OFFSET))
        )
        return F.filter(
            F.zip_with(starts, ends, _range), lambda gap: _start(gap) < _end(gap)
        )

    return let(ranges, find_gaps)


def _window_range() -> Column:
    return _range(F.col("start"), F.col("start") + F.col("windows"))


def _slice_bytes(span: Column) -> Column:
    return F.substring(
        "bytes", (_start(span) + 1).cast("int"), (_end(span) - _start(span)).cast("int")
    )


def _range(start: Column, end: Column) -> Column:
    return F.shiftleft(start.cast("long"), 32) + end


def _start(span: Column) -> Column:
    return F.shiftright(span, 32).alias("start")


def _end(span: Column) -> Column:
    return span.bitwiseAND(2**32 - 1).alias("end")
