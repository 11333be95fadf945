"""Nearest-neighbour search over embeddings, using one vantage-point tree per shard.

Rows are hash-partitioned by id and vector, so clusters and duplicate vectors cannot skew a shard. Each
block of queries is replicated to every shard, and the per-shard results are merged for each query. Blocks
run sequentially, so shuffle files on disk stay proportional to the index size regardless of query count.
"""

from __future__ import annotations

import math
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll.errors import InputError
from tillroll.llm import vantage_tree
from tillroll.llm.corpus import materialise_stage
from tillroll.llm.workers import ship_library
from tillroll.scale.ordering import top_n_per_group
from tillroll.scale.parallel import spread

SHARD_VALUES = 4 * 1024**2
MIN_SHARDS = 8
QUERY_BATCH_SIZE = 1024
TREE_KEY_COLUMNS = ["dimensions", "shard"]


class Index(NamedTuple):
    """A sharded index: the tree rows (with `dimensions`, `shard`, `place` and `radius`) and the shard count."""

    trees: DataFrame
    shards: int


def build_index(embeddings: DataFrame, shard_values: int = SHARD_VALUES) -> Index:
    """Index the valid rows of `embeddings` (vec_id, embedding) in shards of about `shard_values` vector components.

    A row is skipped if its id or vector is null, or its vector is empty, all zero or has a null or
    non-finite component. Rows are deduplicated.
    """

    def build_shard_tree(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("vec_id", "ascending"), ("variant", "ascending")])
        order, radii = vantage_tree.build_tree_layout(_to_embedding_matrix(shard))
        tree_rows = shard.take(order).append_column(
            "place", pa.array(np.arange(len(order)))
        )
        return tree_rows.append_column("radius", pa.array(radii))

    ship_library(embeddings.sparkSession)
    sharded, num_shards = _partition_embeddings(
        embeddings, "shard", shard_values, MIN_SHARDS
    )
    schema = f"{sharded.schema.toNullable().toDDL()}, place long, radius double"
    trees = (
        spread(sharded, *TREE_KEY_COLUMNS)
        .groupBy(*TREE_KEY_COLUMNS)
        .applyInArrow(build_shard_tree, schema)
    )
    return Index(materialise_stage(trees), num_shards)


def find_nearest_neighbours(
    index: Index,
    queries: DataFrame,
    k: int = 10,
    relaxation: float = 1.0,
    block_values: int = SHARD_VALUES,
) -> DataFrame:
    """Return the `k` nearest neighbours of each query (vec_id, embedding) as query_id, rank, vec_id and score.

    The score is the double-precision Euclidean distance, with ties broken by the smaller vec_id. A
    `relaxation` of 1 gives exact search. Larger values prune more, and each score is then at most
    `relaxation` times the exact score at that rank.

    Queries are validated in the same way as indexed rows. Each is compared with rows of the same
    dimensionality and a different id; if there are fewer than `k`, all are returned. Queries with the
    same id but different vectors are searched separately.
    """
    if k < 1 or not 1 <= relaxation < math.inf:
        raise InputError("k and relaxation must be at least 1")
    schema = pa.schema(
        {
            "query_id": pa.int64(),
            "variant": pa.int64(),
            "vec_id": pa.int64(),
            "score": pa.float64(),
        }
    )

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return schema.empty_table()
        shard = shard.sort_by("place")
        tree = vantage_tree.VantagePointTree(
            shard["vec_id"].to_numpy(),
            _to_embedding_matrix(shard),
            shard["radius"].to_numpy(),
        )
        results = []
        for start in range(0, len(block), QUERY_BATCH_SIZE):
            batch = block.slice(start, QUERY_BATCH_SIZE)
            search = vantage_tree.KnnSearch(
                tree,
                batch["vec_id"].to_numpy(),
                _to_embedding_matrix(batch),
                k,
                relaxation,
            )
            hits = np.nonzero(np.isfinite(search.distances))
            query_keys = batch.select(["vec_id", "variant"]).take(hits[0])
            results.append(
                pa.table(
                    [*query_keys.columns, search.ids[hits], search.distances[hits]],
                    schema=schema,
                )
            )
        return pa.concat_tables(results)

    def search_block(block: DataFrame) -> DataFrame:
        tree_groups = spread(index.trees, *TREE_KEY_COLUMNS).groupBy(*TREE_KEY_COLUMNS)
        query_groups = spread(
            block.withColumn("shard", _explode_range(index.shards)), *TREE_KEY_COLUMNS
        ).groupBy(*TREE_KEY_COLUMNS)
        candidates = tree_groups.cogroup(query_groups).applyInArrow(
            search_shard, from_arrow_schema(schema)
        )
        top_k = top_n_per_group(
            candidates, ["query_id", "variant"], ["score", "vec_id"], k
        )
        return materialise_stage(
            top_k.select("query_id", F.col("Place").alias("rank"), "vec_id", "score")
        )

    partitioned, num_blocks = _partition_embeddings(queries, "block", block_values, 1)
    staged = materialise_stage(partitioned)
    return reduce(
        DataFrame.unionByName,
        (search_block(staged.where(F.col("block") == n)) for n in range(num_blocks)),
    )


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of `exact` neighbours in `retrieved`, or 1 if `exact` is empty. Use it to tune relaxation."""
    join_keys = ["query_id", "vec_id"]
    joined = exact.select(join_keys).join(
        retrieved.select(*join_keys, F.lit(1).alias("hit")).distinct(),
        join_keys,
        "left",
    )
    ((num_hits, num_expected),) = joined.agg(F.count("hit"), F.count("*")).collect()
    return num_hits / num_expected if num_expected else 1.0


def _partition_embeddings(
    embeddings: DataFrame,
    partition_col: str,
    values_per_partition: int,
    min_partitions: int,
) -> tuple[DataFrame, int]:
    """Return the deduplicated valid rows with a partition id in `partition_col`, and the partition count."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    valid = embeddings.where(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    vectors = valid.select(
        F.col("vec_id").cast("long"),
        "embedding",
        F.size("embedding").alias("dimensions"),
    )
    num_partitions = max(
        min_partitions,
        math.ceil(
            (vectors.agg(F.sum("dimensions")).first()[0] or 0) / values_per_partition
        ),
    )
    row_hash = F.xxhash64("vec_id", "embedding")
    return (
        vectors.distinct().withColumns(
            {
                "variant": row_hash,
                partition_col: F.pmod(row_hash, num_partitions).cast("int"),
            }
        ),
        num_partitions,
    )


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(table), -1)
    )
