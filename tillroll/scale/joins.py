"""Fact-to-dimension joins that handle skewed join keys."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tillroll.scale.parallel import shuffle_partitions
from tillroll.sources.scratch import checkpoint

HOT_KEYS = 1000
HASHED_BYTES_PER_TASK = 64 * 1024**2
_VARYING_WIDTH = (StringType, BinaryType, ArrayType, MapType, StructType)


def fits_broadcast(df: DataFrame, max_bytes: int | None = None) -> bool:
    """Measure `df` against `limit` bytes, by default the session's `spark.sql.autoBroadcastJoinThreshold`."""
    max_bytes = (
        _broadcast_threshold(df.sparkSession) if max_bytes is None else max_bytes
    )
    if max_bytes <= 0:
        return False
    var_width_cols = [
        field.name for field in df.schema if isinstance(field.dataType, _VARYING_WIDTH)
    ]
    size_exprs = [
        str(8 + 8 * len(df.columns)),
        *(f"coalesce(octet_length(string(`{name}`)), 0)" for name in var_width_cols),
    ]
    ((size_bytes,),) = df.selectExpr(
        f"coalesce(sum({' + '.join(size_exprs)}), 0)"
    ).collect()
    return size_bytes <= max_bytes


def lookup_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    key: str,
    hot_keys: int = HOT_KEYS,
    streamed: bool = False,
) -> DataFrame:
    """Left-join `fact_df` to `dim_df`, which must be unique on `key`. Both should be cheap to read twice.

    The dimension is broadcast if its measured size allows. Otherwise only its rows for hot keys are
    broadcast: keys with more than 1 / `hot_keys` of the fact rows, so there are fewer than `hot_keys`.
    Fact rows with a hot or null key need no match from the shuffle join and are salted across its partitions.

    Set `streamed` when the fact table is much larger than the dimension. If the dimension's measured size
    fits the per-task budget, a shuffle hash join then avoids buffering and sorting the fact rows.
    """
    return plan_lookup_join(fact_df, dim_df, key, hot_keys, streamed)(fact_df)


def plan_lookup_join(
    full_fact_df: DataFrame,
    dim_df: DataFrame,
    key: str,
    hot_keys: int = HOT_KEYS,
    streamed: bool = False,
) -> Callable[[DataFrame], DataFrame]:
    """Profile both sides once and return a function that applies `lookup_join` to any subset of `full_fact_df`."""
    if fits_broadcast(dim_df):
        return lambda fact_df: fact_df.join(F.broadcast(dim_df), key, "left")

    counts_df = full_fact_df.groupBy(key).agg(F.count("*").alias("_facts"))
    hot_keys_df = checkpoint(
        counts_df.filter(
            F.col("_facts") * hot_keys > counts_df.agg(F.sum("_facts")).scalar()
        ).select(key)
    )
    attributes = F.struct(*(name for name in dim_df.columns if name != key))
    hot_dim_df = dim_df.join(F.broadcast(hot_keys_df), key, "left_semi").select(
        key, attributes.alias("_hot_row")
    )
    hot_lookup_df = hot_keys_df.join(F.broadcast(hot_dim_df), key, "left").withColumn(
        "_hot", F.lit(True)
    )
    is_hot_or_null = F.col("_hot").isNotNull() | F.col(key).isNull()
    lookup_df = dim_df.select(F.col(key).alias("_route"), attributes.alias("_row"))
    if streamed and fits_broadcast(
        dim_df, HASHED_BYTES_PER_TASK * shuffle_partitions(dim_df.sparkSession)
    ):
        lookup_df = lookup_df.hint("shuffle_hash")

    def apply_salted_join(fact_df: DataFrame) -> DataFrame:
        # Hashing the partition ID spreads out duplicate rows. Unlike a random salt, it is stable across task retries.
        hashable_cols = (
            f"`{name}`"
            for name, dtype in fact_df.dtypes
            if "map<" not in dtype and "variant" not in dtype
        )
        salted_key = F.hash(*hashable_cols, F.spark_partition_id()).cast(
            fact_df.schema[key].dataType
        )
        salted_df = fact_df.join(F.broadcast(hot_lookup_df), key, "left").withColumn(
            "_route", F.when(is_hot_or_null, salted_key).otherwise(F.col(key))
        )
        joined_df = salted_df.join(lookup_df, "_route", "left")
        non_key_cols = (name for name in fact_df.columns if name != key)
        dim_row = F.when(is_hot_or_null, F.col("_hot_row")).otherwise(F.col("_row"))
        return joined_df.withColumn("_row", dim_row).select(
            key, *non_key_cols, "_row.*"
        )

    return apply_salted_join


def skew_safe_semi_join(fact_df: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of `fact_df` whose `key` exists in `other_df`, using `lookup_join` to handle skew."""
    keys_df = checkpoint(other_df.select(key, F.lit(True).alias("_occurs")).distinct())
    return lookup_join(fact_df, keys_df, key).filter("_occurs").select(fact_df.columns)


def _broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** " kmgtp".index(unit or " ")
