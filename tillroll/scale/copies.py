"""Skew-aware deduplication that bounds task size or reuses an existing shuffle.

A `distinct` after a repartition needs no extra shuffle, but it also gets no map-side aggregation, so all
duplicates of a row reach the same task. Duplicates match on every column, so sampling one column is
enough to detect potential skew. The sample only affects how rows are partitioned.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Callable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillroll.scale.parallel import shuffle_partitions

FEWEST_ROWS_PER_TASK = 20_000
SAMPLES_PER_TASK = 100
ROWS_PER_TASK = 300_000
MOST_ROWS_PER_TASK = 2_000_000
# Up to this many partitions, Spark by default writes shuffle output without buffering rows in memory.
UNBUFFERED_TASKS = 200


def estimate_task_count(rows: int) -> int:
    """Estimate how many tasks are needed for each partition to fit in memory, given the row count `rows`."""
    return max(
        min(math.ceil(rows / ROWS_PER_TASK), UNBUFFERED_TASKS),
        math.ceil(rows / MOST_ROWS_PER_TASK),
    )


def merge_duplicates(
    df: DataFrame,
    key: str,
    merge_fn: Callable[[DataFrame], DataFrame],
    subset: Sequence[str] = (),
) -> DataFrame:
    """Apply `merge_fn`, which groups by the `subset` columns (all columns by default), in tasks of bounded size.

    By default, Spark partially aggregates each input split before the shuffle. When duplicates are rare, this
    holds the whole split uncompressed in memory for no benefit. Instead, rows are first repartitioned by `key`,
    which later aggregations on that key can reuse. Rows with a hot key are repartitioned by a hash of all the
    grouping columns. Only rows that are still skewed (many duplicates of a few rows) are merged before the shuffle.
    `df` should be cheap to count.
    """
    row_count = 0 if df.isStreaming else df.count()
    if row_count <= ROWS_PER_TASK:
        return merge_fn(df)
    num_tasks = max(
        estimate_task_count(row_count), df.sparkSession.sparkContext.defaultParallelism
    )
    parts = []
    for partition_key in (
        F.col(key),
        F.xxhash64(*(f"`{name}`" for name in subset or df.columns)),
    ):
        sample = df.select(F.xxhash64(partition_key).alias("Tag")).sample(
            min(1.0, SAMPLES_PER_TASK * num_tasks / row_count), seed=0
        )
        hot_keys = (
            sample.groupBy("Tag")
            .count()
            .filter(2 * F.col("count") > SAMPLES_PER_TASK)
            .collect()
        )
        if not hot_keys:
            df = df.repartition(num_tasks, partition_key)
            break
        is_hot_key = F.xxhash64(partition_key).isin([row.Tag for row in hot_keys])
        parts.append(df.filter(~is_hot_key).repartition(num_tasks, partition_key))
        df = df.filter(is_hot_key)
    return reduce(DataFrame.union, map(merge_fn, [*parts, df]))


class ColumnSample:
    """Sampled value distribution of a timestamp or integer `column` of `df`.

    `tasks` is the task count derived from the row count. It is capped at the session's shuffle
    partition count, unless more tasks are needed to fit the rows in memory.
    """

    def __init__(self, df: DataFrame, column: str):
        self._df, self._column = df, column
        row_count = max(df.count(), 1)
        target_tasks = min(
            shuffle_partitions(df.sparkSession),
            math.ceil(row_count / FEWEST_ROWS_PER_TASK),
        )
        self.tasks = max(target_tasks, estimate_task_count(row_count))
        sample = (
            df.select(column)
            .sample(min(1.0, SAMPLES_PER_TASK * self.tasks / row_count), seed=0)
            .toArrow()
        )
        self._values = sample[column].drop_null().sort().cast(pa.string()).to_pylist()

    def without_crowds(self) -> DataFrame:
        """Return the rows, deduplicating only hot keys: values estimated to fill more than half a partition."""
        hot_keys = [
            value
            for value, count in Counter(self._values).items()
            if 2 * count > SAMPLES_PER_TASK
        ]
        if not hot_keys:
            return self._df
        is_hot_key = F.array_contains(
            self._literal(hot_keys), F.col(self._column)
        ).eqNullSafe(True)
        return self._df.filter(~is_hot_key).union(
            self._df.filter(is_hot_key).distinct()
        )

    def in_ranges(self) -> DataFrame:
        """Range-partition the result of `without_crowds` by the column, adding the partition ID as `_range`.

        Duplicate rows share a partition. Spark's built-in range partitioning would scan every column twice
        because of its sampling pass.
        """
        bounds = [
            self._values[i * len(self._values) // self.tasks]
            for i in range(1, self.tasks)
            if self._values
        ]
        value = F.col(self._column)
        range_id = F.col("_range")
        df = self.without_crowds().withColumn("_range", F.lit(0))
        for step in (1 << bit for bit in reversed(range(len(bounds).bit_length()))):
            exceeds_bound = F.get(self._literal(bounds), range_id + (step - 1)) < value
            df = df.withColumn(
                "_range", range_id + F.when(exceeds_bound, step).otherwise(0)
            )

        # Salt rows whose value equals a boundary to spread them across all ranges sharing that boundary.
        range_counts = [count + 1 for count in map(Counter(bounds).get, bounds)]
        salt = F.pmod(
            F.hash(*self._df.columns),
            F.get(F.from_json(F.lit(json.dumps(range_counts)), "array<int>"), range_id),
        )
        offset = F.when(
            F.get(self._literal(bounds), range_id) == value, salt
        ).otherwise(0)
        return df.withColumn("_range", range_id + offset).repartitionById(
            self.tasks, range_id
        )

    def _literal(self, values: Sequence[str]) -> Column:
        string_array = F.from_json(F.lit(json.dumps(values)), "array<string>")
        return string_array.cast(ArrayType(self._df.schema[self._column].dataType))
