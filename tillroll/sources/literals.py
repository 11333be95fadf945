"""Helpers for embedding small values in a query plan as literals."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a small list of rows. Unlike `createDataFrame`, this starts no Python workers."""
    rows_json = json.dumps([dict(zip(schema.names, row, strict=True)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(schema)))
    )


def aggregate_to_literal(df: DataFrame, agg_expr: Column) -> Column:
    """Eagerly evaluate an aggregate over `df` and return it as a literal of the same type.

    The value is collected as a string to preserve decimal precision and avoid time zone conversion.
    """
    result_df = df.agg(agg_expr.alias("value"))
    (row,) = result_df.select(F.col("value").cast("string")).collect()
    return F.lit(row[0]).cast(result_df.schema[0].dataType)
