"""Bucketed Parquet tables, which Spark can join on the bucket column without a shuffle.

Spark only reads bucketing metadata from the catalog, so each directory is registered as an external
table just long enough to write it or plan a read. Any catalog works, including the built-in one.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def replace(
    df: DataFrame,
    path: str,
    bucket_col: str,
    num_buckets: int,
    partition_by: Sequence[str] = (),
) -> None:
    """Overwrite `path` with `df` as bucketed Parquet. Each task writes a file for every bucket it has rows for."""
    writer = df.write.bucketBy(num_buckets, bucket_col).options(
        path=path, partitionOverwriteMode="STATIC"
    )
    with _temporary_table(df.sparkSession) as table_name:
        writer.saveAsTable(
            table_name, "parquet", "overwrite", list(partition_by) or None
        )


def read(
    spark: SparkSession,
    pattern: str,
    schema: StructType,
    bucket_col: str,
    num_buckets: int,
) -> DataFrame:
    """Read the directories matching the glob `pattern` as a single bucketed table. At least one must match."""
    location = pattern.replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table(spark) as table_name:
        storage_clause = f"CLUSTERED BY ({bucket_col}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet {storage_clause}"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"spark_catalog.default.tillroll_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
