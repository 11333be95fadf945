"""Streaming job that cleans invoice lines and appends each to the clean table exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillroll import schemas
from tillroll.operators.cleaning import normalise_stock_codes, valid_transactions
from tillroll.sources import folders
from tillroll.streaming.deliveries import deduplicate_stream, start


def keep_clean_table(
    deliveries: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that applies the batch cleaning rules to a stream of deliveries.

    The state store holds every valid line, so duplicates are dropped however late they arrive. The
    file sink logs the files of committed batches, so a restart does not duplicate rows.
    """
    clean_df = normalise_stock_codes(
        deduplicate_stream(valid_transactions(deliveries.select(*schemas.LINE_COLUMNS)))
    )
    writer = clean_df.writeStream.format("parquet").option(
        "path", _get_table_path(output)
    )
    return start(deliveries.sparkSession, writer, output, every)


def read_clean_table(spark: SparkSession, output: str) -> DataFrame:
    """Read the clean invoice lines from all committed batches."""
    return spark.read.schema(schemas.CLEAN).parquet(_get_table_path(output))


def _get_table_path(output: str) -> str:
    return folders.join(output, "clean_retail")
