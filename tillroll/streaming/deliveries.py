"""Shared helpers for streaming deliveries, deduplicating rows and starting queries."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillroll import schemas
from tillroll.session import apply_config_defaults
from tillroll.sources import folders

# Limits the work per micro-batch, and therefore per task, regardless of backlog size.
MAX_BYTES_PER_BATCH = 4 * 1024**3

# Duplicates can arrive arbitrarily late, so state has no watermark and must be kept off-heap.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_deliveries(
    spark: SparkSession, path: str, bytes_per_batch: int = MAX_BYTES_PER_BATCH
) -> DataFrame:
    """Stream feed rows from `path`, which is either a folder of incoming Parquet files or a single file."""
    path = str(path)
    if folders.is_file(spark, path):
        # The file source requires a folder or a glob, so build a glob that matches only this file.
        folder, separator, filename = path.rpartition("/")
        path = f"{folder}{separator}{{{filename}}}"
    return (
        spark.readStream.schema(schemas.FEED)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(path)
    )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Keep the first occurrence of each row in a stream. All distinct rows are retained in the state store.

    Streaming `distinct` does no map-side aggregation, so all duplicates of a row would be shuffled
    to one task. Each Arrow batch is deduplicated first to reduce that skew.
    """

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from groups.aggregate([]).to_batches()

    return stream_df.mapInArrow(
        deduplicate_within_batches, stream_df.schema.toNullable()
    ).distinct()


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    output: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a streaming query that checkpoints under `output` and resumes from there on restart.

    The query polls for deliveries every `trigger_interval`, such as '5 minutes'. Without an interval,
    it processes all available data and stops. A query captures its config at startup, so the
    session config is restored immediately afterwards.
    """
    configured_writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    applied_keys = apply_config_defaults(spark, STATE_STORE_CONFIG)
    try:
        return configured_writer.start(
            checkpointLocation=folders.join(output, "progress")
        )
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
