"""Streaming job that maintains each customer's RFM metrics, bootstrapped from the transaction log."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators import cleaning
from tillroll.operators.rfm import with_recency
from tillroll.plans.incremental import (
    PURCHASE_TOTALS,
    Increment,
    Loader,
    merge_purchase_totals,
    per_invoice,
)
from tillroll.sources.inputs import Lookups
from tillroll.sources.journal import Journal, Load
from tillroll.sources.scratch import checkpoint
from tillroll.streaming.deliveries import start


def start_customer_metrics_stream(
    deliveries: DataFrame, log_df: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that upserts the purchase totals of customers with new sales in each micro-batch.

    Deliveries can duplicate lines in the transaction log, which is too large for the state store. Each
    batch therefore runs as an incremental load, and a batch replayed after a crash adds no new lines.
    """
    spark = deliveries.sparkSession
    loader = Loader(Journal(spark, output), log_df, Lookups(spark), [_merge_sales])
    loader.start()

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        loader.load(batch_df)

    return start(
        spark, deliveries.writeStream.foreachBatch(upsert_batch), output, every
    )


def read_customer_metrics(spark: SparkSession, output: str) -> DataFrame:
    """Read the current metrics. Recency is computed on read, since one new sale can change it for every customer."""
    metrics_df = with_recency(checkpoint(Journal(spark, output).read(PURCHASE_TOTALS)))
    return metrics_df.select(
        "CustomerID",
        "FirstPurchase",
        "LastPurchase",
        "Recency",
        "Frequency",
        "Monetary",
    )


def _merge_sales(load: Load, new: Increment) -> None:
    """Merge new sales into the totals. Returns and countries are not needed, so discard them before aggregating."""
    sales_df = cleaning.sales(new.clean).withColumn(
        "Country", F.lit(None).cast("string")
    )
    per_invoice(merge_purchase_totals)(load, replace(new, clean=sales_df))
