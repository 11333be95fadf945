"""Streaming job that maintains daily revenue, orders and returns, with no cutoff for late data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.dates import date_from_key
from tillroll.operators import cleaning, model
from tillroll.operators.dashboard import KPIS, aggregate_kpis
from tillroll.schemas import CENTS, DATE, LINE_COLUMNS, LONG, schema
from tillroll.sources.journal import Journal, JournalTable
from tillroll.streaming.deliveries import deduplicate_stream, start

DAILY_KPIS = JournalTable(
    "daily_kpis",
    schema(
        Date=DATE,
        GrossRevenue=CENTS,
        ReturnedValue=CENTS,
        NetRevenue=CENTS,
        Orders=LONG,
        ReturnInvoices=LONG,
    ),
    key=("Date",),
)


def keep_daily_kpis(
    deliveries: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that upserts the KPIs of every invoice date affected by a micro-batch.

    Streaming does not support distinct counts, so two deduplicated streams are unioned and summed:
    the revenue of each distinct line, and a 1 for each distinct invoice per day. Each batch writes
    updated totals rather than deltas, so replaying it after a crash is idempotent.
    """
    valid_df = cleaning.valid_transactions(deliveries.select(*LINE_COLUMNS))
    key_cols = ["DateKey", "TransactionType"]
    revenue_df = model.facts(deduplicate_stream(valid_df)).select(*key_cols, "Revenue")
    invoices_df = deduplicate_stream(
        model.facts(valid_df).select(*key_cols, "InvoiceNo")
    )
    measures_df = revenue_df.unionByName(
        invoices_df.select(*key_cols, F.lit(1).alias("Invoices")),
        allowMissingColumns=True,
    )
    kpis_df = aggregate_kpis(measures_df, ["DateKey"]).select(
        date_from_key("DateKey").alias("Date"), *KPIS
    )
    journal = Journal(deliveries.sparkSession, output)

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with journal.new_load() as load:
            load.write(DAILY_KPIS, batch_df.repartition(1))

    return start(
        deliveries.sparkSession,
        kpis_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        output,
        every,
    )


def read_daily_kpis(spark: SparkSession, output: str) -> DataFrame:
    """Read the current KPIs for every date with a sale or a return."""
    return Journal(spark, output).read(DAILY_KPIS)
