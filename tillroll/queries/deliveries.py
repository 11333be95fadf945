"""Validation, batch loading and streaming of deliveries that arrive after the invoice log's cutoff."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import cleaning, deliveries, model
from tillroll.operators.cohorts import CELL_KEY
from tillroll.plans import incremental, reports
from tillroll.plans.incremental import Loader, Update
from tillroll.plans.refresh import STAGES, Refresh
from tillroll.plans.update import load_deliveries
from tillroll.queries.dataset import Dataset, cast_decimals_to_double
from tillroll.schemas import LINE_COLUMNS
from tillroll.sources.journal import Journal, JournalTable
from tillroll.sources.scratch import new_scratch_path, materialize_to_parquet
from tillroll.streaming import clean_table, customer_metrics, daily_kpis
from tillroll.streaming.deliveries import read_deliveries


def delivery_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the source data quality checks on each raw delivery before loading."""
    return deliveries.delivery_checks(Dataset(spark, data_dir).feed)


def feed_orphan_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming fact rows whose customer, date or product key is missing from the existing dimensions."""
    data = Dataset(spark, data_dir)
    incoming_facts = model.facts(
        cleaning.clean_transactions(data.feed.select(*LINE_COLUMNS))
    )
    dimension_keys = model.dimension_keys(
        cleaning.normalise_stock_codes(cleaning.valid_transactions(data.log))
    )
    return deliveries.orphan_check(
        materialize_to_parquet(
            incoming_facts.select("TransactionType", *model.FOREIGN_KEYS.values())
        ),
        dimension_keys,
    )


def incremental_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the deliveries to the fact tables exactly once and return load statistics per delivery."""
    data = Dataset(spark, data_dir)
    new_lines = _create_loader(
        data, incremental.add_sales, incremental.add_returns
    ).load(data.feed)
    return cast_decimals_to_double(
        deliveries.load_report(data.feed, new_lines, data.log)
    )


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the deliveries to all fourteen tables and return row counts, totals, checks and KPIs before and after."""
    data = Dataset(spark, data_dir)
    warehouse = data.refreshed(*STAGES)
    metrics_before = reports.compute_control_metrics(warehouse).withColumnRenamed(
        "Value", "ValueBefore"
    )
    load_deliveries(Refresh(warehouse, data.lookups, data.log), data.feed)
    return metrics_before.join(
        reports.compute_control_metrics(warehouse).withColumnRenamed(
            "Value", "ValueAfter"
        ),
        ["Section", "Name"],
    )


def dim_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the deliveries into the customer dimension and flag inserted and updated customers."""
    data = Dataset(spark, data_dir)
    loader = _create_loader(data, incremental.per_invoice(incremental.merge_customers))
    versions = _load_before_and_after(loader, data.feed, incremental.DIM_CUSTOMER)
    return cast_decimals_to_double(
        deliveries.merge_report(*versions, key="CustomerID", previous="Segment")
    )


def dim_product_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the deliveries into the product dimension and flag new and renamed products."""
    data = Dataset(spark, data_dir)
    versions = _load_before_and_after(
        _create_loader(data, incremental.merge_products),
        data.feed,
        incremental.DIM_PRODUCT,
    )
    return deliveries.merge_report(*versions, key="StockCode", previous="Description")


def cohort_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate the stored cohort counts for new and late-arriving lines and return the changed cells."""
    data = Dataset(spark, data_dir)
    versions = _load_before_and_after(
        _create_loader(data, incremental.restate_cohorts),
        data.feed,
        incremental.COHORT_CELLS,
    )
    return deliveries.restated_cells(*versions, key=CELL_KEY)


def stream_clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all deliveries into the clean table and return its contents."""
    output_path = new_scratch_path(spark, "stream")
    clean_table.keep_clean_table(
        read_deliveries(spark, Dataset(spark, data_dir).feed_path), output_path
    ).awaitTermination()
    return clean_table.read_clean_table(spark, output_path)


def stream_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all deliveries and return daily revenue, orders and returns."""
    output_path = new_scratch_path(spark, "stream")
    daily_kpis.keep_daily_kpis(
        read_deliveries(spark, Dataset(spark, data_dir).feed_path), output_path
    ).awaitTermination()
    return cast_decimals_to_double(daily_kpis.read_daily_kpis(spark, output_path))


def stream_customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all deliveries on top of the invoice log and return each customer's RFM metrics."""
    data = Dataset(spark, data_dir)
    output_path = new_scratch_path(spark, "stream")
    customer_metrics.start_customer_metrics_stream(
        read_deliveries(spark, data.feed_path), data.log, output_path
    ).awaitTermination()
    return cast_decimals_to_double(
        customer_metrics.read_customer_metrics(spark, output_path)
    )


def _create_loader(data: Dataset, *updates: Update) -> Loader:
    return Loader(
        Journal(data.spark, new_scratch_path(data.spark, "journal")),
        data.log,
        data.lookups,
        updates,
    )


def _load_before_and_after(
    loader: Loader, feed: DataFrame, table: JournalTable
) -> tuple[DataFrame, DataFrame]:
    loader.load(feed)
    return loader.journal.read(table, loads=1), loader.journal.read(table)
