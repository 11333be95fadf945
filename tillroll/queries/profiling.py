"""Data profiling queries for the raw transaction log, before cleaning."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import profiling
from tillroll.operators.cleaning import count_duplicates
from tillroll.plans import reports
from tillroll.queries.dataset import Dataset, cast_decimals_to_double
from tillroll.sources.scratch import checkpoint, new_scratch_path

logger = logging.getLogger(__name__)


def raw_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full profile: completeness, anomalies, returns, products, time, geography, customers, outliers."""
    dataset = Dataset(spark, data_dir)
    return reports.publish_raw_profile(
        dataset.log, dataset.lookups, new_scratch_path(spark, "profile")
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, data type and null count for each column of the raw log."""
    return profiling.column_profile(Dataset(spark, data_dir).log)


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact numeric and timestamp column statistics, before and after dropping invalid quantities and prices."""
    return profiling.describe_columns(count_duplicates(Dataset(spark, data_dir).log))


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of exact duplicate rows."""
    return profiling.duplicate_audit(count_duplicates(Dataset(spark, data_dir).log))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count after each profiling and cleaning step."""
    return profiling.cleaning_funnel(count_duplicates(Dataset(spark, data_dir).log))


def invoice_customer_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether any invoice has more than one customer."""
    return profiling.invoice_customer_consistency(Dataset(spark, data_dir).log)


def negative_quantity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines with negative quantities, split into customer returns and stock write-offs."""
    return profiling.negative_quantity_audit(Dataset(spark, data_dir).distinct)


def price_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count negative and zero prices among lines with a positive quantity."""
    return profiling.price_anomalies(Dataset(spark, data_dir).distinct)


def adjustment_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger adjustments that could be mistaken for sales."""
    return profiling.adjustment_invoices(Dataset(spark, data_dir).distinct)


def guest_order_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of orders placed without a customer account."""
    return profiling.guest_order_share(Dataset(spark, data_dir).log)


def missing_customer_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines with a null customer ID per month."""
    return profiling.missing_customer_by_month(Dataset(spark, data_dir).distinct)


def service_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each postage, fee and manual code in the log."""
    dataset = Dataset(spark, data_dir)
    return profiling.service_code_audit(dataset.log, dataset.lookups.service_codes)


def description_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock codes with more than one description, and log their count."""
    conflicts = checkpoint(
        profiling.description_conflicts(Dataset(spark, data_dir).log)
    )
    logger.info("%d stock codes have more than one description", conflicts.count())
    return conflicts


def stock_code_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock codes with variants that differ only in case or whitespace."""
    return profiling.stock_code_collisions(Dataset(spark, data_dir).log)


def returns_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize returns in the raw log: invoice count, line count, value and return rate."""
    return cast_decimals_to_double(
        profiling.returns_summary(Dataset(spark, data_dir).distinct)
    )


def top_returned_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by returned value."""
    return cast_decimals_to_double(
        profiling.top_returned_products(Dataset(spark, data_dir).distinct)
    )
