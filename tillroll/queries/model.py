"""Queries for the dimensional model's tables and the dashboard measures derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import cleaning, dashboard, model, rfm
from tillroll.plans import reports
from tillroll.queries.dataset import Dataset, cast_decimals_to_double
from tillroll.sources.scratch import (
    checkpoint,
    new_scratch_path,
    materialize_to_parquet,
)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the contiguous daily date dimension referenced by both fact tables."""
    return model.dim_date(cleaning.valid_transactions(Dataset(spark, data_dir).log))


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension with scores, primary country, purchase dates and an unknown member for guests."""
    data = Dataset(spark, data_dir)
    return cast_decimals_to_double(
        model.dim_customer(
            data.account_lines, _rfm_scores(data), data.lookups.country_codes
        )
    )


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension with a canonical description and product type per stock code."""
    data = Dataset(spark, data_dir)
    return model.dim_product(data.clean, data.lookups.service_codes)


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact table with date, customer and product keys."""
    return cast_decimals_to_double(model.fact_sales(Dataset(spark, data_dir).clean))


def fact_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the returns fact table with positive quantities and amounts."""
    return cast_decimals_to_double(model.fact_returns(Dataset(spark, data_dir).clean))


def dashboard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all metrics for the dashboard's overview, segment and campaign pages from the stored model."""
    warehouse = Dataset(spark, data_dir).refreshed("clean", "rfm", "model")
    return reports.publish_dashboard(warehouse, new_scratch_path(spark, "dashboard"))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-time revenue, orders and returns."""
    return cast_decimals_to_double(
        dashboard.kpi_summary(model.facts(Dataset(spark, data_dir).clean))
    )


def kpi_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, orders and returns for every combination of the segment, month and country slicers."""
    data = Dataset(spark, data_dir)
    return cast_decimals_to_double(
        dashboard.kpi_slices(
            model.facts(data.account_lines), checkpoint(_customer_labels(data))
        )
    )


def kpi_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue, orders and returns with their month-over-month change."""
    return cast_decimals_to_double(
        dashboard.kpi_month_over_month(model.facts(Dataset(spark, data_dir).clean))
    )


def daily_revenue_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily net revenue and order counts."""
    return cast_decimals_to_double(
        dashboard.daily_revenue_orders(model.facts(Dataset(spark, data_dir).clean))
    )


def segment_hourly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by segment and hour of day."""
    # Skip deduplication: duplicates affect neither segment assignment nor distinct invoice counts.
    valid_lines = cleaning.valid_transactions(Dataset(spark, data_dir).log)
    return dashboard.segment_hourly_orders(
        model.facts(valid_lines), rfm.segment_labels(cleaning.sales(valid_lines))
    )


def net_revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers' primary countries by net revenue, overall and within each segment."""
    data = Dataset(spark, data_dir)
    return cast_decimals_to_double(
        dashboard.net_revenue_by_country(
            model.facts(data.account_lines), _customer_labels(data)
        )
    )


def campaign_brief(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a campaign brief for each segment with its description, KPIs and recommended action."""
    data = Dataset(spark, data_dir)
    facts = model.facts(data.account_lines)
    return cast_decimals_to_double(
        dashboard.campaign_brief(facts, _rfm_scores(data), data.lookups.segment_catalog)
    )


def segment_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's top ten stock codes by revenue, with their canonical descriptions."""
    clean_lines = materialize_to_parquet(Dataset(spark, data_dir).clean.drop("Country"))
    segments = rfm.segment_labels(cleaning.sales(clean_lines))
    return cast_decimals_to_double(
        dashboard.segment_top_products(
            model.facts(clean_lines), segments, model.product_names(clean_lines)
        )
    )


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales, returns and the return rate for each stock code."""
    totals = checkpoint(model.product_totals(Dataset(spark, data_dir).clean))
    product_names = model.names_from_tally(model.add_description_tallies(totals))
    return cast_decimals_to_double(
        dashboard.product_return_rates(totals, product_names)
    )


def _rfm_scores(data: Dataset) -> DataFrame:
    return rfm.customer_segments(cleaning.sales(data.account_lines))


def _customer_labels(data: Dataset) -> DataFrame:
    return model.customer_labels(
        data.account_lines, rfm.segment_labels(cleaning.sales(data.account_lines))
    )
