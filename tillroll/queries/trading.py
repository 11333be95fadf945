"""Queries for sales volume, trends over time and distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.lines import is_sale
from tillroll.operators import geography, trading
from tillroll.queries.dataset import Dataset, cast_decimals_to_double
from tillroll.sources.scratch import materialize_to_parquet


def sales_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize lines, orders, products, customers, countries, dates and revenue. Stock codes are not normalized."""
    return cast_decimals_to_double(
        trading.sales_overview(Dataset(spark, data_dir).distinct.filter(is_sale()))
    )


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue and order counts, including months with no sales."""
    return cast_decimals_to_double(
        trading.monthly_sales(Dataset(spark, data_dir).sales)
    )


def orders_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by day of the week."""
    return trading.orders_by_weekday(Dataset(spark, data_dir).sales_with_copies)


def orders_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by hour of the day."""
    return trading.orders_by_hour(Dataset(spark, data_dir).sales_with_copies)


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten countries by revenue, with their share of total revenue."""
    return cast_decimals_to_double(
        geography.top_countries(Dataset(spark, data_dir).sales)
    )


def approx_country_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers and orders per country and month, with subtotals for each and a grand total."""
    return cast_decimals_to_double(
        geography.approx_country_reach(Dataset(spark, data_dir).sales)
    )


def repeat_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count one-time and repeat buyers."""
    return trading.repeat_buyers(Dataset(spark, data_dir).sales_with_copies)


def orders_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of orders per customer, with the long tail in the last bin."""
    return trading.orders_per_customer(Dataset(spark, data_dir).sales_with_copies)


def units_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of units per order, with the long tail in the last bin."""
    return trading.units_per_order(Dataset(spark, data_dir).distinct)


def unit_price_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of unit prices in bins of width 1, capped at 20."""
    return trading.unit_price_distribution(Dataset(spark, data_dir).distinct)


def order_value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of order values, with the long tail in the last bin."""
    return trading.order_value_distribution(Dataset(spark, data_dir).sales)


def order_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact, uncapped summary statistics for units per order, unit price and order value."""
    return trading.order_statistics(Dataset(spark, data_dir).distinct)


def approx_order_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 99th percentile of order value, per month and overall."""
    return trading.approx_order_quantiles(Dataset(spark, data_dir).sales)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics for the quantity, unit price and revenue of sale lines."""
    return cast_decimals_to_double(trading.box_stats(Dataset(spark, data_dir).sales))


def outlier_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sale lines outside the IQR fences used by `box_stats`, which a box plot shows as outliers."""
    sales = Dataset(spark, data_dir).sales.select(
        "InvoiceNo", "StockCode", "CustomerID", "Quantity", "UnitPrice"
    )
    return cast_decimals_to_double(trading.outlier_lines(materialize_to_parquet(sales)))


def extreme_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five sale lines by quantity and the top five by unit price."""
    return cast_decimals_to_double(trading.extreme_lines(Dataset(spark, data_dir).log))
