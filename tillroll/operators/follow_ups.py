"""Post-purchase analysis: matching returns to sales and measuring time to second order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import full_days_between
from tillroll.functions.lines import has_customer
from tillroll.operators import cleaning
from tillroll.scale.ordering import top_n_per_group
from tillroll.sources.literals import aggregate_to_literal
from tillroll.sources.scratch import checkpoint

_PURCHASE_KEY = ["CustomerID", "StockCode"]


def match_returns(clean: DataFrame) -> DataFrame:
    """Match each return line to the customer's latest sale of that stock code at or before it, and compare units.

    Timestamp ties are broken by the lowest InvoiceNo. UnitsSold is that invoice's cumulative quantity
    of the code at that time. Status is 'guest', 'unmatched', 'partial', 'full' or 'excess'. Returns and
    sales are read separately, so `clean` does not need to be materialised.
    """
    units_returned = F.abs("Quantity").alias("UnitsReturned")
    returns = checkpoint(
        cleaning.returns(clean).select(
            "InvoiceNo", "StockCode", "CustomerID", "InvoiceDate", units_returned
        )
    )
    customer_returns = returns.filter(has_customer())
    latest_sales = _join_latest_sales(
        cleaning.sales(clean), customer_returns.select(*_PURCHASE_KEY, "InvoiceDate")
    )
    joined = customer_returns.join(
        latest_sales, [*_PURCHASE_KEY, "InvoiceDate"], "left"
    )
    status = (
        F.when(~has_customer(), "guest")
        .when(F.isnull("Sale"), "unmatched")
        .when(F.col("UnitsReturned") < F.col("Sale.Units"), "partial")
        .when(F.col("UnitsReturned") == F.col("Sale.Units"), "full")
        .otherwise("excess")
    )
    return joined.unionByName(
        returns.filter(~has_customer()), allowMissingColumns=True
    ).select(
        *returns.columns,
        F.col("Sale.InvoiceNo").alias("SaleInvoiceNo"),
        F.col("Sale.InvoiceDate").alias("SaleDate"),
        F.col("Sale.Units").alias("UnitsSold"),
        full_days_between("Sale.InvoiceDate", "InvoiceDate").alias("DaysToReturn"),
        status.alias("Status"),
    )


def time_to_second_order(sales: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier curve of full days between a customer's first and second orders.

    Customers with one order are right-censored: they count as Waiting until the latest sale, so new
    customers do not bias the curve downwards. Duplicate lines have no effect. The unpartitioned
    windows process only one row per day.
    """
    orders = (
        sales.filter(has_customer())
        .groupBy("CustomerID", "InvoiceNo")
        .agg(F.min("InvoiceDate").alias("At"))
    )
    observation_end = aggregate_to_literal(
        sales.filter(has_customer()), F.max("InvoiceDate")
    )
    has_second_order = F.count("*") > 1
    durations = (
        top_n_per_group(orders, ["CustomerID"], ["At"], 2)
        .groupBy("CustomerID")
        .agg(
            full_days_between(
                F.min("At"),
                F.when(has_second_order, F.max("At")).otherwise(observation_end),
            ).alias("Days"),
            has_second_order.alias("Again"),
        )
    )
    has_reordered = F.col("Again")
    daily_counts = durations.groupBy("Days").agg(
        F.count_if(has_reordered).alias("Reordered"),
        F.count_if(~has_reordered).alias("StillOpen"),
    )
    at_risk = F.sum(F.col("Reordered") + F.col("StillOpen")).over(
        Window.orderBy(F.desc("Days"))
    )
    survival = F.product(1 - F.col("Reordered") / F.col("Waiting")).over(
        Window.orderBy("Days")
    )
    curve = daily_counts.select(
        "Days", at_risk.alias("Waiting"), "Reordered", "StillOpen"
    )
    return curve.withColumn("CumulativePct", 100 * (1 - survival))


def _join_latest_sales(sales: DataFrame, lookups: DataFrame) -> DataFrame:
    """As-of join each distinct customer, stock code and InvoiceDate in `lookups` to its latest Sale.

    Sales are forward-filled within each day and then across days, so a window partition holds either
    one day's timestamps or one row per day, even for a heavily skewed customer and stock code.
    """
    quantities = sales.groupBy(*_PURCHASE_KEY, "InvoiceNo", "InvoiceDate").agg(
        F.sum("Quantity").alias("Quantity")
    )
    running_units = F.sum("Quantity").over(
        Window.partitionBy(*_PURCHASE_KEY, "InvoiceNo").orderBy("InvoiceDate")
    )
    candidates = quantities.join(
        lookups.select(_PURCHASE_KEY).distinct(), _PURCHASE_KEY, "left_semi"
    ).withColumn("Units", running_units)
    sale_events = candidates.select(
        *lookups.columns, F.struct("InvoiceDate", "InvoiceNo", "Units").alias("Sale")
    )
    timeline = checkpoint(
        sale_events.unionByName(lookups, allowMissingColumns=True)
        .groupBy(*lookups.columns, F.col("InvoiceDate").cast("date").alias("Day"))
        .agg(F.min("Sale").alias("Sale"), F.bool_or(F.isnull("Sale")).alias("IsAsked"))
    )
    day_key = [*_PURCHASE_KEY, "Day"]
    prior_days_window = (
        Window.partitionBy(_PURCHASE_KEY)
        .orderBy("Day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_last_sales = timeline.groupBy(day_key).agg(F.max("Sale").alias("Last"))
    prior_sales = daily_last_sales.select(
        *day_key, F.max("Last").over(prior_days_window).alias("Before")
    )
    intraday_filled = timeline.withColumn(
        "Sale", F.max("Sale").over(Window.partitionBy(day_key).orderBy("InvoiceDate"))
    )
    lookup_results = intraday_filled.filter("IsAsked").join(prior_sales, day_key)
    return lookup_results.select(
        *lookups.columns, F.coalesce("Sale", "Before").alias("Sale")
    )
