"""Dashboard measures computed from the dimensional model.

`facts` is the union of both fact tables (`model.facts` or `model.union_facts`), `customers` is the
customer dimension and `products` is the product dimension. A fact row gets its segment and country
from its customer, so both are 'Unknown' for guests. Measures that only need the segment also accept
the scored customers in place of the dimension.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.errors import InputError
from tillroll.functions.dates import (
    date_from_key,
    month_label,
    month_index_from_key,
    month_index_from_label,
)
from tillroll.functions.exact import percent, ratio, total
from tillroll.functions.lines import RETURN, SALE, has_type, signed_revenue
from tillroll.functions.segments import ALL, UNKNOWN
from tillroll.operators.segments import with_catalog
from tillroll.scale.expansion import fill_missing_months
from tillroll.scale.joins import lookup_join, skew_safe_semi_join
from tillroll.scale.ordering import SortedRanges, top_n_per_group

KPIS = ("GrossRevenue", "ReturnedValue", "NetRevenue", "Orders", "ReturnInvoices")
SLICERS = ("Segment", "Month", "Country")
UNLISTED = "Unlisted"


@dataclass(frozen=True)
class Slicers:
    """The selected dashboard filters; `month` is yyyy-MM. Filtering never rescores customers."""

    segment: str | None = None
    month: str | None = None
    country: str | None = None

    def __post_init__(self) -> None:
        if self.month is not None and not re.fullmatch(
            r"[0-9]{4}-(0[1-9]|1[0-2])", self.month
        ):
            raise InputError(f"month {self.month!r} is not of the form yyyy-MM")

    def customers(self, customers: DataFrame) -> DataFrame:
        """Filter customers to the selected segment and home country."""
        for column, value in (("Segment", self.segment), ("Country", self.country)):
            if value is not None:
                customers = customers.filter(F.col(column) == value)
        return customers

    def facts(self, facts: DataFrame, customers: DataFrame) -> DataFrame:
        """Filter facts to the selected customers and month. The result is valid input for every measure."""
        if self.month is not None:
            month_start_key = int(self.month.replace("-", "")) * 100 + 1
            facts = facts.filter(
                F.col("DateKey").between(month_start_key, month_start_key + 30)
            )
        if self.segment is None and self.country is None:
            return facts
        return skew_safe_semi_join(facts, self.customers(customers), "CustomerID")


def kpi_summary(facts: DataFrame) -> DataFrame:
    """Summarise revenue, orders and returns in one row, with returns as a percentage of gross revenue."""
    return _compute_kpis(facts, []).withColumn(
        "ReturnRatePct", percent("ReturnedValue", "GrossRevenue")
    )


def daily_revenue_orders(facts: DataFrame) -> DataFrame:
    """Compute net revenue and orders for each day with transactions. Returns count on the return date."""
    return _compute_kpis(facts, ["DateKey"]).select(
        "DateKey", date_from_key("DateKey").alias("Date"), "NetRevenue", "Orders"
    )


def kpi_month_over_month(facts: DataFrame) -> DataFrame:
    """Compute monthly KPIs and their month-over-month change, including months without transactions."""
    monthly_kpis = fill_missing_months(
        _compute_kpis(
            facts.withColumn("Month", month_index_from_key("DateKey")), ["Month"]
        ),
        zeros=KPIS,
    )
    month_window = Window.orderBy("Month")

    def pct_change(metric: str) -> Column:
        previous = F.lag(metric).over(month_window)
        return percent(F.col(metric) - previous, previous)

    with_changes = monthly_kpis.withColumns(
        {
            "RevenueChangePct": pct_change("NetRevenue"),
            "OrdersChangePct": pct_change("Orders"),
            "ReturnsChangePct": pct_change("ReturnInvoices"),
            "IsLatest": F.lead("Month").over(month_window).isNull(),
        }
    )
    return with_changes.withColumn("Month", month_label("Month")).drop(
        "GrossRevenue", "ReturnedValue"
    )


def kpi_cards(
    facts: DataFrame, customers: DataFrame, slicers: Slicers = Slicers()
) -> DataFrame:
    """Compare the selected month (default: latest) with the prior month, which the month slicer does not exclude."""
    if slicers.month:
        # Other months only need to show that they had transactions, so their invoice numbers can be nulled.
        is_comparison_month = (
            month_index_from_label(F.lit(slicers.month))
            - month_index_from_key("DateKey")
        ).between(0, 1)
        facts = facts.withColumn(
            "InvoiceNo", F.when(is_comparison_month, F.col("InvoiceNo"))
        )
    monthly_kpis = kpi_month_over_month(
        replace(slicers, month=None).facts(facts, customers)
    )
    return monthly_kpis.filter(
        F.col("Month") == slicers.month if slicers.month else F.col("IsLatest")
    )


def kpi_slices(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute KPIs for every combination of the segment, month and country slicers, each on or off.

    Nearly all invoices fall in a single (segment, month, country) cell, so their counts are additive.
    Only invoices that span cells keep their InvoiceNo, to be counted once per slice. The expansion
    into eight grouping sets therefore replicates pre-aggregated cells rather than every invoice.
    """
    invoice_key = ["TransactionType", "InvoiceNo"]
    lines = facts.select(
        "CustomerID",
        *invoice_key,
        "Revenue",
        month_index_from_key("DateKey").alias("Month"),
    )
    invoice_cells = (
        lookup_join(
            lines,
            customers.select("CustomerID", "Segment", "Country"),
            "CustomerID",
            streamed=True,
        )
        .fillna(UNKNOWN, ["Segment", "Country"])
        .groupBy(*SLICERS, *invoice_key)
        .agg(F.sum("Revenue").alias("Revenue"))
        .withColumn(
            "Spanning",
            F.when(
                F.count("*").over(Window.partitionBy(invoice_key)) > 1,
                F.col("InvoiceNo"),
            ),
        )
    )
    dedup_key = ["TransactionType", "Spanning"]
    cells = invoice_cells.groupBy(*SLICERS, *dedup_key).agg(
        F.sum("Revenue").alias("Revenue"), F.count("*").alias("Invoices")
    )

    exploded = cells.withColumn("Month", month_label("Month")).withColumn(
        "Slicers", F.explode(F.lit(["none", "S", "M", "C", "SM", "SC", "MC", "SMC"]))
    )
    slicer_values = {
        name: F.when(F.col("Slicers").contains(name[0]), F.col(name)).otherwise(ALL)
        for name in SLICERS
    }
    slice_key = ["Slicers", *SLICERS]
    invoice_count = F.when(F.col("Spanning").isNull(), F.sum("Invoices")).otherwise(1)
    slices = exploded.withColumns(slicer_values).groupBy(*slice_key, *dedup_key)
    return aggregate_kpis(
        slices.agg(F.sum("Revenue").alias("Revenue"), invoice_count.alias("Invoices")),
        slice_key,
    )


def hourly_orders(facts: DataFrame) -> DataFrame:
    """Count distinct orders by hour of day."""
    return (
        facts.filter(has_type(SALE))
        .groupBy("Hour")
        .agg(F.count_distinct("InvoiceNo").alias("Orders"))
    )


def segment_hourly_orders(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Count distinct orders by segment and hour of day, for scheduling mailings."""
    sales = _with_segment(
        facts.filter(has_type(SALE)).select("CustomerID", "InvoiceNo", "Hour"),
        customers,
    )
    return sales.groupBy("Segment", "Hour").agg(
        F.count_distinct("InvoiceNo").alias("Orders")
    )


def net_revenue_by_country(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Rank customers' home countries by net revenue, within each segment and overall ('All')."""
    customer_revenue = facts.groupBy("CustomerID").agg(
        F.sum(signed_revenue()).alias("NetRevenue")
    )
    country_totals = (
        customer_revenue.join(customers, "CustomerID")
        .select(
            F.explode(F.array("Segment", F.lit(ALL))).alias("Segment"),
            "Country",
            "NetRevenue",
        )
        .groupBy("Segment", "Country")
        .agg(F.sum("NetRevenue").alias("NetRevenue"))
    )
    # Country is free text, so its cardinality within a segment is unbounded.
    ranked = SortedRanges(
        country_totals, [F.desc("NetRevenue"), "Country"], by=["Segment"]
    ).ranked()
    return ranked.select(
        *country_totals.columns, F.col("Rank").cast("int").alias("Place")
    )


def campaign_brief(
    facts: DataFrame, customers: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Build one brief per catalog segment: its text, size, net revenue, return rate and purchase behaviour."""
    customer_totals = facts.groupBy("CustomerID").agg(
        _sum_sales("Revenue").alias("Sold"), _sum_returns("Revenue").alias("Returned")
    )
    segment_metrics = (
        customers.join(customer_totals, "CustomerID", "full")
        .fillna(UNKNOWN, ["Segment"])
        .groupBy("Segment")
        .agg(
            F.count_if(F.col("CustomerID") != schemas.GUEST_ID).alias("Customers"),
            (total("Sold") - total("Returned")).alias("NetRevenue"),
            percent(F.sum("Returned"), F.sum("Sold")).alias("ReturnRatePct"),
            ratio(F.sum("Monetary"), F.sum("Frequency")).alias("AvgOrderValue"),
            ratio(F.sum("Recency"), F.count("Recency")).alias("AvgRecency"),
        )
    )
    return catalog.join(F.broadcast(segment_metrics), "Segment", "left").fillna(
        0, ["Customers", "NetRevenue"]
    )


def segment_top_products(
    facts: DataFrame, customers: DataFrame, products: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top `n` stock codes by sales revenue in each segment, with their canonical descriptions."""
    sales = _with_segment(
        facts.filter(has_type(SALE)).select("CustomerID", "StockCode", "Revenue"),
        customers,
    )
    revenue = sales.groupBy("Segment", "StockCode").agg(
        F.sum("Revenue").alias("Revenue")
    )
    top_sellers = top_n_per_group(
        revenue, ["Segment"], [F.desc("Revenue"), "StockCode"], n
    )
    return top_sellers.join(products, "StockCode", "left").select(
        "Segment", "Place", "StockCode", "Description", "Revenue"
    )


def product_return_rates(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Compute units and value sold and returned per stock code. The return rate can exceed 100%."""
    code_totals = facts.groupBy("StockCode").agg(
        _sum_sales("Quantity").alias("UnitsSold"),
        _sum_sales("Revenue").alias("SalesRevenue"),
        _sum_returns("Quantity").alias("UnitsReturned"),
        _sum_returns("Revenue").alias("ReturnedValue"),
    )
    with_description = products.select("StockCode", "Description").join(
        code_totals, "StockCode", "right"
    )
    return with_description.withColumn(
        "ReturnRatePct", percent("ReturnedValue", "SalesRevenue")
    )


def model_totals(
    facts: DataFrame,
    date_dim: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    catalog: DataFrame,
) -> DataFrame:
    """Aggregate both facts by month, segment and product type, joining every dimension without dropping rows."""
    lines = _with_segment(
        facts.select(
            "CustomerID", "StockCode", "DateKey", "TransactionType", "Revenue"
        ),
        customers,
    )
    with_type = lookup_join(
        lines, products.select("StockCode", "ProductType"), "StockCode"
    ).fillna(UNLISTED, ["ProductType"])
    with_month = lookup_join(
        with_type, date_dim.select("DateKey", "MonthYearKey"), "DateKey"
    )
    group_key = ["MonthYearKey", "Segment", "ProductType"]
    metrics = {
        "SaleLines": F.count_if(has_type(SALE)),
        "SalesRevenue": _sum_sales("Revenue"),
        "ReturnLines": F.count_if(has_type(RETURN)),
        "ReturnedValue": _sum_returns("Revenue"),
    }
    totals = with_month.groupBy(group_key).agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    return with_catalog(totals, catalog, "SortOrder").select(
        *group_key, "SortOrder", *metrics
    )


def _with_segment(lines: DataFrame, customers: DataFrame) -> DataFrame:
    segments = customers.select("CustomerID", "Segment")
    return lookup_join(lines, segments, "CustomerID", streamed=True).fillna(
        UNKNOWN, ["Segment"]
    )


def _sum_sales(column: str) -> Column:
    return total(column, has_type(SALE))


def _sum_returns(column: str) -> Column:
    return total(column, has_type(RETURN))


def _compute_kpis(facts: DataFrame, group_key: Sequence[str]) -> DataFrame:
    invoices = facts.groupBy(*group_key, "TransactionType", "InvoiceNo").agg(
        F.sum("Revenue").alias("Revenue")
    )
    return aggregate_kpis(invoices.withColumn("Invoices", F.lit(1)), group_key)


def aggregate_kpis(invoice_totals: DataFrame, group_key: Sequence[str]) -> DataFrame:
    """Aggregate rows of TransactionType, Revenue and an Invoices count into the five KPIS."""
    return invoice_totals.groupBy(*group_key).agg(
        _sum_sales("Revenue").alias("GrossRevenue"),
        _sum_returns("Revenue").alias("ReturnedValue"),
        (_sum_sales("Revenue") - _sum_returns("Revenue")).alias("NetRevenue"),
        _sum_sales("Invoices").alias("Orders"),
        _sum_returns("Invoices").alias("ReturnInvoices"),
    )
