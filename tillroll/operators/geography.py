"""Revenue and customer metrics by destination country."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import month_label, month_index
from tillroll.functions.exact import percent, rounded_percent
from tillroll.functions.lines import has_customer, line_value
from tillroll.functions.segments import ALL
from tillroll.operators.segments import segment_grid
from tillroll.scale.ordering import top_n
from tillroll.sources.literals import aggregate_to_literal
from tillroll.sources.scratch import checkpoint


def country_revenue(sales: DataFrame, share_places: int = 2) -> DataFrame:
    """Compute Revenue, Orders, Customers and RevenueShare per country. Only Customers excludes guests."""
    country_totals = checkpoint(
        _filter_known_country(sales)
        .groupBy("Country")
        .agg(
            F.sum(line_value()).alias("Revenue"),
            F.count_distinct("InvoiceNo").alias("Orders"),
            F.count_distinct("CustomerID").alias("Customers"),
        )
    )
    with_total = country_totals.withColumn(
        "Everywhere", aggregate_to_literal(country_totals, F.sum("Revenue"))
    )
    share = rounded_percent("Revenue", "Everywhere", share_places)
    return with_total.withColumn("RevenueShare", share).drop("Everywhere")


def top_countries(sales: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` countries by revenue, each with its percentage of revenue across all countries."""
    country_totals = country_revenue(sales, share_places=1).withColumnRenamed(
        "RevenueShare", "RevenuePct"
    )
    return top_n(country_totals, [F.desc("Revenue"), "Country"], n).select(
        "Place", *country_totals.columns
    )


def segment_by_country(sales: DataFrame, rfm: DataFrame) -> DataFrame:
    """Compute Customers and Revenue per country and segment. A customer counts in every country they bought in."""
    return (
        _filter_known_country(sales)
        .filter(has_customer())
        .groupBy("CustomerID", "Country")
        .agg(F.sum(line_value()).alias("Spend"))
        .join(rfm.select("CustomerID", "Segment"), "CustomerID")
        .groupBy("Country", "Segment")
        .agg(F.count("*").alias("Customers"), F.sum("Spend").alias("Revenue"))
    )


def country_segment_mix(by_country: DataFrame, n: int = 5) -> DataFrame:
    """Compute segment shares for the top `n` countries by customer count, from `segment_by_country` output."""
    country_totals = by_country.groupBy("Country").agg(
        F.sum("Customers").alias("AllCustomers"),
        F.map_from_entries(F.collect_list(F.struct("Segment", "Customers"))).alias(
            "Mix"
        ),
    )
    top_markets = top_n(country_totals, [F.desc("AllCustomers"), "Country"], n)
    cells = segment_grid(top_markets, "Mix", "Customers").withColumn(
        "CustomerPct", percent("Customers", "AllCustomers")
    )
    return cells.select("Country", "Segment", "Place", "Customers", "CustomerPct")


def approx_country_reach(sales: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Compute exact revenue and approximate customer and order counts over a cube of country and month.

    HyperLogLog sketches (0.8% standard error at 14 bits) are built once per country and month and
    merged for the totals, which avoids shuffling customers or invoices for the distinct counts.
    """
    sketches = (
        _filter_known_country(sales)
        .groupBy("Country", month_index("InvoiceDate").alias("Month"))
        .agg(
            F.sum(line_value()).alias("Revenue"),
            F.hll_sketch_agg("CustomerID", sketch_bits).alias("Customers"),
            F.hll_sketch_agg("InvoiceNo", sketch_bits).alias("Orders"),
        )
    )
    cube = sketches.cube("Country", "Month").agg(
        F.get(
            F.lit(["country_month", "country", "month", "total"]),
            F.grouping_id().cast("int"),
        ).alias("Level"),
        F.sum("Revenue").alias("Revenue"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in ("Customers", "Orders")
        ),
    )
    labels = {
        "Country": F.coalesce("Country", F.lit(ALL)),
        "Month": F.coalesce(month_label("Month"), F.lit(ALL)),
    }
    return cube.withColumns(labels).select(
        "Level", "Country", "Month", "Revenue", "Customers", "Orders"
    )


def _filter_known_country(sales: DataFrame) -> DataFrame:
    return sales.filter(F.col("Country").isNotNull())
