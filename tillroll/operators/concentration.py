"""Revenue concentration (Pareto) analysis: the share of revenue from the top-spending customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.exact import percent, total
from tillroll.functions.lines import has_customer, line_value
from tillroll.scale.ordering import SortedRanges


def customer_spend(sales: DataFrame) -> DataFrame:
    """Sum spend per CustomerID as Monetary. Scored customers have both columns, so they also work as `spend` below."""
    return (
        sales.filter(has_customer())
        .groupBy("CustomerID")
        .agg(F.sum(line_value()).alias("Monetary"))
    )


def concentration_curve(spend: DataFrame) -> DataFrame:
    """Rank customers by spend (Place), with the cumulative percentages of customers and revenue at each rank."""
    return (
        _sort_by_spend_desc(spend)
        .ranked()
        .select(
            "CustomerID",
            "Monetary",
            F.col("Rank").alias("Place"),
            percent("Rank", "RowCount").alias("CustomerPct"),
            percent("RunningTotal", "Total").alias("CumulativeRevenuePct"),
        )
    )


def pareto_share(spend: DataFrame, revenue_percent: int = 80) -> DataFrame:
    """Count the top customers whose cumulative spend is within `revenue_percent`, and the number needed to reach it."""
    target_expr = f"Total * {revenue_percent:d} / 100"
    exceeds_target = F.expr(f"int(RunningTotal > {target_expr})")
    num_customers = total("RowCount")
    num_within = total(F.col("Rank") - exceeds_target)
    num_to_reach = total("Rank")
    return (
        _sort_by_spend_desc(spend)
        .reaching({"target": target_expr})
        .agg(
            num_customers.alias("Customers"),
            num_within.alias("CustomersWithin"),
            percent(num_within, num_customers).alias("WithinPct"),
            num_to_reach.alias("CustomersToReach"),
            percent(num_to_reach, num_customers).alias("ToReachPct"),
        )
    )


def _sort_by_spend_desc(spend: DataFrame) -> SortedRanges:
    return SortedRanges(
        spend.select("CustomerID", "Monetary"),
        [F.desc("Monetary"), "CustomerID"],
        weight="Monetary",
    )
