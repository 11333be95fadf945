"""Monthly cohort analysis: group customers by the month of their first purchase and track them over time.

The first aggregation leaves at most one row per customer and month, and the second at most one row
per pair of months. Window partition sizes are therefore bounded by the date range.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions.dates import (
    month_label,
    month_index,
    month_index_from_key,
    month_index_from_label,
)
from tillroll.functions.exact import ratio, rounded_percent
from tillroll.functions.lines import SALE, has_customer, has_type, signed_revenue
from tillroll.scale.expansion import fill_missing_months
from tillroll.sources.literals import create_literal_table
from tillroll.sources.scratch import checkpoint

CELL_KEY = ["CohortMonth", "MonthsElapsed"]


def active_months(sales: DataFrame) -> DataFrame:
    """Return the distinct pairs of CustomerID and Month index that have a sale."""
    return (
        sales.filter(has_customer())
        .select("CustomerID", month_index("InvoiceDate").alias("Month"))
        .distinct()
    )


def cohort_activity(months: DataFrame) -> DataFrame:
    """Convert `active_months` to CustomerID, CohortMonth and MonthsElapsed. 31 January to 1 February counts as 1."""
    with_cohort = months.withColumn(
        "Cohort", F.min("Month").over(Window.partitionBy("CustomerID"))
    )
    return with_cohort.select(
        "CustomerID",
        month_label("Cohort").alias("CohortMonth"),
        (F.col("Month") - F.col("Cohort")).alias("MonthsElapsed"),
    )


def cohort_cells(months: DataFrame) -> DataFrame:
    """Aggregate `active_months` to ActiveCustomers per cohort and month offset, omitting empty cells."""
    return (
        cohort_activity(months)
        .groupBy(CELL_KEY)
        .agg(F.count("*").alias("ActiveCustomers"))
    )


def cohort_counts(sales: DataFrame) -> DataFrame:
    """Return one row per cohort, with its active customer count in Month_k for each offset k seen in any cohort."""
    return counts_from_cells(checkpoint(cohort_cells(active_months(sales))))


def counts_from_cells(cells: DataFrame) -> DataFrame:
    """Compute `cohort_counts` from materialised `cohort_cells`."""
    offsets = sorted(
        row[0] for row in cells.select("MonthsElapsed").distinct().collect()
    )
    return _pivot_cells(cells, "ActiveCustomers", offsets, "Month_{}").fillna(0)


def cohort_retention(counts: DataFrame) -> DataFrame:
    """Convert `cohort_counts` to percentages of each cohort's size, in Month_k_Pct columns."""
    return _pivot_cells(
        _retention_cells(counts),
        "RetentionPct",
        list(_month_offsets(counts).values()),
        "Month_{}_Pct",
    )


def cohort_retention_long(counts: DataFrame, as_of: str | None = None) -> DataFrame:
    """Unpivot `cohort_counts` to long format, up to month `as_of` (yyyy-MM), by default the latest cohort's month."""
    cohort_index = month_index_from_label("CohortMonth")
    cutoff = (
        month_index_from_label(F.lit(as_of))
        if as_of
        else F.max(cohort_index).over(Window.partitionBy())
    )
    cells = _retention_cells(counts).withColumn(
        "Observed", cohort_index + F.col("MonthsElapsed") <= cutoff
    )
    return cells.filter("Observed").select(schemas.COHORT_LONG.names)


def retention_triangle(long: DataFrame, months: int = 12) -> DataFrame:
    """Pivot the first `months` of `cohort_retention_long` to wide format. Unobserved cells are null."""
    return _pivot_cells(long, "RetentionPct", list(range(months)), "Month_{}")


def unpivot_cohort_matrix(wide: DataFrame, value_column: str) -> DataFrame:
    """Unpivot all month columns of a count or retention matrix to CohortMonth, MonthsElapsed and `value_column`."""
    offsets = _month_offsets(wide)
    if not offsets:
        return create_literal_table(wide.sparkSession, [], schemas.COHORT_LONG).select(
            *CELL_KEY, value_column
        )
    value_by_offset = F.map_from_arrays(
        F.lit(list(offsets.values())), F.array(*offsets)
    )
    return wide.select(
        "CohortMonth", F.explode(value_by_offset).alias("MonthsElapsed", value_column)
    )


def cohort_net_revenue(facts: DataFrame) -> DataFrame:
    """Compute each cohort's monthly revenue net of returns, and its cumulative revenue per customer.

    Returns dated before a customer's first sale are attributed to the cohort's first month.
    """
    monthly = (
        facts.filter(F.col("CustomerID") != schemas.GUEST_ID)
        .groupBy("CustomerID", month_index_from_key("DateKey").alias("Month"))
        .agg(
            F.sum(signed_revenue()).alias("NetRevenue"),
            F.bool_or(has_type(SALE)).alias("Bought"),
        )
    )
    first_sale_month = F.min(F.when(F.col("Bought"), F.col("Month"))).over(
        Window.partitionBy("CustomerID")
    )
    with_cohort = monthly.withColumn("Cohort", first_sale_month).filter(
        F.col("Cohort").isNotNull()
    )
    cells = (
        with_cohort.withColumns(
            {
                "Joined": F.col("Month") == F.col("Cohort"),
                "Month": F.greatest("Month", "Cohort"),
            }
        )
        .groupBy("Cohort", "Month")
        .agg(
            F.sum("NetRevenue").alias("NetRevenue"),
            F.count_if("Joined").alias("Joined"),
        )
        .withColumn("Latest", F.max("Month").over(Window.partitionBy()))
    )
    cumulative_window = Window.partitionBy("Cohort").orderBy("Month")
    cohort_size = F.sum("Joined").over(cumulative_window)
    return fill_missing_months(
        cells, ["Cohort"], zeros=["NetRevenue", "Joined"], until=F.col("Latest")
    ).select(
        month_label("Cohort").alias("CohortMonth"),
        (F.col("Month") - F.col("Cohort")).alias("MonthsElapsed"),
        cohort_size.alias("CohortSize"),
        "NetRevenue",
        ratio(F.sum("NetRevenue").over(cumulative_window), cohort_size).alias(
            "CumulativePerCustomer"
        ),
    )


def _retention_cells(counts: DataFrame) -> DataFrame:
    cohort_size = F.first("ActiveCustomers").over(
        Window.partitionBy("CohortMonth").orderBy("MonthsElapsed")
    )
    cells = unpivot_cohort_matrix(counts, "ActiveCustomers").withColumn(
        "CohortSize", cohort_size
    )
    return cells.withColumn(
        "RetentionPct", rounded_percent("ActiveCustomers", "CohortSize", 1)
    )


def _month_offsets(wide: DataFrame) -> dict[str, int]:
    """Map each month column of a wide table to its month offset."""
    matches = (re.fullmatch(r"Month_(\d+)(_Pct)?", name) for name in wide.columns)
    return {match[0]: int(match[1]) for match in matches if match}


def _pivot_cells(
    cells: DataFrame, value_column: str, offsets: list[int], name_template: str
) -> DataFrame:
    wide = (
        cells.groupBy("CohortMonth")
        .pivot("MonthsElapsed", offsets)
        .agg(F.max(value_column))
    )
    return wide.toDF("CohortMonth", *map(name_template.format, offsets))
