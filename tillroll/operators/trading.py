"""Sales analysis: volume, time patterns, order sizes and outliers.

`sales` holds the deduplicated valid sale lines, and `distinct` is the raw log without exact duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import dates, lines
from tillroll.functions.exact import percent, total
from tillroll.functions.segments import ALL
from tillroll.scale.distributions import QUARTILES, Distribution, fixed_histogram, tally
from tillroll.scale.expansion import fill_missing_months
from tillroll.scale.ordering import top_n

# Histograms of long-tailed values are capped at this percentile; larger values fall into the last bin.
CAP_PERCENT = 99


def sales_overview(sales: DataFrame) -> DataFrame:
    """Return one row with line, order, product, customer and country counts, the date range and revenue."""
    return sales.agg(
        F.count("*").alias("LineCount"),
        F.count_distinct("InvoiceNo").alias("Orders"),
        F.count_distinct("StockCode").alias("Products"),
        F.count_distinct("CustomerID").alias("Customers"),
        F.count_distinct("Country").alias("Countries"),
        F.min("InvoiceDate").cast("date").alias("FirstDate"),
        F.max("InvoiceDate").cast("date").alias("LastDate"),
        total(lines.line_value()).alias("Revenue"),
    )


def monthly_sales(sales: DataFrame) -> DataFrame:
    """Return monthly revenue and order counts from the first sale to the last, filling missing months with 0."""
    monthly_totals = sales.groupBy(dates.month_index("InvoiceDate").alias("Month")).agg(
        F.sum(lines.line_value()).alias("Revenue"), _orders()
    )
    series = fill_missing_months(monthly_totals, zeros=["Revenue", "Orders"])
    return series.select(
        dates.month_start("Month").alias("MonthStart"), "Revenue", "Orders"
    )


def orders_by_weekday(sales: DataFrame) -> DataFrame:
    """Count orders for all seven days of the week. Duplicate lines have no effect."""
    counts = sales.groupBy(dates.day_of_week("InvoiceDate").alias("DayOfWeek")).agg(
        _orders()
    )
    weekdays = sales.sparkSession.range(1, 8, numPartitions=1).select(
        F.col("id").cast("int").alias("DayOfWeek")
    )
    weekday_lookup = weekdays.withColumn("DayName", dates.day_name("DayOfWeek"))
    return weekday_lookup.join(F.broadcast(counts), "DayOfWeek", "left").fillna(
        0, ["Orders"]
    )


def orders_by_hour(sales: DataFrame) -> DataFrame:
    """Count orders by hour of day, omitting hours with no orders. Duplicate lines have no effect."""
    return sales.groupBy(F.hour("InvoiceDate").alias("Hour")).agg(_orders())


def repeat_buyers(sales: DataFrame) -> DataFrame:
    """Count one-time and repeat customers. Duplicate lines have no effect."""
    counts = _orders_per_buyer(sales).agg(
        F.count("*").alias("Buyers"),
        F.count_if(F.col("Orders") == 1).alias("one_time"),
        F.count_if(F.col("Orders") > 1).alias("repeat"),
    )
    by_buyer_type = counts.unpivot(
        "Buyers", ["one_time", "repeat"], "BuyerType", "Customers"
    )
    return by_buyer_type.select(
        "BuyerType", "Customers", percent("Customers", "Buyers").alias("CustomerPct")
    )


def orders_per_customer(sales: DataFrame, bins: int = 30) -> DataFrame:
    """Compute a capped histogram of orders per customer. Duplicate lines have no effect."""
    return _capped_histogram(_orders_per_buyer(sales), "Orders", bins, "Customers")


def units_per_order(distinct: DataFrame, bins: int = 50) -> DataFrame:
    """Compute a capped histogram of units per invoice of any type, counting only positive quantities."""
    invoices = (
        _filter_positive_quantity(distinct)
        .groupBy("InvoiceNo")
        .agg(_units().alias("Units"))
    )
    return _capped_histogram(invoices, "Units", bins, "Orders")


def order_value_distribution(sales: DataFrame, bins: int = 40) -> DataFrame:
    """Compute a capped histogram of order values."""
    orders = sales.groupBy("InvoiceNo").agg(
        F.sum(lines.line_value()).alias("OrderValue")
    )
    return _capped_histogram(orders, "OrderValue", bins, "Orders")


def unit_price_distribution(distinct: DataFrame, up_to: int = 20) -> DataFrame:
    """Count priced lines in price bins of width 1. Prices above `up_to` fall into the last bin."""
    histogram = fixed_histogram(
        distinct.filter(lines.is_priced()), "UnitPrice", low=0, high=up_to, bins=up_to
    )
    return histogram.withColumnRenamed("Count", "LineCount")


def order_statistics(distinct: DataFrame) -> DataFrame:
    """Compute exact, uncapped summary statistics for units per order, unit price and order value."""
    amounts = _filter_positive_quantity(distinct).select(
        "InvoiceNo",
        "Quantity",
        F.when(lines.is_priced(), F.col("UnitPrice")).alias("Price"),
        F.when(lines.is_sale(), lines.line_value()).alias("Value"),
    )
    # Grouping sets aggregate by invoice and by price in a single pass.
    groups = amounts.groupingSets([["InvoiceNo"], ["Price"]], "InvoiceNo", "Price").agg(
        _units().alias("Units"),
        F.sum("Value").alias("Value"),
        F.count("*").alias("Lines"),
    )
    is_order = F.col("InvoiceNo").isNotNull()
    measures = {
        "units_per_order": F.when(is_order, F.col("Units")),
        "unit_price": "Price",
        "order_value": F.when(is_order, F.col("Value")),
    }
    counts = tally(
        groups, measures, Count=F.sum(F.when(is_order, 1).otherwise(F.col("Lines")))
    )
    decimal_places = {"units_per_order": 1, "unit_price": 2, "order_value": 2}
    return Distribution(counts).summary(
        expected=[(name,) for name in measures], places=decimal_places
    )


def approx_order_quantiles(sales: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate the quartiles and 99th percentile of order value, by month of the order's first line and overall.

    Each estimate has a relative rank error of at most 1 / `accuracy`.
    """
    percentiles = (25, 50, 75, CAP_PERCENT)
    orders = sales.groupBy("InvoiceNo").agg(
        dates.month_index(F.min("InvoiceDate")).alias("Month"),
        F.sum(lines.line_value()).cast("double").alias("Value"),
    )
    monthly_stats = orders.rollup("Month").agg(
        F.count("*").alias("Orders"),
        F.percentile_approx(
            "Value", [percentile / 100 for percentile in percentiles], accuracy
        ).alias("Estimates"),
    )
    return monthly_stats.filter(F.col("Orders") > 0).select(
        F.coalesce(dates.month_label("Month"), F.lit(ALL)).alias("Month"),
        "Orders",
        *(
            F.col("Estimates")[index].alias(f"P{percentile}")
            for index, percentile in enumerate(percentiles)
        ),
    )


def box_stats(sales: DataFrame) -> DataFrame:
    """Compute box plot statistics for line quantity, price and revenue."""
    stats = Distribution(tally(sales, _line_measures())).box()
    return stats.select(
        "Measure",
        *QUARTILES,
        "LowerWhisker",
        "UpperWhisker",
        "LowOutliers",
        "HighOutliers",
    )


def outlier_lines(sales: DataFrame) -> DataFrame:
    """Return the lines that `box_stats` counts as outliers, once per Measure, with the Fence they fall outside."""
    measures = _line_measures()
    fences = (
        Distribution(tally(sales, measures))
        .box()
        .select("Measure", "LowerFence", "UpperFence")
    )
    measure_map = F.map_from_arrays(F.lit(list(measures)), F.array(*measures.values()))
    values = sales.select(
        "InvoiceNo",
        "StockCode",
        "CustomerID",
        F.explode(measure_map).alias("Measure", "Value"),
    )
    value = F.col("Value")
    lower = F.col("LowerFence")
    upper = F.col("UpperFence")
    return (
        values.join(F.broadcast(fences), "Measure")
        .filter((value < lower) | (value > upper))
        .withColumn("Fence", F.when(value < lower, lower).otherwise(upper))
        .select("Measure", "InvoiceNo", "StockCode", "CustomerID", "Value", "Fence")
    )


def extreme_lines(log: DataFrame, n: int = 5) -> DataFrame:
    """Return the top `n` distinct sale lines by quantity and the top `n` by price.

    Every result has one of the `n` highest distinct values, so only lines with those values are deduplicated.
    """
    sales = log.filter(lines.is_sale())
    output_columns = ["InvoiceNo", "Description", "Quantity", "UnitPrice"]

    def get_top_lines(measure: str) -> DataFrame:
        top_values = sales.select(measure).distinct().orderBy(F.desc(measure)).limit(n)
        candidates = sales.join(
            F.broadcast(top_values), measure, "left_semi"
        ).distinct()
        return top_n(
            candidates.select(output_columns), [F.desc(measure), *output_columns], n
        ).select(
            F.lit(measure).alias("Measure"),
            "Place",
            *output_columns,
            lines.line_value().alias("Revenue"),
        )

    return get_top_lines("Quantity").unionByName(get_top_lines("UnitPrice"))


def _line_measures() -> dict[str, Column]:
    return {
        "Quantity": F.col("Quantity"),
        "UnitPrice": F.col("UnitPrice"),
        "Revenue": lines.line_value(),
    }


def _orders() -> Column:
    return F.count_distinct("InvoiceNo").alias("Orders")


def _units() -> Column:
    """Sum Quantity as a decimal so that erroneously large values cannot cause an overflow."""
    return F.sum(F.col("Quantity").cast("decimal(19,0)"))


def _filter_positive_quantity(distinct: DataFrame) -> DataFrame:
    return distinct.filter(F.col("Quantity") > 0)


def _orders_per_buyer(sales: DataFrame) -> DataFrame:
    return sales.filter(lines.has_customer()).groupBy("CustomerID").agg(_orders())


def _capped_histogram(
    df: DataFrame, value_column: str, bins: int, count_column: str
) -> DataFrame:
    histogram = Distribution(tally(df, {value_column: value_column})).histogram(
        bins, CAP_PERCENT
    )
    return histogram.drop("Measure").withColumnRenamed("Count", count_column)
