"""Per-segment analysis of scored customers. `rfm` is the output of `rfm.customer_segments`.

Grand totals are computed with window functions over the eleven aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.exact import percent, ratio, rounded_percent, rounded_ratio
from tillroll.functions.lines import has_customer
from tillroll.functions.segments import SEGMENTS, UNKNOWN
from tillroll.operators.cleaning import exclude_service_lines
from tillroll.operators.rfm import METRICS
from tillroll.scale.distributions import QUARTILES, Distribution, tally
from tillroll.scale.ordering import top_n_per_group

_RFM_METRICS = ("Recency", "Frequency", "Monetary")


def with_catalog(df: DataFrame, catalog: DataFrame, *columns: str) -> DataFrame:
    """Left join catalogue `columns` on Segment, leaving nulls where unmatched. At most twelve rows are broadcast."""
    segment_lookup = catalog.filter(F.col("Segment").isin(*SEGMENTS, UNKNOWN)).select(
        "Segment", *columns
    )
    return df.join(F.broadcast(segment_lookup), "Segment", "left")


def segment_grid(top_rows: DataFrame, map_column: str, value_column: str) -> DataFrame:
    """Explode each row of a small DataFrame over all Segment keys in `map_column`, defaulting `value_column` to 0."""
    all_segments = F.expr(
        f"array_distinct(flatten(collect_list(map_keys({map_column})) OVER ()))"
    )
    cells = top_rows.withColumn("_segments", all_segments).withColumn(
        "Segment", F.explode("_segments")
    )
    filled = cells.withColumn(
        value_column, F.coalesce(F.try_element_at(map_column, "Segment"), F.lit(0))
    )
    return filled.drop(map_column, "_segments")


def segment_shares(rfm: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute each catalogued segment's share of customers and revenue, including empty segments."""
    segment_totals = rfm.groupBy("Segment").agg(
        F.count("*").alias("Customers"), F.sum("Monetary").alias("Revenue")
    )
    catalog_segments = catalog.filter(F.col("Segment") != UNKNOWN).select(
        "Segment", "SortOrder"
    )
    # Segments missing from the catalogue are excluded from the output but still count towards the totals.
    segments = catalog_segments.join(segment_totals, "Segment", "full").fillna(
        0, ["Customers", "Revenue"]
    )
    return segments.select(
        "Segment",
        "SortOrder",
        "Customers",
        percent("Customers", F.expr("sum(Customers) OVER ()")).alias("CustomerPct"),
        "Revenue",
        rounded_percent("Revenue", "sum(Revenue) OVER ()", 1).alias("RevenuePct"),
    ).filter(F.col("SortOrder").isNotNull())


def segment_summary(rfm: DataFrame) -> DataFrame:
    """Return each segment's size, mean metrics and revenue to one decimal place. Shares use the rounded totals."""
    segments = rfm.groupBy("Segment").agg(
        F.count("*").alias("Customers"),
        *(
            rounded_ratio(f"sum({metric})", "count(*)", 1).alias(f"Avg_{metric}")
            for metric in _RFM_METRICS
        ),
        F.bround(F.sum("Monetary"), 1).alias("Total_Revenue"),
    )
    return segments.withColumn(
        "Revenue_Share_Pct",
        rounded_percent("Total_Revenue", "sum(Total_Revenue) OVER ()", 1),
    )


def segment_profiles(rfm: DataFrame) -> DataFrame:
    """Return each segment's unrounded mean metrics, and its order value averaged over orders and over customers."""
    customer_count = F.count("*")
    return rfm.groupBy("Segment").agg(
        customer_count.alias("Customers"),
        *(
            ratio(F.sum(metric), customer_count).alias(f"Avg{metric}")
            for metric in _RFM_METRICS
        ),
        ratio(F.sum("Monetary"), F.sum("Frequency")).alias("AvgOrderValue"),
        ratio(F.sum(rounded_ratio("Monetary", "Frequency", 2)), customer_count).alias(
            "MeanCustomerOrderValue"
        ),
    )


def segment_scatter(rfm: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one labelled point per customer, for scatter plots of recency against frequency or spend."""
    return with_catalog(rfm, catalog, "SortOrder").select(
        "CustomerID", "Segment", "SortOrder", *_RFM_METRICS
    )


def segment_box_stats(rfm: DataFrame) -> DataFrame:
    """Compute exact quartiles and whiskers for each metric within each segment."""
    stats = Distribution(
        tally(rfm, {metric: metric for metric in METRICS}, ["Segment"]), ["Segment"]
    ).box()
    renamed = stats.withColumnsRenamed({"Measure": "Metric", "ValueCount": "Customers"})
    return renamed.select(
        "Segment", "Metric", "Customers", *QUARTILES, "LowerWhisker", "UpperWhisker"
    )


def rfm_histograms(metrics: DataFrame, bins: int = 50) -> DataFrame:
    """Compute uncapped histograms of the three RFM metrics."""
    histograms = Distribution(
        tally(metrics, {metric: metric for metric in METRICS})
    ).histogram(bins)
    return histograms.withColumnsRenamed({"Measure": "Metric", "Count": "Customers"})


def campaign_audience(
    sales: DataFrame,
    rfm: DataFrame,
    service_codes: DataFrame,
    catalog: DataFrame,
    num_items: int = 3,
) -> DataFrame:
    """Build the contact list: each customer's recommended action and top products by units purchased."""
    units = (
        exclude_service_lines(sales.filter(has_customer()), service_codes)
        .groupBy("CustomerID", "StockCode")
        .agg(F.sum(F.col("Quantity").cast("decimal(19,0)")).alias("Units"))
    )
    ranks = list(range(1, num_items + 1))
    item_columns = [f"Item{rank}" for rank in ranks]
    top_products = (
        top_n_per_group(
            units, ["CustomerID"], [F.desc("Units"), "StockCode"], num_items
        )
        .groupBy("CustomerID")
        .pivot("Place", ranks)
        .agg(F.max("StockCode"))
        .toDF("CustomerID", *item_columns)
    )
    audience = with_catalog(rfm, catalog, "RecommendedAction").join(
        top_products, "CustomerID", "left"
    )
    return audience.select(
        "CustomerID",
        "Segment",
        "RecommendedAction",
        "Recency",
        "Monetary",
        *item_columns,
    )
