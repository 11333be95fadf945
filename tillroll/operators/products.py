"""Product rankings, product affinity by segment, and entity resolution of stock codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions.lines import has_customer, line_value, normalise_code
from tillroll.operators.cleaning import exclude_service_lines
from tillroll.operators.segments import segment_grid
from tillroll.scale.components import connected_components
from tillroll.scale.joins import lookup_join, plan_lookup_join
from tillroll.scale.ordering import top_n, top_n_per_group
from tillroll.sources.scratch import checkpoint

_PRODUCT_KEY = ["StockCode", "Description"]


def top_products(sales: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` descriptions by revenue, including postage and fees."""
    revenue = (
        _drop_null_descriptions(sales)
        .groupBy("Description")
        .agg(F.sum(line_value()).alias("Revenue"))
    )
    return top_n(revenue, [F.desc("Revenue"), "Description"], n).select(
        "Place", "Description", "Revenue"
    )


def product_affinity(
    sales: DataFrame, rfm: DataFrame, service_codes: DataFrame, n: int = 10
) -> DataFrame:
    """Return each segment's top `n` products by revenue, keyed by stock code and description.

    `sales` is scanned twice: the first pass sums revenue to find each segment's top `n` products, and
    the second shuffles only their lines to count distinct orders and customers.
    """
    product_sales = exclude_service_lines(
        _drop_null_descriptions(sales).filter(has_customer()), service_codes
    )
    lines = product_sales.select(
        "CustomerID", *_PRODUCT_KEY, "InvoiceNo", "Quantity", "UnitPrice"
    )
    with_segment = plan_lookup_join(
        lines, rfm.select("CustomerID", "Segment"), "CustomerID", streamed=True
    )
    group_key = ["Segment", *_PRODUCT_KEY]

    revenue = (
        with_segment(lines).groupBy(group_key).agg(F.sum(line_value()).alias("Revenue"))
    )
    top_sellers = F.broadcast(
        checkpoint(
            top_n_per_group(revenue, ["Segment"], [F.desc("Revenue"), *_PRODUCT_KEY], n)
        )
    )
    return (
        with_segment(lines.join(top_sellers, _PRODUCT_KEY, "left_semi"))
        .join(top_sellers, group_key)
        .groupBy(*group_key, "Revenue")
        .agg(
            F.sum("Quantity").alias("Quantity"),
            F.count_distinct("InvoiceNo").alias("Orders"),
            F.count_distinct("CustomerID").alias("Customers"),
        )
        .withColumn("Revenue", F.bround("Revenue", 2))
        .select(schemas.PRODUCT_AFFINITY.names)
    )


def product_segment_matrix(affinity: DataFrame) -> DataFrame:
    """Expand the small `product_affinity` result into a dense description-by-segment grid, filling gaps with 0."""
    revenue = affinity.groupBy("Description", "Segment").agg(
        F.sum("Revenue").alias("Revenue")
    )
    revenue_maps = revenue.groupBy("Description").agg(
        F.map_from_entries(F.collect_list(F.struct("Segment", "Revenue"))).alias(
            "BySegment"
        )
    )
    return segment_grid(revenue_maps, "BySegment", "Revenue")


def product_identity_groups(clean: DataFrame) -> DataFrame:
    """Identify relisted products as connected components of stock codes that share descriptions.

    Codes with the same description are linked to the lowest of them rather than pairwise, so a
    description found on every code, such as a stockroom note, adds only one edge per code.
    """
    code_names = checkpoint(
        clean.groupBy(_PRODUCT_KEY)
        .agg(F.sum(line_value()).alias("NetRevenue"))
        .select(
            "StockCode",
            F.nullif(normalise_code("Description"), F.lit("")).alias("Name"),
            "NetRevenue",
        )
    )
    shared_names = (
        code_names.filter(F.col("Name").isNotNull())
        .groupBy("Name")
        .agg(F.min("StockCode").alias("Lowest"), F.max("StockCode").alias("Highest"))
        .filter(F.col("Lowest") != F.col("Highest"))
    )
    edges = lookup_join(
        code_names.select("Name", "StockCode"),
        checkpoint(shared_names.drop("Highest")),
        "Name",
    )
    components = connected_components(edges.select("StockCode", "Lowest")).toDF(
        "StockCode", "GroupCode"
    )

    code_totals = checkpoint(
        code_names.groupBy("StockCode")
        .agg(F.sum("NetRevenue").alias("NetRevenue"))
        .join(components, "StockCode", "left")
        .withColumn("GroupCode", F.coalesce("GroupCode", "StockCode"))
    )
    group_totals = code_totals.groupBy("GroupCode").agg(
        F.count("*").alias("GroupSize"), F.sum("NetRevenue").alias("GroupNetRevenue")
    )
    joined = lookup_join(
        code_totals.select("GroupCode", "StockCode"),
        checkpoint(group_totals),
        "GroupCode",
    )
    return joined.select("StockCode", "GroupCode", "GroupSize", "GroupNetRevenue")


def _drop_null_descriptions(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("Description").isNotNull())
