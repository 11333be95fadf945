"""Market basket analysis: products that are frequently bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.exact import ratio
from tillroll.operators.cleaning import exclude_service_lines
from tillroll.scale.cooccurrence import top_cooccurring_items
from tillroll.sources.scratch import materialize_to_parquet


def products_bought_together(
    sales: DataFrame, service_codes: DataFrame, n: int = 5
) -> DataFrame:
    """Return the top `n` co-occurring products for each stock code, with confidence and lift.

    A basket is the set of products on one invoice, with no size limit. Duplicate lines have no effect.
    """
    product_lines = exclude_service_lines(sales, service_codes).select(
        "InvoiceNo", "StockCode"
    )
    basket_items = materialize_to_parquet(
        product_lines.distinct().toDF("Basket", "Item")
    )
    confidence = ratio("Shared", "ItemBaskets")
    return top_cooccurring_items(basket_items, n).select(
        F.col("Item").alias("StockCode"),
        "Place",
        "Companion",
        F.col("Shared").alias("Baskets"),
        confidence.alias("Confidence"),
        (confidence / ratio("CompanionBaskets", "AllBaskets")).alias("Lift"),
    )
