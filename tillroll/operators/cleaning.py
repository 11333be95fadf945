"""Clean the raw transaction log into valid sale and return lines, and report every rejected row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import lines
from tillroll.functions.lines import RETURN, SALE
from tillroll.scale.copies import ColumnSample, merge_duplicates
from tillroll.scale.expansion import replicate_rows
from tillroll.schemas import LINE_COLUMNS

DATE_SORT_COLUMNS = tuple(dict.fromkeys(["InvoiceDate", *LINE_COLUMNS]))


def drop_exact_duplicates(raw_df: DataFrame) -> DataFrame:
    """Deduplicate rows on all columns, treating nulls as equal."""
    return merge_duplicates(raw_df, "InvoiceNo", lambda df: df.distinct())


def count_duplicates(raw_df: DataFrame) -> DataFrame:
    """Return the distinct rows, each with its occurrence count in Copies."""
    return merge_duplicates(
        raw_df,
        "InvoiceNo",
        lambda df: df.groupBy(raw_df.columns).agg(F.count("*").alias("Copies")),
    )


def valid_transactions(raw_df: DataFrame) -> DataFrame:
    """Filter to sales and returns, and label each in TransactionType."""
    transaction_type = F.when(F.col("Quantity") < 0, RETURN).otherwise(SALE)
    return raw_df.filter(lines.is_sale() | lines.is_return()).withColumn(
        "TransactionType", transaction_type
    )


def normalise_stock_codes(df: DataFrame) -> DataFrame:
    """Trim and uppercase StockCode so that each product has a single key."""
    return df.withColumn("StockCode", lines.normalise_code("StockCode"))


def clean_transactions(raw_df: DataFrame) -> DataFrame:
    """Drop exact duplicates and invalid lines from a raw log, and normalise its stock codes.

    Deduplication uses the raw values. Two lines that differ only in stock code formatting were entered
    separately rather than delivered twice, so both are kept. Extra columns pass through.
    """
    return clean_distinct_lines(drop_exact_duplicates(raw_df))


def clean_distinct_lines(deduped_df: DataFrame) -> DataFrame:
    """Apply the remaining `clean_transactions` steps to raw lines that are already deduplicated."""
    return normalise_stock_codes(valid_transactions(deduped_df))


def clean_and_sort_by_date(raw_df: DataFrame) -> DataFrame:
    """Clean and sort by InvoiceDate. Duplicates share a range partition, so one shuffle deduplicates and sorts."""
    partitioned_df = ColumnSample(raw_df, "InvoiceDate").in_ranges()
    return (
        clean_distinct_lines(partitioned_df.distinct())
        .drop("_range")
        .sortWithinPartitions(*DATE_SORT_COLUMNS)
    )


def sales(clean_df: DataFrame) -> DataFrame:
    """Filter to sale lines. The Quantity check is redundant, but unlike the type it can be pushed down to a raw log."""
    return clean_df.filter(lines.has_type(SALE) & (F.col("Quantity") > 0))


def returns(clean_df: DataFrame) -> DataFrame:
    """Filter to return lines."""
    return clean_df.filter(lines.has_type(RETURN) & (F.col("Quantity") < 0))


def aggregate_by_invoice(clean_df: DataFrame) -> DataFrame:
    """Aggregate each invoice to one line with no product: Quantity 1 or -1, its total as UnitPrice, and a Lines count.

    An invoice whose lines differ in timestamp, customer or country gets one row per combination.
    """
    invoices = clean_df.groupBy(
        "InvoiceNo", "InvoiceDate", "CustomerID", "Country", "TransactionType"
    ).agg(
        F.count("*").alias("Lines"), F.abs(F.sum(lines.line_value())).alias("UnitPrice")
    )
    return invoices.withColumn(
        "Quantity", F.when(lines.has_type(SALE), 1).otherwise(-1)
    )


def exclude_service_lines(clean_df: DataFrame, service_codes: DataFrame) -> DataFrame:
    """Exclude postage, fees and manual entries. Vouchers are kept."""
    return clean_df.join(service_codes.select("StockCode"), "StockCode", "left_anti")


def rejected_lines(raw_df: DataFrame) -> DataFrame:
    """Return every raw row that `clean_transactions` drops, with a Reason.

    Of k identical rows, one is validated normally and the other k - 1 are rejected as 'duplicate'.
    """
    validated_df = count_duplicates(raw_df).withColumn("Fault", _rejection_reason())
    flagged_df = validated_df.filter((F.col("Copies") > 1) | F.col("Fault").isNotNull())
    reason = F.when(F.col("Copy") > 1, "duplicate").otherwise(F.col("Fault"))
    expanded_df = replicate_rows(flagged_df, "Copies", "Copy").select(
        *raw_df.columns, reason.alias("Reason")
    )
    return expanded_df.filter(F.col("Reason").isNotNull())


def _rejection_reason() -> Column:
    """Return the first validation rule that a line fails, or null if it is valid."""
    quantity = F.coalesce("Quantity", F.lit(0))
    return (
        F.when(lines.is_sale() | lines.is_return(), None)
        .when(lines.is_adjustment(), "adjustment")
        .when(
            ~F.coalesce(
                lines.has_sale_number() | lines.has_return_number(), F.lit(False)
            ),
            "bad_invoice",
        )
        .when(lines.has_sale_number() & (quantity < 0), "write_off")
        .when(
            (quantity == 0) | (lines.is_credit_note() & (quantity > 0)), "bad_quantity"
        )
        .otherwise("bad_price")
    )
