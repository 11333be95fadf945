"""Data profiling of the raw log: nulls, duplicates, invalid values and non-sales records.

`log` is the table as loaded, `distinct` is the log without exact duplicates, and `copies` is its distinct rows
with their occurrence counts (`cleaning.count_duplicates`). None of these inputs is cleaned.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import lines
from tillroll.functions.dates import epoch_seconds, month_label, month_index
from tillroll.functions.exact import percent, rounded_percent, total
from tillroll.scale.distributions import Distribution, tally
from tillroll.scale.ordering import top_n

# Packing pads are charged like a service, though the product dimension classifies them as goods.
PACKING_CODE = "PADS"


def column_profile(table: DataFrame) -> DataFrame:
    """Return the position, data type and null counts of each column of any table, in a single scan."""
    counts = table.agg(
        F.count("*").alias("RowCount"),
        F.array(*map(F.count, table.columns)).alias("Filled"),
    )
    column_counts = counts.select(
        "RowCount", F.posexplode("Filled").alias("Index", "NonNullCount")
    )
    null_count_sql = "RowCount - NonNullCount"
    return column_counts.select(
        F.get(F.lit(table.columns), "Index").alias("ColumnName"),
        (F.col("Index") + 1).alias("ColumnNo"),
        F.get(F.lit([dtype for _, dtype in table.dtypes]), "Index").alias("DataType"),
        "RowCount",
        "NonNullCount",
        F.expr(null_count_sql).alias("NullCount"),
        rounded_percent(null_count_sql, "RowCount", 2).alias("NullPct"),
    )


def duplicate_audit(copies: DataFrame) -> DataFrame:
    """Return row counts before and after deduplication, with the duplicate count and percentage."""
    rows_before = total("Copies")
    rows_after = F.count("*")
    return copies.agg(
        rows_before.alias("RowsBefore"),
        rows_after.alias("RowsAfter"),
        (rows_before - rows_after).alias("Duplicates"),
        percent(rows_before - rows_after, rows_before).alias("DuplicatePct"),
    )


def cleaning_funnel(copies: DataFrame) -> DataFrame:
    """Count the rows remaining after each profiling and cleaning step."""
    sale_count = F.count_if(lines.is_sale())
    return_count = F.count_if(lines.is_return())
    steps = {
        "raw": total("Copies"),
        "dedup": F.count("*"),
        "posqty": F.count_if(F.col("Quantity") > 0),
        "priced": F.count_if(lines.is_priced()),
        "clean": sale_count + return_count,
        "sales": sale_count,
        "returns": return_count,
    }
    counts = copies.agg(
        F.map_from_arrays(F.lit(list(steps)), F.array(*steps.values())).alias("Counts")
    )
    step_counts = counts.select(
        F.posexplode("Counts").alias("StepNo", "Step", "RowCount")
    )
    return step_counts.withColumn("StepNo", F.col("StepNo") + 1)


def describe_columns(copies: DataFrame) -> DataFrame:
    """Compute exact summary statistics for the numeric and timestamp columns at two stages.

    'raw' covers every row, and 'priced' covers the distinct rows with a positive quantity and price.
    InvoiceDate is measured in epoch seconds, and its standard deviation is null.
    """
    columns = {
        "Quantity": "Quantity",
        "InvoiceDate": epoch_seconds("InvoiceDate"),
        "UnitPrice": "UnitPrice",
        "CustomerID": "CustomerID",
    }
    stages = {"raw": F.sum("Copies"), "priced": F.count_if("IsPriced")}
    counts = tally(copies.withColumn("IsPriced", lines.is_priced()), columns, **stages)
    by_stage = counts.unpivot(
        ["Measure", "Value"], list(stages), "Stage", "Count"
    ).filter(F.col("Count") > 0)
    summary = Distribution(by_stage, ["Stage"]).summary(
        expected=product(stages, columns)
    )
    stddev = F.when(F.col("Measure") != "InvoiceDate", F.col("StdDev"))
    return summary.withColumn("StdDev", stddev).withColumnRenamed(
        "Measure", "ColumnName"
    )


def invoice_customer_consistency(log: DataFrame) -> DataFrame:
    """Check whether any invoice has more than one CustomerID."""
    invoices = log.groupBy("InvoiceNo").agg(
        (F.min("CustomerID") != F.max("CustomerID")).alias("IsMixed")
    )
    mixed = F.count_if("IsMixed")
    return invoices.agg(
        F.count("*").alias("Invoices"),
        mixed.alias("MixedInvoices"),
        (mixed > 0).alias("Inconsistent"),
    )


def guest_order_share(log: DataFrame) -> DataFrame:
    """Compute the share of all invoices, of any type, that contain a priced line with no customer."""
    invoices = log.groupBy("InvoiceNo").agg(
        F.bool_or(lines.is_priced() & ~lines.has_customer()).alias("ByGuest")
    )
    counts = invoices.agg(
        F.count_if("ByGuest").alias("GuestOrders"), F.count("*").alias("AllInvoices")
    )
    return counts.withColumn(
        "GuestPct", rounded_percent("GuestOrders", "AllInvoices", 2)
    )


def missing_customer_by_month(distinct: DataFrame) -> DataFrame:
    """Count lines with no customer for each month present in the data."""
    monthly_counts = distinct.groupBy(month_index("InvoiceDate").alias("Month")).agg(
        F.count("*").alias("LineCount"),
        F.count_if(~lines.has_customer()).alias("MissingLines"),
    )
    return monthly_counts.withColumns(
        {
            "Month": month_label("Month"),
            "MissingPct": percent("MissingLines", "LineCount"),
        }
    )


def negative_quantity_audit(distinct: DataFrame) -> DataFrame:
    """Count negative quantities, split into credit note lines and other lines (mostly stock write-offs)."""
    is_negative = F.col("Quantity") < 0
    is_other = is_negative & ~lines.is_credit_note()
    return distinct.agg(
        F.count_if(is_negative).alias("NegativeRows"),
        percent(F.count_if(is_negative), F.count("*")).alias("NegativePct"),
        F.count_if(is_negative & lines.is_credit_note()).alias("ReturnRows"),
        F.count_if(is_other).alias("OtherRows"),
        percent(
            F.count_if(is_other & ~lines.has_customer()), F.count_if(is_other)
        ).alias("OtherGuestPct"),
    )


def price_anomalies(distinct: DataFrame) -> DataFrame:
    """Count negative and zero prices among lines with a positive quantity."""
    return distinct.filter(F.col("Quantity") > 0).agg(
        F.count("*").alias("LineCount"),
        F.count_if(F.col("UnitPrice") < 0).alias("NegativePrices"),
        F.count_if(F.col("UnitPrice") == 0).alias("ZeroPrices"),
    )


def adjustment_invoices(distinct: DataFrame) -> DataFrame:
    """Return ledger adjustments. Some have a positive quantity and price, so could be mistaken for sales."""
    return distinct.filter(lines.is_adjustment())


def returns_summary(distinct: DataFrame) -> DataFrame:
    """Summarise all credit notes, valid or not, relative to the value of all other positive-quantity lines."""
    is_credit = lines.is_credit_note()
    # Only credit notes are grouped by invoice; other lines share a null key and are pre-aggregated before the shuffle.
    grouped_totals = distinct.groupBy(
        F.when(is_credit, F.col("InvoiceNo")).alias("CreditNote")
    ).agg(
        F.count_if(is_credit).alias("Lines"),
        total(_returned_value(), is_credit).alias("Returned"),
        total(lines.line_value(), ~is_credit & (F.col("Quantity") > 0)).alias("Sold"),
    )
    return grouped_totals.agg(
        F.count("CreditNote").alias("ReturnInvoices"),
        total("Lines").alias("ReturnLines"),
        total("Returned").alias("ReturnedValue"),
        total("Sold").alias("SalesValue"),
        percent(total("Returned"), total("Sold")).alias("ReturnRatePct"),
    )


def top_returned_products(distinct: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` product descriptions by credit note value."""
    credit_lines = distinct.filter(
        lines.is_credit_note() & F.col("Description").isNotNull()
    )
    totals = credit_lines.groupBy("Description").agg(
        total(_returned_value()).alias("ReturnedValue")
    )
    return top_n(totals, [F.desc("ReturnedValue"), "Description"], n).select(
        "Place", "Description", "ReturnedValue"
    )


def service_code_audit(log: DataFrame, service_codes: DataFrame) -> DataFrame:
    """Return each used service code's distinct line count and earliest description (case-insensitive, untrimmed)."""
    code_lookup = service_codes.select("StockCode", F.lit(True).alias("IsListed"))
    earliest_description = F.min(
        F.when(F.col("Description").isNotNull(), F.struct("InvoiceDate", "Description"))
    )
    return (
        log.withColumns(
            {"Spelling": F.col("StockCode"), "StockCode": F.upper("StockCode")}
        )
        .join(code_lookup, "StockCode", "left")
        .filter(F.col("IsListed") | (F.col("StockCode") == PACKING_CODE))
        .distinct()
        .groupBy("StockCode")
        .agg(
            F.count("*").alias("LineCount"),
            earliest_description["Description"].alias("Example"),
        )
    )


def description_conflicts(log: DataFrame) -> DataFrame:
    """Return upper-cased stock codes that have multiple descriptions, with the distinct description count."""
    by_code = log.filter(F.col("Description").isNotNull()).groupBy(
        F.upper("StockCode").alias("StockCode")
    )
    return by_code.agg(F.count_distinct("Description").alias("Descriptions")).filter(
        F.col("Descriptions") > 1
    )


def stock_code_collisions(log: DataFrame) -> DataFrame:
    """Return stock codes with multiple raw variants, and the number of lines that normalisation changes."""
    variant_counts = log.groupBy(F.col("StockCode").alias("Spelling")).agg(
        F.count("*").alias("Lines")
    )
    normalised_code = lines.normalise_code("Spelling")
    code_stats = variant_counts.groupBy(normalised_code.alias("StockCode")).agg(
        F.count("*").alias("Spellings"),
        F.count_distinct(lines.strip_whitespace("Spelling")).alias("CaseSpellings"),
        F.sum("Lines").alias("LineCount"),
        total("Lines", F.col("Spelling") != normalised_code).alias("ChangedLines"),
    )
    return code_stats.filter(F.col("Spellings") > 1)


def _returned_value() -> Column:
    return F.abs(F.col("Quantity").cast("decimal(19,0)")) * F.col("UnitPrice")
