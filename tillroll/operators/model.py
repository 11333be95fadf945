"""The dashboard's dimensional model: sales and returns fact tables with conformed dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions import dates
from tillroll.functions.exact import rounded_ratio
from tillroll.functions.lines import (
    RETURN,
    SALE,
    booked_value,
    has_customer,
    has_type,
    line_value,
)
from tillroll.functions.segments import UNKNOWN
from tillroll.operators import cleaning
from tillroll.sources.literals import create_literal_table

GUEST_COUNTRY_CODE = "UNK"
FACT_NAMES = {SALE: "fact_sales", RETURN: "fact_returns"}
# The foreign key column that both fact tables use for each dimension.
FOREIGN_KEYS = {
    "dim_customer": "CustomerID",
    "dim_date": "DateKey",
    "dim_product": "StockCode",
}


def facts(clean: DataFrame) -> DataFrame:
    """Build the sales and returns facts as one table, distinguished by TransactionType.

    Quantity and Revenue are positive amounts, and Revenue is rounded to cents on each line.
    """
    return clean.select(
        "InvoiceNo",
        "StockCode",
        F.coalesce("CustomerID", F.lit(schemas.GUEST_ID)).alias("CustomerID"),
        dates.date_key("InvoiceDate").alias("DateKey"),
        F.hour("InvoiceDate").alias("Hour"),
        F.abs("Quantity").alias("Quantity"),
        "UnitPrice",
        booked_value().cast(schemas.CENTS).alias("Revenue"),
        "TransactionType",
    )


def fact_sales(clean: DataFrame) -> DataFrame:
    """Build the sales fact table, with one row per sale line."""
    return facts(cleaning.sales(clean)).drop("TransactionType")


def fact_returns(clean: DataFrame) -> DataFrame:
    """Build the returns fact table, with one row per return line."""
    return facts(cleaning.returns(clean)).drop("TransactionType")


def union_facts(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Union the two stored fact tables into one `facts` table, avoiding the fan-out of a join."""
    labelled_sales = sales.withColumn("TransactionType", F.lit(SALE))
    return labelled_sales.unionByName(
        returns.withColumn("TransactionType", F.lit(RETURN))
    )


def reconcile_facts(clean: DataFrame, stored_facts: DataFrame) -> DataFrame:
    """Compare row counts and revenue in the clean and fact tables by month and type, with the rounding gap."""
    group_key = ["Month", "TransactionType"]
    expected = clean.withColumn("Month", dates.month_index("InvoiceDate")).groupBy(
        group_key
    )
    actual = stored_facts.withColumn(
        "Month", dates.month_index_from_key("DateKey")
    ).groupBy(group_key)
    joined = expected.agg(
        F.count("*").alias("CleanLines"), F.sum(F.abs(line_value())).alias("ExactValue")
    ).join(
        actual.agg(
            F.count("*").alias("FactRows"), F.sum("Revenue").alias("FactRevenue")
        ),
        group_key,
        "full",
    )
    return joined.fillna(0).select(
        dates.month_label("Month").alias("Month"),
        "TransactionType",
        "CleanLines",
        "FactRows",
        "ExactValue",
        "FactRevenue",
        (F.col("FactRevenue") - F.col("ExactValue")).alias("RoundingGap"),
    )


def dim_date(clean: DataFrame) -> DataFrame:
    """Build one row per day from the start of the first transaction's month to the end of the last one's year."""
    date_range = clean.agg(
        F.trunc(F.min("InvoiceDate").cast("date"), "month").alias("First"),
        F.make_date(F.year(F.max("InvoiceDate")), F.lit(12), F.lit(31)).alias("Last"),
    )
    days = date_range.select(
        F.explode(F.sequence(F.unix_date("First"), F.unix_date("Last"))).alias("Day")
    )
    year = F.year("Date")
    month_name = dates.month_name("Date")
    weekday = dates.day_of_week("Date")
    return days.select(F.date_from_unix_date("Day").alias("Date")).select(
        dates.date_key("Date").alias("DateKey"),
        "Date",
        year.alias("Year"),
        F.quarter("Date").alias("Quarter"),
        F.month("Date").alias("Month"),
        month_name.alias("MonthName"),
        F.format_string("%.3s-%04d", month_name, year).alias("MonthYear"),
        (year * 100 + F.month("Date")).alias("MonthYearKey"),
        weekday.alias("DayOfWeek"),
        dates.day_name(weekday).alias("DayName"),
    )


def dim_customer(
    clean: DataFrame, rfm: DataFrame, country_codes: DataFrame
) -> DataFrame:
    """Build the customer dimension with scores, main country and purchase dates, plus one row for all guests."""
    return customers_from_tally(country_tally(clean), rfm, country_codes)


def customer_labels(clean: DataFrame, segments: DataFrame) -> DataFrame:
    """Build only the `dim_customer` columns that slicers use: CustomerID, Segment and Country."""
    return _build_customer_rows(country_tally(clean), segments).select(
        "CustomerID", "Segment", "Country"
    )


def country_tally(clean: DataFrame, weight: str | None = None) -> DataFrame:
    """Compute Lines and first and last sale per customer and country. Lines sums `weight`, or else counts rows."""
    line_count = F.sum(weight) if weight else F.count("*")
    sold_at = F.when(has_type(SALE), F.col("InvoiceDate"))
    return (
        clean.filter(has_customer())
        .groupBy("CustomerID", "Country")
        .agg(
            line_count.alias("Lines"),
            F.min(sold_at).alias("FirstSale"),
            F.max(sold_at).alias("LastSale"),
        )
    )


def add_country_tallies(tallies: DataFrame) -> DataFrame:
    """Merge a union of partial `country_tally` results into one row per customer and country."""
    return tallies.groupBy("CustomerID", "Country").agg(
        F.sum("Lines").alias("Lines"),
        F.min("FirstSale").alias("FirstSale"),
        F.max("LastSale").alias("LastSale"),
    )


def customers_from_tally(
    country_counts: DataFrame, rfm: DataFrame, country_codes: DataFrame
) -> DataFrame:
    """Build `dim_customer` from a `country_tally`. CountryCode defaults to the country's first three letters."""
    customers = _build_customer_rows(country_counts, rfm).join(
        country_codes, "Country", "left"
    )
    country_code = F.when(
        F.col("CustomerID") == schemas.GUEST_ID, GUEST_COUNTRY_CODE
    ).otherwise(F.coalesce("CountryCode", F.upper(F.substring("Country", 1, 3))))
    derived_columns = {
        "CountryCode": country_code,
        "AvgOrderValue": rounded_ratio("Monetary", "Frequency", 2),
        "CohortMonth": dates.month_label(dates.month_index("FirstPurchaseDate")),
    }
    return customers.withColumns(derived_columns).select(schemas.DIM_CUSTOMER.names)


def dim_product(clean: DataFrame, service_codes: DataFrame) -> DataFrame:
    """Build one row per stock code that has a description, with its most frequent description and its type."""
    return with_product_type(product_names(clean), service_codes)


def product_names(clean: DataFrame) -> DataFrame:
    """Build `dim_product` without the ProductType column."""
    return names_from_tally(description_tally(clean))


def description_tally(clean: DataFrame) -> DataFrame:
    """Count lines per stock code and non-null description."""
    with_description = clean.filter(F.col("Description").isNotNull())
    return with_description.groupBy("StockCode", "Description").agg(
        F.count("*").alias("Lines")
    )


def add_description_tallies(tallies: DataFrame) -> DataFrame:
    """Merge a union of partial `description_tally` results into one row per stock code and description."""
    return tallies.groupBy("StockCode", "Description").agg(
        F.sum("Lines").alias("Lines")
    )


def names_from_tally(description_counts: DataFrame) -> DataFrame:
    """Build `product_names` from a `description_tally`."""
    return description_counts.groupBy("StockCode").agg(
        _most_frequent("Description").alias("Description")
    )


def product_totals(clean: DataFrame) -> DataFrame:
    """Aggregate the facts' Lines, Quantity and Revenue by stock code, description and TransactionType."""
    return clean.groupBy("StockCode", "Description", "TransactionType").agg(
        F.count("*").alias("Lines"),
        F.sum(F.abs("Quantity")).alias("Quantity"),
        F.sum(booked_value().cast(schemas.CENTS)).alias("Revenue"),
    )


def with_product_type(products: DataFrame, service_codes: DataFrame) -> DataFrame:
    """Add ProductType: 'Gift Voucher', 'Postage & Fees' or 'Merchandise'."""
    services = service_codes.select("StockCode", F.lit(True).alias("IsService"))
    product_type = (
        F.when(F.col("StockCode").startswith("GIFT"), "Gift Voucher")
        .when(F.col("IsService"), "Postage & Fees")
        .otherwise("Merchandise")
    )
    return (
        products.join(services, "StockCode", "left")
        .withColumn("ProductType", product_type)
        .drop("IsService")
    )


def dimension_keys(clean: DataFrame) -> dict[str, DataFrame]:
    """Return only the keys of the three dimensions that the facts reference. Duplicate lines have no effect."""
    customer_ids = clean.filter(has_customer()).select("CustomerID").distinct()
    return {
        "dim_customer": customer_ids.union(_guest_customer_row(clean.sparkSession)),
        "dim_date": dim_date(clean).select("DateKey"),
        "dim_product": clean.filter(F.col("Description").isNotNull())
        .select("StockCode")
        .distinct(),
    }


def _guest_customer_row(spark: SparkSession) -> DataFrame:
    return create_literal_table(
        spark, [(schemas.GUEST_ID,)], schemas.schema(CustomerID=schemas.LONG)
    )


def _build_customer_rows(country_counts: DataFrame, rfm: DataFrame) -> DataFrame:
    customers = country_counts.groupBy("CustomerID").agg(
        _most_frequent("Country").alias("Country"),
        F.min("FirstSale").cast("date").alias("FirstPurchaseDate"),
        F.max("LastSale").cast("date").alias("LastPurchaseDate"),
    )
    guest_row = _guest_customer_row(country_counts.sparkSession)
    all_customers = customers.join(rfm, "CustomerID", "left").unionByName(
        guest_row, allowMissingColumns=True
    )
    return all_customers.fillna(UNKNOWN, ["Segment", "Country"])


def _most_frequent(column: str) -> Column:
    """Return an aggregate selecting the non-null value with the most Lines, breaking ties by lowest value."""
    return F.min(F.when(F.col(column).isNotNull(), F.struct(-F.col("Lines"), column)))[
        column
    ]
