"""DuckDB SQL equivalents of the queries in `profiling`."""

from tillroll.queries.dataset_sql import (
    IS_RETURN,
    IS_SALE,
    percent,
    strip_whitespace,
    with_views,
)
from tillroll.queries.statistics_sql import summary
from tillroll.schemas import LOG

COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{field.name}' AS ColumnName, {position} AS ColumnNo, '{field.dataType.simpleString()}' AS DataType,
        count(*) AS RowCount, count({field.name}) AS NonNullCount, RowCount - NonNullCount AS NullCount,
        {percent("NullCount", "RowCount", 2)} AS NullPct
    FROM invoice_lines"""
    for position, field in enumerate(LOG, start=1)
)

_STAGES = {
    "raw": "raw_lines",
    "priced": "distinct_lines WHERE Quantity > 0 AND UnitPrice > 0",
}
_DESCRIBE_EXPRESSIONS = {
    "Quantity": "Quantity",
    "InvoiceDate": "epoch_us(InvoiceDate) * 0.000001",
    "UnitPrice": "UnitPrice",
    "CustomerID": "CustomerID",
}
_SUMMARIES = " UNION ALL ".join(
    summary(
        f"SELECT {expr} AS Value FROM {source}",
        f"'{stage}' AS Stage, '{column}' AS ColumnName",
    )
    for stage, source in _STAGES.items()
    for column, expr in _DESCRIBE_EXPRESSIONS.items()
)
DESCRIBE_COLUMNS_SQL = with_views(
    f"SELECT * REPLACE (if(ColumnName = 'InvoiceDate', NULL, StdDev) AS StdDev) FROM ({_SUMMARIES})"
)

DUPLICATE_AUDIT_SQL = with_views(
    f"""
    SELECT *, RowsBefore - RowsAfter AS Duplicates, {percent("RowsBefore - RowsAfter", "RowsBefore")} AS DuplicatePct
    FROM (SELECT (SELECT count(*) FROM raw_lines) AS RowsBefore, (SELECT count(*) FROM distinct_lines) AS RowsAfter)"""
)

CLEANING_FUNNEL_SQL = with_views(f"""
    SELECT 1 AS StepNo, 'raw' AS Step, count(*) AS RowCount FROM raw_lines
    UNION ALL SELECT 2, 'dedup', count(*) FROM distinct_lines
    UNION ALL SELECT 3, 'posqty', count(*) FROM distinct_lines WHERE Quantity > 0
    UNION ALL SELECT 4, 'priced', count(*) FROM distinct_lines WHERE Quantity > 0 AND UnitPrice > 0
    UNION ALL SELECT 5, 'clean', count(*) FROM clean_retail
    UNION ALL SELECT 6, 'sales', count(*) FROM distinct_lines WHERE {IS_SALE}
    UNION ALL SELECT 7, 'returns', count(*) FROM distinct_lines WHERE {IS_RETURN}""")

INVOICE_CUSTOMER_CONSISTENCY_SQL = """
    SELECT count(*) AS Invoices, count(*) FILTER (Customers > 1) AS MixedInvoices, MixedInvoices > 0 AS Inconsistent
    FROM (SELECT count(DISTINCT CustomerID) AS Customers FROM invoice_lines GROUP BY InvoiceNo)"""

NEGATIVE_QUANTITY_AUDIT_SQL = with_views(f"""
    SELECT count(*) FILTER (Quantity < 0) AS NegativeRows, {percent("NegativeRows", "count(*)")} AS NegativePct,
        count(*) FILTER (Quantity < 0 AND InvoiceNo LIKE 'C%') AS ReturnRows, NegativeRows - ReturnRows AS OtherRows,
        {percent("count(*) FILTER (Quantity < 0 AND InvoiceNo NOT LIKE 'C%' AND CustomerID IS NULL)", "OtherRows")}
            AS OtherGuestPct
    FROM distinct_lines""")

PRICE_ANOMALIES_SQL = with_views("""
    SELECT count(*) AS LineCount, count(*) FILTER (UnitPrice < 0) AS NegativePrices,
        count(*) FILTER (UnitPrice = 0) AS ZeroPrices
    FROM distinct_lines WHERE Quantity > 0""")

ADJUSTMENT_INVOICES_SQL = with_views(
    "SELECT * FROM distinct_lines WHERE InvoiceNo LIKE 'A%'"
)

GUEST_ORDER_SHARE_SQL = f"""
    SELECT *, {percent("GuestOrders", "AllInvoices", 2)} AS GuestPct
    FROM (SELECT count(DISTINCT InvoiceNo) FILTER (CustomerID IS NULL AND Quantity > 0 AND UnitPrice > 0)
              AS GuestOrders, count(DISTINCT InvoiceNo) AS AllInvoices
          FROM invoice_lines)"""

MISSING_CUSTOMER_BY_MONTH_SQL = with_views(f"""
    SELECT strftime(InvoiceDate, '%Y-%m') AS Month, count(*) AS LineCount, count(*) - count(CustomerID) AS MissingLines,
        {percent("MissingLines", "LineCount")} AS MissingPct
    FROM distinct_lines GROUP BY Month""")

SERVICE_CODE_AUDIT_SQL = with_views("""
    SELECT upper(StockCode) AS StockCode, count(*) AS LineCount,
        first(Description ORDER BY InvoiceDate, Description) FILTER (Description IS NOT NULL) AS Example
    FROM distinct_lines WHERE upper(StockCode) IN (SELECT StockCode FROM service_codes UNION SELECT 'PADS')
    GROUP BY 1""")

DESCRIPTION_CONFLICTS_SQL = """
    SELECT upper(StockCode) AS StockCode, count(DISTINCT Description) AS Descriptions
    FROM invoice_lines GROUP BY 1 HAVING Descriptions > 1"""

STOCK_CODE_COLLISIONS_SQL = f"""
    SELECT upper(Bare) AS StockCode, count(DISTINCT Spelling) AS Spellings, count(DISTINCT Bare) AS CaseSpellings,
        count(*) AS LineCount, count(*) FILTER (Spelling <> upper(Bare)) AS ChangedLines
    FROM (SELECT StockCode AS Spelling, {strip_whitespace("StockCode")} AS Bare FROM invoice_lines)
    GROUP BY 1 HAVING Spellings > 1"""

RETURNS_SUMMARY_SQL = with_views(f"""
    SELECT count(DISTINCT InvoiceNo) FILTER (IsCredit) AS ReturnInvoices, count(*) FILTER (IsCredit) AS ReturnLines,
        coalesce(sum(abs(Quantity) * UnitPrice) FILTER (IsCredit), 0)::DOUBLE AS ReturnedValue,
        coalesce(sum(Quantity * UnitPrice) FILTER (NOT IsCredit AND Quantity > 0), 0)::DOUBLE AS SalesValue,
        {percent("ReturnedValue", "SalesValue")} AS ReturnRatePct
    FROM (SELECT *, InvoiceNo LIKE 'C%' AS IsCredit FROM distinct_lines)""")

TOP_RETURNED_PRODUCTS_SQL = with_views("""
    SELECT row_number() OVER (ORDER BY Amount DESC, Description)::INT AS Place, Description,
        Amount::DOUBLE AS ReturnedValue
    FROM (SELECT Description, coalesce(sum(abs(Quantity) * UnitPrice), 0) AS Amount
          FROM distinct_lines WHERE InvoiceNo LIKE 'C%' AND Description IS NOT NULL GROUP BY Description)
    QUALIFY Place <= 10""")
