"""DuckDB reference SQL for the queries in `exports`."""

from __future__ import annotations

from tillroll.queries.dataset_sql import LINE_SELECT_LIST, LOG, percent, with_views

CLEAN_TRANSACTIONS_SQL = with_views("SELECT * FROM clean_retail")

REJECTED_LINES_SQL = f"""
    SELECT * FROM (
        SELECT {LINE_SELECT_LIST}, CASE
            WHEN row_number() OVER (PARTITION BY {LINE_SELECT_LIST}) > 1 THEN 'duplicate'
            WHEN InvoiceNo LIKE 'A%' THEN 'adjustment'
            WHEN NOT regexp_full_match(InvoiceNo, 'C?[0-9]+') THEN 'bad_invoice'
            WHEN InvoiceNo NOT LIKE 'C%' AND Quantity < 0 THEN 'write_off'
            WHEN Quantity IS NULL OR Quantity = 0 OR (InvoiceNo LIKE 'C%' AND Quantity > 0) THEN 'bad_quantity'
            WHEN UnitPrice IS NULL OR UnitPrice <= 0 THEN 'bad_price' END AS Reason
        FROM invoice_lines)
    WHERE Reason IS NOT NULL"""

CUSTOMER_SEGMENTS_SQL = with_views(
    "SELECT * REPLACE (Monetary::DOUBLE AS Monetary) FROM customer_rfm"
)

COUNTRY_REVENUE_SQL = with_views(f"""
    SELECT Country, Revenue::DOUBLE AS Revenue, Orders, Customers,
        {percent("country_totals.Revenue", "Everywhere", 2)} AS RevenueShare
    FROM country_totals""")

SEGMENT_BY_COUNTRY_SQL = with_views(
    "SELECT * REPLACE (Revenue::DOUBLE AS Revenue) FROM segment_by_country"
)

PRODUCT_AFFINITY_SQL = with_views(
    "SELECT * EXCLUDE (Place) REPLACE (Revenue::DOUBLE AS Revenue) FROM segment_products WHERE Place <= 10"
)

COHORT_RETENTION_LONG_SQL = with_views("SELECT * FROM cohort_retention_long")

COHORT_MATRICES_SQL = with_views("SELECT * EXCLUDE (CohortSize) FROM cohort_grid")

DIMENSIONAL_MODEL_EXPORT_SQL = with_views("""
    SELECT DateKey // 100 AS MonthYearKey, Segment, coalesce(ProductType, 'Unlisted') AS ProductType, SortOrder,
        count(*) FILTER (TransactionType = 'Sale') AS SaleLines,
        coalesce(sum(Revenue) FILTER (TransactionType = 'Sale'), 0)::DOUBLE AS SalesRevenue,
        count(*) FILTER (TransactionType = 'Return') AS ReturnLines,
        coalesce(sum(Revenue) FILTER (TransactionType = 'Return'), 0)::DOUBLE AS ReturnedValue
    FROM facts JOIN dim_customer USING (CustomerID) LEFT JOIN dim_product USING (StockCode)
    LEFT JOIN segment_catalog USING (Segment)
    GROUP BY ALL""")

FACT_RECONCILIATION_SQL = with_views("""
    SELECT Month, TransactionType, count(*) AS CleanLines, count(*) AS FactRows,
        sum(Quantity * UnitPrice)::DOUBLE AS ExactValue, sum(Revenue)::DOUBLE AS FactRevenue,
        sum(Revenue - Quantity * UnitPrice)::DOUBLE AS RoundingGap
    FROM facts GROUP BY Month, TransactionType""")

_COHORTS = "(SELECT DISTINCT CohortMonth FROM cohort_cells)"
_COHORT_COLUMN_COUNT = "(SELECT 1 + count(DISTINCT MonthsElapsed) FROM cohort_cells)"
# Table name -> (stage, source relation, column count, expression summed for the control total).
_TABLE_SPECS = {
    "clean_retail": ("clean", "clean_retail", 9, "Quantity * UnitPrice"),
    "customer_rfm": ("rfm", "customer_rfm", 9, "Monetary"),
    "country_revenue": ("geography", "country_totals", 5, "Revenue"),
    "segment_by_country": ("geography", "segment_by_country", 4, "Revenue"),
    "product_affinity": (
        "products",
        "segment_products WHERE Place <= 10",
        7,
        "Revenue",
    ),
    "cohort_counts": ("cohorts", _COHORTS, _COHORT_COLUMN_COUNT, None),
    "cohort_retention": ("cohorts", _COHORTS, _COHORT_COLUMN_COUNT, None),
    "cohort_retention_long": ("cohorts", "cohort_retention_long", 5, None),
    "dim_date": ("model", "dim_date", 10, None),
    "dim_customer": ("model", "dim_customer", 15, "Monetary"),
    "dim_segment": ("model", "segment_catalog", 4, None),
    "dim_product": ("model", "dim_product", 3, None),
    "fact_sales": ("model", "fact_sales", 8, "Revenue"),
    "fact_returns": ("model", "fact_returns", 8, "Revenue"),
}
TABLE_STATS = " UNION ALL ".join(
    f"""SELECT '{name}' AS TableName, '{stage}' AS Stage, count(*) AS RowCount, {column_count}::INT AS ColumnCount,
        {f"coalesce(sum({amount_expr}), 0)" if amount_expr else "NULL"}::DOUBLE AS ControlTotal FROM {relation}"""
    for name, (stage, relation, column_count, amount_expr) in _TABLE_SPECS.items()
)

FULL_REFRESH_SQL = with_views(f"SELECT * EXCLUDE (Stage) FROM ({TABLE_STATS})")

CSV_REFRESH_SQL = FULL_REFRESH_SQL

RESUME_REFRESH_SQL = with_views(f"""
    SELECT TableName, Stage, if(Stage IN ('clean', 'rfm'), 'kept', 'built') AS Action, RowCount, ControlTotal
    FROM ({TABLE_STATS})""")

# SQL templates that count each check's violations, with placeholders for the input tables.
_VIOLATIONS = {
    "source": {
        "source_columns": "0",
        "row_count": "count(*) NOT BETWEEN 525000 AND 545000 FROM {clean_retail}",
        "quantity_signs": "count(*) FROM {clean_retail} WHERE if(TransactionType = 'Sale', Quantity, -Quantity) <= 0",
        "return_prefix": "count(*) FROM {clean_retail} WHERE TransactionType = 'Return' AND InvoiceNo NOT LIKE 'C%'",
        "price_positive": "count(*) FROM {clean_retail} WHERE UnitPrice <= 0",
    },
    "rfm": {
        "rfm_columns": "0",
        "score_range": """count(*) FROM {customer_rfm}
            WHERE NOT list_has_all([1, 2, 3, 4, 5], [R_Score, F_Score, M_Score])""",
        "score_sum": "count(*) FROM {customer_rfm} WHERE R_Score + F_Score + M_Score <> RFM_Score",
        "no_nulls": "count(*) FROM {customer_rfm} WHERE Recency + Frequency + Monetary + RFM_Score IS NULL",
        "valid_segments": "count(*) FROM {customer_rfm} WHERE Segment = 'Unknown'",
        "segment_balance": "max(n) > 0.6 * sum(n) FROM (SELECT count(*) AS n FROM {customer_rfm} GROUP BY Segment)",
    },
    "cohort": {
        "month0_full": "count(*) FROM {cohort_grid} WHERE MonthsElapsed = 0 AND RetentionPct <> 100",
        "retention_range": "count(*) FROM {cohort_grid} WHERE RetentionPct NOT BETWEEN 0 AND 100",
        "long_month0": """count(*) FROM {cohort_retention_long}
            WHERE MonthsElapsed = 0 AND (RetentionPct <> 100 OR ActiveCustomers <> CohortSize)""",
    },
    "model": {
        **{
            f"{fact}_{dimension}": f"count(*) FROM {{fact_{fact}}} WHERE {key} NOT IN (SELECT {key} FROM {{dim_{dimension}}})"
            for fact in ("sales", "returns")
            for dimension, key in (
                ("customer", "CustomerID"),
                ("date", "DateKey"),
                ("product", "StockCode"),
            )
        },
        "customer_segment": "count(*) FROM {dim_customer} WHERE Segment NOT IN (SELECT Segment FROM {segment_catalog})",
        "returns_magnitude": "count(*) FROM {fact_returns} WHERE Quantity < 0 OR Revenue < 0",
        "sales_numeric": "count(*) FROM {fact_sales} WHERE NOT regexp_full_match(InvoiceNo, '[0-9]+')",
        "product_unique": "count(*) - count(DISTINCT upper(StockCode)) FROM {dim_product}",
        "calendar_contiguous": """count(*) <> max(Date) - min(Date) + 1 OR count(*) <> count(DISTINCT Date)
            FROM {dim_date}""",
        "unknown_member": "count(*) = 0 FROM {dim_customer} WHERE CustomerID = -1",
        "sales_count": """count(*) <> (SELECT count(*) FROM {fact_sales})
            FROM {clean_retail} WHERE TransactionType = 'Sale'""",
        "returns_count": """count(*) <> (SELECT count(*) FROM {fact_returns})
            FROM {clean_retail} WHERE TransactionType = 'Return'""",
    },
}
_CHECKED_VIEWS = (*_TABLE_SPECS, "cohort_grid", "segment_catalog")


def checks_sql(source: str = LOG, **view_overrides: str) -> str:
    """Return SQL for the 28 data quality checks. Each keyword maps a view name to a query to check in its place."""
    tables = {
        name: f"({view_overrides[name]})" if name in view_overrides else name
        for name in _CHECKED_VIEWS
    }
    violation_counts = " UNION ALL ".join(
        f"SELECT '{suite}' AS Suite, '{name}' AS CheckName, coalesce((SELECT {template.format(**tables)})::BIGINT, 0) AS n"
        for suite, checks in _VIOLATIONS.items()
        for name, template in checks.items()
    )
    return with_views(
        f"SELECT Suite, CheckName, n = 0 AS Passed, n AS Violations FROM ({violation_counts})",
        source,
    )


QUALITY_REPORT_SQL = checks_sql()

_CSV_RECORD_PATTERN = ",".join(['("(?:[^"]|"")*"|[^",][^,]*|)'] * 8)
_COLUMN_NAMES = LINE_SELECT_LIST.split(", ")
_UNQUOTED_FIELDS = ", ".join(
    f"""nullif(if(f.{name} LIKE '"%', replace(f.{name}[2:-2], '""', '"'), f.{name}), '') AS {name}"""
    for name in _COLUMN_NAMES
)
_PARSED_RECORDS = rf"""
    SELECT *, CASE
        WHEN LineText IN ('', '{",".join(_COLUMN_NAMES)}') THEN 'Skipped'
        WHEN NOT regexp_full_match(LineText, '{_CSV_RECORD_PATTERN}') THEN 'BadShape'
        WHEN InvoiceNo IS NULL OR StockCode IS NULL OR InvoiceDate IS NULL THEN 'MissingRequired'
        WHEN NOT regexp_full_match(Quantity, '-?[0-9]+')
            OR (Quantity IS NOT NULL AND try_cast(Quantity AS BIGINT) IS NULL)
            OR NOT regexp_full_match(UnitPrice, '-?0*[0-9]{{1,9}}(\.[0-9]{{1,3}})?')
            OR NOT regexp_full_match(CustomerID, '[0-9]+(\.0)?')
            OR (CustomerID IS NOT NULL AND try_cast(split_part(CustomerID, '.', 1) AS BIGINT) IS NULL)
            OR InvoiceDate < '0001' OR length(InvoiceDate) <> 19
            OR strftime(try_cast(InvoiceDate AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') IS DISTINCT FROM InvoiceDate
            THEN 'BadValue'
        ELSE 'Accepted' END AS Outcome
    FROM (SELECT FileName, LineText, {_UNQUOTED_FIELDS}
          FROM (SELECT *, regexp_extract(LineText, '^{_CSV_RECORD_PATTERN}$', {_COLUMN_NAMES}) AS f FROM invoice_files))"""

INGEST_INVOICE_FILES_SQL = f"""
    SELECT FileName, InvoiceNo, StockCode, Description, try_cast(Quantity AS BIGINT) AS Quantity,
        try_cast(InvoiceDate AS TIMESTAMP) AS InvoiceDate, try_cast(UnitPrice AS DECIMAL(12, 3)) AS UnitPrice,
        try_cast(split_part(CustomerID, '.', 1) AS BIGINT) AS CustomerID, Country
    FROM ({_PARSED_RECORDS}) WHERE Outcome = 'Accepted'"""

INGEST_FILE_AUDIT_SQL = f"""
    SELECT FileName, count(*) AS LineCount, count(*) FILTER (Outcome = 'Skipped') AS Skipped,
        count(*) FILTER (Outcome = 'BadShape') AS BadShape,
        count(*) FILTER (Outcome = 'MissingRequired') AS MissingRequired,
        count(*) FILTER (Outcome = 'BadValue') AS BadValue, count(*) FILTER (Outcome = 'Accepted') AS Accepted
    FROM ({_PARSED_RECORDS}) GROUP BY FileName"""
