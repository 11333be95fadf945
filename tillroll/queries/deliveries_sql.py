"""DuckDB reference SQL for the queries in `deliveries`. Results are fully recomputed, not incremental."""

from tillroll.queries.dataset_sql import (
    FEED,
    IS_RETURN,
    IS_SALE,
    KPI_COLUMNS,
    LINE_SELECT_LIST,
    LOG,
    LOG_AND_FEED,
    divide_half_even,
    percent,
    with_views,
)
from tillroll.queries.exports_sql import TABLE_STATS, checks_sql

DELIVERY_CHECKS_SQL = """
    SELECT DeliveryID, count(*) AS LineCount,
        count(*) FILTER (NOT regexp_full_match(InvoiceNo, 'C?[0-9]+')) AS BadInvoices,
        count(*) FILTER (InvoiceNo NOT LIKE 'C%' AND (Quantity > 0) IS NOT TRUE) AS BadSaleSigns,
        count(*) FILTER (InvoiceNo LIKE 'C%' AND (Quantity < 0) IS NOT TRUE) AS BadReturnSigns,
        count(*) FILTER ((UnitPrice > 0) IS NOT TRUE) AS BadPrices,
        count(*) FILTER (InvoiceDate::DATE < ReceivedAt::DATE) AS LateLines,
        BadInvoices + BadSaleSigns + BadReturnSigns + BadPrices = 0 AS Passed
    FROM invoice_feed GROUP BY DeliveryID"""

_KEYS = {
    "dim_customer": "CustomerID",
    "dim_date": "DateKey",
    "dim_product": "StockCode",
}
_KNOWN_KEYS = " UNION ALL ".join(
    f"SELECT '{dimension}' AS Dimension, {key}::VARCHAR AS Key FROM {dimension}"
    for dimension, key in _KEYS.items()
)
_ORPHAN_COUNTS = " UNION ALL ".join(
    f"""SELECT '{fact}' AS Fact, '{dimension}' AS Dimension, count(*) AS FactRows,
        count(*) FILTER (Key IS NULL) AS OrphanRows,
        count(DISTINCT {key}) FILTER (Key IS NULL) AS OrphanKeys, OrphanRows = 0 AS Passed
    FROM incoming LEFT JOIN known ON known.Dimension = '{dimension}' AND Key = {key}::VARCHAR
    WHERE TransactionType = '{transaction_type}'"""
    for fact, transaction_type in (("fact_sales", "Sale"), ("fact_returns", "Return"))
    for dimension, key in _KEYS.items()
)
FEED_ORPHAN_CHECK_SQL = f"""
    WITH incoming AS ({with_views("SELECT * FROM facts", FEED)}), known AS ({with_views(_KNOWN_KEYS)})
    {_ORPHAN_COUNTS}"""

INCREMENTAL_FACT_LOAD_SQL = f"""
    WITH numbered AS (
        SELECT *, row_number() OVER (PARTITION BY {LINE_SELECT_LIST} ORDER BY DeliveryID NULLS FIRST) = 1 AS IsNew,
            {divide_half_even("abs(Quantity * UnitPrice)", "1", 2)} * sign(Quantity) AS Booked
        FROM (SELECT NULL AS DeliveryID, {LINE_SELECT_LIST} FROM invoice_lines
              UNION ALL SELECT DeliveryID, {LINE_SELECT_LIST} FROM invoice_feed)),
    judged AS (SELECT *, IsNew AND ({IS_SALE} OR {IS_RETURN}) IS TRUE AS IsAdded FROM numbered)
    SELECT DeliveryID, count(*) AS Received, count(*) FILTER (NOT IsNew) AS Repeated,
        count(*) FILTER (IsNew AND NOT IsAdded) AS Rejected, count(*) FILTER (IsAdded AND Quantity > 0) AS SalesAdded,
        count(*) FILTER (IsAdded AND Quantity < 0) AS ReturnsAdded,
        count(*) FILTER (IsAdded AND InvoiceDate <= (SELECT max(InvoiceDate) FROM invoice_lines)) AS BackDated,
        coalesce(sum(Booked) FILTER (IsAdded), 0)::DOUBLE AS NetRevenueAdded
    FROM judged WHERE DeliveryID IS NOT NULL GROUP BY DeliveryID"""


def _before_and_after_ctes(query: str) -> str:
    return f"WITH earlier AS ({with_views(query)}), later AS ({with_views(query, LOG_AND_FEED)})"


def _merge(query: str, key: str, tracked_column: str) -> str:
    return f"""{_before_and_after_ctes(query)}
        SELECT later.*, CASE WHEN earlier.{key} IS NULL THEN 'insert'
                             WHEN earlier IS NOT DISTINCT FROM later THEN 'same' ELSE 'update' END AS Action,
            earlier.{tracked_column} AS Previous{tracked_column}
        FROM later LEFT JOIN earlier ON earlier.{key} = later.{key}"""


DIM_CUSTOMER_UPSERT_SQL = _merge(
    "SELECT * REPLACE (Monetary::DOUBLE AS Monetary) FROM dim_customer",
    "CustomerID",
    "Segment",
)

DIM_PRODUCT_UPSERT_SQL = _merge("SELECT * FROM dim_product", "StockCode", "Description")

COHORT_RESTATEMENT_SQL = f"""{_before_and_after_ctes("SELECT * FROM cohort_cells")}
    SELECT CohortMonth, MonthsElapsed,
        coalesce(earlier.Active, 0) AS ActiveBefore, coalesce(later.Active, 0) AS ActiveAfter
    FROM earlier FULL JOIN later USING (CohortMonth, MonthsElapsed) WHERE ActiveBefore <> ActiveAfter"""

STREAM_CLEAN_TRANSACTIONS_SQL = with_views("SELECT * FROM clean_retail", FEED)

STREAM_DAILY_KPIS_SQL = with_views(
    f"SELECT Date, {KPI_COLUMNS} FROM facts GROUP BY Date", FEED
)

STREAM_CUSTOMER_METRICS_SQL = with_views(
    "SELECT CustomerID, FirstPurchase, LastPurchase, Recency, Frequency, Monetary::DOUBLE AS Monetary FROM metrics",
    LOG_AND_FEED,
)


def _control_metrics(source: str) -> str:
    kpis = f"SELECT {KPI_COLUMNS}, {percent('ReturnedValue', 'GrossRevenue')} AS ReturnRatePct FROM facts"
    metrics = f"""
        SELECT unnest(['rows', 'total']) AS Section, TableName AS Name, unnest([RowCount, ControlTotal]) AS Figure
        FROM ({TABLE_STATS})
        UNION ALL SELECT 'kpi', *
        FROM (SELECT COLUMNS(*)::DOUBLE FROM ({kpis})) UNPIVOT INCLUDE NULLS (Figure FOR Name IN (COLUMNS(*)))"""
    checks = f"SELECT 'check', CheckName, Violations FROM ({checks_sql(source)})"
    return f"SELECT * FROM ({with_views(metrics, source)}) UNION ALL {checks}"


INCREMENTAL_REFRESH_SQL = f"""
    SELECT Section, Name, earlier.Figure AS ValueBefore, later.Figure AS ValueAfter
    FROM ({_control_metrics(LOG)}) earlier JOIN ({_control_metrics(LOG_AND_FEED)}) later USING (Section, Name)"""
