"""The views and expressions that the DuckDB statements share.

The statements are written for plainness, with global windows, self-joins and whole-number
arithmetic, so that they check the distributed code by a different route.
"""

from __future__ import annotations

LINE_SELECT_LIST = "InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country"
LOG = "invoice_lines"
FEED = f"(SELECT {LINE_SELECT_LIST} FROM invoice_feed)"
LOG_AND_FEED = f"(SELECT {LINE_SELECT_LIST} FROM invoice_lines UNION ALL SELECT {LINE_SELECT_LIST} FROM invoice_feed)"

IS_SALE = "(regexp_full_match(InvoiceNo, '[0-9]+') AND Quantity > 0 AND UnitPrice > 0)"
IS_RETURN = (
    "(regexp_full_match(InvoiceNo, 'C[0-9]+') AND Quantity < 0 AND UnitPrice > 0)"
)

KPI_COLUMNS = """
    coalesce(sum(Revenue) FILTER (TransactionType = 'Sale'), 0)::DOUBLE AS GrossRevenue,
    coalesce(sum(Revenue) FILTER (TransactionType = 'Return'), 0)::DOUBLE AS ReturnedValue,
    coalesce(sum(SignedRevenue), 0)::DOUBLE AS NetRevenue,
    count(DISTINCT InvoiceNo) FILTER (TransactionType = 'Sale') AS Orders,
    count(DISTINCT InvoiceNo) FILTER (TransactionType = 'Return') AS ReturnInvoices"""


def strip_whitespace(text: str) -> str:
    return rf"regexp_replace({text}, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')"


def to_millionths(number: str) -> str:
    return f"(({number})::DECIMAL(31, 6) * 1000000)::HUGEINT"


def divide_half_even(part: str, whole: str, places: int) -> str:
    """The quotient of two non-negative amounts as a decimal with `places` places."""
    n = f"({to_millionths(part)} * {10**places})"
    d = f"nullif({to_millionths(whole)}, 0)"
    units = f"{n} // {d} + (2 * ({n} % {d}) + ({n} // {d}) % 2 > {d})::INT"
    return f"(({units})::DECIMAL(30, 0) * {10**-places:.{places}f})"


def percent(part: str, whole: str, places: int | None = None) -> str:
    if places is None:
        return f"(100 * ({part})::DOUBLE / nullif({whole}, 0)::DOUBLE)"
    return f"{divide_half_even(f'100 * ({part})', whole, places)}::DOUBLE"


def quantile(values: str, hundredths: int) -> str:
    """The interpolated quantile of a sorted list of whole numbers."""
    position = f"((len({values}) - 1) * {hundredths})"
    lower = f"{values}[{position} // 100 + 1]"
    upper = f"{values}[({position} + 99) // 100 + 1]"
    return f"({lower} + ({upper} - {lower}) * ({position} % 100) // 100)"


def quintile(metric: str, partition: str = "") -> str:
    rank = f"row_number() OVER ({partition} ORDER BY {metric}, CustomerID)"
    n = f"count(*) OVER ({partition})"
    return f"greatest(1, (5 * ({rank} - 1) + {n} - 2) // nullif({n} - 1, 0))::INT"


SEGMENT_CASE = """CASE
    WHEN R_Score >= 4 AND F_Score >= 4 THEN 'Champions'
    WHEN R_Score >= 4 AND F_Score >= 2 THEN 'Potential Loyalists'
    WHEN R_Score >= 4 THEN if(R_Score = 5, 'New Customers', 'Promising')
    WHEN R_Score = 3 THEN ['About to Sleep', 'Need Attention', 'Loyal Customers'][F_Score // 2 + 1]
    WHEN F_Score <= 2 THEN if(R_Score = 1, 'Lost', 'Hibernating')
    ELSE if(F_Score = 5, 'Can''t Lose Them', 'At Risk') END"""

_VIEWS = f"""
distinct_lines AS (SELECT DISTINCT * FROM raw_lines),
clean_retail AS (
    SELECT * REPLACE (upper({strip_whitespace("StockCode")}) AS StockCode), if({IS_SALE}, 'Sale', 'Return') AS TransactionType
    FROM distinct_lines WHERE {IS_SALE} OR {IS_RETURN}),
sales AS (SELECT *, Quantity * UnitPrice AS Amount FROM clean_retail WHERE TransactionType = 'Sale'),
customer_sales AS (SELECT * FROM sales WHERE CustomerID IS NOT NULL),
metrics AS (
    SELECT CustomerID, min(InvoiceDate) AS FirstPurchase, max(InvoiceDate) AS LastPurchase,
        (epoch_us(max(max(InvoiceDate)) OVER ()) - epoch_us(max(InvoiceDate))) // 86400000000 AS Recency,
        sum(Amount) AS Monetary, count(DISTINCT InvoiceNo) AS Frequency
    FROM customer_sales GROUP BY CustomerID),
customer_rfm AS (
    SELECT *, R_Score + F_Score + M_Score AS RFM_Score, {SEGMENT_CASE} AS Segment FROM (
        SELECT CustomerID, Recency, Monetary, Frequency, 6 - {quintile("Recency")} AS R_Score,
            {quintile("Frequency")} AS F_Score, {quintile("Monetary")} AS M_Score
        FROM metrics)),
country_totals AS (
    SELECT Country, sum(Amount) AS Revenue, count(DISTINCT InvoiceNo) AS Orders,
        count(DISTINCT CustomerID) AS Customers, sum(sum(Amount)) OVER () AS Everywhere
    FROM sales WHERE Country IS NOT NULL GROUP BY Country),
segment_by_country AS (
    SELECT Country, Segment, count(DISTINCT CustomerID) AS Customers, sum(Amount) AS Revenue
    FROM sales JOIN customer_rfm USING (CustomerID) WHERE Country IS NOT NULL GROUP BY Country, Segment),
segment_products AS (
    SELECT Segment, StockCode, Description, {divide_half_even("sum(Amount)", "1", 2)} AS Revenue,
        sum(Quantity)::BIGINT AS Quantity, count(DISTINCT InvoiceNo) AS Orders, count(DISTINCT CustomerID) AS Customers,
        row_number() OVER (PARTITION BY Segment ORDER BY sum(Amount) DESC, StockCode, Description) AS Place
    FROM sales JOIN customer_rfm USING (CustomerID)
    WHERE Description IS NOT NULL AND StockCode NOT IN (SELECT StockCode FROM service_codes)
    GROUP BY Segment, StockCode, Description),
cohort_activity AS (
    SELECT DISTINCT CustomerID, strftime(FirstPurchase, '%Y-%m') AS CohortMonth,
        date_diff('month', FirstPurchase, InvoiceDate)::INT AS MonthsElapsed
    FROM sales JOIN metrics USING (CustomerID)),
cohort_cells AS (
    SELECT CohortMonth, MonthsElapsed, count(*) AS Active FROM cohort_activity GROUP BY CohortMonth, MonthsElapsed),
cohort_grid AS (
    SELECT CohortMonth, MonthsElapsed, CohortSize, coalesce(Active, 0) AS ActiveCustomers,
        {percent("coalesce(Active, 0)", "CohortSize", 1)} AS RetentionPct
    FROM (SELECT CohortMonth, Active AS CohortSize, unnest((SELECT list(DISTINCT MonthsElapsed) FROM cohort_cells))
          AS MonthsElapsed FROM cohort_cells first_month WHERE first_month.MonthsElapsed = 0)
    LEFT JOIN cohort_cells USING (CohortMonth, MonthsElapsed)),
cohort_retention_long AS (
    SELECT * FROM cohort_grid
    WHERE strftime((CohortMonth || '-01')::DATE + to_months(MonthsElapsed), '%Y-%m')
        <= (SELECT max(CohortMonth) FROM cohort_cells)),
facts AS (
    SELECT *, if(TransactionType = 'Sale', Revenue, -Revenue) AS SignedRevenue FROM (
        SELECT InvoiceNo, StockCode, coalesce(CustomerID, -1) AS CustomerID,
            strftime(InvoiceDate, '%Y%m%d')::INT AS DateKey, hour(InvoiceDate)::INT AS Hour, abs(Quantity) AS Quantity,
            UnitPrice, {divide_half_even("abs(clean_retail.Quantity) * UnitPrice", "1", 2)} AS Revenue, TransactionType,
            InvoiceDate::DATE AS Date, strftime(InvoiceDate, '%Y-%m') AS Month
        FROM clean_retail)),
fact_sales AS (
    SELECT * EXCLUDE (TransactionType, Date, Month, SignedRevenue) FROM facts WHERE TransactionType = 'Sale'),
fact_returns AS (
    SELECT * EXCLUDE (TransactionType, Date, Month, SignedRevenue) FROM facts WHERE TransactionType = 'Return'),
dim_date AS (
    SELECT strftime(Date, '%Y%m%d')::INT AS DateKey, Date, year(Date)::INT AS Year, quarter(Date)::INT AS Quarter,
        month(Date)::INT AS Month, monthname(Date) AS MonthName, strftime(Date, '%b-%Y') AS MonthYear,
        strftime(Date, '%Y%m')::INT AS MonthYearKey, isodow(Date)::INT AS DayOfWeek, dayname(Date) AS DayName
    FROM (SELECT unnest(generate_series(date_trunc('month', min(InvoiceDate))::TIMESTAMP,
          make_date(year(max(InvoiceDate)), 12, 31)::TIMESTAMP, INTERVAL 1 DAY))::DATE AS Date FROM clean_retail)),
home_countries AS (
    SELECT CustomerID, coalesce(first(Country ORDER BY Country IS NULL, Lines DESC, Country), 'Unknown') AS Country
    FROM (SELECT CustomerID, Country, count(*) AS Lines FROM clean_retail GROUP BY CustomerID, Country)
    WHERE CustomerID IS NOT NULL GROUP BY CustomerID
    UNION ALL SELECT -1, 'Unknown'),
dim_customer AS (
    SELECT CustomerID, scored.Recency, scored.Monetary, scored.Frequency, R_Score, F_Score, M_Score, RFM_Score,
        coalesce(Segment, 'Unknown') AS Segment,
        {divide_half_even("scored.Monetary", "scored.Frequency", 2)}::DOUBLE AS AvgOrderValue, Country,
        if(CustomerID = -1, 'UNK', coalesce(CountryCode, upper(Country[:3]))) AS CountryCode,
        FirstPurchase::DATE AS FirstPurchaseDate, LastPurchase::DATE AS LastPurchaseDate,
        strftime(FirstPurchase, '%Y-%m') AS CohortMonth
    FROM home_countries LEFT JOIN customer_rfm scored USING (CustomerID) LEFT JOIN metrics USING (CustomerID)
    LEFT JOIN country_codes USING (Country)),
dim_product AS (
    SELECT StockCode, first(Description ORDER BY Lines DESC, Description) AS Description,
        CASE WHEN StockCode LIKE 'GIFT%' THEN 'Gift Voucher'
             WHEN StockCode IN (SELECT StockCode FROM service_codes) THEN 'Postage & Fees'
             ELSE 'Merchandise' END AS ProductType
    FROM (SELECT StockCode, Description, count(*) AS Lines FROM clean_retail
          WHERE Description IS NOT NULL GROUP BY StockCode, Description)
    GROUP BY StockCode)"""


def with_views(statement: str, source: str = LOG) -> str:
    """A statement that can use the views above, made of the raw lines in `source`."""
    return f"WITH raw_lines AS (SELECT {LINE_SELECT_LIST} FROM {source}), {_VIEWS}\nSELECT * FROM ({statement})"
