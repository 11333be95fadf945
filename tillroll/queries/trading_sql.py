"""DuckDB SQL equivalents of the queries in `trading`."""

from tillroll.queries.dataset_sql import IS_SALE, to_millionths, percent, with_views
from tillroll.queries.statistics_sql import box, capped_histogram, summary

_ORDER_UNITS = "SELECT sum(Quantity) AS Value FROM distinct_lines WHERE Quantity > 0 GROUP BY InvoiceNo"
_ORDER_VALUES = "SELECT sum(Amount) AS Value FROM sales GROUP BY InvoiceNo"
_PRICES = (
    "SELECT UnitPrice AS Value FROM distinct_lines WHERE Quantity > 0 AND UnitPrice > 0"
)
_LINE_MEASURES = """
    SELECT *, unnest(['Quantity', 'UnitPrice', 'Revenue']) AS Measure, unnest([Quantity, UnitPrice, Amount]) AS Value
    FROM sales"""

SALES_OVERVIEW_SQL = with_views(f"""
    SELECT count(*) AS LineCount, count(DISTINCT InvoiceNo) AS Orders, count(DISTINCT StockCode) AS Products,
        count(DISTINCT CustomerID) AS Customers, count(DISTINCT Country) AS Countries,
        min(InvoiceDate)::DATE AS FirstDate, max(InvoiceDate)::DATE AS LastDate,
        coalesce(sum(Quantity * UnitPrice), 0)::DOUBLE AS Revenue
    FROM distinct_lines WHERE {IS_SALE}""")

MONTHLY_SALES_SQL = with_views(
    """
    SELECT MonthStart::DATE AS MonthStart, coalesce(sum(Amount), 0)::DOUBLE AS Revenue,
        count(DISTINCT InvoiceNo) AS Orders
    FROM (SELECT unnest(generate_series(date_trunc('month', min(InvoiceDate))::TIMESTAMP, max(InvoiceDate),
          INTERVAL 1 MONTH)) AS MonthStart FROM sales) months
    LEFT JOIN sales ON date_trunc('month', InvoiceDate) = months.MonthStart GROUP BY 1"""
)

ORDERS_BY_WEEKDAY_SQL = with_views(
    """
    SELECT DayOfWeek::INT AS DayOfWeek, dayname(DATE '2024-01-07' + DayOfWeek::INT) AS DayName,
        count(DISTINCT InvoiceNo) AS Orders
    FROM generate_series(1, 7) days(DayOfWeek) LEFT JOIN sales ON isodow(InvoiceDate) = DayOfWeek GROUP BY 1, 2"""
)

ORDERS_BY_HOUR_SQL = with_views(
    "SELECT hour(InvoiceDate)::INT AS Hour, count(DISTINCT InvoiceNo) AS Orders FROM sales GROUP BY 1"
)

TOP_COUNTRIES_SQL = with_views(f"""
    SELECT row_number() OVER (ORDER BY country_totals.Revenue DESC, Country)::INT AS Place, Country,
        Revenue::DOUBLE AS Revenue, Orders, Customers,
        {percent("country_totals.Revenue", "Everywhere", 1)} AS RevenuePct
    FROM country_totals QUALIFY Place <= 10""")

# Exact values for the metrics that `approx_country_reach` estimates.
EXACT_COUNTRY_REACH_SQL = with_views("""
    SELECT ['country_month', 'country', 'month', 'total'][grouping(Country, Month) + 1] AS Level,
        coalesce(Country, 'All') AS Country, coalesce(Month, 'All') AS Month, sum(Amount)::DOUBLE AS Revenue,
        count(DISTINCT CustomerID) AS Customers, count(DISTINCT InvoiceNo) AS Orders
    FROM (SELECT *, strftime(InvoiceDate, '%Y-%m') AS Month FROM sales WHERE Country IS NOT NULL)
    GROUP BY CUBE (Country, Month) HAVING count(*) > 0""")

# Sorted order values, which bound the estimates from `approx_order_quantiles`.
SORTED_ORDER_VALUES_SQL = with_views("""
    SELECT coalesce(Month, 'All') AS Month, list(Value::DOUBLE ORDER BY Value) AS Sorted
    FROM (SELECT strftime(min(InvoiceDate), '%Y-%m') AS Month, sum(Amount) AS Value FROM sales GROUP BY InvoiceNo)
    GROUP BY ROLLUP (Month) HAVING count(*) > 0""")

REPEAT_BUYERS_SQL = with_views(f"""
    SELECT BuyerType, Customers, {percent("Customers", "sum(Customers) OVER ()")} AS CustomerPct
    FROM (SELECT 'one_time' AS BuyerType, count(*) AS Customers FROM metrics WHERE Frequency = 1
          UNION ALL SELECT 'repeat', count(*) FROM metrics WHERE Frequency > 1)""")

ORDERS_PER_CUSTOMER_SQL = with_views(
    capped_histogram("SELECT Frequency AS Value FROM metrics", 30, "Customers")
)
UNITS_PER_ORDER_SQL = with_views(capped_histogram(_ORDER_UNITS, 50, "Orders"))
ORDER_VALUE_DISTRIBUTION_SQL = with_views(capped_histogram(_ORDER_VALUES, 40, "Orders"))

UNIT_PRICE_DISTRIBUTION_SQL = with_views(f"""
    SELECT Bin::INT AS Bin, (Bin - 1)::DOUBLE AS LowerEdge, Bin::DOUBLE AS UpperEdge, count(Value) AS LineCount
    FROM generate_series(1, 20) bins(Bin) LEFT JOIN ({_PRICES}) ON least(floor(Value) + 1, 20) = Bin
    GROUP BY bins.Bin""")

ORDER_STATISTICS_SQL = with_views(f"""
    {summary(_ORDER_UNITS, "'units_per_order' AS Measure", places=1)}
    UNION ALL {summary(_PRICES, "'unit_price' AS Measure", places=2)}
    UNION ALL {summary(_ORDER_VALUES, "'order_value' AS Measure", places=2)}""")

BOX_STATS_SQL = with_views(
    f"SELECT * EXCLUDE (ValueCount, Low, High) FROM ({box(_LINE_MEASURES, 'Measure')})"
)

OUTLIER_LINES_SQL = with_views(f"""
    SELECT Measure, InvoiceNo, StockCode, CustomerID, lines.Value::DOUBLE AS Value,
        if({to_millionths("lines.Value")} < Low, Low, High) / 1e6 AS Fence
    FROM ({_LINE_MEASURES}) lines JOIN ({box(_LINE_MEASURES, "Measure")}) USING (Measure)
    WHERE {to_millionths("lines.Value")} NOT BETWEEN Low AND High""")

EXTREME_LINES_SQL = with_views(f"""
    SELECT Measure, row_number() OVER (PARTITION BY Measure
            ORDER BY Value DESC, InvoiceNo, Description NULLS FIRST, Quantity, lines.UnitPrice)::INT AS Place,
        InvoiceNo, Description, Quantity, UnitPrice::DOUBLE AS UnitPrice, Amount::DOUBLE AS Revenue
    FROM ({_LINE_MEASURES}) lines WHERE Measure <> 'Revenue' QUALIFY Place <= 5""")
