"""DuckDB reference SQL for the queries in `model`."""

from tillroll.queries.dataset_sql import KPI_COLUMNS, percent, with_views

_AS_DOUBLES = "* REPLACE (UnitPrice::DOUBLE AS UnitPrice, Revenue::DOUBLE AS Revenue)"

DIM_DATE_SQL = with_views("SELECT * FROM dim_date")
DIM_CUSTOMER_SQL = with_views(
    "SELECT * REPLACE (Monetary::DOUBLE AS Monetary) FROM dim_customer"
)
DIM_PRODUCT_SQL = with_views("SELECT * FROM dim_product")
FACT_SALES_SQL = with_views(f"SELECT {_AS_DOUBLES} FROM fact_sales")
FACT_RETURNS_SQL = with_views(f"SELECT {_AS_DOUBLES} FROM fact_returns")

KPI_SUMMARY_SQL = with_views(
    f"SELECT *, {percent('ReturnedValue', 'GrossRevenue')} AS ReturnRatePct FROM (SELECT {KPI_COLUMNS} FROM facts)"
)

KPI_SLICES_SQL = with_views(f"""
    SELECT ['SMC', 'SM', 'SC', 'S', 'MC', 'M', 'C', 'none'][grouping(Segment, Month, Country) + 1] AS Slicers,
        coalesce(Segment, 'All') AS Segment, coalesce(Month, 'All') AS Month, coalesce(Country, 'All') AS Country,
        {KPI_COLUMNS}
    FROM facts JOIN dim_customer USING (CustomerID)
    GROUP BY CUBE (Segment, Month, Country) HAVING count(*) > 0""")


def _percent_change(metric: str) -> str:
    previous = f"lag({metric}) OVER (ORDER BY Month)"
    return percent(f"{metric} - {previous}", previous)


KPI_MONTH_OVER_MONTH_SQL = with_views(f"""
    SELECT Month, NetRevenue, Orders, ReturnInvoices, {_percent_change("NetRevenue")} AS RevenueChangePct,
        {_percent_change("Orders")} AS OrdersChangePct, {_percent_change("ReturnInvoices")} AS ReturnsChangePct,
        Month = max(Month) OVER () AS IsLatest
    FROM (SELECT Month, {KPI_COLUMNS}
          FROM (SELECT DISTINCT strftime(Date, '%Y-%m') AS Month FROM dim_date
                WHERE Date <= (SELECT max(Date) FROM facts))
          LEFT JOIN facts USING (Month) GROUP BY Month)""")

DAILY_REVENUE_ORDERS_SQL = with_views(f"""
    SELECT DateKey, Date, NetRevenue, Orders
    FROM (SELECT DateKey, Date, {KPI_COLUMNS} FROM facts GROUP BY DateKey, Date)""")

SEGMENT_HOURLY_ORDERS_SQL = with_views("""
    SELECT Segment, Hour, count(DISTINCT InvoiceNo) AS Orders
    FROM fact_sales JOIN dim_customer USING (CustomerID) GROUP BY Segment, Hour""")

NET_REVENUE_BY_COUNTRY_SQL = with_views(
    """
    SELECT coalesce(Segment, 'All') AS Segment, Country, sum(SignedRevenue)::DOUBLE AS NetRevenue,
        row_number() OVER (PARTITION BY dim_customer.Segment ORDER BY sum(SignedRevenue) DESC, Country)::INT AS Place
    FROM facts JOIN dim_customer USING (CustomerID) GROUP BY GROUPING SETS ((Segment, Country), (Country))"""
)

CAMPAIGN_BRIEF_SQL = with_views(
    f"""
    SELECT segment_catalog.*, coalesce(Customers, 0) AS Customers, coalesce(NetRevenue, 0) AS NetRevenue,
        {percent("ReturnedValue", "GrossRevenue")} AS ReturnRatePct, AvgOrderValue, AvgRecency
    FROM segment_catalog
    LEFT JOIN (SELECT Segment, {KPI_COLUMNS} FROM facts JOIN dim_customer USING (CustomerID) GROUP BY Segment)
        USING (Segment)
    LEFT JOIN (SELECT Segment, count(*) AS Customers, sum(Monetary)::DOUBLE / sum(Frequency) AS AvgOrderValue,
                   avg(Recency) AS AvgRecency
               FROM dim_customer WHERE CustomerID <> -1 GROUP BY Segment) USING (Segment)"""
)

SEGMENT_TOP_PRODUCTS_SQL = with_views("""
    SELECT Segment, row_number() OVER (PARTITION BY Segment ORDER BY sum(Revenue) DESC, StockCode)::INT AS Place,
        StockCode, Description, sum(Revenue)::DOUBLE AS Revenue
    FROM fact_sales JOIN dim_customer USING (CustomerID) LEFT JOIN dim_product USING (StockCode)
    GROUP BY Segment, StockCode, Description QUALIFY Place <= 10""")

PRODUCT_RETURN_RATES_SQL = with_views(f"""
    SELECT StockCode, Description, UnitsSold, GrossRevenue AS SalesRevenue, UnitsReturned, ReturnedValue,
        {percent("ReturnedValue", "GrossRevenue")} AS ReturnRatePct
    FROM (SELECT StockCode, sum(if(TransactionType = 'Sale', Quantity, 0))::BIGINT AS UnitsSold,
              sum(if(TransactionType = 'Return', Quantity, 0))::BIGINT AS UnitsReturned, {KPI_COLUMNS}
          FROM facts GROUP BY StockCode)
    LEFT JOIN dim_product USING (StockCode)""")
