"""DuckDB reference SQL for the queries in `products`."""

from tillroll.queries.dataset_sql import strip_whitespace, with_views

TOP_PRODUCTS_SQL = with_views(
    """
    SELECT row_number() OVER (ORDER BY sum(Amount) DESC, Description)::INT AS Place, Description,
        sum(Amount)::DOUBLE AS Revenue
    FROM sales WHERE Description IS NOT NULL GROUP BY Description QUALIFY Place <= 10"""
)

PRODUCT_SEGMENT_MATRIX_SQL = with_views("""
    WITH best AS (SELECT * FROM segment_products WHERE Place <= 5)
    SELECT Description, Segment, coalesce(sum(Revenue), 0)::DOUBLE AS Revenue
    FROM (SELECT DISTINCT Description, unnest((SELECT list(Segment) FROM best)) AS Segment FROM best)
    LEFT JOIN best USING (Description, Segment) GROUP BY Description, Segment""")

PRODUCTS_BOUGHT_TOGETHER_SQL = with_views("""
    WITH members AS (
        SELECT *, count(*) OVER (PARTITION BY StockCode) AS Held
        FROM (SELECT DISTINCT InvoiceNo, StockCode FROM sales
              WHERE StockCode NOT IN (SELECT StockCode FROM service_codes)))
    SELECT own.StockCode,
        row_number() OVER (PARTITION BY own.StockCode ORDER BY count(*) DESC, other.StockCode)::INT AS Place,
        other.StockCode AS Companion, count(*) AS Baskets, count(*) / own.Held AS Confidence,
        count(*) / own.Held / (other.Held / (SELECT count(DISTINCT InvoiceNo) FROM members)) AS Lift
    FROM members own JOIN members other ON own.InvoiceNo = other.InvoiceNo AND own.StockCode <> other.StockCode
    GROUP BY own.StockCode, other.StockCode, own.Held, other.Held QUALIFY Place <= 5""")

PRODUCT_IDENTITY_GROUPS_SQL = with_views(f"""
    WITH RECURSIVE names AS (
        SELECT DISTINCT StockCode, upper({strip_whitespace("Description")}) AS Name FROM clean_retail WHERE Name <> ''),
    spokes AS (SELECT DISTINCT StockCode AS a, min(StockCode) OVER (PARTITION BY Name) AS b FROM names),
    links AS (SELECT a, b FROM spokes UNION SELECT b, a FROM spokes),
    reached(StockCode, Origin) AS (
        SELECT DISTINCT StockCode, StockCode FROM clean_retail WHERE StockCode NOT IN (SELECT a FROM links WHERE b < a)
        UNION SELECT b, Origin FROM reached JOIN links ON a = StockCode WHERE b > Origin)
    SELECT StockCode, GroupCode, count(*) OVER own_group AS GroupSize,
        (sum(Net) OVER own_group)::DOUBLE AS GroupNetRevenue
    FROM (SELECT StockCode, min(Origin) AS GroupCode FROM reached GROUP BY StockCode)
    JOIN (SELECT StockCode, sum(Quantity * UnitPrice) AS Net FROM clean_retail GROUP BY StockCode) USING (StockCode)
    WINDOW own_group AS (PARTITION BY GroupCode)""")

# Each customer's purchases up to and after the cutoff, used to backtest recommendations.
BACK_TEST_PURCHASES_SQL = with_views(
    """
    SELECT CustomerID, StockCode, bool_or(InvoiceDate <= Cutoff) AS Owned, bool_or(InvoiceDate > Cutoff) AS Bought
    FROM (SELECT *, max(InvoiceDate) OVER () - INTERVAL 90 DAY AS Cutoff FROM customer_sales)
    WHERE StockCode NOT IN (SELECT StockCode FROM service_codes) GROUP BY CustomerID, StockCode"""
)

RETURN_MATCHING_SQL = with_views(
    """
    WITH returned AS (
        SELECT row_number() OVER () AS LineNo, InvoiceNo, StockCode, CustomerID, InvoiceDate, -Quantity AS UnitsReturned
        FROM clean_retail WHERE TransactionType = 'Return'),
    matched AS (
        SELECT r.*, s.InvoiceNo AS SaleInvoiceNo, max(s.InvoiceDate) AS SaleDate, sum(s.Quantity)::BIGINT AS UnitsSold
        FROM returned r LEFT JOIN sales s
            ON s.CustomerID = r.CustomerID AND s.StockCode = r.StockCode AND s.InvoiceDate <= r.InvoiceDate
        GROUP BY ALL)
    SELECT * EXCLUDE (LineNo), (epoch_us(InvoiceDate) - epoch_us(SaleDate)) // 86400000000 AS DaysToReturn, CASE
        WHEN CustomerID IS NULL THEN 'guest' WHEN SaleDate IS NULL THEN 'unmatched'
        ELSE ['partial', 'full', 'excess'][2 + sign(UnitsReturned - UnitsSold)] END AS Status
    FROM matched QUALIFY row_number() OVER (PARTITION BY LineNo ORDER BY SaleDate DESC, SaleInvoiceNo) = 1"""
)
