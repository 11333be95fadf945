"""DuckDB reference SQL for the queries in `customers`."""

from tillroll.queries.dataset_sql import (
    SEGMENT_CASE,
    divide_half_even,
    percent,
    quintile,
    with_views,
)
from tillroll.queries.statistics_sql import box, histogram

_METRIC_VALUES = """
    SELECT Segment, unnest(['Recency', 'Frequency', 'Monetary']) AS Metric,
        unnest([Recency, Frequency, Monetary]) AS Value
    FROM customer_rfm"""

RFM_METRICS_SQL = with_views(
    "SELECT CustomerID, Recency, Monetary::DOUBLE AS Monetary, Frequency FROM metrics"
)

RFM_HISTOGRAMS_SQL = with_views(
    histogram(_METRIC_VALUES, "Metric", bins=50, cap=100, counted="Customers")
)

SEGMENT_SHARES_SQL = with_views(f"""
    SELECT Segment, SortOrder, Customers, {percent("Customers", "Everyone")} AS CustomerPct, Spend::DOUBLE AS Revenue,
        {percent("Spend", "AllSpend", 1)} AS RevenuePct
    FROM (SELECT Segment, SortOrder, count(CustomerID) AS Customers, coalesce(sum(Monetary), 0) AS Spend,
              (SELECT count(*) FROM metrics) AS Everyone, (SELECT sum(Monetary) FROM metrics) AS AllSpend
          FROM segment_catalog LEFT JOIN customer_rfm USING (Segment)
          WHERE Segment <> 'Unknown' GROUP BY Segment, SortOrder)""")

SEGMENT_SUMMARY_SQL = with_views(f"""
    SELECT * EXCLUDE (Rounded), Rounded::DOUBLE AS Total_Revenue,
        {percent("Rounded", "sum(Rounded) OVER ()", 1)} AS Revenue_Share_Pct
    FROM (SELECT Segment, count(*) AS Customers, {divide_half_even("sum(Recency)", "count(*)", 1)}::DOUBLE AS Avg_Recency,
              {divide_half_even("sum(Frequency)", "count(*)", 1)}::DOUBLE AS Avg_Frequency,
              {divide_half_even("sum(Monetary)", "count(*)", 1)}::DOUBLE AS Avg_Monetary,
              {divide_half_even("sum(Monetary)", "1", 1)} AS Rounded
          FROM customer_rfm GROUP BY Segment)""")

SEGMENT_PROFILES_SQL = with_views("""
    SELECT Segment, count(*) AS Customers, avg(Recency) AS AvgRecency, avg(Frequency) AS AvgFrequency,
        avg(Monetary)::DOUBLE AS AvgMonetary, sum(Monetary)::DOUBLE / sum(Frequency) AS AvgOrderValue,
        avg(dim_customer.AvgOrderValue) AS MeanCustomerOrderValue
    FROM dim_customer WHERE Frequency IS NOT NULL GROUP BY Segment""")

SEGMENT_BOX_STATS_SQL = with_views(f"""
    SELECT Segment, Metric, ValueCount AS Customers, Q1, Median, Q3, LowerWhisker, UpperWhisker
    FROM ({box(_METRIC_VALUES, "Segment, Metric")})""")

SEGMENT_SCATTER_SQL = with_views("""
    SELECT CustomerID, Segment, SortOrder, Recency, Frequency, Monetary::DOUBLE AS Monetary
    FROM customer_rfm LEFT JOIN segment_catalog USING (Segment)""")

COUNTRY_SEGMENT_MIX_SQL = with_views(f"""
    WITH largest AS (
        SELECT Country, sum(Customers) AS Everyone,
            row_number() OVER (ORDER BY sum(Customers) DESC, Country)::INT AS Place
        FROM segment_by_country GROUP BY Country QUALIFY Place <= 5)
    SELECT Country, Segment, Place, coalesce(pair.Customers, 0) AS Customers,
        {percent("coalesce(pair.Customers, 0)", "Everyone")} AS CustomerPct
    FROM (SELECT *, unnest((SELECT list(DISTINCT Segment) FROM segment_by_country JOIN largest USING (Country)))
          AS Segment FROM largest)
    LEFT JOIN segment_by_country pair USING (Country, Segment)""")

CAMPAIGN_AUDIENCE_SQL = with_views("""
    SELECT CustomerID, Segment, RecommendedAction, Recency, Monetary::DOUBLE AS Monetary,
        Items[1] AS Item1, Items[2] AS Item2, Items[3] AS Item3
    FROM customer_rfm LEFT JOIN segment_catalog USING (Segment)
    LEFT JOIN (SELECT CustomerID, list(StockCode ORDER BY Units DESC, StockCode) AS Items
               FROM (SELECT CustomerID, StockCode, sum(Quantity) AS Units FROM sales
                     WHERE StockCode NOT IN (SELECT StockCode FROM service_codes) GROUP BY CustomerID, StockCode)
               GROUP BY CustomerID) USING (CustomerID)""")

SEGMENT_MIGRATION_SQL = with_views(f"""
    WITH months AS (
        SELECT strftime(unnest(generate_series(date_trunc('month', min(InvoiceDate))::TIMESTAMP, max(InvoiceDate),
            INTERVAL 1 MONTH)), '%Y-%m') AS Month
        FROM customer_sales),
    standings AS (
        SELECT Month, CustomerID, count(DISTINCT InvoiceNo) AS Frequency,
            (epoch_us(max(max(InvoiceDate)) OVER (PARTITION BY Month)) - epoch_us(max(InvoiceDate))) // 86400000000
                AS Recency
        FROM months JOIN customer_sales ON strftime(InvoiceDate, '%Y-%m') <= Month GROUP BY Month, CustomerID),
    labelled AS (
        SELECT Month, CustomerID, {SEGMENT_CASE} AS ToSegment
        FROM (SELECT *, 6 - {quintile("Recency", "PARTITION BY Month")} AS R_Score,
                  {quintile("Frequency", "PARTITION BY Month")} AS F_Score
              FROM standings))
    SELECT Month, FromSegment, ToSegment, count(*) AS Customers
    FROM (SELECT *, lag(ToSegment, 1, 'Unscored') OVER (PARTITION BY CustomerID ORDER BY Month) AS FromSegment
          FROM labelled)
    GROUP BY Month, FromSegment, ToSegment""")

SEGMENT_PROJECTION_SQL = f"""
    WITH RECURSIVE moves AS ({SEGMENT_MIGRATION_SQL}),
    rates AS (
        SELECT FromSegment, ToSegment, sum(Customers) / sum(sum(Customers)) OVER (PARTITION BY FromSegment) AS Rate
        FROM moves GROUP BY FromSegment, ToSegment
        UNION ALL
        SELECT DISTINCT ToSegment, ToSegment, (ToSegment NOT IN (SELECT FromSegment FROM moves))::INT FROM moves),
    ahead(MonthsAhead, Segment, ExpectedCustomers) AS (
        SELECT 0, ToSegment, sum(if(Month = (SELECT max(Month) FROM moves), Customers, 0))::DOUBLE
        FROM moves GROUP BY ToSegment
        UNION ALL SELECT MonthsAhead + 1, ToSegment, sum(ExpectedCustomers * Rate)
        FROM ahead JOIN rates ON Segment = FromSegment WHERE MonthsAhead < 12 GROUP BY MonthsAhead, ToSegment)
    SELECT * FROM ahead"""

_CUMULATIVE_SPEND = """
    SELECT CustomerID, Monetary, row_number() OVER biggest_first AS Place, sum(Monetary) OVER biggest_first AS SoFar,
        count(*) OVER () AS Everyone, sum(Monetary) OVER () AS AllSpend
    FROM metrics WINDOW biggest_first AS (ORDER BY Monetary DESC, CustomerID)"""

CONCENTRATION_CURVE_SQL = with_views(f"""
    SELECT CustomerID, Monetary::DOUBLE AS Monetary, Place, {percent("Place", "Everyone")} AS CustomerPct,
        {percent("SoFar", "AllSpend")} AS CumulativeRevenuePct
    FROM ({_CUMULATIVE_SPEND})""")

PARETO_SHARE_SQL = with_views(f"""
    SELECT count(*) AS Customers, count(*) FILTER (SoFar * 5 <= AllSpend * 4) AS CustomersWithin,
        {percent("CustomersWithin", "Customers")} AS WithinPct,
        coalesce(min(Place) FILTER (SoFar * 5 >= AllSpend * 4), 0) AS CustomersToReach,
        {percent("CustomersToReach", "Customers")} AS ToReachPct
    FROM ({_CUMULATIVE_SPEND})""")

COHORT_ACTIVITY_SQL = with_views("SELECT * FROM cohort_activity")

_FIRST_YEAR_COLUMNS = ", ".join(
    f"max(RetentionPct) FILTER (MonthsElapsed = {k}) AS Month_{k}" for k in range(12)
)
RETENTION_TRIANGLE_SQL = with_views(
    f"SELECT CohortMonth, {_FIRST_YEAR_COLUMNS} FROM cohort_retention_long GROUP BY 1"
)

COHORT_NET_REVENUE_SQL = with_views("""
    WITH lines AS (
        SELECT CustomerID, date_trunc('month', FirstPurchase) AS Cohort, Date, SignedRevenue,
            greatest(0, date_diff('month', FirstPurchase, Date)) AS Elapsed
        FROM facts JOIN metrics USING (CustomerID)),
    cells AS (
        SELECT Cohort, Elapsed, CohortSize, coalesce(sum(SignedRevenue), 0) AS Net
        FROM (SELECT Cohort, count(DISTINCT CustomerID) AS CohortSize,
                  unnest(generate_series(0, date_diff('month', Cohort, (SELECT max(Date) FROM lines)))) AS Elapsed
              FROM lines GROUP BY Cohort)
        LEFT JOIN lines USING (Cohort, Elapsed) GROUP BY Cohort, Elapsed, CohortSize)
    SELECT strftime(Cohort, '%Y-%m') AS CohortMonth, Elapsed::INT AS MonthsElapsed, CohortSize,
        Net::DOUBLE AS NetRevenue,
        (sum(Net) OVER (PARTITION BY Cohort ORDER BY Elapsed))::DOUBLE / CohortSize AS CumulativePerCustomer
    FROM cells""")

# All columns of `repurchase_propensity` except the predicted probability.
REPURCHASE_OUTCOMES_SQL = with_views("""
    SELECT CustomerID,
        (epoch_us(Cutoff) - epoch_us(max(InvoiceDate) FILTER (InvoiceDate <= Cutoff))) // 86400000000 AS Recency,
        count(DISTINCT InvoiceNo) FILTER (InvoiceDate <= Cutoff) AS Frequency, max(InvoiceDate) > Cutoff AS Repurchased
    FROM (SELECT *, max(InvoiceDate) OVER () - INTERVAL 90 DAY AS Cutoff FROM customer_sales)
    GROUP BY CustomerID, Cutoff HAVING Frequency > 0""")

TIME_TO_SECOND_ORDER_SQL = with_views(
    """
    WITH timed AS (SELECT CustomerID, min(InvoiceDate) AS Placed FROM customer_sales GROUP BY CustomerID, InvoiceNo),
    listed AS (SELECT list(epoch_us(Placed) ORDER BY Placed) AS Times FROM timed GROUP BY CustomerID),
    waits AS (
        SELECT (coalesce(Times[2], (SELECT epoch_us(max(InvoiceDate)) FROM customer_sales)) - Times[1]) // 86400000000
            AS Days, len(Times) > 1 AS Again
        FROM listed),
    counted AS (
        SELECT Days, (SELECT count(*) FROM waits longer WHERE longer.Days >= waits.Days) AS Waiting,
            count(*) FILTER (Again) AS Reordered, count(*) FILTER (NOT Again) AS StillOpen
        FROM waits GROUP BY Days)
    SELECT *, 100 * (1 - product(1 - Reordered / Waiting) OVER (ORDER BY Days)) AS CumulativePct FROM counted"""
)
