"""Month-to-month customer segment transitions and projected segment sizes.

Broadcast tables have one row per month, and each customer's window partition has at most that many.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_label, month_index, full_days_between
from tillroll.functions.exact import ratio, total
from tillroll.functions.lines import has_customer
from tillroll.functions.segments import segment_label
from tillroll.operators.rfm import (
    CUT_INDICES,
    SEGMENT_METRICS,
    quintile,
    quintile_cuts,
    recency_score,
)
from tillroll.scale.expansion import fill_missing_months
from tillroll.sources.literals import aggregate_to_literal
from tillroll.sources.scratch import checkpoint

UNSCORED = "Unscored"


def segment_history(sales: DataFrame) -> DataFrame:
    """Return CustomerID, Month index and the Segment scored as of the end of that month.

    All months are ranked in one distributed sort. Duplicate lines have no effect.
    """
    snapshots = _month_end_metrics(sales)
    cuts = quintile_cuts(snapshots, SEGMENT_METRICS, by=["Month"]).groupBy("Month")
    cut_point = F.struct("Value", "CustomerID")
    monthly_cuts = cuts.agg(
        *(
            F.collect_list(F.when(F.col("Metric") == metric, cut_point)).alias(
                f"{metric}Cuts"
            )
            for metric in SEGMENT_METRICS
        )
    )

    def assign_quintile(metric: str) -> Column:
        cut_exprs = [f"element_at({metric}Cuts, {index})" for index in CUT_INDICES]
        return quintile(
            metric, [(f"{expr}.Value", f"{expr}.CustomerID") for expr in cut_exprs]
        )

    segment = segment_label(
        recency_score(assign_quintile("Recency")), assign_quintile("Frequency")
    )
    return snapshots.join(F.broadcast(monthly_cuts), "Month").select(
        "CustomerID", "Month", segment.alias("Segment")
    )


def segment_migration(sales: DataFrame) -> DataFrame:
    """Count customers per month and segment transition, including those who stay in the same segment."""
    previous_segment = F.lag("Segment", default=UNSCORED).over(
        Window.partitionBy("CustomerID").orderBy("Month")
    )
    transitions = segment_history(sales).select(
        "Month",
        previous_segment.alias("FromSegment"),
        F.col("Segment").alias("ToSegment"),
    )
    transition_counts = transitions.groupBy(transitions.columns).agg(
        F.count("*").alias("Customers")
    )
    return transition_counts.withColumn("Month", month_label("Month"))


def segment_projection(migration: DataFrame, months: int = 12) -> DataFrame:
    """Project segment sizes up to `months` ahead using the mean transition rates from `segment_migration`.

    This is a Markov chain over at most eleven segments, so the transition matrix fits in one row. It
    assumes no new customers, and a segment never observed as a FromSegment retains its customers.
    """
    with_latest_flag = migration.withColumn(
        "IsLatest", F.col("Month") == F.max("Month").over(Window.partitionBy())
    )
    transitions = with_latest_flag.groupBy("FromSegment", "ToSegment").agg(
        F.sum("Customers").alias("Moved"),
        total("Customers", F.col("IsLatest")).alias("Latest"),
    )
    rates = transitions.withColumn(
        "Rate", ratio("Moved", F.sum("Moved").over(Window.partitionBy("FromSegment")))
    )
    transition_matrix = rates.agg(
        F.sort_array(
            F.collect_list(F.struct("FromSegment", "ToSegment", "Rate", "Latest"))
        ).alias("Moves"),
        F.collect_set("ToSegment").alias("Segments"),
    )

    def sum_inflow(segment: Column, amount_fn: Callable[[Column], Column]) -> Column:
        inbound = F.filter(
            "Moves", lambda transition: transition["ToSegment"] == segment
        )
        return F.aggregate(
            inbound,
            F.lit(0.0),
            lambda acc, transition: acc + F.coalesce(amount_fn(transition), F.lit(0.0)),
        )

    def advance_month(sizes: Column, _step: Column) -> Column:
        def project_size(segment: Column, size: Column) -> Column:
            retained = F.when(
                F.array_contains("Moves.FromSegment", segment), 0.0
            ).otherwise(size)
            return retained + sum_inflow(
                segment,
                lambda transition: F.try_element_at(sizes, transition["FromSegment"])
                * transition["Rate"],
            )

        return F.transform_values(sizes, project_size)

    initial_sizes = F.transform(
        "Segments",
        lambda segment: sum_inflow(segment, lambda transition: transition["Latest"]),
    )
    steps = F.array_repeat(F.lit(1), F.col("MonthsAhead"))
    expected_sizes = F.aggregate(
        steps, F.map_from_arrays("Segments", initial_sizes), advance_month
    )
    horizons = transition_matrix.withColumn(
        "MonthsAhead", F.explode(F.sequence(F.lit(0), F.lit(months)))
    )
    return horizons.select(
        "MonthsAhead", F.explode(expected_sizes).alias("Segment", "ExpectedCustomers")
    )


def _month_end_metrics(sales: DataFrame) -> DataFrame:
    """Compute each customer's Recency and Frequency at every month end since their first sale."""
    activity = checkpoint(_cumulative_activity(sales))
    reference_dates = fill_missing_months(
        activity.groupBy("Month").agg(F.max("LastPurchase").alias("Anchor"))
    )
    snapshots = fill_missing_months(
        activity, ["CustomerID"], until=aggregate_to_literal(activity, F.max("Month"))
    )
    return snapshots.join(F.broadcast(reference_dates), "Month").select(
        "CustomerID",
        "Month",
        full_days_between("LastPurchase", "Anchor").alias("Recency"),
        "Frequency",
    )


def _cumulative_activity(sales: DataFrame) -> DataFrame:
    """Compute LastPurchase and cumulative Frequency for each customer and month with a sale."""
    invoice_months = (
        sales.filter(has_customer())
        .groupBy("CustomerID", "InvoiceNo", month_index("InvoiceDate").alias("Month"))
        .agg(F.max("InvoiceDate").alias("LastPurchase"))
    )
    # An invoice that spans several months counts as a new order only in its first month.
    is_new_order = F.col("Month") == F.min("Month").over(
        Window.partitionBy("CustomerID", "InvoiceNo")
    )
    monthly_activity = (
        invoice_months.withColumn("IsNew", is_new_order)
        .groupBy("CustomerID", "Month")
        .agg(
            F.max("LastPurchase").alias("LastPurchase"),
            F.count_if("IsNew").alias("Orders"),
        )
    )
    cumulative_window = Window.partitionBy("CustomerID").orderBy("Month")
    return monthly_activity.withColumn(
        "Frequency", F.sum("Orders").over(cumulative_window)
    ).drop("Orders")
