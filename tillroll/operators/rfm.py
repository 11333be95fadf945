"""Recency, frequency and monetary (RFM) metrics, quintile scores and segments per customer.

Scoring is eager: customer metrics are computed once and checkpointed, and the quintile boundaries
are found with a distributed sort. Each customer is then scored against those four cutoffs.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions.dates import full_days_between
from tillroll.functions.lines import has_customer, line_value
from tillroll.functions.segments import segment_label
from tillroll.scale.ordering import SortedRanges
from tillroll.sources.literals import aggregate_to_literal
from tillroll.sources.scratch import checkpoint

METRICS = ("Recency", "Monetary", "Frequency")
SEGMENT_METRICS = ("Recency", "Frequency")
NUM_BINS = 5
# Quintiles 1 to 4 each have an upper cutoff; the fifth holds everything above the last cutoff.
CUT_INDICES = range(1, NUM_BINS)


def purchase_totals(sales: DataFrame) -> DataFrame:
    """Aggregate FirstPurchase, LastPurchase, Monetary (exact spend) and Frequency (invoice count) per customer."""
    return (
        sales.filter(has_customer())
        .groupBy("CustomerID")
        .agg(
            F.min("InvoiceDate").alias("FirstPurchase"),
            F.max("InvoiceDate").alias("LastPurchase"),
            F.sum(line_value()).alias("Monetary"),
            F.count_distinct("InvoiceNo").alias("Frequency"),
        )
    )


def add_purchase_totals(totals: DataFrame) -> DataFrame:
    """Merge a union of `purchase_totals` results into one row per customer."""
    return totals.groupBy("CustomerID").agg(
        F.min("FirstPurchase").alias("FirstPurchase"),
        F.max("LastPurchase").alias("LastPurchase"),
        F.sum("Monetary").alias("Monetary"),
        F.sum("Frequency").alias("Frequency"),
    )


def with_recency(totals: DataFrame) -> DataFrame:
    """Add Recency to materialised `purchase_totals`: whole days from LastPurchase to the latest purchase overall."""
    return totals.withColumn(
        "Recency",
        full_days_between(
            "LastPurchase", aggregate_to_literal(totals, F.max("LastPurchase"))
        ),
    )


def rfm_metrics(sales: DataFrame) -> DataFrame:
    """Return CustomerID, Recency, Monetary and Frequency for every customer with a sale, excluding guests."""
    totals = checkpoint(purchase_totals(sales).drop("FirstPurchase"))
    return with_recency(totals).select("CustomerID", *METRICS)


def customer_segments(sales: DataFrame) -> DataFrame:
    """Return each customer's metrics, exact scores and segment. The result is cheap to read repeatedly."""
    return exact_scores(rfm_metrics(sales))


def segment_labels(sales: DataFrame) -> DataFrame:
    """Return only CustomerID and Segment. Spend is neither summed nor ranked, so duplicate lines have no effect."""
    metrics = with_recency(
        checkpoint(purchase_totals(sales).drop("FirstPurchase", "Monetary"))
    )
    bins = _exact_quintiles(metrics, SEGMENT_METRICS)
    segment = segment_label(recency_score(bins["Recency"]), bins["Frequency"])
    return metrics.select("CustomerID", segment.alias("Segment"))


def exact_scores(metrics: DataFrame) -> DataFrame:
    """Score `rfm_metrics` by exact rank, breaking ties by ascending CustomerID."""
    return _with_rfm_scores(metrics, _exact_quintiles(metrics, METRICS))


def approximate_scores(metrics: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Score `rfm_metrics` using a quantile sketch instead of a sort.

    Each cutoff has a relative rank error of at most 1 / `accuracy`, and equal values get the same score.
    """
    count_sql = f"{max(metrics.count(), 1)}L"
    # Targeting the midpoint of a cutoff's rank keeps the sketch exact as long as it retains every value.
    fractions = ", ".join(
        f"({_cutoff_rank(index, count_sql)} - 0.5D) / {count_sql}"
        for index in CUT_INDICES
    )
    sketches = (
        f"percentile_approx(double({name}), array({fractions}), {accuracy}) AS {name}"
        for name in METRICS
    )
    (edges,) = metrics.selectExpr(*sketches).collect()
    bins = {
        metric: _bin_number(
            f"double({metric}) > {edge!r}D" for edge in edges[metric] or ()
        )
        for metric in METRICS
    }
    return _with_rfm_scores(metrics, bins)


def quintile_cuts(
    customers: DataFrame, metrics: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the last customer in each of the four lower quintiles, as `by`, Metric, Value and CustomerID."""
    values = customers.unpivot([*by, "CustomerID"], list(metrics), "Metric", "Value")
    ranks = {f"cut {index}": _cutoff_rank(index, "RowCount") for index in CUT_INDICES}
    return (
        SortedRanges(values, ["Value", "CustomerID"], [*by, "Metric"])
        .reaching(ranks)
        .select(values.columns)
    )


def quintile(metric: str, cutoffs: Iterable[tuple[str, str]]) -> Column:
    """Return a customer's quintile (1 to 5), given SQL expressions for each cutoff's value and CustomerID."""
    return _bin_number(
        f"{metric} > {value} OR ({metric} = {value} AND CustomerID > {customer_id})"
        for value, customer_id in cutoffs
    )


def recency_score(recency_quintile: Column) -> Column:
    """Invert the recency quintile so that more recent purchases score higher."""
    return NUM_BINS + 1 - recency_quintile


def _exact_quintiles(customers: DataFrame, metrics: Sequence[str]) -> dict[str, Column]:
    cutoffs = quintile_cuts(customers, metrics).collect()

    def to_sql_literal(cutoff: Row) -> str:
        return (
            f"{cutoff.Value:f}"
            if cutoff.Metric == "Monetary"
            else str(int(cutoff.Value))
        )

    return {
        metric: quintile(
            metric,
            sorted(
                (to_sql_literal(row), str(row.CustomerID))
                for row in cutoffs
                if row.Metric == metric
            ),
        )
        for metric in metrics
    }


def _bin_number(cutoff_predicates: Iterable[str]) -> Column:
    return F.expr(
        " + ".join(["1", *(f"int({predicate})" for predicate in cutoff_predicates)])
    )


def _cutoff_rank(cutoff_index: int, count_sql: str) -> str:
    """Return SQL for a cutoff's rank, splitting ranks 1 to n into equal-width, right-closed intervals.

    This differs from `ntile`: seven customers are assigned quintiles 1, 1, 2, 3, 4, 5, 5.
    """
    return f"(({count_sql} - 1) * {cutoff_index} div {NUM_BINS} + 1)"


def _with_rfm_scores(metrics: DataFrame, bins: Mapping[str, Column]) -> DataFrame:
    scores = {
        "R_Score": recency_score(bins["Recency"]),
        "F_Score": bins["Frequency"],
        "M_Score": bins["Monetary"],
    }
    derived_columns = {
        "RFM_Score": F.expr(" + ".join(scores)),
        "Segment": segment_label("R_Score", "F_Score"),
    }
    return (
        metrics.withColumns(scores)
        .withColumns(derived_columns)
        .select(schemas.CUSTOMER_RFM.names)
    )
