"""Customer repurchase propensity model, trained on the outcomes of all earlier periods.

The history before the cutoff is split into horizon-length periods. The remainder at its start is split
into progressively shorter periods, so that even a short history yields training data. The model is a
regression on the purchase *rate* (a complementary log-log link), with an offset for each period's
length, and always predicts for the full horizon.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import full_days_between
from tillroll.functions.lines import has_customer
from tillroll.learning.training import back_test_cutoff, training_rows
from tillroll.sources.scratch import checkpoint

_SNAPSHOT_COLUMNS = (
    "Recency",
    "Frequency",
    "Tenure",
    "OrdersLastQuarter",
    "OrdersLastYear",
)
# Search grid for the dispersion of purchase rates across customers (squared coefficient of variation).
_DISPERSION_GRID = np.geomspace(1e-4, 100, 600)


def repurchase_propensity(
    sales: DataFrame, horizon_days: int = 90, back_test_days: int = 90
) -> DataFrame:
    """Return each customer's Probability of buying within `horizon_days` of the cutoff, and whether they repurchased.

    The cutoff is `back_test_days` before the latest sale; pass 0 to score current customers for a live
    campaign. The model is trained on every period before the cutoff, with features as of the period
    start and a purchase during the period as the label, so no later data leaks into training. One
    pseudo-observation of weight 0.5 per class acts as a prior, which keeps the single fit stable even
    on short or single-class histories. Duplicate lines have no effect.
    """
    purchases = checkpoint(
        sales.filter(has_customer())
        .select("CustomerID", "InvoiceNo", "InvoiceDate")
        .distinct()
    )
    cutoff = back_test_cutoff(purchases, back_test_days)
    with_days_ago = purchases.withColumn(
        "DaysAgo",
        F.when(
            F.col("InvoiceDate") <= cutoff, full_days_between("InvoiceDate", cutoff)
        ),
    )
    history_days = with_days_ago.agg(F.max("DaysAgo")).first()[0]

    snapshots = checkpoint(
        _build_customer_snapshots(
            with_days_ago, _period_starts(history_days or 0, horizon_days)
        )
    )
    current = snapshots.filter(F.col("Start") == 0)
    probability = (
        F.lit(None) if history_days is None else _fit_model(snapshots, horizon_days)
    )
    result = current.withColumn("Probability", probability.cast("double"))
    return result.select(
        "CustomerID", "Recency", "Frequency", "Repurchased", "Probability"
    )


def _period_starts(history_days: int, horizon_days: int) -> list[int]:
    """Return period starts in days before the cutoff, beginning with 0. Each period ends at the previous entry."""
    starts = list(range(0, history_days + 1, horizon_days))
    while starts[-1] < history_days:
        starts.append((starts[-1] + history_days + 1) // 2)
    return starts


def _build_customer_snapshots(purchases: DataFrame, starts: list[int]) -> DataFrame:
    """Build customer features as of each Start, with the outcome over the next Days (after the cutoff for Start 0)."""
    start, days_ago = F.col("Start"), F.col("DaysAgo")
    lengths = [0, *(older - newer for newer, older in pairwise(starts))]
    exploded = purchases.select(
        "*",
        F.explode(F.map_from_arrays(F.lit(starts), F.lit(lengths))).alias(
            "Start", "Days"
        ),
    )
    group_keys = ["Start", "Days", "CustomerID"]
    invoices = (
        exploded.filter((start == 0) | (days_ago >= start - F.col("Days")))
        .groupBy(*group_keys, "InvoiceNo")
        .agg(
            F.min(F.when(days_ago >= start, days_ago - start)).alias("Age"),
            F.max(F.when(days_ago.isNull(), -1).when(days_ago < start, days_ago)).alias(
                "LaterDay"
            ),
        )
    )
    customers = invoices.groupBy(group_keys).agg(
        F.min("Age").alias("Recency"),
        F.count("Age").alias("Frequency"),
        F.max("Age").alias("Tenure"),
        F.count_if(F.col("Age") < 90).alias("OrdersLastQuarter"),
        F.count_if(F.col("Age") < 365).alias("OrdersLastYear"),
        F.count_distinct("LaterDay").alias("OrderDays"),
    )
    return customers.filter(F.col("Frequency") > 0).withColumn(
        "Repurchased", F.col("OrderDays") > 0
    )


def _fit_model(snapshots: DataFrame, horizon_days: int) -> Column:
    """Fit the model and return the predicted probability as an expression over the snapshot columns."""
    history = snapshots.filter(F.col("Start") > 0)
    period_stats = sorted(
        history.groupBy("Days")
        .agg(F.count("*"), F.count_if("Repurchased"), F.sum("OrderDays"))
        .collect()
    )
    offsets = _log_hazard_offsets(
        np.array(period_stats, float).reshape(-1, 4), horizon_days
    )
    offset = F.coalesce(
        *(F.when(F.col("Days") == days, value) for days, value in offsets.items()),
        F.lit(0.0),
    )
    training_columns = {
        "label": F.col("Repurchased").cast("double"),
        "offset": offset,
        "weight": F.lit(1.0),
    }
    examples = history.withColumns(training_columns).select(
        "CustomerID", *_SNAPSHOT_COLUMNS, *training_columns
    )

    mean_snapshot = snapshots.agg(
        *(F.round(F.avg(name)).cast("long").alias(name) for name in _SNAPSHOT_COLUMNS)
    )
    prior = mean_snapshot.withColumns(
        {"CustomerID": F.lit(0), "offset": F.lit(0.0), "weight": F.lit(0.5)}
    )
    with_prior = examples.unionByName(
        prior.withColumn("label", F.explode(F.lit([0.0, 1.0])))
    )

    count = sum(row[1] for row in period_stats) + 2
    features = _build_features()
    training_df = checkpoint(
        training_rows(
            with_prior, count, features, *map(F.col, ("label", "offset", "weight"))
        )
    )
    # With so few features, iteratively reweighted least squares needs a fifth of the passes of a gradient method.
    regression = GeneralizedLinearRegression(
        family="binomial", link="cloglog", regParam=1 / count, tol=1e-3
    )
    model = regression.setOffsetCol("offset").setWeightCol("weight").fit(training_df)
    log_rate = model.intercept + sum(
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    )
    return -F.expm1(-F.exp(log_rate))


def _log_hazard_offsets(
    period_stats: np.ndarray, horizon_days: int
) -> dict[int, float]:
    """Map each period length to the log of its share of the full horizon's cumulative purchase hazard.

    With one constant rate, the share is proportional to the number of days. When rates vary, frequent
    buyers purchase early, so a short period has a larger share. The dispersion is chosen so that the
    negative binomial repeat-buying model (Ehrenberg, 1959) best predicts the number of buyers from the
    number of days with orders.
    """
    days, customers, buyers, order_days = period_stats.T
    purchase_probs = 1 - (1 + _DISPERSION_GRID[:, None] * order_days / customers) ** (
        -1 / _DISPERSION_GRID[:, None]
    )
    dispersion = _DISPERSION_GRID[
        np.abs(purchase_probs @ customers - buyers.sum()).argmin()
    ]
    scaled_rate = (
        dispersion * (order_days.sum() + 1) / (days @ customers + horizon_days)
    )
    hazard_shares = np.log1p(scaled_rate * days) / np.log1p(scaled_rate * horizon_days)
    return dict(zip(days.astype(int).tolist(), np.log(hazard_shares).tolist()))


def _build_features() -> list[Column]:
    """Build the features: logs of the long-tailed counts, plus recency, absolute and relative to the mean order interval."""
    mean_interval = (F.col("Tenure") - F.col("Recency") + 30) / F.col("Frequency")
    return [
        *map(F.log1p, _SNAPSHOT_COLUMNS),
        F.sqrt("Recency"),
        F.log1p(F.col("Recency") / mean_interval),
    ]
