"""K-means customer clustering, as a cross-check on the rule-based segments."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.learning.training import training_rows

_RFM_COLUMNS = ("Recency", "Frequency", "Monetary")
# Convergence tolerance in standard deviations. Smaller centroid shifts rarely change cluster assignments.
_TOLERANCE = 0.005


def rfm_clusters(rfm: DataFrame, k: int = 5, seed: int = 17) -> DataFrame:
    """Assign each scored customer to one of at most `k` clusters, numbered from 1 by ascending mean spend.

    All three RFM metrics are long-tailed, so they are log-transformed and standardised before clustering.
    """
    customers = rfm.select("CustomerID", *_RFM_COLUMNS, "Segment")
    count, features = _standardise_features(customers)
    if count == 0:
        return customers.withColumn("Cluster", F.lit(1))
    # The block solver fails when there are fewer distinct points than clusters.
    k_means = KMeans(k=k, seed=seed, tol=_TOLERANCE, maxIter=100, solver="row")
    model = k_means.fit(training_rows(customers, count, features))
    assigned = customers.withColumn("Point", F.array(*features)).withColumn(
        "Cluster", _nearest_centroid(model.clusterCenters())
    )

    cluster_stats = (
        assigned.groupBy("Cluster")
        .agg(F.sum("Monetary").alias("Spend"), F.count("*").alias("Size"))
        .collect()
    )
    by_spend = sorted(
        cluster_stats, key=lambda row: (Fraction(row.Spend) / row.Size, row.Cluster)
    )
    spend_rank = F.array_position(
        F.lit([row.Cluster for row in by_spend]), F.col("Cluster")
    )
    return assigned.withColumn("Cluster", spend_rank.cast("int")).drop("Point")


def _standardise_features(customers: DataFrame) -> tuple[int, list[Column]]:
    """Return the customer count and standardised log features. Decimal sums are independent of row order."""
    log_metrics = [F.log1p(metric).cast("decimal(12,9)") for metric in _RFM_COLUMNS]
    ((count, *sums),) = customers.agg(
        F.count("*"), *(F.struct(F.sum(x), F.sum(x * x)) for x in log_metrics)
    ).collect()
    if count == 0:
        return 0, []
    features = []
    for log_metric, (sum_values, sum_squares) in zip(log_metrics, sums):
        mean = Fraction(sum_values) / count
        stddev = math.sqrt(Fraction(sum_squares) / count - mean**2)
        features.append(
            (log_metric.cast("double") - float(mean)) / stddev if stddev else F.lit(0.0)
        )
    return count, features


def _nearest_centroid(centroids: Sequence[Sequence[float]]) -> Column:
    """Return the 1-based index of the centroid closest to the Point column."""

    def squared_distance(centroid: Sequence[float]) -> str:
        return " + ".join(
            f"pow(Point[{axis}] - {float(value)!r}D, 2)"
            for axis, value in enumerate(centroid)
        )

    distances = f"array({', '.join(map(squared_distance, centroids))})"
    return F.expr(f"array_position({distances}, array_min({distances}))")
