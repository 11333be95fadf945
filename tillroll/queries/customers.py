"""Customer queries: RFM segmentation, cohorts, revenue concentration, clustering and repurchase propensity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.lines import has_customer
from tillroll.learning import clusters, propensity
from tillroll.operators import (
    cohorts,
    concentration,
    follow_ups,
    geography,
    migration,
    model,
    rfm,
    segments,
)
from tillroll.plans import lists, reports
from tillroll.queries.dataset import Dataset, cast_decimals_to_double
from tillroll.sources.scratch import new_scratch_path, materialize_to_parquet


def segment_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the review of segments, countries, products and cohorts from stored tables and return its digest."""
    dataset = Dataset(spark, data_dir)
    return reports.publish_segment_review(
        dataset.refreshed("clean", "rfm"),
        dataset.lookups,
        new_scratch_path(spark, "review"),
    )


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recency, spend and frequency per customer, skipping the ranking needed for scores."""
    return cast_decimals_to_double(rfm.rfm_metrics(Dataset(spark, data_dir).sales))


def approx_customer_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign RFM scores and segments using approximate quintile boundaries to avoid a sort."""
    return cast_decimals_to_double(
        rfm.approximate_scores(rfm.rfm_metrics(Dataset(spark, data_dir).sales))
    )


def rfm_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return uncapped histograms of customer recency, frequency and spend."""
    return segments.rfm_histograms(rfm.rfm_metrics(Dataset(spark, data_dir).sales))


def segment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's share of customers and revenue."""
    dataset = Dataset(spark, data_dir)
    return cast_decimals_to_double(
        segments.segment_shares(dataset.scores, dataset.lookups.segment_catalog)
    )


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's customer count, average RFM metrics and revenue, rounded to one decimal place."""
    return cast_decimals_to_double(
        segments.segment_summary(Dataset(spark, data_dir).scores)
    )


def segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's average recency, frequency, spend and order value."""
    return segments.segment_profiles(Dataset(spark, data_dir).scores)


def segment_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics for recency, frequency and spend by segment."""
    return cast_decimals_to_double(
        segments.segment_box_stats(Dataset(spark, data_dir).scores)
    )


def segment_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one labelled point per customer for scatter plots of recency against frequency and spend."""
    dataset = Dataset(spark, data_dir)
    return cast_decimals_to_double(
        segments.segment_scatter(dataset.scores, dataset.lookups.segment_catalog)
    )


def country_segment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segment mix of the top five countries by customer count."""
    # Skip deduplication, since duplicates do not affect customer counts.
    sales = Dataset(spark, data_dir).sales_with_copies
    return geography.country_segment_mix(
        geography.segment_by_country(sales, rfm.segment_labels(sales))
    )


def campaign_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export contact lists by segment, with each customer's recommended action and top products."""
    dataset = Dataset(spark, data_dir)
    sales = materialize_to_parquet(
        dataset.sales.filter(has_customer()).drop("Description", "Country")
    )
    audience = lists.export_audience(
        sales,
        rfm.customer_segments(sales),
        dataset.lookups,
        new_scratch_path(spark, "audience"),
    )
    return cast_decimals_to_double(audience)


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count segment transitions when all customers are rescored at each month end."""
    return migration.segment_migration(Dataset(spark, data_dir).sales_with_copies)


def segment_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project segment sizes 12 months ahead, assuming the observed monthly transition rates hold."""
    return migration.segment_projection(segment_migration(spark, data_dir))


def concentration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative revenue curve over all customers, ranked by descending spend."""
    return cast_decimals_to_double(
        concentration.concentration_curve(
            concentration.customer_spend(Dataset(spark, data_dir).sales)
        )
    )


def pareto_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of customers that accounts for 80% of revenue."""
    return concentration.pareto_share(
        concentration.customer_spend(Dataset(spark, data_dir).sales)
    )


def cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's cohort and active months, the detail rows underlying the cohort counts."""
    return cohorts.cohort_activity(
        cohorts.active_months(Dataset(spark, data_dir).sales_with_copies)
    )


def retention_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first-year retention by cohort, with null for months not yet observed and 0 for months with no sales."""
    counts = cohorts.cohort_counts(Dataset(spark, data_dir).sales_with_copies)
    return cohorts.retention_triangle(cohorts.cohort_retention_long(counts))


def cohort_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative revenue per customer, net of returns, by first-purchase cohort and months elapsed."""
    return cast_decimals_to_double(
        cohorts.cohort_net_revenue(model.facts(Dataset(spark, data_dir).clean))
    )


def time_to_second_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the time from first to second order, treating customers yet to reorder as right-censored."""
    return follow_ups.time_to_second_order(Dataset(spark, data_dir).sales_with_copies)


def rfm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five customer clusters fitted on recency, frequency and spend, alongside the rule-based segments."""
    return cast_decimals_to_double(
        clusters.rfm_clusters(Dataset(spark, data_dir).scores)
    )


def repurchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's probability of buying within 90 days, backtested on the last 90 days."""
    return propensity.repurchase_propensity(Dataset(spark, data_dir).sales_with_copies)
