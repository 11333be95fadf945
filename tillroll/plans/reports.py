"""Report jobs: the raw log profile, the customer segment review and the dashboard.

Each report writes one table per section, ready for charting, plus a digest. The digest holds the
metrics of all sections in long format, each with the Path of its section.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tillroll.functions.lines import is_sale
from tillroll.operators import (
    cleaning,
    cohorts,
    concentration,
    dashboard,
    geography,
    model,
    products,
    profiling,
    segments,
    trading,
)
from tillroll.operators.dashboard import Slicers
from tillroll.plans.refresh import summarise_tables
from tillroll.plans.validate import validate
from tillroll.scale.parallel import map_concurrently, run_concurrently
from tillroll.sources import folders, formats
from tillroll.sources.inputs import Lookups
from tillroll.sources.scratch import checkpoint, materialize_to_parquet
from tillroll.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

DIGEST = "digest"


@dataclass(frozen=True)
class Section:
    """One table of a report. Its `key` columns identify a row in the digest.

    A section whose size grows with the input has `key=None`, and the digest holds only its row count.
    """

    topic: str
    name: str
    key: tuple[str, ...] | None
    build: Callable[[], DataFrame]


def publish_raw_profile(
    log: DataFrame, lookups: Lookups, output_dir: str, file_format: str = "parquet"
) -> DataFrame:
    """Profile a raw log, write the sections under `output_dir` and return the digest.

    Duplicate counts are computed once and materialized for all sections that depend on them.
    """
    duplicate_counts = materialize_to_parquet(cleaning.count_duplicates(log))
    distinct = duplicate_counts.drop("Copies")
    sales = distinct.filter(is_sale())
    spend = checkpoint(concentration.customer_spend(sales))
    single_row = ()
    by_rank = ("Place",)
    by_bin = ("Bin",)
    sections = [
        _build_section(
            "completeness",
            ("Stage", "ColumnName"),
            profiling.describe_columns,
            duplicate_counts,
        ),
        _build_section("completeness", ("ColumnName",), profiling.column_profile, log),
        _build_section(
            "completeness", single_row, profiling.duplicate_audit, duplicate_counts
        ),
        _build_section(
            "completeness", ("StepNo",), profiling.cleaning_funnel, duplicate_counts
        ),
        _build_section(
            "completeness", single_row, profiling.guest_order_share, distinct
        ),
        _build_section(
            "completeness", ("Month",), profiling.missing_customer_by_month, distinct
        ),
        _build_section(
            "anomalies", single_row, profiling.invoice_customer_consistency, distinct
        ),
        _build_section(
            "anomalies", single_row, profiling.negative_quantity_audit, distinct
        ),
        _build_section("anomalies", single_row, profiling.price_anomalies, distinct),
        _build_section("anomalies", None, profiling.adjustment_invoices, distinct),
        _build_section("outliers", ("Measure",), trading.box_stats, sales),
        _build_section("outliers", None, trading.outlier_lines, sales),
        _build_section(
            "outliers", ("Measure", "Place"), trading.extreme_lines, distinct
        ),
        _build_section("orders", ("Measure",), trading.order_statistics, distinct),
        _build_section("orders", single_row, trading.sales_overview, sales),
        _build_section("orders", by_bin, trading.units_per_order, distinct),
        _build_section("orders", by_bin, trading.unit_price_distribution, distinct),
        _build_section("orders", by_bin, trading.order_value_distribution, sales),
        _build_section("buyers", ("BuyerType",), trading.repeat_buyers, sales),
        _build_section("buyers", by_bin, trading.orders_per_customer, sales),
        _build_section("buyers", single_row, concentration.pareto_share, spend),
        _build_section("buyers", None, concentration.concentration_curve, spend),
        _build_section("returns", single_row, profiling.returns_summary, distinct),
        _build_section("returns", by_rank, profiling.top_returned_products, distinct),
        _build_section("products", by_rank, products.top_products, sales),
        _build_section(
            "products",
            ("StockCode",),
            profiling.service_code_audit,
            distinct,
            lookups.service_codes,
        ),
        _build_section("products", None, profiling.description_conflicts, distinct),
        _build_section("products", None, profiling.stock_code_collisions, log),
        _build_section("geography", by_rank, geography.top_countries, sales),
        _build_section("time", ("MonthStart",), trading.monthly_sales, sales),
        _build_section("time", ("DayOfWeek",), trading.orders_by_weekday, sales),
        _build_section("time", ("Hour",), trading.orders_by_hour, sales),
    ]
    return _publish(log.sparkSession, sections, output_dir, file_format)


def publish_segment_review(
    warehouse: Warehouse,
    lookups: Lookups,
    output_dir: str,
    file_format: str = "parquet",
) -> DataFrame:
    """Analyse the stored clean and RFM tables, write the sections under `output_dir` and return the digest.

    Every section with a Segment column includes the catalog's SortOrder, which orders segments in charts.
    """
    sales = cleaning.sales(warehouse.read("clean_retail"))
    rfm = warehouse.read("customer_rfm")
    catalog = lookups.segment_catalog
    by_country = geography.segment_by_country(sales, rfm)
    affinity, retention = run_concurrently(
        warehouse.spark,
        lambda: checkpoint(
            products.product_affinity(sales, rfm, lookups.service_codes, n=5)
        ),
        lambda: cohorts.cohort_retention_long(cohorts.cohort_counts(sales)),
    )
    by_segment = ("Segment",)
    sections = [
        _build_section(
            "segments", ("Segment", "Metric"), segments.segment_box_stats, rfm
        ),
        _build_section("segments", by_segment, segments.segment_shares, rfm, catalog),
        _build_section("segments", by_segment, segments.segment_summary, rfm),
        _build_section("segments", ("Metric", "Bin"), segments.rfm_histograms, rfm),
        _build_section("segments", None, segments.segment_scatter, rfm, catalog),
        _build_section("concentration", (), concentration.pareto_share, rfm),
        _build_section("concentration", None, concentration.concentration_curve, rfm),
        _build_section("countries", ("Place",), geography.top_countries, sales),
        _build_section(
            "countries",
            ("Country", "Segment"),
            geography.country_segment_mix,
            by_country,
        ),
        Section(
            "products",
            "product_affinity",
            ("Segment", "StockCode", "Description"),
            lambda: affinity,
        ),
        _build_section(
            "products",
            ("Description", "Segment"),
            products.product_segment_matrix,
            affinity,
        ),
        _build_section(
            "cohorts", ("CohortMonth",), cohorts.retention_triangle, retention
        ),
    ]
    sections_with_order = [
        replace(section, build=partial(_with_sort_order, section.build, catalog))
        for section in sections
    ]
    return _publish(warehouse.spark, sections_with_order, output_dir, file_format)


def publish_dashboard(
    warehouse: Warehouse,
    output_dir: str,
    slicers: Slicers = Slicers(),
    file_format: str = "parquet",
) -> DataFrame:
    """Compute the dashboard from the stored model, write its tables under `output_dir` and return the digest."""
    all_customers, catalog, dim_product = map(
        warehouse.read, ("dim_customer", "dim_segment", "dim_product")
    )
    all_facts = read_facts(warehouse)
    facts = slicers.facts(read_facts(warehouse, slicers.month), all_customers)
    customers = slicers.customers(all_customers)
    scored_customers = customers.filter(F.col("RFM_Score").isNotNull())
    selected_segments = (
        catalog.filter(F.col("Segment") == slicers.segment)
        if slicers.segment
        else catalog
    )
    by_segment = ("Segment",)
    sections = [
        _build_section("overview", (), dashboard.kpi_summary, facts),
        _build_section(
            "overview",
            ("Month",),
            dashboard.kpi_cards,
            all_facts,
            all_customers,
            slicers,
        ),
        _build_section("overview", ("Hour",), dashboard.hourly_orders, facts),
        _build_section(
            "overview",
            ("Segment", "Country"),
            dashboard.net_revenue_by_country,
            facts,
            customers,
        ),
        _build_section("overview", ("DateKey",), dashboard.daily_revenue_orders, facts),
        _build_section(
            "segments", by_segment, segments.segment_profiles, scored_customers
        ),
        _build_section(
            "segments",
            by_segment,
            segments.segment_shares,
            scored_customers,
            selected_segments,
        ),
        _build_section(
            "segments", None, segments.segment_scatter, scored_customers, catalog
        ),
        _build_section(
            "campaigns",
            by_segment,
            dashboard.campaign_brief,
            facts,
            customers,
            selected_segments,
        ),
        _build_section(
            "campaigns",
            ("Segment", "Place"),
            dashboard.segment_top_products,
            facts,
            customers,
            dim_product,
        ),
    ]
    return _publish(warehouse.spark, sections, output_dir, file_format)


def read_facts(warehouse: Warehouse, month: str | None = None) -> DataFrame:
    """Return the union of both fact tables, reading only the partitions for `month` if one is given."""
    return model.union_facts(
        *(warehouse.read(name, month) for name in model.FACT_NAMES.values())
    )


def compute_control_metrics(warehouse: Warehouse) -> DataFrame:
    """Return row counts, control totals, checks and KPIs as Section, Name and Value, for comparing warehouse states."""
    table_stats, checks, kpis = run_concurrently(
        warehouse.spark,
        lambda: checkpoint(summarise_tables(warehouse)),
        lambda: validate(warehouse).report,
        lambda: checkpoint(dashboard.kpi_summary(read_facts(warehouse))),
    )
    metrics_by_section = {
        "rows": table_stats.select("TableName", "RowCount"),
        "total": table_stats.select("TableName", "ControlTotal"),
        "check": checks.select("CheckName", "Violations"),
        "kpi": kpis.unpivot([], kpis.columns, "Name", "Value"),
    }
    labelled_metrics = (
        df.toDF("Name", "Value").select(
            F.lit(section).alias("Section"), "Name", F.col("Value").cast("double")
        )
        for section, df in metrics_by_section.items()
    )
    return checkpoint(reduce(DataFrame.union, labelled_metrics))


def _with_sort_order(build: Callable[[], DataFrame], catalog: DataFrame) -> DataFrame:
    df = build()
    needs_sort_order = "Segment" in df.columns and "SortOrder" not in df.columns
    return segments.with_catalog(df, catalog, "SortOrder") if needs_sort_order else df


def _build_section(
    topic: str,
    key: tuple[str, ...] | None,
    operator: Callable[..., DataFrame],
    *inputs: object,
) -> Section:
    return Section(topic, operator.__name__, key, partial(operator, *inputs))


def _publish(
    spark: SparkSession, sections: Sequence[Section], output_dir: str, file_format: str
) -> DataFrame:
    def write_section(section: Section) -> DataFrame:
        path = folders.join(output_dir, section.name)
        return _to_digest_rows(
            section, formats.overwrite_and_reload(section.build(), path, file_format)
        ).withColumn("Path", F.lit(path))

    digest = reduce(DataFrame.union, map_concurrently(spark, write_section, sections))
    logger.info("wrote %d sections to %s", len(sections), output_dir)
    return formats.overwrite_and_reload(
        digest.hint("rebalance"), folders.join(output_dir, DIGEST), file_format
    )


def _to_digest_rows(section: Section, df: DataFrame) -> DataFrame:
    """Unpivot a section into digest rows: Topic, Section, Item, Figure, and either a numeric Value or a Text."""
    if section.key is None:
        df = df.agg(F.count("*").alias("Rows"))
    key_columns = section.key or ()
    stack_args = ", ".join(
        (
            f"'{field.name}', double(`{field.name}`), string(NULL)"
            if isinstance(field.dataType, NumericType)
            else f"'{field.name}', double(NULL), string(`{field.name}`)"
        )
        for field in df.schema
        if field.name not in key_columns
    )
    return df.select(
        F.lit(section.topic).alias("Topic"),
        F.lit(section.name).alias("Section"),
        F.concat_ws(" / ", *key_columns).alias("Item"),
        F.expr(
            f"stack({len(df.columns) - len(key_columns)}, {stack_args}) AS (Figure, Value, Text)"
        ),
    )
