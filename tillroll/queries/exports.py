"""Jobs that write and validate the exported tables. Returned rows are read back from storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import cohorts, dashboard, model
from tillroll.plans.ingest import ingest
from tillroll.plans.lists import quarantine_rejects
from tillroll.plans.refresh import (
    BUILD_SPECS,
    STAGES,
    Refresh,
    summarise_tables,
    report_line_counts,
)
from tillroll.plans.validate import validate
from tillroll.queries.dataset import Dataset, cast_decimals_to_double
from tillroll.schemas import STRING, schema
from tillroll.sources import invoice_files
from tillroll.sources.literals import create_literal_table
from tillroll.sources.scratch import new_scratch_path


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and validate all fourteen tables, and return their sizes and control totals."""
    warehouse = Dataset(spark, data_dir).refreshed(*STAGES)
    validate(warehouse)
    return summarise_tables(warehouse)


def csv_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh, writing every table as CSV for spreadsheet and dashboard tools."""
    warehouse = Dataset(spark, data_dir).refreshed(*STAGES, file_format="csv")
    validate(warehouse)
    return summarise_tables(warehouse)


def resume_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a refresh after RFM scoring, resume it without the raw log, and report which tables were reused or built."""
    data = Dataset(spark, data_dir)
    warehouse = data.refreshed("clean", "rfm")
    actions = Refresh(warehouse, data.lookups).run(resume=True)
    validate(warehouse)
    rows = [(name, BUILD_SPECS[name].stage, action) for name, action in actions.items()]
    actions_df = create_literal_table(
        spark, rows, schema(TableName=STRING, Stage=STRING, Action=STRING)
    )
    return (
        F.broadcast(actions_df)
        .join(summarise_tables(warehouse), "TableName")
        .drop("ColumnCount")
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 28 data quality checks on a newly built warehouse."""
    return validate(
        Dataset(spark, data_dir).refreshed("clean", "rfm", "cohorts", "model")
    ).report


def ingest_invoice_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw invoice files into typed records and quarantine malformed ones."""
    return ingest(
        Dataset(spark, data_dir).file_lines, new_scratch_path(spark, "ingest")
    ).accepted


def ingest_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in each invoice file by parse outcome."""
    return invoice_files.build_file_audit(
        invoice_files.parse_records(Dataset(spark, data_dir).file_lines)
    )


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the table of valid sale and return lines."""
    data = Dataset(spark, data_dir)
    warehouse = data.refreshed("clean")
    report_line_counts(data.log, warehouse)
    return warehouse.read("clean_retail")


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return every raw line dropped during cleaning, with its rejection reason."""
    return quarantine_rejects(
        Dataset(spark, data_dir).log, new_scratch_path(spark, "quarantine")
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchasing customer's RFM metrics, scores and segment (one of eleven)."""
    return cast_decimals_to_double(
        Dataset(spark, data_dir).refreshed("clean", "rfm").read("customer_rfm")
    )


def country_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, order count, customer count and revenue share by country."""
    return cast_decimals_to_double(
        Dataset(spark, data_dir)
        .refreshed("clean", "country_revenue")
        .read("country_revenue")
    )


def segment_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer count and revenue by country and segment."""
    warehouse = Dataset(spark, data_dir).refreshed("clean", "rfm", "segment_by_country")
    return cast_decimals_to_double(warehouse.read("segment_by_country"))


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's top ten products by revenue, excluding postage and fees."""
    return cast_decimals_to_double(
        Dataset(spark, data_dir)
        .refreshed("clean", "rfm", "products")
        .read("product_affinity")
    )


def cohort_retention_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention for each first-purchase cohort, up to the latest cohort month."""
    return (
        Dataset(spark, data_dir)
        .refreshed("clean", "cohorts")
        .read("cohort_retention_long")
    )


def cohort_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot and join the cohort count and retention matrices, whose schemas depend on the data."""
    warehouse = Dataset(spark, data_dir).refreshed(
        "clean", "cohort_counts", "cohort_retention"
    )
    counts = cohorts.unpivot_cohort_matrix(
        warehouse.read("cohort_counts"), "ActiveCustomers"
    )
    return counts.join(
        cohorts.unpivot_cohort_matrix(
            warehouse.read("cohort_retention"), "RetentionPct"
        ),
        cohorts.CELL_KEY,
    )


def dimensional_model_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the two fact and four dimension tables, then aggregate the facts by month, segment and product type."""
    read_table = Dataset(spark, data_dir).refreshed("clean", "rfm", "model").read
    facts = model.union_facts(read_table("fact_sales"), read_table("fact_returns"))
    dimensions = map(
        read_table, ("dim_date", "dim_customer", "dim_product", "dim_segment")
    )
    return cast_decimals_to_double(dashboard.model_totals(facts, *dimensions))


def fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored facts with the clean table by month, including line-level rounding differences."""
    read_table = (
        Dataset(spark, data_dir).refreshed("clean", "fact_sales", "fact_returns").read
    )
    facts = model.union_facts(read_table("fact_sales"), read_table("fact_returns"))
    return cast_decimals_to_double(
        model.reconcile_facts(read_table("clean_retail"), facts)
    )
