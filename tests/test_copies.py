"""Tests that deduplication keeps partition sizes bounded as the input grows."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from tests.comparison import assert_rows_equal
from tillroll.operators import cleaning
from tillroll.queries.catalog import QUERIES
from tillroll.scale import copies

DEDUPLICATING_QUERIES = [
    "fact_sales",
    "net_revenue_by_country",
    "outlier_lines",
    "price_anomalies",
    "segment_top_products",
    "unit_price_distribution",
    "kpi_slices",
    "duplicate_audit",
    "raw_profile_report",
    "box_stats",
    "approx_order_quantiles",
    "daily_revenue_orders",
    "kpi_summary",
    "monthly_sales",
    "units_per_order",
]


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch) -> None:
    monkeypatch.setattr(copies, "ROWS_PER_TASK", 500, raising=False)


@pytest.fixture
def first_plan(capsys, monkeypatch):
    """Return a helper that stops a job at its first checkpoint, write or result and captures the physical plan."""

    def explain_and_abort(df: DataFrame) -> None:
        df.explain()
        raise InterruptedError

    def capture_plan(job) -> str:
        with pytest.raises(InterruptedError):
            explain_and_abort(job())
        return capsys.readouterr().out

    monkeypatch.setattr(DataFrame, "checkpoint", explain_and_abort)
    monkeypatch.setattr(DataFrame, "write", property(explain_and_abort))
    return capture_plan


def max_partition_rows(df: DataFrame) -> int:
    return max(
        row[1]
        for row in df.withColumn("Task", F.spark_partition_id())
        .groupBy("Task")
        .count()
        .collect()
    )


@pytest.mark.parametrize("rows", [4_000, 16_000])
def test_partition_size_stays_bounded_as_input_grows(spark, rows):
    df = spark.range(rows).selectExpr("string(id div 5) AS InvoiceNo", "id AS Line")
    assert max_partition_rows(cleaning.drop_exact_duplicates(df)) < 1_000


def test_large_invoices_null_keys_and_heavy_duplication_do_not_skew_partitions(
    spark, configure
):
    configure("spark.sql.shuffle.partitions", "2")
    df = spark.range(8_000, numPartitions=8).selectExpr(
        "array('huge', NULL, 'copied', string(id div 40))[id % 4] AS InvoiceNo",
        "IF(id % 4 = 2, NULL, id div 5) AS Line",
    )
    assert_rows_equal(
        cleaning.count_duplicates(df).collect(),
        df.groupBy(df.columns).count().collect(),
    )
    assert_rows_equal(
        cleaning.drop_exact_duplicates(df).collect(), df.distinct().collect()
    )
    by_invoice = [
        lines.groupBy("InvoiceNo").count()
        for lines in (cleaning.drop_exact_duplicates(df), df.distinct())
    ]
    assert_rows_equal(*(counts.collect() for counts in by_invoice))
    assert (
        max_partition_rows(copies.merge_duplicates(df, "InvoiceNo", lambda rows: rows))
        < 1_000
    )


@pytest.mark.parametrize("name", DEDUPLICATING_QUERIES)
def test_log_is_repartitioned_by_invoice_before_aggregation(
    spark, data_root, first_plan, name
):
    plan = first_plan(lambda: QUERIES[name](spark, str(data_root / "sf0.001")))
    scan_stage = plan.partition("FileScan")[0].rpartition("Exchange")[2]
    assert (
        re.match(r" hashpartitioning\(InvoiceNo#\d+, \d+\)", scan_stage)
        and "Aggregate" not in scan_stage
    )
