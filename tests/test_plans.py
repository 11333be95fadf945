"""Tests for the physical plan properties that performance at scale depends on."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from tests import samples
from tests.test_scale import max_partition_share
from tillroll.operators import cleaning
from tillroll.plans import incremental, reports
from tillroll.queries.catalog import QUERIES
from tillroll.queries.dataset import Dataset
from tillroll.scale.copies import ColumnSample
from tillroll.sources.inputs import Lookups
from tillroll.sources.journal import Journal
from tillroll.sources.warehouse import TABLES


@pytest.fixture
def plan_of(spark, data_root, capsys, monkeypatch):
    """Return a function that captures the plans of a query's checkpoints, followed by its final plan."""
    original_checkpoint = DataFrame.checkpoint

    def explain_and_checkpoint(df: DataFrame) -> DataFrame:
        df.explain("formatted")
        return original_checkpoint(df)

    def get_plan(name: str) -> str:
        QUERIES[name](spark, str(data_root / "sf0.001")).explain("formatted")
        return capsys.readouterr().out

    monkeypatch.setattr(DataFrame, "checkpoint", explain_and_checkpoint)
    return get_plan


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("stock_code_collisions", {"StockCode"}),
        ("orders_by_hour", {"InvoiceNo", "Quantity", "InvoiceDate", "UnitPrice"}),
        (
            "segment_migration",
            {"InvoiceNo", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID"},
        ),
    ],
)
def test_duplicate_insensitive_queries_scan_once_with_column_pruning(
    plan_of, name, columns
):
    (read_schema,) = re.findall(r"ReadSchema: (.*)", plan_of(name))
    assert set(re.findall(r"(\w+):", read_schema)) == columns


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("adjustment_invoices", "StringStartsWith(InvoiceNo,A)"),
        ("fact_returns", "LessThan(Quantity,0)"),
        ("segment_summary", "IsNotNull(CustomerID)"),
    ],
)
def test_filters_are_pushed_down_through_deduplication(plan_of, name, pushed):
    (filters,) = re.findall(r"PushedFilters: (.*)", plan_of(name))
    assert pushed in filters


@pytest.mark.parametrize(
    "name", ["segment_box_stats", "kpi_slices", "segment_projection"]
)
def test_no_cross_joins_or_row_at_a_time_python_udfs(plan_of, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", plan_of(name)
    )


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert "row_number(), 10, Partial" in plan_of("segment_top_products")


def test_export_records_are_parsed_once(plan_of):
    assert plan_of("ingest_file_audit").count("regexp_extract_all") == 1


def test_clean_table_requires_one_shuffle(spark, data_root, capsys):
    cleaning.clean_and_sort_by_date(
        Dataset(spark, str(data_root / "sf0.01")).log
    ).explain()
    assert re.findall("Exchange|FileScan", capsys.readouterr().out) == [
        "Exchange",
        "FileScan",
    ]
    assert not TABLES["clean_retail"].order


def test_duplicates_and_hot_keys_do_not_skew_range_partitions(spark, configure):
    configure("spark.sql.shuffle.partitions", "16")
    df = spark.range(450_000).selectExpr(
        "array(7, 9000, id)[id % 3] AS Moment", "IF(id % 3 = 0, 0, id) AS Line"
    )
    partitioned_df = ColumnSample(df, "Moment").in_ranges()
    assert (
        max_partition_share(partitioned_df) < 0.13 and partitioned_df.count() == 300_001
    )
    ranges = sorted(
        partitioned_df.groupBy(F.spark_partition_id())
        .agg(F.min("Moment"), F.max("Moment"))
        .collect()
    )
    boundaries = [bound for _, *bounds in ranges for bound in bounds]
    assert boundaries == sorted(boundaries)


def test_range_partition_size_is_bounded_with_few_shuffle_partitions(
    spark, configure, monkeypatch
):
    configure("spark.sql.shuffle.partitions", "2")
    monkeypatch.setattr("tillroll.scale.copies.ROWS_PER_TASK", 25_000)
    assert (
        max_partition_share(ColumnSample(spark.range(250_000), "id").in_ranges()) < 0.15
    )


def test_dashboard_month_filter_prunes_partitions(shop, capsys):
    april_df = reports.read_facts(shop, "2011-04")
    april_df.explain("formatted")
    assert (
        len(
            re.findall(
                r"PartitionFilters: .*MonthYearKey#\d+ = 201104",
                capsys.readouterr().out,
            )
        )
        == 2
    )
    assert april_df.count() == 4


def test_load_avoids_history_shuffle_and_prunes_unaffected_months(
    spark, tmp_path, configure, capsys, many_buckets
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    journal = Journal(spark, tmp_path / "it's a journal")
    loader = incremental.Loader(
        journal, samples.log(spark, samples.SHOP_LINES[1:]), Lookups(spark), []
    )
    loader.load(samples.feed(spark, samples.make_delivery(1, samples.SHOP_LINES[:1])))
    configure("spark.sql.shuffle.partitions", "7")
    jan_rows = (
        journal.read(incremental.SEEN_LINES).filter("month(InvoiceDate) = 1").collect()
    )

    matched_df = journal.matching(
        incremental.SEEN_LINES,
        samples.table(spark, jan_rows, incremental.SEEN_LINES.schema),
    )
    matched_df.explain()
    plan_above_history_scan, _, _ = capsys.readouterr().out.partition("FileScan")
    assert (
        "ShuffledHashJoin" in plan_above_history_scan
        and "Exchange" not in plan_above_history_scan
    )
    assert {path.split("/")[-2] for path in matched_df.inputFiles()} == {
        f"part={2011 * 12}"
    }
    assert matched_df.count() == 3 and not [
        table for table in spark.catalog.listTables() if not table.isTemporary
    ]
