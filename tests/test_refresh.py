"""Tests for full, staged, repeated and resumed refresh runs."""

import csv
import os
import shutil
from pathlib import Path

import pytest

from tests import samples
from tests.comparison import assert_rows_equal
from tillroll.errors import MissingTableError, StaleTableError
from tillroll.operators import model
from tillroll.plans.refresh import Refresh, report_line_counts
from tillroll.sources.inputs import Lookups
from tillroll.sources.warehouse import MODEL_TABLES, TABLES, Warehouse


def refresh(warehouse: Warehouse, lines=None, **options) -> Refresh:
    spark = warehouse.spark
    return Refresh(
        warehouse,
        Lookups(spark),
        None if lines is None else samples.log(spark, lines),
        **options
    )


def assert_tables_equal(actual: Warehouse, expected: Warehouse) -> None:
    for name in TABLES:
        actual_df = actual.read(name)
        expected_df = expected.read(name)
        assert actual_df.dtypes == expected_df.dtypes
        assert_rows_equal(actual_df.collect(), expected_df.collect())


def get_file_mtimes(warehouse: Warehouse, table_name: str) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(warehouse.path(table_name)).rglob("*")
    }


def read_csv_rows(warehouse: Warehouse, table_name: str) -> list[dict]:
    part_files = sorted(Path(warehouse.path(table_name)).glob("part-*.csv"))
    return [
        row
        for part_file in part_files
        for row in csv.DictReader(part_file.read_text().splitlines())
    ]


def test_rerun_overwrites_output_and_csv_format_produces_same_tables(
    spark, shop, tmp_path, many_buckets
):
    warehouse = Warehouse(spark, tmp_path, "csv")
    refresh(warehouse, samples.generate_edge_case_lines(100, seed=3)).run()
    refresh(warehouse, samples.SHOP_LINES).run()
    assert_tables_equal(warehouse, shop)

    assert sorted(path.name for path in (tmp_path / "model").iterdir()) == sorted(
        MODEL_TABLES
    )
    timestamps = [
        row["InvoiceDate"] for row in read_csv_rows(warehouse, "clean_retail")
    ]
    assert timestamps == sorted(timestamps) and len(timestamps) == 15
    assert [row["RFM_Score"] for row in read_csv_rows(warehouse, "customer_rfm")] == [
        "15",
        "15",
        "11",
        "7",
        "6",
        "6",
        "3",
    ]
    countries = [row["Country"] for row in read_csv_rows(warehouse, "country_revenue")]
    assert countries == [samples.HOME_COUNTRY, "Atlantis", "France", "Germany"]


def test_failed_run_resumes_without_raw_log(spark, shop, tmp_path, monkeypatch):
    warehouse = Warehouse(spark, tmp_path)
    original = model.fact_sales
    with monkeypatch.context() as patch:
        # Inject a failure into one task to leave the table partially written.
        patch.setattr(
            model,
            "fact_sales",
            lambda df: original(df).filter("assert_true(CustomerID != 7) IS NULL"),
        )
        with pytest.raises(Exception, match="is not true"):
            refresh(warehouse, samples.SHOP_LINES).run()
    assert Path(warehouse.path("fact_sales")).exists()
    completed_mtimes = {
        name: get_file_mtimes(warehouse, name) for name in TABLES if warehouse.has(name)
    }
    assert "customer_rfm" in completed_mtimes and "fact_sales" not in completed_mtimes

    actions = refresh(warehouse).run(resume=True)
    assert actions == {
        name: "kept" if name in completed_mtimes else "built" for name in TABLES
    }
    assert {
        name: get_file_mtimes(warehouse, name) for name in completed_mtimes
    } == completed_mtimes
    assert_tables_equal(warehouse, shop)


def test_resume_rebuilds_stale_tables(spark, shop, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    refresh(warehouse, samples.SHOP_LINES[:5]).run()
    refresh(warehouse, samples.SHOP_LINES).run(["clean", "rfm"])
    actions = refresh(warehouse).run(resume=True)
    assert [name for name, action in actions.items() if action == "kept"] == [
        "clean_retail",
        "customer_rfm",
    ]
    assert_tables_equal(warehouse, shop)


def test_refresh_ignores_mtime_changes_and_rejects_stale_input(spark, shop, tmp_path):
    warehouse = Warehouse(spark, shutil.copytree(shop.root, tmp_path / "copy"))
    os.utime(Path(warehouse.path("clean_retail"), "_SUCCESS"))
    assert set(refresh(warehouse).run(resume=True).values()) == {"kept"}

    refresh(warehouse, samples.SHOP_LINES[:5]).run(["clean"])
    with pytest.raises(
        StaleTableError,
        match="stage model needs table customer_rfm, which is out of date",
    ):
        refresh(warehouse).run(["model"])
    assert warehouse.read("fact_sales").count() == 13


def test_stage_reports_missing_input_and_runs_once_inputs_exist(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    with pytest.raises(MissingTableError, match="no raw invoice log"):
        refresh(warehouse).run(resume=True)
    refresh(warehouse, samples.SHOP_LINES).run(["clean"])
    with pytest.raises(
        MissingTableError, match="stage geography needs table customer_rfm"
    ):
        refresh(warehouse).run(["geography"])
    assert not warehouse.has("country_revenue")

    refresh(warehouse, products_per_segment=1).run(["products", "rfm"])
    assert (
        warehouse.read("product_affinity").filter("Segment = 'Champions'").count() == 1
    )


def test_unknown_stage_is_rejected(shop):
    with pytest.raises(ValueError, match="scoring"):
        refresh(shop).run(["scoring"])


def test_line_counts(spark, shop):
    raw_df = samples.log(spark, samples.SHOP_LINES * 2)
    assert report_line_counts(raw_df, shop) == {
        "raw": 30,
        "clean": 15,
        "sales": 13,
        "returns": 2,
    }
