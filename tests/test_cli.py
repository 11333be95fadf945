"""Tests for CLI commands, exit codes and report output."""

import shutil

import pytest

from tests import samples
from tests.test_refresh import assert_tables_equal
from tillroll import schemas
from tillroll.cli import BAD_INPUT, CHECKS_FAILED, OK, main
from tillroll.sources.warehouse import TABLES, Warehouse


@pytest.fixture
def tillroll(spark):
    return lambda command: main(command.split(), spark)


@pytest.fixture
def log(tmp_path) -> str:
    return samples.write_parquet(
        tmp_path / "log.parquet",
        samples.SHOP_LINES + samples.SHOP_LINES[:1],
        schemas.LOG,
    )


@pytest.fixture
def feed(tmp_path) -> str:
    return samples.write_parquet(
        tmp_path / "feed.parquet",
        samples.make_delivery(1, [samples.line(9)]),
        schemas.FEED,
    )


def summarise_output(spark, output_dir) -> dict[tuple, float | str]:
    rows = spark.read.parquet(str(output_dir / "digest")).collect()
    metrics = {
        (row.Section, row.Item, row.Figure): (
            row.Text if row.Value is None else row.Value
        )
        for row in rows
    }
    assert len(metrics) == len(rows) and all(
        row.Path == str(output_dir / row.Section) for row in rows
    )
    assert {section for section, _, _ in metrics} | {"digest"} == {
        path.name for path in output_dir.iterdir()
    }
    return metrics


def test_failed_check_fails_refresh_but_keeps_tables(
    spark, tillroll, log, tmp_path, caplog
):
    assert tillroll(f"refresh --log {log} --output {tmp_path}/out") == CHECKS_FAILED
    assert (
        "27 of 28 checks passed" in caplog.text
        and "16 raw lines gave 15 clean ones" in caplog.text
    )
    assert all(map(Warehouse(spark, tmp_path / "out").has, TABLES))

    mtimes = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}
    assert (
        tillroll(f"validate --warehouse {tmp_path}/out --min-rows 15 --max-rows 15")
        == OK
    )
    assert {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")} == mtimes


def test_stages_run_separately_and_incomplete_warehouse_fails_validation(
    tillroll, log, tmp_path, caplog
):
    assert tillroll(f"validate --warehouse {tmp_path}/out") == BAD_INPUT
    assert tillroll(f"refresh --output {tmp_path}/out --stages rfm") == BAD_INPUT
    assert "stage rfm needs table clean_retail" in caplog.text
    assert (
        tillroll(f"refresh --log {log} --output {tmp_path}/out --stages clean rfm")
        == OK
    )
    assert (
        tillroll(f"validate --warehouse {tmp_path}/out --min-rows 0") == CHECKS_FAILED
    )
    assert tillroll(f"refresh --output {tmp_path}/out --resume --min-rows 0") == OK


def test_missing_log_returns_bad_input(tillroll, tmp_path):
    assert (
        tillroll(f"refresh --log {tmp_path}/nothing --output {tmp_path}/out")
        == BAD_INPUT
    )


def test_profile(spark, tillroll, log, tmp_path):
    assert tillroll(f"profile --log {log} --output {tmp_path}/out") == OK
    metrics = summarise_output(spark, tmp_path / "out")
    assert metrics["duplicate_audit", "", "Duplicates"] == 1
    assert metrics["column_profile", "CustomerID", "NullCount"] == 1
    assert metrics["sales_overview", "", "Revenue"] == 660
    assert metrics["sales_overview", "", "LastDate"] == "2011-04-25"
    assert metrics["returns_summary", "", "ReturnedValue"] == 40
    assert metrics["top_countries", "1", "Country"] == samples.HOME_COUNTRY
    assert metrics["description_conflicts", "", "Rows"] == 1
    assert spark.read.parquet(f"{tmp_path}/out/concentration_curve").orderBy(
        "Place"
    ).first()[:3] == (1, 300, 1)
    assert "Fence" in spark.read.parquet(f"{tmp_path}/out/outlier_lines").columns


def test_dashboard_filters_by_segment(spark, tillroll, shop, tmp_path):
    assert (
        tillroll(
            f"dashboard --warehouse {shop.root} --output {tmp_path} --segment Champions"
        )
        == OK
    )
    metrics = summarise_output(spark, tmp_path)
    assert (
        metrics["kpi_summary", "", "NetRevenue"]
        == metrics["campaign_brief", "Champions", "NetRevenue"]
        == 405
    )
    assert (
        metrics["net_revenue_by_country", f"All / {samples.HOME_COUNTRY}", "NetRevenue"]
        == 405
    )
    assert metrics["kpi_cards", "2011-04", "OrdersChangePct"] == 100
    assert metrics["hourly_orders", "18", "Orders"] == 1
    assert metrics["segment_profiles", "Champions", "AvgOrderValue"] == 85
    assert metrics["segment_top_products", "Champions / 3", "Description"] == "VOUCHER"


def test_invalid_month_format_returns_bad_input(tillroll, shop, tmp_path):
    assert (
        tillroll(
            f"dashboard --warehouse {shop.root} --output {tmp_path} --month 2011-1"
        )
        == BAD_INPUT
    )


def test_audience_is_partitioned_by_segment(spark, tillroll, shop, tmp_path):
    assert tillroll(f"audience --warehouse {shop.root} --output {tmp_path}") == OK
    champions = spark.read.parquet(f"{tmp_path}/campaign_audience/Segment=Champions")
    top_items = champions.select("CustomerID", "Item1", "Item2", "Item3").collect()
    assert sorted(top_items) == [
        (1, "10001A", "10002A", None),
        (6, "10002A", "GIFT_0001", None),
    ]


def test_reconciliation_fails_on_missing_fact_row(spark, tillroll, shop, tmp_path):
    assert tillroll(f"reconcile --warehouse {shop.root} --output {tmp_path}") == OK
    assert spark.read.parquet(f"{tmp_path}/fact_reconciliation").count() == 6
    warehouse_copy = Warehouse(spark, shutil.copytree(shop.root, tmp_path / "copy"))
    warehouse_copy.write("fact_returns", shop.read("fact_returns").limit(1))
    assert tillroll(f"reconcile --warehouse {warehouse_copy.root}") == CHECKS_FAILED


def test_ingest_and_rejects(spark, tillroll, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(
        "A1,B,,1,2011-01-05 10:00:00,9,,\ncut short\n"
    )
    assert tillroll(f"ingest --exports {tmp_path}/in --output {tmp_path}/log") == OK
    assert (
        tillroll(
            f"rejects --log {tmp_path}/log/records/Table=accepted --output {tmp_path}/out"
        )
        == OK
    )
    assert [
        row.Reason
        for row in spark.read.parquet(f"{tmp_path}/out/rejected_lines").collect()
    ] == ["adjustment"]


def test_incremental_load_is_reflected_in_checks_and_dashboard(
    spark, tillroll, shop, tmp_path, capsys
):
    log_path = samples.write_parquet(
        tmp_path / "log.parquet", samples.SHOP_LINES[3:10], schemas.LOG
    )
    rows = [
        row
        for n in range(120)
        for row in samples.make_delivery(n, [samples.SHOP_LINES[n % 15]])
    ]
    feed_path = samples.write_parquet(tmp_path / "feed.parquet", rows, schemas.FEED)
    assert (
        tillroll(f"refresh --log {log_path} --output {tmp_path}/out --min-rows 0") == OK
    )
    assert (
        tillroll(
            f"load --feed {feed_path} --output {tmp_path}/out --min-rows 0 --max-rows 14"
        )
        == CHECKS_FAILED
    )
    stdout = capsys.readouterr().out
    assert "1\t119\t1\t1\t0" in stdout and "row_count\trows\t15" in stdout
    for report in ("load_report", "delivery_checks"):
        assert spark.read.parquet(f"{tmp_path}/out/reports/{report}").count() == 120

    assert_tables_equal(Warehouse(spark, tmp_path / "out"), shop)
    assert (
        tillroll(
            f"validate --warehouse {tmp_path}/out --min-rows 0 --output {tmp_path}/checks"
        )
        == OK
    )
    assert spark.read.parquet(f"{tmp_path}/checks/quality_report").count() == 28
    assert (
        tillroll(
            f"dashboard --warehouse {tmp_path}/out --output {tmp_path}/pages --month 2011-04"
        )
        == OK
    )
    metrics = summarise_output(spark, tmp_path / "pages")
    assert (
        metrics["kpi_summary", "", "NetRevenue"]
        == metrics["kpi_cards", "2011-04", "NetRevenue"]
        == 230
    )
    assert metrics["kpi_cards", "2011-04", "OrdersChangePct"] == -25


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("stream-clean", "clean_retail"),
        ("stream-kpis", "daily_kpis"),
        ("stream-customers --log {}", "purchase_totals/load=1"),
    ],
)
def test_streaming_commands(spark, tillroll, log, feed, tmp_path, command, table):
    assert (
        tillroll(f"{command.format(log)} --feed {feed} --output {tmp_path}/out") == OK
    )
    assert spark.read.parquet(f"{tmp_path}/out/{table}").count() == 1


def test_query(tillroll, tmp_path, capsys):
    data_dir = samples.write_data_folder(tmp_path, samples.SHOP_LINES)
    assert tillroll(f"query top_products --data {data_dir}") == OK
    assert "BLUE MUG" in capsys.readouterr().out
    assert (
        tillroll(
            f"query price_anomalies --data {data_dir} --output {tmp_path} --format csv"
        )
        == OK
    )
    assert (tmp_path / "invoice_lines.parquet").exists()
    (part_file,) = (tmp_path / "price_anomalies").glob("*.csv")
    assert part_file.read_text() == "LineCount,NegativePrices,ZeroPrices\n13,0,0\n"
