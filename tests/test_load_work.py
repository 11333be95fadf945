"""Tests that loads reuse stored results and never hold an entire delivery input split in memory."""

import re
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from tests import samples
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.samples import make_delivery, line
from tests.test_incremental import make_loader
from tests.test_refresh import assert_tables_equal, refresh
from tillroll.operators import cleaning, cohorts, deliveries, model, rfm
from tillroll.plans import incremental, update
from tillroll.queries import deliveries_sql
from tillroll.queries.deliveries import dim_customer_upsert, stream_customer_metrics
from tillroll.schemas import LINE_COLUMNS
from tillroll.sources.warehouse import Warehouse

# Synthetic invoices that span countries, months and customers, including nulls, duplicates and returns.
EDGE_CASE_INVOICES = [
    *(line(1, code=code, country="Spain") for code in "ABC"),
    line(1, at="2011-03-01 09:00", country=None),
    line(1, customer=2, name=None, country=None),
    line(1, customer=None),
    *[line(2, price="0.001")] * 2,
    line("C3", quantity=-2),
    line("C4", quantity=-1, customer=3),
    line(5, price=None),
    line(6, quantity=None, customer=4),
]


@pytest.fixture
def scans_of(monkeypatch, configure) -> Callable[[str], int]:
    """Return a function that counts scans of paths ending in a pattern, across written and checkpointed plans."""
    configure("spark.sql.maxMetadataStringLength", "2000")
    locations = []

    def spy_on(cls: type, method_name: str) -> None:
        original_method = getattr(cls, method_name)

        def record_scans(self, *args, **kwargs):
            df = self if cls is DataFrame else self._df
            plan = df._jdf.queryExecution().sparkPlan().toString()
            locations.extend(re.findall(r"Location: [^\[]*\[([^\]]*)", plan))
            return original_method(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, record_scans)

    spy_on(DataFrame, "checkpoint")
    for method_name in ("save", "saveAsTable", "parquet"):
        spy_on(DataFrameWriter, method_name)
    return lambda pattern: sum(
        bool(re.search(f"{pattern}$", location)) for location in locations
    )


def test_initial_load_aggregates_stored_clean_table(spark, tmp_path, monkeypatch):
    job = refresh(Warehouse(spark, tmp_path), samples.SHOP_LINES)
    input_files = []
    job.run(["clean"])

    def record_files_and_abort(_load, batch) -> None:
        input_files.extend(batch.clean.inputFiles())
        raise InterruptedError

    monkeypatch.setattr(update, "UPDATES", [record_files_and_abort])
    with pytest.raises(InterruptedError):
        update.load_deliveries(job, samples.feed(spark, make_delivery(1, [line()])))
    assert sorted(input_files) == sorted(
        job.warehouse.read("clean_retail").inputFiles()
    )


def test_table_updates_share_scans_within_a_load(spark, shop, tmp_path, scans_of):
    job = refresh(Warehouse(spark, tmp_path), samples.SHOP_LINES[1:9])
    job.run(["clean", "rfm", "model"])
    refresh_scans = scans_of("clean_retail")
    update.load_deliveries(
        job,
        samples.feed(
            spark, make_delivery(1, [samples.SHOP_LINES[0], *samples.SHOP_LINES[7:]])
        ),
    )
    # One scan each for invoices and descriptions, two for the country exports and two for the product export.
    assert scans_of("clean_retail") - refresh_scans == 6
    assert (scans_of("seen_lines/load=0"), scans_of("seen_lines/load=1")) == (0, 1)
    assert scans_of("country_tally/load=0") == 0
    assert_tables_equal(job.warehouse, shop)


def test_customer_upsert_scans_history_once(spark, tmp_path, scans_of):
    data_dir = samples.write_data_folder(
        tmp_path, EDGE_CASE_INVOICES[::2], make_delivery(1, EDGE_CASE_INVOICES)
    )
    merged_df = dim_customer_upsert(spark, data_dir)
    assert scans_of("seen_lines/load=0") == 1
    assert_matches_sql(merged_df, deliveries_sql.DIM_CUSTOMER_UPSERT_SQL, data_dir)


@pytest.mark.parametrize(
    "delivered",
    [EDGE_CASE_INVOICES, [line(1, code="Z")], [line(9, customer=None)]],
    ids=["odd invoices", "no new order", "only guests"],
)
def test_customer_stream_scans_history_once(spark, tmp_path, scans_of, delivered):
    data_dir = samples.write_data_folder(
        tmp_path, EDGE_CASE_INVOICES[::3], make_delivery(1, delivered)
    )
    metrics_df = stream_customer_metrics(spark, data_dir)
    assert scans_of("seen_lines/load=0") == 1
    assert_matches_sql(metrics_df, deliveries_sql.STREAM_CUSTOMER_METRICS_SQL, data_dir)


@pytest.mark.parametrize(
    "logged", [EDGE_CASE_INVOICES[::2], []], ids=["split invoices", "empty log"]
)
def test_invoice_preaggregation_matches_line_level_results(spark, tmp_path, logged):
    per_invoice_update = incremental.per_invoice(
        incremental.merge_customers, incremental.restate_cohorts
    )
    loader = make_loader(spark, tmp_path, logged, [per_invoice_update])
    loader.load(samples.feed(spark, make_delivery(1, EDGE_CASE_INVOICES)))

    clean_df = cleaning.clean_transactions(samples.log(spark, EDGE_CASE_INVOICES))
    sales_df = cleaning.sales(clean_df)
    country_codes = loader.lookups.country_codes
    expected_tables = [
        (incremental.COUNTRY_COUNTS, model.country_tally(clean_df)),
        (incremental.PURCHASE_TOTALS, rfm.purchase_totals(sales_df)),
        (
            incremental.DIM_CUSTOMER,
            model.dim_customer(
                clean_df, rfm.customer_segments(sales_df), country_codes
            ),
        ),
        (
            incremental.COHORT_CELLS,
            cohorts.cohort_cells(cohorts.active_months(sales_df)),
        ),
    ]
    for table, expected_df in expected_tables:
        actual_df = loader.journal.read(table)
        assert_rows_equal(
            (table.add_up(actual_df) if table.add_up else actual_df).collect(),
            expected_df.collect(),
        )


@pytest.mark.parametrize(
    "logged", [[line(at="0800-01-01"), line(), line(at="2011-02-01", price=None)], []]
)
def test_high_watermark_includes_rejected_lines(spark, tmp_path, logged):
    loader = make_loader(spark, tmp_path, logged, [incremental.report_deliveries])
    loader.start()
    max_invoice_date = max((row.InvoiceDate for row in logged), default=None)
    assert loader.journal.read(incremental.LOG_HIGH_WATERMARK).collect() == [
        (max_invoice_date,)
    ]


def test_deliveries_are_repartitioned_before_deduplication(spark, monkeypatch, capsys):
    monkeypatch.setattr("tillroll.scale.copies.ROWS_PER_TASK", 200)
    lines = [
        *map(line, range(200)),
        *(line("huge", quantity=n, customer=None) for n in range(200)),
        *[line()] * 200,
    ]
    feed = samples.feed(spark, make_delivery(2, lines), make_delivery(1, lines[::2]))
    arrivals_df = deliveries.first_arrivals(feed)
    arrivals_df.explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out
    assert_rows_equal(
        arrivals_df.collect(),
        feed.groupBy(*LINE_COLUMNS).agg(F.min("DeliveryID")).collect(),
    )
