"""Tests that incremental loads produce the same tables as a full rebuild."""

from dataclasses import replace

import pytest

from tests import samples
from tests.comparison import assert_rows_equal
from tests.samples import make_delivery, line
from tillroll.operators import cleaning, cohorts, deliveries, model, rfm
from tillroll.plans import incremental
from tillroll.plans.incremental import Loader
from tillroll.sources.inputs import Lookups
from tillroll.sources.journal import Journal

FACT_UPDATES = (incremental.add_sales, incremental.add_returns)


def make_loader(spark, journal_dir, lines, updates=incremental.ALL_UPDATES) -> Loader:
    return Loader(
        Journal(spark, journal_dir), samples.log(spark, lines), Lookups(spark), updates
    )


def test_out_of_order_loads_match_full_rebuild(
    spark, tmp_path, join_strategy, many_buckets
):
    # The lines are in random order, so invoices are split between the log and the deliveries, and many arrive late.
    lines = [
        *samples.generate_edge_case_lines(500, seed=9),
        line(at="2009-06-30"),
        line(at="2013-01-01"),
    ]
    loader = make_loader(spark, tmp_path, lines[:250])
    loader.load(samples.feed(spark, make_delivery(2, lines[350:] + lines[:20])))
    loader.load(samples.feed(spark, make_delivery(1, lines[240:360])))

    clean_df = cleaning.clean_transactions(samples.log(spark, lines))
    sales_df = cleaning.sales(clean_df)
    lookups = loader.lookups
    expected_tables = [
        (incremental.FACT_SALES, model.fact_sales(clean_df)),
        (incremental.FACT_RETURNS, model.fact_returns(clean_df)),
        (incremental.DIM_DATE, model.dim_date(clean_df)),
        (
            incremental.DIM_CUSTOMER,
            model.dim_customer(
                clean_df, rfm.customer_segments(sales_df), lookups.country_codes
            ),
        ),
        (incremental.DIM_PRODUCT, model.dim_product(clean_df, lookups.service_codes)),
        (
            incremental.COHORT_CELLS,
            cohorts.cohort_cells(cohorts.active_months(sales_df)),
        ),
    ]
    for table, expected_df in expected_tables:
        assert_rows_equal(loader.journal.read(table).collect(), expected_df.collect())


def test_reloading_a_delivery_is_idempotent(spark, tmp_path):
    loader = make_loader(spark, tmp_path, samples.SHOP_LINES, FACT_UPDATES)
    feed = samples.feed(
        spark,
        make_delivery(
            1, [line(9), line(9), samples.SHOP_LINES[0], line(9, price=None)]
        ),
    )
    assert deliveries.load_report(feed, loader.load(feed), loader.log).collect() == [
        (1, 4, 2, 1, 1, 0, 1, 10)
    ]
    files_before = sorted(tmp_path.rglob("*"))
    assert deliveries.load_report(feed, loader.load(feed), loader.log).collect() == [
        (1, 4, 4, 0, 0, 0, 0, 0)
    ]
    assert sorted(tmp_path.rglob("*")) == files_before


def test_interrupted_load_stays_uncommitted_and_retry_applies_it_exactly_once(
    spark, tmp_path
):
    def simulate_failure(_load, _batch):
        raise InterruptedError

    loader = make_loader(spark, tmp_path, samples.SHOP_LINES, FACT_UPDATES)
    loader.start()
    feed = samples.feed(spark, make_delivery(1, [line(9, at="2010-12-24 10:00")]))
    with pytest.raises(InterruptedError):
        replace(loader, updates=[*FACT_UPDATES, simulate_failure]).load(feed)
    assert (tmp_path / "fact_sales" / "load=1" / "_SUCCESS").exists()
    assert loader.journal.read(incremental.FACT_SALES).count() == 13

    loader.load(feed)
    late_sales_df = loader.journal.read(incremental.FACT_SALES).filter(
        "InvoiceNo = '9'"
    )
    assert late_sales_df.select("DateKey").collect() == [(20101224,)]


def test_late_arriving_line_reassigns_customer_cohort(spark, tmp_path):
    loader = make_loader(
        spark,
        tmp_path,
        [line(at="2011-03-01"), line(at="2011-04-01")],
        [incremental.restate_cohorts],
    )
    loader.load(samples.feed(spark, make_delivery(1, [line(at="2011-01-31")])))
    cells = loader.journal.read(incremental.COHORT_CELLS).collect()
    assert sorted(cells) == [("2011-01", 0, 1), ("2011-01", 2, 1), ("2011-01", 3, 1)]


def test_product_description_is_updated_by_new_lines_but_not_duplicates(
    spark, tmp_path
):
    loader = make_loader(
        spark,
        tmp_path,
        [line(1), line(2), line(3, name="TALL MUG")],
        [incremental.merge_products],
    )

    def load_and_get_descriptions(*lines) -> list:
        loader.load(samples.feed(spark, make_delivery(1, lines)))
        return [
            row.Description
            for row in loader.journal.read(incremental.DIM_PRODUCT).collect()
        ]

    assert load_and_get_descriptions(
        line(3, name="TALL MUG"), *[line(4, name="TALL MUG")] * 5
    ) == ["MUG"]
    assert load_and_get_descriptions(line(5, name="TALL MUG")) == ["TALL MUG"]
