"""Tests for cleaning, RFM scoring, cohorts and the dimensional model against hand-calculated values."""

import random
from datetime import date
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import samples
from tests.comparison import assert_rows_equal
from tests.samples import HOME_COUNTRY, line, log, make_sales_df
from tillroll.operators import (
    cleaning,
    cohorts,
    concentration,
    dashboard,
    geography,
    migration,
    model,
    rfm,
)
from tillroll.operators.dashboard import Slicers


@pytest.fixture
def facts(shop):
    return model.union_facts(shop.read("fact_sales"), shop.read("fact_returns"))


def test_cleaning_keeps_each_line_or_rejects_it_with_a_reason(spark):
    line_with_nulls = line(name=None, customer=None, country=None)
    valid = [
        line(),
        line(code="\t10a "),
        line("0001"),
        line("C2", quantity=-1),
        line_with_nulls,
    ]
    invalid = [
        (line(), "duplicate"),
        (line("A5"), "adjustment"),
        (line("A5"), "duplicate"),
        *(
            (line(invoice), "bad_invoice")
            for invoice in (" 1", "1\n", "\N{FULLWIDTH DIGIT ONE}", "", "1-2")
        ),
        *(
            (line(invoice, quantity=-1), "bad_invoice")
            for invoice in ("c1", "C", "CN1")
        ),
        (line(quantity=-3, price="0"), "write_off"),
        (line("C3", quantity=1), "bad_quantity"),
        *(
            (line(quantity=quantity, price=None), "bad_quantity")
            for quantity in (0, None)
        ),
        *((line(price=price), "bad_price") for price in ("0", "-1", None)),
    ]
    raw = log(spark, valid + [row for row, _ in invalid])
    clean = (
        cleaning.clean_transactions(raw)
        .select("InvoiceNo", "StockCode", "TransactionType")
        .collect()
    )
    assert sorted(clean) == [
        ("0001", "10A", "Sale"),
        *[("1", "10A", "Sale")] * 3,
        ("C2", "10A", "Return"),
    ]
    rejected = cleaning.rejected_lines(raw).collect()
    assert len(rejected) == len(invalid) and set(rejected) == {
        (*row, reason) for row, reason in invalid
    }


def test_cleaning_preserves_extra_columns(spark):
    assert (
        cleaning.clean_transactions(log(spark, [line()]).withColumn("Till", F.lit(3)))
        .first()
        .Till
        == 3
    )


def test_shop_rfm_scores(shop):
    # The later guest sale and return do not affect the recency reference date. Customers 2 and 5 tie on spend.
    assert sorted(shop.read("customer_rfm").collect()) == [
        (1, 0, 300, 3, 5, 5, 5, 15, "Champions"),
        (2, 78, 40, 2, 1, 3, 2, 6, "At Risk"),
        (3, 97, 15, 1, 1, 1, 1, 3, "Lost"),
        (4, 36, 80, 2, 3, 4, 4, 11, "Loyal Customers"),
        (5, 49, 40, 1, 2, 1, 3, 6, "Hibernating"),
        (6, 0, 125, 2, 5, 5, 5, 15, "Champions"),
        (7, 22, 10, 1, 4, 2, 1, 7, "Potential Loyalists"),
    ]


@pytest.mark.parametrize("customers", [2, 3, 4, 5, 7, 9, 203])
def test_quintiles_match_pandas_qcut(spark, customers):
    rng = random.Random(customers)
    rows = [
        (n, rng.randrange(4), Decimal(rng.randrange(9)) / 8, rng.choice([1, 1, 2]))
        for n in range(customers)
    ]
    metrics = samples.table(
        spark,
        rows,
        "CustomerID long, Recency long, Monetary decimal(38,3), Frequency long",
    )
    scored = rfm.exact_scores(metrics).orderBy("CustomerID").toPandas()
    for metric, bins in (
        ("Recency", 6 - scored.R_Score),
        ("Frequency", scored.F_Score),
        ("Monetary", scored.M_Score),
    ):
        ranks = scored[metric].astype(float).to_numpy().argsort(kind="stable").argsort()
        assert list(bins - 1) == list(pd.qcut(ranks, 5, labels=False))


@pytest.mark.parametrize("score", [rfm.exact_scores, rfm.approximate_scores])
def test_scoring_handles_one_or_two_customers(spark, score):
    lines = [
        line(1, customer=1),
        line(2, customer=2, at="2011-02-01"),
        line(3, customer=2),
    ]

    def compute_scores(line_count: int) -> list:
        scored = score(rfm.rfm_metrics(make_sales_df(spark, lines[:line_count])))
        return sorted(scored.select("R_Score", "F_Score", "M_Score").collect())

    assert compute_scores(1) == [(5, 1, 1)]
    assert compute_scores(3) == [(1, 1, 1), (5, 5, 5)]


def test_scores_are_independent_of_row_order_partitioning_and_duplicates(
    spark, configure
):
    lines = samples.generate_edge_case_lines(400, seed=4)
    expected = rfm.customer_segments(make_sales_df(spark, lines)).collect()
    configure("spark.sql.shuffle.partitions", "17")
    sales = make_sales_df(spark, lines[::-1] + lines[:50])
    assert_rows_equal(rfm.customer_segments(sales).collect(), expected)
    assert_rows_equal(
        rfm.segment_labels(sales.union(sales)).collect(),
        [(row.CustomerID, row.Segment) for row in expected],
    )


def test_shop_country_revenue(shop):
    assert sorted(shop.read("country_revenue").collect()) == [
        ("Atlantis", 40, 1, 1, 6.06),
        ("France", 40, 2, 1, 6.06),
        ("Germany", 15, 1, 1, 2.27),
        (HOME_COUNTRY, 565, 9, 4, 85.61),
    ]


def test_country_revenue_excludes_null_countries(spark):
    countries = geography.country_revenue(
        make_sales_df(spark, [line(), line(country=None)])
    )
    assert countries.collect() == [("France", 10, 1, 1, 100)]


def test_product_affinity_includes_vouchers_and_excludes_postage(shop):
    affinity = (
        shop.read("product_affinity")
        .where("Segment IN ('Champions', 'Lost')")
        .select("StockCode", "Revenue")
    )
    assert sorted(affinity.collect()) == [
        ("10001A", 200),
        ("10002A", 200),
        ("GIFT_0001", 25),
    ]


def test_shop_cohorts(shop):
    counts = shop.read("cohort_counts")
    assert counts.columns == ["CohortMonth", "Month_0", "Month_1", "Month_3"]
    assert sorted(counts.collect()) == [
        ("2011-01", 3, 2, 1),
        ("2011-02", 1, 1, 0),
        ("2011-03", 3, 1, 0),
    ]
    assert min(shop.read("cohort_retention").collect()) == ("2011-01", 100, 66.7, 33.3)
    cells = [
        ("2011-01", 0),
        ("2011-01", 1),
        ("2011-02", 0),
        ("2011-02", 1),
        ("2011-03", 0),
    ]
    assert (
        sorted(shop.read("cohort_retention_long").select(cohorts.CELL_KEY).collect())
        == cells
    )
    as_of_april = cohorts.cohort_retention_long(counts, as_of="2011-04").select(
        cohorts.CELL_KEY
    )
    assert set(as_of_april.collect()) == {*cells, ("2011-01", 3), ("2011-03", 1)}


def test_month_columns_are_in_numeric_order(spark):
    purchases = [line(at=f"2011-{month:02}-01") for month in (1, 3, 12)]
    counts = cohorts.cohort_counts(make_sales_df(spark, purchases))
    assert cohorts.cohort_retention(counts).columns == [
        "CohortMonth",
        "Month_0_Pct",
        "Month_2_Pct",
        "Month_11_Pct",
    ]


def test_shop_dimensions(shop):
    dim_date = shop.read("dim_date")
    assert dim_date.count() == 365
    sunday = (
        20110904,
        date(2011, 9, 4),
        2011,
        3,
        9,
        "September",
        "Sep-2011",
        201109,
        7,
        "Sunday",
    )
    assert dim_date.where("DateKey = 20110904").collect() == [sunday]

    customers = shop.read("dim_customer").select(
        "CustomerID", "Segment", "CountryCode", "AvgOrderValue", "CohortMonth"
    )
    assert customers.count() == 9
    assert sorted(customers.where("CustomerID IN (-1, 5, 6, 8)").collect()) == [
        (-1, "Unknown", "UNK", None, None),
        (5, "Hibernating", "ATL", 40, "2011-03"),
        (6, "Champions", "UK", 62.5, "2011-03"),
        (8, "Unknown", "IE", None, None),
    ]
    assert sorted(shop.read("dim_product").collect()) == [
        ("10001A", "MUG", "Merchandise"),
        ("10002A", "LAMP", "Merchandise"),
        ("GIFT_0001", "VOUCHER", "Gift Voucher"),
        ("POST", "POSTAGE", "Postage & Fees"),
    ]


def test_shop_revenue_concentration(shop):
    share = concentration.pareto_share(shop.read("customer_rfm")).first()
    assert (share.Customers, share.CustomersWithin, share.CustomersToReach) == (7, 2, 3)


def test_pareto_threshold_is_inclusive_for_both_customer_counts(spark):
    spend = concentration.customer_spend(
        make_sales_df(spark, [line(price="0.8"), line(price="0.2", customer=2)])
    )
    assert concentration.pareto_share(spend).collect() == [(2, 1, 50, 1, 50)]


@pytest.mark.parametrize(
    ("slicers", "figures"),
    [
        (Slicers(), (660, 40, 620, 13, 2)),
        (Slicers(segment="Champions"), (425, 20, 405, 5, 1)),
        (Slicers(segment="Unknown"), (50, 20, 30, 1, 1)),
        (Slicers(month="2011-01", country="France"), (20, 0, 20, 1, 0)),
        (Slicers(segment="Lost", month="2011-04"), (0, 0, 0, 0, 0)),
    ],
)
def test_slicers_filter_sales_and_returns(shop, facts, slicers, figures):
    summary = dashboard.kpi_summary(slicers.facts(facts, shop.read("dim_customer")))
    assert summary.select(*dashboard.KPIS).collect() == [figures]


def test_month_slicer_preserves_month_over_month_change(shop, facts):
    def get_orders_change(slicers: Slicers) -> list:
        cards = dashboard.kpi_cards(facts, shop.read("dim_customer"), slicers)
        return cards.select("Month", "OrdersChangePct").collect()

    assert get_orders_change(Slicers()) == [("2011-04", -25)]
    assert get_orders_change(Slicers(month="2011-02", country=HOME_COUNTRY)) == [
        ("2011-02", 100)
    ]


def test_slicers_reject_invalid_month_format():
    with pytest.raises(ValueError, match="yyyy-MM"):
        Slicers(month="2011-1")


def test_segment_history_matches_point_in_time_scoring(spark):
    sales = make_sales_df(spark, samples.generate_edge_case_lines(400, seed=6))
    history = migration.segment_history(sales).collect()
    for year, month in ((2010, 11), (2011, 2), (2011, 8)):
        sales_to_date = sales.where(
            f"InvoiceDate < TIMESTAMP_NTZ '{year}-{month + 1:02}-01'"
        )
        expected = (
            rfm.customer_segments(sales_to_date)
            .select("CustomerID", "Segment")
            .collect()
        )
        actual = [
            (row.CustomerID, row.Segment)
            for row in history
            if row.Month == year * 12 + month - 1
        ]
        assert_rows_equal(actual, expected)


def test_segment_without_outgoing_transitions_retains_customers(spark):
    transitions = [
        ("2011-01", "Unscored", "Promising", 8),
        ("2011-02", "Promising", "Promising", 4),
        ("2011-02", "Promising", "Lost", 4),
    ]
    observed = samples.table(
        spark,
        transitions,
        "Month string, FromSegment string, ToSegment string, Customers long",
    )
    assert sorted(migration.segment_projection(observed, months=2).collect()) == [
        (0, "Lost", 4),
        (0, "Promising", 4),
        (1, "Lost", 6),
        (1, "Promising", 2),
        (2, "Lost", 7),
        (2, "Promising", 1),
    ]


def test_reconciliation_reports_month_missing_from_facts(shop, facts):
    report = model.reconcile_facts(
        shop.read("clean_retail"), facts.where("DateKey >= 20110201")
    )
    assert report.where("CleanLines != FactRows").collect() == [
        ("2011-01", "Sale", 3, 0, 135, 0, -135)
    ]
