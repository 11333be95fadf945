"""Query tests on two small synthetic logs, with expected rows calculated by hand from each query's specification."""

from datetime import datetime

import pytest

from tests.comparison import assert_rows_equal
from tests.samples import make_delivery, line, log, make_sales_df, write_data_folder
from tillroll.operators import cleaning, follow_ups

# Five customers, one per quintile, with ties in recency and frequency. Invoice 1 spans two months,
# invoice 4 has two customers, and customer 5 has a return before their first sale.
TRANSACTION_LINES = [
    *[line(1, "A", "MUG", 2, "2011-01-31 23:30", "10", 1)] * 2,
    line(1, "L", "LAMP", 1, "2011-02-01 00:10", "30", 1),
    line(7, "A", "MUG", 1, "2011-04-08 09:00", "10", 1, "Spain"),
    line(8, "a ", "MUG", 3, "2011-04-08 09:30", "10", 1),
    line(2, "A", "MUG", 1, "2011-01-05 10:00", "10", 2),
    line(3, "C", "MUG", 4, "2011-01-06 10:00", "0.125", 3, None),
    line(4, "POST", "POSTAGE", 1, "2011-02-01 10:00", "5", 4, "Spain"),
    line(4, "L", "LAMP", 2, "2011-02-01 10:00", "30", 5, "Spain"),
    line(9, "E", None, 1, "2011-04-08 09:00", "1.005", None),
    line("C1", "A", "MUG", -1, "2011-04-09 12:00", "10", 1),
    line("C2", "L", "LAMP", -4, "2011-01-20 12:00", "30", 5, "Spain"),
]
BEST = "Champions"
LOST = "Lost"
ASLEEP = "Hibernating"
RISING = "Potential Loyalists"
LOYAL = "Loyal Customers"

ADJUSTMENT_LINE = line("A8", " b ", None, 1, "2011-03-03", "-9", None)
DIRTY_LINES = [
    *[line(1, "10A", "MUG", 2, "2011-01-05", "10", 1)] * 2,
    line(1, "10a", "MUG", 1, "2011-01-05", "10", 2),
    line(2, " 10A", "MUG", 1, "2011-01-05", "0", None),
    line(2, "post", None, 1, "2011-01-04", "5", 3),
    line(3, "POST", "POSTAGE", 1, "2011-03-01", "5", None),
    line(4, " POST", "PADDED", -3, "2011-03-01", "0", None),
    line("c5", "pads", "PADS", -1, "2011-03-01", "1", 1),
    line("C6", "10A", "MUG", -2, "2011-03-02", "10", 1),
    line("C6", "POST", "CARRIAGE", -4, "2011-03-02", "5", 1),
    line("C7", "11B", "LAMP", -1, "2011-03-02", None, 1),
    *[ADJUSTMENT_LINE] * 2,
    line(" A9", "B", "DEBT", None, "2011-03-03", "1", 1),
]
NEW_CUSTOMER_LINE = line(11, "12C", at="2011-06-01", customer=9)
FEED = [
    *make_delivery(
        1, [line(10, "10a", at="2012-03-02"), NEW_CUSTOMER_LINE, NEW_CUSTOMER_LINE]
    ),
    *make_delivery(
        2,
        [
            NEW_CUSTOMER_LINE,
            line(12, "11B", customer=None),
            line("C13", quantity=-1, at="2010-12-31", customer=9),
        ],
    ),
    *make_delivery(2, [line("CX", quantity=None, price="0"), line(14, quantity=0)]),
]


def make_expected_bins(
    num_bins: int, low: float, high: float, bin_counts: dict[int, int]
) -> list[tuple]:
    width = (high - low) / num_bins
    return [
        (n, low + (n - 1) * width, low + n * width, bin_counts.get(n, 0))
        for n in range(1, num_bins + 1)
    ]


# Postage is not a product, so the segment that only paid for postage has no top products.
FAVOURITES = {
    "MUG": {BEST: 60.0, LOST: 10.0, ASLEEP: 0.5},
    "LAMP": {BEST: 30.0, LOYAL: 60.0},
}
DIRTY_EXPECTED_RESULTS = {
    "cleaning_funnel": [
        *[(1, "raw", 14), (2, "dedup", 12), (3, "posqty", 6), (4, "priced", 4)],
        *[(5, "clean", 6), (6, "sales", 4), (7, "returns", 2)],
    ],
    "invoice_customer_consistency": [(9, 1, True)],
    "negative_quantity_audit": [(5, 500 / 12, 3, 2, 50.0)],
    "adjustment_invoices": [ADJUSTMENT_LINE],
    "guest_order_share": [(1, 9, 11.11)],
    "missing_customer_by_month": [("2011-01", 4, 1, 25.0), ("2011-03", 8, 3, 37.5)],
    "service_code_audit": [
        ("POST", 3, "POSTAGE"),
        ("PADS", 1, "PADS"),
        ("B", 1, "DEBT"),
    ],
    "stock_code_collisions": [
        ("10A", 3, 2, 5, 2),
        ("POST", 3, 2, 4, 2),
        ("B", 2, 2, 3, 2),
    ],
    "top_returned_products": [
        (1, "CARRIAGE", 20.0),
        (2, "MUG", 20.0),
        (3, "LAMP", 0.0),
    ],
    "delivery_checks": [(1, 3, 0, 0, 0, 0, 2, True), (2, 5, 1, 1, 1, 1, 5, False)],
    "feed_orphan_check": [
        ("fact_sales", "dim_customer", 3, 1, 1, False),
        ("fact_sales", "dim_date", 3, 1, 1, False),
        ("fact_sales", "dim_product", 3, 2, 2, False),
        ("fact_returns", "dim_customer", 1, 1, 1, False),
        ("fact_returns", "dim_date", 1, 1, 1, False),
        ("fact_returns", "dim_product", 1, 0, 0, True),
    ],
}


def test_return_matches_latest_preceding_sale(spark):
    morning = datetime(2011, 1, 5, 9)
    noon = datetime(2011, 1, 5, 12)
    later = datetime(2011, 3, 1, 11)
    sales = [
        line(9, quantity=5, at=morning),
        line(10, quantity=2, at=morning),
        line(10, "10a", quantity=1, at=noon),
    ]
    cases = [
        (
            line("C1", quantity=-1, at="2011-01-05 08:00"),
            (None, None, None, None, "unmatched"),
        ),
        (line("C2", quantity=-2, at=morning), ("10", morning, 2, 0, "full")),
        (line("C3", quantity=-2, at=later), ("10", noon, 3, 54, "partial")),
        (line("C3", "10a", quantity=-2, at=later), ("10", noon, 3, 54, "partial")),
        (line("C4", quantity=-4, at="2011-03-02 12:00"), ("10", noon, 3, 56, "excess")),
        (
            line("C5", quantity=-1, at=later, customer=2),
            (None, None, None, None, "unmatched"),
        ),
        (
            line("C6", quantity=-1, at=later, customer=None),
            (None, None, None, None, "guest"),
        ),
    ]
    lines = [
        *sales,
        line(customer=None),
        line(11, at="2011-06-01"),
        *(row for row, _ in cases),
    ]
    actual = follow_ups.match_returns(
        cleaning.clean_transactions(log(spark, lines))
    ).collect()
    assert_rows_equal(
        [(row[0], *row[5:]) for row in actual],
        [(row.InvoiceNo, *expected) for row, expected in cases],
    )


def test_time_to_second_order_is_zero_days_for_same_timestamp(spark):
    lines = [line(1), line(2), line(3, at="2011-01-07 09:00"), line(4, customer=2)]
    curve_df = follow_ups.time_to_second_order(make_sales_df(spark, lines))
    assert sorted(curve_df.collect()) == [(0, 2, 1, 0, 50), (1, 1, 0, 1, 50)]
