"""Tests for exact rounding, time-zone-independent dates and invoice line rules."""

from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.samples import line, log, table
from tillroll.functions import dates, exact, lines
from tillroll.functions.segments import SEGMENTS, segment_label

AMOUNTS = st.decimals(min_value=-(10**15), max_value=10**15, places=3)
DIVISORS = st.one_of(
    st.sampled_from([2, 8, 16, 200, 400]).map(Decimal),
    st.decimals("0.001", 10**15, places=3),
)


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.tuples(AMOUNTS, DIVISORS), min_size=20, max_size=200))
@example(
    [
        (Decimal("1.015"), Decimal(1)),
        (Decimal("1.025"), Decimal(1)),
        (Decimal("-1.015"), Decimal(1)),
    ]
)
@example(
    [
        (Decimal(125_000_000_001), Decimal(10**12)),
        (Decimal(134_999_999_999), Decimal(10**12)),
    ]
)
def test_rounded_ratio_matches_rational_arithmetic(spark, pairs):
    df = table(spark, pairs, "part decimal(38,3), whole decimal(38,3)")
    actual = [
        Fraction(row[0])
        for row in df.select(exact.rounded_ratio("part", "whole", 2)).collect()
    ]
    assert actual == [
        round(Fraction(numerator) / Fraction(denominator), 2)
        for numerator, denominator in pairs
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_percent_is_null_for_zero_denominator(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    percent_df = table(spark, [(1, 0), (1, 16)], "part long, whole long").select(
        exact.percent("part", "whole"), exact.rounded_percent("part", "whole", 1)
    )
    assert percent_df.collect() == [(None, None), (6.25, 6.2)]


def test_booked_value_rounds_half_even_to_cents(spark):
    rows = [
        line(price="0.001"),
        line(price="1.005"),
        line(price="1.015"),
        line(quantity=-3, price="0.125"),
    ]
    actual = [
        str(row[0]) for row in log(spark, rows).select(lines.booked_value()).collect()
    ]
    assert actual == ["0.00", "1.00", "1.02", "0.38"]


def test_normalise_code_strips_only_leading_and_trailing_unicode_whitespace(spark):
    texts = [f"{space}a{space}b{space}" for space in lines.WHITE_SPACE] + [
        "\N{ZERO WIDTH SPACE}a",
        "",
        " ",
        "a\n",
    ]
    actual = (
        table(spark, [(text,) for text in texts], "text string")
        .select(lines.normalise_code("text"))
        .collect()
    )
    assert [row[0] for row in actual] == [text.strip().upper() for text in texts]


@pytest.mark.parametrize("zone", ["UTC", "Europe/London", "Pacific/Apia"])
def test_date_functions_ignore_session_time_zone(spark, configure, zone):
    configure("spark.sql.session.timeZone", zone)
    # The first timestamp falls in London's DST gap, and Samoa skipped 2011-12-30 entirely.
    intervals = [
        (datetime(2011, 3, 27, 1, 30), datetime(2011, 3, 28, 1, 45)),
        (datetime(2011, 9, 4, 18), datetime(2011, 9, 5, 12)),
        (datetime(2011, 12, 30, 0, 0, 0, 500_000), datetime(2011, 12, 31)),
    ]
    result_df = table(
        spark, intervals, "since timestamp_ntz, until timestamp_ntz"
    ).select(
        dates.full_days_between("since", "until"),
        dates.date_from_key(dates.date_key("since")),
        dates.month_label(dates.month_index("since")),
        dates.day_name(dates.day_of_week("since")),
        dates.epoch_seconds("since"),
    )
    assert result_df.collect() == [
        (1, date(2011, 3, 27), "2011-03", "Sunday", 1301189400),
        (0, date(2011, 9, 4), "2011-09", "Sunday", 1315159200),
        (0, date(2011, 12, 30), "2011-12", "Friday", Decimal("1325203200.5")),
    ]


def test_score_grid_covers_all_eleven_segments(spark):
    scores_df = table(
        spark, [(r, f) for r in range(1, 6) for f in range(1, 6)], "r int, f int"
    )
    labels = dict(
        scores_df.select(F.struct("r", "f"), segment_label("r", "f")).collect()
    )
    assert set(labels.values()) == set(SEGMENTS) and len(SEGMENTS) == 11
    sample_labels = [
        labels[score] for score in ((5, 5), (5, 1), (1, 5), (1, 1), (3, 3))
    ]
    assert sample_labels == [
        "Champions",
        "New Customers",
        "Can't Lose Them",
        "Lost",
        "Need Attention",
    ]
