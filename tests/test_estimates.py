"""Tests that approximate queries stay within their error bounds."""

import math

import pandas as pd
import pytest

from tests.comparison import run_sql
from tillroll.queries import customers, exports_sql, trading, trading_sql


@pytest.fixture(params=["sf0.001", "sf0.1"])
def data_dir(request, data_root) -> str:
    return str(data_root / request.param)


def test_approx_country_reach_is_within_five_percent_at_every_grouping_level(
    spark, data_dir
):
    exact = {
        row[:3]: row[3:]
        for row in run_sql(trading_sql.EXACT_COUNTRY_REACH_SQL, data_dir)[1]
    }
    estimates = {
        row[:3]: row[3:]
        for row in trading.approx_country_reach(spark, data_dir).collect()
    }
    assert estimates.keys() == exact.keys()
    for group, (revenue, *counts) in exact.items():
        assert estimates[group][0] == pytest.approx(revenue, rel=1e-12)
        assert list(estimates[group][1:]) == pytest.approx(counts, rel=0.05, abs=2)


def test_approx_order_quantiles_are_within_rank_tolerance(spark, data_dir):
    exact = dict(run_sql(trading_sql.SORTED_ORDER_VALUES_SQL, data_dir)[1])
    monthly_rows = trading.approx_order_quantiles(spark, data_dir).collect()
    assert {row.Month: row.Orders for row in monthly_rows} == {
        month: len(values) for month, values in exact.items()
    }
    for month, order_count, *estimates in monthly_rows:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.25, 0.5, 0.75, 0.99), estimates):
            min_rank = max(1, math.floor((quantile - 0.002) * order_count))
            max_rank = min(order_count, math.ceil((quantile + 0.002) * order_count + 1))
            assert exact[month][min_rank - 1] <= estimate <= exact[month][max_rank - 1]


def test_approx_customer_scores_are_within_rank_tolerance(spark, data_dir):
    scored = (
        customers.approx_customer_scores(spark, data_dir)
        .orderBy("CustomerID")
        .toPandas()
    )
    columns, rows = run_sql(exports_sql.CUSTOMER_SEGMENTS_SQL, data_dir)
    exact = pd.DataFrame(sorted(rows), columns=columns)
    count = len(rows)
    rank_tolerance = math.floor(0.005 * count + 1)

    def rank_to_quintile(rank: pd.Series) -> pd.Series:
        return (
            (5 * (rank.clip(1, count) - 1) / (count - 1)).map(math.ceil).clip(lower=1)
        )

    for metric, bins in (
        ("Recency", 6 - scored.R_Score),
        ("Frequency", scored.F_Score),
        ("Monetary", scored.M_Score),
    ):
        values = scored[metric]
        assert list(values) == pytest.approx(list(exact[metric]), rel=1e-12)
        min_rank = values.rank(method="min") - rank_tolerance
        max_rank = values.rank(method="max") + rank_tolerance
        assert bins.between(
            rank_to_quintile(min_rank), rank_to_quintile(max_rank)
        ).all()
        assert bins[values.sort_values().index].is_monotonic_increasing
    assert (scored.RFM_Score == scored.R_Score + scored.F_Score + scored.M_Score).all()
