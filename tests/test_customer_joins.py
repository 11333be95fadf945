"""Tests that customer joins avoid buffering fact rows, even when the dimension is too large to broadcast."""

import re

import pytest
from pyspark.sql import DataFrame

from tests.comparison import assert_rows_equal
from tillroll.operators import dashboard
from tillroll.plans.reports import read_facts
from tillroll.scale import joins


@pytest.fixture
def shuffled_joins(configure, capsys):
    """Disable auto-broadcast and return a helper that lists the lookup join strategies in a physical plan."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")

    def get_join_strategies(df: DataFrame) -> list[str]:
        df.explain()
        return re.findall(r"(\w+Join) \[_route", capsys.readouterr().out)

    return get_join_strategies


@pytest.mark.parametrize(
    ("room", "method"), [(1_000, "ShuffledHashJoin"), (1, "SortMergeJoin")]
)
def test_uses_shuffled_hash_join_only_when_dimension_fits_in_memory(
    spark, shuffled_joins, monkeypatch, room, method
):
    monkeypatch.setattr(joins, "HASHED_BYTES_PER_TASK", room)
    facts = spark.range(90).selectExpr("array(7, NULL, id div 3)[id % 3] AS k", "id")
    dimension = spark.range(20).selectExpr("id AS k", "nullif(id, 2) AS v")
    joined = joins.lookup_join(facts, dimension, "k", hot_keys=4, streamed=True)
    assert shuffled_joins(joined) == [method]
    assert_rows_equal(joined.collect(), facts.join(dimension, "k", "left").collect())


def test_segment_top_products_uses_shuffled_hash_join(shop, shuffled_joins):
    top_products = dashboard.segment_top_products(
        read_facts(shop), shop.read("dim_customer"), shop.read("dim_product")
    )
    assert shuffled_joins(top_products) == ["ShuffledHashJoin"]


def test_kpi_slices_uses_shuffled_hash_join(shop, shuffled_joins):
    assert shuffled_joins(
        dashboard.kpi_slices(read_facts(shop), shop.read("dim_customer"))
    ) == ["ShuffledHashJoin"]
