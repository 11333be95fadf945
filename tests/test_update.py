"""Tests that incremental loads apply deliveries to all fourteen tables exactly once, even if interrupted."""

import pytest

from tests import samples
from tests.samples import make_delivery
from tests.test_refresh import assert_tables_equal, refresh
from tillroll.errors import MissingTableError
from tillroll.plans.update import load_deliveries
from tillroll.sources import folders
from tillroll.sources.warehouse import Warehouse

LOG = samples.SHOP_LINES[1:9]
LATER = [samples.SHOP_LINES[0], *samples.SHOP_LINES[7:]]


def test_load_recovers_from_interrupted_file_move_and_is_idempotent(
    spark, shop, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, tmp_path, "csv")
    feed_df = samples.feed(spark, make_delivery(1, LATER))
    original_move = folders.move_data_files

    def failing_move(session, source: str, destination: str) -> None:
        if not destination.endswith("fact_sales"):
            original_move(session, source, destination)
        if not destination.endswith("fact_returns"):
            raise InterruptedError

    refresh(warehouse, LOG).run(["clean", "fact_sales", "fact_returns"])
    with pytest.raises(MissingTableError, match="first load needs the raw invoice log"):
        load_deliveries(refresh(warehouse), feed_df)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(folders, "move_data_files", failing_move)
        load_deliveries(refresh(warehouse, LOG), feed_df)
    assert not warehouse.has("clean_retail") and not warehouse.has("fact_sales")

    load_deliveries(refresh(warehouse), feed_df)
    assert_tables_equal(warehouse, shop)
    assert (
        spark.read.csv(f"{tmp_path}/reports/load_report", header=True)
        .first()
        .SalesAdded
        == "5"
    )

    mtimes_before = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}
    assert load_deliveries(refresh(warehouse), feed_df).isEmpty()
    assert {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")
    } == mtimes_before
