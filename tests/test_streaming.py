"""Tests that streaming jobs match the batch results across micro-batches, restarts and crashes."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests import samples
from tests.comparison import assert_matches_sql
from tests.samples import make_delivery
from tillroll import schemas
from tillroll.queries import deliveries_sql
from tillroll.queries.dataset import cast_decimals_to_double
from tillroll.sources import folders
from tillroll.streaming.clean_table import keep_clean_table, read_clean_table
from tillroll.streaming.customer_metrics import (
    start_customer_metrics_stream,
    read_customer_metrics,
)
from tillroll.streaming.daily_kpis import keep_daily_kpis, read_daily_kpis
from tillroll.streaming.deliveries import STATE_STORE_CONFIG, read_deliveries

LINES = samples.generate_edge_case_lines(400, seed=11)
LOG = LINES[:120]
# The deliveries overlap the log and each other, and the last one replays the first.
DELIVERIES = [
    make_delivery(1, LINES[100:250]),
    make_delivery(2, LINES[230:330]),
    make_delivery(3, LINES[100:]),
]

JOBS = {
    "clean": (
        keep_clean_table,
        read_clean_table,
        deliveries_sql.STREAM_CLEAN_TRANSACTIONS_SQL,
    ),
    "kpis": (keep_daily_kpis, read_daily_kpis, deliveries_sql.STREAM_DAILY_KPIS_SQL),
    "customers": (
        lambda stream, output: start_customer_metrics_stream(
            stream, samples.log(stream.sparkSession, LOG), output
        ),
        read_customer_metrics,
        deliveries_sql.STREAM_CUSTOMER_METRICS_SQL,
    ),
}


class StreamingJobHarness:
    """Runs a streaming job against its own input folder, with one micro-batch per file."""

    def __init__(self, spark, folder: Path, name: str):
        self.spark = spark
        self.folder = folder
        self.delivered = []
        self.keep, self.read, self.statement = JOBS[name]

    def run(self, *deliveries: list[tuple]) -> int:
        for rows in deliveries:
            samples.write_parquet(
                self.folder / "inbox" / f"{rows[0][0]}.parquet", rows, schemas.FEED
            )
            self.delivered += rows
        stream_df = read_deliveries(
            self.spark, self.folder / "inbox", bytes_per_batch=1
        )
        query = self.keep(stream_df, str(self.folder / "out"))
        query.awaitTermination()
        return sum(progress.numInputRows > 0 for progress in query.recentProgress)

    def assert_current(self) -> None:
        data_dir = samples.write_data_folder(self.folder / "all", LOG, self.delivered)
        df = self.read(self.spark, str(self.folder / "out"))
        # The reference SQL returns totals as doubles but leaves unit prices as decimals.
        assert_matches_sql(
            df if "UnitPrice" in df.columns else cast_decimals_to_double(df),
            self.statement,
            data_dir,
        )


@pytest.mark.parametrize("name", JOBS)
def test_restart_resumes_from_checkpoint(spark, tmp_path, name):
    job = StreamingJobHarness(spark, tmp_path, name)
    assert job.run(DELIVERIES[0]) == 1
    job.assert_current()
    assert job.run(*DELIVERIES[1:]) == 2
    job.assert_current()
    assert all(
        spark.conf.get(config_key, None) is None for config_key in STATE_STORE_CONFIG
    )


@pytest.mark.parametrize("name", ["kpis", "customers"])
@pytest.mark.parametrize(
    "after_storing", [False, True], ids=["before storing", "after storing"]
)
def test_failed_batch_is_applied_exactly_once(
    spark, tmp_path, monkeypatch, name, after_storing
):
    job = StreamingJobHarness(spark, tmp_path, name)
    job.run(DELIVERIES[0])
    original_create_marker = folders.create_marker

    def failing_create_marker(*args) -> None:
        if after_storing:
            original_create_marker(*args)
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(folders, "create_marker", failing_create_marker)
        with pytest.raises(StreamingQueryException):
            job.run(DELIVERIES[1])
    job.run()
    job.assert_current()
