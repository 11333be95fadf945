"""Fault tolerance tests: jobs must return the same rows after repeated loss of shuffle output."""

from collections import Counter
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest
from pyspark.sql import SparkSession

import corpus_pipeline
from tillroll.llm import queries

FAILURE_INTERVAL_SECONDS = 0.15


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[set[int]]:
    """Repeatedly simulate losing the worker that holds all shuffle output. Yield the affected job IDs.

    Each job gets at most one injected failure, because Spark aborts a stage after several consecutive failures.
    """
    sc = spark.sparkContext
    stop_event = Event()
    affected_job_ids = set()
    scheduler = sc._jsc.sc().dagScheduler()
    host = sc._jsc.sc().env().blockManager().blockManagerId().host()

    def inject_failures() -> None:
        while not stop_event.wait(FAILURE_INTERVAL_SECONDS):
            active_job_ids = sc.statusTracker().getActiveJobsIds()
            if active_job_ids and affected_job_ids.isdisjoint(active_job_ids):
                scheduler.workerRemoved("worker", host, "lost for the test")
                affected_job_ids.update(active_job_ids)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield affected_job_ids
        finally:
            stop_event.set()
    future.result()


@pytest.mark.parametrize(
    "job",
    [
        corpus_pipeline.run,
        queries.repeated_passages,
        queries.nearest_neighbours,
        queries.main_texts,
    ],
)
def test_results_are_unchanged_after_shuffle_loss(spark, data_root, job):
    def run_job() -> Counter:
        return Counter(map(repr, job(spark, str(data_root / "sf0.001")).collect()))

    baseline = run_job()
    with losing_shuffles(spark) as affected_job_ids:
        assert run_job() == baseline
    assert affected_job_ids and baseline
