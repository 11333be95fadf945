"""Query docstring check and fixtures for comparing queries with DuckDB on realistic, edge-case and empty inputs."""

from __future__ import annotations

import importlib
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests import samples
from tillroll.queries.catalog import QUERIES
from tillroll.sources import defaults

# Approximate queries, ML models and reports have dedicated tests, so here they only need to run without error.
WITHOUT_SQL = {
    "approx_country_reach",
    "approx_customer_scores",
    "approx_order_quantiles",
    "dashboard_report",
    "raw_profile_report",
    "repurchase_propensity",
    "rfm_clusters",
    "segment_analysis_report",
}


def get_reference_sql(name: str) -> str | None:
    return getattr(
        importlib.import_module(f"{QUERIES[name].__module__}_sql"),
        f"{name.upper()}_SQL",
        None,
    )


@pytest.fixture(scope="module", params=["realistic", "odd", "empty"])
def data_dir(request, data_root, tmp_path_factory) -> str:
    if request.param == "realistic":
        return str(data_root / "sf0.001")
    tmp_dir = tmp_path_factory.mktemp(request.param)
    if request.param == "empty":
        return samples.write_data_folder(tmp_dir)
    log = samples.generate_edge_case_lines(900, seed=1)
    new_lines = samples.generate_edge_case_lines(200, seed=2)
    deliveries = [new_lines[:120] + log[:30], new_lines[100:], new_lines[:50]]
    feed = [
        row
        for number, lines in enumerate(deliveries, start=1)
        for row in samples.make_delivery(number, lines)
    ]
    catalog = [row for row in defaults.SEGMENT_CATALOG if row[0] != "At Risk"] + [
        ("Staff", 13, "", "")
    ]
    return samples.write_data_folder(
        tmp_dir, log, feed, [text for text, _ in samples.EXPORT_RECORDS], catalog
    )


@pytest.fixture(scope="module")
def results(request, spark, data_dir) -> dict[str, Future]:
    """Run the selected queries concurrently, since a single query leaves most cores idle on inputs this small."""

    def run_query(name: str) -> tuple[list[str], list]:
        result_df = QUERIES[name](spark, data_dir)
        return result_df.columns, result_df.collect()

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_query, name) for name in dict.fromkeys(query_names)
        }


def test_every_query_has_a_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
