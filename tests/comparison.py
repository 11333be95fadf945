"""Helpers for comparing Spark results with DuckDB queries over the same data directory."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

INPUT_TABLES = (
    "invoice_lines",
    "invoice_feed",
    "invoice_files",
    "country_codes",
    "service_codes",
    "segment_catalog",
)


def run_sql(query: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a query in DuckDB and return its column names and rows."""
    with duckdb.connect() as conn:
        for table in INPUT_TABLES:
            conn.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{Path(data_dir, table)}.parquet'"
            )
        result = conn.sql(query)
        return list(result.columns), result.fetchall()


def assert_rows_equal(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, including duplicate counts. Floats are compared with a tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> None:
    columns, rows = run_sql(query, data_dir)
    assert result_df.columns == columns, f"{result_df.columns} instead of {columns}"
    assert_rows_equal(result_df.collect(), rows)


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def floats_last_key(row: tuple) -> tuple:
        return [repr(value) for value in row if not isinstance(value, float)], [
            v for v in row if isinstance(v, float)
        ]

    return sorted(map(tuple, rows), key=floats_last_key)


def _values_equal(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-11, abs_tol=1e-11)
    return type(found) is type(wanted) and found == wanted
