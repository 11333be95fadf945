"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal
from tests.samples import table

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "id",
        "key",
        "row",
        "row_key",
        "bytes",
        "start",
        "page",
        "shard",
        "root",
        "size",
        "first",
        "leaf",
        "epoch",
    ),
    *(
        "domain",
        "score",
        "terms",
        "kept",
        "fingerprint",
        "findings",
        "host",
        "path",
        "known",
        "seed",
        "variant",
    ),
)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Repartition into three partitions and add columns whose names and types conflict with internal ones."""
    extra_columns = {
        name: F.create_map(F.lit("in"), F.lit("the way"))
        for name in (*CONFLICTING_COLUMNS, "dotted.name")
    }
    return df.repartition(3).withColumns(extra_columns)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) rows, with optional lang and source."""
    full_rows = [
        (*row, *("en", "src1")[len(row) - 2 :], row[1] and len(row[1]) or None)
        for row in rows
    ]
    return with_conflicting_columns(
        table(
            spark,
            full_rows,
            "doc_id long, text string, lang string, source string, n_chars long",
        )
    )


def pages(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return with_conflicting_columns(
        table(spark, rows, "page_id long, url string, html string")
    )


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(str(seed))
    syllables = "ba ke mi no pu ra se ti vo zu ñe ör".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def assert_matches_corpus_sql(result_df: DataFrame, query: str, data_dir: Path) -> None:
    with duckdb.connect() as conn:
        for name in ("documents", "pages"):
            conn.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir / name}.parquet'"
            )
        expected = conn.sql(query)
        assert result_df.columns == expected.columns
        assert_rows_equal(result_df.collect(), expected.fetchall())
