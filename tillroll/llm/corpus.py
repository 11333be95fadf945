"""Document table schema and helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import apply_config_defaults
from tillroll.sources.scratch import materialize_to_parquet

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def text_or_empty() -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def row_key() -> Column:
    """Return a hash of doc_id and text, used to seed per-row randomness and distinguish rows that share an id."""
    return F.xxhash64(F.col("doc_id").cast("long"), text_or_empty())


def doc_id_sort_key(*tie_breakers: Column | str) -> Column:
    """Return a struct that sorts by doc_id with nulls last, then by `tie_breakers`."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", *tie_breakers)


def select_documents(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return the deduplicated documents matching `selected_keys` on doc_id and row_key, with `DOCUMENT_COLUMNS` only.

    Among rows with the same id and text, the one that sorts first by the remaining columns is kept.
    """
    id_col = F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id")
    deduplicated = docs.groupBy(id_col, row_key().alias("key")).agg(
        F.min(F.struct(*DOCUMENT_COLUMNS)).alias("row")
    )
    return deduplicated.join(
        selected_keys.select(id_col, F.col("row_key").alias("key")),
        ["id", "key"],
        "left_semi",
    ).select("row.*")


def materialise_stage(df: DataFrame) -> DataFrame:
    """Run `materialize_to_parquet` on a shuffle-heavy step, letting Spark delete the shuffle files right after the write."""
    applied_conf = apply_config_defaults(df.sparkSession, SHUFFLE_CLEANUP_CONF)
    try:
        return materialize_to_parquet(df)
    finally:
        for name in applied_conf:
            df.sparkSession.conf.unset(name)
