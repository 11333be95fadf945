"""Helpers that explode one row into many without building unbounded arrays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.scale.parallel import spread


def replicate_rows(
    df: DataFrame, count_col: str, index_col: str, chunk: int = 100_000
) -> DataFrame:
    """Repeat each row `count_col` times (at least 1), numbering the copies from 1 in `index_col`.

    Rows are split into chunks and repartitioned before exploding, so a large count is distributed across tasks.
    """
    chunks_df = df.withColumn(
        "_from", F.explode(F.sequence(F.lit(1), count_col, F.lit(chunk)))
    )
    indices = F.sequence("_from", F.least(F.col("_from") + (chunk - 1), count_col))
    return (
        spread(chunks_df, *chunks_df.columns)
        .withColumn(index_col, F.explode(indices))
        .drop("_from")
    )


def fill_missing_months(
    df: DataFrame,
    by: Sequence[str] = (),
    zeros: Sequence[str] = (),
    until: Column | None = None,
) -> DataFrame:
    """Fill the gaps in a monthly series, extending it through `until` if given.

    `df` must have one row per group and integer Month, so group size is bounded by the number of months.
    Added rows have 0 in the `zeros` columns; all other columns are forward-filled.
    """
    month = F.col("Month")
    next_month = F.lead("Month").over(Window.partitionBy(*by).orderBy("Month"))
    end_month = F.coalesce(next_month - 1, month if until is None else until)
    filled_df = df.withColumn("_last", end_month).withColumn(
        "_month", F.explode(F.sequence("Month", "_last"))
    )
    is_original_row = F.col("_month") == month
    zero_filled_cols = {
        name: F.when(is_original_row, F.col(name)).otherwise(0) for name in zeros
    }
    return filled_df.withColumns({**zero_filled_cols, "Month": F.col("_month")}).drop(
        "_last", "_month"
    )
