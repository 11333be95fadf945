"""Ranks, running totals and top-N queries that avoid moving a whole table or group to a single partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.sources.scratch import checkpoint

_INTERNAL_COLUMNS = (
    "_range",
    "_serial",
    "_rank_offset",
    "_weight_before",
    "_weight_through",
)


class SortedRanges:
    """A globally sorted DataFrame that provides exact ranks and running totals.

    Spark's sort produces range partitions of roughly equal size, splitting large groups and runs
    of ties. A small table of per-partition totals gives the row and weight offsets of each
    partition. Partition boundaries are chosen by sampling, so the sorted data is checkpointed
    to keep them stable across later stages and retries.

    `order_by` must define a total order within each group. Ranks restart for each `by` group. These must
    have low, bounded cardinality (measures, segments, months), because the broadcast offsets table has
    one row per partition plus one per group. Without a `weight` column, every row has weight 1.
    """

    def __init__(
        self,
        df: DataFrame,
        order_by: Sequence[Column | str],
        by: Sequence[str] = (),
        weight: str | None = None,
    ):
        self._by = list(by)
        self._weight = weight
        self._sorted = checkpoint(
            df.orderBy(*by, *order_by).withColumns(
                {
                    "_range": F.spark_partition_id(),
                    "_serial": F.monotonically_increasing_id(),
                }
            )
        )

    @property
    def rows(self) -> DataFrame:
        """The input rows, read from the checkpoint to avoid recomputation."""
        return self._sorted.drop(*_INTERNAL_COLUMNS)

    def ranked(self) -> DataFrame:
        """Return every row with its 1-based Rank and RunningTotal, plus its group's RowCount and Total."""
        return self._accumulate(self._ranges())

    def reaching(self, thresholds: Mapping[str, str]) -> DataFrame:
        """Return the first `ranked` row whose running total reaches each threshold, with the threshold name as Mark.

        Thresholds are SQL expressions over Total and RowCount. Partitions that contain no threshold are not shuffled.
        """
        threshold_structs = ", ".join(
            f"struct({expr} AS total, '{name}' AS name)"
            for name, expr in thresholds.items()
        )
        range_thresholds = f"filter(array({threshold_structs}), m -> m.total > _weight_before AND m.total <= _weight_through)"
        ranges_df = (
            self._ranges()
            .withColumn("_marks", F.expr(range_thresholds))
            .filter("size(_marks) > 0")
        )
        bounds_df = ranges_df.selectExpr(
            "*",
            "array_min(_marks.total) AS _lowest",
            "array_max(_marks.total) AS _highest",
        )

        previous_total = f"RunningTotal - {self._weight or 1}"
        row_thresholds = f"filter(_marks, m -> m.total > {previous_total} AND m.total <= RunningTotal)"
        candidates_df = self._accumulate(bounds_df).filter(
            f"RunningTotal >= _lowest AND {previous_total} < _highest"
        )
        return candidates_df.withColumn(
            "Mark", F.expr(f"explode({row_thresholds}.name)")
        ).drop("_marks", "_lowest", "_highest")

    def _ranges(self) -> DataFrame:
        """Return one row per range partition and group, with its rank and weight offsets within the group."""
        totals_df = self._sorted.groupBy("_range", *self._by).agg(
            F.expr("count(*) AS _rows"),
            F.expr("min(_serial) AS _first"),
            F.expr(f"sum({self._weight or 1}) AS _weight"),
        )
        running_window = _window_clause(self._by, "_range")
        full_window = _window_clause(self._by, "_range", "UNBOUNDED FOLLOWING")
        return totals_df.coalesce(1).selectExpr(
            "_range",
            *self._by,
            f"sum(_rows) {running_window} - _rows - _first + 1 AS _rank_offset",
            f"sum(_weight) {running_window} - _weight AS _weight_before",
            f"sum(_weight) {running_window} AS _weight_through",
            f"sum(_rows) {full_window} AS RowCount",
            f"sum(_weight) {full_window} AS Total",
        )

    def _accumulate(self, ranges_df: DataFrame) -> DataFrame:
        join_keys = ["_range", *self._by]
        rank = "_serial + _rank_offset"
        running_total = (
            f"_weight_before + sum({self._weight}) {_window_clause(join_keys, '_serial')}"
            if self._weight
            else rank
        )
        joined_df = self._sorted.join(F.broadcast(ranges_df), join_keys)
        return joined_df.selectExpr(
            "*", f"{rank} AS Rank", f"{running_total} AS RunningTotal"
        ).drop(*_INTERNAL_COLUMNS)


def _window_clause(
    partition_by: Sequence[str], order_by: str, frame_end: str = "CURRENT ROW"
) -> str:
    partition_clause = f"PARTITION BY {', '.join(partition_by)}" if partition_by else ""
    return f"OVER ({partition_clause} ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})"


def top_n(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top `n` rows with their 1-based rank as Place. Only those rows are ranked in a single partition."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("Place", F.row_number().over(Window.orderBy(*order_by)))
    )


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows of each group with their 1-based rank as Place.

    Spark also applies the limit before the shuffle, so a large group shuffles at most `n` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("Place", row_number).filter(F.col("Place") <= n)
