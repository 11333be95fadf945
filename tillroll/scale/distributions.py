"""Exact quantiles, summary statistics, box plots and histograms for columns of any size.

Spark's `percentile` holds every distinct value of a group in a single task's memory, and
`percentile_approx` does not interpolate. This module instead computes value counts, sorts them
across the cluster, and locates each quantile using the cumulative count.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from decimal import Decimal
from functools import cached_property

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions.exact import (
    EXACT_DECIMAL_TYPE,
    as_column,
    ratio,
    rounded_ratio,
    total,
    integer_divide,
)
from tillroll.scale.ordering import SortedRanges
from tillroll.sources.literals import create_literal_table
from tillroll.sources.scratch import checkpoint

QUARTILES = {"Q1": 25, "Median": 50, "Q3": 75}
FIVE_NUMBERS = {"Minimum": 0, **QUARTILES, "Maximum": 100}


def tally(
    df: DataFrame,
    measures: Mapping[str, Column | str],
    by: Sequence[str] = (),
    **aggregates: Column,
) -> DataFrame:
    """Count the occurrences of each non-null value per measure, returning `by`, Measure, Value and Count.

    All measures are counted in a single pass, each in its own data type. If given, `aggregates` replace Count.
    """
    aggregates = aggregates or {"Count": F.count("*")}
    aliases = {name: f"_value{index}" for index, name in enumerate(measures)}
    values_df = df.withColumns(
        {aliases[name]: as_column(value) for name, value in measures.items()}
    )
    counts_df = values_df.groupingSets(
        [[*by, alias] for alias in aliases.values()], *by, *aliases.values()
    ).agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
    measure = F.coalesce(
        *(F.when(F.col(alias).isNotNull(), name) for name, alias in aliases.items())
    )
    value = F.coalesce(
        *(F.col(alias).cast(EXACT_DECIMAL_TYPE) for alias in aliases.values())
    )
    return counts_df.select(
        *by, measure.alias("Measure"), value.alias("Value"), *aggregates
    ).filter("Value IS NOT NULL")


class Distribution:
    """Statistics over the value counts from `tally`, grouped by Measure and the low-cardinality `by` columns."""

    def __init__(self, counts_df: DataFrame, by: Sequence[str] = ()):
        self._counts = counts_df
        self._keys = [*by, "Measure"]

    def quantiles(self, percentiles: Mapping[str, int]) -> DataFrame:
        """Return one decimal column per named integer percentile, interpolated at position p * (n - 1)."""
        thresholds, quantile_exprs = {}, []
        for name, percentile in percentiles.items():
            # Scale the position by 100 to keep it an integer, so floating-point error cannot select the wrong value.
            scaled_position = f"(Total - 1) * {percentile}"
            thresholds[f"{name} below"] = f"{scaled_position} div 100 + 1"
            thresholds[f"{name} above"] = f"{scaled_position} div 100 + 2"
            remainder = f"{scaled_position} % 100"
            weight = f"CASE Mark WHEN '{name} below' THEN 100 - {remainder} WHEN '{name} above' THEN {remainder} END"
            quantile_exprs.append(F.expr(f"sum(Value * {weight}) / 100").alias(name))
        return (
            self._sorted.reaching(thresholds).groupBy(*self._keys).agg(*quantile_exprs)
        )

    def summary(
        self, expected: Iterable[Sequence[str]], places: Mapping[str, int] | None = None
    ) -> DataFrame:
        """Return ValueCount, Mean, sample StdDev, Minimum, quartiles and Maximum for each `expected` group.

        Empty groups get a count of 0 and null statistics. `places` maps a measure to the number of
        decimal places its statistics are rounded to, using half-even rounding.
        """
        # Center on the median to keep the squares small and avoid losing precision when subtracting them.
        deviation = "double(Value - Median)"
        sum_of_squares = f"sum(Count * pow({deviation}, 2)) - pow(sum(Count * {deviation}), 2) / sum(Count)"
        agg_df = self._beside(FIVE_NUMBERS).agg(
            F.expr("sum(Count) AS ValueCount"),
            F.expr("sum(Count * Value) AS Total"),
            F.expr(
                f"sqrt(try_divide(greatest({sum_of_squares}, 0), sum(Count) - 1)) AS StdDev"
            ),
        )
        stats = {
            "Mean": ratio("Total", "ValueCount"),
            **{name: F.col(name) for name in ("StdDev", *FIVE_NUMBERS)},
        }
        for measure, decimals in (places or {}).items():
            # The cast also stops floating-point error in sqrt from breaking an exact rounding tie in StdDev.
            rounded = {
                name: F.expr(f"bround(CAST({name} AS decimal(38,10)), {decimals})")
                for name in stats
            }
            rounded["Mean"] = rounded_ratio("Total", "ValueCount", decimals)
            is_measure = F.col("Measure") == measure
            stats = {
                name: F.when(is_measure, rounded[name]).otherwise(stat)
                for name, stat in stats.items()
            }
        double_cols = (stat.cast("double").alias(name) for name, stat in stats.items())
        stats_df = agg_df.select(*self._keys, "ValueCount", *double_cols)
        groups_df = create_literal_table(
            agg_df.sparkSession,
            expected,
            schemas.schema(**dict.fromkeys(self._keys, schemas.STRING)),
        )
        return groups_df.join(F.broadcast(stats_df), self._keys, "left").fillna(
            0, ["ValueCount"]
        )

    def box(self) -> DataFrame:
        """Return box plot statistics: quartiles, 1.5 * IQR fences, whiskers and outlier counts."""
        value = F.col("Value")
        fence_offset = (F.col("Q3") - F.col("Q1")) * Decimal("1.5")
        lower_fence = F.col("Q1") - fence_offset
        upper_fence = F.col("Q3") + fence_offset
        stats_df = self._beside(QUARTILES).agg(
            F.sum("Count").alias("ValueCount"),
            F.least(F.min(F.when(value >= lower_fence, value)), "Q1").alias(
                "LowerWhisker"
            ),
            F.greatest(F.max(F.when(value <= upper_fence, value)), "Q3").alias(
                "UpperWhisker"
            ),
            total("Count", value < lower_fence).alias("LowOutliers"),
            total("Count", value > upper_fence).alias("HighOutliers"),
        )
        return stats_df.withColumns(
            {"LowerFence": lower_fence, "UpperFence": upper_fence}
        )

    def histogram(self, bins: int, cap_percentile: int | None = None) -> DataFrame:
        """Return an equal-width histogram from the minimum to the maximum, or to `cap_percentile` if given."""
        if cap_percentile is None:
            counts_df = checkpoint(self._counts)
            bounds_df = counts_df.groupBy(*self._keys).agg(
                F.min("Value").alias("Low"), F.max("Value").alias("High")
            )
        else:
            counts_df = self._sorted.rows
            bounds_df = self.quantiles({"Low": 0, "High": cap_percentile})
        margin = F.when(F.col("Low") == F.col("High"), Decimal("0.5")).otherwise(0)
        bounds_df = bounds_df.withColumns(
            {"Low": F.col("Low") - margin, "High": F.col("High") + margin}
        )
        bin_counts_df = (
            counts_df.join(F.broadcast(bounds_df), self._keys)
            .groupBy(
                *self._keys,
                "Low",
                "High",
                _bin_number(F.col("Value"), F.col("Low"), F.col("High"), bins),
            )
            .agg(F.sum("Count").alias("Count"))
        )
        return _fill_empty_bins(
            bin_counts_df,
            [*self._keys, "Low", "High"],
            F.col("Low"),
            F.col("High"),
            bins,
        ).drop("Low", "High")

    @cached_property
    def _sorted(self) -> SortedRanges:
        return SortedRanges(self._counts, ["Value"], self._keys, weight="Count")

    def _beside(self, percentiles: Mapping[str, int]) -> GroupedData:
        """Join the value counts to their group's quantiles and regroup. Broadcasts one row per group."""
        quantiles_df = F.broadcast(self.quantiles(percentiles))
        return self._sorted.rows.join(quantiles_df, self._keys).groupBy(
            *self._keys, *percentiles
        )


def fixed_histogram(
    df: DataFrame, value_col: str, low: int, high: int, bins: int
) -> DataFrame:
    """Return an equal-width histogram from `low` to `high`. Out-of-range values count in the first or last bin."""
    start = F.lit(low).cast(EXACT_DECIMAL_TYPE)
    end = F.lit(high).cast(EXACT_DECIMAL_TYPE)
    counts_df = df.filter(F.col(value_col).isNotNull()).groupBy(value_col).count()
    bin_counts_df = counts_df.groupBy(
        _bin_number(F.col(value_col).cast(EXACT_DECIMAL_TYPE), start, end, bins)
    ).agg(F.sum("count").alias("Count"))
    return _fill_empty_bins(bin_counts_df, [], start, end, bins)


def _bin_number(value: Column, low: Column, high: Column, bins: int) -> Column:
    """Return the 1-based bin using exact arithmetic. Bins include their lower edge; the last includes both edges."""
    clipped = F.greatest(F.least(value, high), low)
    return (
        F.least(integer_divide((clipped - low) * bins, high - low) + 1, F.lit(bins))
        .cast("int")
        .alias("Bin")
    )


def _fill_empty_bins(
    bin_counts_df: DataFrame, keys: Sequence[str], low: Column, high: Column, bins: int
) -> DataFrame:
    """Add missing bins with a count of 0 and compute the edges of every bin."""

    def get_bin_edge(index: Column) -> Column:
        return (low * bins + (high - low) * index).cast("double") / bins

    grouped_df = bin_counts_df.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("Bin", "Count"))).alias("_bins")
    )
    return grouped_df.withColumn(
        "Bin", F.explode(F.sequence(F.lit(1), F.lit(bins)))
    ).select(
        *keys,
        "Bin",
        get_bin_edge(F.col("Bin") - 1).alias("LowerEdge"),
        get_bin_edge(F.col("Bin")).alias("UpperEdge"),
        F.coalesce(F.try_element_at("_bins", "Bin"), F.lit(0)).alias("Count"),
    )
