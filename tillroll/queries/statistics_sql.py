"""DuckDB SQL builders for summary statistics, box plots and histograms, using sorted lists of integer millionths.

Each builder takes a query that returns a Value column and any `group_keys`.
"""

from __future__ import annotations

from tillroll.queries.dataset_sql import divide_half_even, to_millionths, quantile

_FIVE_NUMBERS = {"Minimum": 0, "Q1": 25, "Median": 50, "Q3": 75, "Maximum": 100}


def summary(values_sql: str, labels: str, places: int | None = None) -> str:
    """Build SQL for a single-row summary of `values_sql`, starting with the constant columns in `labels`."""

    def to_double(amount: str, divisor: str = "1") -> str:
        if places is None:
            return f"({amount})::DOUBLE / ({divisor}) / 1e6"
        return f"{divide_half_even(amount, f'1000000 * {divisor}', places)}::DOUBLE"

    stddev = "Deviation" if places is None else to_double(to_millionths("Deviation"))
    quantiles = ", ".join(
        f"{to_double(quantile('Sorted', pct))} AS {name}"
        for name, pct in _FIVE_NUMBERS.items()
    )
    return f"""SELECT {labels}, ValueCount, {to_double("Total", "ValueCount")} AS Mean, {stddev} AS StdDev, {quantiles}
        FROM (SELECT count(*) AS ValueCount, sum(Units) AS Total, stddev_samp(Value) AS Deviation,
                  list(Units ORDER BY Units) AS Sorted
              FROM (SELECT Value, {to_millionths("Value")} AS Units FROM ({values_sql}) WHERE Value IS NOT NULL))"""


def box(values_sql: str, group_keys: str) -> str:
    return f"""SELECT {group_keys}, len(Sorted) AS ValueCount, Lower / 1e6 AS Q1, Middle / 1e6 AS Median, Upper / 1e6 AS Q3,
            least(Lower, list_min([x FOR x IN Sorted IF x >= Low])) / 1e6 AS LowerWhisker,
            greatest(Upper, list_max([x FOR x IN Sorted IF x <= High])) / 1e6 AS UpperWhisker,
            len([x FOR x IN Sorted IF x < Low]) AS LowOutliers, len([x FOR x IN Sorted IF x > High]) AS HighOutliers,
            Low, High
        FROM (SELECT *, {quantile("Sorted", 25)} AS Lower, {quantile("Sorted", 50)} AS Middle,
                  {quantile("Sorted", 75)} AS Upper,
                  Lower - (Upper - Lower) * 3 // 2 AS Low, Upper + (Upper - Lower) * 3 // 2 AS High
              FROM ({_sorted(values_sql, group_keys)}))"""


def histogram(
    values_sql: str, group_keys: str, bins: int, cap: int, counted: str
) -> str:
    return f"""SELECT {group_keys}, Bin::INT AS Bin,
            (Low + (High - Low) * (Bin - 1) / {bins}) / 1e6 AS LowerEdge,
            (Low + (High - Low) * Bin / {bins}) / 1e6 AS UpperEdge,
            len([x FOR x IN Sorted IF (least(x, Cap) - Low) * {bins} >= (High - Low) * (Bin - 1)
                 AND ((least(x, Cap) - Low) * {bins} < (High - Low) * Bin OR Bin = {bins})]) AS {counted}
        FROM (SELECT *, {quantile("Sorted", cap)} AS Cap, if(Cap = Sorted[1], 500000, 0) AS Margin,
                  Sorted[1] - Margin AS Low, Cap + Margin AS High, unnest(generate_series(1, {bins})) AS Bin
              FROM ({_sorted(values_sql, group_keys)}))"""


def capped_histogram(values_sql: str, bins: int, counted: str) -> str:
    """Build SQL for an ungrouped histogram of `values_sql`, capped at the 99th percentile."""
    grouped_sql = histogram(
        f"SELECT 0 AS Whole, Value FROM ({values_sql})", "Whole", bins, 99, counted
    )
    return f"SELECT * EXCLUDE (Whole) FROM ({grouped_sql})"


def _sorted(values_sql: str, group_keys: str) -> str:
    return f"SELECT {group_keys}, list({to_millionths('Value')} ORDER BY Value) AS Sorted FROM ({values_sql}) GROUP BY {group_keys}"
