"""Mapping from recency and frequency scores to the eleven RFM customer segments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.exact import as_column

# The segment for each recency score (rows) and frequency score 1 to 5 (columns).
SEGMENT_GRID = {
    1: ("Lost", "Lost", "At Risk", "At Risk", "Can't Lose Them"),
    2: ("Hibernating", "Hibernating", "At Risk", "At Risk", "Can't Lose Them"),
    3: (
        "About to Sleep",
        "Need Attention",
        "Need Attention",
        "Loyal Customers",
        "Loyal Customers",
    ),
    4: (
        "Promising",
        "Potential Loyalists",
        "Potential Loyalists",
        "Champions",
        "Champions",
    ),
    5: (
        "New Customers",
        "Potential Loyalists",
        "Potential Loyalists",
        "Champions",
        "Champions",
    ),
}
SEGMENTS = tuple(sorted({label for row in SEGMENT_GRID.values() for label in row}))

# Default segment and country for guests, and for customers where these cannot be determined.
UNKNOWN = "Unknown"
# Label for the rollup total over a grouping column.
ALL = "All"


def segment_label(recency_score: Column | str, frequency_score: Column | str) -> Column:
    """Return the segment for recency and frequency scores from 1 to 5. The monetary score is not used."""
    labels = F.lit([label for row in SEGMENT_GRID.values() for label in row])
    return F.get(
        labels, (as_column(recency_score) - 1) * 5 + as_column(frequency_score) - 1
    )
