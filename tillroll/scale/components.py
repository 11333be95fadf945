"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The
edge count never grows, and each iteration roughly halves the length of a path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.scale.joins import lookup_join
from tillroll.sources.scratch import checkpoint, materialize_to_parquet


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return each Node and its Component (the minimum reachable node ID) from a two-column edge list.

    Isolated nodes and the minimum node of each component are omitted.
    """
    oriented = pairs.select(
        F.greatest(*pairs.columns).alias("High"), F.least(*pairs.columns).alias("Low")
    )
    edges = checkpoint(oriented.filter(F.col("High") != F.col("Low")).distinct())
    while True:
        neighbourhoods = checkpoint(_neighbourhoods(edges))
        if neighbourhoods.filter("Unsettled").isEmpty():
            return edges.toDF("Node", "Component")
        edges = _small_star(_large_star(edges, neighbourhoods))


def _neighbourhoods(edges: DataFrame) -> DataFrame:
    """For each node with a smaller neighbour, return its minimum neighbour and whether it has other edges."""
    forward = F.struct(F.col("High").alias("Node"), F.col("Low").alias("Below"))
    reverse = F.struct(F.col("Low").alias("Node"), F.lit(None).alias("Below"))
    return (
        edges.select(F.inline(F.array(forward, reverse)))
        .groupBy("Node")
        .agg(F.min("Below").alias("Lowest"), (F.count("*") > 1).alias("Unsettled"))
        .filter(F.col("Lowest").isNotNull())
    )


def _large_star(edges: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_nodes = neighbourhoods.select(F.col("Node").alias("Low"), "Lowest")
    return checkpoint(
        lookup_join(edges, min_nodes, "Low").select(
            "High", F.coalesce("Lowest", "Low").alias("Low")
        )
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the minimum node in its neighbourhood."""
    min_nodes = checkpoint(edges.groupBy("High").agg(F.min("Low").alias("Lowest")))
    high = F.when(F.col("Low") == F.col("Lowest"), F.col("High")).otherwise(
        F.col("Low")
    )
    new_edges = lookup_join(edges, min_nodes, "High").select(
        high.alias("High"), F.col("Lowest").alias("Low")
    )
    # A checkpoint would retain the optimizer's size estimate, which every join multiplies until the number
    # is large enough to stall planning. Writing to Parquet resets the estimate to the actual size.
    return materialize_to_parquet(new_edges.distinct())
