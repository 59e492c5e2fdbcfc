"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of the longest path, and no step increases the edge count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, greatest, least

from cuadre.operators.joins import salted_join
from cuadre.scratch import checkpoint, snapshots


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, its component's smallest node.

    Root nodes and nodes with only self-loops have no output row.
    """
    src, dst = edge_list.columns
    edges = edge_list.select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    # Truncate lineage between iterations with snapshots. A checkpoint retains the planner's size
    # estimate, which every join squares, until computing it takes longer than the job itself.
    with snapshots("edges") as materialize:
        edges = materialize(edges.filter("high <> low").distinct())
        while not _is_forest_of_stars(edges):
            edges = materialize(_small_star(materialize(_large_star(edges))))
        return checkpoint(edges.toDF("node", "root"))


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    joined = salted_join(edges, min_neighbours, ["low"], spread_by="high")
    return joined.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = salted_join(edges, _get_min_neighbours(edges), ["high"], spread_by="low")
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, has_lesser)"
    )
    degrees = endpoints.groupBy("node").agg(
        expr("count(*) > 1 AND bool_or(has_lesser) AS inner_node")
    )
    return degrees.filter("inner_node").isEmpty()
