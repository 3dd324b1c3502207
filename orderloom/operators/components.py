"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It needs
O(log^2 n) steps regardless of graph diameter, and never increases the number of edges. The edges of a
high-degree node stay distributed across many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, greatest, least

from orderloom.operators.joins import join_lookup
from orderloom.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``component``, the smallest reachable node."""
    src_col, dst_col = edges.columns
    directed_edges = edges.where(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("node"),
        least(src_col, dst_col).alias("target"),
    )
    while True:
        directed_edges = materialize(_small_star(_large_star(directed_edges)))
        if _is_star_forest(directed_edges):
            break
    roots = directed_edges.selectExpr("target AS node", "target").distinct()
    return directed_edges.unionByName(roots).withColumnRenamed("target", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy(col("node").alias("target")).agg(
        F.min(edges.target).alias("lowest")
    )
    return join_lookup(edges, min_neighbours, ["target"], "left").selectExpr(
        "node", "coalesce(lowest, target) AS target"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("target").alias("lowest"))
    joined_df = join_lookup(edges, min_neighbours, ["node"])
    return joined_df.selectExpr(
        "IF(target = lowest, node, target) AS node", "lowest AS target"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with an outgoing edge has a total degree of 1."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, target, false) AS (node, points)"
    )
    degrees = endpoints.groupBy("node").agg(
        expr("bool_or(points) AND count(*) > 1 AS unsettled")
    )
    return degrees.agg(count_if("unsettled")).first()[0] == 0
