"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
grows, long paths halve in each iteration, and no step collects a node's neighbours in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import join_skewed_summary
from tillhouse.scratch import materialize_measured


def find_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with its component's minimum node id (`group_id`) and size (`group_size`).

    `nodes` has one column of distinct ids, and `edges` has two columns of those ids.
    """
    (node_col,) = nodes.columns
    members = contract_to_stars(edges).selectExpr(
        f"high AS {node_col}", "low AS group_id"
    )
    component_sizes = members.groupBy("group_id").agg(
        F.expr("count(*) + 1 AS group_size")
    )
    connected_nodes = join_skewed_summary(
        members, component_sizes, "group_id"
    ).unionByName(component_sizes.withColumn(node_col, F.col("group_id")))
    return nodes.join(connected_nodes, node_col, "left").selectExpr(
        node_col,
        f"coalesce(group_id, {node_col}) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Rewrite edges until each connects a node (`high`) to its component's minimum node (`low`)."""
    next_edges = (
        edges.toDF("a", "b")
        .where("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low", "true AS moved")
    )
    while True:
        distinct_edges = next_edges.groupBy("high", "low").agg(
            F.max("moved").alias("moved")
        )
        current_edges, metrics = materialize_measured(
            distinct_edges, moved=F.count_if("moved")
        )
        if not metrics["moved"]:
            return current_edges
        next_edges = _small_star(_large_star(current_edges))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's `low` endpoint with that node's minimum neighbour, if it is smaller."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    return join_skewed_summary(edges, min_neighbours, "low", "left").selectExpr(
        "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    return join_skewed_summary(edges, _find_min_neighbours(edges), "high").selectExpr(
        "if(low = lowest, high, low) AS high",
        "lowest AS low",
        "moved OR low != lowest AS moved",
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))
