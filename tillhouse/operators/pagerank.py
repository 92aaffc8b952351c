"""Weighted PageRank over the graph of items that co-occur in baskets.

Edges within a bulk basket are never materialized: an item's contribution from such a basket is the
basket total minus its own share. Each iteration is therefore linear in the basket size.

The remaining edges are shuffled only once. Items are hashed into stripes, and the edges from one
stripe to another form a *tile*, which stays in its partition. Each iteration shuffles one share and
one partial sum per (item, tile), regardless of how many edges the item has in that tile.

The scores solve (I - damping * P) x = (1 - damping) / n. The graph is undirected, so the system is
symmetric when items are weighted by 1 / weighted degree, and the conjugate gradient method solves
it in a third of the iterations that power iteration needs. This uses the Chronopoulos and Gear
(1989) variant, which computes both inner products in a single pass.
"""

from __future__ import annotations

from math import ceil, sqrt

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.baskets import Baskets, pairs_between
from tillhouse.operators.frames import (
    join_skewed_summary,
    repartition_for_aggregation,
    union_all,
)
from tillhouse.operators.pairs import PAIR
from tillhouse.scratch import materialize_measured

_MAX_ITERATIONS = 200
_ITEMS_PER_STRIPE = 3_000_000


def basket_pagerank(
    baskets: Baskets, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return `item`, total edge `weight` and PageRank `score` for each item with an edge.

    The scores sum to 1, and the relative error of each is within `tolerance`.
    """
    num_items = baskets.items().agg(F.approx_count_distinct("item")).first()[0]
    parallelism = baskets.bulk.sparkSession.sparkContext.defaultParallelism
    num_stripes = max(ceil(sqrt(parallelism)), ceil(num_items / _ITEMS_PER_STRIPE))
    edges = _build_tiled_edges(baskets, num_items, num_stripes).persist(
        StorageLevel.DISK_ONLY
    )
    try:
        # Spark only uses a cached table's partitioning once the cache is materialized.
        edges.count()
        return _solve(edges, num_stripes**2, baskets.bulk, damping, tolerance)
    finally:
        edges.unpersist()


def _build_tiled_edges(baskets: Baskets, num_items: int, num_stripes: int) -> DataFrame:
    """Count ordinary baskets per pair and emit edges in both directions, partitioned by `tile`."""
    pairs = pairs_between(baskets.ordinary, "items", "items", "item_1 < item_2")
    pair_counts = (
        repartition_for_aggregation(
            pairs, min(baskets.ordinary_pairs, num_items**2 // 2), *PAIR
        )
        .groupBy(*PAIR)
        .count()
    )
    both_directions_sql = "stack(2, item_1, item_2, item_2, item_1) AS (item_1, item_2)"
    edges = pair_counts.selectExpr(both_directions_sql, "count")
    tile_sql = f"int(pmod(xxhash64(item_1), {num_stripes}) * {num_stripes} + pmod(xxhash64(item_2), {num_stripes}))"
    return edges.withColumn("tile", F.expr(tile_sql)).repartitionById(
        num_stripes**2, "tile"
    )


def _solve(
    edges: DataFrame,
    num_tiles: int,
    bulk_items: DataFrame,
    damping: float,
    tolerance: float,
) -> DataFrame:
    tile_weights = edges.groupBy("tile", F.expr("item_1 AS item")).agg(
        F.expr("sum(count) AS amount")
    )
    weights, graph_stats = materialize_measured(
        union_all(
            [
                tile_weights,
                _distribute_bulk_contributions(
                    bulk_items.withColumn("share", F.expr("1L"))
                ),
            ]
        )
        .groupBy("item")
        .agg(
            F.expr("sum(amount) AS weight"),
            F.expr("sort_array(collect_list(tile)) AS tiles"),
        ),
        items=F.count("*"),
        weight=F.expr("sum(double(weight))"),
    )
    if not graph_stats["items"]:
        return weights.withColumn("score", F.lit(0.0))

    # Initialize scores in proportion to weight: the stationary distribution without teleportation.
    uniform_score = 1 / graph_stats["items"]
    min_density = 1 / graph_stats["weight"]
    state = weights.withColumn("score", F.col("weight") * min_density).withColumns(
        {
            "residual": (1 - damping) * (uniform_score - F.col("score")),
            "direction": F.lit(0.0),
            "direction_image": F.lit(0.0),
        }
    )
    previous_norm = alpha = None
    for _ in range(_MAX_ITERATIONS):
        shares = state.selectExpr("item", "tiles", "residual / weight AS share")
        received = _propagate_scores(shares, edges, num_tiles, bulk_items)
        matvec_sql = f"residual - {damping}D * received AS image"
        residual_scale_sql = (
            f"{1 - damping}D * ({uniform_score}D + {min_density}D * weight)"
        )
        state, metrics = materialize_measured(
            state.join(received, "item").selectExpr(*state.columns, matvec_sql),
            norm=F.expr("sum(residual * residual / weight)"),
            curvature=F.expr("sum(residual * image / weight)"),
            excess=F.expr(f"max(abs(residual) / ({residual_scale_sql}))"),
            lowest_density=F.expr("min(score / weight)"),
        )
        # The inverse of the system matrix is non-negative and maps the residual scale to the exact
        # scores plus min_density * weight, so the largest scaled residual bounds all errors.
        density = metrics["lowest_density"]
        if density > 0 and metrics["excess"] * (1 + min_density / density) < tolerance:
            return state.selectExpr("item", "weight", "score + residual AS score")

        norm = metrics["norm"]
        beta = norm / previous_norm if alpha else 0.0
        alpha = norm / (metrics["curvature"] - (beta * norm / alpha if alpha else 0.0))
        state = _update_solver_state(state, beta, alpha)
        previous_norm = norm
        min_density = max(density, 0.0)
    raise ArithmeticError(
        f"scores are not within {tolerance} after {_MAX_ITERATIONS} passes"
    )


def _propagate_scores(
    shares: DataFrame, edges: DataFrame, num_tiles: int, bulk_items: DataFrame
) -> DataFrame:
    """Sum the `share` of each item's neighbours, weighted by edge weight, as `received`."""
    replicated_shares = shares.selectExpr(
        "explode(tiles) AS tile", "item AS item_1", "share"
    )
    partitioned_shares = replicated_shares.repartitionById(num_tiles, "tile").hint(
        "shuffle_hash"
    )
    edge_shares = edges.join(partitioned_shares, ["tile", "item_1"])
    contributions = edge_shares.selectExpr(
        "item_2 AS item", "count * share AS amount"
    ).unionByName(_distribute_bulk_contributions(bulk_items.join(shares, "item")))
    return contributions.groupBy("item").agg(F.expr("sum(amount) AS received"))


def _distribute_bulk_contributions(item_shares: DataFrame) -> DataFrame:
    """For each item in a bulk basket, return the total `share` of the other items as `amount`."""
    basket_totals = item_shares.groupBy("basket").agg(F.expr("sum(share) AS pool"))
    return join_skewed_summary(item_shares, basket_totals, "basket").selectExpr(
        "item", "pool - share AS amount"
    )


def _update_solver_state(state: DataFrame, beta: float, alpha: float) -> DataFrame:
    with_new_direction = state.selectExpr(
        "item",
        "weight",
        "tiles",
        "score",
        "residual",
        f"residual + {beta}D * direction AS direction",
        f"image + {beta}D * direction_image AS direction_image",
    )
    return with_new_direction.withColumns(
        {
            "score": F.expr(f"score + {alpha}D * direction"),
            "residual": F.expr(f"residual - {alpha}D * direction_image"),
        }
    )
