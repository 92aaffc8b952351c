"""Frequent itemset mining that extends frequent pairs one item at a time.

MLlib's FP-growth is unsuitable because it recurses once per basket item and fails on bulk baskets.
Each (basket, itemset) pair is its own row, so row size is independent of basket size and support.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.baskets import Baskets
from tillhouse.operators.frames import union_all
from tillhouse.operators.pairs import Threshold, both_ways, frequent_pairs
from tillhouse.scratch import materialize, materialize_measured


def find_frequent_itemsets(baskets: Baskets, min_support: int) -> DataFrame:
    """Return each sorted `itemset` of 2+ items whose basket count (`together`) >= `min_support`."""
    # Extend itemsets from their rarest item to avoid join fan-out on a best seller's many baskets.
    pairs = both_ways(frequent_pairs(baskets, Threshold(min_support)))
    pairs = materialize(pairs.where("(support_1, item_1) < (support_2, item_2)"))
    extensions = pairs.selectExpr("item_1 AS last", "item_2 AS item")
    basket_items = baskets.items().select("basket", "item")

    def extend_itemsets(basket_itemsets: DataFrame, candidates: DataFrame) -> DataFrame:
        matched = basket_itemsets.join(candidates, "itemset").join(
            basket_items, ["basket", "item"], "left_semi"
        )
        return matched.selectExpr("basket", "array_append(itemset, item) AS itemset")

    levels, basket_itemsets = [
        pairs.selectExpr("array(item_1, item_2) AS itemset", "together")
    ], None
    while True:
        candidates, metrics = materialize_measured(
            _generate_candidates(levels[-1], extensions), sets=F.count("*")
        )
        if not metrics["sets"]:
            return union_all(levels).withColumn("itemset", F.sort_array("itemset"))
        if basket_itemsets is None:
            seed_pairs = candidates.selectExpr(
                "array(itemset[0]) AS itemset", "itemset[1] AS item"
            )
            singletons = basket_items.selectExpr("basket", "array(item) AS itemset")
            basket_itemsets = extend_itemsets(
                singletons, materialize(seed_pairs.distinct())
            )
        basket_itemsets = materialize(extend_itemsets(basket_itemsets, candidates))
        support_counts = basket_itemsets.groupBy("itemset").agg(
            F.count("*").alias("together")
        )
        levels.append(
            materialize(support_counts.where(F.col("together") >= min_support))
        )


def _generate_candidates(itemsets: DataFrame, extensions: DataFrame) -> DataFrame:
    """Pair each `itemset` with every `item` that is frequent with both its prefix and last item."""
    split_itemsets = itemsets.selectExpr(
        "itemset",
        "slice(itemset, 1, size(itemset) - 1) AS others",
        "element_at(itemset, -1) AS last",
    )
    prefix_extensions = split_itemsets.selectExpr("others", "last AS item")
    candidates = split_itemsets.join(extensions, "last").join(
        prefix_extensions, ["others", "item"], "left_semi"
    )
    return candidates.select("itemset", "item")
