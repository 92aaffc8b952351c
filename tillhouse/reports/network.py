"""Reports on the product co-purchase graph."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame

from tillhouse.operators.baskets import Baskets
from tillhouse.operators.components import find_connected_components
from tillhouse.operators.pagerank import basket_pagerank
from tillhouse.operators.pairs import Threshold
from tillhouse.operators.partners import repeat_meetings, spanning_links
from tillhouse.reports.baskets import basket_members
from tillhouse.scratch import materialize
from tillhouse.session import run_in_parallel
from tillhouse.warehouse.mart import Mart

# Require at least three shared baskets and a Jaccard similarity of at least 0.1.
STRONG_LINK_THRESHOLD = Threshold(together=3, similarity=Fraction(1, 10))


def product_families(
    mart: Mart, threshold: Threshold = STRONG_LINK_THRESHOLD
) -> DataFrame:
    """Group sold products into connected components, using edges that meet `threshold`."""
    basket_items = materialize(basket_members(mart))
    edges = spanning_links(
        Baskets(basket_items, least_support=threshold.least_support), threshold
    )
    return find_connected_components(
        basket_items.selectExpr("item AS product_id").distinct(), edges
    )


def product_centrality(mart: Mart) -> DataFrame:
    """Return the degree (`partners`) and PageRank `score` of each co-purchased product.

    A product's weighted degree counts each neighbor once per shared basket. Subtracting repeat
    co-occurrences gives the degree, so pairs that co-occur only once need not be enumerated.
    """
    baskets = Baskets(materialize(basket_members(mart)))
    scores, repeat_counts = run_in_parallel(
        baskets.bulk.sparkSession,
        lambda: basket_pagerank(baskets),
        lambda: repeat_meetings(baskets),
    )
    return scores.join(repeat_counts, "item", "left").selectExpr(
        "item AS product_id", "weight - coalesce(repeats, 0) AS partners", "score"
    )
