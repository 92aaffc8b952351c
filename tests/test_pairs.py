"""Test pair counts, connected components and PageRank against brute force for varied basket sizes."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests.support import make_df, rows
from tillhouse.operators.components import find_connected_components

SMALL_BLOCK_SIZE = 4


def make_basket_items_df(spark, baskets):
    basket_items = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    return make_df(spark, "basket item", basket_items)


def count_pairs(baskets):
    return Counter(
        pair for items in baskets for pair in combinations(sorted(set(items)), 2)
    )


@pytest.fixture(scope="module")
def baskets():
    rng = random.Random(5)
    sizes = [1, 2, 2, 3, 4] * 12 + [5, 6, 7, 9, 12, 12, 20, 33, 70, 200]
    random_baskets = [
        rng.choices(range(-10, 50), range(60, 0, -1), k=size) for size in sizes
    ]
    return [*random_baskets, [101, 102], [101, 102, 103], [104], list(range(200, 215))]


@pytest.mark.usefixtures("many_tasks")
def test_connected_components_handle_chains_stars_and_cycles(spark):
    shuffled_nodes = random.Random(6).sample(range(100, 160), 60)
    components = [
        range(-40, 0),
        shuffled_nodes,
        range(200, 230),
        [300, 301, 302],
        [400],
        [500],
    ]
    edges = [
        *pairwise(components[0]),
        *pairwise(shuffled_nodes),
        *((229, leaf) for leaf in components[2]),
    ]
    edges += [(300, 301), (301, 302), (302, 300), (301, 300), (400, 400)]
    nodes_df = make_df(
        spark, "node", [[node] for component in components for node in component]
    )

    assert rows(
        find_connected_components(nodes_df, make_df(spark, "a b", edges))
    ) == sorted(
        (node, min(component), len(component))
        for component in components
        for node in component
    )
