"""Incrementally maintain the most frequent product pairs as order lines arrive.

Pair counts are maintained only for a watch list of best sellers, and each batch updates them from
the affected baskets. The ranking is exact as long as every unwatched product's support (basket
count) is below the count of the last ranked pair. Otherwise all stored baskets are rescanned. The
watch list extends well below that threshold, so only a previously low-ranked product triggers this.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.operators.merge import add_up
from tillhouse.operators.pairs import PAIR, best_pairs, find_leaders, pairs_among
from tillhouse.operators.partners import top_pairs
from tillhouse.schemas import BY_ORDER, BY_PRODUCT, LINE_KEY, Table
from tillhouse.session import run_in_parallel
from tillhouse.sources.store import Draft, Release
from tillhouse.streaming.batches import build_publishing_writer

_BASKET_MEMBERS = Table(
    "basket_members", dict.fromkeys(LINE_KEY, "bigint"), key=LINE_KEY, blocks=BY_ORDER
)
_PRODUCT_SUPPORT = Table(
    "product_baskets",
    {"product_id": "bigint", "count": "bigint"},
    ("product_id",),
    blocks=BY_PRODUCT,
)
_WATCHED_PAIRS = Table(
    "watched_pairs",
    dict.fromkeys([*PAIR, "together"], "bigint"),
    key=tuple(PAIR),
    small=True,
)
_RANKING = _WATCHED_PAIRS.named("pair_ranking")


def track_top_pairs(
    events: DataFrame, root: str, n: int = 20, watch: int = 1024
) -> DataStreamWriter:
    """Maintain the top `n` pairs by order count, tracking `watch` products between full recounts.

    An order's basket is the set of products that appear in any of its events.
    """

    def process_batch(fresh: DataFrame, draft: Draft) -> None:
        earlier = _to_basket_items(
            draft.matching(_BASKET_MEMBERS, fresh, on=["order_id"])
        )
        run_in_parallel(
            draft.spark,
            partial(draft.append, _BASKET_MEMBERS, fresh),
            partial(
                draft.merge,
                _PRODUCT_SUPPORT,
                fresh.withColumn("count", F.lit(1)),
                add_up,
            ),
            partial(_count_watched_pairs, draft, earlier, _to_basket_items(fresh)),
        )
        ranking = _get_ranking_if_exact(draft, n)
        draft.replace(
            _RANKING, _recount(draft, n, watch) if ranking is None else ranking
        )

    distinct_lines = events.select(*LINE_KEY).dropDuplicates()
    return build_publishing_writer(distinct_lines, root, "top_pairs", process_batch)


def read_top_pairs(release: Release) -> DataFrame:
    """Read the ranking maintained by `track_top_pairs`, most frequent pair first."""
    ranking = release.read(_RANKING).orderBy(F.desc("together"), *PAIR)
    return ranking.toDF("product_id_1", "product_id_2", "times_ordered_together")


def _to_basket_items(lines: DataFrame) -> DataFrame:
    return lines.selectExpr("order_id AS basket", "product_id AS item")


def _count_watched_pairs(draft: Draft, earlier: DataFrame, fresh: DataFrame) -> None:
    """Add the affected baskets' current pair counts and subtract their previous contribution."""
    if watched_ids := draft.notes.get("watched"):
        current_counts = pairs_among(earlier.unionByName(fresh), watched_ids)
        retractions = pairs_among(earlier, watched_ids).withColumn(
            "together", -F.col("together")
        )
        draft.merge(_WATCHED_PAIRS, current_counts.unionByName(retractions), add_up)


def _get_ranking_if_exact(draft: Draft, n: int) -> DataFrame | None:
    watched_ids = draft.notes.get("watched")
    if not watched_ids:
        return None
    ranking, min_support = best_pairs(draft.read(_WATCHED_PAIRS), n)
    is_unwatched = f"product_id NOT IN ({', '.join(map(str, watched_ids))})"
    unwatched_candidates = draft.read(_PRODUCT_SUPPORT).where(
        f"count >= {min_support} AND {is_unwatched}"
    )
    return ranking if unwatched_candidates.isEmpty() else None


def _recount(draft: Draft, n: int, watch: int) -> DataFrame:
    """Rebuild the watch list and recompute the pair ranking from all stored baskets."""
    basket_items = _to_basket_items(draft.read(_BASKET_MEMBERS))
    top_products = find_leaders(
        draft.read(_PRODUCT_SUPPORT).toDF("item", "count"), watch
    )
    draft.notes["watched"] = top_products.items
    draft.replace(_WATCHED_PAIRS, pairs_among(basket_items, top_products.items))
    return top_pairs(
        basket_items, top_products, n, leader_pairs=draft.read(_WATCHED_PAIRS)
    )
