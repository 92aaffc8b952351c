"""Recommend products that a customer has not bought yet.

A product's score estimates the probability that it is in the customer's next basket: its share of
all baskets, plus its co-occurrence uplift with the products in that customer's purchase history.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.models.evaluation import EvaluationResult, with_age
from tillhouse.operators.baskets import Baskets, count_baskets
from tillhouse.operators.frames import (
    join_skewed_summary,
    repartition_for_aggregation,
    union_all,
)
from tillhouse.operators.pairs import Threshold, both_ways, frequent_pairs
from tillhouse.operators.partners import Twins
from tillhouse.operators.running import running_sums
from tillhouse.operators.sieve import BitmapFilter
from tillhouse.scratch import materialize
from tillhouse.session import run_in_parallel
from tillhouse.warehouse.mart import Mart

# A companion (rule consequent) must co-occur with a product in at least three baskets, and the
# rule's confidence must exceed the companion's overall basket share by at least 0.05.
_COMPANION_THRESHOLD = Threshold(3)
_MIN_COMPANION_UPLIFT = 0.05
# Pseudocounts that smooth the estimates for short histories.
_PRIOR_BASKETS = 5
_PRIOR_PURCHASES = 3
_RANKS_PER_BUCKET = 1024

_SUPPORT_CLASS_KEY = ["twin_1", "support_1"]
_CONFIDENCE_BAND_KEY = ["twin_2", "least_confidence"]


@dataclass(frozen=True)
class _BulkBasketRules:
    """Association rules from bulk baskets, stored without enumerating product pairs.

    Products in the same `Twins` group with equal support form a support class and share the same
    bulk-basket companions. Those in a group that are companions of the same classes form a
    confidence band, within which any customer's scores follow the sales ranking.
    `kinds` maps each product to its support class, and `bands` to its band and rank (`band_place`).
    `links` maps classes to bands with a `confidence`; uplift is that minus the companion's share.
    """

    kinds: DataFrame
    links: DataFrame
    bands: DataFrame


def recommend_products(
    mart: Mart, n: int = 10, held_out_days: int = 90
) -> EvaluationResult:
    """Recommend `n` products per customer, training on baskets before the last `held_out_days`.

    The metrics count customers who bought a recommended product in the holdout period, both for
    the model and for a baseline of the `n` best sellers that the customer had not bought yet.
    """
    lines = with_age(mart.purchases(), "order_date")
    train_df = lines.where(F.col("age") >= held_out_days)
    (popularity, pair_rules, bulk_rules), purchases = run_in_parallel(
        lines.sparkSession,
        lambda: _learn_association_rules(train_df),
        lambda: _count_purchases(train_df),
    )
    candidates = materialize(
        _generate_candidates(purchases, popularity, pair_rules, bulk_rules, n)
    )
    recommendations = materialize(_top_n_per_customer(candidates, "score", n))

    holdout_df = lines.where(F.col("age") < held_out_days)
    prefiltered = BitmapFilter(holdout_df, "customer_id").passed(candidates)
    eval_candidates = prefiltered.join(holdout_df, "customer_id", "left_semi")
    best_sellers = _top_n_per_customer(eval_candidates, "share", n)
    model_hits, baseline_hits = run_in_parallel(
        lines.sparkSession,
        lambda: _count_hits(recommendations, holdout_df),
        lambda: _count_hits(best_sellers, holdout_df),
    )
    return EvaluationResult(
        recommendations, {"model_hits": model_hits, "baseline_hits": baseline_hits}
    )


def _learn_association_rules(
    train_df: DataFrame,
) -> tuple[DataFrame, DataFrame, _BulkBasketRules | None]:
    """Return product popularity (`share`, `sales_place`), pair rules and any bulk-basket rules.

    A pair rule's `uplift` excludes the part due to bulk baskets alone, which the bulk rules cover.
    """
    basket_items = train_df.selectExpr("order_id AS basket", "product_id AS item")
    baskets = Baskets(basket_items, least_support=_COMPANION_THRESHOLD.together)
    product_counts = train_df.groupBy("product_id").count()
    basket_count, ranked_products, pairs, item_groups = run_in_parallel(
        train_df.sparkSession,
        lambda: count_baskets(basket_items),
        lambda: running_sums(
            product_counts, [], [F.desc("count"), "product_id"], sales_place=F.lit(1)
        ),
        lambda: frequent_pairs(baskets, _COMPANION_THRESHOLD, outside_giants=True),
        lambda: Twins.of(baskets, _COMPANION_THRESHOLD.together),
    )
    popularity = materialize(
        ranked_products.selectExpr(
            "product_id",
            "sales_place",
            "count AS support",
            f"count / {basket_count} AS share",
        )
    )

    def uplift_sql(pair_count_col: str) -> str:
        uplift = f"{_confidence_sql(pair_count_col)} - support_2 / {basket_count}"
        return f"if({uplift} >= {_MIN_COMPANION_UPLIFT}D, {uplift}, 0)"

    pair_rules = (
        both_ways(pairs)
        .join(item_groups.side(1), "item_1", "left")
        .join(item_groups.side(2), "item_2", "left")
        .join(
            item_groups.overlaps.toDF("twin_1", "twin_2", "in_giants"),
            ["twin_1", "twin_2"],
            "left",
        )
        .selectExpr(
            "item_1 AS product_id",
            "item_2 AS companion_id",
            f"{uplift_sql('together')} - {uplift_sql('in_giants')} AS uplift",
        )
    )
    bulk_rules = (
        None
        if item_groups.overlaps.isEmpty()
        else _learn_bulk_basket_rules(item_groups, popularity)
    )
    return popularity, materialize(pair_rules.where("uplift > 0")), bulk_rules


def _confidence_sql(pair_count_col: str) -> str:
    return f"{pair_count_col} / (support_1 + {_PRIOR_BASKETS})"


def _learn_bulk_basket_rules(
    item_groups: Twins, popularity: DataFrame
) -> _BulkBasketRules:
    products = materialize(
        popularity.join(item_groups.members.toDF("product_id", "twin"), "product_id")
    )
    support_classes = products.selectExpr(
        "product_id", "twin AS twin_1", "support AS support_1"
    )
    consequents = products.withColumnRenamed("twin", "twin_2")
    candidate_rules = materialize(
        item_groups.overlaps.join(
            support_classes.select(*_SUPPORT_CLASS_KEY).distinct(), "twin_1"
        )
        .selectExpr(
            *_SUPPORT_CLASS_KEY,
            "twin_2",
            f"{_confidence_sql('together')} AS confidence",
        )
        .where(F.col("confidence") >= _MIN_COMPANION_UPLIFT)
    )
    min_confidences = materialize(
        candidate_rules.select("twin_2", "confidence")
        .distinct()
        .join(consequents.select("twin_2", "share").distinct(), "twin_2")
        .where(F.expr("confidence - share") >= _MIN_COMPANION_UPLIFT)
        .groupBy("twin_2", "share")
        .agg(F.min("confidence").alias("least_confidence"))
    )
    band_rules = candidate_rules.join(
        min_confidences.select(*_CONFIDENCE_BAND_KEY).distinct(), "twin_2"
    )
    product_bands = consequents.join(min_confidences, ["twin_2", "share"])
    band_ranks = running_sums(
        product_bands, _CONFIDENCE_BAND_KEY, ["sales_place"], band_place=F.lit(1)
    )
    return _BulkBasketRules(
        support_classes,
        materialize(band_rules.where("confidence >= least_confidence")),
        materialize(
            band_ranks.select("product_id", *_CONFIDENCE_BAND_KEY, "band_place")
        ),
    )


def _count_purchases(train_df: DataFrame) -> DataFrame:
    grouped = train_df.where("customer_id IS NOT NULL").groupBy(
        "customer_id", "product_id"
    )
    return materialize(grouped.agg(F.count("*").alias("purchases")))


def _generate_candidates(
    purchases: DataFrame,
    popularity: DataFrame,
    pair_rules: DataFrame,
    bulk_rules: _BulkBasketRules | None,
    n: int,
) -> DataFrame:
    """Score every unpurchased product that could rank in a customer's top `n`.

    Candidates are the pair-rule companions of their purchases, plus the best sellers overall and
    in each confidence band linked to those purchases. For a customer who has bought k products,
    the top k + n best sellers include at least `n` new ones, unless the catalogue is too small.
    """
    customer_stats = purchases.groupBy("customer_id").agg(
        F.expr(f"count(*) + {n} AS depth"),
        F.expr(f"sum(purchases) + {_PRIOR_PURCHASES} AS total"),
    )
    antecedents = join_skewed_summary(
        BitmapFilter(pair_rules, "product_id").passed(purchases),
        customer_stats,
        "customer_id",
    )
    rule_candidates = antecedents.join(pair_rules, "product_id").selectExpr(
        "customer_id",
        "companion_id AS product_id",
        "uplift * purchases / total AS affinity",
    )
    candidate_dfs = [
        _select_top_ranked(customer_stats, popularity, [], "sales_place"),
        rule_candidates,
    ]
    buyers_per_rule = (
        purchases.groupBy("product_id").count().join(pair_rules, "product_id")
    )
    estimated_rows = _sum_column(customer_stats, "depth") + _sum_column(
        buyers_per_rule, "count"
    )
    if bulk_rules is None:
        return _score_candidates(candidate_dfs, estimated_rows, purchases, popularity)

    purchases_with_totals = join_skewed_summary(
        purchases, customer_stats, "customer_id"
    )
    affinity_terms = _compute_affinity_terms(purchases_with_totals, bulk_rules)
    join_keys = ["customer_id", *_CONFIDENCE_BAND_KEY]
    purchased_per_band = (
        purchases.join(bulk_rules.bands, "product_id").groupBy(*join_keys).count()
    )
    rank_limits = affinity_terms.join(purchased_per_band, join_keys, "left").withColumn(
        "depth", F.expr(f"nvl(count, 0) + {n}")
    )
    candidate_dfs.append(
        _select_top_ranked(
            rank_limits, bulk_rules.bands, _CONFIDENCE_BAND_KEY, "band_place"
        )
    )
    score_sql = "score + nvl(pull - weight * share, 0) AS score"
    return (
        _score_candidates(
            candidate_dfs,
            estimated_rows + _sum_column(rank_limits, "depth"),
            purchases,
            popularity,
        )
        .join(bulk_rules.bands, "product_id", "left")
        .join(affinity_terms, join_keys, "left")
        .selectExpr("customer_id", "product_id", "share", score_sql)
    )


def _compute_affinity_terms(
    purchases_with_totals: DataFrame, bulk_rules: _BulkBasketRules
) -> DataFrame:
    """Compute the terms of `affinity = pull - weight * share` per customer and confidence band."""
    class_weights = (
        purchases_with_totals.join(bulk_rules.kinds, "product_id")
        .groupBy("customer_id", *_SUPPORT_CLASS_KEY)
        .agg(F.expr("sum(purchases) / max(total) AS weight"))
    )
    return materialize(
        class_weights.join(bulk_rules.links, _SUPPORT_CLASS_KEY)
        .groupBy("customer_id", *_CONFIDENCE_BAND_KEY)
        .agg(
            F.expr("sum(weight * confidence) AS pull"), F.expr("sum(weight) AS weight")
        )
    )


def _select_top_ranked(
    rank_limits: DataFrame,
    ranked_products: DataFrame,
    group_cols: list[str],
    rank_col: str,
) -> DataFrame:
    """Select the top `depth` products by `rank_col` for each customer and group."""
    # Generate ranks in buckets so that a very large customer account is spread across tasks.
    return (
        rank_limits.selectExpr(
            "*", f"explode(sequence(1, depth, {_RANKS_PER_BUCKET})) AS first"
        )
        .repartition("customer_id", *group_cols, "first")
        .selectExpr("*", f"least(depth, first + {_RANKS_PER_BUCKET - 1}) AS last")
        .selectExpr(
            "customer_id", *group_cols, f"explode(sequence(first, last)) AS {rank_col}"
        )
        .join(ranked_products.hint("shuffle_hash"), [*group_cols, rank_col])
        .selectExpr("customer_id", "product_id", "0D AS affinity")
    )


def _sum_column(df: DataFrame, column: str) -> int:
    return df.agg(F.sum(column)).first()[0] or 0


def _score_candidates(
    candidate_dfs: list[DataFrame],
    estimated_rows: int,
    purchases: DataFrame,
    popularity: DataFrame,
) -> DataFrame:
    """Score each customer's unpurchased candidates as basket share plus total affinity."""
    # Best sellers are candidates for every customer. A hash join streams their rows without a sort.
    return (
        repartition_for_aggregation(
            union_all([*candidate_dfs, purchases]),
            estimated_rows + purchases.count(),
            "customer_id",
            "product_id",
        )
        .groupBy("customer_id", "product_id")
        .agg(F.sum("affinity").alias("affinity"), F.max("purchases").alias("purchases"))
        .where("purchases IS NULL")
        .join(popularity.hint("shuffle_hash"), "product_id")
        .selectExpr("customer_id", "product_id", "share", "share + affinity AS score")
    )


def _top_n_per_customer(candidates: DataFrame, score_col: str, n: int) -> DataFrame:
    window = Window.partitionBy("customer_id").orderBy(F.desc(score_col), "product_id")
    ranked = candidates.withColumn("place", F.row_number().over(window))
    return ranked.where(F.col("place") <= n).select(
        "customer_id", "place", "product_id", score_col
    )


def _count_hits(recommendations: DataFrame, holdout_df: DataFrame) -> int:
    hits = recommendations.join(holdout_df, ["customer_id", "product_id"], "left_semi")
    return hits.select("customer_id").distinct().count()
