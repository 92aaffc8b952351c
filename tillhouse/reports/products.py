"""Product rankings, features and price history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import truncate_to_month
from tillhouse.functions.money import money_or_zero, or_zero, safe_divide
from tillhouse.operators.merge import latest_per_key, upsert
from tillhouse.operators.running import (
    as_of_join,
    max_over_preceding,
    min_over_following,
    running_sums,
)
from tillhouse.schemas import EVENT_ORDER, LINE_KEY, MONEY
from tillhouse.scratch import materialize_measured
from tillhouse.warehouse.mart import Mart


def top_products_per_category_month(mart: Mart, n: int = 3) -> DataFrame:
    """Return the top `n` products by revenue for each month and category."""
    # Spark applies the top-n limit per group within each task before the window shuffle.
    rank_window = Window.partitionBy("month", "category_name").orderBy(
        F.desc("revenue"), "product_id"
    )
    return (
        mart.lines()
        .groupBy(truncate_to_month("order_date").alias("month"), "product_id")
        .agg(
            money_or_zero(F.sum("amount")).alias("revenue"),
            or_zero(F.sum("units")).alias("units_sold"),
        )
        .join(mart.products(), "product_id")
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= n)
        .select(
            "month",
            "category_name",
            "place",
            "product_id",
            "product_name",
            "revenue",
            "units_sold",
        )
    )


def revenue_concentration(mart: Mart) -> DataFrame:
    """Rank all products, including unsold ones, by revenue and add cumulative revenue and share."""
    product_sales = mart.product_totals().select("product_id", "amount")
    product_revenue = (
        mart.products()
        .join(product_sales, "product_id", "left")
        .select("product_id", money_or_zero("amount").alias("revenue"))
    )
    ranked = running_sums(
        product_revenue,
        [],
        [F.desc("revenue"), "product_id"],
        place=F.lit(1),
        so_far=F.col("revenue"),
    )
    total_revenue = ranked.agg(F.sum("revenue")).scalar()
    return ranked.select(
        "product_id",
        "revenue",
        "place",
        F.col("so_far").cast(MONEY).alias("cumulative_revenue"),
        safe_divide("so_far", total_revenue).alias("cumulative_share"),
    )


def product_features(mart: Mart) -> DataFrame:
    """Compute demand, buyer, repeat-purchase and single-product order features per product.

    Products with no sales are included.
    """
    facts, metrics = materialize_measured(
        mart.facts(), today=F.unix_date(F.max("order_date"))
    )
    is_recent = F.unix_date("order_date") > F.lit(metrics["today"]) - 90
    buyer_totals = facts.groupBy("product_id", "customer_id").agg(
        F.count("*").alias("orders"),
        F.sum("amount").alias("amount"),
        F.sum("units").alias("units"),
        F.sum(F.when(is_recent, F.col("units"))).alias("recent_units"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    )
    demand = buyer_totals.groupBy("product_id").agg(
        F.sum("orders").alias("orders"),
        F.count("customer_id").alias("buyers"),
        F.expr("count(customer_id) FILTER (WHERE orders > 1) AS repeat_buyers"),
        F.sum("amount").alias("revenue"),
        F.sum("units").alias("units_sold"),
        F.sum("recent_units").alias("units_90d"),
        F.min("first_date").alias("first_sold"),
        F.max("last_date").alias("last_sold"),
    )
    single_product_orders = (
        facts.groupBy("order_id")
        .agg(F.count("*").alias("size"), F.min("product_id").alias("product_id"))
        .where("size = 1")
        .groupBy("product_id")
        .agg(F.count("*").alias("solo_orders"))
    )
    count_cols = ["orders", "solo_orders", "buyers", "repeat_buyers"]
    unit_cols = ["units_sold", "units_90d"]
    revenue = money_or_zero("revenue").alias("revenue")
    return (
        mart.products()
        .join(demand, "product_id", "left")
        .join(single_product_orders, "product_id", "left")
        .select(
            "product_id", *count_cols, revenue, *unit_cols, "first_sold", "last_sold"
        )
        .fillna(0, count_cols + unit_cols)
    )


def price_history(products: DataFrame, product_feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history with half-open [`valid_from`, `valid_to`) intervals.

    The initial price from `products` has a null `valid_from`, and the current price has a null
    `valid_to`. Events that do not change the price, such as renames, do not start a new interval.
    """
    events = product_feed.select("product_id", *EVENT_ORDER, "price")
    versions = latest_per_key(
        events, ["product_id", "event_time"], EVENT_ORDER
    ).unionByName(products.select("product_id", "price"), allowMissingColumns=True)
    version_struct = F.struct("event_time", "price")
    changes = (
        max_over_preceding(
            versions, ["product_id"], ["event_time"], previous=version_struct
        )
        .where("previous IS NULL OR NOT previous.price <=> price")
        .selectExpr("product_id", "price", "event_time AS valid_from")
    )
    return min_over_following(
        changes, ["product_id"], ["valid_from"], valid_to=F.col("valid_from")
    )


def revenue_at_order_time_price(
    order_feed: DataFrame, product_feed: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute each order line's amount at the price when first ordered and at the current price.

    The quantity comes from the line's latest event. The price falls back to `products` before a
    product's first price event, or if it has no price events.
    """
    lines = order_feed.groupBy(*LINE_KEY).agg(
        F.min("event_time").alias("ordered_at"),
        F.max_by("quantity", F.struct(*EVENT_ORDER)).alias("quantity"),
    )
    price_events = product_feed.select("product_id", *EVENT_ORDER, "price")
    base_prices = products.select("product_id", "price")
    latest_events = latest_per_key(price_events, ["product_id"], EVENT_ORDER)
    current = upsert(base_prices, latest_events, ["product_id"])
    prices = current.withColumnRenamed("price", "price_now").join(
        base_prices, "product_id", "left"
    )
    return (
        as_of_join(
            lines, price_events, "product_id", ["ordered_at", "order_id"], EVENT_ORDER
        )
        .join(prices, "product_id", "left")
        .withColumn("price_then", F.expr("if(version IS NULL, price, version.price)"))
        .selectExpr(
            *lines.columns,
            "price_then",
            "price_now",
            f"CAST(quantity * price_then AS {MONEY}) AS amount_then",
            f"CAST(quantity * price_now AS {MONEY}) AS amount_now",
        )
    )
