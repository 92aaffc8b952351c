"""Approximate distinct counts and quantiles, using mergeable sketches to avoid shuffling rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import truncate_to_month
from tillhouse.functions.money import money_or_zero
from tillhouse.operators.sketches import (
    distinct_count_sketch,
    estimate_rolling_distinct,
)
from tillhouse.scratch import materialize
from tillhouse.warehouse.mart import Mart

# A quantile's relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000


def buyers_rollup(mart: Mart) -> DataFrame:
    """Count facts and estimate distinct buyers by category and month, by category, and overall."""
    monthly_sketches = (
        mart.facts()
        .where("customer_id IS NOT NULL")
        .join(mart.products(), "product_id")
        .groupBy("category_name", truncate_to_month("order_date").alias("month"))
        .agg(
            F.count("*").alias("facts"),
            distinct_count_sketch("customer_id").alias("sketch"),
        )
    )
    return monthly_sketches.rollup("category_name", "month").agg(
        F.sum("facts").alias("facts"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers"),
    )


def rolling_active_customers(
    orders: DataFrame, window_days: Sequence[int] = (30, 365)
) -> DataFrame:
    """Count daily non-guest orders and estimate active customers over each trailing window."""
    daily_sketches = materialize(
        orders.where("order_date IS NOT NULL AND customer_id IS NOT NULL")
        .groupBy(F.col("order_date").alias("full_date"))
        .agg(
            F.count("*").alias("orders"),
            distinct_count_sketch("customer_id").alias("sketch"),
        )
    )
    activity = daily_sketches.drop("sketch")
    for days in window_days:
        estimates = estimate_rolling_distinct(
            daily_sketches, "full_date", "sketch", days, f"active_{days}d"
        )
        activity = activity.join(estimates, "full_date")
    return activity


def order_value_quantiles(mart: Mart) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value for each month.

    Each result is an actual order value. The sketch uses doubles, which lose cent precision for
    very large values, so estimates are joined back to the orders to recover the exact amounts.
    """
    order_values = materialize(
        mart.order_totals().select(
            truncate_to_month("order_date").alias("month"),
            money_or_zero("amount").alias("value"),
        )
    )
    double_value = F.col("value").cast("double")
    quantiles = F.percentile_approx(double_value, [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    monthly_quantiles = order_values.groupBy("month").agg(
        F.count("*").alias("orders"), quantiles.alias("at")
    )
    decimal_quantiles = [
        F.min(F.when(double_value == F.col("at")[index], F.col("value"))).alias(name)
        for index, name in enumerate(["p50", "p90", "p99"])
    ]
    return (
        order_values.join(F.broadcast(monthly_quantiles), "month")
        .groupBy("month", "orders")
        .agg(*decimal_quantiles)
    )
