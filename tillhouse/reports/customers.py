"""Customer rankings, features and cohorts. Null quantities and prices are treated as zero."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_index, truncate_to_month
from tillhouse.functions.money import money_or_zero, or_zero, safe_divide
from tillhouse.operators.frames import join_skewed_summary
from tillhouse.operators.running import descending_ranks, running_sums
from tillhouse.scratch import materialize, materialize_measured
from tillhouse.session import run_in_parallel
from tillhouse.warehouse.mart import Mart


def spend_ranking(mart: Mart) -> DataFrame:
    """Rank every known customer with sales by spend, overall and within their region.

    Ties share a rank and leave a gap after it, as with SQL `RANK`.
    """
    spend = materialize(
        mart.customer_totals().select(
            "customer_id", "region_name", money_or_zero("amount").alias("total_spent")
        )
    )

    def compute_ranks(rank_column: str, *partition_by: str) -> DataFrame:
        counts = spend.groupBy(*partition_by, "total_spent").count()
        return descending_ranks(counts, partition_by, "total_spent").withColumnRenamed(
            "rank", rank_column
        )

    overall, regional = run_in_parallel(
        spend.sparkSession,
        lambda: compute_ranks("overall_rank"),
        lambda: compute_ranks("region_rank", "region_name"),
    )
    ranked = spend.join(overall, "total_spent").join(
        regional, ["region_name", "total_spent"]
    )
    return ranked.select(*spend.columns, "overall_rank", "region_rank")


def purchase_history(mart: Mart) -> DataFrame:
    """Return orders, total_spent, recency_days and tenure_days for each customer ID with sales.

    Recency and tenure are relative to the latest sale overall, including guest orders.
    """
    histories, metrics = materialize_measured(
        mart.order_totals()
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("orders"),
            money_or_zero(F.sum("amount")).alias("total_spent"),
            F.min("order_date").alias("first_date"),
            F.max("order_date").alias("last_date"),
        ),
        today=F.unix_date(F.max("last_date")),
    )
    as_of_day = F.lit(metrics["today"]).cast("int")
    return histories.where("customer_id IS NOT NULL").select(
        "customer_id",
        "orders",
        "total_spent",
        (as_of_day - F.unix_date("last_date")).alias("recency_days"),
        (as_of_day - F.unix_date("first_date")).alias("tenure_days"),
    )


def customer_features(mart: Mart) -> DataFrame:
    """Return recency, frequency, spend, distinct products and top category per known customer.

    The top category has the most fact rows for that customer, with ties broken alphabetically.
    """
    preferences = (
        mart.facts()
        .groupBy("customer_id", "product_id")
        .count()
        .join(mart.products(), "product_id")
        .groupBy("customer_id", "category_name")
        .agg(F.count("*").alias("products"), F.sum("count").alias("facts"))
        .groupBy("customer_id")
        .agg(
            F.sum("products").alias("products"),
            F.expr(
                "min_by(category_name, struct(-facts, category_name)) AS top_category"
            ),
        )
    )
    return (
        mart.customers()
        .join(purchase_history(mart), "customer_id", "left")
        .join(preferences, "customer_id", "left")
        .select(
            "customer_id",
            or_zero("orders").alias("orders"),
            or_zero("products").alias("products"),
            money_or_zero("total_spent").alias("total_spent"),
            "recency_days",
            "tenure_days",
            "top_category",
        )
    )


def order_sequence(mart: Mart) -> DataFrame:
    """Compute point-in-time customer features for each order.

    No row depends on later orders, so future data cannot leak into training. Per-customer windows
    run over daily aggregates, which bounds their size by the date range; running sums over
    individual orders are computed in slices.
    """
    orders = (
        mart.order_totals()
        .where("customer_id IS NOT NULL")
        .select(
            "order_id",
            "customer_id",
            "order_date",
            money_or_zero("amount").alias("order_value"),
        )
    )
    running_totals = running_sums(
        orders,
        ["customer_id"],
        ["order_date", "order_id"],
        order_no=F.lit(1),
        spend=F.col("order_value"),
    )

    customer_window = Window.partitionBy("customer_id").orderBy(
        F.unix_date("order_date")
    )
    daily_features = (
        running_totals.groupBy("customer_id", "order_date")
        .agg(
            F.min("order_id").alias("first_order"),
            F.sum("order_value").alias("day_value"),
        )
        .select(
            "customer_id",
            "order_date",
            "first_order",
            F.datediff("order_date", F.lag("order_date").over(customer_window)).alias(
                "wait"
            ),
            F.sum("day_value")
            .over(customer_window.rangeBetween(-90, -1))
            .alias("recent_spend"),
        )
    )
    return join_skewed_summary(
        running_totals, daily_features, ["customer_id", "order_date"]
    ).select(
        *orders.columns,
        "order_no",
        F.expr("if(order_id = first_order, wait, 0) AS days_since_previous"),
        money_or_zero(F.expr("spend - order_value")).alias("prior_spend"),
        money_or_zero("recent_spend").alias("spend_prior_90d"),
    )


def cohort_retention(mart: Mart) -> DataFrame:
    """Compute monthly active customers, revenue and retention by first-purchase month cohort."""
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    months_since = month_index("month") - month_index("cohort_month")
    cohort_activity = (
        mart.lines()
        .where("customer_id IS NOT NULL")
        .groupBy("customer_id", truncate_to_month("order_date").alias("month"))
        .agg(F.sum("amount").alias("amount"))
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(
            F.count("*").alias("active_customers"),
            money_or_zero(F.sum("amount")).alias("revenue"),
        )
    )
    # The whole cohort is active in its first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_activity.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        "revenue",
    ).withColumn("retention", safe_divide("active_customers", "cohort_size"))
