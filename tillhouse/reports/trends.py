"""Sales trend reports. Null quantities and prices are treated as zero.

Unpartitioned windows are used only after sales are aggregated to one row per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_index, truncate_to_month, day_of_week
from tillhouse.functions.money import (
    money_or_zero,
    or_zero,
    percent_change,
    safe_divide,
)
from tillhouse.functions.rules import first_matching_label
from tillhouse.operators.frames import join_skewed_summary
from tillhouse.schemas import MONEY
from tillhouse.sources.extract import Extract
from tillhouse.warehouse.mart import ExtractMart, Mart, totals


def daily_revenue(mart: Mart, min_days: int = 1) -> DataFrame:
    """Return `full_date` and `revenue` for every calendar day from the first sale to the last.

    The series is extended backwards if needed to cover at least `min_days` days.
    """
    date_window = Window.orderBy("order_date")
    last_sale_date = F.max("order_date").over(Window.partitionBy())
    series_start = F.least("order_date", last_sale_date - (min_days - 1))
    range_start = F.coalesce(F.lag("order_date").over(date_window) + 1, series_start)
    date_ranges = mart.day_totals().withColumn("since", range_start)
    date_spine = date_ranges.withColumn(
        "full_date", F.explode(F.sequence("since", "order_date"))
    )
    revenue = money_or_zero(F.expr("if(full_date = order_date, amount, NULL)"))
    return date_spine.select("full_date", revenue.alias("revenue"))


def rolling_daily_sales(mart: Mart) -> DataFrame:
    """Return gap-filled daily revenue with rolling 7-day, 28-day and year-to-date totals."""
    date_window = Window.orderBy("full_date")
    windows = {
        "revenue_7d": date_window.rowsBetween(-6, 0),
        "revenue_28d": date_window.rowsBetween(-27, 0),
        "revenue_ytd": date_window.partitionBy(F.year("full_date")),
    }
    sums = {
        name: F.sum("revenue").over(window).cast(MONEY)
        for name, window in windows.items()
    }
    return daily_revenue(mart).withColumns(sums)


def daily_sales_anomalies(mart: Mart, weeks: int = 7, factor: int = 2) -> DataFrame:
    """Return days with revenue above `baseline * factor` or below `baseline / factor`.

    The baseline is the median for the same weekday over the preceding `weeks`, which must be odd.
    """
    if weeks % 2 == 0:
        raise ValueError("weeks must be odd, so that the median is one day's revenue")
    weekday_window = Window.partitionBy(F.dayofweek("full_date")).orderBy("full_date")
    history = F.sort_array(
        F.collect_list("revenue").over(weekday_window.rowsBetween(-weeks, -1))
    )
    revenue = F.col("revenue")
    baseline = F.col("baseline")
    direction = first_matching_label(
        [("spike", revenue > baseline * factor), ("drop", revenue * factor < baseline)]
    )
    return (
        daily_revenue(mart)
        .withColumn(
            "baseline", F.when(F.size(history) == weeks, F.get(history, weeks // 2))
        )
        .withColumn("direction", direction)
        .where("baseline > 0 AND direction IS NOT NULL")
    )


def category_monthly_growth(mart: Mart) -> DataFrame:
    """Return monthly revenue per category with month-over-month and year-over-year growth."""

    def lag_revenue(months: int) -> Column:
        month_window = Window.partitionBy("category_name").orderBy("month_no")
        return F.max("revenue").over(month_window.rangeBetween(-months, -months))

    return (
        mart.category_lines()
        .groupBy("category_name", truncate_to_month("order_date").alias("month"))
        .agg(money_or_zero(F.sum("amount")).alias("revenue"))
        .withColumn("month_no", month_index("month"))
        .withColumns({"month_ago": lag_revenue(1), "year_ago": lag_revenue(12)})
        .select(
            "category_name",
            "month",
            "revenue",
            percent_change("revenue", "month_ago").alias("mom_pct"),
            percent_change("revenue", "year_ago").alias("yoy_pct"),
        )
    )


def monthly_returns(extract: Extract) -> DataFrame:
    """Compute units sold, units returned and the refunded amount per category and month.

    A return is an order line with a negative quantity. The fact table nets returns against the
    order's other lines, so this report reads the raw source lines.
    """
    return (
        ExtractMart(extract)
        .category_lines()
        .groupBy("category_name", truncate_to_month("order_date").alias("month"))
        .agg(
            F.expr("sum(greatest(units, 0)) AS units_sold"),
            F.expr("sum(greatest(-units, 0)) AS units_returned"),
            money_or_zero(F.expr("-sum(amount) FILTER (WHERE units < 0)")).alias(
                "refunded"
            ),
        )
        .withColumn("return_rate", safe_divide("units_returned", "units_sold"))
    )


def monthly_order_metrics(mart: Mart) -> DataFrame:
    """Compute monthly order, buyer and first-time buyer counts, and per-order averages.

    Guest orders are included in order counts but excluded from buyer counts.
    """
    customer_months = (
        mart.order_totals()
        .groupBy("customer_id", truncate_to_month("order_date").alias("month"))
        .agg(F.count("*").alias("orders"), *totals())
    )
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    is_new = F.isnotnull("customer_id") & (F.col("month") == first_month)
    monthly_totals = (
        customer_months.withColumn("is_new", is_new)
        .groupBy("month")
        .agg(
            F.sum("orders").alias("orders"),
            F.count("customer_id").alias("buyers"),
            F.count_if("is_new").alias("new_buyers"),
            money_or_zero(F.sum("amount")).alias("revenue"),
            money_or_zero(F.expr("sum(amount) FILTER (WHERE is_new)")).alias(
                "new_buyer_revenue"
            ),
            or_zero(F.sum("units")).alias("units"),
        )
    )
    averages = {
        "avg_order_value": safe_divide("revenue", "orders"),
        "avg_units_per_order": safe_divide("units", "orders"),
    }
    return monthly_totals.withColumns(averages).drop("units")


def weekday_sales_by_region(mart: Mart) -> DataFrame:
    """Aggregate orders and revenue from known customers by region and weekday (0 = Sunday)."""
    customer_regions = mart.customers().select("customer_id", "region_name")
    daily_totals = (
        join_skewed_summary(mart.order_totals(), customer_regions, "customer_id")
        .groupBy("region_name", "order_date")
        .agg(F.count("*").alias("orders"), *totals())
    )
    return (
        daily_totals.groupBy("region_name", day_of_week("order_date").alias("weekday"))
        .agg(
            F.count("*").alias("sales_days"),
            F.sum("orders").alias("orders"),
            money_or_zero(F.sum("amount")).alias("revenue"),
        )
        .withColumn("revenue_per_day", safe_divide("revenue", "sales_days"))
    )


def sales_cube(mart: Mart) -> DataFrame:
    """Build a cube of sales to known customers by year, region and category; null means "all".

    A naive cube with two distinct counts would expand every line into 24 rows. Instead, each order
    or customer is flagged in exactly one base cell per subtotal. This makes the distinct counts
    additive, so only the pre-aggregated cells are expanded.
    """

    def flag_first_row(*partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy("year", "category_name")
        return (F.row_number().over(window) == 1).cast("bigint")

    def sum_cols(*names: str) -> list[Column]:
        return [F.sum(name).alias(name) for name in names]

    order_totals = (
        mart.category_lines()
        .groupBy(
            "order_id",
            "customer_id",
            F.year("order_date").alias("year"),
            "category_name",
        )
        .agg(*totals())
        .withColumn("any_orders", flag_first_row("order_id", "customer_id", "year"))
    )
    buyer_totals = order_totals.groupBy("customer_id", "year", "category_name").agg(
        F.count("*").alias("orders"), *sum_cols("any_orders"), *totals()
    )
    flags = {
        "year_buyers": flag_first_row("customer_id", "year"),
        "category_buyers": flag_first_row("customer_id", "category_name"),
        "any_buyers": flag_first_row("customer_id"),
    }
    dimensions = ["year", "region_name", "category_name"]
    base_cells = (
        buyer_totals.repartition("customer_id")
        .join(mart.customers(), "customer_id")
        .withColumns(flags)
        .groupBy(*dimensions)
        .agg(
            F.count("*").alias("buyers"),
            *sum_cols("orders", "any_orders", *flags),
            *totals(),
        )
    )
    all_years = F.grouping("year") == 1
    all_categories = F.grouping("category_name") == 1
    return base_cells.cube(*dimensions).agg(
        F.when(all_categories, F.sum("any_orders"))
        .otherwise(F.sum("orders"))
        .alias("orders"),
        F.when(all_years & all_categories, F.sum("any_buyers"))
        .when(all_years, F.sum("category_buyers"))
        .when(all_categories, F.sum("year_buyers"))
        .otherwise(F.sum("buyers"))
        .alias("buyers"),
        money_or_zero(F.sum("amount")).alias("revenue"),
        or_zero(F.sum("units")).alias("units_sold"),
    )
