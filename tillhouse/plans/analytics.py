"""Plans for trends, rankings, feature tables and estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.inputs import (
    read_first_extract,
    build_first_mart,
    read_input_table,
)
from tillhouse.reports import customers, estimates, products, trends
from tillhouse.schemas import ORDER_FEED, PRODUCT_FEED, REGION_OVERRIDES
from tillhouse.scratch import scratch_folder
from tillhouse.sources.store import publish_tables
from tillhouse.warehouse.mart import ExtractMart


def dashboard_sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish sales for every combination of year, region and category."""
    cube = trends.sales_cube(build_first_mart(spark, data_dir))
    return publish_tables(scratch_folder(spark, "dashboard"), sales_cube=cube)[
        "sales_cube"
    ]


def monthly_order_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly order counts, new and returning buyers, and per-order averages."""
    return trends.monthly_order_metrics(build_first_mart(spark, data_dir))


def category_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month and year-over-year revenue growth per category."""
    return trends.category_monthly_growth(build_first_mart(spark, data_dir))


def category_monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returned units, refunds and return rate per category and month."""
    return trends.monthly_returns(read_first_extract(spark, data_dir))


def rolling_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily revenue with trailing and year-to-date totals."""
    return trends.rolling_daily_sales(build_first_mart(spark, data_dir))


def daily_sales_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days whose revenue is an outlier for their weekday."""
    return trends.daily_sales_anomalies(build_first_mart(spark, data_dir))


def weekday_sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by region and weekday, with manual region overrides applied."""
    overrides = read_input_table(spark, data_dir, REGION_OVERRIDES)
    return trends.weekday_sales_by_region(
        ExtractMart(read_first_extract(spark, data_dir), overrides)
    )


def top_products_per_category_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three best-selling products per category and month."""
    return products.top_products_per_category_month(build_first_mart(spark, data_dir))


def product_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue, with running totals and shares."""
    return products.revenue_concentration(build_first_mart(spark, data_dir))


def product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish product features: demand, reach, repeat purchases and single-product orders."""
    features = products.product_features(build_first_mart(spark, data_dir))
    return publish_tables(scratch_folder(spark, "products"), features=features)[
        "features"
    ]


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build price validity periods from the first extract and the product feed."""
    feed = read_input_table(spark, data_dir, PRODUCT_FEED)
    return products.price_history(read_first_extract(spark, data_dir).products, feed)


def revenue_at_order_time_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value the order feed's lines at both the order-time price and the current price."""
    return products.revenue_at_order_time_price(
        read_input_table(spark, data_dir, ORDER_FEED),
        read_input_table(spark, data_dir, PRODUCT_FEED),
        read_first_extract(spark, data_dir).products,
    )


def customer_spend_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by spend, overall and within their region."""
    return customers.spend_ranking(build_first_mart(spark, data_dir))


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each customer's recency, frequency, spend and favourite category."""
    features = customers.customer_features(build_first_mart(spark, data_dir))
    return publish_tables(scratch_folder(spark, "customers"), features=features)[
        "features"
    ]


def customer_order_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's per-customer sequence number and the customer's prior spend."""
    return customers.order_sequence(build_first_mart(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cohort retention and revenue by month of first purchase."""
    return customers.cohort_retention(build_first_mart(spark, data_dir))


def approx_buyers_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per category and month, with rollup totals."""
    return estimates.buyers_rollup(build_first_mart(spark, data_dir))


def approx_rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers over the trailing 30 and 365 days for each day."""
    return estimates.rolling_active_customers(
        read_first_extract(spark, data_dir).orders
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value by month."""
    return estimates.order_value_quantiles(build_first_mart(spark, data_dir))
