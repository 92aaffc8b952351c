"""Plans for the ten standard reports, computed directly from the first extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.inputs import build_first_mart
from tillhouse.reports import standard


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and units per day."""
    return standard.daily_sales(build_first_mart(spark, data_dir))


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and units per calendar month."""
    return standard.monthly_sales(build_first_mart(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten product names by revenue."""
    return standard.top_products(build_first_mart(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customer names by spend, including ties."""
    return standard.top_customers(build_first_mart(spark, data_dir))


def region_category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by region and category, with subtotals and a grand total."""
    return standard.region_category_rollup(build_first_mart(spark, data_dir))


def top_categories_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two best-selling categories in each region."""
    return standard.top_categories_per_region(build_first_mart(spark, data_dir))


def yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual revenue and year-over-year growth."""
    return standard.yoy_growth(build_first_mart(spark, data_dir))


def avg_items_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average units per fact row and the fact row count."""
    return standard.avg_items_per_order(build_first_mart(spark, data_dir))


def top_product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty product pairs most often ordered together."""
    return standard.top_product_pairs(build_first_mart(spark, data_dir))


def sales_by_price_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and units by unit price bucket."""
    return standard.sales_by_price_bucket(build_first_mart(spark, data_dir))
