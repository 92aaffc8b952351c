"""Plans that train a model and return its output. Holdout metrics are stored alongside it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import categories, customers, forecasts, recommendations
from tillhouse.models.evaluation import EvaluationResult
from tillhouse.plans.inputs import read_first_extract, build_first_mart
from tillhouse.scratch import scratch_folder


def forecast_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual revenue for the last four weeks."""
    return _publish_model(
        forecasts.forecast_daily_sales(build_first_mart(spark, data_dir))
    )


def forecast_product_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual units per product for the last four weeks."""
    return _publish_model(
        forecasts.forecast_product_demand(build_first_mart(spark, data_dir))
    )


def predict_repeat_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's purchase probability and actual outcome for the last 90 days."""
    orders = read_first_extract(spark, data_dir).orders
    return _publish_model(customers.predict_repeat_purchase(orders))


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five segments by recency, frequency and spend (RFM)."""
    return customers.segment_customers(build_first_mart(spark, data_dir))


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new products to each customer."""
    return _publish_model(
        recommendations.recommend_products(build_first_mart(spark, data_dir))
    )


def suggest_product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every product, including those that match no keyword."""
    products = read_first_extract(spark, data_dir).products
    return _publish_model(categories.suggest_categories(products))


def _publish_model(result: EvaluationResult) -> DataFrame:
    return result.publish(scratch_folder(result.rows.sparkSession, "model"))
