"""Plans for market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.inputs import read_first_extract, build_first_mart
from tillhouse.reports import baskets, network
from tillhouse.warehouse.mart import ExtractMart


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts and sales by number of distinct products per order."""
    extract = read_first_extract(spark, data_dir)
    return baskets.size_distribution(ExtractMart(extract), extract.orders)


def product_pair_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return association rules for product pairs, with confidence and lift."""
    return baskets.pair_rules(build_first_mart(spark, data_dir))


def also_bought_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five products most often co-purchased with each product."""
    return baskets.also_bought(build_first_mart(spark, data_dir))


def category_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure which categories co-occur in baskets more often than expected by chance."""
    return baskets.category_affinity(build_first_mart(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent itemsets with a minimum support of 0.1%."""
    return baskets.frequent_sets(build_first_mart(spark, data_dir))


def approx_frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent pairs without counting every pair. The returned counts are exact."""
    return baskets.common_pairs(build_first_mart(spark, data_dir))


def approx_similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs with similar sets of buyers, with no false negatives."""
    return baskets.similar_products(build_first_mart(spark, data_dir))


def copurchase_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into connected components over strong co-purchase edges."""
    return network.product_families(build_first_mart(spark, data_dir))


def copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's centrality in the co-purchase graph."""
    return network.product_centrality(build_first_mart(spark, data_dir))
