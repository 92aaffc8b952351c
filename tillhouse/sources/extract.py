"""Source extracts: point-in-time snapshots of the shop's four source tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, Table


class Extract:
    """Customers, products, orders and order items, each loaded lazily on first access."""

    def __init__(self, reader: Callable[[Table], DataFrame]):
        self.read = cache(reader)

    def replacing(self, **overrides: DataFrame) -> Extract:
        """Return a copy of this extract with the given tables replaced."""
        return Extract(
            lambda t: overrides[t.name] if t.name in overrides else self.read(t)
        )

    @property
    def customers(self) -> DataFrame:
        return self.read(CUSTOMERS)

    @property
    def products(self) -> DataFrame:
        return self.read(PRODUCTS)

    @property
    def orders(self) -> DataFrame:
        return self.read(ORDERS)

    @property
    def order_items(self) -> DataFrame:
        return self.read(ORDER_ITEMS)

    @property
    def dated_orders(self) -> DataFrame:
        """Orders with a non-null `order_date`, which are eligible for the fact table."""
        return self.orders.where("order_date IS NOT NULL")

    @property
    def prices(self) -> DataFrame:
        return self.products.select("product_id", "price")


def read_table(
    spark: SparkSession, folder: str, table: Table, prefix: str = ""
) -> DataFrame:
    """Read `<folder>/<prefix><table>.parquet` with its declared schema."""
    return spark.read.schema(table.ddl).parquet(
        f"{folder}/{prefix}{table.name}.parquet"
    )


def read_extract(spark: SparkSession, folder: str, prefix: str = "") -> Extract:
    """Return an extract backed by the tables in `folder` that share the given name prefix."""
    return Extract(lambda table: read_table(spark, folder, table, prefix))
