"""Stream-stream join of order headers and order lines, which may arrive in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.schemas import WIDE_MONEY, Table
from tillhouse.sources.store import Draft, Release
from tillhouse.streaming.batches import build_publishing_writer

_SALE_KEY_TYPES = {
    "order_id": "bigint",
    "customer_id": "bigint",
    "product_id": "bigint",
    "order_date": "date",
}
# Per-batch partial aggregates. An order and product matched across batches has one row per batch.
MATCHED_SALES = Table(
    "matched_sales",
    {**_SALE_KEY_TYPES, "total_amount": WIDE_MONEY, "total_quantity": "bigint"},
)


def match_sales(
    orders: DataFrame,
    order_items: DataFrame,
    root: str,
    products: DataFrame,
    spread: int = 4,
) -> DataStreamWriter:
    """Join lines to their orders and append priced sales. Lines with unknown products are dropped.

    A line is buffered in the state store until its order arrives, with no timeout. Duplicate order
    headers are reduced to one from the earliest batch. The join key is salted into `spread` buckets,
    with the header replicated to each; `spread` must not change for an existing checkpoint.
    """

    def process_batch(matched_df: DataFrame, draft: Draft) -> None:
        priced_df = matched_df.join(products, "product_id").selectExpr(
            *_SALE_KEY_TYPES,
            "quantity * price AS total_amount",
            "quantity AS total_quantity",
        )
        draft.append(MATCHED_SALES, _aggregate_sales(priced_df))

    salts = F.explode(F.sequence(F.lit(0), F.lit(spread - 1)))
    headers = orders.dropDuplicates(["order_id"]).withColumn("salt", salts)
    lines = order_items.withColumn("salt", F.pmod(F.hash("product_id"), F.lit(spread)))
    return build_publishing_writer(
        lines.join(headers, ["order_id", "salt"]), root, "sales", process_batch
    )


def read_matched_sales(release: Release) -> DataFrame:
    """Read the sales written by `match_sales`, aggregated to one row per order and product."""
    return _aggregate_sales(release.read(MATCHED_SALES))


def _aggregate_sales(sales: DataFrame) -> DataFrame:
    return sales.groupBy(*_SALE_KEY_TYPES).agg(
        F.sum("total_amount").cast(WIDE_MONEY).alias("total_amount"),
        F.sum("total_quantity").alias("total_quantity"),
    )
