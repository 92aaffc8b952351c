"""Registry of streaming jobs by name, wired to an inbox folder and a published warehouse."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.schemas import (
    DIM_PRODUCT,
    ORDER_FEED,
    ORDER_ITEMS,
    ORDERS,
    PRODUCT_FEED,
    Table,
)
from tillhouse.sources.delivery import stream_csv_folder
from tillhouse.sources.replay import stream_table
from tillhouse.streaming.landing import import_order_line_files, land_feed
from tillhouse.streaming.live_reports import track_daily_sales, track_hourly_activity
from tillhouse.streaming.matching import match_sales
from tillhouse.streaming.pair_ranking import track_top_pairs
from tillhouse.streaming.upserts import follow_feeds, upsert_facts, upsert_products
from tillhouse.warehouse.load import read_warehouse


@dataclass(frozen=True)
class StreamingInputs:
    """Job sources: CSV files in `<inbox>/csv` and Parquet files in `<inbox>/<table name>`.

    The warehouse is read only by jobs that need the product dimension.
    """

    spark: SparkSession
    inbox: str
    warehouse_root: str

    def files(self) -> DataFrame:
        return stream_csv_folder(self.spark, f"{self.inbox}/csv")

    def stream(self, table: Table) -> DataFrame:
        return stream_table(self.spark, f"{self.inbox}/{table.name}", table)

    def products(self) -> DataFrame:
        dim_product = read_warehouse(self.spark, self.warehouse_root).read(DIM_PRODUCT)
        return dim_product.selectExpr("product_id", "product_name AS name", "price")


# Each job takes the inputs and an output root, which is the warehouse for upsert and feed jobs.
STREAMING_JOBS: dict[str, Callable[[StreamingInputs, str], DataStreamWriter]] = {
    "import-files": lambda inputs, root: import_order_line_files(inputs.files(), root),
    "land-orders": lambda inputs, root: land_feed(inputs.stream(ORDER_FEED), root),
    "upsert-facts": lambda inputs, root: upsert_facts(
        inputs.stream(ORDER_FEED), root, inputs.products()
    ),
    "upsert-products": lambda inputs, root: upsert_products(
        inputs.stream(PRODUCT_FEED), root
    ),
    "follow-feeds": lambda inputs, root: follow_feeds(
        inputs.stream(ORDER_FEED), inputs.stream(PRODUCT_FEED), root
    ),
    "match-sales": lambda inputs, root: match_sales(
        inputs.stream(ORDERS), inputs.stream(ORDER_ITEMS), root, inputs.products()
    ),
    "daily-sales": lambda inputs, root: track_daily_sales(
        inputs.stream(ORDER_FEED), root, inputs.products()
    ),
    "hourly-activity": lambda inputs, root: track_hourly_activity(
        inputs.stream(ORDER_FEED), root, inputs.products()
    ),
    "top-pairs": lambda inputs, root: track_top_pairs(inputs.stream(ORDER_FEED), root),
}
