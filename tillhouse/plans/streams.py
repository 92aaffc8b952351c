"""Plans that replay archived input through a streaming job and return its stored output.

The input arrives in batches. For each one, the job starts, processes the available data and stops,
so every batch after the first resumes from persisted state alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.money import money_sum
from tillhouse.plans.inputs import (
    read_first_extract,
    read_input_table,
    read_next_extract,
    build_fact_warehouse,
)
from tillhouse.schemas import ORDER_FEED, ORDER_ITEMS, ORDERS, PRODUCT_FEED, Table
from tillhouse.scratch import scratch_folder
from tillhouse.sources.replay import replay_table
from tillhouse.sources.store import Release, open_draft, read_release
from tillhouse.streaming import landing, live_reports, matching, pair_ranking, upserts
from tillhouse.streaming.batches import run_available_now
from tillhouse.warehouse.dimensions import load_products
from tillhouse.warehouse.load import WarehouseLoad
from tillhouse.warehouse.mart import WarehouseMart


def stream_order_feed_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order feed's landing table, which contains each event exactly once."""
    return _run_streaming_job(
        spark, landing.land_feed, _replay_feed(spark, data_dir, ORDER_FEED)
    ).read(ORDER_FEED)


def stream_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the order feed into the first extract's facts, using the next extract's prices."""
    release = _run_streaming_job(
        spark,
        upserts.upsert_facts,
        _replay_feed(spark, data_dir, ORDER_FEED),
        into=build_fact_warehouse(read_first_extract(spark, data_dir)),
        products=read_next_extract(spark, data_dir).products,
    )
    return WarehouseMart(release).facts()


def stream_dim_product_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the product feed into the first extract's product dimension."""
    draft = open_draft(spark, scratch_folder(spark, "warehouse"))
    load_products(draft, read_first_extract(spark, data_dir).products)
    events = _replay_feed(spark, data_dir, PRODUCT_FEED)
    release = _run_streaming_job(
        spark, upserts.upsert_products, events, into=draft.publish()
    )
    updates = release.read(upserts.PRODUCT_UPDATES)
    return WarehouseMart(release).products().join(updates, "product_id", "left")


def stream_warehouse_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both feeds into the loaded warehouse and return sales by day and category."""
    load = WarehouseLoad(
        spark, read_first_extract(spark, data_dir), scratch_folder(spark, "warehouse")
    )
    feeds = [_replay_feed(spark, data_dir, feed) for feed in (ORDER_FEED, PRODUCT_FEED)]
    warehouse = _run_streaming_job(spark, upserts.follow_feeds, *feeds, into=load.run())
    sales = WarehouseMart(warehouse).category_lines()
    return sales.groupBy(F.col("order_date").alias("full_date"), "category_name").agg(
        F.count("*").alias("facts"),
        money_sum("amount").alias("revenue"),
        F.sum("units").alias("units_sold"),
    )


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the live daily sales report from the order feed."""
    release = _run_streaming_job(
        spark,
        live_reports.track_daily_sales,
        _replay_feed(spark, data_dir, ORDER_FEED),
        products=read_next_extract(spark, data_dir).products,
    )
    return live_reports.read_daily_sales(release)


def stream_hourly_category_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the order feed's events and orders by hour and category."""
    release = _run_streaming_job(
        spark,
        live_reports.track_hourly_activity,
        _replay_feed(spark, data_dir, ORDER_FEED),
        products=read_next_extract(spark, data_dir).products,
    )
    return release.read(live_reports.HOURLY_ACTIVITY)


def stream_transformed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the next extract's sales by joining the order and order line streams.

    Lines are replayed by product ID, so they can arrive before or after their orders.
    """
    extract = read_next_extract(spark, data_dir)
    release = _run_streaming_job(
        spark,
        matching.match_sales,
        replay_table(extract.orders, ORDERS, arrival="order_id"),
        replay_table(extract.order_items, ORDER_ITEMS, arrival="product_id"),
        products=extract.products,
    )
    return matching.read_matched_sales(release)


def stream_top_product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 product pairs that co-occur in the most orders in the feed."""
    release = _run_streaming_job(
        spark, pair_ranking.track_top_pairs, _replay_feed(spark, data_dir, ORDER_FEED)
    )
    return pair_ranking.read_top_pairs(release)


def _replay_feed(
    spark: SparkSession, data_dir: str, feed: Table
) -> Iterable[DataFrame]:
    return replay_table(
        read_input_table(spark, data_dir, feed), feed, arrival="event_id"
    )


def _run_streaming_job(
    spark: SparkSession,
    job: Callable[..., DataStreamWriter],
    *replays: Iterable[DataFrame],
    into: Release | None = None,
    **static_tables: DataFrame,
) -> Release:
    root = into.root if into else scratch_folder(spark, "stream")
    for streams in zip(*replays, strict=True):
        run_available_now(job(*streams, root, **static_tables))
    return read_release(spark, root)
