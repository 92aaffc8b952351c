"""Backfill history by calendar year, so an interruption loses at most one year's progress."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.sieve import BitmapFilter
from tillhouse.scratch import materialize
from tillhouse.sources.extract import Extract
from tillhouse.sources.store import Release, read_release
from tillhouse.warehouse.load import WarehouseLoad, require_source_keys


def backfill(
    spark: SparkSession, history: Extract, root: str, max_years: int | None = None
) -> Release:
    """Load up to `max_years` pending years, most recent first.

    A year is marked complete in the same release as its facts. Once all years are complete, the
    warehouse matches the result of a single full load, except for the date surrogate keys.
    """
    warehouse = read_release(spark, root)
    completed_years = warehouse.notes.get("backfilled_years", [])
    orders = history.dated_orders.withColumn("year", F.year("order_date"))
    years = {row.year for row in orders.select("year").distinct().collect()}
    if not years:
        return WarehouseLoad(spark, history, root).run()
    pending_years = sorted(years.difference(completed_years), reverse=True)[:max_years]
    if not pending_years:
        return warehouse

    # Validate keys up front: per-year checks would miss an order duplicated across years.
    require_source_keys(history)
    # Order lines have no date. Partition them by year once to avoid a full scan in each load.
    order_years = orders.where(F.col("year").isin(pending_years)).select(
        "order_id", "year"
    )
    lines = BitmapFilter(order_years, "order_id").passed(history.order_items)
    lines = materialize(lines.join(order_years, "order_id"), "year")
    for year in pending_years:
        year_extract = history.replacing(
            orders=orders.where(F.col("year") == year).drop("year"),
            order_items=lines.where(F.col("year") == year).drop("year"),
        )
        completed_years = [*completed_years, year]
        load = WarehouseLoad(
            spark, year_extract, root, orders_only=year != pending_years[0]
        )
        warehouse = load.run(backfilled_years=completed_years)
    return warehouse
