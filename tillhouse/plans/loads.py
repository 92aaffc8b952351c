"""Plans for end-to-end warehouse loads: initial, incremental, rollback and restart scenarios."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import money_sum
from tillhouse.operators.constraints import ConstraintViolation
from tillhouse.operators.frames import union_all
from tillhouse.plans.inputs import (
    read_both_extracts,
    read_first_extract,
    read_input_table,
)
from tillhouse.schemas import (
    CANCELLED_ORDERS,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_SALES,
    LINE_KEY,
    MONEY,
)
from tillhouse.scratch import scratch_folder
from tillhouse.sources.extract import Extract
from tillhouse.sources.store import Release, read_release
from tillhouse.warehouse.backfill import backfill
from tillhouse.warehouse.dimensions import join_calendar
from tillhouse.warehouse.held_lines import LAST_RETRY, retry_held_lines
from tillhouse.warehouse.load import LOAD_LOG, WarehouseLoad
from tillhouse.warehouse.mart import WarehouseMart
from tillhouse.warehouse.withdrawals import WITHDRAWN_FACTS, withdraw_facts

_log = logging.getLogger(__name__)


def warehouse_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse from the first extract and return the denormalized facts."""
    return _denormalize_facts(
        _load_extracts(spark, read_first_extract(spark, data_dir))
    ).drop("price")


def warehouse_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the next extract into the stored warehouse and return the denormalized facts."""
    denormalized = _denormalize_facts(
        _load_extracts(spark, *read_both_extracts(spark, data_dir))
    )
    return denormalized.drop("weekday", "region_name", "category_name")


def warehouse_repeated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load log after loading the first extract once and the next extract twice."""
    first_extract, next_extract = read_both_extracts(spark, data_dir)
    return _load_extracts(spark, first_extract, next_extract, next_extract).read(
        LOAD_LOG
    )


def warehouse_load_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt to load the next extract in strict mode, then summarize the published tables."""
    first_extract, next_extract = read_both_extracts(spark, data_dir)
    root, outcome = _load_extracts(spark, first_extract).root, "committed"
    try:
        WarehouseLoad(spark, next_extract, root, strict=True).run()
    except ConstraintViolation as exc:
        _log.warning("load rejected: %s", exc)
        outcome = "rejected"

    published = read_release(spark, root)
    total_exprs = {DIM_PRODUCT: "sum(price)", FACT_SALES: "sum(total_amount)"}
    return union_all(
        published.read(table).selectExpr(
            f"'{table.name}' AS table_name",
            f"'{outcome}' AS outcome",
            "count(*) AS row_count",
            f"CAST({total_exprs.get(table, 'NULL')} AS {MONEY}) AS total",
        )
        for table in (DIM_CUSTOMER, DIM_PRODUCT, DIM_DATE, FACT_SALES)
    )


def warehouse_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return published daily totals while the second load is interrupted and after its restart."""
    first_extract, next_extract = read_both_extracts(spark, data_dir)
    root = _load_extracts(spark, first_extract).root

    def read_published_totals(phase: str) -> DataFrame:
        facts = WarehouseMart(read_release(spark, root)).facts()
        by_day = facts.groupBy(
            F.lit(phase).alias("phase"), F.col("order_date").alias("full_date")
        )
        return by_day.agg(
            F.count("*").alias("facts"),
            money_sum("amount").alias("revenue"),
            F.sum("units").alias("units"),
        )

    WarehouseLoad(spark, next_extract, root, extract_id="next").write_dimensions()
    interrupted_totals = read_published_totals("stopped")
    WarehouseLoad(spark, next_extract, root, extract_id="next").run()
    return interrupted_totals.unionByName(read_published_totals("restarted"))


def warehouse_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill by year, stopping and resuming after the first year, and return monthly totals."""
    history = read_first_extract(spark, data_dir)
    root = scratch_folder(spark, "warehouse")
    backfill(spark, history, root, max_years=1)
    warehouse = backfill(spark, history, root)

    daily_totals = (
        warehouse.read(FACT_SALES)
        .groupBy("date_id")
        .agg(
            F.count("*").alias("facts"),
            F.count_distinct("order_id").alias("orders"),
            F.sum("total_amount").alias("amount"),
        )
    )
    return (
        warehouse.read(DIM_DATE)
        .join(daily_totals, "date_id", "left")
        .fillna(0, ["facts", "orders"])
        .groupBy("year", "month")
        .agg(
            F.count("*").alias("dates"),
            F.sum("facts").alias("facts"),
            F.sum("orders").alias("orders"),
            money_sum("amount").alias("revenue"),
        )
    )


def warehouse_cancel_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both extracts, withdraw voided facts, and return the active and archived facts."""
    first_extract, next_extract = read_both_extracts(spark, data_dir)
    cancellations = read_input_table(spark, data_dir, CANCELLED_ORDERS)
    warehouse = withdraw_facts(
        _load_extracts(spark, first_extract, next_extract).root,
        next_extract,
        cancellations,
    )
    active_facts = warehouse.read(FACT_SALES).withColumn("status", F.lit("kept"))
    all_facts = join_calendar(
        union_all([active_facts, warehouse.read(WITHDRAWN_FACTS)]), warehouse, "date_id"
    )
    measure_cols = ["total_amount", "total_quantity"]
    return all_facts.select(
        *LINE_KEY, "customer_id", "full_date", *measure_cols, "status", "cancelled_on"
    )


def warehouse_retry_held_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry the order lines quarantined by either load and return their outcomes."""
    warehouse = _load_extracts(
        spark, *read_both_extracts(spark, data_dir), hold_lines=True
    )
    return retry_held_lines(spark, warehouse.root).read(LAST_RETRY)


def _load_extracts(spark: SparkSession, *extracts: Extract, **options: bool) -> Release:
    root = scratch_folder(spark, "warehouse")
    for extract in extracts:
        WarehouseLoad(spark, extract, root, **options).run()
    return read_release(spark, root)


def _denormalize_facts(warehouse: Release) -> DataFrame:
    mart = WarehouseMart(warehouse)
    enriched_facts = (
        warehouse.read(FACT_SALES)
        .join(mart.customers().drop("region_name"), "customer_id", "left")
        .join(mart.products(), "product_id", "left")
    )
    # Join region and calendar last to keep their columns out of the shuffles.
    return join_calendar(mart.with_region(enriched_facts), warehouse, "date_id").select(
        *LINE_KEY,
        "customer_id",
        "full_date",
        "weekday",
        "customer_name",
        "region_name",
        "product_name",
        "category_name",
        "price",
        "total_amount",
        "total_quantity",
    )
