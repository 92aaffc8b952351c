"""Hold order lines with unresolved references and retry them when the missing data arrives."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.codes import flag_existing_references
from tillhouse.operators.sieve import BitmapFilter
from tillhouse.quality.audits import find_dropped_lines, with_drop_reason
from tillhouse.schemas import (
    BY_ORDER,
    DIM_PRODUCT,
    LINE_KEY,
    MONEY,
    ORDER_ITEMS,
    ORDERS,
    Table,
)
from tillhouse.scratch import materialize
from tillhouse.session import run_in_parallel
from tillhouse.sources.extract import Extract
from tillhouse.sources.store import Draft, Release, open_draft
from tillhouse.warehouse.facts import upsert_sales

_HELD_LINE_TYPES = {"order_id": "bigint", "product_id": "bigint", "held_by": "int"}
HELD_LINES = Table("held_lines", {**_HELD_LINE_TYPES, "units": "bigint"}, key=LINE_KEY)
LAST_RETRY = Table(
    "last_retry",
    {
        **_HELD_LINE_TYPES,
        "status": "string",
        "customer_id": "bigint",
        "full_date": "date",
        "units": "bigint",
        "amount": MONEY,
    },
    key=LINE_KEY,
)
# Orders without facts are stored nowhere else in the warehouse, but late-arriving lines may need them.
_KNOWN_ORDERS = replace(ORDERS, name="known_orders", blocks=BY_ORDER)


def hold_lines(draft: Draft, extract: Extract, load_no: int) -> None:
    """Write lines whose product, order or order date is missing from the extract to held_lines.

    A previously held line is discarded if the extract contains that line or its order.
    """
    held_df = draft.read(HELD_LINES)
    order_filter = BitmapFilter(held_df, "order_id")
    still_held_df = held_df.join(
        order_filter.passed(extract.orders), "order_id", "left_anti"
    ).join(order_filter.passed(extract.order_items), list(LINE_KEY), "left_anti")
    newly_held_df = find_dropped_lines(_exclude_loadable_lines(extract)).withColumn(
        "held_by", F.lit(load_no)
    )
    run_in_parallel(
        draft.spark,
        lambda: draft.replace(
            HELD_LINES,
            newly_held_df.select(*HELD_LINES.columns).unionByName(still_held_df),
        ),
        lambda: _upsert_known_orders(draft, extract.orders),
    )


def retry_held_lines(spark: SparkSession, root: str) -> Release:
    """Retry all held lines against the latest stored orders and products.

    Recovered lines are upserted as facts and the rest remain held, all in a single release. The
    `last_retry` table records the outcome for each line.
    """
    draft = open_draft(spark, root)
    if HELD_LINES.name not in draft.partitions:
        raise FileNotFoundError(f"no load under {root} was told to hold lines")
    held_df = draft.read(HELD_LINES)
    classified_df = with_drop_reason(
        held_df,
        draft.matching(DIM_PRODUCT, held_df),
        draft.matching(_KNOWN_ORDERS, held_df),
    )
    draft.replace(
        LAST_RETRY,
        classified_df.selectExpr(
            "*",
            "nvl(reason, 'recovered') AS status",
            "order_date AS full_date",
            "units * price AS amount",
        ),
    )
    retried_df = draft.read(LAST_RETRY).withColumnRenamed("full_date", "order_date")
    run_in_parallel(
        spark,
        lambda: upsert_sales(draft, retried_df.where("status = 'recovered'")),
        lambda: draft.replace(HELD_LINES, retried_df.where("status != 'recovered'")),
    )
    return draft.publish()


def _exclude_loadable_lines(extract: Extract) -> Extract:
    """Filter the extract to lines that cannot be loaded, pruning most of the unrelated orders."""
    product_flagged_df = flag_existing_references(
        extract.order_items, extract.products, "product_id", "has_product"
    )
    flagged_df = flag_existing_references(
        product_flagged_df, extract.dated_orders, "order_id", "has_date"
    )
    unmatched_df = materialize(
        flagged_df.where("NOT (has_product AND has_date)").select(*ORDER_ITEMS.columns)
    )
    orders_df = BitmapFilter(unmatched_df, "order_id").passed(extract.orders)
    return extract.replacing(order_items=unmatched_df, orders=orders_df)


def _upsert_known_orders(draft: Draft, orders_df: DataFrame) -> None:
    if draft.is_empty(_KNOWN_ORDERS):
        draft.replace(_KNOWN_ORDERS, orders_df)
    else:
        draft.compare(_KNOWN_ORDERS, orders_df, keys=orders_df).store()
