"""Streaming upserts from the order and product feeds into the published warehouse.

Each event carries the full state of an order line or product. The state store holds the latest
event per key, so a late or duplicate event never overwrites a newer one. Each batch publishes one
warehouse release, which reports and SQL read the same way as a release from a batch load.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.rules import CATEGORY_RULES, CategoryRules
from tillhouse.operators.frames import union_all
from tillhouse.operators.merge import latest_per_key, upsert
from tillhouse.schemas import (
    BY_PRODUCT,
    DIM_PRODUCT,
    EVENT_ORDER,
    LINE_KEY,
    MONEY,
    ORDER_FEED,
    BlockPartitioning,
    Table,
)
from tillhouse.scratch import materialize
from tillhouse.session import run_in_parallel
from tillhouse.sources.store import Draft
from tillhouse.streaming.batches import build_publishing_writer
from tillhouse.warehouse.dimensions import load_products
from tillhouse.warehouse.facts import upsert_sales

EVENT_QUARANTINE = Table(
    "event_quarantine",
    {**ORDER_FEED.types, "reason": "string"},
    key=ORDER_FEED.key,
    blocks=BlockPartitioning("event_id", 20),
)
PRODUCT_UPDATES = Table(
    "product_updates",
    {"product_id": "bigint", "updated_at": "timestamp_ntz"},
    key=("product_id",),
    blocks=BY_PRODUCT,
)
# Latest dated event per line, partitioned by product for lookups when one is added or repriced.
FEED_LINES = replace(ORDER_FEED, name="feed_lines", key=LINE_KEY, blocks=BY_PRODUCT)


def price_events(events: DataFrame, products: DataFrame) -> DataFrame:
    """Enrich order events with `amount`, `units` and a rejection `reason` (null if valid)."""
    prices = products.selectExpr("product_id", "price", "true AS known")
    return (
        events.select(*ORDER_FEED.columns)
        .join(prices, "product_id", "left")
        .selectExpr(
            *ORDER_FEED.columns,
            f"CAST(quantity * price AS {MONEY}) AS amount",
            "bigint(quantity) AS units",
            """CASE WHEN known IS NULL THEN 'unknown_product'
                WHEN order_date IS NULL THEN 'undated_order' END AS reason""",
        )
    )


def upsert_facts(events: DataFrame, root: str, products: DataFrame) -> DataStreamWriter:
    """Upsert the order feed into the warehouse under `root`, using the prices in `products`.

    Events with a missing date or unknown product are not applied and are quarantined exactly once.
    """

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        run_in_parallel(
            draft.spark,
            lambda: draft.merge(EVENT_QUARANTINE, batch_df.where("reason IS NOT NULL")),
            lambda: upsert_sales(draft, batch_df.where("reason IS NULL")),
        )

    latest_df = _deduplicate_valid_events(price_events(events, products))
    return build_publishing_writer(latest_df, root, "facts", process_batch).outputMode(
        "update"
    )


def upsert_products(
    events: DataFrame, root: str, rules: CategoryRules = CATEGORY_RULES
) -> DataStreamWriter:
    """Upsert the product feed into the warehouse under `root`, reclassifying renamed products."""

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        _store_products(draft, batch_df, rules)

    latest_df = latest_per_key(events, ["product_id"], EVENT_ORDER)
    return build_publishing_writer(
        latest_df, root, "products", process_batch
    ).outputMode("update")


def follow_feeds(
    order_events: DataFrame,
    product_events: DataFrame,
    root: str,
    rules: CategoryRules = CATEGORY_RULES,
) -> DataStreamWriter:
    """Apply both feeds to the warehouse under `root`. Either feed may lag behind the other.

    Streamed facts are repriced at the latest product price; batch-loaded facts keep their amounts.
    Order events are deferred until their product is known, and those without a date are quarantined.
    """

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        products = batch_df.where("order_id IS NULL")
        lines = batch_df.where("order_date IS NOT NULL").select(*FEED_LINES.columns)
        stored_lines = draft.matching(FEED_LINES, products, on=["product_id"])
        run_in_parallel(
            draft.spark,
            lambda: _store_products(draft, products, rules),
            lambda: draft.amend(FEED_LINES, lines),
            lambda: draft.merge(EVENT_QUARANTINE, batch_df.where("reason IS NOT NULL")),
        )
        priced_df = price_events(
            upsert(stored_lines, lines, LINE_KEY), draft.matching(DIM_PRODUCT, batch_df)
        )
        upsert_sales(draft, materialize(priced_df.where("reason IS NULL")))

    reason = F.expr("if(order_date IS NULL, 'undated_order', NULL)")
    all_events = union_all([order_events.withColumn("reason", reason), product_events])
    writer = build_publishing_writer(
        _deduplicate_valid_events(all_events), root, "feeds", process_batch
    )
    return writer.outputMode("update")


def _deduplicate_valid_events(events: DataFrame) -> DataFrame:
    """Keep the latest valid event per line. Rejected events are kept separately, by event id."""
    keyed_events = events.withColumn("apart", F.expr("nvl2(reason, event_id, NULL)"))
    return latest_per_key(keyed_events, [*LINE_KEY, "apart"], EVENT_ORDER)


def _store_products(draft: Draft, latest_df: DataFrame, rules: CategoryRules) -> None:
    run_in_parallel(
        draft.spark,
        lambda: load_products(draft, latest_df, rules),
        lambda: draft.merge(
            PRODUCT_UPDATES, latest_df.withColumnRenamed("event_time", "updated_at")
        ),
    )
