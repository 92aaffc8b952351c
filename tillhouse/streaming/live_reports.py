"""Incremental reports on the order feed. Each batch applies its deltas to the stored aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.dates import truncate_to_hour
from tillhouse.functions.rules import CATEGORY_RULES, CategoryRules, categorize_product
from tillhouse.operators.merge import add_up, is_newer, latest_per_key, join_old_and_new
from tillhouse.schemas import BY_ORDER, EVENT_ORDER, EVENT_TYPES, LINE_KEY, MONEY, Table
from tillhouse.scratch import materialize
from tillhouse.session import run_in_parallel
from tillhouse.sources.store import Draft, Release
from tillhouse.streaming.batches import build_publishing_writer
from tillhouse.streaming.upserts import price_events
from tillhouse.warehouse.summaries import SalesSummary

_DAILY_SALES = SalesSummary("daily_sales", {"full_date": ("date", "order_date")})
# Each line's contribution to the report, so it can be retracted when a newer event corrects it.
_COUNTED_LINES = Table(
    "daily_sales_lines",
    {
        **dict.fromkeys(LINE_KEY, "bigint"),
        **EVENT_TYPES,
        "order_date": "date",
        "amount": MONEY,
        "units": "bigint",
    },
    key=LINE_KEY,
    blocks=BY_ORDER,
)

_HOURLY_KEY_TYPES = {"hour_start": "timestamp_ntz", "category_name": "string"}
HOURLY_ACTIVITY = Table(
    "hourly_activity",
    {**_HOURLY_KEY_TYPES, "events": "bigint", "orders": "bigint"},
    key=tuple(_HOURLY_KEY_TYPES),
    small=True,
)


def track_daily_sales(
    events: DataFrame, root: str, products: DataFrame
) -> DataStreamWriter:
    """Maintain daily revenue and units. A correction replaces the line's previous contribution."""

    def process_batch(sales: DataFrame, draft: Draft) -> None:
        latest_df = latest_per_key(sales, LINE_KEY, EVENT_ORDER)
        joined_df = join_old_and_new(
            draft.matching(_COUNTED_LINES, sales), latest_df, LINE_KEY, "right"
        )
        changes = materialize(joined_df.where(is_newer(EVENT_ORDER)))
        additions = changes.selectExpr(*LINE_KEY, "new.*", "1L AS sign")
        retractions = changes.where("old IS NOT NULL").selectExpr(
            *LINE_KEY, "old.*", "-1L AS sign"
        )
        run_in_parallel(
            draft.spark,
            lambda: draft.patch(_COUNTED_LINES, additions, written=additions),
            lambda: _DAILY_SALES.move(draft, additions.unionByName(retractions)),
        )

    valid_events = (
        price_events(events, products)
        .where("reason IS NULL")
        .select(*_COUNTED_LINES.columns)
    )
    return build_publishing_writer(valid_events, root, "daily_sales", process_batch)


def read_daily_sales(release: Release) -> DataFrame:
    """Read the output of `track_daily_sales` with the standard daily sales report's columns."""
    return _DAILY_SALES.read(release).selectExpr(
        "full_date", "revenue AS daily_sales", "units AS daily_items_sold"
    )


def track_hourly_activity(
    events: DataFrame,
    root: str,
    products: DataFrame,
    rules: CategoryRules = CATEGORY_RULES,
) -> DataStreamWriter:
    """Maintain exact distinct event and order counts per hour and category, for known products."""

    def process_batch(increments: DataFrame, draft: Draft) -> None:
        draft.merge(HOURLY_ACTIVITY, increments, add_up)

    categories = products.select(
        "product_id", categorize_product("name", rules).alias("category_name")
    )
    categorized_events = events.join(categories, "product_id").withColumn(
        "hour_start", truncate_to_hour("event_time")
    )
    # Unpivot each event into an event id row and an order id row; deduplication counts each once.
    unpivoted_df = categorized_events.selectExpr(
        *_HOURLY_KEY_TYPES,
        "stack(2, event_id, 1, 0, order_id, 0, 1) AS (id, events, orders)",
    )
    return build_publishing_writer(
        unpivoted_df.dropDuplicates(), root, "hourly_activity", process_batch
    )
