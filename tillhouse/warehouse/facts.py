"""Transform order lines into sales facts and load them into fact_sales."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_all
from tillhouse.operators.lanes import TaskPartitioner
from tillhouse.operators.merge import merge_action, join_old_and_new
from tillhouse.operators.sieve import BitmapFilter
from tillhouse.schemas import DIM_DATE, FACT_SALES, LINE_KEY, ORDER_ITEMS, WIDE_MONEY
from tillhouse.sources.extract import Extract
from tillhouse.sources.store import Draft, Release
from tillhouse.warehouse.changes import ChangeCounts
from tillhouse.warehouse.dimensions import join_calendar, load_dates
from tillhouse.warehouse.lookups import apply_fact_changes


def transformed_sales(
    extract: Extract, partitioner: TaskPartitioner | None = None
) -> DataFrame:
    """Aggregate order lines by order and product, using the extract's prices.

    Lines with an unknown order or product are dropped; orders with a null date or customer are
    kept. Orders are joined last so the aggregation needs no extra shuffle. If `partitioner` is
    given, both the order join and the aggregation use its partitioning.
    """
    group_cols = ["order_id", "customer_id", "product_id", "order_date", "price"]
    lines_df = extract.order_items.select(*ORDER_ITEMS.columns)
    if partitioner is None:
        joined_df = lines_df.join(extract.prices, "product_id").join(
            extract.orders, "order_id"
        )
    else:
        joined_df = partitioner.join(
            partitioner.thinned(lines_df).join(extract.prices, "product_id"),
            extract.orders,
        )
        group_cols.append("lane")
    return (
        joined_df.groupBy(*group_cols)
        .agg(F.sum("quantity").alias("total_quantity"))
        .selectExpr(
            "order_id",
            "customer_id",
            "product_id",
            "order_date",
            f"CAST(total_quantity * price AS {WIDE_MONEY}) AS total_amount",
            "total_quantity",
        )
    )


def register_sales_view(extract: Extract, name: str = "transformed_sales") -> DataFrame:
    """Create or replace a temp view of `transformed_sales` for SQL queries. It is not materialized."""
    sales_df = transformed_sales(extract)
    sales_df.createOrReplaceTempView(name)
    return sales_df.sparkSession.table(name)


def fact_rows(
    extract: Extract, warehouse: Release, partitioner: TaskPartitioner | None = None
) -> DataFrame:
    """Build fact_sales rows from sales with an order date. The dates must already be in dim_date."""
    dated_sales_df = transformed_sales(extract, partitioner).where(
        "order_date IS NOT NULL"
    )
    return _with_date_ids(dated_sales_df, warehouse)


def get_facts_for_orders(warehouse: Release, orders: DataFrame) -> DataFrame:
    """Return the stored facts for the given orders."""
    return warehouse.matching(FACT_SALES, orders, on=["order_id"])


def load_facts(draft: Draft, extract: Extract) -> dict[str, ChangeCounts]:
    """Upsert the extract's facts. Matched facts are repriced; those not in the extract are kept."""
    lines_df = extract.order_items
    if not draft.is_empty(FACT_SALES):
        return {
            FACT_SALES.name: _merge_facts(
                draft, fact_rows(extract, draft), keys=lines_df
            )
        }
    initial_df = fact_rows(extract, draft, draft.lanes(FACT_SALES, lines_df))
    apply_fact_changes(
        draft,
        initial_df,
        initial_df,
        store=partial(draft.replace, FACT_SALES, initial_df, in_lanes=True),
    )
    return {
        FACT_SALES.name: ChangeCounts(inserted=draft.row_count(FACT_SALES), updated=0)
    }


def upsert_sales(draft: Draft, sales_df: DataFrame) -> ChangeCounts:
    """Upsert already materialized sales into fact_sales, adding any missing dates to dim_date.

    `sales_df` must contain the line key, `customer_id`, `order_date`, `amount` and `units`.
    """
    load_dates(draft, sales_df)
    renamed_df = sales_df.withColumnsRenamed(
        {"amount": "total_amount", "units": "total_quantity"}
    )
    return _merge_facts(draft, _with_date_ids(renamed_df, draft), keys=sales_df)


def compute_audit_totals(warehouse: Release, extract: Extract) -> DataFrame:
    """Return one row of reconciliation metrics, using fact partition stats recorded at write time.

    A nonzero `difference` between fact and staging revenue is not an error: facts are retained
    after their source rows are removed, and lines without a dated order are never loaded.
    """
    product_units_df = extract.order_items.groupBy("product_id").agg(
        F.expr("sum(quantity) AS units")
    )
    amounts_df = product_units_df.join(extract.prices, "product_id").selectExpr(
        "units * price AS amount"
    )
    fact_total = F.lit(warehouse.total(FACT_SALES)).cast(WIDE_MONEY)
    return union_all([amounts_df, warehouse.read(DIM_DATE).select("full_date")]).select(
        F.lit(warehouse.row_count(FACT_SALES)).cast("bigint").alias("fact_rows"),
        fact_total.alias("fact_total"),
        F.sum("amount").cast(WIDE_MONEY).alias("staging_total"),
        (fact_total - F.sum("amount")).cast(WIDE_MONEY).alias("difference"),
        F.min("full_date").alias("min_date"),
        F.max("full_date").alias("max_date"),
    )


def classify_merge_actions(
    before: Release, after: Release, extract: Extract
) -> DataFrame:
    """Label each fact in `after` with its merge action from loading `extract` into `before`.

    The `action` is 'inserted', 'updated', 'unchanged' (in the extract with identical values) or
    'kept' (not among the extract's facts).
    """
    key_cols = list(LINE_KEY)
    incoming_keys_df = fact_rows(extract, after).selectExpr(*key_cols, "true AS resent")
    order_filter = BitmapFilter(extract.orders, "order_id")
    old_df = before.read(FACT_SALES)
    new_df = after.read(FACT_SALES)
    joined_df = join_old_and_new(
        order_filter.passed(old_df), order_filter.passed(new_df), key_cols, "right"
    )
    actions_df = joined_df.withColumn("action", merge_action()).join(
        incoming_keys_df, key_cols, "left"
    )
    classified_df = actions_df.selectExpr(
        *key_cols, "new.*", "if(resent, action, 'kept') AS action"
    )
    return classified_df.unionByName(
        order_filter.stopped(new_df).withColumn("action", F.lit("kept"))
    )


def _with_date_ids(sales_df: DataFrame, warehouse: Release) -> DataFrame:
    joined_df = join_calendar(
        sales_df.withColumnRenamed("order_date", "full_date"), warehouse, "full_date"
    )
    return joined_df.select(*FACT_SALES.columns)


def _merge_facts(draft: Draft, incoming_df: DataFrame, keys: DataFrame) -> ChangeCounts:
    """Upsert new and changed facts. `keys` must contain every key in `incoming_df`."""
    if draft.is_empty(FACT_SALES):
        apply_fact_changes(draft, incoming_df, written=incoming_df)
        return ChangeCounts(inserted=draft.row_count(FACT_SALES), updated=0)
    changed_df, inserted, updated, write_fn = draft.compare(
        FACT_SALES, incoming_df, keys
    )
    if inserted or updated:
        apply_fact_changes(draft, changed_df, written=changed_df, store=write_fn)
    return ChangeCounts(inserted, updated)
