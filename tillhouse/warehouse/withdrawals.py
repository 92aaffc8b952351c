"""Archive and delete facts for cancelled orders and removed lines, which a regular load retains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_all
from tillhouse.schemas import BY_ORDER, FACT_SALES, LINE_KEY, Table
from tillhouse.scratch import materialize
from tillhouse.session import run_in_parallel
from tillhouse.sources.extract import Extract
from tillhouse.sources.store import Release, open_draft
from tillhouse.warehouse.facts import get_facts_for_orders
from tillhouse.warehouse.load import read_warehouse
from tillhouse.warehouse.lookups import apply_fact_changes

WITHDRAWN_FACTS = Table(
    "withdrawn_facts",
    {**FACT_SALES.types, "status": "string", "cancelled_on": "date"},
    key=LINE_KEY,
    blocks=BY_ORDER,
)


def withdraw_facts(root: str, extract: Extract, cancellations_df: DataFrame) -> Release:
    """Move facts to the `withdrawn_facts` archive in a single release, leaving dimensions unchanged.

    A fact is marked 'cancelled', with the earliest cancellation date, if its order is in
    `cancellations_df`. It is marked 'line_removed' if the extract contains its order but not the
    line. An order or product simply missing from the extract does not trigger a withdrawal.
    The operation is idempotent, even when rerun after a reload.
    """
    spark = cancellations_df.sparkSession
    draft = open_draft(spark, read_warehouse(spark, root).root)
    draft.widen(WITHDRAWN_FACTS, **draft.widened.get(FACT_SALES.name, {}))
    cancelled_orders_df = materialize(
        cancellations_df.groupBy("order_id").agg(
            F.min("cancelled_on").alias("cancelled_on")
        )
    )
    # Most lines of a resent order are still present, so compare only the key columns.
    removed_keys_df = materialize(
        draft.around(FACT_SALES, extract.orders)
        .select(*LINE_KEY)
        .join(extract.order_items, list(LINE_KEY), "left_anti")
        .join(extract.orders, "order_id", "left_semi")
        .join(cancelled_orders_df, "order_id", "left_anti")
    )
    facts_by_status = {
        "cancelled": get_facts_for_orders(draft, cancelled_orders_df).join(
            cancelled_orders_df, "order_id"
        ),
        "line_removed": draft.matching(FACT_SALES, removed_keys_df),
    }
    withdrawn_df = materialize(
        union_all(
            facts_df.withColumn("status", F.lit(status))
            for status, facts_df in facts_by_status.items()
        )
    )
    run_in_parallel(
        spark,
        lambda: apply_fact_changes(draft, withdrawn_df, written=withdrawn_df.limit(0)),
        lambda: draft.merge(WITHDRAWN_FACTS, withdrawn_df),
    )
    return draft.publish()
