"""Fast lookups of published facts by date, product and customer.

Parquet has no indexes, so the warehouse can maintain a copy of the fact table per lookup column,
partitioned and sorted by that column. Lookups then benefit from partition pruning and min/max page
skipping. The lookup tables are published in the same release as the facts, and every fact change
goes through `apply_fact_changes`, so they always stay in sync.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.schemas import DIM_DATE, FACT_SALES, LINE_KEY, MONEY, BlockPartitioning
from tillhouse.scratch import materialize
from tillhouse.session import run_in_parallel
from tillhouse.sources.store import Draft, Release
from tillhouse.warehouse.dimensions import join_calendar

FACT_LOOKUP_TABLES = {
    lookup: replace(
        FACT_SALES,
        name=f"fact_sales_by_{lookup}",
        blocks=BlockPartitioning(f"{lookup}_id", bits),
    )
    for lookup, bits in {"date": 6, "product": 10, "customer": 10}.items()
}


def keep_lookups(draft: Draft, lookups: Iterable[str] = FACT_LOOKUP_TABLES) -> None:
    """Create any missing lookup tables. Once created, they are kept in sync with fact_sales."""
    missing_tables = [
        FACT_LOOKUP_TABLES[name]
        for name in lookups
        if FACT_LOOKUP_TABLES[name].name not in draft.partitions
    ]
    run_in_parallel(
        draft.spark,
        *(partial(draft.replace, t, draft.read(FACT_SALES)) for t in missing_tables),
    )


def widen_fact_types(draft: Draft) -> None:
    """Widen the fact measure types so large totals do not overflow and fail the load."""
    for table in (FACT_SALES, *FACT_LOOKUP_TABLES.values()):
        draft.widen(table, total_amount=MONEY, total_quantity="bigint")


def apply_fact_changes(
    draft: Draft,
    keys_df: DataFrame,
    written: DataFrame,
    store: Callable[[], None] | None = None,
) -> None:
    """Delete facts matching `keys_df` and insert `written`, in fact_sales and its lookup tables.

    `keys_df` must contain every key in `written`. If the caller has a cheaper way to update
    fact_sales itself, it can pass that as `store`.
    """
    lookup_tables = [
        table for table in FACT_LOOKUP_TABLES.values() if table.name in draft.partitions
    ]
    keys_df, written = keys_df.select(*LINE_KEY), written.select(*FACT_SALES.columns)
    if draft.is_empty(FACT_SALES):
        store = store or partial(draft.replace, FACT_SALES, written)
        store()
        run_in_parallel(
            draft.spark,
            *(partial(draft.replace, t, draft.read(FACT_SALES)) for t in lookup_tables),
        )
        return

    jobs = [store or partial(draft.patch, FACT_SALES, keys_df, written)]
    if lookup_tables:
        # A fact whose date or customer changes must also be deleted from its old partition.
        partition_cols = [table.blocks.column for table in lookup_tables]
        old_values_df = materialize(
            draft.matching(FACT_SALES, keys_df).select(*partition_cols)
        )
        affected_df = written.select(*partition_cols).unionByName(old_values_df)
        jobs += [
            partial(draft.patch, table, keys_df, written, affected_df)
            for table in lookup_tables
        ]
    run_in_parallel(draft.spark, *jobs)


def get_facts_by(warehouse: Release, dimension: str, ids: Collection[int]) -> DataFrame:
    """Return facts with their `full_date` for a small set of 'product', 'customer' or 'date' ids.

    Falls back to a full scan of fact_sales if there is no lookup table for `dimension`.
    """
    table = FACT_LOOKUP_TABLES[dimension]
    if table.name in warehouse.partitions:
        facts_df = warehouse.fetch(table, ids)
    else:
        facts_df = warehouse.read(FACT_SALES).where(
            F.col(table.blocks.column).isin(list(ids))
        )
    joined_df = join_calendar(facts_df, warehouse, "date_id")
    return joined_df.select(
        *LINE_KEY, "customer_id", "full_date", "total_amount", "total_quantity"
    )


def get_facts_between(
    warehouse: Release, start_date: date | Column, end_date: date | Column
) -> DataFrame:
    """Return the facts dated from `start_date` to `end_date`, inclusive."""
    dates_df = warehouse.read(DIM_DATE).where(
        F.col("full_date").between(start_date, end_date)
    )
    return get_facts_by(
        warehouse, "date", [row.date_id for row in dates_df.select("date_id").collect()]
    )


def get_latest_date_range(warehouse: Release, num_days: int) -> tuple[Column, Column]:
    """Return the inclusive bounds of the `num_days`-day window ending on the latest fact date."""
    fact_dates_df = join_calendar(
        warehouse.read(FACT_SALES).select("date_id").distinct(), warehouse, "date_id"
    )
    end_date = F.date_from_unix_date(
        F.lit(fact_dates_df.agg(F.unix_date(F.max("full_date"))).first()[0])
    )
    return end_date - (num_days - 1), end_date


def find_most_and_least_active_ids(warehouse: Release, dimension: str) -> set[int]:
    """Return the product or customer ids with the most and fewest facts. Ties go to the lowest id."""
    id_col = f"{dimension}_id"
    counts_df = (
        warehouse.read(FACT_SALES).where(F.isnotnull(id_col)).groupBy(id_col).count()
    )
    agg_exprs = [
        f"min_by({id_col}, struct({sort_key}, {id_col}))"
        for sort_key in ("-count", "count")
    ]
    return set(counts_df.selectExpr(*agg_exprs).first()) - {None}
