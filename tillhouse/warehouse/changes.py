"""Merge rows into warehouse tables and report insert and update counts."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.merge import (
    find_changed_rows,
    insert_if_absent,
    assign_surrogate_keys,
)
from tillhouse.schemas import Table
from tillhouse.scratch import materialize_measured
from tillhouse.sources.store import Draft


class ChangeCounts(NamedTuple):
    """The number of keys inserted into a table and the number updated with different values."""

    inserted: int
    updated: int


def insert_missing_members(
    draft: Draft, table: Table, members: DataFrame, order_by: Column | str
) -> ChangeCounts:
    """Insert missing members into a small dimension with new surrogate keys. Existing keys are stable."""
    count_before = draft.row_count(table)
    all_members = insert_if_absent(draft.read(table), members, table.unique)
    draft.replace(table, assign_surrogate_keys(all_members, table.key[0], order_by))
    return ChangeCounts(inserted=draft.row_count(table) - count_before, updated=0)


def upsert_changed(
    draft: Draft,
    table: Table,
    incoming: DataFrame,
    write_changes: Callable[[DataFrame], None] | None = None,
    compare_with: DataFrame | None = None,
) -> ChangeCounts:
    """Upsert the incoming rows that are new or changed. Unchanged rows trigger no writes.

    `write_changes` overrides the default upsert. `compare_with` supplies the stored rows that could
    match an incoming key, when they can be found more cheaply than by a lookup on `incoming`.
    """
    write_changes = write_changes or partial(draft.amend, table)
    if draft.is_empty(table):
        write_changes(incoming)
        return ChangeCounts(inserted=draft.row_count(table), updated=0)

    stored_df = (
        draft.matching(table, incoming) if compare_with is None else compare_with
    )
    changed_df, metrics = materialize_measured(
        find_changed_rows(stored_df, incoming, table.key),
        inserted=F.expr("count_if(action = 'inserted')"),
        updated=F.expr("count_if(action = 'updated')"),
    )
    if any(metrics.values()):
        write_changes(changed_df.drop("action"))
    return ChangeCounts(**metrics)
