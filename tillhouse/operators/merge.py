"""Join-based inserts, updates and upserts. Each returns a new table without modifying its inputs.

Keys must be non-null and, unless stated otherwise, unique on both sides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def join_old_and_new(
    old: DataFrame, new: DataFrame, keys: Sequence[str], how: str = "full"
) -> DataFrame:
    """Join on `keys`, packing other columns into structs `old` and `new` (null if unmatched)."""

    def pack_values(df: DataFrame, name: str) -> DataFrame:
        return df.select(*keys, F.struct(*_non_key_columns(df, keys)).alias(name))

    return pack_values(old, "old").join(pack_values(new, "new"), list(keys), how)


def merge_action() -> Column:
    """Return the upsert action for a `join_old_and_new` row, using null-safe equality."""
    return F.expr("""CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'kept'
                WHEN old <=> new THEN 'unchanged' ELSE 'updated' END""")


def is_newer(version: Sequence[str]) -> Column:
    """Check whether `new` has a greater `version` than `old`. Null is the oldest version."""
    old, new = (
        F.struct(*(f"{side}.{name}" for name in version)) for side in ("old", "new")
    )
    return F.isnull("old") | (new > old)


def find_changed_rows(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return source rows that would change the target, with `action` 'inserted' or 'updated'."""
    aligned_target = target.select(
        *(F.col(name).cast(dtype) for name, dtype in source.dtypes)
    )
    joined = join_old_and_new(aligned_target, source, keys, "right")
    labelled = joined.select(*keys, "new.*", merge_action().alias("action"))
    return labelled.where("action != 'unchanged'")


def insert_if_absent(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Insert one source row per key missing from the target. The source may have duplicate keys."""
    new_rows = source.dropDuplicates(list(keys)).join(target, list(keys), "left_anti")
    return target.unionByName(new_rows, allowMissingColumns=True)


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert the source rows, fully replacing target rows with matching keys."""
    unmatched_target = target.join(source, list(keys), "left_anti")
    return source.select(*target.columns).unionByName(unmatched_target)


def upsert_columns(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert only the source's columns, including nulls. Others are preserved, or null on insert."""
    return _merge_columns(target, source, keys, "full", F.lit(True))


def update_from(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    where: Column | None = None,
) -> DataFrame:
    """Update matching target rows with the source's columns, without inserting new rows.

    `where` limits the update and can refer to both rows, as in `old.region_id IS NULL`.
    """
    return _merge_columns(
        target, source, keys, "left", F.lit(True) if where is None else where
    )


def upsert_newer(
    target: DataFrame, source: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Upsert source rows that are new or have a greater `version` than the matching target row."""
    return _merge_columns(target, source, keys, "full", is_newer(version))


def add_up(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the target and source measures per key. The source may have duplicate keys."""
    sums = [F.sum(name).alias(name) for name in _non_key_columns(target, keys)]
    return target.unionByName(source.select(*target.columns)).groupBy(*keys).agg(*sums)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, as determined by the `version` columns.

    Uses an aggregate instead of a window so that hot keys are reduced before the shuffle.
    """
    latest = F.max_by(F.struct(*_non_key_columns(df, keys)), F.struct(*version))
    return df.groupBy(*keys).agg(latest.alias("latest")).select(*keys, "latest.*")


def assign_surrogate_keys(
    df: DataFrame, id_column: str, order_by: Column | str
) -> DataFrame:
    """Assign sequential ids to rows without one, starting after the current maximum id.

    This runs in a single task, so it suits lookup and calendar tables, not tables that grow.
    """
    max_id = F.coalesce(F.max(id_column).over(Window.partitionBy()), F.lit(0))
    nulls_first_window = Window.orderBy(F.isnotnull(id_column), order_by)
    next_id = max_id + F.row_number().over(nulls_first_window)
    return df.withColumn(id_column, F.coalesce(id_column, next_id))


def _non_key_columns(df: DataFrame, keys: Sequence[str]) -> list[str]:
    return [name for name in df.columns if name not in keys]


def _merge_columns(
    target: DataFrame, source: DataFrame, keys: Sequence[str], how: str, where: Column
) -> DataFrame:
    use_source = F.isnotnull("new") & where

    def merge_column(name: str) -> Column | str:
        if name in keys:
            return name
        if name not in source.columns:
            return f"old.{name}"
        return (
            F.when(use_source, F.col(f"new.{name}"))
            .otherwise(F.col(f"old.{name}"))
            .alias(name)
        )

    return join_old_and_new(target, source, keys, how).select(
        *map(merge_column, target.columns)
    )
