"""Running totals, ranks and as-of joins over groups too large for one task.

A window function sorts each group in a single task. These operators instead range-partition the
rows into slices of similar size, regardless of group boundaries. Each slice is aggregated
independently and then combined with the aggregate of the group's preceding slices.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_all
from tillhouse.scratch import materialize


def running_sums(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    **exprs: Column,
) -> DataFrame:
    """Add a running sum per group for each non-null expression, including the current row.

    `order_by` must be unique within a group.
    """

    def add_offset(local_sum: Column, offset: Column) -> Column:
        return local_sum + F.coalesce(offset, F.lit(0))

    return _add_running_aggregates(
        df, partition_by, order_by, exprs, F.sum, add_offset, up_to=Window.currentRow
    )


def max_over_preceding(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    **exprs: Column,
) -> DataFrame:
    """Add each expression's maximum over the group's preceding rows (null for the first row)."""
    return _add_running_aggregates(
        df, partition_by, order_by, exprs, F.max, F.greatest, up_to=-1
    )


def min_over_following(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str], **exprs: Column
) -> DataFrame:
    """Add each expression's minimum over the group's following rows (null for the last row)."""
    descending_order = [F.desc(name) for name in order_by]
    return _add_running_aggregates(
        df, partition_by, descending_order, exprs, F.min, F.least, up_to=-1
    )


def descending_ranks(
    counts: DataFrame, partition_by: Sequence[str], value_col: str
) -> DataFrame:
    """Rank distinct values in descending order, given each value's row count in `count`.

    Returns the partition columns, the value and `rank`: 1 + the number of rows with a higher value.
    """
    totals = running_sums(
        counts, partition_by, [F.desc(value_col)], through=F.col("count")
    )
    return totals.selectExpr(*partition_by, value_col, "through - count + 1 AS rank")


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    on: str,
    row_order: Sequence[str],
    version_order: Sequence[str],
) -> DataFrame:
    """Add a `version` struct with the latest version at or before each row's time, or null.

    `row_order` and `version_order` each name a time column followed by a tie-breaker id column.
    """
    attribute_cols = [
        name for name in versions.columns if name not in (on, *version_order)
    ]

    def build_sort_key(order_cols: Sequence[str], is_row: bool) -> Column:
        time_col, tiebreaker_col = order_cols
        return F.expr(
            f"named_struct('time', {time_col}, 'is_row', {is_row}, 'tie', {tiebreaker_col})"
        )

    timeline = union_all(
        [
            df.withColumn("_position", build_sort_key(row_order, is_row=True)),
            versions.select(
                on,
                build_sort_key(version_order, is_row=False).alias("_position"),
                F.struct(*version_order, *attribute_cols).alias("_version"),
            ),
        ]
    )
    forward_filled = max_over_preceding(
        timeline, [on], ["_position"], version=F.col("_version")
    )
    return forward_filled.where("_position.is_row").select(*df.columns, "version")


def _add_running_aggregates(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    exprs: Mapping[str, Column],
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
    up_to: int,
) -> DataFrame:
    # Range boundaries are sampled, so materialize the slices before two query plans depend on them.
    # The group key is a struct because structs with null fields still match in a join.
    sliced = materialize(
        df.repartitionByRange(*partition_by, *order_by).withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_group": F.struct(*partition_by, F.lit(0)),
            }
        )
    )
    slice_totals = sliced.groupBy("_group", "_slice").agg(
        *(aggregate(expr).alias(name) for name, expr in exprs.items())
    )
    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_totals = slice_totals.select(
        "_group",
        "_slice",
        F.count("*").over(preceding_window).alias("_earlier_slices"),
        F.struct(
            *(aggregate(name).over(preceding_window).alias(name) for name in exprs)
        ).alias("_carried"),
    ).where("_earlier_slices > 0")

    running_window = (
        Window.partitionBy("_group", "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, up_to)
    )
    result_cols = [
        combine(aggregate(expr).over(running_window), F.col(f"_carried.{name}")).alias(
            name
        )
        for name, expr in exprs.items()
    ]
    # Only a slice's first group can start earlier, so the broadcast has at most one row per slice.
    joined = sliced.join(F.broadcast(prefix_totals), ["_group", "_slice"], "left")
    return joined.select(*df.columns, *result_cols)
