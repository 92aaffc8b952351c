"""Repartition rows into tasks aligned with their storage partitions.

Hash partitioning by key spreads each storage partition across all tasks, so a join or aggregation
needs a second shuffle before the write. Assigning each row a shuffle partition (`lane`) based on
its storage partition lets the join, aggregation and write run in the same task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_all
from tillhouse.operators.merge import merge_action

ROWS_PER_LANE = 500_000
_MIN_ROWS_PER_TASK = 50_000


class TaskPartitioner:
    """Assign `rows` to tasks of bounded size, given the row count of each storage partition `part`.

    Small partitions share a task, and large ones are split by the integer id in the first `key`
    column. A skewed id with too many rows for one task is split further by the remaining columns.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: Sequence[str],
        part: Column,
        partition_sizes: Mapping[int, int],
    ):
        self.parts = sorted(partition_sizes)
        self._key = list(key)
        self._part = part
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        rows_per_task = min(
            ROWS_PER_LANE,
            max(sum(partition_sizes.values()) // parallelism, _MIN_ROWS_PER_TASK),
        )
        task_ranges = [(0, 1)] * (max(partition_sizes, default=0) + 1)
        self._count = free_capacity = 0
        for partition_id, size in sorted(partition_sizes.items()):
            num_tasks = ceil(size / rows_per_task)
            if size > free_capacity:
                self._count = self._count + num_tasks
                free_capacity = rows_per_task
            task_ranges[partition_id], free_capacity = (
                self._count - num_tasks,
                num_tasks,
            ), free_capacity - size
        self._first, self._span = (
            F.get(F.expr(f"array({', '.join(map(str, values))})"), part)
            for values in zip(*task_ranges)
        )

        self._busy = []
        if large_partitions := [
            partition_id
            for partition_id, size in partition_sizes.items()
            if size > ROWS_PER_LANE
        ]:
            id_counts = (
                rows.where(part.isin(large_partitions)).groupBy(self._id()).count()
            )
            self._busy = [
                skewed_id
                for skewed_id, _ in id_counts.where(
                    f"count > {ROWS_PER_LANE}"
                ).collect()
            ]

    def deal(self, rows: DataFrame) -> DataFrame:
        """Add `lane` and repartition by it. Grouping by it and the key needs no further shuffle."""
        return self._shuffled(self._placed(rows))

    def thinned(self, rows: DataFrame) -> DataFrame:
        """Pre-aggregate skewed ids by summing per key, so duplicate keys cannot overload a task."""
        if not self._busy:
            return rows
        sums = [
            F.sum(name).alias(name) for name in rows.columns if name not in self._key
        ]
        aggregated = rows.where(self._is_busy()).groupBy(*self._key).agg(*sums)
        return rows.where(~self._is_busy()).unionByName(aggregated)

    def join(self, rows: DataFrame, parents: DataFrame) -> DataFrame:
        """Inner-join `rows` to `parents` on the id, leaving the result partitioned by `lane`."""
        join_key = self._key[0]
        partition_task_ids = F.sequence(self._first, self._first + self._span - 1)
        task_ids = F.when(self._is_busy(), partition_task_ids).otherwise(
            F.array(self._lane())
        )
        assigned_parents = parents.where(self._part.isin(self.parts)).select(
            join_key,
            F.struct(*(name for name in parents.columns if name != join_key)).alias(
                "parent"
            ),
            F.explode(task_ids).alias("lane"),
        )
        combined = self._shuffled(
            union_all([self._placed(rows), assigned_parents]).where(
                F.isnotnull(join_key)
            )
        )
        # A join would reshuffle both sides by id, whereas a window preserves the partitioning.
        matched_parents = F.collect_list("parent").over(
            Window.partitionBy(join_key, "lane")
        )
        children = combined.withColumn("parents", matched_parents).where(
            F.isnull("parent")
        )
        return children.select(*rows.columns, "lane", F.inline("parents"))

    def upsert(self, target: DataFrame, source: DataFrame) -> DataFrame:
        """Upsert `source` into `target`, labelling each resulting row with its merge `action`."""
        values = F.struct(*(name for name in target.columns if name not in self._key))
        tagged_dfs = target.selectExpr("*", "false AS is_new"), source.selectExpr(
            "*", "true AS is_new"
        )
        key_window = Window.partitionBy(*self._key, "lane").orderBy("is_new")
        combined = self.deal(union_all(tagged_dfs)).select(
            *target.columns,
            F.lag(values).over(key_window).alias("old"),
            F.when(F.col("is_new"), values).alias("new"),
            (F.col("is_new") | F.lead("is_new").over(key_window).isNull()).alias(
                "stays"
            ),
        )
        action = F.when(F.isnull("new"), "kept").otherwise(merge_action())
        return combined.where("stays").select(*target.columns, action.alias("action"))

    def _id(self) -> Column:
        return F.coalesce(self._key[0], F.lit(0))

    def _is_busy(self) -> Column:
        return self._id().isin(self._busy)

    def _lane(self, *salt_cols: Column) -> Column:
        return self._first + F.pmod(F.hash(self._id(), *salt_cols), self._span)

    def _placed(self, rows: DataFrame) -> DataFrame:
        salt_cols = [F.when(self._is_busy(), F.col(name)) for name in self._key[1:]]
        return rows.withColumn("lane", self._lane(*salt_cols))

    def _shuffled(self, assigned_rows: DataFrame) -> DataFrame:
        return assigned_rows.repartitionById(max(self._count, 1), F.col("lane"))
