"""Helpers for creating, repartitioning and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from math import ceil
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GROUPS_PER_TASK = 1_000_000


def empty_frame(spark: SparkSession, types: Mapping[str, str]) -> DataFrame:
    """Create a typed DataFrame that the optimizer knows is empty, so it can eliminate joins."""
    nulls = ", ".join(f"CAST(NULL AS {dtype})" for dtype in types.values())
    return spark.sql(f"SELECT * FROM VALUES ({nulls}) WHERE false").toDF(*types)


def literal_frame(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[Sequence[Any]]
) -> DataFrame:
    """Create a small DataFrame of literals. Unlike `createDataFrame`, it needs no Python workers."""
    structs = [F.struct(*map(F.lit, row)) for row in rows]
    return (
        spark.range(1, numPartitions=1)
        .select(F.inline(F.array(*structs)))
        .toDF(*columns)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def repartition_for_aggregation(
    rows: DataFrame, max_groups: int, *keys: str
) -> DataFrame:
    """Repartition by `keys` before an aggregation, if the estimated `max_groups` is large.

    Otherwise Spark runs a partial aggregation in the upstream tasks, where a few megabytes of input
    can expand into a hash table of gigabytes. This scales the task count with the group count.
    """
    if max_groups <= GROUPS_PER_TASK:
        return rows
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(ceil(max_groups / GROUPS_PER_TASK), parallelism), *keys)


def join_skewed_summary(
    rows: DataFrame, summary: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows with a potentially skewed join key to a summary aggregated by that key.

    Spark splits a skewed join only if both sides come directly from a shuffle, which is not the
    case after an aggregation or join on the same key. Rebalancing the summary enables the split. It
    also exposes the summary's actual size, so that a small one is broadcast instead.
    """
    return rows.join(
        summary.hint("rebalance"), on if isinstance(on, str) else list(on), how
    )
