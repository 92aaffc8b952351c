"""Approximate distinct counts using HyperLogLog sketches, which merge without rescanning rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_LOG2_REGISTERS = 14


def distinct_count_sketch(column: str) -> Column:
    """Return an aggregate expression that builds a HyperLogLog sketch of a column."""
    return F.hll_sketch_agg(column, _LOG2_REGISTERS)


def estimate_rolling_distinct(
    daily_sketches: DataFrame,
    date_col: str,
    sketch_col: str,
    window_days: int,
    output_col: str,
) -> DataFrame:
    """Estimate the distinct count over the trailing `window_days` days from one sketch per day.

    Dates are split into blocks of `window_days` days. Each window is a prefix of one block plus a
    suffix of the previous one, so two running unions replace merging `window_days` sketches per day.
    """
    block_sketches = daily_sketches.selectExpr(
        date_col,
        f"{sketch_col} AS sketch",
        f"pmod(unix_date({date_col}), {window_days}) AS offset",
        f"floor(unix_date({date_col}) / {window_days}) AS own_block",
    ).selectExpr("*", "explode(array(own_block, own_block + 1)) AS block")
    is_own_block = F.col("block") == F.col("own_block")
    prefix_window = Window.partitionBy("block").orderBy("offset")
    suffix_window = (
        Window.partitionBy("block")
        .orderBy(F.desc("offset"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    prefix_sketch = F.hll_union_agg(F.when(is_own_block, F.col("sketch"))).over(
        prefix_window
    )
    previous_block_sketch = F.when(~is_own_block, F.col("sketch"))
    suffix_sketch = F.hll_union_agg(previous_block_sketch).over(suffix_window)
    merged_sketch = F.when(
        F.count(previous_block_sketch).over(suffix_window) > 0,
        F.hll_union(prefix_sketch, suffix_sketch),
    ).otherwise(prefix_sketch)
    return (
        block_sketches.withColumn(output_col, F.hll_sketch_estimate(merged_sketch))
        .where(is_own_block)
        .select(date_col, output_col)
    )
