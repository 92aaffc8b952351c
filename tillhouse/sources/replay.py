"""Replay an archived table through a streaming job, e.g. to rebuild its output."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.schemas import Table
from tillhouse.scratch import scratch_folder


def stream_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Stream Parquet files from a folder using the table's declared schema."""
    return spark.readStream.schema(table.ddl).parquet(folder)


def replay_table(archive: DataFrame, table: Table, arrival: str) -> Iterator[DataFrame]:
    """Write rows to a new landing folder in batches by `arrival`, yielding a stream after each."""
    spark = archive.sparkSession
    landing_folder = scratch_folder(spark, f"{table.name}-inbox")
    for batch in split_into_batches(archive, arrival):
        batch.write.mode("append").parquet(landing_folder)
        yield stream_table(spark, landing_folder, table)


def split_into_batches(
    df: DataFrame, arrival: str, num_batches: int = 3
) -> list[DataFrame]:
    """Split `df` into similarly sized batches by range of the non-null integer column `arrival`."""
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    bounds = (
        df.agg(F.percentile_approx(arrival, quantiles, 100)).first()[0]
        or [0] * num_batches
    )
    above_bounds = [
        F.lit(True),
        *(F.col(arrival) > bound for bound in bounds[:-1]),
        F.lit(False),
    ]
    return [
        df.where(gt_lower & ~gt_upper) for gt_lower, gt_upper in pairwise(above_bounds)
    ]
