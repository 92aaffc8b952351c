"""SparkSession configuration and concurrent execution of independent jobs."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Order lines compress to a few bytes each, so Spark's defaults put too many rows in a partition.
_RUNTIME_DEFAULTS = {
    "spark.sql.files.maxPartitionBytes": "16MB",
    "spark.sql.files.openCostInBytes": "512KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16MB",
    # Split skewed join partitions (best sellers, house accounts, wholesale orders), even when
    # this adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16MB",
    # Concurrent writers avoid a sort when rewriting rows from a small number of partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "64",
    # Arrow batches are copied several times in both the JVM and Python, and strings can be long.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4MB",
    # Streaming state never expires, so store it on disk in RocksDB with changelog checkpointing.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("tillhouse").config(
        "spark.ui.enabled", "false"
    )
    if master:
        builder = builder.master(master)
    return apply_runtime_defaults(
        builder.config(map=dict(settings or {})).getOrCreate()
    )


def apply_runtime_defaults(spark: SparkSession) -> SparkSession:
    """Apply the defaults the jobs are tuned for, without overriding existing session settings."""
    defaults = dict(_RUNTIME_DEFAULTS)
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        # Each streaming partition has its own state store; the default of 200 is excessive locally.
        defaults["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
        # Make this package importable by Python workers. On a cluster, it is installed or shipped.
        sc.environment.setdefault(
            "PYTHONPATH", str(Path(__file__).resolve().parents[1])
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def run_in_parallel(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently so that small jobs do not leave the cluster idle.

    Results are returned in submission order. Exceptions are raised only after all jobs finish.
    """
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]
