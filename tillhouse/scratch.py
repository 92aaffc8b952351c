"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage of iterative jobs, and gives
the optimizer accurate size statistics for choosing broadcast joins.
"""

from __future__ import annotations

import atexit
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillhouse.sources.files import FileSystem

_RUN_FOLDER_NAME = f"tillhouse-{uuid4().hex}"
_run_folders: dict[str, FileSystem] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path accessible to all executors. It is deleted on process exit."""
    run_folder = f"{_get_scratch_root(spark).rstrip('/')}/{_RUN_FOLDER_NAME}"
    if run_folder not in _run_folders:
        _run_folders[run_folder] = FileSystem(spark, run_folder)
    return f"{_scope_folder.get() or run_folder}/{prefix}-{uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created within this context when it exits."""
    folder = scratch_folder(spark, "scope")
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        FileSystem(spark, folder).remove(folder)


def materialize(frame: DataFrame, *partition_by: str, **file_options: str) -> DataFrame:
    """Write `frame` to a scratch folder as Parquet and read it back to avoid recomputation."""
    spark = frame.sparkSession
    folder = scratch_folder(spark, "step")
    frame.write.options(**file_options).partitionBy(*partition_by).parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)


def materialize_measured(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `frame` and compute table-level aggregate metrics in the same pass.

    Metrics are observed in the write stage, where Spark counts a retried task only once.
    """
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(frame.observe(observation, *metric_exprs)), observation.get


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


@atexit.register
def _remove_run_folders() -> None:
    for folder, file_system in _run_folders.items():
        with suppress(Py4JError, OSError):
            file_system.remove(folder)
