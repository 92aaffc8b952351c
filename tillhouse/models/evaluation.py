"""Shared model utilities for building feature columns and reporting evaluation metrics."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import literal_frame
from tillhouse.scratch import materialize_measured
from tillhouse.sources.store import publish_tables

_log = logging.getLogger(__name__)


class EvaluationResult(NamedTuple):
    """A model's predictions, with metrics for the model and a naive baseline on held-out data.

    The `training_rows` metric, if present, is 0 when no model could be fitted.
    """

    rows: DataFrame
    metrics: Mapping[str, float | None]

    def publish(self, root: str) -> DataFrame:
        """Publish the `predictions` and `metrics` tables under `root`, and return `predictions`."""
        _log.info(
            "%s: %s", root, ", ".join(f"{k}={v}" for k, v in self.metrics.items())
        )
        metric_rows = [
            (name, F.lit(value).cast("double")) for name, value in self.metrics.items()
        ]
        metrics_df = literal_frame(
            self.rows.sparkSession, ["metric", "value"], metric_rows
        )
        return publish_tables(root, predictions=self.rows, metrics=metrics_df)[
            "predictions"
        ]


def evaluate(df: DataFrame, **metrics: Column) -> EvaluationResult:
    """Materialize the DataFrame and compute its metrics in the same pass."""
    return EvaluationResult(*materialize_measured(df, **metrics))


def feature_vector(features: Iterable[Column]) -> Column:
    """Assemble numeric columns into the `features` vector that Spark ML estimators expect."""
    return array_to_vector(F.array(*(col.cast("double") for col in features))).alias(
        "features"
    )


def with_age(df: DataFrame, date_col: str) -> DataFrame:
    """Materialize the DataFrame and add `age`, the days from `date_col` to its latest value."""
    df, stats = materialize_measured(df, latest=F.unix_date(F.max(date_col)))
    return df.withColumn(
        "age", F.lit(stats["latest"]).cast("int") - F.unix_date(date_col)
    )
