"""Session settings for tables whose rows are whole documents."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tillhouse.session import apply_runtime_defaults

# Parquet's default buffers grow to many megabytes on text columns. Each needs contiguous heap
# space, so the JVM allocates far more memory than a task uses at any one time.
_SMALL_BUFFER_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": 128,
    "parquet.read.allocation.size": 256 << 10,
    "parquet.page.size": 128 << 10,
    "parquet.dictionary.page.size": 128 << 10,
    "parquet.page.size.row.check.min": 8,
}


def tune_for_texts(spark: SparkSession) -> SparkSession:
    """Set small Parquet I/O buffers and call `apply_runtime_defaults`, keeping existing settings."""
    for key, value in _SMALL_BUFFER_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return apply_runtime_defaults(spark)
