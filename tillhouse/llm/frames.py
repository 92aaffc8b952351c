"""Spark helpers for corpus operators: text annotation, checkpointing and training-data sampling."""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress
from string import ascii_lowercase, ascii_uppercase
from typing import TypeVar

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from tillhouse.llm.text import text_chunks
from tillhouse.operators.frames import join_skewed_summary
from tillhouse.scratch import materialize

Model = TypeVar("Model")

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per-row overhead counted against the sample budget. Bounds the row count when texts are tiny.
_ROW_OVERHEAD_CHARS = 64


def annotate(
    docs: DataFrame, compute_columns: Callable[[list[str]], Sequence], schema: str
) -> DataFrame:
    """Add the columns in `schema` by applying `compute_columns` to small batches of texts.

    Requires no shuffle. Null texts are passed as empty strings. Existing columns with the same
    names are replaced.
    """
    struct = StructType.fromDDL(schema)
    fields = list(to_arrow_type(struct))

    @F.arrow_udf(struct)
    def annotate_batch(column: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.struct(fields))]
        for _, texts in text_chunks(column):
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(compute_columns(texts), fields)
            ]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=fields))
        return pa.concat_arrays(chunks)

    return with_struct_fields(docs, annotate_batch("text"), struct.fieldNames())


def with_struct_fields(
    rows: DataFrame, struct: Column, names: Sequence[str]
) -> DataFrame:
    """Add the fields of `struct` as columns, replacing existing columns with the same names.

    Using the `inline` generator evaluates the struct once, however often its fields are referenced.
    """
    other_cols = [
        F.col("`" + name.replace("`", "``") + "`") for name in rows.drop(*names).columns
    ]
    return rows.select(*other_cols, F.inline(F.array(struct)).alias(*names))


def ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def store(df: DataFrame) -> DataFrame:
    """Write `df` to the shared checkpoint directory and free its shuffle files and broadcasts."""
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
        release_memory(spark)


def release_memory(spark: SparkSession) -> bool:
    """Run GC on the driver JVM and trim its native heap. Return whether trimming is supported.

    Spark cleans up an unused broadcast only after garbage collection. Freed off-heap memory is
    retained by the process unless trimmed, and can exceed 100 MB after a few steps.
    """
    jvm = spark.sparkContext._jvm
    jvm.System.gc()
    arguments = spark.sparkContext._gateway.new_array(jvm.Object, 4)
    arguments[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments[1] = "systemTrimNativeHeap"
    # The MBean server's implementation class is not exported, so call it through its interface.
    interface = jvm.Class.forName("javax.management.MBeanServerConnection")
    invoke_method = next(
        method for method in interface.getMethods() if method.getName() == "invoke"
    )
    mbean_server = jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
    with suppress(Py4JJavaError):
        invoke_method.invoke(mbean_server, arguments)
        return True
    return False


def sample_rows(rows: DataFrame, limit: int, *keys: str) -> DataFrame:
    """Sample up to `limit` rows by hashing `keys`, so the result is independent of partitioning."""
    return rows.orderBy(F.xxhash64(*keys), *keys).limit(limit)


def sample_texts(docs: DataFrame, labels: DataFrame, max_chars: int) -> DataFrame:
    """Sample distinct (`text`, `label`) rows totalling at most `max_chars` characters.

    `labels` has columns `doc_id` and `label`. The character budget is split equally across labels.
    Texts are never truncated, so any that exceed the per-label budget are skipped, as are rows with
    a null id, text or label. Sampling is hash-based, so only hashes and sampled rows are shuffled.
    """
    hashed = docs.where("text IS NOT NULL").selectExpr(
        "doc_id", "text", "xxhash64(text) AS hash"
    )
    doc_sizes = hashed.selectExpr(
        "doc_id", "hash", f"length(text) + {_ROW_OVERHEAD_CHARS} AS chars"
    )
    valid_labels = labels.select("doc_id", "label").dropna().distinct()
    # Strata grow geometrically, so a few hundred cover a corpus of any size.
    candidates = store(
        join_skewed_summary(doc_sizes, valid_labels, "doc_id")
        .selectExpr(
            "label", "hash", "chars", "int(16 * log2(abs(double(hash)) + 1)) AS stratum"
        )
        .distinct()
    )
    strata = sorted(candidates.groupBy("label", "stratum").sum("chars").collect())
    label_budget = max_chars / max(len({label for label, _, _ in strata}), 1)
    chars_by_label, selected_strata = Counter(), []
    for label, stratum, chars in strata:
        if chars_by_label[label] + chars <= label_budget:
            chars_by_label[label] += chars
            selected_strata.append({"label": label, "stratum": stratum})

    schema = to_arrow_schema(candidates.select("label", "stratum").schema)
    strata_df = docs.sparkSession.createDataFrame(
        pa.Table.from_pylist(selected_strata, schema)
    )
    sampled_hashes = candidates.join(
        F.broadcast(strata_df), ["label", "stratum"], "left_semi"
    )
    return (
        hashed.join(F.broadcast(sampled_hashes), "hash")
        .select("text", "label")
        .distinct()
    )


def fit_on_executor(
    sample: DataFrame, fit: Callable[[list[str], list], Model]
) -> Model:
    """Call `fit` on the texts and labels of a bounded sample, sorted deterministically by label.

    Fitting runs in a single executor task, so the driver holds only the fitted model in memory.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        model = fit([row["text"] for row in rows], [row["label"] for row in rows])
        yield pa.record_batch({"model": [pickle.dumps(model)]})

    single_partition = sample.withColumn("text", F.make_valid_utf8("text")).repartition(
        1
    )
    ordered = single_partition.sortWithinPartitions("label", F.xxhash64("text"))
    model_rows = ordered.mapInArrow(fit_partition, "model binary").collect()
    return pickle.loads(model_rows[0].model) if model_rows else fit([], [])
