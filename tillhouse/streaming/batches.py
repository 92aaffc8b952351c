"""Apply streaming micro-batches to stored tables with exactly-once semantics.

State from earlier events is held in Spark's state store or in a partitioned table, so a batch
looks up only its own keys or their partitions. Events can arrive arbitrarily late, so there is no
watermark and state is never evicted.

Each job returns a `DataStreamWriter`: set a trigger and start it, or pass it to `run_available_now`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.scratch import scratch_folder, scratch_scope
from tillhouse.sources.store import Draft, open_draft


def build_publishing_writer(
    stream: DataFrame,
    root: str,
    job_name: str,
    apply_batch: Callable[[DataFrame, Draft], None],
) -> DataStreamWriter:
    """Build a writer that publishes one release under `root` per micro-batch.

    The batch id is committed under `job_name` atomically with the batch's writes. A batch replayed
    after a failure is therefore either skipped or applied to tables unaffected by the first
    attempt. `apply_batch` receives the batch materialized as Parquet, so it can read it repeatedly.
    """
    spark = stream.sparkSession

    def apply_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        draft = open_draft(spark, root)
        # A new checkpoint restarts batch ids at 0, so its batches would be mistaken for replays.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        progress_by_job = draft.notes.setdefault("streams", {})
        progress = progress_by_job.setdefault(
            job_name, {"query_id": query_id, "batch_id": -1}
        )
        if progress["query_id"] != query_id:
            raise RuntimeError(
                f"the tables under {root} were not built with this checkpoint"
            )
        with scratch_scope(spark):
            # Even a skipped batch must be evaluated, or Spark would not commit its state.
            folder = scratch_folder(spark, "batch")
            batch_df.write.parquet(folder)
            if batch_id > progress["batch_id"]:
                apply_batch(spark.read.schema(batch_df.schema).parquet(folder), draft)
                progress["batch_id"] = batch_id
                draft.publish()

    writer = stream.writeStream.foreachBatch(apply_batch_once)
    return writer.option("checkpointLocation", f"{root}/_checkpoints/{job_name}")


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the job last ran, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
