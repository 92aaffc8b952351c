"""Ingest incoming files and feeds into typed landing tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.ingest.csv_import import QUARANTINE, screen_lines
from tillhouse.operators.frames import union_all
from tillhouse.operators.merge import add_up
from tillhouse.schemas import ORDER_FEED, ORDER_ITEMS, Table
from tillhouse.scratch import materialize
from tillhouse.session import run_in_parallel
from tillhouse.sources.delivery import number_lines
from tillhouse.sources.store import Draft
from tillhouse.streaming.batches import build_publishing_writer

# Order lines are stored as entered, so the table has no primary key.
IMPORTED_LINES = Table("order_items", {**ORDER_ITEMS.types, "file_name": "string"})
FILE_LEDGER = Table(
    "file_ledger",
    {
        "file_name": "string",
        "accepted": "bigint",
        "rejected": "bigint",
        "units": "bigint",
    },
    key=("file_name",),
)


def import_order_line_files(files: DataFrame, root: str) -> DataStreamWriter:
    """Import order line files from `stream_csv_folder` and record per-file counts in a ledger.

    Files for other entities are ignored. Files whose name matches no entity are quarantined.
    """

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        lines = number_lines(batch_df)
        unknown_file_lines = lines.where("entity = ''").withColumn(
            "reason", F.lit("unknown_file")
        )
        validated_df = materialize(
            union_all([screen_lines(lines, ORDER_ITEMS), unknown_file_lines])
        )
        file_stats = validated_df.groupBy("file_name").agg(
            F.expr("count_if(reason IS NULL) AS accepted"),
            F.expr("count(reason) AS rejected"),
            F.expr("coalesce(sum(quantity) FILTER (WHERE reason IS NULL), 0) AS units"),
        )
        run_in_parallel(
            draft.spark,
            partial(draft.append, IMPORTED_LINES, validated_df.where("reason IS NULL")),
            partial(draft.append, QUARANTINE, validated_df.where("reason IS NOT NULL")),
            partial(draft.merge, FILE_LEDGER, file_stats, add_up),
        )

    return build_publishing_writer(files, root, "files", process_batch)


def land_feed(
    events: DataFrame, root: str, table: Table = ORDER_FEED
) -> DataStreamWriter:
    """Append feed events, deduplicated by key regardless of how late or how often they arrive."""

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        draft.append(table, batch_df)

    return build_publishing_writer(
        events.dropDuplicates(list(table.key)), root, table.name, process_batch
    )
