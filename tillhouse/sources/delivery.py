"""Read CSV deliveries as DataFrames of numbered lines: entity, file_name, line_no and line_text.

A delivery is either a table of these lines or a folder of CSV files with headers. In a folder, the
entity is inferred case-insensitively from the first word of the file name, e.g. `Orders.csv` or
`2025_products.csv`, and is empty if there is no match. Producers that write in parallel can instead
put part files, each with a header, under `entity=<entity>/file_name=<name>/`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.schemas import SOURCE_TABLES, Table
from tillhouse.scratch import materialize

CSV_LINES = Table(
    "csv_lines",
    {
        "line_id": "bigint",
        "entity": "string",
        "file_name": "string",
        "line_no": "int",
        "line_text": "string",
    },
    key=("line_id",),
)

_FILE_KEY = ["entity", "file_name"]


def read_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files in a folder as numbered lines. Large files are split across tasks."""
    return number_lines(
        _with_file_metadata(spark.read.text(folder, recursiveFileLookup=True))
    )


def stream_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Stream lines from files as they land in a folder. Pass each micro-batch to `number_lines`."""
    return _with_file_metadata(spark.readStream.text(folder, recursiveFileLookup=True))


def number_lines(lines_with_metadata: DataFrame) -> DataFrame:
    """Assign 1-based line numbers per file without shuffling a whole file into one task.

    Each file block is read sequentially, so a line's number is its position within the block plus
    the line count of all preceding blocks.
    """
    lines = materialize(
        lines_with_metadata.withColumn("position", F.monotonically_increasing_id())
    )
    block_stats = lines.groupBy("path", "block_start").agg(
        F.count("*").alias("lines"), F.max("position").alias("last_position")
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy("path").orderBy("block_start")
    )
    block_offsets = block_stats.select(
        "path", "block_start", (last_line_no - F.col("last_position")).alias("shift")
    )
    return lines.join(materialize(block_offsets), ["path", "block_start"]).selectExpr(
        *_FILE_KEY, "position + shift AS line_no", "line_text"
    )


def get_file_headers(lines: DataFrame) -> DataFrame:
    """Return one row per file with its `header`."""
    return (
        lines.where("line_no = 1")
        .groupBy(*_FILE_KEY)
        .agg(F.min("line_text").alias("header"))
    )


def _with_file_metadata(raw_lines: DataFrame) -> DataFrame:
    def extract_partition_value(column: str) -> str:
        # The value is URL-encoded twice: once in the folder name and again in the path URI.
        encoded = (
            f"nullif(regexp_extract(_metadata.file_path, '.*/{column}=([^/]*)/'), '')"
        )
        return f"url_decode(url_decode(replace({encoded}, '+', '%252B')))"

    entity_pattern = "|".join(table.name for table in SOURCE_TABLES)
    inferred_entity = (
        f"regexp_extract(lower(_metadata.file_name), '^[^a-z]*({entity_pattern})')"
    )
    return raw_lines.selectExpr(
        f"coalesce({extract_partition_value('entity')}, {inferred_entity}) AS entity",
        f"coalesce({extract_partition_value('file_name')}, _metadata.file_name) AS file_name",
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS block_start",
        "value AS line_text",
    )
