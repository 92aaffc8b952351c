"""Input tables for the plans, each stored as `<data_dir>/<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import Table
from tillhouse.scratch import scratch_folder
from tillhouse.session import apply_runtime_defaults
from tillhouse.sources.extract import Extract, read_extract, read_table
from tillhouse.sources.store import Release, open_draft
from tillhouse.warehouse import dimensions, facts, lookups
from tillhouse.warehouse.mart import ExtractMart

FIRST_PREFIX = "src_"
NEXT_PREFIX = "next_"


def read_input_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table that is not part of an extract, such as a feed."""
    return read_table(apply_runtime_defaults(spark), data_dir, table)


def read_first_extract(spark: SparkSession, data_dir: str) -> Extract:
    """Read the full-history extract used for the initial warehouse load."""
    return read_extract(apply_runtime_defaults(spark), data_dir, FIRST_PREFIX)


def read_next_extract(spark: SparkSession, data_dir: str) -> Extract:
    """Read the next extract: full customer and product snapshots, plus new or corrected orders."""
    return read_extract(apply_runtime_defaults(spark), data_dir, NEXT_PREFIX)


def read_both_extracts(spark: SparkSession, data_dir: str) -> tuple[Extract, Extract]:
    """Read both extracts and return them in load order."""
    return read_first_extract(spark, data_dir), read_next_extract(spark, data_dir)


def build_first_mart(spark: SparkSession, data_dir: str) -> ExtractMart:
    """Build a sales mart from the first extract."""
    return ExtractMart(read_first_extract(spark, data_dir))


def build_fact_warehouse(
    extract: Extract, *lookup_names: str, after: Release | None = None
) -> Release:
    """Build a minimal warehouse for plans that only need an extract's dates and facts.

    Widens fact types to avoid overflow, maintains the named lookups, and builds on `after` if given.
    """
    spark = extract.orders.sparkSession
    draft = open_draft(
        spark, after.root if after else scratch_folder(spark, "warehouse")
    )
    lookups.widen_fact_types(draft)
    dimensions.load_dates(draft, extract.orders)
    facts.load_facts(draft, extract)
    lookups.keep_lookups(draft, lookup_names)
    return draft.publish()
