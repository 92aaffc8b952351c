"""Jobs of an online shop's order warehouse."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.end_to_end import Outputs, refresh_warehouse, run_csv_folder
from tillhouse.ingest.staging import (
    STAGING_TABLES,
    read_staging,
    refresh_staging,
    staged_extract,
)
from tillhouse.models.catalogue import MODELS
from tillhouse.operators.constraints import ConstraintViolation
from tillhouse.plans import available_plans
from tillhouse.quality.reconciliation import reconcile
from tillhouse.reports.export import REPORTS, export_reports, report_path
from tillhouse.schemas import CANCELLED_ORDERS, REGION_OVERRIDES, WAREHOUSE_TABLES
from tillhouse.session import build_session
from tillhouse.sources.extract import read_extract
from tillhouse.sources.store import (
    ConcurrentPublishError,
    Release,
    open_draft,
    read_release,
)
from tillhouse.streaming.batches import run_available_now
from tillhouse.streaming.catalogue import STREAMING_JOBS, StreamingInputs
from tillhouse.warehouse.backfill import backfill
from tillhouse.warehouse.dimensions import override_regions
from tillhouse.warehouse.facts import register_sales_view
from tillhouse.warehouse.held_lines import HELD_LINES, retry_held_lines
from tillhouse.warehouse.load import (
    LOAD_AUDIT,
    LOAD_LOG,
    load_from_staging,
    read_warehouse,
)
from tillhouse.warehouse.lookups import get_facts_between, get_facts_by
from tillhouse.warehouse.withdrawals import WITHDRAWN_FACTS, withdraw_facts

_log = logging.getLogger("tillhouse")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if its input is missing or rejected."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    _log.setLevel(logging.INFO)
    try:
        options.job(build_session(options.master), options)
    except (ConstraintViolation, ConcurrentPublishError, FileNotFoundError) as exc:
        _log.error("%s", exc)
        return 1
    return 0


def _run(spark: SparkSession, options: Namespace) -> None:
    """Import a folder of CSV files, stage them, load the warehouse and export the reports."""
    load_kwargs = {"enforce": options.enforce, **_load_options(options)}
    _print_run(
        run_csv_folder(
            spark, options.csv_folder, options.output, options.run_date, **load_kwargs
        )
    )


def _refresh(spark: SparkSession, options: Namespace) -> None:
    """Stage a folder's four Parquet source tables, load them and replace the report files."""
    sources = read_extract(spark, options.sources, options.prefix)
    load_kwargs = {"enforce": options.enforce, **_load_options(options)}
    _print_run(
        refresh_warehouse(
            spark, sources, options.warehouse, options.output, **load_kwargs
        )
    )


def _stage(spark: SparkSession, options: Namespace) -> None:
    """Replace the staging tables with a folder's four Parquet source tables."""
    sources = read_extract(spark, options.sources, options.prefix)
    _print_tables(refresh_staging(spark, sources, options.staging, options.strict))


def _load(spark: SparkSession, options: Namespace) -> None:
    """Merge the staging tables into the warehouse."""
    load_kwargs = _load_options(options)
    _print_warehouse(
        load_from_staging(spark, options.staging, options.warehouse, **load_kwargs)
    )


def _cancel(spark: SparkSession, options: Namespace) -> None:
    """Archive the facts of cancelled orders, and of lines that the sources have removed."""
    cancellations = spark.read.schema(CANCELLED_ORDERS.ddl).parquet(
        options.cancellations
    )
    sources = read_extract(spark, options.sources, options.prefix)
    _print_tables(withdraw_facts(options.warehouse, sources, cancellations))


def _retry(spark: SparkSession, options: Namespace) -> None:
    """Load those held lines whose product, order and date are known by now."""
    _print_tables(retry_held_lines(spark, options.warehouse))


def _audit(spark: SparkSession, options: Namespace) -> None:
    """Reconcile the published facts with staging, and publish what is missing or different."""
    staged = staged_extract(read_staging(spark, options.staging))
    report = reconcile(read_warehouse(spark, options.warehouse), staged, options.output)
    report["totals"].show()
    report["verdicts"].groupBy("verdict").sum("facts").show()


def _lookup(spark: SparkSession, options: Namespace) -> None:
    """Fetch the facts of a range of dates, of some products or of some customers."""
    warehouse = read_warehouse(spark, options.warehouse)
    if options.dates:
        _write_or_show(get_facts_between(warehouse, *options.dates), options)
    else:
        lookup = "product" if options.products else "customer"
        _write_or_show(
            get_facts_by(warehouse, lookup, options.products or options.customers),
            options,
        )


def _train(spark: SparkSession, options: Namespace) -> None:
    """Train a model on the staged history, and publish its predictions and held-out metrics."""
    MODELS[options.name](staged_extract(read_staging(spark, options.staging))).publish(
        options.output
    )
    _print_tables(read_release(spark, options.output))


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Load the staged history one year at a time, skipping the years that are finished."""
    history = staged_extract(read_staging(spark, options.staging))
    _print_warehouse(backfill(spark, history, options.warehouse, options.max_years))


def _set_regions(spark: SparkSession, options: Namespace) -> None:
    """Move customers to the regions in a Parquet table of customer_id and region_name."""
    draft = open_draft(spark, read_warehouse(spark, options.warehouse).root)
    override_regions(
        draft, spark.read.schema(REGION_OVERRIDES.ddl).parquet(options.overrides)
    )
    _print_tables(draft.publish())


def _export(spark: SparkSession, options: Namespace) -> None:
    """Export the ten standard reports as CSV files."""
    _print_reports(export_reports(spark, options.warehouse, options.output))


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job on what has landed in an inbox since it last ran."""
    inputs = StreamingInputs(spark, options.inbox, options.warehouse or options.output)
    writer = STREAMING_JOBS[options.name](inputs, options.output)
    if options.every:
        writer.trigger(processingTime=options.every).start().awaitTermination()
    else:
        run_available_now(writer)
    _print_tables(read_release(spark, options.output))


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Query the warehouse tables by name with Spark SQL."""
    warehouse = read_warehouse(spark, options.warehouse)
    warehouse.register_views(
        [*WAREHOUSE_TABLES, LOAD_LOG, LOAD_AUDIT, HELD_LINES, WITHDRAWN_FACTS]
    )
    if options.staging:
        staging = read_staging(spark, options.staging)
        staging.register_views(STAGING_TABLES.values())
        register_sales_view(staged_extract(staging))
    _write_or_show(spark.sql(options.statement), options)


def _plan(spark: SparkSession, options: Namespace) -> None:
    """Run one of the ready-made plans on a folder of input tables."""
    _write_or_show(available_plans()[options.name](spark, options.data_dir), options)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillhouse", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable, *paths: str, choices: Collection[str] = ()
    ) -> ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        command_parser.set_defaults(job=job)
        if choices:
            command_parser.add_argument(
                "name", choices=choices, metavar="name", help="one of %(choices)s"
            )
        for path in paths:
            command_parser.add_argument(path)
        return command_parser

    run_parser = add_command("run", _run, "csv_folder", "output")
    run_parser.add_argument(
        "--run-date", type=date.fromisoformat, help="date for undated order files"
    )
    stage_parser = add_command("stage", _stage, "sources", "staging")
    stage_parser.add_argument(
        "--strict", action="store_true", help="reject repeated order lines"
    )
    load_parser = add_command("load", _load, "staging", "warehouse")
    refresh_parser = add_command("refresh", _refresh, "sources", "warehouse", "output")
    cancel_parser = add_command(
        "cancel", _cancel, "warehouse", "sources", "cancellations"
    )
    for subparser in (stage_parser, refresh_parser, cancel_parser):
        subparser.add_argument(
            "--prefix", default="", help="what the source tables' names start with"
        )
    for subparser in (run_parser, refresh_parser):
        subparser.add_argument(
            "--enforce", action="store_true", help="set aside rows that break a rule"
        )
    for subparser in (run_parser, refresh_parser, load_parser):
        subparser.add_argument(
            "--hold-lines", action="store_true", help="keep unloadable lines to retry"
        )
        subparser.add_argument(
            "--no-lookups", action="store_true", help="start no copies for lookups"
        )
    add_command("retry", _retry, "warehouse")
    add_command("audit", _audit, "warehouse", "staging", "output")
    add_command("train", _train, "staging", "output", choices=MODELS)
    backfill_parser = add_command("backfill", _backfill, "staging", "warehouse")
    backfill_parser.add_argument(
        "--max-years", type=int, help="stop after this many years"
    )
    add_command("set-regions", _set_regions, "overrides", "warehouse")
    add_command("export", _export, "warehouse", "output")
    stream_parser = add_command(
        "stream", _stream, "inbox", "output", choices=STREAMING_JOBS
    )
    stream_parser.add_argument(
        "--warehouse", help="where the products come from, if not the output"
    )
    stream_parser.add_argument(
        "--every", help="keep running, with a batch this often, as in '1 minute'"
    )
    sql_parser = add_command("sql", _sql, "warehouse")
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--staging", help="also offer these stg_ tables and transformed_sales"
    )
    lookup_parser = add_command("lookup", _lookup, "warehouse")
    filter_group = lookup_parser.add_mutually_exclusive_group(required=True)
    filter_group.add_argument(
        "--dates", nargs=2, type=date.fromisoformat, metavar=("FIRST", "LAST")
    )
    filter_group.add_argument("--products", nargs="+", type=int, metavar="ID")
    filter_group.add_argument("--customers", nargs="+", type=int, metavar="ID")
    for query_parser in (
        sql_parser,
        lookup_parser,
        add_command("plan", _plan, "data_dir", choices=available_plans()),
    ):
        query_parser.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        query_parser.add_argument(
            "--show", type=int, default=20, help="rows to print otherwise"
        )
    return parser


def _load_options(options: Namespace) -> dict[str, bool]:
    return {"hold_lines": options.hold_lines, "lookups": not options.no_lookups}


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.show, truncate=60)


def _print_tables(release: Release) -> None:
    print(f"{release.root}: release {release.number}")
    for name, row_count in sorted(release.row_counts.items()):
        print(f"  {name}: {row_count:,} rows")


def _print_warehouse(warehouse: Release) -> None:
    _print_tables(warehouse)
    warehouse.read(LOAD_AUDIT).orderBy("load_no", ascending=False).limit(1).show()


def _print_reports(export: Release) -> None:
    for name in REPORTS:
        print(report_path(export.root, name))


def _print_run(outputs: Outputs) -> None:
    for release in filter(None, [outputs.sources, outputs.enforced]):
        _print_tables(release)
    _print_warehouse(outputs.warehouse)
    _print_reports(outputs.reports)
