"""Plans for source data quality checks and load audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.ingest.staging import refresh_staging, staged_extract
from tillhouse.operators.frames import union_all
from tillhouse.plans.inputs import (
    FIRST_PREFIX,
    NEXT_PREFIX,
    read_both_extracts,
    read_first_extract,
    build_first_mart,
    read_input_table,
    read_next_extract,
    build_fact_warehouse,
)
from tillhouse.quality import audits, checks
from tillhouse.quality.identity import resolve_customer_identities
from tillhouse.quality.profile import profile_extract
from tillhouse.quality.reconciliation import reconcile
from tillhouse.schemas import ORDER_FEED
from tillhouse.scratch import scratch_folder
from tillhouse.sources.store import Release
from tillhouse.warehouse.facts import compute_audit_totals
from tillhouse.warehouse.load import WarehouseLoad, load_from_staging


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines with duplicate primary keys in either extract."""
    return union_all(
        checks.find_duplicate_order_lines(extract.order_items).selectExpr(
            f"'{prefix}order_items' AS table_name", "*"
        )
        for prefix, extract in zip(
            (FIRST_PREFIX, NEXT_PREFIX), read_both_extracts(spark, data_dir)
        )
    )


def check_unique_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with duplicate email addresses."""
    return checks.find_duplicate_emails(read_first_extract(spark, data_dir).customers)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys that reference missing customers, orders or products."""
    return checks.find_broken_references(read_first_extract(spark, data_dir))


def check_type_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strings that exceed their length limit and totals that overflow the fact table."""
    return checks.find_out_of_bounds_values(read_first_extract(spark, data_dir))


def profile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls and value ranges for every source column in both extracts."""
    return union_all(
        profile_extract(extract).selectExpr(f"{load_no} AS load_no", "*")
        for load_no, extract in enumerate(read_both_extracts(spark, data_dir), start=1)
    )


def extract_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report records added, changed or removed in the next extract."""
    return audits.extract_changes(*read_both_extracts(spark, data_dir))


def audit_load_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact count, fact vs. staged revenue, and date coverage after each load."""
    totals, warehouse = [], None
    for load_no, extract in enumerate(read_both_extracts(spark, data_dir), start=1):
        warehouse = build_fact_warehouse(extract, after=warehouse)
        totals.append(
            compute_audit_totals(warehouse, extract).selectExpr(
                f"{load_no} AS load_no", "*"
            )
        )
    return union_all(totals)


def audit_stored_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile published facts with the staged next extract, before and after loading it."""
    first_extract, next_extract = read_both_extracts(spark, data_dir)
    root = scratch_folder(spark, "warehouse")
    staging = refresh_staging(spark, next_extract, scratch_folder(spark, "staging"))

    def run_reconciliation(phase: str, warehouse: Release) -> DataFrame:
        report = reconcile(
            warehouse, staged_extract(staging), scratch_folder(spark, "audit")
        )
        return report["verdicts"].selectExpr(f"'{phase}' AS phase", "*")

    before_load = run_reconciliation(
        "before", WarehouseLoad(spark, first_extract, root).run()
    )
    return before_load.union(
        run_reconciliation("after", load_from_staging(spark, staging.root, root))
    )


def audit_dropped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines that are not loaded into the fact table."""
    return audits.find_dropped_lines(read_first_extract(spark, data_dir))


def audit_stale_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facts for resent orders that are left stale after loading the next extract."""
    return audits.find_stale_facts(*read_both_extracts(spark, data_dir))


def audit_revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how loading the next extract restates monthly revenue."""
    return audits.revenue_restatement(*read_both_extracts(spark, data_dir))


def audit_date_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive days with no orders."""
    return audits.find_date_gaps(read_first_extract(spark, data_dir).orders)


def audit_late_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving orders, entered a week or more after their order date."""
    return audits.find_late_orders(read_first_extract(spark, data_dir).orders)


def audit_feed_against_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order feed lines that are missing or different in the next extract."""
    feed = read_input_table(spark, data_dir, ORDER_FEED)
    return audits.find_feed_mismatches(feed, read_next_extract(spark, data_dir))


def audit_merged_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find name collisions that merge distinct customers in the top-customers report."""
    return audits.find_customer_name_collisions(build_first_mart(spark, data_dir))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve customer identities by grouping accounts linked by email in either extract."""
    return resolve_customer_identities(
        *(extract.customers for extract in read_both_extracts(spark, data_dir))
    )
