"""Load and validate dimensions and facts, write the log and audit tables, and publish atomically.

Reloading the same extract is idempotent for dimensions and facts. A failed or interrupted load
leaves the published warehouse unchanged.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.rules import CATEGORY_RULES, CategoryRules
from tillhouse.ingest.staging import read_staging, staged_extract
from tillhouse.operators.constraints import (
    ConstraintViolation,
    find_key_violations,
    require_no_violations,
    find_table_violations,
)
from tillhouse.operators.frames import literal_frame, union_all
from tillhouse.schemas import (
    DIMENSIONS,
    FACT_SALES,
    ORDER_ITEMS,
    SOURCE_TABLES,
    WAREHOUSE_TABLES,
    WIDE_MONEY,
    Table,
)
from tillhouse.session import run_in_parallel
from tillhouse.sources.extract import Extract
from tillhouse.sources.store import Release, open_draft, publish_tables, read_release
from tillhouse.warehouse import dimensions, facts, held_lines
from tillhouse.warehouse.changes import ChangeCounts
from tillhouse.warehouse.lookups import keep_lookups, widen_fact_types

LOAD_LOG = Table(
    "load_log",
    {
        "load_no": "int",
        "table_name": "string",
        "inserted": "bigint",
        "updated": "bigint",
        "total_rows": "bigint",
    },
    small=True,
)
LOAD_AUDIT = Table(
    "load_audit",
    {
        "load_no": "int",
        "fact_rows": "bigint",
        "fact_total": WIDE_MONEY,
        "staging_total": WIDE_MONEY,
        "difference": WIDE_MONEY,
        "min_date": "date",
        "max_date": "date",
    },
    small=True,
)


class WarehouseLoad:
    """Load one extract into the warehouse under `root`, creating the warehouse if needed.

    `extract_id` identifies an immutable extract. An interrupted load with the same id resumes from
    the checkpoint saved after the dimensions. Duplicate customer, product or order keys fail the
    load. Duplicate order lines also fail it if `strict` is set; otherwise they are summed.

    `lookups` maintains copies of the fact table for fast lookups, and `wide` widens the measure
    types so large totals are stored instead of rejected. Both persist for all later loads.
    `hold_lines` saves lines that cannot be loaded for `retry_held_lines`. `orders_only` skips
    the extract's customers and products, which are assumed to be loaded already.
    """

    def __init__(
        self,
        spark: SparkSession,
        extract: Extract,
        root: str,
        *,
        extract_id: str | None = None,
        strict: bool = False,
        lookups: bool = False,
        wide: bool = False,
        hold_lines: bool = False,
        orders_only: bool = False,
        rules: CategoryRules = CATEGORY_RULES,
    ):
        self._spark = spark
        self._extract = extract
        self._extract_id = extract_id
        self._strict = strict
        self._lookups = lookups
        self._hold_lines = hold_lines
        self._orders_only = orders_only
        self._rules = rules
        self._draft = open_draft(spark, root, resume=extract_id)
        self._changes = self._draft.notes.setdefault("changes_so_far", {})
        if wide:
            widen_fact_types(self._draft)

    def run(self, **notes: object) -> Release:
        """Run the remaining load steps and publish, adding `notes` to the release metadata.

        Raises `ConstraintViolation` if validation fails. The offending keys are then
        published to the `violations` table under `<root>/_rejected`.
        """
        try:
            check_keys = partial(require_source_keys, self._extract, self._strict)
            run_in_parallel(self._spark, check_keys, self.write_dimensions)
            run_in_parallel(self._spark, self._verify_dimensions, self._write_facts)
        except ConstraintViolation as exc:
            report = publish_tables(
                f"{self._draft.root}/_rejected", violations=exc.violations
            )
            exc.violations = report["violations"]
            raise
        del self._draft.notes["changes_so_far"]
        self._draft.notes.update(notes)
        return self._draft.publish()

    def write_dimensions(self) -> None:
        """Write the dimensions to the draft. Changes are not visible to readers until published."""
        if self._changes:
            return
        draft, extract = self._draft, self._extract
        jobs = [partial(dimensions.load_dates, draft, extract.orders)]
        if not self._orders_only:
            jobs.append(partial(dimensions.load_customers, draft, extract.customers))
            jobs.append(
                partial(dimensions.load_products, draft, extract.products, self._rules)
            )
        zero_counts = {
            table.name: ChangeCounts(inserted=0, updated=0) for table in DIMENSIONS
        }
        for change_counts in (zero_counts, *run_in_parallel(self._spark, *jobs)):
            self._changes.update(change_counts)
        if self._extract_id is not None:
            draft.save(self._extract_id)

    def _write_facts(self) -> None:
        """Write the facts, then validate them in parallel with the log and audit writes."""
        draft = self._draft
        is_initial_load = draft.is_empty(FACT_SALES)
        self._changes.update(facts.load_facts(draft, self._extract))
        # Facts for orders outside this extract were already validated by earlier loads.
        unvalidated_df = (
            draft.read(FACT_SALES)
            if is_initial_load
            else draft.around(FACT_SALES, self._extract.orders)
        )
        load_no = draft.notes["load_no"] = draft.notes.get("load_no", 0) + 1
        audit_df = facts.compute_audit_totals(draft, self._extract).withColumn(
            "load_no", F.lit(load_no)
        )
        jobs = [
            partial(self._verify, FACT_SALES, unvalidated_df),
            partial(draft.append, LOAD_LOG, self._log(load_no)),
            partial(draft.append, LOAD_AUDIT, audit_df),
        ]
        if self._lookups:
            jobs.append(partial(keep_lookups, draft))
        if self._hold_lines:
            jobs.append(partial(held_lines.hold_lines, draft, self._extract, load_no))
        run_in_parallel(self._spark, *jobs)

    def _verify_dimensions(self) -> None:
        for table in DIMENSIONS:
            self._verify(table, self._draft.read(table))

    def _verify(self, table: Table, df: DataFrame) -> None:
        draft = self._draft
        if any(self._changes[table.name]):
            require_no_violations(
                find_table_violations(df, table, draft.read, draft.row_count(table))
            )

    def _log(self, load_no: int) -> DataFrame:
        entries = [
            (
                load_no,
                table.name,
                *self._changes[table.name],
                self._draft.row_count(table),
            )
            for table in WAREHOUSE_TABLES
        ]
        return literal_frame(self._spark, LOAD_LOG.columns, entries)


def require_source_keys(extract: Extract, lines_too: bool = False) -> None:
    """Raise `ConstraintViolation` on duplicate keys, which would fan out joins and inflate revenue."""
    tables_to_check = [
        table for table in SOURCE_TABLES if lines_too or table is not ORDER_ITEMS
    ]
    require_no_violations(
        union_all(
            find_key_violations(extract.read(table), table) for table in tables_to_check
        )
    )


def load_from_staging(
    spark: SparkSession, staging_root: str, warehouse_root: str, **options: bool
) -> Release:
    """Load the currently staged extract, resuming if an earlier load of it was interrupted."""
    staging = read_staging(spark, staging_root)
    extract = staged_extract(staging)
    extract_id = staging.notes["extract_id"]
    return WarehouseLoad(
        spark, extract, warehouse_root, extract_id=extract_id, **options
    ).run()


def read_warehouse(spark: SparkSession, root: str) -> Release:
    """Read the warehouse published under `root`.

    Raises `FileNotFoundError` if there is none, so a mistyped path is not read as an empty warehouse.
    """
    warehouse = read_release(spark, root)
    if "load_no" not in warehouse.notes:
        raise FileNotFoundError(f"no warehouse is published under {root}")
    return warehouse
