"""Tests for staging and warehouse loads: upserts, idempotency and state after a failure."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import make_extract, make_df, rows
from tillhouse.operators.constraints import ConstraintViolation
from tillhouse.schemas import (
    DIM_CATEGORY,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_SALES,
    REGION_OVERRIDES,
)
from tillhouse.sources.store import open_draft, read_release
from tillhouse.warehouse import dimensions, facts
from tillhouse.warehouse.backfill import backfill
from tillhouse.warehouse.load import LOAD_AUDIT, LOAD_LOG, WarehouseLoad
from tillhouse.warehouse.mart import FACTS, WarehouseMart
from tillhouse.warehouse.summaries import (
    MONTHLY_PRODUCT_SALES,
    refresh_monthly_product_sales,
)

MAY = date(2024, 5, 1)
JUNE = date(2024, 6, 1)
LAST_YEAR = date(2023, 1, 1)

# Customer names and emails are synthetic.
FIRST = {
    "customers": [(1, "Ada", "ada@example.com"), (2, "Bo", None)],
    "products": [(2, "Mouse", Decimal(10)), (3, "Lamp", Decimal(5))],
    "orders": [(10, 1, MAY), (11, None, JUNE), (12, 2, None)],
    "order_items": [(10, 2, 2), (10, 2, 1), (11, 3, 4), (12, 2, 1)],
}
SECOND_BATCH = {
    "customers": [(1, "Ada L", None)],
    "products": [(2, "Desk", Decimal(20))],
    "orders": [(10, 1, MAY), (13, 1, LAST_YEAR)],
    "order_items": [(10, 2, 3), (13, 2, 1)],
}
FACTS_AFTER_BOTH_LOADS = [
    (10, 2, 1, MAY, 60, 3),
    (11, 3, None, JUNE, 20, 4),
    (13, 2, 1, LAST_YEAR, 20, 1),
]


def load(spark, root, rows_by_table, **options):
    return WarehouseLoad(
        spark, make_extract(spark, **rows_by_table), root, **options
    ).run()


def fail(*_):
    raise OSError("storage went away")


def test_incremental_load_upserts_rows_and_preserves_unmatched_rows(spark, root):
    load(spark, root, FIRST)
    draft = open_draft(spark, root)
    overrides_df = make_df(spark, REGION_OVERRIDES.types, [(1, "West"), (2, "Moon")])
    dimensions.override_regions(draft, overrides_df)
    draft.publish()

    warehouse = load(
        spark, root, SECOND_BATCH, strict=True, rules={"Office": ("desk",)}
    )

    mart = WarehouseMart(warehouse)
    assert rows(mart.facts()) == FACTS_AFTER_BOTH_LOADS
    assert rows(mart.customers()) == [(1, "Ada L", "West"), (2, "Bo", "East")]
    assert rows(warehouse.read(DIM_CUSTOMER), "email") == [(None,), (None,)]
    assert rows(mart.products()) == [(2, "Desk", "Office", 20), (3, "Lamp", "Other", 5)]
    assert rows(warehouse.read(DIM_CATEGORY))[-2:] == [(7, "Other"), (8, "Office")]
    dates = rows(warehouse.read(DIM_DATE), "date_id", "full_date")
    assert dates == [(1, MAY), (2, JUNE), (3, LAST_YEAR)]
    assert rows(warehouse.read(LOAD_AUDIT)) == [
        (1, 2, 50, 60, -10, MAY, JUNE),
        (2, 3, 100, 80, 20, LAST_YEAR, JUNE),
    ]


def test_reloading_same_batch_does_not_rewrite_large_tables(spark, root):
    first_release = load(spark, root, FIRST)
    second_release = load(spark, root, FIRST)
    for table in (DIM_CUSTOMER, DIM_PRODUCT, FACT_SALES):
        assert second_release.paths(table.name) == first_release.paths(table.name)
    assert set(
        rows(second_release.read(LOAD_LOG).where("load_no = 2"), "inserted", "updated")
    ) == {(0, 0)}


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    return load(spark, str(tmp_path_factory.mktemp("warehouse")), FIRST)


@pytest.mark.parametrize(
    ("flaw", "reported"),
    [
        ({"order_items": [(13, 2, 1)] * 2}, ("order_items", "primary_key")),
        ({"order_items": [(13, 2, 500_000_000)]}, ("fact_sales", "column_type")),
        ({"customers": [(5, "A", None), (5, "B", None)]}, ("customers", "primary_key")),
        ({"orders": [(13, 1, MAY), (13, 2, MAY)]}, ("orders", "primary_key")),
        ({"products": SECOND_BATCH["products"] * 2}, ("products", "primary_key")),
    ],
    ids=["line", "amount overflows", "customer", "order", "product"],
)
def test_rejected_load_reports_violations_and_publishes_nothing(
    spark, loaded, flaw, reported
):
    with pytest.raises(ConstraintViolation) as exc_info:
        load(spark, loaded.root, SECOND_BATCH | flaw, strict=True)

    assert rows(exc_info.value.violations, "table_name", "constraint_name") == [
        reported
    ]
    assert read_release(spark, loaded.root) == loaded


@pytest.mark.parametrize(
    "flaw",
    [
        {"customers": SECOND_BATCH["customers"] * 2},
        {"products": SECOND_BATCH["products"] * 2},
        {"orders": [(10, 1, MAY), (10, 1, LAST_YEAR)]},
    ],
    ids=["customer", "product", "order in two years"],
)
def test_duplicate_source_key_fails_initial_load_and_backfill(spark, root, flaw):
    with pytest.raises(ConstraintViolation, match="primary_key"):
        load(spark, root, SECOND_BATCH | flaw)
    with pytest.raises(ConstraintViolation, match="primary_key"):
        backfill(spark, make_extract(spark, **SECOND_BATCH | flaw), root)
    assert read_release(spark, root).number == 0


def test_does_not_resume_interrupted_load_of_different_extract(spark, root):
    WarehouseLoad(
        spark, make_extract(spark, **FIRST), root, extract_id="monday"
    ).write_dimensions()
    warehouse = load(spark, root, SECOND_BATCH, extract_id="tuesday")
    assert rows(warehouse.read(DIM_CUSTOMER), "customer_name") == [("Ada L",)]


def test_backfill_skips_completed_years(spark, root):
    extract = make_extract(spark, **SECOND_BATCH)
    assert backfill(spark, extract, root, max_years=1).notes["backfilled_years"] == [
        2024
    ]

    final_release = backfill(spark, extract, root)

    assert (final_release.number, final_release.notes["backfilled_years"]) == (
        2,
        [2024, 2023],
    )
    assert rows(final_release.read(DIM_DATE), "date_id", "full_date") == [
        (1, MAY),
        (2, LAST_YEAR),
    ]
    assert backfill(spark, extract, root) == final_release


def test_summary_refresh_retracts_replaced_facts(spark, root):
    def refresh(*fact_rows):
        return refresh_monthly_product_sales(
            make_df(spark, FACTS.types, fact_rows), root
        )

    before = refresh(
        (1, 7, 0, MAY, 5, 1), (2, 7, 0, MAY, None, None), (3, 8, 0, MAY, 9, 1)
    )
    updated_facts = [(1, 7, 0, JUNE, 6, 2), (3, 8, 0, JUNE, 9, 1)]
    after = refresh(*updated_facts)
    after_replay = refresh(*updated_facts)

    expected = [(MAY, 7, 1, None, None), (JUNE, 7, 1, 6, 2), (JUNE, 8, 1, 9, 1)]
    assert rows(MONTHLY_PRODUCT_SALES.compare(before, after)) == [
        (*row, True) for row in expected
    ]
    assert rows(MONTHLY_PRODUCT_SALES.compare(after, after_replay)) == [
        (*row, False) for row in expected
    ]
