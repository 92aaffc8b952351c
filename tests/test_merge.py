"""Tests for inserts, updates, upserts and constraint checks."""

import pytest
from pyspark.sql import functions as F

from tests.support import make_df, rows
from tillhouse.operators import constraints, merge
from tillhouse.schemas import DIM_CUSTOMER, DIM_REGION

KEY = ["id"]


@pytest.fixture
def target(spark):
    return make_df(spark, "id a b", [(1, 10, 100), (2, 20, None), (3, None, 300)])


def test_insert_if_absent_preserves_existing_rows_and_deduplicates_new_keys(
    spark, target
):
    source = make_df(spark, "id a", [(1, 0), (4, 40), (4, 40)])
    assert rows(merge.insert_if_absent(target, source, KEY)) == [
        *rows(target),
        (4, 40, None),
    ]


def test_upsert_matches_columns_by_name_and_stores_nulls(spark, target):
    source = make_df(spark, "b a id", [(None, 11, 1), (400, 40, 4)])
    merged_df = merge.upsert(target, source, KEY)
    assert rows(merged_df) == [
        (1, 11, None),
        (2, 20, None),
        (3, None, 300),
        (4, 40, 400),
    ]


def test_upsert_columns_preserves_columns_missing_from_source(spark, target):
    merged_df = merge.upsert_columns(
        target, make_df(spark, "id a", [(1, None), (4, 40)]), KEY
    )
    assert rows(merged_df) == [
        (1, None, 100),
        (2, 20, None),
        (3, None, 300),
        (4, 40, None),
    ]


def test_update_from_applies_condition_and_never_inserts(spark, target):
    source = make_df(spark, "id b", [(1, 7), (2, 7), (4, 7)])
    updated_df = merge.update_from(target, source, KEY, where=F.isnull("old.b"))
    assert rows(updated_df) == [(1, 10, 100), (2, 20, 7), (3, None, 300)]


def test_upsert_newer_ignores_older_and_equal_versions(spark, target):
    source = make_df(spark, "id a b", [(1, 9, 0), (2, 20, 0), (3, -5, None), (4, 1, 1)])
    merged_df = merge.upsert_newer(target, source, KEY, version=["a"])
    assert rows(merged_df) == [(1, 10, 100), (2, 20, None), (3, -5, None), (4, 1, 1)]


def test_find_changed_rows_uses_null_safe_equality(spark, target):
    source = make_df(spark, "id a", [(1, None), (2, 20), (3, None), (4, None)])
    changed_df = merge.find_changed_rows(target, source, KEY)
    assert rows(changed_df, "id", "action") == [(1, "updated"), (4, "inserted")]


def test_latest_per_key_preserves_nulls_in_latest_row(spark):
    versions_df = make_df(
        spark, "id time tie value", [(1, 5, 1, 8), (1, 5, 2, None), (1, 4, 9, 7)]
    )
    assert rows(merge.latest_per_key(versions_df, KEY, ["time", "tie"])) == [
        (1, 5, 2, None)
    ]


def test_surrogate_keys_continue_after_max_id(spark):
    dimension_df = make_df(spark, "id name", [(7, 50), (None, 90), (2, 60), (None, 10)])
    assert rows(merge.assign_surrogate_keys(dimension_df, "id", "name")) == [
        (2, 60),
        (7, 50),
        (8, 10),
        (9, 90),
    ]


def test_null_violates_primary_key_but_not_unique_constraint(spark):
    ids_df = make_df(spark, "id", [(1,), (2,), (2,), (None,)])
    assert rows(constraints.find_invalid_keys(ids_df, KEY)) == [(2, 2), (None, 1)]
    assert rows(constraints.find_duplicate_values(ids_df.union(ids_df), "id")) == [
        (1, 2),
        (2, 4),
    ]


def test_reports_all_constraint_violations(spark):
    regions_df = make_df(spark, DIM_REGION.types, [(1, "North")])
    customers = [
        (1, "a", None, 1),
        (1, "b", None, 9),
        (2, "c", None, 9),
        (3, "d", None, None),
    ]
    customers_df = make_df(spark, DIM_CUSTOMER.types, customers)
    violations = constraints.find_table_violations(
        customers_df, DIM_CUSTOMER, lambda _: regions_df
    )

    with pytest.raises(
        constraints.ConstraintViolation, match="dim_customer"
    ) as exc_info:
        constraints.require_no_violations(violations)

    assert rows(exc_info.value.violations) == [
        ("dim_customer", "foreign_key", '{"region_id":9}', 2),
        ("dim_customer", "primary_key", '{"customer_id":1}', 2),
    ]
