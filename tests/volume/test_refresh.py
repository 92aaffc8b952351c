"""Tests for shuffle optimizations in staging and the region and category reports."""

from datetime import date

import pytest

from tests.support import make_df, rows
from tillhouse.operators import codes, constraints
from tillhouse.schemas import ORDER_ITEMS, ORDERS
from tillhouse.warehouse.mart import ExtractMart, WarehouseMart

IDS = [-(2**63), -513, -1, 0, 15, 16, 63, 64, 511, 512, 2**40, 2**63 - 1]


def test_region_and_category_joins_do_not_shuffle_facts(history, loaded, measure):
    totals, shuffled_rows = measure(
        lambda: rows(WarehouseMart(loaded).region_category_totals())
    )

    assert totals == rows(ExtractMart(history).region_category_totals())
    assert shuffled_rows < 1_000


@pytest.mark.parametrize("odd", [[], [(0, 1)], [(1, None)], [(1, 8)], [(None, 1)]])
def test_packed_code_lookup_matches_left_join(spark, odd):
    valid_codes = [(id_, i % 8) for i, id_ in enumerate(IDS)]
    parent_df = make_df(spark, {"id": "bigint", "code": "int"}, valid_codes + odd)
    child_df = make_df(spark, "id", [(id_,) for id_ in [*IDS, 0, 1, -2, 2**41, None]])

    joined_df = codes.join_codes(child_df, parent_df, highest=7, keep_unknown=True)

    assert rows(joined_df) == rows(child_df.join(parent_df, "id", "left"))


@pytest.mark.parametrize("max_pages", [1, 100])
def test_existing_references_are_flagged_with_or_without_broadcast(
    spark, monkeypatch, max_pages
):
    monkeypatch.setattr(codes, "MAX_PAGES", max_pages)
    child_df, parent_df = (
        make_df(spark, "id", [(id_,) for id_ in ids]) for ids in (IDS, IDS[::2])
    )
    flagged_df = codes.flag_existing_references(child_df, parent_df, "id", "known")
    assert rows(flagged_df) == [(id_, id_ in IDS[::2]) for id_ in IDS]


@pytest.mark.parametrize(
    ("table", "value"), [(ORDER_ITEMS, 1), (ORDERS, date(2024, 5, 1))]
)
def test_prefilter_preserves_all_key_violations(spark, table, value):
    def make_batch(keys):
        return make_df(spark, table.types, [(*key, value) for key in keys]).coalesce(1)

    first_batch = make_batch(
        [*((id_, 1) for id_ in IDS), (-513, 1), (9_000, None), (None, 1)]
    )
    combined_df = first_batch.union(make_batch([(2**63 - 1, 1), (512, 2)]))

    violations = constraints.find_key_violations(
        combined_df, table, constraints.LEAST_ROWS_TO_SCREEN
    )

    assert len(actual := rows(violations)) == 4
    assert actual == rows(constraints.find_key_violations(combined_df, table))


def test_duplicate_candidates_are_found_for_any_repeat_count(spark):
    ids = [1, 2, 2, 64, *[65] * 3, *[128] * 4, 192]
    candidates = constraints.find_candidate_duplicate_ids(
        make_df(spark, "id", [(id_,) for id_ in ids]), ["id"]
    )
    assert rows(candidates) == [(2,), (64,), (65,), (128,)]
