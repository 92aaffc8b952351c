"""Test lookups, withdrawals, held lines, enforcement and reconciliation with hand-computed results."""

from decimal import Decimal

import pytest

from tests.support import make_extract, make_df, rows
from tests.test_load import (
    FACTS_AFTER_BOTH_LOADS,
    FIRST,
    JUNE,
    LAST_YEAR,
    SECOND_BATCH,
    MAY,
    fail,
    load,
)
from tillhouse.quality.reconciliation import reconcile
from tillhouse.schemas import CANCELLED_ORDERS, DIMENSIONS
from tillhouse.sources.store import Draft, read_release
from tillhouse.warehouse.held_lines import HELD_LINES, LAST_RETRY, retry_held_lines
from tillhouse.warehouse.lookups import get_facts_between, get_facts_by
from tillhouse.warehouse.mart import WarehouseMart
from tillhouse.warehouse.withdrawals import WITHDRAWN_FACTS, withdraw_facts


def test_lookups_reflect_updated_facts_and_read_one_partition(spark, root):
    ids = range(0, 40_000, 2_000)
    products = [(n, None, Decimal(1)) for n in ids]
    first_batch = {
        "orders": [(n, n, MAY) for n in ids],
        "order_items": [(n, n, 1) for n in ids],
    }
    load(spark, root, first_batch | {"products": products}, lookups=True)

    update_batch = {
        "orders": [(2_000, 4_000, JUNE)],
        "order_items": [(2_000, 2_000, 5)],
    }
    warehouse = load(spark, root, update_batch | {"products": products})

    updated_fact = (2_000, 2_000, 4_000, JUNE, 5, 5)
    assert rows(get_facts_by(warehouse, "customer", [2_000])) == []
    assert rows(get_facts_by(warehouse, "customer", [4_000])) == [
        updated_fact,
        (*[4_000] * 3, MAY, 1, 1),
    ]
    assert rows(get_facts_between(warehouse, JUNE, JUNE)) == [updated_fact]
    assert get_facts_between(warehouse, LAST_YEAR, MAY).count() == 19
    product_facts_df = get_facts_by(warehouse, "product", [2_000])
    assert rows(product_facts_df) == [updated_fact]
    scanned_files = [
        file for file in product_facts_df.inputFiles() if "fact_sales" in file
    ]
    assert (len(scanned_files), len(warehouse.paths("fact_sales_by_product"))) == (
        1,
        20,
    )


def test_withdrawal_archives_voided_facts_atomically_and_is_idempotent(
    spark, root, monkeypatch
):
    next_batch = SECOND_BATCH | {"orders": [*SECOND_BATCH["orders"], (11, None, JUNE)]}
    cancellations_df = make_df(
        spark, CANCELLED_ORDERS.types, [(13, JUNE), (13, None), (13, MAY), (99, MAY)]
    )
    load(spark, root, FIRST, lookups=True)
    prior_release = load(spark, root, next_batch)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Draft, "merge", fail)
        withdraw_facts(root, make_extract(spark, **next_batch), cancellations_df)
    assert read_release(spark, root) == prior_release

    for _ in range(2):
        warehouse = withdraw_facts(
            root, make_extract(spark, **next_batch), cancellations_df
        )

        assert rows(WarehouseMart(warehouse).facts()) == FACTS_AFTER_BOTH_LOADS[:1]
        assert (
            rows(get_facts_by(warehouse, "product", [2, 3]))
            == FACTS_AFTER_BOTH_LOADS[:1]
        )
        archived_rows = rows(
            warehouse.read(WITHDRAWN_FACTS), "order_id", "status", "cancelled_on"
        )
        assert archived_rows == [(11, "line_removed", None), (13, "cancelled", MAY)]
        assert all(
            warehouse.paths(table.name) == prior_release.paths(table.name)
            for table in DIMENSIONS
        )
        prior_release = load(spark, root, next_batch)


def test_retry_recovers_discards_or_retains_held_lines(spark, root):
    orphan_lines = [(11, 7, 2), (11, 8, 1), (10, 7, 9), (50, 2, 1)]
    load(
        spark,
        root,
        FIRST | {"order_items": FIRST["order_items"] + orphan_lines},
        hold_lines=True,
    )
    next_batch = SECOND_BATCH | {
        "products": [*SECOND_BATCH["products"], (7, "Hub", Decimal(3))]
    }
    load(
        spark,
        root,
        next_batch | {"order_items": [*SECOND_BATCH["order_items"], (13, 3, 2)]},
        hold_lines=True,
    )

    first_retry = retry_held_lines(spark, root)
    second_retry = retry_held_lines(spark, root)

    assert rows(first_retry.read(LAST_RETRY)) == [
        (11, 7, 1, "recovered", None, JUNE, 2, 6),
        (11, 8, 1, "unknown_product", None, JUNE, 1, None),
        (12, 2, 1, "undated_order", 2, None, 1, 20),
        (13, 3, 2, "recovered", 1, LAST_YEAR, 2, 10),
        (50, 2, 1, "unknown_order", None, None, 1, 20),
    ]
    recovered_facts = [(11, 7, None, JUNE, 6, 2), (13, 3, 1, LAST_YEAR, 10, 2)]
    assert rows(WarehouseMart(first_retry).facts()) == sorted(
        FACTS_AFTER_BOTH_LOADS + recovered_facts
    )
    assert rows(second_retry.read(HELD_LINES), "order_id") == [(11,), (12,), (50,)]
    assert second_retry.paths("fact_sales") == first_retry.paths("fact_sales")


def test_reconciliation_detects_missed_load_without_modifying_warehouse(
    spark, root, tmp_path
):
    warehouse = load(spark, root, FIRST)

    report = reconcile(
        warehouse, make_extract(spark, **SECOND_BATCH), str(tmp_path / "audit")
    )

    assert rows(report["verdicts"]) == [
        (LAST_YEAR, "missing", 1, None, 20),
        (MAY, "different", 1, 30, 60),
        (JUNE, "unstaged", 1, 20, None),
    ]
    assert rows(report["mismatches"], "order_id", "verdict") == [
        (10, "different"),
        (13, "missing"),
    ]
    assert rows(report["totals"]) == [(2, 50, 80, -30, MAY, JUNE)]
    assert read_release(spark, root) == warehouse
