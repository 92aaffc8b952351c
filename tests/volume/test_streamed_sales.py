"""Shuffle volume tests for upserting a batch of sales."""

import pytest

from tests.support import make_df, rows
from tests.volume.test_patches import SINGLE_BLOCK_TABLE
from tillhouse.operators.constraints import ConstraintViolation
from tillhouse.operators.sieve import BITMAP_SLOTS
from tillhouse.plans.inputs import build_fact_warehouse
from tillhouse.schemas import DIM_PRODUCT, FACT_SALES, PRODUCTS
from tillhouse.sources.store import open_draft
from tillhouse.warehouse.dimensions import load_products
from tillhouse.warehouse.facts import upsert_sales
from tillhouse.warehouse.mart import WarehouseMart


def test_upsert_shuffles_sales_and_matching_facts_once(spark, history, measure):
    before = build_fact_warehouse(history)
    resent_facts = WarehouseMart(before).facts().where("order_id < 1000")
    sales = resent_facts.withColumn(
        "amount", resent_facts.amount + resent_facts.product_id
    )
    draft = open_draft(spark, before.root)

    changes, shuffled_rows = measure(lambda: upsert_sales(draft, sales))

    assert changes == (0, 4_000)
    assert (draft.row_count(FACT_SALES), draft.total(FACT_SALES)) == (20_000, 50_000)
    assert shuffled_rows < 11_000


def test_upserts_apply_correctly_without_accumulating_small_files(spark, root):
    draft = open_draft(spark, root)
    expected = dict.fromkeys([*range(12_000), BITMAP_SLOTS + 1], 0)
    draft.replace(
        SINGLE_BLOCK_TABLE, make_df(spark, "id score", list(expected.items()))
    )
    for i in range(1, 6):
        upserts = {0: 0, i: None, 20_000 + i: i}
        incoming_df = make_df(spark, "id score", list(upserts.items()))
        comparison = draft.compare(SINGLE_BLOCK_TABLE, incoming_df, incoming_df)
        assert (comparison.inserted, comparison.updated) == (1, 1)
        comparison.store()
        expected |= upserts

    assert rows(draft.read(SINGLE_BLOCK_TABLE)) == sorted(expected.items())
    assert len(draft.read(SINGLE_BLOCK_TABLE).inputFiles()) == 1
    out_of_range_df = make_df(spark, "id score", [(1, 2**40)])
    with pytest.raises(ConstraintViolation):
        draft.compare(SINGLE_BLOCK_TABLE, out_of_range_df, out_of_range_df)


def test_price_update_does_not_shuffle_product_dimension(spark, root, measure):
    draft = open_draft(spark, root)
    load_products(
        draft, make_df(spark, PRODUCTS.types, [(n, "Hub", 2) for n in range(12_000)])
    )

    _, shuffled_rows = measure(
        lambda: load_products(draft, make_df(spark, PRODUCTS.types, [(7, "", 3)]))
    )

    assert rows(draft.read(DIM_PRODUCT).groupBy("price").count()) == [
        (2, 11_999),
        (3, 1),
    ]
    assert shuffled_rows < 100
