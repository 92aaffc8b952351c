"""Tests for patching a few rows of a large stored table."""

from dataclasses import replace
from pathlib import Path

import pytest

from tests.support import make_df, rows
from tests.test_store import SCORES
from tillhouse.operators.constraints import ConstraintViolation
from tillhouse.operators.sieve import BITMAP_SLOTS
from tillhouse.schemas import FACT_SALES, BlockPartitioning
from tillhouse.sources.store import open_draft
from tillhouse.warehouse.load import WarehouseLoad
from tillhouse.warehouse.lookups import FACT_LOOKUP_TABLES

SINGLE_BLOCK_TABLE = replace(SCORES, blocks=BlockPartitioning("id", 40))


def test_correction_does_not_shuffle_stored_facts(spark, loaded, correction, measure):
    after, shuffled_rows = measure(WarehouseLoad(spark, correction, loaded.root).run)

    for table in (FACT_SALES, *FACT_LOOKUP_TABLES.values()):
        assert (after.row_count(table), after.total(table)) == (20_001, 40_009)
        order_facts = rows(
            after.read(table).where("order_id = 7"), "product_id", "total_quantity"
        )
        assert order_facts == [(0, 3), (1, 1), (2, 1), (3, 1), (4, 1), (9, 1)]
    assert shuffled_rows < 1_000


def test_patches_apply_correctly_without_accumulating_small_files(spark, root):
    draft = open_draft(spark, root)
    expected = dict.fromkeys([*range(12_000), BITMAP_SLOTS + 1], 0)
    draft.replace(
        SINGLE_BLOCK_TABLE, make_df(spark, "id score", list(expected.items()))
    )
    for i in range(1, 6):
        keys = make_df(spark, "id", [(i,), (100 + i,)])
        draft.patch(SINGLE_BLOCK_TABLE, keys, make_df(spark, "id score", [(i, i)]))
        expected[i] = i
        del expected[100 + i]

    assert rows(draft.read(SINGLE_BLOCK_TABLE)) == sorted(expected.items())
    assert [
        len(list(Path(path).glob("*.parquet"))) for path in draft.paths("scores")
    ] == [1]
    out_of_range_df = make_df(spark, "id score", [(1, 2**40)])
    with pytest.raises(ConstraintViolation):
        draft.patch(SINGLE_BLOCK_TABLE, out_of_range_df, out_of_range_df)
