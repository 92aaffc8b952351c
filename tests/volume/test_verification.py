"""Shuffle volume tests for verifying stored facts."""

import pytest

from tests.support import rows
from tillhouse.operators import constraints
from tillhouse.schemas import FACT_SALES
from tillhouse.warehouse import facts
from tillhouse.warehouse.changes import ChangeCounts
from tillhouse.warehouse.load import WarehouseLoad


def test_duplicate_fact_is_detected_without_shuffling_all_keys(
    spark, history, loaded, root, measure, monkeypatch
):
    def load_facts_with_duplicate(draft, _):
        valid_facts = loaded.read(FACT_SALES)
        draft.replace(
            FACT_SALES,
            valid_facts.union(valid_facts.where("order_id = 7 AND product_id = 1")),
        )
        return {FACT_SALES.name: ChangeCounts(inserted=20_001, updated=0)}

    def restart_load():
        with pytest.raises(constraints.ConstraintViolation) as exc_info:
            WarehouseLoad(spark, history, root, extract_id="history").run()
        return exc_info.value.violations

    monkeypatch.setattr(constraints, "LEAST_ROWS_TO_SCREEN", 1_000, raising=False)
    monkeypatch.setattr(facts, "load_facts", load_facts_with_duplicate)
    WarehouseLoad(spark, history, root, extract_id="history").write_dimensions()

    violations, shuffled_rows = measure(restart_load)

    assert rows(violations) == [
        ("fact_sales", "primary_key", '{"order_id":7,"product_id":1}', 2)
    ]
    fact_count, source_key_count = 20_001, 4_013
    assert shuffled_rows - fact_count - source_key_count < fact_count / 10
