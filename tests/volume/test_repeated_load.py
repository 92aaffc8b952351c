"""Shuffle volume tests for reloading unchanged facts."""

from tillhouse.plans.inputs import build_fact_warehouse
from tillhouse.sources.store import open_draft
from tillhouse.warehouse.facts import load_facts


def test_stored_facts_are_shuffled_once_for_comparison(spark, history, measure):
    before = build_fact_warehouse(history)
    draft = open_draft(spark, before.root)

    changes, shuffled_rows = measure(lambda: load_facts(draft, history))

    assert changes == {"fact_sales": (0, 0)}
    assert draft.paths("fact_sales") == before.paths("fact_sales")
    assert shuffled_rows < 86_000
