"""Shuffle volume tests for classifying a load's merge actions."""

from tests.support import rows
from tillhouse.plans.inputs import build_fact_warehouse
from tillhouse.warehouse.facts import classify_merge_actions


def test_only_the_facts_of_resent_orders_are_compared(history, correction, measure):
    before = build_fact_warehouse(history)
    actions = classify_merge_actions(
        before, build_fact_warehouse(correction, after=before), correction
    )

    counts, shuffled_rows = measure(lambda: rows(actions.groupBy("action").count()))

    assert counts == [
        ("inserted", 1),
        ("kept", 19_998),
        ("unchanged", 1),
        ("updated", 1),
    ]
    assert shuffled_rows < 1_000
