"""Shuffle volume tests for reconciling a small extract with a large warehouse."""

from tests.support import rows
from tillhouse.quality.reconciliation import reconcile


def test_facts_of_unstaged_orders_are_counted_without_being_shuffled(
    loaded, correction, root, measure
):
    report, shuffled_rows = measure(lambda: reconcile(loaded, correction, root))

    assert rows(report["verdicts"].drop("month")) == [
        ("different", 1, 2, 6),
        ("equal", 1, 2, 2),
        ("missing", 1, None, 5),
        ("unstaged", 50, 100, None),
        ("unstaged", 19_948, 39_896, None),
    ]
    assert shuffled_rows < 1_000
