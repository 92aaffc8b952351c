"""Shuffle volume tests for holding unloadable order lines for retry."""

from tests.support import make_df, rows
from tillhouse.schemas import ORDER_ITEMS
from tillhouse.sources.store import open_draft
from tillhouse.warehouse.held_lines import HELD_LINES, hold_lines


def test_only_held_lines_and_resent_orders_are_shuffled(
    spark, history, correction, root, measure
):
    orphan_lines = make_df(
        spark, ORDER_ITEMS.types, [(7, 77, 1), (8, 77, 2), (8, 77, 3), (9_000, 1, 4)]
    )
    initial_extract = history.replacing(
        order_items=history.order_items.union(orphan_lines)
    )
    draft = open_draft(spark, root)

    _, shuffled_rows = measure(
        lambda: (
            hold_lines(draft, initial_extract, 1),
            hold_lines(draft, correction, 2),
        )
    )

    assert rows(draft.read(HELD_LINES)) == [(8, 77, 1, 5), (9_000, 1, 1, 4)]
    assert draft.row_counts["known_orders"] == 4_000
    assert shuffled_rows < 10_000
