"""Shuffle volume tests for withdrawing the facts of cancelled orders and removed lines."""

from tests.support import make_df, rows
from tillhouse.schemas import CANCELLED_ORDERS, FACT_SALES
from tillhouse.warehouse.load import WarehouseLoad
from tillhouse.warehouse.withdrawals import WITHDRAWN_FACTS, withdraw_facts


def test_the_facts_of_resent_orders_are_shuffled_once(spark, history, root, measure):
    WarehouseLoad(spark, history, root).run()
    remaining_lines = history.order_items.where(
        "order_id NOT IN (7, 8) OR product_id > 0"
    )
    cancellations = make_df(spark, CANCELLED_ORDERS.types, [(8, None)])

    after, shuffled_rows = measure(
        lambda: withdraw_facts(
            root, history.replacing(order_items=remaining_lines), cancellations
        )
    )

    archive = rows(after.read(WITHDRAWN_FACTS), "order_id", "status")
    assert archive == [(7, "line_removed"), *[(8, "cancelled")] * 5]
    assert after.row_count(FACT_SALES) == 19_994
    assert shuffled_rows < 46_000
