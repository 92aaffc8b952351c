"""Shuffle volume and skew tests for the initial fact load."""

from datetime import date

from tests.support import make_extract, rows
from tillhouse.operators import lanes
from tillhouse.plans.inputs import build_fact_warehouse
from tillhouse.schemas import FACT_SALES
from tillhouse.sources.store import open_draft
from tillhouse.warehouse.facts import transformed_sales


def test_facts_are_not_reshuffled_between_aggregation_and_write(history, measure):
    warehouse, shuffled_rows = measure(lambda: build_fact_warehouse(history))

    assert (warehouse.row_count(FACT_SALES), warehouse.total(FACT_SALES)) == (
        20_000,
        40_000,
    )
    assert shuffled_rows < 45_000


def test_lane_partitioning_splits_skewed_order_and_matches_plain_join(
    spark, root, monkeypatch
):
    monkeypatch.setattr(lanes, "ROWS_PER_LANE", 500)
    order_date = date(2024, 5, 1)
    order_ids = [*range(1_000), -1, 2**40, None]
    extract = make_extract(
        spark,
        products=[(n, None, 2) for n in range(2_000)],
        orders=[
            *((n, 1, order_date) for n in order_ids),
            (3, 1, order_date),
            (4, None, None),
            (2**20, 1, order_date),
        ],
        order_items=[
            *((n, 1, 1) for n in [*order_ids, 5_000]),
            *((7, n, None) for n in range(2_001)),
            *[(7, 7, 1)] * 2_000,
        ],
    )
    partitioner = open_draft(spark, root).lanes(FACT_SALES, extract.order_items)

    assert rows(transformed_sales(extract, partitioner)) == rows(
        transformed_sales(extract)
    )
    lane_sizes = (
        partitioner.deal(partitioner.thinned(extract.order_items))
        .groupBy("lane")
        .count()
    )
    assert max(rows(lane_sizes, "count")) < (500,)
