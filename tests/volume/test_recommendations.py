"""Tests for how recommendation scoring is distributed across tasks."""

from datetime import date

from tests.support import make_extract, rows
from tillhouse.models.recommendations import recommend_products
from tillhouse.operators import frames
from tillhouse.warehouse.mart import ExtractMart


def test_scoring_parallelism_scales_with_candidate_count(spark, event_log, monkeypatch):
    monkeypatch.setattr(frames, "GROUPS_PER_TASK", 200)
    extract = make_extract(
        spark,
        products=[(n, "Hub", 1) for n in range(20)],
        orders=[(n, n, date(2023 + (n == 400), 1, 1)) for n in range(401)],
        order_items=[(n, n % 20, 1) for n in range(401)],
    )
    with event_log.recording():
        recommendations = recommend_products(ExtractMart(extract)).rows

    assert rows(recommendations.where("customer_id = 0"), "product_id") == [
        (n,) for n in range(1, 11)
    ]
    # Each of the 400 customers has one purchased product and 11 candidates.
    scoring_stages = [
        task_rows
        for task_rows in event_log.shuffled_rows_by_stage()
        if sum(task_rows) == 400 * 12
    ]
    assert scoring_stages and max(map(max, scoring_stages)) < 400
