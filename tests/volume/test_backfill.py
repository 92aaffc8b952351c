"""Test the shuffle volume of a single-year backfill."""

from tillhouse.schemas import FACT_SALES
from tillhouse.warehouse.backfill import backfill


def test_single_year_backfill_does_not_shuffle_lines_from_other_years(
    spark, history, root, measure
):
    warehouse, shuffled_rows = measure(
        lambda: backfill(spark, history, root, max_years=1)
    )

    assert warehouse.row_count(FACT_SALES) == 50
    assert shuffled_rows < 10_000
