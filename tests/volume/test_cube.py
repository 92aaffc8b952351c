"""Test the shuffle volume of the sales cube."""

from tests.support import rows
from tillhouse.reports.trends import sales_cube
from tillhouse.warehouse.mart import ExtractMart


def test_cube_shuffles_order_lines_only_for_two_joins(history, measure):
    cube_rows, shuffled_rows = measure(lambda: rows(sales_cube(ExtractMart(history))))

    assert cube_rows[-1] == (None, None, None, 4_000, 8, 40_000, 20_000)
    assert shuffled_rows < 2.5 * 20_000
