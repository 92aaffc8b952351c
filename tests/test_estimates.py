"""Tests that approximate aggregates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from datetime import date
from decimal import Decimal

import pytest

from tests.support import query_rows, make_extract, sort_rows, rows
from tillhouse.plans import analytics, baskets
from tillhouse.reports.estimates import order_value_quantiles
from tillhouse.warehouse.mart import ExtractMart


@pytest.fixture(params=["rough_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_estimates_within_tolerance(approx_rows, exact_rows, num_exact_columns):
    """Assert that the leading columns match exactly and the rest are within tolerance.

    The tolerance is 5% of the exact count or 2, whichever is larger.
    """
    assert len(approx_rows) == len(exact_rows) > 0
    for actual, expected in zip(approx_rows, sort_rows(exact_rows)):
        assert actual[:num_exact_columns] == expected[:num_exact_columns]
        for estimate, count in zip(
            actual[num_exact_columns:], expected[num_exact_columns:], strict=True
        ):
            assert abs(estimate - count) <= max(2, 0.05 * count)


def test_buyers_per_category_and_month(spark, data_dir):
    exact_rows = query_rows(
        data_dir,
        """SELECT category_name, month, count(*), count(DISTINCT customer_id)
           FROM sales JOIN first_products USING (product_id)
           WHERE customer_id IS NOT NULL GROUP BY ROLLUP (category_name, month)""",
    )
    assert_estimates_within_tolerance(
        rows(analytics.approx_buyers_rollup(spark, data_dir)), exact_rows, 3
    )


def test_rolling_active_customers(spark, data_dir):
    exact_rows = query_rows(
        data_dir,
        """WITH known AS (FROM src_orders WHERE customer_id IS NOT NULL)
           SELECT today, count(*) FILTER (order_date = today),
               count(DISTINCT customer_id) FILTER (order_date > today - 30),
               count(DISTINCT customer_id)
           FROM (SELECT DISTINCT order_date AS today FROM known)
           JOIN known ON order_date BETWEEN today - 364 AND today GROUP BY today""",
    )
    assert_estimates_within_tolerance(
        rows(analytics.approx_rolling_active_customers(spark, data_dir)), exact_rows, 2
    )


def test_quantiles_are_observed_order_values_within_rank_tolerance(spark, data_dir):
    values_by_month = dict(
        query_rows(
            data_dir,
            """SELECT month, list(amount ORDER BY amount)
               FROM (SELECT month, order_id, sum(amount) AS amount FROM sales GROUP BY ALL)
               GROUP BY month""",
        )
    )
    approx_rows = rows(analytics.approx_order_value_quantiles(spark, data_dir))

    assert len(approx_rows) == len(values_by_month)
    for month, order_count, *quantiles in approx_rows:
        values = values_by_month[month]
        assert order_count == len(values)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in values
            assert bisect_left(values, value) / order_count <= probability + 0.005
            assert bisect_right(values, value) / order_count >= probability - 0.005


def test_quantiles_preserve_decimal_precision_for_large_orders(spark):
    extract = make_extract(
        spark,
        products=[(1, None, Decimal("99999999.99"))],
        orders=[(1, None, date(2024, 1, 1))],
        order_items=[(1, 1, 123456789)],
    )
    quantiles = rows(order_value_quantiles(ExtractMart(extract)), "p50", "p90", "p99")
    assert quantiles == [(Decimal("12345678898765432.11"),) * 3]


def test_copurchase_partner_counts_are_exact(spark, rough_dir):
    exact_rows = query_rows(
        rough_dir, "SELECT product_id, count(*) FROM partners GROUP BY ALL ORDER BY ALL"
    )
    assert (
        rows(baskets.copurchase_rank(spark, rough_dir), "product_id", "partners")
        == exact_rows
    )
