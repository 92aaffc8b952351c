"""Test audits and analytics on a small dataset with hand-computed expected results.

    order  customer  date        lines                        first extract     next extract
    10     1         2024-01-01  2 + 1 mice, 1 desk           30 + 100          3 mice at 12
    11     2         2024-01-04  1 mouse, 1 unknown product   10
    12     1         2024-02-01  2 desks, 1 mouse returned    200 - 10
    13     3         2024-01-02  1 desk, entered late         100
    14     9         no date     1 mouse

Customers 1 and 2 have the same name. The customers and their emails are synthetic test data.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta

import pytest

from tests import rough_shop
from tests.support import rows
from tillhouse.plans import analytics, available_plans, quality

JAN_1, JAN_2, JAN_3, JAN_4 = (date(2024, 1, day) for day in range(1, 5))
FEB_1 = date(2024, 2, 1)
NOON = datetime(2024, 3, 1, 12)

TABLES = {
    "src_customers": [
        (1, "Ada", "a@example.com"),
        (2, "Ada", "a@example.com"),
        (3, "Bo", None),
    ],
    "src_products": [(1, "Mouse", 10), (2, "Desk", 100), (3, "Lamp", 5)],
    "src_orders": [
        (10, 1, JAN_1),
        (11, 2, JAN_4),
        (12, 1, FEB_1),
        (13, 3, JAN_2),
        (14, 9, None),
    ],
    "src_order_items": [
        *[(10, 1, 2), (10, 1, 1), (10, 2, 1), (11, 1, 1), (11, 7, 1)],
        *[(12, 2, 2), (12, 1, -1), (13, 2, 1), (14, 1, 1)],
    ],
    "next_customers": [(1, "Ada", "a@example.com"), (3, "Bob", None), (4, "Cy", None)],
    "next_products": [(1, "Mouse", 12), (2, "Desk", 100), (3, "Lamp", 5)],
    "next_orders": [(10, 1, JAN_1)],
    "next_order_items": [(10, 1, 3)],
    "order_feed": [(1, NOON, 10, 1, JAN_1, 1, 3), (2, NOON, 20, 1, FEB_1, 1, 1)],
    "product_feed": [(1, NOON, 1, "Mouse", 12)],
}

# Maps each plan name to (columns to compare, all expected rows).
EXPECTED = {
    "check_primary_keys": (
        "order_id product_id row_count conflicting",
        [(10, 1, 2, True)],
    ),
    "check_unique_emails": ("customer_id holders", [(1, 2), (2, 2)]),
    "check_foreign_keys": ("missing_id child_rows", [(7, 1), (9, 1)]),
    "extract_changes": (
        "entity id change_type changed_columns",
        [
            ("customers", 2, "missing", None),
            ("customers", 3, "changed", "name"),
            ("customers", 4, "added", None),
            ("products", 1, "changed", "price"),
        ],
    ),
    "audit_load_totals": (
        "*",
        [(1, 6, 430, 440, -10, JAN_1, FEB_1), (2, 6, 436, 36, 400, JAN_1, FEB_1)],
    ),
    "audit_dropped_lines": (
        "order_id product_id reason amount",
        [(11, 7, "unknown_product", None), (14, 1, "undated_order", 10)],
    ),
    "audit_stale_facts": ("*", [(10, 2, "line_removed", JAN_1, 100, 1)]),
    "audit_revenue_restatement": (
        "*",
        [(JAN_1, 240, 0, 6, 0, 0, 246), (FEB_1, 190, 0, 0, 0, 0, 190)],
    ),
    "audit_date_gaps": ("gap_start missing_days", [(JAN_3, 1), (date(2024, 1, 5), 27)]),
    "audit_late_orders": ("*", [(13, JAN_2, FEB_1, 30)]),
    "audit_feed_against_extract": ("*", [(20, 1, "order_missing")]),
    "audit_merged_customer_names": ("*", [("Ada", 2, 330, 1, 320)]),
    "monthly_order_metrics": (
        "month orders buyers new_buyers revenue avg_order_value",
        [(JAN_1, 3, 3, 3, 240, 80), (FEB_1, 1, 1, 0, 190, 190)],
    ),
    "category_monthly_growth": (
        "category_name month revenue mom_pct",
        [
            ("Accessories", JAN_1, 40, None),
            ("Accessories", FEB_1, -10, -125),
            ("Furniture", JAN_1, 200, None),
            ("Furniture", FEB_1, 200, 0),
        ],
    ),
    "category_monthly_returns": (
        "category_name month units_sold units_returned refunded",
        [
            ("Accessories", JAN_1, 4, 0, 0),
            ("Accessories", FEB_1, 0, 1, 10),
            ("Furniture", JAN_1, 2, 0, 0),
            ("Furniture", FEB_1, 2, 0, 0),
        ],
    ),
    "weekday_sales_by_region": (
        "region_name weekday revenue",
        [("East", 4, 10), ("South", 1, 130), ("South", 4, 190), ("West", 2, 100)],
    ),
    "top_products_per_category_month": (
        "month product_id place revenue",
        [(JAN_1, 1, 1, 40), (JAN_1, 2, 1, 200), (FEB_1, 1, 1, -10), (FEB_1, 2, 1, 200)],
    ),
    "product_revenue_concentration": (
        "place product_id revenue cumulative_revenue",
        [(1, 2, 400, 400), (2, 1, 30, 430), (3, 3, 0, 430)],
    ),
    "product_features": (
        "product_id orders solo_orders buyers repeat_buyers revenue",
        [(1, 3, 1, 2, 1, 30), (2, 3, 1, 2, 1, 400), (3, 0, 0, 0, 0, 0)],
    ),
    "product_price_history": (
        "*",
        [
            (1, 10, None, NOON),
            (1, 12, NOON, None),
            (2, 100, None, None),
            (3, 5, None, None),
        ],
    ),
    "customer_spend_ranking": (
        "customer_id total_spent overall_rank region_rank",
        [(1, 320, 1, 1), (2, 10, 3, 1), (3, 100, 2, 1)],
    ),
    # Customer 1 has two facts in each category; ties are broken alphabetically.
    "customer_features": (
        "*",
        [
            (1, 2, 2, 320, 0, 31, "Accessories"),
            (2, 1, 1, 10, 28, 28, "Accessories"),
            (3, 1, 1, 100, 30, 30, "Furniture"),
        ],
    ),
    "customer_order_sequence": (
        "order_id order_no days_since_previous prior_spend",
        [(10, 1, None, 0), (11, 1, None, 0), (12, 2, 31, 130), (13, 1, None, 0)],
    ),
    "customer_cohort_retention": (
        "months_since cohort_size active_customers revenue",
        [(0, 3, 3, 240), (1, 3, 1, 190)],
    ),
    "basket_size_distribution": (
        "basket_size orders revenue",
        [(1, 2, 110), (2, 2, 320)],
    ),
    "category_pair_affinity": ("together lift", [(2, pytest.approx(2 * 4 / (3 * 3)))]),
    "rolling_daily_sales": (
        "revenue_ytd revenue_28d revenue_7d revenue",
        [
            (130, 130, 130, 130),
            (230, 230, 230, 0),
            (230, 230, 230, 100),
            *[(240, 10, 0, 0)] * 2,
            (240, 110, 0, 0),
            *[(240, 240, 0, 0)] * 18,
            *[(240, 240, 10, 0)] * 2,
            (240, 240, 110, 0),
            *[(240, 240, 240, 0)] * 3,
            (240, 240, 240, 10),
            (430, 190, 190, 190),
        ],
    ),
    # A price change with the same timestamp as an order applies to that order.
    "revenue_at_order_time_price": (
        "order_id ordered_at price_then amount_then amount_now",
        [(10, NOON, 12, 36, 36), (20, NOON, 12, 12, 12)],
    ),
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return rough_shop.write(tmp_path_factory.mktemp("shop"), TABLES)


@pytest.fixture(scope="module")
def results(spark, shop):
    plans = available_plans()

    def run_plan(name):
        return rows(plans[name](spark, shop), *EXPECTED[name][0].split())

    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(run_plan, name) for name in EXPECTED}


def test_cube_counts_distinct_orders_per_grouping_set(spark, shop):
    cube_df = analytics.dashboard_sales_cube(spark, shop)
    expected = [
        ("East", "Accessories", 1, 1, 10, 1),
        ("East", None, 1, 1, 10, 1),
        ("South", "Accessories", 2, 1, 20, 2),
        ("South", "Furniture", 2, 1, 300, 3),
        ("South", None, 2, 1, 320, 5),
        ("West", "Furniture", 1, 1, 100, 1),
        ("West", None, 1, 1, 100, 1),
        (None, "Accessories", 3, 2, 30, 3),
        (None, "Furniture", 3, 2, 400, 4),
        (None, None, 4, 3, 430, 7),
    ]
    assert rows(cube_df) == [(year, *row) for year in (2024, None) for row in expected]


def test_profile_reports_null_counts_and_value_or_length_ranges(spark, shop):
    profile_df = quality.profile_sources(spark, shop).where(
        "load_no = 1 AND column_name NOT LIKE '%id'"
    )
    assert rows(
        profile_df, "column_name", "row_count", "nulls", "lowest", "highest"
    ) == [
        ("email", 3, 1, "13", "13"),
        ("name", 3, 0, "2", "3"),
        ("name", 3, 0, "4", "5"),
        ("order_date", 5, 1, "2024-01-01", "2024-02-01"),
        ("price", 3, 0, "5.00", "100.00"),
        ("quantity", 9, 0, "-1", "2"),
    ]


def test_type_bounds_check_flags_only_values_beyond_limits(spark, tmp_path):
    max_int = 2**31 - 1
    tables = {
        "src_customers": [(1, "é" * 100, "e" * 150), (2, "n" * 101, "e" * 151)],
        "src_products": [(1, "p" * 200, 0), (2, "p" * 201, 100)],
        "src_order_items": [
            *[(10, 1, max_int), (11, 1, max_int), (11, 1, 1)],
            *[(12, 2, 99_999_999), (13, 2, -100_000_000)],
        ],
    }
    assert rows(
        quality.check_type_bounds(spark, rough_shop.write(tmp_path, tables))
    ) == [
        ("customer_email", 2, None, 151),
        ("customer_name", 2, None, 101),
        ("product_name", 2, None, 201),
        ("total_amount", 13, 2, -(10**10)),
        ("total_quantity", 11, 1, max_int + 1),
    ]


def test_daily_sales_are_anomalous_only_above_double_or_below_half_baseline(
    spark, tmp_path
):
    # The first day has too little history to evaluate, and a single outlier doesn't shift
    # its weekday's median.
    daily_units = [90, *[4] * 48, 8, 9, 2, 1, 0, 4]
    days = [JAN_1 + timedelta(offset) for offset in range(len(daily_units))]
    tables = TABLES | {
        "src_orders": [(order_id, 1, day) for order_id, day in enumerate(days)],
        "src_order_items": [
            (order_id, 1, units) for order_id, units in enumerate(daily_units) if units
        ],
    }
    assert rows(
        analytics.daily_sales_anomalies(spark, rough_shop.write(tmp_path, tables))
    ) == [
        (days[50], 90, 40, "spike"),
        (days[52], 10, 40, "drop"),
        (days[53], 0, 40, "drop"),
    ]
