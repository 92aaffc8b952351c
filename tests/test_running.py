"""Test running totals, ranks, as-of joins and rolling distinct counts against plain Python."""

import random
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import make_df, rows
from tillhouse.operators.running import as_of_join, descending_ranks, running_sums
from tillhouse.operators.sketches import (
    distinct_count_sketch,
    estimate_rolling_distinct,
)

pytestmark = pytest.mark.usefixtures("many_tasks")

# Group 1 holds half of the rows, so it spans several range partitions.
GROUPS = [None, None, 1, 1, 1, 1, 2, 3]


@pytest.mark.parametrize("partition_by", [[], ["team"]])
def test_running_sums_accumulate_across_range_partitions(spark, partition_by):
    rng = random.Random(2)
    records = [(n, rng.choice(GROUPS), rng.randint(-5, 9)) for n in range(400)]
    totals, expected = Counter(), []
    for n, team, value in reversed(records):
        group = team if partition_by else "all"
        totals[group] += value
        expected.append((n, totals[group]))

    source_df = make_df(spark, "n team value", records)
    result_df = running_sums(
        source_df, partition_by, [F.desc("n")], total=F.col("value")
    )

    assert rows(result_df, "n", "total") == sorted(expected)


def test_ties_share_a_rank_and_leave_a_gap(spark):
    counts_df = make_df(spark, "score count", [(9, 2), (5, 3), (-1, 1)])
    assert rows(descending_ranks(counts_df, [], "score")) == [(-1, 6), (5, 3), (9, 1)]


def test_as_of_join_matches_latest_version_at_or_before_each_row(spark):
    rng = random.Random(3)
    sales = [(n, rng.choice([1, 1, 1, 2, 3]), rng.randrange(30)) for n in range(300)]
    prices = [
        (n, rng.choice([1, 2]), rng.randrange(5, 25), n % 4 or None) for n in range(30)
    ]

    joined_df = as_of_join(
        make_df(spark, "sale item sold", sales),
        make_df(spark, "change item changed price", prices * 2),
        "item",
        row_order=["sold", "sale"],
        version_order=["changed", "change"],
    )

    def get_version_as_of(item, sold_at):
        candidates = [
            (t, n, price) for n, key, t, price in prices if key == item and t <= sold_at
        ]
        return max(candidates, default=None)

    assert rows(joined_df, "sale", "version") == [
        (n, get_version_as_of(item, t)) for n, item, t in sales
    ]


@pytest.mark.parametrize("days", [1, 7, 30])
def test_rolling_distinct_respects_window_bounds(spark, days):
    # Sketches are exact at this low cardinality. The dates span the epoch and include gaps.
    rng = random.Random(4)
    offsets = [*range(-40, 25), *range(100, 200, 9)]
    visits = [
        (date(1970, 1, 1) + timedelta(rng.choice(offsets)), n % 60) for n in range(150)
    ]
    visits_by_day = make_df(spark, {"day": "date", "who": "bigint"}, visits).groupBy(
        "day"
    )

    counts_df = estimate_rolling_distinct(
        visits_by_day.agg(distinct_count_sketch("who").alias("seen")),
        "day",
        "seen",
        days,
        "n",
    )

    assert rows(counts_df) == [
        (
            end_date,
            len(
                {
                    visitor
                    for day, visitor in visits
                    if 0 <= (end_date - day).days < days
                }
            ),
        )
        for end_date in sorted({day for day, _ in visits})
    ]
