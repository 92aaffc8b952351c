"""Test skew handling with a third of the rows on one key and broadcast joins disabled."""

import pytest

from tests.support import rows
from tillhouse.models.recommendations import recommend_products
from tillhouse.operators.constraints import with_duplicate_count
from tillhouse.plans import reports
from tillhouse.reports import trends
from tillhouse.sources.extract import Extract
from tillhouse.warehouse.mart import ExtractMart

LINES = 60_000

# The thresholds are scaled down to match the test data size.
SKEW_JOIN_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4KB",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4KB",
}


@pytest.fixture
def shop(spark):
    """Return a skewed extract.

    Product 0, order 0, customer 0 and one synthetic email each account for a third of a table's rows.
    """
    row_counts = {
        "customers": 30_000,
        "products": 500,
        "orders": LINES // 2,
        "order_items": LINES,
    }
    column_exprs = {
        "customers": [
            "id",
            "string(id)",
            "concat(if(id % 3 = 0, 0, id), '@example.com')",
        ],
        "products": ["id", "'Hub'", "CAST(id AS decimal(10,2))"],
        "orders": [
            "id",
            "if(id % 3 = 0, 0, id)",
            "DATE '2024-01-01' + pmod(hash(id), 300)",
        ],
        "order_items": [
            "if(id % 3 = 0, 0, id div 2)",
            "if(id % 3 = 1, 0, pmod(xxhash64(id), 500))",
            "pmod(hash(id), 1000)",
        ],
    }

    def build_table(table):
        ids_df = spark.range(row_counts[table.name], numPartitions=8)
        return ids_df.selectExpr(*column_exprs[table.name]).toDF(*table.columns)

    return Extract(build_table)


def run_and_count_skew_joins(df):
    result_rows = sorted(df.collect())
    final_plan = (
        df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    )
    return result_rows, final_plan.count("(skew=true)")


@pytest.mark.parametrize(
    ("report", "skewed_joins"),
    [
        (trends.weekday_sales_by_region, 2),
    ],
)
def test_joins_on_hot_keys_use_skew_optimization(shop, configure, report, skewed_joins):
    expected = rows(report(ExtractMart(shop)))
    configure(SKEW_JOIN_CONF)
    assert run_and_count_skew_joins(report(ExtractMart(shop))) == (
        expected,
        skewed_joins,
    )


def test_join_to_aggregate_uses_skew_optimization(shop, configure):
    configure(SKEW_JOIN_CONF)
    counts_df = with_duplicate_count(
        shop.customers, "email", "holders", among=shop.customers
    )
    result_rows, skew_join_count = run_and_count_skew_joins(counts_df)
    assert (len(result_rows), skew_join_count) == (30_000, 1)


def test_reports_use_column_pruning_and_predicate_pushdown(spark, sample_dir, capsys):
    reports.daily_sales(spark, sample_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<product_id:bigint,price:decimal(10,2)>" in plan
    assert "ReadSchema: struct<order_id:bigint,order_date:date>" in plan
    assert "PushedFilters: [IsNotNull(order_date)" in plan
