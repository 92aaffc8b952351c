"""Reconcile published facts against staged and rejected rows without modifying the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import truncate_to_month
from tillhouse.functions.money import money_sum
from tillhouse.ingest.enforcement import rejects_of
from tillhouse.operators.frames import union_all
from tillhouse.operators.merge import join_old_and_new
from tillhouse.operators.sieve import BitmapFilter
from tillhouse.schemas import LINE_KEY, ORDER_ITEMS, WIDE_MONEY
from tillhouse.scratch import materialize
from tillhouse.sources.extract import Extract
from tillhouse.sources.store import Release, publish_tables
from tillhouse.warehouse.facts import compute_audit_totals
from tillhouse.warehouse.mart import ExtractMart, WarehouseMart


def reconcile(
    warehouse: Release, staged: Extract, report_root: str
) -> dict[str, DataFrame]:
    """Compare stored and staged facts row by row, and publish three tables under `report_root`.

    A fact is 'missing' (staged only), 'unstaged' (stored only, expected after any later extract),
    'different' or 'equal'. `verdicts` counts and totals these by month, `mismatches` lists the
    missing and different facts, and `totals` contains the audit totals that a load records.
    """
    stored_facts = WarehouseMart(warehouse).facts()
    order_filter = BitmapFilter(staged.orders, "order_id")
    unstaged_order_facts = order_filter.stopped(stored_facts).selectExpr(
        "order_date AS full_date", "'unstaged' AS verdict", "amount AS stored_amount"
    )
    joined = join_old_and_new(
        order_filter.passed(stored_facts), ExtractMart(staged).facts(), LINE_KEY
    )
    compared_facts = materialize(
        joined.selectExpr(
            *LINE_KEY,
            "nvl(old.order_date, new.order_date) AS full_date",
            """CASE WHEN old IS NULL THEN 'missing' WHEN new IS NULL THEN 'unstaged'
                    WHEN old <=> new THEN 'equal' ELSE 'different' END AS verdict""",
            "old.amount AS stored_amount",
            "new.amount AS staged_amount",
        )
    )
    all_facts = union_all([compared_facts, unstaged_order_facts])
    return publish_tables(
        report_root,
        verdicts=all_facts.groupBy(
            truncate_to_month("full_date").alias("month"), "verdict"
        ).agg(
            F.count("*").alias("facts"),
            money_sum("stored_amount").alias("stored_total"),
            money_sum("staged_amount").alias("staged_total"),
        ),
        mismatches=compared_facts.where("verdict IN ('missing', 'different')"),
        totals=compute_audit_totals(warehouse, staged),
    )


def count_line_outcomes(
    sources: Extract, validated: Release, staged: Extract, warehouse: Release
) -> DataFrame:
    """Summarize an initial load's 'rejected', 'undated' and 'loaded' order lines by month."""
    rejects = validated.read(rejects_of(ORDER_ITEMS))
    rejected_lines = rejects.join(
        BitmapFilter(rejects, "order_id").passed(sources.orders), "order_id", "left"
    )
    undated_orders = staged.orders.where("order_date IS NULL")
    undated_lines = (
        BitmapFilter(undated_orders, "order_id")
        .passed(staged.order_items)
        .join(undated_orders, "order_id")
    )
    excluded_dfs = [
        lines.join(sources.prices, "product_id", "left").selectExpr(
            "order_id",
            "order_date",
            "quantity AS units",
            "quantity * price AS amount",
            outcome,
        )
        for lines, outcome in (
            (rejected_lines, "'rejected' AS outcome"),
            (undated_lines, "'undated' AS outcome"),
        )
    ]
    loaded_lines = (
        WarehouseMart(warehouse).facts().withColumn("outcome", F.lit("loaded"))
    )
    return (
        union_all([*excluded_dfs, loaded_lines])
        .groupBy(truncate_to_month("order_date").alias("month"), "outcome")
        .agg(
            F.count("*").alias("lines"),
            F.count_distinct("order_id").alias("orders"),
            F.sum("units").alias("units"),
            F.sum("amount").cast(WIDE_MONEY).alias("revenue"),
        )
    )
