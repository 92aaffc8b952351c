"""Load audits covering dropped rows, stale facts and revenue restatements.

They operate on extracts, so they can run before the load itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import money_or_zero, money_sum
from tillhouse.ingest.staging import consolidate_order_lines
from tillhouse.operators.frames import union_all
from tillhouse.operators.merge import latest_per_key, join_old_and_new
from tillhouse.operators.running import max_over_preceding
from tillhouse.schemas import CUSTOMERS, EVENT_ORDER, LINE_KEY, ORDERS, PRODUCTS, Table
from tillhouse.sources.extract import Extract
from tillhouse.warehouse.mart import ExtractMart, Mart


def with_drop_reason(
    lines: DataFrame, products: DataFrame, orders: DataFrame
) -> DataFrame:
    """Add each line's price, customer_id, order_date and drop `reason` (null if not dropped)."""
    reason = F.expr("""CASE WHEN product_known IS NULL THEN 'unknown_product'
                WHEN order_known IS NULL THEN 'unknown_order'
                WHEN order_date IS NULL THEN 'undated_order' END""")
    prices = products.selectExpr("product_id", "price", "true AS product_known")
    return (
        lines.join(prices, "product_id", "left")
        .join(orders.selectExpr("*", "true AS order_known"), "order_id", "left")
        .withColumn("reason", reason)
    )


def find_dropped_lines(extract: Extract) -> DataFrame:
    """Return dropped order lines with reasons. Their amounts explain the gap in the load totals."""
    return (
        with_drop_reason(extract.order_items, extract.products, extract.orders)
        .where("reason IS NOT NULL")
        .groupBy(*LINE_KEY, "reason")
        .agg(
            F.count("*").alias("source_rows"),
            F.sum("quantity").alias("units"),
            money_sum(F.expr("quantity * price")).alias("amount"),
        )
    )


def find_stale_facts(previous: Extract, incoming: Extract) -> DataFrame:
    """Return facts of resent orders that the incoming extract does not refresh, with reasons.

    A load never deletes, so these remain in the warehouse with their old values.
    """
    resent_orders = incoming.orders.selectExpr("order_id", "order_date AS later_date")
    lines = incoming.order_items.selectExpr(*LINE_KEY, "true AS line_stays").distinct()
    products = incoming.products.selectExpr("product_id", "true AS product_stays")
    return (
        _facts_of_resent_orders(previous, incoming)
        .join(resent_orders, "order_id")
        .join(lines, list(LINE_KEY), "left")
        .join(products, "product_id", "left")
        .selectExpr(
            *LINE_KEY,
            """CASE WHEN line_stays IS NULL THEN 'line_removed'
                    WHEN product_stays IS NULL THEN 'product_removed'
                    WHEN later_date IS NULL THEN 'order_undated' END AS reason""",
            "order_date AS full_date",
            "amount",
            "units",
        )
        .where("reason IS NOT NULL")
    )


def revenue_restatement(previous: Extract, incoming: Extract) -> DataFrame:
    """Build a monthly revenue bridge between the totals before and after a reload.

    revenue_before + added + price_effect + quantity_effect + date_effect = revenue_after.
    When a fact changes month, its old amount moves to the new month, where the price and quantity
    effects are also recorded.
    """

    def price_facts(facts: DataFrame, extract: Extract) -> DataFrame:
        return facts.join(extract.prices, "product_id").selectExpr(
            *LINE_KEY,
            "trunc(order_date, 'month') AS month",
            *(
                f"coalesce({name}, 0) AS {name}"
                for name in ("units", "price", "amount")
            ),
        )

    fact_versions = join_old_and_new(
        price_facts(_facts_of_resent_orders(previous, incoming), previous),
        price_facts(ExtractMart(incoming).facts(), incoming),
        LINE_KEY,
        "right",
    )
    # Add each incoming fact to its new month, and reverse any fact it replaces in the old month.
    adjustments = fact_versions.selectExpr(
        "old", "new", "stack(2, true, new.month, false, old.month) AS (arrives, month)"
    ).selectExpr(
        "month",
        "if(arrives AND old IS NULL, new.amount, 0) AS added",
        "if(arrives, new.units * (new.price - old.price), 0) AS price_effect",
        "if(arrives, (new.units - old.units) * old.price, 0) AS quantity_effect",
        "if(arrives, old.amount, -old.amount) AS date_effect",
        "if(arrives, new.amount, -old.amount) AS revenue_after",
    )
    baseline = ExtractMart(previous).day_totals()
    baseline = baseline.selectExpr(
        "trunc(order_date, 'month') AS month",
        "amount AS revenue_before",
        "amount AS revenue_after",
    )
    metric_columns = ["revenue_before", *adjustments.columns[1:]]
    return (
        union_all([baseline, adjustments.where("month IS NOT NULL")])
        .groupBy("month")
        .agg(*(money_or_zero(F.sum(name)).alias(name) for name in metric_columns))
    )


def extract_changes(previous: Extract, incoming: Extract) -> DataFrame:
    """Return the customers, products and orders 'added', 'changed' or 'missing' in `incoming`.

    Orders are never reported as missing, because an extract resends only a subset of them.
    """

    def diff_table(table: Table, how: str) -> DataFrame:
        value_columns = [name for name in table.columns if name not in table.key]
        joined = join_old_and_new(
            previous.read(table), incoming.read(table), table.key, how
        )
        return joined.where("NOT old <=> new").selectExpr(
            f"'{table.name}' AS entity",
            f"{table.key[0]} AS id",
            "if(old IS NULL, 'added', if(new IS NULL, 'missing', 'changed')) AS change_type",
            f"if(old IS NULL OR new IS NULL, NULL, {_changed_columns_sql(value_columns)}) AS changed_columns",
        )

    join_types = {CUSTOMERS: "full", PRODUCTS: "full", ORDERS: "right"}
    return union_all(diff_table(table, how) for table, how in join_types.items())


def find_feed_mismatches(order_feed: DataFrame, extract: Extract) -> DataFrame:
    """Return the feed's order lines whose latest state does not match the extract.

    These are the facts on which the streaming and batch loads would differ. `finding` is
    'order_missing', 'line_missing', or the names of the columns that differ.
    """
    value_columns = ["customer_id", "order_date", "quantity"]
    latest_events = latest_per_key(order_feed, LINE_KEY, EVENT_ORDER)
    orders = extract.orders.selectExpr("*", "true AS order_known")
    return (
        latest_events.select(*LINE_KEY, F.struct(*value_columns).alias("old"))
        .join(consolidate_order_lines(extract.order_items), list(LINE_KEY), "left")
        .join(orders, "order_id", "left")
        .withColumn("new", F.struct(*value_columns))
        .selectExpr(
            *LINE_KEY,
            f"""CASE WHEN order_known IS NULL THEN 'order_missing'
                     WHEN source_rows IS NULL THEN 'line_missing'
                     ELSE {_changed_columns_sql(value_columns)} END AS finding""",
        )
        .where("finding != ''")
    )


def find_late_orders(orders: DataFrame, min_days: int = 7) -> DataFrame:
    """Return late-arriving orders, dated at least `min_days` before an order with a lower ID.

    They affect days that have already been reported. IDs are assumed to reflect entry order, and
    `entered_after` is the latest date among the preceding orders.
    """
    dated_orders = orders.where("order_date IS NOT NULL").select(
        "order_id", "order_date"
    )
    with_max_date = max_over_preceding(
        dated_orders, [], ["order_id"], entered_after=F.col("order_date")
    )
    delays = with_max_date.withColumn(
        "days_late", F.datediff("entered_after", "order_date")
    )
    return delays.where(F.col("days_late") >= min_days)


def find_date_gaps(orders: DataFrame) -> DataFrame:
    """Return the date ranges with no orders between the first and last order dates."""
    dates = orders.where("order_date IS NOT NULL").select("order_date").distinct()
    with_next_date = dates.withColumn(
        "next_date", F.lead("order_date").over(Window.orderBy("order_date"))
    )
    return with_next_date.selectExpr(
        "order_date + 1 AS gap_start",
        "next_date - 1 AS gap_end",
        "datediff(next_date, order_date) - 1 AS missing_days",
    ).where("missing_days > 0")


def find_customer_name_collisions(mart: Mart) -> DataFrame:
    """Return shared names that the top-customers report merges, with the top spender for each."""
    customer_spend = mart.customer_totals().withColumn("spend", money_or_zero("amount"))
    totals_by_name = customer_spend.groupBy("customer_name").agg(
        F.count("*").alias("customers"),
        money_sum("spend").alias("combined_spend"),
        F.expr("min_by(customer_id, struct(-spend, customer_id)) AS top_customer_id"),
        F.max("spend").alias("top_spend"),
    )
    return totals_by_name.where("customers > 1")


def _changed_columns_sql(columns: Sequence[str]) -> str:
    """Build SQL for a comma-separated list of columns that differ in structs `old` and `new`."""
    name_exprs = ", ".join(
        f"if(old.{name} <=> new.{name}, NULL, '{name}')" for name in columns
    )
    return f"concat_ws(',', {name_exprs})"


def _facts_of_resent_orders(previous: Extract, incoming: Extract) -> DataFrame:
    lines = previous.order_items.join(incoming.orders, "order_id", "left_semi")
    return ExtractMart(previous.replacing(order_items=lines)).facts()
