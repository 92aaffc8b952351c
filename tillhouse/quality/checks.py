"""Find source rows that violate a declared constraint. Checks return no rows for valid data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.ingest.staging import consolidate_order_lines
from tillhouse.operators import constraints
from tillhouse.operators.frames import union_all
from tillhouse.schemas import (
    CUSTOMERS,
    FACT_SALES,
    LINE_KEY,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    WIDE_MONEY,
)
from tillhouse.sources.extract import Extract

_FOREIGN_KEYS = {
    "orders_customer": (ORDERS, "customer_id"),
    "items_order": (ORDER_ITEMS, "order_id"),
    "items_product": (ORDER_ITEMS, "product_id"),
}
_LENGTH_LIMITED_COLUMNS = {
    "customer_name": (CUSTOMERS, "name"),
    "customer_email": (CUSTOMERS, "email"),
    "product_name": (PRODUCTS, "name"),
}


def find_duplicate_order_lines(order_items: DataFrame) -> DataFrame:
    """Return duplicate (order, product) keys and whether their quantities are `conflicting`."""
    conflicting = F.expr(
        "count(quantity) > 0 AND (count(quantity) < count(*) OR min(quantity) < max(quantity))"
    )
    return constraints.find_invalid_keys(
        order_items, LINE_KEY, conflicting.alias("conflicting")
    )


def find_duplicate_emails(customers: DataFrame) -> DataFrame:
    """Return customers that share an identical email, with the count per email in `holders`."""
    with_counts = constraints.with_duplicate_count(
        customers, "email", "holders", among=customers
    )
    return with_counts.where("holders IS NOT NULL").select(
        "customer_id", "email", "holders"
    )


def find_broken_references(extract: Extract) -> DataFrame:
    """Return foreign key violations in orders and lines, counting `child_rows` per `missing_id`."""
    return union_all(
        constraints.find_missing_references(
            extract.read(child), extract.read(child.references[column]), column
        ).selectExpr(
            f"'{name}' AS constraint_name",
            f"{column} AS missing_id",
            "row_count AS child_rows",
        )
        for name, (child, column) in _FOREIGN_KEYS.items()
    )


def find_out_of_bounds_values(extract: Extract) -> DataFrame:
    """Find strings over their length limit and line totals that would overflow the fact columns.

    `measured` is the length or the total. For an order line, `id` is the order ID.
    """
    length_violations = [
        extract.read(table)
        .where(constraints.exceeds_max_length({column: table.max_lengths[column]}))
        .selectExpr(
            f"'{rule}' AS rule",
            f"{table.key[0]} AS id",
            f"length({column}) AS measured",
        )
        for rule, (table, column) in _LENGTH_LIMITED_COLUMNS.items()
    ]
    return union_all(
        [*length_violations, _find_overflowing_totals(extract)]
    ).selectExpr(
        "rule", "id", "product_id", f"CAST(measured AS {WIDE_MONEY}) AS measured"
    )


def _find_overflowing_totals(extract: Extract) -> DataFrame:
    totals = (
        consolidate_order_lines(extract.order_items)
        .join(extract.prices, "product_id", "left")
        .selectExpr(
            *LINE_KEY, "quantity AS total_quantity", "quantity * price AS total_amount"
        )
    )
    overflow_columns = [
        F.when(
            constraints.overflows(totals, {name: FACT_SALES.types[name]}), F.col(name)
        )
        .cast(WIDE_MONEY)
        .alias(name)
        for name in ("total_quantity", "total_amount")
    ]
    id_columns = [F.col("order_id").alias("id"), "product_id"]
    return totals.unpivot(id_columns, overflow_columns, "rule", "measured").where(
        "measured IS NOT NULL"
    )
