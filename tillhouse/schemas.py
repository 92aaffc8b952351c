"""Schemas and constraints for the source, feed and warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import NamedTuple


class BlockPartitioning(NamedTuple):
    """Partitioning that assigns blocks of 2 ** `bits` consecutive IDs to partitions round-robin.

    This clusters new IDs in a few partitions and bounds the partition count for any set of IDs.
    """

    column: str
    bits: int


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, column types and constraints.

    `references` maps each foreign key column to a parent table with a key of the same name. `small`
    marks a table that does not grow with sales volume, such as a lookup table or date dimension.
    `blocks` partitions the table so that an upsert rewrites only the affected partitions. `summed`
    names a column whose total is recorded per partition at write time.
    """

    name: str
    types: Mapping[str, str]
    key: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    references: Mapping[str, Table] = field(default_factory=dict)
    small: bool = False
    blocks: BlockPartitioning | None = None
    summed: str | None = None

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.types.items()
        )

    def named(self, name: str) -> Table:
        """Return a copy of this table definition with a different name."""
        return replace(self, name=name)


PRICE = "decimal(10,2)"
MONEY = "decimal(22,2)"
WIDE_MONEY = "decimal(31,2)"
LINE_KEY = ("order_id", "product_id")
BY_ORDER = BlockPartitioning("order_id", 16)
BY_CUSTOMER = BlockPartitioning("customer_id", 16)
BY_PRODUCT = BlockPartitioning("product_id", 14)

CUSTOMERS = Table(
    "customers",
    {"customer_id": "bigint", "name": "string", "email": "string"},
    key=("customer_id",),
    unique=("email",),
    max_lengths={"name": 100, "email": 150},
)
PRODUCTS = Table(
    "products",
    {"product_id": "bigint", "name": "string", "price": PRICE},
    key=("product_id",),
    max_lengths={"name": 200},
)
ORDERS = Table(
    "orders",
    {"order_id": "bigint", "customer_id": "bigint", "order_date": "date"},
    key=("order_id",),
    references={"customer_id": CUSTOMERS},
)
ORDER_ITEMS = Table(
    "order_items",
    {"order_id": "bigint", "product_id": "bigint", "quantity": "int"},
    key=LINE_KEY,
    references={"order_id": ORDERS, "product_id": PRODUCTS},
)
# Dependency order: parent tables precede the tables that reference them.
SOURCE_TABLES = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)

REGION_OVERRIDES = Table(
    "region_overrides",
    {"customer_id": "bigint", "region_name": "string"},
    key=("customer_id",),
)
CANCELLED_ORDERS = Table(
    "cancelled_orders", {"order_id": "bigint", "cancelled_on": "date"}
)

# Sort key for events about the same entity; the highest value is the latest event.
EVENT_ORDER = ("event_time", "event_id")
EVENT_TYPES = {"event_id": "bigint", "event_time": "timestamp_ntz"}
ORDER_FEED = Table(
    "order_feed",
    {**EVENT_TYPES, **ORDERS.types, **ORDER_ITEMS.types},
    key=("event_id",),
)
PRODUCT_FEED = Table(
    "product_feed", {**EVENT_TYPES, **PRODUCTS.types}, key=("event_id",)
)

DIM_REGION = Table(
    "dim_region",
    {"region_id": "int", "region_name": "string"},
    key=("region_id",),
    unique=("region_name",),
    small=True,
)
DIM_CATEGORY = Table(
    "dim_category",
    {"category_id": "int", "category_name": "string"},
    key=("category_id",),
    unique=("category_name",),
    small=True,
)
DIM_DATE = Table(
    "dim_date",
    {
        "date_id": "int",
        "full_date": "date",
        "day": "int",
        "month": "int",
        "year": "int",
        "weekday": "int",
    },
    key=("date_id",),
    unique=("full_date",),
    small=True,
)
DIM_CUSTOMER = Table(
    "dim_customer",
    {
        "customer_id": "bigint",
        "customer_name": "string",
        "email": "string",
        "region_id": "int",
    },
    key=("customer_id",),
    references={"region_id": DIM_REGION},
    blocks=BY_CUSTOMER,
)
DIM_PRODUCT = Table(
    "dim_product",
    {
        "product_id": "bigint",
        "product_name": "string",
        "category_id": "int",
        "price": PRICE,
    },
    key=("product_id",),
    references={"category_id": DIM_CATEGORY},
    blocks=BY_PRODUCT,
)
FACT_SALES = Table(
    "fact_sales",
    {
        "order_id": "bigint",
        "product_id": "bigint",
        "customer_id": "bigint",
        "date_id": "int",
        "total_amount": "decimal(12,2)",
        "total_quantity": "int",
    },
    key=LINE_KEY,
    references={"date_id": DIM_DATE},
    blocks=BY_ORDER,
    summed="total_amount",
)
DIMENSIONS = (DIM_REGION, DIM_CATEGORY, DIM_DATE, DIM_CUSTOMER, DIM_PRODUCT)
WAREHOUSE_TABLES = (*DIMENSIONS, FACT_SALES)
