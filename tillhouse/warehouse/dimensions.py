"""Load the five dimension tables into a draft. Each loader returns change counts by table name."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import day_of_week
from tillhouse.functions.rules import (
    CATEGORY_RULES,
    DEFAULT_CATEGORY,
    REGIONS,
    CategoryRules,
    categorize_product,
    default_region,
)
from tillhouse.operators.constraints import find_key_violations, require_no_violations
from tillhouse.operators.frames import literal_frame
from tillhouse.operators.merge import update_from, upsert_columns
from tillhouse.schemas import (
    DIM_CATEGORY,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_REGION,
    REGION_OVERRIDES,
    Table,
)
from tillhouse.sources.store import Draft, Release
from tillhouse.warehouse.changes import (
    ChangeCounts,
    insert_missing_members,
    upsert_changed,
)


class DimensionLookup:
    """In-memory mapping between the ids and names of a small dimension (region or category).

    Mapping with an expression instead of a join keeps Spark's size estimates for customers and
    products accurate, so it can broadcast them rather than shuffle the fact table.
    """

    def __init__(self, warehouse: Release, table: Table):
        self._id_column, self._name_column = table.columns
        members = [] if warehouse.is_empty(table) else warehouse.read(table).collect()
        self.ids = {name: member_id for member_id, name in members}

    def id_of(self, name_col: Column) -> Column:
        """Map a name column to the dimension id, or null if the name is unknown."""
        id_col = _map_value(name_col, list(self.ids), list(self.ids.values()))
        return id_col.cast("int").alias(self._id_column)

    def name(self) -> Column:
        """Map the dimension's id column to the member name, or null if the id is unknown."""
        name_col = _map_value(
            F.col(self._id_column), list(self.ids.values()), list(self.ids)
        )
        return name_col.cast("string").alias(self._name_column)


def join_calendar(df: DataFrame, warehouse: Release, on: str) -> DataFrame:
    """Left join dim_date, which is broadcast because it has at most one row per day."""
    return df.join(F.broadcast(warehouse.read(DIM_DATE)), on, "left")


def load_dates(draft: Draft, orders: DataFrame) -> dict[str, ChangeCounts]:
    """Insert order dates missing from dim_date. Dates without orders are not added."""
    order_dates_df = (
        orders.where("order_date IS NOT NULL").select("order_date").distinct()
    )
    calendar_df = order_dates_df.select(
        F.col("order_date").alias("full_date"),
        F.dayofmonth("order_date").alias("day"),
        F.month("order_date").alias("month"),
        F.year("order_date").alias("year"),
        day_of_week("order_date").alias("weekday"),
    )
    return {
        DIM_DATE.name: insert_missing_members(
            draft, DIM_DATE, calendar_df, order_by="full_date"
        )
    }


def load_customers(draft: Draft, customers: DataFrame) -> dict[str, ChangeCounts]:
    """Seed the region dimension, then upsert customer names and emails.

    Existing customers keep their region. New customers get the default region for their id.
    """
    region_changes, region_lookup = _seed_dimension(draft, DIM_REGION, REGIONS)
    default_region_id = region_lookup.id_of(default_region("customer_id"))

    def upsert_with_default_region(
        existing_df: DataFrame, changed_df: DataFrame, key: Sequence[str]
    ) -> DataFrame:
        merged_df = upsert_columns(existing_df, changed_df, key)
        return merged_df.withColumn(
            "region_id", F.coalesce("region_id", default_region_id)
        )

    incoming_df = customers.selectExpr("customer_id", "name AS customer_name", "email")
    write_fn = partial(draft.amend, DIM_CUSTOMER, combine=upsert_with_default_region)
    return {
        DIM_REGION.name: region_changes,
        DIM_CUSTOMER.name: upsert_changed(draft, DIM_CUSTOMER, incoming_df, write_fn),
    }


def override_regions(draft: Draft, overrides_df: DataFrame) -> None:
    """Apply manual region overrides to existing customers, ignoring unknown regions and customers."""

    def update_regions(
        existing_df: DataFrame, updates_df: DataFrame, key: Sequence[str]
    ) -> DataFrame:
        return update_from(
            existing_df, updates_df, key, where=F.isnotnull("new.region_id")
        )

    require_no_violations(find_key_violations(overrides_df, REGION_OVERRIDES))
    region_id = DimensionLookup(draft, DIM_REGION).id_of(F.col("region_name"))
    draft.merge(
        DIM_CUSTOMER, overrides_df.select("customer_id", region_id), update_regions
    )


def load_products(
    draft: Draft, products: DataFrame, rules: CategoryRules = CATEGORY_RULES
) -> dict[str, ChangeCounts]:
    """Seed the category dimension, then upsert products, categorized by their current name."""
    category_changes, category_lookup = _seed_dimension(
        draft, DIM_CATEGORY, [*rules, DEFAULT_CATEGORY]
    )
    incoming_df = products.select(
        "product_id",
        F.col("name").alias("product_name"),
        category_lookup.id_of(categorize_product("name", rules)),
        "price",
    )
    return {
        DIM_CATEGORY.name: category_changes,
        DIM_PRODUCT.name: upsert_changed(draft, DIM_PRODUCT, incoming_df),
    }


def _seed_dimension(
    draft: Draft, table: Table, names: Sequence[str]
) -> tuple[ChangeCounts, DimensionLookup]:
    lookup = DimensionLookup(draft, table)
    if lookup.ids.keys() >= set(names):
        return ChangeCounts(inserted=0, updated=0), lookup
    members_df = literal_frame(draft.spark, table.unique, [[name] for name in names])
    seed_order = F.array_position(F.lit(list(names)), F.col(table.unique[0]))
    return insert_missing_members(
        draft, table, members_df, order_by=seed_order
    ), DimensionLookup(draft, table)


def _map_value(key_col: Column, keys: list, values: list) -> Column:
    if not keys:
        return F.lit(None)
    return F.try_element_at(F.map_from_arrays(F.lit(keys), F.lit(values)), key_col)
