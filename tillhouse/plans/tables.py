"""Plans that build one warehouse table at a time, from the first extract and then the next."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.rules import categorize_product, rules_matched
from tillhouse.operators.frames import union_all
from tillhouse.plans.inputs import (
    read_both_extracts,
    read_first_extract,
    read_input_table,
    read_next_extract,
    build_fact_warehouse,
)
from tillhouse.schemas import (
    DIM_CATEGORY,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_REGION,
    LINE_KEY,
    REGION_OVERRIDES,
    Table,
)
from tillhouse.scratch import scratch_folder
from tillhouse.session import run_in_parallel
from tillhouse.sources.extract import Extract
from tillhouse.sources.store import Draft, Release, open_draft
from tillhouse.warehouse import dimensions, facts, lookups, summaries
from tillhouse.warehouse.load import WarehouseLoad
from tillhouse.warehouse.mart import ExtractMart, WarehouseMart, assign_regions

_MART_NAMES = {"total_amount": "amount", "total_quantity": "units"}


def classify_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's keyword-based category and the number of rules its name matches."""
    return read_first_extract(spark, data_dir).products.select(
        "product_id",
        categorize_product("name").alias("category_name"),
        rules_matched("name").alias("rules_matched"),
    )


def assign_customer_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer a region by manual override, falling back to the ID-based rule."""
    overrides = read_input_table(spark, data_dir, REGION_OVERRIDES)
    customer_regions = assign_regions(
        read_first_extract(spark, data_dir).customers, overrides
    )
    return customer_regions.select("customer_id", "region_name", "assigned_by")


def load_lookup_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current IDs, previous IDs and usage counts of regions and categories after two loads."""

    def load(draft: Draft, extract: Extract) -> None:
        run_in_parallel(
            spark,
            lambda: dimensions.load_customers(draft, extract.customers),
            lambda: dimensions.load_products(draft, extract.products),
        )

    def summarize_members(
        dimension: str, lookup: Table, child_table: Table
    ) -> DataFrame:
        id_column, name_column = lookup.columns
        usage_counts = after.read(child_table).groupBy(id_column).count()
        return (
            _with_previous_ids(before, after, lookup)
            .join(usage_counts, id_column, "left")
            .selectExpr(
                f"'{dimension}' AS dimension",
                f"{name_column} AS member_name",
                f"{id_column} AS member_id",
                "previous_id AS previous_member_id",
                "coalesce(count, 0) AS used_by",
            )
        )

    before, after = _load_extracts_sequentially(spark, data_dir, load)
    regions = summarize_members("region", DIM_REGION, DIM_CUSTOMER)
    return regions.unionByName(summarize_members("category", DIM_CATEGORY, DIM_PRODUCT))


def load_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers after an initial load, manual region overrides and a second load."""
    first_extract, next_extract = read_both_extracts(spark, data_dir)
    draft = open_draft(spark, scratch_folder(spark, "warehouse"))
    dimensions.load_customers(draft, first_extract.customers)
    dimensions.override_regions(
        draft, read_input_table(spark, data_dir, REGION_OVERRIDES)
    )
    draft = open_draft(spark, draft.publish().root)
    dimensions.load_customers(draft, next_extract.customers)
    release = draft.publish()
    region_name = dimensions.DimensionLookup(release, DIM_REGION).name()
    return release.read(DIM_CUSTOMER).select(
        "customer_id", "customer_name", "email", region_name
    )


def load_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products after two loads, with their current name, price and category."""
    _, after = _load_extracts_sequentially(
        spark,
        data_dir,
        lambda draft, extract: dimensions.load_products(draft, extract.products),
    )
    return WarehouseMart(after).products()


def load_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension after two loads, including each date's ID from the first load."""
    before, after = _load_extracts_sequentially(
        spark,
        data_dir,
        lambda draft, extract: dimensions.load_dates(draft, extract.orders),
    )
    return _with_previous_ids(before, after, DIM_DATE).selectExpr(
        "full_date",
        "date_id",
        "previous_id AS previous_date_id",
        "day",
        "month",
        "year",
        "weekday",
        "if(previous_id IS NULL, 2, 1) AS first_load",
    )


def transformed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first extract's priced order lines via the `transformed_sales` view."""
    return facts.register_sales_view(read_first_extract(spark, data_dir))


def load_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts after two loads, with the second load's merge action for each row."""

    def load(draft: Draft, extract: Extract) -> None:
        dimensions.load_dates(draft, extract.orders)
        facts.load_facts(draft, extract)

    before, after = _load_extracts_sequentially(spark, data_dir, load)
    merged = facts.classify_merge_actions(
        before, after, read_next_extract(spark, data_dir)
    )
    return dimensions.join_calendar(merged, after, "date_id").select(
        *LINE_KEY,
        "customer_id",
        "full_date",
        "total_amount",
        "total_quantity",
        "action",
    )


def fact_date_range_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all facts by date and look up the latest 30 days."""
    warehouse = build_fact_warehouse(read_first_extract(spark, data_dir), "date")
    recent_facts = lookups.get_facts_between(
        warehouse, *lookups.get_latest_date_range(warehouse, 30)
    )
    return recent_facts.withColumnsRenamed(_MART_NAMES)


def fact_key_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all facts by product and by customer, and look up the most and least active of each."""
    warehouse = build_fact_warehouse(
        read_first_extract(spark, data_dir), "product", "customer"
    )
    return _get_facts_for_extreme_ids(
        warehouse, chosen_in=warehouse
    ).withColumnsRenamed(_MART_NAMES)


def refresh_fact_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the second load for the first load's latest 30 days and most and least active IDs."""
    root = scratch_folder(spark, "warehouse")
    before, after = (
        WarehouseLoad(spark, extract, root, lookups=True).run()
        for extract in read_both_extracts(spark, data_dir)
    )
    facts_in_range = lookups.get_facts_between(
        after, *lookups.get_latest_date_range(before, 30)
    )
    return facts_in_range.selectExpr("'date' AS lookup", "*").union(
        _get_facts_for_extreme_ids(after, before)
    )


def refresh_monthly_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored monthly product summary after two loads, flagging second-load changes."""
    root = scratch_folder(spark, "monthly-product-sales")
    before, after = (
        summaries.refresh_monthly_product_sales(ExtractMart(extract).facts(), root)
        for extract in read_both_extracts(spark, data_dir)
    )
    return summaries.MONTHLY_PRODUCT_SALES.compare(before, after)


def _get_facts_for_extreme_ids(warehouse: Release, chosen_in: Release) -> DataFrame:
    def fetch_facts(lookup: str) -> DataFrame:
        matched_facts = lookups.get_facts_by(
            warehouse, lookup, lookups.find_most_and_least_active_ids(chosen_in, lookup)
        )
        return matched_facts.selectExpr(f"'{lookup}' AS lookup", "*")

    return union_all(
        run_in_parallel(
            warehouse.spark,
            lambda: fetch_facts("product"),
            lambda: fetch_facts("customer"),
        )
    )


def _load_extracts_sequentially(
    spark: SparkSession, data_dir: str, load: Callable[[Draft, Extract], object]
) -> list[Release]:
    """Publish one release per extract, each building on the previous release."""
    root = scratch_folder(spark, "warehouse")
    releases = []
    for extract in read_both_extracts(spark, data_dir):
        draft = open_draft(spark, root)
        load(draft, extract)
        releases.append(draft.publish())
    return releases


def _with_previous_ids(before: Release, after: Release, dimension: Table) -> DataFrame:
    natural_key = list(dimension.unique)
    previous_ids = before.read(dimension).selectExpr(
        *natural_key, f"{dimension.key[0]} AS previous_id"
    )
    return after.read(dimension).join(previous_ids, natural_key, "left")
