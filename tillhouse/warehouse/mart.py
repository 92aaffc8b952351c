"""Sales data mart: a common reporting interface over a published warehouse or a raw extract."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.rules import (
    CATEGORY_RULES,
    REGIONS,
    CategoryRules,
    categorize_product,
    default_region,
)
from tillhouse.operators.codes import join_codes
from tillhouse.schemas import (
    BY_ORDER,
    DIM_CATEGORY,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_REGION,
    FACT_SALES,
    LINE_KEY,
    MONEY,
    Table,
)
from tillhouse.sources.extract import Extract
from tillhouse.sources.store import Release
from tillhouse.warehouse.dimensions import DimensionLookup, join_calendar
from tillhouse.warehouse.facts import transformed_sales

FACTS = Table(
    "facts",
    {
        "order_id": "bigint",
        "product_id": "bigint",
        "customer_id": "bigint",
        "order_date": "date",
        "amount": MONEY,
        "units": "bigint",
    },
    key=LINE_KEY,
    blocks=BY_ORDER,
)


def totals() -> list[Column]:
    """Return the sum expressions that roll up `amount` and `units` to a coarser grain."""
    return [F.expr("sum(amount) AS amount"), F.expr("sum(units) AS units")]


class Mart(ABC):
    """Sales at several grains, with surrogate keys resolved to names.

    A sale is an order line with a known product and an order date. Its amount or units may be
    null, and its customer may be null or unknown. Reports should use the coarsest grain that
    meets their needs, as it is also the cheapest to compute.
    """

    @abstractmethod
    def customers(self) -> DataFrame:
        """Return customer_id, customer_name and region_name for every known customer."""

    @abstractmethod
    def products(self) -> DataFrame:
        """Return product_id, product_name, category_name and price for every known product."""

    @abstractmethod
    def facts(self) -> DataFrame:
        """Return sales in the `FACTS` schema, one row per order and product."""

    def lines(self) -> DataFrame:
        """Return sales like `facts`, except that a fact may span several rows that sum to it."""
        return self.facts()

    def purchases(self) -> DataFrame:
        """Return `facts` without the measures: only the key, customer_id and order_date."""
        return self.facts().drop("amount", "units")

    def category_lines(self) -> DataFrame:
        """Return `lines` with category_name added."""
        categories_df = self.products().select("product_id", "category_name")
        return self.lines().join(categories_df, "product_id")

    def line_counts(self) -> DataFrame:
        """Return product_id and `count`, a cheap upper bound on the product's number of facts."""
        return self.facts().groupBy("product_id").count()

    def order_totals(self) -> DataFrame:
        """order_id, customer_id, order_date, amount and units of every order with sales."""
        return (
            self.lines().groupBy("order_id", "customer_id", "order_date").agg(*totals())
        )

    def day_totals(self) -> DataFrame:
        """Return order_date, amount and units for each day with sales."""
        return self.lines().groupBy("order_date").agg(*totals())

    def product_totals(self) -> DataFrame:
        """Return the `products` that have sales, with their total amount and units."""
        totals_df = self.lines().groupBy("product_id").agg(*totals())
        return totals_df.join(self.products(), "product_id")

    def customer_totals(self) -> DataFrame:
        """Return the `customers` that have sales, with their total amount and units."""
        totals_df = self.lines().groupBy("customer_id").agg(*totals())
        return totals_df.join(self.customers(), "customer_id")

    def region_category_totals(self) -> DataFrame:
        """Return amount and units by region_name and category_name, for known customers only."""
        enriched_df = self.category_lines().join(self.customers(), "customer_id")
        return enriched_df.groupBy("region_name", "category_name").agg(*totals())


class WarehouseMart(Mart):
    """Mart backed by a published warehouse."""

    def __init__(self, warehouse: Release):
        self._warehouse = warehouse
        self._facts = warehouse.read(FACT_SALES).selectExpr(
            *LINE_KEY,
            "customer_id",
            "date_id",
            f"CAST(total_amount AS {MONEY}) AS amount",
            "bigint(total_quantity) AS units",
        )

    def customers(self) -> DataFrame:
        region_name = DimensionLookup(self._warehouse, DIM_REGION).name()
        customers_df = self._warehouse.read(DIM_CUSTOMER)
        return customers_df.select("customer_id", "customer_name", region_name)

    def products(self) -> DataFrame:
        category_name = DimensionLookup(self._warehouse, DIM_CATEGORY).name()
        products_df = self._warehouse.read(DIM_PRODUCT)
        return products_df.select("product_id", "product_name", category_name, "price")

    def facts(self) -> DataFrame:
        return self._dated(self._facts).select(*FACTS.columns)

    def day_totals(self) -> DataFrame:
        totals_df = self._facts.groupBy("date_id").agg(*totals())
        return self._dated(totals_df).select("order_date", "amount", "units")

    def category_lines(self) -> DataFrame:
        return self._named(self.lines(), DIM_PRODUCT, DIM_CATEGORY)

    def region_category_totals(self) -> DataFrame:
        enriched_df = self._named(self.category_lines(), DIM_CUSTOMER, DIM_REGION)
        return enriched_df.groupBy("region_name", "category_name").agg(*totals())

    def with_region(self, df: DataFrame) -> DataFrame:
        """Add the customer's region_name to each row, or null if the customer is unknown."""
        return self._named(df, DIM_CUSTOMER, DIM_REGION, keep_unknown=True)

    def _named(
        self,
        df: DataFrame,
        dimension: Table,
        lookup_table: Table,
        keep_unknown: bool = False,
    ) -> DataFrame:
        """Join `dimension` and resolve its foreign key to the name in `lookup_table`."""
        lookup = DimensionLookup(self._warehouse, lookup_table)
        key_mapping_df = self._warehouse.read(dimension).select(
            *dimension.key, *lookup_table.key
        )
        joined_df = join_codes(
            df, key_mapping_df, max(lookup.ids.values(), default=0), keep_unknown
        )
        return joined_df.select(*df.columns, lookup.name())

    def _dated(self, df: DataFrame) -> DataFrame:
        joined_df = join_calendar(df, self._warehouse, "date_id")
        return joined_df.withColumnRenamed("full_date", "order_date")


class ExtractMart(Mart):
    """Mart computed directly from an extract, as if it had been loaded into an empty warehouse."""

    def __init__(
        self,
        extract: Extract,
        region_overrides: DataFrame | None = None,
        rules: CategoryRules = CATEGORY_RULES,
    ):
        self._extract = extract
        self._region_overrides = region_overrides
        self._rules = rules

    def customers(self) -> DataFrame:
        customers_df = assign_regions(self._extract.customers, self._region_overrides)
        return customers_df.selectExpr(
            "customer_id", "name AS customer_name", "region_name"
        )

    def products(self) -> DataFrame:
        return self._extract.products.select(
            "product_id",
            F.col("name").alias("product_name"),
            categorize_product("name", self._rules).alias("category_name"),
            "price",
        )

    def facts(self) -> DataFrame:
        dated_sales_df = transformed_sales(self._extract).where(
            "order_date IS NOT NULL"
        )
        return dated_sales_df.selectExpr(
            *LINE_KEY,
            "customer_id",
            "order_date",
            f"CAST(total_amount AS {MONEY}) AS amount",
            "total_quantity AS units",
        )

    def lines(self) -> DataFrame:
        return self._priced(self._extract.prices).join(
            self._extract.dated_orders, "order_id"
        )

    def purchases(self) -> DataFrame:
        # Deduplicate first: duplicates compress so well that Spark would miss a huge order's skew.
        deduplicated_df = self._extract.order_items.select(*LINE_KEY).distinct()
        matched_df = deduplicated_df.join(
            self._extract.products.select("product_id"), "product_id"
        )
        return matched_df.join(self._extract.dated_orders, "order_id")

    def category_lines(self) -> DataFrame:
        priced_lines_df = self._priced(self.products(), "category_name")
        return priced_lines_df.join(self._extract.dated_orders, "order_id")

    def line_counts(self) -> DataFrame:
        return self._extract.order_items.groupBy("product_id").count()

    def order_totals(self) -> DataFrame:
        totals_df = (
            self._priced(self._extract.prices).groupBy("order_id").agg(*totals())
        )
        return totals_df.join(self._extract.dated_orders, "order_id")

    def product_totals(self) -> DataFrame:
        # Each product has a single price, so quantities can be aggregated before the product join.
        dated_lines_df = self._extract.order_items.join(
            self._extract.dated_orders, "order_id", "left_semi"
        )
        product_units_df = dated_lines_df.groupBy("product_id").agg(
            F.expr("sum(quantity) AS units")
        )
        return product_units_df.join(self.products(), "product_id").selectExpr(
            "*", "units * price AS amount"
        )

    def _priced(self, products_df: DataFrame, *product_columns: str) -> DataFrame:
        return self._extract.order_items.join(products_df, "product_id").selectExpr(
            *LINE_KEY,
            *product_columns,
            "quantity * price AS amount",
            "bigint(quantity) AS units",
        )


def assign_regions(
    customers_df: DataFrame, overrides_df: DataFrame | None = None
) -> DataFrame:
    """Add region_name and assigned_by ('manual' for an override, 'rule' for the id-based default).

    An override applies only if it exactly matches a known region name.
    """
    if overrides_df is None:
        with_overrides_df = customers_df.selectExpr("*", "string(NULL) AS region_name")
    else:
        valid_overrides_df = overrides_df.where(F.col("region_name").isin(*REGIONS))
        with_overrides_df = customers_df.join(valid_overrides_df, "customer_id", "left")
    return with_overrides_df.withColumns(
        {
            "region_name": F.coalesce("region_name", default_region("customer_id")),
            "assigned_by": F.expr("if(region_name IS NULL, 'rule', 'manual')"),
        }
    )
