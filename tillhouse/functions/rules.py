"""The shop's business rules: sales regions, product categories and price bands."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

CategoryRules = Mapping[str, Sequence[str]]

# Sales regions. Order matters: customers are assigned by ID modulo the number of regions.
REGIONS = ("North", "South", "East", "West")

# Product categories and their product name keywords, in order of precedence.
CATEGORY_RULES: CategoryRules = {
    "Accessories": ("mouse",),
    "Peripherals": ("keyboard",),
    "Audio": ("headphone", "headset", "earbud"),
    "Hubs": ("hub",),
    "Storage": ("ssd", "hdd", "storage"),
    "Furniture": ("chair", "desk"),
}
DEFAULT_CATEGORY = "Other"

# Unit prices at which a new price band starts.
PRICE_EDGES = (1000, 3000, 6000, 10000)


def first_matching_label(
    cases: Iterable[tuple[str, Column]], default: str | None = None
) -> Column:
    """Return the label of the first matching (label, condition) pair, or `default`."""
    labels = [F.when(condition, label) for label, condition in cases]
    return F.coalesce(*labels, F.lit(default).cast("string"))


def default_region(customer_id_col: str) -> Column:
    """Derive the default region from the customer ID. Negative remainders map to the last one."""
    remainder = F.col(customer_id_col) % len(REGIONS)
    cases = [(region, remainder == index) for index, region in enumerate(REGIONS[:-1])]
    return first_matching_label(cases, REGIONS[-1])


def contains_any(text: Column, keywords: Iterable[str]) -> Column:
    """Check whether lowercase `text` contains any of the keywords as a substring."""
    return reduce(
        operator.or_, (text.contains(keyword.lower()) for keyword in keywords)
    )


def categorize_product(name_col: str, rules: CategoryRules = CATEGORY_RULES) -> Column:
    """Return the category of the first rule with a keyword in the product name, ignoring case."""
    return first_matching_label(_category_conditions(name_col, rules), DEFAULT_CATEGORY)


def rules_matched(name_col: str, rules: CategoryRules = CATEGORY_RULES) -> Column:
    """Count the category rules matching the product name. More than one match is ambiguous."""
    match_flags = [
        F.when(condition, 1).otherwise(0)
        for _, condition in _category_conditions(name_col, rules)
    ]
    return reduce(operator.add, match_flags)


def bucket_price(price_col: str, edges: Sequence[int] = PRICE_EDGES) -> Column:
    """Return the price band, such as '1000-2999'. Null prices fall in the open-ended top band."""
    labels = [f"<{edges[0]}", *(f"{low}-{high - 1}" for low, high in pairwise(edges))]
    cases = [(label, F.col(price_col) < edge) for label, edge in zip(labels, edges)]
    return first_matching_label(cases, f"{edges[-1]}+")


def _category_conditions(
    name_col: str, rules: CategoryRules
) -> list[tuple[str, Column]]:
    lowercase_name = F.lower(name_col)
    return [
        (category, contains_any(lowercase_name, keywords))
        for category, keywords in rules.items()
    ]
