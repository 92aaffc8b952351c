"""Incrementally maintained sales summary tables.

An updated fact is subtracted from its old group and added to its new one. Each group also counts
its non-null amounts and units, so a sum reverts to null when its last non-null value is retracted.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillhouse.operators.merge import add_up, join_old_and_new
from tillhouse.schemas import BY_PRODUCT, LINE_KEY, MONEY, BlockPartitioning, Table
from tillhouse.scratch import materialize
from tillhouse.session import run_in_parallel
from tillhouse.sources.store import Draft, Release, open_draft
from tillhouse.warehouse.mart import FACTS

_MEASURE_TYPES = {
    "facts": "bigint",
    "revenue": MONEY,
    "known_amounts": "bigint",
    "units": "bigint",
    "known_units": "bigint",
}


class SalesSummary:
    """Summary table of fact count, revenue and units per group.

    `group_specs` maps each key column to its type and the SQL expression that derives it from a
    fact. Summaries that grow with data volume must be partitioned with `blocks`.
    """

    def __init__(
        self,
        name: str,
        group_specs: Mapping[str, tuple[str, str]],
        blocks: BlockPartitioning | None = None,
    ):
        self._key = tuple(group_specs)
        self._groups = [
            f"{sql} AS {column}" for column, (_, sql) in group_specs.items()
        ]
        column_types = {
            column: data_type for column, (data_type, _) in group_specs.items()
        } | _MEASURE_TYPES
        self._stored = Table(
            name, column_types, key=self._key, small=not blocks, blocks=blocks
        )

    def read(self, release: Release) -> DataFrame:
        """Return the key columns, facts, revenue and units. A sum is null if all its inputs are."""
        non_empty_groups_df = release.read(self._stored).where("facts > 0")
        return non_empty_groups_df.selectExpr(
            *self._key,
            "facts",
            "if(known_amounts > 0, revenue, NULL) AS revenue",
            "if(known_units > 0, units, NULL) AS units",
        )

    def move(self, draft: Draft, facts: DataFrame) -> None:
        """Apply facts to the summary as deltas: a `sign` of 1 adds a fact and -1 retracts it."""
        deltas_df = facts.selectExpr(
            *self._groups,
            "sign AS facts",
            "if(sign > 0, amount, -amount) AS revenue",
            "if(amount IS NULL, 0, sign) AS known_amounts",
            "sign * units AS units",
            "if(units IS NULL, 0, sign) AS known_units",
        )
        draft.merge(self._stored, deltas_df, add_up)

    def compare(self, before: Release, after: Release) -> DataFrame:
        """Return the summary in `after`, flagging rows added or updated since `before` as `changed`."""
        joined_df = join_old_and_new(
            self.read(before), self.read(after), self._key, "right"
        )
        return joined_df.selectExpr(*self._key, "new.*", "NOT old <=> new AS changed")


MONTHLY_PRODUCT_SALES = SalesSummary(
    "monthly_product_sales",
    {
        "month": ("date", "trunc(order_date, 'month')"),
        "product_id": ("bigint", "product_id"),
    },
    BY_PRODUCT,
)


def refresh_monthly_product_sales(facts: DataFrame, root: str) -> Release:
    """Merge one load's facts into the monthly product sales summary under `root`.

    The facts applied so far are published with the summary, so reapplying a load is idempotent.
    """
    draft = open_draft(facts.sparkSession, root)
    facts = facts.select(*FACTS.columns)
    if draft.is_empty(FACTS):
        draft.replace(FACTS, facts)
        MONTHLY_PRODUCT_SALES.move(
            draft, draft.read(FACTS).selectExpr("*", "1L AS sign")
        )
        return draft.publish()

    facts = materialize(facts)
    joined_df = join_old_and_new(draft.matching(FACTS, facts), facts, LINE_KEY, "right")
    changed_df = materialize(joined_df.where("NOT old <=> new"))
    additions_df = changed_df.selectExpr(*LINE_KEY, "new.*", "1L AS sign")
    retractions_df = changed_df.where("old IS NOT NULL").selectExpr(
        *LINE_KEY, "old.*", "-1L AS sign"
    )
    run_in_parallel(
        draft.spark,
        lambda: draft.patch(FACTS, additions_df, written=additions_df),
        lambda: MONTHLY_PRODUCT_SALES.move(
            draft, additions_df.unionByName(retractions_df)
        ),
    )
    return draft.publish()
