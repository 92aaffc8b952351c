"""Profile an extract to detect empty or out-of-range columns."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.operators.frames import union_all
from tillhouse.schemas import SOURCE_TABLES, Table
from tillhouse.sources.extract import Extract


def profile_extract(extract: Extract) -> DataFrame:
    """Compute each column's row count, null count, minimum and maximum in one pass per table.

    `lowest` and `highest` are returned as strings. For string columns, they measure length.
    """
    return union_all(
        _profile_table(extract.read(table), table) for table in SOURCE_TABLES
    )


def _profile_table(df: DataFrame, table: Table) -> DataFrame:
    def build_stats_sql(column: str) -> str:
        value = f"length({column})" if table.types[column] == "string" else column
        return f"""named_struct(
            'column_name', '{column}', 'row_count', count(*), 'nulls', count(*) - count({column}),
            'lowest', string(min({value})), 'highest', string(max({value})))"""

    profiles = df.selectExpr(
        f"array({', '.join(map(build_stats_sql, table.columns))}) AS columns"
    )
    return profiles.selectExpr(f"'{table.name}' AS table_name", "inline(columns)")
