"""Test helpers for building small DataFrames and comparing results."""

import math

import duckdb

from tests.rough_shop import INPUT_TABLES, arrow_table
from tillhouse.plans.sql import with_shared_ctes
from tillhouse.sources.extract import Extract


def make_df(spark, column_types, records):
    """Create a DataFrame from tuples.

    `column_types` maps column names to SQL types, or is a space-separated string of
    bigint column names.
    """
    if isinstance(column_types, str):
        column_types = dict.fromkeys(column_types.split(), "bigint")
    return spark.createDataFrame(arrow_table(column_types, records))


def make_extract(spark, **rows_by_table):
    """Create an Extract from tuples keyed by table name. Omitted tables are empty."""
    return Extract(
        lambda table: make_df(spark, table.types, rows_by_table.get(table.name, []))
    )


def rows(df, *columns):
    """Collect the rows as tuples, sorted with nulls last."""
    return sort_rows(tuple(row) for row in df.select(*columns or ["*"]).collect())


def sort_rows(records):
    return sorted(records, key=lambda row: [(value is None, value) for value in row])


def run_sql(data_dir, statement):
    """Run a DuckDB statement on the input tables in `data_dir` and return column names and rows."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        cursor = connection.execute(statement)
        return [column[0] for column in cursor.description], cursor.fetchall()


def sql_types(data_dir, statement):
    """Return the name and Spark SQL type of each output column of a DuckDB statement."""
    duckdb_to_spark = {
        "integer": "int",
        "varchar": "string",
        "timestamp": "timestamp_ntz",
    }
    _, columns = run_sql(data_dir, f"DESCRIBE {statement}")
    return [
        (name, duckdb_to_spark.get(dtype.lower(), dtype.lower()))
        for name, dtype, *_ in columns
    ]


def query_rows(data_dir, query):
    """Return the rows of a DuckDB query, which may reference the plans' shared CTEs."""
    return run_sql(data_dir, with_shared_ctes(query))[1]


def assert_same_rows(actual, expected):
    """Assert that rows match in order, allowing a small relative tolerance for floats only."""
    assert len(actual) == len(expected)
    for got, wanted in zip(actual, expected):
        assert all(map(_values_match, got, wanted)), (got, wanted)


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12)
    return got == wanted
