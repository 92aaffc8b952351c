"""Table constraint checks, expressed as queries that return the violations.

Parquet does not enforce primary keys, foreign keys or lengths, so jobs run these before publishing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import join_skewed_summary, union_all
from tillhouse.operators.sieve import BitmapFilter
from tillhouse.schemas import Table

LEAST_ROWS_TO_SCREEN = 100_000
_MAX_EXAMPLES_IN_MESSAGE = 3


class ConstraintViolation(ValueError):
    """Raised when rows violate a table constraint.

    `violations` lists them all, as table_name, constraint_name, offender (JSON) and row_count.
    """

    def __init__(self, message: str, violations: DataFrame):
        super().__init__(message)
        self.violations = violations


def find_invalid_keys(
    rows: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return keys that are duplicated or contain a null, with `row_count` and any `extra_aggs`."""
    key_counts = rows.groupBy(*keys).agg(F.count("*").alias("row_count"), *extra_aggs)
    return key_counts.where(
        " OR ".join(["row_count > 1", *(f"{key} IS NULL" for key in keys)])
    )


def find_candidate_duplicate_ids(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the non-null integer ids in the first key column that may have duplicate keys.

    A duplicate key occurs either within one batch or across batches that share its id. There are
    no false negatives, and few false positives if the rows are clustered by id.
    """

    def summarize_batch_ids(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, key_hashes = (column.to_numpy() for column in batch.columns)
            duplicate_ids = np.delete(ids, np.unique(key_hashes, return_index=True)[1])
            ids = np.unique(ids)
            yield pa.record_batch([ids, np.isin(ids, duplicate_ids)], ["id", "repeats"])

    non_null_rows = rows.where(F.isnotnull(keys[0]))
    id_col = F.expr(f"bigint({keys[0]}) AS id")
    if len(keys) == 1:
        occurrences = non_null_rows.select(id_col, F.expr("false AS repeats"))
    else:
        key_hashes = non_null_rows.select(id_col, F.xxhash64(*keys))
        occurrences = key_hashes.mapInArrow(
            summarize_batch_ids, "id bigint, repeats boolean"
        )
    # Within a block of 64 ids, those that occur twice cancel out in the XOR. If they do not explain
    # all extra occurrences, some id occurs three or more times, so every id present is a candidate.
    id_bit = "shiftleft(1L, int(id & 63))"
    presence_mask = f"bit_or({id_bit})"
    duplicate_mask = f"bit_or(if(repeats, {id_bit}, 0L))"
    even_count_mask = f"({presence_mask} ^ bit_xor({id_bit}))"
    is_ambiguous = (
        f"count(*) > bit_count({presence_mask}) + bit_count({even_count_mask})"
    )
    blocks = occurrences.groupBy(F.expr("id & -64 AS run")).agg(
        F.expr(
            f"if({is_ambiguous}, {presence_mask}, {even_count_mask} | {duplicate_mask}) AS doubts"
        )
    )
    bit_positions = blocks.where("doubts != 0").selectExpr(
        "*", "explode(sequence(0, 63)) AS place"
    )
    return bit_positions.where("getbit(doubts, place) = 1").selectExpr(
        f"run + place AS {keys[0]}"
    )


def find_duplicate_values(rows: DataFrame, column: str) -> DataFrame:
    """Return duplicate values of `column` with their `row_count`. Nulls are ignored."""
    return find_invalid_keys(rows.where(f"{column} IS NOT NULL"), [column])


def with_duplicate_count(
    rows: DataFrame, column: str, name: str, among: DataFrame
) -> DataFrame:
    """Add column `name` with the count of each row's value in `among`, or null if not duplicated."""
    duplicates = find_duplicate_values(among, column).withColumnRenamed(
        "row_count", name
    )
    return join_skewed_summary(rows, duplicates, column, "left")


def find_missing_references(
    children: DataFrame, parents: DataFrame, column: str
) -> DataFrame:
    """Return non-null values of `column` missing from `parents`, with their child `row_count`.

    Child rows are aggregated before the join, so a hot key cannot skew it.
    """
    non_null_rows = children.where(f"{column} IS NOT NULL")
    key_counts = non_null_rows.groupBy(column).agg(F.count("*").alias("row_count"))
    return key_counts.join(parents.select(column), column, "left_anti")


def exceeds_max_length(max_lengths: Mapping[str, int]) -> Column:
    """Check whether any column exceeds its maximum length in code points."""
    return _any([f"length({name}) > {limit}" for name, limit in max_lengths.items()])


def overflows(rows: DataFrame, types: Mapping[str, str]) -> Column:
    """Check whether a row has a value that cannot be cast to its declared type."""
    cast_cols = [name for name, dtype in rows.dtypes if types.get(name, dtype) != dtype]
    return _any(
        [f"{c} IS NOT NULL AND try_cast({c} AS {types[c]}) IS NULL" for c in cast_cols]
    )


def find_key_violations(
    rows: DataFrame, table: Table, stored_rows: int = 0
) -> DataFrame:
    """Return the table's primary key violations.

    When `stored_rows` is large, rows are prefiltered so that only possible violations are shuffled.
    """
    if stored_rows >= LEAST_ROWS_TO_SCREEN:
        bitmap_filter = BitmapFilter(
            find_candidate_duplicate_ids(rows, table.key), table.key[0]
        )
        flagged = bitmap_filter.marked(
            rows.select(*table.key), table.key[0], "is_doubtful"
        )
        rows = flagged.where(
            F.col("is_doubtful") | _any([f"{key} IS NULL" for key in table.key])
        )
    return _format_violations(
        find_invalid_keys(rows, table.key), table, "primary_key", table.key
    )


def find_type_violations(rows: DataFrame, table: Table) -> DataFrame:
    """Return a violation for each row with a value that overflows its column type."""
    invalid_rows = rows.where(overflows(rows, table.types)).selectExpr(
        "*", "1L AS row_count"
    )
    return _format_violations(invalid_rows, table, "column_type", table.columns)


def find_table_violations(
    rows: DataFrame,
    table: Table,
    read_parent: Callable[[Table], DataFrame],
    stored_rows: int = 0,
) -> DataFrame:
    """Return violations of the table's primary key, unique and foreign key constraints."""
    rows = rows.coalesce(1) if table.small else rows
    violations = [find_key_violations(rows, table, stored_rows)]
    for column in table.unique:
        violations.append(
            _format_violations(
                find_duplicate_values(rows, column), table, "unique", [column]
            )
        )
    for column, parent in table.references.items():
        orphans = find_missing_references(rows, read_parent(parent), column)
        violations.append(_format_violations(orphans, table, "foreign_key", [column]))
    return union_all(violations)


def require_no_violations(violations: DataFrame) -> None:
    """Raise `ConstraintViolation` unless `violations` is empty."""
    examples = violations.orderBy("table_name", "offender").take(
        _MAX_EXAMPLES_IN_MESSAGE
    )
    if examples:
        summary = "; ".join(
            f"{e.table_name} {e.constraint_name} {e.offender}" for e in examples
        )
        raise ConstraintViolation(
            f"constraints are broken, for example: {summary}", violations
        )


def _format_violations(
    invalid_rows: DataFrame, table: Table, constraint: str, columns: Sequence[str]
) -> DataFrame:
    return invalid_rows.selectExpr(
        f"'{table.name}' AS table_name",
        f"'{constraint}' AS constraint_name",
        f"to_json(struct({', '.join(columns)}), map('ignoreNullFields', 'false')) AS offender",
        "row_count",
    )


def _any(conditions: Sequence[str]) -> Column:
    return F.expr(f"coalesce({' OR '.join(conditions) or 'false'}, false)")
