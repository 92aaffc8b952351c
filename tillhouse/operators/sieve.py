"""Bitmap pre-filtering of rows by integer id, applied before they are shuffled for a join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Prime, so that ids with a fixed stride still spread across all slots.
BITMAP_SLOTS = 134_217_689
_WORDS_PER_PAGE = 8


class BitmapFilter:
    """A broadcast bitmap of the ids in one column, at most 16 MB regardless of cardinality.

    There are no false negatives, but slot collisions cause false positives, so the filter must be
    followed by an exact join. Nulls never match.
    """

    def __init__(self, ids: DataFrame, column: str):
        page, word, bit = _bit_position_sql(column)
        words = [
            F.expr(f"bit_or(if({word} = {word_index}, shiftleft(1L, {bit}), 0L))")
            for word_index in range(_WORDS_PER_PAGE)
        ]
        pages = ids.groupBy(F.expr(f"{page} AS sieve_page"))
        self._pages = F.broadcast(pages.agg(F.array(*words).alias("sieve_words")))
        self._column = column

    def passed(self, df: DataFrame) -> DataFrame:
        """Return rows that match the bitmap on the column name the filter was built with."""
        return self._join(df, self._column, "left_semi")

    def stopped(self, df: DataFrame) -> DataFrame:
        """Return rows that do not match the bitmap."""
        return self._join(df, self._column, "left_anti")

    def marked(self, df: DataFrame, column: str, flag_col: str) -> DataFrame:
        """Add a boolean `flag_col` indicating whether `column` matches the bitmap."""
        joined = self._join(df, column, "left")
        return joined.select(*df.columns, F.isnotnull("sieve_page").alias(flag_col))

    def _join(self, df: DataFrame, column: str, how: str) -> DataFrame:
        page, word, bit = _bit_position_sql(column)
        is_set = f"sieve_page = {page} AND getbit(sieve_words[{word}], {bit}) = 1"
        return df.join(self._pages, F.expr(is_set), how)


def _bit_position_sql(column: str) -> tuple[str, str, str]:
    """Return SQL expressions for an id's bitmap page, word index and bit offset."""
    slot = f"pmod(bigint({column}), {BITMAP_SLOTS})"
    return (
        f"{slot} div {64 * _WORDS_PER_PAGE}",
        f"int({slot} div 64 % {_WORDS_PER_PAGE})",
        f"int({slot} % 64)",
    )
