"""Strict parsing of single-line RFC 4180 records.

Spark's CSV reader repairs stray quotes and accepts padded or partial values. Ingestion must detect
these malformed records, so fields are split and validated with regular expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'

# Accepted format for each SQL type. Year 0000 is invalid.
_TYPE_PATTERNS = {
    "bigint": r"[+-]?[0-9]+",
    "int": r"[+-]?[0-9]+",
    "decimal": r"[+-]?[0-9]+(?:\.[0-9]+)?",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def split_record(line_col: str) -> Column:
    """Split a CSV line into fields, preserving quotes. Return null if quoting is malformed."""
    is_valid = F.col(line_col).rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), line_col), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    return F.when(~F.col(line_col).contains('"'), F.split(line_col, ",")).when(
        is_valid, fields
    )


def field_text(field: Column) -> Column:
    """Unquote and unescape a CSV field. Return null if it is empty."""
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    text = F.when(field.startswith('"'), unquoted).otherwise(field)
    return F.when(~field.isin("", '""'), text)


def parse_value(text: Column, data_type: str) -> Column:
    """Cast `text` to the given SQL type. Return null if it is malformed or out of range."""
    if data_type == "string":
        return text
    pattern = _TYPE_PATTERNS[data_type.partition("(")[0]]
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))
