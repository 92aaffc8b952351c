"""Look up a flag or a small code by integer id without shuffling the input rows.

Codes for adjacent ids are bit-packed into pages, and up to 16 MB of pages are broadcast. Larger
lookups, or those with duplicate ids, fall back to a regular join with the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.scratch import materialize_measured

MAX_PAGES = 262_144
_WORDS_PER_PAGE = 8


def flag_existing_references(
    rows: DataFrame, parents: DataFrame, on: str, name: str
) -> DataFrame:
    """Left-join the ids of `parents`, adding boolean column `name` to flag matched rows."""
    joined = join_codes(
        rows, parents.selectExpr(on, f"0 AS {name}"), highest=0, keep_unknown=True
    )
    return joined.withColumn(name, F.isnotnull(name))


def join_codes(
    rows: DataFrame, codes: DataFrame, highest: int, keep_unknown: bool = False
) -> DataFrame:
    """Join `codes`, whose columns are an id and an integer code expected in [0, `highest`]."""
    on, code_col = codes.columns
    # The lowest bit of an id's bit field is a presence flag; the remaining bits store its code.
    bit_width = 1 << highest.bit_length().bit_length()
    slot_mask = 64 * _WORDS_PER_PAGE // bit_width - 1
    page_index = f"shiftright({on}, {slot_mask.bit_length()})"
    bit_offset = f"int({on} & {slot_mask}) * {bit_width}"
    word_index = f"shiftright({bit_offset}, 6)"
    shift = f"{bit_offset} & 63"

    word_aggs = [
        F.expr(
            f"bit_or(if({word_index} = {i}, shiftleft(2L * {code_col} + 1, {shift}), 0L))"
        )
        for i in range(_WORDS_PER_PAGE)
    ]
    presence_mask = (
        -1 if bit_width == 1 else sum(1 << bit for bit in range(0, 64, bit_width))
    )
    occupied_slots = (
        f"aggregate(code_words, 0, (n, bits) -> n + bit_count(bits & {presence_mask}L))"
    )
    pages, metrics = materialize_measured(
        codes.where(F.isnotnull(on))
        .groupBy(F.expr(f"{page_index} AS code_page"))
        .agg(
            F.array(*word_aggs).alias("code_words"),
            F.expr("count(*) AS ids"),
            F.expr(f"count_if({code_col} BETWEEN 0 AND {highest}) AS fitting"),
        ),
        pages=F.count("*"),
        inexact=F.expr(f"count_if(fitting < ids OR {occupied_slots} < ids)"),
    )
    if metrics["inexact"] or metrics["pages"] > MAX_PAGES:
        joined = rows.join(codes, on, "left" if keep_unknown else "inner")
        return joined.select(*rows.columns, code_col)

    broadcast_pages = F.broadcast(pages.select("code_page", "code_words"))
    bit_field = f"(shiftrightunsigned(code_words[{word_index}], {shift}) & {(1 << bit_width) - 1})"
    decoded = rows.join(
        broadcast_pages, F.expr(f"code_page = {page_index}"), "left"
    ).selectExpr(
        *rows.columns,
        f"if({bit_field} > 0, int({bit_field} div 2), NULL) AS {code_col}",
    )
    return decoded if keep_unknown else decoded.where(F.isnotnull(code_col))
