"""SQL expression builders for finding regex matches and replacing spans in a text.

All expressions are evaluated per row, so there is no shuffle, and the cost is nearly linear in the
text length regardless of span count. Offsets are 0-based code point indices with exclusive ends.
"""

from __future__ import annotations

CONTEXT_CHARS = 32

_CHUNK_CHARS = 1000


def let(name: str, value: str, body: str) -> str:
    """Bind `name` to `value` in `body`, evaluating `value` once even if it is used in a loop."""
    return f"transform(array({value}), {name} -> {body})[0]"


def prefix_scan(values: str, combine: str) -> str:
    """Build an inclusive prefix scan over an array, doubling the stride at each step.

    `combine` is a SQL expression over the current value `a` and the preceding value `b`.
    """
    prev_index = "i - shiftleft(1, step)"
    combined = let("b", f"seen[{prev_index}]", combine)
    scan_step = f"transform(seen, (a, i) -> if({prev_index} < 0, a, {combined}))"
    steps = "sequence(0, int(log2(greatest(size(items), 1))))"
    return let(
        "items", values, f"aggregate({steps}, items, (seen, step) -> {scan_step})"
    )


def find_matches(text: str, pattern: str) -> str:
    """Find the leftmost non-overlapping matches of `pattern`.

    Each match is a struct of `start`, `end`, `value`, `before` and `after`. The context never
    extends into adjacent matches. `pattern` must not match the empty string or contain a single
    quote.
    """
    ends = prefix_scan(
        "transform(found, (value, n) -> length(gaps[n]) + length(value))", "a + b"
    )
    match_structs = f"""transform(found, (value, n) -> named_struct(
        'start', ends[n] - length(value), 'end', ends[n], 'value', value,
        'before', right(gaps[n], {CONTEXT_CHARS}), 'after', left(gaps[n + 1], {CONTEXT_CHARS})))"""
    with_gaps = let(
        "gaps", f"split({text}, r'{pattern}')", let("ends", ends, match_structs)
    )
    matches = f"regexp_extract_all({text}, r'{pattern}', 0)"
    return let("found", matches, f"if(size(found) = 0, array(), {with_gaps})")


def running_max_end(spans: str) -> str:
    """Compute the running maximum end offset of spans sorted by start, with a leading 0."""
    return prefix_scan(
        f"array_prepend(transform({spans}, span -> span.end), 0)", "greatest(a, b)"
    )


def replace_spans(text: str, spans: str) -> str:
    """Replace each span with `[KIND]`, merging overlaps. Spans must be sorted by start."""

    # Indexing into UTF-8 requires a linear scan, so take substrings from short chunks of the text.
    def substring_sql(start: str, end: str) -> str:
        first, last = (f"int({offset} DIV {_CHUNK_CHARS})" for offset in (start, end))
        chunk_text = f"array_join(slice(chunks, {first} + 1, {last} - {first} + 1), '')"
        return f"substring({chunk_text}, {start} % {_CHUNK_CHARS} + 1, {end} - {start})"

    segment = (
        f"concat({substring_sql('done[n]', 'hit.start')}, '[', upper(hit.kind), ']')"
    )
    segments = f"transform({spans}, (hit, n) -> if(hit.start < done[n], '', {segment}))"
    joined = f"concat(array_join({segments}, ''), {substring_sql('element_at(done, -1)', f'length({text})')})"
    chunks = f"regexp_extract_all({text}, '(?s).{{1,{_CHUNK_CHARS}}}', 0)"
    replaced = let("chunks", chunks, let("done", running_max_end(spans), joined))
    return f"if(size({spans}) = 0, {text}, {replaced})"
