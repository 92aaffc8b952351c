"""Finding and redacting personal data, in SQL expressions alone.

Four strict patterns with checks give base spans, which always count. Loose generators then propose
many more spans, which may overlap. Boosted trees judge each by its format and the words around it,
and it is selected if its calibrated probability reaches the threshold of its kind.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.boosting import BoostedTrees
from tillhouse.llm.frames import sample_rows, with_struct_fields
from tillhouse.llm.logistic import platt_scaling, sigmoid
from tillhouse.llm.spans import running_max_end, let, find_matches, replace_spans

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "id", "secret")


def luhn_sum(digits: str) -> str:
    """SQL for the Luhn sum of a string of digits, which is a multiple of ten in a card number."""
    terms = f"transform(split(reverse({digits}), ''), (d, k) -> (ascii(d) - 48) * (1 + k % 2))"
    return (
        f"aggregate({terms}, 0, (total, term) -> total + if(term > 9, term - 9, term))"
    )


# In these expressions, `m` is a match.
_DIGITS = "regexp_replace(m.value, '[^0-9]', '')"
_PASSES_LUHN = f"{luhn_sum(_DIGITS)} % 10 = 0"

# By kind, a pattern and the check that its matches must pass. Possessive repeats and the guards in
# front change no match; they keep long runs from taking quadratic time or overflowing the stack.
_BASE_PATTERNS = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    "ip": (
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        "forall(split(m.value, '[.]'), part -> double(part) <= 255)",
    ),
    "card": (
        r"[0-9](?:[ -]?[0-9])++",
        f"if(length({_DIGITS}) BETWEEN 16 AND 19, {_PASSES_LUHN}, false)",
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", f"length({_DIGITS}) BETWEEN 8 AND 15"),
}

_AT = r"(?: ?(?:@|[\[(]at[\])]) ?| at )"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?| dot )"
_CANDIDATE_PATTERNS = (
    (
        "email",
        rf"(?<![\pL\d._%+-])[\pL\d._%+-]++{_AT}[\pL\d-]++(?:{_DOT}[\pL\d-]++){{1,5}}+",
    ),
    ("ip", r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}+\p{XDigit}{1,4}+(?![\w:])"),
    ("card", r"\d(?<!\w.)(?:\d{12,18}|\d{3}([ .-])\d{4,6}\1\d{4,5}(?:\1\d{4})?)(?!\w)"),
    (
        "phone",
        r"(?=[+(\d])(?<!\w)(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}(?!\w)",
    ),
    ("phone", r"[+(\d](?<!\w.)(?:[ ()./-]{0,2}\d){6,14}(?!\w)"),
    ("id", r"\d(?<!\w.)\d\d[ -]?\d\d[ -]?\d{4}(?!\w)"),
    ("secret", r"(?<![\w-])(?=[A-Za-z_-]*+\d)[\w-]{20,}+"),
)

# What a text must hold for a pattern of a kind to be worth running. The default is a digit.
_PREFILTER_SUBSTRINGS = {"email": ("@", " at ", "[at]", "(at)", "[at)", "(at]")}

# Words that announce personal data of each kind, and words that announce a harmless number.
_CONTEXT_CUES = {
    "email": "mail|contact|write|reach",
    "ip": r"\bip|address|host|client|server",
    "card": "card|visa|amex|karte|carte|tarjeta",
    "phone": r"phone|\bt[eé]l|call|mobil|cell|fax",
    "id": "ssn|social security|taxpayer|national id",
    "secret": "token|secret|key|passw|bearer|auth",
}
_NON_PII_CUES = (
    "order|invoice|isbn|sku|part|serial|tracking|version|build|commit|sha|md5|checksum|uuid|"
    "date|time|total|price|population|page|ref"
)

# In these, `kind` is that of the generator.
_FEATURES = (
    *(f"int(kind = '{kind}')" for kind in KINDS),
    "length(m.value)",
    *(
        f"regexp_count(m.value, r'{part}')"
        for part in (
            r"\d",
            r"\d+",
            "[A-Z]",
            "[g-zG-Z]",
            " ",
            "-",
            r"\.",
            "[()]",
            "/",
            "::",
        )
    ),
    *(f"length(regexp_extract(m.value, r'{part}', 0))" for part in (r"\d+", "^[+0]")),
    r"length(regexp_extract(reverse(m.value), r'^\d*', 0))",
    r"int(m.value RLIKE r'(?i)\b(?:com|org|net|edu|gov|io|uk|de|fr|es)$')",
    "size(array_distinct(split(m.value, '')))",
    f"int(if(length({_DIGITS}) BETWEEN 13 AND 19, {_PASSES_LUHN}, false))",
    "int(CASE kind {} END)".format(
        " ".join(
            f"WHEN '{kind}' THEN m.before RLIKE r'(?i){cue}'"
            for kind, cue in _CONTEXT_CUES.items()
        )
    ),
    rf"int(m.before RLIKE r'(?i)\b(?:{_NON_PII_CUES})')",
    r"int(m.before RLIKE r'(?:\d[.,:/-]|[$#€£/])\z')",
    r"int(m.after RLIKE r'^(?:[.,:/-]\d|/)')",
)


@dataclass(frozen=True)
class PiiModel:
    """Trees, the line that calibrates their log-odds, and the probability that each kind needs."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: Mapping[str, float]


def fit_pii_model(
    annotated: DataFrame, max_candidates: int = 30_000, trees: int = 40, depth: int = 4
) -> PiiModel:
    """Learn from rows of `text` and its true `spans`, each with `kind`, `start` and `end`.

    Of at most `max_candidates` proposed spans, two thirds fit the trees. The rest calibrate their
    probabilities and choose each kind's threshold for the best F2 score, as a miss is worse than a
    needless redaction. Null texts and spans count as empty. Without examples, nothing is selected.
    """
    is_true = (
        "exists(spans, s -> s.kind = c.kind AND s.start = c.start AND s.end = c.end)"
    )
    proposed = annotated.selectExpr(
        "xxhash64(text) AS hash",
        "spans",
        f"explode({_candidate_spans_sql('text')}) AS c",
    ).selectExpr("hash", "c", f"nvl({is_true}, false) AS label")
    sample = sample_rows(proposed, max_candidates, "hash", "c", "label").collect()
    features = np.array([row.c.features for row in sample]).reshape(-1, len(_FEATURES))
    labels = np.array([row.label for row in sample], float)
    kinds = np.array([row.c.kind for row in sample], str)
    held = np.array([row.hash % 3 == 0 for row in sample], bool)

    boosted = BoostedTrees.fit(features[~held], labels[~held], trees, depth)
    margins, labels, kinds = boosted.margins(features[held]), labels[held], kinds[held]
    slope, intercept = platt_scaling(margins, labels)
    chances = sigmoid(slope * margins + intercept)
    thresholds = {
        kind: _best_threshold(chances[kinds == kind], labels[kinds == kind])
        for kind in KINDS
    }
    return PiiModel(boosted, slope, intercept, thresholds)


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add `pii`: the spans of personal data in each whole `text`, in order of their start.

    A span has `start` and `end` (code points, the end exclusive), `kind`, `is_base` and
    `probability`. A proposed span that lies within another span is left out; a base span never is.
    A null or empty text has none. Every row is kept, and a column named `pii` is replaced.
    """
    return with_struct_fields(
        docs, F.struct(F.expr(_pii_spans_sql("text", model))), ["pii"]
    )


def redact_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Put a tag such as `[EMAIL]` in place of each span in `text`, and change nothing else."""
    redacted = let("pii", _pii_spans_sql("text", model), replace_spans("text", "pii"))
    return docs.withColumn("text", F.expr(redacted))


def _hinted(text: str, kind: str, spans: str) -> str:
    hints = [
        f"contains({text}, '{hint}')" for hint in _PREFILTER_SUBSTRINGS.get(kind, ())
    ]
    return f"if({' OR '.join(hints) or 'has_digit'}, {spans}, array())"


def _concat_spans_sql(text: str, parts: list[str]) -> str:
    return let("has_digit", f"{text} RLIKE '[0-9]'", f"concat({', '.join(parts)})")


def _span(place: str, kind: str, is_base: bool, probability: str) -> str:
    verdict = f"{is_base} AS is_base, {probability} AS probability"
    return (
        f"struct({place}.start AS start, {place}.end AS end, {kind} AS kind, {verdict})"
    )


def _base_spans_sql(text: str) -> str:
    parts = []
    for kind, (pattern, check) in _BASE_PATTERNS.items():
        valid = f"filter({find_matches(text, pattern)}, m -> {check})"
        span = _span("m", f"'{kind}'", is_base=True, probability="1D")
        parts.append(_hinted(text, kind, f"transform({valid}, m -> {span})"))
    return _concat_spans_sql(text, parts)


def _candidate_spans_sql(text: str) -> str:
    """What the generators propose: `start`, `end`, `kind` and `features`."""
    parts = [
        _hinted(
            text,
            kind,
            f"transform({find_matches(text, pattern)}, m -> struct('{kind}' AS kind, m AS m))",
        )
        for kind, pattern in _CANDIDATE_PATTERNS
    ]
    features = f"array({', '.join(_FEATURES)})"
    candidate = (
        f"struct(m.start AS start, m.end AS end, kind AS kind, {features} AS features)"
    )
    described = let("kind", "p.kind", let("m", "p.m", candidate))
    return f"transform({_concat_spans_sql(text, parts)}, p -> {described})"


def _pii_spans_sql(text: str, model: PiiModel) -> str:
    margin = let(
        "x", "c.features", model.trees.sql([f"x[{n}]" for n in range(len(_FEATURES))])
    )
    probability = (
        f"1 / (1 + exp(-({model.slope!r}D * {margin} + {model.intercept!r}D)))"
    )
    span = _span("c", "c.kind", is_base=False, probability=probability)
    scored = f"transform({_candidate_spans_sql(text)}, c -> {span})"
    needed = " ".join(
        f"WHEN '{kind}' THEN {least!r}D" for kind, least in model.thresholds.items()
    )
    selected = f"filter({scored}, s -> s.probability >= CASE s.kind {needed} END)"

    # Longer spans come first, then base spans, then likelier ones; each hides what lies within it.
    order = "struct(s.start AS a, -s.end AS b, NOT s.is_base AS c, -s.probability AS d, s AS span)"
    ordered = f"sort_array(transform(concat({_base_spans_sql(text)}, {selected}), s -> {order})).span"
    outermost = "filter(ordered, (s, n) -> s.is_base OR s.end > reach[n])"
    return let("ordered", ordered, let("reach", running_max_end("ordered"), outermost))


def _best_threshold(chances: np.ndarray, labels: np.ndarray) -> float:
    """The threshold with the best F2 score; of equally good ones, the nearest to an even chance."""
    if not labels.any():
        return 1.0

    def merit(threshold: float) -> tuple[float, float]:
        chosen = chances >= threshold
        return 5 * labels[chosen].sum() / (4 * labels.sum() + chosen.sum()), -abs(
            threshold - 0.5
        )

    return max((step / 20 for step in range(1, 20)), key=merit)
