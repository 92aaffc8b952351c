"""Synthetic training examples for the PII model, used in the absence of annotated documents.

Each example is a random value in a known format, preceded by typical context words. Values that
only resemble PII, such as dates, order numbers and checksums, serve as hard negatives.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_letters, ascii_lowercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.pii import luhn_sum

# Maps each format placeholder to the characters it can expand to.
_ALPHABETS = {
    "#": digits,
    "%": digits[1:],
    "~": ascii_lowercase,
    "^": digits + "abcdef",
    "&": digits + "ABCDEF",
    "*": digits + ascii_letters,
}

# Each template has a kind (empty for non-PII) and pipe-delimited context cues and formats. In a
# format, a trailing "=" becomes a valid Luhn check digit and a trailing "!" an invalid one.
_TEMPLATES = (
    (
        "email",
        "|mail|write to|contact:",
        "~~~~~ [at] ~~~~~ [dot] com|~~~~(at)~~~~~~.org|~~ü~~@~~~~.de",
    ),
    (
        "email",
        "|e-mail:|reach me:",
        "~~~~~ at ~~~~~ dot com|~~~.~~~~ @ ~~~~.net|~~~#[at]~~~~.co.uk",
    ),
    (
        "ip",
        "|client|IP address:",
        "2001:^^^:^^^^:^:^^^^:^^^:^^^^:^^^^|fe80::^^^^:^^^^|2a0#:^^^::^",
    ),
    (
        "card",
        "|card|Visa|paid with",
        "4##############=|5### #### #### ###=|4###.####.####.###=",
    ),
    ("card", "|Amex|card no.", "37## ###### ####=|34##-######-####=|###############="),
    ("card", "Amex|card:|credit card", "37############=|4###########=|36###########="),
    (
        "phone",
        "|call|phone:|Tel.",
        "(%##) %##-####|%##-%##-####|%##.%##.####|+1 (###) ###-####",
    ),
    (
        "phone",
        "|mobile|fax:|tél.",
        "+%# %# #### ####|+%#%########|0% ## ## ## ##|0%# #### ####",
    ),
    (
        "phone",
        "call|phone:|Telefon|cell",
        "%#########|%##-####|%## ### ####|0%##/#######",
    ),
    ("id", "|SSN|social security number", "%##-##-####"),
    ("id", "SSN:|taxpayer number", "%########|%## ## ####"),
    (
        "secret",
        'token = "|api_key=|secret:|TOKEN = "',
        f"{'^' * 40}|{'&' * 40}|{'^' * 32}|{'^' * 64}",
    ),
    (
        "secret",
        "Bearer|password:|access key",
        f"{'*' * 24}#|#{'*' * 40}|~~_~~~~_#{'*' * 28}",
    ),
    ("", "|see|meet us|icon", "~~~~@%x.png|~~~~@%.#.#|~~~~ at %.30|~~~~~~@latest.js"),
    ("", "|at|time|ratio", "1#:3#:4#|0#:2#:1#:##|%:%:%"),
    (
        "",
        "|order|serial|tracking",
        "###############!|#### #### #### ###!|%############!|%#################!",
    ),
    (
        "",
        "|ISBN|timestamp|order",
        "978##########|1############|%##########|%###########=|%#############=",
    ),
    (
        "",
        "|on|date:|from",
        "20##-0%-1#|1#.0%.19##|0%/2#/20##|19##-20##|20##0%1#|(19##) %##-%##",
    ),
    (
        "",
        "|total|about|population",
        "%######|%#######|%########|%#########|%# ### ###|%.###.###|%.########",
    ),
    (
        "",
        "order|invoice|part no.|SKU|ref",
        "%##-%##-####|%##-##-####|%##-####|%###-######|0#########",
    ),
    (
        "",
        "|version|build|scores",
        "%.#.#####.###|%## %## %## %##|%# %# %# %#|9##.%##.%#.%##|1#.%#.%#.%#",
    ),
    (
        "",
        "|commit|sha256:|checksum|md5",
        f"{'^' * 40}|{'^' * 32}|{'^' * 64}|{'&' * 40}",
    ),
    (
        "",
        "|uuid|see|file",
        "^^^^^^^^-^^^^-4^^^-a^^^-^^^^^^^^^^^^|~~~~~-~~~~~~-~~~~-~~~~~-20##",
    ),
    ("", "|key|call|the token", "~~~~~_~~~~~~_~~~~~~~_v%"),
)

# Filler text placed before the context cue and after the value.
_PREFIXES = ("", "Thanks. ", "and then the ", "Note 3: ", "as we said before, ")
_SUFFIXES = (
    "",
    ".",
    ", and so on",
    " for now",
    '"',
    ")",
    "\nNext",
    "!!",
    " 12.5 kg",
    " 310.4.77",
)


def generate_synthetic_examples(spark: SparkSession, count: int = 6_000) -> DataFrame:
    """Generate `count` deterministic rows of `text` and ground-truth `spans`."""
    cases = [
        "|".join([kind, cue if cue.endswith(("=", '"')) or not cue else f"{cue} ", fmt])
        for kind, cues, formats in _TEMPLATES
        for cue in cues.split("|")
        for fmt in formats.split("|")
    ]

    def select_choice(choices: Sequence[str], index_expr: str) -> Column:
        choice_array = F.split(F.lit("\t".join(choices)), "\t")
        return choice_array[F.expr(f"int(pmod({index_expr}, {len(choices)}))")]

    alphabet_cases = " ".join(
        f"WHEN '{placeholder}' THEN '{chars}'"
        for placeholder, chars in _ALPHABETS.items()
    )
    format_chars = "split(regexp_replace(shape, '[=!]$', ''), '')"
    choices = (
        f"transform({format_chars}, mark -> CASE mark {alphabet_cases} ELSE mark END)"
    )
    sampled_char = "substr(chars, 1 + int(pmod(xxhash64(id, place), length(chars))), 1)"
    checksum = luhn_sum("concat(regexp_replace(body, '[^0-9]', ''), '0')")
    check_digit = f"pmod(int(endswith(shape, '!')) - {checksum}, 10)"
    span = "struct(kind, length(lead) AS start, length(lead) + length(value) AS end)"
    return (
        spark.range(count, numPartitions=1 + count // 2_000)
        .withColumns(
            {
                "parts": F.split(select_choice(cases, "id"), "[|]"),
                "opening": select_choice(_PREFIXES, "xxhash64(id, 'opening')"),
                "ending": select_choice(_SUFFIXES, "xxhash64(id, 'ending')"),
            }
        )
        .selectExpr(
            "*",
            "parts[0] AS kind",
            "concat(opening, parts[1]) AS lead",
            "parts[2] AS shape",
        )
        .selectExpr(
            "*",
            f"array_join(transform({choices}, (chars, place) -> {sampled_char}), '') AS body",
        )
        .selectExpr(
            "*", f"if(shape RLIKE '[=!]$', concat(body, {check_digit}), body) AS value"
        )
        .selectExpr(
            "concat(lead, value, ending) AS text",
            f"filter(array({span}), s -> kind != '') AS spans",
        )
    )
