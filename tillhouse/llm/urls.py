"""URL filtering: explicit rules first, then gradient-boosted trees on the look of the URL.

All of it is SQL. Judging URLs shuffles nothing, unless there are too many suffixes to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.boosting import BoostedTrees
from tillhouse.llm.frames import ascii_lower, sample_rows, store

# Words that mark the hosts of gambling, adult, pharmacy and advertising sites.
SPAM_WORDS = (
    "ads",
    "adult",
    "bet",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)

_MIN_SUFFIX_URLS = 10
_URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"


def _entropy_sql(text: str) -> str:
    """SQL for the Shannon entropy of the characters of `text`, in bits."""
    share = "1 - length(replace(u, c)) / greatest(length(u), 1)"
    shares = f"transform(array_distinct(split(u, '')), c -> {share})"
    entropy = f"aggregate({shares}, 0D, (bits, p) -> bits - coalesce(p * log2(p), 0))"
    return f"transform(array({text}), u -> round({entropy}, 6))[0]"


def _digit_ratio_sql(text: str) -> str:
    return f"regexp_count({text}, '[0-9]') / greatest(length({text}), 1)"


_LEXICAL_FEATURES = {
    "url_length": "length(address)",
    "host_length": "length(host)",
    "path_length": "length(path)",
    "host_depth": "regexp_count(host, '[^.]+')",
    "path_depth": "regexp_count(path, '[^/]+')",
    "host_hyphens": "regexp_count(host, '-')",
    "digit_ratio": _digit_ratio_sql("address"),
    "host_digit_ratio": _digit_ratio_sql("host"),
    "entropy": _entropy_sql("address"),
    "host_entropy": _entropy_sql("host"),
    "parameters": "regexp_count(query, '[^&;]+')",
    "query_length": "length(query)",
}

# The endings whose frequency and share of blocked URLs are features. A mark tells the kinds apart.
_SUFFIXES = {
    "top_level": "concat('.', substring_index(host, '.', -1))",
    "domain": "concat('@', substring_index(host, '.', -2))",
    "extension": r"concat('/', lower(regexp_extract(path, '\\.([A-Za-z0-9]{1,8})$', 1)))",
}
_FEATURES = [
    *_LEXICAL_FEATURES,
    *(f"{kind}_{statistic}" for kind in _SUFFIXES for statistic in ("urls", "lift")),
]


@dataclass(frozen=True)
class Rule:
    """A verdict for a host and all its subdomains, wherever the path starts with `path`."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a verdict is 'allow' or 'block', not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Trees over lexical features, and the suffix statistics that some of the features need.

    `common_suffixes` is the part of `suffixes` to broadcast, or that same table if all of it fits.
    """

    trees: BoostedTrees
    suffixes: DataFrame
    common_suffixes: DataFrame


def weak_labels(
    pages: DataFrame, rules: Sequence[Rule], spam_words: Sequence[str] = SPAM_WORDS
) -> DataFrame:
    """`url` and `blocked` to train on, for want of URLs that people have judged.

    A URL takes the verdict of its rule. Without one, it is blocked if its host has a spam word.
    """
    host_words = F.split("host", "[^a-z]+")
    has_spam_word = F.arrays_overlap(
        host_words, F.lit(list(spam_words)).cast("array<string>")
    )
    blocked = F.coalesce(
        _longest_matching_rule(rules)["verdict"] == "block", has_spam_word
    )
    return _parse_urls(pages.select("url")).select("url", blocked.alias("blocked"))


def fit_url_model(
    labelled: DataFrame,
    max_examples: int = 50_000,
    max_suffixes: int = 100_000,
    trees: int = 30,
    depth: int = 4,
) -> UrlModel:
    """Learn from rows of `url` and boolean `blocked`. Rows with a null in either are passed over.

    Suffix statistics count all rows. Those of at most `max_suffixes` suffixes are broadcast; that
    only saves work, as the rest are joined. The trees are fitted on at most `max_examples` distinct
    URLs. With no rows, the model allows everything.
    """
    examples = labelled.select("url", F.col("blocked").cast("boolean")).dropna()
    common = suffixes = store(_suffix_statistics(examples))
    if suffixes.count() > max_suffixes:
        common = store(suffixes.orderBy(F.desc("urls"), "suffix").limit(max_suffixes))
    sample = store(sample_rows(examples.distinct(), max_examples, "url", "blocked"))
    described = _with_features(_parse_urls(sample), suffixes, common).select(
        "blocked", *_FEATURES
    )
    # In a fixed order, the examples give the same trees however they were joined.
    table = described.toArrow().sort_by(
        [(name, "ascending") for name in described.columns]
    )
    blocked, *features = (column.to_numpy().astype(float) for column in table.columns)
    boosted = BoostedTrees.fit(np.column_stack(features), blocked, trees, depth)
    return UrlModel(boosted, suffixes, common)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` and `block_probability` to rows that have a `url`.

    The host runs from the first `://` to the next `/`, `?` or `#`, with A-Z in lower case, and the
    path from there to `?` or `#`. Both are empty for a null URL or one without `://`. The longest
    rule that fits decides; of equally long ones, a block. Where none fits, `rule` is null and the
    URL is blocked if its probability exceeds `threshold`. Every row is kept, repeated or not, and
    columns that bear one of the new names are replaced.
    """
    others = pages.drop("host", "path", "rule", "verdict", "block_probability")
    parsed = _parse_urls(others.selectExpr("struct(*) AS page", "url"))
    described = _with_features(parsed, model.suffixes, model.common_suffixes)
    scored = described.select(
        "page",
        "host",
        "path",
        _longest_matching_rule(rules).alias("rule"),
        F.expr(f"1 / (1 + exp(-({model.trees.sql(_FEATURES)}))) AS block_probability"),
    )
    by_model = F.when(F.col("block_probability") > threshold, "block").otherwise(
        "allow"
    )
    return scored.select(
        "page.*",
        "host",
        "path",
        F.col("rule.name").alias("rule"),
        F.coalesce("rule.verdict", by_model).alias("verdict"),
        "block_probability",
    )


def _parse_urls(rows: DataFrame) -> DataFrame:
    address = F.coalesce("url", F.lit(""))
    host, path, query = (
        F.regexp_extract(address, _URL_PATTERN, group) for group in (1, 2, 3)
    )
    return rows.withColumns(
        {"address": address, "host": ascii_lower(host), "path": path, "query": query}
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    found = F.when(
        F.lit(False), F.lit(None).cast("struct<name: string, verdict: string>")
    )
    for rule in sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block")
    ):
        on_host = F.concat(F.lit("."), "host").endswith(f".{rule.host}")
        result = F.struct(
            F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
        )
        found = found.when(on_host & F.col("path").startswith(rule.path), result)
    return found


def _suffix_statistics(examples: DataFrame) -> DataFrame:
    """For each suffix, its URLs and how far its share of blocked ones exceeds the usual share.

    A rare suffix is treated as unseen, since it would give away the labels of its own URLs.
    """
    usual = examples.agg(F.avg(F.col("blocked").cast("double"))).first()[0] or 0.0
    suffixes = ", ".join(f"xxhash64({suffix})" for suffix in _SUFFIXES.values())
    urls = F.count("*")
    return (
        _parse_urls(examples)
        .selectExpr(f"explode(array({suffixes})) AS suffix", "blocked")
        .groupBy("suffix")
        .agg(urls.alias("urls"), (F.count_if("blocked") / urls - usual).alias("lift"))
        .where(F.col("urls") >= _MIN_SUFFIX_URLS)
    )


def _with_features(
    rows: DataFrame, suffixes: DataFrame, common: DataFrame
) -> DataFrame:
    for kind, suffix in _SUFFIXES.items():
        urls, lift = f"{kind}_urls", f"{kind}_lift"
        keyed = rows.withColumn(kind, F.xxhash64(F.expr(suffix)))
        rows = keyed.join(F.broadcast(common.toDF(kind, urls, lift)), kind, "left")
        if common is not suffixes:
            # Rows with a common suffix need no match, and are spread over the tasks by their URL.
            wanted = F.expr(f"if({urls} IS NULL, {kind}, xxhash64(address)) = suffix")
            found = {urls: F.coalesce(urls, "urls"), lift: F.coalesce(lift, "lift")}
            rows = (
                rows.join(suffixes, wanted, "left")
                .withColumns(found)
                .drop(*suffixes.columns)
            )
        rows = rows.fillna(0, [urls, lift])
    return rows.withColumns(
        {name: F.expr(sql) for name, sql in _LEXICAL_FEATURES.items()}
    )
