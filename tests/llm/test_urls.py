"""Tests for URL filtering rules and the fallback classifier. All URLs are synthetic."""

import random

import pytest

from tests.llm.corpus import read, table, with_colliding_columns
from tests.support import make_df, rows
from tillhouse.llm import queries
from tillhouse.llm.urls import Rule, fit_url_model, classify_urls

LABELLED_URL_TYPES = {"url": "string", "blocked": "int"}


def pages(spark, urls):
    return make_df(spark, {"page_id": "bigint", "url": "string"}, list(enumerate(urls)))


@pytest.fixture(scope="module")
def untrained(spark):
    return fit_url_model(
        make_df(spark, LABELLED_URL_TYPES, [(None, 1), ("http://a.example/", None)])
    )


def test_longest_matching_rule_takes_precedence(spark, untrained):
    cases = {
        "http://shop.com/x?y=/en/": ("shop.com", "/x", "com/", "allow"),
        "https://M.Example.COM/en/1#top": (
            "m.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "x://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://net/es/?to=http://b.com/": ("net", "/es/", "net/es/", "block"),
        "http://Ä.net/fr/\nx": ("Ä.net", "/fr/\nx", "net/fr/", "block"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified_df = classify_urls(pages(spark, cases), untrained, queries.URL_RULES)
    actual = rows(classified_df, "page_id", "host", "path", "rule", "verdict")
    assert [row[1:] for row in actual] == list(cases.values())


def test_block_rule_wins_ties_and_input_rows_and_columns_are_preserved(
    spark, untrained
):
    tied_rules = [Rule("allow", "a.org", "/"), Rule("block", "a.org", "/")]
    duplicate_urls_df = with_colliding_columns(
        pages(spark, ["http://a.org/" + "x1" * 100_000] * 2)
    )

    classified_df = classify_urls(duplicate_urls_df, untrained, tied_rules)

    actual = rows(classified_df, "host", "verdict", "page", "count")
    assert actual == [("a.org", "block", "mine", "mine")] * 2
    assert classify_urls(duplicate_urls_df.limit(0), untrained).isEmpty()


def test_model_generalises_from_lexical_and_suffix_features(spark):
    rng = random.Random(3)

    def make_example(index):
        name = "".join(rng.choices("aeilnorst", k=rng.randint(4, 9)))
        return [
            (f"https://{name}.example/news/{name}.html", 0),
            (f"https://www.{name}.example/{name}?page=2", 0),
            (f"https://{name}.invalid/news/{name}.html", 1),
            (f"http://{rng.getrandbits(40):x}.example/r?a={index}&b=1&c=2", 1),
        ][index % 4]

    examples = [make_example(index) for index in range(600)]
    model = fit_url_model(
        make_df(spark, LABELLED_URL_TYPES, examples[:400]), max_examples=300, trees=10
    )

    classified_pdf = table(
        classify_urls(make_df(spark, LABELLED_URL_TYPES, examples[400:]), model)
    )
    assert ((classified_pdf.verdict == "block") == classified_pdf.blocked).mean() > 0.98


def test_predictions_match_with_and_without_suffix_broadcast(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    # The domains are lexically similar, so only suffix statistics identify the blocked ones.
    examples = [
        (f"https://{name}.example/{page}", index % 2)
        for index, name in enumerate("bcdfgijk")
        for page in range(10, 40)
    ]
    labelled_df = make_df(spark, LABELLED_URL_TYPES, examples)

    def fit_and_classify(**fit_options):
        classified_df = classify_urls(
            labelled_df, fit_url_model(labelled_df, trees=5, **fit_options)
        )
        return rows(classified_df, "url", "blocked", "verdict", "block_probability")

    non_broadcast_rows = fit_and_classify(max_suffixes=3)

    assert (
        sum(
            (verdict == "block") != blocked
            for _, blocked, verdict, _ in non_broadcast_rows
        )
        == 0
    )
    assert non_broadcast_rows == fit_and_classify()


def test_classifies_every_page(spark, medium_dir):
    classified_pdf = table(queries.url_verdicts(spark, medium_dir))
    assert sorted(classified_pdf.page_id) == sorted(read(medium_dir, "pages").page_id)
    assert (classified_pdf.verdict[classified_pdf.rule.isna()] == "allow").mean() > 0.7
