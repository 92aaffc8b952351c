"""Tests for PII detection and redaction. All addresses, numbers and secrets are synthetic."""

import random
import re
from hashlib import sha256

import pytest

from tests.llm.corpus import documents, edge_case_documents, read, table
from tests.support import rows
from tillhouse.llm import pii, queries
from tillhouse.llm.pii_examples import generate_synthetic_examples


def digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_terms = [
        digit * (1 + i % 2) for i, digit in enumerate(reversed(digits(value)))
    ]
    return (
        16 <= len(luhn_terms) <= 19
        and sum(sum(divmod(term, 10)) for term in luhn_terms) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 8 <= len(digits(value)) <= 15),
}


def base_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return pii.fit_pii_model(generate_synthetic_examples(spark))


def redact_texts(spark, model, texts):
    return [text for _, text in rows(pii.redact_pii(documents(spark, texts), model))]


def test_base_spans_match_reference_regexes(spark, model):
    rng = random.Random(4)
    fragments = [
        *"a1.@+- (\U0001f600\n",
        "a@b.c",
        "1.2.",
        "0255",
        "256",
        "4111 1111",
        "11111111",
        "+49 30",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1500)]
    texts += ["a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "999.1.2.3.4", "4111-1111-1111-1111-"]

    detections = rows(pii.find_pii(documents(spark, texts), model), "doc_id", "pii")

    actual = [
        sorted((s.kind, s.start, s.end) for s in spans if s.is_base)
        for _, spans in detections
    ]
    assert actual == [sorted(base_spans(text)) for text in texts]
    assert {kind for spans in actual for kind, _, _ in spans} == set(REFERENCE_RULES)


def test_model_uses_context_and_format_for_spans_missed_by_base_patterns(spark, model):
    pii_cases = {
        "Please call (415) 555-0142 today": "Please call [PHONE] today",
        "my phone: 4155550142.": "my phone: [PHONE].",
        "\U0001f600 write to jane [at] example [dot] org": "\U0001f600 write to [EMAIL]",
        "SSN 219-09-9999": "SSN [ID]",
        "Amex 3782 822463 10005 expires": "Amex [CARD] expires",
        "from 2001:db8::8a2e:370:7334 again": "from [IP] again",
        'token = "0123456789abcdef0123456789abcdef01234567"': 'token = "[SECRET]"',
        "+1 (415) 555-0142 192.0.2.145 x": "[PHONE] [IP] x",
        "4111111111111111 5500005555555559": "[CARD] [CARD]",
    }
    non_pii_texts = [
        "a population of 4155550142.",
        "order 219-09-9999",
        "on 2024-05-17 at 12:30:45",
        "commit 0123456789abcdef0123456789abcdef01234567",
        "the number 4111111111111112 fails its check",
        "Licensed under the Apache License, Version 2.0.",
    ]
    assert redact_texts(spark, model, [*pii_cases, *non_pii_texts]) == [
        *pii_cases.values(),
        *non_pii_texts,
    ]


def test_hint_prefilter_preserves_all_email_candidates(spark, monkeypatch):
    at_variants = ["@", " @ ", " at ", "[at]", " (at) ", "[at)", "(at]"]
    dot_variants = [".", " dot ", "[dot]", " (dot) ", "[dot)"]
    docs_df = documents(
        spark,
        [
            f"write to john{at}example{dot}com"
            for at in at_variants
            for dot in dot_variants
        ],
    )

    def collect_candidates():
        spans_df = docs_df.selectExpr(
            "doc_id", f"inline({pii._candidate_spans_sql('text')})"
        )
        return rows(spans_df, "doc_id", "kind", "start", "end")

    prefiltered_candidates = collect_candidates()
    monkeypatch.setattr(pii, "_hinted", lambda text, kind, spans: spans)

    assert len(prefiltered_candidates) == len(at_variants) * len(dot_variants)
    assert prefiltered_candidates == collect_candidates()


def test_redacts_email_with_spelled_out_at_and_literal_dot(spark, model):
    texts = ["write to john at example.com", "meet us at 9.30"]
    assert redact_texts(spark, model, texts) == ["write to [EMAIL]", "meet us at 9.30"]


def test_high_recall_and_low_false_positive_rate_on_holdout_set(spark, model):
    holdout_df = generate_synthetic_examples(spark, 7_000).offset(6_000)
    recall, false_positive_rate = (
        pii.find_pii(holdout_df, model)
        .selectExpr(
            "avg(int(size(pii) > 0)) FILTER (WHERE size(spans) > 0)",
            "avg(int(exists(pii, s -> NOT s.is_base))) FILTER (WHERE size(spans) = 0)",
        )
        .first()
    )
    assert recall > 0.97 and false_positive_rate < 0.03


def test_handles_long_runs_and_many_spans_without_truncation(spark, model):
    long_runs = [
        "1" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + "@",
        "+1" + "-" * 200_000,
    ]
    long_runs.append("commit " + "1" * 200_000 + "a")
    texts = [*long_runs, "x@" + "y." * 50_000 + "z", "é a@example.com, " * 5_000]
    assert redact_texts(spark, model, texts) == [
        *long_runs,
        "[EMAIL]",
        "é [EMAIL], " * 5_000,
    ]


def test_redaction_preserves_edge_case_rows_without_python_udfs_or_shuffles(
    spark, model
):
    edge_case_df = edge_case_documents(spark)
    redacted_df = pii.redact_pii(edge_case_df, model)

    assert (
        redacted_df.collect() == edge_case_df.collect()
        and redacted_df.columns == edge_case_df.columns
    )
    assert not re.search(
        "Python|Exchange", redacted_df._jdf.queryExecution().executedPlan().toString()
    )
    assert pii.redact_pii(edge_case_df.limit(0), model).isEmpty()


def test_untrained_model_redacts_only_base_spans(spark):
    untrained_model = pii.fit_pii_model(generate_synthetic_examples(spark, 0))
    assert redact_texts(spark, untrained_model, ["a@example.com SSN 219-09-9999"]) == [
        "[EMAIL] SSN 219-09-9999"
    ]


def test_corpus_pii_counts_and_digests_match_reference(spark, medium_dir):
    result_pdf = table(queries.personal_data(spark, medium_dir)).merge(
        read(medium_dir, "documents")
    )
    for row in result_pdf.itertuples():
        expected_spans = [":".join(map(str, span)) for span in base_spans(row.text)]
        assert row.base_sha256 == sha256(",".join(expected_spans).encode()).hexdigest()
        assert [
            span for span in row.spans.split(",") if span in expected_spans
        ] == expected_spans
        expected_counts = [
            sum(span.startswith(kind) for span in expected_spans)
            for kind in REFERENCE_RULES
        ]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == expected_counts
