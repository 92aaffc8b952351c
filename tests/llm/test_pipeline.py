"""Tests that each corpus pipeline stage takes effect and leaves clean documents unchanged."""

import pandas as pd
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import documents, generate_text, with_colliding_columns
from tests.support import rows
from tillhouse.llm.frames import store

QUESTION = generate_text(500, 30)


def write_benchmark(data_dir):
    pd.DataFrame({"item_id": [1], "text": [QUESTION]}).to_parquet(
        data_dir / "benchmark.parquet"
    )


def test_each_stage_affects_only_targeted_documents(spark, tmp_path):
    write_benchmark(tmp_path)
    clean = [(n, generate_text(n, 150)) for n in range(20)] + [
        (20, generate_text(20, 40_000)),
        (None, generate_text(21, 50)),
    ]
    low_quality = [
        (30, None),
        (31, ""),
        (32, "404"),
        (33, generate_text(33, 80, "wy qx vb jz")),
    ]
    duplicates = [clean[0], (40, clean[1][1]), (41, f"{clean[2][1].upper()} kari")]
    contaminated = [(50, f"{generate_text(50, 90)} {QUESTION}")]
    # The email address is synthetic.
    pii_doc, redacted_doc = (
        (60, f"{generate_text(60, 150)} {suffix}")
        for suffix in ("ka@example.com", "[EMAIL]")
    )
    ids, texts = zip(*clean, *low_quality, *duplicates, *contaminated, pii_doc)
    langs = ["made-up"] * 20 + [None] * (len(ids) - 20)
    docs_df = with_colliding_columns(
        documents(spark, texts, doc_id=ids, lang=langs, source=langs)
    )
    docs_df = docs_df.withColumn("n_chars", F.length("text").cast("long"))

    expected_by_stage = [
        [*clean, *duplicates, *contaminated, pii_doc],
        [*clean, *contaminated, pii_doc],
        [*clean, pii_doc],
        [*clean, redacted_doc],
    ]
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), expected in zip(cleaning_stages, expected_by_stage, strict=True):
        output_df = store(stage(spark, docs_df, str(tmp_path)))
        assert output_df.dtypes == docs_df.dtypes
        assert sorted(rows(output_df, "doc_id", "text"), key=str) == sorted(
            expected, key=str
        )
        assert output_df.where("n_chars != length(text)").isEmpty()
        docs_df = output_df
    assert rows(
        pack(spark, docs_df, str(tmp_path)).where("start = 0"), "doc_id"
    ) == rows(docs_df, "doc_id")


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_benchmark(tmp_path)
    empty_df = documents(spark, [], lang=[], source=[]).withColumn(
        "n_chars", F.lit(0).cast("long")
    )
    empty_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
