"""Tests for the Spark settings used for tables that store full document text."""

from tillhouse.llm.settings import tune_for_texts


def test_applies_small_buffer_defaults_without_overriding_session_config(spark):
    session = spark.newSession()
    session.conf.set("parquet.page.size", "4096")

    tune_for_texts(session)

    assert session.conf.get("parquet.page.size") == "4096"
    assert session.conf.get("spark.sql.parquet.columnarReaderBatchSize") == "128"
