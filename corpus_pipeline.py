"""Training data pipeline: language filter, deduplication, decontamination, PII redaction, packing.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import decontamination, jaccard, language, packing, pii
from tillhouse.llm.frames import release_memory, store
from tillhouse.llm.pii_examples import generate_synthetic_examples
from tillhouse.llm.queries import read_table, tokenizer_file
from tillhouse.llm.settings import tune_for_texts


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or match no language learned from the `lang` column."""
    tune_for_texts(spark)
    return language.drop_rejected(docs, language.fit_language_identifier(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    tune_for_texts(spark)
    return jaccard.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an exact or fuzzy match of an item in the `benchmark` table."""
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and recompute `n_chars`."""
    tune_for_texts(spark)
    model = pii.fit_pii_model(generate_synthetic_examples(spark))
    release_memory(spark)
    redacted_df = pii.redact_pii(docs, model)
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' token ids into context windows that each preserve the source mixture."""
    tune_for_texts(spark)
    pieces_df = packing.pack_documents(docs, tokenizer_file())
    return pieces_df.withColumn("ids_crc32", F.crc32("token_ids"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
