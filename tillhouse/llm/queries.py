"""Queries that run each corpus operator with its production settings on a data directory.

The directory contains the Parquet tables `documents`, `labels`, `pages`, `embeddings` and
`benchmark`. Held-out documents are excluded from training, so their results show how well the
models generalize.
"""

from __future__ import annotations

import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import (
    decontamination,
    embeddings,
    jaccard,
    language,
    maxent,
    packing,
    pii,
    quality,
    toxicity,
    urls,
)
from tillhouse.llm.frames import store
from tillhouse.llm.pii_examples import generate_synthetic_examples
from tillhouse.llm.settings import tune_for_texts

NEAR_DUPLICATES_SQL = (
    files(__package__).joinpath("near_duplicates.sql").read_text("utf-8")
)

URL_RULES = (
    urls.Rule("allow", "com", "/"),
    urls.Rule("block", "example.com", "/en/"),
    urls.Rule("allow", "www.example.com", "/en/"),
    urls.Rule("block", "net", "/es/"),
    urls.Rule("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return tune_for_texts(spark).read.parquet(f"{data_dir}/{name}.parquet")


def held_out(num_folds: int = 4, fold: int = 2) -> Column:
    """Flag rows in the held-out fold, assigned by the CRC32 of `doc_id` and never trained on."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds == fold).alias(
        "held_out"
    )


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the packing vocabulary's path in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rules, falling back to trees trained on weak labels."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    model = urls.fit_url_model(urls.weak_labels(pages, URL_RULES))
    return urls.classify_urls(pages, model, URL_RULES).drop("url")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language and flag texts that are outliers for that language."""
    docs = read_table(spark, data_dir, "documents")
    identifier = language.fit_language_identifier(docs.where(~held_out()))
    texts = docs.select("doc_id", held_out(), "text")
    return language.identify_languages(texts, identifier).drop("text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, with the cutoff at the quantile that best fits the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", held_out(), "text")
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    ranker = quality.fit_ranker(docs, quality.preferences_from_labels(labels))
    ranked = store(quality.rank_documents(docs, ranker).drop("text"))
    scored = quality.cut_at_quantile(ranked, quality.best_share_to_drop(ranked, labels))
    return scored.select("doc_id", "held_out", "score", "predicted", "strength")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is toxic."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", held_out(), "text")
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    return toxicity.score_toxicity(
        docs, toxicity.fit_toxicity_model(docs, labels)
    ).drop("text")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4096-token windows and return each piece's position and checksum."""
    pieces = packing.pack_documents(
        read_table(spark, data_dir, "documents"), tokenizer_file()
    )
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(token_ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log-probability under the maximum-entropy and unigram models."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", held_out(5, 1), "text"
    )
    return maxent.score_texts(docs, maxent.fit_maxent_model(docs.where("NOT held_out")))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus per-kind counts and a digest of its base spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    with_pii = pii.find_pii(docs, pii.fit_pii_model(generate_synthetic_examples(spark)))

    def serialize_spans(spans: str) -> str:
        rank = f"array_position(array{pii.KINDS}, s.kind)"
        sorted_spans = (
            f"sort_array(transform({spans}, s -> struct({rank} AS rank, s AS s))).s"
        )
        return f"array_join(transform({sorted_spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    counts = [
        f"bigint(size(filter(pii, s -> s.is_base AND s.kind = '{kind}'))) AS n_{kind}"
        for kind in pii.BASE_KINDS
    ]
    digest = (
        f"sha2({serialize_spans('filter(pii, s -> s.is_base)')}, 256) AS base_sha256"
    )
    return with_pii.selectExpr(
        "doc_id", *counts, digest, f"{serialize_spans('pii')} AS spans"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbor count at cosine similarity 0.95, its cluster and keep flag."""
    return embeddings.link_embeddings(read_table(spark, data_dir, "embeddings"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per benchmark item found in each document, with edit distance and position."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    with_leaks = decontamination.mark_leaks(
        docs, read_table(spark, data_dir, "benchmark")
    )
    return with_leaks.select("doc_id", F.inline("leaks"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity of 0.75 on five-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return jaccard.cluster_documents(jaccard.index_documents(docs))
