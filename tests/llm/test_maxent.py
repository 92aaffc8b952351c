"""Test the maximum-entropy model's normalization, context features and exact token counts."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    edge_case_documents,
    generate_text,
    read,
    split_words,
    table,
)
from tillhouse.llm import maxent, queries

END = None


def reference_unigram_stats(train_texts, texts):
    """Yield (n_tokens, n_known, train_tokens, base_score) for each text from unigram counts."""
    counts = Counter(
        token for text in train_texts for token in [*split_words(text), END]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for text in texts:
        token_counts = [counts[token] for token in [*split_words(text), END]]
        score = sum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        yield len(token_counts), np.count_nonzero(token_counts), counts.total(), score


def assert_unigram_stats_match(scored, train_texts, texts):
    stats = scored[["n_tokens", "n_known", "train_tokens", "base_score"]]
    np.testing.assert_allclose(
        stats, list(reference_unigram_stats(train_texts, texts)), rtol=1e-9
    )


def echoing(seed, echo=True):
    """Generate random word triples. With `echo`, the first word alone determines the third."""
    rng = random.Random(seed)
    triples = [
        (rng.randrange(8), rng.randrange(50), rng.randrange(8)) for _ in range(40)
    ]
    return " ".join(f"open{a} mid{b} close{a if echo else c}" for a, b, c in triples)


TRAINING_TEXTS = [
    *map(echoing, range(150)),
    *(generate_text(n, 100) for n in range(20)),
    None,
    "la LO",
]


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(spark, TRAINING_TEXTS).repartition(3)
    return maxent.fit_maxent_model(docs, hash_bits=14, rounds=2, table_words=10)


def test_probabilities_sum_to_one_for_any_context(model):
    outputs = np.flatnonzero(model.softmax.masses) + 1
    for context in ([0, 0, 0], [520, 530, 515]):
        ngrams = np.array([[*context, output] for output in outputs], np.uint16)
        assert np.exp(model.softmax.log_probabilities(ngrams)).sum() == pytest.approx(
            1, rel=1e-4
        )
    vocab_size = model.distinct_tokens + maxent.ENDINGS
    assert model.softmax.masses.sum() == model.train_tokens + vocab_size / 2


def test_log_probabilities_stay_finite_for_heavily_repeated_word():
    masses = np.full(maxent.WIDTH**2, 1e13)
    softmax = maxent.Softmax(masses, np.ones((256, maxent.WIDTH), np.float32))
    for _ in range(5):
        softmax.descend(
            np.full((100_000, 4), 600, np.uint16), np.zeros(256, np.int64), rate=5.0
        )

    ngrams = np.array(
        [[600, 600, 600, output + 1] for output in range(len(masses))], np.uint16
    )
    log_probs = softmax.log_probabilities(ngrams)

    assert np.isfinite(log_probs).all() and np.exp(log_probs[599]) > 0.99


def test_skip_gram_features_capture_dependencies_unigrams_miss(spark, model):
    docs = documents(spark, [echoing(999), echoing(999, echo=False)])
    correlated, uncorrelated = (
        maxent.score_texts(docs, model).orderBy("doc_id").collect()
    )
    assert correlated.score > uncorrelated.score + 10
    assert correlated.base_score == pytest.approx(uncorrelated.base_score, abs=1)


def test_uncommon_words_with_same_suffix_are_distinct_contexts(spark):
    common_text = " ".join(f"word{n}" for n in range(maxent.COMMON_WORDS))
    train_texts = [common_text] * 120 + ["walking word1", "talking word2"] * 100
    fitted_model = maxent.fit_maxent_model(
        documents(spark, train_texts).repartition(1), rounds=1
    )

    docs = documents(
        spark, ["walking word1", "talking word1", "talking word2", "walking word2"]
    )
    scores = table(maxent.score_texts(docs, fitted_model).orderBy("doc_id")).score

    assert min(scores[0] - scores[1], scores[2] - scores[3]) > 0.3


def test_counts_are_exact_for_edge_case_rows_and_joined_rare_words(spark, model):
    rare_docs = documents(
        spark, [generate_text(3, 100), generate_text(777, 100)], doc_id=[60, 61]
    )
    docs = edge_case_documents(spark).unionByName(rare_docs, allowMissingColumns=True)

    scored = table(maxent.score_texts(docs, model).orderBy("doc_id"))

    assert_unigram_stats_match(
        scored, TRAINING_TEXTS, table(docs.orderBy("doc_id")).text
    )
    assert np.isfinite(scored.score).all() and (scored.score < 0).all()
    assert list(scored.rare) == list(scored.n) == ["mine"] * 9 + [None] * 2


def test_model_fit_on_empty_corpus_has_no_known_tokens(spark):
    empty_df = documents(spark, [])
    empty_model = maxent.fit_maxent_model(empty_df, hash_bits=8, rounds=1)
    assert_unigram_stats_match(
        table(maxent.score_texts(documents(spark, ["a b"]), empty_model)), [], ["a b"]
    )
    assert maxent.score_texts(empty_df, empty_model).isEmpty()


def test_held_out_likelihood_beats_unigram_baseline(spark, medium_dir):
    scored = table(queries.language_model_scores(spark, medium_dir))
    scored = scored.merge(read(medium_dir, "documents"))

    assert_unigram_stats_match(scored, scored.text[~scored.held_out], scored.text)
    assert (scored.score > scored.base_score)[scored.held_out].mean() > 0.95
