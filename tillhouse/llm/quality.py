"""Rank documents by quality with a Bradley-Terry model trained on pairwise preferences.

A document's strength is linear in its text features. The probability that one document is preferred
to another is the logistic function of their difference in strength, so the weights are fitted by
logistic regression on feature differences. The corpus is then split at a strength quantile.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import text as chars
from tillhouse.llm.frames import annotate, sample_rows, with_struct_fields
from tillhouse.llm.hashing import hash_rows
from tillhouse.llm.logistic import fit_logistic
from tillhouse.operators.frames import join_skewed_summary

# Strengths are clipped and binned to bound the size of their histogram.
_STRENGTH_BIN_WIDTH = 0.01
_STRENGTH_LIMIT = 200.0

_KNOT_QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)
_SENTENCE_ENDS = tuple(".!?\"'…。！？")


@dataclass(frozen=True)
class Ranker:
    """A piecewise-linear model with weights for each text statistic and its hinge features."""

    knots: np.ndarray
    weights: np.ndarray

    def strengths(self, texts: list[str]) -> np.ndarray:
        terms = _add_hinge_features(text_statistics(texts), self.knots) * self.weights
        return terms.sum(axis=1).clip(-_STRENGTH_LIMIT, _STRENGTH_LIMIT)


def preferences_from_labels(
    labels: DataFrame, max_documents: int = 5_000, pairs_per_document: int = 8
) -> DataFrame:
    """Sample pairs of documents with `quality` 1 (`preferred_id`) and `quality` 0 (`other_id`).

    Uses at most `max_documents` per label. Returns no pairs unless both labels are present.
    """

    def sample_ids(quality: int) -> np.ndarray:
        ids = (
            labels.where(F.col("quality").cast("int") == quality)
            .select("doc_id")
            .dropna()
        )
        return np.unique(
            sample_rows(ids, max_documents, "doc_id").toArrow()["doc_id"].to_numpy()
        )

    positives = sample_ids(1)
    negatives = sample_ids(0)
    num_pairs = (
        pairs_per_document * max(len(positives), len(negatives))
        if len(positives) and len(negatives)
        else 0
    )
    other_ids = np.random.default_rng(0).permutation(np.resize(negatives, num_pairs))
    pairs = pa.table(
        {"preferred_id": np.resize(positives, num_pairs), "other_id": other_ids}
    )
    return labels.sparkSession.createDataFrame(pairs)


def fit_ranker(
    docs: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 40_000,
    penalty: float = 10.0,
) -> Ranker:
    """Fit a ranker on at most `max_pairs` rows of `preferred_id` and `other_id`.

    Pairs with a null or unknown document id are skipped. If none remain, all strengths are 0.
    """
    non_null_pairs = preferences.select("preferred_id", "other_id").dropna()
    pairs = sample_rows(non_null_pairs, max_pairs, "preferred_id", "other_id").toArrow()
    ids = docs.sparkSession.createDataFrame(pairs).selectExpr(
        "explode(array(*)) AS doc_id"
    )
    paired_docs = docs.select("doc_id", "text").join(
        F.broadcast(ids), "doc_id", "left_semi"
    )
    with_stats = annotate(
        paired_docs, lambda texts: [list(text_statistics(texts))], "x array<double>"
    )
    stats_by_id = dict(with_stats.groupBy("doc_id").agg(F.min("x")).collect())

    id_pairs = zip(*pairs.to_pydict().values())
    valid_pairs = [(a, b) for a, b in id_pairs if a in stats_by_id and b in stats_by_id]
    if not valid_pairs:
        return Ranker(np.zeros((0, 1)), np.zeros(1))
    doc_ids = sorted(stats_by_id)
    statistics = np.array([stats_by_id[doc_id] for doc_id in doc_ids])
    knots = np.quantile(statistics, _KNOT_QUANTILES, axis=0)
    features = _add_hinge_features(statistics, knots)
    scales = np.tile(statistics.std(axis=0).clip(1e-3), len(knots) + 1)
    preferred_idx, other_idx = np.searchsorted(doc_ids, np.array(valid_pairs).T)
    differences = (features[preferred_idx] - features[other_idx]) / scales
    return Ranker(
        knots, fit_logistic(differences, np.ones(len(valid_pairs)), penalty) / scales
    )


def rank_documents(docs: DataFrame, ranker: Ranker) -> DataFrame:
    """Add or replace `strength`, computed from the full `text`. Null text is treated as empty."""
    return annotate(docs, lambda texts: [ranker.strengths(texts)], "strength double")


def best_share_to_drop(
    ranked: DataFrame, labels: DataFrame, threshold: float = 0.7
) -> float:
    """Return the `strength` quantile with the lowest misclassification cost on `labels.quality`.

    Keeping a bad document costs `threshold` and dropping a good one costs `1 - threshold`, so a
    document is worth keeping if its probability of being good is at least `threshold`. Among tied
    cutoffs, the one nearest the midpoint of their strengths is used. Returns 0 without labels.
    """
    valid_labels = labels.selectExpr("doc_id", "int(quality) AS quality").where(
        "quality IN (0, 1)"
    )
    deduped_labels = valid_labels.groupBy("doc_id").agg(
        F.min("quality").alias("quality")
    )
    joined = join_skewed_summary(
        ranked.select("doc_id", "strength"), deduped_labels, "doc_id", "left"
    )
    bins, doc_counts, positives, negatives = _strength_histogram(
        joined, F.expr("count_if(quality = 1)"), F.expr("count_if(quality = 0)")
    )
    if not negatives.any() or not positives.any():
        return float(negatives.any())
    costs = np.append(
        0, (1 - threshold) * positives.cumsum() - threshold * negatives.cumsum()
    )
    cutoffs = np.append(bins, bins[-1] + 1)
    best_cutoffs = cutoffs[np.isclose(costs, costs.min(), rtol=0)]
    cutoff = best_cutoffs[
        np.abs(best_cutoffs - (best_cutoffs[0] + best_cutoffs[-1]) / 2).argmin()
    ]
    return float(doc_counts[bins < cutoff].sum() / doc_counts.sum())


def cut_at_quantile(
    ranked: DataFrame, share_to_drop: float, threshold: float = 0.7
) -> DataFrame:
    """Add `score` and `predicted`, which is 0 for the bottom `share_to_drop` of rows, else 1.

    `score` increases with strength from 0 to 1 and equals `threshold` at the quantile. Documents
    tied at the quantile (same 0.01 strength bin) are all kept, as are duplicate rows. Existing
    columns with these names are replaced. `ranked` is read twice, so materialize it first.
    """
    bins, doc_counts = _strength_histogram(ranked)
    num_dropped_bins = (
        doc_counts.cumsum() <= round(share_to_drop * doc_counts.sum())
    ).sum()
    edges = (
        np.concatenate([bins[:1] - 2, bins, bins[-1:] + 2])
        if len(bins)
        else np.zeros(2)
    )
    cutoff = (
        float(edges[num_dropped_bins] + 1 + edges[num_dropped_bins + 1])
        / 2
        * _STRENGTH_BIN_WIDTH
    )
    score = 1 / (
        1 + F.exp(cutoff - F.col("strength") - math.log(threshold / (1 - threshold)))
    )
    prediction = F.struct(score, (score >= threshold).cast("int"))
    return with_struct_fields(ranked, prediction, ["score", "predicted"])


def text_statistics(texts: list[str]) -> np.ndarray:
    """Return one row per text of size, character class, word length, repetition and line features."""
    words = chars.split_on_whitespace(texts)
    word_counts = words.hashes.lengths
    word_lengths = words.ends - words.starts
    word_features = [
        np.minimum(word_lengths, 30),
        word_lengths == 1,
        (word_lengths == 2) | (word_lengths == 3),
        word_lengths > 15,
    ]
    bigrams = words.hashes.ngrams(2)
    word_features.append(bigrams[:, 0] == bigrams[:, 1])
    trigrams = chars.Sequences(hash_rows(words.hashes.ngrams(3)), words.hashes.offsets)

    code_points = chars.characters(texts)
    categories = chars.classify_code_points(code_points.values)
    feature_categories = (
        chars.UPPER,
        chars.LOWER,
        chars.DIGIT,
        chars.PUNCTUATION,
        chars.SYMBOL,
    )
    return np.column_stack(
        [
            np.log1p(word_counts),
            *(
                code_points.sum(categories == category) / code_points.lengths
                for category in feature_categories
            ),
            *(
                words.hashes.sum(values) / word_counts.clip(1)
                for values in word_features
            ),
            [_repetition_ratios(hashes) for hashes in words.hashes],
            [_repetition_ratios(hashes) for hashes in trigrams],
            [_line_statistics(text) for text in texts],
        ]
    )


def _repetition_ratios(hashes: np.ndarray) -> tuple[float, float]:
    """Return the fractions of values that duplicate any earlier value and the most common value."""
    duplicate_counts = np.unique(hashes, return_counts=True)[1] - 1
    total = max(len(hashes), 1)
    return duplicate_counts.sum() / total, duplicate_counts.max(initial=0) / total


def _line_statistics(text: str) -> tuple[float, float, float]:
    """Return the fractions of duplicate and sentence-ending lines, and log mean line length."""
    lines = [line for line in map(str.strip, text.splitlines()) if line] or [""]
    num_sentence_ends = sum(line.endswith(_SENTENCE_ENDS) for line in lines)
    total = len(lines)
    return (
        1 - len(set(lines)) / total,
        num_sentence_ends / total,
        math.log1p(len(text) / total),
    )


def _add_hinge_features(statistics: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Append hinge features at each knot so the model can penalize both low and high values."""
    return np.hstack(
        [statistics, *(np.maximum(statistics - knot, 0) for knot in knots)]
    )


def _strength_histogram(ranked: DataFrame, *extra_counts: Column) -> np.ndarray:
    """Return array rows of the non-empty strength bins, document counts and any extra counts."""
    strength_bin = F.floor(
        F.least(F.greatest("strength", F.lit(-_STRENGTH_LIMIT)), F.lit(_STRENGTH_LIMIT))
        / _STRENGTH_BIN_WIDTH
    )
    rows = ranked.groupBy(strength_bin).agg(F.count("*"), *extra_counts).collect()
    return np.array(sorted(rows), np.int64).reshape(-1, 2 + len(extra_counts)).T
