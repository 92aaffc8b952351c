"""Toxicity scoring using the likelihood ratio of a toxic and a non-toxic Kneser-Ney model.

Toxic and non-toxic texts differ in only a few words. Independently trained models would also differ
by chance in thousands of rare words, and that noise would dominate the signal. The two models
therefore share their backoff counts, and an n-gram gets per-class counts only to the extent that
the evidence shows it to be class-specific.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import compress

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import annotate, fit_on_executor, sample_texts
from tillhouse.llm.hashing import SortedHashIndex, hash_rows
from tillhouse.llm.kneser_ney import NgramCounts, KneserNeyModels, absolute_discount
from tillhouse.llm.logistic import platt_scaling, sigmoid
from tillhouse.llm.text import Sequences, extract_letters

_FOLDS = 3
_STEM_LETTERS = 5

# Added to each word count, so that one word cannot give a very short text an extreme score.
_LENGTH_SMOOTHING = 20

# Priors for an n-gram: the probability that it is class-specific, and the Dirichlet concentration
# of its class distribution in the class-specific and neutral cases.
_CLASS_SPECIFIC_PRIOR = 0.005
_CLASS_SPECIFIC_CONCENTRATION = 0.1
_NEUTRAL_CONCENTRATION = 8.0


@dataclass(frozen=True)
class ToxicityModel:
    """Non-toxic and toxic language models, with coefficients that map their ratio to log-odds."""

    models: KneserNeyModels
    slope: float
    intercept: float


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, order: int = 2, max_chars: int = 8_000_000
) -> ToxicityModel:
    """Fit a model on the documents whose `doc_id` has a `toxic` value of 0 or 1 in `labels`.

    Samples at most `max_chars` characters of distinct, untruncated texts, half per class. Scores
    are calibrated by cross-validation to the base rate of toxic documents across all labels. If a
    class has no text, every document is scored at that base rate, or 0.5 if there are no labels.
    """
    valid_labels = labels.selectExpr("doc_id", "int(toxic) AS label").where(
        "label IN (0, 1)"
    )
    prior_log_odds = _log_odds(
        *valid_labels.agg(F.count_if(F.col("label") == 1), F.count("*")).first()
    )
    fit = partial(_fit, order=order, overall=prior_log_odds)
    return fit_on_executor(sample_texts(docs, valid_labels, max_chars), fit)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Score the full `text` of each row, adding `score`, `predicted` and `log_ratio`.

    `log_ratio` is the toxic minus the non-toxic log-likelihood per word, `score` is the probability
    that the text is toxic, and `predicted` is 1 if `score >= threshold`, else 0. A text that is
    null or has no letters gets a ratio of 0 and the corresponding score. All rows are preserved,
    including duplicates, and existing columns with these names are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: list[str]) -> list[np.ndarray]:
        fitted = broadcast_model.value
        ratios = _log_likelihood_ratios(fitted.models, hash_stems(texts))
        scores = sigmoid(fitted.slope * _compress_log_ratios(ratios) + fitted.intercept)
        return [scores, (scores >= threshold).astype(np.int32), ratios]

    return annotate(docs, score_batch, "score double, predicted int, log_ratio double")


def hash_stems(texts: Sequence[str]) -> Sequences:
    """Hash a fixed-length prefix of each word, so that its inflections are counted together."""
    letters = extract_letters(texts)
    ends = np.flatnonzero(letters.values == ord(" "))
    starts = np.append(0, ends + 1)[:-1]
    indices = np.minimum(starts[:, None] + np.arange(_STEM_LETTERS), ends[:, None])
    return Sequences(
        hash_rows(letters.values[indices]), np.searchsorted(ends, letters.offsets)
    )


def shared_backoff_counts(
    orders: Sequence[NgramCounts],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Discount the counts pooled across classes, then reweight the remainder per class.

    An n-gram is weighted by its own counts to the extent that they show it to be class-specific.
    Otherwise it inherits the weights of its backoff n-gram, or neutral weights if it is a unigram.
    Only continuation counts are used as evidence, since duplicated passages inflate the
    highest-order counts.
    """
    backoff_index = weights = None
    for order in orders:
        if backoff_index is None:
            weights = np.ones(order.counts.shape)
        else:
            weights = weights[backoff_index.find(order.suffix_hashes)]
        if order is not orders[-1] or backoff_index is None:
            class_specific_prob, observed_weights = _estimate_class_bias(order.counts)
            weights += class_specific_prob * (observed_weights - weights)
        backoff_index = SortedHashIndex(order.hashes)
        pooled = order.counts.sum(axis=1, keepdims=True)
        discount = absolute_discount(pooled)
        yield (pooled - discount) * weights, np.broadcast_to(discount, weights.shape)


def _fit(
    texts: list[str], labels: list[int], order: int, overall: float
) -> ToxicityModel:
    """Fit on a class-balanced sample. `overall` is the log-odds of toxicity in the full corpus."""
    stems = [hash_stems([text]).values for text in texts]
    is_toxic = np.array(labels, bool)

    def fit_models(train_mask: np.ndarray | bool) -> KneserNeyModels:
        classes = [
            Sequences.of(compress(stems, train_mask & mask))
            for mask in (~is_toxic, is_toxic)
        ]
        return KneserNeyModels(classes, order, shared_backoff_counts)

    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel(fit_models(False), 0.0, overall)
    ratios = np.zeros(len(is_toxic))
    for fold in range(_FOLDS):
        holdout = np.arange(len(is_toxic)) % _FOLDS == fold
        ratios[holdout] = _log_likelihood_ratios(
            fit_models(~holdout), Sequences.of(compress(stems, holdout))
        )
    slope, intercept = platt_scaling(_compress_log_ratios(ratios), is_toxic)
    intercept += overall - _log_odds(is_toxic.sum(), len(is_toxic))
    # Clamp the slope so that a higher ratio never scores lower, even if the folds show no signal.
    return ToxicityModel(fit_models(True), max(slope, 1.0), intercept)


def _estimate_class_bias(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's probability of being class-specific and its class weights (1 = neutral)."""
    class_totals = counts.sum(axis=0) + 1
    shares = class_totals / class_totals.sum()
    log_odds = (
        np.log(_CLASS_SPECIFIC_PRIOR)
        + _log_evidence(counts, _CLASS_SPECIFIC_CONCENTRATION * np.full(2, 0.5))
        - _log_evidence(counts, _NEUTRAL_CONCENTRATION * shares / shares.min())
    )
    pooled = counts.sum(axis=1, keepdims=True) + _CLASS_SPECIFIC_CONCENTRATION
    return (
        sigmoid(log_odds)[:, None],
        (counts / shares + _CLASS_SPECIFIC_CONCENTRATION) / pooled,
    )


def _log_evidence(counts: np.ndarray, concentrations: np.ndarray) -> np.ndarray:
    """Return the Dirichlet-multinomial log-likelihood of each row of counts, up to a constant."""

    def log_rising_factorial(base: float, steps: np.ndarray) -> np.ndarray:
        return np.append(0, np.log(base + np.arange(steps.max(initial=0))).cumsum())[
            steps
        ]

    class_terms = sum(
        log_rising_factorial(*pair) for pair in zip(concentrations, counts.T)
    )
    return class_terms - log_rising_factorial(concentrations.sum(), counts.sum(axis=1))


def _log_likelihood_ratios(models: KneserNeyModels, stems: Sequences) -> np.ndarray:
    non_toxic, toxic = models.log_likelihoods(stems).T
    return (toxic - non_toxic) / (stems.lengths + _LENGTH_SMOOTHING)


def _compress_log_ratios(ratios: np.ndarray) -> np.ndarray:
    """Scale to nats per 100 words and apply arcsinh, so that outliers do not skew calibration."""
    return np.arcsinh(100 * ratios)


def _log_odds(positives: int, total: int) -> float:
    return float(np.log((positives + 1) / (total - positives + 1)))
