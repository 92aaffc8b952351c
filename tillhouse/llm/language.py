"""Language identification using character-level Kneser-Ney models, with calibrated rejection.

The predicted language is the one whose model gives the lowest per-character cross-entropy. A text
is rejected if that value is far above that of in-distribution texts of its language and length.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import compress
from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame

from tillhouse.llm.frames import annotate, fit_on_executor, sample_texts
from tillhouse.llm.kneser_ney import KneserNeyModels
from tillhouse.llm.text import Sequences, extract_letters

UNDETERMINED = "und"

_FOLDS = 3

# Lower bounds on the cross-entropy variance components: (between texts, per character).
# Without them, a small or homogeneous sample would make every new text look like an outlier.
_MIN_VARIANCES = (0.01, 2.0)


@dataclass(frozen=True)
class Calibration:
    """Cross-entropy statistics estimated on held-out, in-distribution texts."""

    usual: np.ndarray
    variances: np.ndarray
    limit: float
    sharpness: float

    @classmethod
    def fit(
        cls,
        entropies: np.ndarray,
        lengths: np.ndarray,
        labels: np.ndarray,
        false_rejections: float,
    ) -> Calibration:
        """Fit on held-out texts, given each text's cross-entropy under every language model."""
        row_idx = np.arange(len(labels))
        label_entropy = entropies[row_idx, labels]
        medians = np.array(
            [
                np.median(label_entropy[labels == lang])
                for lang in range(entropies.shape[1])
            ]
        )
        residuals = label_entropy - medians[labels]
        terms = _variance_terms(lengths)
        variances = np.maximum(np.linalg.lstsq(terms, residuals**2)[0], _MIN_VARIANCES)
        z_threshold = max(
            np.quantile(residuals / np.sqrt(terms @ variances), 1 - false_rejections),
            NormalDist().inv_cdf(1 - false_rejections),
        )

        def log_loss(inverse_temperature: float) -> float:
            log_probs = _log_posteriors(entropies, lengths, inverse_temperature)
            # Add one uniformly labeled pseudo-example to avoid overconfidence on separable data.
            return -log_probs[row_idx, labels].sum() - log_probs.mean()

        return cls(
            medians,
            variances,
            z_threshold,
            min(np.geomspace(0.02, 20, 61), key=log_loss),
        )

    def rejects(
        self, entropy: np.ndarray, lengths: np.ndarray, predicted: np.ndarray
    ) -> np.ndarray:
        stddev = np.sqrt(_variance_terms(lengths) @ self.variances)
        return entropy - self.usual[predicted] > self.limit * stddev


@dataclass(frozen=True)
class LanguageIdentifier:
    languages: Sequence[str] = ()
    models: KneserNeyModels | None = None
    calibration: Calibration | None = None

    def describe(self, texts: list[str]) -> list[Sequence]:
        """Return each text's predicted language, confidence, cross-entropy and rejection flag."""
        if not self.languages:
            return [[value] * len(texts) for value in (UNDETERMINED, 0.0, None, True)]
        entropies, lengths = _cross_entropies(self.models, extract_letters(texts))
        predicted = entropies.argmin(axis=1)
        entropy = entropies.min(axis=1)
        is_empty = lengths == 0
        posteriors = np.exp(
            _log_posteriors(entropies, lengths, self.calibration.sharpness)
        )
        return [
            np.where(
                is_empty, UNDETERMINED, np.array(self.languages, object)[predicted]
            ),
            np.where(is_empty, 0.0, posteriors.max(axis=1).clip(0, 1)),
            np.where(is_empty, None, entropy),
            is_empty | self.calibration.rejects(entropy, lengths, predicted),
        ]


def fit_language_identifier(
    docs: DataFrame,
    order: int = 5,
    max_chars: int = 4_000_000,
    false_rejections: float = 0.002,
) -> LanguageIdentifier:
    """Train on documents that have a `doc_id`, a `lang` and a `text` with at least one letter.

    Whole texts are sampled, up to `max_chars` characters split evenly across languages. The
    rejection threshold is cross-validated for a false rejection rate of about `false_rejections`.
    """
    sample = sample_texts(docs, docs.selectExpr("doc_id", "lang AS label"), max_chars)
    return fit_on_executor(
        sample, partial(_fit, order=order, false_rejections=false_rejections)
    )


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Classify each full `text`, adding `lang_pred`, `score`, `cross_entropy` and `rejected`.

    Only letters are scored, ignoring case. `score` is the calibrated probability of `lang_pred`
    among the trained languages; ties are broken alphabetically. Rejected texts still report their
    closest language. If a text is null or has no letters, or the identifier is untrained, it is
    marked `und` and rejected, with score 0 and null cross-entropy. All rows are preserved,
    including duplicates, and existing columns with the output names are overwritten.
    """
    identifier_bc = docs.sparkSession.sparkContext.broadcast(identifier)
    schema = "lang_pred string, score double, cross_entropy double, rejected boolean"
    return annotate(docs, lambda texts: identifier_bc.value.describe(texts), schema)


def drop_rejected(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Filter out rows rejected by `identify_languages`, preserving the input columns."""
    predictions = identify_languages(
        docs.selectExpr("struct(*) AS doc", "text"), identifier
    )
    return predictions.where("NOT rejected").select("doc.*")


def _fit(
    texts: list[str], names: list[str], order: int, false_rejections: float
) -> LanguageIdentifier:
    has_letters = [any(map(str.isalpha, text)) for text in texts]
    symbols = [extract_letters([text]).values for text in compress(texts, has_letters)]
    if not symbols:
        return LanguageIdentifier()
    languages, labels = np.unique(
        list(compress(names, has_letters)), return_inverse=True
    )

    def select_sequences(mask: np.ndarray) -> Sequences:
        return Sequences.of(compress(symbols, mask))

    def fit_models(train_mask: np.ndarray | bool) -> KneserNeyModels:
        class_sequences = [
            select_sequences(train_mask & (labels == lang))
            for lang in range(len(languages))
        ]
        return KneserNeyModels(class_sequences, order)

    entropies = np.zeros((len(labels), len(languages)))
    lengths = np.zeros(len(labels))
    for fold in range(_FOLDS):
        held_out = np.arange(len(labels)) % _FOLDS == fold
        entropies[held_out], lengths[held_out] = _cross_entropies(
            fit_models(~held_out), select_sequences(held_out)
        )
    calibration = Calibration.fit(entropies, lengths, labels, false_rejections)
    return LanguageIdentifier(languages.tolist(), fit_models(True), calibration)


def _cross_entropies(
    models: KneserNeyModels, symbols: Sequences
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's cross-entropy per language (nats per character) and character count."""
    return (
        -models.log_likelihoods(symbols) / symbols.lengths.clip(1)[:, None],
        symbols.lengths,
    )


def _variance_terms(lengths: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(lengths)), 1 / lengths.clip(1)])


def _log_posteriors(
    entropies: np.ndarray, lengths: np.ndarray, inverse_temperature: float
) -> np.ndarray:
    """Return the log posterior of each language for each text.

    Characters are strongly correlated, so the logits scale with the square root of the length.
    """
    logits = -inverse_temperature * entropies * np.sqrt(lengths)[:, None]
    return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
