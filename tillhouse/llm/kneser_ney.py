"""Per-class interpolated Kneser-Ney n-gram models, stored in shared sorted hash arrays.

See Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling" (1998).
Each order has one array of n-gram hashes and one of context hashes, with a column of values for
each class, so a single lookup scores a symbol under all the models.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from tillhouse.llm.hashing import SortedHashIndex, hash_rows
from tillhouse.llm.text import Sequences

_SYMBOLS_AT_ONCE = 1 << 16


@dataclass(frozen=True)
class NgramCounts:
    """Distinct n-grams of one order, sorted by hash, with one column of counts per class.

    The highest order stores raw counts. Lower orders store continuation counts: the number of
    distinct preceding symbols.
    """

    hashes: np.ndarray
    counts: np.ndarray
    context_hashes: np.ndarray
    context: np.ndarray
    suffix_hashes: np.ndarray

    def by_context(self, values: np.ndarray) -> np.ndarray:
        """Sum per-n-gram values by context."""
        n_contexts = len(self.context_hashes)
        return np.column_stack(
            [np.bincount(self.context, column, n_contexts) for column in values.T]
        )


# Splits each order's counts into (discounted counts, backoff mass), lowest order first.
Discounting = Callable[[Sequence[NgramCounts]], Iterable[tuple[np.ndarray, np.ndarray]]]


def absolute_discount(counts: np.ndarray) -> np.ndarray:
    """Estimate each column's discount as n1 / (n1 + 2 n2), smoothed to lie strictly in (0, 1)."""
    n1 = (counts == 1).sum(axis=0) + 1
    n2 = (counts == 2).sum(axis=0) + 1
    return n1 / (n1 + 2 * n2)


def separate_counts(
    orders: Sequence[NgramCounts],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Apply absolute discounting to each class independently."""
    for order in orders:
        backoff_mass = np.minimum(order.counts, absolute_discount(order.counts))
        yield order.counts - backoff_mass, backoff_mass


@dataclass(frozen=True)
class _NgramTable:
    grams: SortedHashIndex
    log_probabilities: np.ndarray
    contexts: SortedHashIndex
    log_backoffs: np.ndarray


class KneserNeyModels:
    """One model per class, over a shared vocabulary with a single out-of-vocabulary symbol."""

    def __init__(
        self,
        class_sequences: Sequence[Sequences],
        order: int,
        discounting: Discounting = separate_counts,
    ):
        """Fit the models on each class's sequences. Symbols must be non-zero."""
        orders = _count(class_sequences, order)
        self._classes = len(class_sequences)
        self._uniform = 1 / (len(orders[0].hashes) + 1)
        self._tables = []
        ngram_index = probs = None
        for counts, (discounted, backoff_mass) in zip(orders, discounting(orders)):
            totals = counts.by_context(discounted + backoff_mass)
            # Use a backoff weight of 1 for contexts that do not occur in a class.
            is_unseen = totals == 0
            backoffs = (counts.by_context(backoff_mass) + is_unseen) / (
                totals + is_unseen
            )
            lower_order_probs = self._uniform
            if ngram_index is not None:
                lower_order_probs = probs[ngram_index.find(counts.suffix_hashes)]
            probs = discounted / (totals + is_unseen)[counts.context]
            probs += backoffs[counts.context] * lower_order_probs
            ngram_index = SortedHashIndex(counts.hashes)
            context_index = SortedHashIndex(counts.context_hashes)
            self._tables.append(
                _NgramTable(
                    ngram_index,
                    _log_with_sentinel_row(probs),
                    context_index,
                    _log_with_sentinel_row(backoffs),
                )
            )

    def log_likelihoods(self, sequences: Sequences) -> np.ndarray:
        """Return each sequence's log-likelihood (natural log), with one column per class."""
        totals = np.zeros((len(sequences), self._classes))
        for block in _ngram_blocks(sequences, len(self._tables)):
            totals += block.sum(self.log_probabilities(block.values))
        return totals

    def log_probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the log-probability of each n-gram's last symbol given its context."""
        if not ngrams.size:
            return np.full(
                (len(ngrams), self._classes), np.log(self._uniform), np.float32
            )
        table = self._tables[ngrams.shape[1] - 1]
        indices = table.grams.find(hash_rows(ngrams))
        log_probs = table.log_probabilities.take(indices, axis=0)
        missing = np.flatnonzero(indices < 0)
        unseen = ngrams[missing]
        backoffs = table.log_backoffs.take(
            table.contexts.find(hash_rows(unseen[:, :-1])), axis=0
        )
        log_probs[missing] = backoffs + self.log_probabilities(unseen[:, 1:])
        return log_probs


def _log_with_sentinel_row(values: np.ndarray) -> np.ndarray:
    """Return the log of `values`, with a row of zeros appended for lookup misses (index -1)."""
    return np.pad(np.log(values).astype(np.float32), ((0, 1), (0, 0)))


def _count(class_sequences: Sequence[Sequences], order: int) -> list[NgramCounts]:
    """Compute the n-gram counts for every order, lowest first."""
    class_counts = [_count_ngrams(sequences, order) for sequences in class_sequences]
    orders = []
    while class_counts[0][0].shape[1]:
        ngrams, _ = _unique_rows_with_counts(
            np.concatenate([rows for rows, _ in class_counts])
        )
        hashes = hash_rows(ngrams)
        counts = np.zeros((len(ngrams), len(class_sequences)), np.int32)
        for class_idx, (rows, row_counts) in enumerate(class_counts):
            counts[np.searchsorted(hashes, hash_rows(rows)), class_idx] = row_counts
        context_hashes, context_idx = np.unique(
            hash_rows(ngrams[:, :-1]), return_inverse=True
        )
        orders.append(
            NgramCounts(
                hashes, counts, context_hashes, context_idx, hash_rows(ngrams[:, 1:])
            )
        )
        class_counts = [
            _unique_rows_with_counts(rows[:, 1:]) for rows, _ in class_counts
        ]
    return orders[::-1]


def _ngram_blocks(sequences: Sequences, order: int) -> Iterator[Sequences]:
    """Yield the n-grams of all sequences in bounded-size blocks, regardless of sequence length."""
    for start in range(0, len(sequences.values), _SYMBOLS_AT_ONCE):
        overlap = min(start, order - 1)
        values = sequences.values[start - overlap : start + _SYMBOLS_AT_ONCE]
        offsets = (sequences.offsets - start + overlap).clip(0, len(values))
        yield Sequences(
            Sequences(values, offsets).ngrams(order)[overlap:],
            (offsets - overlap).clip(0),
        )


def _count_ngrams(sequences: Sequences, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams and their counts, deduplicating per block to limit memory use."""
    ngrams = np.zeros((0, order), sequences.values.dtype)
    counts = np.zeros(0)
    for block in _ngram_blocks(sequences, order):
        merged = np.concatenate([ngrams, block.values])
        _, first_idx, inverse = np.unique(
            hash_rows(merged), return_index=True, return_inverse=True
        )
        ngrams = merged[first_idx]
        counts = np.bincount(inverse, np.append(counts, np.ones(len(block.values))))
    return ngrams, counts


def _unique_rows_with_counts(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows, sorted by hash, and their counts."""
    _, first_idx, counts = np.unique(
        hash_rows(rows), return_index=True, return_counts=True
    )
    return rows[first_idx], counts
