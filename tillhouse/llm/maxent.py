"""A hashed maximum-entropy language model with a class-factored softmax.

See Mikolov et al., "Strategies for Training Large Scale Neural Network Language Models" (2011).
The n-grams and skip-grams preceding a token are hashed to rows of a single weight table. Summing
those rows gives a softmax over classes, and hashing the same features with the class gives a
softmax over its outputs. The most frequent words have dedicated outputs. All other words share
outputs bucketed by suffix, in proportion to their counts, so any vocabulary size is supported.

Each task runs stochastic gradient descent on its partition, and Spark averages the updates after
each round (McDonald, Hall and Mann, 2010). Words are identified by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import annotate, store
from tillhouse.llm.hashing import GOLDEN_GAMMA, SortedHashIndex, hash_rows, mix64
from tillhouse.llm.text import Sequences, split_on_whitespace, text_chunks

# WIDTH classes of WIDTH outputs each. The first half are suffix buckets; the rest are common words.
WIDTH = 32
ENDINGS = COMMON_WORDS = WIDTH * WIDTH // 2
END_TOKEN = 0
PSEUDO_COUNT = 0.5

# Context offsets for each feature: a bigram, a trigram and two skip-bigrams.
FEATURES = ((1,), (1, 2), (2,), (3,))
_NGRAM_ORDER = 1 + max(map(max, FEATURES))

# Cap factors so that a count multiplied by one factor per feature does not overflow float32.
_MAX_FACTOR = 20_000.0

_BATCH_TOKENS = 2048
_UPDATE_PARTS = 64
_UPDATES_PER_TASK = 256
_UPDATE_SCHEMA = "part int, tokens long, update binary"


@dataclass(frozen=True)
class WordTable:
    """Lookup table of counts and output ids for frequent words, broadcast to avoid a join."""

    hashes: SortedHashIndex
    counts: np.ndarray
    outputs: np.ndarray

    def look_up(self, tokens: Sequences) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's count (0 if absent) and a row of its context words and output id.

        Context words are full hashes, zero-padded at the start of a text. Output ids are 1-based.
        """
        indices = self.hashes.find(tokens.values)
        outputs = np.maximum(
            self.outputs.take(indices), (tokens.values % ENDINGS).astype(np.uint16)
        )
        ngrams = tokens.ngrams(_NGRAM_ORDER)
        ngrams[:, -1] = outputs + 1
        return self.counts.take(indices), ngrams


@dataclass(frozen=True)
class Softmax:
    """Class-factored softmax that reduces to the outputs' unigram prior when all weights are zero.

    `factors` stores exponentiated weights, so unnormalized probabilities are simple products.
    """

    masses: np.ndarray
    factors: np.ndarray

    def log_probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the log-probability (natural log) of each row's output given its context."""
        log_probs = np.zeros(len(ngrams))
        for start in range(0, len(ngrams), _BATCH_TOKENS):
            batch = slice(start, start + _BATCH_TOKENS)
            for _, scores, targets in self._levels(ngrams[batch]):
                totals = scores @ np.ones(WIDTH, np.float32)
                target_scores = scores.take(np.arange(0, scores.size, WIDTH) + targets)
                log_probs[batch] += np.log(target_scores) - np.log(totals)
        return log_probs

    def descend(
        self, ngrams: np.ndarray, update_counts: np.ndarray, rate: float
    ) -> None:
        """Run one SGD pass in place. Weight rows with higher `update_counts` take smaller steps.

        The gradient is the one-hot target minus the predicted distribution. A single sample is an
        unbiased estimate of the latter, so each step updates two weights instead of the whole row.
        """
        rng = np.random.default_rng(len(ngrams))
        ngrams = np.ascontiguousarray(ngrams).take(rng.permutation(len(ngrams)), axis=0)
        factors = self.factors.reshape(-1)
        cumsum_matrix = np.tril(np.ones((WIDTH, WIDTH), np.float32))
        for start in range(0, len(ngrams), _BATCH_TOKENS):
            for row_idx, scores, targets in self._levels(
                ngrams[start : start + _BATCH_TOKENS]
            ):
                cumulative = cumsum_matrix @ scores.T
                draws = cumulative[-1] * rng.random(len(scores), np.float32)
                sampled = (
                    (cumulative[:-1] <= draws)
                    .view(np.uint8)
                    .sum(axis=0, dtype=np.uint8)
                )
                old_counts = update_counts.take(row_idx, mode="clip")
                np.add.at(update_counts, row_idx.ravel(), 1)
                new_counts = update_counts.take(row_idx, mode="clip")
                # Damp updates to rows shared by many tokens in the batch to avoid overshooting.
                damping = (new_counts - old_counts).astype(np.float32) / 2
                steps = 1 / (
                    np.sqrt(new_counts + 16, dtype=np.float32) / np.float32(rate)
                    + damping
                )
                row_offsets = row_idx * WIDTH
                multipliers = np.exp(steps).ravel()
                np.multiply.at(factors, (row_offsets + targets).ravel(), multipliers)
                np.divide.at(factors, (row_offsets + sampled).ravel(), multipliers)
        factors.clip(1 / _MAX_FACTOR, _MAX_FACTOR, out=factors)

    def _levels(
        self, ngrams: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (weight row indices, unnormalized probabilities, targets) for each softmax level.

        The first level predicts the class, and the second the output within that class.
        """
        classes, within_class_idx = np.divmod(ngrams[:, -1].astype(np.int64) - 1, WIDTH)
        features = np.empty((len(FEATURES), len(ngrams)), np.uint64)
        for i, offsets in enumerate(FEATURES):
            features[i] = i + 1
            for offset in offsets:
                features[i] = features[i] * GOLDEN_GAMMA + ngrams[:, -1 - offset]
        features = mix64(features)

        masses = self.masses.reshape(WIDTH, WIDTH).astype(np.float32)
        within_class_features = (features + classes.view(np.uint64)) * GOLDEN_GAMMA
        for hashes, prior, targets in (
            (features, masses.sum(axis=1), classes),
            (
                within_class_features,
                masses.take(classes, axis=0, mode="clip"),
                within_class_idx,
            ),
        ):
            row_idx = (hashes >> 65 - len(self.factors).bit_length()).view(np.int64)
            # Indices are always in range; "clip" is just NumPy's cheapest bounds-checking mode.
            scores = self.factors.take(row_idx[0], axis=0, mode="clip")
            for feature_rows in row_idx[1:]:
                scores *= self.factors.take(feature_rows, axis=0, mode="clip")
            scores *= prior
            yield row_idx, scores, targets


@dataclass(frozen=True)
class MaxentModel:
    """A fixed-size model, plus the full `vocabulary` as a DataFrame of `token` and `count`."""

    words: WordTable
    softmax: Softmax
    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int


def fit_maxent_model(
    docs: DataFrame,
    hash_bits: int = 16,
    rounds: int = 3,
    rate: float = 0.15,
    table_words: int = 1 << 18,
) -> MaxentModel:
    """Build the vocabulary and train on all tokens in `text`. Null texts are treated as empty.

    Each of the `rounds` trains on a disjoint subset of the texts. The weight table has
    2 ** `hash_bits` rows. At most `table_words` word counts are broadcast; this is only an
    optimization, since the remaining counts are fetched with a join.
    """
    texts = docs.select("text")
    vocabulary = store(
        texts.mapInArrow(_count_tokens, "token long, count long")
        .groupBy("token")
        .agg(F.sum("count").alias("count"))
    )
    # Safe to collect: the number of distinct counts is at most about sqrt(total tokens).
    count_histogram = vocabulary.groupBy("count").agg(F.count("*")).collect()
    counts, n_words = (
        np.array(sorted(count_histogram, reverse=True), np.int64).reshape(-1, 2).T
    )
    count_cutoff = int(counts[n_words.cumsum() > table_words].max(initial=0))
    frequent_words = vocabulary.where(F.col("count") > count_cutoff).toArrow()
    word_table, masses = _assign_outputs(vocabulary, frequent_words)

    softmax = Softmax(masses, np.ones((1 << hash_bits, WIDTH), np.float32))
    for round_idx in range(rounds):
        round_texts = texts.where(
            F.pmod(F.xxhash64("text"), F.lit(rounds)) == round_idx
        )
        softmax = _train_round(
            round_texts, word_table, softmax, rate / np.sqrt(round_idx + 1)
        )
    return MaxentModel(
        word_table, softmax, vocabulary, int(counts @ n_words), int(n_words.sum())
    )


def score_texts(docs: DataFrame, model: MaxentModel) -> DataFrame:
    """Replace `text` with `n_tokens`, `n_known`, `train_tokens`, `base_score` and `score`.

    Text is split on ASCII whitespace, A-Z is lowercased and an end token is appended. A null or
    empty text has only the end token. `score` is the model's log10 probability of the full text,
    and `base_score` is that of a unigram baseline with add-0.5 smoothing. All rows are preserved,
    including duplicates, and existing columns with the output names are overwritten.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast((model.words, model.softmax))

    def score_batch(texts: list[str]) -> list:
        (word_table, softmax), tokens = model_bc.value, tokenize(texts)
        counts, ngrams = word_table.look_up(tokens)
        outputs = ngrams[:, -1].astype(np.int64) - 1
        log_ratios = softmax.log_probabilities(ngrams) - np.log(softmax.masses).take(
            outputs
        )
        count_adjustments = tokens.sum(np.log10(1 + counts / PSEUDO_COUNT))
        return [
            tokens.lengths,
            tokens.sum(log_ratios) / np.log(10),
            count_adjustments,
            tokens.where(counts == 0).to_arrow(),
        ]

    # Pack passthrough columns into a struct to avoid name collisions with intermediate columns.
    packed_docs = docs.selectExpr("struct(0 AS text, * EXCEPT (text)) AS doc", "text")
    # Both scores first treat each token as out-of-vocabulary, then add an adjustment for its count.
    partial_scores = annotate(
        packed_docs,
        score_batch,
        "n long, context double, gain double, rare array<long>",
    )
    partial_scores = store(
        partial_scores.drop("text").withColumn("row", F.monotonically_increasing_id())
    )
    rare_token_stats = (
        partial_scores.selectExpr("row", "explode(rare) AS token")
        .join(model.vocabulary, "token")
        .groupBy("row")
        .agg(
            F.count("*").alias("known"),
            F.sum(F.log10(1 + F.col("count") / PSEUDO_COUNT)).alias("more"),
        )
    )
    smoothed_total = model.train_tokens + PSEUDO_COUNT * (model.distinct_tokens + 1)
    log_count_sum = F.expr("gain + nvl(more, 0)") + F.col("n") * float(
        np.log10(PSEUDO_COUNT)
    )
    output_columns = {
        "n_tokens": F.col("n"),
        "n_known": F.expr("n - size(rare) + nvl(known, 0)"),
        "train_tokens": F.lit(model.train_tokens).cast("long"),
        "base_score": log_count_sum - F.col("n") * float(np.log10(smoothed_total)),
        "score": log_count_sum + F.col("context"),
    }
    doc = F.col("doc")
    for name, value in output_columns.items():
        doc = doc.withField(name, value)
    return (
        partial_scores.join(rare_token_stats, "row", "left")
        .select(doc.alias("doc"))
        .select("doc.*")
        .drop("text")
    )


def tokenize(texts: list[str]) -> Sequences:
    """Convert each text to word hashes followed by an end token.

    The low bits of each hash encode a suffix bucket derived from the word's last three characters.
    """
    words = split_on_whitespace(texts)
    suffix_idx = np.maximum(
        words.ends[:, None] - np.arange(1, 4), words.starts[:, None]
    )
    suffix_buckets = hash_rows(words.characters.values.take(suffix_idx)) % ENDINGS
    hashes = words.hashes.values
    offsets = words.hashes.offsets
    tokens = np.insert(
        hashes - hashes % ENDINGS + suffix_buckets, offsets[1:], END_TOKEN
    )
    return Sequences(tokens, offsets + np.arange(len(offsets)))


def _tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Sequences]:
    return (
        tokenize(texts) for batch in batches for _, texts in text_chunks(batch["text"])
    )


def _rebatch_arrays(
    arrays: Iterable[np.ndarray], target_rows: int
) -> Iterator[np.ndarray]:
    """Concatenate arrays into blocks of approximately `target_rows` rows."""
    buffer, buffered_rows = [], 0
    for array in arrays:
        buffer.append(array)
        buffered_rows += len(array)
        if buffered_rows >= target_rows:
            yield np.concatenate(buffer)
            buffer, buffered_rows = [], 0
    if buffer:
        yield np.concatenate(buffer)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in _rebatch_arrays(
        (tokens.values for tokens in _tokenize_batches(batches)), 1 << 21
    ):
        tokens, counts = np.unique(block.view(np.int64), return_counts=True)
        yield pa.record_batch({"token": tokens, "count": counts})


def _assign_outputs(
    vocabulary: DataFrame, frequent_words: pa.Table
) -> tuple[WordTable, np.ndarray]:
    """Assign outputs and classes to the top words by rank, and sum smoothed counts per output."""
    top_words = (
        vocabulary.orderBy(F.desc("count"), "token").limit(COMMON_WORDS).toArrow()
    )
    tokens, counts = (
        column.to_numpy()
        for column in pa.concat_tables([top_words, frequent_words]).columns
    )
    hashes, first_idx = np.unique(tokens.view(np.uint64), return_index=True)
    outputs = np.where(first_idx < len(top_words), ENDINGS + first_idx, 0)
    # Append zeros as sentinels for lookup misses (index -1).
    word_table = WordTable(
        SortedHashIndex(hashes),
        np.append(counts[first_idx], 0),
        np.append(outputs, 0).astype(np.uint16),
    )

    # Each suffix bucket gets a pseudo-count for its out-of-vocabulary words.
    masses = np.repeat([PSEUDO_COUNT, 0], [ENDINGS, COMMON_WORDS])
    by_suffix = vocabulary.groupBy(F.pmod("token", F.lit(ENDINGS)))
    for bucket, mass in by_suffix.agg(F.sum(F.col("count") + PSEUDO_COUNT)).collect():
        masses[bucket] += mass
    top_word_masses = counts[: len(top_words)] + PSEUDO_COUNT
    np.subtract.at(masses, tokens[: len(top_words)] % ENDINGS, top_word_masses)
    masses[ENDINGS : ENDINGS + len(top_words)] = top_word_masses
    return word_table, masses


def _train_round(
    texts: DataFrame, word_table: WordTable, softmax: Softmax, rate: float
) -> Softmax:
    """Run SGD from `softmax` on each partition and return it with the averaged updates applied."""
    model_bc = texts.sparkSession.sparkContext.broadcast((word_table, softmax))

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, initial_model = model_bc.value
        local_model = replace(initial_model, factors=initial_model.factors.copy())
        update_counts = np.zeros(len(local_model.factors), np.int64)
        n_tokens = 0
        for ngrams in _rebatch_arrays(
            (table.look_up(tokens)[1] for tokens in _tokenize_batches(batches)), 1 << 19
        ):
            local_model.descend(ngrams, update_counts, rate)
            n_tokens += len(ngrams)
        if n_tokens:
            weight_deltas = np.log(local_model.factors / initial_model.factors)
            for shard_id, update in enumerate(
                np.array_split(weight_deltas, _UPDATE_PARTS)
            ):
                yield _serialize_update(shard_id, n_tokens, update)

    updates = texts.mapInArrow(train_partition, _UPDATE_SCHEMA)
    # Aggregate in two stages so that no single task receives a shard from every partition.
    bucketed = updates.withColumn(
        "some", F.expr(f"spark_partition_id() DIV {_UPDATES_PER_TASK}")
    )
    averages = bucketed.groupBy("part", "some").applyInArrow(
        _average_updates, _UPDATE_SCHEMA
    )
    averages = averages.groupBy("part").applyInArrow(_average_updates, _UPDATE_SCHEMA)
    factors = softmax.factors.copy()
    shards = np.array_split(factors, _UPDATE_PARTS)
    for shard_id, _, update in store(averages).collect():
        delta = np.frombuffer(update, np.float16).reshape(-1, WIDTH)
        shards[shard_id] *= np.exp(delta, dtype=np.float32)
    model_bc.destroy()
    return replace(softmax, factors=factors)


def _average_updates(updates: pa.Table) -> pa.Table:
    """Average the updates to one shard of the weight table, weighted by token count."""
    n_tokens = updates["tokens"].to_numpy()
    deltas = (
        np.frombuffer(update.as_buffer(), np.float16) for update in updates["update"]
    )
    mean = sum(
        weight * delta for weight, delta in zip(n_tokens / n_tokens.sum(), deltas)
    )
    return pa.Table.from_batches(
        [_serialize_update(updates["part"][0].as_py(), n_tokens.sum(), mean)]
    )


def _serialize_update(
    shard_id: int, n_tokens: int, update: np.ndarray
) -> pa.RecordBatch:
    payload = update.astype(np.float16).tobytes()
    return pa.record_batch(
        {"part": np.int32([shard_id]), "tokens": [n_tokens], "update": [payload]}
    )
