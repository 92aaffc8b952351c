"""Pack documents into training windows that each hold a target mixture of sources.

Each source is a token queue, and the queues are scheduled by deficit round-robin (Shreedhar and
Varghese, 1995). In each round, a queue is credited with its share of a window and emits as many
whole tokens as its credit covers. The remainder is its deficit, carried over to the next round.

Documents can be split at any token, so a queue's credit after any number of rounds can be computed
from the queue lengths alone. Each partition therefore derives its exact starting deficits without
waiting for earlier partitions, and tokens do not need to be shuffled for packing.

Any number of sources may be too small to contribute a useful run of tokens to every window. Each
accumulates its own deficit until it covers a run, and these runs share one queue, ordered by when
they become due. Spark computes that order and joins it to the documents of those sources.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import store
from tillhouse.llm.text import concat_ranges, text_chunks
from tillhouse.llm.tokens import Vocabulary
from tillhouse.operators.frames import union_all
from tillhouse.operators.running import running_sums

# Credit uses fixed-point integers so that all partitions compute exactly the same values.
CREDIT_PER_TOKEN = 1 << 12

_ID_TYPE = np.dtype("<u4")
_DOCUMENTS_PER_BATCH = 256
_RUNS_PER_PAGE = 1024
_UNBOUNDED_LENGTH = 1 << 62


@dataclass(frozen=True)
class RoundRobinSchedule:
    """A precomputed deficit round-robin schedule for queues of known lengths.

    There is one phase per set of non-empty queues: when a queue is exhausted, its share of the
    window is redistributed. Each phase stores its first round, each queue's cumulative credit at
    that point, and each queue's quantum. A queue emits tokens in multiples of its grain size.
    """

    lengths: np.ndarray
    grains: np.ndarray
    first_rounds: np.ndarray
    credits: np.ndarray
    quanta: np.ndarray

    @classmethod
    def over(
        cls,
        lengths: np.ndarray,
        weights: np.ndarray,
        window: int,
        grains: np.ndarray | int = 1,
    ) -> RoundRobinSchedule:
        """Build the schedule, serving zero-weight queues only after the others are exhausted.

        Every other queue gets at least one token per round, unless its grain size exceeds one.
        """
        grains = np.ones_like(lengths) * grains
        min_tokens = np.where(grains > 1, 1 / CREDIT_PER_TOKEN, 1)
        phases = []
        first_round = 0
        credit = np.zeros_like(lengths)
        while (remaining := (lengths * CREDIT_PER_TOKEN - credit).clip(0)).any():
            shares = (
                weights * (remaining > 0)
                if weights[remaining > 0].any()
                else remaining.astype(float)
            )
            is_active = shares > 0
            tokens = np.maximum(window * shares / shares.sum(), is_active * min_tokens)
            quanta = np.rint(tokens * CREDIT_PER_TOKEN).astype(np.int64)
            phases.append((first_round, credit, quanta))
            num_rounds = (-(-remaining[is_active] // quanta[is_active])).min()
            first_round = first_round + num_rounds
            credit = credit + num_rounds * quanta
        phases.append((first_round, credit, np.zeros_like(credit)))
        return cls(lengths, grains, *map(np.array, zip(*phases)))

    def sent_before(self, rounds: np.ndarray) -> np.ndarray:
        """Return how many tokens each queue has emitted before each round, one row per round."""
        phase = np.searchsorted(self.first_rounds, rounds, side="right") - 1
        elapsed = rounds - self.first_rounds[phase]
        credit = self.credits[phase] + elapsed[:, None] * self.quanta[phase]
        tokens = credit // CREDIT_PER_TOKEN
        return np.where(
            tokens < self.lengths, tokens - tokens % self.grains, self.lengths
        )

    def round_of(self, queues: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the round in which each queue emits the token at the given offset."""
        grain_ends = (offsets // self.grains[queues] + 1) * self.grains[queues]
        required_credit = (
            np.minimum(grain_ends, self.lengths[queues]) * CREDIT_PER_TOKEN
        )
        phase = (self.credits[:, queues] < required_credit).sum(axis=0) - 1
        shortfall = required_credit - self.credits[phase, queues]
        return self.first_rounds[phase] + (shortfall - 1) // self.quanta[phase, queues]

    def turns(
        self, queues: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> list[np.ndarray]:
        """Split queue ranges by round, returning input range indices, output offsets and sizes."""
        # Splitting by grain first skips rounds in which a queue only accumulates credit.
        steps = np.where(self.grains > 1, self.grains, _UNBOUNDED_LENGTH)
        range_idx, starts, ends = _split_ranges(starts, ends, steps[queues])
        queues = queues[range_idx]
        run_idx, rounds = _expand_ranges(
            self.round_of(queues, starts), self.round_of(queues, ends - 1)
        )
        before = self.sent_before(rounds)
        after = self.sent_before(rounds + 1)
        queue_idx = np.arange(len(run_idx)), queues[run_idx]
        already_served = np.arange(len(self.lengths)) < queues[run_idx, None]
        start = np.maximum(starts[run_idx], before[queue_idx])
        end = np.minimum(ends[run_idx], after[queue_idx])
        offset = (
            np.where(already_served, after, before).sum(axis=1)
            + start
            - before[queue_idx]
        )
        return [range_idx[run_idx], offset, end - start]


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    window: int = 4096,
    end_id: int = 2,
    mixture: Mapping[str, float] | None = None,
    least_run: int = 64,
) -> DataFrame:
    """Tokenize documents and split them into pieces that fill numbered windows without gaps.

    `mixture` maps sources to weights; unlisted sources are packed last. By default, each source is
    weighted by its share of the corpus, and one that would get fewer than `least_run` tokens per
    window accumulates credit for runs of that length. Rows with a null source are treated as one
    source. With or without `mixture`, every token is packed exactly once, and only the last window
    can be short. Input order is preserved within each source.

    Each piece has `doc_id`, `source`, `start` (token offset within the document), `length`,
    `doc_tokens`, `sequence_id`, `offset` (within that window) and `token_ids` (binary, unsigned
    32-bit little-endian). Each document ends with `end_id`, so null or empty text yields only that
    token. Duplicate rows and null ids are packed normally, and other columns are ignored.
    """
    if window < 1 or least_run < 1 or min((mixture or {}).values(), default=0) < 0:
        raise ValueError(
            "window and least_run must be positive, and no weight negative"
        )
    tokenized = store(_tokenize(docs, Path(tokenizer_file).read_text("utf-8"), end_id))
    token_counts = store(
        tokenized.groupBy("slice", "origin").agg(F.sum("doc_tokens").alias("tokens"))
    )

    weights = (
        dict(mixture) if mixture else _natural_mixture(token_counts, least_run / window)
    )
    source_names = F.lit(list(weights)).cast("array<string>")
    # All other sources share the last queue, so an accumulated run ends at the window boundary.
    shared_queue = len(weights)
    position = F.array_position(source_names, F.col("origin.source"))
    queued = token_counts.withColumn(
        "queue", F.when(position > 0, position - 1).otherwise(shared_queue)
    )
    totals = dict(queued.groupBy("queue").sum("tokens").collect())
    lengths = np.array(
        [totals.get(queue, 0) for queue in range(shared_queue + 1)], np.int64
    )
    shared_weight = 0.0 if mixture else lengths[shared_queue] / max(lengths.sum(), 1)
    grains = np.ones_like(lengths)
    if 0 < shared_weight < least_run / window:
        grains[shared_queue] = least_run
    schedule = RoundRobinSchedule.over(
        lengths, np.array([*weights.values(), shared_weight]), window, grains
    )

    cumulative = running_sums(queued, ["origin"], ["slice"], through=F.col("tokens"))
    partition_offsets = store(
        cumulative.selectExpr("slice", "origin", "queue", "through - tokens AS ahead")
    )
    with_offsets = tokenized.join(partition_offsets, ["slice", "origin"]).selectExpr(
        "doc_id", "origin", "queue", "ahead + place AS place", "doc_tokens", "ids"
    )
    is_shared = F.col("queue") == shared_queue
    shared_sources = (
        queued.where(is_shared).groupBy("origin").agg(F.sum("tokens").alias("tokens"))
    )
    if lengths[shared_queue] and shared_sources.count() > 1:
        shared_docs = _with_run_offsets(
            with_offsets.where(is_shared), shared_sources, least_run
        )
        with_offsets = union_all([with_offsets.where(~is_shared), shared_docs])
    else:
        with_offsets = with_offsets.withColumn(
            "run_places", F.lit(None).cast("array<long>")
        )
    with_offsets = with_offsets.selectExpr("* EXCEPT (origin)", "origin.source")

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _DOCUMENTS_PER_BATCH):
                yield _split_documents(
                    batch.slice(start, _DOCUMENTS_PER_BATCH),
                    schedule,
                    window,
                    least_run,
                )

    return with_offsets.mapInArrow(
        split_batches,
        "doc_id long, source string, start long, length long, doc_tokens long, "
        "sequence_id long, offset long, token_ids binary",
    )


def assemble_windows(
    pieces: DataFrame, window: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per window: `sequence_id`, `n_tokens` and `token_ids`.

    A short window is padded to full length, unless its length is a power of two.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "token_ids")))["token_ids"]
    windows = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.aggregate(parts, F.lit(b""), lambda acc, part: F.concat(acc, part)).alias(
            "token_ids"
        ),
    )
    pad_length = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        window - F.col("n_tokens")
    )
    padding = F.repeat(
        F.lit(np.array(pad_id, _ID_TYPE).tobytes().hex()), pad_length.cast("int")
    )
    return windows.withColumn("token_ids", F.concat("token_ids", F.unhex(padding)))


def _tokenize(docs: DataFrame, tokenizer_json: str, end_id: int) -> DataFrame:
    """Tokenize each document and add `place`, its token offset within its source and partition."""
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        Vocabulary(tokenizer_json)
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = broadcast_vocab.value.encoder
        end_token = encoder.packed([end_id])
        source_offsets = Counter()
        for batch in batches:
            for rows, texts in text_chunks(batch["text"], 1 << 20):
                ids = [encoder.encode(text) + end_token for text in texts]
                counts = [len(token_bytes) // len(end_token) for token_bytes in ids]
                offsets = []
                for source, count in zip(batch["source"][rows].to_pylist(), counts):
                    offsets.append(source_offsets[source])
                    source_offsets[source] += count
                passthrough = {name: batch[name][rows] for name in ("doc_id", "source")}
                yield pa.record_batch(
                    passthrough | {"place": offsets, "doc_tokens": counts, "ids": ids}
                )

    encoded = docs.selectExpr("bigint(doc_id)", "string(source)", "text").mapInArrow(
        encode_batches,
        "doc_id long, source string, place long, doc_tokens long, ids binary",
    )
    # Wrap the source in a struct to make the join key null-safe.
    keyed = encoded.withColumns(
        {"slice": F.spark_partition_id(), "origin": F.struct("source")}
    )
    return keyed.drop("source")


def _natural_mixture(token_counts: DataFrame, min_share: float) -> dict[str, float]:
    """Return the token shares of sources with at least `min_share`, which are few enough to collect."""
    total = token_counts.agg(F.sum("tokens")).first()[0] or 1
    shares = token_counts.groupBy("origin.source").agg(
        (F.sum("tokens") / total).alias("share")
    )
    return dict(sorted(shares.dropna().where(F.col("share") >= min_share).collect()))


def _schedule_runs(sources: DataFrame, least_run: int) -> DataFrame:
    """Split each source's tokens into runs and compute each run's shared-queue offset (`ahead`).

    Each source accrues credit in proportion to its token count. A hash-based jitter staggers the
    runs so that equal-sized or single-run sources do not all become due at once.
    """
    page_size = least_run * _RUNS_PER_PAGE
    jitter = f"pmod(xxhash64(origin), {1 << 32}) / {1 << 32}"
    runs = store(
        sources.selectExpr(
            "*", f"explode(sequence(0, tokens - 1, {page_size})) AS first"
        )
        .repartition("origin", "first")
        .selectExpr("*", f"least(tokens, first + {page_size}) - 1 AS last")
        .selectExpr(
            "origin", "tokens", f"explode(sequence(first, last, {least_run})) AS start"
        )
        .selectExpr("*", f"least({least_run}, tokens - start) AS size")
        .selectExpr("*", f"(start + size * {jitter}) / tokens AS due")
        .selectExpr("origin", f"start DIV {least_run} AS run", "size", "due")
    )
    cumulative = running_sums(runs, [], ["due", "origin", "run"], through=F.col("size"))
    return cumulative.selectExpr("origin", "run", "through - size AS ahead")


def _with_run_offsets(docs: DataFrame, sources: DataFrame, least_run: int) -> DataFrame:
    """Add `run_places`, the shared-queue start offsets of the runs that each document overlaps."""
    run_ids = (
        f"sequence(place DIV {least_run}, (place + doc_tokens - 1) DIV {least_run})"
    )
    run_offsets = store(
        docs.selectExpr("origin", "place", f"explode({run_ids}) AS run")
        .join(_schedule_runs(sources, least_run), ["origin", "run"])
        .groupBy("origin", "place")
        .agg(F.sort_array(F.collect_list("ahead")).alias("run_places"))
    )
    return docs.join(run_offsets, ["origin", "place"])


def _split_documents(
    docs: pa.RecordBatch, schedule: RoundRobinSchedule, window: int, least_run: int
) -> pa.RecordBatch:
    """Split documents at the boundaries of source runs, round-robin turns and windows."""
    queues, starts, sizes = (
        docs[name].to_numpy() for name in ("queue", "place", "doc_tokens")
    )
    has_runs = docs["run_places"].is_valid().to_numpy(zero_copy_only=False)
    run_doc_idx, run_starts, run_ends = _split_ranges(
        starts, starts + sizes, np.where(has_runs, least_run, _UNBOUNDED_LENGTH)
    )
    run_lengths = run_ends - run_starts
    is_shared = has_runs[run_doc_idx]
    run_starts[is_shared] = (
        docs["run_places"].flatten().to_numpy() + run_starts[is_shared] % least_run
    )

    run_idx, positions, lengths = schedule.turns(
        queues[run_doc_idx], run_starts, run_starts + run_lengths
    )
    turn_idx, sequence_ids = _expand_ranges(
        positions // window, (positions + lengths - 1) // window
    )
    offsets = (positions[turn_idx] - sequence_ids * window).clip(0)
    lengths = (
        np.minimum((positions + lengths)[turn_idx] - sequence_ids * window, window)
        - offsets
    )
    doc_idx = run_doc_idx[run_idx[turn_idx]]

    # Pieces are contiguous and in document order, so they can be slices of a single buffer.
    token_bytes = b"".join(docs["ids"].to_pylist())
    ids = np.frombuffer(token_bytes, f"u{len(token_bytes) // sizes.sum()}").astype(
        _ID_TYPE
    )
    bounds = np.append(0, lengths.cumsum())
    buffers = [
        None,
        pa.py_buffer((bounds * ids.itemsize).astype(np.int32)),
        pa.py_buffer(ids),
    ]
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_idx),
            "source": docs["source"].take(doc_idx),
            "start": bounds[:-1] - (sizes.cumsum() - sizes)[doc_idx],
            "length": lengths,
            "doc_tokens": sizes[doc_idx],
            "sequence_id": sequence_ids,
            "offset": offsets,
            "token_ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
        }
    )


def _split_ranges(
    starts: np.ndarray, ends: np.ndarray, steps: np.ndarray
) -> list[np.ndarray]:
    """Split each range at multiples of its step, returning input range indices, starts and ends."""
    range_idx, block_idx = _expand_ranges(starts // steps, (ends - 1) // steps)
    block_starts = block_idx * steps[range_idx]
    return [
        range_idx,
        block_starts.clip(starts[range_idx]),
        np.minimum(block_starts + steps[range_idx], ends[range_idx]),
    ]


def _expand_ranges(
    starts: np.ndarray, inclusive_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand inclusive ranges into parallel arrays of range indices and values."""
    counts = inclusive_ends - starts + 1
    return np.repeat(np.arange(len(counts)), counts), concat_ranges(starts, counts)
