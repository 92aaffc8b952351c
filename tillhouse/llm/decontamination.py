"""Detect benchmark contamination in documents using approximate word-level matching.

Items are grouped into length classes, each with its own window size. Every window of an item is
embedded with random walks and indexed by locality-sensitive hash (LSH) keys sampled from the
embedding. Sliding windows over each document are hashed the same way, and collisions are verified
by exact edit distance. Windows are slightly shorter than the items, so even with a stride of
several words at least one falls inside any occurrence.
"""

from __future__ import annotations

import math
import pickle
import random
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.edit_distance import RandomWalkHasher, find_closest_passage
from tillhouse.llm.frames import annotate, store
from tillhouse.llm.hashing import SortedHashIndex
from tillhouse.llm.text import Sequences, plain_words, concat_ranges
from tillhouse.operators.frames import union_all
from tillhouse.operators.running import running_sums

_LEAKS_TYPE = "array<struct<item_id: long, edit_distance: int, start: long, end: long>>"

# Minimum word count of each length class. All longer items use the last class's window size.
_LENGTH_CLASS_MIN_WORDS = (1, 2, 3, 4, 6, 9, 14, 21, 32, 48)

_RECALL_TRIALS = 500
_MAX_WALKS = 512
_PART_BYTES = 1 << 16


@dataclass(frozen=True)
class BenchmarkItem:
    item_id: int | None
    words: list[int]
    max_edits: int


class WindowIndex:
    """LSH index over the sliding windows of the items in one length class."""

    def __init__(self, items: Sequence[BenchmarkItem], min_words: int, recall: float):
        self.items = items
        self.stride = max(min_words // 4, 1)
        window = min_words - self.stride + 1
        self.hasher = RandomWalkHasher.create(
            window, _walks_needed(items, window, self.stride, recall)
        )

        words = _to_word_sequences(item.words for item in items)
        item_indices, starts = _sliding_windows(words, window, 1)
        keys = self.hasher.keys(words.values, starts).ravel()
        unique_keys, bucket_indices = np.unique(keys, return_inverse=True)
        postings = np.unique(
            bucket_indices * len(items) + np.resize(item_indices, len(keys))
        )
        buckets, members = np.divmod(postings, len(items))
        self._buckets = SortedHashIndex(unique_keys)
        self._members = Sequences.of_lengths(
            members.astype(np.int32), np.bincount(buckets)
        )
        # Almost all document keys miss the index; a prefilter on the leading bits rejects most.
        self._shift = 64 - min(len(unique_keys).bit_length() + 5, 26)
        self._occupied = np.zeros(1 << 64 - self._shift, bool)
        self._occupied[unique_keys >> self._shift] = True

    def collisions(self, texts: Sequences) -> dict[tuple[int, int], set[int]]:
        """Map (text index, item index) to the word offsets of the text's colliding windows."""
        text_indices, starts = _sliding_windows(texts, self.hasher.window, self.stride)
        keys = self.hasher.keys(texts.values, starts).ravel()
        candidates = np.flatnonzero(
            self._occupied.take((keys >> self._shift).view(np.int64))
        )
        buckets = self._buckets.find(keys[candidates])
        starts_by_pair = defaultdict(set)
        for key_idx, bucket in zip(
            candidates[buckets >= 0].tolist(), buckets[buckets >= 0].tolist()
        ):
            window_idx = key_idx % len(starts)
            text_idx = int(text_indices[window_idx])
            for item_idx in self._members[bucket].tolist():
                starts_by_pair[text_idx, item_idx].add(
                    int(starts[window_idx] - texts.offsets[text_idx])
                )
        return starts_by_pair


@dataclass(frozen=True)
class _IndexBlock:
    """Indexes for one block of items, serialised by the build task for use in search tasks."""

    packed: bytes

    @classmethod
    def of(cls, indexes: list[WindowIndex]) -> _IndexBlock:
        return cls(zlib.compress(pickle.dumps(indexes), 1))

    @cached_property
    def indexes(self) -> list[WindowIndex]:
        return pickle.loads(zlib.decompress(self.packed))


def mark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edit_share: float = 0.1,
    recall: float = 0.95,
    block_words: int = 100_000,
) -> DataFrame:
    """Add a `leaks` column of the `benchmark` items (`item_id`, `text`) found anywhere in `text`.

    Words are case-insensitive alphanumeric runs. An item matches if inserting, deleting or
    substituting at most `max_edit_share` of its words yields a passage of the text. Each leak holds
    the `item_id`, the closest passage's `edit_distance`, and its `start` and `end` character
    offsets. Passages beyond the edit limit are never reported, exact matches always are, and
    matches at the limit are reported with probability `recall`.

    Null or empty texts have no leaks, items without words never match, and duplicate items count
    once. All rows are preserved, including duplicates, and an existing `leaks` column is replaced.
    Executors index the items in blocks of about `block_words` words, broadcast one at a time. Each
    block scans the texts once and retains only its matches. The first block annotates the rows
    directly, and matches from the remaining blocks are joined back.
    """
    if not 0 <= max_edit_share < 1 or not 0 < recall < 1:
        raise ValueError("max_edit_share and recall must lie between 0 and 1")

    blocks = _build_index_blocks(benchmark, max_edit_share, recall, block_words)
    broadcast = docs.sparkSession.sparkContext.broadcast
    rows = docs.drop("leaks").selectExpr("struct(*) AS doc", "text")
    annotated = _annotate_block_leaks(
        rows, broadcast(next(blocks, _IndexBlock.of([])))
    ).drop("text")
    if block_leaks := [_leaks_by_text(docs, broadcast(block)) for block in blocks]:
        annotated = _join_leaks(annotated, union_all(block_leaks))
    return annotated.select("doc.*", F.sort_array("leaks").alias("leaks"))


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, **settings: float
) -> DataFrame:
    """Return the rows in which `mark_leaks` finds no leaks, preserving all input columns."""
    annotated = mark_leaks(
        docs.selectExpr("struct(*) AS doc", "text"), benchmark, **settings
    )
    return annotated.where("size(leaks) = 0").select("doc.*")


def find_leaks(texts: list[str], indexes: Sequence[WindowIndex]) -> list[list[tuple]]:
    """Return (item id, edit distance, start, end) for every item found in each text."""
    words = plain_words(texts)
    leaks = [[] for _ in texts]
    for index in indexes:
        for (text_idx, item_idx), window_starts in index.collisions(
            words.hashes
        ).items():
            item = index.items[item_idx]
            passages = _verify_candidate_passages(
                item, words.hashes[text_idx], window_starts, index.hasher.window
            )
            if closest := min(passages, default=None):
                distance, start, end = closest
                word_base = words.hashes.offsets[text_idx]
                char_base = words.characters.offsets[text_idx]
                span = (
                    words.starts[word_base + start] - char_base,
                    words.ends[word_base + end - 1] - char_base,
                )
                leaks[text_idx].append((item.item_id, distance, *span))
    return leaks


def _annotate_block_leaks(rows: DataFrame, block: Broadcast) -> DataFrame:
    return annotate(
        rows,
        lambda chunk: [find_leaks(chunk, block.value.indexes)],
        f"leaks {_LEAKS_TYPE}",
    )


def _leaks_by_text(docs: DataFrame, block: Broadcast) -> DataFrame:
    """Materialise a block's distinct (text `digest`, `leak`) rows, then destroy its broadcast."""
    contaminated = _annotate_block_leaks(docs.select("text"), block).where(
        "size(leaks) > 0"
    )
    leaks = contaminated.selectExpr(
        "sha2(text, 256) AS digest", "explode(leaks) AS leak"
    )
    stored = store(leaks.distinct())
    block.destroy()
    return stored


def _join_leaks(annotated: DataFrame, leaks: DataFrame) -> DataFrame:
    """Join in more leaks, materialised first so Spark can handle join skew from duplicate texts."""
    leaks_by_digest = store(
        leaks.groupBy("digest").agg(F.collect_list("leak").alias("more"))
    )
    joined = annotated.join(
        leaks_by_digest, F.sha2("doc.text", 256) == F.col("digest"), "left"
    )
    return joined.selectExpr("doc", "concat(leaks, nvl(more, array())) AS leaks")


def _build_index_blocks(
    benchmark: DataFrame, max_edit_share: float, recall: float, block_words: int
) -> Iterator[_IndexBlock]:
    """Build all index blocks in parallel on executors, then collect them one at a time."""

    def build_block(rows: pa.Table) -> pa.Table:
        items = []
        for item_id, hashes in zip(rows["item_id"].to_pylist(), rows["words"]):
            words = hashes.values.to_numpy().view(np.uint64).tolist()
            items.append(
                BenchmarkItem(item_id, words, int(len(words) * max_edit_share + 1e-9))
            )
        packed = _IndexBlock.of(_index_by_length_class(items, recall)).packed
        starts = list(range(0, len(packed), _PART_BYTES))
        parts = [packed[start : start + _PART_BYTES] for start in starts]
        block_ids = pa.repeat(rows["block"][0], len(parts))
        return pa.table({"block": block_ids, "start": starts, "part": parts})

    grouped = _assign_item_blocks(benchmark, block_words).groupBy("block")
    index_parts = store(
        grouped.applyInArrow(build_block, "block long, start long, part binary")
    )
    for (block_id,) in sorted(index_parts.where("start = 0").select("block").collect()):
        parts = sorted(index_parts.where(F.col("block") == block_id).collect())
        yield _IndexBlock(b"".join(row.part for row in parts))


def _assign_item_blocks(benchmark: DataFrame, block_words: int) -> DataFrame:
    """Tokenise items and assign blocks in length order, so each block spans few length classes."""
    rows = (
        benchmark.selectExpr("bigint(item_id)", "text")
        .where("text IS NOT NULL")
        .distinct()
    )
    tokenised = annotate(
        store(rows),
        lambda texts: [plain_words(texts).hashes.to_arrow()],
        "words array<long>",
    )
    with_sizes = tokenised.selectExpr(
        "item_id", "words", "size(words) AS size", "sha2(text, 256) AS digest"
    )
    items = store(with_sizes.where("size > 0"))
    cumulative = running_sums(
        items, [], ["size", "digest", "item_id"], through=F.col("size")
    )
    return cumulative.selectExpr(
        "item_id", "words", f"(through - size) DIV {block_words} AS block"
    )


def _index_by_length_class(
    items: Sequence[BenchmarkItem], recall: float
) -> list[WindowIndex]:
    length_classes = defaultdict(list)
    for item in sorted(items, key=lambda item: item.words):
        length_classes[
            max(bound for bound in _LENGTH_CLASS_MIN_WORDS if bound <= len(item.words))
        ].append(item)
    return [
        WindowIndex(members, min_words, recall)
        for min_words, members in length_classes.items()
    ]


def _walks_needed(
    items: Sequence[BenchmarkItem], window: int, stride: int, recall: float
) -> int:
    """Estimate the number of walks needed for `recall` by simulating leaks at the edit limit."""
    rng = random.Random(0)
    trial_items = [
        _trial_excerpt(item, 3 * window)
        for item in rng.choices(items, k=_RECALL_TRIALS)
    ]
    originals = _to_word_sequences(item.words for item in trial_items)
    simulated = _to_word_sequences(
        _simulate_leak(item, window, rng) for item in trial_items
    )
    num_walks = 16
    while num_walks <= _MAX_WALKS:
        hasher = RandomWalkHasher.create(window, num_walks)
        pairs = zip(
            _window_keys_by_text(hasher, simulated, stride),
            _window_keys_by_text(hasher, originals, 1),
        )
        hits = np.array(
            [
                np.isin(query_keys, index_keys).any(axis=(0, 2))
                for query_keys, index_keys in pairs
            ]
        )
        hit_rate = np.logical_or.accumulate(hits, axis=1).mean(axis=0)
        meets_recall = (
            hit_rate - 2 * np.sqrt(hit_rate * (1 - hit_rate) / _RECALL_TRIALS) >= recall
        )
        if meets_recall.any():
            return int(meets_recall.argmax()) + 1
        num_walks *= 2
    raise ValueError(
        f"{_MAX_WALKS} walks do not reach a recall of {recall}; allow fewer edits"
    )


def _trial_excerpt(item: BenchmarkItem, max_words: int) -> BenchmarkItem:
    """Truncate a long item for recall trials. Fewer windows make the estimate conservative."""
    fraction = min(max_words / len(item.words), 1)
    return BenchmarkItem(
        item.item_id, item.words[:max_words], math.ceil(item.max_edits * fraction)
    )


def _simulate_leak(item: BenchmarkItem, padding: int, rng: random.Random) -> list[int]:
    def generate_noise(count: int) -> list[int]:
        return [rng.getrandbits(64) for _ in range(count)]

    words = list(item.words)
    for position in sorted(rng.sample(range(len(words)), item.max_edits), reverse=True):
        num_deleted, num_inserted = rng.choice([(1, 1), (1, 0), (0, 1)])
        words[position : position + num_deleted] = generate_noise(num_inserted)
    return (
        generate_noise(rng.randrange(padding, 2 * padding))
        + words
        + generate_noise(padding)
    )


def _window_keys_by_text(
    hasher: RandomWalkHasher, texts: Sequences, stride: int
) -> Iterator[np.ndarray]:
    for batch_start in range(0, len(texts), 20):
        batch = Sequences(texts.values, texts.offsets[batch_start : batch_start + 21])
        text_indices, starts = _sliding_windows(batch, hasher.window, stride)
        bounds = np.searchsorted(text_indices, np.arange(1, len(batch)))
        yield from np.split(hasher.keys(texts.values, starts), bounds, axis=2)


def _to_word_sequences(word_lists: Iterable[list[int]]) -> Sequences:
    return Sequences.of(np.array(words, np.uint64) for words in word_lists)


def _sliding_windows(
    texts: Sequences, window: int, stride: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text indices and start offsets of all full windows at the given `stride`."""
    counts = ((texts.lengths - window) // stride + 1).clip(0)
    text_indices = np.repeat(np.arange(len(texts)), counts)
    return text_indices, texts.offsets[text_indices] + concat_ranges(0, counts) * stride


def _verify_candidate_passages(
    item: BenchmarkItem, words: np.ndarray, window_starts: set[int], window: int
) -> Iterator[tuple[int, int, int]]:
    """Merge the spans around colliding windows and yield each best match within the edit limit."""
    max_length = len(item.words) + item.max_edits
    spans = []
    for start in sorted(window_starts):
        span_start = max(start + window // 2 - max_length, 0)
        if not spans or span_start > spans[-1][1]:
            spans.append([span_start, None])
        spans[-1][1] = start + window // 2 + max_length
    item_words = set(item.words)
    for span_start, span_end in spans:
        span_words = words[span_start:span_end].tolist()
        if len(item_words.difference(span_words)) <= item.max_edits:
            distance, start, stop = find_closest_passage(item.words, span_words)
            if distance <= item.max_edits:
                yield distance, span_start + start, span_start + stop
