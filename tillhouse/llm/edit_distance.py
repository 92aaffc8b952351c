"""Edit distance over word hashes: an embedding for candidate search, and exact verification.

The embedding is the random walk of Chakraborty, Goldenberg and Koucký (CGK), "Streaming Algorithms
for Embedding and Computing Edit Distance in the Low Distance Regime" (2016). Each step emits the
word at a pointer, which then stays or advances based on a random bit derived from the step and the
word. Walks misaligned by an edit soon resynchronise, so a small edit distance maps to a small
Hamming distance.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tillhouse.llm.hashing import mix64

TABLES_PER_WALK = 4
_SAMPLED_POSITIONS = 5


@dataclass(frozen=True)
class RandomWalkHasher:
    """Locality-sensitive hasher for word windows that samples positions from random walks."""

    window: int
    coins: np.ndarray
    tables_at: Sequence[np.ndarray]

    @classmethod
    def create(cls, window: int, num_walks: int) -> RandomWalkHasher:
        """Create a deterministic hasher. Increasing `num_walks` leaves earlier walks unchanged."""
        num_steps = 2 * window - int(np.sqrt(2 * window))
        multipliers = (
            mix64(np.arange(num_walks * num_steps))
            .reshape(num_walks, num_steps)
            .T[:, :, None]
            | 1
        )
        # Adjacent positions often hold the same word, so each table samples widely spaced ones.
        rng = np.random.default_rng(window)
        strata = (
            np.arange(_SAMPLED_POSITIONS)
            + rng.random((TABLES_PER_WALK, _SAMPLED_POSITIONS)) / 2
        )
        phases = np.linspace(0, 0.5, TABLES_PER_WALK)[:, None]
        positions = ((strata + phases) * num_steps / _SAMPLED_POSITIONS).astype(int)
        return cls(
            window,
            multipliers,
            [np.nonzero(positions == step)[0] for step in range(num_steps)],
        )

    def keys(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return hash keys for the windows at `starts`, with shape (tables, walks, windows)."""
        pointers = np.tile(starts, (self.coins.shape[1], 1))
        ends = starts + self.window
        keys = np.zeros((TABLES_PER_WALK, *pointers.shape), np.uint64)
        for step, (multiplier, tables) in enumerate(zip(self.coins, self.tables_at)):
            step_hashes = words.take(pointers, mode="clip")
            step_hashes *= multiplier
            if step >= self.window:
                np.putmask(step_hashes, pointers >= ends, 0)
            for table in tables:
                keys[table] += step_hashes
            step_hashes >>= 63
            pointers += step_hashes.view(np.int64)
        return keys


def find_closest_passage(
    pattern: Sequence[int], words: Sequence[int]
) -> tuple[int, int, int]:
    """Return (edit distance, start, end) for the span of `words` closest to `pattern`.

    Ties are broken by earliest end, then by shortest length.
    """
    distance, end = _myers_search(pattern, words)
    _, length = _myers_search(
        pattern[::-1], words[max(end - len(pattern) - distance, 0) : end][::-1]
    )
    return distance, end - length, end


def _myers_search(pattern: Sequence[int], words: Sequence[int]) -> tuple[int, int]:
    """Return the best match's edit distance and end, using Myers' bit-parallel search (1999).

    Bit masks encode the +1 and -1 deltas of the dynamic programming matrix: `vp` and `vn`
    vertically, `hp` and `hn` horizontally.
    """
    match_masks: dict[int, int] = {}
    for position, word in enumerate(pattern):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    column_mask = (1 << len(pattern)) - 1
    last_row_bit = 1 << len(pattern) - 1
    vp, vn, distance = column_mask, 0, len(pattern)
    best = distance, 0
    for end, word in enumerate(words, start=1):
        match_mask = match_masks.get(word, 0)
        diagonal_zero = ((match_mask & vp) + vp) ^ vp | match_mask | vn
        hp = vn | ~(diagonal_zero | vp)
        hn = diagonal_zero & vp
        distance += bool(hp & last_row_bit) - bool(hn & last_row_bit)
        vn = hp << 1 & diagonal_zero & column_mask
        vp = (hn << 1 | ~(hp << 1 | diagonal_zero)) & column_mask
        if distance < best[0]:
            best = distance, end
    return best
