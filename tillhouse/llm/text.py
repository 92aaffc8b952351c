"""Vectorised text processing on flat numpy arrays of characters, words and n-grams."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm.hashing import GOLDEN_GAMMA, mix64

CHUNK_BYTES = 1 << 16

# Character classes, as bit flags.
UPPER, LOWER, MARK, DIGIT, SPACE, PUNCTUATION, SYMBOL = (1 << bit for bit in range(7))
LETTER = UPPER | LOWER
_KIND_OF_CATEGORY = {"L": LOWER, "M": MARK, "N": DIGIT, "P": PUNCTUATION}
_char_kind_cache = np.zeros(sys.maxunicode + 1, np.uint8)

# Kana and CJK ideographs, which are written without spaces between words.
_UNSPACED_SCRIPT_RANGE = range(0x3040, 0xA000)


@dataclass(frozen=True)
class Sequences:
    """A ragged array stored contiguously: sequence i is `values[offsets[i]:offsets[i+1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(
        cls, values: np.ndarray, lengths: Sequence[int] | np.ndarray
    ) -> Sequences:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of(cls, arrays: Iterable[np.ndarray]) -> Sequences:
        """Build an instance from unsigned integer arrays, one sequence per array."""
        arrays = list(arrays)
        values = np.concatenate([np.zeros(0, np.uint32), *arrays])
        return cls.of_lengths(values, [len(array) for array in arrays])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, number: int) -> np.ndarray:
        return self.values[self.offsets[number] : self.offsets[number + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return map(self.__getitem__, range(len(self)))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the sequence that each value belongs to."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def where(self, mask: np.ndarray) -> Sequences:
        indices = np.flatnonzero(mask)
        return Sequences(self.values[indices], np.searchsorted(indices, self.offsets))

    def sum(self, terms: np.ndarray) -> np.ndarray:
        """Sum `terms` per sequence. `terms` must have one entry or row per value."""
        dtype = np.float64 if terms.dtype.kind == "f" else np.int64
        totals = np.zeros((len(self), *terms.shape[1:]), dtype)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            terms, self.offsets[:-1][non_empty], dtype=dtype
        )
        return totals

    def ngrams(self, order: int) -> np.ndarray:
        """Return the n-gram ending at each value as a row, zero-padded at sequence starts."""
        padded = np.concatenate([np.zeros(order, self.values.dtype), self.values])
        grams = np.array(sliding_window_view(padded, order)[1:], order="F")
        for position in range(order - 1):
            grams[
                self.offsets[:-1][self.lengths > position] + position,
                : order - 1 - position,
            ] = 0
        return grams

    def to_arrow(self) -> pa.ListArray:
        """Convert sequences of hashes to an Arrow column of type array<bigint>."""
        return pa.ListArray.from_arrays(
            self.offsets.astype(np.int32), self.values.view(np.int64)
        )


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    indices = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    indices += np.arange(len(indices))
    return indices


def text_chunks(
    column: pa.Array, size: int = CHUNK_BYTES
) -> Iterator[tuple[slice, list[str]]]:
    """Yield (row slice, texts) chunks of about `size` bytes, without splitting any text.

    This bounds memory use by the chunk size or the longest text instead of Spark's batch size.
    Nulls are read as empty strings, and invalid UTF-8 as the replacement character.
    """
    start_row, buffered_bytes, texts = 0, 0, []
    for end_row, value in enumerate(column.cast(pa.large_binary()), start=1):
        encoded = value.as_py() or b""
        texts.append(encoded.decode(errors="replace"))
        buffered_bytes += len(encoded) + 1
        if buffered_bytes >= size or end_row == len(column):
            yield slice(start_row, end_row), texts
            start_row, buffered_bytes, texts = end_row, 0, []


def characters(texts: Sequence[str]) -> Sequences:
    """Return each text's code points plus a trailing newline, so that no word spans two texts."""
    code_points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), np.uint32)
    return Sequences.of_lengths(code_points, [len(text) + 1 for text in texts])


def classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Return the character class of each code point, based on its Unicode category."""
    kinds = _char_kind_cache.take(code_points)
    if kinds.all():
        return kinds
    for code_point in np.unique(code_points[kinds == 0]).tolist():
        category = unicodedata.category(chr(code_point))
        kind = UPPER if category == "Lu" else _KIND_OF_CATEGORY.get(category[0], SYMBOL)
        _char_kind_cache[code_point] = SPACE if chr(code_point).isspace() else kind
    return _char_kind_cache.take(code_points)


@dataclass(frozen=True)
class Words:
    """Word hashes for a batch of texts, with each word's offsets into `characters.values`."""

    hashes: Sequences
    characters: Sequences
    starts: np.ndarray
    ends: np.ndarray


def split_on_whitespace(texts: Sequence[str]) -> Words:
    """Split texts into words on ASCII whitespace, lowercasing A-Z.

    Operates on UTF-8 bytes, which is safe because ASCII bytes never occur in multi-byte characters.
    """
    encoded = [text.encode() for text in texts]
    values = np.frombuffer(b"\n".join([*encoded, b""]).lower(), np.uint8)
    in_word = (values != 32) & ((values < 9) | (values > 13))
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    chars = Sequences.of_lengths(values, [len(text) + 1 for text in encoded])
    return _hash_words(chars, boundaries[::2], boundaries[1::2])


def plain_words(texts: Sequence[str]) -> Words:
    """Split texts into lowercase alphanumeric words. Each kana or ideograph is its own word."""
    # The dotted capital I is the only letter that grows when lowercased, which would shift offsets.
    chars = characters([text.replace("İ", "i").lower() for text in texts])
    in_word = classify_code_points(chars.values) & (LETTER | MARK | DIGIT) != 0
    joinable = in_word & (
        (chars.values < _UNSPACED_SCRIPT_RANGE.start)
        | (chars.values >= _UNSPACED_SCRIPT_RANGE.stop)
    )
    continues_word = joinable & np.roll(joinable, 1)
    starts = np.flatnonzero(in_word & ~continues_word)
    ends = np.flatnonzero(in_word & ~np.roll(continues_word, -1)) + 1
    return _hash_words(chars, starts, ends)


def extract_letters(texts: Sequence[str]) -> Sequences:
    """Return the lowercased letters of each text, with one space after each run of letters."""
    chars = characters([unicodedata.normalize("NFC", text).lower() for text in texts])
    kinds = classify_code_points(chars.values)
    in_word = kinds & LETTER != 0
    in_word |= (kinds == MARK) & np.roll(in_word, 1)
    masked = Sequences(np.where(in_word, chars.values, np.uint32(32)), chars.offsets)
    return masked.where(in_word | np.roll(in_word, 1))


def _hash_words(chars: Sequences, starts: np.ndarray, ends: np.ndarray) -> Words:
    """Hash each word by summing the hashes of its 8-byte blocks, each salted with its position."""
    width = chars.values.itemsize
    raw = chars.values.tobytes()
    block_view = np.ndarray(len(raw), "<u8", raw + bytes(8), strides=(1,))
    byte_lengths = (ends - starts) * width
    block_counts = (byte_lengths + 7) >> 3
    positions = concat_ranges(0, block_counts)
    last_block = np.cumsum(block_counts) - 1
    blocks = block_view[np.repeat(starts * width, block_counts) + 8 * positions]
    # Shift out any bytes past the end of the word.
    blocks[last_block] <<= (8 * (8 * block_counts - byte_lengths)).view(np.uint64)
    prefix_sums = np.cumsum(
        mix64(blocks + positions.view(np.uint64) * GOLDEN_GAMMA)
    ).take(last_block)
    hashes = mix64(
        np.diff(prefix_sums, prepend=np.uint64(0)) + byte_lengths.view(np.uint64)
    )
    return Words(
        Sequences(hashes, np.searchsorted(starts, chars.offsets)), chars, starts, ends
    )
