"""Encode text to token ids using a `tokenizers` vocabulary file and a per-word cache.

The library reruns its full pipeline for every word of every text. If a tokenizer ignores
whitespace, a text's ids are the concatenated ids of its words, nearly all of which are cache hits.
"""

from __future__ import annotations

import re
from array import array
from dataclasses import dataclass
from functools import cached_property

from tokenizers import Tokenizer

_MAX_CACHED_WORDS = 750_000
_LATIN = range(0x41, 0x250)
_PROBE_TEXT = (
    "The  first\tLine, déjà vu!!\nIt's 42 (or so); Über-große Señor... café? a. b:"
)


class TextEncoder:
    """Encodes texts to packed ids, exactly matching the tokenizer without special tokens."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.typecode = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self._words = _WordIdCache(self)
        self._by_words = self._words.encode(_PROBE_TEXT) == self.encode_whole(
            _PROBE_TEXT
        ) and not any(
            re.search(r"^\w|\s", token.content)
            for token in self.tokenizer.get_added_tokens_decoder().values()
        )

    def encode(self, text: str) -> bytes:
        return self._words.encode(text) if self._by_words else self.encode_whole(text)

    def encode_whole(self, text: str) -> bytes:
        return self.packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def packed(self, ids: list[int]) -> bytes:
        return array(self.typecode, ids).tobytes()

    def pieces(self, text: str) -> list[str]:
        """Normalize and pre-tokenize a text into the pieces passed to the tokenizer's model."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        normalized = normalizer.normalize_str(text) if normalizer else text
        return (
            [piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized)]
            if pre_tokenizer
            else [normalized]
        )


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer definition, for use as a broadcast variable.

    A worker retains a broadcast for as long as its tasks use it, so the encoder's cache is reused
    across tasks and freed when the worker moves on to other work.
    """

    definition: str

    @cached_property
    def encoder(self) -> TextEncoder:
        return TextEncoder(self.definition)


class _WordIdCache(dict):
    """Bounded cache of packed token ids, keyed by UTF-8 word.

    There is no eviction, since the first words seen tend to be the most frequent.
    """

    def __init__(self, encoder: TextEncoder):
        self._encoder = encoder
        self._tokenize = encoder.tokenizer.model.tokenize
        # Normalized form of each letter that does not make the pre-tokenizer split a word.
        self._spelling = {}
        for letter in filter(str.isalpha, map(chr, _LATIN)):
            if match := re.fullmatch(
                r"a(\S+)a", " ".join(encoder.pieces(f"a{letter}a"))
            ):
                self._spelling[ord(letter)] = match[1]
        self._plain = re.compile(
            f"([a{''.join(map(chr, self._spelling))}]+)([.,;:!?]*)"
        ).fullmatch

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.encode().split()))

    def __missing__(self, word: bytes) -> bytes:
        match = self._plain(word.decode())
        if not match:
            ids = self._encoder.encode_whole(word.decode())
        elif match[2]:
            ids = self[match[1].encode()] + self[match[2].encode()]
        else:
            tokens = self._tokenize(match[1].translate(self._spelling))
            ids = self._encoder.packed([token.id for token in tokens])
        if len(self) < _MAX_CACHED_WORDS and len(word) <= 40:
            self[word] = ids
        return ids
