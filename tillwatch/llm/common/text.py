"""Vectorised tokenisation and character classification for blocks of texts."""

from __future__ import annotations

import sys
import unicodedata
from enum import IntEnum
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


class CharClass(IntEnum):
    LOWER = 0
    UPPER = 1
    CASELESS = 2
    DIGIT = 3
    SPACE = 4
    NEWLINE = 5
    STOP = 6
    EMPHASIS = 7
    PUNCTUATION = 8
    MARKUP = 9
    OTHER = 10


LETTERS = [CharClass.LOWER, CharClass.UPPER, CharClass.CASELESS]
WHITE_SPACE = [CharClass.SPACE, CharClass.NEWLINE]

# Keyed by Unicode general category or its first letter.
_CLASS_BY_CATEGORY = {
    "Ll": CharClass.LOWER,
    "Lu": CharClass.UPPER,
    "Lt": CharClass.UPPER,
    "L": CharClass.CASELESS,
    "M": CharClass.CASELESS,
    "N": CharClass.DIGIT,
    "P": CharClass.PUNCTUATION,
}
# Overrides for characters whose class is not determined by their Unicode category.
_CHARS_BY_CLASS = {
    CharClass.SPACE: " \t\v\f\r",
    CharClass.NEWLINE: "\n",
    CharClass.STOP: ".,;:。、，",
    CharClass.EMPHASIS: "!?¡¿",
    CharClass.MARKUP: "#*$%&|<>",
}


def splitmix64_hash(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def factorize(values: np.ndarray) -> np.ndarray:
    """Encode values as zero-based integer codes in order of first appearance."""
    return pc.dictionary_encode(pa.array(values)).indices.to_numpy().astype(np.int64)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def to_string_list(texts: pa.Array) -> list[str]:
    return texts.to_numpy(zero_copy_only=False).tolist()


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


@cache
def _char_class_table() -> np.ndarray:
    @cache
    def get_char_class(category: str) -> int:
        return _CLASS_BY_CATEGORY.get(
            category, _CLASS_BY_CATEGORY.get(category[0], CharClass.OTHER)
        )

    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    table = np.fromiter(map(get_char_class, categories), np.uint8)
    for char_class, characters in _CHARS_BY_CLASS.items():
        table[code_points(characters)] = char_class
    return table


def char_classes(char_codes: np.ndarray) -> np.ndarray:
    return _char_class_table().take(char_codes)


def char_class_counts(texts: pa.Array) -> np.ndarray:
    """Return character counts with one row per text and one column per :class:`CharClass`."""
    n_classes = len(CharClass)
    flat_indices = np.repeat(
        np.arange(len(texts)) * n_classes, pc.utf8_length(texts).to_numpy()
    )
    flat_indices += char_classes(code_points("".join(to_string_list(texts))))
    return np.bincount(flat_indices, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    )


class TokenizedTexts:
    """The dictionary-encoded words of a block of texts, flattened in order.

    ``codes`` holds each word's index in ``vocabulary``, and ``owner`` the index of its text.
    ``counts`` holds the word count of each text.
    """

    def __init__(self, texts: pa.Array) -> None:
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.not_equal(tokens.flatten(), "")
        encoded = tokens.flatten().filter(is_word).dictionary_encode()
        self.vocabulary: pa.Array = encoded.dictionary
        self.codes = encoded.indices.to_numpy().astype(np.int64)
        self.owner = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
        self.counts = np.bincount(self.owner, minlength=len(texts))

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.cumsum(self.counts)[self.owner] - np.arange(len(self.codes))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across blocks."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64)[
            self.codes
        ]

    def ahead(self, values: np.ndarray, offset: int) -> np.ndarray:
        """Return the value ``offset`` words after each word, or 0 past the end of its text."""
        return np.roll(values, -offset) * (self.remaining > offset)

    def windows(self, width: int, *, per_text: bool) -> np.ndarray:
        """Assign an id to the n-gram of up to ``width`` words starting at each word.

        Two n-grams share an id if and only if their words are equal and, when ``per_text`` is set,
        they belong to the same text.
        """
        ngram_ids = self.owner if per_text else np.zeros_like(self.codes)
        for offset in range(width):
            next_codes = self.ahead(self.codes + 1, offset)
            ngram_ids = factorize(ngram_ids * (len(self.vocabulary) + 1) + next_codes)
        return ngram_ids

    def in_repeated_window(self, width: int) -> np.ndarray:
        """Flag words covered by a ``width``-word n-gram that is duplicated within their text."""
        ngram_ids = self.windows(width, per_text=True)
        is_duplicate_start = (np.bincount(ngram_ids)[ngram_ids] > 1) & (
            self.remaining >= width
        )
        return np.logical_or.reduce(
            [np.roll(is_duplicate_start, offset) for offset in range(width)]
        )

    def count_where(self, mask: np.ndarray) -> np.ndarray:
        """Count the words in each text for which ``mask`` is true."""
        return np.bincount(self.owner[mask], minlength=len(self.counts))


def line_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines and how many of them duplicate an earlier line."""
    counts = np.zeros((2, len(texts)), np.int64)
    for i, text in enumerate(
        texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    ):
        lines = list(filter(bytes.strip, text.split(b"\n")))
        counts[:, i] = len(lines), len(lines) - len(set(lines))
    return counts[0], counts[1]
