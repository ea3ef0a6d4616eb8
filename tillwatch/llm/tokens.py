"""Encode texts using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import json
import os
import re
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillwatch.llm.common.text import to_string_list
from tillwatch.llm.common.workers import apply_text_udf

# Use larger blocks than usual, since encoding cost depends more on distinct words than on bytes.
ENCODING_BLOCK_BYTES = 2**22
# Together these limit each worker's encoding cache to about 100 MB.
_MAX_CACHED_PIECES = 2**19
_MAX_CACHED_PIECE_LENGTH = 32
_WORDS_PER_CALL = 512
_TOKEN_ID_DTYPE = np.dtype(np.uint32)
_UNSPLIT_TOKEN_PATTERN = re.compile(r"[\w<|>/\[\]]+", re.ASCII)


def default_tokenizer_file() -> str:
    """Return the path of the byte-level BPE tokenizer file in ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            "Pass a tokenizer file, or set TOKENIZER_DIR to the folder that has one"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _supports_per_word_encoding(config: dict) -> bool:
    """Return whether words can be encoded independently without changing the token ids.

    Tokens must map exactly to the input bytes and never span a :func:`_find_word_boundaries` split.
    """
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and all(
            _UNSPLIT_TOKEN_PATTERN.fullmatch(token["content"])
            and not (token["lstrip"] or token["rstrip"])
            for token in config["added_tokens"]
        )
    )


def _bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    binary = values.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that always start a token, regardless of earlier context.

    A boundary is a space or newline after visible ASCII or a character in U+00C0 to U+07FF, or a
    comma or period after a lowercase ASCII letter.
    """
    prev_byte = np.roll(data, 1)
    lead_byte = np.roll(data, 2)
    after_visible = ((prev_byte > 0x20) & (prev_byte < 0x7F)) | (
        (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
    )
    after_letter = (prev_byte >= ord("a")) & (prev_byte <= ord("z"))
    is_whitespace = (data == ord(" ")) | (data == ord("\n"))
    is_punctuation = (data == ord(",")) | (data == ord("."))
    return (is_whitespace & after_visible) | (is_punctuation & after_letter)


class TextEncoder:
    """Encode texts to the same ids as tokenizing each full text, without adding special tokens.

    Byte-level tokenizers encode words independently, so each distinct word is encoded once and
    cached. Other tokenizers fall back to encoding full texts. With ``special_as_text``, special
    token strings in the input are encoded as ordinary text.
    """

    def __init__(
        self, tokenizer_file: str | None = None, *, special_as_text: bool = False
    ) -> None:
        self._definition = Path(tokenizer_file or default_tokenizer_file()).read_text(
            "utf-8"
        )
        self._special_as_text = special_as_text
        self._by_word = _supports_per_word_encoding(json.loads(self._definition))
        self._remembered: dict[str, bytes] = {}

    def __getstate__(self) -> dict:
        """Omit the tokenizer: pickling loses its settings, so each process rebuilds it."""
        return {
            name: value for name, value in vars(self).items() if name != "_tokenizer"
        }

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark allocates one core per task, but the library defaults to a thread for every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._special_as_text
        return tokenizer

    @property
    def largest_id(self) -> int:
        return max(self._tokenizer.get_vocab().values())

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, indexed by token id."""
        vocabulary = self._tokenizer.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        return lengths

    def _ask_library(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, _TOKEN_ID_DTYPE)

    def _encode_new(self, pieces: list[str]) -> dict[str, bytes]:
        """Encode uncached pieces, concatenating words per tokenizer call and splitting the ids."""
        words = [
            piece
            for piece in pieces
            if self._by_word
            and piece[0] in " \n"
            and piece[-1] != " "
            and piece[-1].isprintable()
        ]
        encoded = {}
        for batch_start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[batch_start : batch_start + _WORDS_PER_CALL]
            ids = self._ask_library("".join(batch))
            word_ends = np.cumsum([len(word.encode()) for word in batch])
            id_ends = np.searchsorted(
                np.cumsum(self._token_bytes[ids]), word_ends, side="right"
            )
            packed_ids, byte_offsets = ids.tobytes(), [
                0,
                *(id_ends * _TOKEN_ID_DTYPE.itemsize).tolist(),
            ]
            encoded.update(
                zip(
                    batch,
                    (packed_ids[start:end] for start, end in pairwise(byte_offsets)),
                )
            )
        for piece in pieces:
            if piece not in encoded:
                encoded[piece] = self._ask_library(piece).tobytes()
            if (
                len(self._remembered) < _MAX_CACHED_PIECES
                and len(piece) <= _MAX_CACHED_PIECE_LENGTH
            ):
                self._remembered[piece] = encoded[piece]
        return encoded

    def _encode_distinct(self, pieces: list[str]) -> pa.Array:
        cached_ids = list(map(self._remembered.get, pieces))
        new_ids = self._encode_new(
            [piece for piece, ids in zip(pieces, cached_ids) if ids is None]
        )
        return pa.array(list(map(new_ids.get, pieces, cached_ids)), pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        data, text_offsets = _bytes_and_offsets(texts)
        is_boundary = np.append(_find_word_boundaries(data) & self._by_word, True)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        ).dictionary_encode()
        encoded_pieces = self._encode_distinct(to_string_list(pieces.dictionary))
        ids, offsets = _bytes_and_offsets(encoded_pieces.take(pieces.indices))
        return (
            ids.view(_TOKEN_ID_DTYPE),
            np.diff(offsets[np.searchsorted(boundaries, text_offsets)])
            // _TOKEN_ID_DTYPE.itemsize,
        )

    def count(self, texts: pa.Array) -> pa.Array:
        return pa.array(self.encode(texts)[1])

    def id_lists(self, texts: pa.Array) -> pa.Array:
        ids, lengths = self.encode(texts)
        list_offsets = np.append(0, np.cumsum(lengths))
        return pa.ListArray.from_arrays(
            list_offsets.astype(np.int32), ids.astype(np.int32)
        )


def token_count(spark: SparkSession, encoder: TextEncoder) -> Column:
    """Return the token count of the full ``text``, or 0 if it is null or empty."""
    return apply_text_udf(spark, encoder.count, "long", ENCODING_BLOCK_BYTES)


def token_ids(spark: SparkSession, encoder: TextEncoder) -> Column:
    """Return the token ids of the full ``text``, or an empty array if it is null or empty."""
    return apply_text_udf(spark, encoder.id_lists, "array<int>", ENCODING_BLOCK_BYTES)
