"""MinHash signatures and the three checks a pair of texts must pass to count as near-duplicates.

1. LSH banding: the signatures match on at least one full band.
2. Bayesian pruning: the pair survives a batch-by-batch signature comparison (BayesLSH-Lite;
   Satuluri and Parthasarathy, 2012). Most false positives are pruned after the first batch.
3. Exact verification: the full shingle sets meet the Jaccard threshold, using integer arithmetic.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import expr

from tillwatch.llm.common.text import TokenizedTexts, concat_ranges, splitmix64_hash
from tillwatch.llm.common.workers import struct_array

N_HASHES = 256
_BATCH_SIZE = 32
# A band's bytes must fit in one 64-bit integer.
_MAX_BAND_WIDTH = 8


@dataclass(frozen=True)
class MinHash:
    """Matches texts whose shingle sets have a Jaccard similarity of at least ``min_percent``.

    Words are compared after ASCII lowercasing. A text with fewer than ``shingle_words`` words forms
    one shingle. ``miss_probability`` is the false-negative rate allowed separately for banding and
    Bayesian pruning for a pair exactly at the threshold; the rate drops steeply above it.
    """

    shingle_words: int = 5
    min_percent: int = 80
    miss_probability: float = 1e-5

    @property
    def _agreement(self) -> float:
        """The per-hash match probability at the threshold, including one-byte hash collisions."""
        similarity = self.min_percent / 100
        return similarity + (1 - similarity) / 256

    @cached_property
    def banding(self) -> tuple[int, int]:
        """The largest band width, then smallest band count, that satisfies ``miss_probability``."""
        for width in range(_MAX_BAND_WIDTH, 0, -1):
            for n_bands in range(1, N_HASHES // width + 1):
                if (1 - self._agreement**width) ** n_bands <= self.miss_probability:
                    return width, n_bands
        raise ValueError("The threshold is too low for that miss probability")

    @cached_property
    def least_matches(self) -> list[int]:
        """The minimum cumulative hash matches a pair needs after each batch to avoid pruning.

        With a uniform prior, m matches of n give a Beta(m + 1, n - m + 1) posterior. Its mass above
        the threshold equals the binomial CDF for m successes in n + 1 trials at the threshold.
        """
        p_match = self._agreement
        batch_miss_prob = self.miss_probability * _BATCH_SIZE / N_HASHES
        min_matches = []
        for trials in range(_BATCH_SIZE + 1, N_HASHES + 2, _BATCH_SIZE):
            binomial_pmf = (
                math.comb(trials, m) * p_match**m * (1 - p_match) ** (trials - m)
                for m in range(trials)
            )
            cutoff = sum(
                mass_above < batch_miss_prob for mass_above in accumulate(binomial_pmf)
            )
            min_matches.append(min(cutoff, trials - 1))
        return min_matches

    def shingle_starts(self, texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
        """Return the tokenised texts and a mask of the words that start a shingle."""
        words = TokenizedTexts(pc.ascii_lower(texts))
        return words, words.remaining >= np.minimum(
            words.counts[words.owner], self.shingle_words
        )

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Compute each text's exact ``n_shingles`` and its ``signature`` (one byte per hash)."""
        words, is_start = self.shingle_starts(texts)
        shingle_ids = words.windows(self.shingle_words, per_text=True)
        is_new = is_start & (
            np.diff(np.maximum.accumulate(shingle_ids), prepend=-1) > 0
        )
        set_sizes = words.count_where(is_new)

        word_hashes = shingle_hashes = words.hashes()
        for step in range(1, self.shingle_words):
            shingle_hashes = splitmix64_hash(shingle_hashes) + words.ahead(
                word_hashes, step
            )
        shingle_hashes = splitmix64_hash(shingle_hashes[is_new]).astype(np.uint32)
        offsets = (np.cumsum(set_sizes) - set_sizes)[set_sizes > 0]
        multipliers = (
            splitmix64_hash(np.arange(1, N_HASHES + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        min_hashes = np.array(
            [
                np.minimum.reduceat(shingle_hashes * mult, offsets)
                for mult in multipliers
            ]
        )

        signatures = np.zeros((len(texts), N_HASHES), np.uint8)
        signatures[set_sizes > 0] = (min_hashes.T * np.uint32(0x9E3779B1)) >> np.uint32(
            24
        )
        return struct_array(
            n_shingles=set_sizes,
            signature=pa.array(map(bytes, signatures), pa.binary()),
        )

    def buckets(self) -> Column:
        """Return one LSH bucket key per band of the ``signature`` column."""
        width, n_bands = self.banding
        starts = range(1, width * n_bands + 1, width)
        keys = (
            f"xxhash64({start}, substring(signature, {start}, {width}))"
            for start in starts
        )
        return expr(f"array({', '.join(keys)})")


class Signatures:
    """MinHash signatures for a block of texts, used for LSH banding and Bayesian pruning."""

    def __init__(self, minhash: MinHash, signatures: pa.ChunkedArray) -> None:
        hashes = np.frombuffer(b"".join(signatures.to_numpy()), np.uint8).reshape(
            -1, N_HASHES
        )
        width, n_bands = minhash.banding
        padded = np.zeros((len(hashes), n_bands, _MAX_BAND_WIDTH), np.uint8)
        padded[:, :, :width] = hashes[:, : width * n_bands].reshape(-1, n_bands, width)
        self._bands = padded.view(np.uint64)[:, :, 0]
        self._batches = hashes.reshape(len(hashes), -1, _BATCH_SIZE).swapaxes(0, 1)
        self._least_matches = minhash.least_matches

    @cached_property
    def _bands_before_common(self) -> np.ndarray:
        return self._bands[:, : (self._bands == self._bands[0]).all(axis=0).argmax()]

    def meeting_first(self, query_idx: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates in this bucket that share no earlier band with the query text."""
        earlier_bands = self._bands_before_common
        return candidates[
            ~(earlier_bands[candidates] == earlier_bands[query_idx]).any(axis=1)
        ]

    def plausible(self, query_idx: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates that share a band with the query text and survive pruning."""
        candidates = candidates[
            (self._bands[candidates] == self._bands[query_idx]).any(axis=1)
        ]
        matches = np.zeros(len(candidates), np.int64)
        for batch, min_matches in zip(self._batches, self._least_matches):
            if not len(candidates):
                break
            matches += np.count_nonzero(batch[candidates] == batch[query_idx], axis=1)
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return candidates


class ShingleSets:
    """Full shingle sets for a block of texts, used to verify Jaccard similarity without hashing."""

    def __init__(self, minhash: MinHash, texts: pa.Array) -> None:
        words, is_start = minhash.shingle_starts(texts)
        shingle_ids = words.windows(minhash.shingle_words, per_text=False)
        flat_indices = np.sort((words.owner * len(shingle_ids) + shingle_ids)[is_start])
        text_ids, self._shingles = np.divmod(
            flat_indices[np.diff(flat_indices, prepend=-1) > 0], len(shingle_ids)
        )
        self._sizes = np.bincount(text_ids, minlength=len(texts))
        self._firsts = np.cumsum(self._sizes) - self._sizes
        self._marked = np.zeros(len(shingle_ids), bool)
        self._min_percent = minhash.min_percent

    def similar(self, query_idx: int, candidates: np.ndarray) -> np.ndarray:
        """Filter candidates by Jaccard similarity to the query. Every candidate must have words."""
        query_shingles = self._shingles[self._firsts[query_idx] :][
            : self._sizes[query_idx]
        ]
        set_sizes = self._sizes[candidates]
        self._marked[query_shingles] = True
        in_query = self._marked[
            self._shingles[concat_ranges(self._firsts[candidates], set_sizes)]
        ]
        self._marked[query_shingles] = False
        overlap = np.add.reduceat(
            in_query, np.cumsum(set_sizes) - set_sizes, dtype=np.int64
        )
        return candidates[
            100 * overlap
            >= self._min_percent * (len(query_shingles) + set_sizes - overlap)
        ]
