"""Quality rules based on distribution divergence.

A profile is fitted for each language from the corpus itself: a character-class histogram and a
common-word histogram with an extra bin for all other words. Each document is compared with the
nearest profile by Jensen-Shannon distance, so a missing or incorrect ``lang`` is not penalised.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, sort_array, struct

from tillwatch.llm.common.text import (
    WHITE_SPACE,
    CharClass,
    TokenizedTexts,
    char_class_counts,
    line_counts,
)
from tillwatch.llm.common.workers import (
    blocks,
    apply_text_udf,
    ship_package,
    struct_array,
    sanitized_text,
)
from tillwatch.storage.scratch import materialize

# Together with the common-word frequency threshold, this bounds the size of the broadcast profiles.
MAX_LANGUAGES = 1000
_REPEAT_WINDOW = 3
_COUNTING_BLOCK_BYTES = 2**20
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " profile_lang string, char_distance double, word_distance double, diverges boolean"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for rejecting a document.

    The base rules require at least ``min_words`` words, with at most ``max_repeat_percent`` of them
    in repeated trigrams. Each histogram check applies only to texts that meet its minimum length,
    and its threshold is raised to allow for the sampling noise expected at the text's length.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.28
    max_word_distance: float = 0.35
    min_chars_to_compare: int = 200
    min_words_to_compare: int = 50


@dataclass(frozen=True)
class LanguageProfile:
    lang: str
    char_counts: np.ndarray
    common_words: pa.Array
    word_counts: np.ndarray


@dataclass(frozen=True)
class _ApproxProfile:
    char_counts: np.ndarray
    listed_words: pa.Array


def jensen_shannon(counts: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Return the Jensen-Shannon distance (0 to 1) between each row's histogram and ``expected``."""

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)

    p = counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)
    q = expected / max(expected.sum(), 1)
    divergence = entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2
    return np.sqrt(divergence.clip(0, 1))


def _adjust_for_sample_size(threshold: float, counts: np.ndarray) -> np.ndarray:
    """Widen a threshold by twice the expected sampling divergence (chi-squared approximation)."""
    sampling_divergence = (counts.shape[1] - 1) / (
        8 * math.log(2) * np.maximum(counts.sum(axis=1), 1)
    )
    return np.sqrt(threshold**2 + 2 * sampling_divergence)


def _normalize_vocabulary(words: TokenizedTexts) -> pa.Array:
    """Lowercase the vocabulary and strip leading and trailing punctuation."""
    return pc.ascii_trim(pc.utf8_lower(words.vocabulary), string.punctuation).cast(
        pa.string()
    )


def _word_histograms(
    words: TokenizedTexts, normalized_vocab: pa.Array, common_words: pa.Array
) -> np.ndarray:
    """Count each common word (columns) per text (rows), with a final bin for all other words."""
    n_bins = len(common_words) + 1
    bins = (
        pc.index_in(normalized_vocab, common_words)
        .fill_null(len(common_words))
        .to_numpy()
    )
    flat_indices = words.owner * n_bins + bins[words.codes]
    return np.bincount(flat_indices, minlength=len(words.counts) * n_bins).reshape(
        -1, n_bins
    )


def _iter_language_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Array]]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            yield from (
                (lang.as_py(), block) for block in blocks(texts, _COUNTING_BLOCK_BYTES)
            )


def _compute_approx_counts(
    share: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield per-block counts of character classes, total words and locally frequent words."""
    for lang, texts in _iter_language_blocks(batches):
        words = TokenizedTexts(texts)
        normalized_vocab = _normalize_vocabulary(words).dictionary_encode()
        counts = np.bincount(normalized_vocab.indices.to_numpy()[words.codes])
        frequent = np.flatnonzero(counts >= share * len(words.codes))
        totals = [*char_class_counts(texts).sum(axis=0), len(words.codes)]
        yield pa.record_batch(
            {
                "lang": [lang] * (len(totals) + len(frequent)),
                "bin": [*range(len(totals)), *[-1] * len(frequent)],
                "word": [""] * len(totals)
                + normalized_vocab.dictionary.take(frequent).to_pylist(),
                "n": np.append(totals, counts[frequent]),
            }
        )


def _fit_approx_profiles(
    texts: DataFrame, min_word_frequency: float, min_words: int
) -> dict[str, _ApproxProfile]:
    """Return each language's character counts and a small superset of its common words.

    Each block emits the words whose local frequency is at least half of ``min_word_frequency``.
    A word's global frequency is therefore underestimated by less than half the threshold, so every
    common word still reaches the other half and remains a candidate.
    """
    share = min_word_frequency / 2
    block_counts_df = texts.mapInArrow(
        partial(_compute_approx_counts, share),
        "lang string, bin long, word string, n long",
    )
    counts_df = materialize(
        block_counts_df.groupBy("lang", "bin", "word").agg(F.sum("n").alias("n"))
    )
    word_totals_df = counts_df.filter(f"bin = {len(CharClass)} AND n >= {min_words}")
    language_rows = (
        counts_df.join(word_totals_df.selectExpr("lang", "n AS size"), "lang")
        .filter(f"bin < {len(CharClass)} AND (bin >= 0 OR n >= {share} * size)")
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("bin", "word", "n"))))
        .take(MAX_LANGUAGES + 1)
    )
    if len(language_rows) > MAX_LANGUAGES:
        raise ValueError(f"The lang column names more than {MAX_LANGUAGES} languages")
    n_classes = len(CharClass)
    return {
        lang: _ApproxProfile(
            np.array([entry.n for entry in entries[-n_classes:]]),
            pa.array(sorted({"", *(entry.word for entry in entries[:-n_classes])})),
        )
        for lang, entries in language_rows
    }


def _compute_exact_counts(
    rough: Mapping[str, _ApproxProfile],
    max_distance: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield per-block character-class and candidate-word counts, with and without outlier texts."""
    for lang, texts in _iter_language_blocks(batches):
        if lang in rough:
            words = TokenizedTexts(texts)
            char_counts = char_class_counts(texts)
            word_counts = _word_histograms(
                words, _normalize_vocabulary(words), rough[lang].listed_words
            )
            counts = np.hstack([char_counts, word_counts])
            is_typical = (
                jensen_shannon(char_counts, rough[lang].char_counts) <= max_distance
            )
            yield pa.record_batch(
                {
                    "lang": [lang] * counts.shape[1],
                    "bin": np.arange(counts.shape[1]),
                    "n": counts.sum(axis=0),
                    "n_typical": counts[is_typical].sum(axis=0),
                }
            )


def fit_profiles(
    docs: DataFrame,
    min_word_frequency: float = 0.005,
    min_words: int = 2_000,
    limits: QualityThresholds = QualityThresholds(),
) -> list[LanguageProfile]:
    """Fit a profile for each ``lang`` with at least ``min_words``, from exact counts over all rows.

    A word is common if its relative frequency in its language is at least ``min_word_frequency``.
    Punctuation-only words normalize to the empty string, which always has its own bin. Texts whose
    character distribution is far from their language's are excluded from the histograms, so
    low-quality text cannot skew the baseline. A null language is treated as ``und``, and rows are
    not deduplicated.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(sanitized_text(), expr("coalesce(string(lang), 'und') AS lang"))
    approx_profiles = _fit_approx_profiles(texts, min_word_frequency, min_words)
    count_fn = partial(_compute_exact_counts, approx_profiles, limits.max_char_distance)
    totals = (
        texts.mapInArrow(count_fn, "lang string, bin long, n long, n_typical long")
        .groupBy("lang", "bin")
        .agg(F.sum("n").alias("n"), F.sum("n_typical").alias("n_typical"))
        .toArrow()
        .sort_by("bin")
    )
    profiles = []
    for lang in sorted(approx_profiles):
        lang_totals = totals.filter(pc.field("lang") == lang)
        all_word_counts = lang_totals["n"].to_numpy()[len(CharClass) :]
        char_counts, typical_counts = np.split(
            lang_totals["n_typical"].to_numpy(), [len(CharClass)]
        )
        common_bins = np.union1d(
            0,
            np.flatnonzero(
                all_word_counts[:-1] >= min_word_frequency * all_word_counts.sum()
            ),
        )
        if typical_counts.sum() >= min_words:
            word_counts = np.append(
                typical_counts[common_bins],
                typical_counts.sum() - typical_counts[common_bins].sum(),
            )
            profiles.append(
                LanguageProfile(
                    lang,
                    char_counts,
                    approx_profiles[lang].listed_words.take(common_bins),
                    word_counts,
                )
            )
    return profiles


def _compute_text_metrics(
    profiles: Sequence[LanguageProfile], limits: QualityThresholds, texts: pa.Array
) -> pa.StructArray:
    words = TokenizedTexts(texts)
    char_counts = char_class_counts(texts)
    normalized_vocab = _normalize_vocabulary(words)
    n_chars = char_counts.sum(axis=1)
    nearest = np.full(len(texts), len(profiles))
    distances = np.full((2, len(texts)), np.inf)
    diverges = np.zeros(len(texts), bool)
    for profile_index, profile in enumerate(profiles):
        word_counts = _word_histograms(words, normalized_vocab, profile.common_words)
        char_distance = jensen_shannon(char_counts, profile.char_counts)
        word_distance = jensen_shannon(word_counts, profile.word_counts)
        is_char_outlier = char_distance > _adjust_for_sample_size(
            limits.max_char_distance, char_counts
        )
        is_word_outlier = word_distance > _adjust_for_sample_size(
            limits.max_word_distance, word_counts
        )
        is_char_outlier &= n_chars >= limits.min_chars_to_compare
        is_word_outlier &= words.counts >= limits.min_words_to_compare
        is_closer = (char_distance + word_distance < distances.sum(axis=0)) & (
            words.counts > 0
        )
        nearest[is_closer] = profile_index
        distances[:, is_closer] = char_distance[is_closer], word_distance[is_closer]
        diverges[is_closer] = (is_char_outlier | is_word_outlier)[is_closer]
    is_unmatched = nearest == len(profiles)
    return struct_array(
        n_words=words.counts,
        word_chars=n_chars - char_counts[:, WHITE_SPACE].sum(axis=1),
        n_symbols=char_counts[:, CharClass.MARKUP],
        n_dup_lines=line_counts(texts)[1],
        n_repeat_words=words.count_where(words.in_repeated_window(_REPEAT_WINDOW)),
        profile_lang=pa.array([*(p.lang for p in profiles), None], pa.string()).take(
            nearest
        ),
        char_distance=pa.array(distances[0], mask=is_unmatched),
        word_distance=pa.array(distances[1], mask=is_unmatched),
        diverges=diverges,
    )


def apply_quality_rules(
    docs: DataFrame,
    profiles: Sequence[LanguageProfile],
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return ``doc_id``, five counts, ``base_failed``, ``kept`` and profile distances for each row.

    The counts are ``n_words``, ``word_chars``, ``n_symbols`` (any of ``#*$%&|<>``), ``n_dup_lines``
    (non-blank lines that duplicate an earlier line) and ``n_repeat_words``. A row is kept unless it
    fails the base rules or ``diverges``. Null text is treated as empty and fails the minimum word
    count. Distances are null if the text has no words or there are no profiles. Ties go to the
    first profile. Rows are evaluated independently on their full text, with no shuffle, so ids may
    be null or duplicated.
    """
    metrics_col = apply_text_udf(
        docs.sparkSession,
        partial(_compute_text_metrics, profiles, limits),
        _METRICS_SCHEMA,
    )
    base_failed = (
        f"n_words < {limits.min_words}"
        f" OR 100 * n_repeat_words > {limits.max_repeat_percent} * n_words"
    )
    metrics_df = docs.select("doc_id", metrics_col.alias("found")).select(
        "doc_id", "found.*"
    )
    base_cols = metrics_df.columns[:6]
    profile_cols = metrics_df.columns[6:]
    return metrics_df.selectExpr(
        *base_cols,
        f"{base_failed} AS base_failed",
        f"NOT ({base_failed} OR diverges) AS kept",
        *profile_cols,
    )
