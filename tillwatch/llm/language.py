"""Language identification: logistic regression on TF-IDF character n-grams.

Texts are normalised to lowercase letters and single spaces, and their n-grams are hashed into a
fixed number of features. FTRL with elastic-net penalties learns sparse weights, and temperature
scaling on a holdout set converts the logits into calibrated probabilities.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, map_from_arrays, struct, xxhash64

from tillwatch.llm.common.columns import let
from tillwatch.llm.common.groups import sample_training_rows
from tillwatch.llm.common.linear import MAX_WEIGHTS, Ftrl, SparseRows, softmax
from tillwatch.llm.common.text import LETTERS, char_classes, code_points, to_string_list
from tillwatch.llm.common.workers import (
    blocks,
    apply_text_udf,
    ship_package,
    struct_array,
    sanitized_text,
)

UNDETERMINED = "und"
# Hold out about one in this many sampled examples for calibration.
_CALIBRATION_STRIDE = 5
# Languages with fewer documents skip the holdout because they need every example for training.
_MIN_CALIBRATION_EXAMPLES = 20


@dataclass(frozen=True)
class CharNgrams:
    """N-grams of 1 to ``longest`` characters, hashed into ``2**bits`` features."""

    longest: int = 3
    bits: int = 17

    def counts(self, texts: pa.Array) -> SparseRows:
        padded = [f" {text.lower()} " for text in to_string_list(texts)]
        char_codes = code_points("".join(padded))
        text_ids = np.repeat(
            np.arange(len(padded), dtype=np.uint32), list(map(len, padded))
        )
        is_letter = char_classes(char_codes) <= max(LETTERS)
        is_text_start = text_ids != np.roll(text_ids, 1)
        is_text_start[:1] = True
        keep_mask = is_letter | np.roll(is_letter, 1) | is_text_start
        char_codes = np.where(is_letter, char_codes, np.uint32(ord(" ")))[keep_mask]
        text_ids = text_ids[keep_mask]

        rows, features = [], []
        hashes = np.ones(len(char_codes), np.uint32)
        for offset in range(self.longest):
            last_chars = char_codes[offset:]
            hashes = (hashes[: len(last_chars)] ^ last_chars) * np.uint32(0x9E3779B1)
            hashes = (hashes ^ (hashes >> np.uint32(15))) * np.uint32(0x85EBCA6B)
            in_same_text = text_ids[: len(last_chars)] == text_ids[offset:]
            rows.append(text_ids[offset:][in_same_text])
            features.append(hashes[in_same_text] >> np.uint32(32 - self.bits))
        return SparseRows.counted(
            len(texts), np.hstack(rows), np.hstack(features), self.bits
        )


@dataclass(frozen=True)
class TfIdf:
    """TF-IDF vectoriser with sublinear term frequency, smoothed IDF and L2 normalisation."""

    ngrams: CharNgrams
    idf: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, ngrams: CharNgrams) -> TfIdf:
        """Fit IDF weights on all documents. Each task emits one count per observed feature."""
        n_features = 2**ngrams.bits

        def count_doc_freqs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # The extra element after the last feature holds the total document count.
            doc_freqs = np.zeros(n_features + 1, np.int64)
            for batch in batches:
                doc_freqs[n_features] += len(batch)
                for block in blocks(batch["text"]):
                    np.add.at(doc_freqs, ngrams.counts(block).features, 1)
            seen_features = np.flatnonzero(doc_freqs)
            yield pa.record_batch(
                {"feature": seen_features, "documents": doc_freqs[seen_features]}
            )

        ship_package(docs.sparkSession)
        totals = (
            docs.select(sanitized_text())
            .mapInArrow(count_doc_freqs, "feature long, documents long")
            .groupBy("feature")
            .agg(F.sum("documents").alias("documents"))
            .toArrow()
        )
        smoothed = np.ones(n_features + 1)
        smoothed[totals["feature"].to_numpy()] += totals["documents"].to_numpy()
        return cls(
            ngrams,
            (1 + np.log(smoothed[n_features] / smoothed[:n_features])).astype(
                np.float32
            ),
        )

    def __call__(self, texts: pa.Array) -> SparseRows:
        counts = self.ngrams.counts(texts)
        tfidf_values = (1 + np.log(counts.values)) * self.idf[counts.features]
        return counts.with_values(tfidf_values).normalised()


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    features: TfIdf
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        return self.features(texts) @ self.weights / self.temperature

    def predict(self, texts: pa.Array) -> pa.StructArray:
        probabilities = softmax(self.logits(texts))
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        label_indices = np.where(
            has_letter, probabilities.argmax(axis=1), len(self.languages)
        )
        return struct_array(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(label_indices),
            score=probabilities.max(axis=1) * has_letter,
        )


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Find the temperature between 1/20 and 20 that minimises cross-entropy.

    Laplace smoothing is applied to the targets so that a perfectly classified sample does not
    drive the temperature to 0.
    """
    n_examples, n_classes = targets.shape
    smoothed = (targets * n_examples + 1) / (n_examples + n_classes)
    low, high = 1 / 20, 20.0
    for _ in range(40):
        mid = (low * high) ** 0.5
        is_overconfident = ((softmax(logits / mid) - smoothed) * logits).sum() > 0
        low, high = (mid, high) if is_overconfident else (low, mid)
    return high


def _predict_logits(model: LanguageModel, texts: pa.Array) -> pa.Array:
    return pa.array(model.logits(texts).tolist(), pa.list_(pa.float64()))


def _calibrate_model(model: LanguageModel, holdout_df: DataFrame) -> LanguageModel:
    logits_col = apply_text_udf(
        holdout_df.sparkSession, partial(_predict_logits, model), "array<double>"
    )
    scored = (
        holdout_df.select("draw", "target", logits_col.alias("logits"))
        .toArrow()
        .sort_by("draw")
    )
    if not len(scored):
        return model
    matrices = (np.stack(scored[name].to_numpy()) for name in ("logits", "target"))
    return replace(model, temperature=fit_temperature(*matrices))


def train_language_model(
    docs: DataFrame,
    max_examples_per_language: int = 2_000,
    ngrams: CharNgrams = CharNgrams(),
    learner: Ftrl = Ftrl(),
) -> LanguageModel | None:
    """Train a classifier on ``text`` and ``lang``, or return None if no document is labelled.

    Document frequencies use every labelled row, including duplicates. Weights and temperature are
    fitted on at most ``max_examples_per_language`` distinct, untruncated texts per language.
    Raises ValueError if the number of languages times features exceeds ``MAX_WEIGHTS``.
    """
    labelled_df = docs.select(sanitized_text(), col("lang").cast("string")).filter(
        "lang IS NOT NULL"
    )
    n_features = 2**ngrams.bits
    lang_counts = dict(
        labelled_df.groupBy("lang").count().take(MAX_WEIGHTS // n_features + 1)
    )
    if not lang_counts:
        return None
    if len(lang_counts) * n_features > MAX_WEIGHTS:
        raise ValueError(
            f"Too many languages for {n_features} features; use fewer bits"
        )
    languages = tuple(sorted(lang_counts))
    lang = col("lang")
    stratum_size = map_from_arrays(
        lit(list(lang_counts)), lit(list(lang_counts.values()))
    )[lang]
    sample_df = sample_training_rows(
        labelled_df, stratum_size, max_examples_per_language, "lang"
    ).withColumn(
        "target", array(*((lang == language).cast("double") for language in languages))
    )
    is_holdout = (xxhash64("text") % _CALIBRATION_STRIDE == 0) & (
        stratum_size >= _MIN_CALIBRATION_EXAMPLES
    )

    tfidf = TfIdf.fit(labelled_df, ngrams)
    weights = learner.fit(
        sample_df.filter(~is_holdout), tfidf, (n_features, len(languages))
    )
    holdout_df = sample_df.filter(is_holdout & col("text").rlike(r"\p{L}"))
    return _calibrate_model(LanguageModel(languages, tfidf, weights), holdout_df)


def _prediction_column(docs: DataFrame, model: LanguageModel | None) -> Column:
    if model is None:
        return struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    return apply_text_udf(
        docs.sparkSession, model.predict, "lang_pred string, score double"
    )


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and its probability ``score`` per row, without a shuffle.

    Predictions depend only on the full text, so null and duplicate ids pass through unchanged.
    The result is ``und`` with score 0 if the text is null, the text has no letters, or there is no
    model. Ties go to the language that sorts first by code point.
    """
    predictions_df = docs.select(
        "doc_id", _prediction_column(docs, model).alias("found")
    )
    return predictions_df.select("doc_id", "found.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel | None,
    min_score: float = 0.65,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: any) with at least ``min_score``.

    Without a model, only texts that contain no letters are filtered out.
    """
    if model is None:
        return docs.filter(col("text").rlike(r"\p{L}"))
    allowed_langs = sorted(
        set(model.languages if languages is None else languages) - {UNDETERMINED}
    )
    return docs.filter(
        let(
            _prediction_column(docs, model),
            lambda pred: pred["lang_pred"].isin(allowed_langs)
            & (pred["score"] >= min_score),
        )
    )
