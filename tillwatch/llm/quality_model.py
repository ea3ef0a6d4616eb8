"""Weakly supervised quality classifier that needs no manual labels.

Overlapping labelling functions vote on every document. Expectation-maximisation uses their
agreement to estimate each function's accuracy on good and bad text (Dawid and Skene, 1979). The
resulting soft labels train a linear classifier on hashed word and word-shape features, so the
labelling functions are not needed at inference time.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillwatch.llm.common.groups import sample_training_rows
from tillwatch.llm.common.linear import Ftrl, SparseRows, softmax
from tillwatch.llm.common.text import (
    LETTERS,
    CharClass,
    TokenizedTexts,
    char_class_counts,
    line_counts,
)
from tillwatch.llm.common.workers import apply_text_udf, sanitized_text
from tillwatch.storage.scratch import materialize

BAD, GOOD, ABSTAIN = 0, 1, 2

# Thresholds per signal: (max value to vote GOOD, min value to vote BAD). Values in between abstain.
LABELLING_FUNCTIONS = {
    "markup_chars": (0.01, 0.05),
    "markup_words": (0.02, 0.20),
    "non_letter_chars": (0.10, 0.22),
    "letterless_words": (0.05, 0.25),
    "upper_case_chars": (0.10, 0.30),
    "emphatic_words": (0.05, 0.25),
    "stuttered_words": (0.05, 0.25),
    "repeated_passages": (0.20, 0.60),
    "repeated_lines": (0.10, 0.60),
    "commonest_word": (0.12, 0.25),
    "narrow_vocabulary": (0.15, 0.25),
}
# Ratios are unreliable below this word count, so shorter texts never get a BAD vote.
_MIN_WORDS_FOR_NEGATIVE_VOTE = 8
# Accuracy on (bad, good) text: each heuristic detects only one defect and rarely flags good text.
_PRIOR_ACCURACY = (0.3, 0.99)
_PRIOR_VOTES = 10
_FEATURE_BITS = 16
# The lowest feature indices encode word shape: a character-class bitmask plus two repetition flags.
_SHAPE_FEATURES = 2 ** (len(CharClass) + 2)


class _WordFeatures:
    """Per-word features for a block of texts, shared by the labelling functions and classifier."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = words = TokenizedTexts(texts)
        has_class = char_class_counts(words.vocabulary) > 0
        self.classes = (has_class @ (1 << np.arange(len(CharClass))))[words.codes]
        self.stutters = words.ahead(words.codes + 1, 1) == words.codes + 1
        self.repeats = words.in_repeated_window(3)

    def share(self, condition: np.ndarray) -> np.ndarray:
        return self.words.count_where(condition) / np.maximum(self.words.counts, 1)

    def have(self, *classes: CharClass) -> np.ndarray:
        return self.classes & sum(1 << char_class for char_class in classes) > 0


def compute_signals(texts: pa.Array) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return each text's word count and quality signals, which range from 0 (good) to 1 (bad)."""
    word_features = _WordFeatures(texts)
    char_counts = char_class_counts(texts)
    words = word_features.words
    n_words = np.maximum(words.counts, 1)
    n_visible = np.maximum(
        np.delete(char_counts, [CharClass.SPACE, CharClass.NEWLINE], 1).sum(axis=1), 1
    )
    term_counts = SparseRows.counted(
        len(texts), words.owner, words.codes, len(words.vocabulary).bit_length()
    )
    max_term_count = np.zeros(len(texts))
    np.maximum.at(max_term_count, term_counts.rows, term_counts.values)
    n_distinct = np.bincount(term_counts.rows, minlength=len(texts))
    n_lines, n_repeated_lines = line_counts(texts)
    return words.counts, {
        "markup_chars": char_counts[:, CharClass.MARKUP] / n_visible,
        "markup_words": word_features.share(word_features.have(CharClass.MARKUP)),
        "non_letter_chars": 1 - char_counts[:, LETTERS].sum(axis=1) / n_visible,
        "letterless_words": word_features.share(
            ~word_features.have(*LETTERS, CharClass.DIGIT)
        ),
        "upper_case_chars": char_counts[:, CharClass.UPPER] / n_visible,
        "emphatic_words": word_features.share(word_features.have(CharClass.EMPHASIS)),
        "stuttered_words": word_features.share(word_features.stutters),
        "repeated_passages": word_features.share(word_features.repeats),
        "repeated_lines": n_repeated_lines / np.maximum(n_lines, 1),
        "commonest_word": (max_term_count - 1) / n_words,
        "narrow_vocabulary": 1 - np.log1p(n_distinct) / np.log1p(n_words),
    }


def ballots(texts: pa.Array) -> pa.Array:
    """Encode each text's votes as the digits of a base-3 integer, or -1 if it has no words."""
    n_words, signals = compute_signals(texts)
    vote_codes = np.zeros(len(texts), np.int64)
    for position, (name, (good_max, bad_min)) in enumerate(LABELLING_FUNCTIONS.items()):
        is_bad = (signals[name] >= bad_min) & (n_words >= _MIN_WORDS_FOR_NEGATIVE_VOTE)
        vote_codes += 3**position * np.select(
            [signals[name] <= good_max, is_bad], [GOOD, BAD], ABSTAIN
        )
    return pa.array(np.where(n_words > 0, vote_codes, -1))


def _decode_votes(vote_codes: np.ndarray) -> np.ndarray:
    return vote_codes[:, None] // 3 ** np.arange(len(LABELLING_FUNCTIONS)) % 3


@dataclass(frozen=True)
class LabelModel:
    """Class priors and the accuracy of each labelling function (columns) per class (rows)."""

    class_shares: np.ndarray
    accuracies: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, max_iter: int = 500
    ) -> LabelModel:
        """Fit by expectation-maximisation on distinct vote patterns weighted by ``counts``.

        The accuracies are initialised and smoothed with prior pseudo-counts. The prior determines
        which latent class is GOOD, even if the corpus contains only one class.
        """
        prior_accuracies = np.tile(_PRIOR_ACCURACY, (votes.shape[1], 1)).T
        model = cls(np.array([0.5, 0.5]), prior_accuracies)
        for _ in range(max_iter):
            class_counts = model.posterior(votes).T * counts
            n_correct = np.stack(
                [class_counts[label] @ (votes == label) for label in (BAD, GOOD)]
            )
            n_votes = class_counts @ (votes != ABSTAIN)
            previous = model
            model = cls(
                (class_counts.sum(axis=1) + 1) / (counts.sum() + 2),
                (n_correct + _PRIOR_VOTES * prior_accuracies)
                / (n_votes + _PRIOR_VOTES),
            )
            if np.abs(model.accuracies - previous.accuracies).max() < 1e-9:
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probabilities of BAD and GOOD for each row of votes."""
        log_likelihoods = [
            (votes == label) @ np.log(accuracy)
            + (votes == 1 - label) @ np.log1p(-accuracy)
            for label, accuracy in enumerate(self.accuracies)
        ]
        return softmax(np.column_stack(log_likelihoods) + np.log(self.class_shares))

    def targets(self, texts: pa.Array) -> pa.Array:
        posterior = self.posterior(_decode_votes(ballots(texts).to_numpy()))
        return pa.array(posterior.tolist(), pa.list_(pa.float64()))

    def describe(self) -> Mapping[str, tuple[float, float]]:
        """Return each labelling function's estimated accuracy on (bad, good) text."""
        return dict(zip(LABELLING_FUNCTIONS, map(tuple, self.accuracies.T.tolist())))


def hashed_features(texts: pa.Array) -> SparseRows:
    """Return the square-rooted relative frequencies of hashed words and word shapes per text."""
    word_features = _WordFeatures(texts)
    words = word_features.words
    shape_ids = (
        word_features.classes << 2 | word_features.stutters << 1 | word_features.repeats
    )
    word_buckets = words.hashes() % np.uint64(2**_FEATURE_BITS - _SHAPE_FEATURES)
    feature_ids = np.append(shape_ids, word_buckets.astype(np.int64) + _SHAPE_FEATURES)
    counts = SparseRows.counted(
        len(texts), np.tile(words.owner, 2), feature_ids, _FEATURE_BITS
    )
    return counts.with_values(np.sqrt(counts.values / words.counts[counts.rows]))


@dataclass(frozen=True)
class QualityModel:
    label_model: LabelModel
    weights: np.ndarray

    def score(self, texts: pa.Array) -> pa.Array:
        features = hashed_features(texts)
        has_words = features.row_sums(features.values) > 0
        return pa.array(softmax(features @ self.weights)[:, GOOD] * has_words)


def train_quality_model(
    docs: DataFrame, max_examples: int = 8_000, learner: Ftrl = Ftrl()
) -> QualityModel:
    """Train a quality model using only the ``text`` column.

    Accuracies are estimated from the votes on all rows with at least one word, including
    duplicates; at most 3 ** len(LABELLING_FUNCTIONS) distinct vote patterns are collected to the
    driver. The classifier is fitted on at most ``max_examples`` distinct, untruncated texts. With
    no training examples, every text with at least one word scores 0.5.
    """
    spark = docs.sparkSession
    votes_df = docs.select(apply_text_udf(spark, ballots, "long").alias("ballot"))
    pattern_counts = votes_df.groupBy("ballot").count().toArrow().sort_by("ballot")
    vote_codes, counts = (
        pattern_counts[name].to_numpy() for name in ("ballot", "count")
    )
    label_model = LabelModel.fit(
        _decode_votes(vote_codes[vote_codes >= 0]), counts[vote_codes >= 0]
    )

    texts = docs.select(sanitized_text()).filter(col("text").rlike(r"\S"))
    sample_df = sample_training_rows(
        texts, lit(int(counts[vote_codes >= 0].sum())), max_examples
    )
    train_df = sample_df.withColumn(
        "target", apply_text_udf(spark, label_model.targets, "array<double>")
    )
    weights = learner.fit(materialize(train_df), hashed_features, (2**_FEATURE_BITS, 2))
    return QualityModel(label_model, weights)


def score_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``score`` (the probability of good quality) and ``kept`` for each row.

    The ``min_score`` threshold is inclusive. Null texts and texts without words score 0. Rows are
    scored independently on their full text, with no shuffle, so ids may be null or duplicated.
    """
    scored_df = docs.select(
        "doc_id",
        apply_text_udf(docs.sparkSession, model.score, "double").alias("score"),
    )
    return scored_df.withColumn("kept", col("score") >= min_score)
