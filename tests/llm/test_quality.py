"""Test the quality rules against reference counts and the trained model against held-out labels."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    SYLLABLES,
    doc,
    create_docs_df,
    make_edge_case_docs,
    get_query_plan,
    generate_text,
    split_words,
)
from tests.support.compare import assert_rows_equal
from tests.support.records import read_table_rows
from tillwatch.llm import queries
from tillwatch.llm.quality_model import (
    ABSTAIN,
    LabelModel,
    score_quality,
    train_quality_model,
)
from tillwatch.llm.quality_rules import (
    QualityThresholds,
    fit_profiles,
    jensen_shannon,
    apply_quality_rules,
)

# Generators of synthetic, deliberately corrupted text.
JUNK_GENERATORS = {
    "symbols": lambda words: "### ".join(words),
    "shouting": lambda words: "!! ".join(words).upper(),
    "menu": lambda words: " | ".join(word for word in words if len(word) > 4),
    "stutter": lambda words: " ".join(word for word in words[:8] for _ in range(20)),
}


def _make_corpus(start_id: int) -> tuple[list[dict], set[int]]:
    """Return documents in three languages, with every tenth one corrupted, and the junk ids."""
    docs = [
        doc(i, generate_text(i, 200, lang), lang)
        for i, lang in enumerate(list(SYLLABLES) * 100, start_id)
    ]
    for corrupt, row in zip(list(JUNK_GENERATORS.values()) * 8, docs[::10]):
        row["text"] = corrupt(split_words(row["text"]))
    return docs, {row["doc_id"] for row in docs[::10]}


def _expected_base_features(row: dict) -> dict:
    text = row["text"] or ""
    words = split_words(row["text"])
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "doc_id": row["doc_id"],
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50
        or 100 * len(repeated_positions) > 50 * len(words),
    }


def test_base_features_match_reference_counts(spark):
    def make_word_sequence(count: int) -> str:
        return " ".join(f"w{i}" for i in range(count))

    texts = [
        "a a a",
        "a a a a",
        "a b",
        "c a b",
        "x\nx\nx \n \n \nx\r\nx",
        "<a>|#*$%&@",
        make_word_sequence(49),
    ]
    texts += [
        make_word_sequence(50),
        f"{'a ' * 25}{make_word_sequence(25)}",
        f"{'a ' * 26}{make_word_sequence(25)}",
    ]
    rows = make_edge_case_docs() + [doc(i, text) for i, text in enumerate(texts, 100)]
    docs_df = create_docs_df(spark, rows)
    expected = list(map(_expected_base_features, rows))
    result_df = apply_quality_rules(docs_df, fit_profiles(docs_df))
    assert_rows_equal(result_df.select(*expected[0]), expected)
    assert result_df.filter("kept AND base_failed").isEmpty()
    assert get_query_plan(result_df).count("ArrowEvalPython") == 1


def test_jensen_shannon_distance_matches_definition():
    distances = jensen_shannon(np.array([[3, 0], [0, 9], [1, 1]]), np.array([5, 0]))
    assert distances == pytest.approx([0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))])


def test_profiles_reject_only_junk_regardless_of_language_label(spark):
    rows, junk_ids = _make_corpus(0)
    profiles = fit_profiles(create_docs_df(spark, rows))
    for profile in profiles:
        lang_text = " ".join(row["text"] for row in rows if row["lang"] == profile.lang)
        counts = Counter(word.lower().strip(".,!#|") for word in split_words(lang_text))
        common_words = {
            word for word, n in counts.items() if n >= 0.005 * counts.total()
        }
        assert set(profile.common_words.to_pylist()) == common_words

    result_rows = apply_quality_rules(
        create_docs_df(spark, [row | {"lang": None} for row in rows]), profiles
    ).collect()
    assert {row.doc_id for row in result_rows if not row.kept} == junk_ids
    assert all(
        row.profile_lang == rows[row.doc_id]["lang"] for row in result_rows if row.kept
    )
    short_text_df = create_docs_df(spark, [doc(1, "KA!! LO!! MI!!")])
    assert (
        apply_quality_rules(short_text_df, profiles, QualityThresholds(min_words=1))
        .first()
        .kept
    )


def test_falls_back_to_base_rules_without_profiles(spark):
    assert (
        fit_profiles(create_docs_df(spark, [])) == []
        and apply_quality_rules(create_docs_df(spark, []), []).isEmpty()
    )
    result = apply_quality_rules(
        create_docs_df(spark, [doc(1, generate_text(1))]), []
    ).first()
    assert result.kept and result.char_distance is None


def test_label_model_recovers_known_accuracies():
    rng = np.random.default_rng(0)
    accuracies = np.array([[0.9, 0.4, 0.6, 0.3, 0.5], [0.95, 0.99, 0.8, 0.98, 0.5]])
    true_labels = (rng.random((50_000, 1)) < 0.8).astype(int)
    votes = np.where(
        rng.random((50_000, 5)) < accuracies[true_labels[:, 0]],
        true_labels,
        1 - true_labels,
    )
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.03)
    assert model.class_shares == pytest.approx([0.2, 0.8], abs=0.01)


def test_model_rejects_unseen_junk_and_scores_edge_cases(spark):
    model = train_quality_model(
        create_docs_df(spark, _make_corpus(100)[0] + make_edge_case_docs())
    )
    held_out, junk_ids = _make_corpus(1000)
    scored_rows = score_quality(
        create_docs_df(spark, held_out + make_edge_case_docs()), model
    ).collect()
    assert len(scored_rows) == len(held_out + make_edge_case_docs()) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert {
        row.doc_id
        for row in scored_rows
        if not row.kept and row.doc_id in range(1000, 2000)
    } == junk_ids
    assert {row.doc_id for row in scored_rows if row.score == 0} == {1, 2, 3, None}


@pytest.mark.parametrize("size", [0, 1, 200])
def test_keeps_all_rows_of_clean_corpus(spark, size):
    docs_df = create_docs_df(
        spark, [doc(i, generate_text(i, 20 + i)) for i in range(size)]
    )
    assert (
        score_quality(docs_df, train_quality_model(docs_df)).filter("kept").count()
        == size
    )


def test_quality_queries_match_held_out_labels(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["quality"] == 1
        for row in read_table_rows(sample_dir, "labels")
    }
    rule_results_df = queries.quality_verdicts(spark, sample_dir).filter(
        "n_words >= 50"
    )
    for result_df in (rule_results_df, queries.quality_scores(spark, sample_dir)):
        predictions = dict(result_df.select("doc_id", "kept").collect())
        for label, min_recall in ((True, 0.99), (False, 0.9)):
            correct = [
                predictions[doc_id] == label
                for doc_id in predictions
                if true_labels.get(doc_id) is label
            ]
            assert np.mean(correct) >= min_recall
