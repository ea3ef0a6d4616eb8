"""Test language identification on held-out texts and its components against reference formulas."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    SYLLABLES,
    doc,
    create_docs_df,
    make_edge_case_docs,
    get_query_plan,
    generate_text,
)
from tests.support.records import read_table_rows
from tillwatch.llm import language, queries
from tillwatch.llm.common.linear import Ftrl, softmax


def _make_labelled_docs(
    start_id: int, docs_per_language: int, n_words: int = 40
) -> list[dict]:
    languages = list(SYLLABLES) * docs_per_language
    return [
        doc(i, generate_text(i, n_words, lang), lang)
        for i, lang in enumerate(languages, start_id)
    ]


@pytest.fixture(scope="module")
def model(spark) -> language.LanguageModel:
    docs_df = create_docs_df(
        spark, _make_labelled_docs(100, 120) + make_edge_case_docs()
    )
    return language.train_language_model(docs_df, max_examples_per_language=80)


def test_identifies_short_unseen_texts_with_sparse_weights(spark, model):
    held_out = _make_labelled_docs(5000, 50, n_words=4)
    predictions_df = language.identify_languages(
        create_docs_df(spark, [row | {"lang": "zz"} for row in held_out]), model
    )
    assert {row.doc_id: row.lang_pred for row in predictions_df.collect()} == {
        row["doc_id"]: row["lang"] for row in held_out
    }
    seen_mask = model.features.idf < model.features.idf.max()
    assert (
        0
        < np.count_nonzero(model.weights[seen_mask])
        < 0.9 * model.weights[seen_mask].size
    )


def test_predicts_from_full_text_and_marks_letterless_texts_undetermined(spark, model):
    docs = [
        *make_edge_case_docs(),
        doc(99, f"{generate_text(1, 3000, 'bb')} {generate_text(2, 30_000, 'cc')}"),
    ]
    predictions = language.identify_languages(
        create_docs_df(spark, docs), model
    ).collect()
    assert Counter(row.doc_id for row in predictions) == Counter(
        row["doc_id"] for row in docs
    )
    assert {row.doc_id for row in predictions if row[1:] == ("und", 0)} == {
        1,
        2,
        3,
        4,
        None,
    }
    assert all(0 <= row.score <= 1 for row in predictions)
    assert [row.lang_pred for row in predictions if row.doc_id == 99] == ["cc"]


def test_filter_preserves_matching_rows_and_evaluates_udf_once(spark, model):
    docs_df = create_docs_df(
        spark, _make_labelled_docs(10, 1) + [doc(1, None), doc(2, "123")]
    )
    filtered_df = language.filter_by_language(docs_df, model, languages=["aa", "cc"])
    assert (
        filtered_df.dtypes == docs_df.dtypes
        and get_query_plan(filtered_df).count("ArrowEvalPython") == 1
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == [10, 12]
    assert language.filter_by_language(docs_df, model, min_score=1).isEmpty()
    assert language.identify_languages(create_docs_df(spark, []), model).isEmpty()


def test_unlabelled_corpus_is_undetermined_and_filter_keeps_texts_with_letters(spark):
    docs_df = create_docs_df(
        spark, [doc(1, "text", lang=None), doc(2, None, lang=None)]
    )
    assert language.train_language_model(docs_df) is None
    assert {
        row[1:] for row in language.identify_languages(docs_df, None).collect()
    } == {("und", 0)}
    assert [
        row.doc_id for row in language.filter_by_language(docs_df, None).collect()
    ] == [1]


def test_ngrams_are_counted_per_normalized_text():
    counts = language.CharNgrams(bits=24).counts(pa.array(["Ab,  ab!", "", "ÉÉ"]))
    for normalized, (_, values) in zip([" ab ab ", " ", " éé "], counts):
        ngrams = Counter(
            normalized[i : i + n]
            for n in (1, 2, 3)
            for i in range(len(normalized) - n + 1)
        )
        assert sorted(values) == sorted(ngrams.values())


def test_ftrl_step_matches_closed_form():
    optimizer = Ftrl(alpha=2, beta=1, l1=0.2, l2=0.25)
    state = np.zeros((2, 3, 2))
    optimizer.step(state, np.array([0, 2]), np.array([1.0, 0.2]), np.array([1.0, 0.0]))
    # The gradient magnitudes are 0.5 and 0.1. The first gives a weight of
    # (0.5 - 0.2) / ((1 + 0.5) / 2 + 0.25); the second is below the L1 threshold and gives zero.
    assert optimizer.weights(*state) == pytest.approx(
        np.array([[0.3, -0.3], [0, 0], [0, 0]])
    )


def test_calibration_recovers_known_temperature():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 6, (20_000, 3))
    outcomes = rng.multinomial(1, softmax(logits / 3))
    assert language.fit_temperature(logits, outcomes) == pytest.approx(3, rel=0.05)


def test_identifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_dir, "documents")
    }
    queries.read_documents(spark, sample_dir).selectExpr(
        "doc_id", "text", "if(crc32(string(doc_id)) % 3 = 1, 'hidden', lang) AS lang"
    ).write.parquet(str(tmp_path / "documents.parquet"))
    held_out = (
        queries.document_languages(spark, str(tmp_path)).filter("held_out").collect()
    )
    accuracy = np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out])
    assert accuracy > 0.98
    assert np.mean([row.score for row in held_out]) == pytest.approx(accuracy, abs=0.05)
