"""Tests that results are unchanged when shuffle output is lost, as in an executor failure."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.support import (
    SYLLABLES,
    doc,
    create_docs_df,
    make_edge_case_docs,
    generate_text,
)
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.faults import losing_shuffles
from tillwatch.llm.queries import stored_token_ids


@pytest.mark.parametrize("job", [corpus_pipeline.run, stored_token_ids])
def test_job_recovers_from_lost_shuffle_output(spark, tmp_path, job):
    clean_docs = [
        doc(i, generate_text(i, 150, lang), lang, lang)
        for i, lang in enumerate(list(SYLLABLES) * 20, 100)
    ]
    near_dups = [
        row | {"doc_id": -row["doc_id"], "text": row["text"] + " ka"}
        for row in clean_docs[::4]
    ]
    create_docs_df(spark, clean_docs + near_dups + make_edge_case_docs()).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    baseline_rows = collect_rows(job(spark, str(tmp_path)))
    with losing_shuffles(spark):
        recovered_rows = collect_rows(job(spark, str(tmp_path)))
    assert baseline_rows
    assert_rows_equal(recovered_rows, baseline_rows)
