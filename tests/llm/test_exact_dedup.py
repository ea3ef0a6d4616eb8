"""Tests that chunk-based deduplication is exact, even when chunk hashes collide."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql.functions import col

from tests.llm.support import (
    doc,
    create_docs_df,
    run_duckdb_query,
    make_edge_case_docs,
    generate_text,
)
from tests.support.compare import assert_rows_equal, collect_rows
from tillwatch.llm import queries, sql
from tillwatch.llm.exact_dedup import (
    Chunker,
    build_chunk_store,
    drop_exact_duplicates,
    find_exact_duplicates,
    build_chunk_recipes,
)

COLLIDING_CHUNKER = Chunker(mean_bytes=64, digest_bits=2)


def _make_docs() -> list[dict]:
    text = generate_text(1, 400)
    variants = [text + " ", text.upper(), text[:-1], "a. b. ", "b. a. ", "é", "é"]
    duplicates = [doc(i, text) for i in range(100, 400)]
    return (
        make_edge_case_docs()
        + duplicates
        + [doc(i, variant) for i, variant in enumerate(variants, 50)]
    )


def _brute_force_dedup(docs: list[dict]) -> list[dict]:
    def build_expected_row(row: dict) -> dict:
        text = row["text"] or ""
        group_ids = [other["doc_id"] for other in docs if (other["text"] or "") == text]
        keep_id = max(
            (doc_id for doc_id in group_ids if doc_id is not None), default=None
        )
        return {
            "doc_id": row["doc_id"],
            "keep_id": keep_id,
            "group_size": len(group_ids),
            "kept": row["doc_id"] == keep_id,
            "text_sha256": hashlib.sha256(text.encode()).hexdigest(),
        }

    return list(map(build_expected_row, docs))


@pytest.mark.parametrize("chunker", [Chunker(), COLLIDING_CHUNKER])
def test_duplicate_groups_match_brute_force(spark, chunker):
    assert_rows_equal(
        find_exact_duplicates(create_docs_df(spark, _make_docs()), chunker),
        _brute_force_dedup(_make_docs()),
    )


def test_recipes_and_chunk_store_reconstruct_every_text(spark):
    docs_df = create_docs_df(spark, _make_docs())
    store = dict(build_chunk_store(docs_df, COLLIDING_CHUNKER).collect())
    assert len(set(store.values())) == len(store)
    for _, digest, recipe in build_chunk_recipes(docs_df, COLLIDING_CHUNKER).collect():
        assert (
            hashlib.sha256("".join(map(store.get, recipe)).encode()).hexdigest()
            == digest
        )


def test_insertion_changes_only_nearby_chunks(spark):
    text = generate_text(2, 20_000)
    docs_df = create_docs_df(
        spark, [doc(1, text), doc(2, f"A new start. {text}"), doc(3, "x" * 300_000)]
    )
    chunks = dict(docs_df.select("doc_id", Chunker().chunks(col("text"))).collect())
    assert len(chunks[1]) > 30 and len(set(chunks[2]) - set(chunks[1])) <= 2
    assert max(map(len, chunks[3])) <= 2**16


def test_keeps_one_unmodified_row_per_text(spark):
    rows = [*_make_docs(), doc(11, generate_text(10), source="archive")]
    docs_df = create_docs_df(spark, rows)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    deduped_rows = collect_rows(deduped_df)
    assert sorted(row["text"] or "" for row in deduped_rows) == sorted(
        {row["text"] or "" for row in rows}
    )
    assert {row["doc_id"] for row in deduped_rows} == {
        row["keep_id"] for row in _brute_force_dedup(rows)
    }
    assert [row["source"] for row in deduped_rows if row["doc_id"] == 11] == ["archive"]


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(create_docs_df(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, sample_dir):
    assert_rows_equal(
        queries.exact_copies(spark, sample_dir),
        run_duckdb_query(sql.EXACT_DUPLICATES, sample_dir),
    )
