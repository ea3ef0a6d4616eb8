"""Test near-duplicate detection against a brute-force pairwise comparison of full shingle sets."""

from __future__ import annotations

import math
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    doc,
    create_docs_df,
    run_duckdb_query,
    make_edge_case_docs,
    generate_text,
)
from tests.support.compare import assert_rows_equal
from tillwatch.llm import queries, sql
from tillwatch.llm.minhash import MinHash, Signatures
from tillwatch.llm.near_dedup import drop_near_duplicates, find_near_duplicates


def _shingles(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return {tuple(words[start : start + width]) for start in starts}


def _brute_force_dedup(docs: list[dict], width: int) -> list[dict]:
    shingle_sets = [(row["doc_id"], _shingles(row["text"], width)) for row in docs]
    components = {doc_id: doc_id for doc_id, _ in shingle_sets}
    for (id_a, set_a), (id_b, set_b) in combinations(
        [entry for entry in shingle_sets if entry[0] is not None and entry[1]], 2
    ):
        n_shared = len(set_a & set_b)
        if 100 * n_shared >= 80 * (len(set_a) + len(set_b) - n_shared):
            low, high = sorted((components[id_a], components[id_b]))
            components = {
                doc_id: low if label == high else label
                for doc_id, label in components.items()
            }
    return [
        dict(
            doc_id=doc_id,
            n_shingles=len(shingles),
            component_id=components[doc_id],
            kept=components[doc_id] == doc_id,
        )
        for doc_id, shingles in shingle_sets
    ]


def _make_word_sequence(start: int, count: int, prefix: str = "w") -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, start + count))


def _make_docs() -> list[dict]:
    """Build a transitive chain with disjoint ends and a cluster of many near-threshold pairs."""
    rng = random.Random(0)
    texts = [_make_word_sequence(8 * step, 100, "c") for step in range(40)]
    for i in range(250):
        words = _make_word_sequence(0, 120).split()
        for _ in range(rng.randrange(14)):
            words[rng.randrange(120)] = f"edit{rng.randrange(2)}"
        texts.append(" ".join(words))
    texts += ["ONE", " one\n", "one two", "Éa b", "éa b"]
    ids = rng.sample(range(100, 10_000), len(texts))
    return make_edge_case_docs() + list(map(doc, ids, texts)) + [doc(4, texts[0])]


@pytest.mark.parametrize(("width", "block_size"), [(2, 16), (5, 1024)])
def test_connected_components_match_brute_force(spark, width, block_size):
    actual_df = find_near_duplicates(
        create_docs_df(spark, _make_docs()), MinHash(width), block_size
    )
    assert_rows_equal(actual_df, _brute_force_dedup(_make_docs(), width))


def test_applies_exact_threshold_and_keeps_one_unmodified_row_per_group(spark):
    at_threshold = [
        doc(1, _make_word_sequence(0, 104)),
        doc(2, _make_word_sequence(0, 84)),
    ]
    below_threshold = [
        doc(3, _make_word_sequence(0, 104, "v")),
        doc(4, _make_word_sequence(0, 83, "v")),
    ]
    unmatchable = [doc(5, None), doc(6, ""), doc(None, _make_word_sequence(0, 104))]
    docs_df = create_docs_df(spark, at_threshold * 2 + below_threshold + unmatchable)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert [
        doc_id for (doc_id,) in deduped_df.select("doc_id").orderBy("doc_id").collect()
    ] == [None, 1, 3, 4, 5, 6]


@pytest.mark.parametrize(
    "docs", [[], [doc(1, None)], [doc(1, generate_text(1)), doc(2, generate_text(2))]]
)
def test_keeps_all_rows_when_there_are_no_candidate_pairs(spark, docs):
    assert drop_near_duplicates(create_docs_df(spark, docs)).count() == len(docs)


@pytest.mark.parametrize(("n_shared", "survivors"), [(80, 500), (50, 0)])
def test_signatures_keep_pairs_at_threshold_and_prune_dissimilar_pairs(
    n_shared, survivors
):
    minhash = MinHash(shingle_words=1)
    texts = [
        _make_word_sequence(1000 * i, count)
        for i in range(500)
        for count in (100, n_shared)
    ]
    signatures = Signatures(
        minhash, pa.chunked_array([minhash.sketch(pa.array(texts)).field(1)])
    )
    candidate_counts = [
        len(signatures.plausible(i, np.array([i + 1]))) for i in range(0, len(texts), 2)
    ]
    assert sum(candidate_counts) == survivors


def test_sequential_pruning_false_negative_rate_is_within_bound():
    minhash, match_prob = MinHash(), 0.8 + 0.2 / 256
    batch_pmf = [
        math.comb(32, m) * match_prob**m * (1 - match_prob) ** (32 - m)
        for m in range(33)
    ]
    survival_probs = np.ones(1)
    for min_matches in minhash.least_matches:
        survival_probs = np.convolve(survival_probs, batch_pmf)
        survival_probs[:min_matches] = 0
    assert 0 < 1 - survival_probs.sum() <= minhash.miss_probability


def test_query_matches_reference_sql(spark, sample_dir):
    assert_rows_equal(
        queries.near_copies(spark, sample_dir),
        run_duckdb_query(sql.NEAR_DUPLICATES, sample_dir),
    )
