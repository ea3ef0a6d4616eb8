"""Test mixing targets against hand-computed values and budget cutoffs against a per-source sort."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.llm.support import (
    doc,
    create_docs_df,
    make_edge_case_docs,
    generate_text,
    split_words,
)
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.faults import settings
from tillwatch.llm.mixing import cyclic_weights, mix, plan_mix


def _make_docs() -> list[dict]:
    sources = ["hot"] * 6 + ["Zed", "é", "😀", "￮", ""]
    return make_edge_case_docs() + [
        doc(i, generate_text(i, i % 300), source=sources[i % 11])
        for i in range(20, 700)
    ]


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    weights = dict(
        cyclic_weights(create_docs_df(spark, _make_docs()), (1, 2, 3)).collect()
    )
    assert weights == {
        "": 1,
        "Zed": 2,
        "hot": 3,
        "web": 1,
        "é": 2,
        "￮": 3,
        "😀": 1,
        None: 2,
    }


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(spark):
    sizes = {"a": 800, "b": 100, "c": 10, "d": 0, "unweighted": 90}
    docs_df = create_docs_df(
        spark,
        [
            doc(i, "w " * n, source=source)
            for i, (source, n) in enumerate(sizes.items())
        ],
    )
    weights_df = spark.createDataFrame(
        zip("abcd", (1, 2, 3, 1)), "source string, weight int"
    )
    # Source b starts with 286 of 1000 words. Capping c and d raises that to 647, so b is capped too.
    assert sorted(
        plan_mix(docs_df, weights_df).select("source", "target", "taken").collect()
    ) == [
        ("a", 670, 670),
        ("b", 300, 300),
        ("c", 30, 30),
        ("d", 0, 0),
        ("unweighted", 0, 0),
    ]


def test_each_source_meets_its_exact_budget_regardless_of_partitioning(spark):
    docs_df = create_docs_df(spark, _make_docs())
    weights_df = cyclic_weights(docs_df, (1, 2, 3))
    plan = collect_rows(plan_mix(docs_df, weights_df))
    sizes = Counter(len(split_words(row["text"])) for row in _make_docs())
    assert Counter(row["size"] for row in plan) == sizes
    targets = {row["source"]: row["target"] for row in plan}
    assert sum(targets.values()) == pytest.approx(sum(row["size"] for row in plan))
    for source, target in targets.items():
        source_rows = sorted(
            (row for row in plan if row["source"] == source),
            key=lambda row: (row["draw"], -row["taken"]),
        )
        epochs, remaining = divmod(
            int(target + 0.5), sum(row["size"] for row in source_rows)
        )
        for row in source_rows:
            assert (
                row["taken"]
                == epochs * row["size"] + min(remaining, row["size"])
                <= 3 * row["size"]
            )
            remaining -= min(remaining, row["size"])
    with settings(spark, {"spark.sql.shuffle.partitions": 7}):
        assert_rows_equal(plan_mix(docs_df.repartition(5), weights_df), plan)
    assert_rows_equal(plan_mix(docs_df, weights_df, rows_per_slab=10), plan)


def test_mixed_word_counts_match_plan(spark):
    docs_df = create_docs_df(spark, _make_docs())
    weights_df = cyclic_weights(docs_df, (1, 2, 3))
    mixed_df = mix(docs_df, weights_df)
    assert mixed_df.dtypes == docs_df.dtypes
    texts = {row["doc_id"]: row["text"] for row in _make_docs() if row["text"]}
    actual, expected = Counter(), Counter()
    for row in mixed_df.collect():
        assert texts[row.doc_id].startswith(row.text) and row.n_chars == len(row.text)
        actual[row.doc_id] += len(split_words(row.text))
    for row in plan_mix(docs_df, weights_df).collect():
        expected[row.doc_id] += row.taken
    assert actual == expected


@pytest.mark.parametrize("rows", [[], [doc(1, None), doc(2, " ", source=None)]])
def test_corpus_without_words_returns_empty_mix(spark, rows):
    docs_df = create_docs_df(spark, rows)
    weights_df = cyclic_weights(docs_df, (1,))
    assert plan_mix(docs_df, weights_df).select("target", "taken").collect() == [
        (0, 0)
    ] * len(rows)
    assert mix(docs_df, weights_df).isEmpty()
