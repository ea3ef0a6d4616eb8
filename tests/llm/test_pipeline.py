"""Tests that pipeline stages chain correctly and that each stage handles edge cases on its own."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import count, spark_partition_id

import corpus_pipeline
from tests.llm.support import (
    SYLLABLES,
    doc,
    create_docs_df,
    make_edge_case_docs,
    generate_text,
    split_words,
)
from tests.support.faults import settings
from tillwatch.llm.common.groups import with_group_aggregates
from tillwatch.storage.scratch import materialize


def test_each_stage_produces_expected_output(spark):
    clean_docs = [
        doc(i, generate_text(i, 150, lang), lang, lang)
        for i, lang in enumerate(list(SYLLABLES) * 20, 100)
    ]
    exact_dup = clean_docs[0] | {"doc_id": 1}
    near_dup = clean_docs[1] | {"doc_id": 900, "text": clean_docs[1]["text"] + " ka"}
    docs_df = create_docs_df(
        spark, [*clean_docs, exact_dup, near_dup, doc(2, None), doc(3, "12 34")]
    )
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, ""))
        stage_outputs.append(docs_df.collect())

    filtered_ids, exact_dedup_ids, near_dedup_ids, mixed_ids, packed_ids = (
        [row.doc_id for row in rows] for rows in stage_outputs
    )
    clean_ids = [row["doc_id"] for row in clean_docs]
    assert sorted(filtered_ids) == [1, *clean_ids, 900]
    assert sorted(exact_dedup_ids) == [*clean_ids, 900]
    assert sorted(near_dedup_ids) == clean_ids
    words_per_source = Counter(
        row.source for row in stage_outputs[3] for _ in split_words(row.text)
    )
    assert words_per_source == {"aa": 1500, "bb": 3000, "cc": 4500}
    assert sorted(packed_ids) == sorted(mixed_ids)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_preserves_schema(spark, name, stage):
    docs_df = create_docs_df(spark, make_edge_case_docs())
    result_df = stage(spark, docs_df, "")
    assert 7 in {row.doc_id for row in result_df.collect()}
    assert (
        result_df.dtypes == docs_df.dtypes
        or (name, stage) == corpus_pipeline.STAGES[-1]
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    create_docs_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_skewed_key_is_spread_across_partitions(spark):
    skewed_df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 40,
    }
    with settings(spark, shuffle_join_conf):
        counts_df = with_group_aggregates(
            skewed_df, "key", [count("*").alias("n")], spread_by="id"
        )
        result_rows = counts_df.select(spark_partition_id(), "n").collect()
    assert Counter(n for _, n in result_rows) == {1: 20_000, 10_000: 10_000}
    assert max(
        Counter(partition_id for partition_id, _ in result_rows).values()
    ) < 0.06 * len(result_rows)
