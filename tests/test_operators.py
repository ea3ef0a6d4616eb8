"""Test the generic operators against brute-force reference implementations."""

from __future__ import annotations

import random
from datetime import datetime
from itertools import groupby, pairwise

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support.compare import assert_rows_equal
from tests.support.faults import settings
from tillwatch.operators.changes import build_change_feed
from tillwatch.operators.graph import connected_components, resolve_chains
from tillwatch.operators.history import join_as_of, versions
from tillwatch.operators.joins import salted_join, split_by_keys


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_with_balanced_partitions(spark, how):
    skewed_key_expr = "CASE id % 3 WHEN 0 THEN 6 WHEN 1 THEN id END AS key"
    skewed_df = spark.range(9000).selectExpr("id", skewed_key_expr)
    lookup_df = spark.range(0, 9000, 2).selectExpr("id AS key", "-id AS value")
    overrides = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, overrides):
        joined_df = salted_join(skewed_df, lookup_df, ["key"], how, spread_by="id")
        assert_rows_equal(joined_df, skewed_df.join(lookup_df, "key", how))
        partition_sizes = dict(
            joined_df.groupBy(spark_partition_id()).count().collect()
        ).values()
    assert len(partition_sizes) > 1 and max(partition_sizes) < 1.3 * min(
        partition_sizes
    )


@pytest.mark.parametrize(
    ("words", "most_strays"), [(2**21, 5), (256, 200), (1, 10_000)]
)
def test_key_filter_has_no_false_negatives_at_any_saturation(spark, words, most_strays):
    history_df = spark.range(10_000).selectExpr("id", "nullif(string(id), '0') AS key")
    batch_df = history_df.filter("id < 500")
    candidate_ids, unmatched_ids = (
        {row.id for row in split_df.collect()}
        for split_df in split_by_keys(
            history_df, batch_df.union(batch_df), ["key"], words
        )
    )
    assert candidate_ids >= set(range(500))
    assert unmatched_ids == set(range(10_000)) - candidate_ids
    assert len(candidate_ids) <= 500 + most_strays


def test_resolve_chains_matches_sequential_traversal(spark):
    rng = random.Random(3)
    links = {node: rng.randrange(330) for node in range(300)}
    links |= dict(pairwise(range(1000, 1100))) | {
        2000: 2001,
        2001: 2000,
        2002: 2002,
        2003: 2000,
    }

    def traverse_chain(node):
        for depth in range(1, len(links) + 1):
            node = links[node]
            if node not in links:
                return node, depth
        return None, None

    chains_df = resolve_chains(
        spark.createDataFrame(list(links.items()), "node int, next int")
    )
    actual = {row.node: (row.end, row.depth) for row in chains_df.collect()}
    assert actual == {node: traverse_chain(node) for node in links}


@pytest.mark.parametrize("max_nodes", [None, 1000])
def test_connected_components_match_naive_union_find(spark, max_nodes):
    rng = random.Random(5)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(150)]
    edges += pairwise(rng.sample(range(300, 360), 60))
    edges += [(999, leaf) for leaf in range(400, 450)]

    component_by_node = {}
    for edge in edges:
        merged = set().union(*[component_by_node.get(node, {node}) for node in edge])
        component_by_node |= dict.fromkeys(merged, merged)

    labels_df = connected_components(
        spark.createDataFrame(edges, "a int, b int"), max_nodes
    )
    expected = [
        (node, min(nodes))
        for node, nodes in component_by_node.items()
        if node != min(nodes)
    ]
    assert sorted(labels_df.collect()) == sorted(expected)


def test_change_feed_distinguishes_null_values_from_missing_rows(spark):
    schema = "id int, value string, stamp int"
    old_df = spark.createDataFrame([(1, None, 0), (2, None, 0), (3, None, 0)], schema)
    new_df = spark.createDataFrame([(1, None, 1), (2, "b", 1), (4, None, 1)], schema)
    assert set(
        build_change_feed(old_df, new_df, ["id"], ignore=["stamp"]).collect()
    ) == {
        ("update_preimage", 2, None),
        ("update_postimage", 2, "b"),
        ("delete", 3, None),
        ("insert", 4, None),
    }


def test_versions_across_days_match_single_pass_per_key(spark):
    rng = random.Random(3)
    times = sorted(
        datetime(2025, 1, rng.randrange(1, 29), rng.randrange(3)) for _ in range(300)
    )
    rows = [
        (rng.choice("abcd"), ts, i, rng.choice([None, "on", "on"]))
        for i, ts in enumerate(times)
    ]
    expected = []
    for key in "abcd":
        runs = groupby((row for row in rows if row[0] == key), key=lambda row: row[3])
        version_starts = [(state, next(run)[1]) for state, run in runs]
        for i, ((state, start), (_, end)) in enumerate(
            pairwise([*version_starts, (None, None)])
        ):
            expected.append((key, i + 1, state, start, end, "state" if i else None))
    arrivals_df = spark.createDataFrame(
        rows, "id string, at timestamp_ntz, no int, state string"
    )
    history_df = versions(arrivals_df, "id", ["at", "no"], ["state"])
    assert history_df.orderBy("id", "version_no").collect() == expected


def test_as_of_join_returns_version_effective_on_each_day(spark):
    version_starts = [("a", 2, 1), ("a", 5, 2), ("a", 8, 3), ("b", 1, 1)]
    history_df = spark.createDataFrame(
        version_starts, "id string, from_day int, version_no int"
    )
    days_df = spark.range(1, 10).selectExpr("'a' AS id", "int(id) AS day")
    joined_df = (
        join_as_of(days_df, history_df, "id", "day")
        .orderBy("day")
        .select("version.version_no")
    )
    assert [version_no for (version_no,) in joined_df.collect()] == [
        None,
        1,
        1,
        1,
        2,
        2,
        2,
        3,
        3,
    ]
