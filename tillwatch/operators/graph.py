"""Resolve chains and connected components in a logarithmic number of passes.

Each pass is written to shared storage to truncate the lineage. Many nodes can point at the same
node, so lookups are salted, or broadcast if the caller guarantees a small enough ``max_nodes``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit

from tillwatch.operators.frames import union_all
from tillwatch.operators.joins import fits_broadcast, prefilter_by_keys, salted_join
from tillwatch.storage.scratch import materialize


def _join_lookup(df: DataFrame, lookup: DataFrame, max_nodes: int | None) -> DataFrame:
    """Left-join a lookup with one row per node, using its first column as the join key."""
    key = lookup.columns[0]
    if fits_broadcast(lookup, max_nodes):
        return df.join(broadcast(lookup), key, "left")
    return salted_join(df, lookup, [key], "left", spread_by=df.drop(key).columns[0])


def resolve_chains(edges: DataFrame, max_nodes: int | None = None) -> DataFrame:
    """Follow edges from ``node`` to ``next`` until reaching a node with no outgoing edge.

    Each ``node`` must have exactly one non-null ``next``. Returns ``node``, the ``end`` of its
    chain and the ``depth`` in edges; both are null if the chain leads into a cycle.

    Pointer jumping doubles the distance covered in each pass. If any unresolved chain has an end,
    the shortest reaches it in the next pass, so a pass that resolves none leaves only cycles.
    """
    unresolved_df = materialize(
        edges.selectExpr("node", "next AS end", "1L AS depth", "false AS finished")
    )
    resolved_dfs: list[DataFrame] = []
    while True:
        lookup = union_all([unresolved_df, *resolved_dfs]).toDF(
            "end", "beyond", "further", "arrives"
        )
        if resolved_dfs and max_nodes is None:
            # Most chains are short, so few nodes are still looked up after the first pass.
            lookup = prefilter_by_keys(lookup, unresolved_df, ["end"])
        paths = materialize(
            _join_lookup(unresolved_df, lookup, max_nodes).selectExpr(
                "node",
                "coalesce(beyond, end) AS end",
                "depth + coalesce(further, 0) AS depth",
                "coalesce(arrives, true) AS finished",
            )
        )
        resolved_dfs.append(paths.filter("finished"))
        unresolved_df = paths.filter("NOT finished")
        if not paths.selectExpr("any(finished) AND any(NOT finished)").first()[0]:
            break
    cyclic_df = unresolved_df.withColumns({"end": lit(None), "depth": lit(None)})
    return union_all([*resolved_dfs, cyclic_df]).drop("finished")


def connected_components(edges: DataFrame, max_nodes: int | None = None) -> DataFrame:
    """Label each ``node`` of the edges ``a``-``b`` with the smallest node in its component.

    The smallest node of a component is its own label and gets no row. Each pass points every node
    at its smallest neighbour, if that is smaller than itself, and contracts the resulting trees.
    This at least halves the node count every two passes.
    """

    def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
        return (
            _join_lookup(df, labels.toDF(column, "_label"), max_nodes)
            .withColumn(column, coalesce("_label", column))
            .select(*df.columns)
        )

    contractions: list[DataFrame] = []
    while True:
        edges = materialize(
            edges.filter("a <> b")
            .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
            .distinct()
        )
        if edges.isEmpty():
            break
        parents = edges.groupBy(col("a").alias("node")).agg(F.min("b").alias("next"))
        roots = resolve_chains(parents, max_nodes).selectExpr(
            "node", "end AS component"
        )
        contractions.append(roots)
        edges = relabel(relabel(edges, "a", roots), "b", roots)

    labels = edges.toDF("node", "component")
    for roots in reversed(contractions):
        labels = relabel(roots, "component", labels).unionByName(labels)
        if len(contractions) > 2:
            # Each step reads the labels twice, which would otherwise double the plan size.
            labels = materialize(labels)
    return labels
