"""Near-duplicate clustering: connected components over exactly verified MinHash matches.

Candidate pairs are never materialized, and bucket sizes are not capped. Texts are compared in tiles
of bounded size. Each tile skips pairs already known to be connected and returns one row per text.

1. Deduplicate identical texts. Texts that share no LSH band with another need no further work.
2. Assign each remaining text a leader: the most central text it shares a band with. Split each
   leader's texts into home blocks and cluster each block together with its leader. This labels most
   of a cluster, however large, in linear time.
3. In buckets that still span multiple labels and home blocks, filter pairs by signature alone.
   Members with the bucket's most frequent label are not compared with each other.
4. For each pair of home blocks with a remaining candidate pair, shuffle the relevant texts together
   for exact verification.

Only comparisons between similar but unconnected texts remain quadratic, and that work is
distributed evenly across tiles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sha2,
    unhex,
    when,
    xxhash64,
)

from tillwatch.llm.common.columns import doc_id, text_or_empty, row_struct
from tillwatch.llm.common.groups import (
    join_salted_aggregates,
    deduplicate_by_key,
    add_salt,
    salt_bitmask,
    with_group_aggregates,
)
from tillwatch.llm.common.workers import apply_text_udf, sanitized_text
from tillwatch.llm.minhash import MinHash, ShingleSets, Signatures
from tillwatch.operators.frames import union_all
from tillwatch.operators.graph import connected_components
from tillwatch.operators.joins import prefilter_by_keys
from tillwatch.storage.scratch import materialize

# Bytes of text per unit of home block capacity. Every text counts as at least one unit.
_BYTES_PER_PLACE = 4096


def _iter_candidate_pairs(
    is_left: np.ndarray, labels: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield row indices, each with the indices of differently labelled rows to compare it with.

    Rows are paired across the two sides or, if one side is empty, with later rows on the same side.
    Labels are re-read for each row, so pairs that the caller merges in place are then skipped.
    """
    smaller_side, larger_side = sorted(
        (np.flatnonzero(is_left), np.flatnonzero(~is_left)), key=len
    )
    for row in smaller_side if len(smaller_side) else larger_side:
        other_rows = larger_side if len(smaller_side) else larger_side[row + 1 :]
        other_rows = other_rows[labels[other_rows] != labels[row]]
        if len(other_rows):
            yield row, other_rows


def _propagate_labels(minhash: MinHash, tile: pa.Table) -> np.ndarray:
    """Return the tile's labels after merging verified matches under the earliest row's label."""
    labels = tile["label"].to_numpy()
    _, first_row, label_indices = np.unique(
        labels, return_index=True, return_inverse=True
    )
    roots = first_row[label_indices]
    signatures = Signatures(minhash, tile["signature"])
    shingle_sets = None
    for row, other_rows in _iter_candidate_pairs(tile["is_left"].to_numpy(), roots):
        candidates = signatures.plausible(row, other_rows)
        if len(candidates):
            shingle_sets = shingle_sets or ShingleSets(
                minhash, tile["text"].combine_chunks()
            )
            matched_roots = roots[np.append(shingle_sets.similar(row, candidates), row)]
            roots[np.isin(roots, matched_roots)] = matched_roots.min()
    return labels[roots]


def _label_home_block(minhash: MinHash, tile: pa.Table) -> pa.Table:
    tile = tile.sort_by([("leads", "descending"), ("label", "ascending")])
    texts = tile.select(["text_id", "doc_id", "home", "signature"])
    return texts.append_column("label", [_propagate_labels(minhash, tile)]).filter(
        tile["lives_here"]
    )


def _find_tile_candidates(minhash: MinHash, tile: pa.Table) -> pa.Table:
    """Pair each text with every other home block that contains a candidate match for it.

    A pair's signatures are compared only in the first band that they share.
    """
    signatures = Signatures(minhash, tile["signature"])
    home_ids, home_idx = np.unique(tile["home"].to_numpy(), return_inverse=True)
    has_candidate = np.zeros((len(tile), len(home_ids)), bool)
    for row, other_rows in _iter_candidate_pairs(
        tile["is_left"].to_numpy(), tile["label"].to_numpy()
    ):
        cross_block_rows = signatures.meeting_first(
            row, other_rows[home_idx[other_rows] != home_idx[row]]
        )
        candidates = signatures.plausible(row, cross_block_rows)
        has_candidate[row, home_idx[candidates]] = has_candidate[
            candidates, home_idx[row]
        ] = True
    rows, target_idx = np.nonzero(has_candidate)
    return (
        tile.select(["text_id", "label"])
        .take(rows)
        .append_column("visits", [home_ids[target_idx]])
    )


def _find_tile_edges(minhash: MinHash, tile: pa.Table) -> pa.Table:
    before = tile["label"].to_numpy()
    after = _propagate_labels(minhash, tile)
    return pa.table({"a": before[before != after], "b": after[before != after]})


def _text_digest() -> Column:
    return unhex(sha2(text_or_empty(), 256)).alias("digest")


def _assign_home_blocks(
    distinct_texts: DataFrame, minhash: MinHash, block_size: int
) -> DataFrame:
    """Assign a ``leader`` and a ``home`` block to every ``text_id`` that shares a bucket."""
    members = distinct_texts.select(
        "text_id", explode(minhash.buckets()).alias("bucket")
    )
    bucket_size = [count("*").alias("size")]
    collisions = materialize(
        with_group_aggregates(
            members, "bucket", bucket_size, spread_by="text_id", having="size > 1"
        )
    )
    # A text has one row per band, so each window partition is small.
    ranked = collisions.selectExpr(
        "bucket",
        "text_id",
        "struct(sum(size) OVER (PARTITION BY text_id), text_id) AS rank",
    )
    with_leaders = (
        with_group_aggregates(
            ranked, "bucket", [F.max("rank").alias("best")], spread_by="text_id"
        )
        .groupBy("text_id")
        .agg(F.max("best")["text_id"].alias("leader"))
        .join(distinct_texts, "text_id")
    )
    total_weight = F.sum(greatest(col("n_bytes") / _BYTES_PER_PLACE, lit(1)))
    n_blocks = [ceil(total_weight / block_size).alias("n_blocks")]
    return with_group_aggregates(
        materialize(with_leaders), "leader", n_blocks, spread_by="text_id"
    ).withColumn("home", xxhash64("leader", pmod(xxhash64("text_id"), "n_blocks")))


def _join_candidate_texts(assignments: DataFrame, docs: DataFrame) -> DataFrame:
    """Join candidates to their texts, filtering out other documents before the shuffle."""
    texts = prefilter_by_keys(docs.select(doc_id(), "text"), assignments, ["doc_id"])
    join_keys = ["doc_id", "digest"]
    deduplicated = texts.select(
        "doc_id", _text_digest(), sanitized_text()
    ).dropDuplicates(join_keys)
    return assignments.join(deduplicated, join_keys).select(
        "text_id", "doc_id", "leader", "home", "signature", "text"
    )


def _label_local_components(candidates: DataFrame, minhash: MinHash) -> DataFrame:
    leader_blocks = candidates.selectExpr(
        "leader AS text_id", "home AS invited_to"
    ).distinct()
    replicated_leaders = candidates.join(leader_blocks, "text_id").filter(
        "invited_to <> home"
    )
    common_columns = [
        "text_id",
        "doc_id",
        "doc_id AS label",
        "signature",
        "text",
        "true AS is_left",
    ]
    return (
        candidates.selectExpr(
            *common_columns, "home", "text_id = leader AS leads", "true AS lives_here"
        )
        .union(
            replicated_leaders.selectExpr(
                *common_columns, "invited_to", "true", "false"
            )
        )
        .groupBy("home")
        .applyInArrow(
            lambda tile: _label_home_block(minhash, tile),
            "text_id long, doc_id long, home long, signature binary, label long",
        )
    )


def _build_candidate_tiles(
    labelled: DataFrame, minhash: MinHash, block_size: int
) -> DataFrame:
    """Split unresolved buckets into blocks and replicate members to their tiles (block pairs).

    In a large bucket, members with the most frequent label (``settled_label``) get separate blocks,
    which are paired only with the blocks of the remaining members (``loose_blocks``).
    """
    bucket = explode(minhash.buckets()).alias("bucket")
    members = add_salt(labelled.select("text_id", "home", "label", bucket), "text_id")
    home_range = [
        F.min("first_home").alias("first_home"),
        F.max("last_home").alias("last_home"),
    ]
    unresolved_buckets = (
        members.withColumns({"first_home": col("home"), "last_home": col("home")})
        .groupBy("bucket", "label")
        .agg(count("*").alias("n"), *home_range, salt_bitmask())
        .groupBy("bucket")
        .agg(
            expr("max((n, label)) AS main"),
            expr("sum(n) AS n"),
            *home_range,
            salt_bitmask(),
        )
        .filter("n > main.n AND first_home <> last_home")
        .withColumn("n_settled", expr(f"if(n > {block_size}, main.n, 0)"))
        .selectExpr(
            "bucket",
            "_salt",
            "if(n_settled > 0, main.label, NULL) AS settled_label",
            f"ceil((n - n_settled) / {block_size}) AS loose_blocks",
            f"ceil(n_settled / {block_size}) AS settled_blocks",
        )
    )
    is_dominant = col("label") == col("settled_label")
    n_other = col("loose_blocks")
    n_dominant = col("settled_blocks")
    id_hash = xxhash64("text_id")
    block = when(is_dominant, n_other + pmod(id_hash, n_dominant)).otherwise(
        pmod(id_hash, n_other)
    )
    n_paired_blocks = when(is_dominant, n_other).otherwise(n_other + n_dominant)
    return (
        join_salted_aggregates(members, unresolved_buckets, "bucket")
        .select(
            "text_id",
            "bucket",
            block.alias("block"),
            n_paired_blocks.alias("n_partners"),
        )
        .join(labelled, "text_id")
        .withColumn("partner", expr("explode(sequence(0, n_partners - 1))"))
        .select(
            "bucket",
            *_tile_columns("block", "partner"),
            "text_id",
            "home",
            "label",
            "signature",
        )
    )


def _tile_columns(block_col: str, other_block_col: str) -> list[Column]:
    return [
        least(block_col, other_block_col).alias("left"),
        greatest(block_col, other_block_col).alias("right"),
        (col(block_col) <= col(other_block_col)).alias("is_left"),
    ]


def _find_cross_block_edges(
    candidates: DataFrame, labelled: DataFrame, minhash: MinHash, block_size: int
) -> DataFrame:
    return (
        _build_candidate_tiles(labelled, minhash, max(block_size // 4, 1))
        .groupBy("bucket", "left", "right")
        .applyInArrow(
            lambda tile: _find_tile_candidates(minhash, tile),
            "text_id long, label long, visits long",
        )
        .distinct()
        .join(candidates, "text_id")
        .select(*_tile_columns("home", "visits"), "label", "signature", "text")
        .groupBy("left", "right")
        .applyInArrow(lambda tile: _find_tile_edges(minhash, tile), "a long, b long")
    )


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_size: int = 1024
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every input row.

    ``component_id`` is the smallest id in the connected component, and only that id is kept. Null
    texts and texts without words never match. Neither do rows with a null id, which are kept with a
    null component. Rows that share an id count as one document, matched on any of their texts.
    ``block_size`` controls how many short texts are compared per task and does not affect the result.
    """
    sketch = apply_text_udf(
        docs.sparkSession, minhash.sketch, "n_shingles long, signature binary"
    )
    n_bytes = octet_length(text_or_empty()).alias("n_bytes")
    sketched = docs.select(doc_id(), _text_digest(), n_bytes, sketch.alias("sketch"))
    sketches = materialize(sketched.select("doc_id", "digest", "n_bytes", "sketch.*"))
    eligible = add_salt(
        sketches.filter("doc_id IS NOT NULL AND n_shingles > 0"), "doc_id"
    )
    distinct_texts = materialize(
        eligible.groupBy("digest", "n_bytes", "signature")
        .agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("copies"), salt_bitmask()
        )
        .withColumn("text_id", monotonically_increasing_id())
    )
    canonical_ids = distinct_texts.filter("copies > 1").selectExpr(
        "digest", "_salt", "doc_id AS b"
    )
    exact_edges = join_salted_aggregates(eligible, canonical_ids, "digest").selectExpr(
        "doc_id AS a", "b"
    )

    assignments = _assign_home_blocks(
        distinct_texts.drop("copies", "_salt"), minhash, block_size
    )
    candidates = materialize(_join_candidate_texts(assignments, docs))
    labelled = materialize(_label_local_components(candidates, minhash))
    edges = [
        exact_edges,
        labelled.selectExpr("doc_id AS a", "label AS b"),
        _find_cross_block_edges(candidates, labelled, minhash, block_size),
    ]
    components = connected_components(union_all(edges)).toDF("doc_id", "component")
    return sketches.join(components, "doc_id", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component, doc_id) AS component_id",
        "component IS NULL AS kept",
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` marks as ``kept``.

    Rows with the same id and text are deduplicated, keeping the one whose other columns sort first
    as strings.
    """
    duplicate_ids = materialize(
        find_near_duplicates(docs, minhash).filter("NOT kept").select("doc_id")
    )
    rows = docs.select(row_struct(), doc_id(), _text_digest()).join(
        duplicate_ids, "doc_id", "anti"
    )
    return deduplicate_by_key(rows, ["doc_id", "digest"]).select("row.*")
