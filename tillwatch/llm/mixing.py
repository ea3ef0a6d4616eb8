"""Mix sources to target weights with exact word counts, using only built-in Spark functions.

Each document gets a hash-based random key, and each source is range-partitioned and sorted by that
key. A source contributes as many full epochs as fit in its word budget. Prefix sums over the sort
order then determine the cutoff for the final, partial epoch.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    least,
    length,
    lit,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tillwatch.llm.common.columns import (
    first_words,
    text_or_empty,
    row_struct,
    word_count,
)
from tillwatch.llm.common.groups import deduplicate_by_key, with_prefix_sum
from tillwatch.storage.scratch import materialize


def _source_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct(col("source").cast("string").alias("source")).alias("source_key")


def _sampling_hash(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id", text_or_empty()).alias("draw")


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources_df = docs.select(isnull("source").alias("is_null"), "source").distinct()
    order_cols = ["is_null", "source"]
    partitioned_df = sources_df.repartitionByRange(*order_cols).withColumn(
        "slab", spark_partition_id()
    )
    ranked_df = with_prefix_sum(
        materialize(partitioned_df).withColumn("size", lit(1)), [], order_cols
    )
    weight = lit([float(weight) for weight in cycle])[
        (col("before") % len(cycle)).cast("int")
    ]
    return ranked_df.select("source", weight.alias("weight"))


def _allocate_source_targets(
    sources_df: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Allocate the word budget by weight, redistributing excess until no source exceeds its cap."""
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    is_capped, prev_n_capped = lit(False), -1
    while True:
        n_capped, remaining_words, uncapped_weight = sources_df.agg(
            count_if(is_capped),
            F.sum("source_size") * total_share
            - F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if not uncapped_weight:
            return sources_df.withColumn("target", when(is_capped, cap).otherwise(0.0))
        allocation = weight * remaining_words / uncapped_weight
        if n_capped <= prev_n_capped:
            return sources_df.withColumn("target", least(allocation, cap))
        is_capped = allocation > cap
        prev_n_capped = n_capped


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
    rows_per_slab: int = 2**20,
) -> DataFrame:
    """Compute how many words each row contributes to the mix across all epochs.

    ``weights`` has ``source`` and ``weight`` columns. The mix contains ``total_share`` times the
    corpus word count, with each source capped at ``max_epochs`` epochs. A source's words sum to its
    rounded target, so at most one of its documents is truncated.

    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``source`` and the random
    key ``draw``. A null text has size 0, and null is a valid source. A source without a positive
    weight contributes nothing, and multiple weights for a source are summed. Duplicate rows and
    null ids count as separate documents. The plan is independent of both partitioning and
    ``rows_per_slab``, which limits how many rows of a source are sorted and summed together.
    """
    size = word_count(text_or_empty()).alias("size")
    doc_sizes_df = materialize(
        docs.select("doc_id", _source_key(), size, _sampling_hash(seed))
    )
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_slabs = max(n_partitions, math.ceil(doc_sizes_df.count() / rows_per_slab))
    # The hashes are uniformly distributed, so equal-width ranges are balanced without sampling.
    doc_sizes_df = doc_sizes_df.withColumn(
        "slab", shiftright(shiftright("draw", 32) * n_slabs, 32)
    )

    slab_sizes_df = materialize(
        doc_sizes_df.groupBy("source_key", "slab").agg(F.sum("size").alias("size"))
    )
    source_weights_df = weights.groupBy(_source_key()).agg(
        F.sum("weight").alias("weight")
    )
    sources_df = materialize(
        slab_sizes_df.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights_df, "source_key", "left")
        .withColumn("weight", greatest(col("weight").cast("double"), lit(0.0)))
    )
    targets_df = slab_sizes_df.drop("size").join(
        _allocate_source_targets(sources_df, total_share, max_epochs), "source_key"
    )

    return (
        with_prefix_sum(doc_sizes_df, ["source_key"], ["draw", "doc_id", "size"])
        .join(targets_df, ["source_key", "slab"])
        .withColumn("budget", F.round("target").cast("long"))
        .withColumn("epochs", expr("budget div greatest(source_size, 1)"))
        .withColumn("rest", expr("budget - epochs * source_size - before"))
        .withColumn("taken", expr("epochs * size + least(size, greatest(rest, 0))"))
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "source_key.source",
            "draw",
        )
    )


def mix(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Resample documents according to :func:`plan_mix`, with one row per epoch under the same id.

    The document at a source's cutoff is truncated after its last selected word, and ``n_chars`` is
    updated if present. Documents with no words are dropped. Rows with the same id, source and text
    are all represented by the one whose other columns sort first when cast to a string.
    """
    plan_df = plan_mix(docs, weights, total_share, max_epochs, seed).filter("taken > 0")
    allocations_df = plan_df.groupBy(
        struct("doc_id", _source_key(), "draw").alias("row_key")
    ).agg(F.max("size").alias("size"), F.sum("taken").alias("taken"))
    # Use identical key types on both sides so the join reuses the only shuffle of the texts.
    key_type = allocations_df.schema["row_key"].dataType
    row_key = (
        struct("doc_id", _source_key(), _sampling_hash(seed))
        .cast(key_type)
        .alias("row_key")
    )
    n_words = least("size", col("taken") - col("earlier"))
    row = col("row")
    truncated = row.withField("text", first_words(row["text"], n_words))
    if "n_chars" in docs.columns:
        truncated = truncated.withField(
            "n_chars", length(truncated["text"]).cast(docs.schema["n_chars"].dataType)
        )
    return (
        deduplicate_by_key(docs.select(row_struct(), row_key))
        .join(allocations_df, "row_key")
        .withColumn("earlier", explode(sequence(lit(0), col("taken") - 1, "size")))
        .select(when(n_words < col("size"), truncated).otherwise(row).alias("row"))
        .select("row.*")
    )
