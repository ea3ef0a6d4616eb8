"""Skew-resistant group aggregates, prefix sums and sampling.

A window function would send an entire group to one task. These helpers partially aggregate before
each shuffle and keep a group's rows distributed across many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, expr, row_number, xxhash64

from tillwatch.storage.scratch import materialize

_EXPLODE_SALTS_SQL = "explode(filter(transform(sequence(0, 63), at -> shiftleft(1L, at)), bit -> bit & _salt <> 0))"


def add_salt(df: DataFrame, spread_by: str) -> DataFrame:
    """Add one of 64 salts to each row, encoded as a single bit and stable across task retries."""
    return df.withColumn(
        "_salt", expr(f"shiftleft(1L, int(xxhash64({spread_by}) & 63))")
    )


def salt_bitmask() -> Column:
    """Aggregate a group's salts into a bitmask. The result can safely be re-aggregated."""
    return bit_or("_salt").alias("_salt")


def join_salted_aggregates(
    salted_df: DataFrame, agg_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join the output of :func:`add_salt` to per-key aggregates that include :func:`salt_bitmask`.

    Each aggregate row is replicated only for the salts present in its group, so small groups add
    no overhead. Adaptive query execution can split the salted partitions further.
    """
    replicated_df = agg_df.withColumn("_salt", expr(_EXPLODE_SALTS_SQL))
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def with_group_aggregates(
    df: DataFrame,
    key: str,
    agg_exprs: Sequence[Column],
    *,
    spread_by: str,
    having: str = "true",
    how: str = "inner",
) -> DataFrame:
    """Add aggregate columns for each non-null key whose group satisfies ``having``."""
    salted_df = add_salt(df, spread_by)
    agg_df = salted_df.groupBy(key).agg(*agg_exprs, salt_bitmask()).filter(having)
    return join_salted_aggregates(salted_df, agg_df, key, how)


def with_prefix_sum(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``size`` within each group.

    The input needs a ``slab`` column: a range bucket id that is non-decreasing in sort order. Each
    slab is sorted and summed independently, so the group-wide window sees only one total per slab.
    """

    def exclusive_sum(window) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return F.sum("size").over(frame) - col("size")

    slab_keys = [*group_cols, "slab"]
    slab_offsets_df = (
        df.groupBy(*slab_keys)
        .agg(F.sum("size").alias("size"))
        .select(
            *slab_keys,
            exclusive_sum(Window.partitionBy(*group_cols).orderBy("slab")).alias(
                "before"
            ),
        )
    )
    sum_within_slab = exclusive_sum(Window.partitionBy(*slab_keys).orderBy(*order_cols))
    return df.join(slab_offsets_df, slab_keys).withColumn(
        "before", col("before") + sum_within_slab
    )


def deduplicate_by_key(
    df: DataFrame, key_cols: Sequence[str] = ("row_key",)
) -> DataFrame:
    """Keep one document ``row`` per key, choosing the one whose non-text fields sort first.

    Each task drops its local duplicates before the shuffle.
    """
    window = Window.partitionBy(*key_cols).orderBy(
        col("row").dropFields("text").cast("string")
    )
    return (
        df.withColumn("place", row_number().over(window))
        .filter("place = 1")
        .drop("place")
    )


def sample_training_rows(
    df: DataFrame, stratum_size: Column, limit: int, *stratum_cols: str
) -> DataFrame:
    """Sample up to ``limit`` distinct rows, overall or per stratum, adding a random key ``draw``.

    ``stratum_size`` is the row count of each row's stratum. ``draw`` is a hash of the row, so
    downsampling happens before any shuffle and reruns select the same rows.
    """
    uniform_draw = col("draw") / 2.0**64 + 0.5
    row_num = row_number().over(Window.partitionBy(*stratum_cols).orderBy("draw"))
    sampled_df = (
        df.withColumn("draw", xxhash64("*"))
        .filter(uniform_draw * stratum_size <= limit)
        .distinct()
    )
    return materialize(
        sampled_df.withColumn("place", row_num)
        .filter(f"place <= {limit}")
        .drop("place")
    )
