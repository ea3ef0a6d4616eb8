"""Deterministic deduplication that tolerates heavily skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, to_date, unix_date

from tillwatch.functions.clock import day_interval


def deduplicate_by_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key in the given order.

    Spark plans ``row_number() = 1`` as a group limit on both sides of the shuffle, so every map
    task sends at most one row per key. Unlike ``min_by`` over a struct, it also lets Catalyst
    prune the columns that later steps do not need.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number).filter("_position = 1").drop("_position")
    )


def _period(time_col: str, gap_days: int) -> Column:
    return floor(unix_date(to_date(time_col)) / gap_days).alias("_period")


def get_first_per_period(
    df: DataFrame, key: str, order_by: Sequence[str], gap_days: int
) -> DataFrame:
    """Return each key's first row in every period of ``gap_days``, with the period index.

    ``order_by`` must start with the time column. Every other row in a period is less than
    ``gap_days`` after its predecessor, so only first rows can pass :func:`filter_first_after_gap`.
    """
    return deduplicate_by_key(
        df.select("*", _period(order_by[0], gap_days)), [key, "_period"], order_by
    )


def filter_first_after_gap(
    candidates_df: DataFrame,
    batch_df: DataFrame,
    state_df: DataFrame,
    key: str,
    time_col: str,
    gap_days: int,
) -> DataFrame:
    """Keep the first-per-period candidates whose key was not seen in the preceding ``gap_days``.

    ``batch_df`` holds the key and timestamp (as ``last_seen``) of every row in the batch, and
    ``state_df`` those of earlier batches. Duplicates are identified from these two columns alone,
    so the candidates are not shuffled again.
    """
    window = Window.partitionBy(key).orderBy(col(time_col).asc_nulls_first())
    previous_time = F.max("last_seen").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    duplicates_df = (
        batch_df.groupBy(key, _period("last_seen", gap_days))
        .agg(F.min("last_seen").alias(time_col), F.max("last_seen").alias("last_seen"))
        .unionByName(state_df, allowMissingColumns=True)
        .withColumn("_previous", previous_time)
        .filter(col(time_col) <= col("_previous") + day_interval(gap_days))
    )
    timestamped_df = candidates_df.filter(col(time_col).isNotNull())
    return timestamped_df.join(
        duplicates_df.select(key, "_period"), [key, "_period"], "anti"
    ).drop("_period")
