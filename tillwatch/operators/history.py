"""Slowly changing dimensions: SCD Type 2 versioning and as-of joins.

To limit skew, no window holds all rows of a key: only one day's rows, or a few rows per day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    concat_ws,
    count,
    desc,
    equal_null,
    isnotnull,
    lag,
    last,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
    to_date,
    when,
    zeroifnull,
)


def versions(
    df: DataFrame, key: str, order_by: Sequence[str], tracked_cols: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive rows with equal tracked columns into SCD Type 2 versions.

    ``order_by`` must define a total order and start with the time column. A version is valid from
    ``valid_from`` until ``valid_to``, however short the interval; ``valid_to`` is null for the
    current version. ``changed_fields`` lists the columns that differ from the previous version, if
    any. Each day of a key is versioned separately, and one summary row per day links the days.
    """
    time_col, key_and_day = order_by[0], [key, "_day"]
    day_window = Window.partitionBy(*key_and_day).orderBy(*order_by)
    has_changed = ~equal_null("_state", "_previous")
    runs_df = (
        df.select(
            key,
            *order_by,
            to_date(time_col).alias("_day"),
            struct(*tracked_cols).alias("_state"),
        )
        .withColumn("_previous", lag("_state").over(day_window))
        .filter(has_changed)
    )

    preceding_days, following_days = (
        Window.partitionBy(key)
        .orderBy(day_order)
        .rowsBetween(Window.unboundedPreceding, -1)
        for day_order in (asc("_day"), desc("_day"))
    )
    is_continuation = equal_null("opening", "_carried")
    first_change = when(is_continuation, F.col("changed_at")).otherwise(
        F.col("opened_at")
    )
    daily_summary_df = (
        runs_df.groupBy(*key_and_day)
        .agg(
            count("*").alias("runs"),
            min_by("_state", struct(*order_by)).alias("opening"),
            max_by("_state", struct(*order_by)).alias("closing"),
            F.min(time_col).alias("opened_at"),
            F.min(when(isnotnull("_previous"), F.col(time_col))).alias("changed_at"),
        )
        .withColumn("_carried", last("closing").over(preceding_days))
        .select(
            *key_and_day,
            "_carried",
            F.sum(F.col("runs") - is_continuation.cast("int"))
            .over(preceding_days)
            .alias("_earlier"),
            last(first_change, ignorenulls=True)
            .over(following_days)
            .alias("_next_change"),
        )
    )

    changed_cols = [
        when(~equal_null(f"_state.{col}", f"_previous.{col}"), col)
        for col in tracked_cols
    ]
    version_no = zeroifnull("_earlier") + row_number().over(day_window)
    return (
        runs_df.join(daily_summary_df, key_and_day)
        .withColumn("_previous", coalesce("_previous", "_carried"))
        .filter(has_changed)
        .select(
            key,
            version_no.cast("int").alias("version_no"),
            "_state.*",
            F.col(time_col).alias("valid_from"),
            coalesce(lead(time_col).over(day_window), "_next_change").alias("valid_to"),
            when(isnotnull("_previous"), concat_ws(",", *changed_cols)).alias(
                "changed_fields"
            ),
        )
    )


def join_as_of(df: DataFrame, history: DataFrame, key: str, day_col: str) -> DataFrame:
    """Add a ``version`` struct: the key's latest history row with ``from_day`` <= ``day_col``.

    The history must have at most one row per key and day. The inputs are unioned and sorted by day
    to forward-fill versions. A range join would compare every row with every version of its key.
    """
    versions_df = history.select(
        key, F.col("from_day").alias(day_col), struct("*").alias("_starting")
    )
    as_of_window = Window.partitionBy(key).orderBy(day_col)
    return (
        df.unionByName(versions_df, allowMissingColumns=True)
        .withColumn("version", last("_starting", ignorenulls=True).over(as_of_window))
        .filter("_starting IS NULL")
        .drop("_starting")
    )
