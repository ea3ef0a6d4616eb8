"""Compute a change feed from two snapshots of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when

from tillwatch.operators.joins import prefilter_by_keys


def diff_snapshots(
    old_df: DataFrame,
    new_df: DataFrame,
    key: Sequence[str],
    affected_df: DataFrame | None = None,
) -> DataFrame:
    """Return one row per changed key: the new row for 'insert' or 'update', the old for 'delete'.

    The key must be unique. All comparisons are null-safe, including on the key. If only the keys
    in ``affected_df`` can differ, pass it to filter out nearly all others before the shuffle.
    """
    if affected_df is not None:
        old_df, new_df = (
            prefilter_by_keys(df, affected_df, key) for df in (old_df, new_df)
        )
    before_df, after_df = (
        df.select(struct(*key).alias("key"), struct(*new_df.columns).alias(side))
        for side, df in (("before", old_df), ("after", new_df))
    )
    change_type_sql = "CASE WHEN before IS NULL THEN 'insert' WHEN after IS NULL THEN 'delete' ELSE 'update' END"
    return (
        before_df.join(after_df, "key", "full")
        .filter("before IS DISTINCT FROM after")
        .selectExpr(
            f"{change_type_sql} AS change_type", "coalesce(after, before) AS image"
        )
        .select("change_type", "image.*")
    )


def build_change_feed(
    old_df: DataFrame, new_df: DataFrame, key: Sequence[str], ignore: Sequence[str] = ()
) -> DataFrame:
    """Return the changes from ``old_df`` to ``new_df``, with ``change_type`` as the first column.

    The key must be unique and non-null. A new key gives an 'insert' and a removed key a 'delete'.
    A changed row gives an 'update_preimage' and an 'update_postimage'. Comparisons are null-safe,
    and the ``ignore`` columns are neither compared nor returned.
    """
    columns = [column for column in new_df.columns if column not in ignore]
    values = struct(*[column for column in columns if column not in key])
    before, after = col("before"), col("after")

    def build_change(change_type: str, image: Column) -> Column:
        return struct(lit(change_type).alias("change_type"), image.alias("image"))

    changes = (
        when(before.isNull(), array(build_change("insert", after)))
        .when(after.isNull(), array(build_change("delete", before)))
        .otherwise(
            array(
                build_change("update_preimage", before),
                build_change("update_postimage", after),
            )
        )
    )
    return (
        old_df.select(*key, values.alias("before"))
        .join(new_df.select(*key, values.alias("after")), list(key), "full")
        .filter(~before.eqNullSafe(after))
        .select(*key, inline(changes))
        .select("change_type", *key, "image.*")
        .select("change_type", *columns)
    )
