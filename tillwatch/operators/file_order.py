"""Number the rows of text files without processing a whole file in a single task."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    struct,
    when,
)

from tillwatch.storage.scratch import materialize


def add_file_row_numbers(
    df: DataFrame, file_exprs: Mapping[str, Column], marked: Column | None = None
) -> DataFrame:
    """Add ``row_no``, each row's 1-based position in its ``source_file``.

    Also adds ``first_marked_no``, the position of the file's first row that matches ``marked``.
    ``file_exprs`` replaces columns that are constant within a file, and is evaluated once per
    split instead of once per row.

    The rows must carry the ``split_start`` of their file split and still be in scan order. They
    are read twice, so their partitioning must be deterministic, as it is in a micro-batch. The
    first pass counts the rows in each split; the second offsets each split by the rows before it.
    The planner broadcasts the offsets, one row per split, if their stored size allows.
    Otherwise the rows are shuffled by split, which avoids skew regardless of file size.
    """
    split_key = ["source_file", "split_start"]
    row_id = col("_sequence")
    df = df.withColumn("_sequence", monotonically_increasing_id())

    file_window = Window.partitionBy("source_file")
    cumulative_rows = F.sum("rows").over(file_window.orderBy("split_start"))
    replacements = struct(*[value.alias(name) for name, value in file_exprs.items()])
    offsets_df = materialize(
        df.groupBy(*dict.fromkeys([*split_key, *file_exprs]))
        .agg(
            count("*").alias("rows"),
            F.max(row_id).alias("last"),
            F.min(row_id if marked is None else when(marked, row_id)).alias("marked"),
        )
        .withColumn("_shift", cumulative_rows - col("last"))
        .withColumn("first_marked_no", F.min(expr("marked + _shift")).over(file_window))
        .select(*split_key, "_shift", "first_marked_no", replacements.alias("_file"))
    )
    return (
        df.join(offsets_df, split_key)
        .withColumn("row_no", expr("_sequence + _shift"))
        .withColumns({name: col("_file")[name] for name in file_exprs})
        .drop("split_start", "_sequence", "_shift", "_file")
    )
