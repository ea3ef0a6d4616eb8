"""Small helpers for working with several DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit
from pyspark.sql.types import StructType


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer eliminate joins against it."""
    return spark.createDataFrame([], schema).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union the DataFrames, prepending a column with the name of each row's source."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def sort_partitions_by_date(rows: DataFrame, date_column: str) -> DataFrame:
    """Sort each partition by the date column, if present, to enable data skipping on read."""
    return (
        rows.sortWithinPartitions(date_column) if date_column in rows.columns else rows
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame within the context. Blocks lost with an executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def compute_table_stats(
    tables: Mapping[str, DataFrame],
    sum_cols: Mapping[str, str] | None = None,
    previous_stats: DataFrame | None = None,
) -> DataFrame:
    """Return each table's ``name``, ``row_count`` and the ``total`` of its ``sum_cols`` column.

    All tables share one aggregation, and empty tables are reported too. ``previous_stats``, if
    given, is added to the result.
    """
    sum_cols = sum_cols or {}
    spark = next(iter(tables.values())).sparkSession
    names = explode(lit(list(tables))).alias("name")
    defaults_df = spark.range(1).select(
        names, lit(0).alias("row_count"), lit(None).alias("total")
    )
    metric_dfs = {
        name: df.selectExpr("1 AS row_count", f"{sum_cols.get(name, 'NULL')} AS total")
        for name, df in tables.items()
    }
    return (
        union_all(
            [
                defaults_df,
                union_with_label(metric_dfs, "name"),
                *([] if previous_stats is None else [previous_stats]),
            ]
        )
        .groupBy("name")
        .agg(F.sum("row_count").alias("row_count"), F.sum("total").alias("total"))
    )
