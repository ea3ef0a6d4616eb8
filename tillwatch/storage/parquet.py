"""Parquet writer settings for tables and intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter

_CODEC_SETTING = "spark.sql.parquet.compression.codec"


def create_compressed_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that uses Zstandard unless the session configures a codec.

    Record hashes make up most of bronze and silver, and Spark's default codec cannot compress
    hexadecimal text.
    """
    return df.write.option(
        "compression", df.sparkSession.conf.get(_CODEC_SETTING, "zstd")
    )
