"""Intermediate results, persisted to shared storage so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillwatch.storage.location import Location
from tillwatch.storage.parquet import create_compressed_writer


def _get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the temp directory only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession) -> Location:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    folder = (
        Location(spark, _get_shared_folder(spark)) / f"tillwatch-{uuid.uuid4().hex}"
    )
    folder.make_folder(temporary=True)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back.

    This truncates lineage like a checkpoint and also gives the planner accurate size statistics,
    so the result is broadcast only when it is actually small.
    """
    spark = df.sparkSession
    location = create_scratch_folder(spark) / "rows"
    create_compressed_writer(df).parquet(location.path)
    return spark.read.schema(df.schema).parquet(location.path)
