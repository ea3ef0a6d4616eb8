"""Streaming file readers for incrementally ingesting a directory."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

from tillwatch.session import configure_split_size

SLICE_BYTES_SETTING = "spark.tillwatch.sliceBytes"
_DEFAULT_SLICE_BYTES = str(512 * 2**30)


def get_slice_bytes(spark: SparkSession) -> int:
    """Return the limit on input bytes that a flow processes per commit."""
    return int(spark.conf.get(SLICE_BYTES_SETTING, _DEFAULT_SLICE_BYTES))


def create_file_stream_reader(
    spark: SparkSession, *, sliced: bool = False
) -> DataStreamReader:
    """Create a stream reader that reads every file under a directory once, regardless of age.

    By default, all unread files form one micro-batch, so a flow that needs arrival order can sort
    and slice them itself; Spark would batch by file modification time, which does not reflect row
    order. Order-independent flows set ``sliced`` to cap the batch size, so a failure reprocesses
    only one slice.
    """
    configure_split_size(spark)
    # By default, Spark skips files that are more than a week older than the newest file.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    return (
        reader.option("maxBytesPerTrigger", get_slice_bytes(spark))
        if sliced
        else reader
    )
