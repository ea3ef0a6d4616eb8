"""Spark session builders and the configuration that the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_MAX_CONCURRENT_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Record hashes dominate bronze and silver storage, and Snappy cannot compress hex strings.
    "spark.sql.parquet.compression.codec": "zstd",
    # Optimize skewed joins even when that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let a task write to a few partitions concurrently instead of sorting its rows by partition.
    _MAX_CONCURRENT_WRITERS_SETTING: "4",
    # State for the running KPI totals is never evicted, so keep it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
_INPUT_BYTES_PER_PARTITION = 256 * 2**20
# Above this limit, tracking shuffle blocks costs more than spilling.
_MAX_PARTITIONS = 100_000

# Approximate ratio of a feed's in-memory size to its size in Parquet.
PARQUET_EXPANSION = 16
_MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
# The same ratio for compressed shuffle data, with headroom for narrow rows, which compress best.
_SHUFFLE_EXPANSION = 16
_ADVISORY_PARTITION_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a job's session. The master and resources are left to ``spark-submit``."""
    builder = SparkSession.builder.appName("tillwatch")
    return builder.config(map={**DEFAULTS, **(settings or {})}).getOrCreate()


def has_shuffle_partitions_setting(spark: SparkSession) -> bool:
    """Return whether the initial shuffle partition count is set on the session."""
    return spark.conf.get(_INITIAL_PARTITIONS_SETTING, None) is not None


def configure_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Increase the initial shuffle partition count to fit the input size, unless already set.

    Adaptive query execution (AQE) coalesces the partitions if a shuffle turns out to be small.
    """
    target_partitions = min(input_bytes // _INPUT_BYTES_PER_PARTITION, _MAX_PARTITIONS)
    needs_more_partitions = target_partitions > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    if needs_more_partitions and not has_shuffle_partitions_setting(spark):
        spark.conf.set(_INITIAL_PARTITIONS_SETTING, target_partitions)


def configure_split_size(spark: SparkSession) -> None:
    """Limit the input split size to what a task can sort in memory, unless already set.

    Duplicates are dropped before the shuffle, which requires each task to sort its entire input.
    A split of Spark's default size decompresses to gigabytes of records.
    """
    if spark.conf.get(_MAX_PARTITION_BYTES_SETTING, None) is None:
        spark.conf.set(
            _MAX_PARTITION_BYTES_SETTING,
            _INPUT_BYTES_PER_PARTITION // PARQUET_EXPANSION,
        )


def configure_advisory_partition_size(spark: SparkSession) -> None:
    """Limit the AQE advisory partition size to what fits in task memory, unless already set.

    AQE measures compressed bytes. With Spark's default, it coalesces the partitions from
    :func:`configure_shuffle_partitions` into tasks of several million rows.
    """
    if spark.conf.get(_ADVISORY_PARTITION_SIZE_SETTING, None) is None:
        spark.conf.set(
            _ADVISORY_PARTITION_SIZE_SETTING,
            _INPUT_BYTES_PER_PARTITION // _SHUFFLE_EXPANSION,
        )


def enable_concurrent_writers(spark: SparkSession) -> None:
    """Enable concurrent output file writers, unless the writer limit is already set."""
    if spark.conf.get(_MAX_CONCURRENT_WRITERS_SETTING, None) is None:
        spark.conf.set(
            _MAX_CONCURRENT_WRITERS_SETTING, DEFAULTS[_MAX_CONCURRENT_WRITERS_SETTING]
        )


def create_local_session(
    cores: int, memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a local-mode session for development and tests."""
    return build_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.driver.memory": memory,
            "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC -XX:MetaspaceSize=512m",
            "spark.sql.shuffle.partitions": str(cores),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # On small data, building and compiling plans takes longer than running them.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
            # Without Hadoop's native library, each checksum file and each rename spawns a process.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.streaming.checkpointFileManagerClass": (
                "org.apache.spark.sql.execution.streaming.checkpointing."
                "FileSystemBasedCheckpointFileManager"
            ),
            **(settings or {}),
        }
    )
