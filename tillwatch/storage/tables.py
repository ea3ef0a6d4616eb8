"""Parquet-backed tables with atomic append, replace and merge.

Every write goes to a hidden staging folder that is renamed on commit, and committed files are never
modified or deleted. A failed job therefore leaves the previous contents readable, and a DataFrame
keeps reading the snapshot it was created from. A table supports one writer at a time per batch name
and, like streaming checkpoints, requires a file system with atomic folder renames.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, input_file_name, substring_index
from pyspark.sql.types import StructType

from tillwatch.concurrency import run_concurrently
from tillwatch.operators.frames import create_empty_df
from tillwatch.operators.joins import split_by_keys
from tillwatch.session import (
    enable_concurrent_writers,
    configure_split_size,
    configure_advisory_partition_size,
)
from tillwatch.storage.file_streams import create_file_stream_reader
from tillwatch.storage.location import Location
from tillwatch.storage.parquet import create_compressed_writer
from tillwatch.storage.text_files import get_relative_path

MAIN_WRITER = "batch"
# Column in rewritten files that records each row's source batch.
BATCH_COLUMN = "_batch"

_STAGING_PREFIX = "_draft-"
_REWRITTEN_PREFIX = "_rewritten-"
_SCHEMA_FILE = "_schema.json"
_INPUTS_FILE = "_inputs.json"
_PARTITIONS_FILE = "_partitions.json"
_PARTITION_COLUMN = "part"
# Concurrent flows may try to create the same table.
_CREATION_LOCK = threading.Lock()


class _Table:
    def __init__(self, location: Location) -> None:
        self.location = location
        self.spark = location.spark

    def drafts(self) -> list[Location]:
        """List the staging paths of failed and in-progress writes."""
        names = self.location.children()
        return [
            self.location / name for name in names if name.startswith(_STAGING_PREFIX)
        ]

    @contextmanager
    def _publishing(self, name: str) -> Iterator[Location]:
        """Yield a hidden staging path and rename it to ``name`` on success."""
        staging = self.location / f"{_STAGING_PREFIX}{uuid.uuid4().hex}"
        yield staging
        staging.rename_to(self.location / name)

    def _scan(self, folders: Iterable[str], schema: StructType) -> DataFrame:
        paths = [(self.location / folder).path for folder in folders]
        if not paths:
            return create_empty_df(self.spark, schema)
        configure_split_size(self.spark)
        configure_advisory_partition_size(self.spark)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


def _read_schema(folder: Location) -> StructType:
    return StructType.fromJson(json.loads((folder / _SCHEMA_FILE).read_text()))


def _read_inputs(folder: Location) -> list[str]:
    inputs_file = folder / _INPUTS_FILE
    return json.loads(inputs_file.read_text()) if inputs_file.exists() else []


def _list_batches_in_folders(
    folders: Collection[str], folder_by_batch: Mapping[str, str]
) -> list[str]:
    folders = set(folders)
    return sorted(
        batch for batch, folder in folder_by_batch.items() if folder in folders
    )


def _group_files_by_size(
    sizes: Mapping[str, int], target_bytes: int
) -> list[list[str]]:
    """Group consecutive files to about the target size. Only the last group can be under half of it."""
    groups, group_bytes = [], 0
    for file, size in sorted(sizes.items()):
        if not groups or (
            group_bytes >= target_bytes / 2 and group_bytes + size / 2 > target_bytes
        ):
            groups.append([])
            group_bytes = 0
        groups[-1].append(file)
        group_bytes += size
    return groups


def format_batch_name(batch_id: int, writer: str = MAIN_WRITER) -> str:
    """Return the name under which an :class:`AppendTable` stores a writer's batch."""
    return f"{writer}-{batch_id:08d}"


class AppendTable(_Table):
    """An append-only table of numbered batches, each in its own folder until it is rewritten."""

    def exists(self) -> bool:
        return (self.location / _SCHEMA_FILE).exists()

    @property
    def schema(self) -> StructType:
        return _read_schema(self.location)

    def create(self, schema: StructType) -> None:
        """Create the table if it does not exist, so that it can be read while still empty."""
        with _CREATION_LOCK:
            if not self.exists():
                with self._publishing(_SCHEMA_FILE) as staging:
                    staging.write_text(schema.json())

    def homes(self) -> dict[str, str]:
        """Map each batch to its current folder: the original or the latest rewrite."""
        names = self.location.children()
        folder_by_batch = {
            name: name for name in names if not name.startswith(("_", "."))
        }
        for name in names:
            if name.startswith(_REWRITTEN_PREFIX):
                folder_by_batch |= dict.fromkeys(
                    _read_inputs(self.location / name), name
                )
        return folder_by_batch

    def folders(self) -> list[str]:
        """List the folders that contain the current rows."""
        return sorted(set(self.homes().values()))

    def batches(self, writer: str | None = None) -> list[str]:
        """List the committed batch names, optionally filtered by writer."""
        return sorted(
            name for name in self.homes() if writer in (None, name.rpartition("-")[0])
        )

    def last_batch_id(self) -> int | None:
        """Return the main writer's latest batch ID, or None if it has no batches."""
        batch_ids = [int(name.rpartition("-")[2]) for name in self.batches(MAIN_WRITER)]
        return max(batch_ids, default=None)

    def append(
        self, df: DataFrame, batch_id: int, writer: str = MAIN_WRITER
    ) -> DataFrame:
        """Append a writer's batch unless it is already committed, and return the stored rows."""
        self.create(df.schema)
        batch_name = format_batch_name(batch_id, writer)
        if batch_name in self.homes():
            return self.read([batch_name])
        with self._publishing(batch_name) as staging:
            create_compressed_writer(df).parquet(staging.path)
        return self._scan([batch_name], df.schema)

    def append_diverting(
        self, df: DataFrame, batch_id: int, condition: Column, other_table: AppendTable
    ) -> None:
        """Append rows matching ``condition`` to ``other_table`` and the rest to this table in one pass."""
        batch_name = format_batch_name(batch_id)
        if batch_name in other_table.homes():
            self.append(df.filter(~condition), batch_id)
            return
        # Without concurrent writers, each task sorts all its rows by the flag and spills to disk.
        enable_concurrent_writers(df.sparkSession)
        with self._publishing(batch_name) as staging:
            flagged_df = df.withColumn("diverted", condition)
            create_compressed_writer(flagged_df).partitionBy("diverted").parquet(
                staging.path
            )
            diverted_folder = staging / "diverted=true"
            diverted_folder.make_folder()
            diverted_folder.rename_to(other_table.location / batch_name)

    def read(self, batches: Iterable[str] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        folder_by_batch = self.homes()
        requested = set(folder_by_batch if batches is None else batches)
        folders = sorted({folder_by_batch[batch] for batch in requested})
        if requested.issuperset(_list_batches_in_folders(folders, folder_by_batch)):
            return self._scan(folders, self.schema)
        return (
            self.read_labelled(folders)
            .filter(col(BATCH_COLUMN).isin(*requested))
            .drop(BATCH_COLUMN)
        )

    def read_labelled(self, folders: Iterable[str]) -> DataFrame:
        """Read the given current folders, adding a column with each row's batch name."""
        df = self._scan(folders, self.schema.add(BATCH_COLUMN, "string"))
        source_folder = substring_index(
            get_relative_path(self.location, input_file_name()), "/", 1
        )
        return df.withColumn(BATCH_COLUMN, coalesce(BATCH_COLUMN, source_folder))

    def rewrite(
        self, folders: Sequence[str], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the given current folders into one, applying ``transform`` to the batch-labelled rows."""
        with self._replacing(folders) as staging:
            create_compressed_writer(transform(self.read_labelled(folders))).parquet(
                staging.path
            )

    def merge_files(self, folders: Sequence[str], target_bytes: int) -> None:
        """Compact the given current folders into one, with files of about the target size.

        Each task merges a few adjacent files into one, so there is no shuffle or sort. Row order
        within each file is preserved, so readers can still skip pages by ID or timestamp.
        """
        sizes = {
            f"{folder}/{file}": size
            for folder in folders
            for file, size in (self.location / folder).file_sizes(".parquet").items()
        }
        with self._replacing(folders) as staging:

            def compact_group(index: int, files: list[str]) -> None:
                df = self.read_labelled(files).coalesce(1)
                create_compressed_writer(df).parquet((staging / f"{index:08d}").path)

            jobs = [
                partial(compact_group, *args)
                for args in enumerate(_group_files_by_size(sizes, target_bytes))
            ]
            run_concurrently(
                self.spark, jobs, self.spark.sparkContext.defaultParallelism
            )

    @contextmanager
    def _replacing(self, folders: Sequence[str]) -> Iterator[Location]:
        """Yield a staging path that replaces the given current folders on commit.

        Batch names are preserved, and the new folder is hidden from streaming readers.
        """
        latest = max(
            (name for name in self.folders() if name.startswith(_REWRITTEN_PREFIX)),
            default="0",
        )
        with self._publishing(
            f"{_REWRITTEN_PREFIX}{int(latest.removeprefix(_REWRITTEN_PREFIX)) + 1:08d}"
        ) as staging:
            yield staging
            (staging / _INPUTS_FILE).write_text(
                json.dumps(_list_batches_in_folders(folders, self.homes()))
            )

    def superseded(self, keep: int) -> list[Location]:
        """List the folders replaced by rewrites. ``keep`` is ignored, as the table is unversioned."""
        data_folders = {
            name
            for name in self.location.children()
            if name[0] not in "_." or _REWRITTEN_PREFIX in name
        }
        return [
            self.location / name
            for name in sorted(data_folders.difference(self.folders()))
        ]

    def is_streamable(self) -> bool:
        """Return whether a new stream would see every batch, which requires the original folders."""
        return set(self.batches()).issubset(self.location.children())

    def stream(self, *, sliced: bool = False) -> DataFrame:
        """Read the table as a stream using :func:`create_file_stream_reader`."""
        reader = create_file_stream_reader(self.spark, sliced=sliced)
        return reader.schema(self.schema).parquet(self.location.path)


class _VersionedTable(_Table):
    """A table where each write creates a version. Writes with an explicit ``version`` are idempotent.

    ``inputs`` lists the upstream batches included in a version and is committed with its rows.
    """

    def versions(self) -> list[int]:
        """List the committed versions, oldest first."""
        return [
            int(name[1:]) for name in self.location.children() if name.startswith("v")
        ]

    def exists(self) -> bool:
        return bool(self.versions())

    def inputs(self) -> list[str]:
        """Return the upstream batches in the latest version, or an empty list if none are recorded."""
        return _read_inputs(self._folder()) if self.exists() else []

    @property
    def schema(self) -> StructType:
        return _read_schema(self._folder())

    def not_covered(self, upstream_batches: Sequence[str]) -> list[str]:
        """Given all upstream batches, return those not yet included in the latest version."""
        processed = set(self.inputs())
        if not processed.issubset(upstream_batches):
            raise ValueError(
                f"{self.location.path} covers batches that are gone; rebuild it"
            )
        return [batch for batch in upstream_batches if batch not in processed]

    def _due(self, version: int | None) -> str | None:
        """Return the folder name of the version to write, or None if it is already committed."""
        latest = max(self.versions(), default=-1)
        if version is None:
            version = latest + 1
        return _format_version_name(version) if version > latest else None

    def _folder(self, version: int | None = None) -> Location:
        if version is None:
            versions = self.versions()
            if not versions:
                raise FileNotFoundError(f"No table at {self.location.path}")
            version = versions[-1]
        return self.location / _format_version_name(version)

    @staticmethod
    def _describe(staging: Location, schema: StructType, inputs: Sequence[str]) -> None:
        (staging / _SCHEMA_FILE).write_text(schema.json())
        if inputs:
            (staging / _INPUTS_FILE).write_text(json.dumps(list(inputs)))


def _format_version_name(version: int) -> str:
    return f"v{version:08d}"


class SnapshotTable(_VersionedTable):
    """A table that is fully replaced on each write. Earlier versions stay readable."""

    def replace(
        self, df: DataFrame, version: int | None = None, inputs: Sequence[str] = ()
    ) -> DataFrame:
        """Replace the table contents and return the stored rows."""
        if version_name := self._due(version):
            with self._publishing(version_name) as staging:
                create_compressed_writer(df).parquet(staging.path)
                self._describe(staging, df.schema, inputs)
        return self.read(version)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given version, or the latest by default."""
        folder = self._folder(version)
        return self.spark.read.schema(_read_schema(folder)).parquet(folder.path)

    def folders(self) -> list[str]:
        """Return the latest version's folder as a single-element list."""
        return [_format_version_name(self.versions()[-1])]

    def superseded(self, keep: int) -> list[Location]:
        """List the folders of all but the last ``keep`` versions."""
        return [self._folder(version) for version in self.versions()[:-keep]]


def day_partition_expr(date_column: str) -> str:
    """Return a :class:`KeyedTable` partition expression that encodes the date as yyyyMMdd."""
    return (
        f"year({date_column}) * 10000 + month({date_column}) * 100 + day({date_column})"
    )


class KeyedTable(_VersionedTable):
    """A table with one row per key, where a merge rewrites only the affected partitions.

    ``partition`` is a SQL expression over the key that evaluates to a non-null, low-cardinality
    integer. ``key`` and ``partition`` are required only for writing. Each version has a manifest
    that maps each partition to the folder containing its current rows.
    """

    def __init__(
        self, location: Location, key: Sequence[str] = (), partition: str = ""
    ) -> None:
        super().__init__(location)
        self.key = list(key)
        self.partition = partition

    def create(self, schema: StructType) -> None:
        """Create the table with an empty version 0 if it does not exist."""
        if version_name := self._due(0):
            with self._publishing(version_name) as staging:
                self._describe(staging, schema, ())
                (staging / _PARTITIONS_FILE).write_text("{}")

    def exists(self) -> bool:
        return super().exists() and (self._folder() / _PARTITIONS_FILE).exists()

    def was_changed(self) -> bool:
        return any(version > 0 for version in self.versions())

    def partitions(self, version: int | None = None) -> dict[str, str]:
        """Map each non-empty partition to its folder in the given version (default: latest)."""
        return json.loads((self._folder(version) / _PARTITIONS_FILE).read_text())

    def folders(self) -> list[str]:
        """List the current partition folders. A modified partition gets a new folder."""
        return sorted(self.partitions().values())

    def read(self, folders: Iterable[str] | None = None) -> DataFrame:
        """Read the current rows, optionally restricted to the given folders."""
        return self._scan(self.folders() if folders is None else folders, self.schema)

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read the current rows of the partitions that the keys in ``df`` map to."""
        return self.read(self._touched_by(df).values())

    def replace(self, df: DataFrame, inputs: Sequence[str] = ()) -> DataFrame:
        """Replace the table contents and return the stored rows."""
        self._write(self._due(None), self._clustered(df), {}, inputs)
        return self.read()

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        version: int | None = None,
        inputs: Sequence[str] = (),
    ) -> None:
        """Replace the existing rows that may match a key in ``changes_df`` with ``merge_fn(rows)``.

        The other rows in the affected partitions are copied without a shuffle. ``changes_df`` is
        evaluated several times.
        """
        version_name = self._due(version)
        if version_name is None:
            return
        affected = self._touched_by(changes_df)
        existing_df = self.read(affected.values())
        candidate_df, unmatched_df = (
            split_by_keys(existing_df, changes_df, self.key)
            if affected
            else (existing_df, existing_df)
        )
        unaffected = {
            part: folder
            for part, folder in self.partitions().items()
            if part not in affected
        }
        merged_df = self._with_partition(unmatched_df).unionByName(
            self._clustered(merge_fn(candidate_df))
        )
        self._write(version_name, merged_df, unaffected, inputs)

    def upsert(
        self,
        changes_df: DataFrame,
        version: int | None = None,
        inputs: Sequence[str] = (),
        keep: Column | None = None,
    ) -> None:
        """Insert or update rows by key. Changed keys for which ``keep`` is not true are deleted."""
        upserts_df = changes_df if keep is None else changes_df.filter(keep)

        def apply_changes(existing_df: DataFrame) -> DataFrame:
            return upserts_df.unionByName(
                existing_df.join(changes_df, self.key, "anti")
            )

        self.merge(changes_df, apply_changes, version, inputs)

    def superseded(self, keep: int) -> list[Location]:
        """List the folders not referenced by any of the last ``keep`` versions."""
        folders_per_version = [
            set(self.partitions(version).values()) for version in self.versions()
        ]
        unused = (
            set()
            .union(*folders_per_version[:-keep])
            .difference(*folders_per_version[-keep:])
        )
        folders = [self.location / folder for folder in sorted(unused)]
        return [folder for folder in folders if folder.exists()]

    def _with_partition(self, df: DataFrame) -> DataFrame:
        return df.withColumn(_PARTITION_COLUMN, expr(self.partition))

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition column to minimize the number of files per partition."""
        return self._with_partition(df).hint("rebalance", _PARTITION_COLUMN)

    def _touched_by(self, df: DataFrame) -> dict[str, str]:
        existing_partitions = self.partitions()
        if not existing_partitions:
            return {}
        partition_values = df.selectExpr(self.partition).distinct().collect()
        affected = {f"{_PARTITION_COLUMN}={value}" for (value,) in partition_values}
        return {
            part: folder
            for part, folder in existing_partitions.items()
            if part in affected
        }

    def _write(
        self,
        version_name: str,
        df: DataFrame,
        unaffected: Mapping[str, str],
        inputs: Sequence[str],
    ) -> None:
        sorted_df = df.sortWithinPartitions(_PARTITION_COLUMN, self.key[0])
        with self._publishing(version_name) as staging:
            create_compressed_writer(sorted_df).partitionBy(_PARTITION_COLUMN).parquet(
                staging.path
            )
            written = [
                part
                for part in staging.children()
                if part.startswith(f"{_PARTITION_COLUMN}=")
            ]
            partitions = {
                **unaffected,
                **{part: f"{version_name}/{part}" for part in written},
            }
            self._describe(staging, df.drop(_PARTITION_COLUMN).schema, inputs)
            (staging / _PARTITIONS_FILE).write_text(json.dumps(partitions))


Table = AppendTable | SnapshotTable | KeyedTable


def open_table(location: Location) -> Table | None:
    """Detect the table type at a location and open it for reading, or return None if not found."""
    candidates = (
        table_cls(location) for table_cls in (AppendTable, KeyedTable, SnapshotTable)
    )
    return next((table for table in candidates if table.exists()), None)
