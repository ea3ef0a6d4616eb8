"""Lakehouse directory layout: one folder per layer, one folder per table."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from copy import copy

from pyspark.sql import SparkSession

from tillwatch.feeds import FEEDS
from tillwatch.storage.location import Location
from tillwatch.storage.scratch import create_scratch_folder
from tillwatch.storage.tables import (
    AppendTable,
    KeyedTable,
    SnapshotTable,
    Table,
    open_table,
)

# The `state` layer persists flow state between runs.
LAYERS = ("bad_records", "bronze", "silver", "gold", "observability", "state")

_REBUILT_LAYERS = ("silver.", "gold.", "state.")
_REBUILT_TABLES = {f"bronze.{feed.name}" for feed in FEEDS}
_COMPLETION_MARKER = "_complete"


class Lakehouse:
    """All tables and streaming checkpoints under one root folder.

    Tables are named ``layer.table``. If no root is given, a temporary lakehouse is created in the
    cluster's shared checkpoint folder. After the n-th full refresh, the feeds' bronze tables and
    all downstream tables are stored under ``generations/<n>``.
    """

    def __init__(
        self, spark: SparkSession, root: str | os.PathLike[str] | None = None
    ) -> None:
        self.spark = spark
        self.root = (
            create_scratch_folder(spark) if root is None else Location(spark, root)
        )
        self._is_throwaway = root is None
        completed = (
            gen
            for gen in self._generations()
            if (self._folder_of(gen) / _COMPLETION_MARKER).exists()
        )
        self.generation = max(completed, default=0)

    def _generations(self) -> list[int]:
        return list(map(int, (self.root / "generations").children()))

    def _folder_of(self, generation: int) -> Location:
        return self.root / f"generations/{generation}" if generation else self.root

    def _home(self, name: str) -> Location:
        is_rebuilt = name.startswith(_REBUILT_LAYERS) or name in _REBUILT_TABLES
        return self._folder_of(self.generation if is_rebuilt else 0)

    def _location(self, name: str) -> Location:
        return self._home(name) / name.replace(".", "/", 1)

    def appended(self, name: str) -> AppendTable:
        """Return an append-only table."""
        return AppendTable(self._location(name))

    def snapshot(self, name: str) -> SnapshotTable:
        """Return a snapshot table, which is fully replaced on each write."""
        return SnapshotTable(self._location(name))

    def keyed(self, name: str, key: Sequence[str], partition: str) -> KeyedTable:
        """Return a table that supports merges by key."""
        return KeyedTable(self._location(name), key, partition)

    def checkpoint(self, name: str) -> Location:
        """Return the checkpoint location of the flow that writes to a table."""
        return self._home(name) / "checkpoints" / name

    def tables(self, layers: Iterable[str] = LAYERS) -> dict[str, Table]:
        """Return the current tables in the given layers, keyed by name."""
        base_folders = (self.root, self._folder_of(self.generation))
        names = {
            f"{layer}.{name}"
            for layer in layers
            for base in base_folders
            for name in (base / layer).children()
        }
        tables_by_name = {
            name: open_table(self._location(name)) for name in sorted(names)
        }
        return {
            name: table for name, table in tables_by_name.items() if table is not None
        }

    @contextmanager
    def rebuilding(self) -> Iterator[Lakehouse]:
        """Yield a new, empty generation to populate, and switch to it atomically on success."""
        new_lake = copy(self)
        new_lake.generation = max(self._generations(), default=0) + 1
        self._folder_of(new_lake.generation).make_folder()
        yield new_lake
        (self._folder_of(new_lake.generation) / _COMPLETION_MARKER).write_text("")
        self.generation = new_lake.generation

    def superseded(self, keep: int = 2) -> list[Location]:
        """List folders left by failed writes or unused by any table's last ``keep`` versions.

        Jobs never delete from a caller-provided lakehouse, so this list is for a retention task
        that runs between jobs. A retried batch reads the version before the latest, and the
        change feed reads the version it last published.
        """
        if keep < 2:
            raise ValueError("Keep at least two versions of each table")
        tables = self.tables().values()
        unused = [
            folder
            for table in tables
            for folder in table.superseded(keep) + table.drafts()
        ]
        return unused + self.other_generations()

    def other_generations(self) -> list[Location]:
        """List the tables and checkpoints that full refreshes replaced or left incomplete."""
        root_tables = [
            f"{layer}.{name}"
            for layer in LAYERS
            for name in (self.root / layer).children()
        ]
        replaced = [name for name in root_tables if self._home(name) is not self.root]
        paths = [
            path
            for name in replaced
            for path in (name.replace(".", "/", 1), f"checkpoints/{name}")
        ]
        inactive_folders = [
            self._folder_of(gen)
            for gen in self._generations()
            if gen != self.generation
        ]
        return [
            self.root / path for path in paths if (self.root / path).exists()
        ] + inactive_folders

    def release(self, folders: Sequence[Location]) -> list[Location]:
        """Release superseded folders and return those that the owner still has to delete.

        Only a temporary lakehouse deletes them itself, since this run created all of its contents.
        """
        if not self._is_throwaway:
            return list(folders)
        for folder in folders:
            self.root.delete_below(folder)
        return []
