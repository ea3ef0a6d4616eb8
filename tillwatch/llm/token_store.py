"""Store token ids in raw binary shards, with constant-time lookup by document id.

A store is a directory with the following layout. All numbers are little-endian::

    shard-000000.bin   headerless 2- or 4-byte token ids, in ascending doc_id order across shards
    index-000000.mph   slot count (8 bytes), minimal perfect hash pilots, then one entry per slot
    manifest.json      written last; a store without it is incomplete

The index is hash-partitioned by document id, and each partition is built independently.
A lookup reads one slot count, one pilot and one entry, regardless of the store's size.
Executors write each file under a temporary name and then rename it, so task retries are safe.
"""

from __future__ import annotations

import json
import math
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, spark_partition_id

from tillwatch.llm import perfect_hash
from tillwatch.llm.common.columns import doc_id
from tillwatch.llm.common.workers import blocks, ship_package, sanitized_text
from tillwatch.llm.perfect_hash import PILOT_DTYPE
from tillwatch.llm.tokens import ENCODING_BLOCK_BYTES, TextEncoder
from tillwatch.storage.location import Location
from tillwatch.storage.scratch import materialize

# ``offset`` is the document's token offset within its shard; ``start`` is its global token offset.
INDEX_ENTRY_DTYPE = np.dtype(
    [
        ("fingerprint", "<u8"),
        ("shard", "<i4"),
        ("n_tokens", "<i4"),
        ("offset", "<i8"),
        ("start", "<i8"),
    ]
)
_LOCATION_SCHEMA = "doc_id long, shard int, n_tokens int, offset long"
_SLOT_COUNT_DTYPE = np.dtype("<i8")
_SHARD_FILENAME = "shard-{:06d}.bin"
_INDEX_PART_FILENAME = "index-{:06d}.mph"
_MANIFEST_FILENAME = "manifest.json"
_IDS_PER_READ = 2**20


def _iter_run_slices(*key_arrays: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive rows with the same keys."""
    is_boundary = np.logical_or.reduce([np.diff(keys) != 0 for keys in key_arrays])
    boundaries = [0, *(np.flatnonzero(is_boundary) + 1).tolist(), len(key_arrays[0])]
    return (slice(start, end) for start, end in pairwise(boundaries) if end > start)


def _read_range(
    file: pa.NativeFile, dtype: np.dtype, byte_offset: int, start: int, count: int
) -> np.ndarray:
    """Read ``count`` items from index ``start`` of the array stored at ``byte_offset``."""
    content = file.read_at(
        int(count) * dtype.itemsize, byte_offset + int(start) * dtype.itemsize
    )
    return np.frombuffer(content, dtype, int(count))


def _read_at_indices(
    file: pa.NativeFile, dtype: np.dtype, byte_offset: int, indices: np.ndarray
) -> np.ndarray:
    """Fetch the items at ``indices`` in one range read from the lowest index to the highest."""
    start = indices.min()
    return _read_range(file, dtype, byte_offset, start, indices.max() - start + 1)[
        indices - start
    ]


@dataclass(frozen=True)
class TokenStore:
    uri: str
    id_bytes: int
    end_id: int
    n_documents: int = 0
    n_index_parts: int = 1

    @classmethod
    def open(cls, uri: str) -> TokenStore:
        """Open the store at a URI or absolute path. Neither this nor :meth:`get` requires Spark."""
        file_system, root = FileSystem.from_uri(uri)
        with file_system.open_input_stream(f"{root}/{_MANIFEST_FILENAME}") as manifest:
            return cls(uri, **json.loads(manifest.read()))

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: Location,
        encoder: TextEncoder,
        end_id: int,
        keys_per_index_part: int = 2**14,
    ) -> TokenStore:
        """Tokenize each full text, append ``end_id`` and write the token ids to an empty folder.

        Shards are range-partitioned by ``doc_id`` and sized by the session's shuffle settings. Null
        or empty text is stored as just ``end_id``. Rows with a null id cannot be looked up and are
        dropped. Duplicate ids are deduplicated by keeping the text that sorts first.
        """
        if folder.children():
            raise FileExistsError(f"{folder.path} is not empty")
        folder.make_folder()
        spark = docs.sparkSession
        ship_package(spark)
        id_bytes = 2 if max(encoder.largest_id, end_id) < 2**16 else 4
        store = cls(folder.uri.replace("s3a://", "s3://", 1), id_bytes, end_id)
        locations_df = materialize(
            store._write_shards(docs, spark.sparkContext.broadcast(encoder))
        )
        n_documents = locations_df.count()
        n_parts = max(math.ceil(n_documents / keys_per_index_part), 1)
        store = replace(store, n_documents=n_documents, n_index_parts=n_parts)
        store._write_index(locations_df)
        manifest = {
            name: value for name, value in asdict(store).items() if name != "uri"
        }
        (folder / _MANIFEST_FILENAME).write_text(json.dumps(manifest))
        return store

    def get(self, key: int) -> np.ndarray | None:
        """Return a document's token ids, including ``end_id``, or None if it is not stored."""
        part = zlib.crc32(str(key).encode()) % self.n_index_parts
        _, entries = self._look_up(part, np.array([key]))
        if not len(entries):
            return None
        return self._read_ids(*entries[["shard", "offset", "n_tokens"]][0])

    def locate(self, keys_df: DataFrame) -> DataFrame:
        """Look up each distinct document id in the index, omitting ids that are not stored.

        Returns ``doc_id``, ``shard``, ``n_tokens``, ``offset`` and ``start``.
        """

        def look_up_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                doc_ids = batch["doc_id"].to_numpy()
                parts = batch["part"].to_numpy()
                for run in _iter_run_slices(parts):
                    matched_ids, entries = self._look_up(parts[run.start], doc_ids[run])
                    fields = {
                        name: entries[name] for name in INDEX_ENTRY_DTYPE.names[1:]
                    }
                    yield pa.record_batch({"doc_id": matched_ids, **fields})

        ship_package(keys_df.sparkSession)
        distinct_keys_df = (
            keys_df.select(doc_id())
            .dropna()
            .distinct()
            .withColumn("part", self._part())
        )
        partitioned_df = distinct_keys_df.repartition("part").sortWithinPartitions(
            "part"
        )
        return partitioned_df.mapInArrow(
            look_up_batches, f"{_LOCATION_SCHEMA}, start long"
        )

    def read(self, keys_df: DataFrame, *, as_bytes: bool = False) -> DataFrame:
        """Return the rows of :meth:`locate` with ``ids`` as an array or as binary (4 bytes per id).

        Reads of adjacent documents are coalesced.
        """

        def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                shard, lengths, offset = (
                    batch[name].to_numpy() for name in ("shard", "n_tokens", "offset")
                )
                batch_offset = np.cumsum(lengths) - lengths
                for run in _iter_run_slices(
                    shard, offset - batch_offset, offset // _IDS_PER_READ
                ):
                    list_offsets = np.append(0, np.cumsum(lengths[run])).astype(
                        np.int32
                    )
                    ids = self._read_ids(
                        shard[run][0], offset[run][0], list_offsets[-1]
                    ).astype("<i4")
                    if as_bytes:
                        buffers = [
                            None,
                            pa.py_buffer(list_offsets * ids.itemsize),
                            pa.py_buffer(ids),
                        ]
                        column = pa.Array.from_buffers(
                            pa.binary(), len(list_offsets) - 1, buffers
                        )
                    else:
                        column = pa.ListArray.from_arrays(list_offsets, ids)
                    yield batch[run].append_column("ids", column)

        locations_df = (
            self.locate(keys_df)
            .repartition("shard")
            .sortWithinPartitions("shard", "offset")
        )
        ids_type = "binary" if as_bytes else "array<int>"
        return locations_df.mapInArrow(
            read_batches, f"{_LOCATION_SCHEMA}, start long, ids {ids_type}"
        )

    @property
    def _id_type(self) -> np.dtype:
        return np.dtype(f"<u{self.id_bytes}")

    def _part(self) -> Column:
        return crc32(col("doc_id").cast("string")) % self.n_index_parts

    def _open_file(self, name: str) -> pa.NativeFile:
        file_system, root = FileSystem.from_uri(self.uri)
        return file_system.open_input_file(f"{root}/{name}")

    @contextmanager
    def _new_file(self, name: str) -> Iterator[pa.NativeFile]:
        file_system, root = FileSystem.from_uri(self.uri)
        temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
        with file_system.open_output_stream(temp_path) as file:
            yield file
        file_system.move(temp_path, f"{root}/{name}")

    def _read_ids(self, shard: int, offset: int, count: int) -> np.ndarray:
        with self._open_file(_SHARD_FILENAME.format(shard)) as file:
            return _read_range(file, self._id_type, 0, offset, count)

    def _look_up(self, part: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys found in the given index partition, and their index entries."""
        fingerprints = perfect_hash.compute_fingerprints(keys)
        with self._open_file(_INDEX_PART_FILENAME.format(part)) as file:
            n_slots = int(_read_range(file, _SLOT_COUNT_DTYPE, 0, 0, 1)[0])
            if not n_slots:
                return keys[:0], np.zeros(0, INDEX_ENTRY_DTYPE)
            pilots_offset = _SLOT_COUNT_DTYPE.itemsize
            entries_offset = (
                pilots_offset
                + perfect_hash.bucket_count(n_slots) * PILOT_DTYPE.itemsize
            )
            pilots = _read_at_indices(
                file,
                PILOT_DTYPE,
                pilots_offset,
                perfect_hash.compute_buckets(fingerprints, n_slots),
            )
            slots = perfect_hash.compute_slots(fingerprints, pilots, n_slots)
            entries = _read_at_indices(file, INDEX_ENTRY_DTYPE, entries_offset, slots)
        is_stored = entries["fingerprint"] == fingerprints
        return keys[is_stored], entries[is_stored]

    def _write_shards(
        self, docs: DataFrame, encoder: Broadcast[TextEncoder]
    ) -> DataFrame:
        """Write one shard per partition and return each document's location."""

        def iter_deduplicated_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            previous_id = None
            for batch in batches:
                doc_ids = batch["doc_id"].to_numpy()
                is_first = np.append(
                    doc_ids[0] != previous_id, doc_ids[1:] != doc_ids[:-1]
                )
                previous_id = doc_ids[-1]
                batch = batch if is_first.all() else batch.filter(is_first)
                row_offset = 0
                for block in blocks(batch["text"], ENCODING_BLOCK_BYTES):
                    yield batch.slice(row_offset, len(block))
                    row_offset += len(block)

        def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            first_batch = next(batches, None)
            if first_batch is None:
                return
            tokens_written = 0
            with self._new_file(
                _SHARD_FILENAME.format(first_batch["shard"][0].as_py())
            ) as file:
                for rows in iter_deduplicated_blocks(chain([first_batch], batches)):
                    ids, lengths = encoder.value.encode(rows["text"])
                    terminated_ids = np.insert(
                        ids.astype(self._id_type), np.cumsum(lengths), self.end_id
                    )
                    file.write(terminated_ids.tobytes())
                    lengths = lengths + 1
                    offsets = tokens_written + np.cumsum(lengths) - lengths
                    tokens_written += len(terminated_ids)
                    columns = [
                        rows["doc_id"],
                        rows["shard"],
                        lengths.astype(np.int32),
                        offsets,
                    ]
                    yield pa.record_batch(
                        columns, ["doc_id", "shard", "n_tokens", "offset"]
                    )

        return (
            docs.select(doc_id(), sanitized_text())
            .filter("doc_id IS NOT NULL")
            .repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id", "text")
            .withColumn("shard", spark_partition_id())
            .mapInArrow(write_shard, _LOCATION_SCHEMA)
        )

    def _write_index(self, locations_df: DataFrame) -> None:
        def write_index_part(rows: pa.Table) -> pa.Table:
            part = rows["part"][0].as_py()
            locations = rows.drop_null()
            fingerprints = perfect_hash.compute_fingerprints(
                locations["doc_id"].to_numpy()
            )
            pilots = perfect_hash.find_pilots(fingerprints)
            key_pilots = pilots[
                perfect_hash.compute_buckets(fingerprints, len(locations))
            ]
            slots = perfect_hash.compute_slots(fingerprints, key_pilots, len(locations))
            entries = np.zeros(len(locations), INDEX_ENTRY_DTYPE)
            entries["fingerprint"][slots] = fingerprints
            for name in INDEX_ENTRY_DTYPE.names[1:]:
                entries[name][slots] = locations[name].to_numpy()
            with self._new_file(_INDEX_PART_FILENAME.format(part)) as file:
                for section in (
                    np.array(len(locations), _SLOT_COUNT_DTYPE),
                    pilots,
                    entries,
                ):
                    file.write(section.tobytes())
            return rows.select(["part"]).slice(0, 1)

        shard_sizes_df = locations_df.groupBy("shard").agg(
            F.sum("n_tokens").alias("size")
        )
        shard_start = F.sum("size").over(Window.orderBy("shard")) - col("size")
        # Add a null placeholder row per index partition so that empty partitions also get a file.
        placeholders_df = locations_df.sparkSession.range(self.n_index_parts).toDF(
            "part"
        )
        written_parts_df = (
            locations_df.join(
                shard_sizes_df.select("shard", shard_start.alias("start")), "shard"
            )
            .withColumns({"start": col("start") + col("offset"), "part": self._part()})
            .unionByName(placeholders_df, allowMissingColumns=True)
            .groupBy("part")
            .applyInArrow(write_index_part, "part long")
        )
        written_parts_df.write.format("noop").mode("append").save()
