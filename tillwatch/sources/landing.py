"""The landing zone, where source systems deliver their files."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    regexp_extract,
    regexp_replace,
    try_url_decode,
    url_encode,
    when,
)

from tillwatch.feeds import MERCHANTS, TRANSACTIONS, USERS, Feed
from tillwatch.functions.clock import from_epoch_micros, to_utc, to_epoch_micros
from tillwatch.operators.frames import union_all
from tillwatch.sources.formats import (
    JSON_BY_EXTENSION,
    Delimited,
    FileFormat,
    FileSelection,
    OriginColumns,
)
from tillwatch.storage.file_streams import create_file_stream_reader
from tillwatch.storage.location import Location
from tillwatch.storage.scratch import create_scratch_folder
from tillwatch.storage.text_files import get_relative_path, write_files


@dataclass(frozen=True)
class LandingSource:
    """A landing zone subfolder that contains one feed's files in a single format."""

    feed: Feed
    folder: str
    file_format: FileFormat


TRANSACTION_FILES = LandingSource(TRANSACTIONS, "transactions", Delimited(","))
MERCHANT_FILES = LandingSource(MERCHANTS, "merchants", JSON_BY_EXTENSION)
USER_FILES = LandingSource(USERS, "users", Delimited("|"))
STANDARD_SOURCES = (TRANSACTION_FILES, MERCHANT_FILES, USER_FILES)

BAD_RECORD_SCHEMA = "source_file string, line_no bigint, problem string, field_count int, raw_text string"
BAD_HEADER_SCHEMA = "source_file string, problem string, misplaced_fields string"

# Captures the leading folders valid on any file system and visible to Spark, then the remainder.
_SAFE_FOLDERS_PATTERN = (
    r"(?s)\A((?:[\pL\pN][\pL\pN .+=_-]{0,60}+(?<!_COPYING_)/)*+)(.*)"
)
# Captures a copied file's folders, landing time and name. Long names continue after each "/@".
_TIMESTAMPED_PATH_PATTERN = r"(?s)\A((?:.*/)?)landed@(-?\d+)@([^/]*+(?:/@[^/]++)*+)\z"
_NAME_SPLIT_PATTERN = r"(?<=.)(?=(?:.{200})++\z)"
_ENCODED_SUFFIX = ".landed"
_ENCODED_SUFFIX_PATTERN = rf"\{_ENCODED_SUFFIX}\z"


def _build_safe_path(source_file: Column, landed_at: Column) -> Column:
    """Encode any source path and its landing time as a path that Spark reads as plain text."""
    folders, remainder = (
        regexp_extract(source_file, _SAFE_FOLDERS_PATTERN, group) for group in (1, 2)
    )
    encoded_name = regexp_replace(url_encode(remainder), _NAME_SPLIT_PATTERN, "/@")
    path_template = f"%slanded@%d@%s{_ENCODED_SUFFIX}"
    return format_string(
        path_template, folders, to_epoch_micros(landed_at), encoded_name
    )


class LandingZone:
    """Source files under one root, which defaults to a scratch folder on shared storage.

    Files are immutable once landed. Names that start with ``_`` or ``.`` are in-progress uploads
    and are skipped. A file's landing time is its modification time. Because copying loses that
    time, a copy can encode it in its name: ``landed@<epoch microseconds>@<original name>``.
    """

    def __init__(
        self, spark: SparkSession, root: str | os.PathLike[str] | None = None
    ) -> None:
        self.spark = spark
        self.root = (
            create_scratch_folder(spark) if root is None else Location(spark, root)
        )
        self.metadata = self.root / "metadata"

    def restore(self, archive_df: DataFrame) -> None:
        """Restore files from archived rows (``source_file``, ``landed_at``, ``file_text``).

        Names are percent-encoded and given a fixed suffix so that no file is hidden, rejected or
        treated as compressed. They are decoded on read. Previously restored files are skipped.
        """
        path = _build_safe_path(col("source_file"), col("landed_at")).alias("path")
        files_df = archive_df.select(path, "file_text").repartition("path")
        write_files(files_df, self.root, replace=False)

    def stream(self, source: LandingSource) -> DataFrame:
        """Stream a source's files with one line or document per row in the ``text`` column."""
        folder = self.root / self.root.resolve(source.folder).relative_to(self.root)
        folder.make_folder()
        file_name = regexp_replace("_metadata.file_name", _ENCODED_SUFFIX_PATTERN, "")

        def read_text_stream(selection: FileSelection) -> DataFrame:
            return (
                create_file_stream_reader(self.spark, sliced=True)
                .text(folder.path, wholetext=selection.whole_files)
                .filter(file_name.rlike(selection.name_pattern))
                .select(
                    col("value").alias("text"),
                    col("_metadata.file_path").alias("source_file"),
                    col("_metadata.file_block_start").alias("split_start"),
                    to_utc("_metadata.file_modification_time").alias("landed_at"),
                )
            )

        return union_all(map(read_text_stream, source.file_format.selections))

    def records(self, source: LandingSource, text_df: DataFrame) -> DataFrame:
        """Parse a micro-batch of lines or documents into raw records for the source's feed."""
        return source.file_format.records(text_df, source.feed, self._origin())

    def bad_records(self, source: LandingSource, text_df: DataFrame) -> DataFrame:
        """Return the malformed lines and documents in a micro-batch."""
        return source.file_format.faults(
            text_df, source.feed, self._origin()
        ).selectExpr(
            "source_file",
            "row_no AS line_no",
            "problem",
            "field_count",
            "text AS raw_text",
        )

    def bad_headers(self, source: LandingSource, lines_df: DataFrame) -> DataFrame:
        """Return the files with an unexpected header in a micro-batch from a delimited source."""
        return source.file_format.header_faults(lines_df, source.feed, self._origin())

    def _origin(self) -> OriginColumns:
        """Derive the original path and landing time from a file's URI and modification time."""
        path = get_relative_path(self.root, "source_file")
        folders, epoch_micros, name = (
            regexp_extract(path, _TIMESTAMPED_PATH_PATTERN, group)
            for group in (1, 2, 3)
        )
        decoded_name = try_url_decode(
            regexp_replace(name, f"/@|{_ENCODED_SUFFIX_PATTERN}", "")
        )
        original_name = coalesce(
            when(name.endswith(_ENCODED_SUFFIX), decoded_name), name
        )
        return {
            "source_file": when(epoch_micros == "", path).otherwise(
                concat(folders, original_name)
            ),
            "landed_at": coalesce(
                from_epoch_micros(epoch_micros.try_cast("bigint")), "landed_at"
            ),
        }
