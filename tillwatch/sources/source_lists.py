"""Source lists: JSON config files that define which landing folders to ingest, and how.

A list named ``prod`` is stored as ``sources_prod.json`` in a metadata folder. The file contains a
JSON array with one object per source.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    expr,
    format_string,
    from_json,
    isnotnull,
    lower,
    min_by,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    struct,
    to_json,
    url_decode,
    url_encode,
    when,
)

from tillwatch.feeds import FEEDS, get_feed
from tillwatch.functions.json_text import parse_json_array, valid_json_or_null
from tillwatch.sources.formats import JSON_IN_ANY_FILE, Delimited, FileFormat
from tillwatch.sources.landing import LandingSource
from tillwatch.storage.location import Location
from tillwatch.storage.text_files import get_relative_path, write_files

ENTRY_FIELDS = {
    "entry_no": "bigint",
    "source_name": "string",
    "source_path": "string",
    "file_format": "string",
    "delimiter": "string",
    "header": "boolean",
    "target_table": "string",
    "schema_location": "string",
    "checkpoint_path": "string",
    "bad_records_path": "string",
    "active": "boolean",
}
ENTRY_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in ENTRY_FIELDS.items()
)
REQUIRED_FIELDS = ("source_name", "source_path", "file_format", "target_table")


class SourceListError(ValueError):
    """Raised when a source list is missing or invalid."""


@dataclass(frozen=True)
class SourceEntry:
    """An active entry in a validated source list."""

    entry_no: int
    source: LandingSource
    target_table: str
    checkpoint_path: str | None
    bad_records_path: str | None


def store_source_lists(entries_df: DataFrame, metadata_dir: Location) -> None:
    """Write the entries to one source list file per ``config_name``."""
    sorted_entries = array_sort(collect_list(struct(*ENTRY_FIELDS)))
    files_df = entries_df.groupBy(
        format_string("sources_%s.json", url_encode("config_name")).alias("name")
    ).agg(to_json(sorted_entries, {"pretty": "true"}).alias("text"))
    metadata_dir.make_folder()
    write_files(files_df, metadata_dir, replace=True)


def read_source_lists(
    metadata_dir: Location, config_name: str | None = None
) -> DataFrame:
    """Read the entries of one or all source lists. An empty list yields one inactive entry.

    A missing ``entry_no`` defaults to the entry's position. Raises :class:`SourceListError` if a
    file does not contain a JSON array.
    """
    file_name = get_relative_path(metadata_dir, "_metadata.file_path")
    list_name = url_decode(regexp_extract(file_name, r"sources_(.*)\.json", 1))
    lists_df = metadata_dir.spark.read.text(
        metadata_dir.path, wholetext=True, pathGlobFilter="sources_*.json"
    ).select(
        list_name.alias("config_name"),
        parse_json_array(valid_json_or_null("value")).alias("items"),
    )
    if config_name is not None:
        lists_df = lists_df.filter(col("config_name") == config_name)

    malformed_list = lists_df.filter("items IS NULL").first()
    if malformed_list is not None:
        raise SourceListError(
            f"The file of source list {malformed_list.config_name!r} is not a JSON list"
        )
    return (
        lists_df.select(
            "config_name", posexplode_outer("items").alias("position", "item")
        )
        .select(
            "config_name", "position", from_json("item", ENTRY_SCHEMA).alias("entry")
        )
        .select("config_name", "position", "entry.*")
        .withColumn("entry_no", expr("coalesce(entry_no, position + 1)"))
        .drop("position")
    )


def _normalize_feed_name() -> Column:
    return lower(regexp_replace("source_name", r"(?U)\A\s+|\s+\z", ""))


def validate_source_lists(entries_df: DataFrame) -> DataFrame:
    """Return each list's validation status and first failing entry, ignoring inactive entries."""
    missing_fields = [
        expr(f"if(coalesce({name}, '') = '', '{name}', NULL)")
        for name in REQUIRED_FIELDS
    ]
    is_known_feed = _normalize_feed_name().isin([feed.name for feed in FEEDS])
    incomplete_entry_no = expr("if(active AND missing <> '', entry_no, NULL)")
    validation_status = (
        when(col("active_entries") == 0, "no_active_source")
        .when(isnotnull("first_incomplete"), "incomplete")
        .when(isnotnull("first_unknown"), "unknown_source")
        .otherwise("ok")
    )
    return (
        entries_df.withColumn("missing", concat_ws(",", *missing_fields))
        .groupBy("config_name")
        .agg(
            count_if("active").alias("active_entries"),
            F.min(incomplete_entry_no).alias("first_incomplete"),
            min_by("missing", incomplete_entry_no).alias("missing_fields"),
            F.min(when(col("active") & ~is_known_feed, col("entry_no"))).alias(
                "first_unknown"
            ),
        )
        .select(
            "config_name",
            "active_entries",
            validation_status.alias("verdict"),
            coalesce("first_incomplete", "first_unknown").alias("failing_entry"),
            "missing_fields",
        )
    )


def _resolve_file_format(entry: Row) -> FileFormat:
    if entry.file_format in ("csv", "txt"):
        return Delimited(entry.delimiter or ",", bool(entry.header))
    if entry.file_format == "json":
        return JSON_IN_ANY_FILE
    raise SourceListError(
        f"Entry {entry.entry_no} has the unknown format {entry.file_format!r}"
    )


def load_active_entries(metadata_dir: Location, config_name: str) -> list[SourceEntry]:
    """Load a source list's active entries. Raises if the list is missing or fails validation."""
    entries_df = read_source_lists(metadata_dir, config_name)
    validation = validate_source_lists(entries_df).first()
    if validation is None:
        raise SourceListError(
            f"There is no source list {config_name!r} in {metadata_dir.path}"
        )
    if validation.verdict != "ok":
        raise SourceListError(
            f"Source list {config_name!r} is not usable: {validation.asDict()}"
        )
    return [
        SourceEntry(
            entry.entry_no,
            LandingSource(
                get_feed(entry.source_name),
                entry.source_path,
                _resolve_file_format(entry),
            ),
            entry.target_table,
            entry.checkpoint_path,
            entry.bad_records_path,
        )
        for entry in entries_df.filter("active").collect()
    ]
