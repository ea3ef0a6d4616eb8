"""Setup job that initializes the landing zone for its sources."""

from __future__ import annotations

import json

from tillwatch.sources.formats import Delimited
from tillwatch.sources.landing import STANDARD_SOURCES, LandingSource, LandingZone
from tillwatch.storage.location import Location

STANDARD_SOURCE_LIST = "standard"


def _get_source_paths(
    landing: LandingZone, source: LandingSource
) -> dict[str, Location]:
    name = source.feed.name
    return {
        "source_path": landing.root / source.folder,
        "schema_location": landing.root / "schemas" / name,
        "checkpoint_path": landing.root / "checkpoints" / name,
        "bad_records_path": landing.root / "bad_records" / name,
    }


def _build_source_entry(
    landing: LandingZone, source: LandingSource
) -> dict[str, object]:
    name = source.feed.name
    file_format = source.file_format
    if isinstance(file_format, Delimited):
        options = {"file_format": "csv" if file_format.delimiter == "," else "txt"}
        options |= {"delimiter": file_format.delimiter, "header": file_format.header}
    else:
        options = {"file_format": "json"}
    paths = {
        field: folder.address
        for field, folder in _get_source_paths(landing, source).items()
    }
    return {
        "source_name": name,
        **options,
        "target_table": f"{name}_raw",
        **paths,
        "active": True,
    }


def set_up_landing(landing: LandingZone) -> None:
    """Create each source's folders and a template source list with their absolute paths.

    Existing files and folders are left unchanged.
    """
    for source in STANDARD_SOURCES:
        for folder in _get_source_paths(landing, source).values():
            folder.make_folder()
    source_list = landing.metadata / f"sources_{STANDARD_SOURCE_LIST}.json"
    if not source_list.exists():
        entries = [_build_source_entry(landing, source) for source in STANDARD_SOURCES]
        source_list.write_text(json.dumps(entries, indent=2))
