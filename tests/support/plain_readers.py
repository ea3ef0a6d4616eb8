"""Pure-Python reference parsers that read the landing formats one file at a time."""

from __future__ import annotations

import csv
import hashlib
import json
import re
from collections.abc import Iterable, Iterator

from tillwatch.feeds import MERCHANTS, TRANSACTIONS, USERS, Feed

_DELIMITED_FEEDS = {"transactions": (TRANSACTIONS, ","), "users": (USERS, "|")}


class _RawJsonNumber(str):
    """A JSON number preserved as its source text."""


def _non_blank_lines(text: str) -> list[tuple[int, str]]:
    """Return the non-blank lines with their 1-based line numbers."""
    lines = re.split(r"\r\n|\r|\n", text.removeprefix("﻿"))
    return [
        (line_no, line)
        for line_no, line in enumerate(lines, start=1)
        if line.strip(" ")
    ]


def _fields(line: str, delimiter: str) -> list[str]:
    return next(csv.reader([line], delimiter=delimiter))


def _split_json_documents(file: dict) -> list[tuple[int, str]]:
    text = file["file_text"]
    documents = (
        _non_blank_lines(text)
        if file["source_file"].endswith(".jsonl")
        else [(1, text)]
    )
    return [(line_no, document) for line_no, document in documents if document.strip()]


def _parse_json_objects(document: str) -> list[dict] | None:
    try:
        decoder = json.JSONDecoder(parse_float=_RawJsonNumber, parse_int=_RawJsonNumber)
        value, _ = decoder.raw_decode(document.lstrip())
    except ValueError:
        return None
    objects = value if isinstance(value, list) else [value]
    return objects if all(isinstance(obj, dict) for obj in objects) else None


def _as_json(value: object) -> str:
    if isinstance(value, list):
        return f"[{','.join(map(_as_json, value))}]"
    if isinstance(value, dict):
        return f"{{{','.join(f'{_as_json(key)}:{_as_json(item)}' for key, item in value.items())}}}"
    return (
        value
        if isinstance(value, _RawJsonNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def _as_text(value: object) -> str | None:
    return value if value is None or isinstance(value, str) else _as_json(value)


def _parse_records(
    file: dict, feed: Feed, delimiter: str | None, header: bool
) -> Iterator[dict]:
    if delimiter is None:
        for _, document in _split_json_documents(file):
            objects = _parse_json_objects(document)
            for obj in [{}] if objects is None else objects:
                yield {column: _as_text(obj.get(column)) for column in feed.columns}
    else:
        for _, line in _non_blank_lines(file["file_text"])[int(header) :]:
            record = dict(zip(feed.columns, _fields(line, delimiter)))
            yield {column: record.get(column) or None for column in feed.columns}


def parse_raw_rows(
    files: Iterable[dict],
    feed: Feed,
    source_dir: str,
    delimiter: str | None,
    header: bool = True,
) -> list[dict]:
    """Parse the files under ``source_dir`` into raw rows, as JSON if ``delimiter`` is None."""
    return [
        dict(
            record,
            source_file=file["source_file"],
            record_no=record_no,
            landed_at=file["landed_at"],
        )
        for file in files
        if file["source_file"].startswith(f"{source_dir}/")
        for record_no, record in enumerate(
            _parse_records(file, feed, delimiter, header), start=1
        )
    ]


def parse_raw_tables(files: list[dict]) -> dict[str, list[dict]]:
    """Parse the files of a standard landing directory into the three raw tables."""
    tables = {"raw_merchants": parse_raw_rows(files, MERCHANTS, "merchants", None)}
    for source_dir, (feed, delimiter) in _DELIMITED_FEEDS.items():
        tables[f"raw_{source_dir}"] = parse_raw_rows(files, feed, source_dir, delimiter)
    return tables


def to_bronze_row(raw_row: dict, feed: Feed) -> dict:
    fields = {column: raw_row[column] for column in feed.columns}
    hash_input = "||".join(text for text in fields.values() if text is not None)
    return fields | {
        "_source_name": feed.name,
        "_source_file": raw_row["source_file"],
        "_record_hash": hashlib.sha256(hash_input.encode()).hexdigest(),
    }


def bad_records(files: Iterable[dict]) -> list[dict]:
    malformed_rows = []
    for file in files:
        source_file = file["source_file"]
        source_dir = source_file.split("/")[0]
        if source_dir == "merchants":
            for line_no, document in _split_json_documents(file):
                if _parse_json_objects(document) is None:
                    malformed_rows.append(
                        (source_file, line_no, "malformed_json", None, document)
                    )
        elif source_dir in _DELIMITED_FEEDS:
            feed, delimiter = _DELIMITED_FEEDS[source_dir]
            for line_no, line in _non_blank_lines(file["file_text"])[1:]:
                field_count = len(_fields(line, delimiter))
                if field_count != len(feed.fields):
                    problem = (
                        "too_few_fields"
                        if field_count < len(feed.fields)
                        else "too_many_fields"
                    )
                    malformed_rows.append(
                        (source_file, line_no, problem, field_count, line)
                    )
    columns = ("source_file", "line_no", "problem", "field_count", "raw_text")
    return [dict(zip(columns, values)) for values in malformed_rows]
