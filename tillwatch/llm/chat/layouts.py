"""Detect the layout of a JSON record from its schema and normalize it to canonical turns.

A record's fingerprint is a hash of its nested field paths. A layout declares its paths and the
location of its turns, so it matches a known set of fingerprints. To support another dataset,
declare a new layout; :func:`layout_report` shows which schemas are unmatched.
"""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import accumulate, chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    ifnull,
    lit,
    map_entries,
    nullif,
    rtrim,
    sequence,
    sha2,
    sort_array,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

TURNS_SCHEMA = "array<struct<role: string, text: string>>"
# Top-level metadata fields, ignored during layout detection.
METADATA_FIELDS = ("id", "source", "lang", "category", "metadata")
_MAX_PATH_DEPTH = 6


def _extract_string(value: Column, path: str) -> Column:
    return try_variant_get(value, f"$.{path}", "string")


def _extract_array(value: Column, path: str) -> Column:
    return try_variant_get(value, f"$.{path}", "array<variant>")


def _make_turn(role: Column, text: Column) -> Column:
    return struct(
        ifnull(role, lit("")).alias("role"), ifnull(text, lit("")).alias("text")
    )


def _path_prefixes(path: str) -> set[str]:
    return set(accumulate(path.split("."), "{}.{}".format))


@dataclass(frozen=True)
class Field:
    """One turn with a fixed role. A non-empty ``extra`` field is appended after a blank line."""

    role: str
    path: str
    extra: str | None = None
    is_optional: bool = False

    def paths(self) -> tuple[set[str], set[str]]:
        """Return the required and optional field paths."""
        text_paths = _path_prefixes(self.path)
        extra_paths = _path_prefixes(self.extra) if self.extra else set()
        return (
            (set(), text_paths | extra_paths)
            if self.is_optional
            else (text_paths, extra_paths)
        )

    def turns(self, record: Column) -> Column:
        text = _extract_string(record, self.path)
        if self.extra:
            text = concat_ws(
                "\n\n", text, nullif(_extract_string(record, self.extra), lit(""))
            )
        include_turn = text != "" if self.is_optional else lit(True)
        return when(include_turn, array(_make_turn(lit(self.role), text)))


@dataclass(frozen=True)
class Messages:
    """A list of messages. Content is a string or a list of typed parts to concatenate."""

    path: str
    role_key: str
    text_key: str
    roles: Mapping[str, str] = field(default_factory=dict)

    def paths(self) -> tuple[set[str], set[str]]:
        parts_key = f"{self.text_key}[]"
        keys = (
            self.role_key,
            self.text_key,
            parts_key,
            f"{parts_key}.type",
            f"{parts_key}.text",
        )
        return _path_prefixes(f"{self.path}[]"), {
            f"{self.path}[].{key}" for key in keys
        }

    def turns(self, record: Column) -> Column:
        def parse_message(message: Column) -> Column:
            role = raw_role = _extract_string(message, self.role_key)
            for alias, canonical in self.roles.items():
                role = when(raw_role == alias, canonical).otherwise(role)
            parts = transform(
                _extract_array(message, self.text_key),
                lambda part: _extract_string(part, "text"),
            )
            return _make_turn(
                role,
                coalesce(
                    array_join(parts, ""), _extract_string(message, self.text_key)
                ),
            )

        return transform(_extract_array(record, self.path), parse_message)


@dataclass(frozen=True)
class Layout:
    name: str
    sources: Sequence[Field | Messages]

    def fingerprints(self) -> list[str]:
        required, optional = (
            set().union(*paths) for paths in zip(*(s.paths() for s in self.sources))
        )
        subsets = chain.from_iterable(
            combinations(optional, n) for n in range(len(optional) + 1)
        )
        schemas = {"\n".join(sorted(required.union(subset))) for subset in subsets}
        return sorted(hashlib.sha256(schema.encode()).hexdigest() for schema in schemas)

    def turns(self, record: Column) -> Column:
        return flatten(array_compact(array(*(s.turns(record) for s in self.sources))))


_SYSTEM_FIELD = Field("system", "system", is_optional=True)
_ROLE_ALIASES = {"human": "user", "gpt": "assistant", "bot": "assistant"}

LAYOUTS = (
    Layout("messages", [_SYSTEM_FIELD, Messages("messages", "role", "content")]),
    Layout(
        "conversations",
        [_SYSTEM_FIELD, Messages("conversations", "from", "value", _ROLE_ALIASES)],
    ),
    Layout("dialog", [Messages("dialog.turns", "speaker", "text", _ROLE_ALIASES)]),
    Layout(
        "completion",
        [_SYSTEM_FIELD, Field("user", "prompt"), Field("assistant", "completion")],
    ),
    Layout(
        "response",
        [_SYSTEM_FIELD, Field("user", "prompt"), Field("assistant", "response")],
    ),
    Layout(
        "instruction",
        [
            _SYSTEM_FIELD,
            Field("user", "instruction", "input"),
            Field("assistant", "output"),
        ],
    ),
    Layout(
        "question",
        [
            _SYSTEM_FIELD,
            Field("user", "question", "context"),
            Field("assistant", "answer"),
        ],
    ),
)


def field_paths(record: Column, metadata: Collection[str] = METADATA_FIELDS) -> Column:
    """The sorted, distinct paths in a variant, such as ``messages[]`` and ``messages[].role``."""

    def make_node(path: Column, values: Column) -> Column:
        return struct(path.alias("path"), values.alias("values"))

    def get_children(parent: Column) -> Column:
        def make_child(entry: Column) -> Column:
            items = entry["value"].try_cast("array<variant>")
            path = concat_ws(".", parent["path"], entry["key"])
            return when(
                items.isNull(), make_node(path, array(entry["value"]))
            ).otherwise(make_node(concat(path, lit("[]")), items))

        objects = transform(
            parent["values"], lambda v: map_entries(v.try_cast("map<string, variant>"))
        )
        children = transform(flatten(array_compact(objects)), make_child)
        return F.filter(
            children,
            lambda child: ~rtrim(child["path"], lit("[]")).isin(list(metadata)),
        )

    def visit_level(acc: Column, _: Column) -> Column:
        next_level = flatten(transform(acc["level"], get_children))
        return struct(
            next_level.alias("level"),
            concat(acc["paths"], acc["level"]["path"]).alias("paths"),
        )

    initial_state = struct(array(make_node(lit(None), array(record))), array()).cast(
        "struct<level: array<struct<path: string, values: array<variant>>>, paths: array<string>>"
    )
    final_state = aggregate(
        sequence(lit(0), lit(_MAX_PATH_DEPTH)), initial_state, visit_level
    )
    return sort_array(array_distinct(array_compact(final_state["paths"])))


def normalize_turns(
    records: DataFrame,
    layouts: Sequence[Layout] = LAYOUTS,
    metadata: Collection[str] = METADATA_FIELDS,
) -> DataFrame:
    """Parse each JSON ``record`` into canonical turns, without a shuffle.

    Returns ``conv_id``, ``position``, ``paths``, ``fingerprint``, ``layout`` and ``turns``. The
    first matching layout is used. Null, malformed and unmatched records are kept with a null
    layout and null turns. A missing or null role or text becomes an empty string.
    """
    layout_name = lit(None).cast("string")
    turns = lit(None).cast(TURNS_SCHEMA)
    for layout in reversed(layouts):
        is_match = col("fingerprint").isin(layout.fingerprints())
        layout_name = when(is_match, layout.name).otherwise(layout_name)
        turns = when(
            col("layout") == layout.name, layout.turns(col("parsed"))
        ).otherwise(turns)
    return (
        records.select("conv_id", "position", try_parse_json("record").alias("parsed"))
        .withColumn("paths", field_paths(col("parsed"), metadata))
        .withColumn("fingerprint", sha2(array_join("paths", "\n"), 256))
        .withColumn("layout", layout_name)
        .withColumn("turns", turns)
        .drop("parsed")
    )


def layout_report(records: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Count the records for each schema and report its matching layout, if any."""
    return (
        normalize_turns(records, layouts)
        .groupBy("fingerprint", "paths", "layout")
        .count()
    )
