"""Source file formats and the parsers that convert their text into records.

Each format parses the ``text`` column, which holds either one line or a whole JSON document.
Reading raw text and parsing it with the feed's declared schema, rather than using the CSV and
JSON file readers, preserves the line number and original text of malformed records.
``origin_columns`` holds the expressions for each row's source file and landing time.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    arrays_overlap,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    forall,
    from_json,
    get,
    get_json_object,
    isnotnull,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from tillwatch.feeds import Feed
from tillwatch.functions.json_text import (
    STRICT_JSON_OPTIONS,
    quote_numbers,
    restore_numbers,
)
from tillwatch.operators.file_order import add_file_row_numbers

OriginColumns = Mapping[str, Column]


def _escape_regex_char(character: str) -> str:
    return rf"\x{{{ord(character):x}}}"


def _unquote_sql(field: str) -> str:
    """Return a SQL expression that unquotes a field and converts an empty value to null."""
    is_quoted = rf"""startswith({field}, '"') AND {field} RLIKE r'\A(?:"[^"]*+")++\z'"""
    unquoted = f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    return f"nullif(if({is_quoted}, {unquoted}, {field}), '')"


@dataclass(frozen=True)
class FileSelection:
    """A file name regex and whether to read the matching files whole or line by line."""

    name_pattern: str = ""
    whole_files: bool = False


@dataclass(frozen=True)
class Delimited:
    """Delimited text format whose fields map to columns by position.

    Enclosing double quotes escape a field's delimiters and are stripped, and a doubled quote inside
    them is an escaped quote. Any other quote, such as an unclosed one, is treated as a literal.
    """

    delimiter: str = ","
    header: bool = True
    selections: tuple[FileSelection, ...] = (FileSelection(),)

    def _delimiter_pattern(self) -> str:
        return "".join(map(_escape_regex_char, self.delimiter))

    def _fields(self) -> Column:
        """Split a line of any length into raw fields, used for both values and field counts."""
        delimiter = self._delimiter_pattern()
        first_char = _escape_regex_char(self.delimiter[0])
        field_pattern = (
            rf'(?:"[^"]*+")*+(?:[^{first_char}]++|(?!{delimiter}){first_char})*+'
        )
        prefixed_line = concat(lit(self.delimiter), "text")
        return regexp_extract_all(prefixed_line, lit(f"{delimiter}({field_pattern})"))

    def records(
        self, lines_df: DataFrame, feed: Feed, origin_columns: OriginColumns
    ) -> DataFrame:
        """Parse one record per line, skipping blank lines and the header.

        Empty and missing fields become null, and extra fields are dropped.
        """
        value_exprs = [
            f"{_unquote_sql(f'get(fields, {position})')} AS {column}"
            for position, column in enumerate(feed.columns)
        ]
        return (
            add_file_row_numbers(lines_df.filter(trim("text") != ""), origin_columns)
            .withColumn("record_no", col("row_no") - int(self.header))
            .filter("record_no > 0")
            .withColumn("fields", self._fields())
            .selectExpr(*value_exprs, "source_file", "record_no", "landed_at")
        )

    def faults(
        self, lines_df: DataFrame, feed: Feed, origin_columns: OriginColumns
    ) -> DataFrame:
        """Return the lines whose field count does not match the feed's schema."""
        expected_count = len(feed.fields)
        has_content = trim("text") != ""
        actual_count = col("field_count")
        return (
            add_file_row_numbers(lines_df, origin_columns, marked=has_content)
            .filter(
                has_content
                & (col("row_no") >= col("first_marked_no") + int(self.header))
            )
            .withColumn("field_count", size(self._fields()))
            .filter(actual_count != expected_count)
            .withColumn(
                "problem",
                when(actual_count < expected_count, "too_few_fields").otherwise(
                    "too_many_fields"
                ),
            )
        )

    def header_faults(
        self, lines_df: DataFrame, feed: Feed, origin_columns: OriginColumns
    ) -> DataFrame:
        """Return the files whose header does not begin with the feed's columns, in order.

        Case and surrounding spaces or quotes are ignored. The header itself is not returned,
        because the first line of a headerless file is a record that may contain PII.
        """
        expected_names = lit(feed.columns)
        actual_names = col("names")
        header = split(lower(min_by("text", "position")), self._delimiter_pattern())
        normalized_names = transform(header, lambda name: btrim(name, lit(' "')))
        mismatched_columns = [
            when(~get(actual_names, position).eqNullSafe(column), column)
            for position, column in enumerate(feed.columns)
        ]
        error_type = (
            when(
                size(array_except(expected_names, actual_names)) == 0,
                "reordered_columns",
            )
            .when(arrays_overlap(expected_names, actual_names), "missing_columns")
            .otherwise("no_header")
        )
        return (
            lines_df.filter(trim("text") != "")
            .withColumn(
                "position", struct("split_start", monotonically_increasing_id())
            )
            .groupBy("source_file")
            .agg(normalized_names.alias("names"))
            .withColumns(
                {
                    "problem": error_type,
                    "misplaced_fields": concat_ws(",", *mismatched_columns),
                }
            )
            .filter("misplaced_fields <> ''")
            .select(
                origin_columns["source_file"].alias("source_file"),
                "problem",
                "misplaced_fields",
            )
        )


@dataclass(frozen=True)
class Json:
    """JSON format in which each line or document begins with an object or an array of objects."""

    selections: tuple[FileSelection, ...]

    @staticmethod
    def _with_objects(text_df: DataFrame, feed: Feed) -> DataFrame:
        """Drop blank rows and parse the rest into an ``objects`` array (null if malformed)."""
        text = regexp_replace("text", r"\A\x{FEFF}", "")
        parsed = from_json(
            "quoted", f"array<struct<{feed.text_schema}>>", STRICT_JSON_OPTIONS
        )
        # from_json returns partial results on some syntax errors and accepts null as an object.
        is_valid = get_json_object("quoted", "$").isNotNull() & forall(
            "objects", isnotnull
        )
        return (
            text_df.filter(text.rlike(r"[^ \t\r\n]"))
            .withColumn("quoted", quote_numbers(text))
            .withColumn("objects", parsed)
            .withColumn("objects", when(is_valid, col("objects")))
        )

    def records(
        self, text_df: DataFrame, feed: Feed, origin_columns: OriginColumns
    ) -> DataFrame:
        """Return one record per object, and one all-null record per malformed line or document.

        Non-string values are returned as JSON text, with numbers preserved exactly as written.
        """
        objects = coalesce("objects", array(lit(None)))
        records_df = self._with_objects(text_df, feed).select(
            explode(objects).alias("record"), "source_file", "split_start", "landed_at"
        )
        value_columns = [
            restore_numbers(f"record.{name}").alias(name) for name in feed.columns
        ]
        return add_file_row_numbers(records_df, origin_columns).select(
            *value_columns, "source_file", col("row_no").alias("record_no"), "landed_at"
        )

    def faults(
        self, text_df: DataFrame, feed: Feed, origin_columns: OriginColumns
    ) -> DataFrame:
        """Return the malformed lines and documents."""
        return (
            self._with_objects(add_file_row_numbers(text_df, origin_columns), feed)
            .filter("objects IS NULL")
            .withColumns(
                {"problem": lit("malformed_json"), "field_count": expr("int(NULL)")}
            )
        )


FileFormat = Delimited | Json

_JSONL_FILES = FileSelection(r"\.jsonl\z")
JSON_LINES = Json((_JSONL_FILES,))
JSON_DOCUMENTS = Json((FileSelection(r"\.json\z", whole_files=True),))
JSON_BY_EXTENSION = Json(JSON_LINES.selections + JSON_DOCUMENTS.selections)
JSON_IN_ANY_FILE = Json(
    (_JSONL_FILES, FileSelection(r"(?<!\.jsonl)\z", whole_files=True))
)
