"""Exact de-duplication by content-defined chunk recipes, with built-in functions only.

Each text is cut into chunks at places that its content chooses, and becomes a recipe: the ordered
list of its chunks' identifiers. Chunks are de-duplicated once to verify that an identifier stands
for one sequence of characters. From there on only recipes move, and equal recipes mean equal
texts, whatever the hash function does.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    flatten,
    get,
    least,
    lit,
    map_from_entries,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    sha2,
    shiftrightunsigned,
    size,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from tillwatch.llm.common.columns import let, text_or_empty, row_struct
from tillwatch.llm.common.groups import deduplicate_by_key, with_group_aggregates
from tillwatch.storage.scratch import materialize

# Up to the end of a sentence or line, and at most 256 characters.
_SEGMENT_PATTERN = r"(?s).[^.!?\n。]{0,254}+[.!?\n。]?"
_MAX_SEGMENTS_PER_CHUNK = 256


@dataclass(frozen=True)
class Chunker:
    """Chunks of about ``mean_bytes``, named by ``digest_bits`` of their hash."""

    mean_bytes: int = 2048
    digest_bits: int = 64

    def chunks(self, text: Column) -> Column:
        """The text as a list of chunks; none if it is empty.

        A segment starts a chunk if its own hash says so, with a chance in proportion to its size.
        An edit therefore changes only the chunks around it.
        """

        def start_or_null(segment: Column, at: Column) -> Column:
            draw = pmod(xxhash64(segment), lit(self.mean_bytes))
            return when((at == 0) | (draw < octet_length(segment)), at)

        def cut(segments: Column, starts: Column) -> Column:
            def up_to_next_start(start: Column, at: Column) -> Column:
                end = coalesce(get(starts, at + 1), size(segments))
                most = lit(_MAX_SEGMENTS_PER_CHUNK)
                return transform(
                    sequence(start, end - 1, most),
                    lambda first: concat_ws(
                        "", F.slice(segments, first + 1, least(end - first, most))
                    ),
                )

            return flatten(transform(starts, up_to_next_start))

        return let(
            regexp_extract_all(text, lit(_SEGMENT_PATTERN), 0),
            lambda segments: let(
                array_compact(transform(segments, start_or_null)),
                lambda starts: cut(segments, starts),
            ),
        )

    def digest(self, chunk: Column) -> Column:
        return shiftrightunsigned(xxhash64(chunk), 64 - self.digest_bits)


def _row_key() -> Column:
    """Tells rows apart even where ids are null or repeated."""
    return struct("doc_id", sha2(text_or_empty(), 256).alias("text_sha256")).alias(
        "row_key"
    )


def _explode_chunks(docs: DataFrame, chunker: Chunker) -> DataFrame:
    chunks = posexplode(chunker.chunks(text_or_empty())).alias("position", "chunk")
    return docs.select(_row_key(), chunks).withColumn(
        "digest", chunker.digest(col("chunk"))
    )


def _assign_chunk_variants(occurrences: DataFrame) -> DataFrame:
    """The distinct chunks, numbered from 0 among those with the same digest."""
    variant = row_number().over(Window.partitionBy("digest").orderBy("chunk")) - 1
    return (
        occurrences.select("digest", "chunk").distinct().withColumn("variant", variant)
    )


def build_chunk_store(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Each distinct ``chunk`` once, under the ``chunk_id`` by which the recipes name it."""
    distinct = _assign_chunk_variants(_explode_chunks(docs, chunker))
    return distinct.select(struct("digest", "variant").alias("chunk_id"), "chunk")


def build_chunk_recipes(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """For every row: ``doc_id``, ``text_sha256`` and its ``recipe`` of verified chunk ids.

    An id is a digest and a variant. The variant is 0, except where comparing the chunks themselves
    showed that several share a digest. Only those few are looked up again.
    """
    occurrences = _explode_chunks(docs, chunker)
    distinct = occurrences.select("digest", "chunk").distinct()
    ambiguous = materialize(
        distinct.groupBy("digest").count().filter("count > 1").select("digest")
    )

    digests = transform(
        chunker.chunks(text_or_empty()), lambda chunk: chunker.digest(chunk)
    )
    rows = docs.select(_row_key(), digests.alias("digests"))
    if ambiguous.isEmpty():
        rows = rows.withColumn("variants", lit(None).cast("map<int, int>"))
    else:
        affected = materialize(occurrences.join(ambiguous, "digest", "semi").distinct())
        by_position = map_from_entries(collect_list(struct("position", "variant")))
        variants = (
            affected.join(_assign_chunk_variants(affected), ["digest", "chunk"])
            .groupBy("row_key")
            .agg(by_position.alias("variants"))
        )
        rows = rows.join(variants, "row_key", "left")

    def chunk_id(digest: Column, position: Column) -> Column:
        variant = coalesce(try_element_at("variants", position), lit(0))
        return struct(digest.alias("digest"), variant.alias("variant"))

    return rows.select("row_key.*", transform("digests", chunk_id).alias("recipe"))


def find_exact_duplicates(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """For every row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are compared whole and unchanged, and null equals the empty text. Of equal texts the
    largest id stays; a null id is smaller than any other. Repeated rows each count towards
    ``group_size`` and share their verdict.
    """
    groups = with_group_aggregates(
        materialize(build_chunk_recipes(docs, chunker)),
        "recipe",
        [F.max("doc_id").alias("largest_id"), count("*").alias("copies")],
        spread_by="doc_id",
        having="copies > 1",
        how="left",
    )
    keep_id = coalesce("largest_id", "doc_id")
    return groups.select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("copies", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Exactly one row of each text: the one that :func:`find_exact_copies` keeps.

    Of rows that tie in id and text, the one whose other columns sort first, as text, stays.
    """
    kept = find_exact_duplicates(docs, chunker).filter("kept")
    keys = kept.select(struct("doc_id", "text_sha256").alias("row_key"))
    rows = deduplicate_by_key(docs.select(row_struct(), _row_key()))
    return rows.join(keys, "row_key", "semi").select("row.*")
