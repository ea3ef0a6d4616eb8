"""Best-fit packing of documents into training sequences of several allowed lengths.

Chunks are placed longest first, each into the open sequence, of any length, where it leaves the
least free space. If none has room, a sequence with the lowest cost per token is opened. Finally,
every sequence shrinks to the cheapest length that fits its contents (after Crainic et al., 2011).
Chunks are hash-partitioned into pools of a fixed target size, which are packed independently.

Packing shuffles only lengths. :func:`fill_sequences` then populates the sequences with token ids.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_repeat,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    expr,
    flatten,
    floor,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tillwatch.llm.common.columns import doc_id, text_or_empty
from tillwatch.llm.common.workers import ship_package
from tillwatch.llm.tokens import TextEncoder, token_count, token_ids
from tillwatch.storage.scratch import materialize

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)
_CHUNK_COLUMNS = ("doc_id", "version", "copy", "doc_offset", "n_tokens")
_PLACEMENT_COLUMNS = (
    "sequence_id",
    "sequence_offset",
    "sequence_tokens",
    "sequence_length",
)
_PLACEMENT_SCHEMA = ", ".join(
    f"{name} long" for name in (*_CHUNK_COLUMNS, *_PLACEMENT_COLUMNS)
)
_COPIES_PER_ARRAY = 2**12


def estimate_training_costs(
    lengths: Iterable[int] = SEQUENCE_LENGTHS,
    overhead: float = 256,
    attention_scale: float = 16_384,
) -> dict[int, float]:
    """Estimate the training cost of one sequence of each length, in token equivalents.

    A sequence has a fixed ``overhead``, and attention doubles the per-token cost at length
    ``attention_scale``.
    """
    return {
        length: overhead + length * (1 + length / attention_scale) for length in lengths
    }


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack items in the given order. Return each item's bin and offset, and each bin's length."""
    # (free space, bin id) for every bin that is not full, in ascending order.
    open_bins: list[tuple[int, int]] = []
    loads: list[int] = []
    bins, offsets = [], []
    remaining_size = sum(sizes)
    for size in sizes:
        best_fit_idx = bisect_left(open_bins, (size, 0))
        if best_fit_idx < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_idx)
        else:
            # Exclude capacity that the remaining items cannot fill from the cost per token.
            _, free_space = min(
                (cost / min(length, remaining_size), length)
                for length, cost in costs.items()
                if length >= size
            )
            bin_id = len(loads)
            loads.append(0)
        bins.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += size
        remaining_size -= size
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    lengths_by_cost = sorted(costs, key=lambda length: (costs[length], length))
    bin_lengths = [
        next(length for length in lengths_by_cost if length >= load) for load in loads
    ]
    return bins, offsets, bin_lengths


def _split_into_chunks(doc_counts: DataFrame, max_length: int) -> DataFrame:
    """Return one row per chunk of each copy of a document."""
    last_copy = least(col("first_copy") + _COPIES_PER_ARRAY, "count") - 1
    return (
        doc_counts.selectExpr(
            "*", f"explode(sequence(0, count - 1, {_COPIES_PER_ARRAY})) first_copy"
        )
        .withColumn("copy", explode(sequence("first_copy", last_copy)))
        .selectExpr(
            "*", f"explode(sequence(0, n_tokens - 1, {max_length})) AS doc_offset"
        )
        .withColumn("draw", xxhash64(*_CHUNK_COLUMNS))
        .withColumn("n_tokens", expr(f"least(n_tokens - doc_offset, {max_length})"))
        .drop("count", "first_copy")
    )


def pack_lengths(
    lengths: DataFrame,
    costs: Mapping[int, float] | None = None,
    pieces_per_pool: int = 8192,
    version: str = "n_tokens",
) -> DataFrame:
    """Pack rows of ``doc_id`` and ``n_tokens``. ``costs`` maps each allowed length to its cost.

    Returns one row per chunk: ``n_tokens`` tokens of ``doc_id``, starting at ``doc_offset``, are
    placed at ``sequence_offset`` in ``sequence_id``. That sequence holds ``sequence_tokens`` tokens
    and has capacity ``sequence_length``.

    One id can have several texts, e.g. when a data mix includes both a full and a partial copy.
    ``version`` names the integer column that distinguishes them, and a chunk is keyed by ``doc_id``,
    ``version``, ``copy`` and ``doc_offset``.

    Only documents that exceed the maximum length are split, and no tokens are dropped. Duplicate
    rows are all packed, with ``copy`` numbered from 0, and so are null ids. Rows without a positive
    length are skipped. Ties are broken by hash, so the result does not depend on partitioning.
    """
    costs = dict(estimate_training_costs() if costs is None else costs)
    if not costs or min(costs) < 1:
        raise ValueError("Give at least one sequence length, and only positive ones")
    max_length = max(costs)

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("n_tokens", "descending"), ("draw", "ascending")])
        sizes = pool["n_tokens"].to_numpy()
        bins, offsets, bin_lengths = map(np.array, pack_best_fit(sizes.tolist(), costs))
        return pa.table(
            {
                **{name: pool[name] for name in _CHUNK_COLUMNS},
                "sequence_id": (pool["pool"].to_numpy() << 32) + bins,
                "sequence_offset": offsets,
                "sequence_tokens": np.bincount(bins, sizes).astype(np.int64)[bins],
                "sequence_length": bin_lengths[bins],
            }
        )

    ship_package(lengths.sparkSession)
    numeric_columns = col(version).cast("long").alias("version"), col("n_tokens").cast(
        "long"
    )
    valid_lengths = materialize(lengths.select(doc_id(), *numeric_columns)).filter(
        "n_tokens > 0"
    )
    n_chunks = (
        valid_lengths.agg(F.sum(ceil(col("n_tokens") / max_length))).first()[0] or 1
    )
    return (
        _split_into_chunks(
            valid_lengths.groupBy("doc_id", "version", "n_tokens").count(), max_length
        )
        .withColumn("pool", pmod("draw", lit(math.ceil(n_chunks / pieces_per_pool))))
        .groupBy("pool")
        .applyInArrow(pack_pool, _PLACEMENT_SCHEMA)
    )


def _text_version() -> Column:
    return xxhash64(text_or_empty()).alias("version")


def pack_documents(
    docs: DataFrame, encoder: TextEncoder, costs: Mapping[int, float] | None = None
) -> DataFrame:
    """Pack whole documents with :func:`pack_lengths`, reserving one end token for each.

    A null or empty text is therefore one token long. The ``version`` is a hash of the text.
    """
    n_tokens = (token_count(docs.sparkSession, encoder) + 1).alias("n_tokens")
    return pack_lengths(
        docs.select("doc_id", _text_version(), n_tokens), costs, version="version"
    )


def _join_texts_to_placements(docs: DataFrame, placements: DataFrame) -> DataFrame:
    """Join each distinct ``text`` to its chunk placements (``places``), one row per batch of copies.

    Only heavily duplicated texts have extra batches, which are repartitioned to avoid skew.
    """

    def build_join_key(version: Column) -> Column:
        return (
            struct(doc_id(), version)
            .cast("struct<doc_id long, version long>")
            .alias("key")
        )

    batch = floor(col("copy") / _COPIES_PER_ARRAY).alias("batch")
    placement_list = collect_list(
        struct("doc_id", "doc_offset", "n_tokens", *_PLACEMENT_COLUMNS)
    ).alias("places")
    texts = docs.select(build_join_key(_text_version()), "text").dropDuplicates(["key"])
    joined = texts.join(
        placements.groupBy(build_join_key(col("version")), batch).agg(placement_list),
        "key",
    )
    return joined.filter("batch = 0").union(
        joined.filter("batch > 0").repartition("key", "batch")
    )


def fill_sequences(
    docs: DataFrame,
    placements: DataFrame,
    encoder: TextEncoder,
    end_id: int,
    pad_id: int = 0,
) -> DataFrame:
    """Build training sequences from :func:`pack_documents` output for the same docs and encoder.

    Returns ``sequence_id``, the ``input_ids`` padded to the sequence's length, and the ``doc_ids``
    and ``segment_lengths`` of its chunks in order, so a trainer can mask attention across chunks.
    Every text ends with ``end_id``, so a null or empty text yields only that id. Duplicate rows and
    null ids appear once per placement.
    """
    terminated_ids = array_append(token_ids(docs.sparkSession, encoder), end_id)
    chunk_expr = "struct(sequence_offset, doc_id, slice(ids, int(doc_offset) + 1, int(n_tokens)) AS ids)"
    padding = array_repeat(lit(pad_id), expr("int(sequence_length - sequence_tokens)"))
    return (
        _join_texts_to_placements(docs, materialize(placements))
        .select(terminated_ids.alias("ids"), "places")
        .select("ids", inline("places"))
        .withColumn("piece", expr(chunk_expr))
        .groupBy("sequence_id", "sequence_tokens", "sequence_length")
        .agg(sort_array(collect_list("piece")).alias("pieces"))
        .select(
            "sequence_id",
            concat(flatten("pieces.ids"), padding).alias("input_ids"),
            col("pieces.doc_id").alias("doc_ids"),
            transform("pieces.ids", lambda ids: F.size(ids)).alias("segment_lengths"),
        )
    )
