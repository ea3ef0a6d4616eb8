"""Join optimizations for large inputs and skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

SALT_BUCKETS = 1024
BROADCAST_BUDGET_BYTES = 160 * 2**20

# Keys with more than this share of the rows are salted. Milder skew is left to adaptive execution.
_HOT_KEY_SHARE = 0.05
# An 8-byte slot in the row, plus up to 16 bytes of text.
_NARROW_VALUE_BYTES = 24
# Bloom filter size in 64-bit words. The false positive rate is about 4% at 16 million keys.
_BLOOM_FILTER_WORDS = 2**21


def salt(spread_by: str, num_buckets: int = SALT_BUCKETS) -> Column:
    """Return a salt below ``num_buckets`` to split a hot key. Deterministic across task retries."""
    return pmod(xxhash64(spread_by), lit(num_buckets)).cast("int")


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: Literal["inner", "left"],
    *,
    spread_by: str,
    hot_in: DataFrame | None = None,
) -> DataFrame:
    """Join a lookup that has one row per key, salting hot keys to spread them over many tasks.

    One scan of the keys finds at most 20 hot key candidates, with no false negatives. Pass
    ``hot_in`` to scan it instead if ``rows`` is expensive to compute. The candidates' rows are
    salted and their lookup rows are replicated for every salt. The key columns must have the same
    types on both sides.
    """
    key_hash = xxhash64(*key)
    hashes_df = (rows if hot_in is None else hot_in).select(key_hash.alias("hash"))
    is_hot = key_hash.isin(hashes_df.freqItems(["hash"], _HOT_KEY_SHARE).first()[0])
    salted_df = rows.withColumn("_salt", when(is_hot, salt(spread_by)).otherwise(0))
    all_salts = explode(sequence(lit(0), when(is_hot, SALT_BUCKETS - 1).otherwise(0)))
    return salted_df.join(
        lookup.withColumn("_salt", all_salts), [*key, "_salt"], how
    ).drop("_salt")


def fits_broadcast(rows: DataFrame, max_rows: int | None) -> bool:
    """Return whether the DataFrame's worst-case size fits the broadcast budget.

    ``max_rows`` must be a guaranteed upper bound, or None if unknown. No value may exceed 16 bytes.
    """
    row_bytes = 8 + _NARROW_VALUE_BYTES * len(rows.columns)
    return max_rows is not None and max_rows * row_bytes <= BROADCAST_BUDGET_BYTES


def broadcast_if_fits(rows: DataFrame, max_rows: int | None) -> DataFrame:
    """Add a broadcast hint if the rows are guaranteed to fit; otherwise let the planner decide."""
    return broadcast(rows) if fits_broadcast(rows, max_rows) else rows


def split_by_keys(
    history: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    num_words: int = _BLOOM_FILTER_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Split the history into rows whose key may be in the batch and rows whose key is not.

    Use before an exact join so that the history is scanned but little of it is shuffled. The
    batch's keys populate a fixed-size Bloom filter: a larger batch causes more false positives,
    but the broadcast stays bounded and there are no false negatives. The key columns must have the
    same types on both sides.
    """
    key_hash = f"xxhash64({', '.join(key)})"
    word_index = f"pmod({key_hash}, {num_words})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (40, 46, 52)
    )
    bitset_df = batch.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or({mask}) AS _bits")
    )
    bloom_filter = broadcast_if_fits(bitset_df, num_words)
    may_match = expr(f"{word_index} = _word AND (({mask}) & ~_bits) = 0")
    return history.join(bloom_filter, may_match, "semi"), history.join(
        bloom_filter, may_match, "anti"
    )


def prefilter_by_keys(
    history: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the history rows whose key is in the batch, plus Bloom filter false positives."""
    return split_by_keys(history, batch, key)[0]
