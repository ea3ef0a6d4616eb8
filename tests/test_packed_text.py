"""Test that records are packed losslessly for the shuffle. The malformed text is synthetic."""

from __future__ import annotations

from itertools import product

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support.compare import assert_rows_equal
from tests.support.records import create_bronze_df, make_raw_rows, transaction
from tillwatch.feeds import TRANSACTIONS
from tillwatch.operators.packed_text import pack_text_columns, unpacked
from tillwatch.plans.silver import DEDUP_KEY, deduplicate_arrivals
from tillwatch.queries.inputs import load_layers


def test_packing_round_trips_arbitrary_bytes(spark):
    values = [
        None,
        b"",
        b" ",
        b"a",
        b"\x1e",
        b"\x1f",
        b"a\x1fb",
        b"\0",
        b"\xc3",
        b"\xc3\xa9",
    ]
    columns = ["a", "b", "c"]
    df = spark.createDataFrame(
        list(product(values, repeat=3)), "a binary, b binary, c binary"
    )
    df = df.select([col(column).cast("string") for column in columns])
    hex_columns = [F.hex(column).alias(column) for column in columns]
    assert_rows_equal(
        unpacked(pack_text_columns(df, columns), columns).select(hex_columns),
        df.select(hex_columns),
    )


def test_deduplication_preserves_raw_id_and_hash(spark):
    for missing_id in (None, "", "  "):
        records = [
            transaction(1, transaction_id=raw_id)
            for raw_id in (missing_id, "a", " b ", "c\x1f ")
        ]
        bronze_df = create_bronze_df(spark, TRANSACTIONS, make_raw_rows(records)).drop(
            "_ingestion_timestamp"
        )
        assert_rows_equal(
            deduplicate_arrivals(bronze_df, TRANSACTIONS).drop(DEDUP_KEY), bronze_df
        )


def test_fields_are_packed_before_shuffle_and_split_once(spark, odd_dir, capsys):
    load_layers(spark, odd_dir).transactions().explain()
    after_shuffle, before_shuffle = capsys.readouterr().out.split("Exchange")
    assert "_joined" in before_shuffle
    assert after_shuffle.count("split(") == 1
