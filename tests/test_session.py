"""Test that the initial shuffle partition count scales with input size unless set explicitly."""

from __future__ import annotations

import pytest

from tillwatch.session import configure_shuffle_partitions
from tillwatch.storage.location import Location

INITIAL_PARTITIONS_CONFIG_KEY = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)


@pytest.mark.parametrize(
    ("input_bytes", "chosen", "partitions"),
    [
        (2**20, None, 4),
        (2**40, None, 4096),
        (100 * 2**40, None, 100_000),
        (2**40, 7, 7),
    ],
)
def test_shuffle_partitions_scale_with_input_size(
    spark, capsys, input_bytes, chosen, partitions
):
    session = spark.newSession()
    if chosen:
        session.conf.set(INITIAL_PARTITIONS_CONFIG_KEY, chosen)
    configure_shuffle_partitions(session, input_bytes)
    session.range(9).selectExpr("string(id)").distinct().explain()
    assert f", {partitions}), ENSURE_REQUIREMENTS" in capsys.readouterr().out


def test_location_size_sums_files_recursively(spark, tmp_path):
    (tmp_path / "inner").mkdir()
    (tmp_path / "inner" / "a").write_text("abc")
    (tmp_path / "b").write_text("de")
    assert Location(spark, tmp_path).size() == 5
    assert Location(spark, tmp_path / "missing").size() == 0
