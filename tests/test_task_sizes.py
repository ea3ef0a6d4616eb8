"""Test that task count scales with feed size while task size stays bounded."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support.records import create_arrow_table, make_raw_rows, transaction
from tillwatch.feeds import TRANSACTIONS
from tillwatch.queries.inputs import load_layers
from tillwatch.storage.location import Location
from tillwatch.storage.tables import AppendTable
from tillwatch.streaming.flow import drain


@pytest.fixture(scope="module")
def large_dir(tmp_path_factory):
    """Create a data folder containing a single Parquet file of about 55 MB."""
    folder = tmp_path_factory.mktemp("large")
    arrow_table = create_arrow_table(
        "raw_transactions", make_raw_rows(map(transaction, range(10_000)))
    )
    pq.write_table(
        pa.concat_tables([arrow_table] * 42),
        folder / "raw_transactions.parquet",
        row_group_size=10_000,
        compression="none",
        use_dictionary=False,
    )
    return str(folder)


@pytest.fixture
def session(spark):
    """Create a session that defaults to a single partition for scans and shuffles."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    session.conf.set("spark.sql.shuffle.partitions", 1)
    return session


@pytest.mark.parametrize(("chosen", "tasks"), [(None, 4), ("128m", 1)])
def test_feed_is_read_in_small_splits_unless_overridden(
    session, large_dir, chosen, tasks
):
    if chosen:
        session.conf.set("spark.sql.files.maxPartitionBytes", chosen)
    assert (
        load_layers(session, large_dir).bronze(TRANSACTIONS).rdd.getNumPartitions()
        == tasks
    )


def test_stream_is_read_in_small_splits(session, large_dir, tmp_path):
    partition_counts = []
    drain(
        load_layers(session, large_dir).bronze_stream(TRANSACTIONS),
        Location(session, tmp_path),
        lambda batch_df, _: partition_counts.append(batch_df.rdd.getNumPartitions()),
        resumes=False,
    )
    assert partition_counts == [4]


def test_shuffle_partitions_scale_with_uncompressed_feed_size(
    session, large_dir, capsys
):
    load_layers(session, large_dir).transactions().explain()
    assert ", 3), ENSURE_REQUIREMENTS" in capsys.readouterr().out


def _count_post_shuffle_tasks(session) -> int:
    """Return the task count after AQE coalesces 48 partitions totaling about 24 MB of digests."""
    session.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", 48)
    session.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", False)
    digests_df = session.range(180_000).selectExpr("sha2(string(id), 512) AS digest")
    return digests_df.distinct().rdd.getNumPartitions()


@pytest.mark.parametrize(("chosen", "tasks"), [(None, 2), ("64m", 1)])
def test_coalesced_partitions_stay_small_unless_overridden(
    session, large_dir, chosen, tasks
):
    if chosen:
        session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", chosen)
    load_layers(session, large_dir).transactions()
    assert _count_post_shuffle_tasks(session) == tasks


def test_coalesced_partitions_stay_small_for_stored_tables(session, tmp_path):
    AppendTable(Location(session, tmp_path)).append(session.range(1), 0)
    assert _count_post_shuffle_tasks(session) == 2
