"""Test where intermediate results are stored and which table folders are safe to delete."""

from __future__ import annotations

from unittest.mock import patch

import pytest

from tests.support.faults import crash_at
from tillwatch.storage.scratch import materialize, create_scratch_folder


def test_materialize_writes_to_checkpoint_dir(spark, tmp_path):
    with patch.object(spark.conf, "get", {"spark.checkpoint.dir": str(tmp_path)}.get):
        df = materialize(spark.range(3))
    assert df.count() == 3
    assert all(tmp_path.name in file for file in df.inputFiles())


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark):
    with (
        patch.object(spark.conf, "get", {}.get),
        patch.multiple(
            spark.sparkContext, master="yarn", getCheckpointDir=lambda: None
        ),
        pytest.raises(RuntimeError, match="spark.checkpoint.dir"),
    ):
        create_scratch_folder(spark)


def test_only_folders_unreferenced_by_retained_versions_are_superseded(spark, lake):
    snapshot_table = lake.snapshot("gold.replaced")
    keyed_table = lake.keyed("gold.merged", ["id"], "id")
    keyed_table.create(spark.range(0).schema)
    lake.appended("bronze.grown").append(spark.range(1), 0)
    for count in (2, 1, 1):
        snapshot_table.replace(spark.range(count))
        keyed_table.upsert(spark.range(count))

    superseded_paths = [
        folder.path.removeprefix(lake.root.path) for folder in lake.superseded()
    ]
    assert superseded_paths == [
        "/gold/merged/v00000001/part=0",
        "/gold/replaced/v00000000",
    ]
    assert not lake.superseded(keep=3)
    row_counts = {name: table.read().count() for name, table in lake.tables().items()}
    assert row_counts == {"bronze.grown": 1, "gold.merged": 2, "gold.replaced": 1}
    with pytest.raises(ValueError):
        lake.superseded(keep=1)


def test_failed_write_leaves_only_an_orphaned_staging_folder(spark, lake):
    table = lake.appended("bronze.grown")
    table.append(spark.range(1), 0)
    with crash_at("batch-00000001", after_publishing=False):
        table.append(spark.range(5), 1)
    (orphaned_folder,) = lake.superseded()
    assert "_draft-" in orphaned_folder.path
    assert table.read().count() == 1


def test_deletion_is_restricted_to_folders_created_by_current_run(spark, lake):
    table = lake.snapshot("gold.replaced")
    table.replace(spark.range(1))
    assert lake.release([table.location]) == [table.location]
    with pytest.raises(PermissionError):
        lake.root.delete_below(table.location)
    with pytest.raises(ValueError):
        create_scratch_folder(spark).delete_below(table.location)
    assert table.exists()
