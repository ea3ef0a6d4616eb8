"""Tests that compaction merges small files into larger ones without a shuffle or sort."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq

from tillwatch.jobs.upkeep import compact


def test_compaction_merges_whole_files_and_preserves_row_order(spark, lake):
    table = lake.appended("gold.hashes")
    target_bytes = 100_000
    row_counts = [20_000, *[600] * 12, 3, 3]
    for batch_id, row_count in enumerate(row_counts):
        rows = spark.range(row_count, numPartitions=1)
        table.append(
            rows.selectExpr(
                f"{batch_id} AS no", "id", f"sha2('{batch_id}-' || id, 256) AS hash"
            ),
            batch_id,
        )

    (report,) = compact(lake, ["gold.hashes"], target_bytes).collect()

    data_dirs = [Path((table.location / folder).path) for folder in table.folders()]
    files = [file for data_dir in data_dirs for file in data_dir.rglob("*.parquet")]
    assert 2 < len(files) == report.files_after < report.files_before
    assert sum(file.stat().st_size < target_bytes / 4 for file in files) <= 1
    assert report.rows_after == sum(row_counts)
    for file in files:
        rows = pq.ParquetFile(file).read().to_pylist()
        for batch_id in {row["no"] for row in rows}:
            assert [row["id"] for row in rows if row["no"] == batch_id] == list(
                range(row_counts[batch_id])
            )
    assert table.read(["batch-00000003"]).groupBy("no").count().collect() == [(3, 600)]
