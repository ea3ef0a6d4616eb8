"""Change detection after an incremental refresh compares only recomputed rows, not full tables."""

from __future__ import annotations

from pyspark.sql.functions import col, expr, raise_error, when

from tests.support.compare import assert_rows_equal
from tillwatch.jobs.gold import get_recomputed_rows, write_gold_table
from tillwatch.operators.changes import diff_snapshots


def test_recomputed_rows_exclude_copied_rows(spark, lake):
    table = lake.snapshot("gold.numbers")
    write_gold_table(lake, "gold.numbers", spark.range(4))
    old_df = table.read()
    write_gold_table(
        lake, "gold.numbers", spark.range(3, 6), untouched=old_df.filter("id < 3")
    )
    assert sorted(
        row.id for row in get_recomputed_rows(old_df, table.read()).collect()
    ) == [3, 4, 5]


def test_diff_compares_only_affected_keys(spark):
    def make_snapshot(start: int, end: int, value_expr: str):
        is_unaffected = col("id").between(10, 90)
        guarded_value = when(is_unaffected, raise_error("compared")).otherwise(
            expr(value_expr)
        )
        return spark.range(start, end).withColumn("value", guarded_value)

    old_df = make_snapshot(0, 100, "1")
    new_df = make_snapshot(1, 101, "if(id = 5, 2, 1)")
    affected_keys_df = spark.createDataFrame([(0,), (5,), (6,), (100,)], "id long")
    assert_rows_equal(
        diff_snapshots(old_df, new_df, ["id"], affected_keys_df),
        [
            {"change_type": "delete", "id": 0, "value": 1},
            {"change_type": "update", "id": 5, "value": 2},
            {"change_type": "insert", "id": 100, "value": 1},
        ],
    )
