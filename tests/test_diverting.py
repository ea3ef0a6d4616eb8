"""Routing rows to two tables requires no sort, even in an externally created session."""

from __future__ import annotations

from pyspark.sql.functions import col

from tillwatch.storage.lakehouse import Lakehouse


def test_rows_are_diverted_without_a_sort(spark, tmp_path):
    session = spark.newSession()
    session.conf.unset("spark.sql.maxConcurrentOutputFileWriters")
    lake = Lakehouse(session, tmp_path)
    df = session.range(9, numPartitions=1)
    table = lake.appended("silver.kept")
    diverted_table = lake.appended("silver.diverted")
    table.create(df.schema)
    diverted_table.create(df.schema)

    table.append_diverting(df, 0, col("id") % 3 == 0, diverted_table)

    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = session._jsparkSession.sharedState().statusStore().executionsList()
    plan = executions.last().physicalPlanDescription()
    assert "WriteFiles" in plan and "Sort" not in plan
    assert (table.read().count(), diverted_table.read().count()) == (6, 3)
