"""Parquet output uses the expected compression codec, even in an externally created session."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tillwatch.storage.lakehouse import Lakehouse
from tillwatch.storage.scratch import materialize

CODEC_CONFIG_KEY = "spark.sql.parquet.compression.codec"


@pytest.mark.parametrize(("chosen", "codec"), [(None, "ZSTD"), ("gzip", "GZIP")])
def test_codec_defaults_to_zstd_unless_set_in_session(spark, tmp_path, chosen, codec):
    session = spark.newSession()
    session.conf.unset(CODEC_CONFIG_KEY)
    if chosen:
        session.conf.set(CODEC_CONFIG_KEY, chosen)
    lake = Lakehouse(session, tmp_path)
    df = session.range(4)
    table = lake.appended("silver.kept")
    diverted_table = lake.appended("silver.diverted")
    table.append(df, 0)
    diverted_table.create(df.schema)
    table.append_diverting(df, 1, col("id") > 1, diverted_table)
    table.merge_files(table.folders(), 2**20)
    table.rewrite(table.folders(), lambda stored_df: stored_df)
    lake.snapshot("gold.whole").replace(df)
    lake.keyed("gold.keyed", ["id"], "id % 2").replace(df)
    files = [*tmp_path.rglob("*.parquet"), *materialize(df).inputFiles()]
    footers = map(pq.read_metadata, files)
    assert {
        meta.row_group(0).column(0).compression for meta in footers if meta.num_rows
    } == {codec}
