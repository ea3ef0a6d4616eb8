"""Report table row counts, using running totals to avoid full table scans."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    map_from_arrays,
    substring_index,
    try_element_at,
)

from tillwatch.jobs.names import (
    APPENDED_TABLES,
    GOLD_TABLES,
    SERVED_OBJECTS,
    object_name,
)
from tillwatch.operators.frames import compute_table_stats
from tillwatch.storage.lakehouse import Lakehouse

_TOTALS_TABLE = "state.table_totals"
_CHECKSUM_COLUMNS = {
    "silver.transactions": "amount",
    **dict.fromkeys(GOLD_TABLES, "total_amount"),
}


def name_and_layer_columns(alias: str = "table_name") -> list[Column]:
    """Derive the object name and layer from a ``name`` column formatted as ``layer.table``."""
    name_map = map_from_arrays(
        lit(list(SERVED_OBJECTS)), lit(list(map(object_name, SERVED_OBJECTS)))
    )
    resolved_name = coalesce(
        try_element_at(name_map, "name"), substring_index("name", ".", -1)
    )
    return [resolved_name.alias(alias), substring_index("name", ".", 1).alias("layer")]


def checksum_column() -> Column:
    return col("total").cast("decimal(38,2)").alias("amount_checksum")


def get_uncounted_batches(lake: Lakehouse) -> dict[str, list[str]]:
    """Return the batches added to each append-only table since the last completed run."""
    counted_batches = set(lake.snapshot(_TOTALS_TABLE).inputs())
    return {
        name: [
            batch
            for batch in lake.appended(name).batches()
            if f"{name}/{batch}" not in counted_batches
        ]
        for name in APPENDED_TABLES
    }


def _compute_totals(
    lake: Lakehouse,
    uncounted_batches: Mapping[str, list[str]],
    snapshot_names: Collection[str] = (),
) -> DataFrame:
    totals_table = lake.snapshot(_TOTALS_TABLE)
    previous_df = totals_table.read() if totals_table.exists() else None
    tables_to_scan = [
        name
        for name, batches in uncounted_batches.items()
        if batches or previous_df is None
    ]
    tables = {
        name: lake.appended(name).read(uncounted_batches[name])
        for name in tables_to_scan
    }
    return compute_table_stats(
        tables | {name: lake.snapshot(name).read() for name in snapshot_names},
        _CHECKSUM_COLUMNS,
        previous_df,
    )


def update_running_totals(lake: Lakehouse) -> None:
    """Add new batches to the running totals. Call this after every flow has processed them."""
    totals_table = lake.snapshot(_TOTALS_TABLE)
    uncounted_batches = get_uncounted_batches(lake)
    new_inputs = [
        f"{name}/{batch}"
        for name, batches in uncounted_batches.items()
        for batch in batches
    ]
    if new_inputs:
        totals_table.replace(
            _compute_totals(lake, uncounted_batches),
            inputs=totals_table.inputs() + new_inputs,
        )


def table_report(lake: Lakehouse) -> DataFrame:
    """Return row counts for the 14 ingestion tables as of this call, even if evaluated later.

    ``amount_checksum`` sums the amounts regardless of currency. It matches across the silver
    transactions and all gold tables except the anomalies, unless rows were lost or duplicated.
    """
    totals_df = _compute_totals(lake, get_uncounted_batches(lake), GOLD_TABLES)
    return totals_df.select(*name_and_layer_columns(), "row_count", checksum_column())
