"""Access control for user data: row-level filters by country and personal data masking.

Both are applied at read time, based on the reader's groups. Stored tables keep unmasked values.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    explode,
    expr,
    inline,
    json_tuple,
    lit,
    sequence,
    struct,
    when,
)

from tillwatch.feeds import USERS
from tillwatch.functions.json_text import to_compact_json
from tillwatch.operators.frames import union_with_label
from tillwatch.operators.joins import salt
from tillwatch.vocabulary import COUNTRIES

ENGINEERING = "ingenieria"
RISK = "riesgo"
AUDIT = "auditoria"

PERSONAL_COLUMNS = ("full_name", "document_id", "email", "phone")
MASK = "***MASKED***"

# A user's region is OPERATING for an operating country, and ELSEWHERE for any other or null.
OPERATING, ELSEWHERE = EVERYWHERE = ("operating", "elsewhere")

# A row filter maps each group to the regions it may view. Unlisted groups see no rows.
RowFilter = Mapping[str, tuple[str, ...]]
COUNTRY_ROW_FILTER: RowFilter = {ENGINEERING: EVERYWHERE, RISK: (OPERATING,)}
OPEN_ROW_FILTER: RowFilter = {
    ENGINEERING: EVERYWHERE,
    RISK: EVERYWHERE,
    AUDIT: EVERYWHERE,
}
ROW_FILTERS = {"by_country": COUNTRY_ROW_FILTER, "open": OPEN_ROW_FILTER}

# The layers whose tables each group may read.
READABLE_LAYERS = {
    ENGINEERING: ("bad_records", "bronze", "silver", "gold", "observability"),
    RISK: ("silver", "gold"),
    AUDIT: ("gold", "observability"),
}

_USER_SHARDS = 64


def _region() -> Column:
    return when(col("country").isin(*COUNTRIES), OPERATING).otherwise(ELSEWHERE)


def _mask_unless(df: DataFrame, allowed: Column) -> DataFrame:
    personal_columns = [column for column in df.columns if column in PERSONAL_COLUMNS]
    return df.withColumns(
        {
            column: when(allowed, col(column)).otherwise(MASK)
            for column in personal_columns
        }
    )


def _validate_group_names(groups: Collection[str]) -> set[str]:
    """Return the groups as a set, wrapping a single string so ``in`` cannot match substrings."""
    return {groups} if isinstance(groups, str) else set(groups)


def get_readable_layers(groups: Collection[str]) -> set[str]:
    """Return the layers that any of the reader's groups may read."""
    return {
        layer
        for group in _validate_group_names(groups)
        for layer in READABLE_LAYERS.get(group, ())
    }


def can_view_personal_data(groups: Collection[str]) -> bool:
    """Return whether the reader may view unmasked names, document IDs, emails and phones."""
    return ENGINEERING in _validate_group_names(groups)


def mask_personal_data(df: DataFrame, groups: Collection[str]) -> DataFrame:
    """Mask personal data, including null values, for readers outside engineering.

    The record hash is also dropped, since it could be used to confirm guessed values.
    """
    if can_view_personal_data(groups):
        return df
    return _mask_unless(df, lit(False)).drop("_record_hash")


def get_visible_users(
    users: DataFrame,
    groups: Collection[str],
    row_filter: RowFilter = COUNTRY_ROW_FILTER,
) -> DataFrame:
    """Return the users visible to one reader, filtered by country and then masked."""
    regions = sorted(
        {
            region
            for group in _validate_group_names(groups)
            for region in row_filter.get(group, ())
        }
    )
    return mask_personal_data(users.filter(_region().isin(regions)), groups)


def mask_quarantined_users(
    quarantine: DataFrame, groups: Collection[str], *, mask_invalid: bool = False
) -> DataFrame:
    """Mask the fields the reader may not view in each quarantined user's ``raw_record``.

    An extra delimiter can shift personal data into other fields. To cover this, ``mask_invalid``
    also masks every non-null value that fails its field's validation rule.
    """
    parsed_fields = json_tuple("raw_record", *USERS.columns).alias(*USERS.columns)
    user_json = when(col("source_name") == USERS.name, to_compact_json(*USERS.columns))
    invalid_value_masks = {
        field.name: expr(
            f"if({field.name} IS NOT NULL AND {field.rule.broken}, '{MASK}', {field.name})"
        )
        for field in USERS.fields
        if mask_invalid
    }
    return (
        mask_personal_data(
            quarantine.select("*", parsed_fields).withColumns(invalid_value_masks),
            groups,
        )
        .withColumn("raw_record", user_json.otherwise(col("raw_record")))
        .select(*quarantine.columns)
    )


def _build_grants(memberships: DataFrame, row_filter: RowFilter) -> DataFrame:
    """Build one row per reader and region, with ``visible`` and ``sees_personal_data`` flags."""

    def is_member_of_any(groups: list[str]) -> Column:
        return count_if(col("group_name").isin(groups)) > 0

    def build_region_grant(region: str) -> Column:
        groups = [group for group, regions in row_filter.items() if region in regions]
        return struct(
            lit(region).alias("region"), is_member_of_any(groups).alias("visible")
        )

    return (
        memberships.filter("reader IS NOT NULL")
        .groupBy("reader")
        .agg(
            is_member_of_any([ENGINEERING]).alias("sees_personal_data"),
            array(*map(build_region_grant, EVERYWHERE)).alias("grants"),
        )
        .select("reader", "sees_personal_data", inline("grants"))
    )


def get_visible_users_per_reader(
    users: DataFrame, memberships: DataFrame, row_filter: RowFilter = COUNTRY_ROW_FILTER
) -> DataFrame:
    """Apply the rules of :func:`get_visible_users` to every ``reader`` in a membership table.

    Nearly all users are in one region, so the join to the grants is salted to avoid skew.
    """
    salt_values = explode(sequence(lit(0), lit(_USER_SHARDS - 1)))
    grants = (
        _build_grants(memberships, row_filter)
        .filter("visible")
        .withColumn("shard", salt_values)
    )
    visible_users = users.withColumns(
        {"region": _region(), "shard": salt("user_id", _USER_SHARDS)}
    ).join(grants, ["region", "shard"])
    return _mask_unless(visible_users, col("sees_personal_data")).select(
        "reader", *USERS.columns
    )


def compare_row_filters(
    users: DataFrame,
    memberships: DataFrame,
    row_filters: Mapping[str, RowFilter] = ROW_FILTERS,
) -> DataFrame:
    """Count the visible and hidden user rows for each reader under each row filter."""
    region_counts = users.groupBy(_region().alias("region")).count()
    grants = {
        name: _build_grants(memberships, row_filter)
        for name, row_filter in row_filters.items()
    }
    return (
        union_with_label(grants, "policy")
        .join(region_counts, "region", "left")
        .fillna({"count": 0})
        .groupBy("reader", "policy")
        .agg(
            expr("sum(if(visible, count, 0)) AS visible_rows"),
            expr("sum(if(visible, 0, count)) AS hidden_rows"),
            bool_or("sees_personal_data").alias("sees_personal_data"),
        )
    )
