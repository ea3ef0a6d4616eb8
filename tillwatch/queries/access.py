"""User data with row filters and column masks applied per reader."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from tillwatch.feeds import USERS
from tillwatch.jobs.serving import table_access
from tillwatch.plans import access, star
from tillwatch.plans.quarantine import build_quarantine
from tillwatch.plans.silver import clean_records
from tillwatch.queries.inputs import load_layers
from tillwatch.sources.tables import read_table


def secured_users_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver users visible to each reader, filtered by country and masked by group."""
    members = read_table(spark, data_dir, "group_members")
    return access.get_visible_users_per_reader(
        load_layers(spark, data_dir).users(), members
    )


def dim_user_masked(
    spark: SparkSession, data_dir: str, groups: Collection[str] = (access.AUDIT,)
) -> DataFrame:
    """Return the user dimension for the given groups, with PII masked for all but engineering."""
    layers = load_layers(spark, data_dir)
    return access.mask_personal_data(
        star.dim_user(layers.users(), layers.transactions()), groups
    )


def quarantine_users_masked(
    spark: SparkSession, data_dir: str, groups: Collection[str] = (access.RISK,)
) -> DataFrame:
    """Return quarantined users with the record payload masked for the given groups."""
    quarantined = build_quarantine(load_layers(spark, data_dir).bronze(USERS), USERS)
    return access.mask_quarantined_users(quarantined, groups).selectExpr(
        "source_file", "record_no", "rejection_reason", "raw_record AS masked_record"
    )


def row_filter_policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the incoming user records visible to each reader under each row filter policy."""
    users = clean_records(load_layers(spark, data_dir).bronze(USERS), USERS)
    return access.compare_row_filters(
        users, read_table(spark, data_dir, "group_members")
    )


def reader_table_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables each reader can query per layer, and whether masks or row filters apply."""
    return table_access(read_table(spark, data_dir, "group_members"))
