"""Approximate aggregates stay within tolerance of the exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict

from tests.support.compare import run_reference_sql
from tests.support.records import create_bronze_df, read_raw_tables, create_silver_df
from tillwatch.feeds import MERCHANTS, USERS
from tillwatch.plans import estimates
from tillwatch.queries.audits import approx_feed_profile
from tillwatch.queries.investigations import (
    approx_amount_quantiles,
    approx_merchant_users,
)


def _is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.03 * exact, 1)


def test_distinct_users_per_merchant(spark, data_dir):
    user_ids = defaultdict(list)
    for row in run_reference_sql("silver_transactions", data_dir):
        for period in (row["transaction_date"].isoformat()[:7], "all"):
            user_ids[row["merchant_id"], period].append(row["user_id"])
    result = approx_merchant_users(spark, data_dir).collect()
    assert sorted(row[:2] for row in result) == sorted(user_ids)
    for row in result:
        assert row.transaction_count == len(user_ids[row[:2]])
        assert _is_within_tolerance(row.approx_users, len(set(user_ids[row[:2]])))


def test_users_are_counted_once_across_months_for_large_merchant(spark):
    transactions_df = spark.range(600_000).selectExpr(
        "'MCH-00001' AS merchant_id",
        "format_string('USR-%06d', id % 200000) AS user_id",
        "make_date(2025, int(id % 3) + 1, 1) AS transaction_date",
    )
    result = estimates.estimate_merchant_users(transactions_df).collect()
    assert len(result) == 4
    assert all(_is_within_tolerance(row.approx_users, 200_000) for row in result)


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    categories = {
        row["merchant_id"]: row["category"]
        for row in run_reference_sql("silver_merchants", data_dir)
    }
    groups = defaultdict(list)
    for row in run_reference_sql("silver_transactions", data_dir):
        if row["transaction_type"] == "pago":
            groups[row["currency"], categories.get(row["merchant_id"])].append(
                row["amount"]
            )
    result = approx_amount_quantiles(spark, data_dir).collect()
    assert len(result) == len(groups)
    for row in result:
        amounts = sorted(groups[row.currency, row.category])
        assert row.payment_count == len(amounts)
        tolerance = 0.001 * len(amounts) + 1
        for name, quantile in estimates.QUANTILES.items():
            min_rank = bisect_left(amounts, row[name]) + 1
            max_rank = bisect_right(amounts, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(amounts) <= max_rank + tolerance
            )


def test_quantiles_stay_accurate_for_group_much_larger_than_sketch(spark):
    num_rows = 3_000_000
    payments_df = spark.range(num_rows, numPartitions=12).selectExpr(
        "'MCH-00001' AS merchant_id",
        "'pago' AS transaction_type",
        "'PEN' AS currency",
        f"cast(id * 7919 % {num_rows} + 1 AS decimal(18,2)) AS amount",
    )
    (row,) = estimates.estimate_amount_quantiles(
        payments_df, create_silver_df(spark, MERCHANTS, [])
    ).collect()
    for name, quantile in estimates.QUANTILES.items():
        assert abs(float(row[name]) / num_rows - quantile) < 0.001


def test_field_profile(spark, data_dir):
    raw = read_raw_tables(data_dir)
    result = approx_feed_profile(spark, data_dir).collect()
    assert len({row[:2] for row in result}) == len(result) == 25
    for row in result:
        values = [record[row.field_name] for record in raw[f"raw_{row.source_name}"]]
        non_null_values = [value for value in values if value is not None]
        assert row.row_count == len(values)
        assert row.null_count == values.count(None)
        assert row.blank_count == sum(not value.strip(" ") for value in non_null_values)
        assert row.max_length == max(map(len, non_null_values))
        assert _is_within_tolerance(row.approx_distinct, len(set(non_null_values)))


def test_empty_feed_profile_has_zero_counts(spark):
    profile_df = estimates.field_profile(create_bronze_df(spark, USERS, []), USERS)
    assert profile_df.drop("field_name").collect() == [(0, 0, 0, None, 0)] * len(
        USERS.fields
    )
