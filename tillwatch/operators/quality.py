"""Data quality rules. One definition drives validation, rejection reasons and pass/fail counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


@dataclass(frozen=True)
class Rule:
    """A named row-level check.

    ``faults`` maps each rejection reason to the SQL condition that triggers it, most specific
    first. A row passes when no condition is true.
    """

    name: str
    faults: Mapping[str, str]

    @property
    def broken(self) -> str:
        """A SQL condition that is true for the rows that fail this rule, and never null."""
        any_failure = " OR ".join(
            f"({condition})" for condition in self.faults.values()
        )
        return f"coalesce({any_failure}, false)"


def with_rejection_reason(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``rejection_reason``: the first matching reason, or null if the row passes every rule."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for rule in rules
        for reason, condition in rule.faults.items()
    )
    # The generator blocks predicate pushdown. With a plain column, Catalyst would push a filter
    # on the reason below the cleaning step and parse each field again in every condition.
    return df.withColumn(
        "rejection_reason", expr(f"explode(array(CASE {when_clauses} END))")
    )


def filter_accepted(checked_df: DataFrame) -> DataFrame:
    """Return the rows without a rejection reason."""
    return checked_df.filter("rejection_reason IS NULL").drop("rejection_reason")


def filter_rejected(checked_df: DataFrame) -> DataFrame:
    """Return the rows with a rejection reason."""
    return checked_df.filter("rejection_reason IS NOT NULL")


def aggregate_rule_results(rules: Sequence[Rule], dataset: str) -> Column:
    """Aggregate checked rows into an array of pass and fail counts per rule.

    Rules are counted independently, so one row can fail several. Field values are only needed for
    rejected rows.
    """

    def build_result_sql(rule: Rule) -> str:
        failed_count = f"count_if(rejection_reason IS NOT NULL AND {rule.broken})"
        return f"""struct(
            '{rule.name}' AS name,
            '{dataset}' AS dataset,
            count(*) - {failed_count} AS passed_records,
            {failed_count} AS failed_records
        )"""

    return expr(f"array({', '.join(map(build_result_sql, rules))})")
