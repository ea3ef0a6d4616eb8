"""Rates and means computed with exact arithmetic and half-up rounding.

Rates and scores are computed in integer basis points (0.0001) and only converted to doubles at
the end, so threshold comparisons are deterministic regardless of how the data is partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, floor, nullifzero

BASIS_POINTS = 10_000


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def divide_half_up(numerator: Column, denominator: Column) -> Column:
    """Divide non-negative integers, rounding half up to an integer; null on division by zero."""
    divisor = nullifzero(denominator * 2)
    return call_function("div", numerator * 2 + denominator, divisor)


def ratio_in_basis_points(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio of two counts in basis points."""
    return divide_half_up(_to_column(numerator) * BASIS_POINTS, _to_column(denominator))


def from_basis_points(basis_points: Column) -> Column:
    """Convert basis points to a double with four decimal places."""
    return basis_points / BASIS_POINTS


def to_basis_points(fraction: Column | str) -> Column:
    """Convert a non-negative double with four decimal places to exact basis points."""
    return floor(_to_column(fraction) * BASIS_POINTS + 0.5)


def rate(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio of two counts to four decimal places; null on division by zero."""
    return from_basis_points(ratio_in_basis_points(numerator, denominator))


def mean_amount(total: Column | str, count: Column | str) -> Column:
    """Divide a total amount by a count, to the same six decimal places as ``avg``.

    Unlike ``avg``, this works on incrementally aggregated totals. Casting the total to a
    precision of 38 makes Spark round the quotient only once, at the sixth decimal place.
    """
    return _to_column(total).cast("decimal(38,2)") / _to_column(count)
