"""Rounding helpers for monetary amounts and grades."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_to_cents(amount: Column | str) -> Column:
    """Round an amount half up to cents. Use on final results only, never on partial sums."""
    return F.round(amount, 2)


def round_to_cents_or_zero(amount: Column | str) -> Column:
    """Round an amount to cents, returning 0 for null (such as a sum over no values)."""
    return F.coalesce(round_to_cents(amount), F.lit(0.0))


def rounded_mean(total: Column | str, count: Column | str) -> Column:
    """Return ``total / count`` rounded half up to two decimals, or null if ``count`` is zero.

    Grades are multiples of 0.5, so their total is exact regardless of summation order. Spark
    rounds the decimal representation of the quotient, so 4.975 becomes 4.98.
    """
    return F.round(F.try_divide(total, count), 2)
