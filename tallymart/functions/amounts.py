"""Exact sums of money, weight and units, and safe ratios for reporting."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

from tallymart.schemas import MONEY_TOTAL, WEIGHT_TOTAL


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 if the group has no non-null values."""
    return coalesce(F.sum(column), lit(0))


def money_sum(column: Column | str) -> Column:
    """Return ``sum_or_zero`` cast to ``MONEY_TOTAL``."""
    return sum_or_zero(column).cast(MONEY_TOTAL)


def weight_sum(column: Column | str) -> Column:
    """Return ``sum_or_zero`` cast to ``WEIGHT_TOTAL``."""
    return sum_or_zero(column).cast(WEIGHT_TOTAL)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null unless the denominator is positive.

    Operands are cast first because decimal division would keep only a few digits of the quotient.
    """
    return when(denominator > 0, numerator.cast("double") / denominator.cast("double"))
