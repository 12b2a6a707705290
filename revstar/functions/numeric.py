"""Exact rounding of means and ratios.

Averages of doubles depend on summation order and doubles round ties
unpredictably, so means are computed on integers: ratings are whole stars,
two-decimal ratings are whole hundredths. The rounded quotient uses integer
division, halves away from zero, and only the final value becomes a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_quotient(num: Column, den: Column) -> Column:
    """num / den rounded to a whole number, halves away from zero; NULL if den is 0."""
    magnitude = F.call_function("div", (F.abs(num) * 2 + den).cast("bigint"),
                                (den * 2).cast("bigint"))
    q = F.when(num < 0, -magnitude).otherwise(magnitude)
    return F.when(den != 0, q)


def hundredths(c: Column) -> Column:
    """A two-decimal double as a whole number of hundredths."""
    return F.round(c * 100, 0).cast("bigint")


def from_hundredths(c: Column) -> Column:
    return c.cast("double") / F.lit(100).cast("double")


def mean_to_hundredths(total: Column, count: Column) -> Column:
    """Mean of whole numbers, rounded to two decimals: total / count."""
    return from_hundredths(rounded_quotient(total * 100, count))


def mean_of_hundredths(total_hundredths: Column, count: Column) -> Column:
    """Mean of two-decimal values given as a sum of hundredths, to two decimals."""
    return from_hundredths(rounded_quotient(total_hundredths, count))


def round2_exact(c: Column) -> Column:
    """Round a double to two decimals, halves away from zero, via its decimal text."""
    return F.round(c.cast("decimal(38,10)"), 2).cast("double")
