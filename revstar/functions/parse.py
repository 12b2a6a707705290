"""Parsing and validating exported text fields (all JVM-side).

Patterns end in ``\\z``: ``$`` would also match before a final line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A JSON array of integers such as '[2, 3]' or '[]'.
INT_ARRAY_PATTERN = r"^\[\s*(-?[0-9]+(\s*,\s*-?[0-9]+)*)?\s*\]\z"
# An optionally signed integer literal; '1357344000.0' is not one.
INT_PATTERN = r"^[+-]?[0-9]+\z"
# Month, space, day, comma, space, four-digit year: '01 5, 2013'.
REVIEW_DATE_PATTERN = r"^[0-9]{1,2} [0-9]{1,2}, [0-9]{4}\z"
# A whole decimal number: optional sign, digits, optional fraction and exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def parse_int_array(c: Column) -> Column:
    """JSON integer array text to array<bigint>; NULL text gives []."""
    return F.coalesce(F.from_json(c, "array<bigint>"), F.array().cast("array<bigint>"))


def is_int_array(c: Column) -> Column:
    return c.rlike(INT_ARRAY_PATTERN) & F.from_json(c, "array<bigint>").isNotNull()


def round_to_int(c: Column) -> Column:
    """Round half away from zero and make it an integer (2.5 -> 3, -2.5 -> -3)."""
    return F.round(c, 0).cast("bigint")


def is_int_literal(c: Column) -> Column:
    return c.rlike(INT_PATTERN) & c.try_cast("bigint").isNotNull()


def parse_review_date(c: Column) -> Column:
    """'M d, yyyy' text (one or two digit month and day) to a date."""
    return F.try_to_date(c, "M d, yyyy")


def is_review_date(c: Column) -> Column:
    """True for a real calendar date in the export's day format."""
    return c.rlike(REVIEW_DATE_PATTERN) & parse_review_date(c).isNotNull()


def safe_double(c: Column) -> Column:
    """A double when the whole text is a decimal number, else NULL."""
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def parse_year_month(c: Column) -> Column:
    """'2014-07' to the first day of that month."""
    return F.to_date(c, "yyyy-MM")
