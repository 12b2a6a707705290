"""Keys, hashes, date parts and audit columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The open end of a current dimension version.
OPEN_END = dt.datetime(9999, 12, 31, 23, 59, 59)


def instant(at: dt.datetime | str) -> Column:
    """A point in time in the session's time zone.

    Passed as text, since a Python datetime without zone would be read in the
    zone of the Python process.
    """
    return F.lit(str(at)).cast("timestamp")


def open_end() -> Column:
    return instant(OPEN_END)


def date_parts(c: Column) -> dict[str, Column]:
    """date_id 'yyyyMMdd', date_value, year, month and year_month 'yyyy-MM'."""
    return {
        "date_id": F.date_format(c, "yyyyMMdd"),
        "date_value": c,
        "year": F.year(c).cast("bigint"),
        "month": F.month(c).cast("bigint"),
        "year_month": F.date_format(c, "yyyy-MM"),
    }


def price_text(c: Column) -> Column:
    """A price with exactly two decimals, no grouping, sign kept."""
    return F.when(c.isNotNull(), F.format_string("%.2f", c))


def row_hash(*cols: Column) -> Column:
    """Hex MD5 of the values concatenated without separator, NULL as ''."""
    return F.md5(F.concat(*[F.coalesce(c.cast("string"), F.lit("")) for c in cols]))


def surrogate_key(asin: Column, reviewer: Column, day: Column, epoch: Column) -> Column:
    """Hex MD5 of product, reviewer, day and epoch joined by '~'.

    NULLs fall back to 'UNKNOWN', 'UNKNOWN', '1970-01-01' and '0' before
    joining, since concat_ws would silently skip them.
    """
    parts = [
        F.coalesce(asin, F.lit("UNKNOWN")),
        F.coalesce(reviewer, F.lit("UNKNOWN")),
        F.coalesce(F.date_format(day, "yyyy-MM-dd"), F.lit("1970-01-01")),
        F.coalesce(epoch.cast("string"), F.lit("0")),
    ]
    return F.md5(F.concat_ws("~", *parts))


def utc_date(ts: Column) -> Column:
    return F.to_date(F.from_utc_timestamp(ts, "UTC"))
