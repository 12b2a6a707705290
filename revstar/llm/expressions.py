"""Small building blocks for native column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once per row.

    An expression that a lambda refers to is otherwise computed again for every
    element of the array that the lambda runs over.
    """
    return F.element_at(F.transform(F.array(value), then), 1)


def replace_matches(text: Column, pattern: str | Column, replace: Callable[[Column], Column]) -> Column:
    """``text`` with every match of ``pattern`` passed through ``replace``."""
    gaps = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.array_join(F.flatten(F.zip_with(
        gaps, found, lambda gap, match: F.array(gap, F.when(match.isNull(), "").otherwise(replace(match))))), "")
