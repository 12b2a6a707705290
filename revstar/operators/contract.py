"""Column contracts enforced where a table is written."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def enforce_not_null(df: DataFrame, columns: list[str], table: str) -> DataFrame:
    """Fail the job on a NULL in a required column.

    The guard sits in the write projection, so the writing tasks raise and a
    half-written result is never committed.
    """
    guarded = {
        c: F.when(F.col(c).isNull(),
                  F.raise_error(F.lit(f"{table}: NULL in required column {c}")))
            .otherwise(F.col(c)).alias(c)
        for c in columns
    }
    return df.select(*[guarded.get(c, F.col(c)) for c in df.columns])
