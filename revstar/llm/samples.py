"""Labelled documents to learn from: all of them, or a bounded, repeatable sample."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string")) % folds


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """All texts with a label (0 or 1) as (doc_id, text, label, lang).

    ``labels`` holds the rows that may be learnt from. The join sorts and merges at any
    size, since labels grow with the documents; it also deals the texts out by id.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).filter(F.col("label").isin(0, 1))
    return docs.select("doc_id", "text", "lang").filter(F.col("text").isNotNull()).join(known.hint("merge"), "doc_id")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> pd.DataFrame:
    """At most ``rows`` labelled texts of each label value (0 and 1), as (text, label, lang).

    ``labels`` holds the rows that may be learnt from. They are ranked by a hash
    of the id, so a rerun draws the same sample, and the choice is made on the
    narrow label table before any text is read. Each side of the sample is at
    most ``rows`` long, which bounds the broadcast and what reaches the driver.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).filter(F.col("label").isin(0, 1))
    parts = [known.filter(F.col("label") == side).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
             for side in (0, 1)]
    chosen = F.broadcast(parts[0].unionAll(parts[1]))
    sample = docs.select("doc_id", "text", "lang").join(chosen, "doc_id").filter(F.col("text").isNotNull())
    return sample.orderBy("doc_id").select("text", "label", "lang").toPandas()
