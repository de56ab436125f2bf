"""Folds and bounded training samples for the text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: str, folds: int) -> Column:
    """A repeatable fold number, from the CRC-32 of the key's text."""
    return F.crc32(F.col(f"`{key}`").cast("string")) % folds


def sample_labelled(docs: DataFrame, labels: DataFrame, label: str, size: int, key: str = "doc_id") -> DataFrame:
    """``text`` and ``label`` of at most ``size`` labelled documents, drawn by a hash of the key.

    The sample depends on the keys alone, not on how the tables are split.  ``size`` bounds both
    what is broadcast to the documents and what a model is fitted on.
    """
    drawn = (
        labels.filter(F.col(label).isNotNull())
        .select(F.col(key).alias("key"), F.col(label).alias("label"))
        .orderBy(F.xxhash64("key"), "key")
        .limit(size)
    )
    return docs.select(F.col(key).alias("key"), "text").join(F.broadcast(drawn), "key").select("text", "label")
