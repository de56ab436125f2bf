"""Access to the raw tables of a source folder, with their declared raw types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeward.plans.model import SUPPLEMENTS, TABLES
from lakeward.sources.database import FolderSource


def raw(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """The declared columns of the raw table ``table`` of the source folder ``source_dir``."""
    declared = TABLES | SUPPLEMENTS
    return FolderSource(spark, source_dir, declared=declared).read(table, columns=declared[table].column_names)


def raw_distinct(spark: SparkSession, source_dir: str, table: str, columns: list[str] | None = None) -> DataFrame:
    """A raw table reduced to distinct rows, projected to ``columns`` when given.

    Raw snapshots repeat whole rows, and rows that share a table's key are exact copies.  So the
    distinct rows projected to columns that include the key are exactly the distinct projected
    rows: the projection runs first, and only the needed columns (not, say, long free text) are
    shuffled to remove the copies.
    """
    df = raw(spark, source_dir, table)
    if columns:
        missing = [k for k in (TABLES | SUPPLEMENTS)[table].keys[0] if k not in columns]
        if missing:
            raise ValueError(f"columns of {table} must include its key; missing {missing}")
        df = df.select(*columns)
    return df.distinct()


class RawTables(dict):
    """Raw tables of one source folder, each opened once per job and shared by its sub-plans.

    Sharing one DataFrame per table lets Spark reuse identical scans and exchanges inside a plan.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        super().__init__()
        self.spark = spark
        self.source_dir = source_dir

    def __missing__(self, table: str) -> DataFrame:
        df = raw(self.spark, self.source_dir, table)
        self[table] = df
        return df
