"""Tables made of parts that are replaced together, in one step.

Every write goes to a folder of its own.  The pointer file ``_parts`` names, for each part of the table, the folder
that holds it, and whatever else a job must remember from the same run; replacing that one file is the commit.
So a run rewrites only the parts that it changes, and a run that stops at any point leaves the table and what
was remembered as they were.  Folders that no part needs any longer are left for the retention policy.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeward.session import shared_dir
from lakeward.sources import fs

POINTER = "_parts"
PART = "_part"

#: Keys per part of a keyed table.  Serial ids rise over time, so new rows land in the newest parts.
RANGE_WIDTH = 1 << 20


@dataclass(frozen=True)
class Parts:
    """Folder of each part, the table's schema, and what the last run remembered."""

    folders: dict[str, str]
    schema: StructType
    memory: dict[str, str]


def current_parts(spark: SparkSession, path: str) -> Parts | None:
    """The table's state, or None when it has never been written."""
    text = fs.read_text(spark, fs.join(path, POINTER))
    if text is None:
        return None
    found = json.loads(text)
    return Parts(found["folders"], StructType.fromJson(found["schema"]), found["memory"])


def read_parts(spark: SparkSession, path: str, only: Iterable[str] | None = None) -> DataFrame:
    """The rows of the whole table, or of some of its parts; no other folder is opened."""
    parts = current_parts(spark, path)
    if parts is None:
        raise FileNotFoundError(f"no table at {path}")
    chosen = parts.folders if only is None else {p: parts.folders[p] for p in only if p in parts.folders}
    if not chosen:
        return spark.createDataFrame([], parts.schema)
    return spark.read.schema(parts.schema).parquet(*[fs.join(path, folder, f"{PART}={part}") for part, folder in sorted(chosen.items())])


def replace_parts(rows: DataFrame, path: str, replaced: Iterable[str], order: str, memory: dict[str, str] | None = None) -> None:
    """Makes ``rows``, whose column ``_part`` names their part, the whole content of the parts ``replaced``.

    Parts without rows vanish, and all others stay as they are.  Rows are laid out by part and ``order`` first, so
    that each task fills few folders.
    """
    spark = rows.sparkSession
    old, folder = current_parts(spark, path), f"write-{uuid.uuid4().hex[:12]}"
    target = fs.join(path, folder)
    tasks = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    try:
        rows.repartitionByRange(tasks, PART, order).write.mode("errorifexists").partitionBy(PART).parquet(target)
    except Exception:
        fs.delete_own(spark, target)
        raise
    folders = {p: f for p, f in (old.folders if old else {}).items() if p not in set(replaced)}
    folders |= {name[len(PART) + 1 :]: folder for name, is_dir, _ in fs.list_dir(spark, target) if is_dir and name.startswith(f"{PART}=")}
    remembered = (old.memory if old else {}) | (memory or {})
    schema = rows.drop(PART).schema.jsonValue()
    fs.write_text(spark, fs.join(path, POINTER), json.dumps({"folders": folders, "schema": schema, "memory": remembered}))


def key_range(key: str, width: int = RANGE_WIDTH) -> Column:
    """The part of a keyed table that holds a key; rows without a key have a part of their own."""
    return F.coalesce(F.floor(F.col(key) / F.lit(width)).cast("string"), F.lit("none"))


def merge_into(spark: SparkSession, batch: DataFrame, path: str, key: str, range_width: int = RANGE_WIDTH) -> DataFrame:
    """Merges ``batch`` into the table at ``path`` by ``key`` and returns the table: new keys are inserted, those
    already there replaced, and all other rows stay.

    Rows with a NULL key are ignored.  Among distinct batch rows that share a key, the one ordered first by its
    other columns wins, so the result does not depend on arrival order.  The batch is computed once; only key
    ranges that it touches are read and written.
    """
    rows = batch.where(F.col(key).isNotNull())
    best = F.min(F.struct(*[F.col(c) for c in rows.columns if c != key])).alias("_best")
    settled = shared_dir(spark, "merge")
    rows.groupBy(key).agg(best).select(key, "_best.*").select(*rows.columns).withColumn(PART, key_range(key, range_width)).write.parquet(settled)
    new = spark.read.parquet(settled)
    touched = [r[0] for r in new.select(PART).distinct().collect()]
    if touched or current_parts(spark, path) is None:
        merged = new
        if current_parts(spark, path) is not None:
            kept = read_parts(spark, path, touched).withColumn(PART, key_range(key, range_width)).join(new.select(key), key, "left_anti")
            merged = kept.select(*new.columns).unionAll(new)
        replace_parts(merged, path, touched, key)
    fs.delete_own(spark, settled)
    return read_parts(spark, path)
