"""The lake: versioned whole-table snapshots, clustered layouts and file manifests.

A lake table lives at ``<root>/<layer>/<table>/``.  Each write goes to a new folder
``snap-<stamp>-<id>/`` and, only once every file is committed, the small pointer file ``_current``
is replaced atomically to name it.  Readers resolve the pointer, so a failed or interrupted write
leaves the previous snapshot readable.  Older snapshot folders are left for the operator's
retention policy; jobs never delete data they did not write in the same run.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakeward.sources import fs

POINTER = "_current"


@dataclass(frozen=True)
class Snapshot:
    table: str
    path: str
    rows: int
    written: bool = True


def table_dir(root: str, layer: str, table: str) -> str:
    return fs.join(root, layer, table)


def current_snapshot(spark: SparkSession, root: str, layer: str, table: str) -> str | None:
    """The folder of the live snapshot of a lake table, or None when it has never been written."""
    name = fs.read_text(spark, fs.join(table_dir(root, layer, table), POINTER))
    return fs.join(table_dir(root, layer, table), name.strip()) if name else None


def lake_scan(spark: SparkSession, root: str, layer: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Reads the live snapshot of a lake table addressed by layer and name."""
    path = current_snapshot(spark, root, layer, table)
    if path is None:
        raise FileNotFoundError(f"no snapshot of {layer}/{table} under {root}")
    return spark.read.format(fmt).load(path)


def write_snapshot(df: DataFrame, root: str, layer: str, table: str, fmt: str = "parquet",
                   partition_by: list[str] | None = None) -> Snapshot:
    """Writes ``df`` as a new, not yet current, snapshot folder of a lake table.

    The row count is observed while the rows are written, so no second pass reads them back.
    """
    spark = df.sparkSession
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    name = f"snap-{stamp}-{uuid.uuid4().hex[:8]}"
    path = fs.join(table_dir(root, layer, table), name)
    counted = Observation(f"rows-{name}")
    writer = df.observe(counted, F.count(F.lit(1)).alias("rows")).write.format(fmt).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    try:
        writer.save(path)
    except Exception:
        fs.delete_own(spark, path)
        raise
    return Snapshot(table, path, int(counted.get.get("rows", 0)))


def commit_snapshot(spark: SparkSession, root: str, layer: str, snap: Snapshot) -> None:
    """Makes a written snapshot the current one, in a single atomic pointer replacement."""
    fs.write_text(spark, fs.join(table_dir(root, layer, snap.table), POINTER), snap.path.rstrip("/").rsplit("/", 1)[-1])


def snapshot_overwrite(df: DataFrame, root: str, layer: str, table: str, fmt: str = "parquet",
                       skip_empty: bool = False, partition_by: list[str] | None = None) -> Snapshot:
    """Creates or wholly replaces a lake table with ``df``.

    The new snapshot is written beside the old one and becomes current only after the write
    commits.  With ``skip_empty`` an empty frame writes nothing and the previous snapshot (if any)
    stays current.  Returns where the snapshot lives and how many rows it holds.
    """
    spark = df.sparkSession
    if skip_empty and df.isEmpty():
        return Snapshot(table, current_snapshot(spark, root, layer, table) or "", 0, written=False)
    snap = write_snapshot(df, root, layer, table, fmt, partition_by)
    commit_snapshot(spark, root, layer, snap)
    return snap


# Rows per written file in clustered layouts; a task with more rows rolls over to a new file, so
# file sizes stay bounded however few tasks write a large table.
MAX_ROWS_PER_FILE = 5_000_000


def clustered_write(df: DataFrame, path: str, partition_by: list[str], sort_by: list[str],
                    fmt: str = "parquet", tasks: int | None = None, max_rows_per_file: int = MAX_ROWS_PER_FILE) -> None:
    """Writes ``df`` split into folders by ``partition_by`` and sorted by ``sort_by`` inside each file.

    Rows are range-partitioned on ``partition_by + sort_by`` first, so each task writes a
    contiguous slice (few folders) and file min/max statistics on the sort columns are tight; a
    read filtered on the folder columns touches only those folders and a range filter on the sort
    columns skips row groups.  ``tasks`` defaults to the larger of the default parallelism and the
    shuffle partition count.
    """
    spark = df.sparkSession
    keys = list(partition_by) + list(sort_by)
    n = tasks or max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    laid_out = df.repartitionByRange(n, *[F.col(k).asc_nulls_last() for k in keys]).sortWithinPartitions(*keys)
    (laid_out.write.format(fmt).mode("errorifexists").option("maxRecordsPerFile", str(max_rows_per_file))
     .partitionBy(*partition_by).save(path))


#: Bits of each column that go into the interleaved order: 16 levels.
_LEVEL_BITS = 4


def interleaved_write(df: DataFrame, path: str, columns: dict[str, Column], tasks: int | None = None, max_rows_per_file: int = MAX_ROWS_PER_FILE) -> None:
    """Writes ``df`` once, laid out so that a lookup by any one of several columns skips most files.

    ``columns`` maps names to numbers or dates to look up by.  Each is cut into 16 levels with about as many rows; rows are
    ordered by the levels' interleaved bits, the highest of all columns first, and every file holds a stretch of that
    order.  So each file has a narrow range of every column, and its minimum and maximum rule it out.
    """
    spark = df.sparkSession
    numbered = df.withColumns({f"_{name}": value.cast("long") for name, value in columns.items()})
    cuts = numbered.agg(*[F.percentile_approx(f"_{name}", [i / 16 for i in range(1, 16)], 10_000).alias(name) for name in columns]).first()
    order = F.lit(0).cast("long")
    levels = [sum(((F.col(f"_{name}") >= F.lit(cut)).cast("int") for cut in sorted(set(cuts[name] or []))), F.lit(0)) for name in columns]
    levels = [F.coalesce(level, F.lit(0)) for level in levels]
    for bit in reversed(range(_LEVEL_BITS)):
        for level in levels:
            order = order * 2 + F.shiftright(level, bit).bitwiseAND(F.lit(1))
    n = tasks or max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    keys = ["_order", *[f"_{name}" for name in columns]]
    laid_out = numbered.withColumn("_order", order).repartitionByRange(n, *keys).sortWithinPartitions(*keys).select(*df.columns)
    laid_out.write.mode("errorifexists").option("maxRecordsPerFile", str(max_rows_per_file)).parquet(path)


def file_manifest(spark: SparkSession, directory: str) -> DataFrame:
    """Lists the data files of a folder, sorted by path: ``path`` and ``length`` in bytes.

    Hidden and bookkeeping files (names starting with ``.`` or ``_``) are not data and are left
    out.  Raises FileNotFoundError when the folder is missing or holds no data file.
    """
    if not fs.exists(spark, directory):
        raise FileNotFoundError(directory)
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "false").load(directory)
             .select("path", "length").orderBy("path"))
    if files.isEmpty():
        raise FileNotFoundError(f"no data files in {directory}")
    return files
