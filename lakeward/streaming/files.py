"""Reading arriving files as a stream and running a query until the arrived input is processed.

Arriving files are read with the table's declared schema, never an inferred one.  Progress (which
files were taken, and any running state) is kept in a checkpoint folder, so a stopped job started
again with the same checkpoint neither loses nor repeats input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from lakeward.plans.model import TABLES
from lakeward.sources import fs


def arriving(spark: SparkSession, landing_dir: str, table: str, pattern: str | None = None,
             max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows of ``table`` in files landing in ``landing_dir``.

    ``pattern`` selects the table's files by name (default ``<table>*.parquet``).
    """
    reader = (spark.readStream.schema(TABLES[table].schema).option("pathGlobFilter", pattern or f"{table}*.parquet"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def table_files(spark: SparkSession, source_dir: str, table: str) -> tuple[str, str]:
    """The folder in which the files of a source table arrive, and the pattern of their names.

    ``<table>.parquet`` is either one file or, as Spark writes tables, a folder of files with any names.
    """
    name = f"{table}.parquet"
    path = fs.join(source_dir, name)
    return (path, "*") if fs.is_dir(spark, path) else (source_dir, name)


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str, state_partitions: int | None = None) -> None:
    """Starts the query, processes everything that has arrived, and stops (``availableNow``).

    A stateful query keeps its state in as many partitions as the session's shuffle partitions when
    it first starts; that number is then fixed in the checkpoint.  ``state_partitions`` sets it
    for this query's first start only (the caller's session setting is restored at once); restarts
    keep whatever the checkpoint recorded.
    """
    spark = SparkSession.getActiveSession()
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key) if spark is not None and state_partitions else None
    try:
        if previous is not None:
            spark.conf.set(key, str(state_partitions))
        q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        if previous is not None:
            spark.conf.set(key, previous)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def default_state_partitions(spark: SparkSession) -> int:
    """State partitions for a new stateful query: the cluster's default parallelism."""
    return max(1, spark.sparkContext.defaultParallelism)
