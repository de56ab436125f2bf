"""Session helpers: a tuned local session for development and the shared scratch folder.

Jobs never pick a machine-local temporary folder on their own.  Anything they must persist between
stages (checkpoints, lake tables of a run without an explicit root) lives under the folder the cluster
names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that matter at any scale: adaptive execution (coalescing, skew splitting, runtime broadcast
# of sides that turn out small), UTC session time, and ANSI mode left at Spark's default.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(app_name: str = "lakeward", cores: int | str = "*", shuffle_partitions: int = 8,
                  extra: dict | None = None, driver_memory: str = "8g") -> SparkSession:
    """A local session with the recommended settings, for development, tests and benchmarks."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.driver.memory"] = driver_memory
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Uses the folder the session names (``spark.checkpoint.dir``).  Only a local-mode session, whose
    executors share the driver's disk, gets a fresh temporary folder when none is named; on a
    cluster a missing setting is an error, since a machine-local folder would not be shared.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="lakeward-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set: name a folder that every executor can reach")


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run under the session's shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/lakeward-{purpose}-{uuid.uuid4().hex[:12]}"
