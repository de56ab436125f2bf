"""A keyed table of each property's latest inspection, kept current as inspections arrive.

The stream keeps, per property, the best inspection seen so far (latest date, then largest id) in
the state store: one row per property, however many inspections arrive.  Each micro-batch carries
the properties whose best inspection changed; they replace their rows in the keyed lake table,
which is split by ranges of property ids so that only the ranges holding changed properties are
rewritten.  An old inspection arriving late never beats a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.session import shared_dir
from lakeward.sources import fs
from lakeward.sources.parts import current_parts, merge_into, read_parts
from lakeward.streaming.files import arriving, default_state_partitions, run_until_caught_up, table_files

_COLUMNS = "id_imovel bigint, id_vistoria bigint, data_vistoria date, descricao string"


def latest_inspection_upsert(spark: SparkSession, landing_dir: str, lake_root: str, pattern: str | None = None) -> str:
    """Maintains ``<lake_root>/streams/latest_inspection`` keyed by ``id_imovel``; returns its path."""
    target = fs.join(lake_root, "streams", "latest_inspection")
    rows = arriving(spark, landing_dir, "vistoria", pattern).where(
        F.col("id_imovel").isNotNull() & F.col("data_vistoria").isNotNull())
    best = (rows.groupBy("id_imovel").agg(F.max(F.struct("data_vistoria", "id_vistoria", "descricao")).alias("b"))
            .select("id_imovel", "b.id_vistoria", "b.data_vistoria", "b.descricao"))

    def upsert(batch: DataFrame, _epoch: int) -> None:
        merge_into(batch.sparkSession, batch, target, "id_imovel")

    writer = best.writeStream.outputMode("update").foreachBatch(upsert)
    run_until_caught_up(writer, fs.join(lake_root, "_checkpoints", "latest_inspection"), default_state_partitions(spark))
    return target


def stream_latest_inspection_upsert(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Streams the inspection files of ``source_dir`` into the keyed latest-inspection table."""
    root = lake_root or shared_dir(spark, "lake")
    landing, names = table_files(spark, source_dir, "vistoria")
    path = latest_inspection_upsert(spark, landing, root, names)
    if current_parts(spark, path) is None:
        return spark.createDataFrame([], _COLUMNS)
    return read_parts(spark, path)
