"""Arriving property-history files appended unchanged to the raw layer, exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeward.session import shared_dir
from lakeward.sources import fs
from lakeward.streaming.files import arriving, run_until_caught_up, table_files


def history_to_bronze(spark: SparkSession, landing_dir: str, lake_root: str, pattern: str | None = None) -> str:
    """Appends every arriving ``historico`` row, unchanged, to ``<lake_root>/bronze_stream/historico``.

    The file sink commits each micro-batch through its own log, and the checkpoint records which
    files were taken, so after a restart no row is lost or written twice.  Returns the table path.
    """
    target = fs.join(lake_root, "bronze_stream", "historico")
    writer = arriving(spark, landing_dir, "historico", pattern).writeStream.format("parquet").option("path", target)
    run_until_caught_up(writer.outputMode("append"), fs.join(lake_root, "_checkpoints", "history_to_bronze"))
    return target


def stream_history_to_bronze(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Streams the history files of ``source_dir`` into the raw layer and returns the table."""
    root = lake_root or shared_dir(spark, "lake")
    landing, names = table_files(spark, source_dir, "historico")
    return spark.read.parquet(history_to_bronze(spark, landing, root, names))


# Reference SQL (DuckDB dialect): once every file has been processed the raw table equals the input.
STREAM_HISTORY_TO_BRONZE_SQL = "SELECT id_historico, id_imovel, data_atualizacao, descricao FROM historico"
