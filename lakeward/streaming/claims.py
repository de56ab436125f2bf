"""Arriving claim files: curated on arrival, and summed per loss day.

Per-day totals must count a claim keyed in long after its loss day, so no watermark may drop late
rows.  Instead of streaming state that would grow with every claim ever seen, the rows seen so far
are kept as a lake table split by loss month, and each micro-batch touches only the months and
days it brings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.functions import non_negative, round_sum
from lakeward.plans.curated import build_claims
from lakeward.session import checkpoint_dir, shared_dir
from lakeward.sources import fs
from lakeward.sources.parts import PART, current_parts, merge_into, read_parts, replace_parts
from lakeward.streaming.files import arriving, run_until_caught_up, table_files


# Width, in days, of the folders the totals table is split into for in-place merges: about a year.
DAY_RANGE = 366


def claims_to_silver(spark: SparkSession, landing_dir: str, lake_root: str, pattern: str | None = None) -> str:
    """Curates every arriving claim (negative losses blanked, amounts at decimal(15,2)) and appends it
    to ``<lake_root>/silver_stream/sinistro`` exactly once.  Returns the table path."""
    target = fs.join(lake_root, "silver_stream", "sinistro")
    curated = build_claims(arriving(spark, landing_dir, "sinistro", pattern))
    writer = curated.writeStream.format("parquet").option("path", target).outputMode("append")
    run_until_caught_up(writer, fs.join(lake_root, "_checkpoints", "claims_to_silver"))
    return target


def stream_claims_to_silver(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Streams the claim files of ``source_dir`` into the curated claim table and returns it."""
    root = lake_root or shared_dir(spark, "lake")
    landing, names = table_files(spark, source_dir, "sinistro")
    return spark.read.parquet(claims_to_silver(spark, landing, root, names))


def claim_daily_totals(spark: SparkSession, landing_dir: str, lake_root: str, pattern: str | None = None) -> str:
    """Maintains ``<lake_root>/streams/claim_daily_totals``: per loss day, distinct claim rows and
    their non-negative losses.  Repeated rows count once, however late they arrive.  Returns its path.

    The claims seen so far live in the lake (``streams/claims_seen``, id, day and amount in a part for each loss month),
    not in streaming state, so memory does not grow with the history, nor does the number of folders with that of
    batches.  Each micro-batch adds its claims to the months that it touches, recounts just its days, and merges them
    into the totals by day.  A replayed batch finds its claims there and counts the same.
    """
    seen_path = fs.join(lake_root, "streams", "claims_seen")
    totals_path = fs.join(lake_root, "streams", "claim_daily_totals")
    cols = ["id_sinistro", "data_ocorrencia", "valor_prejuizo"]

    def publish(batch: DataFrame, _epoch: int) -> None:
        s = batch.sparkSession
        month = F.date_format("data_ocorrencia", "yyyyMM").alias(PART)
        checkpoint_dir(s)
        new = batch.where(F.col("data_ocorrencia").isNotNull()).select(*cols, month).distinct().checkpoint(eager=True)
        months = [r[0] for r in new.select(PART).distinct().collect()]
        if not months:
            return
        seen = new if current_parts(s, seen_path) is None else read_parts(s, seen_path, months).select(*cols, month).unionAll(new).distinct()
        replace_parts(seen, seen_path, months, "id_sinistro")
        days = new.select("data_ocorrencia").distinct()
        recount = (read_parts(s, seen_path, months).join(days, "data_ocorrencia", "left_semi").groupBy(F.col("data_ocorrencia").alias("day"))
                   .agg(F.count(F.lit(1)).cast("bigint").alias("claims"),
                        round_sum(F.sum(non_negative("valor_prejuizo"))).alias("total_prejuizo"))
                   .withColumn("day_number", F.unix_date("day").cast("long")))
        merge_into(s, recount, totals_path, "day_number", range_width=DAY_RANGE)

    writer = arriving(spark, landing_dir, "sinistro", pattern).writeStream.foreachBatch(publish)
    run_until_caught_up(writer, fs.join(lake_root, "_checkpoints", "claim_daily_totals"))
    return totals_path


def stream_claim_daily_totals(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Streams the claim files of ``source_dir`` into per-day totals and returns them."""
    root = lake_root or shared_dir(spark, "lake")
    landing, names = table_files(spark, source_dir, "sinistro")
    path = claim_daily_totals(spark, landing, root, names)
    if current_parts(spark, path) is None:
        return spark.createDataFrame([], "day date, claims bigint, total_prejuizo decimal(38,2)")
    return read_daily_totals(spark, path)


def read_daily_totals(spark: SparkSession, path: str) -> DataFrame:
    """The per-day claim totals table: ``day, claims, total_prejuizo``."""
    return read_parts(spark, path).select("day", "claims", "total_prejuizo")


# Reference SQL (DuckDB dialect): the day totals once every claim file has been processed.
CLAIM_DAILY_TOTALS_SQL = """
SELECT data_ocorrencia AS day, count(*) AS claims,
       CAST(round(coalesce(sum(CASE WHEN valor_prejuizo >= 0 THEN valor_prejuizo END), 0), 2) AS DECIMAL(38,2))
         AS total_prejuizo
FROM (SELECT DISTINCT * FROM sinistro) WHERE data_ocorrencia IS NOT NULL GROUP BY 1
"""
