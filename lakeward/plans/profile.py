"""Approximate profiles: per-column counts and distinct estimates, and claim-loss quantiles.

Both use mergeable sketches (DataSketches HLL for distinct counts, Greenwald-Khanna summaries for
quantiles) that Spark combines partially on the map side, so a table or group of any size is
profiled in one pass without gathering its values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeward.plans.model import TABLE_ORDER
from lakeward.plans.raw import RawTables, raw_distinct

# log2 of the distinct-count sketch's register count: 2^14 registers give a relative standard error
# of about 0.8%, well inside a 5% tolerance; small cardinalities are counted exactly.  The sketch is
# one binary buffer per column, so wide tables stay cheap to aggregate.
SKETCH_LG_K = 14
# Quantile sketch accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def _sketchable(df: DataFrame, c: str):
    """Sketch input for a column: integers and text as they are, other types by their canonical text
    (a decimal's text is fixed by its value at the column's scale)."""
    t = df.schema[c].dataType
    return F.col(c) if isinstance(t, (T.LongType, T.IntegerType, T.StringType)) else F.col(c).cast("string")


def profile_table(df: DataFrame, table_name: str, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """``(table_name, column_name, rows, nulls, approx_distinct)`` for every column, in one scan."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n{i}"))
        aggs.append(F.hll_sketch_estimate(F.hll_sketch_agg(_sketchable(df, c), lg_k)).alias(f"_d{i}"))
    one = df.agg(*aggs)
    entries = ", ".join(
        f"named_struct('table_name', '{table_name}', 'column_name', '{c}', 'rows', CAST(_rows AS BIGINT), "
        f"'nulls', CAST(_n{i} AS BIGINT), 'approx_distinct', CAST(_d{i} AS BIGINT))" for i, c in enumerate(df.columns))
    return one.selectExpr(f"inline(array({entries}))")


def approx_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profiles every column of the ten raw tables: rows, NULLs and approximate distinct values."""
    tables = RawTables(spark, source_dir)
    return reduce(DataFrame.unionByName, [profile_table(tables[n], n) for n in TABLE_ORDER])


def approx_claim_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of non-negative claim losses per property type.

    A claim takes the type of its property as stored; claims on unknown properties form the
    NULL group.
    """
    s = (raw_distinct(spark, source_dir, "sinistro", ["id_sinistro", "id_imovel", "valor_prejuizo"])
         .where(F.col("valor_prejuizo").isNotNull() & (F.col("valor_prejuizo") >= 0)))
    types = raw_distinct(spark, source_dir, "imovel", ["id_imovel", "tipo"])
    j = s.join(types, "id_imovel", "left")
    q = F.percentile_approx(F.col("valor_prejuizo").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    g = j.groupBy("tipo").agg(F.count(F.lit(1)).alias("claims"), q.alias("_q"))
    return g.select("tipo", "claims", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"))
