"""Intermediate tables that survive lost executors, and components of linked documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.session import shared_dir


def settled(df: DataFrame) -> DataFrame:
    """The same rows, read back from a table under the shared checkpoint folder, so that no later step makes them again.

    A checkpoint would make them twice, to count and to save them, and save them uncompressed.
    """
    path = shared_dir(df.sparkSession, "settled")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def perhaps_among(rows: DataFrame, ids: DataFrame, key: str = "id") -> DataFrame:
    """The rows whose key may be in ``ids``, without moving any: a cheap step before an exact join.

    Keys are compared by hashes of 20 bits, so what is broadcast has at most a million rows.
    """
    code = F.xxhash64(key).bitwiseAND((1 << 20) - 1).alias("code")
    return rows.withColumn("code", code).join(F.broadcast(ids.select(code).distinct()), "code", "left_semi").drop("code")


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id that links lead to) of every id in the pairs ``a``, ``b``.

    Each round links every id to the smallest id among its neighbours and itself, first for larger
    neighbours and then for smaller ones, until all links lead straight to the smallest.  Links are
    only moved, never multiplied, and rounds grow with the logarithm of the longest chain.
    """
    edges = settled(
        links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = None
    while True:
        both = edges.unionAll(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        larger = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        moved = larger.join(smallest, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = settled(moved.unionAll(smallest.select("a", F.col("m").alias("b"))).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionAll(
        edges.select("b", "b").distinct()
    ).toDF("id", "component")
