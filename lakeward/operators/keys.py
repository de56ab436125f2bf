"""Dense, increasing integer ids for a batch of new rows, as the source's serial keys gave them.

An unpartitioned ``row_number()`` would move every row into one task, and
``monotonically_increasing_id()`` is neither dense nor independent of the partitioning.  Instead:

1. rows are range-partitioned on the order columns (a per-row tiebreak splits runs of equal keys,
   so one key holding a third of the rows still spreads over many tasks);
2. the partitioned rows are checkpointed to the shared checkpoint folder, which fixes the layout
   against recomputation after a lost executor;
3. each partition's row count gives its starting offset (a running sum over one row per partition);
4. rows are numbered inside their partition and shifted by that offset.

The ids are ``base + 1 .. base + N`` in the order of the order columns (NULLs last); rows with equal
order values take consecutive ids in an unspecified order among themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeward.session import checkpoint_dir


def assign_dense_ids(df: DataFrame, order_by: list[str], base: int = 0, id_col: str = "new_id",
                     partitions: int | None = None) -> DataFrame:
    """Adds ``id_col`` holding dense ids ``base+1 ..`` ordered by ``order_by`` (NULLs last)."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c).asc_nulls_last() for c in order_by]
    laid_out = (df.withColumn("_tie", F.monotonically_increasing_id())
                .repartitionByRange(n, *order, F.col("_tie"))
                .withColumn("_part", F.spark_partition_id())
                .checkpoint(eager=True))
    counts = laid_out.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = F.broadcast(counts.select(
        "_part", F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                            F.lit(0)).alias("_offset")))
    numbered = laid_out.withColumn("_rn", F.row_number().over(Window.partitionBy("_part").orderBy(*order, "_tie")))
    out = numbered.join(offsets, "_part").withColumn(id_col, (F.lit(base) + F.col("_offset") + F.col("_rn")).cast("bigint"))
    return out.drop("_tie", "_part", "_rn", "_offset")


def assign_serial_keys(new_rows: DataFrame, existing: DataFrame, id_col: str, order_by: list[str]) -> DataFrame:
    """Gives new rows the next serial ids after the largest ``id_col`` in ``existing``.

    The largest id in use is one aggregate (a single bound read by the driver); the new rows are
    numbered from it by ``assign_dense_ids`` in ``order_by`` order, into ``id_col``.
    """
    largest = existing.agg(F.max(id_col)).first()[0]
    return assign_dense_ids(new_rows.drop(id_col) if id_col in new_rows.columns else new_rows,
                            order_by, base=int(largest or 0), id_col=id_col)
