"""Connected components of ids linked through shared keys, as iterated joins and aggregates.

Ids that share a key value (a tax id, an e-mail address) are linked; components are the sets of ids
connected through chains of such links.  Links are never materialised as pairs: each round, every
key takes the smallest label among its ids and every id takes the smallest label among its keys,
followed by one pointer-jumping step (an id adopts the label of its label, and hands a smaller label
on to the id that its old label names), which shortens long chains.  Labels only decrease, so each component converges to its smallest id.

Each round is a handful of shuffles over the membership table, aggregated before joining; the
labels are checkpointed to the shared checkpoint folder every round to cut the lineage and to
survive lost executors.  Rounds stop when no label changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.session import checkpoint_dir


def connected_components(memberships: DataFrame, id_col: str = "id", key_col: str = "key") -> DataFrame:
    """Components of ids linked by shared keys: ``(id, component)`` for every id with a key.

    ``component`` is the smallest id of the component.  Rows with a NULL id or key are ignored.
    """
    checkpoint_dir(memberships.sparkSession)
    m = (memberships.where(F.col(id_col).isNotNull() & F.col(key_col).isNotNull())
         .select(F.col(id_col).alias("id"), F.col(key_col).alias("key")).distinct().checkpoint(eager=True))
    labels = m.select("id").distinct().withColumn("label", F.col("id")).checkpoint(eager=True)
    while True:
        key_min = m.join(labels, "id").groupBy("key").agg(F.min("label").alias("key_label"))
        via_keys = m.join(key_min, "key").groupBy("id").agg(F.min("key_label").alias("cand"))
        step = (labels.join(via_keys, "id", "left")
                .select("id", F.col("label").alias("_old"), F.least("label", F.coalesce("cand", "label")).alias("label")))
        # An id that moves to a smaller label takes the id named by its old label along.
        told = step.where("label < _old").select(F.col("_old").alias("_of"), F.col("label").alias("_hop"))
        hop = step.select(F.col("id").alias("_of"), F.col("label").alias("_hop")).unionAll(told).groupBy("_of").agg(
            F.min("_hop").alias("_hop"))
        step = (step.join(hop, step.id == hop._of, "left")
                .select("id", "_old", F.least("label", F.coalesce("_hop", "label")).alias("label")))
        jumped = (step.join(hop, step.label == hop._of, "left")
                  .select("id", "_old", F.least("label", F.coalesce("_hop", "label")).alias("label"))
                  .checkpoint(eager=True))
        changed = jumped.where(F.col("label") != F.col("_old")).limit(1).count()
        labels = jumped.drop("_old")
        if changed == 0:
            return labels.select(F.col("id").alias(id_col), F.col("label").alias("component"))
