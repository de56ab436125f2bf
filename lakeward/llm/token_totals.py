"""Token totals by source, language and tokenizer version, kept current by signed changes.

Every batch of inserted, deleted and revised documents is reduced to the amounts by which it moves
the totals, and committed under its own id.  Totals are the sum of the committed batches, so nothing
is counted again when documents change, and a batch that is applied twice counts once.  From time to time
the batches so far are folded into one table of sums, so that totals read few files however many batches came.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm.tokens import Tokenizer
from lakeward.sources import fs

_KEYS = ("source", "lang", "tokenizer")

#: Batches that may lie beside the table of sums before they are folded into it.
OPEN_BATCHES = 50


def count_tokens(docs: DataFrame, tokenizer: Tokenizer, keep: list[str], text: str = "text") -> DataFrame:
    """The ``keep`` columns, ``tokenizer`` (its version) and ``tokens``; null counts as empty."""
    inner = docs.select(*(F.col(k).alias(f"k{i}") for i, k in enumerate(keep)), F.col(text).cast("string").alias("t"))
    schema = inner.drop("t").withColumn("tokens", F.lit(0).cast("long")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pa.array([tokenizer.count(t.as_py()) for t in batch.columns[-1]], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], counts], names=schema.names)

    counted = inner.mapInArrow(run, schema).toDF(*keep, "tokens")
    return counted.withColumn("tokenizer", F.lit(tokenizer.version))


def apply_batch(spark: SparkSession, root: str, batch_id: str, changes: DataFrame) -> None:
    """Add one batch to the totals under ``root``; does nothing when the batch is already committed.

    ``changes`` has ``source``, ``lang``, ``tokenizer``, ``tokens`` and ``sign``: 1 for a document
    (version) that now counts, -1 for one that no longer does.  A revised document is both: its old
    count with -1 and its new one with 1.  A batch becomes visible by one small file, so a stopped
    run leaves the totals as they were.
    """
    marker = f"{root}/committed/{batch_id}"
    if fs.exists(spark, marker):
        return
    folder = f"moved-{uuid.uuid4().hex}"
    _summed(changes, F.sum("sign"), F.sum(F.col("sign") * F.col("tokens"))).write.parquet(f"{root}/{folder}")
    fs.mkdirs(spark, f"{root}/committed")
    fs.write_text(spark, marker, folder)
    if len(_state(spark, root)[1]) > OPEN_BATCHES:
        fold_batches(spark, root)


def _summed(rows: DataFrame, documents: Column, tokens: Column) -> DataFrame:
    return rows.groupBy(*_KEYS).agg(documents.alias("documents"), tokens.alias("tokens"))


def _state(spark: SparkSession, root: str) -> tuple[dict, list[str]]:
    """The table of sums with the batches that it holds, and the committed batches beside it."""
    sums = json.loads(fs.read_text(spark, f"{root}/sums") or '{"folder": null, "batches": []}')
    held = set(sums["batches"])
    return sums, [name for name, _, _ in fs.list_dir(spark, f"{root}/committed") if name[0] != "." and not name.endswith(".tmp") and name not in held]


def _sum(spark: SparkSession, root: str, sums: dict, batches: list[str]) -> DataFrame:
    folders = [fs.read_text(spark, f"{root}/committed/{name}") for name in batches] + [sums["folder"]] * bool(sums["folder"])
    if not folders:
        return spark.createDataFrame([], "source string, lang string, tokenizer string, documents bigint, tokens bigint")
    rows = _summed(spark.read.parquet(*(f"{root}/{folder}" for folder in folders)), F.sum("documents"), F.sum("tokens"))
    return rows.filter("documents <> 0 or tokens <> 0")


def fold_batches(spark: SparkSession, root: str) -> None:
    """Replace the table of sums by one that also holds the batches beside it.

    One small file names the table and its batches, so totals stay the same before, during and after.
    """
    sums, batches = _state(spark, root)
    folder = f"sums-{uuid.uuid4().hex}"
    _sum(spark, root, sums, batches).write.parquet(f"{root}/{folder}")
    fs.write_text(spark, f"{root}/sums", json.dumps({"folder": folder, "batches": sums["batches"] + batches}))


def totals(spark: SparkSession, root: str) -> DataFrame:
    """``source``, ``lang``, ``tokenizer``, ``documents`` and ``tokens``, without groups that are empty again."""
    return _sum(spark, root, *_state(spark, root))
