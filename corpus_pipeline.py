"""From raw documents to packed training sequences, in five stages.

Every stage takes the session, the documents that the stage before kept, and the folder with the
tables that it learns from or compares with.  All but the last return documents with all their columns.
The first stage gives every row a ``row_key`` of its own, which replaces any column of that name, and the
others tell rows apart by it: a ``doc_id`` may be null or repeated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm import queries
from lakeward.llm.chunk_dedup import duplicate_groups
from lakeward.llm.decontamination import find_leaks, without_leaks
from lakeward.llm.jaccard_join import near_duplicates
from lakeward.llm.packing import pack, pieces
from lakeward.llm.quality import score_quality
from lakeward.session import shared_dir


ROW = "row_key"


def with_row_keys(docs: DataFrame) -> DataFrame:
    """The documents with a unique ``row_key``, which is settled once they are written."""
    return docs.withColumn(ROW, F.monotonically_increasing_id())


def _first_of_each(docs: DataFrame, groups: DataFrame, group: str) -> DataFrame:
    """Of each group the document with the smallest ``doc_id``, null last, and among those the smallest row key."""
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)
    first = groups.select(ROW, group).join(docs.select(ROW, "doc_id"), ROW).groupBy(group).agg(F.min(order).alias("first"))
    return docs.join(first.select(f"first.{ROW}"), ROW, "left_semi").select(*docs.columns)


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = queries.quality_model(spark, folder, docs)
    score = "score"
    while score.lower() in (name.lower() for name in docs.columns):
        score += "_"
    scored = score_quality(docs, model, docs.columns, score=score)
    return with_row_keys(scored.filter(F.col(score) >= queries.QUALITY_THRESHOLD).drop(score))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with equal texts."""
    queries.short_batches(spark)
    return _first_of_each(docs, duplicate_groups(docs, ROW), "keep_id")


def dissimilar_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    queries.short_batches(spark)
    return _first_of_each(docs, near_duplicates(docs, ROW), "component_id")


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark passages."""
    queries.short_batches(spark)
    return without_leaks(docs, find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), ROW), ROW)


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' pieces, by ``doc_id`` and ``row_key``, with their places in the training sequences."""
    queries.short_batches(spark)
    named = docs.select(F.struct("doc_id", ROW).alias("document"), "text")
    packed = pack(pieces(named, queries.tokenizer(), "document"), "document")
    return packed.select("document.*", *(c for c in packed.columns if c != "document"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", good_documents),
    ("exact duplicates", distinct_documents),
    ("near duplicates", dissimilar_documents),
    ("benchmark passages", uncontaminated_documents),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table; each stage's result is a Parquet table that the next one reads."""
    root = shared_dir(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
