"""Ready-made jobs over a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm.chunk_dedup import duplicate_groups
from lakeward.llm.decontamination import find_leaks
from lakeward.llm.jaccard_join import near_duplicates
from lakeward.llm.labels import fold, sample_labelled
from lakeward.llm.language_model import score_texts
from lakeward.llm.license_scan import scan_licenses
from lakeward.llm.packing import pack, pieces
from lakeward.llm.page_text import extract_pages
from lakeward.llm.quality import QualityModel, score_quality, train_quality
from lakeward.llm.tokens import Tokenizer
from lakeward.llm.toxicity import score_toxicity, train_toxicity
from lakeward.llm.web_archive import look_up, write_archives
from lakeward.session import shared_dir

#: Labelled documents that a classifier is fitted on, at most.
TRAINING_DOCUMENTS = 16_000


def short_batches(spark: SparkSession) -> None:
    """Send texts to Python a few megabytes at a time: rows are long here, and Spark's batches are counted in rows."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    short_batches(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _training(spark: SparkSession, folder: str, docs: DataFrame, label: str) -> DataFrame:
    """Labelled documents outside the held-out fold."""
    labels = _table(spark, folder, "labels").filter(fold("doc_id", 5) != 0)
    return sample_labelled(docs, labels, label, TRAINING_DOCUMENTS)


def _predictions(scored: DataFrame, threshold: float) -> DataFrame:
    return scored.select(
        "doc_id",
        (fold("doc_id", 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels outside one fold in five."""
    docs = _table(spark, folder, "documents")
    model = train_toxicity(_training(spark, folder, docs, "toxic"))
    return _predictions(score_toxicity(docs, model, ["doc_id"]), 0.5)


def quality_model(spark: SparkSession, folder: str, docs: DataFrame) -> QualityModel:
    return train_quality(_training(spark, folder, docs, "quality"))


#: Score from which a document is good enough to keep.
QUALITY_THRESHOLD = 0.3


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from the labels outside one fold in five."""
    docs = _table(spark, folder, "documents")
    return _predictions(score_quality(docs, quality_model(spark, folder, docs), ["doc_id"]), QUALITY_THRESHOLD)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays of its text."""
    return duplicate_groups(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the passage."""
    return find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the smallest document that it is a near copy of, directly or through others."""
    return near_duplicates(_table(spark, folder, "documents"))


def tokenizer() -> Tokenizer:
    """The byte-level BPE in the folder that ``TOKENIZER_DIR`` names."""
    return Tokenizer.load(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its place in the training sequences."""
    return pack(pieces(_table(spark, folder, "documents"), tokenizer()))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract_pages(_table(spark, folder, "pages"), ["page_id", "url"])


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to an archive and read their captures back through its index."""
    pages = _table(spark, folder, "pages")
    root = shared_dir(spark, "archive")
    return look_up(write_archives(pages, root), root, pages.select("url"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document, learnt from those outside one fold in seven."""
    return score_texts(_table(spark, folder, "documents"), fold("doc_id", 7) == 2)


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document states, with where the best known phrases stand and how sure the statements are."""
    found = scan_licenses(_table(spark, folder, "documents"), ["doc_id"])
    phrases = F.filter("licenses", lambda d: d.phrase)
    starts = F.transform(phrases, lambda d: d.first)

    def labels(detections: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(detections, lambda d: d.label))), ",")

    doubt = F.aggregate("licenses", F.lit(1.0), lambda left, d: left * (1 - d.confidence))
    return found.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(F.col("licenses")).alias("labels"),
        (1 - doubt).alias("score"),
    )
