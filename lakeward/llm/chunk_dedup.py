"""Exact de-duplication of texts by their recipes of content-defined chunks.

A text is cut where a rolling hash of its last bytes says so, so equal passages give equal chunks
wherever they stand.  Chunks are de-duplicated to identifiers, and a text becomes the ordered list
of its chunks' identifiers (its recipe).  Only these short lists are compared between documents; the
content of a chunk travels at most once per task, to prove that its identifier stands for nothing else.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.llm.links import settled
from lakeward.llm.texts import SpanHash, Texts, map_texts, text_blocks

_WINDOW = 32  # bytes that decide on a cut
_AVERAGE = 4096
_LONGEST = 65536


def _cuts(texts: Texts) -> list[np.ndarray]:
    """Bounds of the chunks of each text."""
    marks = np.flatnonzero(SpanHash(texts.data).windows(_WINDOW) & np.uint64(_AVERAGE - 1) == 0) + _WINDOW
    found = []
    for begin, end in zip(texts.bounds[:-1], texts.bounds[1:], strict=True):
        inner = marks[np.searchsorted(marks, begin + _WINDOW) : np.searchsorted(marks, end)]
        cuts = np.concatenate([[begin], inner, [end]])
        if (gaps := np.diff(cuts)).max() > _LONGEST:
            cuts = np.concatenate([*(np.arange(a, a + g, _LONGEST) for a, g in zip(cuts, gaps, strict=False)), [end]])
        found.append(cuts)
    return found


def _identifier(chunk: memoryview, size: int) -> bytes:
    return hashlib.blake2b(chunk, digest_size=size).digest()


def chunk_contents(docs: DataFrame, text: str, size: int) -> DataFrame:
    """``chunk_id`` and ``content`` of every chunk, once per task that meets it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[bytes] = set()
        for _, texts in text_blocks(batches, "t"):
            texts = texts.single_spaced()
            data, new = memoryview(np.ascontiguousarray(texts.data)), {}
            for cuts in _cuts(texts):
                for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                    if (key := _identifier(data[a:b], size)) not in sent:
                        sent.add(key)
                        new[key] = bytes(data[a:b])
            yield pa.RecordBatch.from_arrays(
                [pa.array(new.keys(), pa.binary()), pa.array(new.values(), pa.binary())], names=["chunk_id", "content"]
            )

    return docs.select(F.col(text).cast("string").alias("t")).mapInArrow(run, "chunk_id binary, content binary")


def _verified_size(docs: DataFrame, text: str) -> int:
    """Bytes of identifier at which no two different chunks of these texts share one."""
    for size in (12, 16, 32, 64):
        clash = (
            chunk_contents(docs, text, size)
            .groupBy("chunk_id")
            .agg(F.min("content").alias("least"), F.max("content").alias("most"))
            .filter("least <> most")
        )
        if clash.isEmpty():
            return size
    raise ValueError("different chunks share a 64-byte identifier")


def duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row its ``key``, ``keep_id`` (the smallest key with an equal text), ``group_size``, ``kept``
    and ``text_sha256``.

    Texts are equal when they are identical after replacing every run of ASCII white space by one
    space; null counts as empty.  Rows that repeat a key are all reported and count in the group size.
    """
    size = _verified_size(docs, text)

    def recipes(texts: Texts) -> list:
        texts = texts.single_spaced()
        data = memoryview(np.ascontiguousarray(texts.data))
        ids = [b"".join(_identifier(data[a:b], size) for a, b in zip(c[:-1], c[1:], strict=True)) for c in _cuts(texts)]
        whole = [hashlib.sha256(data[a:b]).hexdigest() for a, b in zip(texts.bounds[:-1], texts.bounds[1:], strict=True)]
        return [pa.array(ids, pa.binary()), pa.array(whole, pa.string())]

    rows = settled(map_texts(docs, text, [key], {"recipe": "binary", "text_sha256": "string"}, recipes).toDF("k", "recipe", "text_sha256"))
    # Groups are a table of their own, so that the join below can split a text with very many copies over several tasks.
    groups = settled(rows.groupBy("recipe").agg(F.min("k").alias("least"), F.count("*").alias("copies")).filter("copies > 1"))
    keep = F.when(F.col("copies").isNull(), F.col("k")).otherwise(F.col("least"))
    return rows.join(groups, "recipe", "left").select(
        F.col("k").alias(key), keep.alias("keep_id"), F.coalesce("copies", F.lit(1).cast("long")).alias("group_size"),
        F.col("k").eqNullSafe(keep).alias("kept"), "text_sha256",
    )
