"""Words that differ by one letter, and the usual form that each rarer one stands for.

A word of ten letters has some nine hundred neighbours one deletion or replacement away, nearly all of
which are no words.  So no edit is looked up in the vocabulary itself: Bloom filters over it, one for each
word length and small enough to send to every task, first rule out all but a few, and only those are
joined with the vocabulary, which removes the filters' false positives.  Insertions need no edits of their
own, as an inserted letter is a deleted one seen from the other word.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm.links import settled
from lakeward.llm.texts import LOWER, mix, text_blocks

#: Letters of words: a to z and U+00C0 to U+00FF, each one byte in Latin-1.  A to Z count as a to z.
LETTERS = np.array([*range(0x61, 0x7B), *range(0xC0, 0x100)], np.uint8)
RUN = re.compile("[a-zÀ-ÿ]+")
_GAP = re.compile("[^a-zÀ-ÿ]")

#: Filters take so many bits a word, in blocks of 64 bits of which each word sets up to four.
BITS_PER_WORD = 24
#: Blocks that are sent to tasks at once (32 MB); a larger vocabulary takes several passes.
BLOCKS_PER_PASS = 1 << 22
#: Words of this length or more share one filter.
LONGEST = 64

_CODES = np.random.default_rng(11).integers(0, 2**64, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 2**64))
#: Edits that are worked on at once.
_SLICE = 1 << 21


def _runs(text: str, size: int = 1 << 20) -> Iterator[list[str]]:
    """All words of a text, some megabyte of it at a time."""
    at = 0
    while at < len(text):
        gap = _GAP.search(text, at + size)
        end = gap.start() if gap else len(text)
        yield RUN.findall(text, at, end)
        at = end


def count_words(docs: DataFrame, text: str = "text", shortest: int = 1) -> DataFrame:
    """``word`` and its occurrences ``n`` over all texts; tasks add up their own texts before anything moves."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def flushed() -> pa.RecordBatch:
            words = [w for w in counts if len(w) >= shortest]
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([counts[w] for w in words], pa.int64())], ["word", "n"])

        for _, texts in text_blocks(batches, "t"):
            low = texts.mapped(LOWER)
            for a, b in zip(low.bounds[:-1], low.bounds[1:], strict=True):
                for words in _runs(low.data[a:b].tobytes().decode()):
                    counts.update(words)
            if len(counts) > 500_000:
                yield flushed()
                counts.clear()
        yield flushed()

    parts = docs.select(F.col(f"`{text}`").cast("string").alias("t")).mapInArrow(run, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


def _powers(n: int) -> np.ndarray:
    powers = np.full(n, _BASE, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places in ``words`` and letters (a row per word) of the words of each length, in slices of bounded size."""
    lengths = np.array([len(w) for w in words])
    for length in np.unique(lengths):
        where = np.flatnonzero(lengths == length)
        step = max(1, _SLICE // (int(length) * (len(LETTERS) + 1)))
        for i in range(0, len(where), step):
            some = where[i : i + step]
            joined = "".join(words[j] for j in some).encode("latin-1")
            yield some, np.frombuffer(joined, np.uint8).reshape(len(some), length)


class Blocks:
    """Where words lie in the filters: every length has a range of blocks in proportion to its words."""

    def __init__(self, words_by_length: dict[int, int]):
        self.sizes = np.zeros(LONGEST + 1, np.uint64)
        for length, words in words_by_length.items():
            self.sizes[length] = -(-words * BITS_PER_WORD // 64)
        self.starts = np.append(np.uint64(0), np.cumsum(self.sizes))[:-1]
        self.total = int(self.sizes.sum())

    def place(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Block and bits of each hash of a word of ``length`` letters, whose filter mustn't be empty."""
        length, h = min(length, LONGEST), mix(hashes)
        six, one = np.uint64(63), np.uint64(1)
        bits = (one << (h & six)) | (one << ((h >> np.uint64(6)) & six)) | (one << ((h >> np.uint64(12)) & six)) | (one << ((h >> np.uint64(18)) & six))
        return self.starts[length] + (h >> np.uint64(24)) % self.sizes[length], bits


def _filter_pass(spark: SparkSession, marks: DataFrame, begin: int, end: int) -> np.ndarray:
    """Blocks ``begin`` to ``end`` of the filters; words' bits are put together in Spark."""
    some = marks.filter(F.col("block").between(begin, end - 1)).groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
    blocks = np.zeros(end - begin, np.uint64)
    blocks[some["block"].to_numpy() - begin] = some["bits"].to_numpy().view(np.uint64)
    return blocks


def _probe(words: list[str], blocks: Blocks, part: np.ndarray, begin: int) -> Iterator[tuple[int, str, bool]]:
    """Edits that the filters hold: place in ``words``, the edited word, and whether a letter was deleted."""

    def held(hashes: np.ndarray, length: int) -> np.ndarray:
        if length < 1 or not blocks.sizes[min(length, LONGEST)]:
            return np.zeros(hashes.shape, bool)
        block, bits = blocks.place(hashes, length)
        inside = (block >= begin) & (block < begin + len(part))
        found = part[np.where(inside, block - np.uint64(begin), 0).astype(np.int64)]
        return inside & (found & bits == bits)

    for where, letters in _by_length(words):
        length = letters.shape[1]
        powers = _powers(length)
        terms = _CODES[letters] * powers
        sums = np.cumsum(terms, axis=1)
        whole = sums[:, -1:]
        # Of equal letters in a row, deleting the first says it all.
        first = np.ones(letters.shape, bool)
        first[:, 1:] = letters[:, 1:] != letters[:, :-1]
        without = (sums - terms) + (whole - sums) * _INVERSE
        for i, at in np.argwhere(held(without, length - 1) & first):
            word = words[where[i]]
            yield where[i], word[:at] + word[at + 1 :], True
        step = max(1, _SLICE // (len(letters) * len(LETTERS)))
        for begin_at in range(0, length, step):
            old = letters[:, begin_at : begin_at + step, None]
            rest = (whole - terms[:, begin_at : begin_at + step])[:, :, None]
            new = rest + _CODES[LETTERS] * powers[begin_at : begin_at + step, None]
            for i, at, letter in np.argwhere(held(new, length) & (LETTERS != old)):
                word, at = words[where[i]], at + begin_at
                yield where[i], word[:at] + chr(LETTERS[letter]) + word[at + 1 :], False


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All pairs of words one edit apart, both ways round: ``word``, ``n``, ``other``, ``other_n``.

    ``vocabulary`` has distinct words of ``LETTERS`` (``word``) and their counts (``n``).
    """
    spark = vocabulary.sparkSession
    length = F.least(F.length("word"), F.lit(LONGEST)).alias("length")
    blocks = Blocks({r["length"]: r["count"] for r in vocabulary.groupBy(length).count().collect()})

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, letters in _by_length(batch.column(0).to_pylist()):
                hashes = (_CODES[letters] * _powers(letters.shape[1])).sum(axis=1, dtype=np.uint64)
                block, bits = blocks.place(hashes, letters.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(block.astype(np.int64)), pa.array(bits.view(np.int64))], ["block", "bits"])

    marks = vocabulary.select("word").mapInArrow(mark, "block long, bits long")
    near = None
    for begin in range(0, blocks.total, BLOCKS_PER_PASS):
        part = spark.sparkContext.broadcast(_filter_pass(spark, marks, begin, min(blocks.total, begin + BLOCKS_PER_PASS)))

        def probe(batches: Iterator[pa.RecordBatch], part=part, begin=begin) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = list(_probe(batch.column(0).to_pylist(), blocks, part.value, begin))
                where, others, shorter = zip(*found, strict=True) if found else ((), (), ())
                chosen = batch.take(pa.array(where, pa.int64()))
                yield pa.RecordBatch.from_arrays([*chosen.columns, pa.array(others, pa.string()), pa.array(shorter, pa.bool_())], ["word", "n", "other", "shorter"])

        some = vocabulary.select("word", "n").mapInArrow(probe, "word string, n long, other string, shorter boolean")
        near = some if near is None else near.unionAll(some)
    if near is None:
        return vocabulary.select("word", "n", F.col("word").alias("other"), F.col("n").alias("other_n"))
    real = near.join(vocabulary.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other")
    there = F.struct("word", "n", "other", "other_n")
    back = F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    return real.select(F.explode(F.when(F.col("shorter"), F.array(there, back)).otherwise(F.array(there))).alias("pair")).select("pair.*")


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of the chain of ``form`` that begins at the word; chains have no loops.

    Every round replaces each root by that root's own, which halves what is left of the chains.
    """
    found = settled(forms.select("word", F.col("form").alias("root")))
    while True:
        further = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = settled(found.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        found = moved.drop("moved")
        if not moved.filter("moved").limit(1).count():
            return found


def spelling_variants(
    docs: DataFrame, text: str = "text", shortest: int = 5, least: int = 3, ratio: int = 2
) -> DataFrame:
    """Every word of at least ``shortest`` letters and ``least`` occurrences (``n``) with its usual form.

    ``form`` is the most frequent word one edit away (of equals the smallest), if it occurs at least ``ratio``
    times (2 or more) as often as the word; else it is null, as is its count ``form_n``.  ``root`` is where
    forms of forms end, the word itself if it has none.  ``n_near`` counts the words one edit away.  Null
    texts have no words.
    """
    vocabulary = settled(count_words(docs, text, shortest).filter(F.col("n") >= least))
    best = near_words(vocabulary).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best")
    )
    usual = -F.col("best.less") >= ratio * F.col("n")
    words = settled(
        vocabulary.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(usual, F.col("best.other")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n"),
        )
    )
    ends = roots(words.filter(F.col("form").isNotNull()))
    return words.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
