"""Near-duplicate documents by the Jaccard similarity of their word shingles, with nothing missed.

Two similar sets must share tokens in their prefixes under one global order, rare tokens first.  How
long a prefix is depends on what it costs: a document whose prefix holds frequent shingles takes a
longer one and asks for as many more shared tokens before it is compared (adaptive multi-match
prefixes).

Large groups of copies never become all their pairs.  Equal sets are one representative from the
start.  Then every document is compared with one leader among those it shares tokens with, and only
documents that these links leave in different components are compared with each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeward.llm.links import components, perhaps_among, settled
from lakeward.llm.texts import LOWER, SpanHash, Texts, map_texts, mix, text_blocks

SHINGLE = 5
PERCENT = 75
_FACTORS = mix(np.arange(1, 2 * SHINGLE + 1, dtype=np.uint64)) | np.uint64(1)

_COUNTED = 4 << 20  # shingles whose frequent ones are counted together in a task
_FREQUENT = 2  # documents among those that make a shingle frequent
_MAX_FREQUENT = 500_000  # frequent shingles known to every task
_MOST_SHARED = 8  # longest multi-match prefix
_COMPARE = 20  # cost of comparing two documents, in prefix tokens
_MARKS = [f"mark{i}" for i in range(8)]


def shingle_sets(texts: Texts) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's shingles of five words, in ASCII lower case.

    A text with fewer words is one shingle; a text without words has none.
    """
    texts = texts.mapped(LOWER)
    starts, ends, bounds = texts.words()
    words = SpanHash(texts.data)(starts, ends)
    n = max(0, len(words) - SHINGLE + 1)
    whole = np.zeros(n, np.uint64)
    for j in range(SHINGLE):
        whole += words[j : n + j] * _FACTORS[j]
    whole = mix(whole)
    found = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if b - a >= SHINGLE:
            found.append(np.unique(whole[a : b - SHINGLE + 1]))
        elif b > a:
            short = (words[a:b] * _FACTORS[b - a : 2 * (b - a)]).sum(dtype=np.uint64) + np.uint64(b - a)
            found.append(mix(np.array([short], np.uint64)))
        else:
            found.append(np.zeros(0, np.uint64))
    return found


def parity_marks(tokens: np.ndarray) -> np.ndarray:
    """For each of 512 buckets whether it has an odd number of a set's tokens, as eight integers.

    Sets differ in at least as many tokens as their marks differ in bits.
    """
    odd = np.bincount(tokens >> np.uint64(55), minlength=512) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _signed_sets(texts: Texts) -> list:
    """The size, a 128-bit signature and the parity marks of each text's set."""
    sets = shingle_sets(texts)
    parities = np.array([parity_marks(s) for s in sets]).reshape(-1, len(_MARKS))
    marks = [np.array([mix(s ^ np.uint64(salt)).sum(dtype=np.uint64) for s in sets], np.uint64) for salt in (0x51, 0xA7)]
    return [pa.array([len(s) for s in sets], pa.int64()), *(pa.array(m.view(np.int64)) for m in marks), *(pa.array(column) for column in parities.T.copy())]


def _frequent_shingles(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles and in about how many documents they occur; at most ``_MAX_FREQUENT``.

    The counts only choose the order of tokens and the lengths of prefixes, never what is found.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def counted() -> pa.RecordBatch:
            tokens, times = np.unique(np.concatenate(held), return_counts=True)
            often = times >= _FREQUENT
            held.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(tokens[often].view(np.int64)), pa.array(times[often])], names=["token", "docs"]
            )

        for _, texts in text_blocks(batches, "t"):
            held += shingle_sets(texts)
            if sum(map(len, held)) > _COUNTED:
                yield counted()
        if held:
            yield counted()

    rows = (
        docs.select("t").mapInArrow(run, "token bigint, docs bigint")
        .groupBy("token").agg(F.sum("docs").alias("docs"))
        .orderBy(F.desc("docs"), "token").limit(_MAX_FREQUENT).toArrow()
    )
    tokens = rows["token"].to_numpy().view(np.uint64)
    order = np.argsort(tokens)
    return tokens[order], rows["docs"].to_numpy()[order]


def prefix(tokens: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, int]:
    """The prefix of a set and how many of its tokens a similar set must share.

    ``docs`` says in how many documents each token is known to occur; 1 for the rare ones.
    """
    order = np.argsort(docs, kind="stable")  # the tokens are sorted, which settles ties
    least = len(tokens) - -(-PERCENT * len(tokens) // 100) + 1
    most = min(_MOST_SHARED, len(tokens) - least + 1)
    others = np.cumsum(docs[order[: least + most - 1]] - 1)[least - 1 :]
    shared = np.arange(1, most + 1)
    best = int(np.argmin(others * (1 + _COMPARE / shared) + shared))
    return tokens[order[: least + best]], best + 1


def _prefixes(docs: DataFrame, frequent: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``token``, ``id`` and ``packed`` for every prefix token of every document.

    There are many such rows and most are soon dropped, so what else they say is one number: see ``_unpacked``.
    """
    known = docs.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = known.value
        for batch, texts in text_blocks(batches, "t"):
            sets = shingle_sets(texts)
            sizes = np.array([len(s) for s in sets])
            tokens = np.concatenate(sets)
            docs_with = np.ones(len(tokens), np.int64)
            if len(keys):
                at = np.minimum(np.searchsorted(keys, tokens), len(keys) - 1)
                hit = keys[at] == tokens
                docs_with[hit] = counts[at[hit]]
            cuts = np.cumsum(sizes)[:-1]
            found = [prefix(s, d) if len(s) else (s, 0) for s, d in zip(sets, np.split(docs_with, cuts), strict=True)]
            times = [len(p) for p, _ in found]
            place = np.arange(sum(times)) - np.repeat(np.cumsum([0, *times[:-1]]), times)
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            packed = (np.repeat(sizes, times).astype(np.int64) << 34) | (place << 4) | np.repeat(np.array([n for _, n in found], np.int64), times)
            columns = [np.concatenate([p for p, _ in found]).view(np.int64), np.repeat(ids, times), packed]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["token", "id", "packed"])

    return docs.mapInArrow(run, "token bigint, id bigint, packed bigint")


def _unpacked(rows: DataFrame) -> DataFrame:
    """The set's ``size``, the tokens that must be ``shared`` (under 16) and the token's ``place`` in the prefix."""
    parts = {"size": "packed >> 34", "shared": "packed & 15", "place": "(packed >> 4) & 1073741823"}
    return rows.withColumns({name: F.expr(part).cast("int") for name, part in parts.items()}).drop("packed")


def set_sketch(tokens: np.ndarray) -> bytes:
    """How many tokens of a set fall into each of about as many buckets as it has tokens."""
    bits = max(3, len(tokens).bit_length() - 1)
    return np.minimum(255, np.bincount(tokens >> np.uint64(64 - bits), minlength=1 << bits)).astype(np.uint8).tobytes()


def most_in_common(x: bytes, y: bytes) -> int:
    """No two sets with these sketches share more tokens than this."""
    a, b = (np.frombuffer(s, np.uint8).astype(np.int64) for s in (x, y))
    if max(a.max(), b.max()) == 255:  # a full bucket may hold more than it says
        return 1 << 62
    size = min(len(a), len(b))
    return int(np.minimum(a.reshape(size, -1).sum(axis=1), b.reshape(size, -1).sum(axis=1)).sum())


def _compared(pairs: DataFrame, docs: DataFrame, test: Callable[[pa.RecordBatch], list[bool]]) -> DataFrame:
    """The pairs ``a``, ``b`` that pass a test of what ``docs`` (``id`` and one more column) has on both."""
    both = pairs.join(docs.toDF("a", "t"), "a").join(docs.toDF("b", "u"), "b").select("a", "b", "t", "u")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(["a", "b"]).filter(pa.array(test(batch), pa.bool_()))

    return both.mapInArrow(run, "a bigint, b bigint").distinct()


def _enough(common: int, x: int, y: int) -> bool:
    return 100 * common >= PERCENT * (x + y - common)


def _may_be_similar(batch: pa.RecordBatch) -> list[bool]:
    pairs = zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)
    return [_enough(min(most_in_common(x, y), len_x := int(sum(x)), len_y := int(sum(y))), len_x, len_y) for x, y in pairs]


def _are_similar(batch: pa.RecordBatch) -> list[bool]:
    found = []
    for pair in zip(batch.column(2), batch.column(3), strict=True):
        x, y = shingle_sets(Texts.of([text.as_py() for text in pair]))
        found.append(_enough(len(np.intersect1d(x, y, assume_unique=True)), len(x), len(y)))
    return found


def _similar(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets are similar enough.

    Small sketches rule out nearly all others first, so few texts travel for the comparison itself.
    """

    def of(pairs: DataFrame) -> DataFrame:
        return perhaps_among(docs, pairs.select(F.explode(F.array("a", "b")).alias("id")))

    pairs = settled(pairs)
    sketches = map_texts(of(pairs), "t", ["id"], {"s": "binary"}, lambda texts: [pa.array(map(set_sketch, shingle_sets(texts)), pa.binary())])
    likely = settled(_compared(pairs, sketches, _may_be_similar))
    return _compared(likely, of(likely), _are_similar)


def _of_several_parts(placed: DataFrame) -> DataFrame:
    """The prefix tokens that occur in more than one ``part``."""
    parts = placed.groupBy("token").agg(F.min("part").alias("low"), F.max("part").alias("high"))
    return placed.join(parts.filter("low < high").select("token"), "token")


def _candidates(placed: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` from different parts that share as many prefix tokens as similar sets must.

    Of two documents from different parts, at least one is outside the part that has most of a token's
    documents.  Only such documents look for others, so a large part is never paired with itself.
    Parity marks rule out most dissimilar pairs inside the join, before it makes a row of them.
    """
    most = (
        placed.groupBy("token", "part").agg(F.count("*").alias("members"))
        .groupBy("token").agg(F.max_by("part", F.struct("members", "part")).alias("main"))
    )

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("token", F.col("id").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in ("part", "main", "size", "shared", "place", *_MARKS)))

    rows = placed.join(most, "token")
    left = side(rows.filter("part <> main"), "a")
    right = side(rows, "b")
    needed = "least(shared_a, shared_b)"
    differing = " + ".join(f"bit_count({m}_a ^ {m}_b)" for m in _MARKS)
    pairs = (
        left.join(right, "token")
        .filter("part_a < part_b or part_b = main_b")
        .filter(f"100 * least(size_a, size_b) >= {PERCENT} * greatest(size_a, size_b)")
        .filter(f"{100 + PERCENT} * coalesce({differing}, 0) <= {100 - PERCENT} * (size_a + size_b)")
    )
    for x, y in ("ab", "ba"):
        # Where the prefix of x ends against a set of y's size, if they must share the needed tokens in it.
        end = f"size_{x} - ({PERCENT} * (size_{x} + size_{y}) + {99 + PERCENT}) div {100 + PERCENT} + {needed}"
        pairs = pairs.filter(f"place_{x} < {end}")
    return (
        pairs.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .agg(F.count("*").alias("tokens"), F.first(F.expr(needed)).alias("needed"))
        .filter("tokens >= needed").select("a", "b")
    )


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id``, the smallest key that links lead to, for every row.

    Two documents link when the sets of their five-word shingles have a Jaccard similarity of 0.75 or
    more.  Keys are integers.  Null and wordless texts have no shingles and no links.  Rows that
    repeat a key are all reported.
    """
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("t"))
    rows = settled(map_texts(docs, "t", ["id"], dict.fromkeys(["n", "s1", "s2", *_MARKS], "bigint"), _signed_sets))
    sets = rows.filter("n > 0").groupBy("n", "s1", "s2").agg(F.min("id").alias("first"))

    # Copies share all their tokens, so they leave only after the counting: texts stay where they are.
    of_token = Window.partitionBy("token")
    shared = settled(_unpacked(
        _prefixes(docs, _frequent_shingles(docs))
        .withColumns({"first": F.min("id").over(of_token), "last": F.max("id").over(of_token), "members": F.count("*").over(of_token)})
        .filter("first < last")
        .drop("last")
        .join(sets.select("first"), F.col("id") == sets["first"], "left_semi")
        .drop("first")
    ))
    # Copies of one text often resemble it more than each other.  That text has the most company in its
    # tokens, so each token is led by such a document, and each document is compared with the leader
    # it has most tokens in common with.  The exact step below compares what this leaves apart.
    company = shared.groupBy("id").agg((F.sum("members") / F.first("size")).alias("company"))
    leaders = shared.join(company, "id").groupBy("token").agg(F.max_by("id", F.struct("company", -F.col("id"))).alias("leader"))
    led = (
        shared.join(leaders, "token").filter("id <> leader")
        .groupBy("id", "leader").agg(F.count("*").alias("tokens"), F.first("size").alias("size"))
        .filter("tokens * 12 >= size")
        .groupBy("id").agg(F.max_by("leader", F.struct("tokens", -F.col("leader"))).alias("leader"))
    )
    links = settled(_similar(led.select(F.col("leader").alias("a"), F.col("id").alias("b")), docs))
    labels = components(links)

    # What is left: documents that share tokens but are in different components so far.
    placed = shared.join(labels, "id", "left").withColumn("part", F.coalesce("component", "id")).drop("members", "component")
    # A repeated key may stand for different texts, so it has no marks.
    marks = rows.groupBy("id").agg(*(F.when(F.count("*") == 1, F.min(m)).alias(m) for m in _MARKS))
    candidates = _candidates(settled(_of_several_parts(placed).join(marks, "id")))
    labels = components(links.unionAll(_similar(candidates, docs)))
    # Sets get their labels before rows meet them: rows then move once, and the copies of one text to several tasks.
    labelled = sets.join(labels, sets["first"] == labels["id"], "left").select("n", "s1", "s2", F.coalesce("component", "first").alias("label"))
    return rows.drop(*_MARKS).join(labelled, ["n", "s1", "s2"], "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("label", "id").alias("component_id")
    )
