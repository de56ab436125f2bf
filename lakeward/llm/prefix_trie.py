"""What conversations share from their first turn on, as a compacted trie that is searched by its handles.

Conversations that begin with the same turns share those turns' nodes.  A run of nodes without a branch or
an end is one edge, and what identifies it is its handle: of the depths that the edge covers, the one that
the highest power of two divides.  Halving a conversation's range of depths at such numbers meets every handle
on its way, so that a conversation of a thousand turns finds its place in some ten look-ups, each of them one join.

Nodes are known by digests of all turns down to them, so texts are read once and never moved.  A
conversation's list of digests, 32 bytes a turn, is one row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm.links import settled

#: Digest of no turns at all.
ROOT = b""
_NODE = "struct<key: binary, words: bigint>"
#: Bytes of joined ids that are hashed at once.
_PIECE = 1 << 18


def _fattest(above: Column, down: Column) -> Column:
    """The number in (above, down] that the highest power of two divides."""
    apart = above.bitwiseXOR(down)
    return F.when(above < down, down.bitwiseAND(-F.expr("1L").cast("long") * F.pow(F.lit(2.0), F.length(F.bin(apart)) - 1).cast("long")))


def paths(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``path``: for each of its turns the digest of all turns so far, and the words in them.

    Turns are ordered by ``turn``, null first, those of the same number by their content; a null role or
    text counts as empty.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    listed = turns.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct(F.coalesce("turn", F.lit(-(2**63))).alias("turn"), F.substring(content, 1, 16).alias("key"), words.alias("words")))).alias("turns")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for turns_of_one in batch.column(1).to_pylist():
                key, words, path = ROOT, 0, []
                for turn in turns_of_one:
                    key = hashlib.blake2b(key + turn["key"], digest_size=16).digest()
                    words += turn["words"]
                    path.append({"key": key, "words": words})
                out.append(path)
            kind = pa.list_(pa.struct({"key": pa.binary(), "words": pa.int64()}))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, kind)], ["conv_id", "path"])

    return listed.mapInArrow(run, f"conv_id long, path array<{_NODE}>")


def _at(path: str, depth: Column) -> Column:
    """Digest of a path's first ``depth`` turns."""
    return F.when(depth > 0, F.get(path, depth.cast("int") - 1)["key"]).otherwise(F.lit(ROOT))


def _places(edges: DataFrame, waiting: DataFrame, probes: int) -> DataFrame:
    """Where each waiting path leaves the trie: adds ``depth`` there, and ``edge``, the last key of the edge it leaves
    within (null where it leaves at a node).

    ``above`` is a depth down to which whole edges are known to match.
    """
    handles = edges.select(
        _at("steps", _fattest(F.col("top"), F.col("bottom")) - F.col("top")).alias("handle"),
        F.col("top").alias("e_top"), F.col("bottom").alias("e_bottom"), F.col("key").alias("e_key"),
    )
    found = waiting.withColumn("below", F.size("path").cast("long"))
    for _ in range(probes):
        middle = _fattest(F.col("above"), F.col("below"))
        tried = found.withColumn("middle", middle).withColumn("handle", F.when(F.col("middle").isNotNull(), _at("path", F.col("middle"))))
        hit = tried.join(handles, "handle", "left")
        missed, whole = F.col("e_key").isNull(), _at("path", F.col("e_bottom")) == F.col("e_key")
        found = hit.select(
            "end", "path",
            F.when(F.col("middle").isNull() | missed, F.col("above")).when(whole, F.col("e_bottom")).otherwise(F.col("e_top")).alias("above"),
            F.when(F.col("middle").isNull(), F.col("below")).when(missed, F.col("middle") - 1).when(whole, F.col("below")).otherwise(F.col("e_top")).alias("below"),
        )
    # The edge that the path goes on along, if any, begins with its next turn.
    onward = edges.select(F.get("steps", F.lit(0))["key"].alias("next"), F.col("key").alias("edge"), "steps")
    last = found.withColumn("next", F.get("path", F.col("above").cast("int"))["key"]).join(onward, "next", "left")
    along = F.zip_with(F.slice("path", F.col("above").cast("int") + 1, F.size("steps")), "steps", lambda a, b: F.coalesce(a["key"] == b["key"], F.lit(False)))
    depth = F.col("above") + F.coalesce(F.size(F.filter(along, lambda same: same)), F.lit(0))
    return last.select("end", "path", depth.alias("depth"), "edge")


def _inserted(edges: DataFrame, placed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The edges with one batch of paths more, and the paths that still wait.

    Edges are cut where paths leave them or end.  Of the paths that leave at one point by the same turn, the
    one with the smallest digest, which is as good as any, becomes a new edge; the others look for their place
    again, and on average at most half of them meet at one point again.
    """
    cuts = placed.filter(F.col("edge").isNotNull()).groupBy(F.col("edge").alias("key")).agg(F.collect_set("depth").alias("cuts"))
    ends = F.array_sort(F.array_union(F.filter(F.coalesce("cuts", F.array().cast("array<bigint>")), lambda d: d < F.col("bottom")), F.array("bottom")))
    parts = edges.join(cuts, "key", "left").withColumn("ends", ends).select("top", "parent", "steps", "ends", F.posexplode("ends").alias("i", "to"))
    begin = F.when(F.col("i") > 0, F.get("ends", F.col("i") - 1)).otherwise(F.col("top"))
    split = parts.withColumn("begin", begin).select(
        _at("steps", F.col("to") - F.col("top")).alias("key"),
        F.when(F.col("i") > 0, _at("steps", F.col("begin") - F.col("top"))).otherwise(F.col("parent")).alias("parent"),
        F.col("begin").alias("top"), F.col("to").alias("bottom"),
        F.slice("steps", (F.col("begin") - F.col("top") + 1).cast("int"), (F.col("to") - F.col("begin")).cast("int")).alias("steps"),
    )
    leaving = placed.filter(F.col("depth") < F.size("path")).withColumn("next", F.get("path", F.col("depth").cast("int"))["key"])
    first = leaving.groupBy("next").agg(F.min("end").alias("end")).select("end", F.lit(True).alias("chosen"))
    leaving = settled(leaving.join(first, "end", "left"))
    new = leaving.filter("chosen").select(
        F.col("end").alias("key"), _at("path", F.col("depth")).alias("parent"), F.col("depth").alias("top"), F.size("path").cast("long").alias("bottom"),
        F.slice("path", F.col("depth").cast("int") + 1, F.size("path")).alias("steps"),
    )
    return settled(split.unionAll(new)), leaving.filter("chosen IS NULL").select("end", "path", F.col("depth").alias("above"))


def build_trie(spark: SparkSession, ends: DataFrame) -> DataFrame:
    """Edges of the trie over distinct paths (``end``, its last digest, and ``path``).

    An edge has the ``key`` of its last node, its ``parent`` node's, the depths of both (``bottom``, ``top``)
    and its ``steps``, one for every node on it.
    """
    edges = spark.createDataFrame([], f"key binary, parent binary, top long, bottom long, steps array<{_NODE}>")
    waiting = ends.select("end", "path", F.lit(0).cast("long").alias("above"))
    while True:
        longest = waiting.agg(F.max(F.size("path") - F.col("above"))).first()[0]
        if not longest:
            return edges
        some = edges.limit(1).count()
        edges, waiting = _inserted(edges, _places(edges, waiting, longest.bit_length() + 1 if some else 0))


def _id_digests(ids: DataFrame) -> DataFrame:
    """Per ``end``, the SHA-256 of its decimal ``conv_id`` in order, joined by commas.

    Sorted tasks join neighbouring ids into pieces first, so that what reads a large group in order
    has nothing left to do but hash it, a piece at a time.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, size = [], 0
            for end, one in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if not rows or rows[-1][0] != end or size > _PIECE:
                    rows.append((end, one, []))
                    size = 0
                rows[-1][2].append(str(one))
                size += len(rows[-1][2][-1]) + 1
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.int64()), pa.array([",".join(r[2]) for r in rows], pa.string())],
                ["end", "first", "ids"],
            )

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest = None, None
        for batch in batches:
            done = []
            for end, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True):
                if end == now:
                    digest.update(b"," + ids.encode())
                    continue
                if digest:
                    done.append((now, digest.hexdigest()))
                now, digest = end, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())], ["end", "ends_sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([now], pa.binary()), pa.array([digest.hexdigest()])], ["end", "ends_sha256"])

    joined = ids.repartitionByRange("end", "conv_id").sortWithinPartitions("end", "conv_id").mapInArrow(pieces, "end binary, first long, ids string")
    return joined.repartition("end").sortWithinPartitions("end", "first").mapInArrow(digests, "end binary, ends_sha256 string")


def _subtree_totals(nodes: DataFrame) -> DataFrame:
    """Adds up ``n``, ``leaves``, ``total`` and ``edge_words`` over every node's subtree, and takes the smallest ``conv_id``.

    Each round doubles how far down a node's totals reach.
    """
    sums = ("n", "leaves", "total", "edge_words")
    reach = settled(nodes.select("key", F.when(F.col("parent") != F.lit(ROOT), F.col("parent")).alias("up"), "conv_id", *sums))
    while reach.filter(F.col("up").isNotNull()).limit(1).count():
        below = reach.filter(F.col("up").isNotNull()).groupBy(F.col("up").alias("key")).agg(F.min("conv_id").alias("c"), *(F.sum(s).alias(f"+{s}") for s in sums))
        further = reach.select(F.col("key").alias("up"), F.col("up").alias("next"))
        reach = settled(
            reach.join(below, "key", "left").join(further, "up", "left").select(
                "key", F.col("next").alias("up"), F.least("conv_id", "c").alias("conv_id"), *((F.col(s) + F.coalesce(f"+{s}", F.lit(0))).alias(s) for s in sums)
            )
        )
    return reach.drop("up")


def shared_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of a conversation, from none of its turns (depth 0) to all.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` names by ``conv_id`` those that count
    even without turns.  Rows without a ``conv_id`` belong to no conversation and are left out; without any
    conversation there is no row.  Columns: ``conv_id``, the smallest that begins so; ``depth``; ``parent_conv_id``,
    the same one turn earlier; ``n_convs`` that begin so; ``n_children``, distinct next turns; ``n_leaves``, distinct
    beginnings from here on that nothing continues; ``saved_tokens``, the words that need no second reading where
    conversations from here on share turns; ``ends_sha256`` of the ids that end here.
    """
    spark = turns.sparkSession
    whole = settled(paths(turns.select("conv_id", "turn", "role", "text").filter(F.col("conv_id").isNotNull())))
    if conversations is not None:
        silent = conversations.select("conv_id").filter(F.col("conv_id").isNotNull()).distinct().join(whole.select("conv_id"), "conv_id", "left_anti")
        whole = settled(whole.unionAll(silent.select("conv_id", F.array().cast(f"array<{_NODE}>"))))
    ended = whole.withColumn("end", _at("path", F.size("path")))
    ends = settled(ended.groupBy("end").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n"), F.any_value("path").alias("path")))
    digests = settled(_id_digests(ended.select("end", "conv_id")))
    edges = build_trie(spark, ends.filter(F.size("path") > 0).select("end", "path"))

    words = F.when(F.size("path") > 0, F.get("path", F.size("path") - 1)["words"]).otherwise(0)
    own = ends.select(F.col("end").alias("key"), "conv_id", "n", (F.col("n") * words).alias("total"))
    children = settled(edges.groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("n_children")))
    last = F.get("steps", F.size("steps") - 1)["words"]
    # Words above the edge: a step has those of all turns so far.
    before = edges.select(F.col("key").alias("parent"), last.alias("before"))
    nodes = settled(
        edges.join(before, "parent", "left").withColumn("before", F.coalesce("before", F.lit(0)))
        .join(own, "key", "left").join(children, "key", "left").select(
            "key", "parent", "top", "bottom", "steps", "before", "conv_id", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("total", F.lit(0)).alias("total"),
            F.coalesce("n_children", F.lit(0)).alias("n_children"), F.col("n_children").isNull().cast("long").alias("leaves"), (last - F.col("before")).alias("edge_words"),
        )
    )
    sums = settled(_subtree_totals(nodes))
    of_parent = sums.select(F.col("key").alias("parent"), F.col("conv_id").alias("above_id"))
    least = ends.agg(F.min("conv_id"), F.sum("n")).first()

    full = nodes.select("key", "parent", "top", "bottom", "steps", "before", "n_children", F.col("edge_words").alias("own_words")).join(sums, "key").join(of_parent, "parent", "left")
    steps = full.select("*", F.posexplode("steps").alias("i", "step"))
    above = F.when(F.col("i") > 0, F.get("steps", F.col("i") - 1)["words"]).otherwise(F.col("before"))
    at_end = F.col("top") + F.col("i") + 1 == F.col("bottom")
    # Every member reads the words from here on; one reading of each distinct turn is needed.
    saved = F.col("total") - F.col("n") * above - (F.col("edge_words") - (above - F.col("before")))
    expanded = steps.select(
        F.when(at_end, F.col("key")).alias("end"), "conv_id", (F.col("top") + F.col("i") + 1).alias("depth"),
        F.when(F.col("i") > 0, F.col("conv_id")).otherwise(F.coalesce("above_id", F.lit(least[0]))).alias("parent_conv_id"),
        F.col("n").alias("n_convs"), F.when(at_end, F.col("n_children")).otherwise(1).alias("n_children"), F.col("leaves").alias("n_leaves"), saved.alias("saved_tokens"),
    )
    tops = sums.join(edges.filter(F.col("parent") == F.lit(ROOT)).select("key"), "key").agg(
        F.count("*").alias("n_children"), F.coalesce(F.sum("leaves"), F.lit(1)).alias("n_leaves"), F.coalesce(F.sum(F.col("total") - F.col("edge_words")), F.lit(0)).alias("saved_tokens"),
    )
    root = tops.filter(F.lit(least[0] is not None)).select(
        F.lit(ROOT).alias("end"), F.lit(least[0]).cast("long").alias("conv_id"), F.lit(0).cast("long").alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"),
        F.lit(least[1]).cast("long").alias("n_convs"), "n_children", "n_leaves", "saved_tokens",
    )
    nothing = F.lit(hashlib.sha256().hexdigest())
    return expanded.unionAll(root).join(digests, "end", "left").drop("end").withColumn("ends_sha256", F.coalesce("ends_sha256", nothing))
