"""Packing documents into as few training sequences of a fixed length as possible.

How many pieces there are of each length is all that matters, and there are at most as many lengths
as a sequence has tokens.  So the plan is made on that histogram: a linear program over
configurations (multisets of lengths that fit one sequence), solved by multiplicative weights, where
each step prices the lengths and finds the most valuable configuration by a knapsack over the
sequence's tokens.  The fractional plan is rounded down, and pieces beyond it go where they fit best,
all those of one length together.  Pieces are then dealt to the planned places in parallel.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeward.llm.links import settled
from lakeward.llm.tokens import Tokenizer

SEQUENCE = 2048
END = 0  # id that ends every document
SHARE = 0.7  # of the fractional plan that is rounded; the rest keeps short pieces for filling gaps

_PIECE = "piece int, start bigint, length bigint, ids_crc32 bigint"


def piece_bounds(n: int, size: int = SEQUENCE) -> np.ndarray:
    """Bounds of the pieces of a document of ``n`` tokens: all full but the first."""
    return np.append(0, np.arange((n - 1) % size + 1, n + 1, size))


def pieces(docs: DataFrame, tokenizer: Tokenizer, key: str = "doc_id", text: str = "text", size: int = SEQUENCE) -> DataFrame:
    """``key``, ``piece``, ``start``, ``length`` and ``ids_crc32`` of every piece; null counts as empty."""
    inner = docs.select(F.col(key).alias("k"), F.col(text).cast("string").alias("t"))
    schema = StructType([inner.schema["k"], *StructType.fromDDL(_PIECE).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for i, t in enumerate(batch.column(1)):
                ids = np.append(tokenizer.encode(t.as_py()), np.uint32(END)).astype("<u4")
                cuts = piece_bounds(len(ids), size).tolist()
                rows += [
                    (i, j, a, b - a, zlib.crc32(ids[a:b].tobytes())) for j, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))
                ]
            at, piece, start, length, crc = zip(*rows, strict=True) if rows else [()] * 5
            columns = [pa.array(piece, pa.int32()), *(pa.array(c, pa.int64()) for c in (start, length, crc))]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at, pa.int64())), *columns], names=schema.names)

    return inner.mapInArrow(run, schema).withColumnRenamed("k", key)


def _best_configuration(prices: np.ndarray, lengths: np.ndarray, limits: np.ndarray, size: int) -> np.ndarray:
    """How often each length occurs in the most valuable configuration: a knapsack over ``size`` tokens."""
    value, choice = np.zeros(size + 1), np.full(size + 1, -1)
    for room in range(int(lengths[0]), size + 1):
        fit = np.searchsorted(lengths, room, "right")
        gains = value[room - lengths[:fit]] + prices[:fit]
        best = int(gains.argmax())
        if gains[best] > value[room - 1]:
            value[room], choice[room] = gains[best], best
        else:
            value[room] = value[room - 1]
    times, room = np.zeros(len(lengths), np.int64), size
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            times[choice[room]] += 1
            room -= int(lengths[choice[room]])
    return np.minimum(times, limits)


def _fractional(lengths: np.ndarray, counts: np.ndarray, size: int, steps: int = 150) -> dict[tuple, float]:
    """Configurations and how many of each, together about enough for all counts, by multiplicative weights."""
    covered = np.zeros(len(lengths))
    found: dict[tuple, float] = {}
    for _ in range(steps):
        behind = covered / counts
        prices = lengths * np.exp(-12 * (behind - behind.min()))
        times = _best_configuration(prices, lengths, counts, size)
        used = times > 0
        # A step covers at most a small share of any length, so that the prices can follow.
        amount = float((counts[used] / times[used]).min()) * (8 / steps)
        amount = max(amount, counts @ lengths / size / steps / 4)
        covered += amount * times
        name = tuple(np.repeat(np.flatnonzero(used), times[used]).tolist())
        found[name] = found.get(name, 0) + amount
        if (covered >= counts).all():
            break
    return found


def plan(histogram: dict[int, int], size: int = SEQUENCE) -> list[tuple[dict[int, int], int]]:
    """Configurations ({length: times}) and how many sequences use each; every piece has exactly one place."""
    left = {length: n for length, n in histogram.items() if n and length < size}
    found = [({size: 1}, histogram[size])] if histogram.get(size) else []
    if left:
        lengths = np.array(sorted(left))
        rest = np.array([left[x] for x in lengths.tolist()])
        for name, amount in _fractional(lengths, rest, size).items():
            which, times = np.unique(np.array(name), return_counts=True)
            copies = int(min(SHARE * amount, (rest[which] // times).min()))
            if copies and lengths[which] @ times == size:  # a sequence with a gap can wait for a better plan
                rest[which] -= copies * times
                found.append((dict(zip(lengths[which].tolist(), times.tolist(), strict=True)), copies))
        left = {x: n for x, n in zip(lengths.tolist(), rest.tolist(), strict=True) if n}
    return found + _best_fit(left, size)


def _best_fit(left: dict[int, int], size: int) -> list[tuple[dict[int, int], int]]:
    """Longest pieces first, each group of equal ones into the fullest sequences that have room."""
    open_: dict[int, dict[tuple, int]] = {size: {(): sum(left.values())}}  # room: {lengths so far: sequences}
    for length in sorted(left, reverse=True):
        n = left[length]
        while n:
            room = min(r for r in open_ if r >= length)
            held, sequences = open_[room].popitem()
            fit = min(room // length, n) if room < size else room // length
            fit = max(1, min(fit, n))
            used = min(sequences, n // fit)
            n -= used * fit
            if sequences > used:
                open_[room][held] = sequences - used
            elif not open_[room]:
                del open_[room]
            now = open_.setdefault(room - fit * length, {})
            name = held + (length,) * fit
            now[name] = now.get(name, 0) + used
    return [
        ({x: held.count(x) for x in held}, sequences) for room in open_.values() for held, sequences in room.items() if held
    ]


def _places(planned: list[tuple[dict[int, int], int]]) -> np.ndarray:
    """For each length in each configuration: length, first rank, times, first sequence, offset."""
    rows, ranks, sequence = [], {}, 0
    for configuration, copies in planned:
        offset = 0
        for length, times in configuration.items():
            rows.append((length, ranks.get(length, 0), times, sequence, offset))
            ranks[length] = ranks.get(length, 0) + copies * times
            offset += length * times
        sequence += copies
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(cut: DataFrame, key: str = "doc_id", size: int = SEQUENCE) -> DataFrame:
    """The pieces (as ``pieces`` returns them) with their ``sequence_id`` and ``offset``, in as few sequences as possible."""
    cut = settled(cut)
    histogram = {r["length"]: r["n"] for r in cut.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = cut.sparkSession.sparkContext.broadcast(_places(plan(histogram, size)))  # a bounded number of rows

    # Ranks among pieces of equal length, counted in shares so that a frequent length is no single task's work.
    shares = max(1, sum(histogram.values()) // 50_000)
    dealt = cut.withColumn("share", F.pmod(F.xxhash64(key, "piece"), F.lit(shares)))
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    first = dealt.groupBy("length", "share").agg(F.count("*").alias("n")).select(
        "length", "share", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")
    )
    inside = Window.partitionBy("length", "share").orderBy(key, "piece", "start", "ids_crc32")
    ranked = dealt.withColumn("rank", F.row_number().over(inside)).join(first, ["length", "share"])
    ranked = ranked.select(key, "piece", "start", "length", "ids_crc32", (F.col("first") + F.col("rank") - 1).alias("rank"))
    schema = StructType([*ranked.schema.fields[:-1], *StructType.fromDDL("sequence_id bigint, offset bigint").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = places.value
        top = np.int64(1) << np.int64(48)
        starts = table[:, 0] * top + table[:, 1]
        for batch in batches:
            length, rank = batch.column(3).to_numpy(), batch.column(5).to_numpy()
            _, first, times, sequence, offset = table[np.searchsorted(starts, length * top + rank, "right") - 1].T
            copy, slot = np.divmod(rank - first, times)
            columns = [*batch.columns[:-1], pa.array(sequence + copy), pa.array(offset + slot * length)]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return ranked.mapInArrow(run, schema)
