"""Texts of an Arrow batch as one byte buffer, with vectorised word spans and span hashes.

Every text operator here reads its documents this way: a task never turns a text into Python
words, and works on a few megabytes at a time whatever the size of its partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BLOCK_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_CODES = np.random.default_rng(20240229).integers(0, 2**64, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64; kept for the next block."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, BLOCK_BYTES + 65536), base, np.uint64)
        have[0] = 1
        _powers[base] = have = np.multiply.accumulate(have)
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class SpanHash:
    """64-bit hashes of any spans of a byte buffer, in constant time per span."""

    def __init__(self, data: np.ndarray):
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * _power(_BASE, len(data)), out=self._sums[1:])
        self._shift = _power(_INVERSE, len(data) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._shift[starts])

    def windows(self, width: int) -> np.ndarray:
        """Hash of every span of ``width`` bytes, by its start."""
        n = max(0, len(self._sums) - width)
        return mix((self._sums[width:] - self._sums[:n]) * self._shift[:n]) if n else np.zeros(0, np.uint64)


class Texts:
    """Some texts as one buffer: text i is ``data[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data, self.bounds = data, bounds

    @classmethod
    def of(cls, texts: Sequence[str | None]) -> Texts:
        return as_texts(pa.array(texts, pa.string()))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def mapped(self, table: np.ndarray) -> Texts:
        """The same texts with every byte replaced by its entry in ``table``."""
        return Texts(table[self.data], self.bounds)

    def single_spaced(self) -> Texts:
        """The same texts with every run of white space replaced by one space."""
        space = SPACE[self.data]
        keep = np.ones(len(space), bool)
        keep[1:] = ~(space[1:] & space[:-1])
        first = self.bounds[:-1][self.bounds[:-1] < len(space)]
        keep[first] = True
        kept = np.zeros(len(space) + 1, np.int64)
        np.cumsum(keep, out=kept[1:])
        return Texts(np.where(space, np.uint8(32), self.data)[keep], kept[self.bounds])

    def words(self, separators: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all words, and the bounds of each text's words in those arrays."""
        inside = ~separators[self.data]
        starts, ends = inside.copy(), inside.copy()
        starts[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        cuts = self.bounds[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(inside))]
        starts[cuts] = inside[cuts]
        ends[cuts - 1] = inside[cuts - 1]
        begin = np.flatnonzero(starts)
        return begin, np.flatnonzero(ends) + 1, np.searchsorted(begin, self.bounds)


def as_texts(column: pa.Array) -> Texts:
    """Null counts as an empty text."""
    if column.null_count:
        column = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return Texts(whole[bounds[0] : bounds[-1]], bounds - bounds[0])


def text_blocks(
    batches: Iterator[pa.RecordBatch], column: str, size: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Slices of the batches of about ``size`` text bytes each, with their texts; a longer text is a slice of its own."""
    for batch in batches:
        at = batch.schema.get_field_index(column)
        if not batch.num_rows:
            continue
        bounds = as_texts(batch.column(at)).bounds
        begin = 0
        while begin < batch.num_rows:
            end = max(begin + 1, int(np.searchsorted(bounds, bounds[begin] + size, "right")) - 1)
            piece = batch.slice(begin, end - begin)
            yield piece, as_texts(piece.column(at))
            begin = end


def lists(values: np.ndarray, bounds: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """One list per row from a flat array and its bounds."""
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values, kind))


def map_texts(
    docs: DataFrame,
    text: str,
    keep: Sequence[str],
    fields: Mapping[str, str],
    compute: Callable[[Texts], Sequence[pa.Array | np.ndarray]],
) -> DataFrame:
    """The ``keep`` columns of every document, then one column per entry of ``fields`` (name: type).

    ``compute`` gets the texts of some documents and returns one array per field.  Names may clash
    with those of any other column: inside the job all columns go by position.
    """
    inner = docs.select(
        *(F.col(f"`{name}`").alias(f"k{i}") for i, name in enumerate(keep)), F.col(f"`{text}`").cast("string").alias("t")
    )
    added = StructType.fromDDL(", ".join(f"f{i} {kind}" for i, kind in enumerate(fields.values())))
    schema = StructType([*inner.schema.fields[:-1], *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches, "t"):
            columns = [*batch.columns[:-1], *map(pa.array, compute(texts))]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return inner.mapInArrow(run, schema).toDF(*keep, *fields)
