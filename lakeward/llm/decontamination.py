"""Finding benchmark passages in documents by the q-gram lemma.

A passage of m characters that occurs in a text with at most k edits shares at least
(m + 1 - q) - k * q of its q-grams with it, all within k diagonals of each other.  So the shared
q-grams are counted in overlapping bands of diagonals, regions that reach the bound are kept, and
only those are aligned.  Both sides are compared in lower case with single spaces.

Short passages would turn into other words by an edit, so they are searched as they are.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from lakeward.llm.texts import SpanHash, Texts, text_blocks

Q = 8

#: Shared q-grams that are counted at once.
_HITS = 1 << 21


@dataclass
class Passages:
    """Some benchmark passages, in lower case, with an index of their q-grams."""

    ids: list
    texts: Texts
    edits: np.ndarray  # edits allowed in each
    need: np.ndarray  # shared q-grams needed in each

    @classmethod
    def of(cls, ids: list, texts: list[str | None], edit_rate: float) -> Passages:
        prepared = Texts.of(texts).single_spaced()
        size = np.diff(prepared.bounds)
        edits = np.minimum((size * edit_rate).astype(np.int64), np.maximum(0, (size - Q) // Q))
        return cls(ids, prepared, edits, size + 1 - Q - edits * Q)

    def __post_init__(self) -> None:
        bounds = self.texts.bounds
        grams = SpanHash(self.texts.data).windows(Q)
        owner = np.repeat(np.arange(len(self.ids)), np.diff(bounds))[: len(grams)]
        inside = np.arange(len(grams)) + Q <= bounds[1:][owner]
        at = np.flatnonzero(inside)
        order = np.argsort(grams[at], kind="stable")
        self.owner, self.place = owner[at][order], (at - bounds[:-1][owner[at]])[order]
        self.grams, self.first = np.unique(grams[at][order], return_index=True)
        self.first = np.append(self.first, len(order))
        self.seen = np.zeros(1 << 22, bool)
        self.seen[self.grams >> np.uint64(42)] = True

    def regions(self, texts: Texts) -> Iterator[tuple[int, int, int, int]]:
        """Text, passage and the least and largest start in the text, of regions that reach the bound."""
        if not len(self.grams) or len(texts.data) < Q:
            return
        grams = SpanHash(texts.data).windows(Q)
        at = np.flatnonzero(self.seen[grams >> np.uint64(42)])
        gram = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        hit = self.grams[gram] == grams[at]
        at, gram = at[hit], gram[hit]
        # A region holds at least the least bound of hits within the longest passage and its edits.
        reach = int((np.diff(self.texts.bounds) + self.edits).max())
        dense = np.searchsorted(at, at + reach) - np.searchsorted(at, at - reach) >= max(1, self.need[self.need > 0].min(initial=1))
        at, gram = at[dense], gram[dense]
        times = self.first[gram + 1] - self.first[gram]
        # Repeated characters give every hit many places, so hits are counted some at a time.
        cuts = np.unique(np.searchsorted(np.cumsum(times), np.arange(_HITS, int(times.sum()), _HITS)) + 1)
        counted = [self._bands(texts, at[a:b], gram[a:b], reach) for a, b in zip([0, *cuts], [*cuts, len(at)], strict=True)]
        text, item, _, count, least, most = _counted(*map(np.concatenate, zip(*counted, strict=True)))
        for i in np.flatnonzero(count >= np.maximum(1, self.need[item])):
            yield int(text[i]), int(item[i]), int(least[i]), int(most[i])

    def _bands(self, texts: Texts, at: np.ndarray, gram: np.ndarray, reach: int) -> tuple[np.ndarray, ...]:
        """Hits counted by text, passage and band of diagonals; neighbouring bands overlap by half."""
        times = self.first[gram + 1] - self.first[gram]
        entry = np.repeat(self.first[gram] - np.append(0, np.cumsum(times))[:-1], times) + np.arange(times.sum())
        at, item = np.repeat(at, times), self.owner[entry]
        start = at - self.place[entry]  # where the passage would begin in the text
        text = np.searchsorted(texts.bounds, at, "right") - 1
        width = 2 * (self.edits[item] + 1)
        band = np.concatenate([((start + reach + 1 + shift * width // 2) // width) * 2 + shift for shift in (0, 1)])
        text, item, start = np.tile(text, 2), np.tile(item, 2), np.tile(start, 2)
        return _counted(text, item, band, np.ones(len(text), np.int64), start, start)


def _counted(text: np.ndarray, item: np.ndarray, band: np.ndarray, count: np.ndarray, least: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, ...]:
    """One row per text, passage and band: hits added up, with the least and largest start."""
    order = np.lexsort((band, item, text))
    text, item, band = text[order], item[order], band[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (band[1:] != band[:-1])
    begin = np.flatnonzero(new)
    if not len(begin):
        return text, item, band, count, least, most
    sums = np.add.reduceat(count[order], begin), np.minimum.reduceat(least[order], begin), np.maximum.reduceat(most[order], begin)
    return text[begin], item[begin], band[begin], *sums


def banded_distance(passage: np.ndarray, text: np.ndarray, band: int, edits: int) -> tuple[int, int]:
    """Fewest edits that turn ``passage`` into a span of ``text``, and where that span ends.

    The span begins at one of the first places of ``text`` and every step of the alignment stays
    within ``band`` diagonals from the first; past ``edits`` edits the search stops early.
    """
    padded = np.concatenate([text, np.zeros(band + len(passage) + 1, text.dtype)])
    steps = np.arange(band + 1)
    row = np.zeros(band + 2, np.int64)
    row[-1] = edits + 1
    for i, letter in enumerate(passage):
        best = np.minimum(row[:-1] + (padded[i : i + band + 1] != letter), row[1:] + 1)
        row[:-1] = np.minimum.accumulate(best - steps) + steps
        if row.min() > edits:
            break
    diagonal = int(row.argmin())
    return int(row[diagonal]), min(len(text), len(passage) + diagonal)


def _leaks(passages: Passages, texts: Texts) -> Iterator[tuple[int, int, int, int]]:
    """Text, passage, edits and end in the text of the best alignment of every passage that a text holds."""
    best: dict[tuple[int, int], tuple[int, int]] = {}
    for text, item, low, high in passages.regions(texts):
        k = int(passages.edits[item])
        if best.get((text, item), (k + 1, 0))[0] == 0:
            continue
        a, b = passages.texts.bounds[item : item + 2]
        begin = max(int(texts.bounds[text]), low - k)
        end = min(int(texts.bounds[text + 1]), high + int(b - a) + k)
        distance, stop = banded_distance(passages.texts.data[a:b], texts.data[begin:end], high - low + 2 * k, k)
        if distance <= k:
            found = (distance, begin + stop - int(texts.bounds[text]))
            best[text, item] = min(found, best.get((text, item), found))
    for (text, item), (distance, stop) in sorted(best.items()):
        yield text, item, distance, stop


#: Scripts that put no spaces between words, or attach endings to them, by the first word of their letters' names.
_UNSPACED = frozenset("CJK HIRAGANA KATAKANA KATAKANA-HIRAGANA HALFWIDTH HANGUL IDEOGRAPHIC THAI LAO KHMER MYANMAR TIBETAN".split())


@lru_cache(maxsize=1 << 16)
def _in_word(letter: str) -> bool:
    """Whether a word goes on from this character to the next of its kind."""
    return unicodedata.category(letter)[0] in "LMN" and unicodedata.name(letter, "").split(" ")[0] not in _UNSPACED


def _cuts_word(data: np.ndarray, begin: int, at: int, end: int) -> bool:
    """Whether place ``at`` of the text ``data[begin:end]`` is inside a word."""
    if at in (begin, end):
        return False
    before = bytes(data[max(begin, at - 4) : at]).decode("utf-8", "ignore")
    after = bytes(data[at : min(end, at + 4)]).decode("utf-8", "ignore")
    return bool(before and after) and _in_word(before[-1]) and _in_word(after[0])


class ShortPassages:
    """Passages that are found only without edits and between word boundaries.

    Two spans of the same width, a power of two, cover a passage from both ends, so one hash of every
    span of the text finds all passages of up to twice that width.
    """

    def __init__(self, ids: list, texts: list[str]):
        self.ids = ids
        passages = Texts.of(texts)
        begin, end = passages.bounds[:-1], passages.bounds[1:]
        self.size = end - begin
        width = np.array([1 << (int(n).bit_length() - 1) for n in self.size], np.int64)
        spans = SpanHash(passages.data)
        head, self.tail = spans(begin, begin + width), spans(end - width, end)
        self.by_width = {}
        for w in np.unique(width).tolist():
            items = np.flatnonzero(width == w)
            items = items[np.argsort(head[items], kind="stable")]
            self.by_width[w] = head[items], items

    def leaks(self, texts: Texts) -> Iterator[tuple[int, int, int, int]]:
        """Text, passage, no edits and the first end in the text of every passage that a text holds."""
        spans = SpanHash(texts.data) if self.by_width else None
        for width, (heads, items) in self.by_width.items():
            grams = spans.windows(width)
            seen = np.zeros(1 << 16, bool)
            seen[heads >> np.uint64(48)] = True
            at = np.flatnonzero(seen[grams >> np.uint64(48)])
            first, last = (np.searchsorted(heads, grams[at], side) for side in ("left", "right"))
            times = last - first
            entry = np.repeat(first - np.append(0, np.cumsum(times)[:-1]), times) + np.arange(times.sum()) if len(at) else first
            at, item = np.repeat(at, times), items[entry]
            end, text = at + self.size[item], np.searchsorted(texts.bounds, at, "right") - 1
            inside = end <= texts.bounds[text + 1]
            at, item, end, text = at[inside], item[inside], end[inside], text[inside]
            equal = grams[end - width] == self.tail[item]
            found: set[tuple[int, int]] = set()
            for a, i, b, t in zip(*(x[equal].tolist() for x in (at, item, end, text)), strict=True):
                begin, stop = int(texts.bounds[t]), int(texts.bounds[t + 1])
                if (t, i) not in found and not _cuts_word(texts.data, begin, a, stop) and not _cuts_word(texts.data, begin, b, stop):
                    found.add((t, i))
                    yield t, i, 0, b - begin


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    edit_rate: float = 0.1,
    exact_under: int = 40,
    block_chars: int = 16 << 20,
) -> DataFrame:
    """One row per document and benchmark item that it holds with at most ``edit_rate`` edits a character:
    the document's key, the item's key, ``edits``, and ``end_at``, the byte of the normalised text where it ends.

    Items under ``exact_under`` characters must occur without edits and as whole words.  Null items and
    those without any text are in no document.  The benchmark is a query set: it is sent to the documents in blocks of about
    ``block_chars`` characters, one pass over the documents for each.
    """
    items = benchmark.filter(F.col(item_text).isNotNull()).select(F.col(item_key).alias("i"), F.lower(item_text).alias("t"))
    blocks = max(1, -(-(items.agg(F.sum(F.length("t"))).first()[0] or 0) // block_chars))
    inner = docs.select(F.col(key).alias("k"), F.lower(text).alias("t"))
    schema = StructType([inner.schema["k"], items.schema["i"]]).add("edits", IntegerType()).add("end_at", LongType())
    found = None
    for block in range(blocks):
        some = items.filter(F.pmod(F.xxhash64("t"), F.lit(blocks)) == block).distinct().orderBy("i", "t").collect()
        trimmed = [(r["i"], r["t"], re.sub(r"[\x20\x09-\x0D]+", " ", r["t"]).strip(" ")) for r in some]
        long = [(i, t) for i, t, trim in trimmed if len(trim) >= exact_under]
        short = [(i, trim) for i, _, trim in trimmed if 0 < len(trim) < exact_under]
        passages = docs.sparkSession.sparkContext.broadcast((
            Passages.of([i for i, _ in long], [t for _, t in long], edit_rate),
            ShortPassages([i for i, _ in short], [t for _, t in short]),
        ))

        def run(batches: Iterator[pa.RecordBatch], passages=passages) -> Iterator[pa.RecordBatch]:
            for batch, texts in text_blocks(batches, "t"):
                texts, (long, short) = texts.single_spaced(), passages.value
                rows = [(t, long.ids[i], edits, end) for t, i, edits, end in _leaks(long, texts)]
                rows += [(t, short.ids[i], edits, end) for t, i, edits, end in short.leaks(texts)]
                keys = batch.column(0).take(pa.array([r[0] for r in rows], pa.int64()))
                columns = [[r[1] for r in rows], [r[2] for r in rows], [r[3] for r in rows]]
                yield pa.RecordBatch.from_arrays([keys, *map(_array, columns, schema.fields[1:])], names=schema.names)

        leaks = inner.mapInArrow(run, schema)
        found = leaks if found is None else found.unionAll(leaks)
    return found.toDF(key, item_key if item_key != key else f"item_{item_key}", "edits", "end_at")


def _array(values: list, field) -> pa.Array:
    from pyspark.sql.pandas.types import to_arrow_type

    return pa.array(values, to_arrow_type(field.dataType))


def without_leaks(docs: DataFrame, leaks: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents that hold no benchmark passage."""
    return docs.join(leaks.select(key).distinct(), key, "left_anti").select(*docs.columns)
