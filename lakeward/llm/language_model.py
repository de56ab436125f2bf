"""Log-probabilities of texts under a bigram model with deleted interpolation.

The probability of a word mixes its maximum-likelihood estimates after the previous word, alone, and
as one of all known words.  The weights depend on how often the previous word was seen, and are learnt
by expectation-maximisation on held-out counts: every training text in turn is taken out of the counts
that predict it.

A corpus has about as many different word pairs as words, so counts never become rows.  Tasks read the
texts in blocks and send each block's distinct n-grams as packed, sorted hashes, dealt by range; the
counts over the whole corpus come back in the same order, as a file for each block, and the next pass
over the texts reads them from there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeward.llm.links import settled
from lakeward.llm.stores import read_whole, write_whole
from lakeward.llm.texts import LOWER, SpanHash, Texts, mix, text_blocks
from lakeward.session import shared_dir

_END, _START = np.uint64(0x454E44), np.uint64(0x5354415254)
_BLOCK_TOKENS = 1_500_000
_RANGE_BYTES = 8 << 20  # bytes of text for each range of hashes
_SENT = [("block", pa.string()), ("part", pa.int64()), ("keys", pa.binary()), ("times", pa.binary())]
_LEVELS = 40  # contexts are told apart by the power of two of their frequency


def _planes(values: np.ndarray) -> bytes:
    """First all lowest bytes, then all next ones: the high bytes of small numbers then compress to nothing."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


@dataclass
class _Block:
    """Some documents as one sequence of word hashes, an end after each document."""

    ids: pa.Array
    held_out: np.ndarray
    tokens: np.ndarray
    owner: np.ndarray

    @cached_property
    def name(self) -> str:
        digest = xxhash.xxh3_128(self.tokens.tobytes())
        digest.update(repr(self.ids.to_pylist()).encode())
        return digest.hexdigest()

    @cached_property
    def first(self) -> np.ndarray:
        """Whether a token is the first of its document."""
        return np.append(True, self.owner[1:] != self.owner[:-1])

    @cached_property
    def ngrams(self) -> tuple[tuple[np.ndarray, np.ndarray], ...]:
        """Distinct words, and distinct pairs of a word and the one before, each with where every token's is."""
        before = np.append(_START, self.tokens[:-1])
        before[self.first] = _START
        pairs = mix(before * np.uint64(0x9E3779B97F4A7C15) + self.tokens)
        return np.unique(self.tokens, return_inverse=True), np.unique(pairs, return_inverse=True)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Block]:
    """Blocks from rows of key, held-out flag and text; the same for the same batches."""
    held: list[tuple] = []

    def joined() -> _Block:
        ids, flags, tokens, counts = zip(*held, strict=True)
        held.clear()
        counts = np.concatenate(counts)
        return _Block(
            pa.chunked_array(ids).combine_chunks(), np.concatenate(flags), np.concatenate(tokens), np.repeat(np.arange(len(counts)), counts)
        )

    for batch, texts in text_blocks(batches, "t"):
        texts: Texts = texts.mapped(LOWER)
        starts, ends, bounds = texts.words()
        tokens = np.insert(SpanHash(texts.data)(starts, ends), bounds[1:], _END)
        held.append((batch.column(0), batch.column(1).to_numpy(zero_copy_only=False), tokens, np.diff(bounds) + 1))
        if sum(len(h[2]) for h in held) >= _BLOCK_TOKENS:
            yield joined()
    if held:
        yield joined()


def _counted(block: _Block, root: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every token the training counts of its pair, of the word before it, and of itself."""
    (words, word), (pairs, pair) = block.ngrams
    try:
        packed = read_whole(root, block.name)
    except FileNotFoundError as error:
        raise RuntimeError("the documents were read in another order than when they were counted; write them to a table first") from error
    size = len(words) + len(pairs)
    found = _from_planes(pa.decompress(packed, 8 * size, "zstd", asbytes=True)).astype(np.int64)
    of_word = found[: len(words)][word]
    before = np.append(0, of_word[:-1])
    before[block.first] = found[np.searchsorted(words, _END)]  # as many beginnings as ends
    return found[len(words) :][pair], before, of_word


def _count(docs: DataFrame, root: str) -> tuple[int, int]:
    """Count all n-grams of the training texts; returns how many tokens there are and how many different ones."""
    size = docs.agg(F.sum(F.octet_length("t"))).first()[0] or 0
    bits = max(1, int(size // _RANGE_BYTES).bit_length())

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            training = ~block.held_out[block.owner]
            for order, (keys, at) in enumerate(block.ngrams):
                times = np.bincount(at[training], minlength=len(keys)).astype(np.uint64)
                cuts = np.searchsorted(keys >> np.uint64(64 - bits), np.arange(2**bits + 1, dtype=np.uint64))
                parts = [(i, a, b) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a]
                columns = {
                    "block": [block.name] * len(parts),
                    "part": [order * 2**bits + i for i, _, _ in parts],
                    "keys": [_planes(np.diff(keys[a:b], prepend=np.uint64(0))) for _, a, b in parts],
                    "times": [_planes(times[a:b]) for _, a, b in parts],
                }
                yield pa.RecordBatch.from_pydict(columns, pa.schema(_SENT))

    def add(table: pa.Table) -> pa.Table:
        keys = [np.cumsum(_from_planes(k), dtype=np.uint64) for k in table["keys"].to_pylist()]
        times = np.concatenate([_from_planes(t) for t in table["times"].to_pylist()])
        distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(at, times, len(distinct)).astype(np.uint64)
        words = table["part"][0].as_py() < 2**bits
        rest = [0] * (len(keys) - 1)
        answers = np.split(total[at], np.cumsum([len(k) for k in keys])[:-1])
        columns = [
            table["block"], table["part"], pa.array(map(_planes, answers), pa.binary()),
            pa.array([int(total.sum()) * words, *rest], pa.int64()), pa.array([int((total > 0).sum()) * words, *rest], pa.int64()),
        ]
        return pa.table(columns, names=["block", "part", "times", "total", "distinct"])

    def keep(table: pa.Table) -> pa.Table:
        parts = dict(zip(table["part"].to_pylist(), table["times"].to_pylist(), strict=True))
        times = np.concatenate([_from_planes(parts[p]) for p in sorted(parts)])
        write_whole(root, table["block"][0].as_py(), pa.compress(_planes(times), "zstd", asbytes=True))
        return pa.table({c: [sum(table[c].to_pylist())] for c in ("total", "distinct")})

    sent = docs.mapInArrow(send, "block string, part bigint, keys binary, times binary")
    added = sent.groupBy("part").applyInArrow(add, "block string, part bigint, times binary, total bigint, distinct bigint")
    kept = added.groupBy("block").applyInArrow(keep, "total bigint, distinct bigint")
    row = kept.agg(F.sum("total"), F.sum("distinct")).first()
    return row[0] or 0, row[1] or 0


def _level(before: np.ndarray) -> np.ndarray:
    return np.minimum(_LEVELS - 1, np.frexp(before.astype(float))[1])


def _own(at: np.ndarray, owner: np.ndarray, size: int) -> np.ndarray:
    """For every token how often its n-gram occurs in its own document."""
    _, where, times = np.unique(owner * np.int64(size) + at, return_inverse=True, return_counts=True)
    return times[where]


def _learn_weights(docs: DataFrame, root: str, total: int, distinct: int) -> np.ndarray:
    """Mixture weights by level, by expectation-maximisation.

    Tokens with about the same estimates are counted together, so what reaches the driver is bounded
    by the fineness of that grid: half a power of two for either estimate.
    """

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            both, before, alone = _counted(block, root)
            (words, word), (pairs, pair) = block.ngrams
            own = _own(word, block.owner, len(words))
            own_before = np.append(1, own[:-1])
            own_before[block.first] = 1
            both, before, alone = both - _own(pair, block.owner, len(pairs)), before - own_before, alone - own
            use = ~block.held_out[block.owner]
            both, before, alone = both[use], before[use], alone[use]
            after, single = both / np.maximum(1, before), alone / max(1, total)
            grid = [np.where(p > 0, 1 + np.floor(-2 * np.log2(np.maximum(p, 1e-30))), 0).astype(np.int64) for p in (after, single)]
            cell, at = np.unique(_level(before) * 10**6 + grid[0] * 1000 + grid[1], return_inverse=True)
            columns = [cell, np.bincount(at, minlength=len(cell)), np.bincount(at, after, len(cell)), np.bincount(at, single, len(cell))]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["cell", "n", "after", "single"])

    grid = docs.mapInArrow(cells, "cell bigint, n bigint, after double, single double")
    rows = grid.groupBy("cell").agg(F.sum("n").alias("n"), F.sum("after").alias("after"), F.sum("single").alias("single")).toArrow()
    level, n = rows["cell"].to_numpy() // 10**6, rows["n"].to_numpy()
    estimates = np.stack([rows["after"].to_numpy() / n, rows["single"].to_numpy() / n, np.full(len(n), 1 / (distinct + 1))])
    weights = np.tile([0.4, 0.4, 0.2], (_LEVELS, 1))
    for _ in range(100):
        shares = weights[level].T * estimates
        shares *= n / shares.sum(axis=0)
        found = np.stack([np.bincount(level, s, _LEVELS) for s in shares], axis=1) + [0.1, 0.1, 0.1]
        weights = found / found.sum(axis=1, keepdims=True)
    return weights


def score_texts(docs: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score all texts with a model of those that are not ``held_out``.

    Returns ``key``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (those in the training
    texts), ``train_tokens``, ``base_score`` (log10 probability by add-one word frequencies alone) and
    ``score`` (by the model).  Words are runs of anything but ASCII white space, in ASCII lower case;
    null counts as empty.  Blocks of texts are found again by their content, so the texts are written once and then
    read in the same order each time, whatever order ``docs`` comes in.
    """
    inner = settled(docs.select(F.col(key).alias("k"), F.coalesce(held_out, F.lit(False)).alias("h"), F.col(text).cast("string").alias("t")))
    root = shared_dir(docs.sparkSession, "ngrams")
    total, distinct = _count(inner, root)
    weights = _learn_weights(inner, root, total, distinct)
    fields = "n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    schema = StructType([*inner.schema.fields[:2], *StructType.fromDDL(fields).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            both, before, alone = _counted(block, root)
            mixed = weights[_level(before)]
            p = mixed[:, 0] * both / np.maximum(1, before) + mixed[:, 1] * alone / max(1, total) + mixed[:, 2] / (distinct + 1)
            of_doc = partial(np.bincount, block.owner, minlength=len(block.ids))
            columns = [
                of_doc().astype(np.int64), of_doc(weights=alone > 0).astype(np.int64), np.full(len(block.ids), total),
                of_doc(weights=np.log10((alone + 1) / (total + distinct + 1))), of_doc(weights=np.log10(p)),
            ]
            yield pa.RecordBatch.from_arrays([block.ids, pa.array(block.held_out), *map(pa.array, columns)], names=schema.names)

    return inner.mapInArrow(run, schema).withColumnsRenamed({"k": key, "h": "held_out"})
