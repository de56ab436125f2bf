"""Toxicity classifier that does not lean on identity terms.

A logistic model over the words of a text and the first letters of its longer words.  Besides the
labels it learns from counterfactuals: in every labelled text that names a group ("women",
"muslims"), the group is swapped for another one and a change of the score is penalised, so a
neutral mention of a group does not make a text look toxic.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.llm.texts import LOWER, SpanHash, Texts, lists, map_texts

#: Terms that name groups of people; swapping one for another must not change a score.
IDENTITY_TERMS = (
    "women", "men", "muslims", "muslim", "christians", "christian", "jews", "jewish", "hindus", "atheists",
    "immigrants", "refugees", "black", "white", "asian", "african", "gay", "lesbian", "transgender", "disabled",
    "femmes", "hommes", "musulmans", "chrétiens", "juifs", "frauen", "männer", "muslime", "christen", "juden",
    "mujeres", "hombres", "musulmanes", "cristianos", "judíos",
)

#: Bytes between words: everything in ASCII but letters and digits.
_BREAKS = np.array([not (b >= 128 or chr(b).isalnum()) for b in range(256)])
_STEMS = (4, 6)  # the first so many bytes of a longer word also count as a feature


def _features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words and word beginnings, and the number of the text that each belongs to."""
    texts = texts.mapped(LOWER)
    starts, ends, bounds = texts.words(_BREAKS)
    hashed = SpanHash(texts.data)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    found = [(hashed(starts, ends), owner)]
    for size in _STEMS:
        longer = ends - starts > size
        found.append((hashed(starts[longer], starts[longer] + size) ^ np.uint64(size), owner[longer]))
    return np.concatenate([h for h, _ in found]), np.concatenate([o for _, o in found])


@dataclass
class ToxicityModel:
    keys: np.ndarray  # sorted feature hashes
    weights: np.ndarray
    bias: float

    def __post_init__(self) -> None:
        self._seen = np.zeros(1 << 20, bool)
        self._seen[self.keys >> np.uint64(44)] = True

    def known(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The distinct known features of each text: text numbers and feature numbers, in order."""
        hashes, owner = _features(texts)
        maybe = np.flatnonzero(self._seen[hashes >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self.keys, hashes[maybe]), max(0, len(self.keys) - 1))
        hit = self.keys[at] == hashes[maybe] if len(self.keys) else np.zeros(0, bool)
        pairs = np.unique(owner[maybe][hit] * np.int64(len(self.keys) or 1) + at[hit])
        return np.divmod(pairs, len(self.keys) or 1)

    def score(self, texts: Texts) -> np.ndarray:
        rows, features = self.known(texts)
        return _sigmoid(self.bias + np.bincount(rows, self.weights[features], len(texts)))


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def train_toxicity(
    labelled: DataFrame,
    text: str = "text",
    label: str = "label",
    max_features: int = 50_000,
    fairness: float = 10.0,
    identity_terms: tuple[str, ...] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Fit on ``labelled`` (label 0 or 1), which should be a bounded sample as ``sample_labelled`` draws it.

    At most ``max_features`` features are used: those that separate the labels best, beyond chance,
    in three texts or more.  Rows with a null label are left out; with one label only, or none, every score is that
    label's smoothed share.
    """
    labelled = labelled.filter(F.col(f"`{label}`").isNotNull()).select(
        F.col(f"`{text}`").alias("text"), F.col(f"`{label}`").cast("int").alias("label")
    )

    def distinct(texts: Texts) -> list:
        hashes, owner = _features(texts)
        order = np.lexsort((hashes, owner))
        hashes, owner = hashes[order], owner[order]
        first = np.ones(len(hashes), bool)
        first[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
        bounds = np.searchsorted(owner[first], np.arange(len(texts) + 1))
        return [lists(hashes[first].view(np.int64), bounds, pa.int64())]

    features = map_texts(labelled, "text", ["label"], {"features": "array<bigint>"}, distinct)
    total = labelled.agg(F.count("*").alias("n"), F.sum("label").alias("toxic")).first()
    n, toxic = total["n"], total["toxic"] or 0
    prior = (toxic + 1) / (n + 2)
    bias = float(np.log(prior / (1 - prior)))
    if toxic in (0, n):
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), bias)

    base = toxic / n
    beyond = F.col("toxic") - F.col("docs") * F.lit(base)
    signal = beyond * beyond / (F.col("docs") * F.lit(base * (1 - base)))
    chosen = (
        features.select("label", F.explode("features").alias("feature"))
        .groupBy("feature")
        .agg(F.count("*").alias("docs"), F.sum("label").alias("toxic"))
        .filter((F.col("docs") >= 3) & (signal >= 12))
        .orderBy(signal.desc(), "feature")
        .limit(max_features)
    )
    swaps = Texts.of(identity_terms)
    named, owner = _features(swaps)
    keys = np.union1d(np.array([r[0] for r in chosen.select("feature").collect()], np.int64).view(np.uint64), named)
    model = ToxicityModel(keys, np.zeros(len(keys)), bias)

    def known(texts: Texts) -> list:
        rows, found = model.known(texts)
        return [lists(found, np.searchsorted(rows, np.arange(len(texts) + 1)), pa.int32())]

    rows = map_texts(labelled, "text", ["label"], {"features": "array<int>"}, known).toArrow()
    lengths = rows["features"].combine_chunks().value_lengths().to_numpy()
    return _fit(
        model,
        rows["label"].to_numpy().astype(float),
        np.repeat(np.arange(len(lengths)), lengths),
        rows["features"].combine_chunks().flatten().to_numpy(),
        [np.searchsorted(keys, named[owner == i]) for i in range(len(identity_terms))],
        fairness,
    )


def _fit(
    model: ToxicityModel, y: np.ndarray, rows: np.ndarray, columns: np.ndarray, terms: list[np.ndarray], fairness: float
) -> ToxicityModel:
    """Adam on the logistic loss, a small ridge, and the squared score changes of all swaps."""
    n, k = len(y), len(model.keys)
    word = np.array([t[0] for t in terms], np.int64)
    term_of = np.full(k, -1)
    term_of[word] = np.arange(len(terms))
    mentions = np.bincount(term_of[columns[term_of[columns] >= 0]], minlength=len(terms)) / n
    spread, term = np.concatenate([*terms, np.zeros(0, np.int64)]).astype(np.int64), np.repeat(np.arange(len(terms)), [len(t) for t in terms])
    w, b = np.zeros(k), model.bias
    m, v = np.zeros(k + 1), np.zeros(k + 1)
    for step in range(1, 201):
        error = _sigmoid(b + np.bincount(rows, w[columns], n)) - y
        gradient = np.append(np.bincount(columns, error[rows], k) / n + 2e-4 * w, error.mean())
        own = np.bincount(term, w[spread], len(terms))
        change = own[:, None] - own[None, :]  # score change when term i is swapped for term j
        pull = 2 * fairness * (mentions[:, None] + mentions[None, :]) * change / max(1, len(terms))
        gradient[:k] += np.bincount(spread, pull.sum(axis=1)[term], k)
        m, v = 0.9 * m + 0.1 * gradient, 0.99 * v + 0.01 * gradient**2
        move = 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        w, b = w - move[:k], b - move[k]
    return ToxicityModel(model.keys, w, float(b))


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str], text: str = "text") -> DataFrame:
    """The ``keep`` columns and ``score``, the probability that the text is toxic; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # at most max_features weights
    return map_texts(docs, text, keep, {"score": "double"}, lambda texts: [shared.value.score(texts)])
