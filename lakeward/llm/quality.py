"""Quality classifier by attention over the passages of a document.

A document's label says nothing about where it is good or bad, so the model learns that itself
(attention-based multiple-instance learning): every passage of 64 words is encoded, a gated
attention weighs the passages, and the weighted sum of their encodings is scored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.llm.texts import SpanHash, Texts, map_texts

PASSAGE_WORDS = 64
_HIDDEN = 16

#: Kinds of bytes: space, line end, lower case, upper case, digit, end of sentence or comma, other sign, part of a longer letter.
_KIND = np.full(256, 6, np.uint8)
_KIND[[9, 11, 12, 32]], _KIND[[10, 13]], _KIND[128:] = 0, 1, 7
_KIND[97:123], _KIND[65:91], _KIND[48:58] = 2, 3, 4
_KIND[[ord(c) for c in ".,;:"]] = 5

_FEATURES = 64 + 4


def passages(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """A row of features per passage, and the first passage of each text (with the end last).

    The features are how often each kind of byte follows each other kind (a text begins as if after a space), the passage's length, its
    mean word length, and the shares of words that repeat the previous word or any earlier one.
    A text without words is one passage of zeros.
    """
    starts, ends, bounds = texts.words()
    words = np.diff(bounds)
    count = np.maximum(1, -(-words // PASSAGE_WORDS))
    first = np.append(0, np.cumsum(count))
    n = int(first[-1])
    owner = np.repeat(np.arange(len(texts)), count)
    part = np.arange(n) - first[owner]
    begin = texts.bounds[owner].copy()
    later = part > 0
    begin[later] = starts[bounds[owner[later]] + part[later] * PASSAGE_WORDS]
    of_byte = np.repeat(np.arange(n), np.diff(np.append(begin, len(texts.data))))
    kind = _KIND[texts.data].astype(np.int64)
    follows = np.zeros_like(kind)
    follows[1:] = kind[:-1]
    follows[texts.bounds[:-1][texts.bounds[:-1] < len(kind)]] = 0
    size = np.maximum(1, np.bincount(of_byte, minlength=n))[:, None]
    out = np.zeros((n, _FEATURES), np.float32)
    out[:, :64] = np.bincount(of_byte * 64 + follows * 8 + kind, minlength=n * 64).reshape(n, 64) / size

    of_word = first[np.repeat(np.arange(len(texts)), words)] + (
        np.arange(len(starts)) - np.repeat(bounds[:-1], words)
    ) // PASSAGE_WORDS
    total = np.bincount(of_word, minlength=n)
    some = np.maximum(1, total)
    hashes = SpanHash(texts.data)(starts, ends)
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (of_word[1:] == of_word[:-1])
    distinct = np.unique((of_word.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24))) >> np.uint64(40)
    out[:, 64] = np.log1p(total)
    out[:, 65] = np.bincount(of_word, ends - starts, n) / some
    out[:, 66] = np.bincount(of_word, again, n) / some
    out[:, 67] = 1 - np.bincount(distinct.astype(np.int64), minlength=n) / some
    return out, first


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    parts: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        """Every step from passages to document scores, kept for the gradients."""
        p, begin, owner = self.parts, first[:-1], np.repeat(np.arange(len(first) - 1), np.diff(first))
        x = np.clip((x - self.mean) / self.scale, -6, 6)
        h = np.tanh(x @ p["encode"] + p["encode_bias"])
        t, g = np.tanh(h @ p["attend"]), _sigmoid(h @ p["gate"])
        e = (t * g) @ p["weigh"]
        e = np.exp(e - np.maximum.reduceat(e, begin)[owner])
        a = e / np.add.reduceat(e, begin)[owner]
        m = np.add.reduceat(a[:, None] * h, begin)
        return {"x": x, "h": h, "t": t, "g": g, "a": a, "m": m, "owner": owner, "y": _sigmoid(m @ p["score"] + p["bias"])}

    def score(self, texts: Texts) -> np.ndarray:
        return self.forward(*passages(texts))["y"].astype(float)


def train_quality(labelled: DataFrame, text: str = "text", label: str = "label", epochs: int = 30) -> QualityModel:
    """Fit on ``labelled`` (label 0 or 1), which should be a bounded sample as ``sample_labelled`` draws it.

    Rows with a null label are left out.  With one label only, or none, every score is that label's
    smoothed share.
    """
    labelled = labelled.filter(F.col(f"`{label}`").isNotNull()).withColumnRenamed(label, "label")

    def encoded(texts: Texts) -> list:
        rows, first = passages(texts)
        return [pa.array([rows[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)], pa.binary())]

    table = map_texts(labelled, text, ["label"], {"passages": "binary"}, encoded).toArrow()
    y = table["label"].to_numpy().astype(np.float32)
    bags = [np.frombuffer(b.as_buffer(), np.float32).reshape(-1, _FEATURES) for c in table["passages"].chunks for b in c]
    everything = np.concatenate([*bags, np.zeros((1, _FEATURES), np.float32)])
    prior = (y.sum() + 1) / (len(y) + 2)
    draw = np.random.default_rng(7)
    shapes = {
        "encode": (_FEATURES, _HIDDEN), "encode_bias": (_HIDDEN,), "attend": (_HIDDEN, _HIDDEN), "gate": (_HIDDEN, _HIDDEN),
        "weigh": (_HIDDEN,), "score": (_HIDDEN,), "bias": (),
    }
    parts = {k: (draw.normal(0, 1 / np.sqrt(max(1, s[0])), s) if s else np.array(0.0)).astype(np.float32) for k, s in shapes.items()}
    parts["bias"] = np.array(np.log(prior / (1 - prior)), np.float32)
    model = QualityModel(everything.mean(axis=0), everything.std(axis=0) + 1e-3, parts)
    if len(np.unique(y)) < 2:
        parts["score"] *= 0
        return model
    moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in parts.items()}
    step, size = 0, 128
    for _ in range(max(epochs, 300 * size // len(y))):
        order = draw.permutation(len(y))
        for i in range(0, len(y), size):
            chosen = order[i : i + size]
            first = np.append(0, np.cumsum([len(bags[j]) for j in chosen]))
            gradients = _gradients(model, np.concatenate([bags[j] for j in chosen]), first, y[chosen])
            step += 1
            for k, g in gradients.items():
                m, v = moments[k]
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                parts[k] = parts[k] - 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return model


def _gradients(model: QualityModel, x: np.ndarray, first: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
    """Of the mean logistic loss with a small ridge on the weights."""
    p, f = model.parts, model.forward(x, first)
    h, t, g, a, owner = f["h"], f["t"], f["g"], f["a"], f["owner"]
    error = (f["y"] - y) / len(y)
    by_bag = error[:, None] * p["score"]
    through = (h * by_bag[owner]).sum(axis=1)
    e = a * (through - np.add.reduceat(a * through, first[:-1])[owner])
    inner = e[:, None] * p["weigh"]
    dt, dg = inner * g * (1 - t * t), inner * t * g * (1 - g)
    dh = (a[:, None] * by_bag[owner] + dt @ p["attend"].T + dg @ p["gate"].T) * (1 - h * h)
    found = {
        "encode": f["x"].T @ dh, "encode_bias": dh.sum(axis=0), "attend": h.T @ dt, "gate": h.T @ dg,
        "weigh": (t * g).T @ e, "score": f["m"].T @ error, "bias": error.sum(),
    }
    return {k: v + 1e-4 * p[k] * (k != "bias") for k, v in found.items()}


def score_quality(
    docs: DataFrame, model: QualityModel, keep: list[str], text: str = "text", score: str = "score"
) -> DataFrame:
    """The ``keep`` columns and ``score``, the probability that the text is of good quality; null counts as empty."""
    return map_texts(docs, text, keep, {score: "double"}, lambda texts: [model.score(texts)])
