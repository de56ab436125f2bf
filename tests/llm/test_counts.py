"""Counts and scores of the language model, and token totals, against plain Python."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import pytest
import tokenizers
from pyspark.sql import functions as F

from lakeward.llm.chunk_dedup import duplicate_groups
from lakeward.llm.language_model import score_texts
from lakeward.llm.token_totals import apply_batch, count_tokens, fold_batches, totals
from lakeward.llm.tokens import Tokenizer

NAMES = ("Ana", "Rui", "Eva", "Gil", "Ida", "Leo", "Mia")
TEXTS = [(i, f"The cat of {NAMES[i % 7]} sat\ton the {('mat', 'sofa', 'bed')[i % 3]} and THE dog {'slept' if i % 4 else 'ran off'} " * (1 + i % 3)) for i in range(60)]
TEXTS += [(60, None), (61, ""), (62, " \n"), (63, "unseen words only"), (64, "É the É"), (65, "the the the the")]
HELD_OUT = {3, 17, 44, 61, 63}
START, END = "<start>", "<end>"


def _pairs(text):
    tokens = [w.decode() for w in (text or "").encode().lower().split()] + [END]
    return list(zip([START, *tokens[:-1]], tokens, strict=True))


def _level(before):
    return min(39, math.frexp(before)[1])


def _model():
    """Counts of the training texts, and weights learnt with every text taken out of the counts in turn."""
    training = [_pairs(text) for key, text in TEXTS if key not in HELD_OUT]
    words, pairs = Counter(w for t in training for _, w in t), Counter(p for t in training for p in t)
    words[START] = len(training)
    total, distinct = sum(map(len, training)), len(words) - 1
    seen = []
    for text in training:
        own, own_pairs = Counter(w for _, w in text) + Counter([START]), Counter(text)
        for before, word in text:
            left = words[before] - own[before]
            seen.append((_level(left), ((pairs[before, word] - own_pairs[before, word]) / max(1, left), (words[word] - own[word]) / total, 1 / (distinct + 1))))
    weights = defaultdict(lambda: (0.4, 0.4, 0.2))
    for _ in range(100):
        found = defaultdict(lambda: [0.1, 0.1, 0.1])
        for level, estimates in seen:
            parts = [w * e for w, e in zip(weights[level], estimates, strict=True)]
            for i, part in enumerate(parts):
                found[level][i] += part / sum(parts)
        weights.update({level: tuple(x / sum(f) for x in f) for level, f in found.items()})
    return words, pairs, total, distinct, weights


def test_scores_follow_from_counts_and_learnt_weights(spark):
    words, pairs, total, distinct, weights = _model()
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string").repartition(3)
    rows = {r["doc_id"]: r for r in score_texts(docs, F.col("doc_id").isin(HELD_OUT)).collect()}
    assert rows.keys() == {key for key, _ in TEXTS}
    for key, text in TEXTS:
        row, tokens = rows[key], _pairs(text)
        assert (row["held_out"], row["n_tokens"], row["n_known"], row["train_tokens"]) == (key in HELD_OUT, len(tokens), sum(words[w] > 0 for _, w in tokens), total)
        assert row["base_score"] == pytest.approx(sum(math.log10((words[w] + 1) / (total + distinct + 1)) for _, w in tokens))
        mixed = 0.0
        for before, word in tokens:
            a, b, c = weights[_level(words[before])] if words[before] else weights[0]
            mixed += math.log10(a * pairs[before, word] / max(1, words[before]) + b * words[word] / total + c / (distinct + 1))
        # The operator learns its weights from estimates rounded to half a power of two.
        assert row["score"] == pytest.approx(mixed, rel=0.03)


def test_totals_equal_a_recount_of_what_is_there(spark, tmp_path):
    folder, root = os.environ["TOKENIZER_DIR"], str(tmp_path / "totals")
    plain = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    ours = Tokenizer.load(os.path.join(folder, "byte_bpe_50k.tiktoken"))

    def send(batch, *signed):
        rows = [(source, lang, text, sign) for sign, docs in signed for source, lang, text in docs]
        counted = count_tokens(spark.createDataFrame(rows, "source string, lang string, text string, sign int"), ours, ["source", "lang", "sign"])
        apply_batch(spark, root, batch, counted)

    arrived = [("web" if key % 3 else None, "en" if key % 2 else "pt", text) for key, text in TEXTS]
    revised = [(source, lang, f"{text} revised é") for source, lang, text in arrived[:20]]
    send("arrivals", (1, arrived))
    send("revisions", (-1, arrived[:20]), (1, revised))
    fold_batches(spark, root)
    send("revisions", (-1, arrived[:20]), (1, revised))
    send("deletions", (-1, arrived[20:30]))
    want = defaultdict(lambda: [0, 0])
    for source, lang, text in revised + arrived[30:]:
        want[source, lang][0] += 1
        want[source, lang][1] += len(plain.encode(text or "", add_special_tokens=False).ids)
    for _ in range(2):
        assert {(r["source"], r["lang"]): [r["documents"], r["tokens"]] for r in totals(spark, root).collect()} == want
        fold_batches(spark, root)


def test_missing_keys_keep_their_groups(spark):
    rows = [(None, "a"), (None, "a b"), (2, "a  b"), (3, "a"), (3, "a"), (None, "alone"), (None, None), (None, "")]
    got = duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["keep_id"] or 0, r["group_size"], r["kept"]) for r in got) == [
        (0, 0, 1, True), (0, 0, 2, True), (0, 0, 2, True), (0, 2, 2, False), (0, 3, 3, False), (2, 2, 2, True), (3, 3, 3, True), (3, 3, 3, True)]
