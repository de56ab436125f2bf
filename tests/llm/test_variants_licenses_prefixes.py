"""Spelling variants, licence statements and shared conversation beginnings against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from lakeward.llm import spelling_variants as spelling
from lakeward.llm.license_scan import PHRASES, detect, rules, scan_licenses
from lakeward.llm.prefix_trie import shared_prefixes
from lakeward.llm.spelling_variants import LETTERS, spelling_variants

LONG = "a" * 3000
WORDS = (
    ["colour"] * 9 + ["color"] * 20 + ["Colours"] * 4 + ["coolor"] * 3 + ["ÉCOLE", "École", "école"] * 3 + ["ecole"] * 4 + ["letter"] * 5 + ["leter"] * 5
    + ["abcde"] * 3 + ["abcdf"] * 6 + ["abcdg"] * 6 + ["rare"] * 9 + ["lonely"] * 3 + ["twice"] * 2 + [LONG] * 3 + [LONG + "b"] * 7 + ["straße"] * 3 + ["strasse"] * 8
)


def _variants(counts: Counter) -> set[tuple]:
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}

    def near(a: str, b: str) -> bool:
        if len(a) > len(b):
            a, b = b, a
        same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
        return a != b and len(b) - len(a) <= 1 and b[same + 1 :] == a[same + (len(a) == len(b)) :]

    forms, out = {}, set()
    for w, n in words.items():
        found = sorted((-m, v) for v, m in words.items() if near(w, v))
        forms[w] = found[0][1] if found and -found[0][0] >= 2 * n else None
        out.add((w, forms[w], n, len(found), words[forms[w]] if forms[w] else None))

    def root(w: str) -> str:
        return root(forms[w]) if forms[w] else w

    return {(w, form, root(w), *rest) for w, form, *rest in out}


def test_variants_match_all_pairs(spark, monkeypatch):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    texts = [" ".join(WORDS[i::7]) + "1x" for i in range(7)] + [None, "", "42 - !"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    want = _variants(Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")))
    assert {tuple(r) for r in spelling_variants(docs).collect()} == want
    assert ("coolor", "color", "color", 3, 1, 20) in want
    # A vocabulary too large for one pass.
    monkeypatch.setattr(spelling, "BLOCKS_PER_PASS", 3)
    assert {tuple(r) for r in spelling_variants(docs).collect()} == want
    assert spelling_variants(docs.limit(0)).count() == 0


def test_filters_hold_every_word_and_few_others():
    words = sorted({"".join(chr(c) for c in np.random.default_rng(i).choice(LETTERS, 8)) for i in range(3000)})
    blocks = spelling.Blocks({8: len(words)})
    part = np.zeros(blocks.total, np.uint64)
    for _, letters in spelling._by_length(words):
        block, bits = blocks.place((spelling._CODES[letters] * spelling._powers(8)).sum(axis=1, dtype=np.uint64), 8)
        np.bitwise_or.at(part, block.astype(np.int64), bits)
    edited = {word[:3] + ("b" if word[3] == "a" else "a") + word[4:]: word for word in words}
    assert {other for _, other, _ in spelling._probe(list(edited), blocks, part, 0)} >= set(edited.values())
    assert sum(1 for _ in spelling._probe(words, blocks, part, 0)) < 0.01 * len(words) * 8 * 90


def test_licences_are_found_as_words(spark):
    texts = [
        "This work is licensed under the GNU General Public License, version 3.", "Licensed under CC BY-NC 4.0.", "x " * 500 + "Released under the MIT License.",
        "Licensed under the Apache License, Version 2.0 or SPDX-License-Identifier: LGPL-2.1-or-later", "mit einer Lizenz, license", "cc by nc cc-by-nc", None, "", "é-É 5"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, licenses string")
    rows = {r["doc_id"]: r for r in scan_licenses(docs, ["doc_id"]).collect()}
    assert [sorted({d["label"] for d in rows[i]["licenses"]}) for i in range(9)] == [
        ["gpl-3"], ["cc-by-nc"], ["mit"], ["apache-2", "lgpl-2.1"], [], ["cc-by-nc"], [], [], []]
    assert [rows[i]["n_words"] for i in (0, 6, 7, 8)] == [12, 0, 0, 3]
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        places = [(at, label) for phrase, label in PHRASES.items() for at in range(len(words)) if words[at : at + len(phrase.split())] == phrase.split()]
        assert sorted((d["first"], d["label"]) for d in rows[i]["licenses"] if d["phrase"]) == sorted(places)
    assert scan_licenses(docs.limit(0), ["doc_id"]).count() == 0


def test_a_longer_statement_suppresses_what_it_contains():
    assert len(rules()) > 300
    found = detect("under the terms of the gnu lesser general public license version 2 1 or later and gpl")
    assert [(d.label, d.first, d.last) for d in found] == [("lgpl-2.1", 5, 14), ("gpl", 16, 16)]
    assert [d.label for d in detect("bsd 3 clause")] == ["bsd-3-clause"]


def _beginnings(turns, silent):
    convs = defaultdict(list, {c: [] for c in silent})
    for c, turn, role, text in turns:
        if c is not None:
            convs[c].append((turn is not None, turn or 0, role or "", text or ""))
    convs = {c: [t[2:] for t in sorted(rows)] for c, rows in convs.items()}
    members = defaultdict(list)
    for c, said in convs.items():
        for d in range(len(said) + 1):
            members[tuple(said[:d])].append(c)
    out = set()
    for node, who in members.items():
        below = [k for k in members if k[: len(node)] == node]
        children = [k for k in below if len(k) == len(node) + 1]
        leaves = [k for k in below if not any(o[: len(k)] == k and len(o) > len(k) for o in below)]
        saved = sum((len(members[k]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", k[-1][1])) for k in below if k)
        ends = ",".join(str(c) for c in sorted(who) if len(convs[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.add((min(who), len(node), parent, len(who), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def test_shared_beginnings_match_brute_force(spark):
    # Made-up chats: copies, one within another, a long one that others leave at many depths, and odd rows.
    turns = [(c, t, "user", f"word {t}") for c in (3, 4, 10) for t in range(c)]
    turns += [(20 + k, t, "user", f"word {t}" if t < k else f"other {k} {t}") for k in range(0, 40, 5) for t in range(k + 2)]
    turns += [(100 + i, 0, "user", "Same  start") for i in range(30)] + [(100 + i, 1, "assistant", f"answer {i % 4}") for i in range(25)]
    turns += [(7, None, None, None), (7, 0, "a", "b"), (8, 0, None, ""), (8, 1, "a", "b"), (9, 2, "ab", ""), (-5, 2, "a", "b"), (None, 0, "a", "lost")]
    rows = spark.createDataFrame([(*r, "x") for r in turns], "conv_id long, turn long, role string, text string, key string")
    silent = spark.createDataFrame([(500,), (3,), (None,)], "conv_id long")
    got = shared_prefixes(rows, silent).collect()
    want = _beginnings(turns, [500])
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert shared_prefixes(rows.limit(0)).count() == 0
    assert [tuple(r)[:7] for r in shared_prefixes(rows.limit(0), silent.filter(F.col("conv_id") == 3)).collect()] == [(3, 0, None, 1, 0, 1, 0)]
