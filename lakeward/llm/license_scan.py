"""Licence statements in texts, found by ordered signature rules.

A text is read as lower-case words.  Every rule is a regular expression over those words with a few
keywords, one of which is in whatever it matches; rules run only near their keywords, so that most
texts meet none.  Where detections overlap, one that lies within another of the same or a higher
priority is dropped: "GPL" within "licensed under the GPL, version 3", say.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lakeward.llm.texts import LOWER, SpanHash, Texts, map_texts

#: Bytes that stand between words: ASCII other than letters and digits.
BETWEEN = np.ones(256, bool)
BETWEEN[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

#: No rule matches more words than this.
LONGEST_MATCH = 24

#: Exact phrases that always count, with their labels.  Each holds a keyword of some rule, so a rule's scan meets it.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: How a text says that a licence applies, from the surest to the least sure form, with the confidence in it.
#: NAME stands for the licence; the last form is the bare name.
FORMS = (
    (r"spdx licen[sc]e identifier NAME", 0.99),
    (r"(?:licensed|released|distributed|published|available|provided|issued|covered|redistribute it)(?: and or modify it)?"
     r" (?:under|by|with|subject to)(?: the| a)?(?: terms(?: and conditions)?(?: of)?)?(?: the)? NAME", 0.95),
    (r"(?:licen[sc]e|licen[sc]e type|licen[sc]e text|licensed) NAME", 0.8),
    (r"NAME", 0.6),
)

#: Licences with versions: label, keywords, name, versions.
VERSIONED = (
    ("agpl", "agpl affero", r"(?:gnu )?(?:affero general public licen[sc]e|agpl)", "1 3"),
    ("lgpl", "lgpl lesser library", r"(?:gnu )?(?:(?:lesser|library) general public licen[sc]e|lgpl)", "2 2.1 3"),
    ("gpl", "gpl gnu general", r"(?:gnu )?(?:general public licen[sc]e|gpl)", "1 2 3"),
    ("gfdl", "gfdl documentation", r"(?:gnu )?(?:free documentation licen[sc]e|gfdl)", "1.1 1.2 1.3"),
    ("apache", "apache", r"apache(?: software)?(?: licen[sc]e)?", "1 1.1 2"),
    ("mpl", "mpl mozilla", r"(?:mozilla public licen[sc]e|mpl)", "1 1.1 2"),
    ("epl", "epl eclipse", r"(?:eclipse public licen[sc]e|epl)", "1 2"),
    ("eupl", "eupl european", r"(?:european union public licen[sc]e|eupl)", "1 1.1 1.2"),
    ("cddl", "cddl distribution", r"(?:common development and distribution licen[sc]e|cddl)", "1 1.1"),
    ("osl", "osl open", r"(?:open software licen[sc]e|osl)", "1 2 2.1 3"),
    ("afl", "afl academic", r"(?:academic free licen[sc]e|afl)", "1.1 2 2.1 3"),
    ("artistic", "artistic", r"artistic(?: licen[sc]e)?", "1 2"),
    ("lppl", "lppl latex", r"(?:latex project public licen[sc]e|lppl)", "1 1.1 1.2 1.3"),
    ("boost", "boost bsl", r"(?:boost software licen[sc]e|boost)", "1"),
    ("odc-by", "odc attribution", r"(?:open data commons attribution licen[sc]e|odc by)", "1"),
    ("cecill", "cecill", r"cecill(?: free software licen[sc]e(?: agreement)?)?", "1 2 2.1"),
    ("ofl", "ofl font", r"(?:sil )?(?:open font licen[sc]e|ofl)", "1 1.1"),
)

_CC = r"(?:cc|creative commons)(?: licen[sc]e)?"

#: Licences without versions: label, keywords, name where a form of words announces it, name that can stand alone.
PLAIN = (
    ("mit", "license licence licensed identifier", r"(?:mit|expat)(?: licen[sc]e)?", r"(?:mit|expat) licen[sc]e"),
    ("isc", "license licence licensed identifier", r"isc(?: licen[sc]e)?", r"isc licen[sc]e"),
    ("zlib", "license licence licensed identifier", r"zlib(?: libpng)?(?: licen[sc]e)?", r"zlib(?: libpng)? licen[sc]e"),
    ("python", "license licence licensed identifier", r"(?:python|psf)(?: software foundation)? licen[sc]e", r"(?:python software foundation|psf) licen[sc]e"),
    ("ruby", "license licence licensed identifier", r"ruby(?: s)? licen[sc]e", r"ruby licen[sc]e"),
    ("php", "license licence licensed identifier", r"php(?: licen[sc]e)?(?: 3 01)?", r"php licen[sc]e"),
    ("postgresql", "license licence licensed identifier", r"postgresql(?: licen[sc]e)?", r"postgresql licen[sc]e"),
    ("openssl", "license licence licensed identifier", r"openssl(?: licen[sc]e)?", r"openssl licen[sc]e"),
    ("bsd-4-clause", "bsd", r"(?:bsd 4 clause|4 clause bsd|original bsd)(?: licen[sc]e)?", r"(?:bsd 4 clause|4 clause bsd|original bsd licen[sc]e)"),
    ("bsd-3-clause", "bsd", r"(?:bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd)(?: licen[sc]e)?", r"(?:bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd licen[sc]e)"),
    ("bsd-2-clause", "bsd", r"(?:bsd 2 clause|2 clause bsd|(?:simplified|freebsd) bsd)(?: licen[sc]e)?", r"(?:bsd 2 clause|2 clause bsd|simplified bsd licen[sc]e)"),
    ("bsd-0-clause", "bsd 0bsd", r"(?:0bsd|zero clause bsd)(?: licen[sc]e)?", r"(?:0bsd|zero clause bsd)"),
    ("bsd", "bsd", r"bsd(?: style)?(?: licen[sc]e)?", r"bsd(?: style)? licen[sc]e"),
    ("cc0", "cc0 cc creative", r"(?:cc0(?: 1 0)?(?: universal)?|(?:cc|creative commons) zero)", r"(?:cc0 1 0|cc0 universal|creative commons zero)"),
    ("cc-by-nc-nd", "cc creative", _CC + r" (?:by nc nd|attribution non ?commercial no ?deriv(?:ative)?s?)", r"cc by nc nd"),
    ("cc-by-nc-sa", "cc creative", _CC + r" (?:by nc sa|attribution non ?commercial share ?alike)", r"cc by nc sa"),
    ("cc-by-nc", "cc creative", _CC + r" (?:by nc|attribution non ?commercial)", r"(?:cc by nc|creative commons attribution non ?commercial)"),
    ("cc-by-nd", "cc creative", _CC + r" (?:by nd|attribution no ?deriv(?:ative)?s?)", r"(?:cc by nd|creative commons attribution no ?deriv(?:ative)?s?)"),
    ("cc-by-sa", "cc creative", _CC + r" (?:by sa|attribution share ?alike)", r"(?:cc by sa|creative commons attribution share ?alike)"),
    ("cc-by", "cc creative", _CC + r" (?:by|attribution)", r"(?:cc by [234] [05]|creative commons attribution)"),
    ("public-domain", "domain", r"public domain", r"(?:released into|dedicated to|placed in|in) the public domain"),
    ("unlicense", "unlicense", r"(?:the )?unlicense", r"the unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl", r"wtfpl"),
    ("odbl", "odbl database", r"(?:open (?:data commons )?database licen[sc]e|odbl)", r"(?:open (?:data commons )?database licen[sc]e|odbl)"),
    ("pddl", "pddl", r"pddl", r"pddl"),
    ("ms-pl", "microsoft ms", r"(?:microsoft public licen[sc]e|ms pl)", r"(?:microsoft public licen[sc]e|ms pl)"),
    ("ms-rl", "microsoft ms", r"(?:microsoft reciprocal licen[sc]e|ms rl)", r"microsoft reciprocal licen[sc]e"),
    ("ibm-pl", "ibm", r"ibm public licen[sc]e", r"ibm public licen[sc]e"),
    ("cpl", "cpl common", r"(?:common public licen[sc]e|cpl)", r"common public licen[sc]e"),
    ("qpl", "qpl", r"(?:q public licen[sc]e|qpl)", r"q public licen[sc]e"),
    ("sspl", "sspl server", r"(?:server side public licen[sc]e|sspl)", r"(?:server side public licen[sc]e|sspl)"),
    ("busl", "business busl", r"(?:business source licen[sc]e|busl)", r"business source licen[sc]e"),
    ("elastic", "elastic", r"elastic licen[sc]e", r"elastic licen[sc]e"),
    ("open-government", "government ogl", r"(?:open government licen[sc]e|ogl)", r"open government licen[sc]e"),
    ("openrail", "openrail rail", r"(?:open ?rail|responsible ai licen[sc]e)(?: [ms]{1,2})?", r"openrail"),
    ("all-rights-reserved", "reserved", r"all rights reserved", r"all rights reserved"),
)


@dataclass(frozen=True)
class Rule:
    """A rule with a smaller ``rank`` has the higher priority."""

    rank: int
    label: str
    keywords: frozenset[str]
    pattern: re.Pattern
    confidence: float


def _version(number: str) -> str:
    """A version as texts write it: 3, 3.0, v3, version 3 or, with what may follow, GPL-3.0-or-later."""
    whole, _, part = number.partition(".")
    digits = f"{whole} {part}" if part else f"{whole}(?: 0)?"
    return rf"(?: licen[sc]e)?(?: version| v| ver)? v?{digits}(?: only| or (?:\(?at your option\)? )?(?:any )?later(?: version)?)?"


@lru_cache(maxsize=1)
def rules() -> tuple[Rule, ...]:
    """Every licence in every form of words: a few hundred rules, in order of priority."""
    names = []
    for label, keywords, name, versions in VERSIONED:
        # A longer version number goes first, as 2.1 begins with 2.
        for number in sorted(versions.split(), key=lambda v: (-len(v), v)):
            names.append((f"{label}-{number}", keywords, name + _version(number), name + _version(number)))
        names.append((label, keywords, name, name if "public licen" in name else None))
    names += PLAIN
    made = []
    for form, confidence in FORMS:
        for label, keywords, announced, alone in names:
            name = alone if form == "NAME" else announced
            if name:
                pattern = re.compile(rf"(?<![^ ]){form.replace('NAME', f'(?:{name})')}(?![^ ])")
                made.append(Rule(len(made), label, frozenset(keywords.split()), pattern, confidence))
    return tuple(made)


@lru_cache(maxsize=1)
def _keyword_table() -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all keywords, sorted, and marks of their lowest 16 bits, which rule out nearly every other word."""
    words = sorted({word for rule in rules() for word in rule.keywords})
    texts = Texts.of([" ".join(words)])
    starts, ends, _ = texts.words()
    hashes = np.sort(SpanHash(texts.data)(starts, ends))
    marks = np.zeros(1 << 16, bool)
    marks[(hashes & np.uint64(0xFFFF)).astype(np.int64)] = True
    return hashes, marks


@dataclass(frozen=True)
class Detection:
    """Words ``first`` to ``last`` (from 0, both included) state the licence ``label``."""

    first: int
    last: int
    label: str
    confidence: float
    phrase: bool


def unsuppressed(found: list[tuple[int, int, Rule]]) -> Iterator[tuple[int, int, Rule]]:
    """What no other detection of the same or a higher priority contains; of equal places the first rule's stays.

    Detections are taken by where they begin, longer ones first, so whatever may contain one comes before it.
    A container that a third one contains in turn still counts, as the third one then contains both.
    """
    open_ones: list[tuple[int, int, Rule]] = []
    for one in sorted(found, key=lambda f: (f[0], -f[1], f[2].rank)):
        open_ones = [other for other in open_ones if other[1] >= one[0]]
        if not any(last >= one[1] and (rule.confidence >= one[2].confidence) for _, last, rule in open_ones):
            yield one
            open_ones.append(one)


def detect(words: str, begin: int = 0) -> list[Detection]:
    """Detections in lower-case words with single spaces between them, the first of which is word ``begin``."""
    present = set(words.split(" "))
    found = []
    for rule in rules():
        if not rule.keywords.isdisjoint(present):
            found += [(m.start(), m.end(), rule) for m in rule.pattern.finditer(words)]
    places = [(a, b, rule.label, rule.confidence, False) for a, b, rule in unsuppressed(found)]
    for phrase, label in PHRASES.items():
        places += [(m.start(), m.end(), label, 1.0, True) for m in re.finditer(rf"(?<![^ ]){phrase}(?![^ ])", words)]
    out, at, word = [], 0, begin
    for a, b, label, confidence, phrase in sorted(places):
        word, at = word + words.count(" ", at, a), a
        out.append(Detection(word, word + words.count(" ", a, b), label, confidence, phrase))
    return out


def _windows(at: np.ndarray, first: int, end: int) -> Iterator[tuple[int, int]]:
    """Word ranges around the keywords ``at`` that hold every match, joined where they meet."""
    cuts = np.flatnonzero(np.diff(at) > 2 * LONGEST_MATCH) + 1
    for group in np.split(at, cuts):
        yield max(first, int(group[0]) - LONGEST_MATCH), min(end, int(group[-1]) + LONGEST_MATCH + 1)


def _scan(texts: Texts) -> list:
    texts = texts.mapped(LOWER)
    starts, ends, bounds = texts.words(BETWEEN)
    hashes, marks = _keyword_table()
    found: list[list[dict]] = [[] for _ in range(len(texts))]
    if len(starts):
        of_word = SpanHash(texts.data)(starts, ends)
        near = np.flatnonzero(marks[(of_word & np.uint64(0xFFFF)).astype(np.int64)])
        near = near[np.isin(of_word[near], hashes)]
        owner = np.searchsorted(bounds, near, "right") - 1
        for text in np.unique(owner):
            for a, b in _windows(near[owner == text], int(bounds[text]), int(bounds[text + 1])):
                words = b" ".join(texts.data[s:e].tobytes() for s, e in zip(starts[a:b], ends[a:b], strict=True)).decode()
                found[text] += [vars(d) for d in detect(words, a - int(bounds[text]))]
    kind = pa.list_(pa.struct({"first": pa.int64(), "last": pa.int64(), "label": pa.string(), "confidence": pa.float64(), "phrase": pa.bool_()}))
    return [np.diff(bounds), pa.array(found, kind)]


def scan_licenses(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The ``keep`` columns, ``n_words`` and ``licenses`` of every document, repeated rows included.

    ``licenses`` lists each detection with its first and last word, label, confidence, and whether it is
    one of the exact ``PHRASES``, which nothing suppresses.  A null or empty text has no words and an empty list.
    """
    kind = "array<struct<first: bigint, last: bigint, label: string, confidence: double, phrase: boolean>>"
    return map_texts(docs, text, keep, {"n_words": "bigint", "licenses": kind}, _scan)
