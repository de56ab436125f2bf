"""The text operators against brute force on small rows, odd ones included."""

from __future__ import annotations

import hashlib
import random
import re
import time

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lakeward.llm.chunk_dedup import duplicate_groups
from lakeward.llm.decontamination import find_leaks
from lakeward.llm.jaccard_join import near_duplicates
from lakeward.llm.language_model import score_texts
from lakeward.llm.packing import piece_bounds, plan
from lakeward.llm.page_text import extract_pages, main_text
from lakeward.llm.quality import score_quality, train_quality
from lakeward.llm.token_totals import apply_batch, totals
from lakeward.llm.toxicity import score_toxicity, train_toxicity
from lakeward.llm.web_archive import look_up, write_archives

WORDS = [f"w{i * 7919 % 1009}" for i in range(400)]
LONG = " ".join(WORDS[:120])
TEXTS = [
    (1, LONG), (2, LONG.replace(" ", "\n ")), (3, LONG + " end"), (4, None), (5, ""), (6, " \t"), (7, "One two"),
    (8, "one TWO"), (9, " ".join(WORDS[150:300])), (10, " ".join(WORDS * 60)), (11, "É x"), (7, "One two"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(TEXTS, "doc_id long, text string").withColumns({"score": F.lit(1), "id": F.lit("x"), "t": F.lit(0)})


def test_equal_texts_share_the_smallest_key(docs):
    plain = {}
    for key, text in TEXTS:
        plain.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(key)
    want = sorted((k, min(g), len(g), k == min(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in plain.items() for k in g)
    assert sorted(map(tuple, duplicate_groups(docs).collect())) == want


def _near_duplicates_by_all_pairs(texts):
    def shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {k: shingles(t) for k, t in texts}
    links = [(a, b) for a in sets for b in sets if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    label, before = {k: k for k in sets}, None
    while label != before:
        before = dict(label)
        for a, b in links:
            label[a] = min(label[a], label[b])
    return {(k, len(s), label[k]) for k, s in sets.items()}


def test_near_duplicates_match_all_pairs(docs):
    assert {tuple(r) for r in near_duplicates(docs).collect()} == _near_duplicates_by_all_pairs(TEXTS)


def test_near_duplicates_link_outlying_copies(spark):
    """Copies with one to nine changed or dropped words, so that many are near another copy but not near the original."""
    rng, texts = random.Random(5), []
    for key in range(240):
        words = WORDS[:90] if key % 3 else WORDS[60:150]
        for at in rng.sample(range(90), rng.randint(1, 9)):
            words = [*words[:at], *rng.choice([[], [f"x{rng.randint(0, 3)}"]]), *words[at + 1 :]]
        texts.append((key, " ".join(words)))
    want = _near_duplicates_by_all_pairs(texts)
    assert 2 < len({label for _, _, label in want}) < 200
    assert {tuple(r) for r in near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()} == want


def test_leaks_with_a_few_edits_are_found(spark, docs):
    passage = " ".join(WORDS[20:50])
    items = spark.createDataFrame([(1, passage.upper()), (2, passage.replace("w", "v", 3)), (3, None), (4, "short"), (5, "zq " * 40)], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"], r["edits"]) for r in find_leaks(docs, items).collect()}
    assert got == {(d, i, e) for d in (1, 2, 3, 10) for i, e in ((1, 0), (2, 3))}


def test_short_passages_are_found_as_whole_words(spark):
    texts = [(1, "So: Who  wrote\nHamlet? He did"), (2, "who wrote hamlets"), (3, "他问中国的首都是哪里吗"), (4, "It is pi."), (5, "A spin, then pi"), (6, None), (7, "éa b")]
    items = [(1, " who wrote hamlet"), (2, "中国的首都是哪里"), (3, "pi"), (4, ""), (5, " "), (6, None), (7, "a"), (8, "who wrote hamlet? he did it")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r["doc_id"], r["item_id"], r["edits"]) for r in found) == [(1, 1, 0), (3, 2, 0), (4, 3, 0), (5, 3, 0), (5, 7, 0)]
    assert {r["end_at"] for r in found if r["doc_id"] == 5} == {1, 15}


def test_model_prefers_known_word_orders(docs):
    rows = score_texts(docs, F.col("doc_id") == 3).collect()
    assert len(rows) == len(TEXTS)
    by_key = {r["doc_id"]: r for r in rows}
    assert by_key[3]["n_tokens"] == 122 and by_key[3]["n_known"] == 121
    assert by_key[3]["score"] > by_key[3]["base_score"]
    assert by_key[4]["n_tokens"] == 1 and by_key[4]["score"] < 0


def test_classifiers_learn_and_survive_one_label(spark, docs):
    made_up = [(f"{w} {v} plain words here", int(v == "awful")) for w in WORDS[:60] for v in ("awful", "lovely")]
    labelled = spark.createDataFrame(made_up, "text string, label int")
    tests = spark.createDataFrame([(1, "awful thing"), (2, "lovely women"), (3, None)], "k long, text string")
    scores = {r["k"]: r["score"] for r in score_toxicity(tests, train_toxicity(labelled), ["k"]).collect()}
    assert scores[1] > 0.5 > scores[2]
    shouted = labelled.withColumn("text", F.when(F.col("label") == 1, F.upper("text")).otherwise(F.col("text")))
    loud = spark.createDataFrame([(1, "SOME WORDS SAID LOUD"), (2, "some words said low")], "k long, text string")
    scores = {r["k"]: r["score"] for r in score_quality(loud, train_quality(shouted), ["k"]).collect()}
    assert scores[1] > scores[2]
    for nothing in (labelled.filter("label = 1"), labelled.limit(0)):
        assert score_toxicity(docs, train_toxicity(nothing), ["doc_id"]).count() == len(TEXTS)
        assert score_quality(docs, train_quality(nothing), ["doc_id"]).count() == len(TEXTS)


def test_plans_place_every_piece_within_sequences():
    histogram = {n: 3 + n * 37 % 50 for n in range(1, 65)}
    planned = plan(histogram, 64)
    placed = dict.fromkeys(histogram, 0)
    for lengths, copies in planned:
        assert sum(n * times for n, times in lengths.items()) <= 64
        for n, times in lengths.items():
            placed[n] += times * copies
    assert placed == histogram
    least = -(-sum(n * c for n, c in histogram.items()) // 64)
    assert sum(c for _, c in planned) <= 1.02 * least + 1
    assert piece_bounds(10, 4).tolist() == [0, 2, 6, 10] and piece_bounds(8, 4).tolist() == [0, 4, 8]


def test_totals_follow_changes_and_count_a_batch_once(spark, tmp_path):
    root = str(tmp_path / "totals")
    columns = "source string, lang string, tokenizer string, tokens long, sign int"
    apply_batch(spark, root, "a", spark.createDataFrame([("s", "en", "v", 10, 1), ("s", None, "v", 5, 1)], columns))
    for _ in range(2):
        apply_batch(spark, root, "b", spark.createDataFrame([("s", "en", "v", 10, -1), ("s", "en", "v", 12, 1), ("s", None, "v", 5, -1)], columns))
    assert [tuple(r) for r in totals(spark, root).collect()] == [("s", "en", "v", 1, 12)]


def test_page_text_leaves_out_what_surrounds_the_article(spark):
    page = (
        "<body><nav>Menu</nav><div class='cookie-notice'>We</div><article><h1>A &amp; B</h1><p>One\n two<br>three<p>Four"
        "<div class=comments><p>Me too</div></article><footer>F</footer></body>"
    )
    assert main_text(page) == "A & B\nOne two three\nFour"
    assert main_text(None) == ""
    rows = [(i, "http://h/", f"<body><div>Site name</div><div>Text {i}</div></body>") for i in range(12)] + [(12, None, None)]
    got = extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), ["page_id"]).collect()
    assert {(r["page_id"], r["text"]) for r in got} == {(i, f"Text {i}") for i in range(12)} | {(12, "")}


def test_frames_around_the_article_do_not_take_it_along():
    article = "<h1>Title</h1><div><h2 id='social-history'>Past</h2><p>One two three</p></div>"
    for page in (
        f"<form><div>Site</div><article>{article}</article></form>",
        f"<div class='content-sidebar-wrap'><main>{article}</main><div class='sidebar'><article>Teaser</article></div></div>",
        f"<main><form>{article}</form></main>",
        f"<form><article>{article}</article><aside><article>Teaser</article></aside></form>",
        f"<form><article>{article}</article></form><aside><article>Teaser</article></aside>",
    ):
        assert main_text(f"<body>{page}</body>") == "Title\nPast\nOne two three"
    plain = "<h1>Title</h1><p>One two three</p>"
    for page in (f"<form>{plain}</form>", f"<div class='content-sidebar-wrap'>{plain}<div class='sidebar'>Ad</div></div><footer>F</footer>"):
        assert main_text(f"<body>{page}</body>") == "Title\nOne two three"
    assert main_text("<p>Short</p><div class='comments'><p>Much longer than the text itself</p></div>") == "Short"
    assert main_text("<article><p>Text</p></article><aside><article>Teaser</article></aside>") == "Text"


def _page_texts(spark, pages):
    rows = [(i, "http://h/", page) for i, page in enumerate(pages)]
    got = extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), ["page_id"]).collect()
    return [r["text"] for r in sorted(got, key=lambda r: r["page_id"])]


def test_copies_of_a_page_are_no_template(spark):
    framed = [f"<body><nav>Menu {i}</nav><article><div><p>Told once</p></div></article></body>" for i in range(6)]
    bare = ["<body><div>Site name</div><p>Told plainly</p></body>"] * 6
    others = [f"<body><div>Site name</div><p>Text {i}</p></body>" for i in range(6)]
    assert _page_texts(spark, framed + bare + others) == ["Told once"] * 6 + ["Told plainly"] * 6 + [f"Text {i}" for i in range(6)]
    shared = [f"<article><div><p>A long story that many pages tell</p></div><p>No {i}</p></article>" for i in range(6)]
    assert _page_texts(spark, shared) == [f"A long story that many pages tell\nNo {i}" for i in range(6)]


def test_shared_headings_and_cells_stay_within_an_article(spark):
    told = "<h2>Introduction</h2><p>Text {0}</p><table><tr><td>Yes<td>{0}</tr></table><ul><li>Same</ul><h2>Notes</h2><p>More {0}</p>"
    want = [f"Introduction\nText {i}\nYes\n{i}\nSame\nNotes\nMore {i}" for i in range(6)]
    marked = [f"<body><div>Site</div><article>{told.format(i)}</article></body>" for i in range(6)]
    assert _page_texts(spark, marked) == want
    plain = [f"<body><div>Site</div><h1>Title {i}</h1>{told.format(i)}<p>All rights reserved</p></body>" for i in range(6)]
    assert _page_texts(spark, plain) == [f"Title {i}\n{text}" for i, text in enumerate(want)]


def test_malformed_pages_take_time_in_proportion():
    begin = time.process_time()
    for page in ("<b " * 100_000, "<script <!" * 30_000, "<div>" * 20_000 + "x" + "</div>" * 20_000, "<p class=\"a" * 30_000):
        main_text(page)
    assert time.process_time() - begin < 10


def test_a_section_s_notice_is_template_on_a_large_site_too(spark):
    pages = [f"<body><div>{'Section notice' if i < 6 else f'Other {i}'}</div><p>Text {i}</p></body>" for i in range(100)]
    assert _page_texts(spark, pages)[:7] == [f"Text {i}" for i in range(6)] + ["Other 6\nText 6"]


def test_corpus_stages_tell_rows_apart_without_unique_ids(spark, tmp_path):
    story, other, third, passage = (" ".join(WORDS[a : a + 60]) for a in (0, 80, 160, 240))
    rows = [
        (None, story), (None, other), (5, other), (5, other), (3, third), (4, third), (3, story + " end"), (6, passage), (6, "Clean"), (None, "Plain"),
    ]
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = corpus_pipeline.with_row_keys(spark.createDataFrame(rows, "doc_id long, text string"))
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[1:]):
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / str(number)))
        before, docs = docs, spark.read.parquet(str(tmp_path / str(number)))
    kept = {(r["doc_id"], r["text"]) for r in before.collect()}
    assert kept == {(3, story + " end"), (5, other), (3, third), (6, "Clean"), (None, "Plain")}
    assert before.count() == docs.select("row_key", "piece").distinct().count() == docs.count() == 5


def test_archive_round_trip(spark, tmp_path):
    rows = [(1, "http://a.b/x", "same"), (2, "http://a.b/x#top", "same"), (3, None, None), (4, "https://b/é?q=1", "é\r\n\r\n" * 3000), (5, "http://[", "")]
    pages, root = spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "archive")
    files = write_archives(pages, f"file://{root}")
    got = {r["page_id"]: r for r in look_up(files, f"file://{root}", pages.select("url"), with_payload=True).collect()}
    assert {k: r["refers_to"] for k, r in got.items()} == {1: 2, 2: None, 3: 5, 4: None, 5: None}
    assert bytes(got[4]["payload"]).decode() == rows[3][2] and got[1]["payload_bytes"] == 4


def test_archive_keeps_pages_without_or_with_repeated_keys(spark, tmp_path):
    rows = [(None, "http://a/", "same"), (1, "http://a/", "same"), (1, "http://a/", "other"), (2, "http://a/", "same"), (2, "http://a/", "same"), (3, "http://b/", "other")]
    pages, root = spark.createDataFrame(rows, "page_id long, url string, html string"), f"file://{tmp_path}/archive"
    got = look_up(write_archives(pages, root), root, pages.select("url"), with_payload=True).collect()
    assert sorted((r["page_id"] or 0, r["refers_to"] or 0, bytes(r["payload"] or b"").decode()) for r in got) == [
        (0, 0, "same"), (1, 2, ""), (1, 3, ""), (2, 0, "same"), (2, 0, "same"), (3, 0, "other")]
    assert look_up(write_archives(pages.limit(0), root), root, pages.select("url")).count() == 0
