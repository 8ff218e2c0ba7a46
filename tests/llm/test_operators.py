"""The text operators against brute force, exact round trips and held-out labels, on small made-up rows."""

import html
import os
import random
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import decontamination, licences, mixing, near_duplicates, neighbours, page_text, token_counts, token_files, toxicity, web_archives

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
DOCS = "doc_id long, text string, lang string, source string, n_chars long, score double"
#: Texts that are likely to break something.
ODD = [None, "", "  ", "a", "É à  ß\t\n", "a<|endoftext|> b", "x" * 5000, "one two " * 4000, "日本語 テキスト 123", "don't  we'll 'S"]


def frame(spark, texts, source="s"):
    """Documents with a clashing extra column, a repeated row and a row of nulls."""
    rows = [(i, t, "en", source, len(t or ""), 0.5) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, *rows[-1:], (None, None, None, None, None, None)], DOCS)


def prose(rng, n):
    return " ".join(rng.choice(["river", "stone", "window", "garden", "paper", "light", "morning", "music", "table", "winter"]) + rng.choice("abcdefgh") for _ in range(n))


def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(VOCABULARY)


def test_token_counts_equal_the_library(spark):
    got = token_counts.count_document_tokens(frame(spark, ODD), VOCABULARY).collect()
    want = tokenizer()
    for r in got:
        text = "" if r.doc_id is None else ODD[r.doc_id] or ""
        assert (r.n_tokens, r.n_bytes) == (len(want.encode(text, add_special_tokens=False).ids), len(text.encode()))
    assert len(got) == len(ODD) + 2


def test_token_files_read_back(spark):
    got = token_files.tokenize_to_files(frame(spark, ODD), VOCABULARY).orderBy("start").collect()
    assert [r.doc_id for r in got] == [None, *range(len(ODD)), len(ODD) - 1]
    start = 0
    for r in got:
        ids = tokenizer().encode("" if r.doc_id is None else ODD[r.doc_id] or "", add_special_tokens=False).ids + [0]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_any_token_is_addressable():
    ids = np.random.default_rng(1).integers(0, [[200], [60_000], [2**31]], (3, 1500)).T.reshape(-1).astype(np.uint32)
    f = token_files.TokenFile(token_files.pack(ids, np.array([5]), np.array([len(ids)])))
    assert [f[i] for i in range(0, len(ids), 37)] == ids[::37].tolist()
    assert f.ids(700, 3001).tolist() == ids[700:3001].tolist() and len(f) == len(ids)


@pytest.mark.parametrize("k", [2, 5])
def test_near_duplicates_equal_brute_force(spark, k):
    rng = random.Random(k)
    texts = list(ODD)
    for _ in range(12):
        words = prose(rng, rng.choice([6, 60, 200])).split()
        for _ in range(6):
            copy = [w if rng.random() > rng.choice([0, 0.02, 0.05]) else "new" + str(rng.random()) for w in words]
            texts.append(" ".join(copy))
    sets = []
    for t in texts:
        w = "".join(c.lower() if c.isascii() else c for c in t or "").split()
        n = min(k, len(w))
        sets.append(set(zip(*(w[i:] for i in range(n)), strict=False)) if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    got = near_duplicates.near_duplicates(frame(spark, texts), k).where("doc_id is not null").distinct().collect()
    assert {r.doc_id: (r.component_id, r.n_shingles, r.kept) for r in got} == {i: (g, len(sets[i]), g == i) for i, g in enumerate(group)}
    kept = near_duplicates.drop_near_duplicates(frame(spark, texts), shingle_words=k)
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted({*group}) and kept.columns == frame(spark, texts).columns


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(3)
    x = rng.standard_normal((600, 16)).astype("float32")
    x[100:300] = x[100]  # a common vector
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)]
    odd = [(900, None, 0), (950, [0.0] * 16, 0), (1000, [float("nan")] * 16, 0), (None, x[0].tolist(), 0), (1050, [None] * 16, 0), (1100, [1.0, 2.0], 0)]
    got = neighbours.nearest_neighbours(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, score int"), F.col("vec_id") % 50 == 0).collect()
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    hits = 0
    for q in range(0, 600, 50):
        s = unit @ unit[q]
        s[q] = -9
        found = [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == q]
        assert len(found) == 5
        hits += len({*found} & {*np.lexsort((np.arange(600), -np.round(s, 12)))[:5].tolist()})
    assert hits >= 0.9 * 60 and {r.query_id for r in got} == set(range(0, 600, 50))
    assert [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == 200] == [100, 101, 102, 103, 104]


def test_mix_meets_its_targets(spark):
    rng = random.Random(5)
    docs = frame(spark, [prose(rng, 30 + i % 200) for i in range(400)]).withColumn("source", F.element_at(F.array(*map(F.lit, ["a", "b", "c", "c", "c"])), F.coalesce(F.col("doc_id") % 5 + 1, F.lit(1)).cast("int")))
    got = mixing.mix_sources(docs).collect()
    assert sorted(got, key=repr) == sorted(mixing.mix_sources(docs.repartition(3)).collect(), key=repr)
    total = sum(r["size"] for r in got)
    by = {}
    for r in got:
        assert 0 <= r.taken <= 2 * r["size"]
        key = r.source_size, r.target
        by[key] = by.get(key, 0) + r.taken
    assert sum(t for _, t in by) == pytest.approx(1.5 * total)
    assert all(abs(taken - target) <= 0.01 * target + 2 and target <= 2 * size for (size, target), taken in by.items())
    assert {r.doc_id for r in mixing.mixed_documents(docs).collect()} <= {r.doc_id for r in got}


def test_mix_keeps_documents_without_words(spark):
    docs = frame(spark, [None, "", " ", *["a few words here"] * 40]).withColumn("copy", F.lit(1)).withColumn("copies", F.lit(2))
    got = mixing.mixed_documents(docs)
    assert got.columns == docs.columns and [got.where(F.col("doc_id") == i).count() for i in range(3)] == [1, 1, 1]


def test_mix_repeats_by_parts(spark):
    docs = frame(spark, ["word " * (i % 7 + 1) for i in range(300)])
    got = mixing.mix_sources(docs, share=9.0, most=2.5).where("doc_id is not null").collect()
    assert all(r.taken <= 2.5 * r["size"] for r in got) and sum(r.taken for r in got) > 2.2 * sum(r["size"] for r in got)


def test_leaked_items_are_found(spark):
    rng = random.Random(7)
    items = [prose(rng, 30) + ".\nThe answer is " + prose(rng, n) for n in (1, 3, 20)]
    texts = [*ODD, *(prose(rng, 300) + " " + t + " " + prose(rng, 300) for t in items), prose(rng, 500), items[0].split("\n")[0]]
    table = spark.createDataFrame([*enumerate(items), (8, None), (9, ""), (None, "x")], "item_id long, text string")
    got = decontamination.find_leaks(frame(spark, texts), table).collect()
    assert {(r.doc_id - len(ODD), r.item_id) for r in got} == {(0, 0), (1, 1), (2, 2)}
    assert decontamination.drop_leaks(frame(spark, texts), table).count() == len(texts) + 2 - 3


def test_one_changed_word_hides_no_leak(spark):
    rng = random.Random(8)
    question, after = prose(rng, 40), prose(rng, 80)
    for answer in ("paper", "is paper", "is the yellow paper"):
        words = f"{question}. {answer}".split()
        texts = [" ".join([*words[:i], "changed", *words[i + 1 :], after]) for i in range(len(words))]
        table = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
        got = decontamination.find_leaks(frame(spark, [*texts, f"{question}. was a green stone {after}"]), table).where("doc_id is not null")
        # Half an answer or less is another answer, which makes another item.
        n = len(answer.split())
        assert {r.doc_id for r in got.collect()} == set(range(len(texts) - (n if n < 3 else 0)))


def test_short_items_are_found(spark):
    rng = random.Random(11)
    table = spark.createDataFrame([(1, "Treaty of Versailles"), (2, "Capital? Paris")], "item_id long, text string")
    texts = [prose(rng, 50) + " the treaty of Versailles. " + prose(rng, 50), "treaty of the Versailles", "capital, Paris", "Paris, a capital"]
    got = decontamination.find_leaks(frame(spark, texts), table).where("doc_id is not null").collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(0, 1), (2, 2)}


def test_licence_places(spark):
    texts = [*ODD, "MIT License; apache\nLICENSE x mit-license", "Licensed under CC BY-NC 4.0.", "the gnu general license"]
    got = {r.doc_id: r for r in licences.scan_licences(frame(spark, texts)).collect()}
    r = got[len(ODD)]
    assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (7, 3, 0, 5, "apache,mit")
    assert got[len(ODD) + 1].labels == "cc-by,cc-by-nc" and got[len(ODD) + 2].labels == "" and got[0].first_word is None


def test_licences_with_alike_wordings(spark):
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
        files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy,
        modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and"""
    boost = """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and
        accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and transmit the Software, and"""
    texts = [mit, boost, "CC BY-NC-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 licence", "CC BY-NC, CC BY-ND", mit.replace("without restriction", "with restriction")]
    got = {r.doc_id: r.labels for r in licences.scan_licences(frame(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == ["mit-grant", "bsl-1.0", "cc-by,cc-by-nc-sa", "cc-by-sa", "cc-by,cc-by-nc,cc-by-nd", ""]


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(9)
    rows, labels = [], []
    for i in range(600):  # made-up insults with endings, so that parts of words must be learned
        toxic = i % 4 == 0
        rows.append(prose(rng, 60) + (" grumblefoot" + rng.choice(["er", "ing", "s", "ish"]) if toxic else "") + " " + prose(rng, 40))
        labels.append((i, int(toxic)))
    labels = spark.createDataFrame([*labels, (None, 1), (3, None)], "doc_id long, toxic int")
    got = toxicity.score_documents(frame(spark, rows), labels).where("held_out").collect()
    assert sum(r.predicted == (r.doc_id % 4 == 0) for r in got) >= 0.97 * len(got)
    none = toxicity.score_documents(frame(spark, ODD), labels.limit(0)).collect()
    assert len(none) == len(ODD) + 2 and all(0 <= r.score <= 1 for r in none)


def test_toxicity_from_many_weak_signs(spark):
    rng = random.Random(10)
    # Made-up insults, each of them only four times likelier in a toxic document.
    signs = "grumblefoot snorkwit blatherpug dunderhump fizzlechin muckwaddle twitnozzle clodhopsy gawpjaw prattlebum sludgebrow wonkyvole".split()
    rows = [" ".join([prose(rng, 20), *(w for w in signs if rng.random() < (0.15 if i % 4 else 0.6))]) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)], "doc_id long, toxic int")
    got = toxicity.score_documents(frame(spark, rows), labels).where("held_out and doc_id % 4 = 0").collect()
    assert sum(r.predicted for r in got) >= 0.8 * len(got) > 0


def test_archives_read_back(spark):
    pages = spark.createDataFrame([(1, "http://a/ b", "é"), (2, None, "é"), (3, "u", None), (4, "u", ""), (5, "u", "WARC/1.1\r\n\r\n")], "page_id long, url string, html string")
    got = {r.page_id: r for r in web_archives.archive_pages(pages).collect()}
    assert {i: (r.payload_bytes, r.record_type, r.refers_to) for i, r in got.items()} == {
        1: (2, "revisit", 2), 2: (2, "response", None), 3: (0, "revisit", 4), 4: (0, "response", None), 5: (12, "response", None)}
    assert got[1].payload_digest == got[2].payload_digest == web_archives.digest("é".encode())


def test_main_text(spark):
    page = lambda i, body: f"<html><head><title>t</title></head><body><nav><a>Home</a></nav><div>Welcome to our site</div>{body}<footer>f</footer></body></html>"
    rows = [(i, "http://h.example/x", page(i, f"<div>Text {i}  &amp; more</div>")) for i in range(8)]
    rows += [(20, "http://a.example", page(0, "<article><h1>T</h1><p>a <b>b</b><br>c<p>d<div class='ad'>buy</div><section class='comments'><p>no</p></section></article>")), (21, None, None), (22, "x", html.escape("<p>"))]
    got = {r.page_id: r for r in page_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3].text == "Text 3 & more" and got[20].text == "T\n\na b c\n\nd"
    assert (got[21].text, got[21].n_chars, got[22].text) == ("", 0, "<p>")


def test_print_versions_keep_their_article(spark):
    rng = random.Random(12)
    page = lambda *texts: "<body><div>Our site</div>" + "".join(f"<div><p>{t}</p></div>" for t in texts) + "</body>"
    article = [prose(rng, 60) for _ in range(5)]
    rows = [(i, "http://h.example/x", page(*article, f"Printed on day {i}")) for i in range(3)]
    rows += [(i, "http://h.example/x", page(prose(rng, 90))) for i in (3, 4)]
    got = {r.page_id: r.text for r in page_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1] == "\n\n".join([*article, "Printed on day 1"]) and "Our site" not in got[3]


def test_templates_hold_tags_and_cut_slots(spark):
    rng = random.Random(13)
    page = lambda: f"<body><h1>{prose(rng, 4)}</h1><div>By <b>{prose(rng, 1)}</b></div><p>{prose(rng, 20)}</p></body>"
    pages = [page() for _ in range(6)]
    templates = page_text.deduce_templates(spark.createDataFrame([("h", p) for p in pages], "host string, html string"))
    assert "MapInPandas" not in templates._jdf.queryExecution().toString()  # its steps share stored tokens: no page is walked again
    template = templates.first().template
    slots = page_text.slots(page_text.walk(pages[0]), frozenset(template))
    assert [len(t.split()) for _, t in slots] == [4, 1, 20]


def test_unclosed_quotes_take_linear_time():
    start = time.monotonic()
    text = page_text.extract("<p>First</p>" + "<a href=\"x>word</a> <b title='y>\n" * 20_000 + "<p>Last \"</p>")
    assert text.startswith("First") and time.monotonic() - start < 5


@pytest.mark.parametrize("around", ["<div class='content-sidebar-wrap'>{}</div>", "<div class='has-sidebar'>{}</div>", "<form>{}</form>", "<main><div class='widget'>{}</div></main>", "<form><div id=share>{}</div></form>"])
def test_wrappers_are_no_chrome(around):
    article = "<h1>Title</h1><p>Some text of the page</p><section id='related-work'><p>Earlier work</p></section><div class='box comments'>no</div>"
    for body in (f"<article>{article}</article>", f"<div>{article}</div>"):
        page = "<nav>Home</nav>" + around.format(body + "<div class='sidebar'>no</div>") + "<footer>f</footer>"
        assert page_text.extract(page) == "Title\n\nSome text of the page\n\nEarlier work"
    assert page_text.extract("<nav>" + "Home " * 50 + "</nav><div>Text</div>") == "Text"


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    labels, items = spark.createDataFrame([], "doc_id long, toxic int"), spark.createDataFrame([], "item_id long, text string")
    vectors, pages = spark.createDataFrame([], "vec_id long, embedding array<float>"), spark.createDataFrame([], "page_id long, url string, html string")
    for found in (
        toxicity.score_documents(docs, labels), licences.scan_licences(docs), near_duplicates.near_duplicates(docs), mixing.mix_sources(docs), decontamination.find_leaks(docs, items),
        token_counts.count_document_tokens(docs, VOCABULARY), token_files.tokenize_to_files(docs, VOCABULARY), neighbours.nearest_neighbours(vectors, F.col("vec_id") % 50 == 0),
        web_archives.archive_pages(pages), page_text.extract_pages(pages)):
        assert found.count() == 0
