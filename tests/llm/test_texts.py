"""Decontamination, token ids, web pages and the classifiers."""

import os
import re

import numpy as np
from sentencepiece import SentencePieceProcessor

from courtside.llm import decontaminate, extraction, langid, quality, sentencepiece, urls
from courtside.llm.blocks import page_blocks
from tests.llm.support import documents, prose

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_benchmark_hits_equal_brute_force(spark):
    item = prose(4, 25)
    items = [(1, item), (2, "Short Item"), (3, None), (4, "!!"), (10, " ".join(item.split()[5:20])), (11, "é 7")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    texts = [None, "", "...", item.upper() + "!", " ".join(item.split()[3:14]), "a short-item; a short item", " ".join(item.split()[:9])]
    texts += ["short item " * 3000, "É 7 é 7", prose(8, 500)]
    words = lambda text: WORD.findall(bytes(c + 32 if 65 <= c <= 90 else c for c in (text or "").encode()))
    for block_bytes in (1 << 20, 60):  # one pass over the documents, and several
        found = decontaminate.benchmark_hits(spark, documents(spark, texts), benchmark, block_bytes=block_bytes)
        rows = {r.doc_id: r for r in found.collect()}
        for i, text in enumerate(texts):
            own, ids = words(text), set()
            hit = bytearray(len(own))
            for item_id, test in items:
                test = words(test)
                size = min(10, len(test))
                windows = {tuple(test[s : s + size]) for s in range(len(test) - size + 1)} if size else set()
                for s in range(len(own) - size + 1) if size else ():
                    if tuple(own[s : s + size]) in windows:
                        hit[s : s + size] = b"\1" * size
                        ids.add(str(item_id))
            assert (rows[i].n_words, bytes(rows[i].hit), rows[i]["items"]) == (len(own), bytes(hit), sorted(ids))
    clean = decontaminate.decontaminated(spark, documents(spark, texts), benchmark)
    assert sorted(r.doc_id for r in clean.collect()) == [0, 1, 2, 6, 9]
    none = decontaminate.contamination(spark, documents(spark, texts), benchmark.filter("item_id < 0"))
    assert none.filter("contaminated").count() == 0


def test_piece_ids_equal_the_public_library(spark):
    texts = [None, "", " ", "  two  blanks ", "Line\nbreaks\t\ttabs", "é ﬁ ２ 日本 😀\x00", prose(6, 300), "x" * 3000, "▁", "The cat's 3.14!"]
    model = sentencepiece.read_model()
    library = SentencePieceProcessor(model_proto=model)
    rows = {r.doc_id: r for r in sentencepiece.encoded(spark, documents(spark, texts), model, batch_chars=100).collect()}
    for i, text in enumerate(texts):
        assert rows[i].piece_ids == library.encode(text or "") and rows[i].n_pieces == len(rows[i].piece_ids)
        assert rows[i].restored == (text != "▁")


def test_blocks_of_broken_markup():
    page = '<script>var t="</p>";</script><nav><a href="/">Home</a></nav><!-- <p>no</p> --><article><p>a&amp;b <b>c<br>d<p>e\n &nbsp;f</article>g < h'
    assert [b.text for b in page_blocks(page)] == ["Home", "a&b c d", "e f", "g < h"]
    assert page_blocks(page)[2].path == ("article", "p")
    assert page_blocks(None) == page_blocks("<p></p>") == []


def test_main_text_of_pages(spark, sf_mid):
    pages = spark.read.parquet(os.path.join(sf_mid, "pages.parquet"))
    labeller = extraction.train_labeller(extraction.sample_texts(pages))
    found = extraction.main_texts(spark, pages, labeller).join(pages.select("page_id", "html"), "page_id").collect()
    expected = lambda html: " ".join(b.text for b in page_blocks(html) if "article" in b.path)
    assert sum(r.text == expected(r.html) for r in found) >= 0.98 * len(found)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "<p></p>")], "page_id long, html string")
    assert [r.text for r in extraction.main_texts(spark, odd, labeller).collect()] == ["", "", ""]


def test_rules_and_trust_over_links(spark):
    link = '<a href="https://bad.net/x">x</a>'
    pages = [
        (1, "http://a.example.org/es/1?q", None), (2, "https://Example.ORG/en/12#top", ""), (3, "http://x.org", "<p>"),
        (4, "http://shop.com/de/", None), (5, "http://shop.com/fr/a", None), (6, None, None), (7, "no address", None),
        (8, "http://bad.net/blocked/1", None), (9, "http://bad.net/", None), (10, "http://friend.net/", link), (11, "http://other.net/", None),
    ]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = {r.page_id: r for r in urls.judged_urls(spark, frame, (*urls.RULES, ("block", "bad.net", "/blocked"))).collect()}
    assert [rows[i].rule for i in range(1, 8)] == ["example.org/es/", "example.org/en/1", None, "com/de/", "com/fr/", None, None]
    assert (rows[2].host, rows[2].path, rows[3].path, rows[6].host) == ("example.org", "/en/12", "", "")
    assert [rows[i].verdict for i in range(6, 12)] == ["allow", "allow", "block", "block", "block", "allow"]


def test_pages_of_other_domains_change_no_verdict(spark):
    starts = ["fair.com/fr/1", "fair.com/fr/2", "fair.com/de/", "fair.com/", "even.com/fr/", "even.com/de/", "even.com/", "foul.com/fr/", "foul.com/de/1", "foul.com/de/2", "foul.com/"]
    few = [(i, "http://" + u, "") for i, u in enumerate(starts)]
    for others in ([], [(100 + i, f"http://far.org/{i}", "") for i in range(50)], [(100 + i, f"http://far.com/de/{i}", "") for i in range(50)]):
        frame = spark.createDataFrame(few + others, "page_id long, url string, html string")
        rows = {r.page_id: r.verdict for r in urls.judged_urls(spark, frame).collect()}
        assert [rows[i] for i in (3, 6, 10)] == ["allow", "allow", "block"]


def test_trust_passes_parent_domains_without_pages(spark):
    link = '<a href="http://www.bad.net/">x</a>'
    pages = [
        (1, "http://bad.com/de/", ""), (2, "http://m.a.bad.com/", ""), (3, "http://x.y.z.bad.com/", ""), (4, "http://m.good.com/", ""),
        (5, "http://m.bad.co.uk/blocked", ""), (6, "http://a.bad.co.uk/", ""), (7, "http://m.good.co.uk/", ""),
        (8, "http://bad.net/blocked", ""), (9, "http://friend.net/", link),
        (10, "http://10.0.0.1/blocked", ""), (11, "http://10.1.0.1/", ""),
    ]
    rules = (*urls.RULES, ("block", "bad.co.uk", "/blocked"), ("block", "bad.net", "/blocked"), ("block", "10.0.0.1", "/blocked"))
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = {r.page_id: r.verdict for r in urls.judged_urls(spark, frame, rules).collect()}
    assert sorted(i for i, v in rows.items() if v == "allow") == [4, 7, 11]


def test_languages_of_held_out_documents(spark, sf_mid):
    docs = spark.read.parquet(os.path.join(sf_mid, "documents.parquet"))
    held_out = langid.document_fold(3) == 1
    model = langid.train_language_model(docs, ~held_out)
    rows = langid.with_language(spark, docs.filter(held_out & docs.lang.isNotNull()), model).collect()
    assert sum(r.lang == r.prediction.lang_pred for r in rows) >= 0.98 * len(rows)
    odd = langid.with_language(spark, documents(spark, [None, "", "12 !?"]), model).collect()
    assert [tuple(r.prediction) for r in odd] == [("und", 0.0)] * 3
    assert langid.train_language_model(docs.filter("doc_id < 0"), held_out).predict("any text") == ("und", 0.0)


def test_quality_of_held_out_documents(spark, sf_mid):
    docs, labels = (spark.read.parquet(os.path.join(sf_mid, f"{t}.parquet")) for t in ("documents", "labels"))
    held_out = langid.document_fold(5) == 0
    model = quality.train_quality_model(docs, labels, ~held_out)
    rows = quality.quality_scores(spark, docs.filter(held_out).join(labels, "doc_id"), model).collect()
    assert sum((r.score >= 0.3) == (r.quality == 1) for r in rows) >= 0.95 * len(rows)
    assert all(0 <= r.score <= 1 for r in quality.quality_scores(spark, documents(spark, [None, "", "x"]), model).collect())
    shared = [r.text for r in rows if r.score >= 0.3][:40]
    # Letters drawn at random, made up to check that the words of a text count.
    random = np.random.default_rng(3)
    garbled = [re.sub("[a-z]", lambda _: chr(97 + random.integers(26)), text) for text in shared]
    scores = {r.doc_id: r.score for r in quality.quality_scores(spark, documents(spark, garbled), model).collect()}
    assert np.mean([s < 0.3 for s in scores.values()]) >= 0.9
    blind = quality.train_quality_model(docs, labels.filter("doc_id < 0"), held_out)
    assert abs(blind.score(quality.text_features("x")[None])[0] - 0.5) < 1e-9
