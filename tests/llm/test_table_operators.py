"""Source mixing, URL filter, revisits, page text and inner products on made-up rows."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from statwright.llm import bloom, html_text, page_layouts, revisits, source_mixing, top_k, url_filter


# ---------------------------------------------------------------- source mixing

def water_levels(sizes, weights, budget):
    """Targets by handing out what capped sources leave until no target is above its cap."""
    capped = set()
    while True:
        left = budget - sum(2 * sizes[i] for i in capped)
        open_weight = sum(w for i, w in enumerate(weights) if i not in capped)
        target = [2 * s if i in capped else left * w / open_weight for i, (s, w) in enumerate(zip(sizes, weights))]
        over = {i for i, t in enumerate(target) if t > 2 * sizes[i] + 1e-9}
        if not over:
            return target
        capped |= over


def test_sources_reach_their_targets(spark):
    lengths = {"a": 900, "b": 40, "c": 300, None: 60}
    rows = [(i, "w " * (1 + i % 7), s) for s, n in lengths.items() for i in range(n)] + [(1, None, "a"), (2, "", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = source_mixing.mix_sources(docs).cache()
    assert got.count() == len(rows) and got.where("copies > 2").count() == 0
    per = {r.source: r for r in got.groupBy("source").agg(F.first("source_size").alias("size"), F.first("target").alias("target"),
                                                          F.sum(F.col("size") * F.col("copies")).alias("taken")).collect()}
    sizes = [per[s].size for s in ("a", "b", "c", None)]
    want = water_levels(sizes, [5, 2, 1, 5], 1.5 * sum(sizes))
    for source, target in zip(("a", "b", "c", None), want):
        assert per[source].target == pytest.approx(target) and abs(per[source].taken - target) <= 7
    mixed = source_mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == got.agg(F.sum("copies")).first()[0]
    assert source_mixing.mix_sources(docs.limit(0)).count() == 0


# ---------------------------------------------------------------- URLs

def test_rules_list_and_odd_urls(spark):
    urls = ["https://WWW.Example.org/en/1?x=1", "http://a.b.org", "http://a.b.org/", "http://notorg/x", None, "no url", "",
            "http://bad.net/p/?utm_source=x#y", "https://www.bad.net:443/p", "http://bad.net/p?b=2&a=1", "http://ok.net/p"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)] * 2, "page_id long, url string, verdict string")
    listed = spark.createDataFrame([("http://bad.net/p",), ("http://bad.net/p?a=1&b=2",), (None,), ("x",)], "url string")
    rules = [("org/", "allow"), ("example.org/en/1", "block")]
    rows = url_filter.filter_urls(pages, listed, rules).collect()
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows}
    assert len(rows) == 2 * len(urls)
    assert got[0] == ("www.example.org", "/en/1", "example.org/en/1", "block")
    assert got[1] == ("a.b.org", "", None, "allow") and got[2][2] == "org/" and got[3][2] is None
    assert got[4] == got[5] == got[6] == ("", "", None, "allow")
    assert [got[i][3] for i in range(7, 11)] == ["block", "block", "block", "allow"]


def test_bloom_filter_misses_no_key(spark):
    keys = spark.range(5000).select(F.col("id").alias("k"))
    table = bloom.bloom_filter(keys, "k")
    assert bloom.probe(keys, "k", table).where("not _maybe").count() == 0
    others = spark.range(10_000, 20_000).select(F.col("id").alias("k"))
    assert bloom.probe(others, "k", table).where("_maybe").count() < 200


# ---------------------------------------------------------------- revisits

def test_revisits_take_the_latest_earlier_response(spark):
    def record(number, url, day, kind, headers, payload=None, status=200):
        return number, url, day and datetime(2024, 1, day), kind, status, headers, payload

    rows = [record(1, "http://a.org/x", 1, "response", {"ETag": "1", "Content-Type": "t", "Date": "old"}, "one"),
            record(2, "https://www.a.org/x/", 5, "response", {"ETag": '2', "Content-Type": "t", "Date": "old"}, "two"),
            record(3, "http://a.org/x", 6, "response", {"ETag": "9"}, None),
            record(10, "http://a.org/x#f", 3, "revisit", {"etag": "W/1", "date": "new", "content-type": "no"}),
            record(11, "http://a.org/x", 20, "revisit", {"etag": "2", "DATE": "new"}),
            record(12, "http://a.org/x", 7, "revisit", {"etag": "1"}), record(13, "http://a.org/x", 7, "revisit", None),
            record(14, "http://a.org/x", 1, "revisit", {"etag": "1"}), record(15, None, 9, "revisit", {"etag": "1"}),
            record(16, "http://a.org/x", None, "revisit", {"etag": "1"})]
    rows.append(rows[4])
    frame = spark.createDataFrame(rows, "record_id long, url string, captured_at timestamp, kind string, status int, "
                                        "headers map<string,string>, payload string")
    got = revisits.resolve_revisits(frame).collect()
    by_id = {r.record_id: (r.outcome, r.response_id, r.payload) for r in got}
    assert len(got) == 8
    assert by_id[10] == ("resolved", 1, "one") and by_id[11] == ("resolved", 2, "two")
    assert by_id[12][0] == "changed" and by_id[13][0] == "no_validator"
    assert by_id[14][0] == by_id[15][0] == by_id[16][0] == "no_response"
    merged = next(r.headers for r in got if r.record_id == 10)
    assert merged == {"etag": "W/1", "content-type": "t", "date": "new"}


# ---------------------------------------------------------------- page text

def test_extractor_on_pages_it_was_not_fitted_on(spark):
    trees = html_text.fit_extractor()
    right = wrong = missed = 0
    for seed in range(150):
        html = page_layouts.labelled_page(np.random.default_rng([1234, seed]))
        want = {r.replace(page_layouts.MAIN, "") for _, r, _ in html_text.parse_page(html).runs if page_layouts.MAIN in r}
        got = set(html_text.main_text(html.replace(page_layouts.MAIN, ""), trees).split("\n\n"))
        right, wrong, missed = right + len(got & want), wrong + len(got - want), missed + len(want - got)
    assert right / (right + wrong) > 0.93 and right / (right + missed) > 0.97
    page = ("<nav><ul><li><a href=/>Home</a></ul></nav><div class=cookie-notice><p>We use cookies.</p></div><article><h1>A  title"
            "</h1><script>x='</p>'</script><p>One &amp;\n two, <b>bold</b> words here.<p>Another paragraph of the story.</article>"
            "<div class=comments><p>I liked this one a lot.</p></div><footer>Legal text</footer>")
    rows = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<"), (5, "<p")], "page_id long, html string")
    got = {r.page_id: (r.text, r.n_chars) for r in html_text.extract_main_text(rows, trees).collect()}
    text = "A title\n\nOne & two, bold words here.\n\nAnother paragraph of the story."
    assert got[1] == (text, len(text)) and got[2] == got[3] == ("", 0) and len(got) == 5


def test_formulas_and_objects_are_text():
    page = html_text.parse_page(
        "<article><p>where <math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow><annotation encoding=tex>x = 2</annotation>"
        "</semantics></math> is</p><p>See <object data=a.pdf><param name=a value=b>the report</object> here</p></article>")
    assert [run for _, run, _ in page.runs] == ["where x=2 is", "See the report here"]


# ---------------------------------------------------------------- inner products

def test_top_products_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(top_k, "SHARD_ROWS", 300)
    monkeypatch.setattr(top_k, "BLOCK_ROWS", 20)
    random = np.random.default_rng(2)
    vectors = random.integers(-9, 10, size=(1000, 6))  # small numbers, so that ties are common
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(None, [1] * 6), (5000, None), (5001, [])]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = {}
    for r in top_k.top_inner_products(frame, frame.where("vec_id % 25 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert len(got) == 40
    for q, found in got.items():
        scores = vectors @ vectors[q]
        order = [int(i) for i in np.lexsort((np.arange(1000), -scores)) if i != q][:5]
        assert found == [(i, int(scores[i])) for i in order]
    few = frame.where("vec_id < 3")
    assert top_k.top_inner_products(few, few).count() == 6 and top_k.top_inner_products(few.limit(0), few.limit(0)).count() == 0


def test_vector_search_moves_trees_by_shuffle_only(spark, monkeypatch):
    monkeypatch.setattr(top_k, "SHARD_ROWS", 10)
    frame = spark.range(40).selectExpr("id AS vec_id", "array(id, 40 - id) AS vector")
    found = top_k.top_inner_products(frame, frame.where("vec_id % 10 = 0"))
    assert len(found.collect()) == 20
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()  # as it ran, joins chosen by size included
