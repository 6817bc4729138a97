"""Page text, address rules, the fixity audit and exact search, on rows that the tests make up."""

import math
import random

import pytest
from pyspark.sql import functions as F

from hostlens.llm import html_text, top_k, url_filter, warc_fixity

PAGE = """<html><head><title>T</title></head><body><nav><a href="/">Home</a></nav><div class="cookie-notice">We</div>
<article><h1>A &amp; B</h1><script>var t = "</p>";</script><p>One <b>t</b>wo<br>three<p>&lt;four&gt; &nbsp; five
<div class="ad">Buy</div><form>Name</form><p>six</p><section id="comments"><p>First!</p></section></article>
<aside>More</aside><footer>End</footer></body>"""


def test_main_text(spark):
    long = "word " * 60
    pages = [(1, PAGE), (2, None), (3, ""), (4, "<p>only <i>this"), (5, f"<p>Menu</p><div>{long}</div><p>and more</p>"),
             (6, "<article>" + "<p>x</p>" * 5000 + "</article>"), (7, "a < b <"), (8, "<!-- <p>unseen")]
    found = {r.id: r.text for r in spark.createDataFrame(pages, "id int, html string")
             .select("id", html_text.extract("html").alias("text")).collect()}
    assert found == {1: "A & B\nOne two three\n<four> five\nsix", 2: "", 3: "", 4: "only this",
                     5: f"{long.strip()}\nand more", 6: "\n".join("x" * 5000), 7: "a < b <", 8: ""}


def test_names_of_whole_pages_and_short_lines():
    long = ("word " * 60).strip()
    article = f"<article class='no-comments'><h1>A</h1><p>{long}</p></article>"
    for page in (f"<body class='has-sidebar'>{article}</body>", f"<div class='with-sidebar'><p>Menu</p>{article}</div>",
                 f"<main id='menu'><h1>A</h1><p>{long}</p></main>"):
        assert html_text.main_text(page) == f"A\n{long}"
    comments = "<div id='comments'><article>First!</article></div>"
    assert html_text.main_text(f"<div>{long}</div>{comments}") == long
    assert html_text.main_text(article + comments) == f"A\n{long}"
    aside = "<ul class='related'><li>x<li>y<li>z</ul>"
    page = f"<p>Menu</p><h1>A</h1><p>By B</p><p>{long}</p>{aside}<h2>C</h2><p>So.</p><p>{'d' * 20}</p><p>e</p><p>{long}</p>"
    assert html_text.main_text(page) == f"A\nBy B\n{long}\nC\nSo.\n{'d' * 20}\ne\n{long}"


def test_articles_stay_whole():
    """Pages that leave out tags, or name parts of the article like asides; made up for the test."""
    long = "A sentence of the article that is long enough for the text to surge in the windows over the lines here."
    pages = {f"<html><head><title>Title</title><meta charset=utf-8><body><p>{long}<p>{long}": [long, long],
             f'<article><svg viewBox="0 0 9 9"/><p>{long}</p></article>': [long],
             f'<article><div class="entry-header"><h1>Head</h1></div><p>{long}</p></article>': ["Head", long],
             f'<article><div class="article-header">By us</div><div id="social-policy"><p>{long}</p></div></article>': ["By us", long],
             f'<article><div class="social-links">Like</div><div class="related">More</div><h2 class="notice">Note</h2><p>{long}</p></article>':
                 ["Note", long]}
    for html, text in pages.items():
        assert html_text.main_text(html).split("\n") == text, html


def test_address_rules(spark):
    rules = [url_filter.Rule("allow", "com/"), url_filter.Rule("block", "ex.com/en/"), url_filter.Rule("allow", "w.ex.com/en/")]
    expected = {"http://Ex.com/en/1?x#y": ("ex.com", "/en/1", "ex.com/en/", "block"),
                "https://a.w.ex.com/en/": ("a.w.ex.com", "/en/", "w.ex.com/en/", "allow"),
                "http://rex.com/en/": ("rex.com", "/en/", "com/", "allow"), "http://com": ("com", "", None, None),
                "ftp://x.org?a://b/c": ("x.org", "", None, None), "ex.com/en/": ("", "", None, None),
                None: ("", "", None, None), "": ("", "", None, None)}
    pages = spark.createDataFrame([(i, url, "x") for i, url in enumerate(expected)], "page_id int, url string, host string")
    rows = url_filter.judge(pages, rules).collect()
    assert len(rows) == len(expected) and {r.verdict for r in rows} <= {"allow", "block"}
    for row in rows:
        host, path, rule, verdict = list(expected.values())[row.page_id]
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert verdict in (None, row.verdict)
    assert {r.verdict for r in url_filter.judge(pages, []).collect()} == {"allow"}


def test_fixity_audit(spark):
    pages = spark.createDataFrame([(i, f"http://x/{i}", "text " * (i % 40)) for i in range(12_000)] + [(12_000, None, None)],
                                  "page_id long, url string, html string")
    first = warc_fixity.located(warc_fixity.hashed(warc_fixity.page_records(pages)))
    second = first.filter("page_id <> 7").withColumn("hash", F.when(F.col("page_id") == 8001, "damaged").otherwise(F.col("hash")))
    found = warc_fixity.audit(first, second).join(first, ["file", "offset"]).collect()
    assert {(r.page_id, r.finding) for r in found} == {(7, "missing"), (8001, "changed")}
    assert {r.finding for r in warc_fixity.audit(second, first).collect()} == {"added", "changed"}
    assert warc_fixity.audit(first, first).count() == 0


@pytest.mark.parametrize("size", [3, 700])
def test_nearest_vectors(spark, monkeypatch, size):
    """Against every inner product, in several blocks, with ties and unusable vectors."""
    monkeypatch.setattr(top_k, "CANDIDATES", 200)
    monkeypatch.setattr(top_k, "QUERIES", 30)
    draw = random.Random(6)
    vectors = {i: [draw.choice([-0.5, -0.1, 0.0, 0.2, 0.7]) for _ in range(6)] for i in range(size)}
    # Two large vectors: one asks, and both are among the others.
    vectors |= {i: [2.0 ** 21 + i, -0.5, 0.2, -(2.0 ** 22), 0.7, 0.1] for i in (0, 2)}
    rows = [*vectors.items(), (-10, None), (-20, [None] * 6), (-30, [math.nan] * 6), (-40, [math.inf] * 6), (None, [0.1] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    scaled = {r.vec_id: r.v for r in table.filter("vec_id >= 0").selectExpr(
        "vec_id", "transform(embedding, x -> floor(256 * double(x))) v").collect()}
    expected = set()
    for query in range(0, size, 10):
        scores = [(-sum(a * b for a, b in zip(scaled[query], own)), i) for i, own in scaled.items() if i != query]
        expected |= {(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:5], 1)}
    found = top_k.top_k(table, F.pmod("vec_id", F.lit(10)) == 0, 5).collect()
    assert {tuple(row) for row in found} == expected and len(found) == len(expected)


def test_empty_and_huge_vectors(spark):
    table = spark.createDataFrame([(0, []), (1, []), (2, [1e300]), (3, [-1e300]), (4, [1.0])], "vec_id long, embedding array<double>")
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in top_k.top_k(table, F.col("vec_id") % 2 == 0, 3).collect()}
    assert found == {(0, 1): (1, 0), (2, 1): (4, (1 << 63) - 1), (2, 2): (3, -(1 << 63)),
                     (4, 1): (2, (1 << 63) - 1), (4, 2): (3, -(1 << 63))}
