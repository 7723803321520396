"""Main text of small made-up pages."""

from __future__ import annotations

import time

import pytest

from roadwatch.llm import main_text
from tests.llm.rows import odd_texts

# A made-up page with every part that isn't content, and without a mark for the article.
PAGE = """<html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><header><h1>Site</h1></header>
<div id=nav><a href=x>Home</a> <a href=y>About us</a></div>
<div class="cookie-notice">This site uses cookies to make everything better, please accept all of them.</div>
<div class="content"><h1>The headline</h1><p>A long paragraph with a <a class="related" href=u>link in it</a> and<script>"</p>"</script> more words.
<p>Short.<p>Another long paragraph with&nbsp;&eacute;t&eacute;<br>and &#8220;quotes&#8221; follows, so that it is dense.<ul><li>one<li>two</ul></div>
<div class="links"><ul><li><a href=1>Some other story</a><li><a href=2>Yet another story</a></ul></div>
<aside><p>A sidebar that is long enough to look like content, if one only counts its words.</p></aside>
<section id="comments"><article class="comment"><p>A reader's comment that is long enough to look like content.</p></article></section>
<form><label>Mail</label><input></form><div class="ad">Buy this now, as long as it is cheap and there is some of it left.</div>
<footer>&copy; 2020 by somebody who wrote a long line about it</footer></body></html>"""


def test_content_without_the_rest_of_the_page():
    assert main_text.main_text(PAGE) == "\n".join([
        "The headline", "A long paragraph with a link in it and more words.", "Short.",
        "Another long paragraph with été and “quotes” follows, so that it is dense.", "one", "two"])


@pytest.mark.parametrize("page,expected", [
    ("", ""), ("just text &amp; more", "just text & more"), ("<p>one<p>two", "one\ntwo"), ("a <bro", "a"), ("<!-- <p>x</p>", ""),
    ("<nav>menu</nav><article><h1>T</h1><p><b>T<br><p>x.</article><p>A long text outside of the article doesn't count.", "T\nT\nx."),
    ("<article><header><h1>T</h1></header><p>x</p><footer>f</footer></article>", "T\nx"),
    ("<form><div class=menu><a>m</a></div><main><p>a\n <b>b</b></p>c</main></form>", "a b\nc"),
    ("<div class=post><![if x]><p>a<![endif]></p></div>", "a"), ("<article><a href=x>only a link</a></article>", "only a link")])
def test_odd_pages(page, expected):
    assert main_text.main_text(page) == expected


@pytest.mark.parametrize("piece", ["<", "<!--", "<a ", "</", "<div>", "<p><b>x", "<ul><li>", "&", "<a x='", "<![x[", "x"])
def test_time_grows_with_length(piece):
    began = time.perf_counter()
    main_text.main_text(piece * (500_000 // len(piece)))
    main_text.main_text(piece * (500_000 // len(piece)) + ">")
    assert time.perf_counter() - began < 20


def test_pages_in_a_table(spark):
    pages = [*odd_texts(), PAGE, PAGE]
    table = spark.createDataFrame([(i, page, "older") for i, page in enumerate(pages)], "page_id long, html string, text string")
    found = {r["page_id"]: r["text"] for r in main_text.extract_main_text(table).collect()}
    assert found == {i: main_text.main_text(page or "") for i, page in enumerate(pages)} and found[0] == ""
    assert main_text.extract_main_text(table.limit(0)).count() == 0


def test_marked_articles_of_stored_pages(spark, sf001):
    found = main_text.page_texts(spark, sf001).collect()
    html = {r["page_id"]: r["html"] for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    assert len(found) == len(html) and all(r["n_chars"] == len(r["text"]) > 0 for r in found)
    for r in found:
        # The pages mark their article; its first block is the headline.
        headline = html[r["page_id"]].partition("<h1>")[2].partition("</h1>")[0]
        assert r["text"].split("\n")[0] == main_text.main_text(headline)
