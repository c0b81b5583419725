"""Main text of small pages made up for the test."""

from __future__ import annotations

import time

import pytest

from refinery.llm.html_text import blocks, main_text, page_main_texts

LONG = "This is the kind of sentence that a reader of the page has come for, and it is not short at all."

POLISH = "Wczoraj wieczorem mieszkańcy miasta spotkali się na rynku, aby wspólnie świętować otwarcie nowej biblioteki."


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, ""),
        ("", ""),
        ("just text", ""),
        (f"<p>{LONG}</p><p>Short.</p>", f"{LONG}\nShort."),
        ("<article><p>Only short.<p>Two &amp; three&nbsp;&lt;b&gt;</article>", "Only short.\nTwo & three <b>"),
        (f"<nav><p>{LONG}</nav><main><h1>Title</h1><p>{LONG}</p></main><footer>{LONG}</footer>", f"Title\n{LONG}"),
        (f"<article><p>{LONG}<div class='Social-Share'>{LONG}</div><p>End</article>", f"{LONG}\nEnd"),
        (f"<p>{LONG} <span class=ad>buy <span>it</span> now</span> really</p>", f"{LONG}\nreally"),
        (f"<p>{LONG}</p><ul><li><a href='x>y'>One link of some length here</a></li></ul>", LONG),
        (f"<script>var t='</p>';</script><style>p{{}}</style><p>{LONG}<!-- <p>gone</p> --></p>", LONG),
        (f"<p title=\"a > b\">{LONG}</p><form>{LONG}</form><script>never closed {LONG}", LONG),
        (f"<section id=comments><article>{LONG}</article></section>", ""),
        (f"<article><p>a<br>b\n\t c</p>{LONG}", f"a b c\n{LONG}"),
        ("<article><p>uno | zwei | trois | four | cinque | seis | sieben | huit | nine | dieci | once</article>", "uno | zwei | trois | four | cinque | seis | sieben | huit | nine | dieci | once"),
        ("<p>uno | zwei | trois | four | cinque | seis | sieben | huit | nine | dieci | once | douze", ""),
        *((f"<div class='{name}'><article><p>{LONG}</article></div>", LONG) for name in ("content has-sidebar", "no-sidebar", "with-comments", "banner")),
        (f"<div id=social><p>{LONG}<p>{LONG}</div><div class=promo>{LONG}</div>", f"{LONG}\n{LONG}"),
        (f"<article>{LONG}</article><div class='related-list'><article>{LONG}</article></div>", LONG),
        (f"<article><h2><a href=x>Linked</a></h2><p>{LONG}<p>Source: <a href=x>City council</a></article>", f"Linked\n{LONG}\nSource: City council"),
        (f"<nav>{LONG}</nav><p>{POLISH}</p><p><a href=x>{POLISH}</a></p>", POLISH),
    ],
)
def test_main_text(html, text):
    assert main_text(html) == text


def test_short_blocks_follow_the_nearest_decided_one():
    menu = "<p>" + "<a href=x>some link or other in a list of links</a> " * 3
    page = f"{menu}<p>near the menu<p>x<p>near the text<p>{LONG}"
    assert len(blocks(page)) == 5
    assert main_text(page) == f"x\nnear the text\n{LONG}"


def test_broken_markup_takes_linear_time():
    began = time.monotonic()
    for bit in ("<", "<a ", "<!--", "<script>", "<div>", "<p", "</div", "&", "<a b='", "<p><b>"):
        main_text(bit * 50_000)
    assert time.monotonic() - began < 60


def test_pages_keep_their_rows(spark, tmp_path):
    rows = [(1, "u", f"<p>{LONG}", "x", 1), (1, "u", f"<p>{LONG}", "x", 1), (2, None, None, None, 1)]
    schema = "page_id bigint, url string, html string, text string, n_chars int"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/pages.parquet")
    found = page_main_texts(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found)) == [(1, "u", LONG, len(LONG)), (1, "u", LONG, len(LONG)), (2, None, "", 0)]


LONG = "This is the first paragraph of the text, and it has more than enough of the words that are in every text."


def test_an_article_keeps_its_own_headline():
    page = f"<header><h1>The Daily Page</h1></header><article><header><h1>Council meets</h1></header><p>{LONG}</p></article>"
    assert main_text(page) == f"Council meets\n{LONG}"


def test_formulas_stay_in_their_line():
    page = f"<article><p>{LONG}</p><p>So <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds.</p></article>"
    assert main_text(page) == f"{LONG}\nSo x=2 holds."


def test_a_line_with_a_link_follows_its_neighbours():
    menu = "<ul><li><a>Home</a> | <a>News of the day</a></li></ul>"
    page = f"<div>{menu}<p>{LONG}</p><ul><li>One more point</li></ul><p>See <a>the full report of the council</a></p><p>{LONG}</p></div>"
    assert main_text(page) == f"{LONG}\nOne more point\nSee the full report of the council\n{LONG}"
