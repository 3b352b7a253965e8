"""Main text of hand-built pages, and of the stored ones against what their articles hold."""

import html as entities
import re

import pytest

from betlake.llm.main_text import extract, main_text, page_texts

LONG = "A sentence of the article, with commas, and more words than a menu has, so it counts. " * 3
PAGES = {  # made-up pages
    f"<nav><p>{LONG}</nav><article><h1>Title &amp; more</h1><p>One<br>two <b>th</b>ree\n four<p>Five &lt;p&gt; &#233;</article><footer>{LONG}</footer>":
        "Title & more\n\nOne two three four\n\nFive <p> é",
    f"<div class='cookie notice'>{LONG}</div><div id=content><p>{LONG}</p><p>Short.</p><div class=comments><p>{LONG}</div></div><form>{LONG}</form>":
        f"{LONG.strip()}\n\nShort.",
    f"<div><ul><li><a href=x>{LONG}</a><li><a>Two</a></ul></div><div><p>{LONG}</div>": LONG.strip(),
    f"<h1>Title</h1><div><p>{LONG}</p><p>{LONG}</p></div><p>Short end.</p><div><a href=x>More</a> <a href=y>pages</a></div>":
        f"Title\n\n{LONG.strip()}\n\n{LONG.strip()}\n\nShort end.",
    "<script>var a='<p>no</p>'</script><p>Only a < b text": "Only a < b text",
    f"<article><header><h1>Head</h1></header><section><p>{LONG}</section><section><p>End.</section><aside>no</aside></article>":
        f"Head\n\n{LONG.strip()}\n\nEnd.",
    f"<article><p>{LONG}</p>" + "".join(f"<div {label}><p>{LONG}</div>" for label in (
        "class=post-comments", "class='comment-body'", "class=\"cookie-text\"", "class=ad-content", "id=comments", "class='entry notice'")) + "<p>End.</article>":
        f"{LONG.strip()}\n\nEnd.",
    f"<article><p>{LONG}</p><section id=promotion><h2>Promotion</h2><p>To captain.</section><ul><li><a href=x>Source one</a><li><a href=y>Source two</a></ul></article>":
        f"{LONG.strip()}\n\nPromotion\n\nTo captain.\n\nSource one\n\nSource two",
    f"<div class='content has-sidebar'><p>{LONG}</p><p class=comments-open>Short.</div>": f"{LONG.strip()}\n\nShort.",
    "": "", "   ": "", "<a href=x>link</a>": "", "<": "<", "<p title='a>b'>x</p><!-- <p>no</p>": "x", "<style>p{}": "",
}


@pytest.mark.parametrize("page", PAGES)
def test_pages(page):
    assert main_text(page) == PAGES[page]


def test_very_long_page():
    assert main_text("<div><p>" + "word, " * 300_000 + "<b" * 20_000) .startswith("word, word,")
    assert len(main_text("<p>x" * 50_000).split("\n\n")) == 50_000


def test_stored_pages(spark, sf001, odd):
    for folder in (sf001, odd):
        pages = {p.page_id: p.html for p in spark.read.parquet(f"{folder}/pages.parquet").collect()}
        for r in page_texts(spark, folder).collect():
            article = re.search("<article>(.*)</article>", pages[r.page_id] or "", re.S)
            flat = entities.unescape(re.sub("<[^>]*>", " ", article[1] if article else ""))
            assert r.text.split() == flat.split() and r.n_chars == len(r.text)


def test_odd_tables(spark):
    pages = spark.createDataFrame([(1, None, "x"), (1, None, "x"), (None, "<p>y", "x")], "page_id int, html string, text string")
    assert sorted(r.text for r in extract(pages).collect()) == ["", "", "y"]
    assert extract(pages.limit(0)).count() == 0
