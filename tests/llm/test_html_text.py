"""Article extraction from invented pages."""

from __future__ import annotations

import time

import pytest

from petstar.llm.html_text import main_text, page_texts

LONG = "This sentence is long enough to look like the text of an article, with commas and all. " * 3

PAGES = {
    "furniture goes": (
        "<html><head><title>T</title><script>var a='</p>';</script></head><body><header><h1>Site</h1></header>"
        "<nav><ul><li><a href=/a>A</a></li></ul></nav><div class='ad'>Buy!</div><article><h1>Head</h1>"
        f"<p>{LONG}</p><form><label>Mail</label></form><aside>More</aside><p>Short.</p></article>"
        "<section id=comments><p>First!</p></section><footer>&copy; x</footer></body></html>",
        f"Head\n{LONG.strip()}\nShort.",
    ),
    "unclosed tags": ("<body><article><h1>H</h1><p><b>One<br><p>Two  <i>t</i>wo</p><p>Th", "H\nOne\nTwo two\nTh"),
    "references": ("<article><p>a &amp; b &lt;i&gt; &#233;&nbsp;x &am</article>", "a & b <i> é x &am"),
    "no article element": (
        f"<div><div class='top-menu'><a href=/>x</a></div><div><p>{LONG}</p><p>{LONG}</p></div>"
        "<div class='cookie-notice'>We use cookies</div></div>",
        f"{LONG.strip()}\n{LONG.strip()}",
    ),
    "cut inside a tag": ("<article><p>Text</p><foot", "Text"),
    "plain text": ("just  text", "just text"),
    "nothing": ("", ""),
    "only furniture": ("<nav><a href=/>x</a></nav>", ""),
    "head without an end tag": (
        "<html><head><meta charset=utf-8><title>T</title><style>p{}</style><body><article><p>Text</p></article>", "Text"
    ),
    "neither end of head nor body tag": ("<head><title>T</title><link rel=x><p>One<p>Two", "One\nTwo"),
    "text after an open head": ("<head><title>T</title>\n just text", "just text"),
    "wrapper named after a sidebar": (
        f"<div class='content-sidebar-wrap'><main><article><p>{LONG}</p></article></main><div class=sidebar>More</div></div>",
        LONG.strip(),
    ),
    "wrapper named after comments": (
        f"<div class='post has-comments'><p>{LONG}</p><p>{LONG}</p><div class=comments><p>First!</p></div></div>",
        f"{LONG.strip()}\n{LONG.strip()}",
    ),
    "named wrapper inside an article": (
        f"<article><h1>H</h1><div class='text no-sidebar'><p>{LONG}</p></div><div class=share>Share</div></article>",
        f"H\n{LONG.strip()}",
    ),
    "comments longer than the article": (
        f"<article><p>{LONG}</p></article><div id=comments><article class=comment-body><p>{LONG * 3}</p></article></div>",
        LONG.strip(),
    ),
    "names inside the text": (
        f"<article><p>{LONG}</p><h2 id=related-work>Related</h2><p class='search-tip'>Tip</p>"
        "<pre><span class='hljs-comment'># code</span></pre></article>",
        f"{LONG.strip()}\nRelated\nTip\n# code",
    ),
    "sources at the end of an article": (
        f"<article><p>{LONG}</p><ul><li><a href=/a>First source</a><li><a href=/b>Second source</a></ul>"
        "<div><a href=/c>Third</a></div></article>",
        f"{LONG.strip()}\nFirst source\nSecond source\nThird",
    ),
    "menu beside an unmarked text, sources inside it": (
        "<div><ul><li><a href=/a>Menu one</a><li><a href=/b>Menu two</a></ul>"
        f"<div><p>{LONG}</p><p>{LONG}</p><ul><li><a href=/c>A source</a></ul></div></div>",
        f"{LONG.strip()}\n{LONG.strip()}\nA source",
    ),
    "stray quote in a tag": ("<article><p title=\"5\" tall\">One</p><p title='a > b'>Two</p></article>", "One\nTwo"),
    "comment": ("<article><!-- a > b --><p>x</p><!-- open", "x"),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    page, text = PAGES[name]
    assert main_text(page) == text


def test_deep_and_long_pages_are_whole():
    assert main_text("<div>" * 5000 + "deep" + "</div>" * 5000) == "deep"
    words = " ".join(["word"] * 200_000)
    assert main_text(f"<article><p>{words}</p></article>") == words


@pytest.mark.parametrize("part", ["<font>x</b>", "<font>x<h1>y</h1>", "<p><i>x</div>"])
def test_time_grows_with_the_page_only(part):
    """Looking up open elements one by one would take minutes here."""
    started = time.process_time()
    main_text("<b><div>" + part * 60_000)
    assert time.process_time() - started < 20


def test_table(spark):
    rows = [(1, "u", "<article><p>é</p></article>", "x"), (2, None, None, "y"), (None, "u", "", None)]
    found = page_texts(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(1, "u", "é", 1), (2, None, "", 0), (None, "u", "", 0)], key=str)
    assert page_texts(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
