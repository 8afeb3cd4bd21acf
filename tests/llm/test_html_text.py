"""Main texts of made-up web pages."""

from __future__ import annotations

import time

import pytest

from basketry.llm.html_text import extract_text, main_text

PROSE = "The river rose in the night, and by morning the lower meadows were under water again."
MORE = "Nobody in the village had seen it so high since the old bridge was taken away."

PAGE = f"""<!doctype html><html><head><title>News &amp; more</title><style>p > a {{}}</style></head>
<body class="has-sidebar"><header><h1>The Daily Page</h1><a href=/>Home</a></header>
<nav><ul><li><a href="/a">One</a><li><a href="/b">Two</a></ul></nav>
<div class="cookie-notice">This site uses cookies. {MORE} {MORE} {MORE}</div>
<div id="wrap-with-sidebar"><article><header><h2>High   water</h2></header>
<div class="ad">Buy boats. {PROSE} {MORE}</div><script>if (a < b) document.write("<p>no</p>")</script>
<p>{PROSE}<!-- hidden > note --><p><b>{MORE}<br>Caf&eacute; &lt;closed&gt;</b> to<i>day</i>.</p>
<ul><li>First<li>Second</ul><form><input name=q><button>Send</button></form></article>
<section id="comments"><article><p>{MORE} {PROSE} {MORE} {PROSE} {MORE}</p></article></section></div>
<aside>{PROSE} {MORE}</aside><footer>&copy; 2020</footer></body></html>"""


def test_article_without_its_surroundings():
    assert main_text(PAGE) == f"High water {PROSE} {MORE} Café <closed> today. First Second"


def test_page_without_article_element():
    page = (f'<body><div id=menu><a href=1>{MORE}</a></div><div class=page><h1>Title</h1><div class=text><p>{PROSE}</p><p>{MORE}</p>'
            f'<p>{PROSE}</p></div><div><a href=2>Next page</a> <a href=3>Last page</a></div></div></body>')
    assert main_text(page) == f"Title {PROSE} {MORE} {PROSE}"


@pytest.mark.parametrize("html, text", [
    ("", ""), ("just text", "just text"), ("<p>", ""), ("a &amp b &#x41; < c", "a & b A < c"), ("<p>one<p title='x>y'>two</p", "one two"),
    ("<div>a</div></div></p>b<unclosed attribute='", "a b"), ("<article></article>", ""), ("<nav>only a menu</nav>", ""),
    ("<script>var a = '<p>x</p>'", ""), ("<td>cell<td>next", "cell next")])
def test_odd_pages(html, text):
    assert main_text(html) == text


def test_long_and_broken_pages_take_linear_time():
    start = time.perf_counter()
    for page in ("<" * 300_000, "<a b='" * 60_000, "<div>" * 40_000, "<!--" * 80_000, "<p>x" * 60_000, "</b>" * 80_000,
                 "<script " * 40_000, "<b>" * 3_000 + "<p>x</p>" * 3_000):
        main_text(page)
    assert time.perf_counter() - start < 30


def test_every_row_is_kept(spark):
    rows = [(1, "u", PAGE, "clash"), (1, "u", PAGE, "clash"), (2, None, None, None), (None, "v", "<p>" + PROSE * 5000, "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = sorted(((r.page_id, r.url, r.text) for r in extract_text(pages).collect()), key=str)
    assert got == sorted(((i, u, main_text(h or "")) for i, u, h, _ in rows), key=str)
    assert extract_text(pages.limit(0)).count() == 0
