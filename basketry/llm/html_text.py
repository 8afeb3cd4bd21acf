"""Main text of web pages by composite text density.

Each element of a page gets a density: its characters per tag, raised where
few of them are links.  An article is the element whose children's densities
have the largest sum.  The smallest density on the way from it up to the
body is what other elements beside that way must reach to belong to it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.common import table, text_slices

ATTRIBUTES = r"""(?:[^"'=>]|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?|["'])*+"""
# Comments, elements whose content is no markup, tags, and other declarations.
# What is left open at the end of a page reaches to its end.
TOKEN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|<(script|style|title|textarea|iframe|noembed|noframes|xmp)(?=[\s/>]){ATTRIBUTES}(?:>|\Z).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)"
    rf"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>{ATTRIBUTES})(?:>|\Z)"
    r"|<[!?/][^>]*+>?", re.I | re.S)
NAMES = re.compile(r"""\b(class|id|role|hidden|aria-hidden)(?=[\s=/]|\Z)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body br button caption center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol optgroup option p pre "
    "search section select summary table tbody td tfoot th thead tr ul".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# An element ends an open one of these names, up to the nearest container.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "option": ({"option"}, {"select"}), "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
        "th": ({"td", "th"}, {"tr", "table"}), "tbody": ({"thead", "tbody"}, {"table"}), "tfoot": ({"thead", "tbody"}, {"table"})}
KEEPS_P = frozenset("body br button caption head html legend option select optgroup tbody td tfoot th thead tr".split())
SCOPES = frozenset("html table td th caption template object".split())

# Elements that never hold the article, and words in a class, id or role that say the same.
ASIDE = frozenset("nav aside footer form noscript template svg math head button select dialog menu object canvas audio "
                  "video map datalist search".split())
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notices "
    "notification pagination popup promo promotion related replies respond share sharing sidebar signup skip social sponsor "
    "sponsored subscribe toolbar".split())
ARTICLE = frozenset(("article", "main"))
DEEPEST = 512  # elements nested deeper stand side by side, as in browsers


class Element:
    """An open or closed element with the totals of its subtree."""

    __slots__ = ("name", "up", "first", "last", "chars", "tags", "link_chars", "link_tags", "children", "aside", "firm", "density", "depth")

    def __init__(self, name: str, up: Element | None, first: int):
        self.name, self.up, self.first, self.last = name, up, first, first
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.children: list[Element] = []
        self.aside = self.firm = False
        self.density = 0.0
        self.depth = up.depth + 1 if up else 0


class Page:
    """The elements of a page and its text in page order, without what never
    belongs to the article."""

    def __init__(self, html: str):
        self.texts: list[str] = []
        self.root = self.open = Element("", None, 0)
        self.links = 0
        self.found = False
        at = 0
        for token in TOKEN.finditer(html):
            if token.start() > at:
                self._text(html[at:token.start()])
            at = token.end()
            name = token["name"]
            if name:
                if token["end"]:
                    self._end(name.lower())
                else:
                    self._start(name.lower(), token["attributes"])
        if at < len(html):
            self._text(html[at:])
        while self.open is not self.root:
            self._close()
        self.root.last = len(self.texts)

    def _text(self, text: str) -> None:
        if "&" in text:
            text = unescape(text)
        self.texts.append(text)
        size = len(text) if not text.isspace() else 0
        self.open.chars += size
        if self.links:
            self.open.link_chars += size

    def _start(self, name: str, attributes: str) -> None:
        if name in BLOCKS:
            if name not in KEEPS_P:
                self._end_open({"p"}, SCOPES)
            if name in ENDS:
                self._end_open(*ENDS[name])
            self.texts.append(" ")
        if name in VOID:
            self.open.tags += 1
            return
        if self.open.depth == DEEPEST:
            self._close()
        element = Element(name, self.open, len(self.texts))
        self._judge(element, attributes)
        self.open = element
        self.links += name == "a"

    def _judge(self, element: Element, attributes: str) -> None:
        """Mark an element that its name or attributes put beside the article."""
        inside = element.up
        while inside is not None and (inside.name not in ARTICLE or inside.aside):
            inside = inside.up
        # A header inside the article holds its title.
        element.firm = element.name in ASIDE or (element.name == "header" and inside is None)
        words: set[str] = set()
        for key, *values in NAMES.findall(attributes) if attributes else ():
            key, value = key.lower(), "".join(values)
            if key == "hidden" or (key == "aria-hidden" and value.lower() == "true"):
                element.firm = True
            elif key != "aria-hidden":
                words.update(w.lower() for w in WORD.findall(value))
        element.aside = element.firm or (element.name not in ("html", "body", "main") and (
            not words.isdisjoint(ASIDE_WORDS) or (inside is None and "header" in words and element.name not in HEADINGS)))
        if element.name in ("article", "main", "h1") and not element.aside and not self.found:
            # The first article may stand in a wrapper that is named after its side bar.
            around = []
            while (up := around[-1].up if around else element.up) is not None and not up.firm:
                around.append(up)
            if up is None:
                self.found = True
                for wrapper in around:
                    wrapper.aside = False

    def _end_open(self, names: set[str], within: set[str] | frozenset[str]) -> None:
        element = self.open
        while element.up is not None and element.name not in within:
            if element.name in names:
                while self.open is not element:
                    self._close()
                self._close()
                return
            element = element.up

    def _end(self, name: str) -> None:
        element = self.open
        while element.up is not None and element.name != name:
            # An inline tag does not end the blocks opened after it.
            if element.name in SCOPES and name not in ("table", "body", "html") or (name not in BLOCKS and element.name in BLOCKS):
                return
            element = element.up
        if element.up is not None:
            while self.open is not element:
                self._close()
            self._close()

    def _close(self) -> None:
        element, up = self.open, self.open.up
        self.open = up
        self.links -= element.name == "a"
        if element.aside:
            del self.texts[element.first:]
        else:
            element.last = len(self.texts)
            linked = element.name == "a"
            up.chars += element.chars
            up.tags += element.tags + 1
            up.link_chars += element.link_chars
            up.link_tags += element.link_tags + linked
            up.children.append(element)
        if element.name in BLOCKS:
            self.texts.append(" ")

    def main_text(self) -> str:
        """The article's text: white space as one space, blocks one space apart."""
        everything = self.root
        share = everything.link_chars / max(everything.chars, 1)
        best, best_sum, waiting = everything, -1.0, [everything]
        for element in waiting:
            element.density = _density(element, share)
            waiting += element.children
        for element in waiting:
            # Text that stands in an element itself counts like a child's.
            own = element.chars - sum(c.chars for c in element.children)
            total = own + sum(c.density for c in element.children)
            if total > best_sum:
                best, best_sum = element, total
        way = [best]
        while way[-1].up is not None:
            way.append(way[-1].up)
        inside = [e for name in ("article", "main") for e in reversed(way) if e.name == name]
        chosen = [inside[0] if inside else best]
        if not inside:
            threshold = min(element.density for element in way)
            chosen += [c for parent, below in zip(way[1:], way) for c in parent.children
                       if c is not below and (c.density >= threshold or c.name in HEADINGS)]
            chosen.sort(key=lambda element: element.first)
        return " ".join(" ".join("".join(self.texts[c.first:c.last]) for c in chosen).split())


def _density(element: Element, share: float) -> float:
    """Characters per tag, lower the more of them are links; ``share`` is the
    share of link characters in the whole page."""
    if not element.chars:
        return 0.0
    chars, tags = element.chars, max(element.tags, 1)
    links, link_tags = max(element.link_chars, 1), max(element.link_tags, 1)
    base = log(chars / max(chars - element.link_chars, 1) * element.link_chars + share * chars + e)
    return chars / tags * max(log(max(chars / links * tags / link_tags, 1.0)), 0.0) / max(log(base), 1.0)


def main_text(html: str) -> str:
    """The article of a page without menus, adverts, forms, comments and markup."""
    return Page(html).main_text()


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every page (page_id, url, html) as ``text``.

    A null or empty page, and one without an article, gives an empty text.
    Every row is kept as it is, repeated ones too; a page is read as a whole,
    and one task holds one page at a time.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, "html"):
            yield pa.record_batch({
                "page_id": rows.column("page_id"), "url": rows.column("url"),
                "text": pa.array([main_text(t.decode("utf-8", "replace")) for t in texts], pa.string())})

    return pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        "html").mapInArrow(extract, "page_id long, url string, text string")


def page_main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text and its length for all pages."""
    return extract_text(table(spark, sf_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
