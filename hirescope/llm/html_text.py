"""Main text of web pages by tree scoring.

Menus, adverts, forms and the like are cut off first, by element and by the
words in their class, id and role. Such words also stand on elements that wrap
the whole article ("has-sidebar"), so an element that holds the article, or
nearly all of the page, stays. Each remaining paragraph then earns points for
its length and its commas, less the share of its text that is links, and passes
them to its ancestors, in full to the nearest. The element with the most points
is the main container; it is kept with everything beside it that holds text
rather than links, however short. Text keeps the order of the page.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins",
          "kbd", "label", "mark", "q", "ruby", "rt", "rp", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
          "time", "tt", "u", "var", "wbr", "br", "img"}
DROPPED = {"nav", "footer", "aside", "form", "script", "style", "noscript", "template", "iframe", "object", "svg", "canvas",
           "button", "select", "textarea", "input", "dialog", "menu", "head", "title"}
# Words in class, id or role that mark what surrounds an article.
SURROUNDINGS = {"ad", "ads", "advert", "advertisement", "advertising", "adsense", "banner", "sponsor", "sponsored", "promo",
                "sidebar", "side", "aside", "complementary", "nav", "navbar", "navigation", "menu", "breadcrumb",
                "breadcrumbs", "pagination", "pager", "footer", "contentinfo", "comment", "comments", "commentlist", "disqus",
                "respond", "replies", "reply", "cookie", "cookies", "consent", "gdpr", "notice", "alert", "popup", "modal",
                "overlay", "newsletter", "subscribe", "subscription", "signup", "login", "search", "share", "sharing",
                "social", "related", "recommended", "widget", "toolbar", "skip"}
# These only surround an article when they stand outside of one.
HEADERS = {"header", "masthead"}
ARTICLE = {"article", "main"}
# Other words in their attributes never cut them off.
FRAME = {"html", "body", "article", "main"}
# A start tag here ends an open element of the same kind.
SELF_CLOSING = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
                "th": {"td", "th"}, "option": {"option"}}
SCOPES = {"ul", "ol", "dl", "table", "article", "body", "div", "section", "main"}
# From this share of linked text on, an element beside the main container is a list of links.
MOST_LINKED = 0.3
# An element with this share of a page's text is no sidebar, whatever it is called.
NEARLY_ALL = 0.9


class Element:
    __slots__ = ("tag", "parent", "depth", "dropped", "marked", "cut", "in_article", "in_link", "block", "chars", "own",
                 "passed", "points", "part")

    def __init__(self, tag: str, parent: Element | None, dropped: bool, marked: bool):
        self.tag, self.parent = tag, parent
        self.depth = parent.depth + 1 if parent is not None else 0
        # Dropped elements hold no text of the article; those marked by a word may still wrap it.
        self.dropped, self.marked, self.cut = dropped, marked, False
        self.in_article = tag in ARTICLE or parent is not None and parent.in_article
        self.in_link = tag == "a" or parent is not None and parent.in_link
        self.block = parent.block if tag in INLINE and parent is not None else self
        self.chars, self.own, self.passed, self.points, self.part = 0, 0.0, 0.0, 0.0, None


class Page(HTMLParser):
    """The text blocks of a page, each with the element that holds it."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.at = Element("html", None, False, False)
        self.elements = [self.at]
        self.open = Counter({"html": 1})
        self.blocks: list[tuple[Element, str, float]] = []
        self.pieces: list[str] = []
        self.linked = 0
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.blocks.append((self.at.block, text, min(1.0, self.linked / len(text))))
        self.pieces, self.linked = [], 0

    def is_dropped(self, tag: str, said: dict[str, str], words: set[str]) -> bool:
        return (tag in DROPPED or tag in HEADERS and not self.at.in_article
                or "hidden" in said or said.get("aria-hidden") == "true"
                or "display:none" in said.get("style", "").replace(" ", "")
                or tag == "article" and not words.isdisjoint({"comment", "reply"}))

    def is_marked(self, tag: str, words: set[str]) -> bool:
        return tag not in FRAME and (not words.isdisjoint(SURROUNDINGS)
                                     or not self.at.in_article and not words.isdisjoint(HEADERS))

    def close_open(self, tags: set[str], within: set[str]) -> None:
        """End the nearest open element with one of these tags, if nothing of ``within`` stands between."""
        if not any(self.open[tag] for tag in tags):
            return
        e = self.at
        while e.tag not in tags:
            if e.tag in within or e.parent is None:
                return
            e = e.parent
        if e.parent is not None:
            while self.at is not e.parent:
                self.open[self.at.tag] -= 1
                self.at = self.at.parent

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("html", "body"):
            return
        if tag in VOID:
            if tag not in INLINE:
                self.end_block()
            elif tag == "br":
                self.pieces.append(" ")
            return
        if tag not in INLINE:
            self.end_block()
            self.close_open({"p"}, SCOPES)
            if tag in SELF_CLOSING:
                self.close_open(SELF_CLOSING[tag], SCOPES)
        said = {k: v or "" for k, v in attrs}
        names = " ".join(said.get(k, "") for k in ("class", "id", "role"))
        words = set(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", names).lower()))
        self.at = Element(tag, self.at, self.at.dropped or self.is_dropped(tag, said, words), self.is_marked(tag, words))
        self.elements.append(self.at)
        self.open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in VOID or tag in ("html", "body"):
            return
        if tag not in INLINE:
            self.end_block()
        self.close_open({tag}, set() if tag not in INLINE else SCOPES | {"p"})

    def handle_data(self, data: str) -> None:
        if not self.at.dropped:
            self.pieces.append(data)
            if self.at.in_link:
                self.linked += len(data.strip())


def cut_surroundings(page: Page) -> list[tuple[Element, str, float]]:
    """The blocks outside of marked elements, other than those that wrap the article or nearly all text."""
    for holder, text, _ in page.blocks:
        holder.chars += len(text)
    for e in reversed(page.elements[1:]):
        e.parent.chars += e.chars
    articles = [e for e in page.elements if e.tag in ARTICLE and not e.dropped]
    e = max(articles, key=lambda e: e.chars, default=None)
    while e is not None:
        e.marked, e = False, e.parent
    for e in page.elements[1:]:
        wraps_all = not articles and e.chars >= NEARLY_ALL * page.elements[0].chars
        e.cut = e.parent.cut or e.marked and not wraps_all
    return [block for block in page.blocks if not block[0].cut]


def main_container(page: Page, blocks: list[tuple[Element, str, float]]) -> Element:
    """The article around the element with the most points, or that element.

    A block's points count in full for the nearest container, then for a half,
    and a third less with every further step.
    """
    for holder, text, linked in blocks:
        nearest = holder if holder.tag in SCOPES or holder.parent is None else holder.parent
        nearest.own += (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - linked)
    for e in reversed(page.elements):
        e.points = e.own + e.passed
        if e.parent is not None:
            e.parent.passed += e.own / 2 + e.passed / 1.5
    best = e = max(page.elements, key=lambda e: (e.points, e.depth))
    # Inside an article, the article is the container, with its headings and sections.
    while e is not None:
        best, e = (e if e.tag in ARTICLE else best), e.parent
    return best


def main_text(html: str | None) -> str:
    """The article of a page: blocks joined by one space, white space within a block as one space."""
    if not html:
        return ""
    page = Page(html)
    blocks = cut_surroundings(page)
    if not blocks:
        return ""
    best = main_container(page, blocks)
    around, e = set(), best
    while e is not None:
        around.add(e)
        e = e.parent
    # Each element belongs to the container or to the largest element beside it.
    for e in page.elements:
        if e not in around:
            e.part = best if e.parent is best else e if e.parent in around else e.parent.part
    best.part = best
    beside = [holder.part or (holder, i) for i, (holder, _, _) in enumerate(blocks)]
    sizes: dict = {}
    for part, (_, text, linked) in zip(beside, blocks, strict=True):
        size = sizes.setdefault(part, [0.0, 0])
        size[0] += linked * len(text)
        size[1] += len(text)
    kept = [text for part, (_, text, _) in zip(beside, blocks, strict=True) if part is best
            or best.tag not in ARTICLE and sizes[part][0] < MOST_LINKED * sizes[part][1]]
    return " ".join(kept)


def extracted(html: Column) -> Column:
    """Main text of each whole page; empty for null and empty pages and for those without text."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) for p in pages], dtype="object")

    return extract(html)
