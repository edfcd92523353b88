"""Main text of web pages by scoring the element tree.

Paragraphs earn points for length and commas and pass them to their ancestors,
discounted by how much of their text is links. Elements marked up as article or
main text get a bonus. The element with most points is the article; its text and
that of fitting siblings is kept.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

TAG = re.compile(r"""<!--.*?(?:-->|\Z)
    |<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<attrs>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>
    |<(?P<end2>/?)(?P<name2>[a-zA-Z][^\s/>]*+)(?P<attrs2>[^>]*+)(?:>|\Z)
    |<[!?/][^>]*+(?:>|\Z)""", re.S | re.X)
MARKS = re.compile(r"""(?:^|\s)(?:class|id|role|aria-hidden|hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is not markup, or never text to read.
RAW = set("script style textarea title noscript iframe template xmp noframes".split())
DROPPED = set("nav footer aside form button select svg canvas menu dialog head object audio video".split())
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
             "span strike strong sub sup time tt u var wbr".split())
# An opening tag on the left ends the open elements on the right.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
LISTS = {"ul", "ol", "dl", "table", "div", "section", "article", "body"}
# Words in class, id or role that mark page furniture.
FURNITURE = set("ad ads advert adverts advertisement advertisements advertising sponsor sponsored promo promotion "
                "banner cookie cookies consent gdpr notice notices alert popup modal overlay newsletter subscribe "
                "subscription signup login share sharing social sidebar widget menu nav navbar navigation breadcrumb "
                "breadcrumbs footer pagination pager comment comments disqus replies respond related recommended "
                "contentinfo complementary search hidden".split())
# What readers wrote goes however long it is, and so does what isn't shown. Other marked
# elements stay if they hold most of the page's text, as they then hold the article.
ALWAYS = set("comment comments disqus replies respond hidden".split())
# In a class name, these words say what a page has or allows, as in "no-sidebar" and "comments-open".
STATES = set("has have no not with without is are open opened closed enabled disabled on off active allowed".split())
# These elements count all points below them, at any depth, and so many times. A
# main element wins over an article in it that has less than 3/4 of its points.
BONUS = {"article": 1.5, "main": 1.1}
PAGE_HEADER = {"header", "masthead", "topbar"}


class Element:
    __slots__ = ("tag", "marks", "parent", "children", "score", "total", "length", "linked")

    def __init__(self, tag: str, marks: set, parent: "Element | None"):
        self.tag, self.marks, self.parent = tag, marks, parent
        self.children: list = []
        self.score, self.total, self.length, self.linked = 0.0, 0.0, 0, 0


def _marks(attrs: str) -> set[str]:
    found = set()
    for m in MARKS.finditer(attrs):
        name = m[0].lstrip().lower()
        value = (m[1] or "").strip("\"'").lower()
        if name.startswith("aria-hidden"):
            found |= {"hidden"} if value == "true" else set()
        elif name.startswith("hidden"):
            found.add("hidden")
        else:
            for part in value.split():
                words = set(re.split(r"[^a-z0-9]+", part))
                found |= words if not words & STATES else set()
    return found


def parse(html: str) -> Element:
    """A forgiving element tree; unclosed and misplaced tags never fail."""
    root = here = Element("body", set(), None)
    at, end, open_tags = 0, len(html), Counter()

    def leave(node: Element) -> Element:
        """Close all elements down from ``node``; returns its parent."""
        inner = here
        while inner is not node.parent:
            open_tags[inner.tag] -= 1
            inner = inner.parent
        return inner

    while at < end:
        m = TAG.search(html, at)
        if not m:
            here.children.append(html[at:])
            break
        if m.start() > at:
            here.children.append(html[at:m.start()])
        at = m.end()
        name = (m["name"] or m["name2"] or "").lower()
        if not name or name in ("html", "body"):
            continue
        if m["end"] or m["end2"]:
            if open_tags[name] > 0:
                node = here
                while node.tag != name:
                    node = node.parent
                here = leave(node)
            continue
        if name not in INLINE:  # a new block ends an open paragraph
            node = here
            while node.parent is not None and (node.tag in INLINE or node.tag == "p"):
                if node.tag == "p":
                    here = leave(node)
                    break
                node = node.parent
        if name in CLOSES:
            node = here
            while node.parent is not None and node.tag not in LISTS:
                above = node.parent
                if node.tag in CLOSES[name]:
                    here = leave(node)
                node = above
        if name in RAW:
            stop = re.compile(f"</{re.escape(name)}[^>]*(?:>|$)", re.I).search(html, at)
            at = stop.end() if stop else end
            continue
        attrs = m["attrs"] or m["attrs2"] or ""
        node = Element(name, _marks(attrs) if attrs and not attrs.isspace() else set(), here)
        here.children.append(node)
        if name not in VOID and not attrs.endswith("/"):
            here = node
            open_tags[name] += 1
    return root


def _measure(nodes: list[Element]) -> None:
    """Length of the text below each element, and of its links; parents come first in ``nodes``."""
    for node in nodes:
        node.length = node.linked = 0
    for node in reversed(nodes):
        node.length += sum(len(c.strip()) for c in node.children if isinstance(c, str))
        if node.tag == "a":
            node.linked = node.length
        if node.parent is not None:
            node.parent.length += node.length
            node.parent.linked += node.linked


def _is_furniture(node: Element, page: Element) -> bool:
    """Whether the element's marks say that it isn't part of the article."""
    if node.tag == "main" or node.tag in INLINE:
        return "hidden" in node.marks
    if node.marks & ALWAYS:
        return True
    return bool(node.marks & FURNITURE) and (2 * node.length <= page.length or 2 * node.linked > node.length)


def _walk(root: Element) -> list[Element]:
    """Elements in page order, without page furniture; parents come first."""
    every, stack = [], [root]
    while stack:
        every.append(node := stack.pop())
        stack.extend(c for c in reversed(node.children) if isinstance(c, Element))
    _measure(every)
    found, stack = [], [(root, False)]
    while stack:
        node, inside = stack.pop()
        content = inside or node.tag in ("article", "main") or "main" in node.marks
        header = not inside and (node.tag == "header" or node.marks & PAGE_HEADER)
        if node.parent is not None and (node.tag in DROPPED or header or _is_furniture(node, root)):
            node.tag, node.children = "br" if node.tag in INLINE else "div", []
            continue
        found.append(node)
        stack.extend((c, content) for c in reversed(node.children) if isinstance(c, Element))
    return found


def _score(nodes: list[Element]) -> None:
    _measure(nodes)
    own = {id(node): "".join(c for c in node.children if isinstance(c, str)) for node in nodes}
    for node in nodes:
        if node.tag in INLINE or not (node.tag in ("p", "pre", "td", "blockquote", "li", "h1", "h2", "h3") or own[id(node)].strip()):
            continue
        commas = own[id(node)].count(",") + sum(own.get(id(c), "").count(",") for c in node.children if isinstance(c, Element))
        points = (1 + commas + min(node.length / 100, 3)) * (1 - node.linked / max(1, node.length))
        node.total = points
        share, up = 1.0, node.parent if node.parent is not None else node
        while up is not None and share > 0.05:
            up.score += points * share
            share, up = share / 2, up.parent
    for node in reversed(nodes):
        if node.parent is not None:
            node.parent.total += node.total


def _blocks(node: Element, out: list[list[str]]) -> None:
    """Append the text of the blocks below ``node`` in page order."""
    stack: list = [node]
    while stack:
        item = stack.pop()
        if item is None:
            out.append([])
        elif isinstance(item, str):
            out[-1].append(item)
        elif item.tag in ("br", "hr", "img"):
            out[-1].append(" ")
        else:
            block = item.tag not in INLINE
            if block:
                out.append([])
                stack.append(None)
            stack.extend(reversed(item.children))


def main_text(html: str | None) -> str:
    """The article's text: blocks in page order, one per line, white space normalised."""
    if not isinstance(html, str) or not html:
        return ""
    nodes = _walk(parse(html))
    _score(nodes)
    best = max(nodes, key=lambda n: max(n.score, n.total * BONUS.get(n.tag, 0)))
    kept = [best]
    if best.parent is not None and best.tag not in ("article", "main"):
        level = max(10.0, 0.2 * best.score)
        kept = [c for c in best.parent.children if isinstance(c, Element) and (
            c is best or c.score >= level or re.fullmatch("p|h[1-6]|blockquote|pre", c.tag)
            and c.length and c.linked < 0.25 * c.length)]
    out: list[list[str]] = [[]]
    for node in kept:
        _blocks(node, out)
    lines = (" ".join(unescape("".join(parts)).split()) for parts in out)
    return "\n".join(line for line in lines if line)


@F.pandas_udf(StringType())
def extract_main_text(html: pd.Series) -> pd.Series:
    """Main text of each page; empty for NULL, empty and text-free pages."""
    return html.map(main_text, na_action=None)
