"""The main text of web pages, found by scoring the containers of a page's paragraphs."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What starts at a "<": a comment, a declaration, or the name of a tag.
MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)", re.S)
#: The rest of a tag up to its end; a ">" in quotes belongs to the value.
REST_OF_TAG = re.compile(r"""((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""")
#: A slash at the end of a tag, unless it ends a value without quotes.
CLOSES_ITSELF = re.compile(r"(?<![^\s\"'])/\Z|^[^=]*/\Z")
ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
#: HTML's white space; a no-break space belongs to the text around it but separates words all the same.
SPACE = re.compile(r"\s+")

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style textarea title noscript iframe xmp noframes template".split())
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
#: Elements that are never part of an article's text.
DROPPED = RAW | set(
    "head nav footer aside form button select input dialog menu svg math canvas object audio video map option".split()
)
DROPPED_ROLES = set("navigation banner contentinfo complementary search dialog alert menu menubar form".split())
#: Words that name what stands around an article, in class names and ids.
AROUND = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs consent cookie cookies footer gdpr "
    "login masthead menu modal nav navbar navigation newsletter notice notices notification paywall popup promo promotion "
    "related share sharing sidebar signup social sponsor sponsored subscribe toolbar widget widgets".split()
)
COMMENTS = set("comment comments commentlist disqus replies respond".split())
#: Words that say nothing about what a named element holds.
NEUTRAL = set("area bar block bottom box container inner left links list main outer page right section site top wrap wrapper".split())
NAME_PARTS = re.compile(r"[-_]+")
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: An opening tag ends an open element of its own group, unless one of the group's limits stands between.
GROUPS = [
    ({"p"}, {"table", "td", "th", "button", "object"}), ({"li"}, {"ul", "ol"}), ({"dt", "dd"}, {"dl"}),
    ({"tr"}, {"table"}), ({"td", "th"}, {"tr", "table"}),
]
GROUPED = set().union(*(tags | limits for tags, limits in GROUPS))
PARAGRAPHS = {"p", "pre", "td", "blockquote", "li", "dd"}


#: A paragraph passes points to so many ancestors.
LEVELS = 5
#: A container with this share of the best one's points is part of the article.
STRONG = 0.25


class Element:
    """A node of a page: its texts and elements in order, its points, and the range of its blocks."""

    __slots__ = ("tag", "parent", "children", "points", "around", "open", "in_article", "first", "last")

    def __init__(self, tag: str, parent: Element | None, around: str = ""):
        self.tag, self.parent, self.around = tag, parent, around
        self.children: list[Element | str] = []
        self.points = 0.0
        self.first = self.last = 0
        self.in_article = tag in ("article", "main") or (parent is not None and parent.in_article)
        #: The open element of each group that this one stands in.
        self.open: tuple[Element | None, ...] = parent.open if parent else (None,) * len(GROUPS)
        if tag in GROUPED:
            self.open = tuple(
                self if tag in tags else None if tag in limits else held for held, (tags, limits) in zip(self.open, GROUPS)
            )


def _stands_around(tag: str, attributes: str, parent: Element) -> str:
    """Why an element is no part of an article: ``never``, ``comments``, ``name``, or nothing."""
    if tag in DROPPED or (tag == "header" and not parent.in_article):
        return "never"
    if not attributes.strip() or tag in ("html", "body", "article", "main"):
        return ""
    values = {m[1].lower(): html.unescape(m[2] or m[3] or m[4] or "") for m in ATTRIBUTE.finditer(attributes)}
    style = values.get("style", "").replace(" ", "").lower()
    if "hidden" in values or "display:none" in style or values.get("role", "").lower() in DROPPED_ROLES:
        return "never"
    # A name like "has-sidebar" or "social-science" says something else, so all words of a name must fit.
    names = [set(NAME_PARTS.split(n)) for n in (values.get("class", "") + " " + values.get("id", "")).lower().split()]
    names = [name - NEUTRAL - {""} for name in names]
    if any(name and name <= COMMENTS | AROUND and name & COMMENTS for name in names):
        return "comments"
    return "name" if any(name and name <= AROUND for name in names) else ""


def parse(page: str) -> Element:
    """The tree of a page. Unclosed and misplaced tags are closed where a browser would close them."""
    root = node = Element("html", None)
    still_open: Counter[str] = Counter()
    at, quotes = 0, True

    def leave(inner: Element, outer: Element) -> Element:
        """Close what is open from ``inner`` up to ``outer``, itself included."""
        while inner is not outer:
            still_open[inner.tag] -= 1
            inner = inner.parent
        still_open[outer.tag] -= 1
        return outer.parent

    while match := MARKUP.search(page, at):
        if match.start() > at:
            node.children.append(page[at : match.start()])
        at = match.end()
        closing, tag = match[1], (match[2] or "").lower()
        if not tag:
            continue
        rest = REST_OF_TAG.match(page, at) if quotes else None
        if rest:
            attributes, at = rest[1], rest.end()
        else:  # a quote stays open, so from here on quotes are signs like any other
            quotes, end = False, page.find(">", at)
            if end < 0:
                at = match.start()
                break
            attributes, at = page[at:end], end + 1
        if closing:
            if still_open[tag]:
                outer = node
                while outer.tag != tag:
                    outer = outer.parent
                node = leave(node, outer)
            continue
        if tag not in INLINE and node.open[0]:
            node = leave(node, node.open[0])
        for place, (tags, _) in enumerate(GROUPS[1:], 1):
            # A new row also ends the cell of the last one.
            if node.open[place] and tag in tags:
                node = leave(node, node.open[place])
        child = Element(tag, node, _stands_around(tag, attributes, node))
        node.children.append(child)
        if tag in RAW:
            end = re.compile(f"</{re.escape(tag)}[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in VOID and not CLOSES_ITSELF.search(attributes):
            node = child
            still_open[tag] += 1
    node.children.append(page[at:])
    return root


def blocks(root: Element) -> tuple[list[tuple[str, int, Element]], list[Element]]:
    """The texts between block boundaries in page order, and the elements named as standing around an article.

    A text comes with its characters inside links and its container.
    """
    found: list[tuple[str, int, Element]] = []
    named: list[Element] = []
    parts: list[str] = []
    linked = 0
    holder = root

    def flush() -> None:
        nonlocal linked
        text = SPACE.sub(" ", html.unescape("".join(parts))).strip()
        if text:
            found.append((text, linked, holder))
        parts.clear()
        linked = 0

    stack: list[tuple[Element, Iterator, bool]] = [(root, iter(root.children), False)]
    while stack:
        current, rest, link = stack[-1]
        child = next(rest, None)
        if child is None:
            stack.pop()
            if current.tag not in INLINE or current.around:
                flush()
                holder = current.parent or current
            current.last = len(found)
        elif isinstance(child, str):
            parts.append(child)
            linked += len(child.strip()) if link else 0
        elif child.around == "never":
            if child.tag not in INLINE:
                flush()
        elif child.tag == "br":
            parts.append(" ")
        else:
            if child.tag not in INLINE or child.around:
                flush()
                holder = child
            if child.around:
                named.append(child)
            child.first = len(found)
            stack.append((child, iter(child.children), link or child.tag == "a"))
    return found, named


def link_density(text: str, linked: int) -> float:
    return min(1.0, linked / max(1, len(text)))


def points_of(text: str, linked: int) -> float:
    """One point for a paragraph, one per comma and up to three for its length, less its share of link text."""
    return (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - link_density(text, linked))


def without_surroundings(points: list[float], named: list[Element]) -> list[bool]:
    """Which blocks are left when elements go that are named as something around an article.

    An element with several blocks and most points of the page is the article, whatever its name. Comments always go.
    """
    left = [True] * len(points)
    for element in named:
        if element.around == "comments" and left[element.first : element.first + 1] == [True]:
            left[element.first : element.last] = [False] * (element.last - element.first)
    sums = [0.0, *accumulate(p * kept for p, kept in zip(points, left))]
    for element in named:
        first, last = element.first, element.last
        is_article = last - first > 2 and sums[last] - sums[first] > sums[-1] / 2
        if not is_article and left[first : first + 1] == [True]:
            left[first:last] = [False] * (last - first)
    return left


def containers(found: list[tuple[str, int, Element]], points: list[float], left: list[bool]) -> dict[Element, float]:
    """Every container of a paragraph with the points of its own paragraphs; ancestors get a share as ``points``.

    A paragraph's container gets all its points, the next ancestor half, and those above ever less.
    """
    own: dict[Element, float] = {}
    for (_, _, holder), given, kept in zip(found, points, left):
        if not kept:
            continue
        node = holder.parent if holder.tag in PARAGRAPHS | HEADINGS and holder.parent is not None else holder
        own[node] = own.get(node, 0) + given
        for level in range(LEVELS):
            node.points += given / (2 * level or 1)
            node = node.parent
            if node is None:
                break
    return own


def main_text(page: str) -> str:
    """The article of a page, one line per block, or an empty text if the page has none.

    The container with the most points is widened until it holds every other container with a quarter of them, or to
    the article or main element around it. What stands beside it is kept unless most of it is links.
    """
    found, named = blocks(parse(page))
    points = [points_of(text, linked) for text, linked, _ in found]
    left = without_surroundings(points, named)
    own = containers(found, points, left)
    if not own:
        return ""
    best = max({*own, *(node.parent for node in own if node.parent)}, key=lambda node: node.points)
    enough = STRONG * max(own.values())
    strong = [node for node, given in own.items() if given >= enough]
    first, last = min(node.first for node in strong), max(node.last for node in strong)
    top = article = best
    while top.parent is not None and (top.first > first or top.last < last):
        top = top.parent
    while article is not None and not (article.tag in ("article", "main") and not (article.parent and article.parent.in_article)):
        article = article.parent
    if article is not None:
        beside = [c for c in article.parent.children if isinstance(c, Element) and c.tag == article.tag]
        whole, ranges = [article], [(c.first, c.last) for c in beside]
    else:
        region = top.parent or top
        whole, ranges = [best, *strong], [(region.first, region.last)]
    safe = [False] * len(found)
    for node in whole:
        if not safe[node.first : node.first + 1] == [True]:
            safe[node.first : node.last] = [True] * (node.last - node.first)
    return "\n".join(
        found[i][0] for begin, end in ranges for i in range(begin, end)
        if left[i] and (safe[i] or link_density(*found[i][:2]) < 0.5)
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page (``page_id, url, html``).

    A null html is an empty page, and a page without an article has an empty text. Every row is judged by itself,
    so repeated rows give repeated results and an empty table gives none.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(page) for page in batch.pop("html")]
            yield batch.assign(text=texts, n_chars=[len(text) for text in texts]).astype({"page_id": "Int64"})

    chosen = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"),
        F.coalesce("html", F.lit("")).alias("html"),
    )
    return chosen.mapInPandas(run, "page_id bigint, url string, text string, n_chars bigint")
