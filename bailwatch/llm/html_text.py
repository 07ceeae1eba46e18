"""Main text of web pages by composite text density.

Every element of the parsed page gets a density: its characters per tag,
scaled down the more of them lie in links. The element whose children's
densities sum highest holds the article. The lowest density on the path from
there to the body is the threshold above which the parts beside that path count
as content too; below it, those made of plain text still do and those made of
links do not. Menus, forms and the like are taken out before, and so are parts
whose class says advert, comments or similar, unless they hold most of the page.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from math import e, log

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bailwatch.session import ship_package

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(script|style|noscript|template|textarea|title|iframe)\b[^>]*(?:>.*?(?:</\1\s*>|\Z)|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+|[^>]*)(?:>|\Z)", re.S | re.I)
_ATTRIBUTE = re.compile(r"(?:^|\s)(class|id|role|hidden|aria-hidden)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?", re.I)

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BLOCK = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol optgroup option p pre section summary "
    "table tbody td tfoot th thead tr ul".split())
# An opening tag ends these open elements, up to the nearest of the second set.
_ENDS = {
    **{t: (frozenset({"p"}), frozenset({"table", "td", "th", "button"})) for t in _BLOCK - {"td", "th", "tr", "tbody", "thead", "tfoot", "caption", "option", "optgroup", "legend", "summary", "body", "html"}},
    "li": (frozenset({"li"}), frozenset({"ul", "ol", "menu"})),
    "dt": (frozenset({"dt", "dd"}), frozenset({"dl"})),
    "dd": (frozenset({"dt", "dd"}), frozenset({"dl"})),
    "td": (frozenset({"td", "th"}), frozenset({"tr", "table"})),
    "th": (frozenset({"td", "th"}), frozenset({"tr", "table"})),
    "tr": (frozenset({"tr"}), frozenset({"table"})),
    "option": (frozenset({"option"}), frozenset({"select"})),
}
_ASIDE_TAGS = frozenset("head nav header footer aside form button select menu dialog svg canvas object audio video".split())
_ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alertdialog alert menu menubar toolbar".split())
# Words in class and id names of parts that are not the article.
_ASIDE_WORDS = frozenset(
    "ad ads adv advert adverts advertisement advertising adsense banner breadcrumb breadcrumbs comment comments "
    "consent cookie cookies copyright disclaimer disqus feedback footer gdpr header login masthead menu menubar "
    "modal nav navbar navigation newsletter notice notification notices outbrain overlay pager pagination popup "
    "promo promoted promotion recommended related replies reply respond rail search share sharing sidebar signup "
    "skip social sponsor sponsored subscribe subscription taboola teaser toolbar widget widgets".split())
_NAME_PART = re.compile(r"[a-z]+|[A-Z][a-z]*")
# Names beginning so tell what the page around an element has or lacks.
_ABOUT_OTHERS = re.compile(r"(?:^|\s)(?:has|have|with|without|no|not|show|hide)[-_]\S*", re.I)


class Element:
    """``aside``: not part of the article. ``named_aside``: perhaps not, by its class."""

    __slots__ = ("tag", "parent", "aside", "named_aside", "holds_article", "parts", "own", "size", "chars", "link_chars", "tags", "link_tags",
                 "density", "density_sum")

    def __init__(self, tag: str, parent: Element | None, aside: bool = False, named_aside: bool = False):
        self.tag, self.parent, self.aside, self.named_aside, self.parts = tag, parent, aside, named_aside, []
        self.own = self.size = self.chars = self.link_chars = self.tags = self.link_tags = 0
        self.density = self.density_sum = 0.0
        self.holds_article = False


def _judge(tag: str, attributes: str) -> tuple[bool, bool]:
    """Whether an element is an aside by what it is, and whether by its class or id."""
    if tag in _ASIDE_TAGS:
        return True, False
    named = False
    if tag in ("html", "body", "main") or not attributes:
        return False, False
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name == "hidden" or (name == "aria-hidden" and value == "true"):
            return True, False
        if name == "role" and value.lower() in _ASIDE_ROLES:
            return True, False
        if name in ("class", "id"):
            words = _NAME_PART.findall(_ABOUT_OTHERS.sub("", value))
            named = named or any(w.lower() in _ASIDE_WORDS for w in words)
    return False, named


def parse(html: str) -> list[Element]:
    """The elements of a page in document order; the first is the root. Text
    and child elements are in ``parts``. Unclosed and stray tags are handled
    as browsers do in the common cases."""
    root = Element("html", None)
    elements, node, at = [root], root, 0
    open_tags: Counter[str] = Counter()  # spares most searches through the open elements

    def close(upto: Element) -> Element:
        inner = node
        while inner is not upto:
            open_tags[inner.tag] -= 1
            inner = inner.parent
        return upto

    for m in _TOKEN.finditer(html):
        if m.start() > at:
            node.parts.append(unescape(html[at:m.start()]))
        at = m.end()
        tag = m[3]
        if tag is None:
            continue
        tag = tag.lower()
        if m[2]:
            if not open_tags[tag]:
                continue
            up = node
            while up is not root and up.tag != tag and not (tag not in _BLOCK and up.tag in _BLOCK):
                up = up.parent
            if up is not root and up.tag == tag:
                node = close(up.parent)
            continue
        if tag in _ENDS and any(open_tags[t] for t in _ENDS[tag][0]):
            closes, bounds = _ENDS[tag]
            up = node
            while up is not root and up.tag not in bounds and up.tag not in closes:
                up = up.parent
            if up is not root and up.tag in closes:
                node = close(up.parent)
        child = Element(tag, node, *_judge(tag, m[4] or ""))
        node.parts.append(child)
        elements.append(child)
        if tag not in _VOID and not (m[4] or "").endswith("/"):
            node = child
            open_tags[tag] += 1
    if at < len(html):
        node.parts.append(unescape(html[at:]))
    return elements


def _composite_density(x: Element, body_link_share: float) -> float:
    """Characters per tag, times a logarithm that falls as links take over."""
    if not x.chars:
        return 0.0
    tags, link_chars, link_tags = max(x.tags, 1), max(x.link_chars, 1), max(x.link_tags, 1)
    base = log(x.chars / max(x.chars - x.link_chars, 1) * x.link_chars + body_link_share * x.chars + e)
    scale = log(x.chars / link_chars * tags / link_tags) / log(base) if base > 1.0001 else log(
        x.chars / link_chars * tags / link_tags) / 1e-4
    return x.chars / tags * max(scale, 0.0)


def _measure(elements: list[Element]) -> None:
    for x in reversed(elements):
        if x.aside:
            x.chars = x.tags = x.link_chars = x.link_tags = 0
        else:
            x.chars += x.own
            if x.tag == "a":
                x.link_chars, x.link_tags = x.chars, x.link_tags + 1
        if x.parent is not None and not x.aside:
            up = x.parent
            up.chars += x.chars
            up.link_chars += x.link_chars
            up.tags += x.tags + 1
            up.link_tags += x.link_tags
    root = elements[0]
    link_share = root.link_chars / max(root.chars, 1)
    for x in elements:
        if x.chars:
            x.density = _composite_density(x, link_share)
            if x.parent is not None:
                x.parent.density_sum += x.density


def _settle_asides(elements: list[Element]) -> None:
    """Decide about the parts that are asides by their class only. One that
    holds an article is a container, and so is one that holds most of a page
    without articles."""
    for x in reversed(elements):
        x.own = sum(len("".join(p.split())) for p in x.parts if type(p) is str)
        x.size = 0 if x.aside else x.size + x.own
        if x.parent is not None:
            x.parent.size += x.size
            if not x.aside and (x.holds_article or (x.tag in ("article", "main", "h1") and not x.named_aside)):
                x.parent.holds_article = True
    marked = any(x.tag in ("article", "main") and not x.aside and x.size for x in elements)
    for x in elements:
        x.aside = x.aside or (x.named_aside and not x.holds_article and (marked or 2 * x.size <= elements[0].size))


def main_element(elements: list[Element]) -> Element | None:
    """The element that holds the article. What lies in it and does not belong
    to the article is marked as an aside."""
    _settle_asides(elements)
    _measure(elements)
    body = next((x for x in elements if x.tag == "body"), elements[0])
    best = max((x for x in elements if x.chars), key=lambda x: x.density_sum or x.density * 1e-9, default=None)
    if best is None:
        return None
    path = [best]
    while path[-1] is not body and path[-1].parent is not None:
        path.append(path[-1].parent)
    for x in path:
        if x.tag in ("article", "main"):
            return x
    threshold = min(x.density for x in path)
    for inner, outer in zip(path, path[1:]):
        for x in outer.parts:
            if type(x) is Element and x is not inner and x.density < threshold and 2 * x.link_chars > x.chars:
                x.aside = True
    return path[-1]


def main_text(html: str | None) -> str:
    """The article's text: white space in a block becomes one space, blocks are
    joined by an empty line."""
    if not html:
        return ""
    blocks: list[str] = []
    line: list[str] = []

    def end_block() -> None:
        if text := " ".join("".join(line).split()):
            blocks.append(text)
        line.clear()

    top = main_element(parse(html))
    stack: list = [top] if top else []
    while stack:
        part = stack.pop()
        if part is None:
            end_block()
        elif type(part) is str:
            line.append(part)
        elif part.tag == "br":
            line.append(" ")
        elif not part.aside:
            if part.tag in _BLOCK:
                end_block()
                stack.append(None)
            stack.extend(reversed(part.parts))
    end_block()
    return "\n\n".join(blocks)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page of ``page_id, url, html``.

    Returns ``page_id, url, text, n_chars``. A page that is null, empty or
    without text gives an empty text. Repeated rows are read each; other
    columns are ignored; an empty table gives an empty result.
    """
    ship_package(pages.sparkSession)

    @F.pandas_udf("string")
    def text_of(html: pd.Series) -> pd.Series:
        return pd.Series([main_text(h) for h in html], dtype=object)

    return pages.select("page_id", "url", text_of("html").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of all pages."""
    return extract_main_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))
