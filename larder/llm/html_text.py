"""Main text of web pages by tree scoring.

Paragraphs give points for their length and commas to the elements around
them, less to those farther up. Each element's points are discounted by the
share of its text that lies in links. The best element and those of its
siblings that look like more of the same are kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg(?=[\s/])(?:[^>\"']|\"[^\"]*\"|'[^']*')*+(?<=/)>"  # closed at once, so without content
    r"|<(?P<raw>script|style|noscript|template|title|svg|iframe|object|textarea|select)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|</?[a-z!?][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
# A whole attribute, so that words inside a value are not taken for names.
_ATTRIBUTE = re.compile(r"([^\s/>=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements that start and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body button center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 head header hr html label li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# An open element of the first kind ends where one of the second kind starts.
_ENDED_BY = {
    "p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
    "tr": {"tr", "tbody", "tfoot"}, "head": {"body"},
}
# Elements and roles that never hold the main text.
FURNITURE = frozenset("aside button dialog footer form head label menu nav".split())
ROLES = frozenset("alert banner complementary contentinfo dialog form navigation search".split())
# Words in class names and ids of such elements; the first group also counts on articles.
FOREIGN = frozenset("ad ads advert advertisement advertisements adverts comment comments disqus promo promotion replies respond sponsor sponsored".split())
FRAME = frozenset(
    "alert banner breadcrumb breadcrumbs consent cookie cookies footer gdpr header login masthead menu modal nav navbar navigation"
    " newsletter notice notification pager pagination popup related search share sharing sidebar signup social subscribe subscription"
    " toolbar widget".split()
)

_LAYOUT = frozenset("has no with without".split())


@dataclass
class Element:
    name: str
    parent: int
    dropped: bool = False
    weak: bool = False  # dropped for a name that an element around the article may carry too
    points: float = 0.0
    chars: int = 0
    linked: int = 0


@dataclass
class Block:
    element: int
    parts: list[str] = field(default_factory=list)
    linked: int = 0


def _verdict(name: str, attributes: str, in_article: bool) -> tuple[bool, bool]:
    """Whether an element is dropped, and whether an article inside would save it."""
    if name in FURNITURE or (name == "header" and not in_article):
        return True, False
    words: set[str] = set()
    for key, *values in _ATTRIBUTE.findall(attributes) if attributes.strip() else ():
        key, value = key.lower(), next(filter(None, values), "")
        if key == "hidden" or (key == "aria-hidden" and value == "true") or (key == "style" and "display:none" in value.replace(" ", "")):
            return True, False
        if key == "role" and value.lower() in ROLES:
            return True, False
        if key in ("class", "id"):
            for item in value.split():
                parts = {w.lower() for w in _NAME_PART.findall(item)}
                if not parts & _LAYOUT:  # such as page-with-sidebar, which holds the article too
                    words |= parts
    if name in ("html", "body", "main"):
        return False, False
    if words & FOREIGN:
        return True, name != "article"
    return (True, True) if name != "article" and words & FRAME else (False, False)


def _parse(html: str) -> tuple[list[Element], list[Block]]:
    elements, blocks = [Element("html", -1)], [Block(0)]
    current, link, at = 0, False, 0

    def text(piece: str) -> None:
        if piece and not elements[current].dropped:
            piece = unescape(piece)
            blocks[-1].parts.append(piece)
            if link:
                blocks[-1].linked += len(piece)

    for tag in _TAG.finditer(html):
        text(html[at : tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if name == "a":
            link = not tag["end"]
        elif name == "br":
            text(" ")
        if name not in BLOCKS:
            continue
        if tag["end"]:
            k = current
            while k > 0 and elements[k].name != name:
                k = elements[k].parent
            current = elements[k].parent if k > 0 else current
        else:
            while current > 0 and name in _ENDED_BY.get(elements[current].name, ()):
                current = elements[current].parent
            k, in_article = current, False
            while k > 0 and not in_article:
                in_article, k = elements[k].name in ("article", "main"), elements[k].parent
            dropped, weak = _verdict(name, tag["attributes"], in_article)
            if name in ("article", "main") and not dropped:
                k = current
                while k > 0 and (elements[k].weak or not elements[k].dropped):
                    elements[k].dropped, elements[k].weak, k = False, False, elements[k].parent
            outer = elements[current]
            elements.append(Element(name, current, dropped or outer.dropped, weak if not outer.dropped else outer.weak))
            if name != "hr":
                current = len(elements) - 1
        blocks.append(Block(current))
        link = False
    text(html[at:])
    return elements, blocks


def _inside(elements: list[Element], roots: set[int]) -> list[bool]:
    inside: list[bool] = []
    for k, element in enumerate(elements):
        inside.append(k in roots or (element.parent >= 0 and inside[element.parent]))
    return inside


def main_text(html: str | None) -> str:
    """The article's text: blocks in page order joined by one space, white space collapsed.

    Character references are decoded. A missing or empty page, or one without
    text outside menus, notices and the like, gives an empty string.
    """
    if not html:
        return ""
    elements, found = _parse(html)
    blocks = []
    for block in found:
        words = "".join(block.parts).split()
        if words:
            blocks.append((block.element, " ".join(words), block.linked))
    for k, content, linked in blocks:
        points = 1 + content.count(",") + min(len(content) / 100, 3.0)
        level = 0
        while k >= 0:
            element = elements[k]
            element.chars += len(content)
            element.linked += min(linked, len(content))
            if level:
                element.points += points / (1 if level == 1 else 2 * (level - 1))
            k, level = element.parent, level + 1
    if not blocks:
        return ""

    def score(element: Element) -> float:
        bonus = 25.0 if element.name in ("article", "main") else 0.0
        return (element.points + bonus) * (1 - element.linked / max(element.chars, 1)) if element.chars else 0.0

    best = max(range(len(elements)), key=lambda k: (score(elements[k]), -k))
    around = best
    while around > 0 and elements[around].name != "article":
        around = elements[around].parent
    best = around if around > 0 else best
    roots = {best}
    for k, element in enumerate(elements):
        if k and element.parent == elements[best].parent and element.chars and element.linked < 0.3 * element.chars:
            same_kind = element.name == elements[best].name and score(element) >= 0.2 * score(elements[best])
            prose = element.name in ("p", "h1", "h2", "blockquote", "pre") or element.points >= 0.2 * elements[best].points
            if same_kind or (prose and elements[best].name not in ("article", "main")):
                roots.add(k)
    inside = _inside(elements, roots)
    return " ".join(content for k, content, _ in blocks if inside[k])


def extract_main_text(pages: DataFrame, html: str = "html", output: str = "text") -> DataFrame:
    """``pages`` with the main text of column ``html`` in column ``output`` instead of the html."""
    kept = [f for f in pages.schema.fields if f.name not in (html, output)]

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch[output] = [main_text(h) for h in batch.pop(html)]
            yield batch

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    chosen = pages.select(*(F.col(f"`{f.name}`") for f in kept), F.col(html).cast("string").alias(html))
    return chosen.mapInPandas(extract, f"{schema}, `{output}` string")
