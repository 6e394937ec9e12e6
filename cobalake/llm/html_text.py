"""Main text of web pages by the distribution of text over their blocks.

Markup is stripped into blocks, the lines of a page. A block weighs as much as it has text; menus,
adverts, forms and the like weigh nothing. Where a page marks its articles by a tag, their
blocks weigh more, so that each makes a surge, and the rest of the page weighs nothing. Weights are summed over a
sliding window of blocks: the text surges where an article begins and dives where it ends, and the
blocks between the first surge and the last dive are its text. A page whose text never surges
is short and keeps all of it.
"""

from __future__ import annotations

import html
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cobalake.session import read_table

WINDOW = 3
#: Characters in a window that make a surge.
SURGE_CHARS = 100

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][\w:-]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>?""", re.DOTALL)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|aria-hidden|style)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""", re.IGNORECASE)

#: Elements whose content is never text of the page.
_RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "svg", "annotation", "annotation-xml", "object", "canvas"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl", "dt",
    "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hr", "html",
    "legend", "li", "main", "menu", "nav", "ol", "option", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot",
    "th", "thead", "tr", "ul"}
_SIDE_ELEMENTS = {"nav", "footer", "aside", "menu", "dialog", "button", "select", "fieldset"}
_SIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alert", "alertdialog", "menu"}
_SIDE_NAMES = re.compile(
    r"(?!(?:has|no|with|without|is)[-_]|(?:article|content|entry|page|post|story)[-_]header$)(?:[a-z0-9]+[-_])*(?:ads?|advert\w*|banners?|breadcrumbs?|comments?|consent|cookies?|copyright|"
    r"disqus\w*|footer|gdpr|header|login|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|pager|pagination|popup|promo\w*|"
    r"recommend\w*|related|replies|reply|respond|search|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widgets?)"
    r"(?:[-_][a-z0-9]+)*", re.IGNORECASE)


def _is_side(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element holds something else than the page's main text."""
    if tag in _SIDE_ELEMENTS or (tag == "header" and not in_article):
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name == "hidden" or (name == "aria-hidden" and value == "true"):
            return True
        if name == "role" and value.lower() in _SIDE_ROLES:
            return True
        if name == "style" and re.search(r"display\s*:\s*none", value, re.IGNORECASE):
            return True
        if name in ("class", "id") and any(_SIDE_NAMES.fullmatch(part) for part in value.split()):
            return True
    return False


def page_blocks(page: str) -> list[tuple[str, int, int]]:
    """The text blocks of a page in order: text, weight, and the article that holds it.

    Articles are numbered from 1; ``main`` elements count as articles where they are outermost,
    and 0 means none. Blocks of side elements weigh 0, as do those that are mostly links. So does a
    form, unless it holds an article or most of the page: some frameworks put a page into one form.
    """
    blocks: list[tuple[str, int, int]] = []
    forms: list[int] = []  # of each block; 0 means none
    open_tags: list[tuple[str, bool, int, int]] = []  # tag, in a side element, article, form
    open_blocks: list[int] = []  # places of block elements in open_tags
    depths: dict[str, list[int]] = {}  # places of each tag there
    pieces: list[str] = []
    linked = article_count = form_count = at = 0
    side, article, form = False, 0, 0
    wrappers = {0}  # forms that hold an article

    def end_block() -> None:
        nonlocal linked
        if pieces:
            text = " ".join("".join(pieces).split())
            if text:
                blocks.append((text, 0 if side or 2 * linked > len(text) else len(text), article))
                forms.append(form)
            pieces.clear()
        linked = 0

    def push(tag: str) -> None:
        if tag in _BLOCKS:
            open_blocks.append(len(open_tags))
        depths.setdefault(tag, []).append(len(open_tags))
        open_tags.append((tag, side, article, form))

    def add_text(raw: str) -> None:
        nonlocal linked
        text = html.unescape(raw) if "&" in raw else raw
        pieces.append(text)
        if article == 0 and any(x[0] == "a" for x in open_tags[-3:]):
            linked += len(text)

    def close(depth: int) -> None:
        nonlocal side, article, form
        while len(open_tags) > depth:
            depths[open_tags.pop()[0]].pop()
        while open_blocks and open_blocks[-1] >= depth:
            open_blocks.pop()
        _, side, article, form = open_tags[-1] if open_tags else ("", False, 0, 0)

    while found := _TOKEN.search(page, at):
        if found.start() > at:
            add_text(page[at : found.start()])
        at = found.end()
        closing, tag, attributes = found.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag in _RAW:
            if not closing and not attributes.endswith("/"):
                end = re.compile(rf"</{tag}\b[^>]*>?", re.IGNORECASE).search(page, at)
                at = end.end() if end else len(page)
            continue
        if tag == "br":
            pieces.append(" ")
            continue
        if tag in _BLOCKS:
            end_block()
        if closing:
            if depths.get(tag):
                close(depths[tag][-1])
            continue
        if tag in _VOID:
            continue
        if tag in _BLOCKS:  # an open paragraph or list item ends where the next block begins
            while open_blocks and (open_tags[open_blocks[-1]][0] == "p" or (tag == "li" and open_tags[open_blocks[-1]][0] == "li")):
                close(open_blocks[-1])
        if tag not in _BLOCKS and not attributes and tag not in _SIDE_ELEMENTS:
            push(tag)
            continue
        if tag in ("article", "main") and not article:
            article_count += 1
            article = article_count
            wrappers.add(form)
        if tag == "form" and not form:
            form_count += 1
            form = form_count
        if not side and _is_side(tag, attributes, article > 0):
            end_block()
            side = True
        push(tag)
    if at < len(page):
        add_text(page[at:])
    end_block()
    if form_count:
        held, total = [0] * (form_count + 1), sum(weight for _, weight, _ in blocks)
        for own, (_, weight, _) in zip(forms, blocks, strict=True):
            held[own] += weight
        wrappers |= {k for k, weight in enumerate(held) if 2 * weight > total}
        blocks = [(text, weight if own in wrappers else 0, number) for own, (text, weight, number) in zip(forms, blocks, strict=True)]
    return blocks


def main_text(page: str | None) -> str:
    """The main text of one page, one line per block; empty if there is none."""
    blocks = page_blocks(page or "")
    if not blocks:
        return ""
    weights = np.array([weight for _, weight, _ in blocks], dtype=np.int64)
    article = np.array([number for _, _, number in blocks], dtype=np.int64)
    if weights[article > 0].any():
        weights = np.where((article > 0) & (weights > 0), weights + SURGE_CHARS, 0)
    kept = weights > 0
    sums = np.convolve(weights, np.ones(WINDOW, np.int64))[WINDOW // 2 :][: len(weights)]
    high = np.flatnonzero(sums >= SURGE_CHARS)
    if len(high):  # from the first surge to the last dive: boxes and short lines within an article do not end it
        begin, end = int(high[0]), int(high[-1]) + 1
        while begin and weights[begin - 1]:  # short headings and paragraphs at the edges belong to the text
            begin -= 1
        while end < len(weights) and weights[end]:
            end += 1
        kept[:begin] = kept[end:] = False
    return "\n".join(blocks[k][0] for k in np.flatnonzero(kept))


def extracted_text(page: Column) -> Column:
    """The main text of a column of web pages; a null page has an empty text."""
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in pages], pa.string())

    return F.arrow_udf(extract, "string")(page)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    pages = read_table(spark, data_dir, "pages")
    return pages.select("page_id", "url", extracted_text(F.col("html")).alias("text")).withColumn("n_chars", F.length("text").cast("long"))
