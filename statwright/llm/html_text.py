"""The main text of web pages.

A page is read into a tree of its block elements.  Boosted trees judge every element from
its tag, the words of its class and id, its depth, its siblings and the density of text and
links below it.  The judgements are then decoded together: an element is kept as a whole,
dropped as a whole, or left to its children, whichever gives the page the highest total, so
that no child contradicts its parent.

The trees are fitted once per run on page layouts from ``page_layouts``, whose parts are known.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .boosted_trees import BoostedTrees, fit_trees

INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q "
                   "rp rt ruby s samp small span strike strong sub sup time tt u var wbr object param embed "
                   "math maction menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot "
                   "mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none semantics".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no text of the page; the source up to their end tag is skipped.
#: An annotation repeats its formula in another notation, which browsers do not show.
SKIPPED = frozenset("script style noscript template svg textarea title iframe select canvas annotation annotation-xml".split())
#: A start tag on the left ends an open element on the right, up to the nearest element in SCOPES.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
SCOPES = frozenset("ul ol dl table div section article main body".split())

TAGS = [("article", "main"), ("nav", "menu"), ("header",), ("footer",), ("aside",), ("form", "button", "fieldset"),
        ("p",), ("h1", "h2", "h3", "h4", "h5", "h6"), ("ul", "ol", "dl"), ("li", "dt", "dd"), ("div",), ("section",),
        ("table", "tbody", "tr", "td", "th"), ("pre", "blockquote", "figure", "figcaption")]
#: What words in an element's class, id or role tell about it.
NAMES = [re.compile(rf"(?:^|[^a-z])(?:{words})", re.I) for words in (
    "nav|menu|breadcrumb|toc|pagination|pager|tabs",
    "side|aside|widget|related|recommend|trending|popular|more-",
    "comment|repl(?:y|ies)|disqus|discussion|respond",
    "cookie|consent|notice|alert|banner|popup|modal|overlay|gdpr|subscribe|newsletter|signup|paywall",
    "ads?(?:$|[^a-z])|advert|sponsor|promo|dfp|taboola|outbrain",
    "share|social|follow|tags?(?:$|[^a-z])|meta|byline|author",
    "foot|copyright|legal|colophon",
    "head|masthead|topbar|logo|brand",
    "content|article|post|entry|main|body|story|text",
    "form|login|search|input")]

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)>""", re.S)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_SPACE = re.compile(r"\s+")


@dataclass
class Page:
    """Block elements in page order, parents first, and the runs of text between them."""

    parent: list[int] = field(default_factory=lambda: [-1])
    tag: list[str] = field(default_factory=lambda: ["html"])
    attributes: list[str] = field(default_factory=lambda: [""])
    runs: list[tuple[int, str, int]] = field(default_factory=list)  # element, text, characters in links


def parse_page(html: str) -> Page:
    """Read any text as HTML; unclosed and misplaced tags are repaired in a simple way."""
    page, stack, text, links, link_from = Page(), [0], [], 0, -1
    length = 0

    def add(piece: str) -> None:
        nonlocal length
        text.append(piece)
        length += len(piece)

    def finish() -> None:
        nonlocal text, links, link_from, length
        if text:
            run = _SPACE.sub(" ", unescape("".join(text))).strip()
            if run:
                page.runs.append((stack[-1], run, links + (length - link_from if link_from >= 0 else 0)))
            text = []
        links, length, link_from = 0, 0, 0 if link_from >= 0 else -1

    at = 0
    while match := _MARKUP.search(html, at):
        if match.start() > at:
            add(html[at:match.start()])
        at = match.end()
        closing, tag, attributes = match.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag in SKIPPED:
            if not closing and not attributes.endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
                at = end.end() if end else len(html)
            continue
        if tag in INLINE:
            if tag == "br":
                add(" ")
            elif tag == "a":
                if closing and link_from >= 0:
                    links, link_from = links + length - link_from, -1
                elif not closing:
                    link_from = length if link_from < 0 else link_from
            continue
        finish()
        if closing:
            for depth in range(len(stack) - 1, 0, -1):
                if page.tag[stack[depth]] == tag:
                    del stack[depth:]
                    break
            continue
        if page.tag[stack[-1]] in ("p", "h1", "h2", "h3", "h4", "h5", "h6") and len(stack) > 1:
            stack.pop()
        if tag in ENDS:
            for depth in range(len(stack) - 1, 0, -1):
                open_tag = page.tag[stack[depth]]
                if open_tag in ENDS[tag]:
                    del stack[depth:]
                    break
                if open_tag in SCOPES:
                    break
        if tag in VOID or tag in ("html", "head", "body"):
            continue
        page.parent.append(stack[-1])
        page.tag.append(tag)
        page.attributes.append(" ".join(a or b or c for a, b, c in _NAMED.findall(attributes)) if "=" in attributes else "")
        if not attributes.endswith("/"):
            stack.append(len(page.parent) - 1)
    if at < len(html):
        add(html[at:])
    finish()
    return page


@cache
def _tag_row(tag: str) -> tuple[float, ...]:
    return tuple(float(tag in group) for group in TAGS)


@cache
def _name_row(attributes: str) -> tuple[float, ...]:
    return tuple(float(bool(name.search(attributes))) for name in NAMES)


def _sums(values: np.ndarray, parent: np.ndarray) -> np.ndarray:
    """Sums over each element and all below it; children come after their parents."""
    total = values.tolist()
    for node in range(len(total) - 1, 0, -1):
        total[parent[node]] += total[node]
    return np.array(total, float)


def node_features(page: Page) -> np.ndarray:
    """One row per element."""
    n, parent = len(page.parent), page.parent
    own = np.zeros((4, n))  # characters, characters in links, words, full stops and commas
    for node, run, links in page.runs:
        own[0, node] += len(run)
        own[1, node] += min(links, len(run))
        own[2, node] += run.count(" ") + 1
        own[3, node] += run.count(".") + run.count(",")
    chars, links, words, stops = (_sums(o, parent) for o in own)
    elements = _sums(np.ones(n), parent)
    tags, names = np.array([_tag_row(t) for t in page.tag]), np.array([_name_row(a) for a in page.attributes])
    depth, above = np.zeros(n), np.zeros((n, len(TAGS) + len(NAMES)))
    signs = np.hstack([tags, names])
    for node in range(1, n):
        up = parent[node]
        depth[node] = depth[up] + 1
        np.maximum(above[up], signs[up], out=above[node])
    up = np.maximum(parent, 0)
    siblings = np.bincount(up, minlength=n)[up]
    before = np.concatenate([[0], np.cumsum(own[0])])[:-1]
    return np.hstack([signs, above, np.stack([
        depth, np.log1p(chars), np.log1p(words), chars / elements, links / np.maximum(chars, 1),
        stops / np.maximum(words, 1), np.log1p(siblings), chars / np.maximum(chars[up], 1),
        before / max(own[0].sum(), 1), np.log1p(elements)], axis=1)])


def kept_runs(page: Page, log_odds: np.ndarray) -> list[str]:
    """The runs of text in kept elements, after joint decoding.

    Keeping or dropping an element adds up the evidence of all elements below it.  Leaving the
    choice to its children costs a little and ignores its own evidence.
    """
    mixed_cost = 1.0
    filled = {node for node, _, _ in page.runs}
    n = len(page.parent)
    odds = np.clip(log_odds, -6, 6).tolist()
    whole, parts, has_text = [0.0] * n, [0.0] * n, [node in filled for node in range(n)]
    best, choice = [0.0] * n, [0] * n
    for node in range(n - 1, -1, -1):
        if has_text[node]:
            whole[node] += odds[node]
            # Values are relative to dropping everything, so dropping an element has value 0.
            own = max(odds[node], 0.0) if node in filled else 0.0
            options = (0.0, whole[node], parts[node] + own - mixed_cost)
            choice[node] = max(range(3), key=options.__getitem__)
            best[node] = options[choice[node]]
            if node:
                up = page.parent[node]
                has_text[up] = True
                whole[up] += whole[node]
                parts[up] += best[node]
    keep = [False] * n
    settled = [False] * n
    for node in range(n):
        up = page.parent[node]
        if up >= 0 and settled[up]:
            keep[node], settled[node] = keep[up], True
        else:
            keep[node] = choice[node] == 1 or (choice[node] == 2 and odds[node] > 0)
            settled[node] = choice[node] != 2
    return [run for node, run, _ in page.runs if keep[node]]


def main_text(html: str | None, trees: BoostedTrees) -> str:
    return next(iter(main_texts([html], trees)))


def main_texts(htmls: list[str | None], trees: BoostedTrees) -> Iterator[str]:
    """The kept blocks of each page, joined by blank lines; null and empty pages give ``""``."""
    pages = [parse_page(h or "") for h in htmls]
    odds = trees.log_odds(np.vstack([node_features(p) for p in pages]))
    ends = np.cumsum([len(p.parent) for p in pages])
    for page, part in zip(pages, np.split(odds, ends[:-1])):
        yield "\n\n".join(kept_runs(page, part))


def fit_extractor(pages: int = 400, seed: int = 7) -> BoostedTrees:
    """Trees fitted on so many generated pages; elements with mixed content take no part."""
    from .page_layouts import MAIN, labelled_page

    rows, labels = [], []
    for number in range(pages):
        page = parse_page(labelled_page(np.random.default_rng([seed, number])))
        main, size = np.zeros(len(page.parent)), np.zeros(len(page.parent))
        for node, run, _ in page.runs:
            size[node] += 1
            main[node] += MAIN in run
        page.runs = [(node, run.replace(MAIN, ""), links) for node, run, links in page.runs]
        share = _sums(main, page.parent) / np.maximum(_sums(size, page.parent), 1)
        pure = (_sums(size, page.parent) > 0) & ((share == 0) | (share == 1))
        rows.append(node_features(page)[pure])
        labels.append(share[pure])
    return fit_trees(np.vstack(rows), np.concatenate(labels))


def extract_main_text(pages: DataFrame, trees: BoostedTrees | None = None) -> DataFrame:
    """Add ``text`` and ``n_chars`` (its code points) to pages with a column ``html``.

    Blocks stand in page order with a blank line between them; white space inside a block is one
    space.  A page without main text, or with null for html, has the text ``""``.  Other columns
    stay, except html and those with the names of the added ones.
    """
    trees = trees or fit_extractor()

    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([t for at in range(0, len(batch), 200)
                             for t in main_texts(batch.iloc[at:at + 200].tolist(), trees)], dtype=object)

    kept = [F.col(f"`{c}`") for c in pages.columns if c not in ("html", "text", "n_chars")]
    out = pages.select(*kept, F.pandas_udf(text, "string")(F.col("html")).alias("text"))
    return out.withColumn("n_chars", F.length("text").cast("long"))
