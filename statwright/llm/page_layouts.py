"""Made-up web pages with known main text, for fitting the extractor.

The pages vary in what real sites vary in: semantic or plain elements, telling or empty
class names, nesting, and the kinds and places of menus, notices, adverts, side columns,
forms and reader comments.  Their words are random letters, so that only structure counts.
"""

from __future__ import annotations

import numpy as np

#: Stands in every block of main text; removed before features are taken.
MAIN = "\ue000"

BODY_NAMES = ["content", "post-content", "entry", "article-body", "story", "main-text", "", "", "c1", "node"]
COMMENT_NAMES = ["comments", "comment-list", "replies", "discussion", "reader-comments"]
NOTICE_NAMES = ["cookie-notice", "consent", "alert", "newsletter", "banner", "notice"]
SIDE_NAMES = ["sidebar", "side", "related", "widget", "more-stories", "popular"]
AD_NAMES = ["ad", "ads", "advert", "ad-slot", "sponsored", "promo"]
WRAPPERS = ["wrap", "container", "page", "row", "", "site"]


def labelled_page(random: np.random.Generator) -> str:
    """HTML of one page, in which each block of main text holds MAIN."""
    chance, pick = lambda p: random.random() < p, lambda names: names[random.integers(len(names))]

    def words(low: int, high: int) -> str:
        n = int(random.integers(low, high + 1))
        letters = random.integers(97, 123, size=(n, 9))
        sizes = random.integers(2, 10, size=n)
        stops = random.random(n)
        return " ".join("".join(map(chr, row[:size])) + ("." if stop < 0.08 else "," if stop < 0.14 else "")
                        for row, size, stop in zip(letters, sizes, stops))

    def block(tag: str, inside: str, name: str = "") -> str:
        return f"<{tag}{f' {pick(['class', 'class', 'id'])}="{name}"' if name else ''}>{inside}</{tag}>"

    def links(low: int, high: int) -> str:
        items = [f'<a href="/x">{words(1, 4)}</a>' for _ in range(random.integers(low, high + 1))]
        return block("ul", "".join(block("li", i) for i in items)) if chance(0.7) else " ".join(items)

    def article() -> str:
        title = block("h1", MAIN + words(2, 12)) if chance(0.85) else ""
        parts = [block("header", title) if title and chance(0.1) else title]
        for _ in range(int(random.integers(1, 4 if chance(0.3) else 16))):
            kind = random.random()
            if kind < 0.75:
                parts.append(block("p", MAIN + words(1, 12 if chance(0.2) else 120)))
            elif kind < 0.83:
                parts.append(block(pick(["h2", "h3"]), MAIN + words(1, 8)))
            elif kind < 0.9:
                parts.append(block("ul", "".join(block("li", MAIN + words(2, 25)) for _ in range(random.integers(2, 7)))))
            elif kind < 0.94:
                parts.append(block("blockquote", block("p", MAIN + words(5, 50))))
            elif kind < 0.97:
                parts.append(block("table", "".join(block("tr", "".join(
                    block("td", MAIN + words(1, 4)) for _ in range(3))) for _ in range(random.integers(2, 5)))))
            else:
                parts.append(block("pre", MAIN + words(4, 40)))
            if chance(0.06):
                parts.append(block(pick(["div", "aside"]), words(3, 30), pick(AD_NAMES + SIDE_NAMES)))
        return "".join(parts)

    def comments() -> str:
        each = [block(pick(["div", "li", "article"]), block("p", words(3, 70)), pick(["comment", "comment", "reply", ""]))
                for _ in range(random.integers(1, 9))]
        title = block("h3", words(1, 3)) if chance(0.5) else ""
        return block(pick(["section", "div", "div"]), title + "".join(each), pick(COMMENT_NAMES))

    def form() -> str:
        return block("form", f"<label>{words(1, 3)}</label><input><button>{words(1, 2)}</button>" + (
            block("p", words(2, 15)) if chance(0.4) else ""), pick(["", "search", "login-form"]))

    if chance(0.1):  # nothing but text
        return article()
    tag = pick(["article", "article", "main", "div", "div", "section"])
    inside = article()
    for extra, likely in ((comments, 0.1), (form, 0.05), (lambda: block("div", links(2, 5), "share"), 0.1)):
        inside += extra() if chance(likely) else ""
    middle = [block(tag, inside, pick(BODY_NAMES) if tag != "article" or chance(0.4) else "")]
    if chance(0.4):
        middle.insert(int(chance(0.7)), block(pick(["aside", "div"]), (links(3, 9) if chance(0.6) else "") + "".join(
            block("p", words(3, 40)) for _ in range(random.integers(0, 4))) + block("h3", words(1, 4)), pick(SIDE_NAMES)))
    if chance(0.35):
        middle.append(comments())
    if chance(0.5):
        middle.insert(int(chance(0.3)) * len(middle), block("div", words(3, 40), pick(AD_NAMES)))
    body = "".join(middle)
    for _ in range(int(random.integers(0, 3))):
        body = block("div", body, pick(WRAPPERS))
    top = []
    if chance(0.8):
        menu = block(*(("nav", links(3, 12)) if chance(0.6) else ("div", links(3, 12), pick(["menu", "nav", "topnav"]))))
        top.append(block("header", block(pick(["p", "h1", "div"]), words(1, 10)) + menu * chance(0.6)) if chance(0.5) else menu)
    if chance(0.35):
        top.append(block("div", block("p", words(5, 45)) + f"<button>{words(1, 2)}</button>", pick(NOTICE_NAMES)))
    if chance(0.2):
        top.append(form())
    bottom = ""
    if chance(0.85):
        foot = words(2, 30) if chance(0.6) else links(2, 9) + block("p", words(2, 30))
        bottom = block("footer", foot) if chance(0.65) else block("div", foot, pick(["footer", "site-footer", "copyright"]))
    random.shuffle(top)
    return f"<html><body>{''.join(top)}{body}{bottom}</body></html>"
