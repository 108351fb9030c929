"""Extract a web page's main text by the distribution of text over its lines."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

WINDOW = 3  # lines summed at each place
SURGE = 80  # characters in a window that mark running text

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that a search for an open one does not leave.
CELLS = frozenset("caption td th".split())
SCOPES = CELLS | {"object", "template"}
TABLE = frozenset(["table"])
# HTML lets pages omit these end tags: such a start tag ends an open element of
# the first set, unless one of the second set was opened since.
_ITEMS = BLOCKS - {"address", "div", "p"}
ENDS = {
    "li": (frozenset(["li"]), _ITEMS),
    **dict.fromkeys(("dd", "dt"), (frozenset(["dd", "dt"]), _ITEMS)),
    **dict.fromkeys(("td", "th"), (CELLS, TABLE)),
    "tr": (frozenset(["caption", "tr"]), TABLE),
    **dict.fromkeys(("tbody", "tfoot", "thead"), (frozenset("caption tbody tfoot thead".split()), TABLE)),
}
ENDS_P = BLOCKS - set("body caption html legend tbody td tfoot th thead tr".split())

DROPPED = frozenset(
    "aside button canvas datalist dialog footer iframe math menu nav noscript object script select style svg template"
    " textarea title".split()
)
# Words in class, id and role names that mark parts around an article.
AROUND = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary"
    " consent contentinfo cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice"
    " notices popup promo promotion related replies search share sharing sidebar skip social sponsor sponsored"
    " subscribe toolbar widget".split()
)
REPLIES = frozenset("comment comments disqus replies".split())
# Parts, by tag or word, that stand before or after a text; the others stand within texts too.
FRAME = REPLIES | frozenset("breadcrumb breadcrumbs contentinfo footer header masthead menu nav navbar navigation sidebar".split())
NAME_PARTS = re.compile(r"[^a-z0-9]+")
DIGITS = re.compile("[0-9]+")
NONE: frozenset[str] = frozenset()
# Where the search for the element that an end tag ends stops; inline ones end no block.
END_SCOPES = {
    **dict.fromkeys(DROPPED, CELLS),
    **dict.fromkeys(BLOCKS, SCOPES),
    **dict.fromkeys("caption tbody td tfoot th thead tr".split(), TABLE),
    "li": SCOPES | {"ol", "ul"},
    "table": NONE,
}


def _has_word(name: str, words: frozenset[str]) -> bool:
    parts = NAME_PARTS.split(name)
    return parts[0] not in ("has", "no", "with") and (parts[0] in words or parts[-1] in words)


def _names_around(tag: str, attributes: list[tuple[str, str | None]]) -> frozenset[str]:
    """The names, without numbers, by which an element seems to stand around the article; a form is one by its tag."""
    if tag == "form":
        return frozenset(["<form>"]) | _names_around("", attributes)
    if tag in ("html", "body", "main", "article") and not any("comment" in (v or "").lower() for _, v in attributes):
        return NONE
    names = [name for key, value in attributes if key in ("class", "id", "role") for name in (value or "").lower().split()]
    return frozenset(DIGITS.sub("", name) for name in names if _has_word(name, AROUND))


class Open(NamedTuple):
    """An open element, with what it has from those around it."""

    tag: str
    dropped: bool = False  # its text is left out in any case
    names: frozenset[str] = NONE  # names that may leave its text out
    article: bool = False
    reply: bool = False  # in an article element that is a comment


class Line(NamedTuple):
    pieces: list[tuple[str, int, frozenset[str]]]  # text, its characters outside links, names that may leave it out
    article: bool
    heading: bool = False
    frame: frozenset[str] = NONE  # if any, this is no text but the place of a part with these names


class Lines(HTMLParser):
    """One line per block, each piece of text with the names that may leave it out."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.pieces: list[tuple[str, int, frozenset[str]]] = []
        self.links = 0
        self.open = [Open("")]
        self.counts: Counter[str] = Counter()  # open elements by tag

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i, report)  # as browsers do; the base class fails on unknown ones

    def end_line(self) -> None:
        if self.pieces:
            self.lines.append(Line(self.pieces, self.open[-1].article, any(self.counts[tag] for tag in HEADINGS)))
            self.pieces = []

    def end_element(self, tags: frozenset[str], within: frozenset[str]) -> None:
        """End the innermost open element of ``tags`` and all in it, unless one of ``within`` was opened since."""
        if not any(self.counts[tag] for tag in tags):
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                if any(e.tag in BLOCKS and not outer.dropped for outer, e in zip(self.open[i - 1 :], self.open[i:])):
                    self.end_line()
                for element in self.open[i:]:
                    self.counts[element.tag] -= 1
                del self.open[i:]
                return
            if self.open[i].tag in within:
                return

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag in ENDS_P:
            self.end_element(frozenset(["p"]), SCOPES | {"button"})
        if tag in ENDS:
            self.end_element(*ENDS[tag])
        around = self.open[-1]
        names = _names_around(tag, attributes)
        dropped = tag in DROPPED or tag == "header" and not around.article or any(key == "hidden" for key, _ in attributes)
        article = tag in ("article", "main")
        begins = article and not (names or dropped or around.reply)
        if begins or not around.dropped:
            if tag in BLOCKS:
                self.end_line()
            elif tag == "br":
                self.pieces.append((" ", 0, around.names))
            elif tag == "a":
                self.links += 1
        if tag in VOID:
            return
        if begins:
            self.open.append(Open(tag, article=True))  # a part that was never closed ends where an article begins
        else:
            frame = frozenset(name for name in names if _has_word(name, FRAME)) or frozenset([f"<{tag}>"] * (tag in FRAME))
            if frame and not around.dropped:
                self.lines.append(Line([("", 0, around.names)], around.article, frame=frame))
            self.open.append(Open(tag, around.dropped or dropped, around.names | names, around.article, around.reply or article))
        self.counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self.open[-1].dropped:
            if tag in BLOCKS:
                self.end_line()
                self.links = 0  # a link that was never closed ends with its block
            elif tag == "a":
                self.links = max(0, self.links - 1)
        self.end_element(frozenset([tag]), END_SCOPES.get(tag, BLOCKS))

    def handle_data(self, data: str) -> None:
        if not self.open[-1].dropped:
            self.pieces.append((data, 0 if self.links else len(data.strip()), self.open[-1].names))


def _misleading(lines: list[Line]) -> frozenset[str]:
    """Names that hold most of the text outside links, and so do not stand for parts around it.

    Comments may be longer than what they are about: their names mislead only
    if there is no running text without them.
    """
    weights: Counter[frozenset[str]] = Counter()
    for line in lines:
        for _, free, names in line.pieces:
            weights[names] += free

    def holding_most(weights: Counter[frozenset[str]]) -> dict[str, int]:
        held: Counter[str] = Counter()
        for names, free in weights.items():
            held.update(dict.fromkeys(names, free))
        return {name: free for name, free in held.items() if 2 * free > weights.total()}

    wrong = {n for n, free in holding_most(weights).items() if _has_word(n, REPLIES) and weights.total() - free < SURGE}
    others = Counter({names: free for names, free in weights.items() if not any(_has_word(n, REPLIES) for n in names - wrong)})
    return frozenset(wrong | holding_most(others).keys())


class Block(NamedTuple):
    text: str
    weight: int
    heading: bool
    article: bool


def main_text(html: str | None) -> str:
    """The blocks of a page's main text, in page order, one per line; empty for NULL or a page without any.

    Menus, adverts, forms and other parts around the text are left out, by tag
    or by name; a form or a name that holds most of the text is not.

    A line's weight is its text, outside links if no article is marked there.
    The sums over WINDOW lines rise from zero where a body of text begins
    (surge) and return to zero where it ends (dive); menus, comments and the
    borders of a marked article end it too.  Only bodies whose sums reach SURGE
    count or, on pages with less text, the page's highest.

    If the bodies in marked articles outweigh each one elsewhere, the text
    reaches to the articles' borders, so that their short blocks stay.
    Otherwise it reaches from the first body to the last, with headings right
    before it.
    """
    page = Lines()
    page.feed(html or "")
    page.close()
    page.end_line()
    lines = page.lines
    inside = [line for line in lines if line.article]
    weight, all_weight = (sum(free for line in part for _, free, _ in line.pieces) for part in (inside, lines))
    marked = 2 * weight > all_weight or any(text.strip() and not names for line in inside for text, _, names in line.pieces)
    wrong = _misleading(inside if marked else lines)
    blocks: list[Block] = []
    gap = [Block("", 0, False, False)] * WINDOW
    for line in lines:
        pieces = [(text, free) for text, free, names in line.pieces if names <= wrong]
        text = " ".join("".join(text for text, _ in pieces).split())
        article = marked and line.article
        if text:
            if blocks and blocks[-1].article != article:
                blocks += gap
            blocks.append(Block(text, len(text) if article else sum(free for _, free in pieces), line.heading, article))
        elif pieces and not line.frame <= wrong:
            blocks += gap
    bodies = _bodies([block.weight for block in blocks])
    if not bodies:
        return ""
    sizes = [(blocks[start].article, sum(block.weight for block in blocks[start:end])) for start, end in bodies]
    if sum(size for article, size in sizes if article) >= max((size for article, size in sizes if not article), default=1):
        return "\n".join(block.text for block in blocks if block.article)
    first, last = bodies[0][0], bodies[-1][1]
    while first and blocks[first - 1].heading:
        first -= 1
    return "\n".join(block.text for block in blocks[first:last] if block.text)


def _bodies(weights: list[int]) -> list[tuple[int, int]]:
    """Where each body of text begins and ends."""
    sums = [sum(weights[max(0, i) : i + WINDOW]) for i in range(1 - WINDOW, len(weights))]
    enough = min(SURGE, max(sums, default=0))
    bodies = []
    start = 0
    while enough and start < len(sums):
        end = start
        while end < len(sums) and sums[end]:
            end += 1
        if end > start and max(sums[start:end]) >= enough:
            bodies.append((start, end + 1 - WINDOW))  # window i covers lines from i + 1 - WINDOW to i
        start = end + 1
    return bodies


@F.pandas_udf(StringType())
def extract_main_text(html: pd.Series) -> pd.Series:
    """``main_text`` of each page."""
    return pd.Series([main_text(page) for page in html], dtype=object)
