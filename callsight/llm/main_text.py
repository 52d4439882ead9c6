"""Main text of web pages by the distribution of text over lines.

Markup is stripped so that each block of a page becomes one line. Elements whose names or classes mark them as
menus, adverts, comments and the like are left out, unless the article itself turns out to stand in
one of them. Text lengths outside links are added up over a sliding window of lines: the article starts where the sum
surges and ends where it dives, and the text between is kept. Longer lines than a full one
count as full, so that a very long paragraph does not make ordinary ones look empty. Paragraphs right around
the surge belong to it. On a page that marks its article only the marked lines are searched.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from callsight.llm.tables import limit_batches

WINDOW = 3
SURGE = 0.2  # of the fullest window
FULL = 100  # characters from which on a line is full

# Elements that never hold article text.
OUTSIDE = frozenset(
    "nav footer aside script style noscript template iframe object svg canvas button select textarea "
    "dialog menu head title".split())
# Elements that start and end a block.
BLOCKS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure footer form h1 h2 "
    "h3 h4 h5 h6 header hr html legend li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An end tag that may be left out is implied by the next start tag of these.
CLOSED_BY = {"p": BLOCKS, "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
             "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]), "tr": frozenset(["tr"])}
# Words in class, id or role that mark parts around the article.
MARKS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr "
    "notice notification alert popup modal overlay paywall newsletter subscribe subscription signup share sharing social "
    "related recommended recommendations sidebar widget menu nav navbar navigation breadcrumb breadcrumbs masthead topbar "
    "toolbar footer comment comments respond replies disqus login search copyright pagination pager "
    "complementary contentinfo".split())
COMMENTS = frozenset("comment comments respond replies disqus".split())
RELEASE = 5  # times as much text as is left without it frees a doubtful element
_WORDS = re.compile(r"[A-Za-z][a-z]*")


class _Line(NamedTuple):
    text: str
    plain: int  # characters outside links
    marked: bool  # in an element that marks the article
    tag: str


class _Part(NamedTuple):
    """Text of a line that lies in the same doubtful elements, given from outside in."""

    text: str
    plain: int
    doubtful: tuple[int, ...]


class _Lines(HTMLParser):
    """Collects a page's blocks as lines."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[list[_Part], bool, str]] = []
        self.parts: list[_Part] = []
        self.skipped: list[str] = []  # open elements inside a skipped one, it first
        self.open: list[tuple[str, int | None]] = []  # open elements from the outermost doubtful one on, doubtful ones numbered
        self.doubtful: tuple[int, ...] = ()
        self.comments: list[bool] = []  # by number: whether a doubtful element holds comments
        self.links = self.articles = 0
        self.tag = ""

    def end_line(self) -> None:
        if self.parts:
            self.lines.append((self.parts, self.articles > 0, self.tag))
        self.parts, self.tag = [], ""

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.skipped:
            if tag in CLOSED_BY.get(self.skipped[-1], ()):
                self.skipped.pop()
            if self.skipped:
                if tag not in VOID:
                    self.skipped.append(tag)
                return
        if tag in BLOCKS:
            self.end_line()
            self.tag = tag
        elif tag == "br":
            self.parts.append(_Part(" ", 0, self.doubtful))
        if tag in VOID:
            return
        if tag in OUTSIDE:
            self.skipped = [tag]
            return
        if self.open and tag in CLOSED_BY.get(self.open[-1][0], ()):
            self._close(self.open[-1][0])
        words = self._marks(tag, attrs)
        if words:
            self.comments.append(not COMMENTS.isdisjoint(words))
        if self.open or words:
            self.open.append((tag, len(self.comments) - 1 if words else None))
            self.doubtful = tuple(n for _, n in self.open if n is not None)
        if tag in ("article", "main"):
            self.articles += 1
        elif tag == "a":
            self.links = int(any(name == "href" for name, _ in attrs))

    def _marks(self, tag: str, attrs: list[tuple[str, str | None]]) -> set[str]:
        """What marks an element as a part around the article."""
        found = {tag} if tag == "form" or tag == "header" and not self.articles else set()
        if tag not in ("html", "body", "main"):
            for name, value in attrs:
                if name == "hidden":
                    found.add(name)
                elif name in ("class", "id", "role") and value:
                    found.update(MARKS.intersection(w.lower() for w in _WORDS.findall(value)))
        return found

    def _close(self, tag: str) -> None:
        if any(t == tag for t, _ in self.open):
            while self.open.pop()[0] != tag:
                pass
        elif tag in ("html", "body", "article", "main"):
            self.open = []
        self.doubtful = tuple(n for _, n in self.open if n is not None)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if self.skipped:
            if tag in self.skipped:
                while self.skipped.pop() != tag:
                    pass
            if tag not in ("html", "body", "article", "main"):
                return
            self.skipped = []
        if tag in BLOCKS:
            self.end_line()
        if self.open:
            self._close(tag)
        if tag in ("article", "main"):
            self.articles = max(0, self.articles - 1)
        elif tag == "a":
            self.links = 0

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            self.parts.append(_Part(data, 0 if self.links else len(data.strip()), self.doubtful))

    def article_lines(self) -> list[_Line]:
        """The lines outside doubtful elements.

        An element that holds far more of the article than all that is left is not a part around it: it is
        freed, but not what is doubtful inside. Comments are freed only if nothing else is left.
        """
        marks = any(marked and part.plain for parts, marked, _ in self.lines for part in parts)
        freed: set[int] = set()
        while True:
            left, held = 0, Counter()
            for parts, marked, _ in self.lines:
                for part in parts if marked or not marks else ():
                    within = next((n for n in part.doubtful if n not in freed), None)
                    if within is None:
                        left += part.plain
                    else:
                        held[within] += part.plain
            free = [(size, -n) for n, size in held.items() if size > RELEASE * left and not (left and self.comments[n])]
            if not free:
                break
            freed.add(-max(free)[1])
        found = []
        for parts, marked, tag in self.lines:
            kept = [part for part in parts if freed.issuperset(part.doubtful)]
            text = " ".join("".join(part.text for part in kept).split())
            if text:
                found.append(_Line(text, sum(part.plain for part in kept), marked, tag))
        return found


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in order, one line each; empty if there is none.

    A surge needs a window with a fair share of the fullest window's text. Paragraphs next to it belong to it. Where the
    page marks its article, lines elsewhere are left out, and it reaches from its first to its last text that
    is neither a link nor a heading, with up to WINDOW linked lines after it; longer runs of links at the ends
    are menus. A heading just above the text belongs to it even if it is a link.
    """
    page = _Lines()
    page.feed(html or "")
    page.close()
    page.end_line()
    found = page.article_lines()
    marked = [line for line in found if line.marked]
    lines = marked or found
    lengths = np.array([line.plain for line in lines], int)
    if marked and not lengths.any():  # the whole article is a link
        return "\n".join(line.text for line in lines)
    text = np.flatnonzero(lengths)
    if not len(text):
        return ""
    sums = np.convolve(np.minimum(lengths, FULL), np.ones(WINDOW, int))
    ahead, behind = sums[WINDOW - 1:], sums[: len(lengths)]
    least = SURGE * sums.max()
    first, last = text[np.flatnonzero(ahead[text] >= least)[0]], text[np.flatnonzero(behind[text] >= least)[-1]]
    if marked:
        body = [i for i in text if lines[i].tag not in HEADINGS]
        first, last = min([first, *body]), max([last, *body])
        if len(lines) - 1 - last <= WINDOW and not any(line.tag in HEADINGS for line in lines[last + 1:]):
            last = len(lines) - 1
    else:
        while first and lines[first - 1].tag == "p" and lengths[first - 1]:
            first -= 1
        while last + 1 < len(lines) and lines[last + 1].tag == "p" and lengths[last + 1]:
            last += 1
    above = [i for i in range(max(0, first - WINDOW + 1), first) if lines[i].tag in HEADINGS]
    return "\n".join(line.text for line in lines[min(above, default=first): last + 1])


def extract_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every row; a null or empty page has an empty text."""
    limit_batches(pages.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(h) for h in batch.column(2).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string")
