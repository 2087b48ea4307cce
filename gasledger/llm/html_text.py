"""Main text of web pages by the distribution of text over lines.

Markup is stripped so that each block element becomes a line. Menus, forms, adverts, comments
and the like, known by element, role or class, count as lines without text. Lengths are summed over
a sliding window of lines; the text surges where the sum first reaches a threshold and
dives where it last does, and every line between the two points is kept, short ones too. Where a page has
several articles, lines in them and lines outside weigh by how much of the page's text their side has, so teasers marked as
articles don't outweigh the main text; a single article outweighs all else. An article in which the text surges
or dives is kept to its end. Elsewhere, short lines beside the first and last one in the same element are
kept too, and the text begins with the heading before it.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

WINDOW_LINES = 3
SURGE_CHARS = 80

TOKEN = re.compile(r"""<!--.*?(?:-->|$)|<(script|style|noscript|template|textarea|svg|iframe)\b[^>]*(?:(?<=/)>|>.*?(?:</\1\s*>|$))"""
                   r"""|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:"[^"]*"|'[^']*'|[^>"'])*)>""", re.S | re.I)
#: Elements that stay within a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby "
                   "s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold main text. A header is one only outside of an article.
ASIDE = frozenset("head nav footer aside form button select dialog menu".split())
ARTICLE = frozenset(("article", "main"))
#: Elements that hold lines of the text around them.
TEXT = frozenset("p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd blockquote pre table tbody thead tr td th figure figcaption hgroup".split())
#: Names in class, id or role for what isn't main text.
_NAMES = r"""(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|
    newsletter|subscribe|sidebar|menu|nav|navbar|navigation|breadcrumbs?|footer|(?:site|page|top)[-_]?header|masthead|comments?|disqus|replies|
    respond|share|sharing|social|related|recommended|login|signup|popup|modal|contentinfo|complementary|search|alert|dialog|toolbar)"""
#: What may follow such a name in a hyphenated one: "share-buttons" is no main text, "share-price" may be.
_PARTS = r"""(?:[-_]+(?:box|links?|list|bar|buttons?|widget|section|block|wrap|wrapper|container|area|inner|outer|slot|unit|posts?|articles?|stories|
    items?|form|top|bottom|left|right|title|heading|content|row|column|panel|icons?|[0-9]+))*"""
_ATTRIBUTE = r"""(?<![\w-])(?:class|id|role)\s*=\s*"""
#: Such a name as a whole class, id or role, and also as a part of one: "has-sidebar" may wrap the main text.
WHOLE_NAMES = re.compile(_ATTRIBUTE + r"""["']?(?:[^"'>]*?\s)?""" + _NAMES + r"""(?=["'\s/>]|$)""", re.I | re.X)
NAMES = re.compile(_ATTRIBUTE + r"""["']?[^"'>]*?(?<![a-z0-9])""" + _NAMES + _PARTS + r"""(?=["'\s/>]|$)""", re.I | re.X)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)


class Line(NamedTuple):
    """A line's text, its characters outside links, whether an article holds it, its place, the element around it, and whether it is a heading."""

    text: str
    free: int
    within: bool
    place: int
    holder: int
    heading: bool


def holds_article(start: int, end: int, articles: list[int]) -> bool:
    """Whether one of ``articles`` (in order) lies between two places."""
    k = bisect_right(articles, start)
    return k < len(articles) and articles[k] < end


def text_before(tokens: list[tuple[str, str, bool, str]], ends: dict[int, int], articles: list[int]) -> list[int]:
    """Characters outside links up to each token, without those in elements that never hold main text."""
    sums, n, links, skip_to = [], 0, False, -1
    for i, (text, name, closes, attributes) in enumerate(tokens):
        if i > skip_to:
            n += 0 if links else len(text.strip())
            if not closes and i in ends and (name in ASIDE or name not in ("html", "body", *ARTICLE) and WHOLE_NAMES.search(attributes)
                                                  and not holds_article(i, ends[i], articles)):
                skip_to = ends[i]
        if name == "a":
            links = not closes
        sums.append(n)
    return sums


def page_lines(page: str) -> tuple[list[Line], int]:
    """Each non-empty line of main or unknown kind, and how many articles aren't in another one."""
    tokens, at = [], 0
    for m in TOKEN.finditer(page):
        tokens.append((page[at : m.start()], (m[3] or "").lower(), bool(m[2]), m[4] or ""))
        at = m.end()
    tokens.append((page[at:], "", False, ""))
    # Where each element ends, and which elements hold an article or the page's only heading.
    ends, open_at, articles = {}, {}, []
    for i, (_, name, closes, _) in enumerate(tokens):
        if not name or name in VOID:
            continue
        if not closes:
            open_at.setdefault(name, []).append(i)
            if name in ARTICLE:
                articles.append(i)
        elif open_at.get(name):
            ends[open_at[name].pop()] = i
    lines: list[Line] = []
    around: list[int] = []
    heading, outermost = False, 0
    words: list[str] = []
    free = skip_to = links = 0
    article_to = -1
    before: list[int] = []

    def is_small(i: int) -> bool:
        """Whether an element holds less than half of the page's text."""
        nonlocal before
        before = before or text_before(tokens, ends, articles)
        return 2 * (before[ends[i]] - before[i]) < max(before[-1], 1)

    def end_line() -> None:
        nonlocal free
        if text := " ".join("".join(words).split()):
            lines.append(Line(text, free, i <= article_to, i, around[-1] if around else -1, heading))
        words.clear()
        free = 0

    for i, (text, name, closes, attributes) in enumerate(tokens):
        if i > skip_to or not skip_to:
            if text:
                text = html.unescape(text)
                words.append(text)
                free += 0 if links else len(text.strip())
        if skip_to and i < skip_to:
            continue
        if skip_to == i and i:
            skip_to = 0
            continue
        if not name:
            continue
        if name == "a":
            links = int(not closes)
        if name == "br":
            words.append(" ")
        if name not in INLINE:
            end_line()
            heading = name == "h1" and not closes
            while around and ends[around[-1]] <= i:
                around.pop()
        if closes or i not in ends:
            continue
        holds = name not in ASIDE and holds_article(i, ends[i], articles)
        if name in ARTICLE:
            outermost += i > article_to
            article_to = max(article_to, ends[i])
        elif name not in ("html", "body") and (
                not holds and (name in ASIDE or name == "header" and i > article_to or WHOLE_NAMES.search(attributes) or HIDDEN.search(attributes))
                or NAMES.search(attributes) and is_small(i)):
            skip_to = ends[i]
            continue
        if name not in INLINE and name not in TEXT and name not in ("html", "body"):
            around.append(i)
    i = len(tokens)
    end_line()
    return lines, outermost


def main_text(page: str | None) -> str:
    """The kept lines joined by newlines; empty for NULL, empty and text-free pages."""
    lines, articles = page_lines(page or "")
    inside = sum(line.free for line in lines if line.within) / max(sum(line.free for line in lines), 1)
    if articles == 1 and inside:
        inside = 1.0
    side = {True: inside, False: 1 - inside}
    lengths = [line.free * side[line.within] for line in lines]

    def window_sum(i: int, first: int) -> float:
        """Text of the lines from ``first`` on that lie on the same side as line ``i``."""
        some = range(max(0, first), min(first + WINDOW_LINES, len(lines)))
        return sum(lengths[k] for k in some if lines[k].within == lines[i].within)

    surge = next((i for i, n in enumerate(lengths) if n and window_sum(i, i) >= SURGE_CHARS), None)
    if surge is None:  # no line stands out: a page of few words, of which links and the side with less text are left out
        return "\n".join(line.text for line in lines if line.free and side[line.within] >= 0.5)
    dive = max(i for i, n in enumerate(lengths) if n and window_sum(i, i - WINDOW_LINES + 1) >= SURGE_CHARS)

    # The longest lines near both ends tell which elements the text stands in.
    first = max(lines[surge : surge + WINDOW_LINES], key=lambda line: line.free)
    last = max(lines[max(surge, dive - WINDOW_LINES + 1) : dive + 1], key=lambda line: line.free)

    def belongs(line: Line, to: Line) -> bool:
        """Whether a line next to the text is kept for a line in it."""
        return line.within if to.within else not line.within and line.free > 0 and line.holder == to.holder

    if not first.within:
        titles = [i for i in range(surge) if lines[i].heading and lines[i].free and lines[i].place > first.holder]
        surge = titles[-1] if titles else surge
    while surge and belongs(lines[surge - 1], first):
        surge -= 1
    while dive + 1 < len(lines) and belongs(lines[dive + 1], last):
        dive += 1
    return "\n".join(line.text for line in lines[surge : dive + 1])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page.as_py()) for page in batch.column(2)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                                          pa.array(map(len, texts), pa.int64())], names=["page_id", "url", "text", "n_chars"])


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) for each row of ``pages`` (page_id, url, html).

    Other columns are ignored, repeated rows stay, and an empty table gives no rows.
    """
    kinds = dict(pages.dtypes)
    return pages.select("page_id", "url", "html").mapInArrow(
        _extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long")
