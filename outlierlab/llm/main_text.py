"""Extracting the main text of web pages from the distribution of text over lines.

Markup is stripped so that every block element gives one line. Elements that never hold
the article (navigation, forms, scripts, notices, comments and the like) leave a gap of
empty lines, unless the text before and after them has the same parent element. Some are
told by words in their class or id, which don't count for articles and what contains them;
inside an article, words that may name its subject count only for boxes of links or of next
to no text. A form around most of the page is no such element. Text lengths are summed over a sliding window of lines: the text surges
where the sum rises above a threshold and dives where it falls to nothing. The lines
between a surge and its dive are kept. Link text doesn't count. Lines inside an article
element count as dense, however short they are. Others are kept only if one of their
stretches has more text than any article, as where articles are mere teasers.
"""

from __future__ import annotations

import html as entities
import re
from collections import Counter
from collections.abc import Callable
from functools import cache
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 3
#: Characters in a window at which text surges; the densest stretch of a page is kept anyway.
SURGE = 80

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:[^<>"']|"[^"]*"|'[^']*')*)/?>|<[!?][^>]*>""",
    re.IGNORECASE | re.DOTALL,
)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small"
    " span strike strong sub sup time tt u var wbr".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
DROPPED = frozenset("nav footer aside menu dialog button head".split())
ARTICLE = frozenset(("article", "main"))
#: Elements that count as the parent of the text blocks in them.
PARENTS = frozenset("article body center details div fieldset header main section td".split())
_ATTRIBUTE = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]*)""", re.IGNORECASE)
_WORD = r"(?<![a-z])(?<!no-)(?<!has-)(?<!with-)(?:{})(?![a-z])"
#: Words in class, id or role that mark parts around the article, and words that may as well
#: name what a part of the article is about.
_PART = re.compile(
    _WORD.format(
        r"ads?|advert\w*|sponsor\w*|promo\w*|cookies?|consent|gdpr|popup|newsletter|subscribe|signup"
        r"|comment\w*|replies|disqus|sidebar|breadcrumbs?|pagination|complementary|navigation|navbar"
    ),
    re.IGNORECASE,
)
_PART_OR_SUBJECT = re.compile(
    _WORD.format(r"banner|notice|modal|login|search|share|sharing|social|related|recommend\w*|menu|nav\w*|footer"), re.IGNORECASE
)
#: Ids of reader comments inside an article. Other ids there are mostly made from headings.
_COMMENT_IDS = frozenset(("comments", "respond", "disqus_thread"))
#: Elements that are text of their own, not boxes around some.
TEXTS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre figcaption td th".split())
#: A box with fewer characters may be a caption of buttons.
FEW_CHARACTERS = 40
#: Classes that name a post's topics; they say nothing about the part of the page.
_TOPIC = re.compile(r"(?<![\w-])(?:category|tag)-[\w-]+", re.IGNORECASE)
#: Comments are often article elements of their own.
_COMMENT = re.compile(r"""\bclass\s*=\s*(?:"|'|)(?:[^"'>]*\s)?comment(?:-body)?(?![\w-])""", re.IGNORECASE)


class Contents:
    """How much text each element holds, and how much of it is in links."""

    def __init__(self, html: str, tags: list[re.Match]):
        self.held: dict[int, tuple[int, int]] = {}
        stack: list[tuple[str, int, int, int]] = []
        count: Counter[str] = Counter()
        text = linked = at = 0
        for tag in tags:
            size = len(html[at : tag.start()].strip())
            text, linked, at = text + size, linked + size * (count["a"] > 0), tag.end()
            name = (tag[3] or "").lower()
            if not name or name in EMPTY:
                continue
            if not tag[2]:
                stack.append((name, tag.start(), text, linked))
                count[name] += 1
            elif count[name]:
                last = ""
                while last != name:
                    last, start, *before = stack.pop()
                    count[last] -= 1
                    self.held[start] = text - before[0], linked - before[1]
        self.text = text + len(html[at:].strip())
        for _, start, *before in stack:
            self.held[start] = self.text - before[0], linked - before[1]

    def is_frame(self, start: int) -> bool:
        """Whether the element holds most of the page's text."""
        return 2 * self.held[start][0] > self.text

    def is_part(self, name: str, start: int) -> bool:
        """Whether the element reads like a box around the article: links or next to nothing."""
        text, linked = self.held[start]
        return 2 * linked > text or name not in TEXTS and text < FEW_CHARACTERS


def _is_around(name: str, attributes: str, inside: bool, is_part: Callable[[], bool]) -> bool:
    """Whether class, id or role mark an element as a part around the article. Inside one,
    words that may name a subject count only if the text looks like such a part as well."""
    values = [(key.lower(), value.strip("\"'")) for key, value in _ATTRIBUTE.findall(attributes)]
    if inside and name not in TEXTS and any(key == "id" and value.lower() in _COMMENT_IDS for key, value in values):
        return True
    words = _TOPIC.sub("", " ".join(value for key, value in values if key != "id" or not inside))
    return _PART.search(words) is not None or _PART_OR_SUBJECT.search(words) is not None and (not inside or is_part())


def _holders(tags: list[re.Match]) -> set[int]:
    """Where the elements start that contain a main element or the page's first article.
    Later articles may be teasers in a list of related ones."""
    found: set[int] = set()
    stack: list[tuple[str, int]] = []
    count: Counter[str] = Counter()
    seen = False
    marked = 0  # elements at the bottom of the stack that are in ``found``
    for tag in tags:
        name = (tag[3] or "").lower()
        if not name or name in EMPTY or name in INLINE:
            continue
        if not tag[2]:
            if name == "main" or name == "article" and not seen and not _COMMENT.search(tag[4] or ""):
                seen = seen or name == "article"
                found.update(start for _, start in stack[marked:])
                marked = len(stack)
            stack.append((name, tag.start()))
            count[name] += 1
        elif count[name]:
            last = ""
            while last != name:
                last, _ = stack.pop()
                count[last] -= 1
            marked = min(marked, len(stack))
    return found


def lines_of(html: str) -> list[tuple[str, int, bool]]:
    """(text, characters outside links, inside an article) per block, with empty lines
    around articles and for dropped elements between texts of different parents."""
    lines: list[tuple[str, int, bool]] = []
    parts: list[str] = []
    linked = article = posts = at = depth = 0
    in_link, dropped = False, ""
    parents: list[tuple[str, int]] = [("", 0)]  # each with the place of its start tag
    count: Counter[str] = Counter()
    removed, last_parent = False, -1

    def end_line() -> None:
        nonlocal linked, in_link, removed, last_parent
        text = " ".join(entities.unescape("".join(parts)).split())
        if text:
            if removed and parents[-1][1] != last_parent:
                lines.extend([("", 0, article > 0)] * WINDOW)
            removed, last_parent = False, parents[-1][1]
            lines.append((text, max(0, len(text) - linked), article > 0))
        parts.clear()
        linked, in_link = 0, False

    tags = list(_TAG.finditer(html))
    holders = _holders(tags)
    contents = cache(lambda: Contents(html, tags))
    for tag in tags:
        if not dropped:
            parts.append(html[at : tag.start()])
            linked += (tag.start() - at) * in_link
        at = tag.end()
        closing, name, attributes = tag[2], (tag[3] or "").lower(), tag[4] or ""
        if not name:
            continue
        if name in ARTICLE and not posts:
            around = _COMMENT.search(attributes) is not None
        else:
            around = bool(attributes) and not closing and name not in EMPTY and name not in ("html", "body")
            around = around and tag.start() not in holders
            around = around and _is_around(name, attributes, article > 0, lambda: contents().is_part(name, tag.start()))
        if dropped:
            if name == dropped:
                depth += -1 if closing else 1
            elif name == "body" or name in ARTICLE and not closing and not article and not around:
                depth = 0  # the dropped element was never closed
            if depth:
                continue
            same, dropped = name == dropped, ""
            if same:
                continue
        if name == "form" and not closing:
            around = around or not (tag.start() in holders or contents().is_frame(tag.start()))
        if not closing and (around or name in DROPPED or name == "header" and not article):
            dropped, depth = name, 1
            if name not in INLINE:
                end_line()
                removed = True
        elif name in INLINE:
            in_link = not closing if name == "a" else in_link
            parts.append(" " if name == "br" else "")
        else:
            end_line()
            if name in PARENTS and not closing:
                parents.append((name, tag.end()))
                count[name] += 1
            elif count[name]:
                last = ""
                while last != name:
                    last, _ = parents.pop()
                    count[last] -= 1
            if name in ARTICLE:
                before, article = article, max(0, article + (-1 if closing else 1))
                posts = max(0, posts + (-1 if closing else 1)) if name == "article" else posts
                lines.extend([("", 0, min(before, article) > 0)] * WINDOW)
    if not dropped:
        parts.append(html[at:])
    end_line()
    return lines


def _stretches(sizes: list[int]) -> list[int]:
    """For each line the number of its stretch between a surge and a dive, or 0."""
    sums = [sum(sizes[i : i + WINDOW]) for i in range(len(sizes))]
    surge = min(SURGE, max(sums, default=0))
    found, number, inside = [], 0, False
    for size, dense in zip(sizes, sums):
        before, inside = inside, dense > 0 and (inside or size > 0 and dense >= surge)
        number += inside and not before
        found.append(number if inside else 0)
    return found


def main_text(html: str | None) -> str:
    """The page's main text, one line per block; empty if there is none."""
    lines = lines_of(html or "")
    sizes = [size for _, size, _ in lines]
    articles = [sum(size for _, size, _ in part) for inside, part in groupby(lines, lambda x: x[2]) if inside]
    if any(inside and text for text, _, inside in lines):
        others = [0 if inside else size for _, size, inside in lines]
        longest: Counter[int] = Counter()
        for stretch, size in zip(_stretches(others), others):
            longest[stretch] += size if stretch else 0
        if max(longest.values()) <= max(articles):
            others = [0] * len(lines)
        sizes = [SURGE if inside and text else size for (text, _, inside), size in zip(lines, others)]
    return "\n".join(text for (text, _, _), stretch in zip(lines, _stretches(sizes)) if stretch and text)


def extract_main_text(pages: DataFrame, html_col: str = "html", out_col: str = "main_text") -> DataFrame:
    """``pages`` with ``out_col`` in place of ``html_col``. Null and empty pages and pages
    without text give an empty text. Character references are decoded, white space inside
    a block becomes one space, and blocks are joined by line ends in page order."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(page) for page in pages], dtype=object)

    kept = [c for c in pages.columns if c not in (html_col, out_col)]
    return pages.select(*kept, extract(html_col).alias(out_col))
