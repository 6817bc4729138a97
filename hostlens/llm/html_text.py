"""The main text of web pages by the distribution of text over their lines.

Markup is stripped so that every block of the page becomes one line.  Lines in
menus, headers, footers, sidebars, notices, adverts, forms and reader comments,
told by their element, class or id, count no characters; nor do lines outside the
article where the page marks one.  The characters of ``WINDOW`` neighbouring lines
are summed: text starts at a surge, where the sum first exceeds ``SURGE`` at a
line that has its share of it, and lasts until a dive, where it falls to nothing.  Lines between these points are the
text, and so are the short lines directly before a surge; before the first one, from a heading or a sentence on.
Inside a marked article any text is a surge, so its short lines stay.

Class and id say nothing of the page, its body and its article as a whole, nor of
an element around the only articles, if these hold more text than the rest of the page.

White space inside a line becomes one space; lines are joined by a line feed.
NULL and empty pages, and pages without any text, give an empty text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW = 3
SURGE = 80

# A page may leave out where its head ends, so the parts of the head are named; an empty svg closes itself.
_UNSEEN = re.compile(r"<!--.*?(?:-->|\Z)|<svg\b[^>]*/>|<(script|style|noscript|template|title|svg|iframe|object|textarea|select)"
                     r"\b[^>]*>.*?(?:</\1\s*>|\Z)", re.S | re.I)
_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"<]*"|'[^'<]*')*+>|[^>]*(?:>|\Z))|<[!?][^>]*(?:>|\Z)""")
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_ASIDE_WORDS = (r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|"
                r"footer|header|menu|nav|navbar|navigation|newsletter|notice|popup|promo|related|replies|share|sidebar|social|"
                r"sponsor\w*|subscribe|widget)")
_ASIDE_NAME = re.compile(f"(?:^|[^a-z]){_ASIDE_WORDS}(?:$|[^a-z])", re.I)
#: Within an article only whole names count, with words for a part of a page: "social-links", but not "social-policy".
_ASIDE_IN_ARTICLE = re.compile(
    rf"""(?:^|[\s"'])(?!header){_ASIDE_WORDS}(?:[-_]+(?:{_ASIDE_WORDS}|area|bar|block|box|buttons?|container|form|icons?|inner|"""
    r"""items?|links?|list|posts?|section|slot|stories|wrap|wrapper|\d+))*(?:$|[\s"'])""", re.I)

_ASIDE = frozenset("nav header footer aside form button menu dialog".split())
_ARTICLE = frozenset(("article", "main"))
_HEADING = frozenset("h1 h2 h3 h4 h5 h6".split())
_SENTENCE = re.compile(r"""[.!?…。！？]["'”’»)]*$""").search
_LINE = _ASIDE | _ARTICLE | frozenset(
    "address blockquote body center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr html li ol "
    "p pre section summary table tbody tfoot thead tr ul".split())
_VOID = frozenset("br hr img input link meta wbr".split())


def lines(html: str, around: bool = False) -> list[tuple[str, bool, bool, bool]]:
    """Each block's text, whether it is beside the main text, in a marked article, and a heading.

    With ``around``, an article ends the part beside the text that only the name of an element around it began.
    """
    found, text, at = [], [], 0
    aside, depth, article = "", 0, 0  # the outermost element beside the text, and elements of its name in it
    named, block = False, ""
    html = _UNSEEN.sub(" ", html)

    def end_line() -> None:
        line = " ".join(unescape("".join(text)).split())
        text.clear()
        if line:
            found.append((line, bool(aside), article > 0, block in _HEADING))

    for tag in _TAG.finditer(html):
        text.append(html[at:tag.start()])
        at = tag.end()
        closing, name = tag[1], (tag[2] or "").lower()
        if name in _LINE:
            end_line()
            block = "" if closing else name
        elif name in ("br", "td", "th"):
            text.append(" ")
        if name in _VOID or not name:
            continue
        if around and named and aside and name in _ARTICLE and not closing and not article:
            aside, article = "", 1
        elif aside:
            depth += (name == aside) * (-1 if closing else 1)
            aside = aside if depth else ""
        elif name in _ARTICLE and closing:
            article = max(0, article - 1)
        elif not closing:
            whole = name in ("html", "body") or name in _ARTICLE and not article
            is_aside = _ASIDE_IN_ARTICLE if article else _ASIDE_NAME
            titles = article and name in _HEADING
            by_name = name in _LINE and not whole and not titles and any(map(is_aside.search, _NAMED.findall(tag[3])))
            by_element = name in _ASIDE and not (article and name == "header")
            if by_name or by_element:
                aside, depth, named = name, 1, not by_element
            elif name in _ARTICLE:
                article += 1
    text.append(html[at:])
    end_line()
    return found


def _in_article(page: list[tuple[str, bool, bool, bool]]) -> int:
    return sum(len(text) for text, beside, in_article, _ in page if in_article and not beside)


def main_text(html: str | None) -> str:
    """The text between surges and dives."""
    page = lines(html or "")
    marked = _in_article(page)
    if not marked:
        opened = lines(html or "", around=True)
        if _in_article(opened) > sum(len(text) for text, beside, _, _ in page if not beside):
            page, marked = opened, True
    sizes = [0 if beside or marked and not in_article else len(text) for text, beside, in_article, _ in page]
    surge, kept, inside = 0 if marked else min(SURGE, max(sizes, default=0) - 1), [], False
    before = []  # short lines that are text if a surge follows
    for at, (text, _, _, heading) in enumerate(page):
        window = sum(sizes[at:at + WINDOW])
        inside = window > 0 if inside else window > surge and sizes[at] * WINDOW > surge
        if not sizes[at]:
            before = []
        elif inside:
            kept += [*before, text]
            before = []
        elif kept or before or heading or _SENTENCE(text):
            before.append(text)
    return "\n".join(kept)


def extract(html: Column | str) -> Column:
    """The main text of a column of pages."""
    @F.pandas_udf("string")
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(main_text, na_action=None)

    return extracted(html)
