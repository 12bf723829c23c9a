"""Main text of web pages by the distribution of text over their lines.

Markup is stripped into lines, one per block element.  Lines inside menus,
adverts, forms, notices and the like are left out.  If the page has an article
element, the lines inside it are the text.  Otherwise the lengths of the lines
decide, without the text of links: their sum over a sliding window rises steeply
where an article begins (the surge) and falls where it ends (the dive).
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements whose content is never text to read, closed or cut off by the page's end.
_UNREAD = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|head)\b.*?(?:</\1\s*>|\Z)|<![^>]*>",
    re.S | re.I)
_TAG = re.compile(r"""<(/?)([a-zA-Z][\w:-]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""")
_BLOCKS = frozenset(
    "address article aside blockquote body br center dd details div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol option p pre section summary table "
    "tbody td tfoot th thead title tr ul".split())
_BOILERPLATE = frozenset("nav footer aside form menu dialog button select textarea".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_ROLE = re.compile(
    r"""\b(?:class|id|role)\s*=\s*["']?[^"'>]*?(?<![a-z])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|"""
    r"""consent|cookies?|disqus|footer|masthead|menu|nav\w*|newsletter|notice|popup|promo\w*|related|"""
    r"""replies|responses|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?![a-z])""", re.I)
_ARTICLE = re.compile(r"<(?:article|main)\b", re.I)
_HREF = re.compile(r"\bhref\s*=", re.I)
_SPACE = re.compile(r"\s+")
# Start tags that end an open element of the given names, unless one of the bounds lies between.
_CELLS = frozenset("table td th caption".split())
_ENDS = {
    **dict.fromkeys(_BLOCKS - frozenset("body br html tbody td tfoot th thead tr option".split()) | {"menu", "dialog"},
                    (frozenset(["p"]), _CELLS | {"button"})),
    "a": (frozenset(["a"]), _CELLS),
    "option": (frozenset(["option"]), frozenset(["select"])),
    "td": (frozenset(["td", "th"]), frozenset(["table"])),
    "th": (frozenset(["td", "th"]), frozenset(["table"])),
    "tr": (frozenset(["tr"]), frozenset(["table"])),
    **dict.fromkeys(("tbody", "thead", "tfoot"), (frozenset(["tbody", "thead", "tfoot"]), frozenset(["table"]))),
}
_ITEM_ENDS = {
    "li": (frozenset(["li"]), _CELLS | {"ul", "ol", "menu"}),
    "dd": (frozenset(["dd", "dt"]), _CELLS | {"dl"}),
    "dt": (frozenset(["dd", "dt"]), _CELLS | {"dl"}),
}
_TABLE_PARTS = frozenset("table caption tbody thead tfoot tr td th".split())
_DEEPEST = 512  # as in browsers
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())


class Line(NamedTuple):
    """The text of a block, its characters outside links, and whether it is a heading."""

    text: str
    length: int
    heading: bool


def page_lines(page: str, roles_outside: bool = True) -> tuple[list[Line], bool]:
    """The lines that can be article text, and whether an article element marks them.

    Elements whose class, id or role names a menu, an advert or the like are left
    out, those around an article only with ``roles_outside``.
    """
    parts = _TAG.split(_UNREAD.sub(" ", page))
    lines, text = [], []
    opened: list[str] = []
    # Places in ``opened``: of articles, and of the element that makes the text left out, a link or a heading.
    articles: list[int] = []
    inside = {"unread": -1, "link": -1, "heading": -1}
    has_article, linked = False, 0

    def clean(parts: list[str]) -> str:
        return _SPACE.sub(" ", html.unescape("".join(parts))).strip()

    def end_line() -> None:
        nonlocal linked
        line = clean(text)
        if line and inside["unread"] < 0:
            lines.append((Line(line, max(0, len(line) - linked), inside["heading"] >= 0), bool(articles)))
        text.clear()
        linked = 0

    def close(names: frozenset[str], bounds: frozenset[str]) -> None:
        """End the innermost open element of these names, and all inside it."""
        for place in range(len(opened) - 1, -1, -1):
            if opened[place] in names:
                if place <= inside["unread"]:
                    end_line()
                for kind, start in inside.items():
                    if place <= start:
                        inside[kind] = -1
                while articles and articles[-1] >= place:
                    articles.pop()
                del opened[place:]
                return
            if opened[place] in bounds:
                return

    text.append(parts[0])
    for k in range(1, len(parts), 4):
        slash, name, attributes = parts[k], parts[k + 1].lower(), parts[k + 2]
        block = name in _BLOCKS or name in _BOILERPLATE
        if block:
            end_line()
        if slash:
            close(frozenset([name]), frozenset(["table"]) if name in _TABLE_PARTS and name != "table"
                  else frozenset() if name == "table" else _CELLS if block else _BLOCKS)
        elif name not in _VOID and name not in ("html", "body"):
            for ends in (_ITEM_ENDS, _ENDS):
                if name in ends:
                    close(*ends[name])
            if len(opened) == _DEEPEST:
                close(frozenset(opened[-1:]), frozenset())
            if name == "a" and inside["link"] < 0 and _HREF.search(attributes):
                inside["link"] = len(opened)
            if name in _HEADINGS and inside["heading"] < 0:
                inside["heading"] = len(opened)
            if inside["unread"] < 0:
                if name in ("article", "main"):
                    has_article = True
                    articles.append(len(opened))
                elif name in _BOILERPLATE or (name == "header" and not articles) or (
                        attributes and (roles_outside or articles) and _ROLE.search(attributes)):
                    end_line()
                    inside["unread"] = len(opened)
            opened.append(name)
        text.append(parts[k + 3])
        if inside["link"] >= 0:
            linked += len(clean(parts[k + 3:k + 4]))
    end_line()
    return [line for line, within in lines if within or not has_article], has_article


def main_text(page: str, window: int = 3, surge: int = 80, dive: int = 40) -> str:
    """Main text of a page; empty if there is none.

    Without an article element, the text begins where ``window`` lines hold
    ``surge`` characters and ends where they hold fewer than ``dive``.  Very short
    lines, such as the words of a menu, never begin it, and continue it only before
    further text.  A line half as long as the text's lines so far also continues it.
    If no window holds twice ``surge``, all bounds shrink with the fullest one.
    """
    lines, marked = page_lines(page)
    if not marked and _ARTICLE.search(page):
        # The article lies in an element whose names speak of a menu or sidebar beside it.
        inner, marked = page_lines(page, roles_outside=False)
        lines = inner if marked else lines
    if marked:
        return " ".join(line.text for line in lines)
    blocks = [sum(line.length for line in lines[i:i + window]) for i in range(len(lines))]
    scale = min(1.0, max(blocks, default=0) / (2 * surge))
    kept, reading, full_lines, full_length = [], False, 0, 0
    for line, block in zip(lines, blocks):
        full = line.heading or line.length >= scale * surge / (2 * window)
        usual = reading and full and full_lines and 2 * line.length * full_lines >= full_length
        reading = block > 0 and (reading or full) and (
            usual or block >= scale * (dive if reading and full else surge))
        if reading:
            kept.append(line.text)
            if full and not line.heading:
                full_lines, full_length = full_lines + 1, full_length + line.length
    return " ".join(kept)


def extract_main_text(pages: DataFrame, window: int = 3, surge: int = 80, dive: int = 40,
                      html_col: str = "html") -> DataFrame:
    """``pages`` without the html, plus text and n_chars (code points).

    Missing and empty pages give an empty text; rows that repeat each give one.
    """
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(lambda page: main_text(page or "", window, surge, dive))

    text = F.pandas_udf(run, "string")(F.col(html_col))
    others = [c for c in pages.columns if c not in (html_col, "text", "n_chars")]
    return (pages.withColumn("text", text).select(*others, "text")
            .withColumn("n_chars", F.length("text").cast("long")))
