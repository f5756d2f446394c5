"""The main text of web pages, by two passes over their blocks.

The page is cut into blocks at block-level tags. Markup that names its purpose
(menus, footers, forms, adverts, comments and the like) is left out, unless it
turns out to be a wrapper around the article: then such a name only describes
the layout. The first pass then judges each block by its length, the density of its links and
of stop words: long texts with few links are good, link lists are bad, and
short blocks stay undecided. In the second pass an undecided block takes over
the label of the nearest decided blocks before and behind it: it is good
unless both are bad.
"""

from __future__ import annotations

import html
import re
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Frequent words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "the of and to in a is that for it on with as was at by are this be from or an not have which "
    "der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als auch es an "
    "le la les de des et en un une que est pour dans du au qui par sur pas plus "
    "el los las y que se del por con una para su al lo como".split()
)
#: Tags whose content is never read as text, and those that hold no main text.
RAW = "script style noscript template svg math iframe object canvas textarea title".split()
ASIDE = "nav header footer aside form menu dialog select button".split()
BLOCKS = (
    "address article blockquote body br caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 head hr html li main "
    "ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = "area base br col embed hr img input link meta source track wbr".split()
#: Words in a class, id or role that tell the purpose of an element without main text.
PURPOSE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu|breadcrumbs?|sidebar|footer|masthead|comments?|replies|disqus|"
    r"cookies?|consent|notice|newsletter|subscribe|signup|popup|modal|share|social|related|widget|contentinfo|complementary|search)(?:$|[\s_-])",
    re.I,
)
LONG, LINKED, DENSE = 60, 0.3, 0.15
#: An element named like an aside is a wrapper if its good text is so many times as long as
#: all text outside, link lists aside; with an article in it, longer is enough.
WRAPS = 4
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
#: Elements that end where the next of them starts, and the parents that they don't reach beyond.
SIBLINGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("tr", "table")),
    "th": (("td", "th"), ("tr", "table")),
    "tr": (("tr",), ("table",)),
    "option": (("option",), ("select",)),
}
TABLE = ("table", "caption", "thead", "tbody", "tfoot", "tr", "td", "th")

_RAW = re.compile(rf"<!--.*?(?:-->|\Z)|<({'|'.join(RAW)})\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>", re.I | re.S)
_TAG = re.compile(r"""<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>"']|"[^"]*"|'[^']*')*)>""")
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none""", re.I)


class Block(NamedTuple):
    text: str
    linked: float  # share of linked characters
    heading: bool
    asides: tuple[str, ...]  # the names of the elements around it that look like asides
    article: bool  # whether an article element lies between it and these


class Element(NamedTuple):
    name: str
    asides: tuple[str, ...] = ()
    article: bool = False
    skipped: bool = False


_BREAKS = frozenset([*BLOCKS, *ASIDE])


def _ended_by(name: str, closing: bool, opened: list[Element]) -> int:
    """How many of the open elements stay open at a tag."""
    block = name in _BREAKS
    ends, parents = ((name,), ()) if closing else SIBLINGS.get(name, ((), ()))
    if ends:
        for at in range(len(opened) - 1, 0, -1):
            own = opened[at].name
            if own in ends:
                return at
            if own in parents or (not block and own in _BREAKS) or (own in ("table", "td", "th") and name not in TABLE):
                break
    if block and not closing and name != "br":
        for at in range(len(opened) - 1, 0, -1):
            if opened[at].name == "p":
                return at
            if opened[at].name in _BREAKS:
                break
    return len(opened)


def _blocks(page: str) -> list[Block]:
    found, text, linked = [], [], 0
    opened = [Element("")]
    place = opened[0]  # the element that the text was found in
    links, heading, at = False, False, 0
    page = _RAW.sub(" ", page)

    def close() -> None:
        nonlocal text, linked
        own = " ".join(html.unescape("".join(text)).split())
        if own:
            found.append(Block(own, min(1.0, linked / len(own)), heading, place.asides, place.article))
        text, linked = [], 0

    for tag in [*_TAG.finditer(page), None]:
        part = page[at : tag.start() if tag else len(page)]
        if not opened[-1].skipped:
            place = opened[-1]
            text.append(part)
            linked += len(part) * links
        if tag is None:
            break
        at, closing, name, rest = tag.end(), tag[1] == "/", tag[2].lower(), tag[3]
        block = name in _BREAKS
        if block:
            close()
        if block or len(opened) > 1:
            del opened[_ended_by(name, closing, opened) :]
        around = opened[-1]
        if block and not around.skipped:
            heading = not closing and name in HEADINGS
        if name == "a":
            links = not closing
        if closing or name in VOID or rest.endswith("/"):
            continue
        if around.skipped:
            opened.append(around._replace(name=name))
            continue
        purpose = " ".join(m[1].strip("\"'") for m in _NAMED.finditer(rest)) if "=" in rest else ""
        whole = name in ("html", "body", "article", "main")
        aside = name == "form" or not whole and PURPOSE.search(purpose)
        if name in ASIDE and name != "form" or not whole and _HIDDEN.search(rest) or aside and not block:
            opened.append(around._replace(name=name, skipped=True))
        elif aside:
            # Numbers in names tell single elements apart, not kinds of them.
            kind = " ".join([name, *(w for w in purpose.split() if not re.search(r"\d", w))])
            opened.append(Element(name, (*around.asides, kind)))
        elif block:
            opened.append(around._replace(name=name, article=around.article or name in ("article", "main")))
    close()
    return found


def _wrappers(blocks: list[Block], labels: list[bool | None]) -> set[str]:
    """The names of seeming asides that hold the article."""
    wrappers: set[str] = set()
    while True:
        outside, inside = 0, {}
        for block, good in zip(blocks, labels):
            if wrappers.issuperset(block.asides):
                outside += len(block.text) * (good is not False)
            elif good:
                size, article = inside.get(block.asides, (0, False))
                inside[block.asides] = size + len(block.text), article or block.article
        most = max(inside, key=lambda names: inside[names][0], default=None)
        if most is not None:
            # An aside within the article may be longer than the article itself.
            around = [most[:n] for n in range(1, len(most) + 1)]
            most = next(names for names in around if WRAPS * inside.get(names, (0, False))[0] >= inside[most][0])
        if most is None or inside[most][0] <= outside * (1 if inside[most][1] else WRAPS):
            return wrappers
        wrappers.update(most)


def main_text(page: str | None) -> str:
    """The good blocks of a page in order, one line each."""
    blocks = _blocks(page or "")
    labels: list[bool | None] = []
    for text, linked, heading, *_ in blocks:
        words = text.lower().split()
        dense = sum(w.strip(".,;:!?") in STOP_WORDS for w in words) / len(words)
        if linked > LINKED:
            labels.append(False)
        else:
            labels.append(True if len(text) >= LONG and dense >= DENSE and not heading else None)
    if any(block.asides for block in blocks):
        wrappers = _wrappers(blocks, labels)
        inside = [wrappers.issuperset(block.asides) for block in blocks]
        blocks, labels = ([x for x, own in zip(all_, inside) if own] for all_ in (blocks, labels))
    before, behind, last = [], [], None
    for label in labels:
        last = label if label is not None else last
        before.append(last)
    last = None
    for label in reversed(labels):
        last = label if label is not None else last
        behind.append(last)
    keep = [own if own is not None else a is not False or b is not False for own, a, b in zip(labels, before, reversed(behind))]
    return "\n".join(block.text for block, good in zip(blocks, keep) if good)


def text_of(page: Column) -> Column:
    """The main text of each page; empty for null or a page without any."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text, na_action=None)

    return extract(F.coalesce(page, F.lit("")))
