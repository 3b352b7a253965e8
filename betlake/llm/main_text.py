"""Main text of web pages, by scoring the tree of elements.

Every paragraph passes points for its length and commas to the elements around it, and an element's points
are discounted by the share of its text that is links. The element with the most points holds the article;
its neighbours belong to it, those that are mostly links only with many points of their own. Pages are
independent rows: nothing is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from betlake.llm.text import table

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-z][^\s/><]*+)((?:[^>"'<]|"[^"<]*"|'[^'<]*')*+|[^><]*+)>|<[!?/][^><]*+>""", re.I | re.S)
LABELS = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

#: Elements that start and end a block of text.
BLOCKS = set("""address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol option p pre section select summary
table tbody td tfoot th thead tr ul""".split())
#: Elements whose content is no markup or no text to read: skipped up to their end tag.
SKIPPED = set("iframe noscript object script style svg template textarea title".split())
#: Elements around an article that are never part of it.
OUTSIDE = set("aside button dialog footer form menu nav select".split())
#: Words in an element's class, id or role that mark it as no part of the article.
MARKS = set("""ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary
consent contentinfo cookie cookies disclaimer discussion disqus footer gdpr masthead menu modal nav navbar navigation newsletter
notice notices pagination popup promo promoted promotion related replies reply search share sharing sidebar social sponsor
sponsored subscribe subscription toolbar widget""".split())
#: Words beside a mark that tell of the layout around it, as in ``has-sidebar`` or ``comments-open``.
LAYOUT = set("closed disabled enabled has hide no off on open show with without".split())
#: Marks that an id inside an article is no proof of: such ids are often made from a heading.
TOPICS = set("""ad ads advert advertisement advertising adverts banner consent cookie cookies disclaimer discussion menu navigation
notice notices promotion related reply search share sharing social sponsor subscription""".split())
#: An element of the key ends an open one of the value.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
        "option": {"option"}}
VOID = {"hr"}


class Element:
    __slots__ = ("tag", "parent", "out", "points", "chars", "linked")

    def __init__(self, tag: str, parent: Element | None, out: bool):
        self.tag, self.parent, self.out = tag, parent, out
        self.points = self.chars = self.linked = 0

    def up(self) -> Iterator[Element]:
        at: Element | None = self
        while at:
            yield at
            at = at.parent

    def score(self) -> float:
        return self.points * (1 - self.linked / self.chars) if self.chars else 0.0


def _outside(tag: str, attributes: str, parent: Element) -> bool:
    within = any(e.tag in ("article", "main") for e in parent.up())
    if tag in OUTSIDE or tag == "header" and not within:
        return True
    if tag in ("html", "body", "main", "article") or "=" not in attributes:
        return False
    for name, *values in LABELS.findall(attributes):
        marks = MARKS - TOPICS if within and name.lower() == "id" else MARKS
        for label in "".join(values).lower().split():
            words = set(re.findall("[a-z]+", label))
            if words & marks and not words & LAYOUT:
                return True
    return False


def blocks(html: str) -> list[tuple[Element, str]]:
    """(element, text) of every block outside menus, adverts and the like, in page order."""
    top = at = Element("html", None, False)
    found: list[tuple[Element, str]] = []
    parts: list[str] = []
    links = linked = begin = 0

    def close_block() -> None:
        nonlocal linked
        if parts and (text := " ".join("".join(parts).split())) and not at.out:
            found.append((at, text))
            for element in at.up():
                element.chars += len(text)
                element.linked += min(linked, len(text))
        parts.clear()
        linked = 0

    def leave(tags: set[str], within: set[str]) -> None:
        """Go above the nearest open element of ``tags``, unless one of ``within`` lies between."""
        nonlocal at
        for element in at.up():
            if element.tag in tags and element.parent:
                at = element.parent
                return
            if element.tag in within:
                return

    while begin <= len(html):
        token = TOKEN.search(html, begin)
        text = html[begin:token.start() if token else len(html)]
        if text:
            parts.append(unescape(text) if "&" in text else text)
            linked += len(text) if links else 0
        if not token:
            break
        begin = token.end()
        end, tag = token[1], (token[2] or "").lower()
        if tag in SKIPPED and not end:
            last = re.compile(f"</{tag}\\b[^>]*>", re.I).search(html, begin)
            begin = last.end() if last else len(html)
        elif tag == "a":
            links = 0 if end else 1
        elif tag in ("br", "img"):
            parts.append(" ")
        elif tag in BLOCKS:
            close_block()
            if end:
                leave({tag}, set())
                continue
            leave({"p"}, BLOCKS - {"p"})
            if tag in ENDS:
                leave(ENDS[tag], {"ul", "ol", "dl", "table", "select"})
            if tag not in VOID and tag not in ("html", "body"):
                at = Element(tag, at, at.out or _outside(tag, token[3], at))
    close_block()
    return found


def main_text(html: str | None) -> str:
    """The article's blocks, joined by an empty line; an empty text if there is none."""
    found = blocks(html or "")
    if not found:
        return ""
    scored: dict[int, Element] = {}
    for element, text in found:
        points = 1 + text.count(",") + min(len(text) / 100, 3)
        holder = element.parent if element.tag in ("p", "pre", "td", "li", "blockquote") and element.parent else element
        for above, weight in zip(holder.up(), (1, 1 / 2, 1 / 6, 1 / 9)):
            above.points += points * weight
            scored[id(above)] = above
    best = max(scored.values(), key=Element.score)
    if best.score() <= 0:
        return ""
    # an article is whole, whichever part of it has the most points
    best = next((e for e in reversed(list(best.up())) if e.tag in ("article", "main")), best)
    least = best.score() / 5

    def belongs(element: Element) -> bool:
        for e in element.up():
            if e is best:
                return True
            if e.tag in ("ul", "ol", "dl", "table") and e.linked > e.chars / 2 and best.tag not in ("article", "main"):
                return False  # a menu; in an article, a list of links is one of its sources
            if e.parent and e.parent is best.parent:
                if best.tag in ("article", "main"):
                    return e.tag == best.tag == "article" and e.score() >= least
                return e.linked <= e.chars / 2 or e.score() >= least
        return False

    return "\n\n".join(text for element, text in found if belongs(element))


def extract(pages: DataFrame, html_col: str = "html", out_col: str = "text") -> DataFrame:
    """The rows of ``pages`` with the main text besides; a null or empty page has an empty one.

    Character references are decoded, white space within a block becomes one space, and blocks are joined by an
    empty line. A column of that name is replaced; repeated rows stay as they are.
    """
    @F.arrow_udf("string")
    def texts(html: pa.Array) -> pa.Array:
        return pa.array([main_text(h.as_py()) for h in html], pa.string())

    return pages.withColumn(out_col, texts(pages[html_col]))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract(table(spark, folder, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
