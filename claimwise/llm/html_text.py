"""Main text of web pages by tag-path ratios.

All text of a page is added up by the path of block elements from the root to it;
links, bold words and the like belong to the block around them, but a block that is
nothing but links has a path of its own. Body text sits in few paths with long, punctuated pieces; menus, notices and adverts sit in
paths with short ones. Length and punctuation per piece are smoothed over
neighbouring paths and fused into one score, and the paths whose score reaches a
part of the page's best hold the content, with the headings above it. Where a page
marks its article, that decides instead. What a page itself marks as something else
(navigation, forms, comments and the like) doesn't compete.

Time and memory grow with the length of a page, also if its tags are never closed.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from math import log1p

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from claimwise.session import read_table

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that stand inside a line of text; all others begin a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong"
    " sub sup time tt u var wbr".split()
)
#: Elements that never hold main text.
APART = frozenset(
    "head nav footer aside form button select option textarea script style noscript template iframe svg canvas object"
    " dialog menu audio video".split()
)
#: Words in class, id or role that mark a part as something other than main text; "has-sidebar" and the like do not.
#: The second group also occurs in names of main text ("related-work", "share-price"), so only names of page parts may follow.
APART_NAMES = re.compile(
    r"(?:^|[\s_-])(?<!\bno[_-])(?<!\bhas[_-])(?<!\bwith[_-])(?<!\bwithout[_-])(?:"
    r"(?:ads?|advert\w*|breadcrumbs?|comments?|consent|contentinfo|cookies?|disqus|footer|masthead|nav\w*|newsletter|pager"
    r"|pagination|popup|sidebar|sponsor\w*|subscribe|toolbar|widget)(?=$|[\s_-])"
    r"|(?:banner|menu|notice|promo\w*|related|replies|respond|search|share|sharing|social)"
    r"(?:[_-](?:area|articles?|bar|block|box|buttons?|container|content|form|icons?|inner|items?|links?|list|main|media|news|pages?"
    r"|posts?|section|stories|title|top|wrap(?:per)?|\d+))*(?=$|\s))",
    re.IGNORECASE,
)
#: Those of them that also stay marked around an article, as it is not the page's own.
OTHER_TEXTS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|comments?|disqus|promo\w*|related|replies|respond|sponsor\w*)(?=$|[\s_-])", re.IGNORECASE
)
#: An opening tag in the first group's place ends these open elements.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol"
    " p pre section table ul".split()
)
SCOPES = frozenset("article aside body div html main nav ol section table td th ul".split())

# Attributes hold no '<' or '>' outside quotes, so a tag that is never closed ends its match at the next one.
ATTRIBUTES = r"(?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+"
TOKEN = re.compile(
    rf"<!--.*?(?:-->|$)|<(script|style|textarea|title|noscript|template|iframe)\b{ATTRIBUTES}>.*?(?:</\1\s*>|$)"
    rf"|<(/?)([a-zA-Z][^\s/<>]*)({ATTRIBUTES})>|<[!?/][^<>]*+>",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PUNCTUATION = re.compile(r"[.,;:!?…。，、！？؟،]")

#: Marks of an open element: none, one that an article inside it lifts, and one that stays.
PLAIN, LAYOUT, OTHER = range(3)

LEAST_SCORE = 0.6


@dataclass(frozen=True)
class Path:
    """A path of block elements: number, innermost element, whether it runs through an article."""

    number: int
    name: str
    in_article: bool


class OpenElements:
    """The open elements of a page, innermost last, with what is asked about all of them at once."""

    def __init__(self) -> None:
        self.stack: list[tuple[str, int, Path]] = []
        self.names: Counter[str] = Counter()
        self.marks: Counter[int] = Counter()
        self.root = Path(0, "", False)
        self.paths: dict[tuple[int, str], Path] = {}

    def path(self) -> Path:
        return self.stack[-1][2] if self.stack else self.root

    def inside_article(self) -> bool:
        return bool(self.names["article"] or self.names["main"])

    def push(self, name: str, mark: int) -> None:
        path = self.path()
        if name not in INLINE:
            new = Path(len(self.paths) + 1, name, path.in_article or name in ("article", "main"))
            path = self.paths.setdefault((path.number, name), new)
        self.stack.append((name, mark, path))
        self.names[name] += 1
        self.marks[mark] += 1

    def pop(self) -> str:
        name, mark, _ = self.stack.pop()
        self.names[name] -= 1
        self.marks[mark] -= 1
        return name

    def lift_marks(self) -> None:
        self.stack = [(name, PLAIN, path) for name, _, path in self.stack]
        self.marks = Counter({PLAIN: len(self.stack)})

    def close(self, names: set[str] | frozenset[str]) -> None:
        """End the innermost open element of ``names`` and what is open inside it, but not across a scope."""
        if not any(self.names[name] for name in names):
            return
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] in names:
                while len(self.stack) > i:
                    self.pop()
                return
            if self.stack[i][0] in SCOPES:
                return


def pieces(html: str) -> Iterator[tuple[Path | None, str, bool, bool]]:
    """Text of the page in order: path of blocks (None if the page marks it as no main text), text, if a block begins, if it is a link."""
    elements = OpenElements()
    at, begins, opened = 0, True, set()

    def piece(text: str) -> tuple[Path | None, str, bool, bool]:
        marked = elements.marks[LAYOUT] or elements.marks[OTHER]
        return None if marked else elements.path(), text, begins, elements.names["a"] > 0

    for tag in TOKEN.finditer(html):
        if tag.start() > at:
            yield piece(html[at : tag.start()])
            begins = False
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        begins = begins or name not in INLINE
        if tag[2]:
            if elements.names[name]:
                while elements.pop() != name:
                    pass
        elif name not in VOID:
            if name in ENDS_PARAGRAPH:
                elements.close({"p"})
            if name in ENDED_BY:
                elements.close(ENDED_BY[name])
            names = [(x[0].lower(), next(filter(None, x[1:]), "")) for x in NAMES.findall(tag[4])] if tag[4] else []
            mark = _mark(name, names, elements.inside_article())
            if name in ("article", "main"):
                if name not in opened and mark == PLAIN and not elements.marks[OTHER]:
                    opened.add(name)
                    elements.lift_marks()
                mark = PLAIN
            elements.push(name, mark)
    if at < len(html):
        yield piece(html[at:])


def _mark(name: str, names: list[tuple[str, str]], inside: bool) -> int:
    """Whether an element is marked as no main text, by its tag or role for good, or by its class or id."""
    if name in ("html", "body"):
        return PLAIN
    if name in APART or (name == "header" and not inside):
        return OTHER
    found = [(kind, value) for kind, value in names if APART_NAMES.search(value)]
    if not found:
        return PLAIN
    return OTHER if any(kind == "role" or OTHER_TEXTS.search(value) for kind, value in found) else LAYOUT


def blocks(html: str) -> list[tuple[tuple[Path, bool], str]]:
    """Place and text of each block with main text or what may be some; a place is a path and if the block is nothing but links."""
    found: list[tuple[Path | None, list[str], bool]] = []
    for path, text, begins, linked in pieces(html):
        text = unescape(text) if path else " "
        if begins or not found:
            found.append((None, [], True))
        block, parts, only_links = found[-1]
        parts.append(text)
        found[-1] = (block or path, parts, only_links and (linked or not any(map(str.isalnum, text))))
    joined = ((path, "".join(parts), only_links) for path, parts, only_links in found)
    return [((path, only_links), text) for path, text, only_links in joined if path and not text.isspace()]


def content_places(found: list[tuple[tuple[Path, bool], str]]) -> set[tuple[Path, bool]]:
    """The places that hold the main text, of (place, text) blocks: those in the article if there is one, else by their ratios."""
    inside = {place for place, _ in found if place[0].in_article}
    if inside:
        return inside
    totals: dict[tuple[Path, bool], list[int]] = {}
    for place, text in found:
        total = totals.setdefault(place, [0, 0, 0])
        total[0] += 1
        total[1] += len(text)
        total[2] += len(PUNCTUATION.findall(text))
    ratios = [(log1p(length / n), log1p(marks / n)) for n, length, marks in totals.values()]
    scores = {}
    for i, place in enumerate(totals):
        near = ratios[max(i - 1, 0) : i + 2]
        length = (ratios[i][0] + sum(x[0] for x in near) / len(near)) / 2
        marks = (ratios[i][1] + sum(x[1] for x in near) / len(near)) / 2
        scores[place] = length * (1 + marks)
    least = LEAST_SCORE * max(scores.values(), default=0)
    return {place for place, score in scores.items() if score >= least}


def main_text(html: str) -> str:
    """The article of a page as one line of text; empty if there is none."""
    found = blocks(html)
    content = content_places(found)
    marked = any(path.in_article for (path, _), _ in found)
    parts = []
    follows = under_heading = False
    for place, text in reversed(found):
        keep = place in content
        if place[0].name in HEADINGS:
            under_heading = True
            keep = keep or (follows and not marked)
        else:
            follows = keep or (follows and not under_heading)
            under_heading = False
        if keep:
            parts.append(text)
    return " ".join(" ".join(reversed(parts)).split())


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html.as_py() or "") for html in batch.column("html")]
        columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text", "n_chars"])


def extract(pages: DataFrame) -> DataFrame:
    """Main text of every page: page_id, url, text and n_chars, row by row.

    Character references are decoded, blocks joined by one space. A null or blank
    page, or one without main text, has an empty text. Other columns are not used.
    """
    rows = pages.selectExpr("cast(page_id as long) page_id", "cast(url as string) url", "cast(html as string) html")
    return rows.mapInArrow(_extracted, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract(read_table(spark, data_dir, "pages"))
