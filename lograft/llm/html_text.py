"""Main text of web pages: the best-scoring contiguous region of words and tags.

A page is read as a row of text blocks with tags between them.  Words score one
each, and every tag costs something: a tag that lies at the border or outside
of the articles of labelled pages costs more, by the logarithm of its odds.  One scan
finds the region with the largest sum.  Pages that mark their article with an ``article`` element serve as labelled ones.

Elements that are never part of an article (menus, page headers and footers,
sidebars, notices, adverts, forms, comments of readers, scripts) are left out
by their name, role, class or id, also inside the region.  Where a name only
hints at one of these (``has-sidebar``, ``related-work``), its tags cost more and
the text stays.  A form or the like that holds nearly all text of a page wraps
the article, and is read as if it were not there.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lograft.llm.storage import ship_package

#: What any tag costs, in words.
TAG_COST = 0.1
#: What a tag costs more for each factor of e that it is found outside articles rather than inside.
ODDS_COST = 6.0
#: What the tags of an element cost more, in words, if its name hints at something outside articles.
NAME_COST = 5.0
#: An element wraps the article if the text within scores so many times as much as the text around it.
WRAPS = 4.0
LEVELS = 8

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|iframe|template|svg|select|object|canvas|math)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|</?[a-z!?][^>]*>", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+")
#: Tags that do not end a line of text.
INLINE = frozenset("a abbr b bdi bdo big cite code del dfn em font i ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
LEFT_OUT_ELEMENTS = frozenset("nav header footer aside form menu dialog button fieldset".split())
#: Parts of class, id and role names of elements outside an article's text.
LEFT_OUT_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer form masthead menu modal nav navbar navigation newsletter notice "
    "notices pagination popup promo promoted promotion related reply replies respond share sharing sidebar social "
    "sponsor sponsored subscribe toolbar widget".split())
#: With one of these in its name, a header belongs to the article and has its title.
ARTICLE_NAMES = frozenset("article content entry post section story".split())
#: Parts of names that say where or how something is shown, not what it is.
LAYOUT_NAMES = ARTICLE_NAMES | frozenset(
    "area articles bar block blog bottom box button buttons center column container group inner item items left link "
    "links list main outer page panel posts primary right row secondary site slot stories top unit wrap wrapper".split())
#: Elements, and names of elements, that can also lie around a whole page.
WRAPPERS = frozenset("form fieldset dialog modal popup sidebar widget".split())
#: Elements that hold the whole article, whatever their names say; a left-out element does not reach across them.
WHOLE = frozenset("html body main article".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Open elements that end, without a closing tag, where the given one starts.
ENDED_BY = {name: frozenset(["p"]) for name in (
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr "
    "main menu nav ol p pre section table ul").split()} | {
        "li": frozenset(["p", "li"]), "dt": frozenset(["p", "dt", "dd"]), "dd": frozenset(["p", "dt", "dd"]),
        "td": frozenset(["p", "td", "th"]), "th": frozenset(["p", "td", "th"]), "tr": frozenset(["p", "td", "th", "tr"])}
#: Stands among the tags of a block for a name that hints at something outside articles.
HINT = "?"
#: Levels of elements that are left out: those that can wrap a page, and those that cannot.
WRAPPER, OUTSIDE = 1, 1 << 20

Block = tuple[str, list[tuple[str, int]], bool, int]


def _left_out(name: str, attributes: str, in_article: bool) -> tuple[int, bool]:
    """By how many levels an element is left out, 0 if it stays, and whether its name hints at such an element."""
    if name in WHOLE or name in VOID:
        return 0, False
    if name in LEFT_OUT_ELEMENTS and not (name == "header" and in_article):  # an article's own header has its title
        return WRAPPER if name in WRAPPERS else OUTSIDE, True
    level, hint = 0, False
    for value in _NAMES.findall(attributes) if name not in LEFT_OUT_ELEMENTS else ():
        for word in value.strip("\"'").split():
            parts = {part.lower() for part in _NAME_PARTS.findall(word)}
            listed = parts & LEFT_OUT_NAMES
            if "header" in parts and not in_article and not parts & ARTICLE_NAMES:
                listed.add("header")
            if listed:
                hint = True
                if parts <= listed | LAYOUT_NAMES:
                    level = max(level, WRAPPER if listed <= WRAPPERS else OUTSIDE)
    return level, hint


def _ends(page: str) -> tuple[int, int]:
    """Where the last tag can end, and where the text after it ends: no tag begins after the last ``>``."""
    last = page.rfind(">") + 1
    comment = page.find("<!--", last)
    return last, len(page) if comment < 0 else comment


def _is_open(token: str, element: str | None) -> bool:
    """Whether a comment, or an element whose content is no text, lacks its end."""
    if element:
        return not re.search(rf"</{element}\s*>\Z", token, re.I)
    return token.startswith("<!--") and not (token.endswith("-->") and len(token) > 6)


def blocks(page: str) -> Iterator[Block]:
    """Text blocks in page order: the text, the tags before it, whether an article element is open, and the level.

    The level is 0 for text outside of all left-out elements.  Each block-level tag has its own level;
    closing tags are given as ``/name``.
    """
    text: list[str] = []
    tags: list[tuple[str, int]] = []
    opened: list[tuple[str, int, bool]] = []  # name, level and hint of the open elements
    places: dict[str, list[int]] = {}  # where in ``opened`` each name is
    at, inside = 0, 0

    def level() -> int:
        return opened[-1][1] if opened else 0

    def finished() -> Iterator[Block]:
        nonlocal text, tags
        line = " ".join(html.unescape("".join(text)).split())
        text = []
        if line:
            yield line, tags, inside > 0, level()
            tags = []

    def end() -> None:
        name, its_level, hint = opened.pop()
        places[name].pop()
        if hint:
            tags.append((HINT, its_level))

    last_tag_end, text_end = _ends(page)
    for token in _TOKEN.finditer(page, 0, last_tag_end):
        if token.end() == last_tag_end and _is_open(token[0], token[1]):
            text_end = last_tag_end
        text.append(page[at:token.start()])
        at = token.end()
        if not token["name"]:
            continue
        name, closes = token["name"].lower(), bool(token["close"])
        left, hint = (0, False) if closes or name in INLINE and not token["attributes"] else _left_out(
            name, token["attributes"], inside > 0)
        # Inline elements count only where they are left out, or lie in one of the same name that is.
        if name in INLINE and not left and not places.get(name):
            continue
        yield from finished()
        if closes:
            if name not in INLINE:
                tags.append(("/" + name, level() if not places.get(name) else opened[places[name][-1]][1]))
            # A closing tag inside an article does not end what lies around the article.
            if places.get(name) and (name in WHOLE or places[name][-1] > max(
                    (places[w][-1] for w in WHOLE if places.get(w)), default=-1)):
                for _ in range(len(opened) - places[name][-1]):
                    end()
        else:
            while opened and opened[-1][0] in ENDED_BY.get(name, ()):
                end()
            its_level = 0 if name in WHOLE else level() + left
            if name not in INLINE:
                tags.append((name, its_level))
            if hint:
                tags.append((HINT, its_level))
            if name not in VOID:
                places.setdefault(name, []).append(len(opened))
                opened.append((name, its_level, hint))
        if name == "article":
            inside = max(0, inside + (-1 if closes else 1))
    text.append(page[at:text_end])
    yield from finished()


def up_to(level: int, found: list[Block]) -> Iterator[tuple[str, list[str], bool]]:
    """The blocks of up to a level, each with the tags of up to that level before it."""
    tags: list[str] = []
    for text, between, inside, its_level in found:
        tags += [tag for tag, tag_level in between if tag_level <= level]
        if its_level <= level:
            yield text, tags, inside
            tags = []


def _best_region(found: list[tuple[str, list[str], bool]], costs: dict[str, float]) -> tuple[float, str]:
    best, best_span, total, start = 0.0, (0, 0), 0.0, 0
    for i, (text, tags, _) in enumerate(found):
        total -= sum(NAME_COST if tag == HINT else costs.get(tag, TAG_COST) for tag in tags)
        if total <= 0:
            total, start = 0.0, i
        total += text.count(" ") + 1
        if total > best or total == best and start == best_span[0]:
            best, best_span = total, (start, i + 1)
    return best, " ".join(text for text, _, _ in found[slice(*best_span)])


def main_text(page: str | None, costs: dict[str, float]) -> str:
    """The text of the best region, its blocks joined by spaces; empty for a null page or one without text.

    Among equal regions the first is taken, and the longest of those that start there.
    Beyond ``LEVELS`` levels of wrapping elements, only those are tried that double the text.
    """
    found = list(blocks(page or ""))
    best, chosen, tried, read = 0.0, "", 0, 0
    sizes: Counter[int] = Counter()
    for text, *_, level in found:
        sizes[level] += len(text)
    for level, size in zip(sorted(sizes), accumulate(sizes[level] for level in sorted(sizes))):
        if best and level >= OUTSIDE:
            break
        if tried >= LEVELS and size < 2 * read:
            continue
        tried, read = tried + 1, size
        score, text = _best_region(list(up_to(level, found)), costs)
        if score > WRAPS * best:
            best, chosen = score, text
    return chosen


def learn_tag_costs(pages: DataFrame, sample: int = 1000) -> dict[str, float]:
    """Cost of each block-level tag, from about ``sample`` of ``pages(page_id, html)`` that mark their article."""
    ship_package(pages.sparkSession)
    labelled = pages.select("page_id", "html").where(F.col("html").rlike("(?i)<article[ >]"))
    share = min(1.0, sample / max(1, pages.count()))
    chosen = labelled.where(F.pmod(F.xxhash64("page_id"), F.lit(1 << 31)) < int(share * (1 << 31)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[tuple[str, bool]] = Counter()
        for batch in batches:
            for page in batch.column(0):
                before = False
                for _, tags, inside in up_to(0, list(blocks(page.as_py()))):
                    seen.update((tag, before and inside and tag.strip("/") != "article") for tag in tags if tag != HINT)
                    before = inside
        rows = [(tag, within, n) for (tag, within), n in seen.items()]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(
            (pa.string(), pa.bool_(), pa.int64()))], ["tag", "within", "n"])

    counts: dict[str, list[int]] = {}
    # One row per tag name.
    for row in chosen.select("html").mapInArrow(count, "tag string, within boolean, n bigint").groupBy(
            "tag", "within").agg(F.sum("n").alias("n")).collect():
        counts.setdefault(row.tag, [1, 1])[row.within] += row.n
    return {tag: TAG_COST + ODDS_COST * max(0.0, math.log(outside / within)) for tag, (outside, within) in counts.items()}


def extract(pages: DataFrame, costs: dict[str, float]) -> DataFrame:
    """``(page_id, url, text)`` for each row of ``pages(page_id, url, html, ...)``.

    A null page has an empty text.  Pages of any length are read whole, in time that grows with their
    length; other columns are ignored.
    """
    ship_package(pages.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = pa.array([main_text(page.as_py(), costs) for page in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), text], ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), "html").mapInArrow(
        run, "page_id bigint, url string, text string")
