"""Extract the article from web pages, with a template deduced from pages of the same host.

Every tag and every block of text is a token. A token's occurrence vector says
how often it stands on each page of a host. Tokens that share a vector form an
equivalence class; a class of two or more tokens that covers most pages of a
host (three at least) belongs to its template. Vectors are never gathered:
each is folded into one number as pages are counted, so a host with most of all
pages is no burden.

Tokens that stand once on a page put the template in order, and each page is cut
into slots where its tokens follow that order. Classes that repeat on a page,
such as the items of a list, are nested in the slots. What the template holds is
left out of the text; headings inside an article stay, since many articles share
them. Slots of nothing but links are menus. An ``article`` or ``main`` marks the
slots to read, unless the others hold more than twice its text, as beside a
teaser. Pages that are copies of one another look like a template, so where it
would take most of an article, the article is kept whole.

On all pages, elements that by their name or class are menus, headers, footers,
sidebars, notices, adverts, forms or reader comments are left out. A form around
the whole page is none of these, and an article inside such an element is read
where the page has no other.

White space inside a block becomes one space, blocks are joined by a line
break, and character references are decoded. Null or empty pages give an empty
text. Pages without a URL share one host. Repeated pages are each extracted.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcensus.llm.url_filter import host_of
from cellcensus.sources.tables import read_table

LEAST_PAGES = 3
#: Parts that the pages of every host are dealt to, so that one host's pages don't meet in one task.
SPREAD = 16

TOKEN = re.compile(
    r"""(?is)<!--.*?(?:-->|\Z)|<(script|style|title|textarea|noscript|template|iframe|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*+)>|<[!?/][^>]*>"""
)
LABEL = re.compile(r"""(?is)\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ASIDE = frozenset("nav footer aside form button select dialog menu head".split())
#: Elements that end an open one of these names, as far as the nearest element of the second set.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
    "tr": ({"tr"}, {"table"}),
    "option": ({"option"}, {"select"}),
}

#: Words that name set-aside elements, and words that such names are completed with.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion menu nav navbar navigation breadcrumb"
    " breadcrumbs sidebar footer comment comments disqus cookie cookies consent notice newsletter popup modal share sharing social"
    " related contentinfo complementary".split()
)
NAME_PARTS = frozenset(
    "site page main global primary secondary top bottom left right inner outer box list item items wrapper wrap container section area"
    " bar block button buttons link links icons widget slot unit form signup thread user reader post posts article articles story"
    " stories news content text title header body row col column group panel media tools the".split()
)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")


def _is_aside(labels: str) -> bool:
    """Whether one of the names says what the element is; names like ``has-sidebar`` or ``social-history`` don't."""
    for label in labels.split():
        parts = {part.lower() for part in NAME_PART.findall(label) if not part.isdigit()}
        if parts & ASIDE_WORDS and parts <= ASIDE_WORDS | NAME_PARTS:
            return True
    return False


class Piece(NamedTuple):
    """A tag, or a block of text outside set-aside elements."""

    token: int
    text: str | None = None
    article: bool = False
    heading: bool = False
    linked: bool = False


class _Open(NamedTuple):
    name: str
    hidden: bool = False
    article: bool = False
    enclosed: bool = False  # the article is inside a set-aside element
    heading: bool = False


def _token(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "surrogatepass")) - 2**63


def read_pieces(page: str | None) -> list[Piece]:
    """The tags and visible blocks of a page in order."""
    pieces: list[tuple[Piece, bool]] = []
    parts: list[str] = []
    stack = [_Open("")]
    unlinked = False
    page = page or ""

    def finish() -> None:
        nonlocal unlinked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            top = stack[-1]
            pieces.append((Piece(_token(text), text, top.article, top.heading, not unlinked), top.enclosed))
        parts.clear()
        unlinked = False

    def add(text: str) -> None:
        nonlocal unlinked
        if stack[-1].name == "head" and text.strip():
            stack.pop()  # text ends the head, whose end tag is optional
        if not stack[-1].hidden:
            parts.append(text)
            unlinked = unlinked or bool(text.strip()) and all(e.name != "a" for e in stack)

    at = 0
    for match in TOKEN.finditer(page):
        add(page[at:match.start()])
        at = match.end()
        name = (match[3] or "").lower()
        if not name:
            continue
        if name not in INLINE and name not in VOID or name == "hr":
            finish()
        elif name == "br":
            parts.append(" ")
        if match[2]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].name == name), None)
            if depth is not None:
                del stack[depth:]
            continue
        labels = " ".join(filter(None, (part for label in LABEL.findall(match[4]) for part in label)))
        pieces.append((Piece(_token(f"<{name} {labels}>")), False))
        if name in VOID:
            continue
        if stack[-1].name == "head":
            stack.pop()  # so does any element that has no place there
        if name not in INLINE:
            # A new block ends an open paragraph.
            depth = len(stack) - 1
            while stack[depth].name in INLINE:
                depth -= 1
            if stack[depth].name == "p":
                del stack[depth:]
        if name in ENDS:
            ended, within = ENDS[name]
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].name in within:
                    break
                if stack[depth].name in ended:
                    del stack[depth:]
                    break
        top = stack[-1]
        holds_page = name == "form" and top.name in ("", "html", "body")
        aside = name in ASIDE and not holds_page or (name == "header" and not top.article) or (
            name not in ("html", "body", "article", "main") and _is_aside(labels)
        )
        starts = name in ("article", "main") and not top.article
        stack.append(_Open(name, top.hidden and not starts or aside, top.article or starts,
                           top.enclosed or top.hidden and starts, top.heading or name in HEADINGS))
    add(page[at:])
    finish()
    if any(piece.article and not enclosed for piece, enclosed in pieces):
        return [piece for piece, enclosed in pieces if not enclosed]
    return [piece for piece, _ in pieces]


def host_templates(pages: DataFrame) -> DataFrame:
    """``host, ordered, nested``: each host's template, from ``pages(page_id, host, html)``.

    ``ordered`` holds the tokens that stand once on a page, in page order, and
    ``nested`` those that repeat.
    """
    fields = ("host", "token", "n", "place", "page")
    schema = pa.schema([("host", pa.int64()), ("token", pa.int64()), ("n", pa.int32()), ("place", pa.float32()), ("page", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: tuple[list, ...] = ([], [], [], [], [])
            for host, page in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
                pieces, counts, places = read_pieces(page), {}, {}
                for place, piece in enumerate(pieces):
                    counts[piece.token] = counts.get(piece.token, 0) + 1
                    places.setdefault(piece.token, place / len(pieces))
                # A row without a token counts the page.
                for column, values in zip(columns, (
                    [host] * (len(counts) + 1), [*counts, None], [*counts.values(), 1], [*places.values(), 0.0],
                    [_token(page or "")] * (len(counts) + 1),
                )):
                    column.extend(values)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], names=list(fields))

    counts = pages.select("host", "html").mapInArrow(count, "host long, token long, n int, place float, page long")
    # Halves of hashes can be summed without overflow, in any order.
    vector = F.sum(F.shiftright(F.xxhash64("page", "n"), 31)).alias("vector")
    tokens = counts.groupBy("host", "token").agg(
        vector, F.count(F.lit(1)).alias("pages"), F.max("n").alias("most"), F.avg("place").alias("place"))
    sizes = tokens.where("token is null").select("host", F.col("pages").alias("_all"))
    classes = tokens.where("token is not null").where(F.col("pages") >= LEAST_PAGES).join(sizes, "host").where(
        F.col("pages") * 2 > F.col("_all")
    ).groupBy("host", "vector", "pages").agg(F.collect_list(F.struct("place", "token", "most")).alias("members"))
    # Tokens on most pages of a host: at most twice as many as an average page has.
    members = classes.where(F.size("members") > 1).groupBy("host").agg(
        F.array_sort(F.flatten(F.collect_list("members"))).alias("members"))
    return members.select(
        "host", F.filter("members", lambda m: m["most"] == 1)["token"].alias("ordered"),
        F.filter("members", lambda m: m["most"] > 1)["token"].alias("nested"),
    )


def in_order(places: Sequence[int]) -> set[int]:
    """Indexes of a longest strictly rising selection of ``places``; negative ones never belong to it."""
    ends: list[int] = []
    last: list[int] = []
    before = {}
    for i, place in enumerate(places):
        if place >= 0:
            at = bisect_left(ends, place)
            ends[at:at + 1] = [place]
            last[at:at + 1] = [i]
            before[i] = last[at - 1] if at else None
    chosen, i = set(), last[-1] if last else None
    while i is not None:
        chosen.add(i)
        i = before[i]
    return chosen


def _length(pieces: list[Piece]) -> int:
    return sum(len(piece.text or "") for piece in pieces)


def article_text(page: str | None, ordered: Sequence[int] = (), nested: Sequence[int] = ()) -> str:
    """The text in the slots that the template leaves on the page."""
    pieces = read_pieces(page)
    rank, repeated = {token: i for i, token in enumerate(ordered)}, set(nested)
    separators = in_order([rank.get(piece.token, -1) for piece in pieces])
    slots: list[list[Piece]] = [[]]
    for i, piece in enumerate(pieces):
        if i in separators and not piece.article:
            slots.append([])
        known = i in separators or piece.token in repeated
        if piece.text and (not known or piece.article and piece.heading):
            slots[-1].append(piece)
    # The first slot is the whole page where there is no template.
    menus = [len(slots) > 1 and len(slot) > 1 and all(p.linked and not p.article for p in slot) for slot in slots]
    left = [piece for slot, menu in zip(slots, menus) if not menu for piece in slot]
    blocks = [piece for piece in pieces if piece.text]
    article = [piece for piece in blocks if piece.article]
    inside = [piece for piece in left if piece.article]
    outside = [piece for piece in left if not piece.article]
    if 2 * _length(inside) < _length(article):
        inside = article  # a copy of other pages
    if article and _length(outside) <= 2 * _length(inside):
        chosen = inside
    else:
        chosen = left or blocks
    return "\n".join(piece.text or "" for piece in chosen)


def extract_articles(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages(page_id, url, html)``."""
    @F.pandas_udf("string")
    def extract(texts: pd.Series, ordered: pd.Series, nested: pd.Series) -> pd.Series:
        return pd.Series([
            article_text(text, () if first is None else first, () if second is None else second)
            for text, first, second in zip(texts, ordered, nested)
        ], dtype=object)

    hosted = pages.select("page_id", "url", "html", F.xxhash64(host_of(F.col("url"))).alias("host"))
    templates = host_templates(hosted).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    dealt = hosted.withColumn("part", F.pmod(F.xxhash64("page_id", "url"), F.lit(SPREAD)).cast("int"))
    return dealt.join(templates, ["host", "part"], "left").select(
        "page_id", "url", extract("html", "ordered", "nested").alias("text")
    ).withColumn("n_chars", F.length("text").cast("long"))


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every stored page."""
    return extract_articles(read_table(spark, root, "pages"))
