"""Main text of web pages, from the page part that the pages of a host agree on.

Every page scores its containers by the text that stands in their blocks, and widens the best one to the whole article.
The winners vote, by host, on a path of tags and classes without numbers; then each page is read again inside that path (or in its own winner where it has none).
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ridedemand.llm.common import table
from ridedemand.shipping import ship_by_value

ship_by_value(__name__)

#: A comment, an element whose content is never text, a tag with its attributes, or a declaration.  A quote opens a value only after "=".
ATTRIBUTES = r"""(?>[^>=]+|=\s*(?:"[^"]*"|'[^']*'|[^\s>"'][^\s>]*)?)*+"""
TOKEN = re.compile(rf"<!--.*?(?:-->|$)|<(script|style|noscript|template|textarea|svg|iframe|button|select)\b.*?(?:</\1\s*>|$)|<(/?)([a-zA-Z][\w:-]*)({ATTRIBUTES})>|<[!?][^>]*>", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
CONTAINERS = frozenset("html body main article section div table tbody td ul ol dl nav header footer aside form head figure".split())
BLOCKS = CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr th blockquote pre hr title figcaption address".split())
SIDE_TAGS = frozenset("head nav header footer aside form".split())
#: Blocks that end where the next block (or the next of their kind) begins, also without an end tag.
TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6".split())
ITEMS = frozenset("li dt dd tr th".split())
#: Class names of side parts.  Every word of a name must be one of these or only say where or what kind of box it is.
SIDE_WORD = r"(?:ads?|advert[a-z]*|sponsor[a-z]*|promo[a-z]*|banner|sidebar|side|menu|nav[a-z]*|breadcrumbs?|header|footer|cookies?|consent|notice|popup|modal|comments?|disqus|respond|related|share|social|subscribe|newsletter|widget)"
PLACE = r"(?:site|global|top|bottom|left|right|primary|secondary|area|bar|block|box|buttons?|container|form|links?|list|posts?|section|slot|thread|wrap(?:per)?|\d+)"
SIDE_NAME = re.compile(rf"(?:{PLACE}[_-]+)*{SIDE_WORD}\d*(?:[_-]+(?:{SIDE_WORD}|{PLACE})\d*)*", re.I)
#: Names that mark the head of an article inside it, and of the page elsewhere.
HEAD_NAME = re.compile(rf"(?:{PLACE}[_-]+)*header\d*(?:[_-]+{PLACE})*", re.I)
MAIN_TAGS = frozenset("html body main article".split())

#: Parts that the pages of one host are dealt into.
SHARES = 64

Block = tuple[tuple[str, ...], str, int]


def is_side(tag: str, names: list[str], around: set[str]) -> bool:
    """Whether a part is a menu, footer, advert or the like, by its tag or names; an article's own header is none."""
    if tag in MAIN_TAGS:
        return tag == "article" and any(re.fullmatch(r"(?:user-?)?comments?(?:-.*)?", n, re.I) for n in names)
    if not around.isdisjoint(("article", "main")):
        tag, names = tag.replace("header", "div"), [n for n in names if not HEAD_NAME.fullmatch(n)]
    return tag in SIDE_TAGS or any(map(SIDE_NAME.fullmatch, names))


def blocks(html: str) -> list[Block]:
    """(container path, text, characters in links) of each text block outside side parts, in page order.

    A form around the whole page is no side part: it stays where no text, or no title and article, stands outside it.
    """
    stack: list[tuple[str, str, int]] = []
    side: dict[int, str] = {}  # tags of the numbered parts that look like side parts
    found: list[tuple[tuple[tuple[str, str, int], ...], str, int, bool]] = []
    text, linked, in_link, at, opened, title = [], 0, False, 0, 0, False

    def block() -> None:
        words = " ".join(unescape("".join(text)).split())
        if words and not any(s[0] == "head" for s in stack):
            found.append((tuple(stack), words, linked, title or any(s[0] in ("article", "main") for s in stack)))

    for m in TOKEN.finditer(html):
        if m.start() > at:
            text.append(html[at:m.start()])
            linked += (m.start() - at) * in_link
        at = m.end()
        tag = (m[3] or "").lower()
        if tag == "br":
            text.append(" ")
        elif tag == "a":
            in_link = not m[2]
        elif tag in BLOCKS:
            block()
            text, linked, title = [], 0, tag == "h1" and not m[2]
            if m[2]:
                if any(s[0] == tag for s in stack):
                    while stack.pop()[0] != tag:
                        pass
                continue
            while stack and (stack[-1][0] in TEXT_BLOCKS or stack[-1][0] == "head" and tag != "title" or stack[-1][0] in ITEMS and tag in ITEMS):
                stack.pop()  # its end tag may be left out
            names = " ".join(filter(None, (x for g in NAMES.findall(m[4]) for x in g))).split()
            aside = is_side(tag, names, {s[0] for s in stack})
            if tag in CONTAINERS or aside and tag != "hr":
                opened += 1
                stack.append((tag, ".".join([tag, *sorted({re.sub(r"\d+", "", n).lower() for n in names})]), opened))
                if aside:
                    side[opened] = tag
    text.append(html[at:])
    block()
    parts = [{s[2] for s in b[0] if s[2] in side} for b in found]
    outside = [b for b, p in zip(found, parts) if not p and len(b[1]) > b[2]]
    if not any(b[3] for b in outside):
        for b, p in zip(found, parts):
            if (b[3] or not outside) and all(side.get(n) in ("form", None) for n in p):
                for n in p:
                    side.pop(n, None)
    return [(tuple(s[1] for s in b[0]), b[1], b[2]) for b in found if not any(s[2] in side for s in b[0])]


def whole(path: tuple[str, ...], found: list[Block]) -> tuple[str, ...]:
    """The path, or the outermost part around it that adds text of the same article, such as a title above sections.

    Around an article, and in the body itself, only text that stands in no part of its own counts as added.
    """
    tags = [p.split(".")[0] for p in path]
    best = len(path)
    for n in range(len(path) - 1, 0, -1):
        in_article = not {"article", "main"}.isdisjoint(tags[n:])
        if tags[n - 1] == "html" or tags[n - 1] == "body" and in_article:
            break
        direct = in_article or tags[n - 1] == "body"
        if any(len(words) > linked and p[:n] == path[:n] and (len(p) == n if direct else p[:best] != path[:best]) for p, words, linked in found):
            best = n
    return path[:best]


def best_container(found: list[Block]) -> tuple[str, float]:
    """Path and score of the container with most text outside links; half of a block's score goes one level up."""
    scores: dict[tuple[str, ...], float] = defaultdict(float)
    for path, text, linked in found:
        for up in range(2):
            if len(path) > up:
                scores[path[: len(path) - up]] += (len(text) - 2 * linked) / 2**up
    path = max(scores, key=lambda p: (scores[p], -len(p), p), default=())
    return ">".join(whole(path, found)), float(scores.get(path, 0.0))


def host(url: str | None) -> str:
    """Host of a URL in lower case, without www. (empty for none)."""
    return re.sub(r"^(?:\w+:)?//(?:[^/@]*@)?(?:www\.)?([^/:?#]*).*", r"\1", (url or "").lower(), flags=re.S)


def article(html: str, path: str | None) -> str:
    """Blocks inside the voted path, or inside the page's own best container where the path holds none."""
    found = blocks(html)
    for wanted in (path, best_container(found)[0]):
        steps = whole(tuple(wanted.split(">")), found) if wanted else ()
        inside = [text for p, text, _ in found if p[: len(steps)] == steps]
        if wanted and inside:
            return "\n\n".join(inside)
    return "\n\n".join(text for _, text, _ in found)


def extract_articles(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every row of pages, also repeated ones; text is empty for a null or empty page."""

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            won = [best_container(blocks(h or "")) for h in b["html"]]
            yield pd.DataFrame({"host": [host(u) for u in b["url"]], "path": [p for p, _ in won], "score": [s for _, s in won]})

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield b[["page_id", "url"]].assign(text=[article(h or "", p) for h, p in zip(b["html"], b["path"])])

    rows = pages.select("page_id", "url", "html")
    votes = rows.select("url", "html").mapInPandas(vote, "host string, path string, score double")
    votes = votes.where("path <> ''").groupBy("host", "path").agg(F.count("*").alias("votes"), F.sum("score").alias("score"))
    first = W.partitionBy("host").orderBy(F.desc("votes"), F.desc("score"), "path")
    winners = votes.withColumn("rank", F.row_number().over(first)).where("rank = 1").select("host", "path")
    # A host with very many pages is spread over all of its copies of the winner.
    winners = winners.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    site = F.regexp_replace(F.lower(F.coalesce("url", F.lit(""))), r"(?s)^(?:\w+:)?//(?:[^/@]*@)?(?:www\.)?([^/:?#]*).*", "$1")
    share = F.pmod(F.xxhash64("page_id", "url", "html"), F.lit(SHARES)).cast("int")
    return rows.withColumns({"host": site, "share": share}).join(winners, ["host", "share"], "left").select(
        "page_id", "url", "html", "path").mapInPandas(read, "page_id long, url string, text string")


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page with its length."""
    return extract_articles(table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
