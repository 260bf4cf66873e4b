"""The main text of web pages, without what surrounds it.

Markup comes first: text in scripts, menus, footers, forms, adverts and the like
never counts. Then the whole host judges what is left: the token streams of its
pages form one suffix collection, and a suffix whose leading tokens also start
suffixes of many other pages is furniture. Its tokens go, all others stay.
Where ``article`` and ``main`` elements hold most of a page, only a run that
fills a whole block and stands in most articles of the host is furniture, such
as a notice in each: articles may share sentences, and versions of one article
share nearly all. Copies of a page under several addresses count as one page.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.arrays import small_batches
from larkspur.session import scratch_path

#: Tokens that must repeat in a row, and on which share of a host's different pages (two at least).
REPEATED, SHARE = 6, 0.2
#: A run of so many tokens is furniture on any host if so many different pages have it.
LONG, SOME = 20, 5
#: In articles, a block is furniture if this share of the host's different articles has it, and if all such blocks are no more than so much of the text.
MOST, LITTLE = 0.5, 0.25

MAIN, LOOSE, FURNITURE = range(3)

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|title)\b.*?(?:</\1\s*>|\Z)
    |<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<(/?)([a-z][^\s/>]*)([^>]*)>|<[!?][^>]*>|</?[a-z][^<>]*\Z""", re.S | re.I | re.X)
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_FURNITURE = frozenset("aside button dialog footer form menu nav select textarea".split())
#: Furniture that no article inside can reopen.
_NEVER_MAIN = _FURNITURE - {"form"}
#: Tags that end an open paragraph, and for list items the tags that start the next one and those that hold them.
_ENDS_PARAGRAPH = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6
header hgroup hr li main menu nav ol p pre search section summary table tbody td th tr ul""".split())
_ITEMS = {"li": (("li",), ("ul", "ol", "menu")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",))}
_HEADINGS = frozenset(f"h{i}" for i in range(1, 7))
#: Names that mark an element as furniture.
_NAMES = (r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|navigation|newsletter|notice|popup|promo|related|share|sidebar|social|"
          r"sponsored|subscribe|complementary|contentinfo)")
_PART_OF_NAME = rf"""["']?(?:[^"'>]*[\s_-])?{_NAMES}(?:["'\s_-]|$)"""
_MARKED = re.compile(rf"\b(?:class|id|role)\s*=\s*{_PART_OF_NAME}", re.I)
#: In an article, longer ids such as "related-work" are places to link to.
_MARKED_INSIDE = re.compile(rf"""\b(?:(?:class|role)\s*=\s*{_PART_OF_NAME}|id\s*=\s*(?:"{_NAMES}"|'{_NAMES}'|{_NAMES}(?:[\s/]|$)))""", re.I)


def _marked(name: str, attributes: str, inside: bool) -> bool:
    """Whether an element is furniture by its names; a heading never is."""
    return name not in _HEADINGS and bool((_MARKED_INSIDE if inside else _MARKED).search(attributes))


def page_blocks(page: str) -> list[tuple[int, str]]:
    """The blocks of text of a page in order, each with where it stands: MAIN, LOOSE or FURNITURE.

    Character references are decoded and white space is one space. An element
    that is never closed reaches to the end of the page, as does a comment,
    unless HTML lets its end tag be left out; a tag that the page breaks off in
    is no text. An article within a wrapper marked as furniture is main text if
    no other article is: names such as "with-sidebar" also mark whole layouts.
    """
    blocks: list[tuple[int, int, str]] = []
    outer: list[tuple[str, int, int, int]] = []  # what an article inside furniture has reopened
    pieces: list[str] = []
    main, shut, depth, lists, at = 0, "", 0, 0, 0  # shut: the open element that makes all in it furniture; lists: those open in it

    def end_block() -> None:
        if pieces and (text := " ".join(html.unescape("".join(pieces)).split())):
            blocks.append((FURNITURE if shut else MAIN if main else LOOSE, len(outer), text))
        pieces.clear()

    for found in _MARKUP.finditer(page):
        if found.start() > at:
            pieces.append(page[at : found.start()])
        at = found.end()
        name = (found[3] or found[6] or "").lower()
        if not name:
            continue
        if name in _INLINE and not (found[4] and _marked(name, found[4], main > 0)) and name != shut:
            continue
        if name == "br":
            pieces.append(" ")
            continue
        end_block()
        closes, attributes = bool(found[2] or found[5]), found[4] or found[7] or ""
        if shut == "p" and name != "p" * closes and name in _ENDS_PARAGRAPH:
            shut = ""
        elif shut in _ITEMS:
            items, holders = _ITEMS[shut]
            if not lists and (name in holders if closes else name in items):
                shut = ""
            elif name in holders:
                lists += -1 if closes else 1
            elif lists and name in items:
                continue
        if shut and name in ("article", "main") and not closes and shut not in _NEVER_MAIN and not _marked(name, attributes, False):
            outer.append((shut, depth, lists, main))
            shut, main = "", 1
        elif shut:
            if name == shut and not attributes.endswith("/"):
                depth += -1 if closes else 1
                shut = shut if depth else ""
        elif name in ("article", "main"):
            main = max(0, main + (-1 if closes else 1))
            if not main and outer:
                shut, depth, lists, main = outer.pop()
        elif not closes and name not in _VOID and (name in _FURNITURE or name == "header" and not main or attributes and name not in ("html", "body") and _marked(name, attributes, main > 0)):
            shut, depth, lists = name, 1, 0
    pieces.append(page[at:])
    end_block()
    least = min((level for kind, level, _ in blocks if kind == MAIN), default=0)
    return [(kind if level <= least else FURNITURE, text) for kind, level, text in blocks]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each page holds: a hash of its text, the text of its main elements, and tokens with their places.

    A place is the block's number, below 0 for furniture (-1) and main elements
    (-2 less the number). ``settled`` are pages whose main elements hold most of
    the text; only their other tokens are listed.
    """
    for batch in batches:
        rows: dict[str, list] = {"content": [], "text": [], "settled": [], "tokens": [], "places": []}
        for page in batch.column("html").to_pylist():
            blocks = page_blocks(page)
            main, loose = ([text for kind, text in blocks if kind == wanted] for wanted in (MAIN, LOOSE))
            settled = sum(t.count(" ") + 1 for t in main) >= sum(t.count(" ") + 1 for t in loose)
            words = [(w, i if kind == LOOSE else -1 if kind == FURNITURE else -2 - i) for i, (kind, text) in enumerate(blocks) if kind != MAIN or not settled for w in text.split(" ")]
            rows["content"].append(int.from_bytes(hashlib.blake2b("\n".join([*main, "", *loose]).encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True))
            rows["text"].append("\n".join(main))
            rows["settled"].append(settled)
            rows["tokens"].append([w for w, _ in words])
            rows["places"].append([i for _, i in words])
        types = [pa.int64(), pa.string(), pa.bool_(), pa.list_(pa.string()), pa.list_(pa.int32())]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "url", "host")), *(pa.array(v, t) for v, t in zip(rows.values(), types, strict=True))], names=["id", "url", "host", *rows])


def _covered(often: list[int], repeated: list[int]) -> set[int]:
    """The tokens in runs that many pages have, or that are long and some pages have."""
    gone = {at + i for at in often for i in range(REPEATED)}
    run: list[int] = []
    for at in [*sorted(repeated), -1]:
        if run and at != run[-1] + 1:
            if len(run) + REPEATED > LONG:
                gone.update(range(run[0], run[-1] + REPEATED))
            run = []
        run.append(at)
    return gone


def _unique_runs(pages: DataFrame) -> DataFrame:
    """Text of pages that are not settled: their tokens that no furniture of the host covers."""
    suffixes = pages.where(F.size("tokens") >= REPEATED).select("id", "host", "content", "settled", F.posexplode(F.transform(
        F.sequence(F.lit(1), F.size("tokens") - REPEATED + 1), lambda i: F.xxhash64("host", F.slice("tokens", i, REPEATED)))).alias("at", "lead"))
    hosts = pages.groupBy("host").agg(F.countDistinct("content").alias("pages"))
    often = F.col("n") >= F.col("pages") * SHARE
    repeated = suffixes.groupBy("host", "lead").agg(F.countDistinct("content").alias("n")).where("n > 1").join(hosts, "host").select("lead", often.alias("often"), "n").where(F.col("often") | (F.col("n") >= SOME))
    covered = suffixes.where("not settled").join(repeated, "lead").groupBy("id").agg(
        F.collect_set(F.when(F.col("often"), F.col("at"))).alias("often"), F.collect_set(F.when(F.col("n") >= SOME, F.col("at"))).alias("repeated"))
    rows = pages.where("not settled").select("id", "url", "text", "tokens", "places").join(covered, "id", "left")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for main, tokens, places, often, repeated in zip(*(batch.column(c).to_pylist() for c in ("text", "tokens", "places", "often", "repeated")), strict=True):
                gone = _covered(often or [], repeated or [])
                kept: dict[int, list[str]] = {}
                loose = 0
                for i, (token, place) in enumerate(zip(tokens, places, strict=True)):
                    if place != -1 and i not in gone:
                        kept.setdefault(place, []).append(token)
                        loose += place >= 0
                texts.append(main if main and main.count(" ") + main.count("\n") + 1 >= loose else "\n".join(" ".join(words) for words in kept.values()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(texts, pa.string())], names=["id", "url", "text"])

    return rows.mapInArrow(keep, "id long, url string, text string")


def _own_blocks(pages: DataFrame) -> DataFrame:
    """Text of settled pages: the blocks of their main elements that most articles of the host don't repeat."""
    spark = pages.sparkSession
    articles = pages.where("settled and text <> ''")
    hosts = articles.groupBy("host").agg(F.countDistinct("content").alias("pages")).where(F.col("pages") >= SOME)
    blocks = articles.select("host", "content", F.explode(F.split("text", "\n")).alias("block")).where(F.size(F.split("block", " ")) >= REPEATED)
    repeated = blocks.groupBy("host", F.xxhash64("block").alias("run")).agg(F.countDistinct("content").alias("n")).where(F.col("n") >= SOME)
    # Few blocks can stand in most articles, so this table is small, and a join that knows its size leaves the texts where they are.
    place = scratch_path(spark, "page-notices")
    repeated.join(hosts, "host").where(F.col("n") >= F.col("pages") * MOST).groupBy("host").agg(F.collect_set("run").alias("runs")).write.parquet(place)
    own = F.array_join(F.filter(F.split("text", "\n"), lambda block: ~F.array_contains("runs", F.xxhash64(block))), "\n")
    rows = pages.where("settled").join(spark.read.parquet(place), "host", "left").withColumn("own", F.when(F.col("runs").isNotNull(), own))
    return rows.select("id", "url", F.when(F.length("own") >= F.length("text") * (1 - LITTLE), F.col("own")).otherwise(F.col("text")).alias("text"))


def main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """``id``, ``url`` and ``text`` of every page, blocks joined by line ends.

    Every page is compared with the others of its host. A null or empty page
    has an empty text; pages without a URL count as one host. Ids must be unique
    and not null.
    """
    spark = pages.sparkSession
    small_batches(spark)
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^\w+://([^/?#]+)", 1)), F.lit(""))
    rows = pages.select(F.col(id_column).cast("long").alias("id"), F.col(url_column).alias("url"), F.coalesce(html_column, F.lit("")).alias("html"))
    place = scratch_path(spark, "page-blocks")
    rows.select("id", "url", host.alias("host"), "html").mapInArrow(
        _read, "id long, url string, host string, content long, text string, settled boolean, tokens array<string>, places array<int>").write.parquet(place)
    read = spark.read.parquet(place)
    return _own_blocks(read).unionByName(_unique_runs(read))


def article_text(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of all ``pages``."""
    return main_text(spark.read.parquet(f"{tables}/pages.parquet")).select(
        F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))
