"""Main text of web pages.

A page says much about itself: menus, adverts and comment sections have elements or class names
of their own, and most articles stand in an ``article`` or ``main`` element. That decides which
blocks to keep. Pages without such an element may still hold site furniture in plain ``div``\\ s. For these,
the suffixes of all word streams of a host are grouped by their first words, as neighbours in a
suffix array are; runs of words that several pages of the host share are removed, and what is
unique to the page stays.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.words import SPACED, hashed_words, word_runs
from quarry.runtime import materialize, read_table

#: Words in a row that mark furniture if several pages of a host share them.
SHARED_WORDS = 8
#: Pages are copies of each other if they have this share of their own runs in common.
COPY_SHARE = 0.8
#: Tasks that the pages with one run of words are spread over.
SPREAD = 16

#: Elements that never hold an article's text.
FURNITURE = frozenset("aside button dialog footer form head header iframe menu nav noscript script select style svg template textarea".split())
#: Those that may hold a whole page: a form around it, or a menu whose end tag is missing.
SPANNING = frozenset(["form", "nav"])
#: Landmark roles that never do.
FURNITURE_ROLES = frozenset("alert banner complementary contentinfo dialog form navigation search".split())
#: Words in class names and ids of such elements.
FURNITURE_NAMES = frozenset("""
    ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus
    footer header masthead menu menus modal nav navbar navigation newsletter notice notices notification popup promo related
    respond share sharing sidebar social sponsor sponsored subscribe toolbar widget
""".split())
#: Those whose elements may hold small articles of their own, such as comments and teasers.
TEASER_NAMES = frozenset("ad ads advert advertisement advertising adverts comment comments disqus promo related respond social sponsor sponsored widget".split())
#: Elements that hold the article.
MAIN = frozenset(["article", "main"])
#: Elements that begin and end a block of text.
BLOCK = frozenset("""
    address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table tbody tfoot thead tr ul
""".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that part words but not blocks.
SPACING = frozenset(["br", "td", "th"])


class _Blocks(HTMLParser):
    """Collects the blocks of text outside furniture, and whether each lies in a main element.

    ``wrappers`` are the numbers of elements that are no furniture, whatever their tags and names say."""

    def __init__(self, wrappers: frozenset[int] = frozenset()):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, bool]] = []
        self.pieces: list[str] = []
        self.stack: list[tuple[str, bool, bool, int]] = []
        self.wrappers, self.elements = wrappers, 0
        #: Open elements that may be no furniture after all, because only their names say so or because they may span
        #: the page: number, and whether they may hold teasers.
        self.doubtful: list[tuple[int, bool]] = []
        #: For each main element: whether it may be a teaser, and the doubtful elements around it.
        self.mains: list[tuple[bool, list[int]]] = []
        #: Elements that may span the page, without menus that have an end.
        self.spanning: set[int] = set()
        self.open: Counter[str] = Counter()
        self.furniture = self.main = 0

    def flush(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.blocks.append((text, self.main > 0))
        self.pieces = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK:
            self.flush()
        elif tag in SPACING:
            self.pieces.append(" ")
        if tag in VOID:
            return
        own = dict(reversed(attrs))
        role = (own.get("role") or "").lower()
        main = tag in MAIN or role == "main"
        self.elements += 1
        furniture, doubtful = tag in FURNITURE or role in FURNITURE_ROLES, 0
        if self.elements in self.wrappers:
            furniture = False
        elif tag in SPANNING:
            doubtful = self.elements
            self.doubtful.append((doubtful, False))
            self.spanning.add(doubtful)
        elif not furniture and not main and tag not in ("html", "body"):
            names = FURNITURE_NAMES.intersection(re.split(r"[^a-z]+", f"{own.get('class') or ''} {own.get('id') or ''}".lower()))
            if names:
                furniture, doubtful = True, self.elements
                self.doubtful.append((doubtful, not names.isdisjoint(TEASER_NAMES)))
        if main and not furniture and self.furniture == len(self.doubtful):
            teaser = tag == "article" and role != "main" and any(t for _, t in self.doubtful)
            self.mains.append((teaser, [n for n, _ in self.doubtful]))
        self.stack.append((tag, furniture, main, doubtful))
        self.open[tag] += 1
        self.furniture += furniture
        self.main += main

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # HTML ignores the slash, except in elements without an end tag.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK:
            self.flush()
        while self.open[tag]:
            name, furniture, main, doubtful = self.stack.pop()
            if doubtful:
                self.doubtful.pop()
                if name == tag == "nav":
                    self.spanning.discard(doubtful)
                    self.mains = [(t, around) for t, around in self.mains if doubtful not in around]
            self.open[name] -= 1
            self.furniture -= furniture
            self.main -= main
            if name == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self.furniture:
            self.pieces.append(data)


def _parsed(html: str, wrappers: frozenset[int] = frozenset()) -> _Blocks:
    parser = _Blocks(wrappers)
    parser.feed(html)
    parser.close()
    parser.flush()
    return parser


def _wrappers(mains: list[tuple[bool, list[int]]]) -> frozenset[int]:
    """The doubtful elements around a page's article: a form, or layout such as "has-sidebar", not furniture."""
    around = [doubtful for teaser, doubtful in mains if not teaser]
    if not around:
        # Every article may be a teaser; the outermost ones are the page's own.
        least = min((len(doubtful) for _, doubtful in mains), default=0)
        around = [doubtful for _, doubtful in mains if len(doubtful) == least]
    return frozenset(n for doubtful in around for n in doubtful)


def page_blocks(html: str) -> tuple[list[str], bool]:
    """The blocks of a page that may be its article, and whether a main element says so."""
    parser = _parsed(html)
    if wrappers := _wrappers(parser.mains):
        parser = _parsed(html, wrappers)
    elif not parser.blocks and parser.spanning:
        parser = _parsed(html, frozenset(parser.spanning))
    main = [text for text, inside in parser.blocks if inside]
    return (main, True) if main else ([text for text, _ in parser.blocks], False)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The article of pages that mark it, and all blocks of the others, in place of the first column."""
    for batch in batches:
        texts, blocks = [], []
        for html in batch.column(0):
            found, sure = page_blocks(html.as_py() or "")
            texts.append("\n".join(found) if sure or not found else None)
            blocks.append(None if sure or not found else found)
        yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(texts, pa.string()), pa.array(blocks, pa.list_(pa.string()))],
                                         names=[*batch.schema.names[1:], "_article", "_blocks"])


def _suffix_heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first SHARED_WORDS words, hashed, of every suffix of a page's word stream."""
    for batch in batches:
        for words in hashed_words(pa.array([" ".join(b.as_py()) for b in batch.column(2)]), SPACED):
            heads, starts = word_runs(words, SHARED_WORDS)
            yield pa.RecordBatch.from_arrays([
                *(batch.column(i).slice(words.first, len(starts) - 1) for i in range(2)),
                pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(heads.view(np.int64))),
            ], names=["host", "page", "heads"])


def unique_text(blocks: list[str], shared: set[int]) -> str:
    """The blocks without the runs of words whose hashes are in ``shared``."""
    words = [b.split() for b in blocks]
    flat = next(hashed_words(pa.array([" ".join(w for b in words for w in b)]), SPACED))
    heads = word_runs(flat, SHARED_WORDS)[0].view(np.int64)
    covered = np.zeros(sum(map(len, words)) + 1, np.int64)
    for at in np.flatnonzero(np.isin(heads, np.array(list(shared), np.int64))):
        covered[at : at + SHARED_WORDS] = 1
    kept, at = [], 0
    for block in words:
        edges = np.flatnonzero(np.diff(covered[at : at + len(block)], prepend=0, append=0))
        # A shared run may end with a few words of the next block; those are no furniture yet.
        cut = [(a, b) for a, b in zip(edges[::2], edges[1::2]) if b - a >= SHARED_WORDS or b - a == len(block)]
        left = [w for i, w in enumerate(block) if not any(a <= i < b for a, b in cut)]
        at += len(block)
        if left:
            kept.append(" ".join(left))
    return "\n".join(kept)


def _remove_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [unique_text(b.as_py(), set(s.as_py())) for b, s in zip(batch.column(2), batch.column(3))]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["host", "page", "unique"])


def shared_runs(heads: DataFrame) -> DataFrame:
    """The runs of words of each page that pages with another text have too.

    ``heads`` has a row ``host, page, head`` for each run. Every run belongs to the least page that has it. A page is a copy
    of another if most runs that belong to either of the two are in both; runs that both have from a third
    page, such as a menu, don't matter."""
    heads = heads.distinct().withColumn("spread", F.pmod(F.xxhash64("page"), F.lit(SPREAD)))
    owner = heads.groupBy("host", "head").agg(F.min("page").alias("owner"), F.max("page").alias("last"))
    # A menu of a large site is on all of its pages, which must not meet in one task.
    owner = owner.withColumn("spread", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SPREAD - 1).cast("long"))))
    owned = materialize(heads.join(owner, ["host", "head", "spread"]), heads.sparkSession, "page-runs")

    common = owned.groupBy("host", "page", "owner").agg(F.count("*").alias("n"))
    own = common.where("page = owner").select("host", "page", F.col("n").alias("own"))
    pairs = common.where("page <> owner").join(own, ["host", "page"], "left").join(own.toDF("host", "owner", "owners"), ["host", "owner"])
    copies = pairs.where((F.col("n") >= COPY_SHARE * (F.col("n") + F.coalesce("own", F.lit(0)))) & (F.col("n") >= COPY_SHARE * F.col("owners")))
    family = copies.groupBy("host", "page").agg(F.min("owner").alias("family"))

    repeated = owned.where("owner <> last").join(family, ["host", "page"], "left").withColumn("family", F.coalesce("family", "page"))
    shared = repeated.groupBy("host", "head").agg(F.min("family").alias("one"), F.max("family").alias("other")).where("one <> other").select("host", "head")
    shared = shared.withColumn("spread", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SPREAD - 1).cast("long"))))
    return repeated.join(shared, ["host", "head", "spread"]).select("host", "page", "head")


def extract_main_text(pages: DataFrame, html_col: str = "html", url_col: str = "url") -> DataFrame:
    """``text`` in place of the HTML of every row: the article's blocks, one on a line.

    Character references are decoded and white space within a block is one space. Null and empty
    pages, and pages without an article, have an empty text. Pages that don't mark their article
    lose the runs of SHARED_WORDS words that other pages of their host have too; copies of a page, exact or
    nearly so, count as one page, and pages without a URL are a host of their own. A column of ``pages`` named
    ``text`` is replaced.
    """
    spark = pages.sparkSession
    kept = [c for c in pages.columns if c not in (html_col, "text")]
    host = F.lower(F.coalesce(F.regexp_extract(F.col(url_col), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))
    rows = pages.select(F.col(html_col), *(F.col(f"`{c}`") for c in kept), host.alias("_host"), F.unhex(F.sha2(F.col(html_col), 256)).alias("_page"))
    out = T.StructType([*rows.schema[1:], *T.StructType.fromDDL("_article string, _blocks array<string>")])
    parsed = materialize(rows.mapInArrow(_parse, out), spark, "page-blocks")

    open_pages = parsed.where("_blocks is not null").select(F.col("_host").alias("host"), F.col("_page").alias("page"), F.col("_blocks").alias("blocks"))
    open_pages = open_pages.dropDuplicates(["host", "page"])
    heads = open_pages.mapInArrow(_suffix_heads, "host string, page binary, heads array<bigint>").select("host", "page", F.explode("heads").alias("head"))
    by_page = shared_runs(heads).groupBy("host", "page").agg(F.collect_list("head").alias("shared"))
    cleaned = open_pages.join(by_page, ["host", "page"], "left").select("host", "page", "blocks", F.coalesce("shared", F.array().cast("array<bigint>")))
    cleaned = materialize(cleaned.mapInArrow(_remove_shared, "host string, page binary, unique string"), spark, "page-unique-text")

    joined = parsed.join(cleaned.toDF("_host", "_page", "_unique"), ["_host", "_page"], "left")
    return joined.select(*(F.col(f"`{c}`") for c in kept), F.coalesce("_article", "_unique", F.lit("")).alias("text"))


def run_page_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every stored page and its length in characters."""
    texts = extract_main_text(read_table(spark, sf_dir, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
