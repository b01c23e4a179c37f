"""The main text of web pages, without what the pages of a site have in common.

Pages are cut into blocks of text.  All pages of a host are ordered by URL path, each is aligned with
the nearest one before and after it by their longest common subsequence of blocks, and shared blocks
go.  Where markup says what a block is, it has the last word: ``article`` and ``main`` hold the text,
menus, footers, forms and the like do not.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.llm.scratch import stored
from cinder.operators.ordering import sorted_index
from cinder.sources.tables import read_table

# Elements that hold the main text.
MAIN = frozenset(["article", "main"])
# Elements that never do.  A header belongs to the text only inside of it.
ASIDE = frozenset("""aside audio button canvas datalist dialog embed footer form head iframe input math menu nav noscript
    object script search select style svg template textarea title video""".split())
# Parts of class names, ids and roles by which authors mark the same things.
ASIDE_NAMES = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent contentinfo
    cookie cookies disqus footer menu modal nav navbar navigation newsletter notice popup promo related sharing sidebar
    social sponsor sponsored subscribe widget""".split())
# Elements within a line of text; all others start a new block.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp
    small span strike strong sub sup time tt u var wbr""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Comments, elements whose content is not markup, tags, declarations; each may be cut off by the page's end.
_MARKUP = re.compile(r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    |<(?P<raw>script|style|textarea|title|iframe|xmp)(?=[\s/>]).*?(?:</(?P=raw)(?=[\s/>])[^>]*(?:>|\Z)|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)
        (?P<attributes>(?:[^>"'=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))|["'=])*+)(?:>|\Z)
    |<[!?/][^>]*(?:>|\Z)""", re.S | re.I | re.X)
_NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)(?:hidden(?=[\s/=]|$)|aria-hidden\s*=\s*["']?true)""", re.I)
_NAME = re.compile(r"[a-z]+")
# Pages one task aligns, and cells of an alignment table kept at once.
PAGES, CELLS = 256, 1 << 27


class _Blocks:
    """A page's blocks in order, ``every``; of them, ``main`` from inside its text elements and ``other`` from unmarked places."""

    def __init__(self, page: str):
        self.every, self.main, self.other, self.has_main = [], [], [], False
        self._open, self._counts, self._inside, self._aside, self._text = [], Counter(), 0, 0, []
        done = 0
        for found in _MARKUP.finditer(page):
            self._add(page[done: found.start()])
            done = found.end()
            tag = (found["tag"] or "").lower()
            if found["end"]:
                self._end(tag)
            elif tag:
                self._start(tag, found["attributes"])
        self._add(page[done:])
        self._end_block()

    def _add(self, text: str) -> None:
        if text and not self._aside:
            self._text.append(unescape(text))

    def _end_block(self) -> None:
        if self._text:
            text = " ".join("".join(self._text).split())
            if text:
                self.every.append(text)
                (self.main if self._inside else self.other).append(text)
            self._text = []

    def _is_aside(self, tag: str, attributes: str) -> bool:
        if tag in ASIDE or (tag == "header" and not self._inside):
            return True
        if not attributes or tag in MAIN or tag in ("html", "body"):
            return False
        return bool(_HIDDEN.search(attributes)) or any(
            not ASIDE_NAMES.isdisjoint(_NAME.findall(names.lower())) for names in _NAMED.findall(attributes))

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._add(" ")
        elif tag not in INLINE:
            self._end_block()
            if self._open and self._open[-1][0] == "p":
                self._pop()
        if tag in VOID or (attributes.endswith("/") and tag in ("svg", "math")):
            return
        aside = self._is_aside(tag, attributes)
        # Other inline elements, paragraphs and list items change nothing and are often left open.
        if aside or not (tag in INLINE or tag in ("p", "li")):
            self._open.append((tag, aside))
            self._counts[tag] += 1
            self._aside += aside
            self._inside += tag in MAIN
            self.has_main |= tag in MAIN and not self._aside

    def _pop(self) -> str:
        tag, aside = self._open.pop()
        self._counts[tag] -= 1
        self._aside -= aside
        self._inside -= tag in MAIN
        return tag

    def _end(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        # A stray end tag inside the text does not end the text.
        while self._counts[tag] and (self._open[-1][0] == tag or self._open[-1][0] not in MAIN):
            if self._pop() == tag:
                break


def page_blocks(page: str) -> tuple[list[str], bool, list[str]]:
    """The blocks of a page that may be its text, whether its markup says that they are, and all to compare with other pages."""
    found = _Blocks(page)
    return (found.main, True, found.every) if found.has_main else (found.other, False, found.other)


def shared(one: list[int], other: list[int]) -> tuple[list[int], list[int]]:
    """Places of a longest common subsequence in both lists.

    Rows of the usual table are kept as bits of whole numbers; long lists are halved first, so that
    memory stays bounded (Hirschberg's division).
    """
    if not one or not other:
        return [], []
    if len(one) > 1 and len(one) * len(other) > CELLS:
        half = len(one) // 2
        before = _lengths(_rows(one[:half], other, last=True)[-1], len(other))
        after = _lengths(_rows(one[half:][::-1], other[::-1], last=True)[-1], len(other))[::-1]
        cut = int(np.argmax(before + after))
        a, b = shared(one[:half], other[:cut])
        c, d = shared(one[half:], other[cut:])
        return a + [half + x for x in c], b + [cut + x for x in d]
    rows, i, j, a, b = _rows(one, other), len(one), len(other), [], []
    while i and j:
        if rows[i] >> (j - 1) & 1:
            j -= 1
        elif i > 1 and not rows[i - 1] >> (j - 1) & 1:
            i -= 1
        else:
            i, j = i - 1, j - 1
            a.append(i)
            b.append(j)
    return a[::-1], b[::-1]


def _rows(one: list[int], other: list[int], last: bool = False) -> list[int]:
    """Row i: bit j is 0 where the first i items share one more with the first j + 1 of ``other`` than with the first j."""
    places: dict[int, int] = {}
    for j, x in enumerate(other):
        places[x] = places.get(x, 0) | 1 << j
    every = (1 << len(other)) - 1
    rows = [every]
    for x in one:
        row = rows[-1]
        match = row & places.get(x, 0)
        row = (row + match | row - match) & every
        if last:
            rows[-1] = row
        else:
            rows.append(row)
    return rows


def _lengths(row: int, size: int) -> np.ndarray:
    bits = np.unpackbits(np.frombuffer(row.to_bytes(size // 8 + 1, "little"), np.uint8), bitorder="little")[:size]
    return np.concatenate([[0], np.cumsum(1 - bits.astype(np.int64))])


def _parsed(batches):
    for batch in batches:
        blocks, marked, codes = [], [], []
        for page in batch.column("html").to_pylist():
            found, known, every = page_blocks(page or "")
            blocks.append(found)
            marked.append(known)
            codes.append([xxhash.xxh3_64_intdigest(x.encode("utf-8", "replace")) >> 1 for x in every])
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(blocks, pa.list_(pa.string())), pa.array(marked),
             pa.array(codes, pa.list_(pa.int64()))], ["page_id", "url", "blocks", "marked", "codes"])


def _aligned(batches):
    """For neighbours in the order of their rows, the places of the blocks they share."""
    before = None
    for batch in batches:
        for row in batch.to_pylist():
            if before and (before["host"], before["position"] + 1) == (row["host"], row["position"]):
                a, b = shared(before["codes"], row["codes"])
                # If nothing of a page were left, it is a copy or a part of the other.
                if a and len(a) < len(before["codes"]) and len(b) < len(row["codes"]):
                    yield pa.RecordBatch.from_pylist([
                        {"host": r["host"], "page": r["page"], "places": places} for r, places in ((before, a), (row, b))], schema=_PLACES)
            before = row


_PLACES = pa.schema([("host", pa.string()), ("page", pa.int64()), ("places", pa.list_(pa.int32()))])


def shared_blocks(pages: DataFrame) -> DataFrame:
    """Places of the blocks that a page shares with its neighbours: ``host``, ``page``, ``places``.

    Needs ``host``, ``path``, ``page`` (a number that equal pages share) and ``codes`` (a number per block).
    Equal pages of a host count as one.  A host of any size is dealt over many tasks.
    """
    distinct = stored(pages.groupBy("host", "page").agg(F.min("path").alias("path"), F.first("codes").alias("codes")), "site-pages")
    numbered = sorted_index(distinct, ["host", "path", "page"])
    # The first page of a piece is also the last one of the piece before.
    piece = F.floor(F.col("position") / PAGES)
    pieces = F.when((F.col("position") % PAGES == 0) & (piece > 0), F.array(piece - 1, piece)).otherwise(F.array(piece))
    dealt = numbered.select("host", "position", "page", "codes", F.explode(pieces).alias("piece"))
    found = dealt.repartition("piece").sortWithinPartitions("piece", "position").drop("piece").mapInArrow(
        _aligned, "host string, page bigint, places array<int>")
    return found.groupBy("host", "page").agg(F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"))


def main_blocks(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``blocks`` (the main text, block by block) of every page.

    Needs ``page_id``, ``url`` and ``html``.  A null or empty page has no blocks.  Pages without a URL,
    or whose URL names no host, form one site.  Repeated rows each have their result.
    """
    parsed = stored(pages.select("page_id", "url", "html").mapInArrow(_parsed, (
        f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, blocks array<string>, marked boolean, codes array<bigint>")), "pages")
    address = F.regexp_replace(F.coalesce("url", F.lit("")), "^[A-Za-z][A-Za-z0-9+.-]*://|#.*$", "")
    placed = parsed.withColumn("host", F.lower(F.regexp_extract(address, "^[^/?]*", 0))).withColumn(
        "path", F.regexp_replace(address, "^[^/?]*", "")).withColumn("page", F.xxhash64("codes"))
    common = stored(shared_blocks(placed.drop("blocks")), "shared-blocks")
    own = F.filter("blocks", lambda x, i: ~F.array_contains(F.coalesce("places", F.array().cast("array<int>")), i))
    differing = placed.where("not marked").join(common, ["host", "page"], "left").select("page_id", "url", own.alias("blocks"))
    return parsed.where("marked").select("page_id", "url", "blocks").unionByName(differing)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every row of the ``pages`` table, one line per block."""
    found = main_blocks(read_table(spark, data_dir, "pages")).withColumn("text", F.array_join("blocks", "\n"))
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
