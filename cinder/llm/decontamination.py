"""Documents that contain passages of an evaluation benchmark.

Every run of 13 consecutive words of a benchmark item (the whole item, if it is shorter) goes into
a hash set that all executors hold.  Each document slides windows of the same lengths over its
words, looks them up, and verifies a hit word by word.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cinder.llm import words
from cinder.llm.scratch import free_name, stored
from cinder.sources.tables import read_table

WINDOW = 13
# Words of benchmark text indexed at once: about 100 MB on each executor.
INDEX_WORDS = 4_000_000

FOUND = "struct<n_words: bigint, n_hit: bigint, items: array<string>, spans: array<struct<first: int, last: int>>>"
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@dataclass
class _Windows:
    """The distinct windows of one length: sorted hashes, where each starts, and its items."""

    length: int
    hashes: np.ndarray
    places: np.ndarray
    item_starts: np.ndarray
    items: np.ndarray


@dataclass
class Index:
    words: np.ndarray
    names: list[str | None]
    windows: list[_Windows]


def _index(names: list[str | None], texts: list[str | None]) -> Index:
    cut = words.split(pa.array([t or "" for t in texts], pa.large_string()), words.ALPHANUMERIC_LOWER)
    hashes, sizes = cut.hashes(), np.diff(cut.starts)
    lengths, found = np.minimum(sizes, WINDOW), []
    for length in np.unique(lengths[lengths > 0]):
        chosen = np.flatnonzero(lengths == length)
        places = np.concatenate([np.arange(cut.starts[i], cut.starts[i + 1] - length + 1) for i in chosen])
        items = np.repeat(chosen, sizes[chosen] - length + 1)
        keys = words.run_hashes(hashes, length)[places]
        order = np.lexsort((items, keys))
        keys, first = np.unique(keys[order], return_index=True)
        found.append(_Windows(int(length), keys, places[order][first], np.append(first, len(order)), items[order]))
    return Index(hashes, names, found)


def indexes(benchmark: DataFrame, limit: int = INDEX_WORDS) -> Iterator[Index]:
    """The benchmark in indexes of about ``limit`` words each; the driver never holds more than one.

    Needs ``item_id`` and ``text``.  Items without words have no windows; the words of items without
    an id count as hits but name no item.
    """
    names, texts, size = [], [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").where("text is not null").toLocalIterator():
        names.append(row[0])
        texts.append(row[1])
        size += len(row[1]) // 4 + 1
        if size >= limit:
            yield _index(names, texts)
            names, texts, size = [], [], 0
    yield _index(names, texts)


def _scan(index: Index, texts: pa.Array) -> Iterator[dict]:
    for some in words.slices(texts):
        cut = words.split(some, words.ALPHANUMERIC_LOWER)
        hashes, row_of, n = cut.hashes(), cut.row_of(), len(some)
        edges = np.zeros(len(hashes) + 1, np.int64)
        named: list[set[str]] = [set() for _ in range(n)]
        for kind in index.windows:
            keys = words.run_hashes(hashes, kind.length)
            if not len(keys):
                continue
            at = np.minimum(np.searchsorted(kind.hashes, keys), len(kind.hashes) - 1)
            hits = np.flatnonzero((kind.hashes[at] == keys) & (row_of[: len(keys)] == row_of[kind.length - 1:]))
            steps = np.arange(kind.length)
            same = hashes[hits[:, None] + steps] == index.words[kind.places[at[hits]][:, None] + steps]
            hits = hits[same.all(1)]
            np.add.at(edges, hits, 1)
            np.add.at(edges, hits + kind.length, -1)
            for row, window in np.unique(np.stack([row_of[hits], at[hits]], 1), axis=0):
                items = kind.items[kind.item_starts[window]: kind.item_starts[window + 1]]
                named[row].update(index.names[i] for i in items if index.names[i] is not None)
        hit = np.cumsum(edges[:-1]) > 0
        for row, (a, b) in enumerate(zip(cut.starts[:-1], cut.starts[1:])):
            turns = np.flatnonzero(np.diff(np.concatenate([[False], hit[a:b], [False]]).astype(np.int8)))
            yield {"n_words": b - a, "n_hit": int(hit[a:b].sum()), "items": sorted(named[row]),
                   "spans": [{"first": int(x), "last": int(y) - 1} for x, y in zip(turns[::2], turns[1::2])]}


def _scanner(spark: SparkSession, index: Index) -> Callable[[Column], Column]:
    shared = spark.sparkContext.broadcast(index)
    kind = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
                      ("spans", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))])

    @F.arrow_udf(FOUND)
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(_scan(shared.value, texts), kind)

    return scan


def _merged(one: Column, other: Column) -> Column:
    """Both results for the same text; hit words are counted over the union of their spans."""
    spans = F.array_sort(F.concat(one["spans"], other["spans"]))
    start = F.struct(F.lit(-1).alias("end"), F.lit(0).cast("bigint").alias("hit"))
    total = F.aggregate(spans, start, lambda done, s: F.struct(
        F.greatest(done["end"], s["last"]).alias("end"),
        (done["hit"] + F.greatest(F.lit(0), s["last"] - F.greatest(done["end"], s["first"] - 1))).alias("hit")))
    return F.struct(one["n_words"].alias("n_words"), total["hit"].alias("n_hit"),
                    F.array_sort(F.array_union(one["items"], other["items"])).alias("items"), spans.alias("spans"))


def with_benchmark_hits(documents: DataFrame, benchmark: DataFrame, found: str, limit: int = INDEX_WORDS) -> DataFrame:
    """Add column ``found``: word count, hit words, items (sorted) and word spans found in ``text``.

    All other columns stay.  A null text has no words.  A benchmark beyond ``limit`` words is
    searched one index after another, each pass over what the one before it wrote.
    """
    spark = documents.sparkSession
    for k, index in enumerate(indexes(benchmark, limit)):
        hits = _scanner(spark, index)(F.col("text"))
        if k:
            documents = stored(documents, "searched")
            more = free_name(documents, "more")
            documents = documents.withColumn(more, hits).withColumn(
                found, _merged(F.col(found), F.col(more))).drop(more)
        else:
            documents = documents.withColumn(found, hits)
    return documents


def is_contaminated(found: Column) -> Column:
    """At least one word in twenty lies in a passage of the benchmark."""
    return (found["n_hit"] > 0) & (20 * found["n_hit"] >= found["n_words"])


def without_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, unchanged."""
    name = free_name(documents, "found")
    return with_benchmark_hits(documents, benchmark, name).where(~is_contaminated(F.col(name))).drop(name)


@F.arrow_udf(StringType())
def without_passages(texts: pa.Array, found: pa.Array) -> pa.Array:
    """The texts without the passages that ``with_benchmark_hits`` found in them."""
    def cut(text, spans):
        if not spans:
            return text
        places, kept, done = [m.span() for m in _WORD.finditer(text)], [], 0
        for span in sorted(spans, key=lambda s: s["first"]):
            kept.append(text[done: places[span["first"]][0]])
            done = max(done, places[span["last"]][1])
        return "".join(kept) + text[done:]

    spans = found.field("spans").to_pylist()
    return pa.array([cut(t, s) for t, s in zip(texts.to_pylist(), spans)], pa.string())


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document comes from the ``benchmark`` table, and from which items."""
    documents = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    found = with_benchmark_hits(documents, read_table(spark, data_dir, "benchmark"), "found")
    return found.select(
        "doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        is_contaminated(F.col("found")).alias("contaminated"))
