"""A training mix that takes from every source what its weight asks for.

Each source is a stream of words: its documents in a shuffled order, repeated where the mix wants
more than the source has.  The stream is cut into blocks.  A splitting tree deals the blocks to the
output shards: every node splits its blocks of all sources between its two halves by one draw from the
multivariate hypergeometric distribution, so each shard is a fair sample of the mix and the shards
together hold exactly the blocks wanted.  Nodes draw from their own seeds, so any task can work out
any part of the tree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinder.llm.scratch import free_name, stored
from cinder.sources.tables import read_table

WEIGHTS = (5, 2, 1)
# Words the mix holds per word of input, and how often it may repeat a document.
SHARE, MOST = 1.5, 2
BLOCK_WORDS = 64
SHARD_WORDS = 4_000_000
# The sampler takes no larger numbers of blocks; bigger mixes are cut into larger blocks.
_MOST_BLOCKS = 500_000_000
# Ordered pieces of a source whose word positions are counted in parallel.
_PIECES = 1024

_WORD = r"[^\x20\x09-\x0D]+"


def targets(sizes: list[int], weights: list[float], share: float = SHARE) -> list[float]:
    """Words wanted of each source: ``share`` of all words by weight, none above twice its size.

    What a source cannot take is shared among the others by weight, until none is above.
    """
    wanted, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    left = share * sum(sizes)
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * unit >= MOST * sizes[i]}
        for i in full or open_:
            wanted[i] = float(MOST * sizes[i]) if full else weights[i] * unit
            left -= wanted[i]
        open_ -= full or open_
    return wanted


def deal(blocks: np.ndarray, shards: int, first: int, end: int, seed: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For shards ``first`` to ``end``: which block of each source it starts at, and how many it gets."""
    total = int(blocks.sum())

    def split(low: int, high: int, start: np.ndarray, own: np.ndarray):
        if high <= first or low >= end:
            return
        if high - low == 1:
            yield low, start, own
            return
        middle = (low + high) // 2
        n = total * middle // shards - total * low // shards
        draw = np.random.default_rng([seed, low, high])
        left = draw.multivariate_hypergeometric(own, n, method="marginals")
        yield from split(low, middle, start, left)
        yield from split(middle, high, start + left, own - left)

    yield from split(0, shards, np.zeros_like(blocks), blocks)


def _key(source: Column) -> Column:
    """Sources as text that sorts by code point, null last."""
    return F.coalesce(F.concat(F.lit("0"), source), F.lit("1"))


def mix(documents: DataFrame, weights=WEIGHTS, shard_words: int = SHARD_WORDS, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """Which words of which documents go to which shard.

    Needs ``doc_id`` (unique), ``text`` and ``source``.  Sources in code point order, null last, weigh
    ``weights`` in turn.  A null text has no words.  The first result has a row per document: ``doc_id``,
    ``size``, ``source_size`` and ``target``.  The second has a row per piece that the mix takes: ``doc_id``,
    ``size``, ``shard``, ``lap``, ``first_word`` and ``n_words``; most pieces are whole documents.

    One row per source passes through the driver, as a mixing recipe has to name every source.
    """
    spark = documents.sparkSession
    sized = stored(documents.select(
        F.col("doc_id").cast("bigint"), _key(F.col("source").cast("string")).alias("key"),
        F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("bigint").alias("size")).withColumn(
        "place", F.xxhash64("doc_id", F.lit(seed))).withColumn("piece", F.pmod("place", F.lit(_PIECES))), "sizes")

    pieces = stored(sized.groupBy("key", "piece").agg(F.sum("size").alias("n")), "source-pieces")
    sources = sorted((r.key, r.n) for r in pieces.groupBy("key").agg(F.sum("n").alias("n")).collect())
    sizes = [n for _, n in sources]
    wanted = targets(sizes, [weights[i % len(weights)] for i in range(len(sources))])
    taken = np.array([round(t) for t in wanted], np.int64)
    shards = max(1, -(-int(taken.sum()) // shard_words))
    width = max(BLOCK_WORDS, -(-int(taken.sum()) // _MOST_BLOCKS))
    recipe = spark.createDataFrame(
        [(key, n, t, int(w), max(1, int(w) // shards)) for (key, n), t, w in zip(sources, wanted, taken)],
        "key string, source_size bigint, target double, taken bigint, cell bigint")

    def dealt(batches):
        for batch in batches:
            if batch.num_rows:
                ids = batch.column(0).to_numpy()
                for shard, start, own in deal(-(-taken // width), shards, int(ids[0]), int(ids[-1]) + 1, seed):
                    full = np.flatnonzero(own)
                    yield pa.RecordBatch.from_pydict({
                        "key": [sources[i][0] for i in full], "shard": np.full(len(full), shard),
                        "low": start[full] * width, "high": np.minimum((start + own)[full] * width, taken[full])})

    ranges = spark.range(shards).mapInArrow(dealt, "key string, shard bigint, low bigint, high bigint")
    before = Window.partitionBy("key").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select("key", "piece", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("key", "piece").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = sized.withColumn("end", F.sum("size").over(inside)).join(offsets, ["key", "piece"]).join(recipe, "key")
    laps = placed.where("size > 0").withColumn("lap", F.explode(F.sequence(F.lit(0), F.lit(MOST - 1)))).select(
        "doc_id", "key", "size", "lap", "cell", "taken",
        (F.col("offset") + F.col("end") - F.col("size") + F.col("lap") * F.col("source_size")).alias("start")).where("start < taken")

    # A document and a shard's range meet in the first cell of the stream that both touch.
    cells = lambda low, high: F.explode(F.sequence(F.floor(low / F.col("cell")), F.floor((high - 1) / F.col("cell"))))
    docs = laps.withColumn("at", cells(F.col("start"), F.least(F.col("start") + F.col("size"), "taken")))
    ranged = ranges.join(recipe.select("key", "cell"), "key").withColumn("at", cells(F.col("low"), F.col("high"))).drop("cell")
    low, high = F.greatest("start", "low"), F.least(F.col("start") + F.col("size"), "high")
    drawn = docs.join(ranged, ["key", "at"]).where((low < high) & (F.floor(low / F.col("cell")) == F.col("at"))).select(
        "doc_id", "size", "shard", "lap", (low - F.col("start")).alias("first_word"), (high - low).alias("n_words"))
    return sized.join(recipe, "key").select("doc_id", "size", "source_size", "target"), drawn


def mixed_documents(documents: DataFrame, shard_words: int = SHARD_WORDS, seed: int = 1) -> DataFrame:
    """The texts of the mix with their ``shard``, each shard together and shuffled.

    All columns of ``documents`` stay.  A document cut at a block's edge keeps the words on this side,
    joined by spaces.
    """
    _, drawn = mix(documents, shard_words=shard_words, seed=seed)
    rows = documents.select(F.col("doc_id").cast("bigint"), F.struct("*").alias("row"))
    words = F.regexp_extract_all("row.text", F.lit(_WORD), F.lit(0))
    part = F.array_join(F.slice(words, (F.col("first_word") + 1).cast("int"), F.col("n_words").cast("int")), " ")
    text = F.when(F.col("n_words") == F.col("size"), F.col("row.text")).otherwise(part)
    dealt = rows.join(drawn, "doc_id").repartition("shard").sortWithinPartitions(
        "shard", F.xxhash64("doc_id", "lap", F.lit(seed + 1)), "first_word")
    return dealt.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in documents.columns],
                        F.col("shard").alias(free_name(documents, "shard")))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a weighted mix of all sources takes from every document."""
    documents, drawn = mix(read_table(spark, data_dir, "documents", ["doc_id", "text", "source"]))
    words = drawn.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
    return documents.join(words, "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"))
