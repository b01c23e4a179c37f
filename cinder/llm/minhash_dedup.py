"""Near-duplicate documents by compressed minimum hashes (HyperMinHash).

A document is the set of its distinct five-word shingles.  The hash range is cut into equal
buckets; each keeps the smallest hash that falls into it as one byte, four bits for the number of
leading zeros and four for the bits behind them.  Bands of six such registers find documents that
may be alike, the share of equal registers, corrected for chance, estimates the similarity, and the
full shingle sets confirm every link.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.llm import words
from cinder.llm.blocks import Labels, connected, on_blocks, to_compare
from cinder.llm.components import components
from cinder.llm.scratch import stored
from cinder.sources.tables import read_table

SHINGLE = 5
BANDS, ROWS = 42, 6
REGISTERS = BANDS * ROWS
BLOCK_DOCUMENTS = 1024
BLOCK_SHINGLES = 500_000

_STARTS = np.array([-(-(k << 64) // REGISTERS) for k in range(REGISTERS)], np.uint64)
# For an empty bucket, in which order it looks at the others for a value to borrow.
_BORROW = np.stack([np.concatenate([[k], np.random.default_rng(k).permutation(np.delete(np.arange(REGISTERS), k))])
                    for k in range(REGISTERS)])


def shingle_sets(texts: pa.Array):
    """For each text, the sorted distinct hashes of its shingles."""
    for some in words.slices(texts):
        cut = words.split(some, words.SPACED_LOWER)
        hashes = cut.hashes()
        runs = words.run_hashes(hashes, SHINGLE)
        for a, b in zip(cut.starts[:-1], cut.starts[1:]):
            yield np.unique(runs[a: b - SHINGLE + 1] if b - a >= SHINGLE else words.run_hashes(hashes[a:b], max(b - a, 1)))


def registers(shingles: np.ndarray) -> np.ndarray:
    """One byte per bucket for a sorted, non-empty set of hashes."""
    first = np.searchsorted(shingles, _STARTS)
    filled = np.diff(np.append(first, len(shingles))) > 0
    first = np.minimum(first, len(shingles) - 1)
    place = np.maximum((shingles[first] - _STARTS).astype(np.float64) * REGISTERS / 2.0**64, 2.0**-60)
    mantissa, exponent = np.frexp(place)
    packed = np.minimum(-exponent, 15).clip(0) * 16 + np.minimum((mantissa * 32 - 16).astype(np.int64), 15)
    return packed[_BORROW[np.arange(REGISTERS), filled[_BORROW].argmax(1)]].astype(np.uint8)


def _chance(n: np.ndarray) -> np.ndarray:
    """For each set size, how likely a register takes each of its 256 values."""
    zeros, rest = np.divmod(np.arange(256), 16)
    low, high = (2.0 ** -(zeros + 1) * (1 + (rest + k) / 16) for k in (0, 1))
    load = np.maximum(n, 1)[:, None] / REGISTERS
    return (np.exp(-load * low) - np.exp(-load * high)) / -np.expm1(-load)


def _signatures(batches):
    for batch in batches:
        n, content, bands = [], [], []
        for shingles in shingle_sets(batch.column(1)):
            n.append(len(shingles))
            content.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
            if len(shingles):
                key = np.zeros((BANDS, 8), np.uint8)
                key[:, :ROWS] = registers(shingles).reshape(BANDS, ROWS)
                key[:, ROWS] = np.arange(BANDS)
                bands.append(key.view("<i8").ravel())
            else:
                bands.append(None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(n, pa.int64()), pa.array(content, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "content", "bands"])


def _look_alike(block: pa.RecordBatch):
    """Links between documents whose registers allow the similarity asked for."""
    ids, part, n = (block.column(c).to_numpy() for c in ("doc_id", "part", "n_shingles"))
    keys = block.column("bands").flatten().to_numpy().reshape(len(ids), BANDS)
    own = np.ascontiguousarray(keys).view(np.uint8).reshape(len(ids), BANDS, 8)[:, :, :ROWS].reshape(len(ids), REGISTERS)
    values, labels = _chance(n), Labels(len(ids))
    for i in range(len(ids) - 1):
        rows = to_compare(part, i)
        rows = rows[labels.of[rows] != labels.of[i]]
        smaller, larger = np.minimum(n[rows], n[i]), np.maximum(n[rows], n[i])
        rows, smaller = (x[smaller * 100 >= larger * 75] for x in (rows, smaller))
        if len(rows):
            equal, by_chance = (own[rows] == own[i]).mean(1), values[rows] @ values[i]
            error = np.sqrt(0.75 * 0.25 * (1 / REGISTERS + 1 / smaller))
            labels.join(i, rows[(equal - by_chance) / (1 - by_chance) >= 0.75 - 4.5 * error])
    yield labels.links(ids)


def _alike(block: pa.RecordBatch):
    """Links between documents whose full sets have at least three quarters in common."""
    ids, part = (block.column(c).to_numpy() for c in ("doc_id", "part"))
    sets = [np.frombuffer(x, np.uint64) for x in block.column("shingles").to_pylist()]
    n = np.array([len(x) for x in sets])
    starts = np.concatenate([[0], np.cumsum(n)[:-1]])
    distinct, codes = np.unique(np.concatenate(sets), return_inverse=True)
    marked, labels = np.zeros(len(distinct), bool), Labels(len(ids))
    for i in range(len(ids) - 1):
        rows = to_compare(part, i)
        rows = rows[labels.of[rows] != labels.of[i]]
        if len(rows):
            own = codes[starts[i]: starts[i] + n[i]]
            marked[own] = True
            common = np.add.reduceat(marked[codes], starts, dtype=np.int64)[rows]
            marked[own] = False
            labels.join(i, rows[100 * common >= 75 * (n[i] + n[rows] - common)])
    yield labels.links(ids)


def _sets(batches):
    for batch in batches:
        sets = pa.array([x.tobytes() for x in shingle_sets(batch.column("text"))], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("at"), sets], ["doc_id", "at", "shingles"])


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Per document its number of distinct shingles and the smallest doc_id it is connected with.

    Needs ``doc_id`` and ``text``; other columns are ignored.  Texts of fewer than five words are one
    shingle; null and empty texts have none and are connected with nothing.  Rows that repeat a doc_id
    count as one document's versions and share a component.

    Documents with equal sets are compared once, through the smallest doc_id among them.  Returns
    ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.
    """
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    signed = stored(texts.mapInArrow(
        _signatures, "doc_id bigint, n_shingles bigint, content binary, bands array<bigint>"), "signatures")
    first = signed.where("content is not null").groupBy("content").agg(F.min("doc_id").alias("first_id"))
    distinct = stored(signed.join(
        first, (signed.content == first.content) & (signed.doc_id == first.first_id), "left_semi"), "distinct")

    def look_alike(placed: DataFrame) -> DataFrame:
        compared = placed.join(distinct.select("doc_id", "n_shingles", "bands"), "doc_id").select(
            "doc_id", "part", "n_shingles", "bands", F.explode("blocks").alias("block"))
        return on_blocks(compared, _look_alike, "a bigint, b bigint")

    def alike(placed: DataFrame) -> DataFrame:
        wanted = placed.select("doc_id", F.struct("part", "blocks").alias("at"))
        sets = texts.join(wanted, "doc_id").mapInArrow(
            _sets, "doc_id bigint, at struct<part: int, blocks: array<bigint>>, shingles binary")
        return on_blocks(sets.select("doc_id", "at.part", "shingles", F.explode("at.blocks").alias("block")),
                         _alike, "a bigint, b bigint")

    banded = distinct.select("doc_id", F.explode("bands").alias("band"))
    clusters = connected(banded, "band", "doc_id", F.lit(1), BLOCK_DOCUMENTS, look_alike)
    members = clusters.unionByName(clusters.select(F.col("component").alias("node"), "component").distinct())
    sized = members.select(F.col("node").alias("doc_id"), F.col("component").alias("cluster")).join(
        distinct.select("doc_id", "n_shingles"), "doc_id")
    joined = connected(sized, "cluster", "doc_id", F.col("n_shingles"), BLOCK_SHINGLES, alike)

    groups = first.join(joined, first.first_id == joined.node, "left").select(
        "content", F.coalesce("component", "first_id").alias("component_id"))
    return signed.join(groups, "content", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("component_id") == F.col("doc_id"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents over the whole ``documents`` table."""
    return near_duplicates(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
