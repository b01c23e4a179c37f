"""Vectors as a few bytes each: every part of a vector becomes the number of its nearest codebook entry.

All arithmetic is in whole numbers, so codes do not depend on the machine, the partitioning or the
order of rows.  Distances are taken between Walsh-Hadamard transforms: the squares of the differing
coefficients add up to the squared distance times the transform's length, and the first
coefficients, those with few sign changes, mostly tell which entries are too far away already.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.llm.scratch import stored
from cinder.sources.tables import read_table

PARTS, ENTRIES, ROUNDS = 8, 16, 6
# A component x becomes the whole number floor(SCALE * x).
SCALE = 4096
# Vectors compared at once, and coefficients added between two eliminations.
BLOCK, STEP = 8192, 2


def _transform(parts: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard coefficients of the last axis, padded by zeros to a power of two, by rising sign changes."""
    size = 1 << max(0, parts.shape[-1] - 1).bit_length()
    both = np.zeros((*parts.shape[:-1], size), np.int64)
    both[..., : parts.shape[-1]] = parts
    half = 1
    while half < size:
        pairs = both.reshape(*parts.shape[:-1], size // (2 * half), 2, half)
        both = np.stack([pairs[..., 0, :] + pairs[..., 1, :], pairs[..., 0, :] - pairs[..., 1, :]], -2)
        both = both.reshape(*parts.shape[:-1], size)
        half *= 2
    return both[..., _sign_changes(size)]


def _sign_changes(size: int) -> np.ndarray:
    """Places of the coefficients in the order of their functions' sign changes."""
    places = np.arange(size)
    changes = np.zeros(size, np.int64)
    for x in range(1, size):
        # The function's sign at x is the parity of the bits that x shares with its place.
        changes += (np.bitwise_count(places & x) + np.bitwise_count(places & (x - 1))) & 1
    return np.argsort(changes)


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``parts``, its nearest row of ``entries`` (ties: the first) and the squared distance."""
    rows, book = _transform(parts), _transform(entries)
    size = rows.shape[1]
    apart = ((rows[:, None, :STEP] - book[:, :STEP]) ** 2).sum(2)
    guess = apart.argmin(1)
    limit = ((rows - book[guess]) ** 2).sum(1)
    row, entry = np.nonzero(apart <= limit[:, None])
    apart = apart[row, entry]
    for first in range(STEP, size, STEP):
        apart = apart + ((rows[row, first: first + STEP] - book[entry, first: first + STEP]) ** 2).sum(1)
        left = apart <= limit[row]
        row, entry, apart = row[left], entry[left], apart[left]
    order = np.lexsort((entry, apart, row))
    best = order[np.searchsorted(row[order], np.arange(len(parts)))]
    return entry[best], apart[best] // size


def _largest(width: int) -> int:
    """Components up to this size keep every sum of squares within 64 bits."""
    size = 1 << max(0, width // PARTS - 1).bit_length()
    return int((2.0 ** 62 / (size * size * PARTS)) ** 0.5 / 2 / SCALE)


def _packed(width: int):
    """The whole numbers of every usable vector, 4 bytes each, zeros after a shorter vector."""
    largest = _largest(width)

    def run(batches):
        for batch in batches:
            vectors = batch.column("vector")
            found = np.zeros((len(vectors), width), np.int32)
            usable = np.zeros(len(vectors), bool)
            for i, vector in enumerate(vectors):
                if not vector.is_valid or vector.values.null_count:
                    continue
                values = vector.values.to_numpy(zero_copy_only=False).astype(np.float64)
                if (np.abs(values) <= largest).all():
                    usable[i] = True
                    found[i, : len(values)] = np.floor(values * SCALE)
            kept = batch.filter(pa.array(usable))
            numbers = pa.array([x.tobytes() for x in found[usable]], pa.binary())
            yield pa.RecordBatch.from_arrays([kept.column("vec_id"), kept.column("label"), numbers], ["vec_id", "label", "numbers"])
    return run


def _assigned(batches, books: np.ndarray):
    """Batches in blocks: the vectors cut into parts, each part's entry and squared distance."""
    for batch in batches:
        for first in range(0, batch.num_rows, BLOCK):
            some = batch.slice(first, BLOCK)
            numbers = np.frombuffer(b"".join(some.column("numbers").to_pylist()), np.int32)
            parts = numbers.reshape(some.num_rows, PARTS, -1).astype(np.int64)
            found = [nearest(parts[:, p], books[p]) for p in range(PARTS)]
            yield some, parts, np.stack([f[0] for f in found], 1), np.stack([f[1] for f in found], 1)


def _summed(books: np.ndarray):
    """Per task, the number of parts of every entry and the sum of their components."""
    def run(batches):
        totals, counts = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
        for _, parts, codes, _ in _assigned(batches, books):
            for p in range(PARTS):
                np.add.at(totals[p], codes[:, p], parts[:, p])
                counts[p] += np.bincount(codes[:, p], minlength=books.shape[1])
        part, entry, place = np.nonzero(np.broadcast_to(counts[..., None] > 0, books.shape))
        yield pa.RecordBatch.from_pydict({"part": part, "entry": entry, "place": place, "total": totals[part, entry, place],
                                          "n": counts[part, entry]})
    return run


def _coded(books: np.ndarray):
    def run(batches):
        for some, _, codes, errors in _assigned(batches, books):
            code = pa.array([x.tobytes() for x in codes.astype(np.uint8)], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [some.column("vec_id"), some.column("label"), code, pa.array(errors.sum(1))], ["vec_id", "label", "code", "error"])
    return run


def compress(embeddings: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks as whole numbers (part, entry, place within the part).

    Needs ``vec_id``, ``label`` and ``embedding`` (array of numbers); returns vec_id, label, ``code``
    (one byte per part) and ``error`` (squared distance to the coded vector).  Vectors that are null or
    hold a null or non-finite component have no code, nor have those with components too large for
    64-bit sums (beyond 11,585 for 64 components, less for longer vectors).  Vectors shorter than the
    longest one count as followed by zeros, up to a multiple of ``PARTS``.  Repeated rows each count.
    The codebooks start from the vectors with the smallest vec_id; a table of fewer than ``ENTRIES``
    vectors has as many entries as vectors.
    """
    rows = embeddings.select(F.col("vec_id").cast("bigint").alias("vec_id"), "label", F.col("embedding").cast("array<double>").alias("vector"))
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    width = max(1, -(-longest // PARTS)) * PARTS
    label = rows.schema["label"].dataType.simpleString()
    packed = stored(rows.mapInArrow(_packed(width), f"vec_id bigint, label {label}, numbers binary"), "vectors")

    first = packed.select("vec_id", "numbers").orderBy(F.col("vec_id").asc_nulls_last(), "numbers").limit(ENTRIES).collect()
    books = np.array([np.frombuffer(r.numbers, np.int32) for r in first], np.int64).reshape(len(first), PARTS, width // PARTS)
    books = np.ascontiguousarray(books.transpose(1, 0, 2))
    for _ in range(ROUNDS if first else 0):
        sums = packed.select("numbers").mapInArrow(_summed(books), "part bigint, entry bigint, place bigint, total bigint, n bigint")
        sums = sums.groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toPandas()
        books[sums.part, sums.entry, sums.place] = sums.total // sums.n
    return packed.mapInArrow(_coded(books), f"vec_id bigint, label {label}, code binary, error bigint"), books


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``embeddings`` table as 8-byte codes, with the error of each vector and of its label's vectors."""
    codes, books = compress(read_table(spark, data_dir, "embeddings", ["vec_id", "label", "embedding"]))
    codes = stored(codes, "codes")
    labels = stored(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
