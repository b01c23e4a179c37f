"""Near-duplicate vectors by random-hyperplane sign hashing.

The signs of a vector's products with random hyperplanes form its code; vectors at a small angle
often share one.  Several independent tables of codes make it all but certain that two similar
vectors meet in at least one.  Vectors that meet are compared exactly, and connected components of
the confirmed links give the groups.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.llm.blocks import Labels, on_blocks, spread, to_compare
from cinder.llm.components import components
from cinder.llm.scratch import stored
from cinder.sources.tables import read_table

SIMILARITY = 0.9
# Chance that two vectors exactly at the limit meet in no table.
MISS = 1e-5
# Vectors that share a code, on average, and the most that one part of a block holds.
BUCKET, BLOCK_VECTORS = 1024, 2048


def table_shape(rows: int, similarity: float = SIMILARITY) -> tuple[int, int]:
    """Hyperplanes per table and number of tables: buckets keep their size as the rows grow."""
    bits = min(60, max(2, math.ceil(math.log2(max(rows, 1) / BUCKET))))
    meet = (1 - math.acos(similarity) / math.pi) ** bits
    return bits, math.ceil(math.log(MISS) / math.log1p(-meet))


def _coder(bits: int, tables: int):
    """Rows with a usable vector, with their codes; the planes depend only on the vector's length."""
    def run(batches):
        for batch in batches:
            out = {"vec_id": [], "vector": [], "codes": []}
            for vec_id, values in zip(batch.column(0).to_pylist(), batch.column(1)):
                if not values.is_valid or values.values.null_count or not len(values.values):
                    continue
                vector = values.values.to_numpy(zero_copy_only=False).astype(np.float64)
                if np.isfinite(vector).all() and vector.any():
                    out["vec_id"].append(vec_id)
                    out["vector"].append(vector + 0.0)
            for size in {len(v) for v in out["vector"]}:
                rows = [i for i, v in enumerate(out["vector"]) if len(v) == size]
                vectors = np.stack([out["vector"][i] for i in rows])
                vectors = vectors / np.abs(vectors).max(1, keepdims=True)
                planes = np.random.default_rng([bits, size]).standard_normal((size, tables * bits))
                signs = (vectors @ planes > 0).reshape(len(rows), tables, bits)
                codes = signs @ (1 << np.arange(bits, dtype=np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([out["vec_id"][i] for i in rows], pa.int64()),
                     pa.array([out["vector"][i].tobytes() for i in rows], pa.binary()),
                     pa.array(list(codes), pa.list_(pa.int64()))], ["vec_id", "vector", "codes"])
    return run


def _similar(similarity: float):
    def work(block: pa.RecordBatch):
        """Links of this table's block, counted only where no earlier table has brought the two together."""
        ids, part, copies, table = (block.column(c).to_numpy() for c in ("vec_id", "part", "copies", "table_no"))
        codes = np.array(block.column("codes").to_pylist())
        units = np.stack([np.frombuffer(x) for x in block.column("vector").to_pylist()])
        units = units / np.abs(units).max(1, keepdims=True)
        units /= np.linalg.norm(units, axis=1, keepdims=True)
        links, labels = np.zeros(len(ids), np.int64), Labels(len(ids))
        for first in range(0, len(ids), 256):
            close = units[first: first + 256] @ units.T >= similarity
            for i in np.flatnonzero(close.sum(1) > 1):
                rows = to_compare(part, first + i)
                rows = rows[close[i, rows]]
                rows = rows[~(codes[rows, : table[0]] == codes[first + i, : table[0]]).any(1)]
                links[first + i] += copies[rows].sum()
                links[rows] += copies[first + i]
                labels.join(first + i, rows)
        linked = np.flatnonzero(links)
        yield {"a": ids[linked], "b": ids[labels.of[linked]], "links": links[linked]}
    return work


def similar_vectors(embeddings: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Per vector, how many others it is linked with and the smallest vec_id it is connected with.

    Needs ``vec_id`` and ``embedding`` (array of numbers).  Null, empty and zero vectors and those with
    a null or non-finite component are linked with nothing, as are vectors of different lengths.
    Equal vectors are compared once and counted as often as they occur.
    """
    rows = embeddings.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>"))
    bits, tables = table_shape(embeddings.count(), similarity)
    coded = stored(rows.mapInArrow(_coder(bits, tables), "vec_id bigint, vector binary, codes array<bigint>"), "codes")
    distinct = stored(coded.groupBy("vector").agg(
        F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.first("codes").alias("codes")), "vectors")

    tabled = distinct.select("first_id", F.length("vector").alias("size"), F.posexplode("codes").alias("table_no", "code")).select(
        "first_id", "table_no", F.xxhash64("table_no", "code", "size").alias("bucket"))
    placed = spread(tabled.withColumn("item", F.struct("first_id", "table_no")), "bucket", "item", F.lit(1), BLOCK_VECTORS)
    compared = placed.select("item.first_id", "item.table_no", "part", "blocks").join(distinct, "first_id").select(
        F.col("first_id").alias("vec_id"), "table_no", "part", "copies", "codes", "vector", F.explode("blocks").alias("block"))
    links = stored(on_blocks(compared, _similar(similarity), "a bigint, b bigint, links bigint"), "vector-links")

    counts = links.groupBy(F.col("a").alias("first_id")).agg(F.sum("links").alias("links"))
    groups = components(links.select("a", "b")).withColumnRenamed("node", "first_id")
    found = distinct.join(counts, "first_id", "left").join(groups, "first_id", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "first_id").alias("component_id"))
    linked = coded.select("vec_id", "vector").join(found, "vector").drop("vector")
    return rows.select("vec_id").join(linked, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("component_id") == F.col("vec_id"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate vectors over the whole ``embeddings`` table."""
    return similar_vectors(read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"]))
