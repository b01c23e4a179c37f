"""Comparing the rows of a group with each other, however large the group is.

Rows that share a key are cut into parts of bounded size, and every two parts meet in one
block.  A block is one small piece of work: no task ever holds a whole group, and functions
on blocks return at most one link per row, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinder.llm.components import components
from cinder.llm.scratch import stored


def _block(key: str, other: Column) -> Column:
    """Number of the block in which a row's part meets another part of its group; odd if it is the same part."""
    numbers = F.xxhash64(key, F.least("part", other), F.greatest("part", other))
    return numbers.bitwiseAND(-2) + (F.col("part") == other).cast("int")


def _n_parts(weight: Column, limit: int) -> Column:
    return F.ceil(F.greatest(weight, F.lit(1)) / F.lit(limit)).cast("int")


def _group_sizes(rows: DataFrame, key: str, weight: Column) -> DataFrame:
    """Groups of two or more rows; written first, so that a join with them can split a common key."""
    return stored(rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), F.sum(weight).alias("_weight")).where("_n > 1"), "groups")


def spread(rows: DataFrame, key: str, item: str, weight: Column, limit: int) -> DataFrame:
    """For each row of a group of two or more, its part and the blocks it belongs to.

    Returns ``item``, ``part`` and ``blocks``; a part holds rows of about ``limit`` total weight.
    A block's number is odd if it compares a part with itself.
    """
    return (
        rows.join(_group_sizes(rows, key, weight), key)
        .withColumn("_parts", _n_parts(F.col("_weight"), limit))
        .withColumn("part", F.pmod(F.xxhash64(item), F.col("_parts")).cast("int"))
        .select(item, "part", F.transform(
            F.sequence(F.lit(0), F.col("_parts") - 1), lambda other: _block(key, other)).alias("blocks"))
    )


def connected(rows: DataFrame, key: str, item: str, weight: Column, limit: int,
              compare: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``node`` and ``component`` of the links that ``compare`` finds among rows with a common key.

    ``compare`` gets ``item``, ``part`` and ``blocks`` as ``spread`` returns them, and returns links ``a``, ``b``.
    Every part is first compared with itself and with its group's first part.  In a family of similar
    rows this connects nearly all, and each row is copied a few times only, however large the family is.
    Then the rows outside of their group's largest component are compared with all others, so no
    connection is lost.
    """
    sizes = _group_sizes(rows, key, weight)
    parts = _n_parts(F.col("_weight"), limit)
    first = rows.join(sizes, key).withColumn("_parts", parts).withColumn("part", F.pmod(F.xxhash64(item), F.col("_parts")).cast("int"))
    met = F.when(F.col("part") == 0, F.sequence(F.lit(0), F.col("_parts") - 1)).otherwise(F.array(F.lit(0), F.col("part")))
    found = components(compare(first.select(item, "part", F.transform(met, lambda other: _block(key, other)).alias("blocks"))))
    large = sizes.where(parts > 2)
    if large.isEmpty():
        return found

    # Two parts have met completely; only larger groups can have rows that did not.
    members = stored(rows.withColumn("_own", weight.cast("bigint")).join(large.select(key), key).join(
        found.withColumnRenamed("node", item), item, "left").select(
        key, item, "_own", F.coalesce("component", item).alias("component")), "members")
    by_component = members.groupBy(key, "component").agg(F.sum("_own").alias("_own"))
    split = stored(by_component.groupBy(key).agg(
        F.max(F.struct("_own", "component")).alias("_main"), F.sum("_own").alias("_all")).where("_all > _main._own"), "split-groups")
    rest = F.col("component") != F.col("_main.component")
    n_rest, n_main = _n_parts(F.col("_all") - F.col("_main._own"), limit), _n_parts(F.col("_main._own"), limit)
    placed = (
        members.join(split, key).withColumn("_rest", n_rest).withColumn("_parts", n_rest + n_main)
        .withColumn("part", F.when(rest, F.pmod(F.xxhash64(item), F.col("_rest"))).otherwise(
            F.col("_rest") + F.pmod(F.xxhash64(item), F.col("_parts") - F.col("_rest"))).cast("int"))
        .select(item, "part", F.transform(
            F.sequence(F.lit(0), F.when(rest, F.col("_parts")).otherwise(F.col("_rest")) - 1),
            lambda other: _block(key, other)).alias("blocks"))
    )
    return components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(compare(placed)))


def on_blocks(rows: DataFrame, work: Callable[[pa.RecordBatch], Iterator[dict]], schema: str) -> DataFrame:
    """Apply ``work`` to the rows of every ``block`` (with their ``part``); it yields columns of result rows."""

    def run(batches):
        for whole in _whole_blocks(batches):
            block, part = whole.column("block").to_numpy(), whole.column("part").to_numpy()
            cuts = [0, *(np.flatnonzero(block[1:] != block[:-1]) + 1), len(block)]
            full = [(a, b) for a, b in zip(cuts, cuts[1:]) if b - a > 1 and (block[a] & 1 or (part[a:b] != part[a]).any())]
            found = [x for a, b in full for x in work(whole.slice(a, b - a))]
            if found:
                yield pa.RecordBatch.from_pydict({k: np.concatenate([x[k] for x in found]) for k in found[0]})

    return rows.repartition("block").sortWithinPartitions("block").mapInArrow(run, schema)


def _whole_blocks(batches) -> Iterator[pa.RecordBatch]:
    """The sorted rows again, in batches that end where a block ends."""
    held = None
    for batch in batches:
        if held is not None:
            batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        if not batch.num_rows:
            continue
        block = batch.column("block").to_numpy()
        last = int(np.searchsorted(block, block[-1]))
        if last:
            yield batch.slice(0, last)
        held = batch.slice(last)
    if held is not None:
        yield held


class Labels:
    """Connected rows of one block: each row's label is the first row it is connected with."""

    def __init__(self, n: int):
        self.of = np.arange(n)

    def join(self, row: int, others: np.ndarray) -> None:
        joined = np.unique(np.append(self.of[others], self.of[row]))
        if len(joined) > 1:
            self.of[np.isin(self.of, joined)] = joined[0]

    def links(self, ids: np.ndarray) -> dict:
        """One link from every row that is not the first of its label."""
        rest = np.flatnonzero(self.of != np.arange(len(self.of)))
        return {"a": ids[rest], "b": ids[self.of[rest]]}


def to_compare(part: np.ndarray, row: int) -> np.ndarray:
    """Rows after ``row`` that this block compares it with: those of the other part, if there are two."""
    later = np.arange(row + 1, len(part))
    return later[part[later] != part[row]] if part.min() != part.max() else later
