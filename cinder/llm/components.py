"""Connected components of a link table by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinder.llm.scratch import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (smallest node reachable) for every node with a link.

    ``links`` has two integer columns ``a`` and ``b``.  Each round points every node's larger
    neighbours, then its smaller ones, to the smallest neighbour.  A node with very many links is
    never gathered: minima are pre-aggregated and written first, since Spark splits a hot node in a join
    only if its rows have not been grouped in the same stage.  Every round is written to the shared
    work folder.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges, before = stored(edges, "links"), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
        edges = stored(_small_star(_large_star(edges)), "links")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    nearest = stored(both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")), "nearest")
    return both.join(nearest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    nearest = stored(edges.groupBy("u").agg(F.min("v").alias("m")), "nearest")
    moved = edges.join(nearest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return nearest.select("u", F.col("m").alias("v")).unionByName(moved).distinct()
