"""Spikes in multichannel series: readings far outside a series' usual range, and values to put in their place."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinder.operators.decomposition import with_group_values
from cinder.operators.ordering import sorted_index

# A value is a spike beyond so many times the distance between the quartiles.
REACH = 3.0
# Values of seq that one window task looks through at most.
BLOCK = 1_000_000


def usual_ranges(readings: DataFrame, by: str, reach: float = REACH) -> DataFrame:
    """Per series: ``low`` and ``high``, an array each with one limit per channel, from its exact quartiles.

    The values of all series and channels are sorted together, over many tasks, and the few that make
    the quartiles are picked by their rank.
    """
    values = readings.select(by, F.posexplode("channels").alias("channel", "value"))
    ranked = sorted_index(values, [by, "channel", "value"], "rank")
    sizes = ranked.groupBy(by, "channel").agg(F.min("rank").alias("start"), F.count(F.lit(1)).alias("n")).checkpoint()
    placed = ranked.join(sizes, [by, "channel"]).withColumn("rank", F.col("rank") - F.col("start"))

    def at(place):
        return F.max(F.when(F.col("rank") == place, F.col("value")))

    def quartile(k: int):
        place = F.first(k * (F.col("n") - 1) / 4)
        low, high = at(F.floor(k * (F.col("n") - 1) / 4)), at(F.ceil(k * (F.col("n") - 1) / 4))
        return low + (place - F.floor(place)) * (high - low)

    near = F.least(*[F.abs(F.col("rank") - k * (F.col("n") - 1) / 4) for k in (1, 3)]) < 1
    quartiles = placed.where(near).groupBy(by, "channel").agg(quartile(1).alias("q1"), quartile(3).alias("q3"))
    spread = reach * (F.col("q3") - F.col("q1"))
    limits = F.array_sort(F.collect_list(F.struct("channel", (F.col("q1") - spread).alias("low"), (F.col("q3") + spread).alias("high"))))
    return quartiles.groupBy(by).agg(limits.alias("limits")).select(by, "limits.low", "limits.high")


def repaired_spikes(readings: DataFrame, by: str, reach: float = REACH) -> DataFrame:
    """Add ``spike`` and ``repaired`` to readings (``by``, ``seq``, ``channels`` without nulls).

    All channels of a spike are replaced, linearly in ``seq`` between the nearest readings before and after
    it that are none; where only one exists, it is repeated, and where there is none, ``repaired`` is null.
    Long series are looked through in blocks, which pass on their outermost good readings.
    """
    outside = F.exists(F.arrays_zip(F.col("channels").alias("x"), "low", "high"), lambda c: (c["x"] < c["low"]) | (c["x"] > c["high"]))
    judged = with_group_values(readings, usual_ranges(readings, by, reach), by).withColumns(
        {"spike": outside, "_block": F.floor(F.col("seq") / BLOCK)}).drop("low", "high", "_piece")
    judged = judged.withColumn("_good", F.when(~F.col("spike"), F.struct("seq", "channels"))).checkpoint()
    # What comes later is looked up in reverse order: a frame that runs to the end is gone through anew for every row.
    earlier = (Window.unboundedPreceding, -1)
    blocks, blocks_back = (Window.partitionBy(by).orderBy(o).rowsBetween(*earlier) for o in (F.asc("_block"), F.desc("_block")))
    edges = judged.groupBy(by, "_block").agg(F.min("_good").alias("first"), F.max("_good").alias("last")).select(
        by, "_block", F.last("last", True).over(blocks).alias("_earlier"), F.last("first", True).over(blocks_back).alias("_later")).checkpoint()
    rows, rows_back = (Window.partitionBy(by, "_block").orderBy(o).rowsBetween(*earlier) for o in (F.asc("seq"), F.desc("seq")))
    a = F.coalesce(F.last("_good", True).over(rows), F.col("_earlier"))
    b = F.coalesce(F.last("_good", True).over(rows_back), F.col("_later"))
    found = judged.join(edges, [by, "_block"]).withColumns({"_a": a, "_b": b})
    share = (F.col("seq") - F.col("_a.seq")) / (F.col("_b.seq") - F.col("_a.seq"))
    between = F.zip_with("_a.channels", "_b.channels", lambda x, y: x + share * (y - x))
    repaired = F.when(~F.col("spike"), F.col("channels")).otherwise(F.coalesce(between, F.col("_a.channels"), F.col("_b.channels")))
    return found.withColumn("repaired", repaired).drop("_block", "_good", "_earlier", "_later", "_a", "_b")
