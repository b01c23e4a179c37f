"""Gap-free row numbering and exact rank cuts without a single-task window.

A window with no partition key runs in one task.  For a global order, or for a
group that may hold a large share of all rows, rows are first cut into ordered
buckets (by value ranges of the order key), each bucket is numbered on its own,
and every bucket's offset -- the number of rows in earlier buckets of the same
group -- is added.  Only the small per-bucket count table is ever combined in
one place.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinder.session import work_dir

# Rows one window task numbers at most when a caller lets the bucket count be chosen.
ROWS_PER_BUCKET = 2_000_000


def _cols(cols) -> list:
    if cols is None:
        return []
    if isinstance(cols, (str, Column)):
        return [cols]
    return list(cols)


def row_index(
    df: DataFrame,
    order_by,
    by=None,
    bucket: Column | None = None,
    out: str = "position",
) -> DataFrame:
    """Add ``out``: 0, 1, 2, ... per group of ``by`` in ``order_by`` order.

    ``bucket`` must be non-decreasing along the order within a group; it splits
    large groups (or the whole table when ``by`` is empty) into pieces that
    are numbered in parallel and stitched together with prefix-sum offsets.
    """
    order = _cols(order_by)
    keys = _cols(by)
    if bucket is None:
        w = Window.partitionBy(*keys).orderBy(*order)
        return df.withColumn(out, (F.row_number().over(w) - 1).cast("bigint"))
    staged = df.withColumn("_bucket", bucket)
    counts = staged.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    prefix = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_bucket", F.coalesce(F.sum("_n").over(prefix), F.lit(0)).alias("_offset"))
    joined = staged.join(offsets, [*keys, "_bucket"])
    w = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    return joined.withColumn(out, (F.row_number().over(w) - 1 + F.col("_offset")).cast("bigint")).drop(
        "_bucket", "_offset"
    )


def sorted_index(df: DataFrame, order_by, out: str = "position") -> DataFrame:
    """Add ``out``: 0, 1, 2, ... over the whole table in the order of ``order_by`` columns of any sortable type.

    Spark cuts the table into ranges of about equal size by a sample of its values, so values that
    start alike spread over as many tasks as others.  Rows equal in all of ``order_by`` share a range
    and are numbered in any order.  The sorted rows are checkpointed, so a row keeps its number.
    """
    work_dir(df.sparkSession)
    order = _cols(order_by)
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # The upper bits of these ids count the partitions, the lower 33 the rows of each.
    placed = ranged.withColumn("_id", F.monotonically_increasing_id()).checkpoint()
    sizes = placed.groupBy(F.shiftright("_id", 33).alias("_range")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row per partition, however large the table is.
    numbered = placed.withColumn("_range", F.shiftright("_id", 33)).join(F.broadcast(offsets), "_range")
    return numbered.withColumn(out, F.col("_offset") + F.col("_id").bitwiseAND((1 << 33) - 1)).drop("_range", "_id", "_offset")


def series_pieces(placed: DataFrame, by: str, columns: list[str], size: int, before: int = 0, after: int = 0) -> DataFrame:
    """Every series cut into pieces of ``size`` positions, each an array of ``columns`` structs in order.

    ``placed`` has a gap-free ``position`` from 0 per ``by``.  A piece also holds the ``before`` positions
    in front of it and the ``after`` ones behind it, as far as they exist, so sums and windows that reach
    across its borders need no other piece.  Returns ``by``, ``piece`` (from 0), ``start`` (its first
    position) and ``rows``.  However long a series is, no task holds more than a piece of it.
    """
    position = F.col("position")
    pieces = F.sequence(F.greatest(F.floor((position - after) / size), F.lit(0)), F.floor((position + before) / size))
    dealt = placed.select(by, F.explode(pieces).alias("piece"), F.struct("position", *columns).alias("row"))
    rows = dealt.groupBy(by, "piece").agg(F.array_sort(F.collect_list("row")).alias("rows"))
    return rows.select(by, "piece", F.col("rows")[0]["position"].alias("start"), F.transform(
        "rows", lambda r: F.struct(*[r[c].alias(c) for c in columns])).alias("rows"))


def hash_bucket(h: Column, rows: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> Column:
    """Ordered bucket of a uniform 32-bit hash: its leading bits."""
    buckets = max(1, math.ceil(rows / rows_per_bucket))
    bits = max(0, math.ceil(math.log2(buckets)))
    if bits == 0:
        return F.lit(0)
    return F.shiftright(h, 32 - bits)


def range_bucket(x: Column, bounds: Sequence[float]) -> Column:
    """Index of the range of ``x`` among sorted ``bounds`` (a balanced CASE tree)."""
    bounds = sorted(set(bounds))

    def build(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi + 1) // 2
        return F.when(x < F.lit(bounds[mid - 1]), build(lo, mid - 1)).otherwise(build(mid, hi))

    return build(0, len(bounds))


def quantile_bucket(df: DataFrame, col: str, rows: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> Column:
    """Ordered value-range bucket of a numeric column from approximate quantiles."""
    buckets = max(1, math.ceil(rows / rows_per_bucket))
    if buckets == 1:
        return F.lit(0)
    probs = [i / buckets for i in range(1, buckets)]
    bounds = df.approxQuantile(col, probs, 0.001)
    return range_bucket(F.col(col), bounds)


def smallest_k_mask(df: DataFrame, h: Column, tie: str, k: int, n: int, bits: int = 16) -> Column:
    """Boolean column: the row is among the k smallest by (h, tie).

    ``h`` is a uniform 32-bit hash.  A histogram of its leading ``bits`` finds
    the bucket holding the k-th row; only that bucket (about n / 2^bits rows)
    is sorted to find the exact cut, so the result is a plain projection.
    """
    if k <= 0:
        return F.lit(False)
    if k >= n:
        return F.lit(True)
    b = F.shiftright(h, 32 - bits)
    hist = sorted((r[0], r[1]) for r in df.groupBy(b.alias("b")).count().collect())
    below = 0
    cut_bucket = None
    for bucket_id, cnt in hist:
        if below + cnt >= k:
            cut_bucket = bucket_id
            break
        below += cnt
    r = k - below
    in_bucket = (
        df.select(h.alias("_h"), F.col(tie).alias("_t"))
        .filter(F.shiftright(F.col("_h"), 32 - bits) == F.lit(cut_bucket))
        .orderBy("_h", "_t")
        .offset(r - 1)
        .limit(1)
        .collect()
    )
    h_cut, t_cut = in_bucket[0][0], in_bucket[0][1]
    return (b < F.lit(cut_bucket)) | (
        (b == F.lit(cut_bucket)) & ((h < F.lit(h_cut)) | ((h == F.lit(h_cut)) & (F.col(tie) <= F.lit(t_cut))))
    )
