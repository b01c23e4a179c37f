"""Cross-correlation of two ordered signals at any number of lags, piece by piece."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinder.operators.ordering import series_pieces

# Positions of a piece; it also holds as many neighbouring positions as the largest lag.
PIECE = 8192


def _products(lags: list[int]):
    """Per piece and lag, the number of pairs whose y lies in the piece, and the sum of their products."""
    def run(batches):
        for batch in batches:
            keys, found, counts, sums = [], [], [], []
            for i, (piece, start, x, y) in enumerate(zip(*(batch.column(c) for c in ("piece", "start", "x", "y")))):
                x, y = (v.values.to_numpy(zero_copy_only=False) for v in (x, y))
                first = piece.as_py() * PIECE - start.as_py()
                last = min(first + PIECE, len(y))
                for lag in lags:
                    a, b = max(first, -lag), min(last, len(x) - lag)
                    if a < b:
                        keys.append(i)
                        found.append(lag)
                        counts.append(b - a)
                        sums.append(float(np.dot(x[a + lag: b + lag], y[a: b])))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(keys, pa.int64())), pa.array(found, pa.int32()),
                                              pa.array(counts, pa.int64()), pa.array(sums, pa.float64())], ["key", "lag", "pairs", "value"])
    return run


def cross_correlate(placed: DataFrame, by: str, x: str, y: str, lags) -> DataFrame:
    """sum_i x[i + k] * y[i] and the number of terms, per group and lag k.

    ``placed`` has a gap-free ``position`` per group.  Series are cut into pieces that overlap by the
    largest lag, and each piece computes all lags at once: rows move once, however many lags there
    are.  Neither signal is centred or normalised, a null value counts as 0; lags without pairs give no row.
    """
    lags = sorted({int(k) for k in lags})
    values = placed.select(by, "position", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(n) for n, c in (("x", x), ("y", y))])
    pieces = series_pieces(values, by, ["x", "y"], PIECE, before=max(0, -min(lags)), after=max(0, max(lags)))
    kind = placed.schema[by].dataType.simpleString()
    sums = pieces.select(F.col(by).alias("key"), "piece", "start", "rows.x", "rows.y").mapInArrow(
        _products(lags), f"key {kind}, lag int, pairs bigint, value double")
    return sums.groupBy(F.col("key").alias(by), "lag").agg(F.sum("pairs").alias("pairs"), F.sum("value").alias("value"))
