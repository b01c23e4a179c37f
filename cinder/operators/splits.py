"""Repeatable splits, folds and mini-batch assignment keyed by hash, not by row order."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinder.functions.random import hash_to_uniform, keyed_hash
from cinder.operators.ordering import hash_bucket, quantile_bucket, row_index, smallest_k_mask


def exact_split(df: DataFrame, key: str, test_fraction: float = 0.2, seed: int = 42, n: int | None = None) -> DataFrame:
    """Add ``is_test``: exactly ceil(test_fraction * n) rows, chosen by hash(seed, key).

    The test rows are those with the smallest (hash, key); the cut is found
    from a hash histogram, so no global sort or single-task window runs.
    """
    if n is None:
        n = df.count()
    k = math.ceil(test_fraction * n)
    h = keyed_hash(seed, F.col(key))
    return df.withColumn("is_test", smallest_k_mask(df, h, key, k, n))


def approx_split(df: DataFrame, key: str, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``is_test`` when the keyed uniform draw of the row is below the fraction.

    No shuffle and no count: a row's side depends on its key alone, so it keeps
    its side when other rows are added.
    """
    return df.withColumn("is_test", keyed_uniform_of(seed, key) < F.lit(test_fraction))


def keyed_uniform_of(seed, key: str) -> Column:
    return hash_to_uniform(keyed_hash(seed, F.col(key)))


def fold_of(position: Column, n: int, k: int) -> Column:
    """Fold of a 0-based position among n rows cut into k contiguous folds.

    The first n mod k folds hold floor(n / k) + 1 rows, the rest floor(n / k).
    """
    q, r = divmod(n, k)
    big = r * (q + 1)
    if q == 0:
        return position.cast("int")
    return F.when(position < F.lit(big), F.floor(position / F.lit(q + 1))).otherwise(
        F.lit(r) + F.floor((position - F.lit(big)) / F.lit(q))
    ).cast("int")


def contiguous_folds(df: DataFrame, order_col: str, k: int, n: int | None = None) -> DataFrame:
    """Add ``fold``: k consecutive runs of the rows in ``order_col`` order."""
    if n is None:
        n = df.count()
    bucket = quantile_bucket(df, order_col, n)
    indexed = row_index(df, [order_col], bucket=bucket, out="_pos")
    return indexed.withColumn("fold", fold_of(F.col("_pos"), n, k)).drop("_pos")


def epoch_batches(
    df: DataFrame, key: str, batch_size: int, epochs: int, seed: int = 42, m: int | None = None
) -> DataFrame:
    """One row per (epoch, key) with ``batch``: rows shuffled per epoch by
    hash(seed, epoch, key) and cut into consecutive batches of ``batch_size``.
    """
    if m is None:
        m = df.count()
    rows = df.select(key, F.explode(F.sequence(F.lit(1), F.lit(max(epochs, 1)))).alias("epoch"))
    if epochs <= 0:
        rows = rows.limit(0)
    h = keyed_hash(seed, F.col("epoch"), F.col(key))
    rows = rows.withColumn("_h", h)
    indexed = row_index(rows, ["_h", key], by=["epoch"], bucket=hash_bucket(F.col("_h"), m), out="_pos")
    return indexed.select(
        F.col("epoch").cast("int").alias("epoch"),
        F.col(key),
        F.floor(F.col("_pos") / F.lit(batch_size)).cast("int").alias("batch"),
    )
