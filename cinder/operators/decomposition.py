"""Per-group SVD, whitening and symmetric FastICA on array<double> rows.

Work proportional to the rows runs in Spark aggregates with a map-side
partial step (so a group holding a large share of the rows is still summed in
parallel).  Only per-group d x d matrices -- one small row per group -- are
handled in Python, inside tasks, with NumPy.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinder.functions.arrays import matvec, outer_product, subtract
from cinder.session import work_dir

# Pieces over which the rows of a group are dealt when they are joined with the group's values.
PIECES = 64
# Values of seq in a block of readings.
BLOCK = 16_384


def with_group_values(rows: DataFrame, values: DataFrame, by: str, item: str = "seq", how: str = "inner") -> DataFrame:
    """``rows`` joined with the one row per group of ``values``.

    Rows meet their group's values by (group, ``_piece``), where a row's piece follows from ``item``.  A
    group that holds a large share of all rows is thus spread over many tasks.  ``_piece`` stays in the
    result, so that an aggregate by group, piece and item needs no further shuffle.
    """
    pieces = F.explode(F.sequence(F.lit(0), F.lit(PIECES - 1)))
    dealt = rows.withColumn("_piece", F.pmod(F.xxhash64(item), F.lit(PIECES)).cast("int"))
    return dealt.join(values.withColumn("_piece", pieces), [by, "_piece"], how)


def _group_rows(batch: pa.RecordBatch):
    """The vectors (second column) of a batch by length: groups, where each one's rows start, their number, all rows."""
    group, vectors = batch.column(0).to_numpy(), batch.column(1)
    widths = pc.list_value_length(vectors).to_numpy()
    for width in np.unique(widths):
        rows = np.flatnonzero(widths == width)
        rows = rows[np.argsort(group[rows], kind="stable")]
        values = vectors.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(len(rows), width)
        yield *np.unique(group[rows], return_index=True, return_counts=True), values


def _partial_sums(batches):
    for batch in batches:
        for groups, first, n, values in _group_rows(batch):
            yield pa.RecordBatch.from_arrays(
                [pa.array(groups), pa.array(n), pa.array(list(np.add.reduceat(values, first)), pa.list_(pa.float64()))],
                ["group", "n", "sums"])


def _added(partial: DataFrame, by: str) -> DataFrame:
    """Partial sums (``group``, ``n``, ``sums``) added up per group: samples and total."""
    elements = partial.select("group", "n", F.posexplode_outer("sums").alias("i", "value")).groupBy("group", "i").agg(
        F.sum("n").alias("n"), F.sum("value").alias("value"))
    ordered = F.array_sort(F.collect_list(F.when(F.col("i").isNotNull(), F.struct("i", "value"))))
    return elements.groupBy(F.col("group").alias(by)).agg(
        F.max("n").alias("samples"), F.transform(ordered, lambda e: e["value"]).alias("total"))


def group_sums(rows: DataFrame, by: str, vector: Column) -> DataFrame:
    """Per group: its number of ``samples`` and ``total``, the element-wise sum of ``vector``.

    Vectors may have any length, the same for all rows of a group, and no null.  Every Arrow batch is
    summed by itself, so only few rows of a long group are shuffled.
    """
    partial = rows.select(F.col(by).alias("group"), vector.alias("vector")).mapInArrow(
        _partial_sums, "group bigint, n bigint, sums array<double>")
    return _added(partial, by)


def group_means(df: DataFrame, by: str, col: str) -> DataFrame:
    """Per group: samples, d, total and mean vectors."""
    return group_sums(df, by, F.col(col)).withColumns(
        {"d": F.size("total"), "mean": F.transform("total", lambda t: t / F.col("samples"))})


def centre(df: DataFrame, by: str, col: str, means: DataFrame, out: str = "centred") -> DataFrame:
    """Subtract each group's mean vector."""
    return with_group_values(df, means.select(by, F.col("mean").alias("_mean")), by).withColumn(
        out, subtract(F.col(col), F.col("_mean"))
    ).drop("_mean", "_piece")


def group_gram(centred: DataFrame, by: str, col: str) -> DataFrame:
    """Per group: samples, d and the d x d matrix sum of outer products, row-major."""
    sums = group_sums(centred, by, outer_product(col))
    return sums.select(by, "samples", F.round(F.sqrt(F.size("total"))).cast("int").alias("d"), F.col("total").alias("gram"))


def _signed(vectors: np.ndarray) -> np.ndarray:
    """Flip each row so its element of largest absolute value is positive (first on ties)."""
    out = vectors.copy()
    for k in range(out.shape[0]):
        j = int(np.argmax(np.abs(out[k])))
        if out[k, j] < 0:
            out[k] = -out[k]
    return out


def _triangles(batches):
    """R of the QR factorisation of every group's rows in a batch, row by row."""
    for batch in batches:
        for groups, first, n, values in _group_rows(batch):
            factors = [np.linalg.qr(rows, mode="r").ravel() for rows in np.split(values, first[1:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(groups), pa.array(n), pa.array(np.full(len(n), values.shape[1], np.int32)), pa.array(factors, pa.list_(pa.float64()))],
                ["group", "n", "d", "r"])


def _merged_triangles(batches):
    for pdf in batches:
        yield pdf.assign(r=[np.linalg.qr(np.reshape(r, (-1, d)), mode="r").ravel() for r, d in zip(pdf["r"], pdf["d"])])


def _svd_batches(batches):
    for pdf in batches:
        rows = []
        for rec, n, d, r in zip(pdf["group"], pdf["n"], pdf["d"], pdf["r"]):
            _, s, vt = np.linalg.svd(np.reshape(r, (-1, d)), full_matrices=False)
            rows.append((rec, n, d, s.tolist(), _signed(vt).ravel().tolist()))
        yield pd.DataFrame(rows, columns=["group", "samples", "d", "s", "vt"])


def group_svd(rows: DataFrame, by: str, col: str) -> DataFrame:
    """One row per group with more rows than columns: samples, d, singular values s and right vectors vt (row-major).

    A tall and narrow matrix has the singular values of its small triangular QR factor, and so has the
    stack of the factors of its pieces.  Every batch is factorised where it lies, and the factors are
    merged in two levels.  The values never pass through squares, so nearly dependent columns keep
    their small singular values.
    """
    factors = rows.select(F.col(by).alias("group"), col).mapInArrow(_triangles, "group bigint, n bigint, d int, r array<double>")
    stacked = [F.sum("n").alias("n"), F.flatten(F.collect_list("r")).alias("r")]
    nodes = factors.withColumn("node", F.spark_partition_id() % PIECES).groupBy("group", "d", "node").agg(*stacked)
    merged = nodes.select("group", "n", "d", "r").mapInPandas(_merged_triangles, "group bigint, n bigint, d int, r array<double>")
    whole = merged.groupBy("group", "d").agg(*stacked).where("n > d").select("group", "n", "d", "r")
    out = whole.mapInPandas(_svd_batches, "group long, samples long, d int, s array<double>, vt array<double>")
    return out.withColumnRenamed("group", by)


def whitening(svd: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """K = diag(sqrt(n - 1) / s) V^T per group, flattened; groups with a (near) zero
    singular value, or no more samples than channels, are left out."""
    smin = F.array_min("s")
    smax = F.array_max("s")
    keep = svd.where((F.col("samples") > F.col("d")) & (smin > F.lit(rel_tol) * smax))
    k = F.transform(
        F.sequence(F.lit(0), F.col("d") * F.col("d") - 1),
        lambda idx: F.get(F.col("vt"), idx)
        * F.sqrt((F.col("samples") - 1).cast("double"))
        / F.get(F.col("s"), F.floor(idx / F.col("d")).cast("int")),
    )
    return keep.withColumn("K", k)


def apply_matrix(df: DataFrame, by: str, col: str, matrices: DataFrame, matrix_col: str, out: str) -> DataFrame:
    """out = M_g x for each row, with one d x d matrix per group."""
    m = matrices.select(by, F.col(matrix_col).alias("_m"), F.col("d").alias("_d"))
    return with_group_values(df, m, by).withColumn(out, matvec("_m", col, F.col("_d"))).drop("_m", "_d", "_piece")


def reading_blocks(z: DataFrame, by: str) -> tuple[DataFrame, DataFrame]:
    """Vectors ``z`` in blocks of up to ``BLOCK`` values of ``seq``: ``by``, ``block``, ``d`` and ``values`` (one after another).

    The blocks are checkpointed where (``by``, ``block``) puts them, and Spark knows it: a later join with
    something else per block moves only that.  Returns the blocks, and a table of just ``by`` and ``block``.
    """
    spark = z.sparkSession
    work_dir(spark)
    dealt = z.withColumn("block", F.floor(F.col("seq") / BLOCK)).repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), by, "block")
    blocks = dealt.groupBy(by, "block").agg(F.max(F.size("z")).alias("d"), F.flatten(F.collect_list("z")).alias("values"))
    # Adaptive plans do not tell how their result is partitioned.
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        blocks = blocks.sortWithinPartitions(by, "block").checkpoint()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    return blocks, blocks.select(by, "block").checkpoint()


def _moment_sums(z: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Sums over the rows of g(y) z^T and of g'(y), with y = V z."""
    y = z @ v.T
    bell = np.exp(-y * y / 2)
    return np.concatenate([((y * bell).T @ z).ravel(), ((1 - y * y) * bell).sum(0)])


def _partial(groups, counts, sums: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(groups), pa.array(counts, pa.int64()), pa.array(sums, pa.list_(pa.float64()))], ["group", "n", "sums"])


def _moments(batches):
    for batch in batches:
        found = []
        for d, v, values in zip(batch.column("d").to_pylist(), batch.column("V"), batch.column("values")):
            z = values.values.to_numpy().reshape(-1, d)
            found.append((len(z), _moment_sums(z, v.values.to_numpy().reshape(d, d))))
        yield _partial(batch.column(0), [n for n, _ in found], [s for _, s in found])


def _identity_moments(batches):
    for batch in batches:
        for groups, first, n, values in _group_rows(batch):
            yield _partial(groups, n, [_moment_sums(z, np.eye(z.shape[1])) for z in np.split(values, first[1:])])


def ica_moment_sums(readings: tuple[DataFrame, DataFrame] | DataFrame, by: str, v: DataFrame | None = None, run: str | None = None) -> DataFrame:
    """Per group: samples, d and the means over its rows of g(y) z^T (d x d) and of g'(y) (d), with y = V z.

    ``readings`` come from ``reading_blocks``; they stay where they are, and the matrices travel to them.
    A group may have several matrices, told apart by the number ``run``, which then takes the place of ``by``.
    Without ``v``, every V is the identity.  Then ``readings`` are the vectors ``z`` themselves, summed where they lie.
    """
    run, partial = run or by, "group bigint, n bigint, sums array<double>"
    if v is None:
        sums = _added(readings.select(F.col(by).cast("bigint"), "z").mapInArrow(_identity_moments, partial), run)
    else:
        blocks, places = readings
        placed = places.join(v.select(by, F.col(run).cast("bigint").alias("group"), "V"), by)
        both = blocks.join(placed, [by, "block"]).select("group", "d", "V", "values")
        sums = _added(both.mapInArrow(_moments, partial), run)
    means = F.transform("total", lambda s: s / F.col("samples"))
    # d * d + d sums lie between the squares of d and d + 1.
    sized = sums.select(run, "samples", F.floor(F.sqrt(F.size("total"))).cast("int").alias("d"), means.alias("_means"))
    return sized.select(run, "samples", "d", F.slice("_means", 1, F.col("d") * F.col("d")).alias("gz_mean"),
                        F.slice("_means", F.col("d") * F.col("d") + 1, F.col("d")).alias("gp_mean"))


def sym_decorrelation(w: np.ndarray) -> np.ndarray:
    """(W W^T)^(-1/2) W: the nearest orthogonal matrix in the symmetric sense."""
    vals, vecs = np.linalg.eigh(w @ w.T)
    return (vecs * (1.0 / np.sqrt(vals))) @ vecs.T @ w


def initial_rotation(d: int, seed: int = 101) -> np.ndarray:
    """A seeded uniform [0, 1) d x d matrix, made orthogonal."""
    return sym_decorrelation(np.random.RandomState(seed).rand(d, d))


def fastica_update(gz_mean: np.ndarray, gp_mean: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, float]:
    """One symmetric fixed-point round: new V and the convergence measure lim."""
    new = sym_decorrelation(gz_mean - gp_mean[:, None] * v)
    lim = float(np.max(np.abs(np.abs(np.diag(new @ v.T)) - 1.0)))
    return new, lim


def _update_batches(tol):
    def run(batches):
        for pdf in batches:
            rows = []
            for rec, d, gz, gp, v in zip(pdf["group"], pdf["d"], pdf["gz_mean"], pdf["gp_mean"], pdf["V"]):
                d = int(d)
                new, lim = fastica_update(
                    np.asarray(gz, dtype=np.float64).reshape(d, d),
                    np.asarray(gp, dtype=np.float64),
                    np.asarray(v, dtype=np.float64).reshape(d, d),
                )
                rows.append((rec, d, new.ravel().tolist(), lim, bool(lim < tol)))
            yield pd.DataFrame(rows, columns=["group", "d", "V", "lim", "converged"])

    return run


def fastica_round(readings: tuple[DataFrame, DataFrame], by: str, state: DataFrame, tol: float, run: str | None = None) -> DataFrame:
    """Moments for every active group, then its new V, lim and converged flag."""
    run = run or by
    moments = ica_moment_sums(readings, by, state, run)
    staged = moments.join(state.select(run, "V"), run).select(
        F.col(run).alias("group"), "d", "gz_mean", "gp_mean", "V"
    )
    out = staged.mapInPandas(
        _update_batches(tol), "group long, d int, V array<double>, lim double, converged boolean"
    )
    return out.withColumnRenamed("group", run)
