"""Sensor jobs: clean multichannel readings, per-recording statistics, SVD,
whitening and FastICA source separation.

Recordings vary from a few samples to a large share of the table, so nothing
here gathers a whole recording in one task: per-recording numbers are hash
aggregates with partial aggregation, and sample positions are numbered in
ordered blocks of ``seq``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinder.functions import arrays as A
from cinder.functions.random import keyed_normal
from cinder.functions.waves import evenly_spaced, sawtooth, sine, square
from cinder.operators import decomposition as D
from cinder.operators.correlate import cross_correlate
from cinder.operators.ordering import row_index
from cinder.operators.spikes import repaired_spikes
from cinder.operators.store import cached_table, derived_path, digest, exists, file_signature
from cinder.session import work_dir
from cinder.sources.tables import read_table, table_path

TABLE = "sensor_readings"
COLUMNS = ["recording_id", "seq", "reading_id", "t", "recorded_at", "ingested_at", "channels"]
# Samples one window task numbers at most within a recording.
SEQ_BLOCK = 1_000_000
LAGS = range(-3, 4)
# Mixing matrices for simulated observations, by channel count.
MIX_3 = [[1.0, 1.5, 0.5], [2.5, 1.0, 2.0], [1.0, 0.5, 4.0]]
MIX_2 = [[1.0, 1.0], [0.0, 2.0]]
NOISE_SEED = 0
NOISE_SCALE = 0.2
ICA_SEED = 101
ICA_MAX_ROUNDS = 10
ICA_TOL = 1e-3
# Further random starts that show whether a component is stable.
REPEATS = 5


def raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE, COLUMNS)


def channel_counts(raw: DataFrame) -> DataFrame:
    """Per recording: d, the most common length of its non-null channel vectors (ties to the smaller)."""
    lengths = (
        raw.where(F.col("channels").isNotNull())
        .groupBy("recording_id", F.size("channels").alias("len"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = F.max(F.struct(F.col("n"), (-F.col("len")).alias("neg_len")))
    return lengths.groupBy("recording_id").agg(best.alias("b")).select(
        "recording_id", (-F.col("b.neg_len")).cast("int").alias("d")
    )


def judged(raw: DataFrame) -> DataFrame:
    """Checked readings, each with the ``_piece`` of its recording by which they are dealt out."""
    with_d = D.with_group_values(raw, channel_counts(raw), "recording_id", how="left")
    reason = (
        F.when(F.col("channels").isNull(), F.lit("channels missing"))
        .when(F.size("channels") != F.col("d"), F.lit("channel count differs from the recording's"))
        .when(~A.all_finite("channels"), F.lit("null or non-finite channel value"))
    )
    return with_d.withColumn("reason", reason)


def checked_readings(raw: DataFrame) -> DataFrame:
    """Raw readings with the recording's channel count and ``reason`` (null when valid)."""
    return judged(raw).drop("_piece")


def accepted(judged_readings: DataFrame) -> DataFrame:
    """Valid readings, the smallest reading_id kept per (recording_id, seq)."""
    valid = judged_readings.where(F.col("reason").isNull())
    keep = F.min_by(F.struct(*COLUMNS), F.col("reading_id"))
    return valid.groupBy("recording_id", "_piece", "seq").agg(keep.alias("r")).select(*[F.col(f"r.{c}").alias(c) for c in COLUMNS])


def clean_from(raw: DataFrame) -> DataFrame:
    return accepted(judged(raw))


def sensor_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean reading per recording sample; invalid readings and copies removed."""
    return clean_from(raw_readings(spark, data_dir))


def sensor_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return checked_readings(raw_readings(spark, data_dir)).where(F.col("reason").isNotNull())


def write_sensor_ingest(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write clean readings partitioned by recording and the quarantine; reruns overwrite."""
    sensor_ingest(spark, data_dir).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        "recording_id"
    ).parquet(f"{out_dir}/readings_clean")
    sensor_quarantine(spark, data_dir).write.mode("overwrite").parquet(f"{out_dir}/readings_quarantine")


def stable_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings, written once per input to the shared work folder for jobs that make several passes."""
    return cached_table(spark, "readings_clean", [table_path(data_dir, TABLE)], lambda: sensor_ingest(spark, data_dir))


def sensor_recording_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recording: raw rows, repeats, clean samples, invalid and late readings, d and ranges."""
    raw = raw_readings(spark, data_dir)
    checked = checked_readings(raw)
    late = F.col("ingested_at") > F.col("recorded_at") + F.expr("INTERVAL 1 HOUR")
    # Two plain aggregates instead of three distinct counts: copies of a reading
    # collapse map-side into one row per (recording, reading_id) first.
    per_reading = checked.groupBy("recording_id", "reading_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(F.col("reason").isNotNull().cast("int")).alias("bad"),
        F.max(late.cast("int")).alias("is_late"),
        F.max("d").alias("d"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.min("recorded_at").alias("first_at"),
        F.max("recorded_at").alias("last_at"),
    )
    per_rec = per_reading.groupBy("recording_id").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("_ids"),
        F.sum("bad").alias("invalid"),
        F.max("d").alias("channels"),
        F.min("first_seq").alias("first_seq"),
        F.max("last_seq").alias("last_seq"),
        F.sum("is_late").alias("late"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    )
    samples = clean_from(raw).groupBy("recording_id").agg(F.count(F.lit(1)).alias("samples"))
    return per_rec.join(samples, "recording_id", "left").select(
        "recording_id",
        F.col("rows").cast("bigint"),
        (F.col("rows") - F.col("_ids")).cast("bigint").alias("repeats"),
        F.coalesce(F.col("samples"), F.lit(0)).cast("bigint").alias("samples"),
        F.col("invalid").cast("bigint"),
        F.col("channels").cast("int"),
        "first_seq", "last_seq",
        F.col("late").cast("bigint"),
        "first_at", "last_at",
    )


def channel_means(clean: DataFrame) -> DataFrame:
    return D.group_means(clean, "recording_id", "channels")


def sensor_channel_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recording: samples, element-wise mean and total of the channel vectors."""
    clean = stable_clean(spark, data_dir)
    return channel_means(clean).select("recording_id", "samples", "mean", "total")


def centred_readings(clean: DataFrame) -> DataFrame:
    return D.centre(clean, "recording_id", "channels", channel_means(clean))


def sensor_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean reading minus its recording's channel means."""
    return centred_readings(stable_clean(spark, data_dir)).select("recording_id", "seq", "centred")


def sensor_channel_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel vector spread into ch0..ch2 and packed back from the non-null columns."""
    clean = sensor_ingest(spark, data_dir)
    chs = [F.get(F.col("channels"), i).alias(f"ch{i}") for i in range(3)]
    staged = clean.select("recording_id", "seq", *chs)
    packed = F.filter(F.array("ch0", "ch1", "ch2"), lambda x: x.isNotNull())
    return staged.withColumn("packed", packed)


def sensor_linear_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channels mixed through the fixed 3 x 3 or 2 x 2 matrix for their width."""
    clean = sensor_ingest(spark, data_dir)
    size = F.size("channels")
    mixed = F.when(size == 3, A.linear_map("channels", MIX_3)).when(size == 2, A.linear_map("channels", MIX_2))
    return clean.select("recording_id", "seq", mixed.alias("mixed")).where(F.col("mixed").isNotNull())


def sensor_outer_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading's channel vector times itself, flattened row by row."""
    return sensor_ingest(spark, data_dir).select("recording_id", "seq", A.outer_product("channels").alias("outer"))


def sensor_gaussian_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """g(y) and g'(y) of the separation contrast, element-wise on centred readings."""
    centred = centred_readings(stable_clean(spark, data_dir))
    return centred.select(
        "recording_id", "seq", A.gaussian_g("centred").alias("g"), A.gaussian_g_prime("centred").alias("g_prime")
    )


def sensor_periodic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sine (w = 3), square (sign of cos, w = 6) and sawtooth (w = 2) of each reading's time."""
    t = F.col("t")
    return sensor_ingest(spark, data_dir).select(
        "recording_id", "seq", "t",
        sine(t, 3.0).alias("sine"), square(t, 6.0).alias("square"), sawtooth(t, 2.0).alias("sawtooth"),
    )


def sensor_add_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channels plus 0.2 times a standard normal draw keyed by (seed, recording, seq, element)."""
    clean = sensor_ingest(spark, data_dir)

    def noisy(x, i):
        return x + F.lit(NOISE_SCALE) * keyed_normal(NOISE_SEED, F.col("recording_id"), F.col("seq"), i)

    return clean.select("recording_id", "seq", F.transform("channels", noisy).alias("noisy"))


def positions(clean: DataFrame) -> DataFrame:
    """Add ``position`` (0-based in seq order) per recording, numbered in seq blocks."""
    bucket = F.floor(F.col("seq") / F.lit(SEQ_BLOCK))
    return row_index(clean, ["seq"], by=["recording_id"], bucket=bucket)


def sensor_time_axis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evenly spaced times from 0 to 10 per recording, in sample order."""
    clean = stable_clean(spark, data_dir)
    counts = clean.groupBy("recording_id").agg(F.count(F.lit(1)).alias("_n"))
    placed = D.with_group_values(positions(clean.select("recording_id", "seq")), counts, "recording_id")
    return placed.select(
        "recording_id", "seq", "position", evenly_spaced(F.col("position"), F.col("_n"), 0.0, 10.0).alias("axis")
    )


def sensor_cross_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """sum_i x[i + k] y[i] per recording for lags -3..3 (x, y: channels 0 and 1).

    Recordings are cut into pieces, so a long one spreads over many tasks.
    """
    clean = stable_clean(spark, data_dir).where(F.size("channels") >= 2)
    placed = positions(clean.select("recording_id", "seq", "channels")).select(
        "recording_id", "position",
        F.get(F.col("channels"), 0).alias("x"), F.get(F.col("channels"), 1).alias("y"),
    )
    return cross_correlate(placed, "recording_id", "x", "y", LAGS)


def sensor_spike_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings far outside their recording's usual range, replaced by values between their neighbours."""
    clean = stable_clean(spark, data_dir).select("recording_id", "seq", "channels")
    return repaired_spikes(clean, "recording_id").select("recording_id", "seq", "spike", "repaired")


def write_spike_repair(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the clean readings with spikes repaired; separation can read them like the clean table."""
    rows = repaired_spikes(stable_clean(spark, data_dir), "recording_id").where("repaired is not null")
    rows.withColumn("channels", F.col("repaired")).select(*COLUMNS).write.mode("overwrite").parquet(f"{out_dir}/readings_repaired")


def decomposed(clean: DataFrame) -> DataFrame:
    """Per recording with more samples than channels: samples, d, mean, singular values s and right vectors vt."""
    means = channel_means(clean)
    centred = D.centre(clean, "recording_id", "channels", means)
    return D.group_svd(centred, "recording_id", "centred").join(means.select("recording_id", "mean"), "recording_id")


def sensor_svd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Singular values and right singular vectors of each recording's centred matrix."""
    svd = decomposed(stable_clean(spark, data_dir))
    comps = svd.select(
        "recording_id", "samples", "d",
        F.posexplode("s").alias("component", "singular_value"), "vt",
    )
    return comps.select(
        "recording_id",
        F.col("component").cast("int"),
        "samples",
        "singular_value",
        F.slice("vt", F.col("component") * F.col("d") + 1, F.col("d")).alias("right_vector"),
    )


def sensor_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each component's share of variance, the running share and which components are kept."""
    svd = sensor_svd(spark, data_dir)
    w = Window.partitionBy("recording_id")
    run = Window.partitionBy("recording_id").orderBy("component").rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum(F.pow("singular_value", 2)).over(w)
    share = F.when(total > 0, F.pow("singular_value", 2) / total)
    staged = svd.withColumn("share", share).withColumn("cumulative", F.sum("share").over(run))
    before = F.coalesce(F.col("cumulative") - F.col("share"), F.lit(0.0))
    return staged.select(
        "recording_id", "component", "share", "cumulative",
        (F.col("share").isNotNull() & (F.col("component") < 3)).alias("keep_fixed"),
        F.coalesce(F.col("share").isNotNull() & (before <= F.lit(0.95)), F.lit(False)).alias("keep_95"),
    )


def whitening_table(clean: DataFrame) -> DataFrame:
    """Per recording its mean and the whitening matrix K; recordings without full rank have none."""
    return D.whitening(decomposed(clean)).select("recording_id", "samples", "d", "s", "vt", "mean", "K")


def whitened(clean: DataFrame, white: DataFrame) -> DataFrame:
    """z = K (x - mean) for every reading of a recording in ``white``."""
    centred = D.centre(clean, "recording_id", "channels", white)
    return D.apply_matrix(centred, "recording_id", "centred", white, "K", "z").select("recording_id", "seq", "z")


def whitened_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The whitened readings and the whitening table, each written once per input to the
    shared work folder and reused by whitening, moments, FastICA and separation jobs."""
    inputs = [table_path(data_dir, TABLE)]
    white = cached_table(spark, "whitening", inputs, lambda: whitening_table(stable_clean(spark, data_dir)))
    z = cached_table(spark, "whitened_readings", inputs, lambda: whitened(stable_clean(spark, data_dir), white))
    return z, white


def sensor_whiten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centred channels projected on principal components with unit sample variance."""
    z, _ = whitened_tables(spark, data_dir)
    return z.select("recording_id", "seq", "z")


def matrix_rows(df: DataFrame, by: str, matrix: str, name: str) -> DataFrame:
    """(group, matrix, i, j, value) rows of a flattened d x d matrix column."""
    return df.select(by, "d", F.posexplode(matrix).alias("k", "value")).select(
        by, F.lit(name).alias("matrix"),
        F.floor(F.col("k") / F.col("d")).cast("int").alias("i"),
        (F.col("k") % F.col("d")).cast("int").alias("j"),
        "value",
    )


def write_whitening(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Save each recording's mean (as row 0) and K as (i, j, value) rows."""
    _, white = whitened_tables(spark, data_dir)
    means = white.select("recording_id", F.lit("mean").alias("matrix"), F.posexplode("mean").alias("j", "value"))
    means = means.select("recording_id", "matrix", F.lit(0).alias("i"), F.col("j").cast("int"), "value")
    matrix_rows(white, "recording_id", "K", "K").unionByName(means).write.mode("overwrite").parquet(
        f"{out_dir}/whitening"
    )


def sensor_ica_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """One fixed-point step's moments per recording for the identity rotation."""
    z, _ = whitened_tables(spark, data_dir)
    moments = D.ica_moment_sums(z, "recording_id")
    update = F.transform(
        F.sequence(F.lit(0), F.col("d") * F.col("d") - 1),
        lambda k: F.get(F.col("gz_mean"), k)
        - F.when(F.floor(k / F.col("d")) == k % F.col("d"), F.get(F.col("gp_mean"), F.floor(k / F.col("d")).cast("int"))).otherwise(0.0),
    )
    return moments.select("recording_id", "samples", "gz_mean", "gp_mean", update.alias("update"))


def _initial_state(white: DataFrame, seeds: list[int]) -> DataFrame:
    """A random orthogonal V per recording and seed, told apart by ``run``."""
    def init(batches):
        for pdf in batches:
            yield pdf.assign(V=[D.initial_rotation(int(d), int(seed)).ravel().tolist() for d, seed in zip(pdf["d"], pdf["seed"])])

    runs = white.select("recording_id", "d", F.explode(F.lit(seeds)).alias("seed"))
    run = F.col("recording_id") if len(seeds) == 1 else F.xxhash64("recording_id", "seed")
    return runs.mapInPandas(init, "recording_id long, d int, seed int, V array<double>").withColumn("run", run)


def fast_ica(z: DataFrame, white: DataFrame, run_dir: str, seeds: list[int] | None = None) -> tuple[DataFrame, DataFrame]:
    """Run FastICA per recording of ``white``, resuming from the last finished round in ``run_dir``.

    Each round writes the state of every recording (V, lim, converged) to the
    run folder; the driver only loops and counts the recordings still
    running.  Returns the round history and the final V per recording.  With several
    ``seeds``, every recording is separated from as many random starts in the same rounds.
    """
    spark = z.sparkSession

    def state_path(r: int) -> str:
        return f"{run_dir}/round={r}"

    start = 0
    for r in range(ICA_MAX_ROUNDS, 0, -1):
        if exists(spark, f"{state_path(r)}/_SUCCESS"):
            start = r
            break
    if start == 0:
        _initial_state(white, seeds or [ICA_SEED]).withColumns(
            {"lim": F.lit(None).cast("double"), "converged": F.lit(False)}
        ).write.mode("overwrite").parquet(state_path(0))
    readings = None
    for r in range(start + 1, ICA_MAX_ROUNDS + 1):
        active = spark.read.parquet(state_path(r - 1)).where(~F.col("converged"))
        if active.limit(1).count() == 0:
            break
        readings = readings or D.reading_blocks(z, "recording_id")
        updated = D.fastica_round(readings, "recording_id", active, ICA_TOL, "run")
        updated.join(active.select("run", "recording_id", "seed"), "run").write.mode("overwrite").parquet(state_path(r))
    history = spark.read.parquet(run_dir)
    rounds = history.where(F.col("round") >= 1)
    last = Window.partitionBy("run")
    final = (
        history.withColumn("_last", F.max("round").over(last))
        .where(F.col("round") == F.col("_last"))
        .select("recording_id", "seed", "d", "V", "converged")
    )
    return rounds, final


def run_fast_ica(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Round history, final V per recording and the whitened readings of the table, kept for later jobs."""
    z, white = whitened_tables(spark, data_dir)
    path = table_path(data_dir, TABLE)
    run = digest(path, file_signature(spark, path), ICA_SEED, ICA_TOL, "runs")
    return *fast_ica(z, white, f"{work_dir(spark)}/fast_ica/{run}"), z


def sensor_fast_ica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-by-round convergence of symmetric FastICA per recording."""
    rounds, _, _ = run_fast_ica(spark, data_dir)
    return rounds.select("recording_id", F.col("round").cast("int"), "lim", "converged")


def component_matches(final: DataFrame, repeats: DataFrame) -> DataFrame:
    """How well every component (row of V) of a separation returns in its repeats: mean and lowest match.

    A match is the largest absolute product with a row of the repeat's V, which is the absolute correlation
    of the two recovered signals.  Both tables have recording_id, d and V.
    """
    def match(batches):
        for pdf in batches:
            rows = []
            for rec, d, v, other in zip(pdf["recording_id"], pdf["d"], pdf["V"], pdf["other"]):
                products = np.abs(np.reshape(v, (d, d)) @ np.reshape(other, (d, d)).T).max(1)
                rows += [(rec, k, x) for k, x in enumerate(products.tolist())]
            yield pd.DataFrame(rows, columns=["recording_id", "component", "match"])

    pairs = final.select("recording_id", "d", "V").join(repeats.select("recording_id", F.col("V").alias("other")), "recording_id")
    return pairs.mapInPandas(match, "recording_id long, component int, match double").groupBy("recording_id", "component").agg(
        F.avg("match").alias("mean_match"), F.min("match").alias("lowest_match"))


def sensor_separation_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which recovered sources can be trusted: how well each returns from five other random starts."""
    _, final, z = run_fast_ica(spark, data_dir)
    _, white = whitened_tables(spark, data_dir)
    seeds = [ICA_SEED + k for k in range(1, REPEATS + 1)]
    _, repeats = fast_ica(z, white, derived_path(spark, "separation_repeats", [table_path(data_dir, TABLE)]), seeds)
    return component_matches(final, repeats).join(white.select("recording_id", "samples"), "recording_id").select(
        "recording_id", "component", "samples", "mean_match", "lowest_match")


def sensor_source_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Independent sources V z for every clean reading of a whitened recording."""
    _, final, z = run_fast_ica(spark, data_dir)
    sources = D.apply_matrix(z, "recording_id", "z", final, "V", "sources")
    return sources.select("recording_id", "seq", "sources")


def _unmixing(final: DataFrame, white: DataFrame) -> DataFrame:
    """W = V K per recording (flattened), from the final rotation and the whitening matrix."""

    def multiply(batches):
        for pdf in batches:
            ws = []
            for d, v, k in zip(pdf["d"], pdf["V"], pdf["K"]):
                d = int(d)
                ws.append((np.asarray(v).reshape(d, d) @ np.asarray(k).reshape(d, d)).ravel().tolist())
            yield pd.DataFrame({"recording_id": pdf["recording_id"], "d": pdf["d"], "W": ws})

    both = final.join(white.select("recording_id", "K"), "recording_id")
    return both.select("recording_id", "d", "V", "K").mapInPandas(
        multiply, "recording_id long, d int, W array<double>"
    )


def saved_unmixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recording its d, mean and W, written once per input for jobs that separate further readings."""
    def build() -> DataFrame:
        _, final, _ = run_fast_ica(spark, data_dir)
        _, white = whitened_tables(spark, data_dir)
        return _unmixing(final, white).join(white.select("recording_id", "mean"), "recording_id")

    return cached_table(spark, "unmixing", [table_path(data_dir, TABLE)], build)


def unmixed(readings: DataFrame, saved: DataFrame) -> DataFrame:
    """Add ``sources`` = W (channels - mean) to readings of recordings in ``saved`` (d, mean, W)."""
    centred = D.centre(readings, "recording_id", "channels", saved)
    return D.apply_matrix(centred, "recording_id", "centred", saved, "W", "sources").drop("centred")


def _kept(df: DataFrame, path: str) -> DataFrame:
    """``df`` as written to ``path``, now or by an earlier run that was stopped later."""
    if not exists(df.sparkSession, f"{path}/_SUCCESS"):
        df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def source_recovery(readings: DataFrame, run_dir: str) -> DataFrame:
    """How well blind separation brings back sources that are known.

    ``readings`` has recording_id, seq, channels and ``known``, as many source values as there are
    channels.  Only the channels are separated.  Returns, for each recording with a whitening matrix and
    each known source, the recovered component with the largest absolute Pearson correlation (the first on
    ties).  ``run_dir`` belongs to this table of readings; a stopped run goes on from there.
    """
    white = _kept(whitening_table(readings), f"{run_dir}/whitening")
    z = _kept(whitened(readings, white), f"{run_dir}/whitened")
    _, final = fast_ica(z, white, f"{run_dir}/rounds")
    saved = _kept(_unmixing(final, white).join(white.select("recording_id", "mean"), "recording_id"), f"{run_dir}/unmixing")
    both = unmixed(readings, saved).select("recording_id", "seq", F.concat("known", "sources").alias("both"))
    centred = D.centre(both, "recording_id", "both", D.group_means(both, "recording_id", "both"))
    gram = D.group_gram(centred, "recording_id", "centred").withColumn("n", (F.col("d") / 2).cast("int"))
    at = lambda i, j: F.get("gram", (i * F.col("d") + j).cast("int"))
    pairs = gram.withColumn("source", F.explode(F.sequence(F.lit(0), F.col("n") - 1))).withColumn(
        "component", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
    i, j = F.col("source"), F.col("component") + F.col("n")
    scored = pairs.withColumn("correlation", F.abs(at(i, j)) / F.sqrt(at(i, i) * at(j, j)))
    best = F.max(F.struct("correlation", (-F.col("component")).alias("first"))).alias("best")
    return scored.groupBy("recording_id", "source", "samples").agg(best).select(
        "recording_id", "source", "samples", (-F.col("best.first")).alias("component"), "best.correlation")


def sensor_unmixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recording, the unmixing matrix W = V K that maps centred channels to sources, as (i, j, value) rows."""
    _, final, _ = run_fast_ica(spark, data_dir)
    _, white = whitened_tables(spark, data_dir)
    w = _unmixing(final, white)
    return matrix_rows(w, "recording_id", "W", "W").select("recording_id", "i", "j", "value")


def write_source_separation(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write W = V K per recording as (i, j, value) rows, the round history and the sources."""
    rounds, final, z = run_fast_ica(spark, data_dir)
    _, white = whitened_tables(spark, data_dir)
    matrix_rows(_unmixing(final, white), "recording_id", "W", "W").write.mode("overwrite").parquet(f"{out_dir}/unmixing")
    rounds.write.mode("overwrite").parquet(f"{out_dir}/ica_rounds")
    D.apply_matrix(z, "recording_id", "z", final, "V", "sources").select("recording_id", "seq", "sources").write.mode(
        "overwrite"
    ).parquet(f"{out_dir}/sources")
