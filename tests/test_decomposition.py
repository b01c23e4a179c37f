"""SVD, whitening and FastICA per recording, checked against NumPy and by invariants."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinder.operators import decomposition as D
from cinder.plans import sensors


@pytest.fixture(scope="module")
def clean_by_recording(spark, sf01):
    rows = sensors.sensor_ingest(spark, sf01).select("recording_id", "seq", "channels").collect()
    out = {}
    for r in sorted(rows, key=lambda r: (r[0], r[1])):
        out.setdefault(r[0], []).append(r[2])
    return {k: np.asarray(v, dtype=float) for k, v in out.items()}


def test_svd_matches_numpy(spark, sf01, clean_by_recording):
    got = sensors.sensor_svd(spark, sf01).collect()
    assert got
    for row in got:
        x = clean_by_recording[row["recording_id"]]
        xc = x - x.mean(axis=0)
        s = np.linalg.svd(xc, compute_uv=False)
        assert row["samples"] == len(x)
        assert row["singular_value"] == pytest.approx(s[row["component"]], rel=1e-7, abs=1e-9)
        v = np.asarray(row["right_vector"])
        assert np.linalg.norm(v) == pytest.approx(1.0, abs=1e-9)
        assert v[np.argmax(np.abs(v))] > 0
        # v is a right singular vector: X^T X v = s^2 v.
        assert np.allclose(xc.T @ xc @ v, s[row["component"]] ** 2 * v, rtol=1e-6, atol=1e-6 * s[0] ** 2)


def test_explained_variance_flags(spark, sf01):
    rows = sensors.sensor_explained_variance(spark, sf01).collect()
    by = {}
    for r in rows:
        by.setdefault(r["recording_id"], []).append(r)
    for comps in by.values():
        comps.sort(key=lambda r: r["component"])
        assert sum(r["share"] for r in comps) == pytest.approx(1.0)
        assert [r["keep_fixed"] for r in comps] == [r["component"] < 3 for r in comps]
        kept = [r for r in comps if r["keep_95"]]
        assert kept and kept[-1]["cumulative"] > 0.95
        assert all(r["cumulative"] <= 0.95 for r in kept[:-1])


def test_whitened_covariance_is_identity(spark, sf01):
    z = sensors.sensor_whiten(spark, sf01).collect()
    by = {}
    for r in z:
        by.setdefault(r["recording_id"], []).append(r["z"])
    assert by
    for vecs in by.values():
        m = np.asarray(vecs)
        assert np.allclose(m.mean(axis=0), 0.0, atol=1e-9)
        assert np.allclose(np.cov(m, rowvar=False, ddof=1), np.eye(m.shape[1]), atol=1e-6)


def test_sym_decorrelation_is_orthogonal():
    v = D.initial_rotation(3)
    assert np.allclose(v @ v.T, np.eye(3), atol=1e-12)


def test_fast_ica_rounds_and_sources(spark, sf01):
    rounds = sensors.sensor_fast_ica(spark, sf01).collect()
    by = {}
    for r in rounds:
        by.setdefault(r["recording_id"], []).append(r)
    for rows in by.values():
        rows.sort(key=lambda r: r["round"])
        assert [r["round"] for r in rows] == list(range(1, len(rows) + 1))
        assert len(rows) <= 10
        assert not any(r["converged"] for r in rows[:-1])
        assert all(r["lim"] >= 1e-3 for r in rows[:-1])
        assert rows[-1]["converged"] == (rows[-1]["lim"] < 1e-3)
    sources = sensors.sensor_source_separation(spark, sf01).collect()
    z = {(r["recording_id"], r["seq"]): r["z"] for r in sensors.sensor_whiten(spark, sf01).collect()}
    assert len(sources) == len(z)
    per = {}
    for r in sources:
        per.setdefault(r["recording_id"], []).append((r["sources"], z[(r["recording_id"], r["seq"])]))
    for rec, pairs in per.items():
        s = np.asarray([p[0] for p in pairs])
        zz = np.asarray([p[1] for p in pairs])
        assert np.allclose(np.cov(s, rowvar=False, ddof=1), np.eye(s.shape[1]), atol=1e-6)
        converged = by[rec][-1]["converged"]
        if converged and len(s) >= 1000:
            def kurt(a):
                a = (a - a.mean(axis=0)) / a.std(axis=0)
                return np.abs((a ** 4).mean(axis=0) - 3.0).sum()
            assert kurt(s) >= kurt(zz) - 0.05


def test_svd_of_known_matrices(spark):
    """A hand case, groups over many batches, too few rows, and channels that nearly repeat each other, against NumPy."""
    draw = np.random.default_rng(8)
    near = draw.standard_normal((3000, 2))
    data = {1: np.array([[2.0, 0.0], [0.0, 1.0], [-2.0, 0.0], [0.0, -1.0]]), 2: np.column_stack([near, near[:, 0] + 1e-11 * near[:, 1]]),
            3: draw.standard_normal((5000, 7)) * 10.0 ** np.arange(-6, 1), 4: np.ones((2, 2)), 5: np.zeros((9, 2))}
    rows = [(g, v) for g, x in data.items() for v in x.tolist()]
    table = spark.createDataFrame(rows, "g long, x array<double>").repartition(9)
    found = {r.g: r for r in D.group_svd(table, "g", "x").collect()}
    assert set(found) == {1, 2, 3, 5}
    for g, r in found.items():
        s = np.linalg.svd(data[g], compute_uv=False)
        # Rounding errors are in proportion to the largest value; squares would lose half of the digits.
        assert (r.samples, r.d) == data[g].shape and np.allclose(r.s, s, rtol=1e-6, atol=1e-14 * s[0])
    assert np.allclose(found[1].s, [np.sqrt(8.0), np.sqrt(2.0)]) and np.allclose(found[1].vt, [1.0, 0.0, 0.0, 1.0])


def test_a_round_of_separation_moves_no_readings(spark, monkeypatch):
    """Moments equal NumPy's, and the only exchanges carry matrices."""
    monkeypatch.setattr(D, "BLOCK", 100)
    draw = np.random.default_rng(9)
    z, v = {1: draw.standard_normal((1000, 3)), 2: draw.standard_normal((40, 2))}, {1: D.initial_rotation(3), 2: D.initial_rotation(2)}
    rows = spark.createDataFrame([(g, i, x) for g, m in z.items() for i, x in enumerate(m.tolist())], "g long, seq long, z array<double>")
    state = spark.createDataFrame([(g, m.ravel().tolist()) for g, m in v.items()], "g long, V array<double>")
    readings = D.reading_blocks(rows, "g")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        moments = D.ica_moment_sums(readings, "g", state)
        found = {r.g: r for r in moments.collect()}
        plan = moments._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # The first join reads the stored values on its left side.
    assert "Exchange" not in plan.split("SortMergeJoin", 1)[1].split("values", 1)[0]
    for g, m in z.items():
        y = m @ v[g].T
        bell = np.exp(-y ** 2 / 2)
        assert found[g].samples == len(m)
        assert np.allclose(found[g].gz_mean, ((y * bell).T @ m / len(m)).ravel())
        assert np.allclose(found[g].gp_mean, ((1 - y ** 2) * bell).mean(0))


def test_moments_of_the_identity_move_no_vectors(spark):
    """One pass over the vectors needs no blocks of them: only sums are shuffled."""
    z = {g: np.random.default_rng(g).normal(size=(40 + g, g)) for g in (2, 3)}
    rows = spark.createDataFrame([(g, i, row.tolist()) for g, m in z.items() for i, row in enumerate(m)], "g long, seq long, z array<double>")
    found = {r.g: r for r in D.ica_moment_sums(rows, "g").collect()}
    for g, m in z.items():
        bell = np.exp(-m ** 2 / 2)
        assert (found[g].samples, found[g].d) == m.shape
        assert np.allclose(found[g].gz_mean, ((m * bell).T @ m / len(m)).ravel())
        assert np.allclose(found[g].gp_mean, ((1 - m ** 2) * bell).mean(0))


def test_unmixing_maps_centred_channels_to_sources(spark, sf01, clean_by_recording):
    w_rows = sensors.sensor_unmixing(spark, sf01).collect()
    mats = {}
    for r in w_rows:
        mats.setdefault(r["recording_id"], {})[(r["i"], r["j"])] = r["value"]
    sources = {(r["recording_id"], r["seq"]): r["sources"] for r in sensors.sensor_source_separation(spark, sf01).collect()}
    clean = sensors.sensor_ingest(spark, sf01).select("recording_id", "seq", "channels").collect()
    assert mats
    for rec, cells in mats.items():
        d = int(np.sqrt(len(cells)))
        w = np.array([[cells[(i, j)] for j in range(d)] for i in range(d)])
        x = clean_by_recording[rec]
        mean = x.mean(axis=0)
        for row in [r for r in clean if r["recording_id"] == rec][:50]:
            got = w @ (np.asarray(row["channels"]) - mean)
            assert np.allclose(got, sources[(rec, row["seq"])], atol=1e-6)


def test_sums_of_vectors_of_any_width(spark):
    """Made-up groups: one of 100 values a row, one of a single value, one of empty vectors."""
    wide = np.random.default_rng(3).standard_normal((500, 100))
    rows = [(1, v) for v in wide.tolist()] + [(2, [0.5]), (2, [1.0]), (3, [])]
    data = spark.createDataFrame(rows, "g long, x array<double>").repartition(7)
    sums = {r.g: r for r in D.group_sums(data, "g", F.col("x")).collect()}
    assert {g: r.samples for g, r in sums.items()} == {1: 500, 2: 2, 3: 1}
    assert np.allclose(sums[1].total, wide.sum(0))
    assert sums[2].total == [1.5] and sums[3].total == []


def test_rows_of_one_group_meet_its_values_in_many_pieces(spark):
    """Without broadcasts, the join deals a single long group over many partitions and loses no row."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold"), spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        rows = spark.range(10_000).select(F.lit(1).alias("g"), F.col("id").alias("seq"))
        joined = D.with_group_values(rows, spark.createDataFrame([(1, 7.0)], "g int, v double"), "g")
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == 10_000 and max(sizes) < 5_000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before[0])
        spark.conf.set("spark.sql.adaptive.enabled", before[1])


def test_stable_components_return_from_other_starts(spark, sf01):
    found = sensors.sensor_separation_stability(spark, sf01).collect()
    _, white = sensors.whitened_tables(spark, sf01)
    d = {r.recording_id: (r.d, r.samples) for r in white.collect()}
    assert {(r.recording_id, r.component) for r in found} == {(k, i) for k, (n, _) in d.items() for i in range(n)}
    for r in found:
        n, samples = d[r.recording_id]
        assert r.samples == samples and n ** -0.5 - 1e-6 <= r.lowest_match <= r.mean_match + 1e-12 <= 1 + 1e-6
    assert max(r.lowest_match for r in found if r.samples >= 1000) > 0.99
