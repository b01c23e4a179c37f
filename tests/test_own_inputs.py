"""Jobs that take the user's own files, networks and readings."""

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from cinder.operators.store import load_arrays
from cinder.plans import churn_models, sensors
from cinder.sources.csv import labelled_rows, read_csv
from cinder.streaming.sensors import separation_stream


def test_csv_of_any_layout(spark, tmp_path):
    """Two made-up files: awkward text keeps its form, and no record is split or shifted."""
    (tmp_path / "a.csv").write_text('id,note,size,city,y\n1,"a, ""b""\nc",2.5, Ünna ,0\n2,,,"",1\n', encoding="utf-8")
    (tmp_path / "b.csv").write_text("id,note,size,city,y\n3,back\\slash,4,x,1\n", encoding="utf-8")
    table = read_csv(spark, str(tmp_path))
    assert sorted(labelled_rows(table, 0, slice(2, 4), -1).collect()) == [(1, 2.5, " Ünna ", 0), (2, None, "", 1), (3, 4.0, "x", 1)]
    assert {r.id: r.note for r in table.collect()} == {1: 'a, "b"\nc', 2: None, 3: "back\\slash"}


def _prices(spark, recent_open):
    """A made-up ticker with 70 history days and 3 recent ones, and one with too short a history."""
    day = lambda i: datetime.date(2020, 1, 1) + datetime.timedelta(i)
    opens = [100 + 10 * float(np.sin(i / 5)) for i in range(70)]
    rows = [("A", day(i), "history", i, x) for i, x in enumerate(opens)]
    rows += [("A", day(70 + i), "recent", 70 + i, recent_open + i) for i in range(3)]
    rows += [("B", day(i), "history" if i < 5 else "recent", i, 1.0 + i) for i in range(7)]
    return spark.createDataFrame(rows, "ticker string, trade_date date, segment string, position long, open double"), opens


def test_search_among_own_networks(spark, sf001):
    networks = [([4], "glorot", 0.0, "adam"), ([3, 2], "uniform", 0.5, "rmsprop")]
    rows = {r.candidate_id: r for r in churn_models.churn_network_search(spark, sf001, networks).collect()}
    assert [(rows[c].hidden, rows[c].init, rows[c].dropout, rows[c].optimizer) for c in (0, 1)] == networks
    best = max(rows, key=lambda c: (rows[c].mean_accuracy, -c))
    assert [c for c in rows if rows[c].is_best] == [best]
    store = f"{churn_models.model_dir(spark, sf001, 'churn_network_search')}/{churn_models.digest(networks)}"
    folds = [r.accuracy for r in spark.read.parquet(f"{store}/fold_scores").where(F.col("candidate_id") == best).collect()]
    assert len(folds) == 3
    assert (rows[best].mean_accuracy, rows[best].std_accuracy) == pytest.approx((np.mean(folds), np.std(folds)))
    assert load_arrays(spark, f"{store}/best")[0]["0.theta"].size == [11 * 4 + 4 + 4 + 1, 11 * 3 + 3 + 3 * 2 + 2 + 2 + 1][best]


def test_known_sources_come_back(spark, tmp_path):
    """A made-up mixture of a sine and a square wave."""
    t = np.linspace(0, 40, 2000)
    known = np.stack([np.sin(t), np.sign(np.cos(2.7 * t))], 1)
    rows = [(9, i, k, m) for i, (k, m) in enumerate(zip(known.tolist(), (known @ [[1.0, 0.4], [0.5, 2.0]]).tolist()))]
    readings = spark.createDataFrame(rows, "recording_id long, seq long, known array<double>, channels array<double>")
    found = sensors.source_recovery(readings, str(tmp_path / "run")).orderBy("source").collect()
    assert [(r.source, r.samples) for r in found] == [(0, 2000), (1, 2000)]
    assert {r.component for r in found} == {0, 1} and min(r.correlation for r in found) > 0.98


def test_stream_separates_late_and_repeated_readings(spark, tmp_path):
    """Made-up readings, one file a micro-batch: the smallest valid reading_id counts, whenever it arrives."""
    schema = "recording_id long, seq long, reading_id long, t double, recorded_at timestamp, ingested_at timestamp, channels array<double>"
    batches = [
        [(1, 0, 5, [3.0, 1.0]), (1, 1, 6, [2.0, 2.0]), (2, 0, 7, [1.0, 1.0])],
        [(1, 0, 4, [5.0, 1.0]), (1, 1, 3, None), (1, 1, 6, [2.0, 2.0]), (1, 2, 8, [1.0, float("nan")])],
        [(1, 0, 9, [8.0, 8.0]), (1, 1, 2, [1.0]), (1, 2_000_000, 10, [1.0, 1.0])],
    ]
    table = tmp_path / "sensor_readings.parquet"
    for rows in batches:
        full = [(*row[:3], 0.0, None, None, row[3]) for row in rows]
        spark.createDataFrame(full, schema).coalesce(1).write.mode("append").parquet(str(table))
    saved = spark.createDataFrame(
        [(1, 2, [1.0, 1.0], [2.0, 0.0, 0.0, 1.0])], "recording_id long, d int, mean array<double>, W array<double>")
    for _ in range(2):
        got = separation_stream(spark, str(tmp_path), saved, str(tmp_path / "out"), max_files_per_trigger=1)
        assert sorted(tuple(r) for r in got.collect()) == [
            (1, 0, 4, [8.0, 0.0]), (1, 1, 6, [2.0, 1.0]), (1, 2_000_000, 10, [0.0, 0.0])]
    assert spark.read.parquet(str(tmp_path / "out/quarantine")).count() == 4
