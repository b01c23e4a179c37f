"""Hand-worked cases and laws for the table operators, on small frames the tests build."""

import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinder.functions import arrays as A
from cinder.functions.waves import sawtooth, sine, square
from cinder.operators.columns import align_predictions, assemble, select_positions, unpack
from cinder.operators.correlate import cross_correlate
from cinder.operators.encoders import LabelCodes, one_hot_drop_first, with_label_codes
from cinder.operators.ordering import hash_bucket, row_index
from cinder.operators.scaling import StandardScaler, minmax_restored, minmax_scaled
from cinder.operators.splits import contiguous_folds, epoch_batches, exact_split
from cinder.plans import prices
from cinder.sources.csv import read_price_csv


def test_label_codes_sorted_levels(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate("cccbba")], "id int, v string")
    codes = LabelCodes.fit(df, "v")
    got = [r[0] for r in df.orderBy("id").select(codes.code()).collect()]
    assert got == [2, 2, 2, 1, 1, 0]


def test_codes_of_numbers_and_of_values_that_start_alike(spark):
    numbers = spark.createDataFrame([(v,) for v in (16, 10, -3, 10, 2**40, None)], "v long")
    assert {r.v: r.code for r in with_label_codes(numbers, "v", "code").collect()} == {-3: 0, 10: 1, 16: 2, 2**40: 3, None: None}
    pages = spark.range(200_000).select(F.concat(F.lit("https://www.example.org/page/"), F.lpad("id", 7, "0")).alias("v"), "id")
    assert with_label_codes(pages, "v", "code").where("code = id").count() == 200_000
    # Ranges hold about equal shares, although all values start alike.
    sizes = [r["count"] for r in pages.repartitionByRange(8, "v").groupBy(F.spark_partition_id()).count().collect()]
    assert max(sizes) < 2 * min(sizes)


def test_unseen_level_is_an_error(spark):
    codes = LabelCodes("v", ("a", "b"))
    df = spark.createDataFrame([("z",)], "v string")
    with pytest.raises(Exception):
        df.select(codes.code()).collect()


def test_one_hot_drops_first_level(spark):
    df = spark.createDataFrame([(0,), (1,), (2,)], "code int")
    got = [r[0] for r in df.orderBy("code").select(one_hot_drop_first(F.col("code"), 3)).collect()]
    assert got == [[0.0, 0.0], [1.0, 0.0], [0.0, 1.0]]


def test_exact_split_and_folds_sizes(spark):
    df = spark.createDataFrame([(i * 7 + 3,) for i in range(11)], "k long")
    split = exact_split(df, "k", 0.2, 42)
    assert split.where("is_test").count() == 3
    folds = contiguous_folds(df, "k", 3).groupBy("fold").count().orderBy("fold").collect()
    assert [r["count"] for r in folds] == [4, 4, 3]
    ordered = contiguous_folds(df, "k", 3).orderBy("k").collect()
    assert [r["fold"] for r in ordered] == sorted(r["fold"] for r in ordered)


def test_epoch_batches_laws(spark):
    df = spark.createDataFrame([(i,) for i in range(47)], "k long")
    b = epoch_batches(df, "k", 10, 3, 42).collect()
    for e in (1, 2, 3):
        rows = [r for r in b if r["epoch"] == e]
        assert sorted(r["k"] for r in rows) == list(range(47))
        sizes = {}
        for r in rows:
            sizes[r["batch"]] = sizes.get(r["batch"], 0) + 1
        assert sorted(sizes) == list(range(5)) and sorted(sizes.values()) == [7, 10, 10, 10, 10]
    first = [r["batch"] for r in sorted((r for r in b if r["epoch"] == 1), key=lambda r: r["k"])]
    second = [r["batch"] for r in sorted((r for r in b if r["epoch"] == 2), key=lambda r: r["k"])]
    assert first != second


def test_bucketed_row_index_matches_plain(spark):
    rows = [(g, s) for g in (1, 2) for s in range(0, 300, 3)] + [(3, 5)]
    df = spark.createDataFrame(rows, "g long, s long")
    plain = row_index(df, ["s"], by=["g"]).collect()
    bucketed = row_index(df, ["s"], by=["g"], bucket=F.floor(F.col("s") / 17)).collect()
    assert sorted(map(tuple, plain)) == sorted(map(tuple, bucketed))
    hashed = row_index(df.withColumn("h", F.col("s") * 1000), ["h"], bucket=hash_bucket(F.col("h"), 10, 3))
    assert sorted(r["position"] for r in hashed.collect()) == list(range(len(rows)))


def test_scalers(spark):
    df = spark.createDataFrame([(1.0, 7.0), (2.0, 7.0), (3.0, 7.0)], "x double, c double")
    sc = StandardScaler.fit(df, ["x", "c"])
    got = sc.transform(df).orderBy("x").collect()
    assert [round(r["x"], 6) for r in got] == [-1.224745, 0.0, 1.224745]
    assert [r["c"] for r in got] == [0.0, 0.0, 0.0]
    one = spark.createDataFrame([(5.0, 1.0, 3.0)], "v double, lo double, hi double")
    row = one.select(minmax_scaled(F.col("v"), F.col("lo"), F.col("hi")).alias("s")).collect()[0]
    assert row["s"] == 2.0
    back = one.select(minmax_restored(F.lit(2.0), F.col("lo"), F.col("hi"))).collect()[0][0]
    assert back == 5.0


def test_lookback_and_holdout_windows(spark):
    hist = spark.createDataFrame([("T", i, float(i + 1), "history") for i in range(5)],
                                 "ticker string, position long, open double, segment string")
    wins = prices.windows_over(hist.withColumn("scaled", F.col("open")), lookback=3).where("window is not null")
    got = sorted((r["window"], r["open"]) for r in wins.collect())
    assert got == [([1.0, 2.0, 3.0], 4.0), ([2.0, 3.0, 4.0], 5.0)]
    rec = spark.createDataFrame([("T", 5, 6.0, "recent"), ("T", 6, 7.0, "recent")], hist.schema)
    series = hist.unionByName(rec).withColumn("scaled", F.col("open"))
    tail = prices.tail_of(series, 3)
    out = prices.windows_over(tail, lookback=3).where("segment = 'recent'").orderBy("position").collect()
    assert [(r["window"], r["open"]) for r in out] == [([3.0, 4.0, 5.0], 6.0), ([4.0, 5.0, 6.0], 7.0)]


def test_cross_correlation_hand_cases(spark):
    ys = [float(v * v) for v in range(-5, 6)]
    full = [(1, i, float(x), ys[i]) for i, x in enumerate(range(-5, 6))]
    df = spark.createDataFrame(full, "g long, position long, x double, y double")
    got = {r["lag"]: r["value"] for r in cross_correlate(df, "g", "x", "y", [0]).collect()}
    assert got[0] == 0.0
    xs = [-5, -4, -2, -1, 0, 1, 2, 3, 4, 5]
    pos_x = spark.createDataFrame([(1, i, float(v)) for i, v in enumerate(xs)], "g long, position long, x double")
    pos_y = spark.createDataFrame([(1, i, v) for i, v in enumerate(ys)], "g long, position long, y double")
    placed = pos_y.join(pos_x, ["g", "position"], "full")
    got2 = {r["lag"]: r["value"] for r in cross_correlate(placed, "g", "x", "y", [-1, 0]).collect()}
    assert got2[-1] == 100.0 and got2[0] == -81.0


def test_cross_correlation_over_pieces(spark, monkeypatch):
    """Series longer and shorter than a piece, and lags beyond both, equal NumPy's sums."""
    from cinder.operators import correlate

    monkeypatch.setattr(correlate, "PIECE", 7)
    draw, lags = np.random.default_rng(4), [-9, -2, 0, 1, 6, 40]
    series = {g: draw.normal(size=(2, n)) for g, n in (("a", 50), ("b", 1), ("c", 7))}
    rows = [(g, i, float(v[0, i]), float(v[1, i])) for g, v in series.items() for i in range(v.shape[1])]
    placed = spark.createDataFrame(rows, "g string, position long, x double, y double").repartition(3)
    want = {}
    for g, (x, y) in series.items():
        for k in lags:
            pairs = [x[i + k] * y[i] for i in range(len(y)) if 0 <= i + k < len(x)]
            if pairs:
                want[g, k] = (len(pairs), pytest.approx(sum(pairs)))
    assert {(r.g, r.lag): (r.pairs, r.value) for r in correlate.cross_correlate(placed, "g", "x", "y", lags).collect()} == want


def test_array_functions(spark):
    df = spark.createDataFrame([([0.0, 1.0], 0.0)], "y array<double>, t double")
    row = df.select(
        A.gaussian_g("y").alias("g"), A.gaussian_g_prime("y").alias("gp"), A.outer_product(F.array(F.lit(1.0), F.lit(2.0))).alias("o"),
        sine(F.col("t"), 3.0).alias("s"), square(F.col("t"), 6.0).alias("q"), sawtooth(F.col("t"), 2.0).alias("w"),
        A.linear_map(F.array(F.lit(1.0), F.lit(2.0)), [[1, 1], [0, 2]]).alias("m"),
    ).collect()[0]
    assert row["g"][0] == 0.0 and row["g"][1] == pytest.approx(0.606531, abs=1e-6)
    assert row["gp"][0] == 1.0 and row["gp"][1] == pytest.approx(0.0, abs=1e-12)
    assert row["o"] == [1.0, 2.0, 2.0, 4.0]
    assert (row["s"], row["q"], row["w"]) == (0.0, 1.0, -1.0)
    assert row["m"] == [3.0, 4.0]


def test_columns_helpers(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "a int, b int, c int, d int")
    assert select_positions(df, 1, -1).columns == ["b", "c"]
    packed = assemble(df, ["a", "c"]).select("features").collect()[0][0]
    assert packed == [1.0, 3.0]
    assert unpack(assemble(df, ["a", "c"]), "features", ["p", "q", "r"]).select("p", "q", "r").collect()[0] == (1.0, 3.0, None)


def test_read_price_csv(spark):
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    # Made-up price rows in the daily file layout: CRLF line ends, quoted volumes with commas.
    text = 'Date,Open,High,Low,Close,Volume\r\n3/6/2023,41.5,43.25,40.75,42,"12,345,600"\r\n3/7/2023,42.25,44,41,43.5,"9,870"'
    with open(os.path.join(folder, "prices.csv"), "w", newline="") as fh:
        fh.write(text)
    rows = read_price_csv(spark, folder).orderBy("trade_date").collect()
    assert [str(r["trade_date"]) for r in rows] == ["2023-03-06", "2023-03-07"]
    assert rows[0]["volume"] == 12345600 and rows[1]["open"] == 42.25


def test_time_axis_spacing(spark):
    from cinder.functions.waves import evenly_spaced

    df = spark.createDataFrame([(i, 5) for i in range(5)] + [(0, 1)], "i long, n long")
    got = [r[0] for r in df.select(evenly_spaced(F.col("i"), F.col("n"), 0.0, 10.0)).collect()]
    assert got == [0.0, 2.5, 5.0, 7.5, 10.0, 0.0]
    assert math.isclose(got[3], 7.5)


def test_results_do_not_depend_on_partitioning(spark):
    from cinder.functions.random import keyed_normal

    base = spark.createDataFrame([(i * 13 % 101, float(i)) for i in range(101)], "k long, v double")
    outs = []
    for parts in (1, 7):
        df = base.repartition(parts)
        split = sorted(map(tuple, exact_split(df, "k", 0.2, 42).collect()))
        batches = sorted(map(tuple, epoch_batches(df, "k", 8, 2, 42).collect()))
        folds = sorted(map(tuple, contiguous_folds(df, "k", 4).collect()))
        noise = sorted(map(tuple, df.select("k", keyed_normal(0, F.col("k")).alias("e")).collect()))
        outs.append((split, batches, folds, noise))
    assert outs[0] == outs[1]


def test_align_predictions_matches_on_keys(spark):
    actual = spark.createDataFrame([("A", 1, 10.0), ("A", 2, 11.0), ("B", 1, 5.0)], "t string, d int, actual double")
    predicted = spark.createDataFrame([("B", 1, 4.0), ("A", 2, 12.0), ("A", 1, 9.0)], "t string, d int, predicted double")
    rows = sorted(map(tuple, align_predictions(actual, predicted, ["t", "d"]).collect()))
    assert rows == [("A", 1, 10.0, 9.0), ("A", 2, 11.0, 12.0), ("B", 1, 5.0, 4.0)]


def test_codes_of_very_many_levels(spark):
    """Made-up labels, more than a driver-side code book holds, with some repeated and one null."""
    labels = spark.range(130_000).select(F.concat(F.lit("é"), (F.col("id") % 120_000).cast("string")).alias("v"))
    labels = labels.unionByName(spark.createDataFrame([(None,), ("",), ("a",), ("ab",), ("B",)], "v string"))
    rows = with_label_codes(labels, "v", "code").collect()
    expected = {v: i for i, v in enumerate(sorted({r.v for r in rows} - {None}))}
    assert len(rows) == 130_005 and len(expected) == 120_004
    assert all(r.code == expected.get(r.v) for r in rows)
