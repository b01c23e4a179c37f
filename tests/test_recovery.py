"""Stops at bad moments, changed inputs and results that must not be cut short."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinder.operators import decomposition as D
from cinder.operators import store
from cinder.plans import churn_models


def test_a_stop_while_partitions_are_swapped_loses_nothing(spark, tmp_path, monkeypatch):
    path = f"{tmp_path}/table"
    spark.range(20).withColumn("k", F.col("id") % 4).write.partitionBy("k").parquet(path)
    new = spark.range(100, 104).withColumn("k", F.col("id") % 2)
    finish = store.finish_replacing
    calls = []

    def stopped(*args):
        calls.append(args)
        if len(calls) == 2:
            raise KeyboardInterrupt
        finish(*args)

    monkeypatch.setattr(store, "finish_replacing", stopped)
    with pytest.raises(KeyboardInterrupt):
        store.replace_partitions(new, path, "k")
    finish(spark, path, "k")
    kept = {r.id for r in spark.read.parquet(path).collect()}
    assert kept == {100, 101, 102, 103} | {i for i in range(20) if i % 4 > 1}
    finish(spark, path, "k")
    assert spark.read.parquet(path).count() == len(kept)


def test_a_new_file_inside_a_partition_changes_the_identity(spark, tmp_path):
    path = f"{tmp_path}/table"
    spark.range(4).withColumn("k", F.lit(1)).write.partitionBy("k").parquet(path)
    before = store.file_signature(spark, path)
    assert before == store.file_signature(spark, path)
    spark.range(2).write.mode("append").parquet(f"{path}/k=1")
    assert before != store.file_signature(spark, path)


def test_repeated_channels_show_as_zero(spark):
    """A made-up recording whose third channel repeats the first gets no whitening matrix."""
    x = np.random.default_rng(1).standard_normal((400, 3)) + 5
    rows = [(1, i, [a, b, a]) for i, (a, b, _) in enumerate(x.tolist())] + [(2, i, v) for i, v in enumerate(x.tolist())]
    data = spark.createDataFrame(rows, "g long, seq long, x array<double>")
    centred = D.centre(data, "g", "x", D.group_means(data, "g", "x"))
    svd = D.group_svd(centred, "g", "centred")
    assert [r.g for r in D.whitening(svd).collect()] == [2]
    values = svd.where("g = 2").first().s
    assert np.allclose(values, np.linalg.svd(x - x.mean(0), compute_uv=False))


def test_training_finishes_what_a_stop_has_left(spark, sf001):
    """Without the marker of complete scores, as after a stop, the next run writes them again."""
    base = churn_models.load_churn_model(spark, sf001)["base"]
    before = sorted(churn_models.churn_training(spark, sf001).collect())
    os.remove(f"{base}/test_scores/_SUCCESS")
    assert sorted(churn_models.churn_training(spark, sf001).collect()) == before
    assert os.path.exists(f"{base}/test_scores/_SUCCESS")
