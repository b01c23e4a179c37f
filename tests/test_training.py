"""Networks and the Spark trainer: gradients, exactness against a plain loop, merging, resuming, learning."""

import hashlib
import tempfile
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cinder.operators import nets
from cinder.operators import training as T


def _gradient_error(net, x, y):
    rng = np.random.default_rng(0)
    theta = net.init(3)
    _, grad, _ = net.loss_and_grad(theta, x, y, np.random.default_rng(5))
    worst = 0.0
    for i in rng.choice(theta.size, min(30, theta.size), replace=False):
        e = np.zeros_like(theta)
        e[i] = 1e-6
        up, _, _ = net.loss_and_grad(theta + e, x, y, np.random.default_rng(5))
        down, _, _ = net.loss_and_grad(theta - e, x, y, np.random.default_rng(5))
        num = (up - down) / 2e-6
        worst = max(worst, abs(num - grad[i]) / max(1e-8, abs(num) + abs(grad[i])))
    return worst


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    dense = nets.Network((4,), [nets.Dense(5, "relu"), nets.Dense(3, "tanh"), nets.Dense(1, "sigmoid")], "bce")
    assert _gradient_error(dense, rng.normal(size=(9, 4)), rng.integers(0, 2, 9).astype(float)) < 1e-5
    lstm = nets.Network((6, 2), [nets.LSTM(3, True), nets.LSTM(2, False), nets.Dense(1, "linear")], "mse")
    assert _gradient_error(lstm, rng.normal(size=(5, 6, 2)), rng.normal(size=5)) < 1e-5
    conv = nets.Network(
        (7, 7, 2), [nets.Conv2D(3, 3, "tanh"), nets.MaxPool2D(2), nets.Flatten(), nets.Dense(1, "sigmoid")], "bce"
    )
    assert _gradient_error(conv, rng.normal(size=(4, 7, 7, 2)), rng.integers(0, 2, 4).astype(float)) < 1e-5


def test_parameter_counts():
    assert nets.churn_network().init(0).size == 6301
    assert nets.price_network().init(0).size == 50921
    assert nets.image_network().init(0).size == 821409


def _frame(spark, n=600, seed=0):
    # Made-up labelled points for the test: the label is a non-linear rule of the features.
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 11))
    y = ((x[:, 0] * x[:, 1] > 0) ^ (x[:, 2] > 0.5)).astype(float)
    pdf = pd.DataFrame({"model_id": np.zeros(n, dtype=int), "key": np.arange(n), "x": list(x), "y": y})
    return spark.createDataFrame(pdf, "model_id int, key long, x array<double>, y double"), x, y


def test_single_shard_equals_plain_loop(spark):
    df, x, y = _frame(spark, 95)
    spec = T.ModelSpec(0, "churn", "adam", 0.001, 10, 2, seed=4)
    got = T.Trainer(spark, [spec], tempfile.mkdtemp(prefix="run-", dir="/tmp"), shards=1).fit(df)[0]
    net = nets.churn_network()
    theta = net.init(4)
    opt = nets.Optimizer("adam", 0.001)
    state = opt.new_state(theta.size)
    for epoch in (1, 2):
        keys = list(range(len(y)))
        order = sorted(keys, key=lambda k: (int(hashlib.md5(f"42:{epoch}:{k}".encode()).hexdigest()[:8], 16), k))
        for i in range(0, len(order), 10):
            b = order[i:i + 10]
            _, grad, _ = net.loss_and_grad(theta, x[b], y[b], None)
            opt.step(theta, grad, state)
    assert np.allclose(got, theta, atol=1e-12)


def test_tree_of_averages_equals_plain_average(spark, monkeypatch):
    """Eleven shards, in groups of two: four levels; the plain average trains each shard on its own."""
    monkeypatch.setattr(T, "FAN_IN", 2)
    df, x, y = _frame(spark, 400)
    spec = T.ModelSpec(0, "churn", "adam", 0.001, 10, 1, seed=0)
    got = T.Trainer(spark, [spec], tempfile.mkdtemp(prefix="run-", dir="/tmp"), shards=11).fit(df)[0]
    keys = df.repartition(11, "key").select("key", F.spark_partition_id().alias("shard")).toPandas()
    start, total = nets.churn_network().init(0), 0
    for shard, rows in keys.groupby("shard"):
        model = T._ShardModel(spec, (start, np.zeros_like(start), np.zeros_like(start), 0), 1, shard)
        order = sorted(rows["key"], key=lambda k: (int(hashlib.md5(f"42:1:{k}".encode()).hexdigest()[:8], 16), k))
        model.train(x[order], y[order])
        total = total + len(order) / 400 * model.result(shard)["theta"]
    assert np.allclose(got, total, atol=1e-12)


def test_models_share_stored_rows(spark):
    """Models that hold out a fold equal models trained on the other rows alone; so does their accuracy."""
    df, x, y = _frame(spark, 240)
    folded = df.withColumn("fold", (F.col("key") % 3).cast("int"))
    specs = [T.ModelSpec(m, "churn", "adam", 0.001, 10, 1 + m % 2, seed=m, held_out=m % 3) for m in range(6)]
    together = T.Trainer(spark, specs, tempfile.mkdtemp(prefix="run-", dir="/tmp"), shards=2)
    thetas = together.fit(folded)
    assert together.prepare(folded).count() == 240
    for m in (1, 5):
        alone = T.Trainer(spark, [specs[m]], tempfile.mkdtemp(prefix="run-", dir="/tmp"), shards=2)
        assert np.allclose(alone.fit(folded.where(F.col("fold") != m % 3))[m], thetas[m], atol=1e-12)
    found = T.held_out_scores(folded, {s.model_id: (s.network, thetas[s.model_id]) for s in specs}, {s.model_id: s.held_out for s in specs})
    net = nets.churn_network()
    net.init(0)
    for r in found.collect():
        held = np.arange(240) % 3 == r["model_id"] % 3
        right = (net.predict(thetas[r["model_id"]], x[held]) >= 0.5) == (y[held] >= 0.5)
        assert r["rows"] == 80 and r["accuracy"] == pytest.approx(right.mean())


def test_resume_does_not_retrain(spark):
    df, _, _ = _frame(spark, 200)
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spec = [T.ModelSpec(0, "churn", "adam", 0.001, 10, 2, seed=0)]
    first = T.Trainer(spark, spec, store, shards=2)
    a = first.fit(df)[0]
    again = T.Trainer(spark, spec, store, shards=2)
    b = again.fit(df)[0]
    assert np.array_equal(a, b)
    assert len(again.history) == 2


def test_trainer_learns_planted_rule(spark):
    df, x, y = _frame(spark, 3000, seed=2)
    spec = T.ModelSpec(0, "churn", "adam", 0.003, 10, 15, seed=0)
    theta = T.Trainer(spark, [spec], tempfile.mkdtemp(prefix="run-", dir="/tmp"), shards=2).fit(df)[0]
    net = nets.churn_network()
    net.init(0)
    accuracy = np.mean((net.predict(theta, x) >= 0.5) == y)
    assert accuracy > 0.9


def test_score_keeps_columns(spark):
    df, x, _ = _frame(spark, 50)
    theta = nets.churn_network().init(0)
    out = T.score(df, {0: ("churn", theta)}, keep=["key"], x_col="x").orderBy("key").collect()
    net = nets.churn_network()
    net.init(0)
    assert np.allclose([r["output"] for r in out], net.predict(theta, x))


@pytest.mark.parametrize("kind", ["adam", "rmsprop"])
def test_optimizer_reduces_a_quadratic(kind):
    opt = nets.Optimizer(kind, 0.05)
    theta = np.array([3.0, -2.0])
    state = opt.new_state(2)
    for _ in range(300):
        opt.step(theta, 2 * theta, state)
    assert np.abs(theta).max() < 0.2


def test_fused_evaluation_matches_separate_scoring(spark):
    df, x, y = _frame(spark, 300, seed=3)
    frame = df.withColumns({"_train": F.col("key") % 4 != 0, "_group": (F.col("key") % 4 == 0).cast("int")})
    spec = T.ModelSpec(0, "churn", "adam", 0.001, 10, 3, seed=0)
    trainer = T.Trainer(spark, [spec], tempfile.mkdtemp(prefix="run-", dir="/tmp"), shards=2,
                        eval_names={0: "train", 1: "test"})
    theta = trainer.fit(frame)[0]
    assert [h["epoch"] for h in trainer.history] == [1, 2, 3]
    last = trainer.history[-1]
    net = nets.churn_network()
    net.init(0)
    test = np.arange(len(y)) % 4 == 0
    p = net.predict(theta, x[test])
    assert last["test_rows"] == int(test.sum())
    assert last["test_loss"] == pytest.approx(float(np.mean(nets.sample_losses("bce", p, y[test]))), rel=1e-9)
    assert last["test_accuracy"] == pytest.approx(float(np.mean((p >= 0.5) == y[test])), rel=1e-12)
    assert all("train_loss" in h and "test_loss" in h for h in trainer.history)


@pytest.mark.parametrize("optimizer", ["adam", "rmsprop"])
def test_shards_of_a_task_train_as_if_apart(optimizer):
    """Copies that step side by side end with the weights, rows and loss of shards trained one by one."""
    spec = T.ModelSpec(0, "churn", optimizer, 0.001, 10, 1)
    theta = spec.build().init(0)
    start = (theta, np.zeros_like(theta), np.zeros_like(theta), 0)
    x = np.random.default_rng(1).random((247, 11))
    y = (x[:, 0] > 0.5).astype(float)
    stack = T._StackModel(spec, start, 1, 0, 3)
    for i in range(0, len(y), 100):
        stack.train(x[i:i + 100], y[i:i + 100])
    got, apart = stack.result(0), []
    for k in range(3):
        model = T._ShardModel(spec, start, 1, 0)
        model.train(x[k::3], y[k::3])
        apart.append({**model.result(0), "shard": k})
    want = T._average(apart)
    assert (got["rows"], got["t"]) == (want["rows"], want["t"])
    assert got["loss_sum"] == pytest.approx(want["loss_sum"], rel=1e-5)
    assert np.allclose(got["theta"], want["theta"], atol=1e-5) and not np.allclose(got["theta"], theta, atol=1e-3)


def test_many_small_shards_share_tasks():
    dense, images = [T.ModelSpec(0, "churn")], [T.ModelSpec(0, "image")]
    assert [T.copies_per_task(n, dense, T.row_samples) for n in (1, 47, 48, 4800)] == [1, 1, 2, 16]
    assert T.copies_per_task(4800, images, T.row_samples) == 1


def test_many_models_share_steps_of_few_shards():
    """A search over 24 networks trained one or two shards a task, though its models alone made tasks enough."""
    search = [T.ModelSpec(i, "churn") for i in range(24)]
    assert [T.copies_per_task(n, search, T.row_samples) for n in (1, 8, 53)] == [1, 8, 16]


def test_convolutions_keep_no_patches_of_a_whole_mini_batch():
    """Patches of 32 images once took more memory than all layers' outputs, in every task that trains."""
    net, rng = nets.image_network(), np.random.default_rng(0)
    theta, x, y = net.init(0), rng.random((32, 64, 64, 3)).astype(np.float32), rng.integers(0, 2, 32)
    tracemalloc.start()
    try:
        net.loss_and_grad(theta, x, y, rng)
        taken = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert taken < 90e6


def test_recurrent_steps_get_little_new_memory():
    """A mini-batch of the price network once took more than 20 MB anew each time, and longer for that than for its arithmetic."""
    net, rng = nets.price_network(), np.random.default_rng(0)
    theta, x, y = net.init(0), rng.random((32, 60, 1)), rng.random(32)
    first = net.loss_and_grad(theta, x, y, np.random.default_rng(1))
    tracemalloc.start()
    try:
        again = net.loss_and_grad(theta, x, y, np.random.default_rng(1))
        taken = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert first[0] == again[0] and np.array_equal(first[1], again[1])
    assert taken < 8e6
    kept, mask = nets.Dropout(0.2).forward({}, np.ones((100, 1000)), True, rng)
    assert abs((mask == 0).mean() - 0.2) < 0.01 and abs(kept.mean() - 1) < 0.01
