"""Data-parallel training of the NumPy networks on Spark (local SGD with model averaging).

The training frame is dealt over shards once and checkpointed; the number of
shards follows from the number of rows.  Every synchronisation step is one Spark
job: each task receives the current weights and optimiser state through a
broadcast, runs mini-batch steps over its shard's rows in a per-epoch keyed
shuffle order, and returns its weights.  Row-weighted averages are taken in a
tree of small groups of tasks, so neither a task nor the driver ever holds the
weights of more than one group.

Many models (cross-validation folds, grid candidates) train in the same jobs on
the same stored rows: a row carries its ``fold``, a model names the fold it
leaves out.  Evaluation rows can ride along: they are scored with the weights the
epoch starts from, so per-epoch histories need no jobs of their own.

After every epoch the weights, optimiser state and history are saved in the
shared work folder, so a stopped run resumes from its last finished epoch.
"""

from __future__ import annotations

import copy
import json
import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.functions.random import keyed_hash
from cinder.operators import nets
from cinder.operators.store import load_arrays, save_arrays

NETWORKS = {
    "churn": lambda: nets.churn_network("glorot"),
    "churn_uniform": lambda: nets.churn_network("uniform"),
    "price": lambda: nets.price_network("relu"),
    "price_linear": lambda: nets.price_network("linear"),
    "image": nets.image_network,
}


@dataclass(frozen=True)
class DenseLayers:
    """A binary classifier of the user's own: sizes of its ReLU layers, first weights and dropout.

    ``init`` is ``glorot`` or ``uniform``; ``dropout`` follows every hidden layer.
    """

    inputs: int
    hidden: tuple[int, ...]
    init: str = "glorot"
    dropout: float = 0.0


def build_network(network: str | DenseLayers) -> nets.Network:
    if isinstance(network, str):
        return NETWORKS[network]()
    return nets.dense_classifier(network.inputs, network.hidden, network.init, network.dropout)


@dataclass(frozen=True)
class ModelSpec:
    """One model to train: its network, optimiser, learning rate, batch size, epochs and seed.

    Rows whose ``fold`` is ``held_out`` are kept from it.
    """

    model_id: int
    network: str | DenseLayers
    optimizer: str = "adam"
    lr: float = 0.001
    batch_size: int = 10
    epochs: int = 20
    seed: int = 0
    held_out: int | None = None

    def build(self) -> nets.Network:
        net = build_network(self.network)
        net.init(self.seed)
        return net


def _as_batch(values: pd.Series, shape: tuple) -> np.ndarray:
    return np.concatenate(values.to_numpy()).astype(np.float64, copy=False).reshape((len(values),) + tuple(shape))


def _scored_at_once(net) -> int:
    """Samples that a task scores together: few large ones, so their layers' outputs stay small."""
    units = max((layer.units for layer in net.layers if isinstance(layer, nets.LSTM)), default=1)
    return int(np.clip(400_000 // (np.prod(net.input_shape) * units), 1, 1024))


def _eval_chunks(net, theta, x, y, kind):
    """Per-row losses and correct flags of the given weights (dropout off), in bounded chunks."""
    losses, correct, size = [], [], _scored_at_once(net)
    for lo in range(0, len(y), size):
        out = net.predict(theta, x[lo:lo + size])
        losses.append(nets.sample_losses(kind, out, y[lo:lo + size]))
        correct.append((out >= 0.5) == (y[lo:lo + size] >= 0.5))
    return np.concatenate(losses), np.concatenate(correct)


class _ShardModel:
    """One model in one task: takes samples as they come and makes a step whenever a mini-batch is full."""

    def __init__(self, spec: ModelSpec, weights: tuple, epoch: int, shard: int):
        self.spec, self.net = spec, spec.build()
        self.start, m, v, t = weights
        self.theta, self.state = self.start.copy(), {"m": m.copy(), "v": v.copy(), "t": int(t)}
        self.optimizer = nets.Optimizer(spec.optimizer, spec.lr)
        # A distinct, repeatable dropout stream per model, epoch and shard; a retried
        # task draws the same stream again.
        self.rng = np.random.default_rng([spec.seed, epoch, spec.model_id, shard])
        self.waiting_x, self.waiting_y, self.rows, self.loss, self.evals = [], [], 0, 0.0, {}

    def _step(self, x, y) -> None:
        loss, grad, _ = self.net.loss_and_grad(self.theta, x, y, self.rng)
        self.optimizer.step(self.theta, grad, self.state)
        self.rows += len(y)
        self.loss += loss * len(y)

    def train(self, x, y, final: bool = False) -> None:
        if len(y):
            self.waiting_x.append(x)
            self.waiting_y.append(y)
        if not self.waiting_y:
            return
        x, y, size = np.concatenate(self.waiting_x), np.concatenate(self.waiting_y), self.spec.batch_size
        full = len(y) if final else len(y) // size * size
        for i in range(0, full, size):
            self._step(x[i:i + size], y[i:i + size])
        self.waiting_x, self.waiting_y = ([x[full:]], [y[full:]]) if full < len(y) else ([], [])

    def evaluate(self, x, y, groups) -> None:
        """Score samples of evaluation groups (0 and above) with the weights the epoch started from."""
        for g in np.unique(groups[groups >= 0]):
            losses, correct = _eval_chunks(self.net, self.start, x[groups == g], y[groups == g], self.net.loss)
            n, loss, right = self.evals.get(int(g), (0, 0.0, 0))
            self.evals[int(g)] = (n + len(losses), loss + float(losses.sum()), right + int(correct.sum()))

    def result(self, shard: int) -> dict:
        self.train(np.zeros(0), np.zeros(0), final=True)
        groups = sorted(self.evals)
        n, loss, right = zip(*(self.evals[g] for g in groups)) if groups else ((), (), ())
        return {"model_id": self.spec.model_id, "shard": shard, "rows": self.rows, "loss_sum": self.loss, "theta": self.theta,
                "m": self.state["m"], "v": self.state["v"], "t": self.state["t"], "eval_group": groups, "eval_rows": list(n),
                "eval_loss": list(loss), "eval_correct": list(right)}


class _StackModel(_ShardModel):
    """Several shards of one model in one task, each with its own weights, making their steps side by side.

    Samples go to the copies in turn.  The result is the average of the copies by rows.
    """

    def __init__(self, spec: ModelSpec, weights: tuple, epoch: int, shard: int, copies: int):
        super().__init__(spec, weights, epoch, shard)
        repeat = lambda vector: np.repeat(np.asarray(vector, np.float32)[None], copies, axis=0)
        self.theta = repeat(self.theta)
        self.state = {"m": repeat(self.state["m"]), "v": repeat(self.state["v"]), "t": self.state["t"]}
        self.grad, self.trained, self.made = np.empty_like(self.theta), np.zeros(copies), 0

    def _steps(self, x, y, size: int) -> None:
        """A mini-batch of ``size`` rows for every copy; the last one may leave places, or whole copies, without rows."""
        copies, n = len(self.theta), len(y)
        counts = (n - np.arange(copies) + copies - 1) // copies
        active = int((counts > 0).sum())
        if n < copies * size:
            x = np.concatenate([x, np.zeros((copies * size - n, *x.shape[1:]), x.dtype)])
            y = np.concatenate([y, np.zeros(copies * size - n, y.dtype)])
        x, y = x.reshape(size, copies, -1).swapaxes(0, 1)[:active], y.reshape(size, copies).T[:active]
        counts = counts[:active, None]
        share = np.where(np.arange(size) < counts, 1.0 / counts, 0.0).astype(np.float32)
        state = {name: vector[:active] if name in ("m", "v") else vector for name, vector in self.state.items()}
        losses = self.net.stacked_grad(self.theta[:active], np.ascontiguousarray(x), y, share, self.rng, self.grad[:active])
        self.optimizer.step(self.theta[:active], self.grad[:active], state)
        self.state.update(t=state["t"], work=state["work"])
        self.made += 1
        if self.made % 64 == 0:
            # Averages of inputs that no longer matter shrink towards the smallest floats, which are slow to work with.
            for average in (self.state["m"], self.state["v"]):
                average[np.abs(average) < 1e-30] = 0.0
        self.trained[:active] += counts[:, 0]
        self.rows += n
        self.loss += float(losses.sum(dtype=np.float64))

    def train(self, x, y, final: bool = False) -> None:
        if len(y):
            self.waiting_x.append(x.astype(np.float32))
            self.waiting_y.append(y.astype(np.float32))
        if not self.waiting_y:
            return
        x, y, size = np.concatenate(self.waiting_x), np.concatenate(self.waiting_y), self.spec.batch_size
        together = size * len(self.theta)
        full = len(y) if final else len(y) // together * together
        for i in range(0, full, together):
            self._steps(x[i:i + together], y[i:min(i + together, full)], size)
        self.waiting_x, self.waiting_y = ([x[full:]], [y[full:]]) if full < len(y) else ([], [])

    def result(self, shard: int) -> dict:
        self.train(np.zeros(0), np.zeros(0), final=True)
        if self.rows:
            share = self.trained / self.rows
            self.theta, self.state["m"], self.state["v"] = (share @ a for a in (self.theta, self.state["m"], self.state["v"]))
        else:
            self.theta, self.state["m"], self.state["v"] = (
                a[0].astype(np.float64) for a in (self.theta, self.state["m"], self.state["v"]))
        return super().result(shard)


def row_samples(batches, shape: tuple, epoch: int):
    """Samples stored one per row, in the order they come."""
    for pdf in batches:
        if len(pdf):
            yield (int(pdf["_shard"].iloc[0]), _as_batch(pdf["x"], shape), pdf["y"].to_numpy(dtype=np.float64),
                   pdf["fold"].to_numpy(), pdf["_train"].to_numpy(dtype=bool), pdf["_group"].to_numpy())


def window_samples(batches, shape: tuple, epoch: int):
    """Samples cut from stored series: every run of values as long as the network's input, with the value after it.

    A shard's series fit in memory, windows are copied out of them some thousand at a time.
    """
    parts = [pdf for pdf in batches if len(pdf)]
    if not parts:
        return
    pdf, length = pd.concat(parts), int(np.prod(shape))
    sizes = pdf["x"].map(len).to_numpy()
    values = np.concatenate(pdf["x"].to_numpy())
    counts = np.maximum(sizes - length, 0)
    row = np.repeat(np.arange(len(sizes)), counts)
    first = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(np.cumsum(sizes) - sizes, counts)
    shard = int(pdf["_shard"].iloc[0])
    order = np.random.default_rng([epoch, shard]).permutation(len(row))
    fold, train, group = pdf["fold"].to_numpy(), pdf["_train"].to_numpy(dtype=bool), pdf["_group"].to_numpy()
    for i in range(0, len(order), 4096):
        some = order[i:i + 4096]
        x = values[first[some, None] + np.arange(length)].reshape(len(some), *shape)
        yield shard, x, values[first[some] + length], fold[row[some]], train[row[some]], group[row[some]]


def _shard_trainer(specs: dict, weights_b, epoch: int, samples: Callable, copies: int):
    """Task function: train all models on one pass over a task's shards, one output row per model."""

    def begun(spec: ModelSpec, shard: int) -> _ShardModel:
        if copies == 1:
            return _ShardModel(spec, weights_b.value[spec.model_id], epoch, shard)
        return _StackModel(spec, weights_b.value[spec.model_id], epoch, shard, copies)

    def run(batches):
        models, shape = [], next(iter(specs.values())).build().input_shape
        for shard, x, y, fold, train, group in samples(batches, shape, epoch):
            if not models:
                models = [begun(spec, shard) for spec in specs.values()]
            for model in models:
                model.evaluate(x, y, group)
                mine = train if model.spec.held_out is None else train & (fold != model.spec.held_out)
                model.train(x[mine], y[mine])
        for model in models:
            yield pd.DataFrame([model.result(shard)])

    return run


# Weight vectors averaged at once, by a task or by the driver.
FAN_IN = 8

TRAIN_OUTPUT = (
    "model_id int, shard int, rows long, loss_sum double, theta array<double>, "
    "m array<double>, v array<double>, t long, eval_group array<int>, eval_rows array<long>, "
    "eval_loss array<double>, eval_correct array<long>"
)


def _average(parts: list[dict]) -> dict:
    """Results of several shards as one: weights averaged by rows, losses and evaluation sums added."""
    parts = sorted(parts, key=lambda p: p["shard"])
    rows = sum(p["rows"] for p in parts)
    out = {**parts[0], "rows": rows, "loss_sum": sum(p["loss_sum"] for p in parts), "t": max(p["t"] for p in parts)}
    if rows:
        for name in ("theta", "m", "v"):
            out[name] = sum(p["rows"] / rows * np.asarray(p[name]) for p in parts)
    evals: dict[int, np.ndarray] = {}
    for p in parts:
        for group, *sums in zip(p["eval_group"], p["eval_rows"], p["eval_loss"], p["eval_correct"]):
            evals[int(group)] = evals.get(int(group), 0) + np.array(sums, dtype=np.float64)
    out["eval_group"] = sorted(evals)
    for i, (name, kind) in enumerate((("eval_rows", int), ("eval_loss", float), ("eval_correct", int))):
        out[name] = [kind(evals[g][i]) for g in out["eval_group"]]
    return out


def averaged(results: DataFrame, shards: int) -> DataFrame:
    """At most ``FAN_IN`` results per model: groups of so many neighbouring shards are averaged, level by level."""
    while shards > FAN_IN:
        shards = math.ceil(shards / FAN_IN)
        results = results.withColumn("shard", F.floor(F.col("shard") / FAN_IN).cast("int")).groupBy("model_id", "shard").applyInPandas(
            lambda pdf: pd.DataFrame([_average(pdf.to_dict("records"))]), TRAIN_OUTPUT)
    return results


def _arrow_rows(df: DataFrame) -> list[dict]:
    """Collected rows with their arrays as NumPy vectors; long vectors arrive much faster than as Row objects."""
    table = df.toArrow()
    return [{name: value.values.to_numpy(zero_copy_only=False) if hasattr(value, "values") else value.as_py()
             for name, value in zip(table.column_names, row)} for row in zip(*table.columns)]


def shard_count(rows: int, rows_per_shard: int) -> int:
    """As many shards as the rows fill, whatever the cluster, so the same rows always train the same model."""
    return max(1, rows // rows_per_shard)


def copies_per_task(shards: int, specs: list[ModelSpec], samples: Callable) -> int:
    """Shards that a task trains side by side.  Small dense steps cost far less together.

    There stay enough tasks to share out: one for some shards of every model, as models can be dealt over tasks too.
    """
    together = samples is row_samples and all(build_network(s.network).stackable for s in specs)
    return min(16, max(1, shards * len(specs) // 24)) if together else 1


class Trainer:
    """Train several models over one frame with per-epoch checkpoints.

    The frame has ``key``, ``x`` and ``y``; ``fold``, ``_train`` (default: true) and ``_group`` (the
    evaluation group, default: none) are optional.  ``samples`` turns a shard's stored rows into training
    samples inside the task: ``row_samples`` takes them as they are, ``window_samples`` cuts them from pieces
    of series and needs no ``y``.  With a ``shard`` column, rows go to the shard it names, otherwise their
    keys decide.
    """

    def __init__(self, spark: SparkSession, specs: list[ModelSpec], store_path: str, shards: int,
                 seed: int = 42, syncs_per_epoch: int = 1, eval_names: dict | None = None, samples: Callable = row_samples):
        self.spark = spark
        self.specs = {s.model_id: s for s in specs}
        self.store_path = store_path
        # Stored parts of the rows; each is one task's, and holds ``copies`` shards.
        self.copies = copies_per_task(shards, specs, samples)
        self.shards = math.ceil(shards / self.copies)
        self.seed = seed
        self.syncs = max(1, syncs_per_epoch)
        self.samples = samples
        self.history: list[dict] = []
        self.epoch = 0
        self.weights: dict[int, tuple] = {}
        # Evaluation groups scored inside the training jobs: group id -> name used in the history.
        self.eval_names = eval_names or {}
        self._evals: dict = {}
        self._saver = ThreadPoolExecutor(max_workers=1)
        self._pending = None

    def _fresh(self):
        for mid, spec in self.specs.items():
            net = build_network(spec.network)
            theta = net.init(spec.seed)
            self.weights[mid] = (theta, np.zeros_like(theta), np.zeros_like(theta), 0)

    def _save(self, wait: bool = True):
        """Write weights, optimiser state and history as a new checkpoint version.

        The write is a Spark job of its own; with ``wait`` off it runs on a
        background thread while the next epoch trains.  At most one save is in
        flight, and a resumed run reads the newest complete one.
        """
        arrays = {}
        for mid, (theta, m, v, t) in self.weights.items():
            arrays[f"{mid}.theta"] = theta
            arrays[f"{mid}.m"] = m
            arrays[f"{mid}.v"] = v
            arrays[f"{mid}.t"] = np.asarray([t], dtype=np.float64)
        meta = {"epoch": self.epoch, "history": copy.deepcopy(self.history),
                "specs": [asdict(s) for s in self.specs.values()]}
        self._wait_for_save()
        if wait:
            save_arrays(self.spark, self.store_path, arrays, meta)
            return
        self._pending = self._saver.submit(save_arrays, self.spark, self.store_path, arrays, meta)

    def _wait_for_save(self):
        if self._pending is not None:
            pending, self._pending = self._pending, None
            pending.result()

    def _resume(self) -> bool:
        loaded = load_arrays(self.spark, self.store_path)
        if loaded is None:
            return False
        arrays, meta = loaded
        if json.loads(json.dumps([asdict(s) for s in self.specs.values()])) != meta.get("specs"):
            return False
        for mid in self.specs:
            self.weights[mid] = (
                arrays[f"{mid}.theta"].ravel(), arrays[f"{mid}.m"].ravel(), arrays[f"{mid}.v"].ravel(),
                int(arrays[f"{mid}.t"].ravel()[0]),
            )
        self.epoch = int(meta["epoch"])
        self.history = list(meta["history"])
        return True

    def prepare(self, frame: DataFrame, keep_all: bool = False) -> DataFrame:
        """Deal the training rows over the shards and checkpoint them (lineage cut, reused every epoch)."""
        if "shard" in frame.columns:
            dealt = frame.repartitionById(self.shards, "shard")
        else:
            dealt = frame.repartition(self.shards, "key")
        return (dealt if keep_all else self._columns(dealt)).checkpoint(eager=True)

    @staticmethod
    def _columns(frame: DataFrame) -> DataFrame:
        defaults = {"y": F.lit(0.0), "fold": F.lit(-1), "_train": F.lit(True), "_group": F.lit(-1)}
        return frame.select("key", "x", *[F.col(c) if c in frame.columns else value.alias(c) for c, value in defaults.items()])

    def _run(self, rows: DataFrame, epoch: int, active: list[int]) -> list[dict]:
        """Train the active models on the rows (none, if no row is for training); one result per model.

        If there are fewer shards than cores, models are dealt over several readers of the same rows.
        """
        sc = self.spark.sparkContext
        weights = sc.broadcast({mid: self.weights[mid] for mid in active})
        readers = min(len(active), max(1, sc.defaultParallelism // self.shards))
        stored = rows.select("x", "y", "fold", "_train", "_group", F.spark_partition_id().alias("_shard"))
        try:
            results = [stored.mapInPandas(_shard_trainer({mid: self.specs[mid] for mid in active[i::readers]}, weights, epoch, self.samples, self.copies),
                                           TRAIN_OUTPUT) for i in range(readers)]
            found = _arrow_rows(averaged(reduce(DataFrame.union, results), self.shards))
        finally:
            weights.unpersist()
        by_model: dict[int, list] = {}
        for r in found:
            by_model.setdefault(r["model_id"], []).append(r)
        return [_average(by_model[mid]) for mid in sorted(by_model)]

    def _record_evals(self):
        """Write the evaluation sums gathered by the last job into the latest history record
        (the epoch whose final weights the job started from)."""
        if not self.history or not self._evals:
            self._evals = {}
            return
        record = self.history[-1]
        for (mid, group), (n, loss, correct) in sorted(self._evals.items()):
            name = self.eval_names.get(group, f"group{group}")
            suffix = "" if len(self.specs) == 1 else f"_{mid}"
            record[f"{name}_rows{suffix}"] = n
            record[f"{name}_loss{suffix}"] = loss / n if n else None
            record[f"{name}_accuracy{suffix}"] = correct / n if n else None
        self._evals = {}

    def _needs_final_eval(self) -> bool:
        if not self.eval_names or not self.history:
            return False
        prefixes = tuple(f"{name}_loss" for name in self.eval_names.values())
        return not any(k.startswith(prefixes) for k in self.history[-1])

    def _final_eval(self, sharded: DataFrame) -> None:
        """Score the final weights on the evaluation groups (one job, no training)."""
        rows = self._columns(sharded).where(F.col("_group") >= 0).withColumn("_train", F.lit(False))
        self._collect_evals(self._run(rows, self.epoch + 1, list(self.specs)))
        self._record_evals()
        self._save()

    def _collect_evals(self, rows) -> None:
        for r in rows:
            for g, n, loss, correct in zip(r["eval_group"], r["eval_rows"], r["eval_loss"], r["eval_correct"]):
                acc = self._evals.setdefault((int(r["model_id"]), int(g)), [0, 0.0, 0])
                acc[0] += int(n)
                acc[1] += float(loss)
                acc[2] += int(correct)

    def fit(self, frame: DataFrame, on_epoch=None, per_epoch=None) -> dict[int, np.ndarray]:
        """Run the remaining epochs; ``on_epoch(epoch, thetas)`` returns extra history fields.

        ``per_epoch(epoch, sharded)``, when given, derives each epoch's
        (key, x, y) rows from the sharded frame with narrow steps
        only (such as fresh augmentation), so rows stay in their shards.
        """
        if not self._resume():
            self._fresh()
        max_epochs = max(s.epochs for s in self.specs.values())
        if self.epoch >= max_epochs and not self._needs_final_eval():
            return {mid: w[0] for mid, w in self.weights.items()}
        sharded = self.prepare(frame, keep_all=per_epoch is not None)
        fused = bool(self.eval_names)
        if fused and self.syncs > 1:
            raise ValueError("evaluation inside training jobs needs one synchronisation per epoch")
        for epoch in range(self.epoch + 1, max_epochs + 1):
            active = [mid for mid, s in self.specs.items() if s.epochs >= epoch]
            rows = self._columns(sharded if per_epoch is None else per_epoch(epoch, sharded)).withColumn(
                "_order", keyed_hash(self.seed, F.lit(epoch), F.col("key").cast("string")))
            totals = {mid: [0, 0.0] for mid in active}
            for segment in range(self.syncs):
                part = rows if self.syncs == 1 else rows.where(F.pmod(F.col("_order"), F.lit(self.syncs)) == segment)
                results = self._run(part.sortWithinPartitions("_order", "key"), epoch, active)
                self._collect_evals(results)
                for r in results:
                    if r["rows"]:
                        self.weights[r["model_id"]] = (r["theta"], r["m"], r["v"], int(r["t"]))
                        totals[r["model_id"]][0] += r["rows"]
                        totals[r["model_id"]][1] += r["loss_sum"]
            self._record_evals()
            self.epoch = epoch
            record = {"epoch": epoch}
            record.update({f"epoch_loss_{mid}": (totals[mid][1] / totals[mid][0]) if totals[mid][0] else None
                           for mid in active})
            if on_epoch is not None:
                record.update(on_epoch(epoch, {mid: self.weights[mid][0] for mid in self.specs}) or {})
            self.history.append(record)
            self._save(wait=False)
        self._wait_for_save()
        if fused and self._needs_final_eval():
            self._final_eval(sharded)
        return {mid: w[0] for mid, w in self.weights.items()}


def _scorer(nets_b, keep: list[str], sample: Callable | None):
    def inputs(values: pd.Series, shape: tuple) -> np.ndarray:
        return _as_batch(values, shape) if sample is None else np.stack([sample(value) for value in values]).reshape(-1, *shape)

    def run(batches):
        models = {mid: (build_network(name), theta) for mid, (name, theta) in nets_b.value.items()}
        for net, _ in models.values():
            net.init(0)
        for pdf in batches:
            if pdf.empty:
                continue
            outs = np.empty(len(pdf))
            mids = pdf["_model"].to_numpy()
            for mid in np.unique(mids):
                idx = np.flatnonzero(mids == mid)
                net, theta = models[int(mid)]
                size = _scored_at_once(net)
                for lo in range(0, len(idx), size):
                    chunk = idx[lo:lo + size]
                    outs[chunk] = net.predict(theta, inputs(pdf["_x"].iloc[chunk], net.input_shape))
            res = pdf[keep].copy()
            res["output"] = outs
            yield res

    return run


def score(df: DataFrame, models: dict[int, tuple[str, np.ndarray]], keep: list[str], x_col: str = "x",
          model_col: str | None = None, sample: Callable | None = None) -> DataFrame:
    """Rows of ``keep`` columns plus ``output``, each row's network output (dropout off).

    A narrow, per-partition step: weights travel once per executor as a
    broadcast, rows never move.  ``models`` maps model_id to (network name,
    weights); rows pick theirs by ``model_col`` (model 0 when there is none).
    ``sample``, if given, makes a network's input of a stored value, some rows at a time.
    """
    spark = df.sparkSession
    bc = spark.sparkContext.broadcast(models)
    mid = F.col(model_col).cast("int") if model_col else F.lit(0)
    staged = df.select(*keep, mid.alias("_model"), F.col(x_col).alias("_x"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*keep).schema.fields)
    return staged.mapInPandas(_scorer(bc, keep, sample), f"{schema}, output double")


def held_out_scores(frame: DataFrame, models: dict[int, tuple], held_out: dict[int, int]) -> DataFrame:
    """``model_id``, ``rows`` and ``accuracy`` of binary classifiers on the fold (``held_out``) each has not seen.

    Every row (``x``, ``y``, ``fold``) is read once, for all the models that left it out.
    """
    shared = frame.sparkSession.sparkContext.broadcast(models)

    def run(batches):
        built = {mid: (build_network(network), theta) for mid, (network, theta) in shared.value.items()}
        for net, _ in built.values():
            net.init(0)
        for pdf in batches:
            fold, y = pdf["fold"].to_numpy(), pdf["y"].to_numpy(dtype=np.float64)
            for k in np.unique(fold):
                some = np.flatnonzero(fold == k)
                x = np.stack(pdf["x"].iloc[some].to_numpy())
                for mid in (m for m, left_out in held_out.items() if left_out == k):
                    net, theta = built[mid]
                    _, correct = _eval_chunks(net, theta, x.reshape(len(x), *net.input_shape), y[some], net.loss)
                    yield pd.DataFrame({"model_id": [mid], "n": [len(some)], "correct": [int(correct.sum())]})

    sums = frame.select("x", "y", "fold").mapInPandas(run, "model_id int, n long, correct long")
    return sums.groupBy("model_id").agg(F.sum("n").alias("rows"), (F.sum("correct") / F.sum("n")).alias("accuracy"))


def score_ahead(df: DataFrame, network: str, theta: np.ndarray, window: str, steps: Column) -> DataFrame:
    """Add ``outputs``: ``steps`` outputs per row, each taking the place of the oldest input of the next."""
    bc = df.sparkSession.sparkContext.broadcast(theta)

    @F.pandas_udf("array<double>")
    def ahead(windows: pd.Series, counts: pd.Series) -> pd.Series:
        net, counts = build_network(network), counts.to_numpy()
        net.init(0)
        inputs, outputs = np.stack(windows), np.zeros((len(counts), counts.max()))
        for step in range(counts.max()):
            rows = np.flatnonzero(counts > step)
            outputs[rows, step] = net.predict(bc.value, inputs[rows].reshape((len(rows), *net.input_shape)))
            inputs[rows] = np.column_stack([inputs[rows, 1:], outputs[rows, step]])
        return pd.Series([row[:n].tolist() for row, n in zip(outputs, counts)])

    return df.withColumn("outputs", ahead(window, steps))
