"""Small feed-forward, recurrent and convolutional networks in NumPy.

These are the per-shard kernels of the distributed trainer: a task receives
the current weights, runs mini-batch steps over its rows and hands the weights
back.  Parameters of a model are one flat float64 vector; each layer owns a
slice of it.  Defaults follow common practice: Glorot-uniform weights, zero
biases, orthogonal recurrent weights, a forget-gate bias of 1, valid 3 x 3
convolutions and 2 x 2 max pooling that drops an odd edge.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np


def _glorot(rng, fan_in, fan_out, shape):
    limit = math.sqrt(6.0 / (fan_in + fan_out))
    return rng.uniform(-limit, limit, size=shape)


def _orthogonal(rng, rows, cols):
    a = rng.normal(size=(max(rows, cols), min(rows, cols)))
    q, r = np.linalg.qr(a)
    q = q * np.sign(np.diag(r))
    return q if rows >= cols else q.T


def sigmoid(z):
    return 0.5 * (1.0 + np.tanh(0.5 * z))


def _act(name, z):
    if name == "relu":
        return np.maximum(z, 0.0)
    if name == "sigmoid":
        return sigmoid(z)
    if name == "tanh":
        return np.tanh(z)
    return z


def _act_grad(name, z, a, dy):
    if name == "relu":
        return dy * (z > 0)
    if name == "sigmoid":
        return dy * a * (1.0 - a)
    if name == "tanh":
        return dy * (1.0 - a * a)
    return dy


@dataclass
class Dense:
    units: int
    activation: str = "linear"
    init: str = "glorot"

    def build(self, rng, in_shape):
        fan_in = int(np.prod(in_shape))
        if self.init == "uniform":
            w = rng.uniform(-0.05, 0.05, size=(fan_in, self.units))
        else:
            w = _glorot(rng, fan_in, self.units, (fan_in, self.units))
        return {"W": w, "b": np.zeros(self.units)}, (self.units,)

    def forward(self, p, x, training, rng):
        z = x @ p["W"]
        z += p["b"][..., None, :]
        a = _act(self.activation, z)
        return a, (x, z, a)

    def backward(self, p, cache, dy, need_dx=True, pre_activation=False):
        x, z, a = cache
        dz = dy if pre_activation else _act_grad(self.activation, z, a, dy)
        return (dz @ p["W"].swapaxes(-1, -2) if need_dx else None), {"W": x.swapaxes(-1, -2) @ dz, "b": dz.sum(axis=-2)}


@dataclass
class Dropout:
    rate: float

    def build(self, rng, in_shape):
        return {}, in_shape

    def forward(self, p, x, training, rng):
        if not training or self.rate <= 0:
            return x, None
        # 16 random bits a value tell rates apart well enough, and are drawn much faster than numbers.
        drawn = np.frombuffer(rng.bytes(2 * x.size), np.uint16)
        # Filled in the order in which the values lie in memory.
        mask = np.empty_like(x)
        np.multiply(drawn >= round(self.rate * 65536), x.dtype.type(1.0 / (1.0 - self.rate)), out=mask.ravel("K"))
        return x * mask, mask

    def backward(self, p, cache, dy, need_dx=True):
        return (dy if cache is None else dy * cache), {}


@dataclass
class LSTM:
    units: int
    return_sequences: bool = False
    _kept: dict = field(default_factory=dict, repr=False, compare=False)

    def build(self, rng, in_shape):
        steps, feats = in_shape
        u = self.units
        b = np.zeros(4 * u)
        b[u:2 * u] = 1.0
        params = {
            "W": _glorot(rng, feats, 4 * u, (feats, 4 * u)),
            "R": _orthogonal(rng, u, 4 * u),
            "b": b,
        }
        return params, ((steps, u) if self.return_sequences else (u,))

    # Inside, samples are columns, so every gate is one block of memory.  Gates stand in the order input, forget,
    # output, candidate; the first three are sigmoids, written as tanh of half the sum, so one tanh serves all four.
    def _joined(self, p, dtype):
        """Input weights, recurrent weights and biases as one matrix, a row per gate unit."""
        u = self.units
        rows = np.concatenate([p["W"], p["R"], p["b"][None]]).T
        return np.concatenate([rows[:2 * u], rows[3 * u:], rows[2 * u:3 * u]]).astype(dtype, copy=False)

    def _array(self, name, training, shape, dtype):
        """Memory that serves again in the next call; getting it anew takes longer than the arithmetic on it."""
        found = self._kept.get((name, training))
        if found is None or found.shape != shape or found.dtype != dtype:
            found = self._kept[name, training] = np.empty(shape, dtype)
        return found

    def forward(self, p, x, training, rng):
        """The output, and in training what ``backward`` needs, last until the next call."""
        n, steps, feats = x.shape
        u = self.units
        joined = self._joined(p, x.dtype)
        halved = joined.copy()
        halved[:3 * u] *= 0.5
        # What every step reads: its input, the output of the step before, and 1 for the biases.
        reads = self._array("reads", training, (steps + 1, feats + u + 1, n), x.dtype)
        reads[:steps, :feats] = x.transpose(1, 2, 0)
        reads[0, feats:-1] = 0.0
        reads[:, -1] = 1.0
        kept = steps if training else 1
        gates = self._array("gates", training, (kept, 4 * u, n), x.dtype)
        cells = self._array("cells", training, (kept + 1, u, n), x.dtype)
        bent = self._array("bent", training, (kept, u, n), x.dtype)
        cells[0] = 0.0
        work = np.empty((u, n), x.dtype)
        for t in range(steps):
            now, after = (t, t + 1) if training else (0, 0)
            z, c, tc = gates[now], cells[after], bent[now]
            np.matmul(halved, reads[t], out=z)
            np.tanh(z, out=z)
            s = z[:3 * u]
            s *= 0.5
            s += 0.5
            np.multiply(z[:u], z[3 * u:], out=work)
            np.multiply(z[u:2 * u], cells[now], out=c)
            c += work
            np.tanh(c, out=tc)
            np.multiply(z[2 * u:3 * u], tc, out=reads[t + 1, feats:-1])
        out = reads[1:, feats:-1].transpose(2, 0, 1) if self.return_sequences else reads[steps, feats:-1].T
        return out, (joined, reads, gates, cells, bent)

    def backward(self, p, cache, dy, need_dx=True):
        joined, reads, gates, cells, bent = cache
        u, steps, n = self.units, len(gates), reads.shape[2]
        feats = reads.shape[1] - u - 1
        back = np.ascontiguousarray(joined[:, (0 if need_dx else feats):-1].T)
        # The gradient of what a step reads; its last rows belong to the output of the step before.
        dreads = self._array("dreads", True, (steps + 1, len(back), n), reads.dtype)
        dreads[steps] = 0.0
        dout = dreads[:, -u:]
        if self.return_sequences:
            dy = dy.transpose(1, 2, 0)
        else:
            dout[steps] = dy.T
        # Steps whose part of the weights' gradient is one product: enough to be fast, few enough to stay in cache.
        some = 12
        dzs, read = np.empty((some, 4 * u, n), reads.dtype), np.empty((reads.shape[1], some, n), reads.dtype)
        grad = np.zeros((reads.shape[1], 4 * u), reads.dtype)
        dc, work = np.zeros((u, n), reads.dtype), np.empty((u, n), reads.dtype)
        slope = np.empty((4 * u, n), reads.dtype)
        for t in range(steps - 1, -1, -1):
            z, tc, dz, dh = gates[t], bent[t], dzs[t % some], dout[t + 1]
            if self.return_sequences:
                dh += dy[t]
            np.multiply(dh, tc, out=dz[2 * u:3 * u])
            np.multiply(dz[2 * u:3 * u], tc, out=work)
            np.subtract(dh, work, out=work)
            work *= z[2 * u:3 * u]
            dc += work
            np.multiply(dc, z[3 * u:], out=dz[:u])
            np.multiply(dc, cells[t], out=dz[u:2 * u])
            np.multiply(dc, z[:u], out=dz[3 * u:])
            np.multiply(z, z, out=slope)
            np.subtract(z[:3 * u], slope[:3 * u], out=slope[:3 * u])
            np.subtract(1.0, slope[3 * u:], out=slope[3 * u:])
            dz *= slope
            dc *= z[u:2 * u]
            np.matmul(back, dz, out=dreads[t])
            if t % some == 0:
                last = min(some, steps - t)
                read[:, :last] = reads[t:t + last].transpose(1, 0, 2)
                grad += read[:, :last].reshape(-1, last * n) @ dzs[:last].transpose(0, 2, 1).reshape(last * n, -1)
        grad = np.concatenate([grad[:, :2 * u], grad[:, 3 * u:], grad[:, 2 * u:3 * u]], axis=1)
        grads = {"W": grad[:feats], "R": grad[feats:-1], "b": grad[-1]}
        return (dreads[:steps, :feats].transpose(2, 0, 1) if need_dx else None), grads


def _patches(x, k):
    n, h, w, c = x.shape
    s = x.strides
    view = np.lib.stride_tricks.as_strided(
        x, shape=(n, h - k + 1, w - k + 1, k, k, c), strides=(s[0], s[1], s[2], s[1], s[2], s[3]), writeable=False
    )
    return view.reshape(n, h - k + 1, w - k + 1, k * k * c)


@dataclass
class Conv2D:
    filters: int
    kernel: int = 3
    activation: str = "relu"

    def build(self, rng, in_shape):
        h, w, c = in_shape
        k = self.kernel
        # Each filter starts with zero sum per channel: it sees edges, whatever the brightness around them.
        limit = math.sqrt(6.0 / (k * k * c))
        filters = rng.uniform(-limit, limit, (k * k, c, self.filters))
        filters -= filters.mean(axis=0)
        return {"W": filters.reshape(-1, self.filters), "b": np.zeros(self.filters)}, (h - k + 1, w - k + 1, self.filters)

    # Images are taken one by one where the result allows it: the patches of one stay in cache, those of a mini-batch do not.
    def forward(self, p, x, training, rng):
        x = np.ascontiguousarray(x)
        n, h, w, c = x.shape
        k, f = self.kernel, self.filters
        z = np.empty((n, h - k + 1, w - k + 1, f), x.dtype)
        for image, out in zip(x, z):
            np.matmul(_patches(image[None], k).reshape(-1, k * k * c), p["W"], out=out.reshape(-1, f))
        z += p["b"]
        if self.activation == "relu":
            np.maximum(z, 0.0, out=z)
            return z, (x, z)
        a = _act(self.activation, z)
        return a, (x, a)

    def backward(self, p, cache, dy, need_dx=True):
        x, a = cache
        # The slopes of all activations follow from their results.
        dz = _act_grad(self.activation, a, a, dy)
        n, h, w, c = x.shape
        k, f = self.kernel, self.filters
        # The weights' gradient is one product over the mini-batch; only here all its patches are needed, and not kept.
        grads = {"W": _patches(x, k).reshape(-1, k * k * c).T @ dz.reshape(-1, f), "b": dz.reshape(-1, f).sum(axis=0)}
        if not need_dx:
            return None, grads
        back, dx = p["W"].T, np.zeros(x.shape, dz.dtype)
        for d, out in zip(dz, dx):
            parts = (d.reshape(-1, f) @ back).reshape(h - k + 1, w - k + 1, k, k, c)
            for i in range(k):
                for j in range(k):
                    out[i:i + h - k + 1, j:j + w - k + 1] += parts[:, :, i, j]
        return dx, grads


@dataclass
class MaxPool2D:
    size: int = 2

    def build(self, rng, in_shape):
        h, w, c = in_shape
        return {}, (h // self.size, w // self.size, c)

    def _places(self, x):
        """For every place in a block, the values that all blocks have there."""
        s = self.size
        oh, ow = x.shape[1] // s, x.shape[2] // s
        return [x[:, i:oh * s:s, j:ow * s:s] for i in range(s) for j in range(s)]

    def forward(self, p, x, training, rng):
        first, *others = self._places(x)
        out = first.copy()
        for values in others:
            np.maximum(out, values, out=out)
        return out, (x, out)

    def backward(self, p, cache, dy, need_dx=True):
        """The gradient goes to the first of a block's largest values."""
        x, out = cache
        dx = np.zeros(x.shape, dtype=dy.dtype)
        free = np.ones(out.shape, bool)
        for values, target in zip(self._places(x), self._places(dx)):
            largest = values == out
            largest &= free
            np.multiply(dy, largest, out=target)
            free ^= largest
        return dx, {}


@dataclass
class Flatten:
    def build(self, rng, in_shape):
        return {}, (int(np.prod(in_shape)),)

    def forward(self, p, x, training, rng):
        return x.reshape(x.shape[0], -1), x.shape

    def backward(self, p, cache, dy, need_dx=True):
        return dy.reshape(cache), {}


@dataclass
class Network:
    """A stack of layers with a loss: 'bce' (binary cross-entropy) or 'mse'."""

    input_shape: tuple
    layers: list
    loss: str = "bce"
    dtype: str = "float64"
    slots: list = field(default_factory=list)

    def init(self, seed: int = 0) -> np.ndarray:
        rng = np.random.default_rng(seed)
        shape = tuple(self.input_shape)
        flat = []
        self.slots = []
        offset = 0
        for layer in self.layers:
            params, shape = layer.build(rng, shape)
            entry = {}
            for name in sorted(params):
                arr = np.asarray(params[name], dtype=np.float64)
                entry[name] = (offset, arr.shape)
                offset += arr.size
                flat.append(arr.ravel())
            self.slots.append(entry)
        return np.concatenate(flat) if flat else np.zeros(0)

    @property
    def size(self) -> int:
        return sum(int(np.prod(s)) for e in self.slots for (_, s) in e.values())

    def _views(self, theta, dtype=None):
        theta = theta.astype(dtype or self.dtype, copy=False)
        lead = theta.shape[:-1]
        return [{k: theta[..., o:o + int(np.prod(s))].reshape(lead + s) for k, (o, s) in e.items()} for e in self.slots]

    def predict(self, theta, x):
        views = self._views(theta)
        a = np.asarray(x, dtype=self.dtype)
        for layer, p in zip(self.layers, views):
            a, _ = layer.forward(p, a, False, None)
        return a.reshape(len(x), -1)[:, 0].astype(np.float64)

    def loss_and_grad(self, theta, x, y, rng):
        views = self._views(theta)
        caches = []
        a = np.asarray(x, dtype=self.dtype)
        for layer, p in zip(self.layers, views):
            a, cache = layer.forward(p, a, True, rng)
            caches.append(cache)
        out = a.reshape(len(x), -1)[:, 0].astype(np.float64)
        n = len(x)
        last = self.layers[-1]
        # With a sigmoid output, cross-entropy is differentiated through the logit,
        # (p - y) / n, which stays informative when the sigmoid saturates.
        through_logit = self.loss == "bce" and isinstance(last, Dense) and last.activation == "sigmoid"
        if self.loss == "bce":
            q = np.clip(out, 1e-7, 1 - 1e-7)
            loss = float(-np.mean(y * np.log(q) + (1 - y) * np.log(1 - q)))
            if through_logit:
                dout = (out - y) / n
            else:
                inside = (out > 1e-7) & (out < 1 - 1e-7)
                dout = np.where(inside, -(y / q - (1 - y) / (1 - q)) / n, 0.0)
        else:
            diff = out - y
            loss = float(np.mean(diff * diff))
            dout = 2.0 * diff / n
        grad = np.zeros_like(theta)
        dy = dout.reshape(a.shape).astype(self.dtype)
        stack = list(zip(self.layers, views, caches, self.slots))
        for depth in range(len(stack) - 1, -1, -1):
            layer, p, cache, entry = stack[depth]
            if through_logit and depth == len(stack) - 1:
                dy, grads = layer.backward(p, cache, dy, need_dx=depth > 0, pre_activation=True)
            else:
                dy, grads = layer.backward(p, cache, dy, need_dx=depth > 0)
            for k, g in grads.items():
                o, s = entry[k]
                grad[o:o + int(np.prod(s))] += g.ravel()
        return loss, grad, out


    @property
    def stackable(self) -> bool:
        """Whether several copies can train side by side: a binary classifier of dense layers."""
        return self.loss == "bce" and all(isinstance(l, (Dense, Dropout)) for l in self.layers) and self.layers[-1].activation == "sigmoid"

    def stacked_grad(self, theta, x, y, share, rng, grad):
        """One mini-batch of every copy at once: writes the gradients to ``grad``, returns each copy's summed loss.

        ``theta`` and ``grad`` are copies x parameters, ``x`` copies x rows x inputs.  ``share`` is each row's
        weight in its copy's mean, 0 for places without a row.
        """
        views, targets, caches, a = self._views(theta, theta.dtype), self._views(grad, grad.dtype), [], x
        for layer, p in zip(self.layers, views):
            a, cache = layer.forward(p, a, True, rng)
            caches.append(cache)
        out = a[..., 0]
        losses = (sample_losses("bce", out, y) * (share > 0)).sum(axis=1)
        dy = ((out - y) * share)[..., None]
        for depth in range(len(self.layers) - 1, -1, -1):
            layer, cache = self.layers[depth], caches[depth]
            if isinstance(layer, Dropout):
                dy, _ = layer.backward(views[depth], cache, dy)
                continue
            x, z, a = cache
            dz = dy if depth == len(self.layers) - 1 else _act_grad(layer.activation, z, a, dy)
            np.matmul(x.swapaxes(-1, -2), dz, out=targets[depth]["W"])
            np.sum(dz, axis=-2, out=targets[depth]["b"])
            if depth:
                dy = dz @ views[depth]["W"].swapaxes(-1, -2)
        return losses


def sample_losses(kind: str, out: np.ndarray, y: np.ndarray) -> np.ndarray:
    if kind == "bce":
        q = np.clip(out, 1e-7, 1 - 1e-7)
        return -(y * np.log(q) + (1 - y) * np.log(1 - q))
    return (out - y) ** 2


@dataclass
class Optimizer:
    """Adam (beta1 0.9, beta2 0.999, eps 1e-7) or RMSprop (rho 0.9, eps 1e-7)."""

    kind: str = "adam"
    lr: float = 0.001

    def new_state(self, size: int) -> dict:
        return {"m": np.zeros(size), "v": np.zeros(size), "t": 0}

    def step(self, theta, grad, state):
        eps = 1e-7
        m, v = state["m"], state["v"]
        if "work" not in state or state["work"].shape != theta.shape:
            state["work"] = np.empty_like(theta)
        work = state["work"]
        keep, new, rate = 0.9, 0.1, self.lr
        if self.kind != "rmsprop":
            state["t"] += 1
            t = state["t"]
            keep, new, rate = 0.999, 0.001, self.lr * math.sqrt(1 - 0.999 ** t) / (1 - 0.9 ** t)
            np.multiply(grad, 0.1, out=work)
            m *= 0.9
            m += work
        np.multiply(grad, new, out=work)
        work *= grad
        v *= keep
        v += work
        np.sqrt(v, out=work)
        work += eps
        np.divide(grad if self.kind == "rmsprop" else m, work, out=work)
        work *= rate
        theta -= work


def churn_network(init_first: str = "glorot") -> Network:
    """11 inputs -> 100 ReLU -> 50 ReLU -> 1 sigmoid (6,301 parameters)."""
    return dense_classifier(11, (100, 50), init_first)


def dense_classifier(inputs: int, hidden: tuple[int, ...], init_first: str = "glorot", dropout: float = 0.0) -> Network:
    """``hidden`` ReLU layers, each followed by dropout, before one sigmoid unit."""
    inits = [init_first] + ["glorot"] * len(hidden)
    layers = [layer for size, init in zip(hidden, inits)
              for layer in (Dense(size, "relu", init), *([Dropout(dropout)] if dropout else []))]
    return Network((inputs,), [*layers, Dense(1, "sigmoid", inits[len(hidden)])], "bce")


def price_network(head: str = "relu", steps: int = 60) -> Network:
    """60 x 1 -> LSTM 50, 40, 40, 40 each with dropout 0.2 -> 1 unit (50,921 parameters)."""
    return Network(
        (steps, 1),
        [
            LSTM(50, True), Dropout(0.2), LSTM(40, True), Dropout(0.2),
            LSTM(40, True), Dropout(0.2), LSTM(40, False), Dropout(0.2), Dense(1, head),
        ],
        "mse",
        "float32",
    )


def image_network() -> Network:
    """64x64x3 -> conv 32 -> pool -> conv 32 -> pool -> 128 -> 64 -> 1 sigmoid (821,409 parameters)."""
    return Network(
        (64, 64, 3),
        [
            Conv2D(32), MaxPool2D(2), Conv2D(32), MaxPool2D(2), Flatten(),
            Dense(128, "relu"), Dense(64, "relu"), Dense(1, "sigmoid"),
        ],
        "bce",
        "float32",
    )
