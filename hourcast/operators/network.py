"""The recurrent forecaster's arithmetic: an LSTM layer and two dense layers, in NumPy.

This module is the per-task kernel that Spark tasks run on Arrow batches of
windows; it holds no data of its own.  Architecture:

    LSTM(units, last state only) -> dropout (training only) -> Dense(dense, relu) -> Dense(horizon)

Tensors are named and laid out as saved model versions store them:
``lstm/kernel`` [features, 4*units], ``lstm/recurrent_kernel`` [units, 4*units],
``lstm/bias`` [4*units] with gate blocks in the order input, forget, cell,
output; ``dense/kernel`` [units, dense], ``dense/bias`` [dense];
``dense_1/kernel`` [dense, horizon], ``dense_1/bias`` [horizon].

Training uses back-propagation through time with an MSE loss and Adam
(Hochreiter & Schmidhuber 1997; Kingma & Ba 2015).
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

TENSORS = (
    "lstm/kernel",
    "lstm/recurrent_kernel",
    "lstm/bias",
    "dense/kernel",
    "dense/bias",
    "dense_1/kernel",
    "dense_1/bias",
)

# Adam constants: first and second moment decay rates and the stability epsilon
BETA1, BETA2, EPSILON = 0.9, 0.999, 1e-7


def shapes(n_features: int = 4, units: int = 64, dense: int = 32, horizon: int = 1) -> dict[str, tuple[int, ...]]:
    return {
        "lstm/kernel": (n_features, 4 * units),
        "lstm/recurrent_kernel": (units, 4 * units),
        "lstm/bias": (4 * units,),
        "dense/kernel": (units, dense),
        "dense/bias": (dense,),
        "dense_1/kernel": (dense, horizon),
        "dense_1/bias": (horizon,),
    }


def init_params(seed: int, n_features: int = 4, units: int = 64, dense: int = 32, horizon: int = 1) -> dict[str, np.ndarray]:
    """Glorot-uniform kernels, an orthogonal recurrent kernel, zero biases with forget bias 1."""
    rng = np.random.default_rng(seed)

    def glorot(fan_in, fan_out):
        limit = np.sqrt(6.0 / (fan_in + fan_out))
        return rng.uniform(-limit, limit, size=(fan_in, fan_out)).astype(np.float32)

    a = rng.normal(size=(4 * units, units))
    q, r = np.linalg.qr(a)
    q = (q * np.sign(np.diag(r))).T.astype(np.float32)  # [units, 4*units], orthonormal rows
    bias = np.zeros(4 * units, dtype=np.float32)
    bias[units : 2 * units] = 1.0
    return {
        "lstm/kernel": glorot(n_features, 4 * units),
        "lstm/recurrent_kernel": q,
        "lstm/bias": bias,
        "dense/kernel": glorot(units, dense),
        "dense/bias": np.zeros(dense, dtype=np.float32),
        "dense_1/kernel": glorot(dense, horizon),
        "dense_1/bias": np.zeros(horizon, dtype=np.float32),
    }


def _gates(params: dict[str, np.ndarray]) -> np.ndarray:
    """The LSTM tensors as one matrix ``[4*units, units + features + 1]`` for the column ``(h, x, 1)``.

    Gate blocks are in the order input, forget, output, cell.  The first three
    are halved: sigmoid(z) = (tanh(z / 2) + 1) / 2, so one tanh serves all four.
    """
    K, R, b = params["lstm/kernel"], params["lstm/recurrent_kernel"], params["lstm/bias"]
    u = R.shape[0]
    w = np.concatenate([R, K, b[None]]).T.astype(np.result_type(K, np.float32))
    w[: 2 * u] *= 0.5
    w[3 * u :] *= 0.5
    return np.concatenate([w[: 2 * u], w[3 * u :], w[2 * u : 3 * u]])


def _columns(x: np.ndarray, u: int, dtype) -> np.ndarray:
    """``(h, x, 1)`` of every step ``[steps, units + features + 1, batch]``, with h still zero.

    Windows are columns, so that each gate is one contiguous block.
    """
    n, steps, nf = x.shape
    cols = np.zeros((steps, u + nf + 1, n), dtype=dtype)
    cols[:, u : u + nf] = x.transpose(1, 2, 0)
    cols[:, -1] = 1.0
    return cols


def _activate(z: np.ndarray, u: int) -> None:
    """Gate values in place of their inputs."""
    np.tanh(z, out=z)
    z[: 3 * u] += 1.0
    z[: 3 * u] *= 0.5


def _advance(w: np.ndarray, col: np.ndarray, h: np.ndarray, c: np.ndarray, z: np.ndarray) -> None:
    """The states ``h`` and ``c`` ``[units, batch]`` after one more step ``col`` ``(h, x, 1)``; ``z`` holds the gates."""
    u = len(h)
    col[:u] = h
    np.matmul(w, col, out=z)
    _activate(z, u)
    i, f, o, g = z[:u], z[u : 2 * u], z[2 * u : 3 * u], z[3 * u :]
    c *= f
    g *= i
    c += g
    np.tanh(c, out=h)
    h *= o


def _forward_chunk(x: np.ndarray, w: np.ndarray, u: int) -> np.ndarray:
    """The last state ``[units, batch]``."""
    cols = _columns(x, u, w.dtype)
    c = np.zeros((u, len(x)), dtype=w.dtype)
    h, z = np.zeros_like(c), np.empty((4 * u, len(x)), dtype=w.dtype)
    for col in cols:
        _advance(w, col, h, c, z)
    return h


def _dense(params: dict[str, np.ndarray], h: np.ndarray) -> np.ndarray:
    """Scaled forecasts ``[batch, horizon]`` from last states ``[batch, units]``."""
    a = np.maximum(h @ params["dense/kernel"] + params["dense/bias"], 0.0)
    return a @ params["dense_1/kernel"] + params["dense_1/bias"]


def forward(params: dict[str, np.ndarray], x: np.ndarray, chunk: int = 512) -> np.ndarray:
    """Scaled forecasts ``[batch, horizon]`` for inputs ``x`` ``[batch, steps, features]``.

    Rows are processed in chunks small enough for the step arrays to stay in cache.
    """
    u = params["lstm/recurrent_kernel"].shape[0]
    w = _gates(params)
    x = np.asarray(x, dtype=np.float32)
    hs = [_forward_chunk(x[i : i + chunk], w, u).T for i in range(0, len(x), chunk)]
    return _dense(params, np.concatenate(hs) if hs else np.zeros((0, u), dtype=np.float32))


def forward_ahead(
    params: dict[str, np.ndarray], hours: np.ndarray, ends: np.ndarray, steps: int, leads: int,
    following: Callable[[int, np.ndarray], np.ndarray],
) -> None:
    """``leads`` forecasts after each of ``ends``, every one an input of those after it.

    ``hours`` ``[n, features]`` are consecutive inputs, and ``ends`` the rows at
    which a window of ``steps`` ends.  ``following(lead, z)`` takes the scaled
    forecasts of a lead, from 1, and returns the inputs ``[len(ends), features]``
    of their hours.

    The window of a later lead begins with known hours, which windows of
    other ends begin with too, so the network reads these only once.
    """
    u = params["lstm/recurrent_kernel"].shape[0]
    w = _gates(params)
    # lead k + 1 forecasts from a window that begins k rows later than that of lead 1
    begins = ends - steps + 1 + np.arange(min(leads, steps))[:, None]
    rows, at = np.unique(begins, return_inverse=True)
    at = at.reshape(begins.shape)
    h, c = np.zeros((2, leads, u, len(ends)), dtype=w.dtype)
    cols = _columns(hours[np.minimum(rows[:, None] + np.arange(steps), len(hours) - 1)], u, w.dtype)
    hk, ck = np.zeros((2, u, len(rows)), dtype=w.dtype)
    z = np.empty((4 * u, len(rows)), dtype=w.dtype)
    for known, col in enumerate(cols, start=1):
        _advance(w, col, hk, ck, z)
        if steps - known < leads:
            k = steps - known
            h[k], c[k] = hk[:, at[k]], ck[:, at[k]]
    z = np.empty((4 * u, len(ends)), dtype=w.dtype)
    for lead in range(1, leads + 1):
        x = following(lead, _dense(params, h[lead - 1].T)[:, 0])
        col = _columns(x[:, None], u, w.dtype)[0]
        for k in range(lead, min(leads, lead + steps)):
            _advance(w, col, h[k], c[k], z)


def loss_and_grads(
    params: dict[str, np.ndarray], x: np.ndarray, y: np.ndarray, dropout: float = 0.0, rng: np.random.Generator | None = None
) -> tuple[float, dict[str, np.ndarray]]:
    """Mean squared error on one mini-batch and its gradients (back-propagation through time)."""
    R = params["lstm/recurrent_kernel"]
    D1, d1, D2, d2 = params["dense/kernel"], params["dense/bias"], params["dense_1/kernel"], params["dense_1/bias"]
    u = R.shape[0]
    x = np.asarray(x, dtype=np.float32)
    y = np.asarray(y, dtype=np.float32)
    n, steps, nf = x.shape
    w = _gates(params)
    cols = _columns(x, u, w.dtype)
    z = np.empty((steps, 4 * u, n), dtype=w.dtype)
    c = np.zeros((steps + 1, u, n), dtype=w.dtype)
    tc = np.empty((steps, u, n), dtype=w.dtype)
    h = c[0]
    for t in range(steps):
        cols[t, :u] = h
        np.matmul(w, cols[t], out=z[t])
        _activate(z[t], u)
        i, f, o, g = z[t, :u], z[t, u : 2 * u], z[t, 2 * u : 3 * u], z[t, 3 * u :]
        np.multiply(f, c[t], out=c[t + 1])
        c[t + 1] += i * g
        np.tanh(c[t + 1], out=tc[t])
        h = o * tc[t]
    h = h.T
    if dropout > 0.0:
        keep = 1.0 - dropout
        mask = (rng.random(h.shape) < keep).astype(np.float32) / keep
    else:
        mask = np.ones_like(h)
    hd = h * mask
    pre = hd @ D1 + d1
    a = np.maximum(pre, 0.0)
    out = a @ D2 + d2
    diff = out - y
    loss = float(np.mean(diff * diff))
    dout = (2.0 / diff.size) * diff
    grads = {"dense_1/kernel": a.T @ dout, "dense_1/bias": dout.sum(0)}
    da = dout @ D2.T
    dpre = da * (pre > 0)
    grads["dense/kernel"] = hd.T @ dpre
    grads["dense/bias"] = dpre.sum(0)
    dh = np.ascontiguousarray(((dpre @ D1.T) * mask).T, dtype=w.dtype)
    dc = np.zeros_like(dh)
    # slopes of the gates, and what each gate's value is multiplied with, for all steps at once
    i, f, o, g = z[:, :u], z[:, u : 2 * u], z[:, 2 * u : 3 * u], z[:, 3 * u :]
    slope = np.empty_like(z)
    np.multiply(z[:, : 3 * u], 1.0 - z[:, : 3 * u], out=slope[:, : 3 * u])
    np.subtract(1.0, g * g, out=slope[:, 3 * u :])
    slope[:, :u] *= g
    slope[:, u : 2 * u] *= c[:-1]
    slope[:, 2 * u : 3 * u] *= tc
    slope[:, 3 * u :] *= i
    to_cell = o * (1.0 - tc * tc)
    back = np.ascontiguousarray(np.concatenate([R[:, : 2 * u], R[:, 3 * u :], R[:, 2 * u : 3 * u]], axis=1), dtype=w.dtype)
    dw = np.zeros((4 * u, u + nf + 1), dtype=w.dtype)
    for t in range(steps - 1, -1, -1):
        dc += dh * to_cell[t]
        dz = slope[t]
        dz[: 2 * u].reshape(2, u, n)[:] *= dc
        dz[2 * u : 3 * u] *= dh
        dz[3 * u :] *= dc
        dw += dz @ cols[t].T
        dh = back @ dz
        dc *= f[t]
    dw = np.concatenate([dw[: 2 * u], dw[3 * u :], dw[2 * u : 3 * u]]).T
    grads["lstm/recurrent_kernel"], grads["lstm/kernel"], grads["lstm/bias"] = dw[:u], dw[u:-1], dw[-1]
    return loss, grads


def adam_step(params, grads, m, v, t: int, lr: float) -> None:
    """One Adam update in place; ``t`` is the 1-based step count."""
    lr_t = lr * np.sqrt(1.0 - BETA2**t) / (1.0 - BETA1**t)
    for k in params:
        g = grads[k]
        m[k] = BETA1 * m[k] + (1.0 - BETA1) * g
        v[k] = BETA2 * v[k] + (1.0 - BETA2) * g * g
        params[k] = (params[k] - lr_t * m[k] / (np.sqrt(v[k]) + EPSILON)).astype(np.float32)


def zeros_like(params):
    return {k: np.zeros_like(p) for k, p in params.items()}


def pack(*dicts: dict[str, np.ndarray]) -> bytes:
    """Concatenate parameter dicts (in ``TENSORS`` order) into one float32 blob."""
    return np.concatenate([d[k].ravel() for d in dicts for k in TENSORS]).astype(np.float32).tobytes()


def unpack(blob: bytes, shape_map: dict[str, tuple[int, ...]], count: int = 1) -> list[dict[str, np.ndarray]]:
    flat = np.frombuffer(blob, dtype=np.float32)
    out, pos = [], 0
    for _ in range(count):
        d = {}
        for k in TENSORS:
            size = int(np.prod(shape_map[k]))
            d[k] = flat[pos : pos + size].reshape(shape_map[k]).copy()
            pos += size
        out.append(d)
    return out
