"""A small causal self-attention model over subword ranks, trained and applied in numpy.

One attention head looks back over a window; what it gathers is added to the
current subword's vector. The next subword is predicted in two steps, its
class and then its place in the class, so that no step is over the whole
vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

CLASSES, PLACES = 32, 32
#: Subwords told apart; the last rank stands for all others.
RANKS = CLASSES * PLACES
WIDTH = 24
#: Tokens seen at once, and how many of them are scored: each token has at least the difference before it.
WINDOW, STRIDE = 32, 16


#: Float32 exponentials of numbers up to this stay far from overflow and from zero, as do their sums.
SAFE = 60.0


def _exp(x: np.ndarray, used: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray | float]:
    """``exp(x - shift)`` in place of ``x``, zero where not ``used``, and the ``shift`` of each row.

    That is the row's maximum, but only where sums could leave float32.
    """
    shift = 0.0
    if x.size and not -SAFE < x.min() <= x.max() < SAFE:
        if used is not None:
            x += np.where(used, np.float32(0), np.float32(-1e9))
        shift = x.max(axis=-1, keepdims=True)
        x -= shift
    np.exp(x, out=x)
    if used is not None:
        x *= used
    return x, shift


def _log_shares(x: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The softmax of every row, in place of ``x``, and the logarithm of one chosen column in each."""
    picked = x[np.arange(len(x)), chosen]
    x, shift = _exp(x)
    total = x @ np.ones(x.shape[1], x.dtype)
    x /= total[:, None]
    return x, picked - np.ravel(shift) - np.log(total)


def windows(ids: np.ndarray, first: np.ndarray, end: np.ndarray, stride: int = STRIDE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows over texts ``ids[first:end]``: inputs, targets, and which targets they score.

    A text's first input is its own end token, the last rank but one. Windows
    step by ``stride`` and reach back ``WINDOW - stride`` tokens; every token
    is the scored target of one window.
    """
    steps = -(-(end - first) // stride)
    text = np.repeat(np.arange(len(first)), steps)
    start = first[text] + (np.arange(len(text)) - np.repeat(np.cumsum(steps) - steps, steps)) * stride
    target = start[:, None] + np.arange(stride - WINDOW, stride)
    begin, stop = first[text][:, None], end[text][:, None]
    scored = (np.arange(WINDOW) >= WINDOW - stride) & (target < stop)
    padded = np.append(ids, RANKS - 2)
    inputs = np.where((target > begin) & (target <= stop), padded[np.clip(target - 1, 0, len(ids))], RANKS - 2)
    inputs = np.where(target < begin, -1, inputs)  # nothing there to look at
    return inputs, padded[np.clip(target, 0, len(ids))], scored


class AttentionModel:
    """Parameters, training by Adam, and scoring."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        draw = lambda *shape, by=0.1: (rng.standard_normal(shape) * by).astype(np.float32)
        self.p = {"e": draw(RANKS, WIDTH, by=0.3), "q": draw(WIDTH, WIDTH, by=0.2), "k": draw(WIDTH, WIDTH, by=0.2),
                  "v": draw(WIDTH, WIDTH, by=0.2), "r": np.zeros(WINDOW, np.float32), "c": draw(WIDTH, CLASSES),
                  "cb": np.zeros(CLASSES, np.float32), "w": draw(CLASSES, WIDTH, PLACES), "wb": np.zeros((CLASSES, PLACES), np.float32)}

    def _look_back(self, x: np.ndarray, scored_from: int) -> tuple[np.ndarray, ...]:
        """Attention of the positions from ``scored_from`` over all up to themselves."""
        p, at = self.p, np.maximum(x, 0)
        # A subword's query, key and value side by side.
        qkv = (p["e"] @ np.hstack([p["q"] * np.float32(WIDTH**-0.5), p["k"], p["v"]])).take(at, axis=0)
        q, k, v = qkv[:, scored_from:, :WIDTH], qkv[..., WIDTH:2 * WIDTH], qkv[..., 2 * WIDTH:]
        back = np.arange(scored_from, WINDOW)[:, None] - np.arange(WINDOW)
        a = q @ k.transpose(0, 2, 1)
        a += p["r"][np.maximum(back, 0)]
        used = (back >= 0).astype(np.float32)
        _exp(a, used * (x >= 0)[:, None] if x.min(initial=0) < 0 else used)
        a /= np.maximum(a @ np.ones((WINDOW, 1), a.dtype), np.finfo(np.float32).tiny)
        h = a @ v
        h += p["e"].take(at[:, scored_from:], axis=0)
        return q, k, v, a, np.tanh(h, out=h)

    def _predict(self, h: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, ...]:
        """For the vectors ``h``, sorted by the class of their targets ``y``: log-probabilities, shares, and where classes begin."""
        group, place = np.divmod(y, PLACES)
        edges = np.searchsorted(group, np.arange(CLASSES + 1))
        inside = np.empty((len(h), PLACES), h.dtype)
        for g in range(CLASSES):
            part = slice(edges[g], edges[g + 1])
            np.matmul(h[part], self.p["w"][g], out=inside[part])
            inside[part] += self.p["wb"][g]
        by_class, log_class = _log_shares(h @ self.p["c"] + self.p["cb"], group)
        inside, log_place = _log_shares(inside, place)
        return log_class + log_place, by_class, inside, edges

    def scores(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Natural log-probability of the last ``STRIDE`` targets of each window."""
        h = self._look_back(x, WINDOW - STRIDE)[-1].reshape(-1, WIDTH)
        y = y[:, WINDOW - STRIDE:].astype(np.int16).ravel()
        order = np.argsort(y, kind="stable")
        result = np.empty(len(y), h.dtype)
        result[order] = self._predict(h.take(order, axis=0), y[order])[0]
        return result.reshape(-1, STRIDE)

    def gradients(self, x: np.ndarray, y: np.ndarray, scored: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean loss over the scored targets, and its gradient by every parameter."""
        p, n = self.p, max(1, int(scored.sum()))
        q, k, v, a, h = self._look_back(x, 0)
        g = {name: np.zeros_like(value) for name, value in p.items()}
        flat, rows = h.reshape(-1, WIDTH), np.flatnonzero(scored)
        y = y.ravel()[rows].astype(np.int16)
        order = np.argsort(y, kind="stable")
        rows, y = rows[order], y[order]
        seen = flat.take(rows, axis=0)
        log_p, by_class, inside, edges = self._predict(seen, y)
        by_class[np.arange(len(y)), y // PLACES] -= 1
        inside[np.arange(len(y)), y % PLACES] -= 1
        by_class /= n
        inside /= n
        each = np.ones(len(y), h.dtype)
        g["c"], g["cb"], back = seen.T @ by_class, each @ by_class, by_class @ p["c"].T
        for c in range(CLASSES):
            part = slice(edges[c], edges[c + 1])
            g["w"][c], g["wb"][c] = seen[part].T @ inside[part], each[part] @ inside[part]
            back[part] += inside[part] @ p["w"][c].T
        dz = np.zeros_like(flat)
        dz[rows] = back
        dz *= 1 - flat**2
        by_window = dz.reshape(h.shape)
        ds = by_window @ v.transpose(0, 2, 1)
        ds *= a
        ds -= a * (ds @ np.ones((WINDOW, 1), a.dtype))
        by_place = ds.sum(axis=0)
        for steps in range(WINDOW):
            g["r"][steps] = np.trace(by_place, -steps)
        d = np.empty((*h.shape[:2], 3 * WIDTH), h.dtype)
        np.matmul(ds, k, out=d[..., :WIDTH])
        np.matmul(ds.transpose(0, 2, 1), q, out=d[..., WIDTH:2 * WIDTH])
        np.matmul(a.transpose(0, 2, 1), by_window, out=d[..., 2 * WIDTH:])
        d[..., :WIDTH] *= np.float32(WIDTH**-0.5)
        d = d.reshape(-1, 3 * WIDTH)
        g["q"], g["k"], g["v"] = np.hsplit(p["e"].take(np.maximum(x, 0).ravel(), axis=0).T @ d, 3)
        # A row for each place in the vectors, so that the sums by subword run along the memory.
        de = np.hstack([p["q"], p["k"], p["v"]]) @ d.T
        de += dz.T
        x = x.astype(np.int16).ravel()
        order = np.argsort(x, kind="stable")[np.count_nonzero(x < 0):]
        used, start = np.unique(x[order], return_index=True)
        g["e"][used] = np.add.reduceat(de.take(order, axis=1), start, axis=1).T
        return -float(log_p.sum(dtype=float)) / n, g

    def fit(self, batches: Iterable[tuple[float, np.ndarray, np.ndarray, np.ndarray]], rate: float = 0.01) -> AttentionModel:
        """Adam over batches of windows; each comes after the share of the training done before it, with which steps get smaller."""
        m = {name: np.zeros_like(v) for name, v in self.p.items()}
        s = {name: np.zeros_like(v) for name, v in self.p.items()}
        for step, (done, x, y, scored) in enumerate(batches, 1):
            _, g = self.gradients(x, y, scored)
            for name in self.p:
                m[name] = 0.9 * m[name] + 0.1 * g[name]
                s[name] = 0.99 * s[name] + 0.01 * g[name] ** 2
                move = m[name] / (1 - 0.9**step) / (np.sqrt(s[name] / (1 - 0.99**step)) + 1e-8)
                self.p[name] -= np.float32(rate * (1 - 0.9 * done)) * move.astype(np.float32)
        return self
