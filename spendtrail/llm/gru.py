"""A small bidirectional gated recurrent network over bytes, in numpy.

The network reads a word's bytes forwards and backwards and labels every position
with class log-probabilities. Words are rows of a zero-padded byte matrix, longest
first, so each step works on the rows that still have a byte, and no masks are
needed. Training is backpropagation through time with Adam.
"""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _scan(x: np.ndarray, active: np.ndarray, embed: np.ndarray, u: np.ndarray, keep: bool):
    """Run one direction; hidden states by step, and what the backward pass needs."""
    width = u.shape[0]
    h = np.zeros((len(x), width), np.float32)
    states, saved = [], []
    for t, n in enumerate(active):
        old = h[:n]
        e, a = embed[x[:n, t]], old @ u
        gates = _sigmoid(e[:, : 2 * width] + a[:, : 2 * width])
        z, r = gates[:, :width], gates[:, width:]
        c = np.tanh(e[:, 2 * width :] + r * a[:, 2 * width :])
        h = z * old + (1 - z) * c
        states.append(h)
        if keep:
            saved.append((old, a[:, 2 * width :], z, r, c))
    return states, saved


def _scan_back(x, active, u, saved, upstream, d_embed, d_u) -> None:
    """Gradients of one direction, given those of its hidden states by step."""
    width = u.shape[0]
    carried = np.zeros((0, width), np.float32)
    inputs = []
    for t in range(len(active) - 1, -1, -1):
        old, ac, z, r, c = saved[t]
        dh = upstream[t].copy()
        dh[: len(carried)] += carried
        dc = dh * (1 - z) * (1 - c * c)
        dz = dh * (old - c) * z * (1 - z)
        dr = dc * ac * r * (1 - r)
        da = np.concatenate([dz, dr, dc * r], axis=1)
        inputs.append(np.concatenate([dz, dr, dc], axis=1))
        d_u += old.T @ da
        carried = dh * z + da @ u.T
    read = np.concatenate([x[: active[t], t] for t in range(len(active) - 1, -1, -1)])
    order = np.argsort(read, kind="stable")
    seen, at = np.unique(read[order], return_index=True)
    d_embed[seen] = np.add.reduceat(np.concatenate(inputs)[order], at, axis=0)


class ByteGru:
    """Labels every byte of a word with log-probabilities of ``classes`` classes."""

    def __init__(self, classes: int, width: int = 16, seed: int = 5):
        rng = np.random.default_rng(seed)
        normal = lambda *shape, scale: (rng.normal(size=shape) * scale).astype(np.float32)
        self.p = {
            "ef": normal(256, 3 * width, scale=0.3), "uf": normal(width, 3 * width, scale=width**-0.5),
            "eb": normal(256, 3 * width, scale=0.3), "ub": normal(width, 3 * width, scale=width**-0.5),
            "vf": normal(width, classes, scale=0.1), "vb": normal(width, classes, scale=0.1),
            "o": np.zeros(classes, np.float32),
        }

    def _run(self, x: np.ndarray, keep: bool = False):
        """``x``: byte rows, longest first. Returns log-probabilities of every position, step by step."""
        size = (x > 0).sum(axis=1)
        active = [int(n) for n in (size[:, None] > np.arange(x.shape[1])).sum(axis=0) if n]
        place = np.maximum(size[:, None] - 1 - np.arange(x.shape[1]), 0)
        back = np.take_along_axis(x, place, axis=1)
        forward, saved_f = _scan(x, active, self.p["ef"], self.p["uf"], keep)
        backward, saved_b = _scan(back, active, self.p["eb"], self.p["ub"], keep)
        rows = np.concatenate([np.arange(n) for n in active])
        steps = np.repeat(np.arange(len(active)), active)
        begin = np.concatenate([[0], np.cumsum(active)])
        mirror = begin[size[rows] - 1 - steps] + rows  # where the backward state of this position lies
        hf, hb = np.concatenate(forward), np.concatenate(backward)[mirror]
        logits = hf @ self.p["vf"] + hb @ self.p["vb"] + self.p["o"]
        logits -= logits.max(axis=1, keepdims=True)
        logp = logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))
        return logp, rows, (active, back, saved_f, saved_b, hf, hb, mirror, begin)

    def gradients(self, x: np.ndarray, target: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean cross-entropy over all positions against each word's class shares."""
        logp, rows, (active, back, saved_f, saved_b, hf, hb, mirror, begin) = self._run(x, keep=True)
        wanted = target[rows]
        loss = float(-(wanted * logp).sum() / len(rows))
        d = (np.exp(logp) * wanted.sum(axis=1, keepdims=True) - wanted) / np.float32(len(rows))
        g = {k: np.zeros_like(v) for k, v in self.p.items()}
        g["vf"], g["vb"], g["o"] = hf.T @ d, hb.T @ d, d.sum(axis=0)
        df, db = d @ self.p["vf"].T, np.empty((len(rows), hf.shape[1]), np.float32)
        db[mirror] = d @ self.p["vb"].T
        cut = lambda a: [a[begin[t] : begin[t + 1]] for t in range(len(active))]
        _scan_back(x, active, self.p["uf"], saved_f, cut(df), g["ef"], g["uf"])
        _scan_back(back, active, self.p["ub"], saved_b, cut(db), g["eb"], g["ub"])
        return loss, g

    def fit(self, x: np.ndarray, target: np.ndarray, weight: np.ndarray, steps: int, batch: int = 512, rate: float = 0.01, seed: int = 3):
        """Adam on batches of words drawn by ``weight``; returns the last batches' mean loss."""
        rng = np.random.default_rng(seed)
        share = np.cumsum(weight / weight.sum())
        size = (x > 0).sum(axis=1)
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.p.items()}
        losses = []
        for step in range(1, steps + 1):
            pick = np.minimum(np.searchsorted(share, rng.random(batch)), len(x) - 1)
            pick = pick[np.argsort(-size[pick], kind="stable")]
            loss, grads = self.gradients(x[pick], target[pick])
            losses.append(loss)
            now = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for k, g in grads.items():
                m, v = moments[k]
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                self.p[k] -= now * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
        return float(np.mean(losses[-50:]))

    def word_shares(self, x: np.ndarray, chunk: int = 4096) -> np.ndarray:
        """Sum over each word's positions of the class probabilities; any row order."""
        out = np.zeros((len(x), len(self.p["o"])), np.float32)
        order = np.argsort(-(x > 0).sum(axis=1), kind="stable")
        for k in range(0, len(x), chunk):
            pick = order[k : k + chunk]
            logp, rows, _ = self._run(x[pick][:, : max(1, int((x[pick[0]] > 0).sum()))])
            shares = np.exp(logp)
            for c in range(out.shape[1]):
                out[pick, c] = np.bincount(rows, weights=shares[:, c], minlength=len(pick))
        return out
