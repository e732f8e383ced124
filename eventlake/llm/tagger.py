"""A character tagger: bidirectional LSTM with CRF transitions, in numpy.

Windows of ``length`` characters are tagged in batches. Training minimises the
negative log-likelihood of the labelled tag sequences with Adam.
"""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class Tagger:
    """``symbols`` input classes, ``tags`` output tags, ``hidden`` units a direction."""

    def __init__(self, symbols: int, tags: int, hidden: int = 16, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) * 0.2).astype(np.float64)
        self.hidden, self.tags = hidden, tags
        self.weights = {"out": draw(2 * hidden, tags), "bias": np.zeros(tags), "moves": np.zeros((tags, tags))}
        for side in ("left", "right"):
            self.weights |= {f"{side}_in": draw(symbols, 4 * hidden), f"{side}_back": draw(hidden, 4 * hidden)}

    def _run(self, x: np.ndarray, side: str) -> tuple[np.ndarray, list]:
        """States (time, batch, hidden) of one direction, and what its gradient needs."""
        w, back, n = self.weights[f"{side}_in"], self.weights[f"{side}_back"], self.hidden
        h = c = np.zeros((x.shape[1], n))
        states, kept = np.empty((*x.shape, n)), []
        for t in range(len(x)):
            z = w[x[t]] + h @ back
            gates, new = _sigmoid(z[:, : 3 * n]), np.tanh(z[:, 3 * n :])
            i, f, o = gates[:, :n], gates[:, n : 2 * n], gates[:, 2 * n :]
            before, h_before = c, h
            c = f * before + i * new
            squashed = np.tanh(c)
            h = o * squashed
            states[t] = h
            kept.append((i, f, o, new, before, squashed, h_before))
        return states, kept

    def _unroll(self, x: np.ndarray, side: str, kept: list, upper: np.ndarray, grads: dict) -> None:
        """Add the gradients of one direction, given those of its states."""
        back, n = self.weights[f"{side}_back"], self.hidden
        d_in, d_back = np.zeros_like(self.weights[f"{side}_in"]), np.zeros_like(back)
        dh = dc = np.zeros((x.shape[1], n))
        for t in reversed(range(len(x))):
            i, f, o, new, before, squashed, h_before = kept[t]
            dh = dh + upper[t]
            dc = dc + dh * o * (1 - squashed**2)
            dz = np.concatenate(
                (dc * new * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - new**2)), 1
            )
            np.add.at(d_in, x[t], dz)
            d_back += h_before.T @ dz
            dh, dc = dz @ back.T, dc * f
        grads[f"{side}_in"], grads[f"{side}_back"] = d_in, d_back

    def _emissions(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
        left, kept_left = self._run(x, "left")
        right, kept_right = self._run(x[::-1], "right")
        states = np.concatenate((left, right[::-1]), axis=2)
        return states @ self.weights["out"] + self.weights["bias"], states, kept_left, kept_right

    def loss(self, windows: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of (batch, length) tags, and its gradients."""
        x, y = windows.T, tags.T
        scores, states, kept_left, kept_right = self._emissions(x)
        moves, (length, batch) = self.weights["moves"], x.shape
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, length):
            ahead[t] = _log_sum(ahead[t - 1][:, :, None] + moves, 1) + scores[t]
            u = length - 1 - t
            behind[u] = _log_sum(moves + (scores[u + 1] + behind[u + 1])[:, None, :], 2)
        total = _log_sum(ahead[-1], 1)
        rows = np.arange(batch)
        gold = sum(scores[t, rows, y[t]] for t in range(length)) + moves[y[:-1], y[1:]].sum(axis=0)
        d_scores = np.exp(ahead + behind - total[:, None])
        np.add.at(d_scores, (np.arange(length)[:, None], rows, y), -1)
        both = ahead[:-1, :, :, None] + moves + (scores[1:] + behind[1:])[:, :, None, :] - total[:, None, None]
        d_moves = np.exp(both).sum(axis=(0, 1))
        np.add.at(d_moves, (y[:-1], y[1:]), -1)
        grads = {"moves": d_moves, "bias": d_scores.sum(axis=(0, 1)), "out": np.einsum("tbh,tbk->hk", states, d_scores)}
        upper = d_scores @ self.weights["out"].T
        self._unroll(x, "left", kept_left, upper[..., : self.hidden], grads)
        self._unroll(x[::-1], "right", kept_right, upper[::-1, :, self.hidden :], grads)
        return float((total - gold).mean()), {k: g / batch for k, g in grads.items()}

    def fit(self, windows: np.ndarray, tags: np.ndarray, steps: int = 70, batch: int = 48, rate: float = 0.03, seed: int = 0) -> Tagger:
        rng, first, second = np.random.default_rng(seed), {}, {}
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(windows), min(batch, len(windows)))
            _, grads = self.loss(windows[rows], tags[rows])
            for name, g in grads.items():
                first[name] = 0.9 * first.get(name, 0) + 0.1 * g
                second[name] = 0.99 * second.get(name, 0) + 0.01 * g * g
                m, v = first[name] / (1 - 0.9**step), second[name] / (1 - 0.99**step)
                self.weights[name] = self.weights[name] - rate * (1 - 0.7 * step / steps) * m / (np.sqrt(v) + 1e-8)
        return self

    def tag(self, windows: np.ndarray) -> np.ndarray:
        """The best tag sequence of each window, by the Viterbi algorithm."""
        scores, *_ = self._emissions(windows.T)
        best, back = scores[0], []
        for t in range(1, len(scores)):
            reached = best[:, :, None] + self.weights["moves"]
            back.append(reached.argmax(axis=1))
            best = reached.max(axis=1) + scores[t]
        path = [best.argmax(axis=1)]
        for choice in reversed(back):
            path.append(choice[np.arange(len(choice)), path[-1]])
        return np.stack(path[::-1], axis=1)
