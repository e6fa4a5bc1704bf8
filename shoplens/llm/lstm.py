"""A small bidirectional LSTM that labels every item of a sequence, in numpy."""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _forward(x: np.ndarray, mask: np.ndarray, weights: list[np.ndarray], keep: bool) -> tuple[np.ndarray, list]:
    """States of one direction. ``x`` is time x rows x inputs; masked steps hold the state."""
    inputs, states, bias = weights
    size = states.shape[0]
    h = c = np.zeros((x.shape[1], size), x.dtype)
    out, trace = np.empty((*x.shape[:2], size), x.dtype), []
    fed = x @ inputs + bias
    for t in range(len(x)):
        gates = fed[t] + h @ states
        i, f, o = (_sigmoid(gates[:, k * size : (k + 1) * size]) for k in range(3))
        g = np.tanh(gates[:, 3 * size :])
        m = mask[t][:, None]
        new = f * c + i * g
        shown = np.tanh(new)
        if keep:
            trace.append((i, f, o, g, c, h, shown, m))
        c = np.where(m, new, c)
        h = np.where(m, o * shown, h)
        out[t] = h
    return out, trace


def _backward(x: np.ndarray, slope: np.ndarray, weights: list[np.ndarray], trace: list) -> list[np.ndarray]:
    """Slopes of the weights, given the slope of every state."""
    inputs, states, bias = weights
    d_inputs, d_states, d_bias = np.zeros_like(inputs), np.zeros_like(states), np.zeros_like(bias)
    dh = dc = np.zeros_like(slope[0])
    for t in reversed(range(len(x))):
        i, f, o, g, c, h, shown, m = trace[t]
        dh = dh + slope[t]
        through = np.where(m, dh, 0)
        cell = np.where(m, dc, 0) + through * o * (1 - shown**2)
        gates = np.hstack([cell * g * i * (1 - i), cell * c * f * (1 - f), through * shown * o * (1 - o), cell * i * (1 - g**2)])
        d_inputs += x[t].T @ gates
        d_states += h.T @ gates
        d_bias += gates.sum(axis=0)
        dh = np.where(m, 0, dh) + gates @ states.T
        dc = np.where(m, cell * f, dc)
    return [d_inputs, d_states, d_bias]


class SequenceLabeller:
    """Gives each item of a sequence the probability of the label 1, from the whole sequence."""

    def __init__(self, inputs: int, size: int = 16, seed: int = 5):
        draw = np.random.default_rng(seed).normal
        one = lambda: [draw(0, 0.1, (inputs, 4 * size)), draw(0, 0.2, (size, 4 * size)), np.repeat([0.0, 1.0, 0.0, 0.0], size)]
        self.weights = [w.astype(np.float32) for w in (*one(), *one(), draw(0, 0.2, 2 * size), np.zeros(1))]

    @staticmethod
    def _pad(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        mask = np.arange(max(map(len, rows)))[:, None] < np.array([len(r) for r in rows])
        x = np.zeros((*mask.shape, rows[0].shape[1]), np.float32)
        for k, row in enumerate(rows):
            x[: len(row), k] = row
        return x, mask

    def _run(self, x: np.ndarray, mask: np.ndarray, keep: bool = False) -> tuple:
        ahead, trace = _forward(x, mask, self.weights[:3], keep)
        back, back_trace = _forward(x[::-1], mask[::-1], self.weights[3:6], keep)
        states = np.concatenate([ahead, back[::-1]], axis=2)
        return _sigmoid(states @ self.weights[6] + self.weights[7]), states, trace, back_trace

    def predict(self, rows: list[np.ndarray]) -> list[np.ndarray]:
        """Probabilities of each sequence; sequences of like length run together."""
        out: list[np.ndarray] = [np.zeros(0, np.float32)] * len(rows)
        order = sorted((k for k, r in enumerate(rows) if len(r)), key=lambda k: len(rows[k]))
        for start in range(0, len(order), 64):
            some = order[start : start + 64]
            chance = self._run(*self._pad([rows[k] for k in some]))[0]
            for column, k in enumerate(some):
                out[k] = chance[: len(rows[k]), column]
        return out

    def fit(self, rows: list[np.ndarray], labels: list[np.ndarray], epochs: int = 8, batch: int = 32, pace: float = 0.01, seed: int = 5) -> None:
        """Gradient descent (Adam) on the log loss of every item."""
        rng = np.random.default_rng(seed)
        mean, square, step = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights], 0
        for _ in range(epochs):
            order = rng.permutation(len(rows))
            for start in range(0, len(order), batch):
                some = order[start : start + batch]
                x, mask = self._pad([rows[k] for k in some])
                wanted = self._pad([labels[k][:, None] for k in some])[0][:, :, 0]
                chance, states, trace, back_trace = self._run(x, mask, keep=True)
                error = ((chance - wanted) * mask / mask.sum()).astype(np.float32)
                size = states.shape[2] // 2
                slope = error[:, :, None] * self.weights[6]
                slopes = _backward(x, slope[:, :, :size], self.weights[:3], trace)
                slopes += _backward(x[::-1], slope[::-1, :, size:], self.weights[3:6], back_trace)
                slopes += [np.einsum("tb,tbh->h", error, states), error.sum(keepdims=True)[0]]
                step += 1
                for k, s in enumerate(slopes):
                    mean[k] = 0.9 * mean[k] + 0.1 * s
                    square[k] = 0.99 * square[k] + 0.01 * s * s
                    self.weights[k] -= (pace * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
