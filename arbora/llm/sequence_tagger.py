"""A character-level bidirectional LSTM with a CRF layer (Lample et al. 2016) in
numpy, small enough to train on a driver and to run inside tasks.

Windows of text come in as arrays of character classes (windows x characters);
tags go out as numbers, 0 being "outside".
"""

from __future__ import annotations

import numpy as np

WINDOW = 64
HIDDEN = 24
CLASSES = 129  # ASCII, and one for the rest of Unicode


def character_classes(text: str) -> np.ndarray:
    return np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), CLASSES - 1).astype(np.int16)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


class Tagger:
    """``weights``: per direction the gate input of each character class and the
    recurrent matrix; then the output layer and the CRF transitions."""

    def __init__(self, tags: int, weights: list[np.ndarray] | None = None, seed: int = 3) -> None:
        rng = np.random.default_rng(seed)
        h = HIDDEN
        self.tags = tags
        self.weights = weights or [
            *(rng.normal(0, s, size).astype(np.float32) for s, size in ((0.3, (CLASSES, 4 * h)), (0.2, (h, 4 * h))) * 2),
            rng.normal(0, 0.2, (2 * h, tags)).astype(np.float32),
            np.zeros(tags, np.float32),
            np.zeros((tags, tags), np.float32),
        ]

    def _run(self, chars: np.ndarray, side: int) -> tuple[np.ndarray, list]:
        """Hidden states (characters x windows x hidden) of one direction."""
        table, recurrent = self.weights[2 * side : 2 * side + 2]
        steps = range(chars.shape[1]) if side == 0 else range(chars.shape[1] - 1, -1, -1)
        h = np.zeros((len(chars), HIDDEN), np.float32)
        c = h
        out = np.empty((chars.shape[1], len(chars), HIDDEN), np.float32)
        trace = []
        for t in steps:
            z = table[chars[:, t]] + h @ recurrent
            gates, new = _sigmoid(z[:, : 3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN :])
            i, f, o = gates[:, :HIDDEN], gates[:, HIDDEN : 2 * HIDDEN], gates[:, 2 * HIDDEN :]
            before = (h, c)
            c = f * c + i * new
            bent = np.tanh(c)
            h = o * bent
            out[t] = h
            trace.append((t, i, f, o, new, bent, *before))
        return out, trace

    def scores(self, chars: np.ndarray) -> np.ndarray:
        """Tag scores of every character (windows x characters x tags)."""
        both = np.concatenate([self._run(chars, side)[0] for side in (0, 1)], axis=2)
        return (both @ self.weights[4] + self.weights[5]).transpose(1, 0, 2)

    def _back(self, chars: np.ndarray, side: int, trace: list, given: np.ndarray) -> list[np.ndarray]:
        table, recurrent = self.weights[2 * side : 2 * side + 2]
        to_table, to_recurrent, inputs = np.zeros_like(table), np.zeros_like(recurrent), []
        dh = dc = np.zeros((len(chars), HIDDEN), np.float32)
        for t, i, f, o, new, bent, h, c in reversed(trace):
            dh = dh + given[t]
            dc = dc + dh * o * (1 - bent**2)
            dz = np.concatenate(
                [dc * new * i * (1 - i), dc * c * f * (1 - f), dh * bent * o * (1 - o), dc * i * (1 - new**2)], axis=1
            )
            inputs.append(dz)
            to_recurrent += h.T @ dz
            dh, dc = dz @ recurrent.T, dc * f
        met = np.concatenate([chars[:, step[0]] for step in reversed(trace)])
        order = np.argsort(met, kind="stable")
        found, first = np.unique(met[order], return_index=True)
        to_table[found] = np.add.reduceat(np.concatenate(inputs)[order], first, axis=0)
        return [to_table, to_recurrent]

    def gradients(self, chars: np.ndarray, tags: np.ndarray) -> list[np.ndarray]:
        """Of the mean negative log likelihood of the tag sequences."""
        (left, one), (right, two) = self._run(chars, 0), self._run(chars, 1)
        both = np.concatenate([left, right], axis=2)
        scores = both @ self.weights[4] + self.weights[5]
        moves = self.weights[6]
        steps, number = scores.shape[:2]
        forward, backward = np.empty_like(scores), np.zeros_like(scores)
        forward[0] = scores[0]
        for t in range(1, steps):
            forward[t] = scores[t] + _log_sum(forward[t - 1][:, :, None] + moves, 1)
        for t in range(steps - 2, -1, -1):
            backward[t] = _log_sum(moves + (scores[t + 1] + backward[t + 1])[:, None, :], 2)
        total = _log_sum(forward[-1], 1)[:, None]
        error = np.exp(forward + backward - total)
        pairs = forward[:-1, :, :, None] + moves + (scores[1:] + backward[1:])[:, :, None, :] - total[:, :, None]
        to_moves = np.exp(pairs).sum((0, 1))
        error[np.arange(steps)[:, None], np.arange(number), tags.T] -= 1
        np.subtract.at(to_moves, (tags[:, :-1], tags[:, 1:]), 1)
        error /= number
        given = error @ self.weights[4].T
        out = both.reshape(-1, 2 * HIDDEN).T @ error.reshape(-1, self.tags)
        return [
            *self._back(chars, 0, one, given[:, :, :HIDDEN]),
            *self._back(chars, 1, two, given[:, :, HIDDEN:]),
            out,
            error.sum((0, 1)),
            to_moves / number,
        ]

    def fit(self, chars: np.ndarray, tags: np.ndarray, *, epochs: int = 6, batch: int = 64, rate: float = 0.01) -> Tagger:
        """Train by Adam, with a falling rate."""
        rng = np.random.default_rng(11)
        mean = [np.zeros_like(w) for w in self.weights]
        square = [np.zeros_like(w) for w in self.weights]
        total, step = epochs * -(-len(chars) // batch), 0
        for _ in range(epochs):
            order = rng.permutation(len(chars))
            for at in range(0, len(order), batch):
                part = order[at : at + batch]
                step += 1
                now = rate * (1 - step / (total + 1))
                for w, g, m, v in zip(self.weights, self.gradients(chars[part], tags[part]), mean, square, strict=True):
                    g = np.clip(g, -1, 1)
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= (now * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-6)).astype(np.float32)
        return self

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """The likeliest tag sequences for (rows x characters x tags) scores."""
        moves = self.weights[6]
        number, steps = scores.shape[:2]
        best, came = scores[:, 0], np.empty((steps, number, self.tags), np.int8)
        for t in range(1, steps):
            ways = best[:, :, None] + moves
            came[t] = ways.argmax(1)
            best = ways.max(1) + scores[:, t]
        tags = np.empty((number, steps), np.int8)
        tags[:, -1] = best.argmax(1)
        for t in range(steps - 1, 0, -1):
            tags[:, t - 1] = came[t][np.arange(number), tags[:, t]]
        return tags
