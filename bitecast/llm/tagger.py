"""A small character tagger in numpy: bidirectional LSTM with a CRF over its tags.

Characters come in windows of equal length, so that a whole batch moves through the
network at once. Arrays are ordered time, window, feature; both directions are computed
together, the second one on reversed windows.
"""

from __future__ import annotations

import numpy as np

LETTERS = 129  # ASCII, and one for everything else


def _sigmoid(x):
    return 0.5 * (1 + np.tanh(0.5 * x))


def _sum_exp(x, axis):
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


class Tagger:
    """Tag each character of a window; ``fit`` trains on windows with known tags."""

    def __init__(self, tags: int, hidden: int = 16, seed: int = 0):
        random = np.random.default_rng(seed)
        self.tags, self.hidden = tags, hidden
        self.weights = {
            "letter": random.normal(0, 0.3, (2, LETTERS, 4 * hidden)),
            "state": random.normal(0, hidden ** -0.5, (2, hidden, 4 * hidden)),
            "out": random.normal(0, 0.2, (2, hidden, tags)),
            "bias": np.zeros(tags),
            "step": np.zeros((tags, tags)),
        }

    def _forward(self, windows: np.ndarray):
        """Emission scores, and what the backward pass needs."""
        w, size = self.weights, self.hidden
        letters = np.minimum(windows, LETTERS - 1).T
        both = np.stack((letters, letters[::-1]), 1)  # time, direction, window
        state = np.zeros((2, windows.shape[0], size))
        cell, trace = np.zeros_like(state), []
        for now in both:
            z = np.stack((w["letter"][0][now[0]], w["letter"][1][now[1]])) + state @ w["state"]
            gates, new = _sigmoid(z[..., :3 * size]), np.tanh(z[..., 3 * size:])
            old = cell
            cell = gates[..., size:2 * size] * old + gates[..., :size] * new
            trace.append((state, old, gates, new, np.tanh(cell)))
            state = gates[..., 2 * size:] * trace[-1][4]
            trace[-1] += (state,)
        states = np.stack([t[5] for t in trace])
        scores = states[:, 0] @ w["out"][0] + states[::-1, 1] @ w["out"][1] + w["bias"]
        return scores, (both, trace, states)

    def _backward(self, error: np.ndarray, kept) -> dict[str, np.ndarray]:
        both, trace, states = kept
        w, size = self.weights, self.hidden
        grad = {k: np.zeros_like(v) for k, v in w.items()}
        grad["bias"] = error.sum((0, 1))
        grad["out"] = np.stack([np.einsum("tnh,tnk->hk", s, error) for s in (states[:, 0], states[::-1, 1])])
        into = np.stack((error @ w["out"][0].T, error[::-1] @ w["out"][1].T), 1)
        later = np.zeros_like(states[0])
        later_cell = np.zeros_like(later)
        for t in range(len(trace) - 1, -1, -1):
            before, old, gates, new, bent, _ = trace[t]
            enter, keep, leave = gates[..., :size], gates[..., size:2 * size], gates[..., 2 * size:]
            own = into[t] + later
            cell = later_cell + own * leave * (1 - bent ** 2)
            slope = gates * (1 - gates)
            z = np.concatenate((np.concatenate((cell * new, cell * old, own * bent), -1) * slope,
                                cell * enter * (1 - new ** 2)), -1)
            later_cell = cell * keep
            later = z @ w["state"].transpose(0, 2, 1)
            grad["state"] += before.transpose(0, 2, 1) @ z
            for side in (0, 1):
                np.add.at(grad["letter"][side], both[t, side], z[side])
        return grad

    def _crf(self, scores: np.ndarray, tags: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Loss per window, and its gradients for the emission scores and the transitions."""
        step, length = self.weights["step"], len(scores)
        left, right = np.zeros_like(scores), np.zeros_like(scores)
        left[0] = scores[0]
        for t in range(1, length):
            left[t] = _sum_exp(left[t - 1][:, :, None] + step, 1) + scores[t]
        for t in range(length - 2, -1, -1):
            right[t] = _sum_exp(step + (scores[t + 1] + right[t + 1])[:, None, :], 2)
        total = _sum_exp(left[-1], 1)
        error = np.exp(left + right - total[:, None])
        pairs = np.exp(left[:-1, :, :, None] + step + (scores[1:] + right[1:])[:, :, None, :] - total[:, None, None])
        moves = pairs.sum((0, 1))
        gold = tags.T
        windows = np.arange(gold.shape[1])
        loss = total.mean() - (np.take_along_axis(scores, gold[..., None], 2).sum() + step[gold[:-1], gold[1:]].sum()) / len(windows)
        error[np.arange(length)[:, None], windows, gold] -= 1
        np.subtract.at(moves, (gold[:-1], gold[1:]), 1)
        return float(loss), error / len(windows), moves / len(windows)

    def gradients(self, windows: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        scores, kept = self._forward(windows)
        loss, error, moves = self._crf(scores, tags)
        grad = self._backward(error, kept)
        grad["step"] = moves
        return loss, grad

    def fit(self, windows: np.ndarray, tags: np.ndarray, steps: int = 400, batch: int = 48, rate: float = 0.02) -> Tagger:
        """Train with Adam on random batches; the rate falls to a tenth over the steps."""
        random = np.random.default_rng(1)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for turn in range(1, steps + 1):
            chosen = random.integers(0, len(windows), batch)
            _, grad = self.gradients(windows[chosen], tags[chosen])
            for k, g in grad.items():
                g = np.clip(g, -1, 1)
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                fair = mean[k] / (1 - 0.9 ** turn), np.sqrt(square[k] / (1 - 0.99 ** turn)) + 1e-6
                self.weights[k] -= rate * 0.1 ** (turn / steps) * fair[0] / fair[1]
        return self

    def _scores(self, windows: np.ndarray) -> np.ndarray:
        """The emission scores of ``_forward`` in single precision, each gate in an array of its own."""
        w, size = self.weights, self.hidden
        half = np.repeat([0.5, 0.5, 0.5, 1], size)  # the first three gates are sigmoids
        letter, state = (np.ascontiguousarray((w[k] * half).reshape(2, -1, 4, size).transpose(2, 0, 1, 3), np.float32)
                         for k in ("letter", "state"))
        letters = np.minimum(windows, LETTERS - 1).T
        gates = np.empty((4, 2, len(windows), size), np.float32)
        given, cell = np.empty_like(gates), np.zeros_like(gates[0])
        states = np.zeros((len(letters) + 1, *cell.shape), np.float32)
        for t, now in enumerate(zip(letters, letters[::-1])):
            for gate in range(4):
                for side in (0, 1):
                    letter[gate, side].take(now[side], 0, out=given[gate, side], mode="clip")
            np.matmul(states[t], state, out=gates)
            gates += given
            np.tanh(gates, out=gates)
            enter, keep, leave = 0.5 * (gates[:3] + 1)
            cell = keep * cell + enter * gates[3]
            np.multiply(leave, np.tanh(cell), out=states[t + 1])
        out = w["out"].astype(np.float32)
        return states[1:, 0] @ out[0] + states[:0:-1, 1] @ out[1] + w["bias"].astype(np.float32)

    def decode(self, windows: np.ndarray) -> np.ndarray:
        """The most likely tag sequence of each window (Viterbi)."""
        scores, step = self._scores(windows), self.weights["step"].astype(np.float32)
        # Where no tag can gain on 0, with the best steps to it and back, all tags are 0.
        gain = np.maximum(step.max(0) - step[0, 0], 0) + max((step[:, 0] - step[0, 0]).max(), 0)
        open_ = np.flatnonzero((scores[..., 1:] + gain[1:] > scores[..., :1]).any((0, 2)))
        tags = np.zeros(windows.shape, np.int64)
        scores = scores[:, open_]
        best, back = scores[0], []
        for now in scores[1:]:
            ways = best[:, :, None] + step
            back.append(ways.argmax(1))
            best = ways.max(1) + now
        path = [best.argmax(1)]
        for way in reversed(back):
            path.append(way[np.arange(len(way)), path[-1]])
        tags[open_] = np.stack(path[::-1], 1)
        return tags
