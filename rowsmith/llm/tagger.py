"""A small character tagger in numpy: a bidirectional LSTM whose tags are joined by a CRF."""

from __future__ import annotations

import numpy as np

N_CHARACTERS = 130


def characters(text: str) -> np.ndarray:
    """ASCII characters as themselves, all letters beyond as 128, everything else as 129."""
    return np.array([c if c < 128 else 128 if chr(c).isalpha() else 129 for c in map(ord, text)],
                    dtype=np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class Tagger:
    """Tags of character windows. All windows of a call have one length."""

    def __init__(self, n_tags: int, hidden: int = 16, seed: int = 7):
        random = np.random.default_rng(seed)
        self.hidden, self.n_tags = hidden, n_tags
        # The first axis is the reading direction: forwards, backwards.
        self.weights = {
            "input": random.normal(0, 0.3, (2, N_CHARACTERS, 4 * hidden)),
            "state": random.normal(0, hidden ** -0.5, (2, hidden, 4 * hidden)),
            "bias": np.tile(np.repeat([0.0, 1.0, 0.0, 0.0], hidden), (2, 1, 1)),
            "output": random.normal(0, 0.3, (2 * hidden + 1, n_tags)),
            "step": np.zeros((n_tags, n_tags)),
        }

    def _read(self, windows: np.ndarray, learns: bool = False) -> tuple[np.ndarray, list]:
        """Hidden states of both directions at every character, and what learning needs, if it does."""
        both = np.stack((windows, windows[:, ::-1]))
        n, length = windows.shape
        h = c = np.zeros((2, n, self.hidden))
        states, kept = np.empty((length, 2, n, self.hidden)), []
        for t in range(length):
            inputs = np.stack([self.weights["input"][d][both[d, :, t]] for d in (0, 1)])
            gates = inputs + h @ self.weights["state"] + self.weights["bias"]
            i, f, o, g = np.split(gates, 4, axis=2)
            i, f, o, g = _sigmoid(i), _sigmoid(f), _sigmoid(o), np.tanh(g)
            before, old = h, c
            c = f * old + i * g
            h = o * np.tanh(c)
            states[t] = h
            if learns:
                kept.append((i, f, o, g, c, old, before))
        return states, kept

    def scores(self, windows: np.ndarray) -> np.ndarray:
        """Scores of every tag at every character: window, character, tag."""
        return self._joined(self._read(windows)[0]) @ self.weights["output"]

    @staticmethod
    def _joined(states: np.ndarray) -> np.ndarray:
        forwards, backwards = states[:, 0], states[::-1, 1]
        ones = np.ones((*forwards.shape[:2], 1))
        return np.concatenate((forwards, backwards, ones), axis=2).transpose(1, 0, 2)

    def decode(self, windows: np.ndarray) -> np.ndarray:
        """The likeliest tag sequence of every window."""
        scores, step = self.scores(windows), self.weights["step"]
        best, came = scores[:, 0], []
        for t in range(1, windows.shape[1]):
            ways = best[:, :, None] + step
            came.append(ways.argmax(axis=1))
            best = ways.max(axis=1) + scores[:, t]
        tags = [best.argmax(axis=1)]
        for back in reversed(came):
            tags.append(back[np.arange(len(back)), tags[-1]])
        return np.stack(tags[::-1], axis=1)

    def _slopes(self, windows: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean negative log likelihood of the given tags."""
        n, length = windows.shape
        states, kept = self._read(windows, learns=True)
        joined = self._joined(states)
        scores, step = joined @ self.weights["output"], self.weights["step"]
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, length):
            ahead[:, t] = _log_sum(ahead[:, t - 1, :, None] + step, 1) + scores[:, t]
        for t in range(length - 2, -1, -1):
            behind[:, t] = _log_sum(step + (scores[:, t + 1] + behind[:, t + 1])[:, None], 2)
        total = _log_sum(ahead[:, -1], 1)[:, None]
        d_scores = np.exp(ahead + behind - total[:, None])
        pairs = np.exp(ahead[:, :-1, :, None] + step
                       + (scores + behind)[:, 1:, None] - total[:, None, None])
        d_step = pairs.sum(axis=(0, 1))
        np.subtract.at(d_step, (tags[:, :-1], tags[:, 1:]), 1)
        np.subtract.at(d_scores, (np.arange(n)[:, None], np.arange(length), tags), 1)
        slopes = {name: np.zeros_like(w) for name, w in self.weights.items()}
        slopes["step"] = d_step / n
        slopes["output"] = np.einsum("nth,ntk->hk", joined, d_scores) / n
        d_joined = (d_scores @ self.weights["output"].T / n).transpose(1, 0, 2)
        d_states = np.stack((d_joined[..., :self.hidden],
                             d_joined[::-1, :, self.hidden:-1]), axis=1)
        both = np.stack((windows, windows[:, ::-1]))
        d_h = d_c = np.zeros((2, n, self.hidden))
        d_gates = np.empty((length, 2, n, 4 * self.hidden))
        for t in range(length - 1, -1, -1):
            i, f, o, g, c, old, before = kept[t]
            d_h = d_h + d_states[t]
            d_c = d_c + d_h * o * (1 - np.tanh(c) ** 2)
            gates = np.concatenate((d_c * g * i * (1 - i), d_c * old * f * (1 - f),
                                    d_h * np.tanh(c) * o * (1 - o), d_c * i * (1 - g ** 2)), axis=2)
            slopes["state"] += before.transpose(0, 2, 1) @ gates
            slopes["bias"] += gates.sum(axis=1, keepdims=True)
            d_gates[t] = gates
            d_h, d_c = gates @ self.weights["state"].transpose(0, 2, 1), d_c * f
        for d in (0, 1):
            shown = np.eye(N_CHARACTERS)[both[d].T.ravel()]
            slopes["input"][d] = shown.T @ d_gates[:, d].reshape(n * length, -1)
        return slopes

    def learn(self, windows: np.ndarray, tags: np.ndarray, steps: int = 250, batch: int = 32,
              rate: float = 0.02, seed: int = 7) -> Tagger:
        """Fit the weights to tagged windows with Adam."""
        random = np.random.default_rng(seed)
        mean = {name: np.zeros_like(w) for name, w in self.weights.items()}
        square = {name: np.zeros_like(w) for name, w in self.weights.items()}
        for number in range(1, steps + 1):
            chosen = random.integers(0, len(windows), batch)
            pace = rate * (1 - number / (steps + 1)) ** 0.5
            for name, slope in self._slopes(windows[chosen], tags[chosen]).items():
                slope = np.clip(slope, -5, 5)
                mean[name] += 0.1 * (slope - mean[name])
                square[name] += 0.01 * (slope ** 2 - square[name])
                self.weights[name] -= pace * (mean[name] / (1 - 0.9 ** number)) / (
                    np.sqrt(square[name] / (1 - 0.99 ** number)) + 1e-8)
        return self
