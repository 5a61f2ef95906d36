"""A character tagger: bidirectional LSTM with CRF transitions, in numpy."""

from __future__ import annotations

import numpy as np

_PUNCTUATION = " \n@.+-()[]_%:,;/\"'|"
CLASSES = 38 + len(_PUNCTUATION)


def char_classes(text: str) -> np.ndarray:
    """Letters by their lower-case form, digits alike, common punctuation apart, the rest as one."""
    return np.array([_CLASS.get(c, 1) for c in text], np.int64)


_CLASS = {c: 2 for c in "0123456789"} | {c: i + 3 for i, c in enumerate("abcdefghijklmnopqrstuvwxyz")}
_CLASS |= {c.upper(): i for c, i in _CLASS.items() if c.isalpha()} | {c: i + 30 for i, c in enumerate(_PUNCTUATION)}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class Tagger:
    """Tags every character of equally long windows; class 0 pads."""

    def __init__(self, tags: int, hidden: int = 24, seed: int = 3) -> None:
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 0.15, shape)
        self.hidden, self.tags = hidden, tags
        self.weights = {f"{n}{d}": draw(*s) for d in "fb" for n, s in (
            ("in", (CLASSES, 4 * hidden)), ("own", (hidden, 4 * hidden)), ("out", (hidden, tags)))}
        self.weights |= {"bias": np.zeros(tags), "next": np.zeros((tags, tags)), "first": np.zeros(tags)}

    def _read(self, chars: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """Hidden states (time, window, unit) and what the backward pass needs."""
        n, h = len(chars), self.hidden
        state, cell, steps = np.zeros((n, h)), np.zeros((n, h)), []
        out = np.empty((chars.shape[1], n, h))
        into, own = self.weights["in" + way], self.weights["own" + way]
        for t in range(chars.shape[1]) if way == "f" else range(chars.shape[1] - 1, -1, -1):
            sums = into[chars[:, t]] + state @ own
            gates, new = _sigmoid(sums[:, : 3 * h]), np.tanh(sums[:, 3 * h :])
            after = gates[:, h : 2 * h] * cell + gates[:, :h] * new
            bent = np.tanh(after)
            steps.append((t, state, cell, gates, new, bent))
            state, cell = gates[:, 2 * h :] * bent, after
            out[t] = state
        return out, steps

    def _emissions(self, chars: np.ndarray) -> tuple[np.ndarray, dict]:
        read = {d: self._read(chars, d) for d in "fb"}
        return sum(read[d][0] @ self.weights["out" + d] for d in "fb") + self.weights["bias"], read

    def tag(self, chars: np.ndarray) -> np.ndarray:
        """The likeliest tag sequence of each window."""
        emitted, _ = self._emissions(chars)
        score, back = emitted[0] + self.weights["first"], []
        for at in emitted[1:]:
            paths = score[:, :, None] + self.weights["next"]
            back.append(paths.argmax(axis=1))
            score = paths.max(axis=1) + at
        best = [score.argmax(axis=1)]
        for step in reversed(back):
            best.append(step[np.arange(len(step)), best[-1]])
        return np.array(best[::-1]).T

    def _slopes(self, chars: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the negative log likelihood of ``tags``, by weight."""
        emitted, read = self._emissions(chars)
        length, n, _ = emitted.shape
        following, rows = self.weights["next"], np.arange(n)
        ahead, behind = [emitted[0] + self.weights["first"]], [np.zeros((n, self.tags))]
        for at in emitted[1:]:
            ahead.append(_log_sum(ahead[-1][:, :, None] + following, 1) + at)
        for at in emitted[:0:-1]:
            behind.append(_log_sum(following + (at + behind[-1])[:, None, :], 2))
        behind.reverse()
        total = _log_sum(ahead[-1], 1)[:, None]
        off = np.exp(np.array(ahead) + np.array(behind) - total)
        slopes = {"next": np.zeros_like(following)}
        for t in range(length - 1):
            pair = ahead[t][:, :, None] + following + (emitted[t + 1] + behind[t + 1])[:, None, :] - total[:, :, None]
            slopes["next"] += np.exp(pair).sum(axis=0)
            np.add.at(slopes["next"], (tags[:, t], tags[:, t + 1]), -1)
        for t in range(length):
            off[t][rows, tags[:, t]] -= 1
        slopes |= {"first": off[0].sum(axis=0), "bias": off.sum(axis=(0, 1))}
        h = self.hidden
        for way in "fb":
            out, steps = read[way]
            slopes["out" + way] = np.einsum("tnh,tnk->hk", out, off)
            into, own = np.zeros((CLASSES, 4 * h)), np.zeros((h, 4 * h))
            from_state, from_cell = np.zeros((n, h)), np.zeros((n, h))
            for t, state, cell, gates, new, bent in reversed(steps):
                d_state = off[t] @ self.weights["out" + way].T + from_state
                d_cell = from_cell + d_state * gates[:, 2 * h :] * (1 - bent**2)
                d_gates = np.concatenate([d_cell * new, d_cell * cell, d_state * bent], axis=1) * gates * (1 - gates)
                d_sums = np.concatenate([d_gates, d_cell * gates[:, :h] * (1 - new**2)], axis=1)
                np.add.at(into, chars[:, t], d_sums)
                own += state.T @ d_sums
                from_state, from_cell = d_sums @ self.weights["own" + way].T, d_cell * gates[:, h : 2 * h]
            slopes |= {"in" + way: into, "own" + way: own}
        return slopes

    def fit(self, chars: np.ndarray, tags: np.ndarray, steps: int = 400, batch: int = 32, rate: float = 0.01) -> Tagger:
        """Adam over random batches."""
        rng = np.random.default_rng(11)
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        power = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for step in range(1, steps + 1 if len(chars) else 1):
            rows = rng.integers(0, len(chars), batch)
            pace = rate * min(1, 2 * (1 - step / (steps + 1)))
            for k, slope in self._slopes(chars[rows], tags[rows]).items():
                slope = slope / batch
                mean[k] = 0.9 * mean[k] + 0.1 * slope
                power[k] = 0.99 * power[k] + 0.01 * slope**2
                self.weights[k] -= pace * mean[k] / (1 - 0.9**step) / (np.sqrt(power[k] / (1 - 0.99**step)) + 1e-8)
        return self
