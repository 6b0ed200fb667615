"""Character tagger: a bidirectional LSTM whose outputs feed a linear-chain CRF, in numpy."""

from __future__ import annotations

import numpy as np

CHARS = 130  # ASCII, one code for letters and one for other characters beyond it


def char_codes(text: str) -> np.ndarray:
    code = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(code < 128, code, np.where((code >= 0xC0) & (code < 0x2000), 128, 129)).astype(np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


class Tagger:
    """``weights``: embedding E; for each direction the gates' input, state and bias weights;
    output layer V, d; tag transitions A. Arrays of characters and tags are (batch, time)."""

    def __init__(self, tags: int, hidden: int = 16, width: int = 12, seed: int = 3):
        draw = np.random.default_rng(seed)
        small = lambda *shape: draw.normal(0, 0.2, shape).astype(np.float32)
        self.hidden, self.tags = hidden, tags
        self.weights = {"E": small(CHARS, width), "V": small(2 * hidden, tags), "d": np.zeros(tags, np.float32),
                        "A": np.zeros((tags, tags), np.float32)}
        for side in "fb":
            self.weights |= {f"W{side}": small(width, 4 * hidden), f"U{side}": small(hidden, 4 * hidden),
                             f"g{side}": np.concatenate([np.zeros(hidden), np.ones(hidden), np.zeros(2 * hidden)]).astype(np.float32)}

    def _lstm(self, x: np.ndarray, side: str) -> tuple[np.ndarray, list]:
        n, state_weights = self.hidden, self.weights[f"U{side}"]
        given = x @ self.weights[f"W{side}"] + self.weights[f"g{side}"]
        out, cell, trace = np.zeros((len(x) + 1, x.shape[1], n), np.float32), np.zeros((x.shape[1], n), np.float32), []
        for t in range(len(x)):
            gates = given[t] + out[t] @ state_weights
            opened, new = _sigmoid(gates[:, :3 * n]), np.tanh(gates[:, 3 * n:])
            before, cell = cell, opened[:, n:2 * n] * cell + opened[:, :n] * new
            shown = np.tanh(cell)
            out[t + 1] = opened[:, 2 * n:] * shown
            trace.append((opened, new, before, shown))
        return out, trace

    def _lstm_back(self, x: np.ndarray, out: np.ndarray, trace: list, error: np.ndarray, side: str, grads: dict) -> np.ndarray:
        n, state_weights = self.hidden, self.weights[f"U{side}"]
        gates, carried, cell = np.zeros((*x.shape[:2], 4 * n), np.float32), 0, 0
        for t in range(len(x) - 1, -1, -1):
            opened, new, before, shown = trace[t]
            h = error[t] + carried
            cell = cell + h * opened[:, 2 * n:] * (1 - shown * shown)
            back = np.concatenate([cell * new, cell * before, h * shown], 1) * opened * (1 - opened)
            gates[t] = np.concatenate([back, cell * opened[:, :n] * (1 - new * new)], 1)
            carried, cell = gates[t] @ state_weights.T, cell * opened[:, n:2 * n]
        flat = gates.reshape(-1, 4 * n)
        grads[f"W{side}"] = x.reshape(-1, x.shape[2]).T @ flat
        grads[f"U{side}"] = out[:-1].reshape(-1, n).T @ flat
        grads[f"g{side}"] = flat.sum(0)
        return gates @ self.weights[f"W{side}"].T

    def _emissions(self, chars: np.ndarray) -> tuple:
        x = self.weights["E"][chars.T]
        ahead, back = self._lstm(x, "f"), self._lstm(x[::-1], "b")
        both = np.concatenate([ahead[0][1:], back[0][:0:-1]], 2)
        return both @ self.weights["V"] + self.weights["d"], both, x, ahead, back

    def gradients(self, chars: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the tags, and its gradient for every weight."""
        emit, both, x, ahead, back = self._emissions(chars)
        steps, batch, moves = len(emit), chars.shape[0], self.weights["A"]
        alpha, beta = np.zeros_like(emit), np.zeros_like(emit)
        alpha[0] = emit[0]
        for t in range(1, steps):
            alpha[t] = emit[t] + _log_sum(alpha[t - 1][:, :, None] + moves, 1)
            beta[-t - 1] = _log_sum(moves + (emit[-t] + beta[-t])[:, None, :], 2)
        total = _log_sum(alpha[-1], 1)
        error = np.exp(alpha + beta - total[:, None])
        pairs = np.exp(alpha[:-1, :, :, None] + moves + (emit + beta)[1:, :, None, :] - total[:, None, None]).sum((0, 1))
        gold, at = tags.T, np.arange(batch)
        loss = total.sum() - emit[np.arange(steps)[:, None], at, gold].sum() - moves[gold[:-1], gold[1:]].sum()
        error[np.arange(steps)[:, None], at, gold] -= 1
        np.subtract.at(pairs, (gold[:-1], gold[1:]), 1)
        grads = {"A": pairs, "V": both.reshape(-1, both.shape[2]).T @ error.reshape(-1, self.tags), "d": error.sum((0, 1))}
        below = error @ self.weights["V"].T
        into = self._lstm_back(x, *ahead, below[:, :, :self.hidden], "f", grads)
        into = into + self._lstm_back(x[::-1], *back, below[::-1, :, self.hidden:], "b", grads)[::-1]
        grads["E"] = np.zeros_like(self.weights["E"])
        np.add.at(grads["E"], chars.T, into)
        return float(loss / batch), {k: g / batch for k, g in grads.items()}

    def fit(self, chars: np.ndarray, tags: np.ndarray, steps: int = 200, batch: int = 64, rate: float = 0.02, seed: int = 5) -> None:
        """``steps`` gradient steps on ``batch`` random rows each, with a falling rate."""
        draw = np.random.default_rng(seed)
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        power = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for step in range(1, steps + 1):
            some = draw.choice(len(chars), min(batch, len(chars)), replace=False)
            for k, g in self.gradients(chars[some], tags[some])[1].items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                power[k] = 0.99 * power[k] + 0.01 * g * g
                move = mean[k] / (1 - 0.9**step) / (np.sqrt(power[k] / (1 - 0.99**step)) + 1e-6)
                self.weights[k] -= (rate * (1 - (step - 1) / steps) * move).astype(np.float32)

    def decode(self, chars: np.ndarray) -> np.ndarray:
        """The likeliest tag sequence of each row."""
        emit, moves = self._emissions(chars)[0], self.weights["A"]
        score, came = emit[0], []
        for t in range(1, len(emit)):
            options = score[:, :, None] + moves
            came.append(options.argmax(1))
            score = emit[t] + options.max(1)
        best, at = [score.argmax(1)], np.arange(len(chars))
        for before in reversed(came):
            best.append(before[at, best[-1]])
        return np.stack(best[::-1], 1)
