"""Small numpy networks: training by Adam, a recurrent and a convolutional classifier."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def train(weights: Weights, gradient: Callable[[np.ndarray], Weights], rows: int, epochs: int, batch: int = 128, rate: float = 0.01) -> None:
    """Adam over shuffled batches; ``gradient`` takes row numbers. Changes ``weights``."""
    random = np.random.default_rng(0)
    mean = {k: np.zeros_like(v) for k, v in weights.items()}
    square = {k: np.zeros_like(v) for k, v in weights.items()}
    step = 0
    for _ in range(epochs):
        order = random.permutation(rows)
        for start in range(0, rows, batch):
            step += 1
            for name, slope in gradient(order[start : start + batch]).items():
                mean[name] = 0.9 * mean[name] + 0.1 * slope
                square[name] = 0.999 * square[name] + 0.001 * slope**2
                weights[name] -= (rate * mean[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.999**step)) + 1e-8)).astype(weights[name].dtype)


class Recurrent:
    """Gated recurrent units in both directions, pooled by attention to one logit."""

    def __init__(self, inputs: int, units: int) -> None:
        random = np.random.default_rng(1)

        def start(*shape: int) -> np.ndarray:
            return (random.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

        self.units = units
        self.weights: Weights = {f"{kind}{way}": start(rows, 3 * units) for way in (0, 1) for kind, rows in (("in", inputs), ("back", units))}
        self.weights |= {"attend": start(2 * units), "out": start(2 * units), "bias": np.zeros(1, np.float32)}

    def project(self, x: np.ndarray) -> np.ndarray:
        """What inputs add to the gates of both directions; it can be kept for each word."""
        return np.concatenate([x @ self.weights["in0"], x @ self.weights["in1"]], axis=-1)

    def _run(self, gates: np.ndarray, way: int, mask: np.ndarray | None, tape: list | None) -> np.ndarray:
        n, back = self.units, self.weights[f"back{way}"]
        rows, steps, _ = gates.shape
        h = np.zeros((rows, n), np.float32)
        out = np.empty((rows, steps, n), np.float32)
        for t in range(steps) if way == 0 else range(steps - 1, -1, -1):
            again = h @ back
            own = gates[:, t, 3 * n * way : 3 * n * (way + 1)]
            both = sigmoid(own[:, : 2 * n] + again[:, : 2 * n])
            keep, reset = both[:, :n], both[:, n:]
            new = np.tanh(own[:, 2 * n :] + reset * again[:, 2 * n :])
            after = new + keep * (h - new)
            if mask is not None:
                after = np.where(mask[:, t, None], after, h)
            if tape is not None:
                tape.append((t, h, keep, reset, new, again[:, 2 * n :]))
            h = out[:, t] = after
        return out

    def logits(self, gates: np.ndarray, mask: np.ndarray | None = None, tape: dict | None = None) -> np.ndarray:
        """One logit a row. ``mask`` is false behind the end of shorter rows."""
        tapes: list[list | None] = [None, None] if tape is None else [[], []]
        hidden = np.concatenate([self._run(gates, way, mask, tapes[way]) for way in (0, 1)], axis=2)
        score = hidden @ self.weights["attend"]
        if mask is not None:
            score = np.where(mask, score, -1e9)
        share = np.exp(score - score.max(axis=1, keepdims=True))
        share /= share.sum(axis=1, keepdims=True)
        pooled = (share[:, None, :] @ hidden)[:, 0]
        if tape is not None:
            tape.update(hidden=hidden, share=share, pooled=pooled, tapes=tapes)
        return pooled @ self.weights["out"] + self.weights["bias"][0]

    def gradient(self, x: np.ndarray, mask: np.ndarray, labels: np.ndarray, importance: np.ndarray) -> Weights:
        """Slopes of the weighted log loss."""
        tape: dict = {}
        error = (sigmoid(self.logits(self.project(x), mask, tape)) - labels) * importance / len(labels)
        w, n = self.weights, self.units
        slopes: Weights = {"out": tape["pooled"].T @ error, "bias": np.array([error.sum()], np.float32)}
        pooled = error[:, None] * w["out"]
        along = np.einsum("bth,bh->bt", tape["hidden"], pooled)
        score = tape["share"] * (along - (tape["share"] * along).sum(axis=1, keepdims=True))
        slopes["attend"] = np.einsum("bt,bth->h", score, tape["hidden"])
        hidden = tape["share"][:, :, None] * pooled[:, None] + score[:, :, None] * w["attend"]
        for way in (0, 1):
            back, later = w[f"back{way}"], np.zeros((len(x), n), np.float32)
            slopes[f"in{way}"], slopes[f"back{way}"] = np.zeros_like(w[f"in{way}"]), np.zeros_like(back)
            for t, h, keep, reset, new, again in reversed(tape["tapes"][way]):
                up = later + hidden[:, t, n * way : n * (way + 1)]
                live = up * mask[:, t, None]
                d_new = live * (1 - keep) * (1 - new**2)
                d_keep = live * (h - new) * keep * (1 - keep)
                d_reset = d_new * again * reset * (1 - reset)
                own = np.concatenate([d_keep, d_reset, d_new], axis=1)
                recurrent = np.concatenate([d_keep, d_reset, d_new * reset], axis=1)
                slopes[f"in{way}"] += x[:, t].T @ own
                slopes[f"back{way}"] += h.T @ recurrent
                later = up - live + live * keep + recurrent @ back.T
        return slopes


class Convolutional:
    """Filters over characters, pooled within a candidate and around it, to one logit."""

    def __init__(self, symbols: int, size: int = 8, filters: int = 16, width: int = 5) -> None:
        random = np.random.default_rng(2)
        self.width = width
        self.weights: Weights = {
            "symbols": (random.standard_normal((symbols, size)) * 0.5).astype(np.float32),
            "filters": (random.standard_normal(((size + 1) * width, filters)) / np.sqrt(size * width)).astype(np.float32),
            "shift": np.zeros(filters, np.float32),
            "out": (random.standard_normal(2 * filters) / np.sqrt(filters)).astype(np.float32),
            "bias": np.zeros(1, np.float32),
        }

    def logits(self, symbols: np.ndarray, inside: np.ndarray, tape: dict | None = None) -> np.ndarray:
        """``inside`` marks the candidate's characters. Both are (rows, characters)."""
        w = self.weights
        x = np.concatenate([w["symbols"][symbols], inside[:, :, None].astype(np.float32)], axis=2)
        steps = x.shape[1] - self.width + 1
        patches = np.concatenate([x[:, i : i + steps] for i in range(self.width)], axis=2)
        active = np.maximum(patches @ w["filters"] + w["shift"], 0)
        within = inside[:, self.width // 2 : self.width // 2 + steps, None]
        parts = [np.where(within, active, 0), np.where(within, 0, active)]
        pooled = np.concatenate([p.max(axis=1) for p in parts], axis=1)
        if tape is not None:
            tape.update(patches=patches, at=np.concatenate([p.argmax(axis=1) for p in parts], axis=1), pooled=pooled)
        return pooled @ w["out"] + w["bias"][0]

    def gradient(self, symbols: np.ndarray, inside: np.ndarray, labels: np.ndarray) -> Weights:
        tape: dict = {}
        error = (sigmoid(self.logits(symbols, inside, tape)) - labels) / len(labels)
        w, pooled = self.weights, tape["pooled"]
        up = error[:, None] * w["out"] * (pooled > 0)
        filters = len(w["shift"])
        slopes = {k: np.zeros_like(v) for k, v in w.items()}
        slopes["out"], slopes["bias"] = pooled.T @ error, np.array([error.sum()], np.float32)
        rows, size = np.arange(len(symbols)), w["symbols"].shape[1]
        for i in range(2 * filters):
            at, f = tape["at"][:, i], i % filters
            slopes["filters"][:, f] += tape["patches"][rows, at].T @ up[:, i]
            slopes["shift"][f] += up[:, i].sum()
            for k in range(self.width):
                part = w["filters"][k * (size + 1) : k * (size + 1) + size, f]
                np.add.at(slopes["symbols"], symbols[rows, at + k], up[:, i, None] * part)
        return slopes
