"""Invertible Bloom lookup sketches of sets, many at a time.

A key goes to one cell in each of three parts of a sketch. A cell keeps a
count, the keys and their checks, each combined so that subtracting one sketch
from another leaves only the keys that one of them lacks. Cells with a single
key give it away; taking it out of its other cells uncovers more.
"""

from __future__ import annotations

import base64

import numpy as np

PARTS = 3
#: Cells of the first sketch; those after it have GROWTH times more.
CELLS = 30
GROWTH = 5


def _mixed(keys: np.ndarray, turn: int) -> np.ndarray:
    x = keys * np.uint64(0x9E3779B97F4A7C15 + 2 * turn)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def _places(keys: np.ndarray, owners: np.ndarray, cells: int) -> np.ndarray:
    part = cells // PARTS
    found = [owners * cells + turn * part + (_mixed(keys, turn + 1) % np.uint64(part)).astype(np.int64) for turn in range(PARTS)]
    return np.concatenate(found)


class Sketches:
    """One sketch for each of ``n`` owners."""

    def __init__(self, n: int, cells: int = CELLS) -> None:
        self.n, self.cells = n, cells
        self.counts = np.zeros(n * cells, np.int32)
        self.keys = np.zeros(n * cells, np.uint64)
        self.checks = np.zeros(n * cells, np.uint64)

    def put(self, keys: np.ndarray, owners: np.ndarray, sign: np.ndarray | int = 1) -> None:
        at = _places(keys, owners, self.cells)
        np.add.at(self.counts, at, np.tile(np.broadcast_to(sign, keys.shape), PARTS).astype(np.int32))
        np.bitwise_xor.at(self.keys, at, np.tile(keys, PARTS))
        np.bitwise_xor.at(self.checks, at, np.tile(_mixed(keys, 0) & np.uint64(0xFFFFFFFF), PARTS))

    def minus(self, other: Sketches) -> Sketches:
        out = Sketches(self.n, self.cells)
        out.counts = self.counts - other.counts
        out.keys = self.keys ^ other.keys
        out.checks = self.checks ^ other.checks
        return out

    def take(self, rows: np.ndarray) -> Sketches:
        out = Sketches(len(rows), self.cells)
        for name in ("counts", "keys", "checks"):
            setattr(out, name, getattr(self, name).reshape(self.n, self.cells)[rows].reshape(-1))
        return out

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Empties the sketches as far as they go: (owners, keys) found, and which owners' sketches are empty."""
        owners, found = [], []
        while True:
            alone = np.flatnonzero((np.abs(self.counts) == 1) & (_mixed(self.keys, 0) & np.uint64(0xFFFFFFFF) == self.checks))
            if not len(alone):
                break
            _, first = np.unique(np.stack([(alone // self.cells).astype(np.uint64), self.keys[alone]]), axis=1, return_index=True)
            at = alone[first]
            keys, own, sign = self.keys[at], at // self.cells, self.counts[at]
            self.put(keys, own, -sign)
            owners.append(own)
            found.append(keys)
        empty = ~((self.counts != 0) | (self.keys != 0)).reshape(self.n, self.cells).any(axis=1)
        return np.concatenate(owners or [np.zeros(0, np.int64)]), np.concatenate(found or [np.zeros(0, np.uint64)]), empty

    def strings(self) -> list[str]:
        """Each sketch as text: counts, keys and checks, little-endian, in base 64."""
        parts = [self.counts.astype("<i4"), self.keys.astype("<u8"), self.checks.astype("<u4")]
        rows = [p.reshape(self.n, self.cells) for p in parts]
        return [base64.b64encode(b"".join(r[i].tobytes() for r in rows)).decode() for i in range(self.n)]


def differences(left: list[np.ndarray], right: list[np.ndarray], first: Sketches) -> list[np.ndarray]:
    """The keys that only one of each pair of sets has.

    ``first`` is the pairs' subtracted sketches. Those that don't empty are
    made anew with more cells, until all do.
    """
    out: list[np.ndarray] = [np.zeros(0, np.uint64)] * len(left)
    rows, sketch = np.arange(len(left)), first
    while True:
        owners, keys, empty = sketch.peel()
        order = np.argsort(owners, kind="stable")
        cuts = np.searchsorted(owners[order], np.arange(len(rows) + 1))
        for i in np.flatnonzero(empty):
            out[rows[i]] = keys[order[cuts[i] : cuts[i + 1]]]
        rows = rows[~empty]
        if not len(rows):
            return out
        sketch = Sketches(len(rows), sketch.cells * GROWTH)
        for side, sign in ((left, 1), (right, -1)):
            sets = [side[i] for i in rows]
            sketch.put(np.concatenate(sets), np.repeat(np.arange(len(rows)), [len(s) for s in sets]), sign)
