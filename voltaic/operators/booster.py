"""A small gradient-boosted regression-tree learner in NumPy (Friedman, 2001).

Used inside Arrow batches for per-station demand models, where each fit sees a
few hundred rows.  Squared loss, histogram splits on per-feature quantile
bins, depth-wise growth, row and column subsampling, L2-regularised leaves.

With so few rows most of the time goes into calls, not arithmetic.  So one
learner can hold several models that grow side by side: every row names its
model, each model starts from a root of its own, and one histogram serves the
nodes of all of them.  Each model comes out as if it had been fitted alone.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

import numpy as np


@dataclass
class BoosterParams:
    n_trees: int = 80
    learning_rate: float = 0.1
    max_depth: int = 4
    min_child_weight: float = 3.0
    subsample: float = 0.8
    colsample: float = 0.8
    l2: float = 1.0
    n_bins: int = 32
    seed: int = 42


class _Cells:
    """Histogram cells of the bins in use, column by column, so that columns with few values take few cells."""

    def __init__(self, bins: np.ndarray):
        used = bins.max(axis=0, initial=0) + 1
        self.start = np.cumsum(used) - used
        self.column = np.repeat(np.arange(len(used)), used)
        self.bin = np.arange(len(self.column)) - self.start[self.column]
        self.of_row = bins + self.start
        self.ranges = [slice(a, a + n) for a, n in zip(self.start, used)]

    def sums_below(self, rows, node, g, rows_of_node, barred) -> tuple[np.ndarray, np.ndarray]:
        """Sum of ``g`` and number of rows up to each cell's bin, by node and cell; the number is negative where barred."""
        k, m = barred.shape
        size = len(self.column)
        at = self.of_row.take(rows, axis=0)
        at += (node * size)[:, None]
        at = at.ravel()
        own = np.bincount(at, weights=np.repeat(g, m), minlength=size * k).reshape(k, size)
        total = np.empty_like(own)
        for cells in self.ranges:
            np.cumsum(own[:, cells], axis=1, out=total[:, cells])
        count = np.cumsum(np.bincount(at, minlength=size * k).reshape(k, size), axis=1).astype(float)
        before = np.arange(m) * rows_of_node[:, None]  # each column before has counted all rows of the node
        before[barred] = np.inf
        count -= before.take(self.column, axis=1)
        return total, count


@dataclass
class Booster:
    """``base[k]`` and ``edges[k]`` are the mean and the bin edges of model ``k``; its root in every tree is node ``k``."""

    params: BoosterParams = field(default_factory=BoosterParams)
    base: np.ndarray = field(default_factory=lambda: np.zeros(1))
    edges: list = field(default_factory=list)
    trees: list = field(default_factory=list)

    def to_json(self) -> str:
        """All that ``predict`` needs, as text that keeps every digit."""
        return json.dumps({"rate": self.params.learning_rate, "base": self.base.tolist(),
                           "edges": [[e.tolist() for e in own] for own in self.edges],
                           "trees": [[part.tolist() for part in tree] for tree in self.trees]})

    @classmethod
    def from_json(cls, text: str) -> "Booster":
        held = json.loads(text)
        return cls(BoosterParams(learning_rate=held["rate"]), np.array(held["base"]),
                   [[np.array(e) for e in own] for own in held["edges"]], [tuple(map(np.array, tree)) for tree in held["trees"]])

    def _bin(self, X: np.ndarray, model: np.ndarray) -> np.ndarray:
        out = np.zeros(X.shape, dtype=np.int64)
        for k, edges in enumerate(self.edges):
            rows = np.flatnonzero(model == k)
            own = X[rows]
            for j, e in enumerate(edges):
                out[rows, j] = np.searchsorted(e, own[:, j], side="right")
        return out

    def fit(self, X: np.ndarray, y: np.ndarray, model: np.ndarray | None = None) -> "Booster":
        """Fit one model for each number in ``model``, which counts from 0; without it, a single one."""
        p = self.params
        X = np.nan_to_num(np.asarray(X, dtype=float), posinf=np.inf, neginf=-np.inf)
        y = np.asarray(y, dtype=float)
        model = np.zeros(len(y), dtype=np.int64) if model is None else np.asarray(model)
        rows_of = [np.flatnonzero(model == k) for k in range(model.max(initial=0) + 1)]
        qs = np.linspace(0, 1, p.n_bins + 1)[1:-1]
        self.edges = [[np.unique(q) for q in np.quantile(X[rows], qs, axis=0).T] if rows.size else [] for rows in rows_of]
        self.base = np.array([y[rows].mean() if rows.size else 0.0 for rows in rows_of])
        self.trees = []
        bins = self._bin(X, model)
        cells = _Cells(bins)
        taken = np.ones((p.n_trees, len(y)), dtype=bool)
        cols = np.ones((p.n_trees, len(rows_of), X.shape[1]), dtype=bool)
        for k, own in enumerate(rows_of):
            n_rows = own.size if p.subsample < 1 else 0
            draw = np.random.default_rng(p.seed).random((p.n_trees, n_rows + (X.shape[1] if p.colsample < 1 else 0)))
            for drawn, share, put in ((draw[:, :n_rows], p.subsample, (taken, own)), (draw[:, n_rows:], p.colsample, (cols, k))):
                if share < 1:
                    some = drawn < share
                    put[0][:, put[1]] = some | ~some.any(axis=1, keepdims=True)
        pred = self.base[model]
        for t in range(p.n_trees):
            tree = self._grow(bins, cells, pred - y, np.flatnonzero(taken[t]), model, cols[t])
            self.trees.append(tree)
            pred += p.learning_rate * self._predict_tree(tree, bins, model)
        return self

    def _grow(self, bins, cells, g, active, model, cols):
        """Grow one tree per model level by level; each level's histograms come from one ``bincount``."""
        p = self.params
        n_models, m = cols.shape
        level = np.arange(n_models)  # node id, and the model, of each node on the current level
        owner = level
        where = model[active]  # level position of each active row
        feat, thr, left, right, value = [np.full(n_models, v) for v in (-1, 0, -1, -1, 0.0)]
        for depth in range(p.max_depth + 1):
            k = level.size
            ga = g[active]
            G = np.bincount(where, weights=ga, minlength=k)
            H = np.bincount(where, minlength=k).astype(float)
            value[level] = -G / (H + p.l2)
            if depth == p.max_depth:
                break
            large = H >= 2 * p.min_child_weight
            if not large.all():  # the others never split
                place = np.cumsum(large) - 1
                keep = large[where]
                active, where, ga = active[keep], place[where[keep]], ga[keep]
                level, owner, G, H = level[large], owner[large], G[large], H[large]
                k = level.size
                if not k:
                    break
            gl, hl = cells.sums_below(active, where, ga, H, ~cols[owner])
            gr, hr = G[:, None] - gl, H[:, None] - hl
            small = np.minimum(hl, hr) < p.min_child_weight
            for total, count in ((gl, hl), (gr, hr)):  # in place: the arrays stay in the processor's cache
                total *= total
                count += p.l2
                with np.errstate(invalid="ignore"):  # empty cells without ``l2``
                    total /= count
            gain = gl
            gain += gr
            gain -= (G**2 / (H + p.l2))[:, None]
            np.putmask(gain, small, -np.inf)
            best = gain.argmax(axis=1)
            split = np.flatnonzero(gain[np.arange(k), best] > 1e-12)
            if not split.size:
                break
            j, b = cells.column[best[split]], cells.bin[best[split]]
            parents = level[split]
            level = np.arange(len(feat), len(feat) + 2 * split.size)
            feat[parents], thr[parents], left[parents], right[parents] = j, b, level[::2], level[1::2]
            feat, thr, left, right, value = [np.append(a, np.full(level.size, v)) for a, v in (
                (feat, -1), (thr, 0), (left, -1), (right, -1), (value, 0.0))]
            owner = np.repeat(owner[split], 2)
            place = np.full(k, -1)
            place[split] = np.arange(split.size)
            place = place[where]
            keep = place >= 0
            active, place = active[keep], place[keep]
            where = 2 * place + (bins.ravel().take(active * m + j.take(place)) > b.take(place))
        return feat, thr, left, right, value

    @staticmethod
    def _predict_tree(tree, bins, model):
        feat, thr, left, right, value = tree
        leaf = feat < 0
        stay = np.arange(len(feat))
        below = np.stack([np.where(leaf, stay, left), np.where(leaf, stay, right)], axis=1).ravel()
        node, flat, starts = model, bins.ravel(), np.arange(len(model)) * bins.shape[1]
        while not leaf[node].all():
            node = below[2 * node + (flat[starts + feat[node]] > thr[node])]
        return value[node]

    def predict(self, X: np.ndarray, model: np.ndarray | None = None) -> np.ndarray:
        """Predictions for ``X``, each row by its ``model``."""
        X = np.nan_to_num(np.asarray(X, dtype=float), posinf=np.inf, neginf=-np.inf)
        model = np.zeros(len(X), dtype=np.int64) if model is None else np.asarray(model)
        bins = self._bin(X, model)
        out = self.base[model]
        for t in self.trees:
            out = out + self.params.learning_rate * self._predict_tree(t, bins, model)
        return out
