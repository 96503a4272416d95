"""Fitted decision trees as plain arrays, so a block of rows is scored by all trees at once."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

#: Row and tree pairs scored at a time (some tens of bytes each).
BLOCK = 2_000_000

_SPLIT = re.compile(r"If \(feature (\d+) <= ([^)]+)\)")
_LEAF = re.compile(r"Predict: (\S+)")
_TREE = re.compile(r"Tree \d+ \(weight ([^)]+)\)")


@dataclass(frozen=True)
class Trees:
    """Trees whose nodes stand in shared arrays.

    A row goes from a node to ``left`` if its ``feature`` is at most the
    ``threshold``, else to ``right``; leaves lead to themselves.  ``values`` has
    one column per output, and a prediction is the sum over all trees.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    values: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Predictions for the rows of ``x`` (rows x features): rows x outputs."""
        out = np.zeros((len(x), self.values.shape[1]))
        if len(self.roots):
            step = max(1, BLOCK // len(self.roots))
            for at in range(0, len(x), step):
                out[at : at + step] = self.values[self._leaves(x[at : at + step])].sum(axis=1)
        return out

    def predict_rounds(self, x: np.ndarray) -> np.ndarray:
        """Predictions of the first output by the first 1, 2, ... trees: rows x trees."""
        return self.values[self._leaves(x), 0].cumsum(axis=1)

    def _leaves(self, x: np.ndarray) -> np.ndarray:
        """The leaf that each row reaches in each tree."""
        rows = np.arange(len(x))[:, None]
        node = np.broadcast_to(self.roots, (len(x), len(self.roots)))
        while True:
            below = np.where(x[rows, self.feature[node]] <= self.threshold[node], self.left[node], self.right[node])
            if (below == node).all():
                return node
            node = below

    def first(self, trees: int) -> Trees:
        """The first trees only."""
        end = self.roots[trees] if trees < len(self.roots) else len(self.feature)
        nodes = (a[:end] for a in (self.feature, self.threshold, self.left, self.right, self.values))
        return Trees(self.roots[:trees], *nodes)

    def to_dict(self) -> dict[str, list]:
        return {name: getattr(self, name).tolist() for name in self.__dataclass_fields__}

    @staticmethod
    def from_dict(data: dict[str, list]) -> Trees:
        kinds = {"threshold": float, "values": float}
        return Trees(**{name: np.array(data[name], kinds.get(name, np.int64)) for name in Trees.__dataclass_fields__})


def joined(parts: Sequence[Trees]) -> Trees:
    """The trees of all parts, in order."""
    starts = np.cumsum([0, *(len(p.feature) for p in parts[:-1])])
    moved = [[getattr(p, name) + s for p, s in zip(parts, starts)] for name in ("roots", "left", "right")]
    roots, left, right = (np.concatenate(m) for m in moved)
    feature, threshold, values = (np.concatenate([getattr(p, n) for p in parts]) for n in ("feature", "threshold", "values"))
    return Trees(roots, feature, threshold, left, right, values)


def from_mllib(model, leaf_values: np.ndarray | None = None) -> Trees:
    """The trees of a fitted MLlib tree or boosted-tree model, read from its printed form.

    ``leaf_values`` (leaves x outputs) take the place of a single tree's
    predictions; leaves stand from left to right, as MLlib numbers them.
    """
    nodes: list[tuple] = []
    roots: list[int] = []
    lines = iter(model.toDebugString.splitlines()[1:])
    weight, leaves = 1.0, 0

    def node(line: str) -> int:
        nonlocal leaves
        at = len(nodes)
        if found := _SPLIT.search(line):
            nodes.append(())
            left = node(next(lines))
            next(lines)  # the opposite condition
            nodes[at] = (int(found[1]), float(found[2]), left, node(next(lines)), [0.0])
        else:
            nodes.append((0, 0.0, at, at, [weight * float(_LEAF.search(line)[1])] if leaf_values is None else leaf_values[leaves]))
            leaves += 1
        return at

    for line in _without_blank(lines):
        if found := _TREE.search(line):
            weight = float(found[1])
        else:
            roots.append(node(line))
    width = len(next(n[4] for n in nodes if n[2] == n[3]))
    values = np.array([n[4] if n[2] == n[3] else [0.0] * width for n in nodes], float)
    feature, threshold, left, right = (np.array(c) for c in list(zip(*nodes))[:4])
    return Trees(np.array(roots), feature, threshold.astype(float), left, right, values)


def _without_blank(lines: Iterator[str]) -> Iterator[str]:
    return (line for line in lines if line.strip())
